-- Affinity of each candidate attribute in its request's profile, misses 0.
WITH v AS (
  SELECT * FROM rank_requests WHERE (CASE
      WHEN data IS NULL OR len(data) = 0 THEN 'empty_history'
      WHEN len(list_filter(data, lambda x: x IS NULL OR x.interactions IS NULL)) > 0 THEN 'missing_attributes'
      WHEN len(list_filter(data, lambda x: coalesce(isnan(x.watching_time) OR isinf(x.watching_time), false))) > 0 THEN 'non_finite_time'
      WHEN movies IS NULL OR len(movies) = 0 THEN 'empty_candidates'
      WHEN len(list_filter(movies, lambda m: m IS NULL OR m.genre IS NULL OR len(m.genre) = 0 OR coalesce(m.protagonist, '') = '' OR coalesce(m.director, '') = '')) > 0 THEN 'incomplete_candidate'
    END) IS NULL
), i AS (
  SELECT request_id, generate_subscripts(data, 1) - 1 AS idx, unnest(data) AS d FROM v
), w AS (
  SELECT request_id, idx,
    list_concat(list_transform(coalesce(d.interactions.genre, []), lambda g: coalesce(g, '')),
                [coalesce(d.interactions.protagonist, ''), coalesce(d.interactions.director, '')]) AS attrs,
    (CASE WHEN d.watching_repeat IS NULL OR d.watching_repeat = 0 THEN 1 ELSE d.watching_repeat END)
      * (coalesce(CAST(CAST(d.watching_time AS VARCHAR) AS DOUBLE), 0.0) / 60.0) AS weight
  FROM i
), c AS (
  SELECT request_id, idx, generate_subscripts(attrs, 1) - 1 AS slot, unnest(attrs) AS attribute, weight FROM w
), p AS (
  SELECT request_id, attribute, sum(weight) AS affinity FROM c GROUP BY request_id, attribute
), cm AS (
  SELECT request_id, generate_subscripts(movies, 1) - 1 AS pos, unnest(movies) AS m FROM v
), ca AS (
  SELECT request_id, pos, list_concat(list_transform(m.genre, lambda g: coalesce(g, '')), [m.protagonist, m.director]) AS attrs FROM cm
), cs AS (
  SELECT request_id, pos, generate_subscripts(attrs, 1) - 1 AS slot, unnest(attrs) AS attribute FROM ca
)
SELECT cs.request_id, CAST(cs.pos AS INTEGER) AS pos, CAST(cs.slot AS INTEGER) AS slot, cs.attribute,
  coalesce(p.affinity, 0.0) AS affinity
FROM cs LEFT JOIN p ON cs.request_id = p.request_id AND cs.attribute = p.attribute
