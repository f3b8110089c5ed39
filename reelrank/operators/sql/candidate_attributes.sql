-- Every attribute occurrence of every candidate of valid requests.
WITH v AS (
  SELECT * FROM rank_requests WHERE (CASE
      WHEN data IS NULL OR len(data) = 0 THEN 'empty_history'
      WHEN len(list_filter(data, lambda x: x IS NULL OR x.interactions IS NULL)) > 0 THEN 'missing_attributes'
      WHEN len(list_filter(data, lambda x: coalesce(isnan(x.watching_time) OR isinf(x.watching_time), false))) > 0 THEN 'non_finite_time'
      WHEN movies IS NULL OR len(movies) = 0 THEN 'empty_candidates'
      WHEN len(list_filter(movies, lambda m: m IS NULL OR m.genre IS NULL OR len(m.genre) = 0 OR coalesce(m.protagonist, '') = '' OR coalesce(m.director, '') = '')) > 0 THEN 'incomplete_candidate'
    END) IS NULL
), cm AS (
  SELECT request_id, generate_subscripts(movies, 1) - 1 AS pos, unnest(movies) AS m FROM v
), ca AS (
  SELECT request_id, pos, list_concat(list_transform(m.genre, lambda g: coalesce(g, '')), [m.protagonist, m.director]) AS attrs FROM cm
), cs AS (
  SELECT request_id, pos, generate_subscripts(attrs, 1) - 1 AS slot, unnest(attrs) AS attribute FROM ca
)
SELECT request_id, CAST(pos AS INTEGER) AS pos, CAST(slot AS INTEGER) AS slot, attribute FROM cs
