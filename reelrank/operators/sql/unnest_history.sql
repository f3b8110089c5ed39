-- One row per interaction of each valid request, defaults filled.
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
)
SELECT request_id, CAST(idx AS INTEGER) AS idx, d.movie_id AS movie_id,
  coalesce(CAST(CAST(d.watching_time AS VARCHAR) AS DOUBLE), 0.0) AS watching_time,
  CASE WHEN d.watching_repeat IS NULL OR d.watching_repeat = 0 THEN 1 ELSE d.watching_repeat END AS watching_repeat,
  list_transform(coalesce(d.interactions.genre, []), lambda g: coalesce(g, '')) AS genre,
  coalesce(d.interactions.protagonist, '') AS protagonist,
  coalesce(d.interactions.director, '') AS director
FROM i
