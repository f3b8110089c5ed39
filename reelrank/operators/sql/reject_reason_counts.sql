-- Number of requests per validation outcome.
SELECT coalesce(reason, 'ok') AS outcome, count(*) AS requests
FROM (SELECT CASE
    WHEN data IS NULL OR len(data) = 0 THEN 'empty_history'
    WHEN len(list_filter(data, lambda x: x IS NULL OR x.interactions IS NULL)) > 0 THEN 'missing_attributes'
    WHEN len(list_filter(data, lambda x: coalesce(isnan(x.watching_time) OR isinf(x.watching_time), false))) > 0 THEN 'non_finite_time'
    WHEN movies IS NULL OR len(movies) = 0 THEN 'empty_candidates'
    WHEN len(list_filter(movies, lambda m: m IS NULL OR m.genre IS NULL OR len(m.genre) = 0 OR coalesce(m.protagonist, '') = '' OR coalesce(m.director, '') = '')) > 0 THEN 'incomplete_candidate'
  END AS reason FROM rank_requests)
GROUP BY 1
