-- Flat history of every request, values unchanged.
WITH i AS (
  SELECT request_id, "user", generate_subscripts(data, 1) - 1 AS idx, unnest(data) AS d FROM rank_requests
)
SELECT request_id, CAST(idx AS INTEGER) AS idx, "user", d.movie_id AS movie_id, d.watching_time AS watching_time,
  d.watching_repeat AS watching_repeat, d.interactions.genre AS genre, d.interactions.protagonist AS protagonist,
  d.interactions.director AS director
FROM i WHERE d IS NOT NULL
