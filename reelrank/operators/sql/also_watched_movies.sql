-- Pair all movies of each user, count the users of each pair, and keep each movie's ten closest.
WITH views AS (
  SELECT DISTINCT "user", movie_id FROM watch_history
  WHERE "user" <> '' AND movie_id <> '' AND NOT coalesce(isnan(watching_time) OR isinf(watching_time), false)
), viewers AS (
  SELECT movie_id, count(*) AS viewers FROM views GROUP BY movie_id
), pairs AS (
  SELECT a.movie_id, b.movie_id AS other_id, count(*) AS viewers_both
  FROM views a JOIN views b ON a."user" = b."user" AND a.movie_id <> b.movie_id
  GROUP BY ALL
), scored AS (
  SELECT p.*, viewers_both / sqrt(a.viewers * b.viewers) AS score
  FROM pairs p JOIN viewers a ON a.movie_id = p.movie_id JOIN viewers b ON b.movie_id = p.other_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 6) DESC, other_id) AS INTEGER) AS rank FROM scored
)
SELECT movie_id, rank, other_id, viewers_both, score FROM ranked WHERE rank <= 10
