-- Weight, credit count and distinct users per attribute over the whole history.
WITH kept AS (
  SELECT coalesce("user", '') AS "user", genre, protagonist, director,
    (CASE WHEN watching_repeat IS NULL OR watching_repeat = 0 THEN 1 ELSE watching_repeat END)
      * (coalesce(CAST(CAST(watching_time AS VARCHAR) AS DOUBLE), 0.0) / 60.0) AS weight
  FROM watch_history
  WHERE NOT coalesce(isnan(watching_time) OR isinf(watching_time), false)
), g AS (
  SELECT "user", weight, unnest(genre) AS attribute FROM kept
), credits AS (
  SELECT "user", coalesce(attribute, '') AS attribute, weight FROM g
  UNION ALL SELECT "user", coalesce(protagonist, ''), weight FROM kept
  UNION ALL SELECT "user", coalesce(director, ''), weight FROM kept
)
SELECT attribute, sum(weight) AS weight, count(*) AS credits, count(DISTINCT "user") AS users
FROM credits GROUP BY attribute
