-- Each user's ten strongest attributes of the refreshed profile.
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
), p AS (
  SELECT "user", attribute, sum(weight) AS affinity
  FROM (SELECT "user", attribute, weight FROM credits
        UNION ALL SELECT "user", attribute, coalesce(affinity, 0.0) FROM prior_affinity)
  GROUP BY "user", attribute
), r AS (
  SELECT "user", attribute, affinity,
    row_number() OVER (PARTITION BY "user" ORDER BY round(affinity, 6) DESC, attribute) AS rank
  FROM p
)
SELECT "user", CAST(rank AS INTEGER) AS rank, attribute, affinity FROM r WHERE rank <= 10
