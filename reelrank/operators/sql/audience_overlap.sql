-- The exact overlap of every two attributes' audiences; audiences small enough to be sampled whole match it exactly.
WITH viewers AS (
  SELECT DISTINCT attribute, viewer FROM (
    SELECT coalesce("user", '') AS viewer,
           unnest(list_transform(coalesce(genre, []) || [protagonist, director], lambda a: coalesce(a, ''))) AS attribute
    FROM watch_history WHERE watching_time IS NULL OR isfinite(watching_time)
  )
), sizes AS (
  SELECT attribute, count(*) AS n FROM viewers GROUP BY attribute
), met AS (
  SELECT a.attribute AS attribute_a, b.attribute AS attribute_b, count(*) AS n
  FROM viewers a JOIN viewers b ON a.viewer = b.viewer AND a.attribute < b.attribute GROUP BY ALL
)
SELECT a.attribute AS attribute_a, b.attribute AS attribute_b, coalesce(m.n, 0) AS viewers_both,
       a.n + b.n - coalesce(m.n, 0) AS viewers_either
FROM sizes a JOIN sizes b ON a.attribute < b.attribute
LEFT JOIN met m ON m.attribute_a = a.attribute AND m.attribute_b = b.attribute
