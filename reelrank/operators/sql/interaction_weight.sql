-- Engagement weight of every history row, NULL for non-finite times.
SELECT event_id,
  CASE WHEN coalesce(isnan(watching_time) OR isinf(watching_time), false) THEN NULL
  ELSE (CASE WHEN watching_repeat IS NULL OR watching_repeat = 0 THEN 1 ELSE watching_repeat END)
       * (coalesce(CAST(CAST(watching_time AS VARCHAR) AS DOUBLE), 0.0) / 60.0) END AS weight
FROM watch_history
