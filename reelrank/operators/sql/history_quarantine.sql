-- History rows whose time cannot be weighted.
SELECT event_id, 'non_finite_time' AS reason FROM watch_history
WHERE coalesce(isnan(watching_time) OR isinf(watching_time), false)
