-- Event ids on more than one history row, and whether all copies are equal.
SELECT event_id, count(*) AS copies,
  count(DISTINCT (coalesce("user", chr(0)) || chr(1) || coalesce(movie_id, chr(0)) || chr(1) || coalesce(CAST(watching_time AS VARCHAR), chr(0))
     || chr(1) || coalesce(CAST(watching_repeat AS VARCHAR), chr(0)) || chr(1) || coalesce(CAST(genre AS VARCHAR), chr(0)) || chr(1)
     || coalesce(protagonist, chr(0)) || chr(1) || coalesce(director, chr(0)) || chr(1) || coalesce(CAST(watched_at AS VARCHAR), chr(0))
     || chr(1) || coalesce(CAST(ingested_at AS VARCHAR), chr(0)))) = 1 AS identical
FROM watch_history GROUP BY event_id HAVING count(*) > 1
