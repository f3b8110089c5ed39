-- One current row per store key: greatest seq, then greatest request_id.
SELECT key, value, seq, request_id, written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC, request_id DESC, value DESC) AS r FROM rec_store_log
) WHERE r = 1
