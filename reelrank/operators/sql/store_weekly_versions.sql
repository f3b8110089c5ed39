-- For every week with a write and every key written by then, the greatest (seq, request_id) so far.
WITH writes AS (
  SELECT DISTINCT key, value, seq, request_id,
         CAST(floor((epoch_us(written_at) - epoch_us(TIMESTAMP '2026-01-05')) / 604800000000) AS INTEGER) AS written
  FROM rec_store_log
), held AS (
  SELECT w.week, k.key, arg_max(struct_pack(seq := seq, request_id := request_id, value := value), struct_pack(seq := seq, request_id := request_id)) AS h
  FROM (SELECT DISTINCT written AS week FROM writes) w JOIN writes k ON k.written <= w.week
  GROUP BY ALL
)
SELECT week, key, h.seq AS seq, h.request_id AS request_id, h.value AS value,
       coalesce(lag(h.request_id) OVER (PARTITION BY key ORDER BY week) <> h.request_id, true) AS changed
FROM held
