"""Ranking requests handled as their JSON lines stream in.

Requests are independent, so each micro-batch is ranked on its own with the
batch operators.  Clients may resend a request id; the line with the greatest
line_id decides the request's outcome and its store write, even when a retry
arrives in a later micro-batch.

* Outcome counts keep, per request id, the outcome of its greatest line_id in
  the checkpointed state store; malformed lines, which have no id, are counted
  in one sum.  Counts are taken over the current outcomes, so a retried or
  replayed line never counts twice.
* The request job logs, per micro-batch, the malformed lines, one status row
  and one store write per request, and the re-resolved rows of just the keys
  the batch affected; the current store is the latest of those per key over
  the starting store, and equals the batch job's on the same lines, whatever
  the micro-batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import requests as req
from reelrank.operators import store as st
from reelrank.operators.versioned_store import VersionedStore
from reelrank.sources import request_lines as rl
from reelrank.streaming.common import UpdateLog, latest_per_key, run_until_caught_up, write_batch

MALFORMED = "malformed"
OUTCOME_ROWS = "malformed BOOLEAN, request_id STRING, lines BIGINT, outcome STRING"
STATUS_ROWS = "request_id STRING, line_id BIGINT, success BOOLEAN, reason STRING"
WRITE_ROWS = "request_id STRING, line_id BIGINT, key STRING, value STRING, seq BIGINT"
STORE_ROWS = "key STRING, value STRING, seq BIGINT, request_id STRING"


def outcome_log(root: str) -> UpdateLog:
    return UpdateLog(root.rstrip("/"), OUTCOME_ROWS, ("malformed", "request_id"))


def status_log(root: str) -> UpdateLog:
    return UpdateLog(root.rstrip("/") + "/status", STATUS_ROWS, ("request_id",), "line_id")


def write_log(root: str) -> UpdateLog:
    return UpdateLog(root.rstrip("/") + "/writes", WRITE_ROWS, ("request_id",), "line_id")


def store_updates(root: str) -> UpdateLog:
    return UpdateLog(root.rstrip("/") + "/store", STORE_ROWS, ("key",))


def line_outcomes(lines: DataFrame) -> DataFrame:
    """(malformed, request_id, line_id, outcome) per line: the reject reason, 'ok' or 'malformed', which has no id."""
    parsed = rl.read_requests(lines)
    outcome = F.when(F.col("malformed"), F.lit(MALFORMED)).otherwise(F.coalesce(req.reject_reason(), F.lit("ok")))
    return parsed.select("malformed", F.when(~F.col("malformed"), F.col("request_id")).alias("request_id"), "line_id",
                         outcome.alias("outcome"))


def current_outcomes(lines: DataFrame) -> DataFrame:
    """(malformed, request_id, lines, outcome): each request id's lines so far and the outcome of the latest."""
    return line_outcomes(lines).groupBy("malformed", "request_id").agg(
        F.count("*").alias("lines"), F.max_by("outcome", "line_id").alias("outcome"))


def start_reject_count_stream(lines: DataFrame, sink: str, checkpoint: str):
    """Run the outcome-count stream until caught up; changed outcomes go to ``sink``."""
    writer = current_outcomes(lines).writeStream.outputMode("update").foreachBatch(outcome_log(sink).add)
    return run_until_caught_up(writer, checkpoint)


def current_counts(spark: SparkSession, sink: str) -> DataFrame:
    """(outcome, count): running totals, one row per outcome that occurs."""
    counted = F.when(F.col("malformed"), F.col("lines")).otherwise(1)
    return outcome_log(sink).current(spark).groupBy("outcome").agg(F.sum(counted).alias("count"))


def resolve_store(status: DataFrame, writes: DataFrame, store_log: DataFrame) -> DataFrame:
    """The store implied by logged statuses and writes on top of the starting store.

    Each request id counts with its latest line only, and only when that line
    was valid; the store then keeps, per key, the greatest (seq, request_id).
    """
    latest = status.groupBy("request_id").agg(F.max(F.struct("line_id", "success")).alias("s"))
    winning = latest.filter(F.col("s.success")).select("request_id", F.col("s.line_id").alias("line_id"))
    accepted = writes.join(winning, ["request_id", "line_id"]).select(*st.STORE_COLUMNS)
    return st.latest_recommendations(accepted, store_log)


def current_status(spark: SparkSession, root: str) -> DataFrame:
    """(request_id, success, reason): each request id's status from its latest line."""
    return status_log(root).current(spark).select("request_id", "success", "reason")


def store_delta(status: DataFrame, writes: DataFrame, start: VersionedStore, affected: DataFrame) -> DataFrame:
    """The resolved store rows of the ``affected`` keys, with a NULL value for a key left empty.

    Only candidates of those keys are resolved, so a micro-batch writes rows
    for the keys it changed rather than a whole store version.
    """
    keys = affected.select("key").distinct()
    winners = resolve_store(status, writes.join(keys, "key", "left_semi"), start.holding(keys))
    return keys.join(winners, "key", "left").select(*st.STORE_COLUMNS)


def starting_store(spark: SparkSession, root: str) -> VersionedStore:
    """The store that the stream began with, kept in buckets of keys so that a micro-batch reads only its own."""
    return VersionedStore(spark, root.rstrip("/") + "/start")


def current_store(spark: SparkSession, root: str) -> DataFrame:
    """(key, value, seq, request_id): the starting store updated by every logged delta.

    Each key takes its row from the latest micro-batch that touched it; keys
    no batch touched keep their starting row; a NULL value removes the key.
    """
    start = starting_store(spark, root).read().select(*st.STORE_COLUMNS, F.lit(-1).cast("bigint").alias("batch_id"))
    deltas = store_updates(root).current(spark)
    latest = latest_per_key(start.unionByName(deltas), ["key"])
    return latest.filter(F.col("value").isNotNull()).select(*st.STORE_COLUMNS)


def start_request_stream(lines: DataFrame, store_log: DataFrame, root: str, checkpoint: str):
    """Rank request lines as they arrive; keep quarantine, status and store current.

    Per micro-batch, under ``root``: ``quarantine`` (malformed line ids),
    ``status`` (request_id, line_id, success, reason for the newest line of
    each request id in the batch), ``writes`` (the store write of each valid
    one) and ``store`` (the new rows of every key the batch affected: keys it
    writes, and keys earlier written by request ids it resends, which a
    rejected retry withdraws).  ``store_log`` is compacted once, when the
    stream first starts, into ``start``.
    """
    base = root.rstrip("/")
    start = starting_store(lines.sparkSession, base)
    start.apply(store_log, 0)

    def on_batch(frame: DataFrame, batch_id: int) -> None:
        spark = frame.sparkSession
        parsed = rl.read_requests(frame).persist()
        write_batch(parsed.filter(F.col("malformed")).select("line_id", F.lit(MALFORMED).alias("reason")), f"{base}/quarantine", batch_id)
        requests = rl.latest_lines(parsed.filter(~F.col("malformed")).drop("malformed")).persist()
        status = requests.select("request_id", "line_id", req.reject_reason().isNull().alias("success"), req.reject_reason().alias("reason"))
        status_log(base).add(status, batch_id)
        docs = req.recommendation_documents(requests)
        line_ids = requests.select("request_id", "line_id")
        writes = st.export_key_value(docs).join(line_ids, "request_id").select("request_id", "line_id", "key", "value", "seq")
        write_log(base).add(writes, batch_id)
        latest_status, latest_writes = status_log(base).current(spark, batch_id), write_log(base).current(spark, batch_id)
        resent = write_log(base).current(spark, batch_id - 1).join(line_ids.select("request_id"), "request_id", "left_semi")
        affected = writes.select("key").unionByName(resent.select("key"))
        store_updates(base).add(store_delta(latest_status, latest_writes, start, affected), batch_id)
        requests.unpersist()
        parsed.unpersist()

    writer = lines.writeStream.foreachBatch(on_batch)
    return run_until_caught_up(writer, checkpoint)


__all__ = [
    "current_counts",
    "current_outcomes",
    "current_status",
    "current_store",
    "store_delta",
    "line_outcomes",
    "resolve_store",
    "start_reject_count_stream",
    "start_request_stream",
]
