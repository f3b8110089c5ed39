"""The keyed ranking store: one current JSON document per user key.

The store is kept as a log of writes plus compacted versions.  The current
value of a key is the write with the greatest (seq, request_id): deterministic,
independent of arrival order, and safe to replay, since applying the same
writes twice picks the same winner.  Every resolution is one aggregation keyed
by the store key, with the max taken map-side first, so a key that receives a
third of all writes still moves only one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import document_json, store_key
from reelrank.sources.request_lines import one_object

STORE_COLUMNS = ["key", "value", "seq", "request_id"]


def export_key_value(documents: DataFrame) -> DataFrame:
    """(request_id, seq, key, value): each ranked document as a store key and JSON text."""
    return documents.select(
        "request_id",
        "seq",
        store_key(F.col("user")).alias("key"),
        document_json(F.col("user"), F.col("movies")).alias("value"),
    )


def _winner(*extra: str):
    """The greatest (seq, request_id) row, carrying its value and ``extra`` columns."""
    return F.max(F.struct("seq", "request_id", "value", *extra))


def resolve_writes(rows: DataFrame) -> DataFrame:
    """Each key's winning row: the greatest (seq, request_id), and of equal writes the one that held the key first.

    ``rows`` has the store's columns and ``since``, the version it came in with.
    """
    # Of copies of one write, the earliest is greatest by its negated version.
    best = rows.groupBy("key").agg(F.max(F.struct("seq", "request_id", (-F.col("since")).alias("age"), "value")).alias("w"))
    return best.select("key", "w.value", "w.seq", "w.request_id", (-F.col("w.age")).alias("since"))


def latest_recommendations(new_writes: DataFrame, store_log: DataFrame) -> DataFrame:
    """(key, value, seq, request_id): the store after applying ``new_writes``.

    Each key keeps the write with the greatest seq, ties going to the greater
    request_id; keys without new writes keep their latest old row, and a write
    replaces the whole value.  Applying the result again changes nothing.
    """
    rows = new_writes.select(*STORE_COLUMNS).unionByName(store_log.select(*STORE_COLUMNS))
    best = rows.groupBy("key").agg(_winner().alias("w"))
    return best.select("key", F.col("w.value").alias("value"), F.col("w.seq").alias("seq"), F.col("w.request_id").alias("request_id"))


def store_compaction(store_log: DataFrame) -> DataFrame:
    """(key, value, seq, request_id, written_at): one current row per key of the log.

    Replayed copies of a write are identical, so they count once.
    """
    best = store_log.groupBy("key").agg(_winner("written_at").alias("w"))
    return best.select(
        "key",
        F.col("w.value").alias("value"),
        F.col("w.seq").alias("seq"),
        F.col("w.request_id").alias("request_id"),
        F.col("w.written_at").alias("written_at"),
    )


def store_changes(new_writes: DataFrame, store_log: DataFrame) -> DataFrame:
    """(key, change, old_request_id, new_request_id) for every key after an upsert.

    ``change`` is 'added' for a key with no old row, 'kept' when the old
    writer still wins, else 'replaced' (even when the new text is identical).
    Old and new winners come from the same single aggregation.
    """
    new = new_writes.select("key", "seq", "request_id", F.lit(False).alias("old"))
    old = store_log.select("key", "seq", "request_id", F.lit(True).alias("old"))
    both = new.unionByName(old)
    entry = F.struct("seq", "request_id")
    agg = both.groupBy("key").agg(
        F.max(F.when(F.col("old"), entry)).alias("o"),
        F.max(entry).alias("n"),
    )
    o, n = F.col("o"), F.col("n")
    change = F.when(o.isNull(), F.lit("added")).when(n["request_id"] == o["request_id"], F.lit("kept")).otherwise(F.lit("replaced"))
    return agg.select("key", change.alias("change"), o["request_id"].alias("old_request_id"), n["request_id"].alias("new_request_id"))


def store_rankings(store: DataFrame) -> DataFrame:
    """(key, rank, user, movie_id, title): the current document of each key, one row per movie.

    Only the winning row of a key is parsed.  A value that is not exactly one
    JSON object with a movies array gives no rows; each of its elements stands
    alone, so one that is not an object has no id and title but keeps its rank.
    """
    current = store.groupBy("key").agg(_winner().alias("w"))
    parsed = current.select("key", one_object(F.col("w.value")).alias("d"))
    movies = F.posexplode(F.try_variant_get("d", "$.movies", "array<variant>")).alias("i", "m")
    return parsed.select("key", F.try_variant_get("d", "$.user", "string").alias("user"), movies).select(
        "key",
        (F.col("i") + 1).cast("int").alias("rank"),
        "user",
        F.try_variant_get("m", "$.id", "string").alias("movie_id"),
        F.try_variant_get("m", "$.title", "string").alias("title"),
    )


def store_key_history(new_writes: DataFrame, store_log: DataFrame) -> DataFrame:
    """(key, version, seq, request_id, value, is_current): every accepted write of each key, oldest first.

    Replays are one write, and a request whose write is logged already adds
    none; versions count from 1 by (seq, request_id).
    """
    both = store_log.select(*STORE_COLUMNS, F.lit(0).alias("new")).unionByName(
        new_writes.select(*STORE_COLUMNS, F.lit(1).alias("new")))
    writes = both.groupBy("key", "seq", "request_id").agg(F.min(F.struct("new", "value")).alias("w"))
    in_order = Window.partitionBy("key").orderBy("seq", "request_id")
    return writes.select(
        "key",
        F.row_number().over(in_order).alias("version"),
        "seq",
        "request_id",
        F.col("w.value").alias("value"),
        F.lead(F.lit(1)).over(in_order).isNull().alias("is_current"),
    )


def write_store(store: DataFrame, path: str) -> None:
    """Write a store version as a new Parquet table clustered by key.

    The rows arrive hash-partitioned by key from the resolving aggregation;
    sorting inside each partition lets readers skip row groups by key.
    """
    store.sortWithinPartitions("key").write.mode("errorifexists").parquet(path)
