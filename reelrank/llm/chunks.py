"""Repeated passages found by content-defined chunks.

A gear hash rolls over each text's bytes and cuts wherever its value is the
least among its neighbours', so cuts depend only on the bytes around them and
move along with text that is inserted or removed.  Compared with cutting below
a fixed limit, chunks differ less in length: few are so short that they recur
by chance, and few so long that a shared passage holds no whole one.  Chunks
are compared by digest over the whole corpus; where a run of chunks that all
occurred earlier is long enough, it is a repeated passage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import saved, utf8

# Places on either side of a cut with a greater hash, a power of 2; chunks are about twice as long.
APART = 16
# A cut depends on so many bytes before it and APART bytes after it.
BEFORE = 32 + APART
LEAST_RUN = 100
# A chunk that makes up a greater share of all chunks is frequent, so at most 1 / FREQUENT different ones are.
FREQUENT = 1e-4
GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 32, 256, dtype=np.uint32)


def cuts(text: bytes, apart: int = APART) -> np.ndarray:
    """Ends of the chunks of ``text``, the last one its length (none if it is empty).

    The rolling hash of the last 32 bytes, h = 2 h' + gear[byte], is built by
    doubling: from sums over 1 byte to 2, 4, 8, 16 and 32.  So are the least
    hashes among ``apart`` neighbours.  Of equal ones the first is a cut, and
    a stretch of one repeated byte has none.
    """
    h = GEAR[np.frombuffer(text, dtype=np.uint8)]
    for k in (1, 2, 4, 8, 16):
        h[k:] += h[:-k] << np.uint32(k)
    edge = np.full(apart, (1 << 32) - 1, np.uint32)
    low, k = np.concatenate([edge, h, edge]), 1
    while k < apart:
        low, k = np.minimum(low[:-k], low[k:]), 2 * k
    ends = np.flatnonzero((h < low[:len(h)]) & (h <= low[apart + 1:])) + 1
    return ends if not len(text) or (len(ends) and ends[-1] == len(text)) else np.append(ends, len(text))


def chunk(docs: DataFrame, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """(row, id, ends, digests) of every row; null text counts as empty and has no chunks."""
    @F.pandas_udf("ends array<int>, digests array<long>")
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            t = bytes(t)
            ends = cuts(t).tolist()
            hashes = [xxhash.xxh3_64_intdigest(t[a:b]) for a, b in zip([0, *ends], ends)]
            rows.append((ends, np.array(hashes, dtype=np.uint64).view(np.int64)))
        return pd.DataFrame(rows, columns=["ends", "digests"])

    done = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), run(utf8(column)).alias("c"))
    return done.select("row", "id", "c.ends", "c.digests")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", column: str = "text",
                      least: int = LEAST_RUN) -> DataFrame:
    """Passages that occurred earlier: (id, start, length, first ids), offsets in UTF-8 bytes.

    Of each passage the first occurrence, by id and place, is not listed; rows
    with null ids come last.  Chunks are matched by 64-bit digests, and a run
    must cover ``least`` bytes, so a chance match removes nothing.
    """
    whole = saved(chunk(docs, id_column, column), "chunks")
    at = whole.select("row", "id", "ends", F.posexplode("digests").alias("i", "digest")).select(
        "row", "id", "digest", F.when(F.col("i") == 0, 0).otherwise(F.get("ends", F.col("i") - 1)).alias("start"),
        F.get("ends", "i").alias("end"))
    place = F.struct(F.col("id").isNull().alias("last"), "id", "row", "start")
    repeated = saved(at.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1"), "repeated-chunks")
    # Rows of a frequent chunk stay where they are and are never dealt to one task; the rest is joined by shuffling.
    many = F.col("n") > FREQUENT * (whole.agg(F.sum(F.size("digests"))).first()[0] or 0)
    frequent = F.broadcast(repeated.where(many))
    others = at.join(frequent.select("digest"), "digest", "left_anti").join(repeated.where(~many), "digest")
    found = at.join(frequent, "digest").unionByName(others)
    later = found.where((F.col("row") != F.col("first.row")) | (F.col("start") != F.col("first.start")))
    in_text = Window.partitionBy("row").orderBy("start")
    breaks = F.coalesce(F.col("start") != F.lag("end").over(in_text), F.lit(True)).cast("int")
    runs = later.withColumn("new", breaks).withColumn("run", F.sum("new").over(in_text)).groupBy("row", "run").agg(
        F.first("id").alias(id_column), F.min("start").alias("start"), F.max("end").alias("end"),
        F.collect_set("first.id").alias("first_ids"))
    return runs.where(F.col("end") - F.col("start") >= least).select(
        id_column, "start", (F.col("end") - F.col("start")).alias("length"), "first_ids")
