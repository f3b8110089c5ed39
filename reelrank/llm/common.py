"""What the text operators share: reading tables, saved steps, hold-out rows, connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import new_work_dir
from reelrank.sources.tables import table_path


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then read a table instead of repeating the work, and a lost
    executor costs only its running tasks.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def utf8(column: str) -> Column:
    """The column's text as UTF-8 bytes; empty where it is null."""
    return F.coalesce(F.col(column).cast("binary"), F.lit("").cast("binary"))


def held_out(column: str = "doc_id") -> Column:
    """True for the third of the ids that no model may learn from (null ids: false)."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as ``edges`` (a, b).

    Returns (node, root), root being the component's smallest node, for every
    node that has an edge to another.  Each round first points every larger
    neighbour of a node at the node's smallest neighbour, then does the same
    among smaller neighbours; components shrink to stars in a number of rounds
    that grows with the logarithm of their size.  A minimum is aggregated
    before it is joined back, so a node with very many neighbours is not held
    by one task.  Each round is a saved table; only row counts and a checksum
    reach the driver.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs = saved(pairs, "edges")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = pairs.union(pairs.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        linked = large.join(low, "u")
        small = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).union(linked.select("u", F.col("m").alias("v")))
        pairs = saved(small.where("u <> v").distinct(), "edges")
    stars = pairs.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root"))
    return stars.union(stars.select("root", "root").distinct())
