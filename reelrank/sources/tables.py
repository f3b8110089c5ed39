"""Readers for the ranking tables, stored as Parquet under one base folder.

Each table is read with its declared schema so that a file with a drifted
schema fails loudly instead of being silently re-typed.  Only the columns a job
selects are read: Parquet column pruning and filter pushdown come from Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from reelrank import schemas


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (one Parquet file or folder)."""
    if "://" in base_dir:
        return base_dir.rstrip("/") + f"/{name}.parquet"
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its fixed schema when it has one."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def watch_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "watch_history")


def rank_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rank_requests")


def request_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "request_json")


def movie_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movie_catalog")


def prior_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prior_affinity")


def store_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rec_store_log")


# A micro-batch takes new files up to about this size, so that catching up on a long backlog needs no more memory.
BATCH_BYTES = 128 * 1024 * 1024


def limited(reader: DataStreamReader, max_files: int | None, max_bytes: int | None) -> DataStreamReader:
    """``reader`` with micro-batches of at most ``max_files`` files or, where that is not given, about ``max_bytes``."""
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a file stream with its fixed schema.

    The path is given as a glob matching exactly the table, because a file
    stream otherwise insists on a folder; so a table kept as one file and a
    table kept as a folder of part files (an inbox that grows) both work.
    """
    reader = limited(spark.readStream.schema(schemas.TABLES[name]), max_files_per_trigger, max_bytes_per_trigger)
    path = table_path(base_dir, name)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")

