"""A keyed store kept as versions, each batch of writes rewriting only what it touches.

Keys are dealt to a fixed number of buckets.  Applying a batch reads the
buckets that hold its keys, resolves every key's winning write, and writes
those buckets anew; all others stay where they are.  A version is a manifest
that names, for every bucket, the write that made its rows.  The manifest is
written last and as one file, so a batch that fails on the way leaves the
version before it in use, and no folder is ever changed or removed, so every
version stays readable.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.store import STORE_COLUMNS, resolve_writes
from reelrank.streaming.common import read_batches, write_batch

BUCKETS = 32
# ``since`` is the version in which the row's write took the key.
ROWS = "key STRING, value STRING, seq BIGINT, request_id STRING, since INT"
# ``part`` names the write that made the bucket's rows.  A manifest row without a bucket withdraws its version.
MANIFEST = "version INT, bucket INT, part STRING"


@dataclass(frozen=True)
class VersionedStore:
    spark: SparkSession
    root: str
    buckets: int = BUCKETS

    def _manifests(self) -> DataFrame:
        """The latest manifest of every version, without the withdrawn ones."""
        return read_batches(self.spark, f"{self.root}/manifests", MANIFEST).filter(F.col("bucket").isNotNull())

    def versions(self) -> list[int]:
        return sorted(r["version"] for r in self._manifests().select("version").distinct().collect())

    def newest(self) -> tuple[int | None, dict[int, str]]:
        """The newest version and the part that holds each of its buckets, or (None, {})."""
        places = F.map_from_entries(F.collect_list(F.struct("bucket", "part"))).alias("places")
        last = self._manifests().groupBy("version").agg(places).orderBy(F.desc("version")).first()
        return tuple(last) if last else (None, {})

    def apply(self, writes: DataFrame, version: int) -> None:
        """Make ``version`` from the newest one and ``writes`` (key, value, seq, request_id).

        A key keeps the write with the greatest (seq, request_id).  A version
        that exists, or is older than the newest, has been applied already:
        nothing happens, so a stopped run can simply be started again.
        """
        before, places = self.newest()
        if before is not None and version <= before:
            return
        touched = self._buckets_of(writes)
        new = writes.select(*STORE_COLUMNS, F.lit(version).alias("since"))
        rows = self._rows({b: p for b, p in places.items() if b in touched}).unionByName(new)
        part = uuid.uuid4().hex
        resolve_writes(rows).withColumn("bucket", self._bucket()).repartition(len(touched) or 1, "bucket").sortWithinPartitions(
            "bucket", "key").write.partitionBy("bucket").parquet(f"{self.root}/parts/part={part}")
        places |= dict.fromkeys(touched, part)
        self._commit(version, sorted(places.items()))

    def withdraw(self, version: int) -> None:
        """Undo the newest version: the one before it is in use again, and the batch can be applied anew."""
        if self.newest()[0] != version:
            raise ValueError(f"version {version} is not the newest: later versions are built on it")
        self._commit(version, [(None, None)])

    def read(self, version: int | None = None) -> DataFrame:
        """(key, value, seq, request_id, changed) of a version, by default the newest.

        ``changed`` marks keys that the version before lacks or holds another write for.
        """
        version, places = self.newest() if version is None else (version, self._places(version))
        return self._rows(places).select(*STORE_COLUMNS, (F.col("since") == F.lit(version)).alias("changed"))

    def holding(self, keys: DataFrame) -> DataFrame:
        """The newest version's rows of ``keys`` (key), read from no other buckets than theirs."""
        touched = self._buckets_of(keys)
        places = {b: part for b, part in self.newest()[1].items() if b in touched}
        return self._rows(places).join(keys.select("key").distinct(), "key", "left_semi").select(*STORE_COLUMNS)

    def read_all(self) -> DataFrame:
        """(version, key, value, seq, request_id, changed) of every version, reading each bucket's rows once."""
        if not self.versions():
            return self.spark.createDataFrame([], f"version INT, {ROWS}").withColumn("changed", F.lit(True)).drop("since")
        parts = self.spark.read.schema(f"{ROWS}, part STRING, bucket INT").parquet(f"{self.root}/parts")
        changed = (F.col("since") == F.col("version")).alias("changed")
        return self._manifests().join(parts, ["part", "bucket"]).select("version", *STORE_COLUMNS, changed)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(self.buckets)).cast("int")

    def _buckets_of(self, rows: DataFrame) -> set[int]:
        """The buckets that the rows' keys fall in; at most one row a bucket reaches the driver."""
        return {r["bucket"] for r in rows.select(self._bucket().alias("bucket")).distinct().collect()}

    def _places(self, version: int) -> dict[int, str]:
        """The part that holds each bucket of a version; one row a bucket reaches the driver."""
        return {r["bucket"]: r["part"] for r in self._manifests().filter(F.col("version") == version).collect()}

    def _rows(self, places: dict[int, str]) -> DataFrame:
        folders = [f"{self.root}/parts/part={part}/bucket={bucket}" for bucket, part in places.items()]
        return self.spark.read.schema(ROWS).parquet(*folders) if folders else self.spark.createDataFrame([], ROWS)

    def _commit(self, version: int, places: list[tuple]) -> None:
        manifest = self.spark.createDataFrame([(version, *place) for place in places], MANIFEST)
        write_batch(manifest.coalesce(1), f"{self.root}/manifests", _batch_number(version))


def _batch_number(version: int) -> int:
    """A number for a version's log entries: 0, -1, 1, -2, ... become 0, 1, 2, 3, ..."""
    return 2 * version if version >= 0 else -2 * version - 1
