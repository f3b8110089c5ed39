"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Components become whole numbers, and a vector is cut into equal parts, each
with a codebook of its own.  Nearest entries are found by Orchard's search:
every entry keeps the other entries sorted by their distance to it.  A search
walks the list of the nearest entry so far; an entry that improves on it takes
over with its own list, and the search ends where the list passes twice the
current distance, beyond which nothing can be nearer.  Entries already looked
at are marked and not measured again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelrank.llm.common import free_name

PARTS, ENTRIES, ROUNDS = 16, 64, 2
STEPS_PER_UNIT = 256
# Whole-number components are held within this range, so that sums of squares are exact in doubles.
LIMIT = 1 << 22
# Entries of a neighbour list that are measured together.
STRIDE = 8


class Codebook:
    """The entries of one part position with their sorted neighbour lists."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.float64)
        n = len(entries)
        between = ((self.entries[:, None] - self.entries[None]) ** 2).sum(2)
        # An entry's own place comes first in its list and is left out.
        between[np.arange(n), np.arange(n)] = -1
        order = np.argsort(between, axis=1, kind="stable")[:, 1:]
        # Lists end with the entry itself, endlessly far, so that a stride may pass their end.
        self.neighbours = np.hstack([order, np.repeat(np.arange(n)[:, None], STRIDE, 1)])
        self.between = np.hstack([np.take_along_axis(between, order, 1), np.full((n, STRIDE), np.inf)])
        # Searches start at the entry nearest to the middle of a coarse cell of the first components.
        self.edges = np.quantile(self.entries[:, :4], (0.25, 0.5, 0.75), axis=0).T
        middles = np.quantile(self.entries[:, :4], (0.125, 0.375, 0.625, 0.875), axis=0).T
        cells = np.stack(np.meshgrid(*middles, indexing="ij"), -1).reshape(-1, len(middles))
        self.start = ((cells[:, None] - self.entries[None, :, :4]) ** 2).sum(2).argmin(1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the lowest of equals, and its squared distance.

        All points search at once, each measuring a stride of its list at a time.
        """
        points = points.astype(np.float64)
        cell = np.zeros(len(points), np.int64)
        for i, edges in enumerate(self.edges):
            cell = cell * 4 + np.searchsorted(edges, points[:, i])
        found = self.start[cell]
        distance = ((points - self.entries[found]) ** 2).sum(1)
        seen = np.zeros((len(points), len(self.entries)), bool)
        place, live = np.zeros(len(points), np.int64), np.arange(len(points))
        while True:
            live = live[self.between[found[live], place[live]] <= 4 * distance[live]]
            if not len(live):
                return found, distance.astype(np.int64)
            ahead = self.neighbours[found[live][:, None], place[live][:, None] + np.arange(STRIDE)]
            place[live] += STRIDE
            fresh = ~seen[live[:, None], ahead].all(1)
            row, ahead = live[fresh], ahead[fresh]
            seen[row[:, None], ahead] = True
            apart = np.zeros(ahead.shape)
            for column, component in zip(points.T, self.entries.T):
                apart += (component[ahead] - column[row, None]) ** 2
            least = apart.min(1)
            nearest = np.where(apart == least[:, None], ahead, len(self.entries)).min(1)
            better = (least < distance[row]) | ((least == distance[row]) & (nearest < found[row]))
            row = row[better]
            found[row], distance[row], place[row] = nearest[better], least[better], 0


@dataclass(frozen=True)
class Codebooks:
    """Entries (part, entry, component) for vectors of one size."""

    size: int
    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers with commas between them."""
        return hashlib.sha256(",".join(map(str, self.entries.reshape(-1).tolist())).encode()).hexdigest()


def usable(vector: Column) -> Column:
    """True for a vector that has components, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _whole(vectors: pa.Array, parts: int) -> np.ndarray:
    """(vector, part, component) as whole numbers, filled up with zeros to equal parts."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    whole = np.clip(np.floor(values * STEPS_PER_UNIT), -LIMIT, LIMIT).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts))).reshape(len(whole), parts, -1)


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks learned from all usable rows of ``vectors`` (vec_id, embedding).

    They start from the rows with the smallest ids.  Each round replaces every
    entry by the mean, rounded down, of the parts nearest to it; tasks send one
    row of sums per entry and component.  The vectors' size is that of the row
    with the smallest id; without usable rows the codebooks are empty.
    """
    kept = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding")
    first = kept.orderBy("vec_id", "embedding").limit(1).collect()
    if not first:
        return Codebooks(0, np.zeros((parts, 0, 1), np.int64))
    size = len(first[0].embedding)
    kept = kept.where(F.size("embedding") == size)
    seeds = kept.orderBy("vec_id", "embedding").limit(entries).toArrow()["embedding"].combine_chunks()
    books = Codebooks(size, _whole(seeds, parts).transpose(1, 0, 2))
    for _ in range(rounds):
        books = _moved(kept, books)
    return books


def _moved(kept: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks after one round over all vectors."""
    parts, entries, width = books.entries.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(b) for b in books.entries]
        # Beside the sums of the components, the last place counts the parts.
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            points = np.pad(_whole(batch.column(0), parts), ((0, 0), (0, 0), (0, 1)), constant_values=1)
            for part, book in enumerate(search):
                found, _ = book.nearest(points[:, part, :-1])
                np.add.at(sums[part], found, points[:, part])
        used = np.flatnonzero(sums[..., -1].repeat(width + 1))
        yield pa.record_batch({"cell": pa.array(used), "total": pa.array(sums.reshape(-1)[used])})

    totals = kept.select("embedding").mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum("total"))
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for cell, total in totals.collect():
        sums[cell] = total
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[..., -1:]
    return Codebooks(books.size, np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books.entries))


def encode(vectors: DataFrame, books: Codebooks, into: str = "code", error: str = "error") -> DataFrame:
    """The usable rows of ``vectors`` with their code, two hex digits a part, and squared error.

    Rows whose vector is null, empty, of another size than the codebooks', or
    has a missing or non-finite component have no code and are left out.
    Components beyond 2^14 count as that much.  ``into`` and ``error`` get
    underscores added where columns of these names exist.
    """
    into = free_name(vectors, into)
    error = free_name(vectors.withColumn(into, F.lit("")), error)
    kept = vectors.where(usable(F.col("embedding")) & (F.size("embedding") == books.size))
    schema = StructType([*kept.schema, StructField(into, StringType()), StructField(error, LongType())])
    vector_at = kept.columns.index("embedding")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, _ = books.entries.shape
        search = [Codebook(b) for b in books.entries]
        names = np.array([f"{i:02x}" for i in range(entries)], object)
        for batch in batches:
            points = _whole(batch.column(vector_at), parts)
            code, total = np.full(len(points), "", object), np.zeros(len(points), np.int64)
            for part, book in enumerate(search):
                found, distance = book.nearest(points[:, part])
                code, total = code + names[found], total + distance
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(code, pa.string()), pa.array(total)], names=schema.names)

    return kept.mapInArrow(run, schema)


def with_group_error(coded: DataFrame, group: str, error: str = "error", into: str = "group_error") -> DataFrame:
    """``coded`` with the error summed over the rows of the same ``group``, null groups together.

    A group may hold most rows: sums are taken partly before the shuffle, and
    every group's total is repeated for several shares of its rows to meet.
    """
    shares = 16
    total, share, same = free_name(coded, into), free_name(coded, "share"), free_name(coded, "same")
    sums = coded.groupBy(F.col(group).alias(same)).agg(F.sum(error).alias(total))
    sums = sums.withColumn(share, F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    dealt = coded.withColumn(share, F.pmod(F.xxhash64(*coded.columns), F.lit(shares)).cast("int"))
    met = dealt.join(sums, [dealt[share] == sums[share], dealt[group].eqNullSafe(sums[same])])
    return met.select(*[dealt[c] for c in coded.columns], sums[total])
