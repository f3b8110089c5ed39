"""Exact removal of every stretch of 200 bytes that occurs more than once.

Windows of 200 bytes are never all compared.  Each window is named after the
least hash among its 96-byte grams, which only depends on its content, so
equal windows have equal names and neighbours mostly share one.  A run of
neighbours with one name is compared as a whole first: if the same run occurs
elsewhere, all its windows are repeated.  Only runs whose name occurs in
different surroundings - at the ends of repeated passages, as a rule - are
compared window by window: their texts meet in one task, or, where very many
runs share a name, the hashes of their windows are dealt out instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import saved, utf8

LENGTH, GRAM = 200, 96
SPAN = LENGTH - GRAM + 1  # grams in a window
# Runs of one name that one task compares; a name of more is compared by shuffled window hashes.
TOGETHER = 4096
# Texts or runs that a task works on at once; a batch of many is taken in parts.
AT_ONCE = 1000
RUN = np.dtype([("name", np.int64), ("content", np.int64), ("lo", np.int32), ("more", np.int32), ("twice", bool)])
BYTES = np.random.Generator(np.random.PCG64(23)).integers(0, 1 << 63, 256, dtype=np.uint64)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of adjoining strings from the hashes of their parts."""
    out = left * np.uint64(0x9E3779B97F4A7C15)
    out += right
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(29)
    return out


def gram_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every place on, by doubling; the last two parts may overlap."""
    h, k = BYTES[text], 1
    while 2 * k <= length:
        h, k = _join(h[:-k], h[k:]), 2 * k
    return h if k == length else _join(h[:len(h) - (length - k)], h[length - k:])


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    k = 1
    while 2 * k <= width:
        values, k = pick(values[:-k], values[k:]), 2 * k
    return values if k == width else pick(values[:len(values) - (width - k)], values[width - k:])


def runs(text: bytes) -> np.ndarray:
    """Name, content hash, first window, windows after it, and whether its name's gram occurs in it twice or more, of each run."""
    if len(text) < LENGTH:
        return np.empty(0, RUN)
    grams = gram_hashes(np.frombuffer(text, np.uint8), GRAM)
    names = _slide(grams, SPAN, np.minimum)
    first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    last = np.append(first[1:], len(names)) - 1
    values, number = np.unique(names[first], return_inverse=True)
    # Places of the grams that name a window: those that equal a named value.
    near = np.flatnonzero(np.isin(grams, values))
    place = np.sort(np.searchsorted(values, grams[near]) * len(text) + near)
    out = np.empty(len(first), RUN)
    # Runs are many, so hashes are kept short: equal names of different grams only cost a comparison, and
    # contents are only compared within a name.
    out["name"] = names[first] >> np.uint64(20)
    out["content"] = [xxhash.xxh3_64_intdigest(text[a:b]) >> 16 for a, b in zip(first.tolist(), (last + LENGTH).tolist())]
    out["lo"], out["more"] = first, last - first
    out["twice"] = np.searchsorted(place, number * len(text) + last + SPAN) - np.searchsorted(place, number * len(text) + first) > 1
    return out


def _lists(values: pa.Array, row: np.ndarray, rows: int) -> pa.ListArray:
    """``values`` as one list per row; ``row`` gives each value's row, ascending."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), values)


def batch_runs(found: list[np.ndarray]) -> tuple[pa.ListArray, pa.ListArray]:
    """From each text's ``runs``: those that other batches must be asked about, and the ranges already known to be repeated.

    A run that occurs more than once in the batch is repeated, whatever
    the rest holds.  So only its first occurrence is passed on, with a count,
    and very many copies of one text come to a row per batch.  Runs stay in
    arrays throughout, as Python objects would take many times the texts' size.
    """
    every = np.concatenate([np.empty(0, RUN), *found])
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    order = np.lexsort((every["content"], every["name"]))  # equal runs stay in their order
    name, content = every["name"][order], every["content"][order]
    start = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (content[1:] != content[:-1]))[:len(order)])
    times = np.diff(np.append(start, len(order)))
    n = np.empty(len(order), np.int32)
    n[order] = np.repeat(times, times)
    ask = np.sort(order[start])
    fields = {k: every[k][ask] for k in ("name", "content", "lo", "more")} | {"n": n[ask], "twice": every["twice"][ask]}
    asked = pa.StructArray.from_arrays([pa.array(v) for v in fields.values()], list(fields))
    sure = every[n > 1]
    ranges = np.stack([sure["lo"], sure["lo"] + sure["more"]], axis=1).ravel()
    return _lists(asked, row[ask], len(found)), _lists(pa.array(ranges), np.repeat(row[n > 1], 2), len(found))


def _read(docs: DataFrame, id_column: str, column: str) -> DataFrame:
    """(key, runs, doc: id, packed, sure): numbered texts, compressed for the joins to come; to be saved, which fixes the numbers.

    ``sure`` lists first and last windows of known repeats in turn.
    """
    kind = "packed binary, runs array<struct<name:long,content:long,lo:int,more:int,n:int,twice:boolean>>, sure array<int>"

    @F.arrow_udf(kind)
    def run(texts: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=3).compress
        packed, found = [], []
        for text in texts:
            text = text.as_py()
            packed.append(pack(text))
            found.append(runs(text))
        return pa.StructArray.from_arrays([pa.array(packed, pa.binary()), *batch_runs(found)], ["packed", "runs", "sure"])

    return docs.select(F.col(id_column).alias("id"), run(utf8(column)).alias("r")).select(
        F.monotonically_increasing_id().alias("key"), "r.runs", F.struct("id", "r.packed", "r.sure").alias("doc"))


def _texts(read: DataFrame) -> DataFrame:
    """(key, doc), always selected alike, so that Spark shuffles the texts once for all joins on their key."""
    return read.select("key", "doc").where("key is not null")


def _shared_runs(read: DataFrame) -> DataFrame:
    """(key, lo, hi, name, whole, compare, open, many) of the runs that are repeated or may hold repeated windows.

    ``whole`` runs occur elsewhere as they are.  Where a name has several
    contents, or a run holds its name's gram twice, one run of each content is
    to be compared window by window; the windows of ``open`` ones are in doubt.
    """
    every = read.select("key", F.explode("runs").alias("r")).select("key", "r.*")
    by_name, by_content = Window.partitionBy("name"), Window.partitionBy("name", "content")
    # The shuffle by name serves both windows.
    named = every.select(
        "*", F.count("*").over(by_name).alias("rows"), F.max("twice").over(by_name).alias("any_twice"),
        (F.min("content").over(by_name) != F.max("content").over(by_name)).alias("mixed"),
    ).where("rows > 1 or any_twice or n > 1")
    counted = named.select(
        "*", F.sum("n").over(by_content).alias("times"), F.min(F.struct("key", "lo")).over(by_content).alias("first"))
    return counted.select(
        "key", "lo", (F.col("lo") + F.col("more")).alias("hi"), "name",
        (F.col("times") > 1).alias("whole"), (F.col("times") == 1).alias("open"), (F.col("rows") > TOGETHER).alias("many"),
        ((F.col("mixed") | F.col("any_twice")) & (F.struct("key", "lo") == F.col("first"))).alias("compare"),
    ).where("whole or compare")


def _run_texts(read: DataFrame, wanted: DataFrame) -> DataFrame:
    """(key, name, lo, open, text) of every run in ``wanted``."""
    schema = "key long, name long, lo int, open boolean, text binary"
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                keys, packed, wanted = batch.slice(at, AT_ONCE).columns
                parts, texts = wanted.flatten(), []
                for data, ranges in zip(packed, wanted):
                    text = unpack(data.as_py())
                    lo, hi = (ranges.values.field(k).to_pylist() for k in ("lo", "hi"))
                    texts += [text[a:b + LENGTH] for a, b in zip(lo, hi)]
                fields = [parts.field(k) for k in ("name", "lo", "open")]
                yield pa.RecordBatch.from_arrays([keys.take(wanted.value_parent_indices()), *fields, pa.array(texts, pa.binary())], names)

    listed = wanted.groupBy("key").agg(F.collect_list(F.struct("name", "lo", "hi", "open")).alias("wanted"))
    return _texts(read).join(listed, "key").select("key", "doc.packed", "wanted").mapInArrow(run, schema)


def repeated_in(run_texts: pd.DataFrame) -> pd.DataFrame:
    """(key, lo, hi): stretches of windows of open runs (key, lo, open, text) that occur more than once in ``run_texts``."""
    texts = [bytes(t) for t in run_texts["text"]]
    sizes = np.array([len(t) for t in texts])
    hashes = gram_hashes(np.frombuffer(b"".join(texts), np.uint8), LENGTH)
    # Windows that reach into the next text are none.
    row = np.repeat(np.arange(len(texts)), sizes)[:len(hashes)]
    place = np.arange(len(hashes)) - (np.cumsum(sizes) - sizes)[row]
    real = np.flatnonzero(place <= sizes[row] - LENGTH)
    _, number, times = np.unique(hashes[real], return_inverse=True, return_counts=True)
    at = real[(times[number] > 1) & run_texts["open"].to_numpy(bool)[row[real]]]
    # A text's last window and the next text's first are never neighbours, as LENGTH - 1 places lie between them.
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    last = np.append(first[1:], len(at))[:len(first)] - 1
    start = run_texts["lo"].to_numpy()[row[at[first]]]
    return pd.DataFrame({"key": run_texts["key"].to_numpy()[row[at[first]]], "lo": start + place[at[first]], "hi": start + place[at[last]]})


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``repeated_in`` for rows that come sorted by name, cut only between names."""
    held = None
    for part in (batch[at:at + AT_ONCE] for batch in batches for at in range(0, len(batch), AT_ONCE)):
        held = part if held is None else pd.concat([held, part], ignore_index=True)
        done = int(np.searchsorted(held["name"].to_numpy(), held["name"].iloc[-1])) if len(held) else 0
        if done:
            yield repeated_in(held[:done])
            held = held[done:]
    if held is not None and len(held):
        yield repeated_in(held)


def repeated_windows(read: DataFrame) -> DataFrame:
    """(key, ranges): the first and last of each stretch of repeated windows, beside those known before."""
    shared = saved(_shared_runs(read), "shared-runs")
    together = _run_texts(read, shared.where("compare and not many")).repartition("name").sortWithinPartitions("name")
    few = together.mapInPandas(_compare, "key long, lo int, hi int")

    @F.pandas_udf("array<long>")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([gram_hashes(np.frombuffer(bytes(t), np.uint8), LENGTH).view(np.int64) for t in texts])

    each = _run_texts(read, shared.where("compare and many")).select("key", "lo", "open", F.posexplode(hashes("text")).alias("i", "hash"))
    counted = each.withColumn("n", F.count("*").over(Window.partitionBy("hash"))).where("open and n > 1")
    place = F.col("lo") + F.col("i")
    found = shared.where("whole").select("key", "lo", "hi").union(few).union(counted.select("key", place, place))
    return found.groupBy("key").agg(F.collect_list(F.struct("lo", "hi")).alias("ranges"))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_bytes, n_removed, n_spans, kept_sha256 and ``kept``, the bytes that stay.

    Every byte goes that lies in a 200-byte string occurring at another place
    too, in the same text or another, all judged on the input.  Null texts are
    empty.  Repeated rows are repeats of each other.  What stays is bytes, as
    a cut may fall inside a character.
    """
    read = saved(_read(docs, id_column, column), "texts")
    kind = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"

    @F.arrow_udf(kind)
    def cut(packed: pa.Array, sure: pa.Array, ranges: pa.Array) -> pa.Array:
        unpack = zstandard.ZstdDecompressor().decompress
        rows = []
        for data, known, more in zip(packed, sure, ranges):
            text = np.frombuffer(unpack(data.as_py()), np.uint8)
            change = np.zeros(len(text) + LENGTH + 1, np.int32)
            known = known.values.to_numpy()
            np.add.at(change, known[::2], 1)
            np.add.at(change, known[1::2] + LENGTH, -1)
            if more.is_valid:
                np.add.at(change, more.values.field("lo").to_numpy(), 1)
                np.add.at(change, more.values.field("hi").to_numpy() + LENGTH, -1)
            gone = np.cumsum(change)[:len(text)] > 0
            kept = text[~gone].tobytes()
            spans = int(np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]]))) if len(text) else 0
            rows.append((len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        types = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()
        columns = zip(*rows) if rows else [()] * len(types)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in kind.split(", ")])

    found = _texts(read).join(repeated_windows(read), "key", "left")
    return found.select(F.col("doc.id").alias(id_column), cut("doc.packed", "doc.sure", "ranges").alias("c")).select(id_column, "c.*")
