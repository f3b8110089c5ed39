"""Near duplicates by SimHash: fingerprints of word shingles that differ in few bits.

A fingerprint sums up a text's 3-word shingles in 64 bits; texts are linked when
their fingerprints differ in at most ``max_distance`` bits, and links chain into
groups.  The search follows the generalised pigeonhole principle: bits that
agree or differ together share a partition, every partition gets its own
threshold, and the thresholds sum to ``max_distance - partitions + 1``, so any
linked pair is within the threshold of at least one partition.  Which widths
and thresholds are cheapest is found by dynamic programming over the candidate
counts measured on the fingerprints themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import components, free_name, saved, utf8

BITS = 64
BUCKET = 48  # fingerprints compared pair by pair in one bucket; larger buckets are linked through middles


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The unsigned fingerprint of a text: A-Z lower-cased, words split at ASCII white space; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    pieces = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(p), 42) for p in pieces], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, column: str = "text", shingle: int = 3, into: str = "fp") -> DataFrame:
    """Add column ``into``, the fingerprint's 64 bits as a signed long, to every row; null text counts as empty."""
    @F.pandas_udf("long")
    def fp(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(bytes(t), shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(into, fp(utf8(column)))


def _bit(column: str, b: int):
    return F.shiftrightunsigned(F.col(column), b).bitwiseAND(F.lit(1))


def correlated_groups(fps: DataFrame, parts: int) -> list[list[int]]:
    """Split the 64 bits into ``parts`` groups of nearly equal size whose members vary together.

    The 64 x 64 table of joint counts is summed on the executors.
    """
    def joint(batches):
        total = np.zeros((BITS, BITS))
        for frame in batches:
            raw = frame.fp.to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float64)
            total += bits.T @ bits
        yield pd.DataFrame({"i": np.arange(BITS * BITS), "n": total.ravel()})

    sums = fps.select("fp").mapInPandas(joint, "i int, n double").groupBy("i").agg(F.sum("n").alias("n")).collect()
    both, n = np.zeros(BITS * BITS), max(1, fps.count())
    for r in sums:
        both[r.i] = r.n / n
    both = both.reshape(BITS, BITS)
    p = np.diag(both)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs((both - np.outer(p, p)) / np.outer(spread, spread))
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [min(left, key=lambda b: (abs(p[b] - 0.5), b))]
        left.remove(group[0])
        while len(group) < size:
            best = max(left, key=lambda b: (related[b, group].mean(), -b))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def allocate(candidates: list[list[float]], total: int) -> tuple[float, tuple[int, ...]]:
    """The cheapest thresholds, one per partition and summing to ``total``.

    ``candidates[i][t + 1]`` is the cost of threshold t, from -1 (never probed) up, in partition i.
    """
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
    for costs in candidates:
        step: dict[int, tuple[float, tuple[int, ...]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in enumerate(costs, start=-1):
                step[spent + t] = min(step.get(spent + t, (float("inf"), ())), (cost + more, (*chosen, t)))
        best = step
    return best[total]


def _mask(group: list[int]) -> int:
    return int(np.array([sum(1 << b for b in group)], dtype=np.uint64).view(np.int64)[0])


def _plan(fps: DataFrame, n: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Partitions with their thresholds for the cheapest of several partition counts."""
    options = []
    for parts in range(max(1, (max_distance + 1) // 2 + 1), max_distance + 2):
        groups = correlated_groups(fps, parts)
        keys = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(_mask(g))).alias("k"))
                                   for i, g in enumerate(groups)))).alias("x")
        same = dict(fps.select(keys).groupBy("x.i", "x.k").agg(F.count("*").alias("n")).groupBy("i").agg(
            F.sum(F.col("n").cast("double") * F.least("n", F.lit(BUCKET)))).collect())
        costs = []
        for i, g in enumerate(groups):
            # A probe costs about as much as a few comparisons; flipping bits multiplies probes and candidates.
            cost, probes, row = same.get(i, 0.0), 1, [0.0]
            for t in range(max_distance + 1):
                row.append(probes * (4.0 * n + cost))
                probes = probes * (len(g) - t) // (t + 1) + 1 if t else 1 + len(g)
            costs.append(row)
        options.append((*allocate(costs, max_distance - parts + 1), groups))
    _, thresholds, groups = min(options, key=lambda o: o[0])
    return [(g, t) for g, t in zip(groups, thresholds) if t >= 0]


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that flip up to ``most`` of the given bits, none included."""
    masks = [0]
    for _ in range(most):
        masks = sorted({m ^ (1 << b) for m in masks for b in bits} | set(masks))
    return [int(np.uint64(m).view(np.int64)) for m in masks]


def links(fps: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges (a, b) that connect exactly the distinct fingerprints within ``max_distance`` bits, by chains at most.

    Small buckets are compared pair by pair.  Members of larger ones are linked
    through middles: two fingerprints at most 2h bits apart both reach some
    value by flipping at most h bits each, and all that reach a value form one
    small group; an odd distance is then verified.
    """
    n = fps.count()
    keyed = None
    for i, (group, t) in enumerate(_plan(fps, n, max_distance)):
        value = F.col("fp").bitwiseAND(F.lit(_mask(group)))
        stored = fps.select(F.lit(i).alias("i"), value.alias("k"), "fp", F.lit(True).alias("stored"))
        rows = stored
        if t > 0:
            flips = F.explode(F.array(*(F.lit(m) for m in _flips(group, t) if m)))
            probes = fps.select("fp", value.alias("v"), flips.alias("f"))
            rows = rows.union(probes.select(F.lit(i), F.col("v").bitwiseXOR(F.col("f")), "fp", F.lit(False)))
        keyed = rows if keyed is None else keyed.union(rows)
    sizes = keyed.groupBy("i", "k").agg(F.count("*").alias("n"), F.max("stored").alias("used")).where("n > 1 and used")
    sized = saved(keyed.join(sizes.select("i", "k", "n"), ["i", "k"]), "buckets")
    small = sized.where(F.col("n") <= BUCKET).groupBy("i", "k").agg(
        F.collect_list(F.struct("fp", "stored")).alias("members")).select(F.explode("members").alias("one"), "members")
    one = F.col("one.fp")
    partners = F.filter("members", lambda x: ((x["fp"] > one) | ~x["stored"]) & (x["fp"] != one)
                        & (F.bit_count(x["fp"].bitwiseXOR(one)) <= max_distance))
    edges = small.where("one.stored").select(one.alias("a"), F.explode(partners).alias("two")).select("a", F.col("two.fp").alias("b"))
    half = (max_distance + 1) // 2
    middles = F.explode(F.array(*(F.lit(m) for m in _flips(list(range(BITS)), half))))
    crowded = sized.where(F.col("n") > BUCKET).select("fp").distinct()
    near = crowded.select("fp", middles.alias("f")).groupBy(F.col("fp").bitwiseXOR(F.col("f")).alias("middle")).agg(
        F.collect_set("fp").alias("m")).where(F.size("m") > 1)
    if max_distance % 2 == 0:
        stars = near.select(F.array_min("m").alias("a"), F.explode("m").alias("b"))
    else:
        stars = near.select(F.explode("m").alias("a"), "m").select("a", F.explode("m").alias("b")).where(
            F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return edges.union(stars.where("a <> b"))


def group(docs: DataFrame, id_column: str = "doc_id", column: str = "text", shingle: int = 3,
          max_distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: its id, ``fp`` and ``component_id``, the smallest id its group reaches.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows each keep their row; a null id is never a group's smallest
    unless all are null.  Only fingerprints are compared, once per distinct
    value, so exact copies cost no comparisons however many there are.
    """
    marked = saved(with_fingerprint(docs.select(id_column, column), column, shingle).select(id_column, "fp"), "fingerprints")
    fps = saved(marked.groupBy("fp").agg(F.min(id_column).alias("first")), "distinct-fingerprints")
    roots = components(links(fps.select("fp"), max_distance))
    rooted = fps.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "root", "component_id")
    return marked.join(named, "fp").select(id_column, "fp", "component_id", "root")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", column: str = "text", shingle: int = 3,
                         max_distance: int = 2) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group: that with the smallest id, one of equal ids.

    Of a group without any id, one row stays.
    """
    marked = group(docs, id_column, column, shingle, max_distance)
    kept = marked.where(F.col(id_column) == F.col("component_id")).groupBy(id_column).agg(F.count("*").alias("copies_"))
    kept = saved(kept, "kept-ids")
    once = docs.join(kept.where("copies_ = 1").select(id_column).hint("merge"), id_column, "left_semi")
    repeated = docs.join(kept.where("copies_ > 1").select(id_column).hint("merge"), id_column, "left_semi").dropDuplicates([id_column])
    own, root = free_name(docs, "fp"), free_name(docs, "root")
    groups = marked.where("component_id is null").select(F.col("fp").alias(own), F.col("root").alias(root)).distinct()
    nameless = with_fingerprint(docs.where(F.col(id_column).isNull()), column, shingle, own).join(groups, own).dropDuplicates([root])
    return once.union(repeated.select(docs.columns)).union(nameless.select(docs.columns))
