"""Ranked lexical search: the documents that best match the words of given items.

A score sums, over the terms that an item and a document share, the term's
weight, which falls with the number of documents that hold it, times an impact,
which grows with the term's occurrences and falls with the document's length.
All but the logarithm is whole-number arithmetic, so every order of adding
gives the same score.

Every task indexes its own documents, a bounded number at a time.  A term's
posting list is clustered into blocks of similar documents, and a block keeps,
per term, the greatest impact among its documents.  That summary bounds the
score of each of them, so a block is passed over only when its bound is below
the lowest score that still counts; results are exact.  Lists are taken in
order of what they can add, and a list's bounds leave out the terms taken
before, since a document with one of those has been scored already.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import saved

# Documents indexed at once by a task, and aimed at per block of a posting list.
SHARD_DOCS = 16_384
BLOCK_DOCS = 32
# Items whose terms are held in memory at once; more are searched in several turns.
ITEMS_AT_ONCE = 5_000
SKETCH = 32

# Terms are runs of ASCII letters and digits and of everything beyond ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


def term_weight(n_docs: int, holders: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))


class Shard:
    """An index over some documents, given by their terms, counts and length norms."""

    def __init__(self, ids: pa.Array, sizes: np.ndarray, term: np.ndarray, count: np.ndarray, norm: np.ndarray, n_terms: int):
        self.ids, self.term = ids, term
        doc = np.repeat(np.arange(len(ids)), sizes)
        self.impact = 1_000_000_000 * count // (1000 * count + 8 * norm[doc])
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        by_term = np.argsort(term, kind="stable")
        self.holders = doc[by_term]
        self.list_at = np.searchsorted(term[by_term], np.arange(n_terms + 1))
        self.greatest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.greatest, term, self.impact)
        self.by_id = np.empty(len(ids), np.int64)
        self.by_id[pa.compute.sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
        signs = np.random.default_rng(0).choice(np.array([-1, 1], np.float32), (n_terms, SKETCH))
        self.sketch = np.zeros((len(ids), SKETCH), np.float32)
        for i in range(SKETCH):
            self.sketch[:, i] = np.bincount(doc, signs[term, i] * self.impact, len(ids))
        self.sketch /= np.linalg.norm(self.sketch, axis=1, keepdims=True) + 1e-9
        self.blocked: dict[int, tuple] = {}

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the documents' entries one document after another, and where each document starts."""
        sizes = self.first[docs + 1] - self.first[docs]
        start = np.cumsum(sizes) - sizes
        return np.repeat(self.first[docs] - start, sizes) + np.arange(sizes.sum()), start

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        at, start = self.entries(docs)
        return np.add.reduceat(weights[self.term[at]] * self.impact[at], start)

    def blocks(self, term: int) -> tuple:
        """A term's documents by block, where blocks start, and the blocks' summaries (start, term, greatest impact)."""
        if term not in self.blocked:
            docs = self.holders[self.list_at[term]:self.list_at[term + 1]]
            if len(docs) > BLOCK_DOCS:
                centres = self.sketch[docs[::BLOCK_DOCS]]
                block = np.concatenate([(self.sketch[part] @ centres.T).argmax(1)
                                        for part in np.array_split(docs, len(docs) // 1024 + 1)])
            else:
                block = np.zeros(len(docs), np.int64)
            order = np.argsort(block, kind="stable")
            docs, block = docs[order], np.unique(block[order], return_inverse=True)[1]
            at, _ = self.entries(docs)
            key = np.repeat(block, self.first[docs + 1] - self.first[docs]) * len(self.greatest) + self.term[at]
            order = np.argsort(key, kind="stable")
            key, starts = np.unique(key[order], return_index=True)
            greatest = np.maximum.reduceat(self.impact[at][order], starts)
            n_blocks = block[-1] + 1
            self.blocked[term] = (
                docs, np.searchsorted(block, np.arange(n_blocks + 1)),
                np.searchsorted(key, np.arange(n_blocks) * len(self.greatest)), key % len(self.greatest), greatest)
        return self.blocked[term]

    def search(self, wanted: np.ndarray, weights: np.ndarray, best: list[tuple], k: int) -> list[tuple]:
        """``best`` (score, id), at most ``k``, after this shard's documents; ``weights`` holds each wanted term's weight."""
        wanted = wanted[(self.greatest[wanted] > 0) & (weights[wanted] > 0)]
        gain = weights[wanted] * self.greatest[wanted]
        order = np.argsort(-gain, kind="stable")
        wanted, ahead = wanted[order], gain[order][::-1].cumsum()[::-1]
        left, mine = np.zeros_like(weights), np.zeros_like(weights)
        left[wanted] = mine[wanted] = weights[wanted]
        seen = np.zeros(len(self.ids), bool)
        least = best[-1][0] if len(best) == k else 1
        for term, reachable in zip(wanted, ahead):
            if reachable < least:
                break
            docs, block_at, summary_at, summary_term, greatest = self.blocks(term)
            bounds = np.add.reduceat(left[summary_term] * greatest, summary_at)
            left[term] = 0
            todo = np.argsort(-bounds, kind="stable")
            while len(todo := todo[bounds[todo] >= least]):
                now, todo = todo[:16], todo[16:]
                found = np.concatenate([docs[block_at[b]:block_at[b + 1]] for b in now])
                found = found[~seen[found]]
                if not len(found):
                    continue
                seen[found] = True
                scores = self.scores(found, mine)
                top = np.lexsort((self.by_id[found], -scores))[:k]
                new = [(int(scores[i]), self.ids[int(found[i])].as_py()) for i in top if scores[i] >= least]
                best = sorted(best + new, key=_place)[:k]
                least = best[-1][0] if len(best) == k else 1
        return best


def _place(hit: tuple) -> tuple:
    """Sort key: highest score first, then smallest id, null ids before others."""
    return -hit[0], hit[1] is not None, hit[1]


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, counts) of every document with a term; only the vocabulary's terms are listed."""
    numbers = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_terms long, terms array<int>, counts array<int>"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value.get
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                counts = Counter(map(number, words))
                counts.pop(None, None)
                lengths.append(len(words))
                found.append(counts)
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "n_terms": pa.array(lengths, pa.int64()),
                "terms": pa.array([list(c) for c in found], pa.list_(pa.int32())),
                "counts": pa.array([list(c.values()) for c in found], pa.list_(pa.int32())),
            })

    return docs.select("doc_id", "text").mapInArrow(run, schema).where("n_terms > 0")


def _search_some(docs: DataFrame, items: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """(item, doc_id, score): each task's ``k`` best documents for each numbered item."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for _, words in items for t in words}))}
    vectors = saved(_vectors(docs, vocabulary), "term-vectors")
    n_docs, total = vectors.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = dict(vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weights = np.array([term_weight(n_docs, holders.get(i, 0)) for i in range(len(vocabulary))], np.int64)
    wanted = [(item, np.array([vocabulary[t] for t in set(words)])) for item, words in items if words]
    shared = docs.sparkSession.sparkContext.broadcast((weights, wanted))
    id_type = docs.schema["doc_id"].dataType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = shared.value
        best: dict[int, list[tuple]] = {item: [] for item, _ in wanted}
        arrow_id = None
        for table in _tables(batches, SHARD_DOCS):
            ids, lengths, found, counts = (c.combine_chunks() for c in table.columns)
            arrow_id = ids.type
            norm = np.array([10 + 90 * n * n_docs // total for n in lengths.to_pylist()], np.int64)
            shard = Shard(ids, np.diff(found.offsets.to_numpy()), found.flatten().to_numpy(),
                          counts.flatten().to_numpy().astype(np.int64), norm, len(weights))
            for item, mine in wanted:
                best[item] = shard.search(mine, weights, best[item], k)
        rows = [(item, doc, score) for item, hits in best.items() for score, doc in hits]
        if rows:
            item, doc, score = zip(*rows)
            yield pa.record_batch({"item": pa.array(item, pa.int64()), "doc_id": pa.array(doc, arrow_id),
                                   "score": pa.array(score, pa.int64())})

    return vectors.where(F.size("terms") > 0).mapInArrow(run, f"item long, doc_id {id_type.simpleString()}, score long")


def _tables(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches joined to tables of about ``rows`` rows."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def top_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` highest-scoring rows of ``docs`` (doc_id, text) for each item.

    ``items`` (item_id, text) are searched in turns of a bounded number, so any
    number of them can be given; repeated rows of it count once, and rows that
    share an id but not a text are ranked each on its own.  Only scores above 0
    count; equal scores go by ascending doc_id, null ids first, and each row of
    a repeated id has its own place.  A null or empty text has no terms: as an
    item it finds nothing, as a document it is never found.  Other columns are
    ignored.
    """
    asked = saved(items.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id()), "items")
    turns = max(1, -(-asked.count() // ITEMS_AT_ONCE))
    found = None
    for turn in range(turns):
        some = asked.where(F.pmod(F.xxhash64("item"), F.lit(turns)) == turn).select("item", "text")
        hits = _search_some(docs, [(item, terms(text)) for item, text in some.collect()], k)
        found = hits if found is None else found.unionByName(hits)
    in_order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
