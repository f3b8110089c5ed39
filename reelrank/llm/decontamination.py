"""Benchmark items found inside documents, also where the copy was edited.

Texts are compared by edit distance, which has no hash of its own.  A random
walk over a window of text turns it into Hamming distance: at each step the
walk writes down the byte it stands on and either stays or moves on, as a random
bit for that step and byte says.  Windows that differ by a few edits soon walk
in step again, so their walks agree at most steps.  Sampling some steps gives a
hash that close windows share with good chance, and several walks with several
samples each reach the wanted recall.  Candidates are then aligned with the
whole item, and only a true edit distance below the limit counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import utf8

STEPS = 64  # a walk covers about 32 bytes, less than half of the shortest items
# Few steps a sample and many samples find nearly every copy that is edited up to the limit; fewer steps still would
# bring many times more candidates to align.
WALKS, SAMPLES, SAMPLED = 2, 12, 14
MAX_EDITS = 0.2  # of the item's length
ITEMS_PER_BLOCK = 6_000
FILTER_BITS = 24  # at most

_random = np.random.Generator(np.random.PCG64(11))
MOVES = _random.integers(0, 2, (WALKS, STEPS, 256), dtype=np.int32).astype(np.int64)
CHOSEN = np.stack([np.stack([_random.permutation(STEPS)[:SAMPLED] for _ in range(SAMPLES)]) for _ in range(WALKS)])
# The samples that each step of a walk belongs to.
USED_BY = [[[s for s in range(SAMPLES) if step in CHOSEN[w, s]] for step in range(STEPS)] for w in range(WALKS)]
# What a byte adds to the hashes of the samples that its step belongs to: adding random numbers is enough to mix.
VALUES = _random.integers(0, 1 << 64, (WALKS, STEPS, 256), dtype=np.uint64)
PART = 1 << 13  # windows hashed at once, so that they stay in the cache
# Shorter items may have no window of their own; their exact copies are searched for directly.
SHORT = 64
# Case and the kind of white space do not matter; lengths stay as they are.
PLAIN = bytes(32 if chr(b) in "\t\n\v\f\r" else b for b in range(256)).lower()


def plain(text: bytes) -> bytes:
    return text.translate(PLAIN)


def word_starts(text: np.ndarray) -> np.ndarray:
    """Places of the bytes that follow white space, and of the first byte."""
    space = text == 32
    return np.flatnonzero(~space & np.concatenate([[True], space[:-1]])) if len(text) else np.empty(0, np.int64)


def hashes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes (walk and sample, start) of the windows; ``text`` must go on for STEPS bytes after each start."""
    out = np.zeros((WALKS * SAMPLES, len(starts)), dtype=np.uint64)
    for lo in range(0, len(starts), PART):
        for w in range(WALKS):
            at = starts[lo:lo + PART].copy()
            rows = list(out[w * SAMPLES:(w + 1) * SAMPLES, lo:lo + PART])
            for step in range(STEPS):
                # Nothing is out of bounds; "clip" only saves the search for it.
                byte = text.take(at, mode="clip").astype(np.intp)
                value = VALUES[w, step].take(byte, mode="clip")
                for s in USED_BY[w][step]:
                    rows[s] += value
                at += MOVES[w, step].take(byte, mode="clip")
    return out


def edit_distance(item: bytes, text: bytes) -> tuple[int, int]:
    """The least edit distance of ``item`` to any substring of ``text``, and where the first such substring ends.

    Myers' algorithm: a column of the table of distances is two bit vectors.
    """
    n = len(item)
    where: dict[int, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    up, down, score = full, 0, n
    best, end = n, 0
    for j, c in enumerate(text, 1):
        eq = where.get(c, 0)
        zero = (((eq & up) + up) ^ up) | eq | down
        more, less = down | (full & ~(zero | up)), up & zero
        score += bool(more & top) - bool(less & top)
        more, less = more << 1, less << 1
        up, down = (less | ~(zero | more)) & full, more & zero & full
        if score < best:
            best, end = score, j
    return best, end


def may_be_near(item: bytes, text: bytes, edits: int) -> bool:
    """False only if no substring of ``text`` is within ``edits`` of ``item``: an edit changes at most three of its trigrams."""
    known = {text[i:i + 3] for i in range(len(text) - 2)}
    return sum(item[i:i + 3] in known for i in range(len(item) - 2)) >= len(item) - 2 - 3 * edits


class Finder:
    """Finds a block of items in texts."""

    def __init__(self, items: list[tuple]):
        self.items = [(i, plain(t)) for i, t in items]
        keys, owners = [], []
        for k, (_, t) in enumerate(self.items):
            padded = np.frombuffer(t + bytes(STEPS + 1), np.uint8)
            starts = word_starts(padded[:len(t)])
            starts = starts[starts <= max(0, len(t) - STEPS * 2 // 3)]
            h = hashes(padded, starts)
            keys.append(h.ravel())
            owners.append(np.stack([np.full(h.size, k), np.tile(starts, len(h))]))
        keys = np.concatenate(keys) if keys else np.empty(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.owners = (np.concatenate(owners, axis=1) if owners else np.empty((2, 0), np.int64))[:, order]
        # Two filters on different bits leave few hashes to look up.  They are small for few items, to stay in the cache.
        self.mask = np.uint64((1 << min(FILTER_BITS, (4 * len(keys)).bit_length())) - 1)
        self.seen = np.zeros((2, int(self.mask) + 1), bool)
        for seen, shift in zip(self.seen, (0, 32)):
            seen[self.slots(keys, shift)] = True
        self.short = ahocorasick.Automaton()
        for k, (_, t) in enumerate(self.items):
            if len(t) < SHORT:
                self.short.add_word(t.decode("latin-1"), [*self.short.get(t.decode("latin-1"), []), k])
        self.short.make_automaton()

    def slots(self, keys: np.ndarray, shift: int) -> np.ndarray:
        return (keys >> np.uint64(shift) & self.mask).view(np.int64)

    def candidates(self, text: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
        """(item, where it would start) for every window that shares a hash with a window of an item."""
        out = set()
        for row in hashes(text, starts):
            hit = np.flatnonzero(self.seen[0].take(self.slots(row, 0), mode="clip"))
            hit = hit[self.seen[1].take(self.slots(row[hit], 32))]
            low = np.searchsorted(self.keys, row[hit], "left")
            high = np.searchsorted(self.keys, row[hit], "right")
            for place, a, b in zip(starts[hit[high > low]], low[high > low], high[high > low]):
                out.update(zip(self.owners[0, a:b].tolist(), (place - self.owners[1, a:b]).tolist()))
        return out

    def find(self, texts: list[bytes]) -> Iterator[tuple[int, object, int, int, int]]:
        """(text's number, item id, start, length, distance): the closest place of each item in each text."""
        gap = bytes(STEPS + 1)
        offsets, size = [], 0
        for t in texts:
            offsets.append(size)
            size += len(t) + len(gap)
        joined = b"".join(plain(t) + gap for t in texts)
        text, offsets = np.frombuffer(joined, np.uint8), np.array(offsets)
        found: dict[tuple[int, int], tuple[int, int, int]] = {}
        tried: set[tuple[int, int, int]] = set()
        for lo in range(0, size, 1 << 19):
            starts = word_starts(text[lo:lo + (1 << 19)]) + lo
            starts = starts[(text[starts] != 0) & (starts + STEPS < size)]
            for k, start in sorted(self.candidates(text, starts)):
                item_id, item = self.items[k]
                slack = max(4, int(len(item) * MAX_EDITS))
                doc = int(np.searchsorted(offsets, max(start, 0) + min(len(item), STEPS) // 2, "right")) - 1
                if (doc, k, start // slack) in tried or found.get((doc, k), (1,))[0] == 0:
                    continue
                tried.add((doc, k, start // slack))
                first, last = int(offsets[doc]), int(offsets[doc]) + len(texts[doc])
                a, b = max(first, start - slack), min(last, start + len(item) + slack)
                exact = joined.find(item, a, b)
                if exact >= 0:
                    distance, at, length = 0, exact, len(item)
                else:
                    if not may_be_near(item, joined[a:b], int(MAX_EDITS * len(item))):
                        continue
                    distance, end = edit_distance(item, joined[a:b])
                    if distance > MAX_EDITS * len(item):
                        continue
                    back, length = edit_distance(item[::-1], joined[a:a + end][::-1])
                    at = a + end - length
                if distance < found.get((doc, k), (len(item) + 1,))[0]:
                    found[doc, k] = (distance, at - first, length)
        for end, same in self.short.iter(joined.decode("latin-1")) if len(self.short) else ():
            for k in same:
                length = len(self.items[k][1])
                doc = int(np.searchsorted(offsets, end, "right")) - 1
                if found.get((doc, k), (1,))[0]:
                    found[doc, k] = (0, end + 1 - length - int(offsets[doc]), length)
        for (doc, k), (distance, start, length) in sorted(found.items()):
            yield doc, self.items[k][0], start, length, distance


def find_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(id, item_id, start, length, distance) for every benchmark item that a document holds.

    Offsets are in UTF-8 bytes.  An item counts if it occurs with edits of at
    most a fifth of its length; of several places the closest is given.  Null
    and empty texts hold and are nothing.  Exact copies of any length are found,
    edited ones with high probability from 80 bytes on.  Items are taken in blocks of bounded
    number, each sent to every task once; documents are never shuffled.
    """
    known = items.where("length(text) > 0").select("item_id", utf8("text").alias("t")).distinct()
    blocks = -(-known.count() // ITEMS_PER_BLOCK) or 1
    types = dict(docs.dtypes), dict(items.dtypes)
    schema = f"{id_column} {types[0][id_column]}, item_id {types[1]['item_id']}, start long, length long, distance long"
    names = [c.split()[0] for c in schema.split(", ")]
    texts = docs.where("length(text) > 0").select(id_column, utf8("text").alias("t"))
    result = None
    for k in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item_id", "t"), F.lit(blocks)) == k).collect()
        block = sorted(((r.item_id, bytes(r.t)) for r in rows), key=repr)

        def run(frames: Iterable[pd.DataFrame], block=block) -> Iterator[pd.DataFrame]:
            finder = Finder(block)
            for frame in frames:
                ids = frame[id_column].tolist()
                for lo in range(0, len(frame), 500):
                    found = finder.find([bytes(t) for t in frame.t[lo:lo + 500]])
                    rows = [(None if pd.isna(ids[lo + d]) else ids[lo + d], *rest) for d, *rest in found]
                    yield pd.DataFrame(rows, columns=names).astype(object)

        part = texts.mapInPandas(run, schema)
        result = part if result is None else result.union(part)
    return result


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without those that hold a benchmark item; rows with null ids are judged by nobody and stay."""
    hit = find_items(docs, items, id_column).select(id_column).distinct()
    return docs.join(hit, id_column, "left_anti")
