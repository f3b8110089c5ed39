"""Packing token sequences into context windows of several lengths.

A text's tokens are cut into pieces that fill whole windows of the longest
length first; the rest is routed to the shortest tier that holds it.  Each tier
packs its pieces into windows of its own length, and what a window still lacks
is filled with pieces, cut to fit, from the shorter tiers.  Windows are dealt
to step groups so that each group has a like number of tokens.

A task packs what it has read, so tokens are never shuffled or gathered; its
open windows hold fewer tokens than the longest length per tier.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIERS = (2048, 1024, 512, 256)
STEP_TOKENS = 1 << 19
# The split pattern that belongs to the byte-level vocabulary, and its end-of-text token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "tier int, step_group long")


def byte_encoder(ranks: bytes):
    """A function from text to token ids, from the content of a ``.tiktoken`` file of ranks.

    The same ids as the tokenizer of the same vocabulary in JSON form gives
    without added special tokens, several times faster.
    """
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens=SPECIAL)

    def encode(text: str) -> np.ndarray:
        special = set(SPECIAL) if any(s in text for s in SPECIAL) else set()
        return encoding.encode_to_numpy(text, allowed_special=special, disallowed_special=())

    return encode


class Packer:
    """Packs pieces as they come; ``take`` and ``close`` return finished pieces as rows."""

    def __init__(self, tiers: tuple[int, ...] = TIERS, first_sequence: int = 0, step_tokens: int = STEP_TOKENS):
        self.tiers, self.next, self.step_tokens, self.tokens = tiers, first_sequence, step_tokens, 0
        self.first = first_sequence
        self.open: dict[int, list[tuple]] = {t: [] for t in tiers}  # (doc, start, ids, doc_tokens)
        self.held = dict.fromkeys(tiers, 0)

    def take(self, doc, ids: np.ndarray) -> list[tuple]:
        out, longest, n = [], self.tiers[0], len(ids)
        whole = n - n % longest
        for start in range(0, whole, longest):
            out += self._close([(doc, start, ids[start:start + longest], n)], longest)
        if n > whole:
            rest = n - whole
            tier = min(t for t in self.tiers if t >= rest)
            self.open[tier].append((doc, whole, ids[whole:], n))
            self.held[tier] += rest
            while self.held[tier] >= tier:
                out += self._close(self._cut(tier, tier), tier)
        return out

    def _cut(self, tier: int, size: int) -> list[tuple]:
        """Take ``size`` tokens from a tier's open pieces, cutting the last one if needed."""
        taken, pieces = [], self.open[tier]
        self.held[tier] -= size
        while size:
            doc, start, ids, n = pieces.pop(0)
            taken.append((doc, start, ids[:size], n))
            if len(ids) > size:
                pieces.insert(0, (doc, start + size, ids[size:], n))
            size -= min(size, len(ids))
        return taken

    def _close(self, pieces: list[tuple], tier: int) -> list[tuple]:
        rows, offset = [], 0
        for doc, start, ids, n in pieces:
            crc = zlib.crc32(ids.astype("<u4").tobytes())
            rows.append((doc, start, len(ids), crc, n, self.next, offset, tier, self.first + self.tokens // self.step_tokens))
            offset += len(ids)
        self.next += 1
        self.tokens += tier
        return rows

    def close(self) -> list[tuple]:
        """Pack what is still open: long windows first, their gaps filled from the shorter tiers."""
        out = []
        for i, tier in enumerate(self.tiers):
            if not self.held[tier]:
                continue
            pieces, size = self._cut(tier, self.held[tier]), 0
            size = sum(len(p[2]) for p in pieces)
            for shorter in self.tiers[i + 1:]:
                more = min(tier - size, self.held[shorter])
                if more:
                    pieces += self._cut(shorter, more)
                    size += more
            out += self._close(pieces, tier)
        return out


def pack(docs: DataFrame, ranks_file: str, end: int = 1, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text), null text counting as empty; one row per piece.

    ``ids_crc32`` is over the piece's ids as little-endian 32-bit numbers;
    ``doc_tokens`` counts the text's ids with ``end``, which closes each text.
    ``sequence_id`` names the window (its first 24 bits the task that filled
    it), ``offset`` the piece's place there, ``tier`` the window's length.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_content(docs, ranks_file))

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_encoder(ranks.value)
        packer = Packer(tiers, TaskContext.get().partitionId() << 39)
        names = [c.split()[0] for c in SCHEMA.split(", ")]

        def table(rows: list[tuple]) -> pd.DataFrame:
            frame = pd.DataFrame(rows, columns=names)
            return frame.astype({"doc_id": "Int64"})

        for frame in frames:
            rows: list[tuple] = []
            for doc, text in zip(frame.doc_id, frame.text):
                ids = encode(text) if text else np.empty(0, np.uint32)
                rows += packer.take(None if pd.isna(doc) else int(doc), np.append(ids, np.uint32(end)))
            yield table(rows)
        yield table(packer.close())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, SCHEMA)


def _content(docs: DataFrame, path: str) -> bytes:
    """A vocabulary file's bytes, read where the driver runs or, for a URI, by Spark."""
    if "://" in path:
        return bytes(docs.sparkSession.read.format("binaryFile").load(path).first().content)
    with open(os.path.expanduser(path), "rb") as f:
        return f.read()
