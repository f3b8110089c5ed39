"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in stretches of 64, forwards and
backwards, and labels every position with a probability for each language; a
text's probabilities are the means over its positions.  It is trained in numpy
by backpropagation through time on labelled texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import held_out, utf8

STRETCH, HIDDEN, BLOCK = 64, 8, 2048


def stretches(text: bytes) -> np.ndarray:
    """The bytes in rows of 64, the last one filled up with zeros."""
    return np.frombuffer(text + bytes(-len(text) % STRETCH), np.uint8).reshape(-1, STRETCH)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class Reader:
    """One direction: a gated recurrent unit whose input weights are a table with a row per byte."""

    def __init__(self, rng: np.random.Generator):
        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        self.gates_in, self.new_in = draw(256, 2 * HIDDEN), draw(256, HIDDEN)
        self.gates, self.new = draw(HIDDEN, 2 * HIDDEN), draw(HIDDEN, HIDDEN)

    def weights(self) -> list[np.ndarray]:
        return [self.gates_in, self.new_in, self.gates, self.new]

    def read(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (step, unit, stretch) after each column of ``x`` (stretch, step)."""
        gates_in, new_in, gates, new_of = (np.ascontiguousarray(w.T) for w in self.weights())
        states = np.empty((x.shape[1], HIDDEN, len(x)), np.float32)
        h = np.zeros((HIDDEN, len(x)), np.float32)
        for t in range(x.shape[1]):
            byte = x[:, t]
            g = gates_in.take(byte, axis=1)
            g += gates @ h
            g = _sigmoid(g)
            stay, reset = g[:HIDDEN], g[HIDDEN:]
            past = new_of @ h
            new = past * reset
            new += new_in.take(byte, axis=1)
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((byte, h.T, stay.T, reset.T, past.T, new.T))
            h = np.subtract(h, new, out=states[t])
            h *= stay
            h += new
        return states

    def learn(self, kept: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Slopes of the weights, given those of the states (step, stretch, unit), backwards through the steps."""
        out = [np.zeros_like(w) for w in self.weights()]
        back = np.zeros(slopes.shape[1:], np.float32)
        for (byte, h, stay, reset, past, new), slope in zip(reversed(kept), slopes[::-1]):
            back = back + slope
            d_new = back * (1 - stay) * (1 - new * new)
            d_gates = np.concatenate([back * (h - new) * stay * (1 - stay), d_new * past * reset * (1 - reset)], axis=1)
            d_past = d_new * reset
            back = back * stay + d_past @ self.new.T + d_gates @ self.gates.T
            seen = np.zeros((256, len(byte)), np.float32)
            seen[byte, np.arange(len(byte))] = 1
            for total, more in zip(out, (seen @ d_gates, seen @ d_new, h.T @ d_gates, h.T @ d_past)):
                total += more
        return out


class Network:
    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.Generator(np.random.PCG64(seed))
        self.languages = languages
        self.ahead, self.behind = Reader(rng), Reader(rng)
        self.out = rng.normal(0, 0.3, (2 * HIDDEN + 1, len(languages))).astype(np.float32)

    def _positions(self, x: np.ndarray, kept: tuple[list, list] | tuple[None, None] = (None, None)):
        """Language probabilities (step, language, stretch), and the states they come from."""
        a = self.ahead.read(x, kept[0])
        b = self.behind.read(x[:, ::-1], kept[1])[::-1]
        p = self.out[:HIDDEN].T @ a
        p += self.out[HIDDEN:-1].T @ b
        p += self.out[-1][:, None]
        p -= p.max(axis=1, keepdims=True)
        np.exp(p, out=p)
        p /= p.sum(axis=1, keepdims=True)
        return p, a, b

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 300, batch: int = 192, seed: int = 4) -> Network:
        """Learn from stretches ``x`` with languages ``y``, every position counting the same."""
        rng = np.random.Generator(np.random.PCG64(seed))
        weights = [*self.ahead.weights(), *self.behind.weights(), self.out]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for r in range(1, rounds + 1):
            some = rng.integers(0, len(x), batch)
            kept: tuple[list, list] = ([], [])
            p, a, b = (v.transpose(0, 2, 1) for v in self._positions(x[some], kept))
            p[:, np.arange(batch), y[some]] -= 1
            p *= (x[some].T != 0)[:, :, None] / np.float32(batch * STRETCH)
            flat = p.reshape(-1, p.shape[2])
            own = np.concatenate([a.reshape(-1, HIDDEN).T @ flat, b.reshape(-1, HIDDEN).T @ flat, flat.sum(axis=0)[None]])
            slopes = [*self.ahead.learn(kept[0], p @ self.out[:HIDDEN].T),
                      *self.behind.learn(kept[1], (p @ self.out[HIDDEN:-1].T)[::-1]), own]
            pace = 0.02 * min(1, 2 * (1 - r / (rounds + 1)))
            for w, g, m, s in zip(weights, slopes, mean, square):  # Adam
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= pace * (m / (1 - 0.9 ** r)) / (np.sqrt(s / (1 - 0.99 ** r)) + 1e-8)
        return self

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """(text, language): means over each text's positions; equal shares for empty texts."""
        rows = [stretches(t) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(r) for r in rows])
        sums = np.zeros((len(texts), len(self.languages)))
        x = np.concatenate(rows) if rows else np.empty((0, STRETCH), np.uint8)
        for lo in range(0, len(x), BLOCK):
            part = x[lo:lo + BLOCK]
            p = self._positions(part)[0]
            per_row = (p * (part.T != 0)[:, None, :]).sum(axis=0)
            for k in range(sums.shape[1]):
                sums[:, k] += np.bincount(owner[lo:lo + BLOCK], per_row[k], len(texts))
        total = sums.sum(axis=1, keepdims=True)
        return np.where(total > 0, sums / np.maximum(total, 1e-9), 1 / max(1, len(self.languages)))


def fit(docs: DataFrame, per_language: int = 400, stretches_each: int = 4000) -> Network | None:
    """Learn from at most ``per_language`` texts of each language, chosen by a hash of their id.

    Only ids outside the held-out third with a text and a language are used;
    of their whole texts, ``stretches_each`` random stretches per language.
    None if there is nothing to learn from.
    """
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0) & F.col("doc_id").isNotNull() & ~held_out())
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = known.select("doc_id", "lang").distinct().withColumn("place", place).where(F.col("place") <= per_language)
    rows = docs.select("doc_id", utf8("text").alias("t")).join(F.broadcast(chosen.drop("place")), "doc_id").orderBy(
        F.xxhash64("doc_id"), "doc_id", "lang", "t").collect()
    languages = sorted({r.lang for r in rows})
    if not languages:
        return None
    rng = np.random.Generator(np.random.PCG64(9))
    x, y = [], []
    for k, lang in enumerate(languages):
        own = np.concatenate([stretches(bytes(r.t)) for r in rows if r.lang == lang])
        x.append(own[rng.permutation(len(own))[:stretches_each]])
        y.append(np.full(len(x[-1]), k))
    # Each language as often as the others.
    x = [part[rng.integers(0, len(part), stretches_each)] for part in x]
    return Network(languages).fit(np.concatenate(x), np.repeat(np.arange(len(x)), stretches_each))


def identify(docs: DataFrame, network: Network | None, column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language, to every row.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a network.
    """
    @F.pandas_udf("lang string, score double")
    def run(texts: pd.Series) -> pd.DataFrame:
        if network is None:
            return pd.DataFrame({"lang": ["und"] * len(texts), "score": 0.0})
        parts = []
        for lo in range(0, len(texts), 512):
            p = network.probabilities([bytes(t) for t in texts[lo:lo + 512]])
            best = p.argmax(axis=1)
            parts.append(pd.DataFrame({"lang": [network.languages[k] for k in best], "score": p.max(axis=1)}))
        return pd.concat(parts) if parts else pd.DataFrame({"lang": pd.Series(dtype=object), "score": pd.Series(dtype=float)})

    letters = F.coalesce(F.col(column).rlike(r"\p{L}"), F.lit(False))
    done = docs.withColumn("found_", run(utf8(column)))
    return done.withColumns({"lang_pred": F.when(letters, F.col("found_.lang")).otherwise("und"),
                             "score": F.when(letters, F.col("found_.score")).otherwise(0.0)}).drop("found_")
