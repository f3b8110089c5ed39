"""Toxicity by compression distance.

Three zstandard dictionaries are learned: one from ordinary text, one that also
holds what toxic text uses much more densely, and one with only those parts of
it that ordinary text hardly uses at all.  A text is read in windows of whole
words; each window is compressed with every dictionary, and the bytes that a
toxic one saves beyond the ordinary one are its gain.  A text's score is a
logistic function, fitted on labelled texts, of its largest gain, of the sum of
those that pass a threshold, and of that sum per window, which tells dense use
from a chance one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import held_out, utf8

# Under 64 bytes zstandard stores literals as they are, so a length tells only what was matched.
WINDOW = re.compile(rb"[\s\S]{1,60}(?!\S)|[\s\S]{60}")
WORD = re.compile(rb"[a-z\x80-\xff]{4,40}")
NO_WORD = re.compile(rb"[^a-z\x80-\xff]+")
LEAST_MATCH = 6  # a shorter match finds pieces of telling parts in any text
SEGMENT_BYTES = (6, 7, 8, 10)
COMMON_WORDS, TOXIC_PARTS = 2000, 200
DENSER = 5  # how many times a part's share of the words in ordinary texts
ALONE = 100  # from so many times on, a single use is telling
DENSE = 0.005  # share of a text's words
TELLING = 0.02  # share of the toxic texts
CERTAIN = 5  # standard deviations
LEAST_WORDS = 50  # in shorter texts a single word is no dense use
GAIN = 2
LEAST_WINDOWS = 5
# All dictionaries start and every window ends with this: zstandard gives up on a block that it hardly
# shortens, which would hide a single match, and it does not index the first bytes of a dictionary.
PRIMER = b" =-=-=-=-=-=-=-="


@dataclass(frozen=True)
class Model:
    toxic: bytes
    telling: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def _compressor(content: bytes):
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=15, search_log=4, min_match=LEAST_MATCH, strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=parameters).compress


def _compressors(model: Model):
    return _compressor(model.toxic), _compressor(model.telling), _compressor(model.ordinary)


def _features(text: bytes, toxic, telling, ordinary) -> tuple[float, ...]:
    words = b" " + NO_WORD.sub(b" ", text.lower()).strip()
    sizes = [(len(ordinary(w)), len(toxic(w)), len(telling(w))) for w in (w + PRIMER for w in WINDOW.findall(words))]
    total, sure = (sum(s[0] - s[k] for s in sizes if s[0] - s[k] >= GAIN) for k in (1, 2))
    largest = max((s[0] - s[2] for s in sizes), default=0)
    size = max(len(sizes), LEAST_WINDOWS)
    # The last two weigh how far the sum lies beyond what chance gives a text of this length.
    return (1.0, float(min(max(largest, 0), 8)), math.log1p(sure), math.log1p(10 * total / size),
            total / math.sqrt(size), math.sqrt(size) if total else 0.0)


def _segments(word: bytes) -> set[bytes]:
    """Parts of the word and the spaces around it, so that short words have some too."""
    word = b" " + word + b" "
    return {word[i:i + n] for n in SEGMENT_BYTES for i in range(len(word) - n + 1)}


def _density(texts: list[Counter]) -> Counter:
    """Each segment's share of a text's words, on average over the texts."""
    words: Counter = Counter()
    for text in texts:
        size = max(text.total(), LEAST_WORDS) * len(texts)
        for w, n in text.items():
            words[w] += n / size
    share: Counter = Counter()
    for w, x in words.items():
        for s in _segments(w):
            share[s] += x
    return share


def _dense_texts(texts: list[Counter], wanted: set[bytes]) -> Counter:
    """For each wanted segment, how many texts have it in a share DENSE of their words."""
    held = {w: _segments(w) & wanted for w in set().union(*texts)}
    dense: Counter = Counter()
    for text in texts:
        uses: Counter = Counter()
        for w, n in text.items():
            for s in held[w]:
                uses[s] += n
        least = DENSE * max(text.total(), LEAST_WORDS)
        dense.update(s for s, n in uses.items() if n >= least)
    return dense


def _toxic_parts(toxic: list[Counter], ordinary: list[Counter]) -> dict[bytes, bool]:
    """The parts of words that many toxic texts use densely, and whether ordinary ones hardly use them at all.

    Segments are looked for, not words, because a language that inflects or
    joins its words repeats stems in ever new words.
    """
    often, usual = _density(toxic), _density(ordinary)
    texts = _dense_texts(toxic, {s for s, x in often.items() if x >= DENSER * usual[s]})
    texts = Counter({s: n for s, n in texts.items() if n >= max(5, TELLING * len(toxic))})
    others = _dense_texts(ordinary, set(texts))
    # By how many standard deviations more toxic texts than expected have the part.
    expected = {s: others[s] * len(toxic) / max(1, len(ordinary)) for s in texts}
    beyond = {s: (n - expected[s]) / math.sqrt(expected[s] + 1) for s, n in texts.items()}
    best: list[bytes] = []
    for s in sorted(beyond, key=lambda s: (-beyond[s], -len(s), s)):
        if len(best) < TOXIC_PARTS and beyond[s] >= CERTAIN and not any(s in b or b in s for b in best):
            best.append(s)
    return {s: often[s] >= ALONE * usual[s] for s in best}


def train(examples: list[tuple[bytes, int]], ordinary_weight: float = 1.0) -> Model:
    """Learn both dictionaries on two thirds of (text, toxic 0 or 1), the score's weights on the rest.

    ``ordinary_weight`` says how many ordinary texts each ordinary example stands for, in toxic ones' terms;
    ``fit`` takes the square root of the true figure, as a missed toxic text is worse than a false alarm.
    """
    examples = [(t.lower(), y) for t, y in examples]
    learn = [e for i, e in enumerate(examples) if i % 3]
    words = [Counter(WORD.findall(t)) for t, _ in learn]
    plain = [s for s, (_, y) in zip(words, learn) if not y]
    special = _toxic_parts([s for s, (_, y) in zip(words, learn) if y], plain)
    # Where the shared words match most of a part, the whole one is hardly a gain.
    matched = {s for p in special for s in _segments(p) if s in p}
    common = Counter(w for s in plain for w in s)
    usual = [w for w, _ in sorted(common.items(), key=lambda x: (-x[1], x[0])) if matched.isdisjoint(_segments(w))]
    shared = b" ".join(reversed(usual[:COMMON_WORDS])) + b" "
    # Of equal length, so that all find the shared words at the same places and differ by the toxic parts alone.
    # These come last, because a match costs fewer bytes the nearer it is.
    toxic, telling, ordinary = (PRIMER + shared + b"\1".join([b"", *(p if held(p) else b"\0" * len(p) for p in reversed(special)), b""])
                                for held in (lambda p: True, special.get, lambda p: False))
    compressors = _compressor(toxic), _compressor(telling), _compressor(ordinary)
    x = np.array([_features(t, *compressors) for t, _ in examples] + [(1.0, 0, 0, 0, 0, 0)])
    y = np.array([y for _, y in examples] + [0], dtype=float)
    # Examples that the dictionaries were learned on fit them too well; the others count five times.
    weight = np.array([1.0 if i % 3 else 5.0 for i in range(len(examples))] + [5.0])
    weight *= np.where(y == 1, 1.0, ordinary_weight)
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method, with a small penalty on large weights
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 0.1 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return Model(toxic, telling, ordinary, tuple(map(float, w)))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 2500) -> Model:
    """Learn from at most ``per_class`` labelled texts of each class, chosen by a hash of their id.

    Only ids outside the held-out third are used; rows without a label or text are skipped.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [known.where(F.col("toxic") == y).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(*order).limit(per_class) for y in (0, 1)]
    ids = F.broadcast(chosen[0].union(chosen[1]))  # at most twice per_class rows
    rows = docs.where("text is not null").select("doc_id", utf8("text").alias("t")).join(ids, "doc_id").orderBy(
        *order, "toxic", "t").collect()
    if {r.toxic for r in rows} != {0, 1}:
        return Model(PRIMER, PRIMER, PRIMER, (-5.0, 0.0, 0.0, 0.0, 0.0, 0.0))
    sizes = known.groupBy(F.col("toxic").cast("int").alias("toxic")).agg(F.count("*").alias("n")).collect()
    known_as = {r.toxic: r.n for r in sizes}
    used = Counter(r.toxic for r in rows)
    return train([(bytes(r.t), r.toxic) for r in rows], 
                 math.sqrt(known_as[0] / used[0] / (known_as[1] / used[1])))


def score(docs: DataFrame, model: Model, column: str = "text", into: str = "toxicity") -> DataFrame:
    """Add column ``into`` (0 to 1) to every row; null and empty texts get the score of a text without windows.

    With no labelled texts of both classes to learn from, every score is low.
    """
    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        compressors = _compressors(model)
        w = np.array(model.weights)
        raw = [float(np.dot(w, _features(bytes(t), *compressors))) for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(raw, -30, 30))), dtype=float)

    return docs.withColumn(into, toxicity(utf8(column)))
