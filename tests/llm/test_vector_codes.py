"""Vector codes against comparing every part with every entry."""

import math

import numpy as np
import pytest

from reelrank.llm import vector_codes


def by_comparing_all(rows, parts, entries, rounds):
    whole = np.floor(np.array([v for _, v in rows], np.float64) * 256).astype(np.int64).reshape(len(rows), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = ((whole[:, :, None] - books[None]) ** 2).sum(3)
        nearest = apart.argmin(2)
        if turn < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    mine = whole[nearest[:, p] == e, p]
                    books[p, e] = mine.sum(0) // len(mine) if len(mine) else books[p, e]
    codes = {i: ("".join(f"{e:02x}" for e in nearest[n]), int(apart.min(2)[n].sum())) for n, (i, _) in enumerate(rows)}
    return codes, books


@pytest.mark.parametrize("width, grain", [(64, 1000), (32, 20), (16, 8)])
def test_equals_comparing_all_entries(spark, width, grain):
    # A coarse grain gives many equal distances and equal entries.
    rng = np.random.default_rng(width)
    good = [(i, (rng.integers(-grain, grain, width) / grain).astype(np.float32).tolist()) for i in range(400)]
    good += [(400 + i, good[i % 3][1]) for i in range(50)]
    bad = [(900, None), (901, []), (902, [None] * width), (903, [math.nan] * width), (904, [math.inf] * width), (-1, None)]
    frame = spark.createDataFrame([(i, v, i % 3 or None, "x") for i, v in good + bad],
                                  "vec_id long, embedding array<float>, label int, code string").repartition(3)
    books = vector_codes.fit(frame)
    codes, entries = by_comparing_all(good, 16, 64, 2)
    assert (books.entries == entries).all()
    coded = vector_codes.with_group_error(vector_codes.encode(frame, books), "label").collect()
    assert {r.vec_id: (r.code_, r.error) for r in coded} == codes and {r.code for r in coded} == {"x"}
    for r in coded:
        assert r.group_error == sum(codes[i][1] for i, _ in good if (i % 3 or None) == r.label)


def test_few_uneven_and_no_vectors(spark):
    frame = spark.createDataFrame([(2, [0.5] * 5), (1, [1e30] + [0.0] * 4), (3, [1.0])], "vec_id long, embedding array<float>")
    coded = vector_codes.encode(frame, vector_codes.fit(frame, parts=2))
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == [(1, "0000", 0), (2, "0101", 0)]
    none = frame.where("false")
    assert vector_codes.encode(none, vector_codes.fit(none)).count() == 0
