"""Drift between stored rankings against counting over all pairs of movies."""

import itertools
import json
import random

import numpy as np

from reelrank.operators.ranking_drift import count_inversions, store_ranking_drift


def test_inversions_equal_all_pairs():
    rng = random.Random(2)
    lists = [rng.sample(range(n + 5), n) for n in (0, 1, 2, 3, 17, 64, 65)] + [list(range(30)), list(range(30))[::-1]]
    group = np.repeat(np.arange(len(lists)), [len(p) for p in lists])
    got = count_inversions(group, np.array([i for p in lists for i in p]), len(lists))
    assert got.tolist() == [sum(a > b for a, b in itertools.combinations(p, 2)) for p in lists]
    assert count_inversions(np.zeros(0, int), np.zeros(0, int), 2).tolist() == [0, 0]


def test_drift_of_stored_documents(spark):
    rng = random.Random(3)
    rankings = [rng.sample("abcdefghij", rng.randint(0, 10)) for _ in range(12)]
    # A repeated movie and elements without an id, made up for the test, change nothing.
    documents = [json.dumps({"user": "u", "movies": [{"id": m, "title": "t"} for m in r + r[:1]] + [{"id": ""}, {}, 3]}) for r in rankings]
    # Made-up damaged values: none of them ranks any movie.
    rankings += [[], [], []]
    documents += ["{", "[]", '{"movies": 1}']
    rows = [("busy", v, d) for v, d in enumerate(documents, 1)] + [("once", 1, documents[0])]
    got = {(r.key, r.version): tuple(r)[2:] for r in store_ranking_drift(spark.createDataFrame(rows, "key string, version int, value string")).collect()}
    want = {}
    for version, (old, new) in enumerate(zip(rankings, rankings[1:]), 2):
        common = [m for m in new if m in old]
        crossed = sum(old.index(a) > old.index(b) for a, b in itertools.combinations(common, 2))
        want["busy", version] = (len(common), len(new) - len(common), len(old) - len(common), crossed)
    assert got == want
