"""Estimated audience overlaps stay within the error that the sample size allows."""

import random
from itertools import combinations

from reelrank import schemas
from reelrank.operators.audience import audience_overlap


def test_error_against_exact_counts(spark):
    rng = random.Random(6)
    shares = {"everyone": 1.0, "most": 0.7, "half": 0.5, "some": 0.1, "few": 0.002}
    audiences = {a: {u for u in range(20_000) if rng.random() < share} for a, share in shares.items()}
    rows = [(0, str(u), None, 1.0, 1, [a for a in shares if u in audiences[a]], "lead", "lead", None, None) for u in range(20_000)]
    audiences["lead"] = set(range(20_000))
    history = spark.createDataFrame(rows * 2, schemas.TABLES["watch_history"])
    size = 1_000
    got = {(r.attribute_a, r.attribute_b): r for r in audience_overlap(history, size).collect()}
    assert set(got) == set(combinations(sorted(audiences), 2))
    for (a, b), r in got.items():
        both, either = len(audiences[a] & audiences[b]), len(audiences[a] | audiences[b])
        assert abs(r.viewers_both - both) <= 4 * either / size**0.5
        assert r.viewers_both + r.viewers_either == len(audiences[a]) + len(audiences[b])
