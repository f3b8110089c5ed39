"""Approximate queries stay within their stated error against exact answers."""

import pytest

from reelrank.operators import catalog as cat
from reelrank.operators import history as hist
from reelrank.sources import tables as tb


@pytest.fixture(scope="module")
def tables(spark, data_root):
    base = f"{data_root}/sf0.01"
    return tb.watch_history(spark, base), tb.movie_catalog(spark, base), tb.prior_affinity(spark, base)


def test_viewer_estimates_within_bounds(tables):
    history, _, _ = tables
    exact = {r["attribute"]: r["users"] for r in hist.attribute_totals(history).collect()}
    est = {r["attribute"]: r["viewers"] for r in hist.approx_attribute_viewers(history).collect()}
    assert est.keys() == exact.keys()
    def ok(a, tol):
        return abs(est[a] - exact[a]) <= tol * exact[a] or (exact[a] <= 100 and abs(est[a] - exact[a]) <= 5)
    assert all(ok(a, 0.15) for a in exact)
    assert sum(ok(a, 0.05) for a in exact) >= 0.95 * len(exact)


def test_top_attributes_within_bounds(tables):
    history, _, _ = tables
    exact = {r["attribute"]: r["weight"] for r in hist.attribute_totals(history).collect()}
    top = hist.approx_top_attributes(history).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 21))
    twentieth = sorted(exact.values(), reverse=True)[19]
    names = [r["attribute"] for r in top]
    assert len(set(names)) == 20
    for r in top:
        assert exact[r["attribute"]] >= 0.9 * twentieth
        assert r["weight"] == pytest.approx(exact[r["attribute"]], rel=0.01)
    assert all(a in names for a, w in exact.items() if w > 1.1 * twentieth)


def test_score_quantiles_within_rank_bounds(tables):
    history, catalog, prior = tables
    scores = sorted(r["score"] for r in cat.recommend_catalog(history, catalog, prior).select("score").collect())
    n = len(scores)
    got = {r["q"]: r["score"] for r in cat.approx_score_quantiles(cat.recommend_catalog_scores(history, catalog, prior)).collect()}
    assert sorted(got) == [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    import bisect
    for q, s in got.items():
        lo, hi = bisect.bisect_left(scores, s), bisect.bisect_right(scores, s)
        assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n, q
