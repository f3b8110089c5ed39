"""Varied picks against a plain greedy loop over all candidates."""

from collections import defaultdict

import pytest

from reelrank.operators import catalog as cat
from reelrank.operators import catalog_scores as cs
from reelrank.plans import jobs
from reelrank.sources import tables as tb


@pytest.fixture(scope="module")
def greedy(spark, data_root):
    """Every user's picks by looking at all candidates at every turn."""
    base = f"{data_root}/sf0.001"
    catalog = cat.kept_catalog(tb.movie_catalog(spark, base))
    has = {m.pos: {a for a in (*m.genre, m.protagonist, m.director) if a} for m in catalog.collect()}
    candidates = defaultdict(list)
    ranked = cat.recommend_catalog(tb.watch_history(spark, base), catalog, tb.prior_affinity(spark, base))
    for r in ranked.filter("round(score, 6) > 0").collect():
        candidates[r.user].append((r.pos, r.score))
    picks = {}
    for user, left in candidates.items():
        alike = dict.fromkeys((pos for pos, _ in left), 0.0)
        for rank in range(1, min(10, len(left)) + 1):
            value, pos, score = min((-round(s * (1 - alike[p]), 6), p, s) for p, s in left)
            picks[user, rank] = (pos, score, -value)
            left = [c for c in left if c[0] != pos]
            alike = {p: max(a, len(has[p] & has[pos]) / len(has[p] | has[pos])) for p, a in alike.items()}
    return picks


@pytest.mark.parametrize("first", [12, 200])
@pytest.mark.parametrize("block_movies", [cs.BLOCK_MOVIES, 700])
def test_equals_a_greedy_loop(spark, data_root, greedy, first, block_movies, monkeypatch):
    monkeypatch.setattr(cs, "BLOCK_MOVIES", block_movies)
    rows = jobs.varied_catalog_picks(spark, f"{data_root}/sf0.001", first=first).collect()
    assert len(rows) == len(greedy)
    for r in rows:
        pos, score, value = greedy[r.user, r.rank]
        assert r.pos == pos and r.score == pytest.approx(score) and r.value == pytest.approx(value, abs=1e-6)


def test_only_picks_leave_the_scoring_tasks(spark, data_root):
    plan = jobs.varied_catalog_picks(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "FlatMapGroupsInArrow" not in plan and "Window" not in plan
