"""Flat-history profiles and catalog ranking against brute-force Python.

The history, catalog and prior rows are made up for the test and include the
odd cases: NULL and '' users, NaN and infinite times, NULL genres and NULL
genre elements, absent people, zero and negative repeats, repeated rows.
"""

import datetime as dt
import math
from collections import defaultdict

import pytest

from reelrank.operators import catalog as cat
from reelrank.operators import history as hist
from reelrank.operators import weekly as wk
from tests.compare import assert_same_rows

T0 = dt.datetime(2026, 1, 5, 12, 0, tzinfo=dt.timezone.utc)
NAN, INF = float("nan"), float("inf")

HISTORY = [
    # event_id, user, movie_id, time, repeat, genre, protagonist, director, watched_at
    (1, "u1", "m1", 120.0, 2, ["Action", "SciFi"], "Ana", "Dee", T0),
    (2, "u1", "m2", 30.0, None, ["Drama"], "Ana", "Eli", T0 + dt.timedelta(days=8)),
    (3, None, "m3", 60.0, 0, None, None, None, T0),
    (4, "", "m3", 60.0, 1, ["A", None], "p", "", T0 + dt.timedelta(days=15)),
    (5, "u2", None, NAN, 1, ["A"], "p", "d", T0),
    (6, "u2", "m1", -INF, 1, ["A"], "p", "d", T0),
    (7, "u2", "m1", 0.1, 600000, ["A", "A"], "p", "d", None),
    (8, "u2", "m1", 6.0, -2, ["a "], "Dee", "Ana", T0 + dt.timedelta(days=1)),
    (8, "u2", "m1", 6.0, -2, ["a "], "Dee", "Ana", T0 + dt.timedelta(days=1)),
    (9, "u3", "m9", None, None, [], "X", "X", T0 - dt.timedelta(days=3)),
]
HISTORY_SCHEMA = (
    "event_id bigint, user string, movie_id string, watching_time float, watching_repeat int, genre array<string>, "
    "protagonist string, director string, watched_at timestamp"
)
PRIOR = [("u1", "Drama", 1.0), ("u1", "Drama", 2.0), ("u4", "Action", 5.0), ("u2", "p", None), ("", "A", -1.0)]
CATALOG = [
    (0, "c0", ["Action"], "Ana", "Bo"),
    (1, "c1", ["Drama", "A"], "p", "Dee"),
    (2, "c2", [], "p", "d"),
    (3, "c3", ["SciFi", None], "X", "Eli"),
    (4, "c4", ["A"], "", "d"),
    (5, "c0", ["Drama"], "Ana", "Eli"),
    (6, "c6", ["Comedy"], "Zed", "Zed"),
]


def _weight(t, r):
    if t is not None and (math.isnan(t) or math.isinf(t)):
        return None
    r = 1 if r in (None, 0) else r
    t = 0.0 if t is None else float(repr(t)) if isinstance(t, float) else t
    return r * (t / 60)


def _credits():
    out = []
    for e, u, _, t, r, g, p, d, w in HISTORY:
        wt = _weight(t, r)
        if wt is None:
            continue
        for a in [x if x is not None else "" for x in (g or [])] + [p or "", d or ""]:
            out.append((u or "", a, wt, w))
    return out


@pytest.fixture(scope="module")
def frames(spark):
    import numpy as np

    rows = [(e, u, m, None if t is None else float(np.float32(t)), r, g, p, d, w) for e, u, m, t, r, g, p, d, w in HISTORY]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    prior = spark.createDataFrame(PRIOR, "user string, attribute string, affinity double")
    catalog = spark.createDataFrame(CATALOG, "pos bigint, id string, genre array<string>, protagonist string, director string")
    return history, prior, catalog


def _profile(with_prior=True):
    prof = defaultdict(float)
    for u, a, w, _ in _credits():
        prof[(u, a)] += w
    if with_prior:
        for u, a, x in PRIOR:
            prof[(u, a)] += x or 0.0
    return dict(prof)


def test_quarantine_and_weights(frames):
    history, _, _ = frames
    assert sorted(r["event_id"] for r in hist.history_quarantine(history).collect()) == [5, 6]
    weights = {r["event_id"]: r["weight"] for r in hist.interaction_weights(history).collect()}
    assert weights[1] == 4.0 and weights[2] == 0.5 and weights[3] == 1.0
    assert weights[7] == pytest.approx(1000.0, abs=1e-12)
    assert weights[5] is None and weights[6] is None and weights[9] == 0.0


def test_user_profiles_and_refresh(frames):
    history, prior, _ = frames
    got = {(r["user"], r["attribute"]): r["affinity"] for r in hist.user_profiles(history).collect()}
    assert got == pytest.approx(_profile(with_prior=False))
    refreshed = {(r["user"], r["attribute"]): r["affinity"] for r in hist.profile_refresh(history, prior).collect()}
    assert refreshed == pytest.approx(_profile())


def test_profile_map_and_top_attributes(frames):
    history, prior, _ = frames
    refreshed = hist.profile_refresh(history, prior)
    maps = {r["user"]: (dict(r["profile"]), r["attributes"]) for r in hist.profile_map(refreshed).collect()}
    want = _profile()
    for user, (m, n) in maps.items():
        assert m == pytest.approx({a: v for (u, a), v in want.items() if u == user})
        assert n == len(m)
    top = hist.top_user_attributes(refreshed, n=2).filter("user = 'u1'").orderBy("rank").collect()
    assert [(r["attribute"], r["rank"]) for r in top] == [("Ana", 1), ("Action", 2)]


def test_attribute_totals_and_sketches(frames):
    history, _, _ = frames
    credits = _credits()
    totals = {r["attribute"]: r for r in hist.attribute_totals(history).collect()}
    for a in {c[1] for c in credits}:
        mine = [c for c in credits if c[1] == a]
        assert totals[a]["weight"] == pytest.approx(sum(c[2] for c in mine))
        assert totals[a]["credits"] == len(mine)
        assert totals[a]["users"] == len({c[0] for c in mine})
    viewers = {r["attribute"]: r["viewers"] for r in hist.approx_attribute_viewers(history).collect()}
    assert viewers == {a: t["users"] for a, t in totals.items()}
    top = hist.approx_top_attributes(history, n=3).orderBy("rank").collect()
    exact = sorted(((t["weight"], a) for a, t in totals.items()), key=lambda x: (-x[0], x[1]))[:3]
    assert [(r["attribute"], r["rank"]) for r in top] == [(a, i + 1) for i, (_, a) in enumerate(exact)]


def test_repeated_rows(frames, spark):
    history, _, _ = frames
    got = {r["event_id"]: (r["copies"], r["identical"]) for r in hist.repeated_history_rows(history).collect()}
    assert got == {8: (2, True)}
    changed = history.unionByName(history.filter("event_id = 5").withColumn("movie_id", history["movie_id"]))
    got = {r["event_id"]: r["identical"] for r in hist.repeated_history_rows(changed).collect()}
    assert got[5] is True
    differing = history.unionByName(spark.createDataFrame([(1, "u1", "m1", 120.0, 3, ["Action"], "Ana", "Dee", T0)], HISTORY_SCHEMA))
    assert {r["event_id"]: r["identical"] for r in hist.repeated_history_rows(differing).collect()}[1] is False


def _brute_rank(profile, kept, top_n=None):
    out = {}
    for user in {u for u, _ in profile}:
        scored = []
        for pos, mid, g, p, d in kept:
            attrs = [x if x is not None else "" for x in g] + [p, d]
            s = sum(profile.get((user, a), 0.0) for a in attrs)
            scored.append((-round(s, 6) + 0.0, pos, mid, s))
        scored.sort()
        out[user] = [(pos, mid, s) for _, pos, mid, s in scored[: top_n or len(scored)]]
    return out


def test_catalog_quarantine(frames):
    _, _, catalog = frames
    assert sorted(r["pos"] for r in cat.catalog_quarantine(catalog).collect()) == [2, 4]


def test_recommend_catalog_matches_brute_force(frames):
    history, prior, catalog = frames
    kept = [c for c in CATALOG if c[2] and c[3] and c[4]]
    ranked_users = {u or "" for e, u, _, t, r, *_ in HISTORY if _weight(t, r) is not None}
    profile = {k: v for k, v in _profile().items()}
    want = {u: rows for u, rows in _brute_rank(profile, kept).items() if u in ranked_users}
    got = defaultdict(list)
    for r in cat.recommend_catalog(history, catalog, prior).orderBy("user", "rank").collect():
        got[r["user"]].append((r["pos"], r["movie_id"], r["score"]))
    assert set(got) == set(want)
    for u in want:
        assert [x[:2] for x in got[u]] == [x[:2] for x in want[u]], u
        assert [x[2] for x in got[u]] == pytest.approx([x[2] for x in want[u]]), u
    top = cat.top_catalog_picks(history, catalog, prior, n=2).collect()
    assert sorted((r["user"], r["rank"], r["pos"]) for r in top) == sorted(
        (u, i + 1, rows[i][0]) for u, rows in want.items() for i in range(2)
    )


def test_coverage_and_quantiles(frames):
    history, prior, catalog = frames
    picks = cat.top_catalog_picks(history, catalog, prior, n=2).collect()
    coverage = {r["pos"]: r["users"] for r in cat.catalog_top10_coverage(history, catalog, prior, n=2).collect()}
    assert set(coverage) == {0, 1, 3, 5, 6}
    for pos, n in coverage.items():
        assert n == sum(1 for r in picks if r["pos"] == pos)
    scores = sorted(r["score"] for r in cat.recommend_catalog(history, catalog, prior).collect())
    q = {r["q"]: r["score"] for r in cat.approx_score_quantiles(cat.recommend_catalog_scores(history, catalog, prior)).collect()}
    assert q[0.5] in scores and q[0.01] == min(scores) and q[0.99] == max(scores)


def test_weekly_fold_ends_at_the_refreshed_profile(frames):
    history, prior, _ = frames
    fold = wk.weekly_profile_fold(history, prior).collect()
    timed = history.filter("watched_at is not null")
    refreshed = {(r["user"], r["attribute"]): r["affinity"] for r in hist.profile_refresh(timed, prior).collect()}
    last = {}
    for r in fold:
        if r["user"] not in last or r["week"] > last[r["user"]]:
            last[r["user"]] = r["week"]
    final = {(r["user"], r["attribute"]): r["affinity"] for r in fold if r["week"] == last[r["user"]]}
    assert final == pytest.approx({k: v for k, v in refreshed.items() if k[0] in last})
    weeks = {(r["user"], r["week"]) for r in fold}
    assert weeks == {("u1", 0), ("u1", 1), ("", 0), ("", 2), ("u2", 0), ("u3", -1)}


def test_weekly_catalog_rankings_use_earlier_weeks_only(frames):
    history, prior, catalog = frames
    got = wk.weekly_catalog_rankings(history, catalog, prior, n=3).collect()
    assert {(r["user"], r["week"]) for r in got} == {("u1", 1), ("", 2)}
    u1 = sorted((r["rank"], r["pos"]) for r in got if r["user"] == "u1")
    # before week 1, u1 has Action/SciFi/Dee 4, Ana 4 and the prior Drama 3
    assert u1[0] == (1, 0)


def test_weekly_catalog_rankings_equal_a_plain_loop(frames):
    history, prior, catalog = frames
    kept = [r for r in history.collect() if r["watched_at"] is not None and not (
        r["watching_time"] is not None and (r["watching_time"] != r["watching_time"] or abs(r["watching_time"]) == float("inf")))]
    weeks = {r["event_id"]: r["week"] for r in history.filter("watched_at is not null").select(
        "event_id", wk.week_of(history["watched_at"]).alias("week")).collect()}
    movies = [m for m in catalog.collect() if m["genre"] and m["protagonist"] and m["director"]]
    want = []
    for user in {r["user"] or "" for r in kept}:
        own = [r for r in kept if (r["user"] or "") == user]
        for week in sorted({weeks[r["event_id"]] for r in own})[1:]:
            profile = {}
            for p in prior.collect():
                if p["user"] == user:
                    profile[p["attribute"]] = profile.get(p["attribute"], 0) + (p["affinity"] or 0)
            for r in own:
                if weeks[r["event_id"]] < week:
                    weight = (r["watching_repeat"] or 1) * (r["watching_time"] or 0) / 60
                    for a in [*(r["genre"] or []), r["protagonist"], r["director"]]:
                        profile[a or ""] = profile.get(a or "", 0) + weight
            scores = [(-round(sum(profile.get(a or "", 0) for a in [*m["genre"], m["protagonist"], m["director"]]), 6), m["pos"], m["id"])
                      for m in movies]
            want += [(user, week, i + 1, pos, movie, -score) for i, (score, pos, movie) in enumerate(sorted(scores)[:3])]
    assert want
    assert_same_rows(wk.weekly_catalog_rankings(history, catalog, prior, n=3).collect(), want)
