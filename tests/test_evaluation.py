"""Rankings held against later viewing, compared with plain loops over rows made up for the test."""

import datetime as dt
import random

import pytest

from reelrank import schemas
from reelrank.operators import evaluation as ev
from reelrank.operators import weekly as wk
from tests.compare import assert_same_rows

T0 = dt.datetime(2026, 1, 5)


def _history(spark, rng, n):
    rows = []
    for i in range(n):
        at = None if i % 19 == 0 else T0 + dt.timedelta(hours=rng.randrange(24 * 21))
        time = float("nan") if i % 13 == 0 else 30.0
        rows.append((i, rng.choice([None, "", "u1", "u2"]), rng.choice([None, "m0", "m1", "m2", "m3", "gone"]), time, 1,
                     [rng.choice("ABC")], "p", "d", at, T0))
    rows += rows[:10]  # replayed
    return rows, spark.createDataFrame(rows, schemas.WATCH_HISTORY)


def test_events_find_the_ranking_in_force(spark):
    rng = random.Random(3)
    rows, history = _history(spark, rng, 200)
    values = {'{"movies":[{"id":"m1"},{"id":"m0"},{"id":"m1"}]}': ["m1", "m0", "m1"], "{broken": [], '{"movies":[7,{"id":"m2"}]}': [None, "m2"],
              '{"user":"u1"}': []}
    log = [(f"user:{rng.choice(['None', 'u1'])}:recommendations", rng.choice(list(values)), rng.randrange(6), f"r{i}",
            T0 + dt.timedelta(hours=30 + rng.randrange(24 * 15))) for i in range(25)]
    log += log[:5]
    want = {}
    for event, user, movie, *_, at, _ in rows:
        key = f"user:{user or 'None'}:recommendations"
        before = [w for w in log if w[0] == key and at is not None and w[4] <= at]
        if before:
            _, value, _, request, _ = max(before, key=lambda w: (w[2], w[3]))
            ids = values[value]
            want[event] = (event, key, request, ids.index(movie) + 1 if movie in ids and movie is not None else None)
    got = ev.viewing_attribution(history, spark.createDataFrame(log, schemas.STORE_LOG)).collect()
    assert want and any(w[3] for w in want.values())
    assert_same_rows(got, list(want.values()))


def test_events_are_not_joined_to_find_their_ranking(spark, capsys):
    _, history = _history(spark, random.Random(3), 20)
    ev.rankings_in_force(history, spark.createDataFrame([], schemas.STORE_LOG)).explain("extended")
    plan = capsys.readouterr().out
    assert "Window" in plan and "Join" not in plan


def test_backtest_counts_watched_picks(spark):
    _, history = _history(spark, random.Random(5), 120)
    movies = [(0, "m0", None, None, ["A"], "p", "x"), (1, "m1", None, None, ["B"], "y", "x"), (2, "m2", None, None, ["C"], "p", "d"),
              (3, "m3", None, None, [], "p", "d"), (4, "m1", None, None, ["A", "B"], "p", "d")]
    catalog = spark.createDataFrame(movies, schemas.MOVIE_CATALOG)
    prior = spark.createDataFrame([("u1", "A", 2.0, T0)], schemas.PRIOR_AFFINITY)
    picks, watched = {}, {}
    for r in wk.weekly_catalog_rankings(history, catalog, prior, n=2).collect():
        picks.setdefault((r["week"], r["user"]), {}).setdefault(r["movie_id"], []).append(r["rank"])
    for r in history.collect():
        if r["watched_at"] is not None and r["watching_time"] == r["watching_time"] and r["movie_id"] in ("m0", "m1", "m2"):
            week = (r["watched_at"].replace(tzinfo=None) - T0).days // 7
            watched.setdefault((week, r["user"] or ""), set()).add(r["movie_id"])
    got = {r["week"]: r for r in ev.weekly_ranking_backtest(history, catalog, prior, n=2).collect()}
    assert set(got) == {w for w, u in picks if (w, u) in watched} != set()
    for week, row in got.items():
        users = [k for k in picks if k[0] == week and k in watched]
        hits = [[min(picks[k][m]) for m in watched[k] if m in picks[k]] for k in users]
        assert (row["users"], row["hit_users"]) == (len(users), sum(map(bool, hits)))
        assert row["recall"] == pytest.approx(sum(len(h) / len(watched[k]) for h, k in zip(hits, users)) / len(users))
        assert row["mrr"] == pytest.approx(sum(1 / min(h) for h in hits if h) / len(users))
