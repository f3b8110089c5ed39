"""Scores do not depend on how the catalog is cut into blocks or a user's rows into batches."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from reelrank.operators import catalog as cat
from reelrank.operators import catalog_scores as cs
from tests.test_similar_movies import SCHEMA

CREDITS = "user string, step int, attribute string, weight double"


def test_blocks_and_batches_change_nothing(spark, monkeypatch):
    rng = random.Random(8)
    names = [f"a{i}" for i in range(12)] + [""]
    movies = [(100 - pos, f"m{pos}", None, None, rng.choices(names, k=rng.randint(1, 3)), rng.choice(names[:-1]), rng.choice(names[:-1]))
              for pos in range(23)]
    credits = [(f"u{rng.randint(0, 6)}", rng.choice([None, 1, 2, 5]), rng.choice([*names, "other"]), rng.choice([-1.5, 0.25, 1.0, 3.0]))
               for _ in range(120)] + [("prior only", None, "a1", 9.0), ("nothing known", 3, "other", 1.0)]
    want = []
    for user in {c[0] for c in credits}:
        for step in {c[1] for c in credits if c[0] == user} - {None}:
            profile = defaultdict(float)
            for _, since, attribute, weight in (c for c in credits if c[0] == user):
                if since is None or since <= step:
                    profile[attribute] += weight
            scores = sorted((-sum(profile[a] for a in (*m[4], m[5], m[6])), m[0], m[1]) for m in movies)
            want += [(user, step, pos, movie, -score, i + 1) for i, (score, pos, movie) in enumerate(scores)]
    monkeypatch.setattr(cs, "BLOCK_MOVIES", 5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        frames = spark.createDataFrame(credits, CREDITS), spark.createDataFrame(movies, SCHEMA)
        assert sorted(map(tuple, cat.rank_catalog(*frames).collect())) == sorted(want)
        assert sorted(map(tuple, cat.rank_catalog(*frames, top_n=3).collect())) == sorted(r for r in want if r[5] <= 3)
        assert cat.rank_catalog(frames[0], frames[1].limit(0)).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("size", [1, 2, 3, 100])
def test_rows_are_cut_between_users_only(size):
    users = ["", "", "a", "b", "b", "b", "b", "b", "c", "d", "d"]
    whole = pa.record_batch({"user": pa.array(users), "n": pa.array(range(len(users)))})
    tables = list(cs._users(whole[i:i + size] for i in range(0, len(users), size)))
    assert [n for t in tables for n in t["n"].to_pylist()] == list(range(len(users)))
    seen = [set(t["user"].to_pylist()) for t in tables]
    assert sum(map(len, seen)) == len(set(users))


def test_a_small_catalog_is_ranked_without_moving_its_scores(spark):
    credits = spark.createDataFrame([("u", 0, "a", 1.0)], CREDITS)
    movies = spark.createDataFrame([(0, "m", None, None, ["a"], "p", "d")], SCHEMA)
    plan = cat.rank_catalog(credits, movies)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "Window" not in plan


def test_users_without_any_known_attribute_score_zero(spark):
    credits = spark.createDataFrame([("u", 0, "other", 1.0)], CREDITS)
    movies = spark.createDataFrame([(0, "m", None, None, ["a"], "p", "d")], SCHEMA)
    assert [tuple(r) for r in cat.rank_catalog(credits, movies).collect()] == [("u", 0, 0, "m", 0.0, 1)]
