"""Hidden tastes are found again in viewing that no attribute explains."""

import random

from reelrank.operators import taste_model

HISTORY = "user string, movie_id string, watching_time float"


def test_picks_follow_hidden_tastes(spark, scratch):
    """Users of four tastes watched half of their taste's thirty movies, and one movie of another taste."""
    rng = random.Random(3)
    catalog = spark.createDataFrame([(i, f"m{i}") for i in range(125)], "pos bigint, id string")
    seen = {f"u{u}": {*rng.sample(range(u % 4, 120, 4), 15), rng.randrange(120)} for u in range(160)}
    rows = [(u, f"m{m}", 1.0) for u, movies in seen.items() for m in movies]
    rows += rows[:50] + [(None, "m1", 1.0), ("", "m1", 1.0), ("u1", None, 1.0), ("elsewhere", "not in the catalog", 1.0),
                         ("nan", "m1", float("nan"))]
    taste_model.viewers(spark.createDataFrame(rows, HISTORY), catalog).write.parquet(scratch + "/viewers")
    users = spark.read.schema(taste_model.VIEWERS).parquet(scratch + "/viewers")
    picks = taste_model.taste_model_picks(users, catalog).collect()
    assert {(p.user, p.rank) for p in picks} == {(u, r) for u in seen for r in range(1, 11)} and len(picks) == 1600
    assert all(p.pos not in seen[p.user] and p.movie_id == f"m{p.pos}" for p in picks)
    assert sum(p.pos % 4 == int(p.user[1:]) % 4 for p in picks) > 0.95 * len(picks)


def test_nobody_watched(spark):
    catalog = spark.createDataFrame([(1, "m")], "pos bigint, id string")
    assert taste_model.taste_model_picks(spark.createDataFrame([], taste_model.VIEWERS), catalog).count() == 0
