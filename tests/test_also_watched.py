"""Movies with common viewers against counting every pair, in one block and in several."""

import math
import random
from itertools import permutations

import pytest

from reelrank.operators.also_watched import also_watched_movies, block_lists

SCHEMA = "user string, movie_id string, watching_time float"


def every_pair(rows, n=10):
    views = {(u, m) for u, m, t in rows if u and m and (t is None or math.isfinite(t))}
    viewers, by_user, both = {}, {}, {}
    for user, movie in views:
        viewers[movie] = viewers.get(movie, 0) + 1
        by_user.setdefault(user, []).append(movie)
    for movies in by_user.values():
        for pair in permutations(movies, 2):
            both[pair] = both.get(pair, 0) + 1
    lists = {}
    for (movie, other), count in both.items():
        lists.setdefault(movie, []).append((-round(count / math.sqrt(viewers[movie] * viewers[other]), 6), other, count))
    return {(m, rank): (other, count, -key) for m, found in lists.items() for rank, (key, other, count) in enumerate(sorted(found)[:n], 1)}


@pytest.mark.parametrize("table_movies", [4096, 60, 7])
def test_equals_every_pair(spark, table_movies):
    rng = random.Random(7)
    rows = [(f"u{rng.randrange(60)}", f"m{int(rng.random() ** 2 * 320)}", 10.0) for _ in range(900)]
    rows += [("busy", f"m{i}", None) for i in range(300)] + rows[:40]
    rows += [(None, "m1", 1.0), ("", "m2", 1.0), ("u1", None, 1.0), ("u1", "", 1.0), ("u2", "only-nan", float("nan")),
             ("alone", "unshared", 1.0), ("u3", "M1", 1.0), ("u3", "m1 ", -math.inf)]
    got = also_watched_movies(spark.createDataFrame(rows, SCHEMA), table_movies=table_movies).collect()
    want = every_pair(rows)
    assert len(got) == len(want)
    for r in got:
        other, count, score = want[r.movie_id, r.rank]
        assert (r.other_id, r.viewers_both) == (other, count) and math.isclose(r.score, score, abs_tol=2e-6)


def test_nobody_watched(spark):
    assert also_watched_movies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rare_movies_do_not_multiply_the_lists_of_others(spark):
    popular = [(f"u{i}", f"m{j}") for i in range(50) for j in range(4)]
    rare = [(f"r{i}", f"rare{i}-{j}") for i in range(40) for j in range(2)]
    lists = block_lists(spark.createDataFrame(popular + rare, "user string, movie_id string"), table_movies=8).collect()
    assert sum(r.a == r.b == 0 for r in lists) == 50
    assert sum(len(r.movies) + len(r.others) for r in lists) <= len(popular) + len(rare)
