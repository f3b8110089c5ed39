"""Similar movies against comparing all pairs, with few and many common attributes."""

import math
import random

import pytest

from reelrank.operators.similar_movies import catalog_similar_movies

SCHEMA = "pos bigint, id string, url string, title string, genre array<string>, protagonist string, director string"


def all_pairs(movies, n=10):
    kept = {m[0]: (m[1], {a for a in (*m[4], m[5], m[6]) if a}) for m in movies if m[4] and m[5] and m[6]}
    holders = {}
    for _, attributes in kept.values():
        for a in attributes:
            holders[a] = holders.get(a, 0) + 1
    out = {}
    for pos, (movie, mine) in kept.items():
        scores = [(-round(sum(math.log(len(kept) / holders[a]) for a in mine & theirs), 6) + 0.0, other, name)
                  for other, (name, theirs) in kept.items() if other != pos and mine & theirs]
        for rank, (key, other, name) in enumerate(sorted(scores, key=lambda s: s[:2])[:n], 1):
            out[pos, rank] = (movie, other, name, -key)
    return out


@pytest.mark.parametrize("common_from", [0, 3, 20, 1000])
def test_equals_all_pairs(spark, common_from):
    rng = random.Random(common_from)
    genres, people = ["Drama", "drama", "Comedy", "War", "Noir", "", None], [f"p{i}" for i in range(40)]
    movies = [(pos, f"m{pos % 90}", None, None, rng.choices(genres, weights=[60, 5, 20, 5, 5, 3, 2], k=rng.randint(1, 3)),
               rng.choice(people), rng.choice(people[:15])) for pos in range(100)]
    # Every movie has "All", which then weighs nothing but still makes movies similar.
    movies = [(*m[:4], [*m[4], "All", "All"], *m[5:]) for m in movies]
    movies += [(200, "gone", None, None, [], "p1", "p2"), (201, "gone", None, None, ["Drama"], "", "p2"), (202, "gone", None, None, None, "p1", None)]
    got = catalog_similar_movies(spark.createDataFrame(movies, SCHEMA), common_from=common_from).collect()
    want = all_pairs(movies)
    assert len(got) == len(want)
    for r in got:
        movie, other, name, score = want[r.pos, r.rank]
        assert (r.movie_id, r.similar_pos, r.similar_id) == (movie, other, name) and math.isclose(r.score, score, abs_tol=2e-6)


def test_no_usable_movie(spark):
    assert catalog_similar_movies(spark.createDataFrame([(1, "a", None, None, [], "p", "d")], SCHEMA)).count() == 0
