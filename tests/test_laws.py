"""Laws that tie the operators together, on generated inputs.

Histories and catalogs are generated by hypothesis and made up for the test.
Each property gathers many generated cases into one DataFrame, so Spark runs
once per example batch.
"""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.operators import catalog as cat
from reelrank.operators import history as hist
from reelrank.operators import requests as req

NAMES = st.sampled_from(["A", "B", "a", "A ", "", "Ana", "Bo", "Dee"])
TIMES = st.one_of(st.none(), st.sampled_from([0.0, 0.1, 6.0, 12.0, 18.0, 30.0, 60.0, 120.0, -15.0]))
REPEATS = st.one_of(st.none(), st.sampled_from([0, 1, 2, 3, -2]))
ATTRS = st.fixed_dictionaries({
    "genre": st.lists(st.one_of(st.none(), NAMES), max_size=3),
    "protagonist": st.one_of(st.none(), NAMES),
    "director": st.one_of(st.none(), NAMES),
})
INTERACTION = st.fixed_dictionaries({
    "movie_id": st.just("m"),
    "watching_time": TIMES,
    "watching_repeat": REPEATS,
    "interactions": ATTRS,
})
MOVIE = st.fixed_dictionaries({
    "genre": st.lists(st.one_of(st.none(), NAMES), min_size=1, max_size=3),
    "protagonist": NAMES.filter(bool),
    "director": NAMES.filter(bool),
})

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])


def _interaction_row(x):
    a = x["interactions"]
    return (x["movie_id"], x["watching_time"], x["watching_repeat"], (a["genre"], a["protagonist"], a["director"]))


def _movie_row(i, m):
    return (f"id{i}", None, None, m["genre"], m["protagonist"], m["director"])


@SLOW
@given(cases=st.lists(st.tuples(st.lists(INTERACTION, min_size=1, max_size=4), st.lists(INTERACTION, min_size=1, max_size=4)),
                      min_size=1, max_size=6))
def test_profile_of_a_then_b_equals_b_with_a_as_prior(spark, cases):
    both, later, prior_rows = [], [], []
    for n, (a, b) in enumerate(cases):
        user = f"u{n}"
        both.append((f"r{n}", n, user, [_interaction_row(x) for x in a + b], [("m", None, None, ["A"], "p", "d")]))
        later.append((f"r{n}", n, user, [_interaction_row(x) for x in b], [("m", None, None, ["A"], "p", "d")]))
        prior_rows.append((user, f"r{n}", [_interaction_row(x) for x in a]))
    full = req.affinity_profile(spark.createDataFrame(both, schemas.REQUEST))
    early = req.affinity_profile(spark.createDataFrame(
        [(rid, 0, u, d, [("m", None, None, ["A"], "p", "d")]) for u, rid, d in prior_rows], schemas.REQUEST))
    prior = early.join(spark.createDataFrame([(u, rid) for u, rid, _ in prior_rows], "user string, request_id string"), "request_id")
    folded = req.merge_prior(spark.createDataFrame(later, schemas.REQUEST), prior.select("user", "attribute", "affinity"))
    a = {(r["request_id"], r["attribute"]): r["affinity"] for r in full.collect()}
    b = {(r["request_id"], r["attribute"]): r["affinity"] for r in folded.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-9)


@SLOW
@given(histories=st.lists(st.lists(INTERACTION, min_size=1, max_size=5), min_size=1, max_size=5),
       movies=st.lists(MOVIE, min_size=1, max_size=6))
def test_catalog_ranking_equals_request_ranking(spark, histories, movies):
    history_rows, requests = [], []
    catalog_rows = [(i, f"id{i}", None, None, m["genre"], m["protagonist"], m["director"]) for i, m in enumerate(movies)]
    for n, h in enumerate(histories):
        user = f"u{n}"
        for j, x in enumerate(h):
            a = x["interactions"]
            history_rows.append((n * 100 + j, user, "m", x["watching_time"], x["watching_repeat"], a["genre"],
                                 a["protagonist"], a["director"], None, None))
        requests.append((f"r{n}", n, user, [_interaction_row(x) for x in h], [_movie_row(i, m) for i, m in enumerate(movies)]))
    history = spark.createDataFrame(history_rows, schemas.WATCH_HISTORY)
    catalog = spark.createDataFrame(catalog_rows, schemas.MOVIE_CATALOG)
    prior = spark.createDataFrame([], schemas.PRIOR_AFFINITY)
    by_catalog = {(r["user"], r["rank"]): (r["pos"], r["score"]) for r in cat.recommend_catalog(history, catalog, prior).collect()}
    ranked = req.recommend(spark.createDataFrame(requests, schemas.REQUEST)).select(
        "user", "rank", F.col("pos").cast("long").alias("pos"), "score")
    by_request = {(r["user"], r["rank"]): (r["pos"], r["score"]) for r in ranked.collect()}
    assert by_catalog.keys() == by_request.keys()
    for k in by_catalog:
        assert by_catalog[k][0] == by_request[k][0], k
        assert by_catalog[k][1] == pytest.approx(by_request[k][1], rel=1e-9, abs=1e-9)


@SLOW
@given(history=st.lists(INTERACTION, min_size=1, max_size=6))
def test_user_profiles_equal_request_profiles(spark, history):
    rows = []
    for j, x in enumerate(history):
        a = x["interactions"]
        rows.append((j, None, "m", x["watching_time"], x["watching_repeat"], a["genre"], a["protagonist"], a["director"], None, None))
    flat = {r["attribute"]: r["affinity"] for r in hist.user_profiles(spark.createDataFrame(rows, schemas.WATCH_HISTORY)).collect()}
    request = spark.createDataFrame([("r", 1, None, [_interaction_row(x) for x in history], [("m", None, None, ["A"], "p", "d")])],
                                    schemas.REQUEST)
    nested = {r["attribute"]: r["affinity"] for r in req.affinity_profile(request).collect()}
    assert flat.keys() == nested.keys()
    for k in flat:
        assert flat[k] == pytest.approx(nested[k], rel=1e-9, abs=1e-9)
