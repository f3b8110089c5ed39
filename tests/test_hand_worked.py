"""Hand-worked ranking requests: every scoring, ordering and reject rule.

The requests in data/hand_worked_requests.jsonl are made up for these tests;
the expected values were worked out by hand from the ranking rules.
"""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelrank import schemas
from reelrank.operators import requests as req
from reelrank.operators import store as st

CASES = Path(__file__).with_name("data") / "hand_worked_requests.jsonl"

RANKED = {
    "basic": [("m1", 16.5), ("m2", 5.5), ("m4", 4.5), ("m3", 0.0)],
    "ties": [("c", 1.0), ("b", 1.0), ("z", 0.0), ("a", 0.0)],
    "defaults": [("a", 1.5), ("b", 1.0), ("c", 0.0)],
    "namespace": [("b", 9.0), ("a", 3.0)],
    "duplicates": [("b", 8.0), ("a", 4.0), ("a", 4.0)],
    "empty_key": [("b", 2.0), ("a", 0.0)],
    "negative": [("b", 0.0), ("a", -2.0)],
    "exact_match": [("c", 1.0), ("a", 0.0), ("b", 0.0)],
    "prior": [("b", 11.0), ("a", 3.0)],
    "no_user": [("a", 1.0)],
    "near_tie": [("b", 0.3), ("a", 0.3)],
    "float32": [("a", 1000.0)],
    "write_1": [("a", 10.0), ("b", 0.0)],
    "write_2": [("b", 1.0), ("a", 0.0)],
}

REJECTED = {
    "no_data": "empty_history",
    "no_attrs": "missing_attributes",
    "nan_time": "non_finite_time",
    "inf_time": "non_finite_time",
    "no_movies": "empty_candidates",
    "no_genre": "incomplete_candidate",
    "no_lead": "incomplete_candidate",
    "no_director": "incomplete_candidate",
    "write_3": "empty_candidates",
}


@pytest.fixture(scope="module")
def requests(spark):
    return spark.read.schema(schemas.REQUEST).json(str(CASES)).cache()


@pytest.fixture(scope="module")
def prior(spark):
    return spark.createDataFrame([("u9", "A", 10.0), ("u9", "Z", 3.0)], "user string, attribute string, affinity double")


def _rankings(ranked):
    out = {}
    for r in ranked.orderBy("request_id", "rank").collect():
        out.setdefault(r["request_id"], []).append((r["movie"]["id"], r["score"], r["rank"]))
    return out


def test_rankings_with_prior(requests, prior):
    got = _rankings(req.recommend(requests, prior))
    assert set(got) == set(RANKED)
    for rid, want in RANKED.items():
        assert [m for m, _, _ in got[rid]] == [m for m, _ in want], rid
        assert [s for _, s, _ in got[rid]] == pytest.approx([s for _, s in want], abs=1e-9), rid
        assert [k for _, _, k in got[rid]] == list(range(1, len(want) + 1)), rid


def test_prior_only_changes_its_own_user(requests):
    got = _rankings(req.recommend(requests))
    assert [(m, s) for m, s, _ in got["prior"]] == [("b", 1.0), ("a", 0.0)]
    assert [m for m, _, _ in got["basic"]] == ["m1", "m2", "m4", "m3"]


def test_reject_reasons(requests):
    reasons = {r["request_id"]: r["reason"] for r in req.validate_requests(requests).collect()}
    assert {k: v for k, v in reasons.items() if v is not None} == REJECTED
    status = {r["request_id"]: (r["success"], r["reason"]) for r in req.request_status(requests).collect()}
    assert sum(ok for ok, _ in status.values()) == 14


def test_reject_reason_counts_sum_to_requests(requests):
    counts = {r["outcome"]: r["requests"] for r in req.reject_reason_counts(requests).collect()}
    assert counts["ok"] == 14
    assert counts["non_finite_time"] == 2
    assert counts["incomplete_candidate"] == 3
    assert sum(counts.values()) == 23


def test_profile_of_basic_request(requests):
    got = {r["attribute"]: r["affinity"] for r in req.affinity_profile(requests.filter("request_id = 'basic'")).collect()}
    assert got == pytest.approx({"Action": 4.0, "SciFi": 4.0, "Ana": 4.5, "Dee": 4.0, "Drama": 0.5, "Eli": 0.5})


def test_defaults_and_float_widening(requests):
    rows = {(r["request_id"], r["idx"]): r for r in req.unnest_history(requests).collect()}
    assert rows[("defaults", 0)]["watching_repeat"] == 1
    assert rows[("defaults", 2)]["watching_time"] == 0.0
    assert rows[("float32", 0)]["watching_time"] == 0.1
    assert rows[("empty_key", 0)]["protagonist"] == ""
    assert rows[("empty_key", 0)]["genre"] == []


def test_contributions_and_candidate_slots(requests):
    contrib = req.attribute_contributions(requests.filter("request_id = 'empty_key'")).orderBy("slot").collect()
    assert [(r["slot"], r["attribute"], r["weight"]) for r in contrib] == [(0, "", 1.0), (1, "", 1.0)]
    slots = req.candidate_attributes(requests.filter("request_id = 'duplicates'")).filter("pos = 1").orderBy("slot").collect()
    assert [r["attribute"] for r in slots] == ["A", "A", "p", "d"]


def test_merge_prior_keeps_prior_only_attributes(requests, prior):
    got = {r["attribute"]: r["affinity"] for r in req.merge_prior(requests.filter("request_id = 'prior'"), prior).collect()}
    assert got == pytest.approx({"A": 11.0, "Z": 3.0, "": 2.0})


def test_store_documents_and_upsert(spark, requests):
    writes = st.export_key_value(req.recommendation_documents(requests))
    empty = spark.createDataFrame([], "key string, value string, seq bigint, request_id string")
    store = {r["key"]: r for r in st.latest_recommendations(writes, empty).collect()}
    assert len(store) == 13
    assert store["user:w:recommendations"]["request_id"] == "write_2"
    doc = json.loads(store["user:None:recommendations"]["value"])
    assert doc == {"user": None, "movies": [{"id": "a", "title": "Acción", "genre": ["A"], "protagonist": "p", "director": "d"}]}
    assert [m["id"] for m in json.loads(store["user:w:recommendations"]["value"])["movies"]] == ["b", "a"]


def test_upsert_is_idempotent(spark, requests):
    writes = st.export_key_value(req.recommendation_documents(requests))
    empty = spark.createDataFrame([], "key string, value string, seq bigint, request_id string")
    once = st.latest_recommendations(writes, empty)
    twice = st.latest_recommendations(writes, once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_requests_never_affect_each_other(requests):
    alone = _rankings(req.recommend(requests.filter("request_id = 'write_2'")))
    together = _rankings(req.recommend(requests))
    assert alone["write_2"] == together["write_2"]


def test_requests_to_history_keeps_raw_values(requests):
    rows = {(r["request_id"], r["idx"]): r for r in req.requests_to_history(requests).collect()}
    assert rows[("defaults", 0)]["watching_repeat"] == 0
    assert rows[("defaults", 2)]["watching_time"] is None
    assert rows[("no_attrs", 0)]["genre"] is None
    assert ("no_data", 0) not in rows


def test_ranks_are_a_permutation(requests):
    ranked = req.rank_candidates(requests)
    per = ranked.groupBy("request_id").agg(F.count("*").alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"),
                                           F.countDistinct("rank").alias("d"))
    assert per.filter("lo != 1 or hi != n or d != n").count() == 0
