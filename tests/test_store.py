"""Store compaction, change reports and read-back, on made-up store writes."""

import datetime as dt
import json

from reelrank.operators import store as st

T0 = dt.datetime(2026, 1, 1)
LOG = [
    ("user:a:recommendations", '{"user":"a","movies":[{"id":"1","title":"One"}]}', 5, "r1", T0),
    ("user:a:recommendations", '{"user": "a", "movies": [{"id": "2"}]}', 7, "r0", T0),
    ("user:a:recommendations", '{"user": "a", "movies": [{"id": "2"}]}', 7, "r0", T0),
    ("user:b:recommendations", '{"user":"b","movies":[]}', 3, "q1", T0),
    ("user:b:recommendations", '{"user":"b","movies":[{"id":"9"}]}', 3, "q2", T0),
    ("user:None:recommendations", '{"user":null,"movies":[{"id":"\\u00e9","title":"Caf\\u00e9"}]}', 1, "n1", T0),
    ("user:c:recommendations", "not json", 1, "c1", T0),
]
SCHEMA = "key string, value string, seq bigint, request_id string, written_at timestamp"


def _log(spark):
    return spark.createDataFrame(LOG, SCHEMA)


def test_compaction_keeps_greatest_seq_then_request_id(spark):
    got = {r["key"]: r["request_id"] for r in st.store_compaction(_log(spark)).collect()}
    assert got == {"user:a:recommendations": "r0", "user:b:recommendations": "q2",
                   "user:None:recommendations": "n1", "user:c:recommendations": "c1"}


def test_compaction_is_stable(spark):
    once = st.store_compaction(_log(spark))
    twice = st.store_compaction(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_changes(spark):
    new = spark.createDataFrame(
        [("user:a:recommendations", "{}", 6, "x"), ("user:b:recommendations", "{}", 4, "y"), ("user:d:recommendations", "{}", 1, "z")],
        "key string, value string, seq bigint, request_id string",
    )
    got = {r["key"]: (r["change"], r["old_request_id"], r["new_request_id"]) for r in st.store_changes(new, _log(spark)).collect()}
    assert got["user:a:recommendations"] == ("kept", "r0", "r0")
    assert got["user:b:recommendations"] == ("replaced", "q2", "y")
    assert got["user:d:recommendations"] == ("added", None, "z")
    assert got["user:c:recommendations"] == ("kept", "c1", "c1")


def test_rankings_read_back(spark):
    got = {(r["key"], r["rank"]): (r["user"], r["movie_id"], r["title"]) for r in st.store_rankings(_log(spark)).collect()}
    assert got == {
        ("user:a:recommendations", 1): ("a", "2", None),
        ("user:b:recommendations", 1): ("b", "9", None),
        ("user:None:recommendations", 1): (None, "é", "Café"),
    }


def test_export_key_and_value(spark):
    docs = spark.createDataFrame(
        [("r", 1, None, [("1", "", "T", ["G", None], "p", "d")])],
        "request_id string, seq bigint, user string, movies array<struct<id:string,url:string,title:string,genre:array<string>,protagonist:string,director:string>>",
    )
    row = st.export_key_value(docs).collect()[0]
    assert row["key"] == "user:None:recommendations"
    assert json.loads(row["value"]) == {"user": None, "movies": [{"id": "1", "title": "T", "genre": ["G", ""], "protagonist": "p", "director": "d"}]}


def test_rankings_of_odd_documents(spark):
    """Made-up values: text that is not one object gives no rows, an odd element only loses its own id."""
    rows = [("a", '{"user":"a","movies":[{"id":"1"},7,{"id":"3"}]}'), ("b", '{"user":"b","movies":[{"id":"1"}]} x'),
            ("c", "{'user':'c','movies':[{'id':'1'}]}"), ("d", '{"user":"d","movies":{"id":"1"}}'), ("e", None), ("f", "[]")]
    log = spark.createDataFrame([(k, v, 1, "r") for k, v in rows], "key string, value string, seq bigint, request_id string")
    got = sorted((r["key"], r["rank"], r["movie_id"]) for r in st.store_rankings(log).collect())
    assert got == [("a", 1, "1"), ("a", 2, None), ("a", 3, "3")]


def test_key_history(spark):
    new = spark.createDataFrame(
        [("k", "{}", 2, "b"), ("k", "{}", 1, "a"), ("m", "{}", 1, "x")], "key string, value string, seq bigint, request_id string")
    log = spark.createDataFrame(
        [("k", "old", 1, "a"), ("k", "old", 1, "a"), ("k", "late", 2, "a")], "key string, value string, seq bigint, request_id string")
    got = sorted(tuple(r) for r in st.store_key_history(new, log).collect())
    assert got == [("k", 1, 1, "a", "old", False), ("k", 2, 2, "a", "late", False), ("k", 3, 2, "b", "{}", True),
                   ("m", 1, 1, "x", "{}", True)]
