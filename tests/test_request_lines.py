"""Parsing raw request lines: typed values, and every way a line is malformed.

All lines here are made up for the test.
"""

import math

from reelrank.sources import request_lines as rl

GOOD = '{"request_id":"r1","seq":5,"user":"u","data":[{"watching_time":"NaN","interactions":{"genre":["A",null]}}],"movies":[{"id":"m","genre":["A"]}]}'
ESCAPED = '{"request_id":"r2","seq":6,"user":"Jos\\u00e9","data":[{"watching_time":0.1}]}'
RAW = '{"request_id": "r2", "seq": 6, "user": "José", "data": [{"watching_time": 0.1}], "extra": 1}'
BAD = {
    10: '{"request_id":"r3","seq":1',
    11: "",
    12: '[{"request_id":"r3","seq":1}]',
    13: '{"seq":1}',
    14: '{"request_id":"r3","seq":"1"}',
    15: '{"request_id":"r3","seq":1,"user":{"x":1}}',
    16: '{"request_id":"r3","seq":1,"user":5}',
    17: '{"request_id":"r3","seq":1.5}',
    18: '{"request_id":"r3","seq":1} trailing',
    19: '{"request_id":"r3","seq":1,"data":[{"movie_id":7}]}',
    20: '{"request_id":"r3","seq":1,"movies":[{"genre":[1]}]}',
    21: '{"request_id":null,"seq":1}',
    22: '{"request_id":"r3","seq":1,"data":[{"watching_repeat":1.5}]}',
    23: '{"request_id":"r3","seq":1} {"request_id":"r4","seq":2}',
    24: "{'request_id':'r3','seq':1}",
    25: '{"request_id":"r3","seq":1,"data":[{"watching_time":NaN}]}',
    26: '{"request_id":"r3","seq":1} x}',
    27: '{"request_id":"r3","seq":1,"user":5,"seq":1}',
    28: '{"request_id":"r3","seq":1},{"request_id":"r4","seq":2}',
}


def _lines(spark):
    rows = [(1, GOOD), (2, ESCAPED), (3, RAW), (4, ESCAPED)] + sorted(BAD.items())
    return spark.createDataFrame(rows, "line_id bigint, line string")


def test_malformed_lines_are_flagged(spark):
    got = {r["line_id"]: r for r in rl.read_requests(_lines(spark)).collect()}
    assert {k for k, r in got.items() if r["malformed"]} == set(BAD)
    for k in BAD:
        assert got[k]["request_id"] is None and got[k]["data"] is None


def test_values_are_typed_and_decoded(spark):
    got = {r["line_id"]: r for r in rl.read_requests(_lines(spark)).collect()}
    assert math.isnan(got[1]["data"][0]["watching_time"])
    assert got[1]["data"][0]["interactions"]["genre"] == ["A", None]
    assert got[2]["user"] == got[3]["user"] == "José"
    assert got[1]["movies"][0]["protagonist"] is None


def test_retries_compare_parsed_values(spark):
    got = {r["request_id"]: r for r in rl.request_retries(_lines(spark)).collect()}
    assert set(got) == {"r2"}
    assert (got["r2"]["lines"], got["r2"]["first_line"], got["r2"]["last_line"]) == (3, 2, 4)
    assert got["r2"]["same_content"] is True


def test_latest_line_wins(spark):
    lines = spark.createDataFrame([(1, '{"request_id":"x","seq":1,"user":"a"}'), (2, '{"request_id":"x","seq":2,"user":"b"}')],
                                  "line_id bigint, line string")
    latest = rl.latest_lines(rl.well_formed_requests(lines)).collect()
    assert [(r["line_id"], r["seq"], r["user"]) for r in latest] == [(2, 2, "b")]
