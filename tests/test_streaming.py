"""Streaming jobs equal their batch forms across micro-batches and restarts.

Input rows are made up for the test.  Each table is fed as several files,
one per micro-batch; the stream is stopped, more files arrive, and it is
restarted from its checkpoint.
"""

import datetime as dt
import os

import pytest

from reelrank import schemas
from reelrank.plans import jobs
from reelrank.sources import request_lines as rl
from reelrank.operators import requests as req

T0 = dt.datetime(2026, 1, 5, 12, 0)


def _history_rows(start, n):
    rows = []
    for i in range(start, start + n):
        user = [None, "", "u1", "u2", "u3"][i % 5]
        time = float("nan") if i % 17 == 0 else float(i % 90) + 0.25
        genre = [["A", "B"], None, ["B", None], ["C"]][i % 4]
        watched = None if i % 11 == 0 else T0 + dt.timedelta(hours=7 * i)
        rows.append((i, user, f"m{i % 7}", time, i % 3, genre, ["p", None, "q"][i % 3], "d" if i % 2 else "", watched, T0))
    return rows


def _write(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def tables(spark, scratch):
    base = os.path.join(scratch, "tables")
    catalog = [(0, "c0", None, None, ["A"], "p", "d"), (1, "c1", None, None, ["B", "C"], "q", "x"), (2, "c2", None, None, [], "p", "d")]
    spark.createDataFrame(catalog, schemas.MOVIE_CATALOG).write.parquet(os.path.join(base, "movie_catalog.parquet"))
    prior = [("u1", "A", 2.0, T0), ("u9", "B", 1.0, T0)]
    spark.createDataFrame(prior, schemas.PRIOR_AFFINITY).write.parquet(os.path.join(base, "prior_affinity.parquet"))
    store = [("user:u1:recommendations", '{"user":"u1","movies":[]}', 1, "old", T0)]
    spark.createDataFrame(store, schemas.STORE_LOG).write.parquet(os.path.join(base, "rec_store_log.parquet"))
    return base


def _feed_history(spark, base, parts):
    folder = os.path.join(base, "watch_history.parquet")
    for start, n in parts:
        _write(spark, _history_rows(start, n), schemas.WATCH_HISTORY, folder)


# Request lines made up for the test: a valid request, a retry that turns it
# invalid, an invalid one, a malformed line and a resent malformed line.
def _line(rid, seq, user, movies=True, time=60):
    movie = '[{"id":"a","genre":["A"],"protagonist":"p","director":"d"}]' if movies else "[]"
    return (f'{{"request_id":"{rid}","seq":{seq},"user":"{user}","data":[{{"watching_time":{time},'
            f'"interactions":{{"genre":["A"]}}}}],"movies":{movie}}}')


LINES = [
    [(1, _line("r1", 10, "u1")), (2, _line("r2", 11, "u2")), (3, "{broken")],
    [(4, _line("r2", 12, "u2", movies=False)), (5, "{broken"), (6, _line("r3", 13, "u3"))],
    [(7, _line("r4", 14, "u1")), (8, _line("r3", 13, "u3"))],
]


def _feed_lines(spark, base, batches):
    folder = os.path.join(base, "request_json.parquet")
    for batch in batches:
        rows = [(i, "inbox", T0, text) for i, text in batch]
        _write(spark, rows, schemas.REQUEST_LINES, folder)


def test_batch_job_writes_status_and_quarantine(spark, tables, scratch):
    _feed_lines(spark, tables, LINES)
    root = os.path.join(scratch, "batch")
    jobs.batch_request_ranking(spark, tables, root)
    status = {r["request_id"]: (r["success"], r["reason"]) for r in spark.read.parquet(root + "/status").collect()}
    assert status == {"r1": (True, None), "r2": (False, "empty_candidates"), "r3": (True, None), "r4": (True, None)}
    assert sorted(r["line_id"] for r in spark.read.parquet(root + "/quarantine").collect()) == [3, 5]
    lines = spark.read.parquet(os.path.join(tables, "request_json.parquet"))
    latest = rl.latest_lines(rl.well_formed_requests(lines))
    assert spark.read.parquet(root + "/ranked").count() == req.rank_candidates(latest).count() == 3


def _forget_last_commit(checkpoint):
    """Drop the newest commit marker of a checkpoint this test made, so a restart replays that batch."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    return int(last)
