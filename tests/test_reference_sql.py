"""Every operator with reference SQL returns what DuckDB computes from that SQL."""

import duckdb
import pytest

from reelrank.operators import reference_sql, reference_sql_names
from reelrank.plans import jobs
from tests.compare import assert_same_rows

TABLES = ["watch_history", "rank_requests", "request_json", "movie_catalog", "prior_affinity", "rec_store_log"]


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/sf0.01/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(name, spark, duck, data_root):
    cursor = duck.execute(reference_sql(name))
    columns = [c[0] for c in cursor.description]
    want = cursor.fetchall()
    got = getattr(jobs, name)(spark, f"{data_root}/sf0.01")
    assert sorted(got.columns) == sorted(columns)
    assert_same_rows(got.select(*columns).collect(), want)
