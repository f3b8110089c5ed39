"""Physical plans keep the shapes the jobs are designed around."""

import contextlib
import io

import pytest

from reelrank.operators import catalog as cat
from reelrank.operators import history as hist
from reelrank.operators import requests as req
from reelrank.sources import tables as tb


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("op", [req.recommend, req.affinity_profile, req.affinity_lookup, req.candidate_scores,
                                req.attribute_contributions, req.recommendation_documents])
def test_request_scoped_operators_never_shuffle(spark, base, op):
    plan = _plan(op(tb.rank_requests(spark, base)))
    assert "Exchange" not in plan


def test_small_prior_is_broadcast(spark, base):
    plan = _plan(req.recommend(tb.rank_requests(spark, base), tb.prior_affinity(spark, base)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_profiles_sum_before_shuffling_and_read_few_columns(spark, base):
    plan = _plan(hist.user_profiles(tb.watch_history(spark, base)))
    assert "partial_sum" in plan
    assert "event_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_picks_move_profiles_and_few_scores(spark, base):
    history, catalog, prior = tb.watch_history(spark, base), tb.movie_catalog(spark, base), tb.prior_affinity(spark, base)
    plan = _plan(cat.top_catalog_picks(history, catalog, prior))
    # Credits are summed before they are dealt by user, and only scored picks are ranked.
    assert "partial_sum" in plan and "REPARTITION_BY_NUM" in plan and "MapInArrow" in plan
    assert "SortMergeJoin" not in plan
