"""Jobs over the ranking tables stored under one base folder.

Each job takes the session and the folder holding the tables, reads only the
columns it needs, and returns a DataFrame.  Jobs whose purpose is a table
(a refreshed profile, a store version, a ranked catalog) write it as a new
Parquet table in a fresh folder under the session's checkpoint folder, or
under ``out_dir`` when given, and return that table read back; nothing that
was already there is overwritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import also_watched as aw
from reelrank.operators import audience as au
from reelrank.operators import catalog as cat
from reelrank.operators import evaluation as ev
from reelrank.operators import history as hist
from reelrank.operators import pick_reasons as pr
from reelrank.operators import ranking_drift as rd
from reelrank.operators import requests as req
from reelrank.operators import similar_movies as sim
from reelrank.operators import store as st
from reelrank.operators import taste_model as tm
from reelrank.operators import varied_picks as vp
from reelrank.operators import weekly as wk
from reelrank.operators.catalog_scores import n_blocks
from reelrank.operators.versioned_store import VersionedStore
from reelrank.session import new_work_dir
from reelrank.sources import request_lines as rl
from reelrank.sources import tables as tb


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or new_work_dir(spark, name)


def _sub(root: str, leaf: str) -> str:
    return root.rstrip("/") + "/" + leaf


# ---------------------------------------------------------------------------
# Requests


def read_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.read_requests(tb.request_lines(spark, base_dir))


def request_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    return rl.request_retries(tb.request_lines(spark, base_dir))


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return req.validate_requests(tb.rank_requests(spark, base_dir))


def request_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return req.request_status(tb.rank_requests(spark, base_dir))


def reject_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return req.reject_reason_counts(tb.rank_requests(spark, base_dir))


def requests_to_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return req.requests_to_history(tb.rank_requests(spark, base_dir))


def unnest_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return req.unnest_history(tb.rank_requests(spark, base_dir))


def attribute_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    return req.attribute_contributions(tb.rank_requests(spark, base_dir))


def affinity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return req.affinity_profile(tb.rank_requests(spark, base_dir))


def merge_prior(spark: SparkSession, base_dir: str) -> DataFrame:
    return req.merge_prior(tb.rank_requests(spark, base_dir), tb.prior_affinity(spark, base_dir))


def candidate_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return req.candidate_attributes(tb.rank_requests(spark, base_dir))


def affinity_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return req.affinity_lookup(tb.rank_requests(spark, base_dir))


def candidate_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return req.candidate_scores(tb.rank_requests(spark, base_dir))


def rank_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return req.rank_candidates(tb.rank_requests(spark, base_dir))


def recommend(spark: SparkSession, base_dir: str) -> DataFrame:
    return req.recommend(tb.rank_requests(spark, base_dir), tb.prior_affinity(spark, base_dir))


def recommendation_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return req.recommendation_documents(tb.rank_requests(spark, base_dir))


def export_key_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.export_key_value(req.recommendation_documents(tb.rank_requests(spark, base_dir)))


# ---------------------------------------------------------------------------
# Store


def _new_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store writes of the valid requests, ranked with no prior as the service does."""
    return st.export_key_value(req.recommendation_documents(tb.rank_requests(spark, base_dir)))


def latest_recommendations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the requests' rankings into the store; write and return the new version."""
    path = _sub(_out(spark, "store", out_dir), "store")
    st.write_store(st.latest_recommendations(_new_writes(spark, base_dir), tb.store_log(spark, base_dir)), path)
    return spark.read.parquet(path)


def store_compaction(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compact the write log into one row per key, written as a new table."""
    path = _sub(_out(spark, "store_compaction", out_dir), "store")
    st.write_store(st.store_compaction(tb.store_log(spark, base_dir)), path)
    return spark.read.parquet(path)


def store_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.store_changes(_new_writes(spark, base_dir), tb.store_log(spark, base_dir))


def store_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.store_rankings(tb.store_log(spark, base_dir))


def store_key_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accepted write of each store key with the request that made it."""
    return st.store_key_history(_new_writes(spark, base_dir), tb.store_log(spark, base_dir))


def store_ranking_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each write of a store key reorders and replaces the movies of the write before."""
    return rd.store_ranking_drift(store_key_history(spark, base_dir))


def store_weekly_versions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """(week, key, seq, request_id, value, changed): the store after every week of logged writes.

    Each week's writes are applied as one batch to a versioned store under a
    new folder; all versions are read back after the last batch.  A run that
    was stopped goes on from its last finished week when given the same
    ``out_dir``.
    """
    store = VersionedStore(spark, _out(spark, "store_versions", out_dir))
    log = tb.store_log(spark, base_dir)
    week = wk.week_of(F.col("written_at"))
    done, _ = store.newest()
    # One row a week reaches the driver.
    weeks = sorted(r["week"] for r in log.select(week.alias("week")).distinct().collect())
    for w in (w for w in weeks if done is None or w > done):
        start = wk.WEEK_ORIGIN + dt.timedelta(weeks=w)
        written = F.col("written_at")
        store.apply(log.filter((written >= F.lit(start)) & (written < F.lit(start + dt.timedelta(weeks=1)))), w)
    return store.read_all().withColumnRenamed("version", "week").select("week", "key", "seq", "request_id", "value", "changed")


def batch_request_ranking(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read request lines, validate, rank, report and upsert the store.

    Writes, under one new folder: ``quarantine`` (malformed line ids),
    ``requests`` (the newest well-formed line per request id), ``status``
    (success and reason per request id), ``ranked`` (request_id, pos, score,
    rank) and ``store`` (the store after the upsert), which is returned.
    Parsed requests are written once and read back by every later step, so
    the lines are parsed a single time and later steps restart from files.
    """
    root = _out(spark, "batch_request_ranking", out_dir)
    parsed = rl.read_requests(tb.request_lines(spark, base_dir))
    parsed.write.parquet(_sub(root, "parsed"))
    parsed = spark.read.parquet(_sub(root, "parsed"))
    parsed.filter(F.col("malformed")).select("line_id", F.lit("malformed").alias("reason")).write.parquet(_sub(root, "quarantine"))
    rl.latest_lines(parsed.filter(~F.col("malformed")).drop("malformed")).write.parquet(_sub(root, "requests"))
    requests = spark.read.parquet(_sub(root, "requests"))
    req.request_status(requests).write.parquet(_sub(root, "status"))
    req.rank_candidates(requests).write.parquet(_sub(root, "ranked"))
    writes = st.export_key_value(req.recommendation_documents(requests))
    st.write_store(st.latest_recommendations(writes, tb.store_log(spark, base_dir)), _sub(root, "store"))
    return spark.read.parquet(_sub(root, "store"))


# ---------------------------------------------------------------------------
# Flat history and profiles


def history_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.history_quarantine(tb.watch_history(spark, base_dir))


def interaction_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.interaction_weights(tb.watch_history(spark, base_dir))


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.user_profiles(tb.watch_history(spark, base_dir))


def profile_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all history into the stored profiles; write the refreshed table.

    Rows with non-finite times are set aside (written as ``quarantine``); the
    refreshed profile goes to a new ``profiles`` table, never over its input.
    """
    root = _out(spark, "profile_refresh", out_dir)
    history = tb.watch_history(spark, base_dir)
    hist.history_quarantine(history).write.parquet(_sub(root, "quarantine"))
    hist.profile_refresh(history, tb.prior_affinity(spark, base_dir)).write.parquet(_sub(root, "profiles"))
    return spark.read.parquet(_sub(root, "profiles"))


def _refreshed(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.profile_refresh(tb.watch_history(spark, base_dir), tb.prior_affinity(spark, base_dir))


def profile_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.profile_map(_refreshed(spark, base_dir))


def top_user_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.top_user_attributes(_refreshed(spark, base_dir))


def attribute_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.attribute_totals(tb.watch_history(spark, base_dir))


def approx_attribute_viewers(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.approx_attribute_viewers(tb.watch_history(spark, base_dir))


def audience_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated users drawn by both and by either of every two attributes."""
    return au.audience_overlap(tb.watch_history(spark, base_dir))


def approx_top_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.approx_top_attributes(tb.watch_history(spark, base_dir))


def repeated_history_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.repeated_history_rows(tb.watch_history(spark, base_dir))


def weekly_profile_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    return wk.weekly_profile_fold(tb.watch_history(spark, base_dir), tb.prior_affinity(spark, base_dir))


# ---------------------------------------------------------------------------
# Catalog


def catalog_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.catalog_quarantine(tb.movie_catalog(spark, base_dir))


def _catalog_inputs(spark: SparkSession, base_dir: str):
    return tb.watch_history(spark, base_dir), tb.movie_catalog(spark, base_dir), tb.prior_affinity(spark, base_dir)


def recommend_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank the whole catalog for every user with history; write the ranked table.

    Bad history rows and unusable catalog movies are written with their
    reason to ``history_quarantine`` and ``catalog_quarantine``; the ranking
    goes to ``ranked``, clustered by user, and is returned.
    """
    root = _out(spark, "recommend_catalog", out_dir)
    history, catalog, prior = _catalog_inputs(spark, base_dir)
    hist.history_quarantine(history).write.parquet(_sub(root, "history_quarantine"))
    cat.catalog_quarantine(catalog).write.parquet(_sub(root, "catalog_quarantine"))
    cat.recommend_catalog(history, catalog, prior).write.option("compression", "zstd").parquet(_sub(root, "ranked"))
    return spark.read.parquet(_sub(root, "ranked"))


def top_catalog_picks(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.top_catalog_picks(*_catalog_inputs(spark, base_dir))


def because_you_watched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's ten best catalog movies with the watched movie that did most to raise them."""
    history, catalog, prior = _catalog_inputs(spark, base_dir)
    return pr.because_you_watched(cat.top_catalog_picks(history, catalog, prior), history, catalog)


def varied_catalog_picks(spark: SparkSession, base_dir: str, out_dir: str | None = None, first: int = 200) -> DataFrame:
    """(user, rank, pos, movie_id, score, value): ten high-scoring movies per user that differ from each other.

    From a catalog too great to be scored in one go, picks are first made
    among each user's ``first`` best movies and written; users whose picks
    that does not settle are picked for anew, among all.
    """
    history, catalog, prior = _catalog_inputs(spark, base_dir)
    credits = cat.catalog_credits(history, prior)
    if n_blocks(cat.kept_catalog(catalog)) == 1:
        return vp.varied_picks_in_place(credits, catalog)
    path = _sub(_out(spark, "varied_catalog_picks", out_dir), "first")
    vp.varied_picks(cat.rank_catalog(credits, catalog, first), catalog, cut=first).write.parquet(path)
    picks = spark.read.schema(vp.PICKS).parquet(path)
    unsettled = picks.filter(~F.col("settled")).select("user").distinct()
    anew = vp.varied_picks(cat.rank_catalog(credits.join(unsettled, "user", "left_semi"), catalog), catalog)
    return picks.filter("settled").unionByName(anew).drop("settled")


def catalog_top10_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.catalog_top10_coverage(*_catalog_inputs(spark, base_dir))


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.approx_score_quantiles(cat.recommend_catalog_scores(*_catalog_inputs(spark, base_dir)))


def catalog_similar_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten catalog movies most like each movie, by shared attributes."""
    return sim.catalog_similar_movies(tb.movie_catalog(spark, base_dir))


def also_watched_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten movies that each watched movie's viewers most often watched too."""
    return aw.also_watched_movies(tb.watch_history(spark, base_dir))


def taste_model_picks(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten unseen catalog movies per user, by tastes learned from who watched what."""
    catalog = tb.movie_catalog(spark, base_dir)
    path = _sub(_out(spark, "taste_model_picks", out_dir), "viewers")
    tm.viewers(tb.watch_history(spark, base_dir), catalog).write.parquet(path)
    return tm.taste_model_picks(spark.read.schema(tm.VIEWERS).parquet(path), catalog)


def weekly_catalog_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    return wk.weekly_catalog_rankings(*_catalog_inputs(spark, base_dir))


# ---------------------------------------------------------------------------
# Evaluation


def viewing_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each viewing event with the stored ranking its user had then, and the movie's rank in it."""
    return ev.viewing_attribution(tb.watch_history(spark, base_dir), tb.store_log(spark, base_dir))


def weekly_ranking_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per week, how well catalog rankings from earlier viewing foretold what was watched."""
    return ev.weekly_ranking_backtest(*_catalog_inputs(spark, base_dir))
