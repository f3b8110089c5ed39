"""Ranking the shared movie catalog against stored profiles.

Every user with viewing history is scored against every usable catalog movie
(``catalog_scores``).  For a top-k, only the best movies of each block of the
catalog leave the scoring tasks, so the ranking that follows moves few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import SCORE_SCALE
from reelrank.operators import history as hist
from reelrank.operators.catalog_scores import ranked_scores, scores

INCOMPLETE_CANDIDATE = "incomplete_candidate"


def _incomplete(c: DataFrame) -> Column:
    return (
        c["genre"].isNull()
        | (F.coalesce(F.size(c["genre"]), F.lit(0)) == 0)
        | c["protagonist"].isNull()
        | (c["protagonist"] == "")
        | c["director"].isNull()
        | (c["director"] == "")
    )


def catalog_quarantine(catalog: DataFrame) -> DataFrame:
    """(pos, id, reason) for catalog movies that cannot be scored.

    Missing genres, lead or director make a movie unusable; it is set aside
    on its own so that one bad row never rejects anybody's ranking.
    """
    return catalog.filter(_incomplete(catalog)).select("pos", "id", F.lit(INCOMPLETE_CANDIDATE).alias("reason"))


def kept_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog movies that can be scored."""
    return catalog.filter(~_incomplete(catalog))


def rank_catalog(credits: DataFrame, catalog: DataFrame, top_n: int | None = None, scale: int = SCORE_SCALE) -> DataFrame:
    """(user, step, pos, movie_id, score, rank): every usable catalog movie ranked for every user and step.

    ``credits`` (user, step, attribute, weight) count from their step on; those
    with a NULL step count from the start, and a user with no others is not
    ranked.  A movie's score sums the affinity of each of its genre elements,
    its lead and its director (exact text match, misses 0).  Order is by score
    rounded to ``scale`` places descending, then catalog position.  With
    ``top_n`` only ranks 1..top_n are returned.
    """
    kept = kept_catalog(catalog)
    return ranked_scores(credits, kept, top_n, scale).join(kept.select("pos", F.col("id").alias("movie_id")), "pos").select(
        "user", "step", "pos", "movie_id", "score", "rank")


def catalog_credits(history: DataFrame, prior: DataFrame) -> DataFrame:
    """(user, step, attribute, weight): history credits at step 0, stored priors from the start.

    Users who only have a stored prior are thereby left unranked.
    """
    credits = hist.history_credits(history).withColumn("step", F.lit(0))
    stored = hist.prior_rows(prior).withColumn("step", F.lit(None).cast("int"))
    return credits.unionByName(stored)


def recommend_catalog(history: DataFrame, catalog: DataFrame, prior: DataFrame, top_n: int | None = None,
                      scale: int = SCORE_SCALE) -> DataFrame:
    """(user, pos, movie_id, score, rank): the catalog ranked for every user with kept history."""
    return rank_catalog(catalog_credits(history, prior), catalog, top_n, scale).drop("step")


def top_catalog_picks(history: DataFrame, catalog: DataFrame, prior: DataFrame, n: int = 10) -> DataFrame:
    """(user, rank, pos, movie_id, score): each user's n best catalog movies."""
    return recommend_catalog(history, catalog, prior, top_n=n).select("user", "rank", "pos", "movie_id", "score")


def recommend_catalog_scores(history: DataFrame, catalog: DataFrame, prior: DataFrame) -> DataFrame:
    """(user, score) for every row of the catalog ranking, without ranking."""
    return scores(catalog_credits(history, prior), kept_catalog(catalog)).select("user", "score")


def catalog_top10_coverage(history: DataFrame, catalog: DataFrame, prior: DataFrame, n: int = 10) -> DataFrame:
    """(pos, movie_id, users): how many users get each usable movie in their top n."""
    counts = top_catalog_picks(history, catalog, prior, n).groupBy("pos").agg(F.count(F.lit(1)).alias("users"))
    return (
        kept_catalog(catalog)
        .select("pos", F.col("id").alias("movie_id"))
        .join(counts, "pos", "left")
        .select("pos", "movie_id", F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"))
    )


QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_score_quantiles(scores: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """(q, score): approximate quantiles of ranking scores (Greenwald-Khanna sketches).

    Sketches are built per partition and merged, so the scores are never
    sorted or gathered; the rank error is at most about n / accuracy.
    """
    qs = list(quantiles)
    est = scores.agg(F.percentile_approx("score", qs, accuracy).alias("s"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("s").alias("score"))
    return est.select(F.inline(pairs)).select("q", "score")
