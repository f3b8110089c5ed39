"""Week-by-week profiles: each week's profile is the next week's prior.

Weeks are counted from a fixed origin in whole 7-day steps of the event time
(``watched_at``).  Credits are first summed per (user, attribute, week); each
(user, attribute) then carries its short list of weekly gains, bounded by the
number of weeks, and the running profile after each week in which the user
watched something is computed inside that row.  No step groups a user's raw
rows together, so the busiest user is spread over attributes like everyone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import SCORE_SCALE
from reelrank.operators import catalog as cat
from reelrank.operators import history as hist

# Start of week 0 (a Monday, UTC).
WEEK_ORIGIN = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)

_WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def week_of(ts, origin: dt.datetime = WEEK_ORIGIN):
    """Whole weeks between ``origin`` and the timestamp (negative before it)."""
    origin_micros = int(origin.timestamp() * 1_000_000)
    return F.floor((F.unix_micros(ts) - F.lit(origin_micros)) / F.lit(_WEEK_MICROS)).cast("int")


def weekly_profile_fold(history: DataFrame, prior: DataFrame, origin: dt.datetime = WEEK_ORIGIN) -> DataFrame:
    """(user, week, attribute, affinity): each user's profile after every week they watched."""
    timed = history.filter(F.col("watched_at").isNotNull()).withColumn("week", week_of(F.col("watched_at"), origin))
    credits = hist.history_credits(timed, "week")
    gains = credits.groupBy("user", "attribute", "week").agg(F.sum("weight").alias("gain"))
    weeks = gains.select("user", "week").distinct().groupBy("user").agg(F.sort_array(F.collect_list("week")).alias("weeks"))
    series = gains.groupBy("user", "attribute").agg(F.sort_array(F.collect_list(F.struct("week", "gain"))).alias("series"))
    stored = hist.prior_rows(prior).groupBy("user", "attribute").agg(F.sum("weight").alias("prior"))
    per_attr = series.join(stored, ["user", "attribute"], "full_outer").join(weeks, "user")

    start = F.when(F.col("prior").isNotNull(), F.lit(None).cast("int")).otherwise(F.col("series")[0]["week"])
    base = F.coalesce(F.col("prior"), F.lit(0.0))
    gains_col = F.coalesce(F.col("series"), F.array().cast("array<struct<week:int,gain:double>>"))
    steps = F.transform(
        F.filter("weeks", lambda w: start.isNull() | (w >= start)),
        lambda w: F.struct(
            w.alias("week"),
            F.aggregate(
                F.filter(gains_col, lambda g: g["week"] <= w), base, lambda acc, g: acc + g["gain"]
            ).alias("affinity"),
        ),
    )
    return per_attr.select("user", "attribute", F.inline(steps)).select("user", "week", "attribute", "affinity")


def weekly_catalog_rankings(history: DataFrame, catalog: DataFrame, prior: DataFrame, n: int = 10,
                            origin: dt.datetime = WEEK_ORIGIN, scale: int = SCORE_SCALE) -> DataFrame:
    """(user, week, rank, pos, movie_id, score): weekly top n from earlier weeks only.

    For a week in which the user watched something, the profile is the prior
    plus everything watched in the user's earlier weeks; a user's first week
    with data has no earlier viewing and gets no ranking.  What was watched in
    a week first counts in the user's next week with data, so each week's
    credits are scored once and scores add up from week to week.
    """
    timed = history.filter(F.col("watched_at").isNotNull()).withColumn("week", week_of(F.col("watched_at"), origin))
    credits = hist.history_credits(timed, "week")
    gains = credits.groupBy("user", "week", "attribute").agg(F.sum("weight").alias("weight"))
    active = gains.select("user", "week").distinct()
    next_week = active.withColumn("step", F.lead("week").over(Window.partitionBy("user").orderBy("week")))
    used = gains.join(next_week.filter(F.col("step").isNotNull()), ["user", "week"]).drop("week")
    stored = hist.prior_rows(prior).withColumn("step", F.lit(None).cast("int"))
    ranked = cat.rank_catalog(used.unionByName(stored), catalog, n, scale)
    return ranked.select("user", F.col("step").alias("week"), "rank", "pos", "movie_id", "score")
