"""Operators over the flat viewing history and stored affinity profiles.

A history row is one delivered viewing event.  Its engagement weight is
credited once to every genre element, once to its lead and once to its
director; a user's profile is the sum of those credits per attribute.

Grouping keys always include the attribute, so the one very busy user is
spread over many reducers, and every sum is partially aggregated before the
shuffle (Spark's map-side combine), which shrinks the busiest user's data to
one row per attribute per input partition before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import (
    SCORE_SCALE,
    attribute_list,
    interaction_weight,
    is_non_finite,
    user_key,
)

NON_FINITE_TIME = "non_finite_time"


def _bad_time(history: DataFrame):
    return F.coalesce(is_non_finite(history["watching_time"]), F.lit(False))


def history_quarantine(history: DataFrame) -> DataFrame:
    """(event_id, reason) for each row whose time is NaN or infinite, once per copy."""
    return history.filter(_bad_time(history)).select("event_id", F.lit(NON_FINITE_TIME).alias("reason"))


def kept_history(history: DataFrame) -> DataFrame:
    """Rows that can be weighted: everything except NaN or infinite times.

    NULL or '' users, unknown movies, empty genres, absent people, zero or
    negative times and repeats, and late rows are all kept.
    """
    return history.filter(~_bad_time(history))


def interaction_weights(history: DataFrame) -> DataFrame:
    """(event_id, weight) for every row; NULL weight when the time is not finite."""
    return history.select("event_id", interaction_weight(F.col("watching_repeat"), F.col("watching_time")).alias("weight"))


def history_credits(history: DataFrame, *extra: str) -> DataFrame:
    """(user, attribute, weight, *extra): one row per credit of each kept row.

    NULL users become ''.  Repeated rows and repeated genres credit each time.
    The weight is computed once per event, before its attributes are exploded.
    """
    weighted = kept_history(history).select(
        user_key(F.col("user")).alias("user"),
        *extra,
        interaction_weight(F.col("watching_repeat"), F.col("watching_time")).alias("weight"),
        attribute_list(F.col("genre"), F.col("protagonist"), F.col("director")).alias("attributes"),
    )
    return weighted.select("user", F.explode("attributes").alias("attribute"), "weight", *extra)


def user_profiles(history: DataFrame) -> DataFrame:
    """(user, attribute, affinity): every user's profile from the whole history, no prior."""
    return history_credits(history).groupBy("user", "attribute").agg(F.sum("weight").alias("affinity"))


def prior_rows(prior: DataFrame) -> DataFrame:
    """(user, attribute, weight) of stored profiles; NULL affinity counts 0."""
    return prior.select("user", "attribute", F.coalesce(F.col("affinity"), F.lit(0.0)).alias("weight"))


def profile_refresh(history: DataFrame, prior: DataFrame) -> DataFrame:
    """(user, attribute, affinity): stored profiles plus all kept history, no decay.

    Credits and prior rows are unioned before one aggregation, so the refresh
    is a single shuffle of partially summed rows.
    """
    rows = history_credits(history).unionByName(prior_rows(prior))
    return rows.groupBy("user", "attribute").agg(F.sum("weight").alias("affinity"))


def profile_map(profile: DataFrame) -> DataFrame:
    """(user, profile, attributes): each user's profile as one attribute -> affinity map.

    A map holds one entry per attribute the user has, so its size is bounded
    by the attribute vocabulary however much the user watched.
    """
    return profile.groupBy("user").agg(
        F.map_from_entries(F.collect_list(F.struct("attribute", "affinity"))).alias("profile"),
        F.count(F.lit(1)).cast("int").alias("attributes"),
    )


def top_user_attributes(profile: DataFrame, n: int = 10, scale: int = SCORE_SCALE) -> DataFrame:
    """(user, rank, attribute, affinity): each user's n strongest attributes.

    Ordered by affinity rounded to ``scale`` places descending, then attribute
    in binary order.  Spark plans the rank filter as a per-group limit, so a
    user's rows are never fully sorted beyond the first n.
    """
    w = Window.partitionBy("user").orderBy(F.round("affinity", scale).desc(), F.col("attribute").asc())
    return (
        profile.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("user", F.col("rank").cast("int").alias("rank"), "attribute", "affinity")
    )


def attribute_totals(history: DataFrame) -> DataFrame:
    """(attribute, weight, credits, users) across all users.

    Spark plans the distinct user count in two steps (by attribute and user,
    then by attribute), so a popular attribute is counted from partial counts.
    """
    return history_credits(history).groupBy("attribute").agg(
        F.sum("weight").alias("weight"),
        F.count(F.lit(1)).alias("credits"),
        F.countDistinct("user").alias("users"),
    )


# Relative standard deviation of the distinct-viewer sketch.  0.015 keeps
# nearly every estimate within a few percent at about 6 KB per attribute.
VIEWER_SKETCH_RSD = 0.015


def approx_attribute_viewers(history: DataFrame, rsd: float = VIEWER_SKETCH_RSD) -> DataFrame:
    """(attribute, viewers): estimated distinct users per attribute (HyperLogLog++).

    Sketches merge map-side, so no (attribute, user) pair is ever shuffled.
    """
    return (
        history_credits(history)
        .groupBy("attribute")
        .agg(F.approx_count_distinct("user", rsd).alias("viewers"))
    )


def approx_top_attributes(history: DataFrame, n: int = 20) -> DataFrame:
    """(rank, attribute, weight): the n attributes with the most viewing weight.

    The per-attribute sums are partially aggregated and the top n are taken
    with a per-partition top-k (Spark's TakeOrderedAndProject), so nothing is
    ever fully ranked.
    """
    totals = history_credits(history).groupBy("attribute").agg(F.sum("weight").alias("weight"))
    top = totals.orderBy(F.col("weight").desc(), F.col("attribute").asc()).limit(n)
    w = Window.orderBy(F.col("weight").desc(), F.col("attribute").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "attribute", "weight")


def repeated_history_rows(history: DataFrame) -> DataFrame:
    """(event_id, copies, identical) for every event id delivered more than once.

    First a narrow count per event id finds the repeated ids; only rows with
    those ids are then compared.  ``identical`` holds when the smallest and
    largest whole row agree, with NULL equal to NULL and NaN equal to NaN.
    """
    counts = history.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    rest = [c for c in history.columns if c != "event_id"]
    row = F.struct(*[F.col(c) for c in rest])
    repeated = history.join(counts.select("event_id"), "event_id", "left_semi")
    compared = repeated.groupBy("event_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    return counts.join(compared, "event_id").select(
        "event_id", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")
    )
