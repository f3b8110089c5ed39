"""Why a movie was picked: the watched movie that did most to raise it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import SCORE_SCALE, attribute_list, interaction_weight, order_key, user_key
from reelrank.operators.catalog import kept_catalog
from reelrank.operators.history import kept_history


def because_you_watched(picks: DataFrame, history: DataFrame, catalog: DataFrame, scale: int = SCORE_SCALE) -> DataFrame:
    """(user, rank, pos, movie_id, because_id, credit): each of ``picks`` (user, rank, pos, movie_id) with its reason.

    A score is a sum over viewing events, so it splits into parts by the movie
    watched.  The reason is the watched movie with the greatest part, rounded
    to ``scale`` places, the lesser id among equals.  The picked movie itself,
    events without a movie id and stored priors are never a reason; where no
    other part is above 0, because_id and credit are NULL.

    Viewing is summed per user, movie and attribute list before it meets the
    user's picks, so a very busy user brings about one row per movie watched.
    All that follows stays with the user's rows and moves nothing.
    """
    attributes = attribute_list(F.col("genre"), F.col("protagonist"), F.col("director"))
    watched = (
        kept_history(history.filter(F.col("movie_id") != ""))
        .select(user_key(F.col("user")).alias("user"), F.col("movie_id").alias("because_id"), attributes.alias("credited"),
                interaction_weight(F.col("watching_repeat"), F.col("watching_time")).alias("weight"))
        .groupBy("user", "because_id", "credited")
        .agg(F.sum("weight").alias("weight"))
    )
    pick = ["user", "rank", "pos", "movie_id"]
    slots = kept_catalog(catalog).select("pos", attributes.alias("attributes"))
    lists = picks.select(*pick).join(slots, "pos").groupBy("user").agg(
        F.collect_list(F.struct("rank", "pos", "movie_id", "attributes")).alias("picks"))
    # A left join keeps picks that owe nothing to any event.
    met = lists.join(watched, "user", "left").select("user", "because_id", "credited", "weight", F.explode("picks").alias("pick"))
    pairs = F.aggregate(
        "pick.attributes", F.lit(0), lambda n, a: n + F.size("credited") - F.size(F.array_remove("credited", a)))
    parts = met.select("user", "pick.rank", "pick.pos", "pick.movie_id", "because_id", (F.col("weight") * pairs).alias("credit"))
    credits = parts.groupBy(*pick, "because_id").agg(F.sum("credit").alias("credit"))
    counts = (F.round("credit", scale) > 0) & ~F.col("because_id").eqNullSafe(F.col("movie_id"))
    reason = F.struct(order_key(F.col("credit"), scale).alias("key"), "because_id", "credit")
    return credits.groupBy(*pick).agg(F.min(F.when(counts, reason)).alias("best")).select(*pick, "best.because_id", "best.credit")
