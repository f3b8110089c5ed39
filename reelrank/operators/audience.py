"""How many users two attributes draw together, estimated from small samples.

Each attribute keeps the users with its lowest hashes, at most ``size`` of
them.  All attributes hash users alike, so these samples behave like sets: a
user of both audiences is in both samples whenever its hash is low enough for
the larger audience.  Counting such users and dividing by the share of hashes
covered estimates the overlap.  Samples merge by keeping the lowest hashes
again, which Spark does before the shuffle, and the pairs counted depend on
the number of attributes, not on how much is watched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.history import history_credits

# The estimate's standard error is at most 1 / sqrt(size) of the users that either attribute draws.
SAMPLE_SIZE = 10_000


def audience_samples(history: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """(attribute, user, hash, below): each attribute's sampled users; ``below`` is the share of hashes covered.

    Hashes lie evenly from 0 to 1.  Audiences up to ``size`` are kept whole.
    """
    viewers = history_credits(history).select("attribute", "user").distinct()
    hashed = viewers.withColumn("hash", F.xxhash64("user") / F.lit(2.0**64) + 0.5)
    lowest = Window.partitionBy("attribute").orderBy("hash", "user")
    # One user more than the sample holds tells where it ends.
    ranked = hashed.withColumn("i", F.row_number().over(lowest)).filter(F.col("i") <= size + 1)
    end = F.max(F.when(F.col("i") == size + 1, F.col("hash"))).over(Window.partitionBy("attribute"))
    return ranked.withColumn("below", F.coalesce(end, F.lit(1.0))).filter(F.col("i") <= size).drop("i")


def audience_overlap(history: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """(attribute_a, attribute_b, viewers_both, viewers_either) for every two attributes, a before b in binary order.

    Each audience's own size is counted exactly, so ``viewers_either`` is off
    by as much as ``viewers_both``; both are exact for audiences up to ``size``.
    """
    sizes = history_credits(history).groupBy("attribute").agg(F.countDistinct("user").alias("viewers"))
    samples = audience_samples(history, size)
    a = samples.select("user", F.col("attribute").alias("attribute_a"), F.col("below").alias("below_a"))
    b = samples.select("user", F.col("attribute").alias("attribute_b"), F.col("below").alias("below_b"))
    met = a.join(b, "user").filter("attribute_a < attribute_b").groupBy("attribute_a", "attribute_b").agg(
        (F.count(F.lit(1)) / F.min(F.least("below_a", "below_b"))).alias("both"))
    # The result has a row for every pair, so the attributes are paired in full.
    first = sizes.select(F.col("attribute").alias("attribute_a"), F.col("viewers").alias("viewers_a"))
    second = sizes.select(F.col("attribute").alias("attribute_b"), F.col("viewers").alias("viewers_b"))
    pairs = first.join(second, F.col("attribute_a") < F.col("attribute_b"))
    both = F.least(F.round(F.coalesce("both", F.lit(0.0))).cast("bigint"), "viewers_a", "viewers_b")
    return pairs.join(met, ["attribute_a", "attribute_b"], "left").select(
        "attribute_a", "attribute_b", both.alias("viewers_both"), (F.col("viewers_a") + F.col("viewers_b") - both).alias("viewers_either"))
