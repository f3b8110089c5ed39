"""Catalog movies that share the most telling attributes.

Genres and people are one namespace, and an attribute weighs ln(movies / its
movies), so sharing a rare one says more.  Joining movies on every attribute
would pair all movies of a common genre with each other.  Instead:

* movies that share a **rare** attribute are paired through it, at most
  ``common_from`` partners per movie and attribute;
* what movies share of the **common** attributes depends only on which of them
  each has, and few such sets occur.  So sets are compared, not movies, and for
  each set only the best ``n + 1`` movies are kept.  That loses nothing: movies
  ahead of a partner in its set's list are also ahead of it in the movie's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import SCORE_SCALE, order_key
from reelrank.operators.catalog import kept_catalog

# An attribute of more movies than this is common.
COMMON_FROM = 50


def distinct_attributes(genre: Column, protagonist: Column, director: Column) -> Column:
    """A movie's attributes once each, in order; NULL and '' are none."""
    people = F.array(protagonist, director)
    named = F.filter(F.concat(F.coalesce(genre, F.array().cast("array<string>")), people), lambda a: a != "")
    return F.array_sort(F.array_distinct(named))


def _shared_weight(a: str, b: str) -> Column:
    """Summed weight of the (attribute, weight) entries that two sorted lists share."""
    return F.aggregate(F.array_intersect(a, b), F.lit(0.0), lambda total, s: total + s["weight"])


def weighted_attributes(catalog: DataFrame) -> DataFrame:
    """(pos, attribute, weight, movies): each usable movie's attributes; ``movies`` counts those that have it."""
    kept = kept_catalog(catalog)
    slots = kept.select("pos", F.explode(distinct_attributes(F.col("genre"), F.col("protagonist"), F.col("director"))).alias("attribute"))
    n_movies = kept.select(F.count(F.lit(1)).alias("n")).scalar()
    holders = slots.groupBy("attribute").agg(F.count(F.lit(1)).alias("movies"))
    return slots.join(holders.withColumn("weight", F.log(n_movies / F.col("movies"))), "attribute").select(
        "pos", "attribute", "weight", "movies")


def catalog_similar_movies(catalog: DataFrame, n: int = 10, common_from: int = COMMON_FROM,
                           scale: int = SCORE_SCALE) -> DataFrame:
    """(pos, movie_id, rank, similar_pos, similar_id, score): each usable movie's ``n`` most similar ones.

    Order is by score rounded to ``scale`` places descending, then position.
    Movies that share no attribute are never similar.
    """
    slots = weighted_attributes(catalog)
    entry = F.struct("attribute", "weight")
    movies = slots.groupBy("pos").agg(
        F.sort_array(F.collect_list(entry)).alias("attributes"),
        F.sort_array(F.collect_list(F.when(F.col("movies") > common_from, entry))).alias("common"),
    )

    rare = slots.filter(F.col("movies") <= common_from).select("pos", "attribute")
    through_rare = rare.join(rare.withColumnRenamed("pos", "similar_pos"), "attribute").select("pos", "similar_pos")
    through_common = movies.select("pos", "common").join(_best_of_common_sets(movies, n + 1, scale), "common").select("pos", "similar_pos")

    pairs = through_rare.unionByName(through_common).filter(F.col("pos") != F.col("similar_pos")).distinct()
    mine = movies.select("pos", F.col("attributes").alias("a"))
    theirs = movies.select(F.col("pos").alias("similar_pos"), F.col("attributes").alias("b"))
    scored = pairs.join(mine, "pos").join(theirs, "similar_pos").select("pos", "similar_pos", _shared_weight("a", "b").alias("score"))
    w = Window.partitionBy("pos").orderBy(order_key(F.col("score"), scale), "similar_pos")
    best = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    ids = kept_catalog(catalog).select("pos", F.col("id").alias("movie_id"))
    return best.join(ids, "pos").join(ids.select(F.col("pos").alias("similar_pos"), F.col("movie_id").alias("similar_id")), "similar_pos").select(
        "pos", "movie_id", F.col("rank").cast("int").alias("rank"), "similar_pos", "similar_id", "score")


def _best_of_common_sets(movies: DataFrame, n: int, scale: int) -> DataFrame:
    """(common, similar_pos): for each set of common attributes that occurs, the ``n`` movies sharing most of it."""
    first = Window.partitionBy("common").orderBy("pos")
    leaders = movies.filter(F.size("common") > 0).select("common", "pos", F.row_number().over(first).alias("i")).filter(F.col("i") <= n)
    sets = leaders.filter(F.col("i") == 1).select("common")
    slots = sets.select("common", F.explode("common.attribute").alias("attribute"))
    pairs = slots.join(slots.withColumnRenamed("common", "other"), "attribute").select("common", "other").distinct()
    scored = pairs.select("common", "other", order_key(_shared_weight("common", "other"), scale).alias("key"))
    best = Window.partitionBy("common").orderBy("key", "similar_pos")
    reached = scored.join(leaders.select(F.col("common").alias("other"), F.col("pos").alias("similar_pos")), "other")
    return reached.withColumn("i", F.row_number().over(best)).filter(F.col("i") <= n).select("common", "similar_pos")
