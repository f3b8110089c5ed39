"""Picks by hidden taste, learned from who watched what.

Attributes only find films like those already watched.  Viewers who watch the
same films also share tastes that no attribute names.  Spark's alternating
least squares learns them as a short vector for every user and every movie,
whose product tells how likely the one watches the other.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.history import kept_history

# Functions that run in Python workers travel with their code, so executors need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_MOVIES = 4096
USERS_AT_ONCE = 1000
VIEWERS = "key long, user string, seen array<int>"


def viewers(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """(key, user, seen): each user's watched catalog positions; to be written once, which fixes the keys.

    Rows without a user (NULL or ''), with a non-finite time or of movies
    outside the catalog say nothing about catalog tastes and are left out.
    """
    watched = kept_history(history).filter(F.col("user") != "").select("user", F.col("movie_id").alias("id"))
    seen = watched.join(catalog.select("id", F.col("pos").cast("int").alias("pos")), "id")
    lists = seen.groupBy("user").agg(F.collect_set("pos").alias("seen"))
    return lists.select(F.monotonically_increasing_id().alias("key"), "user", "seen")


def _numbered(users: DataFrame) -> DataFrame:
    """``users`` with ``number``, counting from 0 without the gaps that keys have between partitions, as the model needs."""
    part = F.shiftright("key", 33)
    sizes = users.groupBy(part.alias("part")).agg((F.max("key").bitwiseAND((1 << 33) - 1) + 1).alias("size"))
    # One row for each partition of the written table.
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return users.withColumn("part", part).join(F.broadcast(before), "part").withColumn(
        "number", (F.col("before") + F.col("key").bitwiseAND((1 << 33) - 1)).cast("int"))


def _best_unseen(pos: np.ndarray, movies: np.ndarray, n: int):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), USERS_AT_ONCE):
                users = batch[start:start + USERS_AT_ONCE]
                scores = np.stack(users["features"].to_list()).astype(np.float64) @ movies.T
                for row, seen in zip(scores, users["seen"]):
                    row[np.isin(pos, seen)] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :n]
                value = np.take_along_axis(scores, best, axis=1)
                user, place = np.nonzero(value > -np.inf)
                yield pd.DataFrame({"user": users["user"].to_numpy()[user], "pos": pos[best[user, place]], "score": value[user, place]})
    return run


def taste_model_picks(users: DataFrame, catalog: DataFrame, n: int = 10, rank: int = 16, seed: int = 17) -> DataFrame:
    """(user, rank, pos, movie_id, score): the ``n`` catalog movies each of the written ``viewers`` would most likely watch next.

    Movies that the user watched are left out, as are those that nobody
    watched, about which the model knows nothing.  Every movie watched counts
    the same, however long or often.  Users are scored against a bounded block
    of movies at a time.
    """
    numbered = _numbered(users)
    views = numbered.select("number", F.explode("seen").alias("pos"), F.lit(1.0).alias("seen"))
    if views.isEmpty():
        return users.sparkSession.createDataFrame([], "user string, rank int, pos bigint, movie_id string, score double")
    model = ALS(rank=rank, maxIter=10, regParam=0.05, alpha=10.0, implicitPrefs=True, seed=seed,
                userCol="number", itemCol="pos", ratingCol="seen").fit(views)
    profiles = numbered.join(model.userFactors.withColumnRenamed("id", "number"), "number").select("user", "seen", "features")
    n_blocks = -(-model.itemFactors.count() // BLOCK_MOVIES)
    scored = None
    for i in range(n_blocks):
        block = model.itemFactors.filter(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == i).orderBy("id").toPandas()
        if len(block):
            run = _best_unseen(block["id"].to_numpy(np.int64), np.stack(block["features"].to_list()).astype(np.float64), n)
            part = profiles.mapInPandas(run, "user string, pos bigint, score double")
            scored = part if scored is None else scored.unionByName(part)
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), "pos")
    best = scored.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return best.join(catalog.select("pos", F.col("id").alias("movie_id")), "pos").select("user", "rank", "pos", "movie_id", "score")
