"""Movies that share viewers, counted as a matrix product.

Joining viewing rows with each other by user would make a row for every pair of
movies that anybody watched: four million for one account that watched two
thousand.  Instead each user is one list of movies, and a task adds the lists
up in a table of movies by movies.  Only the summed counts leave the task, at
most one row per pair of movies, however many users it has read.

So that this table stays small, more movies than it has room for are dealt into
blocks, and every two blocks are counted on their own.  The movies with the most
views share one block, so most users' lists lie in it whole; a list takes part
only in the blocks that it has movies of, however many others there are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import SCORE_SCALE, order_key
from reelrank.operators.history import kept_history

# Functions that run in Python workers travel with their code, so executors need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Movies that one task counts at a time, about: 4 bytes for every two of them.
TABLE_MOVIES = 4096
# Rows of one result batch, about.
OUT_ROWS = 50_000


class _Counts:
    """How many of the added users watched both of two movies, of one block or of two different ones."""

    def __init__(self):
        self.codes: tuple[dict[str, int], dict[str, int]] = {}, {}
        self.both = np.zeros((256, 256), np.int32)

    def add(self, movies: list[str], others: list[str]) -> None:
        at = [np.array([code.setdefault(m, len(code)) for m in ids]) for code, ids in zip(self.codes, (movies, others))]
        short = [len(code) - size for code, size in zip(self.codes, self.both.shape)]
        if max(short) > 0:
            self.both = np.pad(self.both, [(0, max(n, size) if n > 0 else 0) for n, size in zip(short, self.both.shape)])
        self.both[np.ix_(*at)] += 1

    def rows(self, one_block: bool) -> Iterator[pa.RecordBatch]:
        """(movie_id, other_id, n) for movies with a common viewer; each pair once."""
        names = [sorted(code) for code in self.codes]
        order = [np.array([code[name] for name in ids], int) for code, ids in zip(self.codes, names)]
        ids, others = (pa.array(n, pa.string()) for n in names)
        step = max(1, OUT_ROWS // max(1, len(others)))
        for start in range(0, len(ids), step):
            part = self.both[np.ix_(order[0][start:start + step], order[1])]
            movie, other = np.nonzero(np.triu(part, start + 1) if one_block else part)
            yield pa.record_batch([ids.take(pa.array(movie + start)), others.take(pa.array(other)), part[movie, other].astype(np.int64)],
                                  ["movie_id", "other_id", "n"])


def _lists(column: pa.ListArray) -> Iterator[list[str]]:
    items = column.flatten().to_pylist()
    ends = np.cumsum(pc.list_value_length(column).to_numpy()).tolist()
    return (items[start:end] for start, end in zip([0, *ends], ends))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the rows (a, b, movies, others), a user's movies of blocks a and b, which come sorted by block."""
    current, counts = None, _Counts()
    for batch in batches:
        blocks = zip(batch.column("a").to_pylist(), batch.column("b").to_pylist())
        for group, movies, others in zip(blocks, _lists(batch.column("movies")), _lists(batch.column("others"))):
            if group != current:
                if current is not None:
                    yield from counts.rows(current[0] == current[1])
                current, counts = group, _Counts()
            counts.add(movies, others or movies)
    if current is not None:
        yield from counts.rows(current[0] == current[1])


def block_lists(views: DataFrame, table_movies: int = TABLE_MOVIES) -> DataFrame:
    """(a, b, movies, others): each user's movies of every two blocks that the user has movies in; of one, ``others`` is empty."""
    n_movies = views.select(F.approx_count_distinct("movie_id")).first()[0]
    block = F.lit(0)
    if n_movies > table_movies:
        most = views.groupBy("movie_id").count().orderBy(F.desc("count"), "movie_id").limit(table_movies // 2)
        # Half a table of ids at most.
        views = views.join(F.broadcast(most.select("movie_id", F.lit(0).alias("often"))), "movie_id", "left")
        block = F.coalesce("often", F.pmod(F.xxhash64("movie_id"), F.lit(-(-2 * n_movies // table_movies))) + 1)

    def of_block(number: str) -> Column:
        return F.transform(F.filter("seen", lambda s: s["block"] == F.col(number)), lambda s: s["movie_id"])

    users = views.select("user", F.struct(block.cast("int").alias("block"), "movie_id").alias("seen")).groupBy("user").agg(
        F.collect_set("seen").alias("seen"))
    blocks = users.withColumn("blocks", F.array_distinct("seen.block"))
    pairs = blocks.withColumn("a", F.explode("blocks")).withColumn("b", F.explode("blocks")).filter("a <= b")
    lists = pairs.select("user", "a", "b", of_block("a").alias("movies"),
                         F.when(F.col("a") < F.col("b"), of_block("b")).otherwise(F.array().cast("array<string>")).alias("others"))
    # A user of many blocks has many lists, which are dealt out; a single movie makes no pair.
    return lists.filter("a < b or size(movies) > 1").repartition("a", "b", "user").drop("user")


def shared_viewers(views: DataFrame, table_movies: int = TABLE_MOVIES) -> DataFrame:
    """(movie_id, other_id, viewers_both) for every two movies of ``views`` (user, movie_id) with a common user.

    Each pair comes once, the lesser id first; repeated views count once.
    """
    counted = block_lists(views, table_movies).sortWithinPartitions("a", "b").mapInArrow(_count, "movie_id string, other_id string, n long")
    return counted.groupBy(F.least("movie_id", "other_id").alias("movie_id"), F.greatest("movie_id", "other_id").alias("other_id")).agg(
        F.sum("n").alias("viewers_both"))


def also_watched_movies(history: DataFrame, n: int = 10, scale: int = SCORE_SCALE, table_movies: int = TABLE_MOVIES) -> DataFrame:
    """(movie_id, rank, other_id, viewers_both, score): the ``n`` movies that each movie's viewers most often watched too.

    The score is the cosine of the two sets of viewers, so a movie that
    everybody watches does not lead every list.  Order is by score rounded to
    ``scale`` places descending, then id.  Rows without a user or a movie
    (NULL or '') and rows with a non-finite time take no part; how long or how
    often somebody watched does not matter.
    """
    views = kept_history(history).filter((F.col("user") != "") & (F.col("movie_id") != "")).select("user", "movie_id")
    viewers = views.groupBy("movie_id").agg(F.countDistinct("user").alias("viewers"))
    scored = (
        shared_viewers(views, table_movies)
        .join(viewers, "movie_id")
        .join(viewers.select(F.col("movie_id").alias("other_id"), F.col("viewers").alias("other_viewers")), "other_id")
        .select("movie_id", "other_id", "viewers_both",
                (F.col("viewers_both") / F.sqrt(F.col("viewers") * F.col("other_viewers"))).alias("score"))
    )
    ways = F.array(F.struct("movie_id", "other_id"), F.struct(F.col("other_id").alias("movie_id"), F.col("movie_id").alias("other_id")))
    both_ways = scored.select(F.explode(ways).alias("way"), "viewers_both", "score").select("way.*", "viewers_both", "score")
    w = Window.partitionBy("movie_id").orderBy(order_key(F.col("score"), scale), "other_id")
    return both_ways.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n).select(
        "movie_id", "rank", "other_id", "viewers_both", "score")
