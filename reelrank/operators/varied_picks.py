"""Short lists of movies that score high and yet differ from each other.

Movies are picked in turn: a candidate's value is its score, less the share of
attributes it has in common with the most alike movie picked before it.

While the catalog fits one block, picks are made where its scores are computed,
and only they leave the task.  For a greater catalog candidates are gathered by
user.  A value is never above its score, so picking among a user's best
candidates is exact as long as every value picked is above the scores left out;
only users for whom that fails need all their candidates.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import SCORE_SCALE, attribute_list
from reelrank.operators.catalog import kept_catalog
from reelrank.operators.catalog_scores import RANKED, Block, chosen, rounded

# Functions that run in Python workers travel with their code, so executors need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PICKS = "user string, rank int, pos bigint, movie_id string, score double, value double, settled boolean"


def _pick(block: Block, score: np.ndarray, n: int, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(places, ranks, values) of the picks among a block's movies whose score rounds to more than 0."""
    left = rounded(score, scale) > 0
    alike, picks, values = np.zeros(len(score)), [], []
    for _ in range(min(n, int(left.sum()))):
        value = score * (1 - alike)
        best = int(np.where(left, rounded(value, scale), -np.inf).argmax())
        left[best] = False
        picks.append(best)
        values.append(value[best])
        alike = np.maximum(alike, block.alike(best))
    return np.array(picks, int), np.arange(1, len(picks) + 1, dtype=np.int32), np.array(values, float)


def varied_picks_in_place(credits: DataFrame, catalog: DataFrame, n: int = 10, scale: int = SCORE_SCALE) -> DataFrame:
    """(user, rank, pos, movie_id, score, value): each user's ``n`` picks from a catalog of one block.

    ``credits`` are those of ``catalog.rank_catalog``, with a single step.
    """
    kept = kept_catalog(catalog)
    picks = chosen(credits, kept, 1, lambda block, score: _pick(block, score, n, scale), f"{RANKED}, value double")
    return picks.join(kept.select("pos", F.col("id").alias("movie_id")), "pos").select(
        "user", "rank", "pos", "movie_id", "score", "value")


def varied_picks(ranked: DataFrame, catalog: DataFrame, n: int = 10, cut: int | None = None, scale: int = SCORE_SCALE) -> DataFrame:
    """(user, rank, pos, movie_id, score, value, settled): each user's ``n`` picks in order.

    ``ranked`` (user, pos, movie_id, score, rank) holds the candidates; those
    whose score rounds to 0 or less are passed over.  When it was cut after
    rank ``cut``, ``settled`` is false for users whose picks might differ with
    all their candidates.  The greatest value rounded to ``scale`` places is
    picked, of equals the lowest position.
    """
    attributes = kept_catalog(catalog).select(
        "pos", attribute_list(F.col("genre"), F.col("protagonist"), F.col("director")).alias("attributes"))
    candidates = ranked.filter(F.round("score", scale) > 0).join(attributes, "pos")

    def pick(table: pa.Table) -> pa.Table:
        table = table.sort_by("pos")
        score = table["score"].to_numpy()
        places, ranks, values = _pick(Block(table), score, n, scale)
        complete = cut is None or len(score) < cut
        settled = complete or (len(places) == n and rounded(min(values), scale) > rounded(score.min(), scale))
        picked = table.take(pa.array(places))
        return pa.table({
            "user": picked["user"], "rank": ranks, "pos": picked["pos"], "movie_id": picked["movie_id"],
            "score": picked["score"], "value": values, "settled": pa.array([settled] * len(places), pa.bool_())})

    return candidates.select("user", "pos", "movie_id", "score", "attributes").groupBy("user").applyInArrow(pick, PICKS)
