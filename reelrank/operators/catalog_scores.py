"""Scoring catalog movies for many profiles: a matrix product over sparse rows.

A profile's scores are the sum, over its attributes, of the attribute's weight
at every movie that has it.  As table rows that is one row per profile,
attribute and movie; as array arithmetic it is an addition in place.  So the
profiles' rows are dealt to tasks by user, a small exchange, and each task adds
them up for one block of the catalog, which has a bounded number of movies.
A catalog of more blocks is scored block by block, and no task or row ever
holds all of it.

While a catalog fits one block, a task has all scores of a user at hand, so
ranking and picking happen there too and only their results leave it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import SCORE_SCALE, attribute_list, order_key

# Functions that run in Python workers travel with their code, so executors need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_MOVIES = 16_384
# Rows of one result batch, about.
OUT_ROWS = 50_000
SCORES = "user string, step int, pos bigint, score double"
RANKED = f"{SCORES}, rank int"


class Block:
    """Some movies by position, and for each of their attributes where it occurs."""

    def __init__(self, movies: pa.Table):
        self.pos = movies["pos"].to_numpy()
        order = np.argsort(self.pos)
        self.pos = self.pos[order]
        attributes = movies["attributes"].combine_chunks().take(pa.array(order))
        coded = attributes.flatten().dictionary_encode()
        self.attributes, code = coded.dictionary, coded.indices.to_numpy()
        by_code = np.argsort(code, kind="stable")
        self.movie = np.repeat(np.arange(len(order)), pc.list_value_length(attributes).to_numpy())[by_code]
        self.start = np.searchsorted(code[by_code], np.arange(len(self.attributes) + 1))
        # (movie, attribute) once each, '' being no attribute, by movie and by attribute.
        owner = np.repeat(np.arange(len(order)), pc.list_value_length(attributes).to_numpy())
        named = pc.not_equal(self.attributes, "").to_numpy(zero_copy_only=False)[code]
        self.by_movie = np.unique(np.stack([owner[named], code[named]]), axis=1)
        self.by_attribute = self.by_movie[:, np.argsort(self.by_movie[1], kind="stable")]
        self.movie_start = np.searchsorted(self.by_movie[0], np.arange(len(order) + 1))
        self.attribute_start = np.searchsorted(self.by_attribute[1], np.arange(len(self.attributes) + 1))

    def alike(self, movie: int) -> np.ndarray:
        """For every movie, the attributes it shares with one, as a share of those that either has."""
        size = np.diff(self.movie_start)
        mine = self.by_movie[1, self.movie_start[movie]:self.movie_start[movie + 1]]
        sharing = [self.by_attribute[0, self.attribute_start[a]:self.attribute_start[a + 1]] for a in mine]
        shared = np.bincount(np.concatenate(sharing), minlength=len(size))
        return shared / (size + size[movie] - shared)

    def scores(self, attribute: np.ndarray, weight: np.ndarray, step: np.ndarray, n_steps: int) -> np.ndarray:
        """(step, movie) scores, each step adding to the ones before it."""
        sizes = self.start[attribute + 1] - self.start[attribute]
        ends = np.cumsum(sizes)
        at = np.repeat(self.start[attribute] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        cells = np.repeat(step * len(self.pos), sizes) + self.movie[at]
        gains = np.bincount(cells, np.repeat(weight, sizes), n_steps * len(self.pos))
        # Without any gain the counts are whole numbers.
        return np.cumsum(gains.reshape(n_steps, -1), axis=0, dtype=np.float64)


def rounded(scores: np.ndarray, scale: int) -> np.ndarray:
    """Scores as whole numbers of the last decimal place kept, halves away from 0."""
    return np.sign(scores) * np.floor(np.abs(scores) * 10**scale + 0.5)


def _best(scores: np.ndarray, n: int, scale: int) -> np.ndarray:
    """Places of the n greatest rounded scores, the first of equals."""
    key = -rounded(scores, scale)
    within = np.flatnonzero(key <= np.partition(key, n - 1)[n - 1]) if n < len(key) else np.arange(len(key))
    return within[np.argsort(key[within], kind="stable")[:n]]


def _users(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that come sorted by user, cut only between users."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        users = batch.column(0)
        new = np.flatnonzero(pc.not_equal(users[1:], users[:-1]).to_numpy(zero_copy_only=False)) if len(users) else []
        if held and (len(new) or users[:1] != held[-1].column(0)[-1:]):
            cut = 0 if users[:1] != held[-1].column(0)[-1:] else int(new[0]) + 1
            yield pa.Table.from_batches([*held, batch[:cut]])
            held, batch = [], batch[cut:]
            new = new - cut
            new = new[new >= 0]
        if len(new):
            yield pa.Table.from_batches([batch[:int(new[-1]) + 1]])
            batch = batch[int(new[-1]) + 1:]
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


# Given a block and a profile's scores of its movies: places of those to return, and further columns for them.
Choice = Callable[[Block, np.ndarray], tuple[np.ndarray, ...]]


def n_blocks(catalog: DataFrame) -> int:
    """Into how many blocks a catalog is cut."""
    return max(1, -(-catalog.count() // BLOCK_MOVIES))


def chosen(credits: DataFrame, catalog: DataFrame, blocks: int, choose: Choice, schema: str) -> DataFrame:
    """(user, step, pos, score, ...): what ``choose`` takes of each block of movies for every user and step.

    ``credits`` (user, step, attribute, weight) credit a profile from their
    step on; a NULL step credits it from the start, but makes no scores of its
    own.  ``catalog`` holds usable movies.  ``schema`` names the columns.
    """
    spark = credits.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    summed = credits.groupBy("user", "step", "attribute").agg(F.sum("weight").alias("weight"))
    dealt = summed.repartition(n_partitions, "user").sortWithinPartitions("user", "step")
    movies = catalog.select("pos", attribute_list(F.col("genre"), F.col("protagonist"), F.col("director")).alias("attributes"))
    out = None
    for i in range(blocks):
        block = movies.filter(F.pmod(F.xxhash64("pos"), F.lit(blocks)) == i).toArrow()
        if block.num_rows:
            scored = dealt.mapInArrow(_scorer(Block(block), choose, schema), schema)
            out = scored if out is None else out.unionByName(scored)
    return out if out is not None else spark.createDataFrame([], schema)


def scores(credits: DataFrame, catalog: DataFrame) -> DataFrame:
    """(user, step, pos, score): the score of every movie for every user and step."""
    return chosen(credits, catalog, n_blocks(catalog), lambda block, row: (np.arange(len(row)),), SCORES)


def ranked_scores(credits: DataFrame, catalog: DataFrame, top_n: int | None = None, scale: int = SCORE_SCALE) -> DataFrame:
    """(user, step, pos, score, rank): movies ranked for every user and step, the ``top_n`` best if given.

    Order is by score rounded to ``scale`` places, then position.  Only the
    results of a catalog of several blocks are ranked anew, across blocks.
    """
    blocks = n_blocks(catalog)

    def best(block: Block, row: np.ndarray) -> tuple[np.ndarray, ...]:
        places = _best(row, len(row) if top_n is None else top_n, scale)
        return places, np.arange(1, len(places) + 1, dtype=np.int32)

    ranked = chosen(credits, catalog, blocks, best, RANKED)
    if blocks > 1:
        w = Window.partitionBy("user", "step").orderBy(order_key(F.col("score"), scale), "pos")
        ranked = ranked.withColumn("rank", F.row_number().over(w).cast("int"))
        if top_n is not None:
            ranked = ranked.filter(F.col("rank") <= top_n)
    return ranked


def _scorer(block: Block, choose: Choice, schema: str):
    columns = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, steps, found, sizes = [], [], [], []

        def result() -> pa.RecordBatch:
            user = pa.array(names, pa.string()).take(pa.array(np.repeat(np.arange(len(names)), sizes)))
            places, *rest = (np.concatenate(parts) for parts in zip(*found))
            data = [user, np.repeat(np.array(steps, np.int32), sizes), block.pos[places], *rest]
            for held in (names, steps, found, sizes):
                held.clear()
            return pa.record_batch(data, columns)

        n_rows = 0
        for table in _users(batches):
            users = table["user"].combine_chunks()
            attribute = pc.index_in(table["attribute"], block.attributes).fill_null(-1).to_numpy()
            weight = table["weight"].to_numpy()
            # The start comes before every step.
            step = table["step"].cast(pa.int64()).fill_null(-(1 << 40)).to_numpy()
            bounds = np.flatnonzero(pc.not_equal(users[1:], users[:-1]).to_numpy(zero_copy_only=False)) + 1
            for a, b in zip([0, *bounds], [*bounds, len(users)]):
                known, at = np.unique(step[a:b], return_inverse=True)
                mine = attribute[a:b] >= 0
                for label, row in zip(known.tolist(), block.scores(attribute[a:b][mine], weight[a:b][mine], at[mine], len(known))):
                    if label == -(1 << 40):
                        continue
                    places, *rest = choose(block, row)
                    names.append(users[int(a)].as_py())
                    steps.append(label)
                    found.append((places, row[places], *rest))
                    sizes.append(len(places))
                    n_rows += len(places)
                if n_rows >= OUT_ROWS:
                    yield result()
                    n_rows = 0
        if names:
            yield result()

    return run
