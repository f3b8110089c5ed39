"""How much each new stored ranking changes the one it replaces."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelrank.sources.request_lines import one_object

# Functions that run in Python workers travel with their code, so executors need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ranked_ids(value: Column) -> Column:
    """The movie ids of a stored JSON document, each where it first occurs; none if it holds no movies array."""
    movies = F.try_variant_get(one_object(value), "$.movies", "array<variant>")
    ids = F.filter(F.transform(movies, lambda m: F.try_variant_get(m, "$.id", "string")), lambda i: i != "")
    return F.coalesce(F.array_distinct(ids), F.array().cast("array<string>"))


def count_inversions(group: np.ndarray, place: np.ndarray, groups: int) -> np.ndarray:
    """Per group, the pairs whose later member has the smaller place; places differ within a group.

    Works bit by bit from the highest: of two places that agree above a bit, an
    earlier one with the bit set and a later one without it are an inversion.
    The work grows with n log n, whatever the groups' sizes.
    """
    found = np.zeros(groups, np.int64)
    for bit in reversed(range(int(place.max(initial=0)).bit_length())):
        # Entries alike so far stand together, in their own order.
        order = np.lexsort((place >> (bit + 1), group))
        group, place = group[order], place[order]
        high = (place >> bit) & 1
        before = np.cumsum(high) - high
        first = np.flatnonzero(np.diff(group, prepend=-1) | np.diff(place >> (bit + 1), prepend=-1))
        ahead = before - np.repeat(before[first], np.diff(first, append=len(group)))
        found += np.bincount(group, ahead * (1 - high), groups).astype(np.int64)
    return found


@F.pandas_udf(LongType())
def inversions(older: pd.Series, newer: pd.Series) -> pd.Series:
    """The pairs of movies that two rankings without repeats put in opposite order."""
    places = []
    for old, new in zip(older, newer):
        at = {movie: i for i, movie in enumerate(old)}
        places.append([at[movie] for movie in new if movie in at])
    group = np.repeat(np.arange(len(places)), [len(p) for p in places])
    return pd.Series(count_inversions(group, np.array([i for p in places for i in p], np.int64), len(places)))


def store_ranking_drift(versions: DataFrame) -> DataFrame:
    """(key, version, common, entered, dropped, inversions) for every version of a key but its first.

    ``versions`` has key, version (counted from 1) and value.  Each ranking is
    handed to its own version and the next one, and the two meet there, so the
    versions of a very busy key spread over tasks.
    """
    ids = versions.select("key", "version", ranked_ids(F.col("value")).alias("ids"))
    newer = ids.select("key", "version", F.col("ids").alias("newer"))
    older = ids.select("key", (F.col("version") + 1).alias("version"), F.col("ids").alias("older"))
    both = newer.unionByName(older, allowMissingColumns=True).groupBy("key", "version").agg(
        F.max("older").alias("older"), F.max("newer").alias("newer")).filter("older is not null and newer is not null")
    common = F.size(F.array_intersect("older", "newer")).cast("bigint")
    return both.select("key", "version", common.alias("common"), (F.size("newer") - common).alias("entered"),
                       (F.size("older") - common).alias("dropped"), inversions("older", "newer").alias("inversions"))
