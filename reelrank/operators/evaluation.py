"""How stored and computed rankings compare with what users then watched."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.columns import store_key, user_key
from reelrank.operators import catalog as cat
from reelrank.operators import history as hist
from reelrank.operators import weekly as wk
from reelrank.sources.request_lines import one_object

_DAY_MICROS = 24 * 3600 * 1_000_000


def rankings_in_force(history: DataFrame, store_log: DataFrame) -> DataFrame:
    """(event_id, movie_id, key, seq, request_id): the stored ranking each viewing event's user had at that moment.

    That is, of the writes of the user's key up to the event, the one with the
    greatest (seq, request_id).  Events and writes are put in time order within
    each key and day, and each day starts with the best write of the days
    before it, so a busy user's events are spread over the days.
    """
    writes = store_log.select("key", F.col("written_at").alias("at"), F.struct("seq", "request_id").alias("write"))
    events = history.filter(F.col("watched_at").isNotNull()).select(
        store_key(F.col("user")).alias("key"), F.col("watched_at").alias("at"), "event_id", "movie_id")
    day = F.floor(F.unix_micros("at") / F.lit(_DAY_MICROS)).alias("day")
    # Only days that have events or writes need a write to start with; events are reduced to their days first.
    active = events.select("key", day).distinct().unionByName(writes.select("key", day, "write"), allowMissingColumns=True)
    earlier_days = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = active.groupBy("key", "day").agg(F.max("write").alias("write")).select(
        "key", "day", F.max("write").over(earlier_days).alias("write")).filter(F.col("write").isNotNull())
    starts = carried.select("key", F.timestamp_micros(F.col("day") * _DAY_MICROS).alias("at"), "write", "day")
    rows = writes.unionByName(events, allowMissingColumns=True).select("*", day).unionByName(starts, allowMissingColumns=True)
    # A write at the very moment of an event is already in force.
    so_far = Window.partitionBy("key", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("current", F.max("write").over(so_far))
    # Copies of an event find the same write, so they need not be told apart before.
    return found.filter(F.col("event_id").isNotNull() & F.col("current").isNotNull()).select(
        "event_id", "movie_id", "key", "current.seq", "current.request_id").distinct()


def viewing_attribution(history: DataFrame, store_log: DataFrame) -> DataFrame:
    """(event_id, key, request_id, rank): each event's ranking in force and the watched movie's first rank in it.

    Replayed copies of an event count once; events before their key's first
    write give no row; ``rank`` is NULL when the ranking lacks the movie.
    """
    movies = F.posexplode(F.try_variant_get(one_object(F.col("value")), "$.movies", "array<variant>")).alias("i", "m")
    ranks = store_log.select("key", "seq", "request_id", movies).select(
        "key", "seq", "request_id", F.try_variant_get("m", "$.id", "string").alias("movie_id"), (F.col("i") + 1).alias("rank"))
    first = ranks.groupBy("key", "seq", "request_id", "movie_id").agg(F.min("rank").cast("int").alias("rank"))
    found = rankings_in_force(history, store_log).join(first, ["key", "seq", "request_id", "movie_id"], "left")
    return found.select("event_id", "key", "request_id", "rank")


def weekly_ranking_backtest(history: DataFrame, catalog: DataFrame, prior: DataFrame, n: int = 10,
                            origin: dt.datetime = wk.WEEK_ORIGIN) -> DataFrame:
    """(week, users, hit_users, recall, mrr): how well rankings from earlier weeks foretold each week's viewing.

    Counts the users who have a ranking for the week and watched a usable
    catalog movie in it.  ``recall`` is the mean share of a user's distinct
    watched movies that were among the n picks, ``mrr`` the mean of 1 / (rank
    of the best pick watched), 0 without one.
    """
    picks = wk.weekly_catalog_rankings(history, catalog, prior, n, origin).select("user", "week", "movie_id", "rank")
    timed = hist.kept_history(history).filter(F.col("watched_at").isNotNull())
    watched = timed.select(user_key(F.col("user")).alias("user"), wk.week_of(F.col("watched_at"), origin).alias("week"), "movie_id")
    known = cat.kept_catalog(catalog).select(F.col("id").alias("movie_id"))
    watched = watched.join(known, "movie_id", "left_semi").withColumn("watched", F.lit(True))
    movies = picks.unionByName(watched, allowMissingColumns=True).groupBy("user", "week", "movie_id").agg(
        F.min("rank").alias("rank"), F.coalesce(F.max("watched"), F.lit(False)).alias("watched"))
    users = movies.groupBy("user", "week").agg(
        F.count("rank").alias("picks"), F.count_if("watched").alias("watched"),
        F.count(F.when(F.col("watched"), F.col("rank"))).alias("hits"), F.min(F.when(F.col("watched"), F.col("rank"))).alias("best"),
    ).filter("picks > 0 and watched > 0")
    return users.groupBy("week").agg(
        F.count("*").alias("users"), F.count_if(F.col("hits") > 0).alias("hit_users"),
        F.avg(F.col("hits") / F.col("watched")).alias("recall"), F.avg(F.coalesce(1 / F.col("best"), F.lit(0.0))).alias("mrr"))
