"""Fixed schemas of the ranking data model.

A ranking request carries a user's viewing history (``data``) and the candidate
movies to order (``movies``).  The flat tables are the same records without the
nesting: ``watch_history`` holds one viewing event per row and ``movie_catalog``
one candidate per row.  Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

STRINGS = T.ArrayType(T.StringType())

INTERACTION_ATTRIBUTES = T.StructType(
    [
        T.StructField("genre", STRINGS),
        T.StructField("protagonist", T.StringType()),
        T.StructField("director", T.StringType()),
    ]
)

INTERACTION = T.StructType(
    [
        T.StructField("movie_id", T.StringType()),
        T.StructField("watching_time", T.FloatType()),
        T.StructField("watching_repeat", T.IntegerType()),
        T.StructField("interactions", INTERACTION_ATTRIBUTES),
    ]
)

MOVIE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("genre", STRINGS),
        T.StructField("protagonist", T.StringType()),
        T.StructField("director", T.StringType()),
    ]
)

REQUEST = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("data", T.ArrayType(INTERACTION)),
        T.StructField("movies", T.ArrayType(MOVIE)),
    ]
)

WATCH_HISTORY = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("watching_time", T.FloatType()),
        T.StructField("watching_repeat", T.IntegerType()),
        T.StructField("genre", STRINGS),
        T.StructField("protagonist", T.StringType()),
        T.StructField("director", T.StringType()),
        T.StructField("watched_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

MOVIE_CATALOG = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("genre", STRINGS),
        T.StructField("protagonist", T.StringType()),
        T.StructField("director", T.StringType()),
    ]
)

PRIOR_AFFINITY = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("attribute", T.StringType()),
        T.StructField("affinity", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

REQUEST_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

STORE_LOG = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

TABLES = {
    "watch_history": WATCH_HISTORY,
    "rank_requests": REQUEST,
    "request_json": REQUEST_LINES,
    "movie_catalog": MOVIE_CATALOG,
    "prior_affinity": PRIOR_AFFINITY,
    "rec_store_log": STORE_LOG,
}
