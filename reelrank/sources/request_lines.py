"""Parsing raw JSON request lines into typed nested requests.

Lines are parsed with the fixed request schema, never an inferred one.
``from_json`` rejects broken syntax and numbers, arrays or objects of the wrong
shape, but it quietly turns any JSON value into text when the schema says
string, and it tolerates single quotes and text after the object.  So every
line is also parsed strictly, as the only element of a JSON array, and each
string field is checked to hold a JSON string (or null).  A line failing any
check is flagged ``malformed`` and carries no values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank import schemas

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(schemas.REQUEST.fields + [T.StructField(_CORRUPT, T.StringType())])

REQUEST_COLUMNS = [f.name for f in schemas.REQUEST.fields]



def one_object(text: Column) -> Column:
    """The text as a VARIANT if it is exactly one JSON object, else NULL.

    Put in brackets, a text that holds two values becomes an array of two, and
    one that closes early or goes on after its end breaks the syntax.  An object
    that gives a key twice is not read: it would mean two things.
    """
    only = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.when((F.size(only) == 1) & _kind(F.get(only, 0)).startswith("OBJECT"), F.get(only, 0))


def _kind(v: Column) -> Column:
    """JSON type name of a variant value: STRING, BIGINT, OBJECT<...>, VOID for null, NULL if absent."""
    return F.schema_of_variant(v)


def _is_text(v: Column) -> Column:
    k = _kind(v)
    return k.isNull() | k.isin("STRING", "VOID")


def _text_field(obj: Column, name: str) -> Column:
    return _is_text(F.try_variant_get(obj, f"$.{name}", "variant"))


def _text_list(obj: Column, path: str) -> Column:
    items = F.try_variant_get(obj, path, "array<variant>")
    return F.coalesce(F.forall(items, _is_text), F.lit(True))


def _strings_are_text(v: Column) -> Column:
    """Every field that the schema types as string holds a JSON string or null."""
    data = F.coalesce(F.try_variant_get(v, "$.data", "array<variant>"), F.array().cast("array<variant>"))
    movies = F.coalesce(F.try_variant_get(v, "$.movies", "array<variant>"), F.array().cast("array<variant>"))

    def interaction_ok(e: Column) -> Column:
        return (
            _text_field(e, "movie_id")
            & _text_field(e, "interactions.protagonist")
            & _text_field(e, "interactions.director")
            & _text_list(e, "$.interactions.genre")
        )

    def movie_ok(m: Column) -> Column:
        fields = [_text_field(m, f) for f in ("id", "url", "title", "protagonist", "director")]
        ok = _text_list(m, "$.genre")
        for f in fields:
            ok = ok & f
        return ok

    return (
        _text_field(v, "request_id")
        & _text_field(v, "user")
        & F.forall(data, interaction_ok)
        & F.forall(movies, movie_ok)
    )


def read_requests(lines: DataFrame) -> DataFrame:
    """(line_id, malformed, request_id, seq, user, data, movies) for every line.

    A line is malformed when it is not exactly one JSON object, lacks
    request_id or seq, or holds a value of a JSON type its field cannot take.
    The strings "NaN", "Infinity" and "-Infinity" are valid watching times.
    """
    parsed = F.from_json(F.col("line"), _PARSE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    variant = one_object(F.col("line"))
    staged = lines.select("line_id", "line", parsed.alias("p"), variant.alias("v"))
    p = F.col("p")
    well_formed = (
        p.isNotNull()
        & p[_CORRUPT].isNull()
        & p["request_id"].isNotNull()
        & p["seq"].isNotNull()
        & F.col("v").isNotNull()
        & _strings_are_text(F.col("v"))
    )
    flagged = staged.select("line_id", "p", F.coalesce(well_formed, F.lit(False)).alias("ok"))
    return flagged.select(
        "line_id",
        (~F.col("ok")).alias("malformed"),
        *[F.when(F.col("ok"), p[c]).alias(c) for c in REQUEST_COLUMNS],
    )


def well_formed_requests(lines: DataFrame) -> DataFrame:
    """Parsed lines that are not malformed, with their line_id."""
    return read_requests(lines).filter(~F.col("malformed")).drop("malformed")


def latest_lines(parsed: DataFrame) -> DataFrame:
    """One request per request_id: the one on the line with the greatest line_id.

    Client retries resend a request on a new line; the newest one wins.
    """
    latest = parsed.groupBy("request_id").agg(
        F.max(F.struct("line_id", *[c for c in REQUEST_COLUMNS if c != "request_id"])).alias("r")
    )
    return latest.select("request_id", *[F.col("r")[c].alias(c) for c in ["line_id"] + REQUEST_COLUMNS if c != "request_id"])


def request_retries(lines: DataFrame) -> DataFrame:
    """(request_id, lines, first_line, last_line, same_content) for resent requests.

    Only well-formed lines count.  ``same_content`` compares parsed values, so
    spelling, spacing and escaping differences do not matter.
    """
    parsed = well_formed_requests(lines)
    content = F.struct(*[c for c in REQUEST_COLUMNS if c != "request_id"])
    return (
        parsed.groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("line_id").alias("first_line"),
            F.max("line_id").alias("last_line"),
            F.min(content).alias("lo"),
            F.max(content).alias("hi"),
        )
        .filter(F.col("lines") >= 2)
        .select("request_id", "lines", "first_line", "last_line", F.col("lo").eqNullSafe(F.col("hi")).alias("same_content"))
    )
