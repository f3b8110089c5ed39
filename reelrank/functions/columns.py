"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they run inside the JVM (and
inside whole-stage code generation where Spark supports it); none calls Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places that scores and affinities are rounded to before ordering.
# Sums of the same weights in a different order differ in the last bits;
# rounding makes such scores tie, and ties fall back to input position.
SCORE_SCALE = 6

# Minutes per unit of engagement weight.
MINUTES = 60.0


def widen_float(c: Column) -> Column:
    """FLOAT to DOUBLE through the float's shortest decimal text.

    A plain cast turns 0.1f into 0.10000000149011612; going through the text
    gives exactly 0.1, which is what a JSON decoder hands to Python.  NaN and
    the infinities survive the round trip.
    """
    return c.cast("string").cast("double")


def is_non_finite(c: Column) -> Column:
    """True for NaN and both infinities, NULL for NULL."""
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def filled_time(c: Column) -> Column:
    """Watching time as a double, absent time counting 0."""
    return F.coalesce(widen_float(c), F.lit(0.0))


def filled_repeat(c: Column) -> Column:
    """Repeat count with absent or 0 read as 1 (an unset field decodes as 0)."""
    return F.when(c.isNull() | (c == 0), F.lit(1)).otherwise(c)


def interaction_weight(repeat: Column, time: Column) -> Column:
    """Engagement weight repeat * (time / 60), NULL when the time is not finite."""
    w = filled_repeat(repeat) * (filled_time(time) / F.lit(MINUTES))
    return F.when(F.coalesce(is_non_finite(time), F.lit(False)), F.lit(None).cast("double")).otherwise(w)


def filled_genre(c: Column) -> Column:
    """Genre list with NULL read as empty and NULL elements read as ''."""
    empty = F.array().cast("array<string>")
    return F.transform(F.coalesce(c, empty), lambda g: F.coalesce(g, F.lit("")))


def attribute_list(genre: Column, protagonist: Column, director: Column) -> Column:
    """Every attribute an item credits: its genres in order, then lead, then director.

    Genres and people share one namespace; absent people credit the key ''.
    Slot i of the result is the attribute's 'slot' number.
    """
    people = F.array(F.coalesce(protagonist, F.lit("")), F.coalesce(director, F.lit("")))
    return F.concat(filled_genre(genre), people)


def order_key(score: Column, scale: int = SCORE_SCALE) -> Column:
    """Ascending sort key that orders scores highest first after rounding.

    Adding 0.0 turns -0.0 into 0.0 so that a rounded zero ties with zero.
    """
    return -F.round(score, scale) + F.lit(0.0)


def null_if_empty(c: Column) -> Column:
    """NULL for '' so that JSON writers leave the field out."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def user_key(c: Column) -> Column:
    """History users with NULL read as '' (both mean 'no user')."""
    return F.coalesce(c, F.lit(""))


def store_key(user: Column) -> Column:
    """Key of a user's entry in the ranking store; no user gives the id 'None'."""
    u = F.when(user.isNull() | (user == ""), F.lit("None")).otherwise(user)
    return F.concat(F.lit("user:"), u, F.lit(":recommendations"))


def document_json(user: Column, movies: Column) -> Column:
    """JSON text of a stored ranking: {"user": ..., "movies": [...]}.

    The user is JSON null when absent or ''.  Movie fields that are NULL or ''
    are left out, NULL genre elements are written as '', and no scores appear.
    """
    clean = F.transform(
        movies,
        lambda m: F.struct(
            null_if_empty(m["id"]).alias("id"),
            null_if_empty(m["url"]).alias("url"),
            null_if_empty(m["title"]).alias("title"),
            F.transform(m["genre"], lambda g: F.coalesce(g, F.lit(""))).alias("genre"),
            null_if_empty(m["protagonist"]).alias("protagonist"),
            null_if_empty(m["director"]).alias("director"),
        ),
    )
    has_user = user.isNotNull() & (user != "")
    user_json = F.when(has_user, F.to_json(F.array(user)).substr(F.lit(2), F.length(F.to_json(F.array(user))) - 2))
    return F.concat(
        F.lit('{"user":'),
        F.coalesce(user_json, F.lit("null")),
        F.lit(',"movies":'),
        F.to_json(clean),
        F.lit("}"),
    )
