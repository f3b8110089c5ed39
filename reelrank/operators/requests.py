"""Operators over nested ranking requests.

A request row holds one user's viewing history (``data``) and the candidates to
order (``movies``).  Requests are independent of each other, so everything
computed for one request is computed inside its own row with Spark's
higher-order array functions: building the affinity profile, looking up each
candidate attribute, scoring and ranking need **no shuffle at all**; a job over
billions of requests is a single narrow stage.  Long-form outputs are produced
by exploding the per-row arrays at the end.

Credits and candidate attributes are sorted together by attribute, so each
candidate attribute stands beside the credits it is scored by: a request costs
one sort of its own entries, not a comparison of each with each.  Every array
that the per-row loops read is bound once per row and read as a lambda
variable, never recomputed per loop step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import (
    attribute_list,
    filled_genre,
    filled_repeat,
    filled_time,
    is_non_finite,
    order_key,
    user_key,
    widen_float,
)

REASONS = (
    "empty_history",
    "missing_attributes",
    "non_finite_time",
    "empty_candidates",
    "incomplete_candidate",
)


# ---------------------------------------------------------------------------
# Validation


def reject_reason(data: Column | None = None, movies: Column | None = None) -> Column:
    """Why a request cannot be ranked, or NULL when it can.

    The first reason that holds wins, in this order: no history; an
    interaction without its attribute struct; a NaN or infinite time; no
    candidates; a candidate without genres, lead or director.  A request is
    all or nothing: one bad element rejects it.
    """
    d = F.col("data") if data is None else data
    m = F.col("movies") if movies is None else movies
    missing = F.exists(d, lambda x: x.isNull() | x["interactions"].isNull())
    non_finite = F.exists(d, lambda x: F.coalesce(is_non_finite(x["watching_time"]), F.lit(False)))

    def incomplete(x: Column) -> Column:
        return (
            x.isNull()
            | x["genre"].isNull()
            | (F.coalesce(F.size(x["genre"]), F.lit(0)) == 0)
            | x["protagonist"].isNull()
            | (x["protagonist"] == "")
            | x["director"].isNull()
            | (x["director"] == "")
        )

    return (
        F.when(d.isNull() | (F.size(d) == 0), F.lit(REASONS[0]))
        .when(F.coalesce(missing, F.lit(False)), F.lit(REASONS[1]))
        .when(F.coalesce(non_finite, F.lit(False)), F.lit(REASONS[2]))
        .when(m.isNull() | (F.size(m) == 0), F.lit(REASONS[3]))
        .when(F.coalesce(F.exists(m, incomplete), F.lit(False)), F.lit(REASONS[4]))
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """(request_id, reason): the reject reason of every request, NULL when valid."""
    return requests.select("request_id", reject_reason().alias("reason"))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests that can be ranked (a narrow filter)."""
    return requests.filter(reject_reason().isNull())


def request_status(requests: DataFrame) -> DataFrame:
    """(request_id, success, reason): success exactly when there is no reason."""
    reason = reject_reason()
    return requests.select("request_id", reason.isNull().alias("success"), reason.alias("reason"))


def reject_reason_counts(requests: DataFrame) -> DataFrame:
    """(outcome, requests): how many requests end in each reason, or 'ok'."""
    return (
        requests.select(F.coalesce(reject_reason(), F.lit("ok")).alias("outcome"))
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


# ---------------------------------------------------------------------------
# History


def requests_to_history(requests: DataFrame) -> DataFrame:
    """Flat viewing history of every request, values unchanged, defaults not filled."""
    e = F.col("e")
    return (
        requests.select("request_id", "user", F.posexplode("data").alias("idx", "e"))
        .filter(e.isNotNull())
        .select(
            "request_id",
            F.col("idx").cast("int").alias("idx"),
            "user",
            e["movie_id"].alias("movie_id"),
            e["watching_time"].alias("watching_time"),
            e["watching_repeat"].alias("watching_repeat"),
            e["interactions"]["genre"].alias("genre"),
            e["interactions"]["protagonist"].alias("protagonist"),
            e["interactions"]["director"].alias("director"),
        )
    )


def unnest_history(requests: DataFrame) -> DataFrame:
    """One row per interaction of each valid request, with defaults filled."""
    e = F.col("e")
    a = e["interactions"]
    return valid_requests(requests).select("request_id", F.posexplode("data").alias("idx", "e")).select(
        "request_id",
        F.col("idx").cast("int").alias("idx"),
        e["movie_id"].alias("movie_id"),
        filled_time(e["watching_time"]).alias("watching_time"),
        filled_repeat(e["watching_repeat"]).alias("watching_repeat"),
        filled_genre(a["genre"]).alias("genre"),
        F.coalesce(a["protagonist"], F.lit("")).alias("protagonist"),
        F.coalesce(a["director"], F.lit("")).alias("director"),
    )


def _weighted_interactions(data: Column) -> Column:
    """array<struct<attrs, weight>>: each interaction's attributes and weight."""
    return F.transform(
        data,
        lambda d: F.struct(
            attribute_list(d["interactions"]["genre"], d["interactions"]["protagonist"], d["interactions"]["director"]).alias("attrs"),
            (filled_repeat(d["watching_repeat"]) * (filled_time(d["watching_time"]) / F.lit(60.0))).alias("weight"),
        ),
    )


def contributions(data: Column) -> Column:
    """array<struct<attribute, weight>>: every credit of a history, in credit order."""
    return F.flatten(
        F.transform(
            _weighted_interactions(data),
            lambda x: F.transform(x["attrs"], lambda a: F.struct(a.alias("attribute"), x["weight"].alias("weight"))),
        )
    )


def attribute_contributions(requests: DataFrame) -> DataFrame:
    """One row per credit: each interaction's weight to each genre, its lead and director."""
    x = F.col("x")
    return (
        valid_requests(requests)
        .select("request_id", F.posexplode(_weighted_interactions(F.col("data"))).alias("idx", "x"))
        .select("request_id", "idx", F.posexplode(x["attrs"]).alias("slot", "attribute"), x["weight"].alias("weight"))
        .select(
            "request_id",
            F.col("idx").cast("int").alias("idx"),
            F.col("slot").cast("int").alias("slot"),
            "attribute",
            "weight",
        )
    )


# ---------------------------------------------------------------------------
# Per-row affinity sums


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body`` as a lambda variable.

    Catalyst inlines a computed column into every lambda that reads it, which
    would recompute it per loop step; binding it through a one-element
    aggregate keeps it computed once.
    """
    return F.aggregate(F.array(F.lit(0)), value, lambda acc, _: acc, body)


def _credit_entries(prior: Column | None) -> Column:
    """array<struct<a, i, x, pos, slot>>: the prior's entries and the history's credits, in the order they add up."""

    def entry(attribute: Column, i: Column, amount: Column) -> Column:
        none = F.lit(None).cast("int")
        return F.struct(attribute.alias("a"), i.alias("i"), amount.alias("x"), none.alias("pos"), none.alias("slot"))

    credits = F.transform(contributions(F.col("data")), lambda c, i: entry(c["attribute"], i, c["weight"]))
    if prior is None:
        return credits
    return F.concat(F.transform(prior, lambda p, i: entry(p["attribute"], i - F.size(prior), p["affinity"])), credits)


def _per_attribute(entries: Column, body) -> Column:
    """``body(entries of one attribute, their sum)`` for each distinct attribute of the row.

    Sorting makes each attribute's entries neighbours, so every entry is
    visited once, however many there are; within an attribute they are added
    in order, as a running profile would.
    """

    def first_of_each(rows: Column) -> Column:
        marked = F.transform(rows, lambda r, i: F.when((i == 0) | (F.get(rows, i - 1)["a"] != r["a"]), i))
        return F.filter(marked, lambda i: i.isNotNull())

    def each(rows: Column, starts: Column) -> Column:
        def one(start: Column, n: Column) -> Column:
            end = F.coalesce(F.get(starts, n + 1), F.size(rows))
            return _let(F.slice(rows, start + 1, end - start), lambda own: _let(
                F.aggregate(own, F.lit(0.0), lambda s, r: s + r["x"]), lambda total: body(own, total)))

        return F.transform(starts, one)

    return _let(F.sort_array(entries), lambda rows: _let(first_of_each(rows), lambda starts: each(rows, starts)))


def _profile_rows(frame: DataFrame, prior: Column | None) -> DataFrame:
    entries = _per_attribute(
        _credit_entries(prior), lambda own, total: F.struct(F.get(own, F.lit(0))["a"].alias("attribute"), total.alias("affinity")))
    return frame.select("request_id", F.inline(entries)).select("request_id", "attribute", "affinity")


def affinity_profile(requests: DataFrame) -> DataFrame:
    """(request_id, attribute, affinity): each valid request's profile, no prior."""
    return _profile_rows(valid_requests(requests), None)


PRIOR_TYPE = "array<struct<attribute:string,affinity:double>>"


def prior_arrays(prior: DataFrame) -> DataFrame:
    """(prior_user, prior): each user's earlier profile as one array.

    NULL affinities count 0 and repeated pairs are kept, so they add.  A
    user's array holds at most one entry per prior row of that user, which is
    bounded by the attribute vocabulary rather than by the history.
    """
    return prior.filter(F.col("attribute").isNotNull()).groupBy(F.col("user").alias("prior_user")).agg(
        F.collect_list(F.struct(F.col("attribute"), F.coalesce(F.col("affinity"), F.lit(0.0)).alias("affinity"))).alias("prior")
    )


def with_prior(requests: DataFrame, prior: DataFrame | None) -> DataFrame:
    """Requests with a ``prior`` column: the user's earlier profile, empty when none.

    A request's prior is every prior row whose user equals the request's user
    exactly; a NULL request user matches the prior user ''.  The planner picks
    the join by size, and splits the busiest users when it shuffles.
    """
    if prior is None:
        return requests.withColumn("prior", F.array().cast(PRIOR_TYPE))
    arrays = prior_arrays(prior)
    joined = requests.join(arrays, user_key(requests["user"]) == arrays["prior_user"], "left")
    return joined.drop("prior_user").withColumn("prior", F.coalesce(F.col("prior"), F.array().cast(PRIOR_TYPE)))


def merge_prior(requests: DataFrame, prior: DataFrame) -> DataFrame:
    """(request_id, attribute, affinity): each valid request's profile plus its user's prior."""
    return _profile_rows(with_prior(valid_requests(requests), prior), F.col("prior"))


# ---------------------------------------------------------------------------
# Candidates, scores and ranks


def _candidate_slots(movies: Column) -> Column:
    """array<struct<pos, slot, attribute>> over every candidate attribute, in order."""
    return F.flatten(
        F.transform(
            movies,
            lambda m, i: F.transform(
                attribute_list(m["genre"], m["protagonist"], m["director"]),
                lambda a, j: F.struct(i.alias("pos"), j.alias("slot"), a.alias("attribute")),
            ),
        )
    )


def candidate_attributes(requests: DataFrame) -> DataFrame:
    """(request_id, pos, slot, attribute) for every candidate attribute of valid requests."""
    return (
        valid_requests(requests)
        .select("request_id", F.inline(_candidate_slots(F.col("movies"))))
        .select("request_id", "pos", "slot", "attribute")
    )


def _slot_affinities(prior: Column | None, movies: Column) -> Column:
    """array<struct<pos, slot, attribute, affinity>> for every candidate attribute, in order; a miss counts 0.

    Candidate attributes are sorted in among the credits, adding nothing, and
    so meet the sum of their attribute without a search.
    """
    last = F.lit(2**31 - 1)
    wanted = F.transform(_candidate_slots(movies), lambda s: F.struct(
        s["attribute"].alias("a"), last.alias("i"), F.lit(0.0).alias("x"), s["pos"].alias("pos"), s["slot"].alias("slot")))
    found = _per_attribute(
        F.concat(_credit_entries(prior), wanted),
        lambda own, total: F.transform(F.filter(own, lambda r: r["pos"].isNotNull()), lambda r: F.struct(
            r["pos"].alias("pos"), r["slot"].alias("slot"), r["a"].alias("attribute"), total.alias("affinity"))))
    return F.sort_array(F.flatten(found))


def affinity_lookup(requests: DataFrame) -> DataFrame:
    """(request_id, pos, slot, attribute, affinity): each candidate attribute's affinity, misses 0."""
    return valid_requests(requests).select("request_id", F.inline(_slot_affinities(None, F.col("movies")))).select(
        "request_id", "pos", "slot", "attribute", "affinity"
    )


def _scores(prior: Column | None, movies: Column) -> Column:
    """array<double>: each candidate's score, the sum of its attributes' affinities in slot order."""

    def summed(slots: Column, starts: Column) -> Column:
        def one(start: Column, pos: Column) -> Column:
            end = F.coalesce(F.get(starts, pos + 1), F.size(slots))
            return F.aggregate(F.slice(slots, start + 1, end - start), F.lit(0.0), lambda s, r: s + r["affinity"])

        return F.transform(starts, one)

    def first_slots(slots: Column) -> Column:
        return F.filter(F.transform(slots, lambda r, i: F.when(r["slot"] == 0, i)), lambda i: i.isNotNull())

    return _let(_slot_affinities(prior, movies), lambda slots: _let(first_slots(slots), lambda starts: summed(slots, starts)))


def _ranked(prior: Column | None, scale: int) -> Column:
    """array<struct<key, pos, score, movie>> sorted into rank order.

    Order is by score rounded to ``scale`` places, highest first, then position.
    """

    def order(movies: Column, scores: Column) -> Column:
        rows = F.transform(scores, lambda s, i: F.struct(order_key(s, scale).alias("key"), i.alias("pos"), s.alias("score")))
        return F.transform(F.sort_array(rows), lambda r: F.struct(
            r["key"].alias("key"), r["pos"].alias("pos"), r["score"].alias("score"), F.get(movies, r["pos"]).alias("movie")))

    return _let(F.col("movies"), lambda movies: _let(_scores(prior, movies), lambda scores: order(movies, scores)))


def ranked_candidates(requests: DataFrame, prior: DataFrame | None = None, scale: int = 6) -> DataFrame:
    """(request_id, seq, user, pos, movie, score, rank) for every candidate of valid requests."""
    frame = valid_requests(requests)
    prior_col = None
    if prior is not None:
        frame = with_prior(frame, prior)
        prior_col = F.col("prior")
    r = F.col("r")
    return frame.select("request_id", "seq", "user", F.posexplode(_ranked(prior_col, scale)).alias("i", "r")).select(
        "request_id",
        "seq",
        "user",
        r["pos"].alias("pos"),
        r["movie"].alias("movie"),
        r["score"].alias("score"),
        (F.col("i") + 1).cast("int").alias("rank"),
    )


def candidate_scores(requests: DataFrame) -> DataFrame:
    """(request_id, pos, score): each candidate's score against its request's profile."""
    return valid_requests(requests).select("request_id", F.posexplode(_scores(None, F.col("movies"))).alias("pos", "score"))


def rank_candidates(requests: DataFrame, scale: int = 6) -> DataFrame:
    """(request_id, pos, score, rank): candidates ordered by rounded score, then position."""
    return ranked_candidates(requests, scale=scale).select("request_id", "pos", "score", "rank")


def recommend(requests: DataFrame, prior: DataFrame | None = None, scale: int = 6) -> DataFrame:
    """Rank every valid request's candidates against its history plus the user's prior.

    Rejected requests give no rows; requests never affect each other.
    """
    return ranked_candidates(requests, prior, scale)


def recommendation_documents(requests: DataFrame, prior: DataFrame | None = None, scale: int = 6) -> DataFrame:
    """(request_id, seq, user, movies): each valid request's candidates in rank order, no scores."""
    frame = valid_requests(requests)
    prior_col = None
    if prior is not None:
        frame = with_prior(frame, prior)
        prior_col = F.col("prior")
    return frame.select(
        "request_id",
        "seq",
        "user",
        F.transform(_ranked(prior_col, scale), lambda c: c["movie"]).alias("movies"),
    )


__all__ = [
    "REASONS",
    "affinity_lookup",
    "affinity_profile",
    "attribute_contributions",
    "candidate_attributes",
    "candidate_scores",
    "contributions",
    "merge_prior",
    "prior_arrays",
    "rank_candidates",
    "ranked_candidates",
    "recommend",
    "recommendation_documents",
    "reject_reason",
    "reject_reason_counts",
    "request_status",
    "requests_to_history",
    "unnest_history",
    "valid_requests",
    "validate_requests",
    "widen_float",
    "with_prior",
]
