"""Quality rules whose limits adapt to each language and source.

Every text is measured, and each measure is summed up per language and source
in a quantile sketch: counts of values in buckets whose width grows with the
value.  Sketches of parts add up to the sketch of the whole, so partial sums
are exact and the same on every run.  A text is kept when it passes two base
rules and none of its measures lies far outside what its group's quantiles
call usual.  All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import saved

SPACE = r"[ \t\n\x0B\f\r]+"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each measure with the outer quantile that its limits are read from, and its least meaningful distance: closer to that
# quantile is never unusual.  Junk may fill a tenth of a group with symbols or odd words, but repeats are rare in all texts.
MEASURES = {"word_length": (0.9, 0.3), "symbols": (0.85, 0.1), "dup_lines": (0.95, 0.1), "repeats": (0.95, 0.05)}
ACCURACY = 0.01
FENCE = 2.0  # how many times its distance from the median a text may lie beyond the outer quantile
LEAST_GROUP = 100  # smaller groups use their language's sketch


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in 3-word windows that occur at least twice among ``words``.

    Windows are compared by a 64-bit hash, sorted with their positions.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("p")))

    def covered(s: Column) -> Column:
        twice = F.filter(s, lambda x, j: F.get(s, j - 1)["h"].eqNullSafe(x["h"]) | F.get(s, j + 1)["h"].eqNullSafe(x["h"]))
        starts = F.sort_array(F.transform(twice, lambda x: x["p"]))
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, p: F.struct(
            (a["n"] + p + 3 - F.greatest(p, a["end"])).alias("n"), (p + 3).alias("end")), lambda a: a["n"])

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(_let(F.sort_array(windows), covered))


def measure(docs: DataFrame, column: str = "text") -> DataFrame:
    """Add the counts to every row (null text: no words).

    Words are runs of anything but ASCII white space; ``word_chars`` their code
    points; ``n_symbols`` the characters ``#*$%&|<>``; ``n_dup_lines`` lines
    with a word that equal an earlier line; ``n_repeat_words`` words in 3-word
    windows found at least twice in the text.
    """
    text = F.coalesce(F.col(column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    split = docs.withColumn("words_", F.filter(F.split(text, SPACE), lambda w: w != ""))
    return split.withColumns({
        "n_words": F.size("words_").cast("long"),
        "word_chars": F.length(F.array_join("words_", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _let(F.col("words_"), _repeated_words).cast("long"),
    }).drop("words_")


def base_failed() -> Column:
    """Under 50 words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _measures() -> dict[str, Column]:
    n = F.greatest("n_words", F.lit(1))
    return {"word_length": F.col("word_chars") / n, "symbols": F.col("n_symbols") / n,
            "dup_lines": 10 * F.col("n_dup_lines") / n, "repeats": F.col("n_repeat_words") / n}


def sketch(measured: DataFrame, keys: list[str]) -> DataFrame:
    """Bucket counts (keys, measure, bucket, n) of every measure; add up ``n`` to merge sketches."""
    width = F.log(F.lit((1 + ACCURACY) / (1 - ACCURACY)))
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), F.floor(F.log1p(100 * value) / width).alias("bucket"))
                               for name, value in _measures().items()))).alias("x")
    return measured.select(*keys, each).groupBy(*keys, "x.measure", "x.bucket").agg(F.count("*").alias("n"))


def limits(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: ``size`` and a map ``limits`` from measure to its usual range, read from outer quantiles."""
    from pyspark.sql import Window

    width = F.log(F.lit((1 + ACCURACY) / (1 - ACCURACY)))
    of = Window.partitionBy(*keys, "measure")
    ranked = sketches.withColumns({"upto": F.sum("n").over(of.orderBy("bucket")), "size": F.sum("n").over(of)})
    value = F.expm1((F.col("bucket") + 0.5) * width) / 100

    def of_measure(k: int) -> Column:
        return F.create_map(*(x for name, s in MEASURES.items() for x in (F.lit(name), F.lit(s[k]))))[F.col("measure")]

    def quantile(q: Column) -> Column:
        return F.min(F.when(F.col("upto") >= q * F.col("size"), value))

    outer, slack = of_measure(0), of_measure(1)
    quantiles = ranked.groupBy(*keys, "measure").agg(
        F.max("size").alias("size"), quantile(1 - outer).alias("a"), quantile(F.lit(0.5)).alias("m"), quantile(outer).alias("b"))
    low = F.col("a") - F.greatest(FENCE * (F.col("m") - F.col("a")), slack)
    high = F.col("b") + F.greatest(FENCE * (F.col("b") - F.col("m")), slack)
    return quantiles.groupBy(*keys).agg(F.max("size").alias("size"), F.map_from_entries(F.collect_list(F.struct(
        "measure", F.struct(low.alias("low"), high.alias("high"))))).alias("limits"))


def judge(docs: DataFrame, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """The counts, ``base_failed`` and ``kept`` of every row of ``docs``, with its id, lang and source.

    Texts that fail a base rule do not shape the limits.  Null languages and
    sources are groups of their own; a group too small to tell what is usual
    is judged by its language's limits.
    """
    columns = [id_column, "lang", "source", *COUNTS]
    measured = saved(measure(docs.select(id_column, "lang", "source", column), column).select(*columns), "measures")
    measured = measured.withColumn("base_failed", base_failed())
    fine = sketch(measured.where("not base_failed"), ["lang", "source"])
    coarse = fine.groupBy("lang", "measure", "bucket").agg(F.sum("n").alias("n"))
    by_source = limits(fine, ["lang", "source"]).where(F.col("size") >= LEAST_GROUP).select(
        F.col("lang").alias("l"), F.col("source").alias("s"), F.col("limits").alias("own"))
    by_lang = limits(coarse, ["lang"]).select(F.col("lang").alias("l2"), F.col("limits").alias("wide"))
    joined = measured.join(by_source, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    joined = joined.join(by_lang, F.col("lang").eqNullSafe(F.col("l2")), "left").withColumn("used", F.coalesce("own", "wide"))
    usual = F.lit(True)
    for name, value in _measures().items():
        usual = usual & value.between(F.col("used")[name]["low"], F.col("used")[name]["high"])
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True))).select(*columns, "base_failed", "kept")
