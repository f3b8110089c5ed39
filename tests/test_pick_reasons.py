"""Reasons for picks, worked out by hand."""

from reelrank.operators.pick_reasons import because_you_watched

HISTORY = ("user string, movie_id string, watching_time float, watching_repeat int, genre array<string>, "
           "protagonist string, director string")
CATALOG = "pos bigint, id string, genre array<string>, protagonist string, director string"


def test_reasons(spark):
    history = spark.createDataFrame([
        ("u", "a", 60.0, 1, ["War", "War"], "P", "D"),     # credits War twice
        ("u", "b", 90.0, 2, ["Noir"], "Q", None),          # 3 for Q
        ("u", "b", 60.0, 1, ["Noir"], "Q", None),          # and 1 more
        ("u", "picked", 600.0, 1, ["War"], "Q", "Q"),      # the greatest part, but of the pick itself
        ("u", None, 600.0, 9, ["War"], "Q", "Q"),
        ("u", "", 600.0, 9, ["War"], "Q", "Q"),
        ("u", "nan", float("nan"), 9, ["War"], "Q", "Q"),
        ("u", "minus", -60.0, 1, ["Only"], "X", "Y"),
        (None, "z", 60.0, 1, ["War"], "P", "D"),
        (None, "c", 60.0, 1, ["War"], "P", "D"),           # equal to z, and the lesser id
    ], HISTORY)
    catalog = spark.createDataFrame([
        (0, "picked", ["War", "War"], "Q", "E"),           # a: 2 x 2 War; b: 4 for Q
        (1, "other", ["Noir"], "Q", "Q"),                  # b: 4 Noir and 2 x 4 for Q
        (2, "none", ["Only"], "X", "Y"),                   # only a part below 0
    ], CATALOG)
    picks = spark.createDataFrame(
        [("u", 1, 0, "picked", 0.0), ("u", 2, 1, "other", 0.0), ("u", 3, 2, "none", 0.0), ("", 1, 0, "picked", 0.0),
         ("prior only", 1, 0, "picked", 0.0)], "user string, rank int, pos bigint, movie_id string, score double")
    got = {(r.user, r.rank): (r.because_id, r.credit) for r in because_you_watched(picks, history, catalog).collect()}
    # "picked" raises "other" by 10 for Q as lead and director of each: 4 x 10.
    assert got == {("u", 1): ("a", 4.0), ("u", 2): ("picked", 40.0), ("u", 3): (None, None), ("", 1): ("c", 2.0),
                   ("prior only", 1): (None, None)}


def test_nothing_moves_after_picks_meet_viewing(spark):
    history, catalog = spark.createDataFrame([], HISTORY), spark.createDataFrame([], CATALOG)
    picks = spark.createDataFrame([], "user string, rank int, pos bigint, movie_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = because_you_watched(picks, history, catalog)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange" not in plan[:plan.index("SortMergeJoin")]
