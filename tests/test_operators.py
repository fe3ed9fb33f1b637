"""Relational building blocks on hand-made rows."""

from collections import Counter

from marquee.operators.copies import expand_copies
from marquee.operators.latest import latest_by
from marquee.operators.membership import not_in_filter


def test_expand_copies_small_and_blocked(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("c", 7)], "k string, count bigint")
    got = Counter((r["k"], r["copy"]) for r in expand_copies(df, "count", block=2).collect())
    want = Counter([("a", i) for i in (1, 2, 3)] + [("b", 1)] + [("c", i) for i in range(1, 8)])
    assert got == want


def test_latest_by_picks_greatest_order(spark):
    df = spark.createDataFrame([("x", 1, 5, "old"), ("x", 2, 1, "new"), ("x", 2, 0, "mid"), ("y", 0, 0, "only")],
                               "k string, a int, b int, v string")
    got = {r["k"]: r["v"] for r in latest_by(df, ["k"], ["a", "b"]).collect()}
    assert got == {"x": "new", "y": "only"}


def test_not_in_null_semantics(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "v string")
    def run(right_rows):
        right = spark.createDataFrame(right_rows, "w string")
        return sorted((r["v"] or "<null>") for r in not_in_filter(left, "v", right, "w").collect())
    assert run([]) == ["<null>", "a", "b"]
    assert run([("a",)]) == ["b"]
    assert run([("a",), (None,)]) == []
