import pytest

from tidewater.operators.tables import (
    arg_min,
    composition_shares,
    filter_differs,
    group_size,
    mask_where,
    range_normalize,
    slice_between,
    take_rows,
)
from pyspark.sql import functions as F


def test_filter_differs_keeps_missing(spark):
    df = spark.createDataFrame([(1, "a", "a"), (2, "a", "b"), (3, None, "b"), (4, None, None)], "i int, a string, b string")
    assert sorted(r.i for r in filter_differs(df, "a", "b").collect()) == [2, 3, 4]


def test_mask_and_slice(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(6)], "i int, v double")
    masked = df.select("i", mask_where(F.col("v"), F.col("v") > 3).alias("m")).collect()
    assert [r.m for r in sorted(masked)] == [0.0, 1.0, 2.0, 3.0, None, None]
    assert sorted(r.i for r in slice_between(df, "i", F.lit(2), F.lit(4)).collect()) == [2, 3, 4]


def test_take_rows_positions(spark):
    df = spark.createDataFrame([(k, i) for k in ("x", "y") for i in range(5)], "k string, i int")
    got = sorted((r.k, r.i) for r in take_rows(df, ["i"], [0, 1, 2, -2], keys=["k"]).collect())
    assert got == [("x", 0), ("x", 1), ("x", 2), ("x", 3), ("y", 0), ("y", 1), ("y", 2), ("y", 3)]


def test_arg_min_first_wins(spark):
    df = spark.createDataFrame([("s", 1, "q1", 5.0), ("s", 2, "q2", 3.0), ("s", 3, "q3", 3.0), ("s", 4, "q4", None)], "k string, o int, q string, v double")
    assert arg_min(df, "v", "q", "o", ["k"]).collect()[0]["q_at_min"] == "q2"


def test_range_normalize_and_shares(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", None), ("b", 2.0), ("b", 2.0)], "k string, v double")
    got = sorted((r.k, r.v, r.n) for r in range_normalize(df, "v", ["k"], 0.5, 10.0, out="n").collect() if r.v is not None)
    assert got == [("a", 1.0, 5.0), ("a", 3.0, 15.0), ("b", 2.0, None), ("b", 2.0, None)]
    whole = {r.v: r.n for r in range_normalize(df, "v", [], out="n").collect() if r.v is not None}
    assert whole == {1.0: 0.0, 2.0: 0.5, 3.0: 1.0}
    parts = spark.createDataFrame([(1, 1, 1, 1), (2, 0, 0, 0)], "id int, a int, b int, c int")
    shares = {(r.id, r.part): r.share_pct for r in composition_shares(parts, ["id"], ["a", "b", "c"]).collect()}
    assert shares[(1, "a")] == pytest.approx(33.3) and shares[(2, "b")] is None


def test_group_size_drops_missing_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, None)], "x int, y string")
    assert sorted(tuple(r) for r in group_size(df, ["x", "y"]).collect()) == [(1, "a", 2)]
