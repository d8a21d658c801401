import duckdb
from pyspark.sql import functions as F

from duck_tables import duck_views
from tidewater.operators.sequence import downturn_summary, forward_fill, with_downturn_labels
from tidewater.plans import gdp

QUARTERS = [f"{2000 + i // 4}q{i % 4 + 1}" for i in range(12)]

# Hand-worked series: (values, start, bottom, end)
CASES = {
    "a": ([10, 11, 9, 8, 8, 9, 10, 7], "2000q2", "2000q4", "2001q3"),  # start is the peak; first low wins
    "b": ([1, 2, 3, 4], None, None, None),  # no downturn
    "c": ([5, 4, 3, 4], "2000q1", None, None),  # no recovery yet
    "d": ([5, 4, 4, 3], None, None, None),  # a flat quarter breaks the run
    "e": ([9, 8, 7, 8, 6, 7, 8], "2000q1", "2001q1", "2001q3"),  # one quarter of growth is no end
    "f": ([5, None, 4, 3, 2, 3, 4], "2000q3", "2001q1", "2001q3"),  # a null breaks a run
}


def _long(spark):
    rows = []
    for name, (vals, *_ ) in CASES.items():
        for i, v in enumerate(vals):
            rows.append((name, i, QUARTERS[i], None if v is None else float(v)))
    return spark.createDataFrame(rows, "series string, pos int, period string, value double")


def test_downturn_long_form(spark):
    out = downturn_summary(_long(spark).repartition(3), "value", "pos", "period", keys=["series"])
    got = {r.series: (r.start_quarter, r.bottom_quarter, r.end_quarter) for r in out.collect()}
    assert got == {k: (s, b, e) for k, (_, s, b, e) in CASES.items()}
    first = {r.series: r.first_decline_quarter for r in out.collect()}
    assert first["a"] == "2000q3" and first["b"] is None


def test_downturn_array_form_matches_long_form(spark):
    rows = [(k, [None if v is None else float(v) for v in vals] + [None] * 0) for k, (vals, *_) in CASES.items()]
    df = spark.createDataFrame(rows, "series string, vals array<double>")
    out = {}
    for k, (vals, *_rest) in CASES.items():
        sub = with_downturn_labels(df.where(F.col("series") == k), "vals", QUARTERS[: len(vals)], keep=[])
        r = sub.collect()[0]
        out[k] = (r.start_quarter, r.bottom_quarter, r.end_quarter)
    assert out == {k: (s, b, e) for k, (_, s, b, e) in CASES.items()}


def test_forward_fill_blocked_equals_plain(spark):
    rows = [(1, i, None if i % 3 else f"h{i}") for i in range(1, 40)] + [(2, i, None) for i in range(1, 5)]
    rows += [(3, i, "x" if i == 2 else None) for i in range(1, 30)]
    df = spark.createDataFrame(rows, "k int, n int, v string")
    plain = forward_fill(df, "v", "n", keys=["k"], out="f").select("k", "n", "f")
    blocked = forward_fill(df.withColumn("b", F.floor(F.col("n") / 4)), "v", "n", keys=["k"], out="f", block_col="b")
    assert sorted(plain.collect()) == sorted(blocked.select("k", "n", "f").collect())


def test_flagship_matches_sql(spark, sf001):
    got = sorted(tuple(r) for r in gdp.gdp_downturn_summary(spark, sf001).collect())
    con = duck_views(duckdb.connect(), sf001, ["gdp_sheet_lines"])
    want = sorted(con.sql(gdp.GDP_DOWNTURN_SUMMARY_SQL).fetchall())
    assert got == want and len(got) > 0


def test_quarter_changes(spark, sf001):
    df = gdp.gdp_quarter_changes(spark, sf001)
    rows = df.where(F.col("sheet_id") == 1).orderBy("quarter").collect()
    assert rows[0].prev_value is None and rows[-1].next_value is None
    r = rows[5]
    assert abs(r.growth - (r.value - r.prev_value) / r.prev_value) < 1e-12
    assert rows[0].quarter == "2000q1"
