import pytest
from pyspark.sql import functions as F

from tidewater.operators.reshape import quarter_labels, quarterly_mean_array
from tidewater.operators.sequence import downturn_summary
from tidewater.plans import housing

LABELS = quarter_labels("2000q1", "2016q3")


def _long_means(spark, root):
    rows = housing.home_values(spark, root).dropDuplicates(["region_id"])
    names = F.array(*[F.lit(q) for q in LABELS])
    arr = quarterly_mean_array(rows, "2000q1", "2016q3")
    return rows.select("region_id", "state", F.posexplode(F.arrays_zip(names.alias("quarter"), arr.alias("v"))).alias("pos", "z")).select(
        "region_id", "state", "pos", "z.quarter", "z.v"
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_regional_downturns_match_window_form(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    want = downturn_summary(_long_means(spark, root), "v", "pos", "quarter", keys=["region_id"])
    got = housing.regional_price_downturns(spark, root)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_state_downturns_match_window_form(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    per_state = _long_means(spark, root).groupBy("state", "pos", "quarter").agg(F.avg("v").alias("v"))
    want = downturn_summary(per_state, "v", "pos", "quarter", keys=["state"])
    got = housing.state_price_downturns(spark, root)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_forward_fill_matches_pandas(spark, data_dir):
    root = f"{data_dir}/odd"
    got = housing.monthly_prices_forward_filled(spark, root).toPandas().sort_values(["region_id", "month"])
    want = got[["region_id", "month", "value"]].copy()
    want["filled_value"] = want.groupby("region_id")["value"].ffill()
    assert got["filled_value"].reset_index(drop=True).equals(want["filled_value"].reset_index(drop=True))
    assert got.groupby("region_id").size().eq(245).all()


def test_histogram_counts_cover_every_value(spark, data_dir):
    root = f"{data_dir}/odd"
    hist = housing.home_value_histogram(spark, root)
    counts = {r.state: r.n for r in hist.groupBy("state").agg(F.sum("n").alias("n")).collect()}
    vals = housing.home_values(spark, root).dropDuplicates(["region_id"]).where(F.col("m2016_08").isNotNull())
    want = {r.state: r["count"] for r in vals.groupBy("state").count().collect()}
    assert counts == want
    assert hist.groupBy("state").count().where("count != 10").count() == 0


def test_price_ratio_rows_and_nulls(spark, data_dir):
    root = f"{data_dir}/odd"
    df = housing.downturn_price_ratio(spark, root)
    assert df.count() == housing.home_values(spark, root).count()
    bad = df.where(F.col("price_ratio").isNotNull() & ((F.col("price_bottom") == 0) | F.col("price_start").isNull()))
    assert bad.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_state_ratio_prices_equal_quarterly_means(spark, data_dir, scale):
    from tidewater.operators.reshape import quarter_index

    root = f"{data_dir}/{scale}"
    got = housing.state_downturn_price_ratio(spark, root)
    rows = housing.home_values(spark, root)
    means = rows.select("region_id", quarterly_mean_array(rows, "2000q1", "2016q3").alias("_q")).dropDuplicates(["region_id"])
    joined = got.join(means, "region_id")
    check = joined.select(
        "price_start",
        "price_bottom",
        F.get(F.col("_q"), quarter_index(F.col("start_quarter"), "2000q1")).alias("want_start"),
        F.get(F.col("_q"), quarter_index(F.col("bottom_quarter"), "2000q1")).alias("want_bottom"),
    ).collect()
    assert check
    for r in check:
        for a, b in ((r.price_start, r.want_start), (r.price_bottom, r.want_bottom)):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12)


def test_housing_quarterly_means_match_unpivoted_means(spark, data_dir):
    root = f"{data_dir}/odd"
    wide = housing.housing_quarterly_means(spark, root)
    assert wide.count() == housing.home_values(spark, root).count()
    assert wide.columns[:3] == ["region_id", "state", "region_name"] and wide.columns[3:] == LABELS
    long = _long_means(spark, root)
    want = {(r.region_id, r.quarter): r.v for r in long.collect()}
    for r in wide.dropDuplicates(["region_id"]).collect():
        for q in ("2000q1", "2008q4", "2016q3"):
            a, b = r[q], want[(r.region_id, q)]
            assert (a is None and b is None) or a == pytest.approx(b)
