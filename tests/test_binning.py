from pyspark.sql import functions as F

from tidewater.operators.binning import equal_width_histogram
from tidewater.operators.stats import two_sample_t_test


def test_values_lie_within_the_edges_of_their_bin(spark):
    values = [round(5.2 + 0.1 * i, 1) for i in range(46)]
    rows = equal_width_histogram(spark.createDataFrame([("w", v) for v in values], "f string, v double"), "v", 15, ["f"]).collect()
    for r in rows:
        last = r.bin == 15
        assert r.n == sum(r.bin_lo <= v < r.bin_hi or (last and v >= r.bin_hi) for v in values), r


def test_constant_groups_keep_their_degrees_of_freedom(spark):
    rows = spark.createDataFrame([(i < 3, 1.0) for i in range(7)], "flag boolean, v double")
    got = two_sample_t_test(rows, "v", "flag", names=("x", "y")).select("t_stat", F.col("dof")).first()
    assert (got.t_stat, got.dof) == (None, 5.0)
