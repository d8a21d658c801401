"""Predictions along one feature against a search over all rows."""

import numpy as np
import pytest

from tidewater.operators.curves import neighbour_curve
from tidewater.plans.crime import ASSISTANCE, TARGET, crime_knn_prediction_curve
from tidewater.operators.features import with_split
from tidewater.sources.tables import read_table


def direct(x, ids, y, places, k):
    out = []
    for place in places:
        near = np.lexsort((ids, np.abs(x - place)))[:k]
        out.append(y[near].mean() if len(near) else None)
    return out


@pytest.mark.parametrize("decimals", [1, 6])
def test_curve_matches_full_search(spark, decimals):
    rng = np.random.default_rng(decimals)
    x, y, ids = np.round(rng.normal(0.5, 0.4, 400), decimals), rng.random(400), rng.permutation(400)
    df = spark.createDataFrame(list(zip(x.tolist(), ids.tolist(), y.tolist())), "x double, id long, y double").repartition(6)
    places = np.arange(21) / 20
    for k, rates in neighbour_curve(df, "x", "y", "id", places, (1, 7, 30, 500)).items():
        assert np.allclose(rates, direct(x, ids, y, places, k))


def test_prediction_curve_of_crime_rates(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        rows = with_split(read_table(spark, root, "community_stats").dropDuplicates(["community_id"]), "community_id")
        rows = rows.where("not is_test").dropna(subset=[ASSISTANCE, TARGET]).toPandas()
        got = crime_knn_prediction_curve(spark, root).toPandas().sort_values(["k", "point"])
        assert got["k"].drop_duplicates().tolist() == [1, 3, 7, 15, 55] and len(got) == 2500
        for k, curve in got.groupby("k"):
            want = direct(rows[ASSISTANCE].to_numpy(), rows["community_id"].to_numpy(), rows[TARGET].to_numpy(), np.arange(500) / 499, k)
            assert np.allclose(curve["predicted_rate"], want)


def test_curve_without_rows(spark):
    none = spark.createDataFrame([], "x double, id long, y double")
    assert np.isnan(neighbour_curve(none, "x", "y", "id", np.array([0.0, 1.0]), [3])[3]).all()
