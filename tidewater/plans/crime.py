"""Community crime-rate regressions: least squares, ridge and lasso with train and test R^2.

Each fit is one pass of centred cross-products over the training rows; a penalty path reuses the
same moments for every strength and scores all strengths in one aggregate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tidewater.operators.features import MinMaxScaler, modelling_rows, with_split
from tidewater.operators.features import polynomial_columns
from tidewater.operators.linear import LinearFit, lasso, least_squares, moments, moments_wide, r2_scores, ridge
from tidewater.operators.curves import neighbour_curve
from tidewater.operators.neighbors import knn_regress_sweep
from tidewater.sources.tables import read_table

ID, TARGET = "community_id", "violent_crimes_per_100k"
# The 20 community indicators, in table order.
FEATURES = [
    "population",
    "household_size",
    "pct_urban",
    "median_income",
    "pct_low_income",
    "pct_no_diploma",
    "pct_unemployed",
    "pct_employed_service",
    "pct_divorced",
    "pct_two_parent",
    "pct_young_males",
    "pct_recent_movers",
    "pct_owner_occupied",
    "pct_vacant",
    "median_rent",
    "pct_crowded",
    "police_per_pop",
    "pct_foreign_born",
    "density",
    "pct_public_assist",
]
ASSISTANCE = "pct_public_assist"
RIDGE_PATH = (0.0, 1.0, 10.0, 20.0, 50.0, 100.0, 1000.0)
LASSO_PATH = (0.5, 1.0, 2.0, 3.0, 5.0, 10.0, 20.0, 50.0)


def crime_rows(spark: SparkSession, root: str, scaled: bool) -> DataFrame:
    """Modelling rows with the hash split; optionally min-max scaled with training bounds."""
    rows = modelling_rows(read_table(spark, root, "community_stats"), ID, [TARGET] + FEATURES)
    rows = with_split(rows.select(ID, TARGET, *FEATURES), ID)
    if scaled:
        rows = MinMaxScaler.fit(rows.where(~F.col("is_test")), FEATURES).transform(rows)
    return rows.persist()


def _terms(spark: SparkSession, fit: LinearFit, r2: dict, extra: dict | None = None) -> DataFrame:
    items = [(f, float(w)) for f, w in zip(fit.features, fit.weights)]
    items += [("intercept", float(fit.intercept)), ("r2_train", r2[(False, "m")]), ("r2_test", r2[(True, "m")])]
    for k, v in (extra or {}).items():
        items.append((k, float(v)))
    schema = StructType([StructField("term", StringType()), StructField("value", DoubleType())])
    return spark.createDataFrame(items, schema)


def _fit_and_score(spark, rows, fitter, with_nonzero: bool) -> DataFrame:
    m = moments(rows.where(~F.col("is_test")), FEATURES, TARGET)
    fit = fitter(m)
    r2 = r2_scores(rows, TARGET, {"m": fit.prediction()}, "is_test")
    extra = {"nonzero_weights": int(np.count_nonzero(fit.weights))} if with_nonzero else None
    return _terms(spark, fit, r2, extra)


def crime_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares regression of violent crime rates on the 20 unscaled indicators."""
    return _fit_and_score(spark, crime_rows(spark, root, False), lambda m: least_squares(m, FEATURES), False)


def crime_ridge_regression(spark: SparkSession, root: str, alpha: float = 20.0) -> DataFrame:
    """Ridge regression (alpha = 20) on the unscaled indicators."""
    return _fit_and_score(spark, crime_rows(spark, root, False), lambda m: ridge(m, FEATURES, alpha), True)


def crime_ridge_scaled(spark: SparkSession, root: str, alpha: float = 20.0) -> DataFrame:
    """Ridge regression (alpha = 20) on min-max scaled indicators."""
    return _fit_and_score(spark, crime_rows(spark, root, True), lambda m: ridge(m, FEATURES, alpha), True)


def crime_lasso_fit(spark: SparkSession, root: str, alpha: float = 2.0) -> tuple[DataFrame, LinearFit]:
    rows = crime_rows(spark, root, True)
    return rows, lasso(moments(rows.where(~F.col("is_test")), FEATURES, TARGET), FEATURES, alpha)


def crime_lasso_scaled(spark: SparkSession, root: str, alpha: float = 2.0) -> DataFrame:
    """Lasso regression (alpha = 2) on min-max scaled indicators."""
    return _fit_and_score(spark, crime_rows(spark, root, True), lambda m: lasso(m, FEATURES, alpha), True)


def crime_lasso_ranked_features(spark: SparkSession, root: str, alpha: float = 2.0) -> DataFrame:
    """Indicators kept by the alpha = 2 lasso, ranked by the size of their weight (ties by name)."""
    _, fit = crime_lasso_fit(spark, root, alpha)
    kept = [(f, float(w)) for f, w in zip(fit.features, fit.weights) if w != 0]
    kept.sort(key=lambda t: (-abs(t[1]), t[0]))
    schema = StructType([StructField("feature", StringType()), StructField("rank", IntegerType()), StructField("weight", DoubleType())])
    return spark.createDataFrame([(f, i + 1, w) for i, (f, w) in enumerate(kept)], schema)


def _path(spark, rows, alphas, fitter, count_name, counter) -> DataFrame:
    m = moments(rows.where(~F.col("is_test")), FEATURES, TARGET)
    fits = {str(i): fitter(m, a) for i, a in enumerate(alphas)}
    r2 = r2_scores(rows, TARGET, {k: f.prediction() for k, f in fits.items()}, "is_test")
    out = [(float(a), int(counter(fits[str(i)].weights)), r2[(False, str(i))], r2[(True, str(i))]) for i, a in enumerate(alphas)]
    schema = StructType(
        [StructField("alpha", DoubleType()), StructField(count_name, LongType()), StructField("r2_train", DoubleType()), StructField("r2_test", DoubleType())]
    )
    return spark.createDataFrame(out, schema)


def crime_ridge_alpha_path(spark: SparkSession, root: str, alphas=RIDGE_PATH) -> DataFrame:
    """Ridge fits on scaled indicators for seven strengths: weights above 1 in size and R^2."""
    rows = crime_rows(spark, root, True)
    return _path(spark, rows, alphas, lambda m, a: ridge(m, FEATURES, a), "n_big", lambda w: np.sum(np.abs(w) > 1))


def crime_lasso_alpha_path(spark: SparkSession, root: str, alphas=LASSO_PATH) -> DataFrame:
    """Lasso fits on scaled indicators for eight strengths: features kept and R^2."""
    rows = crime_rows(spark, root, True)
    return _path(spark, rows, alphas, lambda m, a: lasso(m, FEATURES, a), "n_nonzero", np.count_nonzero)


KNN_KS = (1, 3, 7, 15, 55)


def crime_knn_regression(spark: SparkSession, root: str, ks: tuple[int, ...] = KNN_KS) -> DataFrame:
    """k-nearest-neighbour regression of crime rates on min-max scaled indicators: train and test
    R^2 for k = 1, 3, 7, 15 and 55 from one neighbour search at the largest k (training rows are
    their own nearest neighbour)."""
    rows = crime_rows(spark, root, True)
    train = rows.where(~F.col("is_test"))
    pred = knn_regress_sweep(train, rows, FEATURES, list(ks), ID, ID, TARGET, query_label=TARGET)
    split = rows.select(F.col(ID).alias("_qid"), "is_test")
    scored = pred.join(split, "_qid")
    err = (F.col("_qlab") - F.col("prediction")) * (F.col("_qlab") - F.col("prediction"))
    stats = scored.groupBy("k", "is_test").agg(F.sum(err).alias("sse"), F.var_pop("_qlab").alias("v"), F.count(F.lit(1)).alias("n"))
    r2 = F.lit(1.0) - F.try_divide(F.col("sse"), F.col("v") * F.col("n"))
    wide = stats.groupBy("k").agg(
        F.max(F.when(~F.col("is_test"), r2)).alias("r2_train"), F.max(F.when(F.col("is_test"), r2)).alias("r2_test")
    )
    return wide.select(F.col("k").cast("int").alias("k"), "r2_train", "r2_test")


def crime_polynomial_regression(spark: SparkSession, root: str, alpha: float = 1.0) -> DataFrame:
    """Linear against degree-2 polynomial regression (plain and ridge, alpha = 1) of crime rates on
    min-max scaled indicators: train and test R^2 per model.  The 230 polynomial terms are built
    as named columns and their moments summed per partition in NumPy."""
    rows = crime_rows(spark, root, True)
    poly = rows.select(ID, TARGET, "is_test", *[c for c in polynomial_columns(FEATURES, bias=False)])
    terms = [c for c in poly.columns if c not in (ID, TARGET, "is_test")]
    poly = poly.persist()
    train = poly.where(~F.col("is_test"))
    linear = least_squares(moments(rows.where(~F.col("is_test")), FEATURES, TARGET), FEATURES)
    m = moments_wide(train, terms, TARGET)
    fits = {"linear": linear, "quadratic": least_squares(m, terms), "quadratic_ridge": ridge(m, terms, alpha)}
    r2 = r2_scores(poly, TARGET, {k: f.prediction() for k, f in fits.items()}, "is_test")
    out = [(k, len(f.features), r2[(False, k)], r2[(True, k)]) for k, f in fits.items()]
    schema = StructType(
        [StructField("model", StringType()), StructField("n_terms", IntegerType()), StructField("r2_train", DoubleType()), StructField("r2_test", DoubleType())]
    )
    return spark.createDataFrame(out, schema)


def crime_knn_prediction_curve(spark: SparkSession, root: str, ks: tuple[int, ...] = KNN_KS, points: int = 500) -> DataFrame:
    """Mean crime rate of the k communities nearest on one indicator, public assistance, along its range, for several k."""
    rows = modelling_rows(read_table(spark, root, "community_stats").select(ID, ASSISTANCE, TARGET), ID, [TARGET, ASSISTANCE])
    train = with_split(rows, ID).where(~F.col("is_test"))
    places = np.arange(points) / (points - 1)
    curve = neighbour_curve(train, ASSISTANCE, TARGET, ID, places, ks)
    out = [(int(k), i, float(x), None if np.isnan(rate) else float(rate)) for k, rates in curve.items() for i, (x, rate) in enumerate(zip(places, rates))]
    return spark.createDataFrame(out, f"k int, point int, {ASSISTANCE} double, predicted_rate double")


def crime_rate_estimates(spark: SparkSession, root: str, alpha: float = 20.0) -> DataFrame:
    """The violent crime rate that a ridge regression expects of every community that reports none.

    The regression learns from all communities that report a rate and have all indicators, with their bounds for the
    scaling.  The estimate is null where an indicator is missing, or if there is nothing to learn from.
    """
    communities = read_table(spark, root, "community_stats").select(ID, "state_code", "community_name", TARGET, *FEATURES)
    known = modelling_rows(communities, ID, [TARGET] + FEATURES).persist()
    scaler = MinMaxScaler.fit(known, FEATURES)
    found = moments(scaler.transform(known), FEATURES, TARGET)
    known.unpersist()
    silent = scaler.transform(communities.where(F.col(TARGET).isNull()).dropDuplicates([ID]))
    estimate = ridge(found, FEATURES, alpha).prediction() if found.n else F.lit(None).cast("double")
    return silent.select(ID, "state_code", "community_name", estimate.alias("estimated_rate"))
