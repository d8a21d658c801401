"""Linear classifiers: logistic regression and squared-hinge SVMs with a penalised intercept, and a plain hinge-loss SVM.

Fruit: apple against the rest on height and width, and one-versus-rest over the four fruits.
Biopsy: diagnosis from 30 cell measurements.  Fits are Newton steps over Spark aggregates;
scores are one aggregate per split.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tidewater.operators.features import MinMaxScaler, modelling_rows, with_split
from tidewater.operators.hinge import hinge_classifiers
from tidewater.operators.linear import margin_column, newton_classifier
from tidewater.plans import fruit
from tidewater.sources.tables import read_table

APPLE = 1
PLANE = ["height", "width"]
BIOPSY_ID, DIAGNOSIS = "sample_id", "diagnosis"
# Cell measurements of the biopsy table, in table order: each base measure as mean, spread and peak.
BIOPSY_BASES = [
    "nucleus_size",
    "stain_depth",
    "edge_length",
    "cell_area",
    "membrane_smooth",
    "density",
    "hollowness",
    "notch_count",
    "balance",
    "roughness",
]
BIOPSY_FEATURES = [f"{b}_{s}" for b in BIOPSY_BASES for s in ("mean", "spread", "peak")]


def _binary_accuracy(rows: DataFrame, label: str, positive, theta: np.ndarray, features: list[str]) -> dict[bool, float]:
    pred = margin_column(features, theta) > 0
    truth = F.col(label) == F.lit(positive)
    agg = rows.groupBy("is_test").agg(F.avg((pred == truth).cast("double")).alias("acc")).collect()
    return {r["is_test"]: r["acc"] for r in agg}


def _multiclass_accuracy(rows: DataFrame, label: str, classes: list, thetas: np.ndarray, features: list[str]) -> dict[bool, float]:
    # Highest margin wins, ties to the lowest label: greatest(struct(margin, -label)).
    scored = F.greatest(*[F.struct(margin_column(features, thetas[k]).alias("m"), F.lit(-int(c)).alias("neg")) for k, c in enumerate(classes)])
    pred = -scored.getField("neg")
    agg = rows.groupBy("is_test").agg(F.avg((pred == F.col(label)).cast("double")).alias("acc")).collect()
    return {r["is_test"]: r["acc"] for r in agg}


def fruit_rows(spark: SparkSession, root: str) -> DataFrame:
    return fruit.fruit_modelling(spark, root).persist()


def fruit_apple_fits(spark: SparkSession, root: str, cs: tuple[float, ...]) -> list[tuple]:
    """Apple-versus-rest logistic fits for every C, fitted together (one pass per Newton step)."""
    rows = fruit_rows(spark, root)
    train = rows.where(~F.col("is_test"))
    thetas = newton_classifier(train, PLANE, fruit.LABEL, [APPLE] * len(cs), list(cs), loss="logistic")
    out = []
    for c, theta in zip(cs, thetas):
        acc = _binary_accuracy(rows, fruit.LABEL, APPLE, theta, PLANE)
        out.append((float(c), float(theta[0]), float(theta[1]), float(theta[2]), acc.get(False), acc.get(True)))
    return out


LOGISTIC_SCHEMA = [
    StructField("w_height", DoubleType()),
    StructField("w_width", DoubleType()),
    StructField("intercept", DoubleType()),
    StructField("train_accuracy", DoubleType()),
    StructField("test_accuracy", DoubleType()),
]


def fruit_apple_logistic(spark: SparkSession, root: str, c: float = 100.0) -> DataFrame:
    """Logistic regression telling apples from other fruit by height and width (C = 100)."""
    rows = [r[1:] for r in fruit_apple_fits(spark, root, (c,))]
    return spark.createDataFrame(rows, StructType(LOGISTIC_SCHEMA))


def fruit_logistic_c_sweep(spark: SparkSession, root: str, cs: tuple[float, ...] = (0.1, 1.0, 100.0)) -> DataFrame:
    """Apple-versus-rest logistic regression for C = 0.1, 1 and 100."""
    return spark.createDataFrame(fruit_apple_fits(spark, root, cs), StructType([StructField("c", DoubleType())] + LOGISTIC_SCHEMA))


def fruit_ovr_thetas(spark: SparkSession, root: str, c: float = 5.0):
    rows = fruit_rows(spark, root)
    classes = [1, 2, 3, 4]
    thetas = newton_classifier(rows.where(~F.col("is_test")), PLANE, fruit.LABEL, classes, c, loss="squared_hinge")
    return rows, classes, thetas


def fruit_one_vs_rest_svm(spark: SparkSession, root: str, c: float = 5.0) -> DataFrame:
    """One-versus-rest squared-hinge linear SVM for the four fruits on height and width (C = 5)."""
    rows, classes, thetas = fruit_ovr_thetas(spark, root, c)
    acc = _multiclass_accuracy(rows, fruit.LABEL, classes, thetas, PLANE)
    out = [(int(k), float(t[0]), float(t[1]), float(t[2]), acc.get(False), acc.get(True)) for k, t in zip(classes, thetas)]
    schema = StructType([StructField("fruit_label", IntegerType())] + LOGISTIC_SCHEMA)
    return spark.createDataFrame(out, schema)


def fruit_svm_boundary_lines(spark: SparkSession, root: str, points: int = 50, lo: float = -10.0, hi: float = 15.0) -> DataFrame:
    """Per fruit class, points on its one-versus-rest boundary line in the height-width plane."""
    _, classes, thetas = fruit_ovr_thetas(spark, root)
    weights = spark.createDataFrame(
        [(int(k), float(t[0]), float(t[1]), float(t[2])) for k, t in zip(classes, thetas)],
        "fruit_label int, w_h double, w_w double, b double",
    )
    pts = weights.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    h = F.lit(lo) + F.col("point") * F.lit((hi - lo) / (points - 1))
    return pts.select(
        "fruit_label",
        F.col("point").cast("int").alias("point"),
        h.alias("height"),
        F.try_divide(-(F.col("w_h") * h + F.col("b")), F.col("w_w")).alias("width"),
    )


def biopsy_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = modelling_rows(read_table(spark, root, "biopsy_samples"), BIOPSY_ID, [DIAGNOSIS] + BIOPSY_FEATURES)
    return with_split(rows.select(BIOPSY_ID, DIAGNOSIS, *BIOPSY_FEATURES), BIOPSY_ID).persist()


def biopsy_linear_terms(spark: SparkSession, root: str, loss: str, c: float) -> DataFrame:
    rows = biopsy_rows(spark, root)
    theta = newton_classifier(rows.where(~F.col("is_test")), BIOPSY_FEATURES, DIAGNOSIS, [1], c, loss=loss)[0]
    acc = _binary_accuracy(rows, DIAGNOSIS, 1, theta, BIOPSY_FEATURES)
    items = [(f, float(w)) for f, w in zip(BIOPSY_FEATURES, theta[:-1])]
    items += [("intercept", float(theta[-1])), ("train_accuracy", acc.get(False)), ("test_accuracy", acc.get(True))]
    return spark.createDataFrame(items, StructType([StructField("term", StringType()), StructField("value", DoubleType())]))


def biopsy_logistic_regression(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    """Logistic regression (C = 1) of the diagnosis on the 30 unscaled cell measurements."""
    return biopsy_linear_terms(spark, root, "logistic", c)


def biopsy_linear_svc(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    """Squared-hinge linear support vector classifier (C = 1) of the diagnosis."""
    return biopsy_linear_terms(spark, root, "squared_hinge", c)


def hinge_terms(spark: SparkSession, rows: DataFrame, features: list[str], label: str, positive, c: float, names: list[str], intercept: str) -> DataFrame:
    """A hinge-loss classifier fitted on the training rows as (term, value): weights, intercept, objective and accuracies.

    ``rows`` have ``is_test``; ``names`` call the terms of ``features``.
    """
    rows = rows.persist()
    fit = hinge_classifiers(rows.where(~F.col("is_test")), features, label, [(positive, c)])[0]
    acc = _binary_accuracy(rows, label, positive, fit.theta, features)
    rows.unpersist()
    items = [(name, float(w)) for name, w in zip(names, fit.weights)]
    items += [(intercept, fit.intercept), ("objective", fit.objective), ("train_accuracy", acc.get(False)), ("test_accuracy", acc.get(True))]
    return spark.createDataFrame(items, "term string, value double")


def biopsy_hinge_svm(spark: SparkSession, root: str, c: float = 1.0) -> DataFrame:
    """Plain hinge-loss linear support vector classifier (C = 1) of the diagnosis on min-max scaled measurements."""
    rows = biopsy_rows(spark, root)
    scaled = MinMaxScaler.fit(rows.where(~F.col("is_test")), BIOPSY_FEATURES).transform(rows)
    return hinge_terms(spark, scaled, BIOPSY_FEATURES, DIAGNOSIS, 1, c, BIOPSY_FEATURES, "intercept")
