"""Fruit measurement jobs: splits, scaling, chart data and nearest-neighbour classification.

Modelling rows are the distinct labelled samples with all four measurements present.  The
train/test split is a hash of the sample id (u < 0.25 is a test row), so every job sees the same
split on any cluster layout.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from tidewater.functions.columns import hash_uniform
from tidewater.operators.binning import bin_index, equal_width_histogram
from tidewater.operators.features import MinMaxScaler, modelling_rows, polynomial_columns, with_split
from tidewater.operators.blocks import rounded_sq_distances
from tidewater.operators.neighbors import knn_classify, knn_sweep
from tidewater.operators.ordering import stratified_folds
from tidewater.session import fresh_path
from tidewater.sources.tables import read_table

LOG = logging.getLogger("tidewater")

ID, LABEL, NAME = "sample_id", "fruit_label", "fruit_name"
FEATURES = ["height", "width", "mass", "color_score"]
KNN_FEATURES = ["mass", "width", "height"]
PLANE = ["height", "width"]


def fruit_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fruit_samples")


def fruit_modelling(spark: SparkSession, root: str) -> DataFrame:
    """Distinct labelled samples with all four features, with the hash split (u, is_test)."""
    rows = modelling_rows(fruit_samples(spark, root), ID, [LABEL] + FEATURES)
    return with_split(rows.select(ID, LABEL, *FEATURES), ID)


def fruit_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Split the modelling rows into training and test rows with a repeatable hash of the id."""
    return fruit_modelling(spark, root).select(ID, "u", "is_test")


def fruit_minmax_scaled(spark: SparkSession, root: str) -> DataFrame:
    """The four features min-max scaled with bounds from the training rows, applied to all rows."""
    rows = fruit_modelling(spark, root)
    scaler = MinMaxScaler.fit(rows.where(~F.col("is_test")), FEATURES)
    return scaler.transform(rows.select(ID, "is_test", *FEATURES))


def polynomial_feature_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Degree-2 polynomial features of height and width with a bias term."""
    rows = fruit_modelling(spark, root)
    return rows.select(ID, *polynomial_columns(PLANE))


def label_names(spark: SparkSession, root: str) -> DataFrame:
    """One display name per label: the first alphabetically among its spellings."""
    return fruit_label_dictionary(spark, root).groupBy(LABEL).agg(F.min(NAME).alias("predicted_name"))


def fruit_label_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The distinct fruit label numbers and their names."""
    rows = fruit_samples(spark, root).select(LABEL, NAME).dropna()
    return rows.distinct()


def fruit_sample_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first five distinct fruit samples by id.

    A per-partition top-k of the smallest ids is taken instead of de-duplicating the whole table;
    when copies crowd the first rows, the top-k is widened until it holds n distinct ids (or the
    whole table), so the answer stays exact.
    """
    rows = fruit_samples(spark, root)
    width = n
    while True:
        head = rows.orderBy(ID).limit(width)
        ids = [r[0] for r in head.select(ID).collect()]  # at most `width` ids
        if len(set(ids)) >= n or len(ids) < width:
            return head.dropDuplicates([ID]).orderBy(ID).limit(n)
        width *= 2


def fruit_feature_histograms(spark: SparkSession, root: str, bins: int = 15) -> DataFrame:
    """Fifteen-bin histogram of each fruit feature (the diagonal of a scatter matrix)."""
    rows = fruit_modelling(spark, root)
    long = rows.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES]))
    )
    return equal_width_histogram(long, "value", bins, keys=["feature"])


def fruit_scatter_cells(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Counts per two-dimensional cell and label for each pair of features (off-diagonal scatters)."""
    rows = fruit_modelling(spark, root)
    bounds = rows.agg(*[F.min(f).alias(f"lo_{f}") for f in FEATURES], *[F.max(f).alias(f"hi_{f}") for f in FEATURES])
    b = bounds.collect()[0]  # eight numbers
    binned = rows.select(
        LABEL,
        *[bin_index(F.col(f), F.lit(b[f"lo_{f}"]), F.lit(b[f"hi_{f}"]), bins).alias(f"b_{f}") for f in FEATURES],
    )
    pairs = [(a, c) for i, a in enumerate(FEATURES) for c in FEATURES[i + 1 :]]
    cells = binned.select(
        LABEL,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("x_feature"),
                        F.lit(c).alias("y_feature"),
                        F.col(f"b_{a}").alias("x_bin"),
                        F.col(f"b_{c}").alias("y_bin"),
                    )
                    for a, c in pairs
                ]
            )
        ),
    )
    return cells.groupBy("x_feature", "y_feature", "x_bin", "y_bin", LABEL).agg(F.count(F.lit(1)).alias("n"))


def _named(pred: DataFrame, names: DataFrame) -> DataFrame:
    n = names.select(F.col(LABEL).alias("_nl"), "predicted_name")
    return pred.join(n, pred["prediction"] == n["_nl"], "left").drop("_nl")


def fruit_knn_holdout(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Classify held-out fruit with five nearest neighbours on mass, width and height, and name it."""
    rows = fruit_modelling(spark, root)
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    pred = knn_classify(train, test, KNN_FEATURES, k, ID, ID, LABEL, query_label=LABEL)
    named = _named(pred, label_names(spark, root))
    out = named.select(
        F.col("_qid").alias(ID),
        F.col("_qlab").alias(LABEL),
        F.col("prediction").cast("int").alias("predicted_label"),
        "predicted_name",
        (F.col("prediction") == F.col("_qlab")).alias("correct"),
    ).persist()
    LOG.info("fruit 5-NN holdout: test accuracy %.4f", holdout_accuracy(out))
    return out


def holdout_accuracy(predictions: DataFrame) -> float:
    """Share of held-out rows predicted right (a single number for reports)."""
    row = predictions.agg(F.avg(F.col("correct").cast("double")).alias("a")).collect()[0]
    return row.a


def _accuracy(pred: DataFrame, keys: list[str]) -> DataFrame:
    return pred.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg((F.col("prediction") == F.col("_qlab")).cast("double")).alias("accuracy")
    )


def fruit_knn_scaled(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Train and test accuracy of 5-NN on min-max scaled features (training rows are their own neighbours)."""
    rows = fruit_modelling(spark, root)
    scaler = MinMaxScaler.fit(rows.where(~F.col("is_test")), FEATURES)
    scaled = scaler.transform(rows.select(ID, LABEL, "is_test", *FEATURES))
    train = scaled.where(~F.col("is_test"))
    queries = scaled.withColumn("split", F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train")))
    # Training and test rows are all queries against the training rows; the split is joined back.
    pred = knn_classify(train, queries, FEATURES, k, ID, ID, LABEL, query_label=LABEL)
    splits = queries.select(F.col(ID).alias("_qid"), "split")
    return _accuracy(pred.join(splits, "_qid"), ["split"]).select("split", "n_rows", "accuracy")


def fruit_unlabelled_scoring(spark: SparkSession, root: str, k: int = 5, path: str | None = None) -> DataFrame:
    """Predict unlabelled samples with scaled 5-NN trained on all labelled rows; writes the predictions table."""
    train = modelling_rows(fruit_samples(spark, root), ID, [LABEL] + FEATURES).select(ID, LABEL, *FEATURES)
    todo = (
        fruit_samples(spark, root)
        .where(F.col(LABEL).isNull())
        .dropDuplicates([ID])
        .dropna(subset=FEATURES)
        .select(ID, *FEATURES)
    )
    scaler = MinMaxScaler.fit(train, FEATURES)
    pred = knn_classify(scaler.transform(train), scaler.transform(todo), FEATURES, k, ID, ID, LABEL)
    named = _named(pred, label_names(spark, root)).select(
        F.col("_qid").alias(ID), F.col("prediction").cast("int").alias("predicted_label"), "predicted_name"
    )
    target = path or fresh_path(spark, "fruit_predictions")
    named.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def fruit_knn_k_sweep(spark: SparkSession, root: str, ks: tuple[int, ...] = tuple(range(1, 20))) -> DataFrame:
    """Test accuracy for every k from 1 to 19 from one neighbour search at the largest k."""
    rows = fruit_modelling(spark, root)
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    pred = knn_sweep(train, test, KNN_FEATURES, list(ks), ID, ID, LABEL, query_label=LABEL)
    return pred.groupBy("k").agg(F.avg((F.col("prediction") == F.col("_qlab")).cast("double")).alias("test_accuracy"))


def fruit_knn_cross_validation(spark: SparkSession, root: str, folds: int = 3, k: int = 5) -> DataFrame:
    """Three-fold stratified cross-validated accuracy of 5-NN on height and width."""
    rows = stratified_folds(fruit_modelling(spark, root).select(ID, LABEL, *PLANE), LABEL, ID, folds)
    fold_ids = F.array(*[F.lit(f) for f in range(1, folds + 1)])
    # A row trains every fold but its own, and is tested in its own fold.
    train = rows.withColumn("cv_fold", F.explode(F.array_remove(fold_ids, F.col("fold"))))
    test = rows.withColumn("cv_fold", F.col("fold"))
    pred = knn_classify(train, test, PLANE, k, ID, ID, LABEL, query_label=LABEL, keys=["cv_fold"])
    acc = _accuracy(pred, ["cv_fold"])
    return acc.select(F.col("cv_fold").cast("int").alias("fold"), F.col("n_rows").alias("n_test"), "accuracy")


def fruit_knn_decision_regions(spark: SparkSession, root: str, steps: int = 100, k: int = 5) -> DataFrame:
    """Predicted fruit over a 100 x 100 grid of height and width around the training data."""
    train = fruit_modelling(spark, root).where(~F.col("is_test"))
    b = train.agg(F.min("height").alias("h0"), F.max("height").alias("h1"), F.min("width").alias("w0"), F.max("width").alias("w1")).collect()[0]
    h0, h1, w0, w1 = b.h0 - 1, b.h1 + 1, b.w0 - 1, b.w1 + 1
    grid = spark.range(steps * steps).select(
        F.col("id").alias("gid"),
        (F.col("id") / steps).cast("int").alias("ix"),
        (F.col("id") % steps).cast("int").alias("iy"),
    )
    grid = grid.select(
        "gid",
        "ix",
        "iy",
        (F.lit(h0) + F.col("ix") * F.lit((h1 - h0) / (steps - 1))).alias("height"),
        (F.lit(w0) + F.col("iy") * F.lit((w1 - w0) / (steps - 1))).alias("width"),
    )
    pred = knn_classify(train, grid, PLANE, k, ID, "gid", LABEL)
    return grid.join(pred.select(F.col("_qid").alias("gid"), "prediction"), "gid").select(
        "ix", "iy", "height", "width", F.col("prediction").cast("int").alias("predicted_label")
    )


HOLDOUT_FRACTIONS = (0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2)
HOLDOUT_REPEATS = 999


def split_levels(repeats: Column, row_id: Column, fractions: tuple[float, ...]) -> Column:
    """One digit-like byte for each repeat, from "0" on: at how many of the training fractions the row trains."""
    u = F.transform(repeats, lambda r: hash_uniform(r, row_id))
    level = lambda v: sum((v >= F.lit(1.0 - f)).cast("int") for f in sorted(set(fractions)))
    return F.array_join(F.transform(u, lambda v: F.char(F.lit(ord("0")) + level(v))), "").cast("binary")


def _holdout_block(k: int, fractions: tuple[float, ...], scan: int = 64):
    def run(q: pd.DataFrame, a: pd.DataFrame) -> pd.DataFrame:
        cols = ["train_fraction", "repeat", "n_test", "n_correct", "n_train_all", "n_test_all"]
        if q.empty or a.empty:
            return pd.DataFrame({c: [] for c in cols})
        first_repeat = int(a["_r0"].iloc[0])
        xa = np.stack(a["_x"].to_numpy())
        ida = a["_id"].to_numpy()
        la = a["_lab"].to_numpy()
        levels = lambda side: np.frombuffer(b"".join(side["_levels"]), np.uint8).reshape(len(side), -1) - ord("0")
        ua = levels(a)  # rows x repeats of this chunk
        xq = np.stack(q["_x"].to_numpy())
        uq = levels(q)
        lq = q["_lab"].to_numpy()
        classes = np.unique(la)
        # The first `scan` neighbours of every query over all rows, nearest first, ties to the lower id.
        d2 = rounded_sq_distances(xq, xa)
        m = min(scan, d2.shape[1])
        kth = np.partition(d2, m - 1, axis=1)[:, m - 1]
        head = np.empty((d2.shape[0], m), dtype=np.int64)
        for i in range(d2.shape[0]):
            cand = np.nonzero(d2[i] <= kth[i])[0]
            head[i] = cand[np.lexsort((ida[cand], d2[i, cand]))][:m]

        def full_order(i: int) -> np.ndarray:
            return np.lexsort((ida, d2[i]))

        head_class = np.searchsorted(classes, la[head])  # class index of every candidate
        n_classes = len(classes)
        rows_q = head.shape[0]
        out = []
        for r in range(ua.shape[1]):
            for f in fractions:
                lowest = sum(g >= f for g in set(fractions))  # a row trains from this level on
                train_all = ua[:, r] >= lowest
                n_train_all = int(train_all.sum())
                n_test_all = int(train_all.shape[0] - n_train_all)
                is_test = uq[:, r] < lowest
                n_test = int(is_test.sum())
                if n_test == 0 or n_train_all == 0:
                    out.append((f, first_repeat + r, n_test, 0, n_train_all, n_test_all))
                    continue
                mk = train_all[head]
                cs = np.cumsum(mk, axis=1, dtype=np.int16)
                qi, ci = np.nonzero(mk & (cs <= k))  # the first k training candidates of every query
                counts = np.bincount(qi * n_classes + head_class[qi, ci], minlength=rows_q * n_classes)
                pred = classes[np.argmax(counts.reshape(rows_q, n_classes), axis=1)]
                short = is_test & (cs[:, -1] < min(k, n_train_all))
                for i in np.nonzero(short)[0]:
                    # Fewer than k training rows among the first candidates: walk the whole order.
                    order = full_order(i)
                    full = order[train_all[order]][:k]
                    vals, cnt = np.unique(la[full], return_counts=True)
                    pred[i] = vals[np.argmax(cnt)]
                n_correct = int((pred[is_test] == lq[is_test]).sum())
                out.append((f, first_repeat + r, n_test, n_correct, n_train_all, n_test_all))
        return pd.DataFrame(out, columns=cols)

    return run


def fruit_holdout_curve(
    spark: SparkSession,
    root: str,
    fractions: tuple[float, ...] = HOLDOUT_FRACTIONS,
    repeats: int = HOLDOUT_REPEATS,
    k: int = 5,
    block_rows: int = 2048,
    repeat_chunks: int = 8,
) -> DataFrame:
    """Mean and spread of 5-NN test accuracy over 999 random splits at each of seven training fractions.

    Split r puts a row in the test set when u(r, id) < 1 - f.  The neighbour order of every row is
    computed once per query block and shared by all 6,993 splits; each block sees every row as a
    candidate, so the search stays exact.  Of u only its level travels with a row: one character for each split,
    the number of fractions at which the row trains.
    """
    rows = fruit_modelling(spark, root)
    n = rows.count()
    q_blocks = max(1, math.ceil(n / block_rows))
    chunk = max(1, math.ceil(repeats / repeat_chunks))
    starts = list(range(1, repeats + 1, chunk))
    # One task per (query block, chunk of repeats); each sees every row as a neighbour candidate.
    chunks = F.explode(
        F.array(*[F.struct(F.lit(i).alias("c"), F.lit(s0).alias("r0"), F.lit(min(chunk, repeats - s0 + 1)).alias("len")) for i, s0 in enumerate(starts)])
    )
    def side() -> DataFrame:
        # Each side gets its own projection (fresh attribute ids), so the optimizer never mixes
        # up the two inputs of the co-group.
        staged = rows.select(
            F.col(ID).alias("_id"),
            F.array(*[F.col(c).cast("double") for c in KNN_FEATURES]).alias("_x"),
            F.col(LABEL).alias("_lab"),
            chunks.alias("_chunk"),
        )
        levels = split_levels(F.sequence(F.col("_chunk.r0"), F.col("_chunk.r0") + F.col("_chunk.len") - 1), F.col("_id"), fractions)
        return staged.select("_id", "_x", "_lab", F.col("_chunk.c").alias("_c"), F.col("_chunk.r0").alias("_r0"), levels.alias("_levels"))

    queries = side().withColumn("_qb", F.pmod(F.xxhash64("_id"), F.lit(q_blocks)).cast("int"))
    everyone = side().withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))))
    schema = StructType(
        [
            StructField("train_fraction", DoubleType()),
            StructField("repeat", IntegerType()),
            StructField("n_test", LongType()),
            StructField("n_correct", LongType()),
            StructField("n_train_all", LongType()),
            StructField("n_test_all", LongType()),
        ]
    )
    # An explicit partition count keeps adaptive execution from folding these CPU-heavy groups
    # into a few tasks just because their input is small.
    n_groups = q_blocks * len(starts)
    queries = queries.repartition(n_groups, "_qb", "_c")
    everyone = everyone.repartition(n_groups, "_qb", "_c")
    parts = queries.groupBy("_qb", "_c").cogroup(everyone.groupBy("_qb", "_c")).applyInPandas(
        _holdout_block(k, tuple(fractions)), schema
    )
    per_split = parts.groupBy("train_fraction", "repeat").agg(
        F.sum("n_test").alias("n_test"),
        F.sum("n_correct").alias("n_correct"),
        F.max("n_train_all").alias("n_train_all"),
        F.max("n_test_all").alias("n_test_all"),
    ).where((F.col("n_test_all") > 0) & (F.col("n_train_all") > 0))
    acc = per_split.withColumn("accuracy", F.col("n_correct") / F.col("n_test"))
    return acc.groupBy("train_fraction").agg(
        F.count(F.lit(1)).cast("int").alias("repeats"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.stddev_pop("accuracy").alias("std_accuracy"),
    )


# Reference SQL (DuckDB) for the hash split of the modelling rows.
FRUIT_TRAIN_TEST_SPLIT_SQL = """
SELECT sample_id, u, u < 0.25 AS is_test FROM (
  SELECT DISTINCT sample_id,
         ('0x' || substr(md5('0:' || sample_id), 1, 13))::BIGINT / 4503599627370496::DOUBLE AS u
  FROM fruit_samples
  WHERE fruit_label IS NOT NULL AND height IS NOT NULL AND width IS NOT NULL
    AND mass IS NOT NULL AND color_score IS NOT NULL
)
"""

# Reference SQL (DuckDB) for the label dictionary.
FRUIT_LABEL_DICTIONARY_SQL = """
SELECT DISTINCT fruit_label, fruit_name FROM fruit_samples
WHERE fruit_label IS NOT NULL AND fruit_name IS NOT NULL
"""


def fruit_knn_approximate(spark: SparkSession, root: str, k: int = 5, cells_per_axis: int = 8, tables: int = 3) -> DataFrame:
    """Approximate 5-NN classification of held-out fruit: neighbours are searched only among
    training rows sharing a cell of one of three shifted grids over min-max scaled mass, width
    and height; a query with fewer than k candidates is answered exactly."""
    from tidewater.operators.neighbors import approximate_knn_classify

    rows = fruit_modelling(spark, root)
    scaled = MinMaxScaler.fit(rows.where(~F.col("is_test")), KNN_FEATURES).transform(rows)
    train, test = scaled.where(~F.col("is_test")), scaled.where(F.col("is_test"))
    width = [1.0 / cells_per_axis] * len(KNN_FEATURES)
    pred = approximate_knn_classify(train, test, KNN_FEATURES, k, ID, ID, LABEL, width, tables, query_label=LABEL)
    return pred.select(
        F.col("_qid").alias(ID),
        F.col("_qlab").alias(LABEL),
        F.col("prediction").cast("int").alias("predicted_label"),
        (F.col("prediction") == F.col("_qlab")).alias("correct"),
        F.col("exact").alias("exact_fallback"),
    )

_MODELLING_ROWS_SQL = """
SELECT DISTINCT * FROM fruit_samples
WHERE fruit_label IS NOT NULL AND height IS NOT NULL AND width IS NOT NULL
  AND mass IS NOT NULL AND color_score IS NOT NULL
"""

# Reference SQL (DuckDB) for the degree-2 polynomial features.
POLYNOMIAL_FEATURE_EXPANSION_SQL = (
    "SELECT sample_id, 1.0::DOUBLE AS bias, height, width, height * height AS height_sq, height * width AS height_width, "
    "width * width AS width_sq FROM (" + _MODELLING_ROWS_SQL + ")"
)

# Reference SQL (DuckDB) for the preview of the first five samples.
FRUIT_SAMPLE_PREVIEW_SQL = "SELECT * FROM (SELECT DISTINCT * FROM fruit_samples) ORDER BY sample_id LIMIT 5"

# Reference SQL (DuckDB) for the fifteen-bin feature histograms.
FRUIT_FEATURE_HISTOGRAMS_SQL = (
    "WITH m AS (" + _MODELLING_ROWS_SQL + """),
v AS (
  SELECT 'height' AS feature, height AS value FROM m UNION ALL SELECT 'width', width FROM m
  UNION ALL SELECT 'mass', mass FROM m UNION ALL SELECT 'color_score', color_score FROM m
), b AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM v GROUP BY feature),
c AS (
  SELECT v.feature,
         CASE WHEN b.hi = b.lo THEN 1
              ELSE 1 + len(list_filter(range(1, 15), lambda k: v.value >= b.lo + k * ((b.hi - b.lo) / 15.0))) END AS bin,
         count(*) AS n
  FROM v JOIN b USING (feature) GROUP BY 1, 2
)
SELECT b.feature, g.bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 15.0) AS bin_lo, b.lo + g.bin * ((b.hi - b.lo) / 15.0) AS bin_hi,
       coalesce(c.n, 0) AS n
FROM b CROSS JOIN (SELECT range AS bin FROM range(1, 16)) g
LEFT JOIN c ON c.feature = b.feature AND c.bin = g.bin"""
)

_SPLIT_ROWS_SQL = (
    "SELECT *, ('0x' || substr(md5('0:' || sample_id), 1, 13))::BIGINT / 4503599627370496::DOUBLE < 0.25 AS is_test FROM ("
    + _MODELLING_ROWS_SQL
    + ")"
)


def _scaled(col: str) -> str:
    return f"CASE WHEN {col}_hi = {col}_lo THEN {col} - {col}_lo ELSE ({col} - {col}_lo) / ({col}_hi - {col}_lo) END AS {col}"


# Reference SQL (DuckDB) for min-max scaling with training bounds.
FRUIT_MINMAX_SCALED_SQL = (
    "WITH s AS (" + _SPLIT_ROWS_SQL + "), b AS (SELECT "
    + ", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in FEATURES)
    + " FROM s WHERE NOT is_test) SELECT sample_id, is_test, "
    + ", ".join(_scaled(c) for c in FEATURES)
    + " FROM s, b"
)


def _bin_sql(col: str, bins: int) -> str:
    lo, hi = f"{col}_lo", f"{col}_hi"
    return (
        f"CASE WHEN {hi} = {lo} THEN 1 ELSE 1 + len(list_filter(range(1, {bins}), lambda k: {col} >= {lo} + k * (({hi} - {lo}) / {float(bins)}))) END"
    )


# Reference SQL (DuckDB) for the two-dimensional scatter cells.
FRUIT_SCATTER_CELLS_SQL = (
    "WITH m AS (" + _MODELLING_ROWS_SQL + "), b AS (SELECT "
    + ", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in FEATURES)
    + " FROM m), c AS (SELECT fruit_label, "
    + ", ".join(f"{_bin_sql(c, 20)} AS b_{c}" for c in FEATURES)
    + " FROM m, b) "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS x_feature, '{c}' AS y_feature, b_{a} AS x_bin, b_{c} AS y_bin, fruit_label, count(*) AS n FROM c GROUP BY ALL"
        for i, a in enumerate(FEATURES)
        for c in FEATURES[i + 1 :]
    )
)


def _knn_votes_sql(features: list[str], max_k: int) -> str:
    d2 = " + ".join(f"(te.{f} - tr.{f}) * (te.{f} - tr.{f})" for f in features)
    return (
        "WITH s AS (" + _SPLIT_ROWS_SQL + f"""),
tr AS (SELECT * FROM s WHERE NOT is_test), te AS (SELECT * FROM s WHERE is_test),
d AS (
  SELECT te.sample_id AS q, te.fruit_label AS ql, tr.sample_id AS t, tr.fruit_label AS tl, round({d2}, 9) AS d2
  FROM te, tr
), r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY q ORDER BY d2, t) AS rk FROM d) WHERE rk <= {max_k}),
ks AS (SELECT range AS k FROM range(1, {max_k + 1})),
v AS (SELECT k, q, ql, tl, count(*) AS c FROM r JOIN ks ON r.rk <= ks.k GROUP BY ALL),
p AS (SELECT k, q, ql, arg_max(tl, (c, -tl)) AS pred FROM v GROUP BY ALL)"""
    )


# Reference SQL (DuckDB) for the 5-NN holdout predictions with names.
FRUIT_KNN_HOLDOUT_SQL = _knn_votes_sql(KNN_FEATURES, 5) + """,
names AS (SELECT fruit_label, min(fruit_name) AS nm FROM fruit_samples WHERE fruit_label IS NOT NULL AND fruit_name IS NOT NULL GROUP BY 1)
SELECT q AS sample_id, ql AS fruit_label, pred AS predicted_label, nm AS predicted_name, pred = ql AS correct
FROM p LEFT JOIN names ON names.fruit_label = p.pred WHERE k = 5"""

# Reference SQL (DuckDB) for the test accuracy of k = 1..19.
FRUIT_KNN_K_SWEEP_SQL = _knn_votes_sql(KNN_FEATURES, 19) + """
SELECT CAST(k AS INT) AS k, avg(CASE WHEN pred = ql THEN 1.0 ELSE 0.0 END)::DOUBLE AS test_accuracy FROM p GROUP BY k"""

# Reference SQL (DuckDB) for the three-fold stratified cross-validated 5-NN accuracy.
FRUIT_KNN_CROSS_VALIDATION_SQL = (
    "WITH m AS (" + _MODELLING_ROWS_SQL + """),
f AS (SELECT *, ntile(3) OVER (PARTITION BY fruit_label ORDER BY sample_id) AS fold FROM m),
d AS (
  SELECT te.fold, te.sample_id AS q, te.fruit_label AS ql, tr.sample_id AS t, tr.fruit_label AS tl,
         round((te.height - tr.height) * (te.height - tr.height) + (te.width - tr.width) * (te.width - tr.width), 9) AS d2
  FROM f te JOIN f tr ON tr.fold <> te.fold
), r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fold, q ORDER BY d2, t) AS rk FROM d) WHERE rk <= 5),
v AS (SELECT fold, q, ql, tl, count(*) AS c FROM r GROUP BY ALL),
p AS (SELECT fold, q, ql, arg_max(tl, (c, -tl)) AS pred FROM v GROUP BY ALL)
SELECT CAST(fold AS INT) AS fold, count(*) AS n_test, avg(CASE WHEN pred = ql THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
FROM p GROUP BY fold"""
)


def _scaled_knn_sql(train_sql: str, query_sql: str, bounds_sql: str) -> str:
    def sc(side: str, f: str) -> str:
        return f"(CASE WHEN b.{f}_hi = b.{f}_lo THEN {side}.{f} - b.{f}_lo ELSE ({side}.{f} - b.{f}_lo) / (b.{f}_hi - b.{f}_lo) END)"

    d2 = " + ".join(f"({sc('q', f)} - {sc('t', f)}) * ({sc('q', f)} - {sc('t', f)})" for f in FEATURES)
    return f"""tr AS ({train_sql}), qs AS ({query_sql}), b AS ({bounds_sql}),
d AS (SELECT q.sample_id AS qid, q.ql, t.sample_id AS tid, t.fruit_label AS tl, round({d2}, 9) AS d2 FROM qs q, tr t, b),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY d2, tid) AS rk FROM d) WHERE rk <= 5),
v AS (SELECT qid, ql, tl, count(*) AS c FROM r GROUP BY ALL),
p AS (SELECT qid, ql, arg_max(tl, (c, -tl)) AS pred FROM v GROUP BY ALL)"""


_BOUNDS = ", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in FEATURES)

# Reference SQL (DuckDB) for train and test accuracy of 5-NN on scaled features.
FRUIT_KNN_SCALED_SQL = (
    "WITH s AS (" + _SPLIT_ROWS_SQL + "), "
    + _scaled_knn_sql(
        "SELECT * FROM s WHERE NOT is_test",
        "SELECT *, fruit_label AS ql FROM s",
        f"SELECT {_BOUNDS} FROM s WHERE NOT is_test",
    )
    + """, split AS (SELECT sample_id, CASE WHEN is_test THEN 'test' ELSE 'train' END AS split FROM s)
SELECT split, count(*) AS n_rows, avg(CASE WHEN pred = ql THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
FROM p JOIN split ON split.sample_id = p.qid GROUP BY split"""
)

# Reference SQL (DuckDB) for the predictions of the unlabelled samples.
FRUIT_UNLABELLED_SCORING_SQL = (
    "WITH m AS (" + _MODELLING_ROWS_SQL + "), "
    + _scaled_knn_sql(
        "SELECT * FROM m",
        "SELECT DISTINCT *, NULL::INT AS ql FROM fruit_samples WHERE fruit_label IS NULL AND height IS NOT NULL AND width IS NOT NULL "
        "AND mass IS NOT NULL AND color_score IS NOT NULL",
        f"SELECT {_BOUNDS} FROM m",
    )
    + """, names AS (SELECT fruit_label, min(fruit_name) AS nm FROM fruit_samples WHERE fruit_label IS NOT NULL AND fruit_name IS NOT NULL GROUP BY 1)
SELECT qid AS sample_id, pred AS predicted_label, nm AS predicted_name FROM p LEFT JOIN names ON names.fruit_label = p.pred"""
)
