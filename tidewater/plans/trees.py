"""Decision tree jobs: the biopsy diagnosis tree (accuracy, node table, importances) and fruit trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidewater.operators.trees import Tree, fit_tree, tree_accuracy, tree_scores
from tidewater.plans import fruit
from tidewater.plans.classifiers import BIOPSY_FEATURES, DIAGNOSIS, biopsy_rows
from tidewater.session import fresh_path

NODE_SCHEMA = StructType(
    [
        StructField("node_id", IntegerType()),
        StructField("parent_id", IntegerType()),
        StructField("depth", IntegerType()),
        StructField("feature", StringType()),
        StructField("threshold", DoubleType()),
        StructField("left_id", IntegerType()),
        StructField("right_id", IntegerType()),
        StructField("n_rows", LongType()),
        StructField("n_0", LongType()),
        StructField("n_1", LongType()),
        StructField("gini", DoubleType()),
        StructField("prediction", IntegerType()),
    ]
)


def biopsy_tree(spark: SparkSession, root: str, max_depth: int = 4, min_leaf: int = 8) -> tuple[DataFrame, Tree]:
    rows = biopsy_rows(spark, root)
    tree = fit_tree(rows.where(~F.col("is_test")), BIOPSY_FEATURES, DIAGNOSIS, max_depth, min_leaf, classes=[0, 1])
    return rows, tree


def node_table(spark: SparkSession, tree: Tree) -> DataFrame:
    """One row per node in preorder: split, children, class counts, impurity and prediction."""
    out = []
    for nd, node_id, parent, left, right in tree.preorder():
        n = nd.n
        gini = 1.0 - sum(c * c for c in nd.counts) / (n * n) if n else None
        out.append(
            (
                node_id,
                parent,
                nd.depth,
                tree.features[nd.feature] if nd.feature is not None else None,
                nd.threshold,
                left,
                right,
                n,
                nd.counts[0],
                nd.counts[1],
                gini,
                int(nd.prediction),
            )
        )
    return spark.createDataFrame(out, NODE_SCHEMA)


def biopsy_decision_tree(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Depth-4 Gini tree (at least 8 rows per leaf) of the diagnosis; the fitted tree is saved as a node table."""
    rows, tree = biopsy_tree(spark, root)
    node_table(spark, tree).write.mode("overwrite").parquet(path or fresh_path(spark, "biopsy_tree"))
    acc = tree_accuracy(rows, tree, BIOPSY_FEATURES, DIAGNOSIS, "is_test")
    schema = StructType(
        [StructField("n_leaves", LongType()), StructField("train_accuracy", DoubleType()), StructField("test_accuracy", DoubleType())]
    )
    return spark.createDataFrame([(tree.leaf_count(), acc.get(False), acc.get(True))], schema)


def biopsy_tree_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The nodes of the depth-4 biopsy tree as a table instead of a drawing."""
    _, tree = biopsy_tree(spark, root)
    return node_table(spark, tree)


def biopsy_feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Impurity-decrease importance of each of the 30 features in the depth-4 tree (sums to 1)."""
    _, tree = biopsy_tree(spark, root)
    schema = StructType([StructField("feature", StringType()), StructField("importance", DoubleType())])
    return spark.createDataFrame(list(zip(tree.features, tree.importances())), schema)


def fruit_decision_tree(spark: SparkSession, root: str, depths: tuple = (None, 3)) -> DataFrame:
    """Gini trees on the four fruit features, unlimited and depth 3, with train and test accuracy."""
    rows = fruit.fruit_modelling(spark, root).persist()
    out = []
    for d in depths:
        n_leaves, acc = tree_scores(rows, fruit.FEATURES, fruit.LABEL, "is_test", d, 1)
        out.append((d, n_leaves, acc.get(False), acc.get(True)))
    schema = StructType(
        [
            StructField("max_depth", IntegerType()),
            StructField("n_leaves", LongType()),
            StructField("train_accuracy", DoubleType()),
            StructField("test_accuracy", DoubleType()),
        ]
    )
    return spark.createDataFrame(out, schema)


def fruit_feature_pair_trees(spark: SparkSession, root: str, max_depth: int = 4) -> DataFrame:
    """Depth-4 Gini trees on each of the six pairs of fruit features, all grown together."""
    rows = fruit.fruit_modelling(spark, root)
    pairs = [(a, b) for i, a in enumerate(fruit.FEATURES) for b in fruit.FEATURES[i + 1 :]]
    per_pair = rows.select(
        fruit.LABEL,
        "is_test",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("fa"), F.col(b).cast("double").alias("fb"))
                    for i, (a, b) in enumerate(pairs)
                ]
            )
        ),
    ).persist()
    tree = fit_tree(per_pair.where(~F.col("is_test")), ["fa", "fb"], fruit.LABEL, max_depth, 1, key="pair")
    x = F.array(F.col("fa"), F.col("fb"))
    pred = None
    for i in range(len(pairs)):
        if (i, 1) not in tree.nodes:
            continue
        branch = tree.prediction(x, i)
        pred = F.when(F.col("pair") == i, branch) if pred is None else pred.when(F.col("pair") == i, branch)
    scores = per_pair.groupBy("pair", "is_test").agg(F.avg((pred == F.col(fruit.LABEL)).cast("double")).alias("acc")).collect()
    acc = {(r["pair"], r["is_test"]): r["acc"] for r in scores}
    out = [(a, b, acc.get((i, False)), acc.get((i, True))) for i, (a, b) in enumerate(pairs)]
    schema = StructType(
        [
            StructField("feature_a", StringType()),
            StructField("feature_b", StringType()),
            StructField("train_accuracy", DoubleType()),
            StructField("test_accuracy", DoubleType()),
        ]
    )
    return spark.createDataFrame(out, schema)
