"""Choose a model by cross-validation, with everything that learns from rows, scaling included, learned anew in each fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.features import fold_views
from tidewater.operators.linear import margin_column, newton_classifier
from tidewater.operators.ordering import stratified_folds
from tidewater.operators.parallel import run_all
from tidewater.operators.rbf import fit_rbf_classifiers
from tidewater.operators.trees import fit_tree
from tidewater.plans.classifiers import BIOPSY_FEATURES, BIOPSY_ID, DIAGNOSIS, biopsy_rows

FOLDS = (1, 2, 3)


def _by_fold(predictions: list[Column]) -> Column:
    """The prediction of the model that left out a row's fold."""
    return F.coalesce(*[F.when(F.col("left_out") == fold, prediction) for fold, prediction in zip(FOLDS, predictions)])


def biopsy_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of four diagnosis classifiers in three stratified folds, and which has the best mean.

    The models and their settings are those of the jobs biopsy_logistic_regression, biopsy_linear_svc,
    biopsy_rbf_svm_scaled and biopsy_decision_tree.  The folds of the linear models and of the trees are fitted in shared passes.
    """
    rows = stratified_folds(biopsy_rows(spark, root).select(BIOPSY_ID, DIAGNOSIS, *BIOPSY_FEATURES), DIAGNOSIS, BIOPSY_ID, len(FOLDS))
    views = fold_views(rows, BIOPSY_FEATURES, FOLDS).persist()
    train = views.where("not is_test")

    def linear(loss: str) -> list[Column]:
        thetas = newton_classifier(train, BIOPSY_FEATURES, DIAGNOSIS, [1] * len(FOLDS), 1.0, loss=loss, group="left_out", groups=list(FOLDS))
        return [(margin_column(BIOPSY_FEATURES, theta) > 0).cast("long") for theta in thetas]

    def kernel(fold: int) -> Column:
        own = train.where(F.col("left_out") == fold)
        return fit_rbf_classifiers(own, BIOPSY_FEATURES, DIAGNOSIS, BIOPSY_ID, 1 / len(BIOPSY_FEATURES), [10.0], [0, 1], tolerance=5e-4)[0].prediction()

    def trees() -> list[Column]:
        tree = fit_tree(train, BIOPSY_FEATURES, DIAGNOSIS, 4, 8, key="left_out", classes=[0, 1])
        features = F.array(*[F.col(f) for f in BIOPSY_FEATURES])
        return [tree.prediction(features, fold).cast("long") for fold in FOLDS]

    logistic, squared_hinge, decision_tree, *kernels = run_all([lambda: linear("logistic"), lambda: linear("squared_hinge"), trees, *[lambda fold=fold: kernel(fold) for fold in FOLDS]])
    models = {"decision_tree": decision_tree, "linear_svc": squared_hinge, "logistic": logistic, "rbf_svm": kernels}
    right = [F.avg((_by_fold(found) == F.col(DIAGNOSIS)).cast("double")).alias(name) for name, found in models.items()]
    scores = views.where("is_test").groupBy("left_out").agg(F.count("*").alias("n_test"), *right).orderBy("left_out").collect()
    views.unpersist()

    means = {name: sum(r[name] for r in scores) / len(scores) for name in models} if scores else {}
    best = min(means, key=lambda name: (-means[name], name), default=None)
    out = [(name, r["left_out"], r["n_test"], r[name], means[name], name == best) for name in means for r in scores]
    return spark.createDataFrame(out, "model string, fold int, n_test bigint, accuracy double, mean_accuracy double, is_best boolean")
