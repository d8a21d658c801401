"""Hinge-loss classifiers against an exact dual solution in memory, and the jobs built on them."""

import numpy as np
import pytest

from dual_solution import least_objective
from tidewater.plans.classifiers import BIOPSY_FEATURES, biopsy_hinge_svm, biopsy_rows


def objective(x, y, c, w, b):
    return 0.5 * w @ w + c * np.maximum(0, 1 - y * (x @ w + b)).sum()


def check_terms(terms, x, y, is_test, c, w, b):
    predicted = x @ w + b > 0
    right = predicted == (y > 0)
    train = objective(x[~is_test], y[~is_test], c, w, b)
    assert terms["objective"] == pytest.approx(train, rel=1e-9)
    assert terms["train_accuracy"] == pytest.approx(right[~is_test].mean()) and terms["test_accuracy"] == pytest.approx(right[is_test].mean())


def test_biopsy_hinge_svm(spark, sf0001):
    terms = {r.term: r.value for r in biopsy_hinge_svm(spark, sf0001).collect()}
    rows = biopsy_rows(spark, sf0001).toPandas()
    x, is_test = rows[BIOPSY_FEATURES].to_numpy(float), rows["is_test"].to_numpy()
    low, high = x[~is_test].min(axis=0), x[~is_test].max(axis=0)
    x = (x - low) / np.where(high > low, high - low, 1.0)
    w = np.array([terms[f] for f in BIOPSY_FEATURES])
    y = np.where(rows["diagnosis"] == 1, 1.0, -1.0)
    check_terms(terms, x, y, is_test, 1.0, w, terms["intercept"])
    least = least_objective(x[~is_test], y[~is_test], 1.0)
    assert least * (1 - 1e-6) <= terms["objective"] <= 1.001 * least
