import numpy as np
import pytest

from tidewater.plans import crime


def _train(spark, root, scaled):
    rows = crime.crime_rows(spark, root, scaled).toPandas()
    tr = rows[~rows["is_test"]]
    return tr[crime.FEATURES].to_numpy(float), tr[crime.TARGET].to_numpy(float)


def _terms(df):
    return {r.term: r.value for r in df.collect()}


def test_linear_regression_matches_numpy(spark, sf001):
    x, y = _train(spark, sf001, False)
    a = np.column_stack([x, np.ones(len(y))])
    want = np.linalg.lstsq(a, y, rcond=None)[0]
    got = _terms(crime.crime_linear_regression(spark, sf001))
    pred_got = a @ np.array([got[f] for f in crime.FEATURES] + [got["intercept"]])
    assert np.allclose(pred_got, a @ want, rtol=1e-7, atol=1e-6)


def test_ridge_closed_form(spark, sf001):
    x, y = _train(spark, sf001, True)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + 20.0 * np.eye(x.shape[1]), xc.T @ yc)
    got = _terms(crime.crime_ridge_scaled(spark, sf001))
    assert np.allclose([got[f] for f in crime.FEATURES], w, rtol=1e-7, atol=1e-7)
    assert got["intercept"] == pytest.approx(y.mean() - w @ x.mean(axis=0))


def test_lasso_kkt_and_path(spark, sf001):
    x, y = _train(spark, sf001, True)
    got = _terms(crime.crime_lasso_scaled(spark, sf001))
    w = np.array([got[f] for f in crime.FEATURES])
    resid = y - x @ w - got["intercept"]
    grad = -(x.T @ resid) / len(y)
    for g, wj in zip(grad, w):
        if wj != 0:
            assert g + 2.0 * np.sign(wj) == pytest.approx(0.0, abs=1e-6)
        else:
            assert abs(g) <= 2.0 + 1e-6
    path = crime.crime_lasso_alpha_path(spark, sf001).orderBy("alpha").collect()
    kept = [r.n_nonzero for r in path]
    assert kept == sorted(kept, reverse=True)
    ranked = crime.crime_lasso_ranked_features(spark, sf001).orderBy("rank").collect()
    assert len(ranked) == int(got["nonzero_weights"])
    sizes = [abs(r.weight) for r in ranked]
    assert sizes == sorted(sizes, reverse=True)


def test_r2_is_one_minus_sse_over_sst(spark, sf001):
    rows = crime.crime_rows(spark, sf001, False).toPandas()
    got = _terms(crime.crime_linear_regression(spark, sf001))
    test = rows[rows["is_test"]]
    x = test[crime.FEATURES].to_numpy(float)
    pred = x @ np.array([got[f] for f in crime.FEATURES]) + got["intercept"]
    y = test[crime.TARGET].to_numpy(float)
    assert got["r2_test"] == pytest.approx(1 - np.sum((y - pred) ** 2) / np.sum((y - y.mean()) ** 2))
