import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidewater.plans import fruit


def _u(seed, i):
    return int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:13], 16) / 2**52


def _modelling(spark, root):
    return fruit.fruit_modelling(spark, root).toPandas().sort_values("sample_id").reset_index(drop=True)


def _knn_predict(train, queries, features, k):
    xt = train[features].to_numpy(float)
    out = []
    for _, q in queries.iterrows():
        d = np.round(((xt - q[features].to_numpy(float)) ** 2).sum(axis=1), 9)
        order = np.lexsort((train["sample_id"].to_numpy(), d))[:k]
        vals, cnt = np.unique(train["fruit_label"].to_numpy()[order], return_counts=True)
        out.append(vals[np.argmax(cnt)])
    return np.array(out)


def test_split_and_scaling_properties(spark, odd_dir):
    split = fruit.fruit_train_test_split(spark, odd_dir).toPandas()
    assert split["sample_id"].is_unique
    assert ((split["u"] >= 0) & (split["u"] < 1)).all()
    assert (split["is_test"] == (split["u"] < 0.25)).all()
    assert all(abs(_u(0, i) - u) == 0 for i, u in zip(split["sample_id"], split["u"]))
    scaled = fruit.fruit_minmax_scaled(spark, odd_dir).toPandas()
    train = scaled[~scaled["is_test"]]
    for f in fruit.FEATURES:
        assert train[f].min() == pytest.approx(0.0) and train[f].max() <= 1.0 + 1e-12


def test_holdout_curve_matches_brute_force(spark, odd_dir):
    rows = _modelling(spark, odd_dir)
    fractions = (0.8, 0.3)
    got = {r.train_fraction: r for r in fruit.fruit_holdout_curve(spark, odd_dir, fractions=fractions, repeats=4, repeat_chunks=2).collect()}
    for f in fractions:
        accs = []
        for r in range(1, 5):
            u = np.array([_u(r, i) for i in rows["sample_id"]])
            test, train = rows[u < 1 - f], rows[u >= 1 - f]
            if len(test) == 0 or len(train) == 0:
                continue
            pred = _knn_predict(train, test, fruit.KNN_FEATURES, 5)
            accs.append(float(np.mean(pred == test["fruit_label"].to_numpy())))
        assert got[f].repeats == len(accs)
        assert got[f].mean_accuracy == pytest.approx(np.mean(accs))
        assert got[f].std_accuracy == pytest.approx(np.std(accs), abs=1e-12)


def test_a_row_carries_one_byte_for_each_split_repeat(spark):
    fractions = (0.8, 0.2, 0.5)
    rows = spark.range(40).select("id", fruit.split_levels(F.sequence(F.lit(3), F.lit(12)), F.col("id"), fractions).alias("levels"))
    for i, levels in rows.collect():
        assert [v - ord("0") for v in levels] == [sum(_u(r, i) >= 1 - f for f in fractions) for r in range(3, 13)]


def test_k_sweep_at_five_equals_holdout(spark, odd_dir):
    sweep = {r.k: r.test_accuracy for r in fruit.fruit_knn_k_sweep(spark, odd_dir).collect()}
    assert sorted(sweep) == list(range(1, 20))
    holdout = fruit.fruit_knn_holdout(spark, odd_dir)
    assert sweep[5] == pytest.approx(holdout.agg(F.avg(F.col("correct").cast("double"))).collect()[0][0])


def test_approximate_search_runs_each_grid_once(spark, odd_dir, capsys):
    found = fruit.fruit_knn_approximate(spark, odd_dir)
    found.explain()
    assert capsys.readouterr().out.count("FlatMapCoGroupsInArrow") == 1  # the exact search of the few that are left
    assert found.count() == fruit.fruit_modelling(spark, odd_dir).where("is_test").count()
