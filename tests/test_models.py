import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators.features import MinMaxScaler, polynomial_columns, with_split
from tidewater.operators.linear import lasso, least_squares, moments, newton_classifier, ridge
from tidewater.operators.neighbors import knn_classify, knn_neighbors
from tidewater.operators.trees import fit_tree, tree_accuracy, tree_scores


def _line(spark):
    return spark.createDataFrame([(float(x), 2.0 * x + 1.0) for x in range(4)], "x double, y double")


def test_least_squares_ridge_lasso(spark):
    m = moments(_line(spark), ["x"], "y")
    fit = least_squares(m, ["x"])
    assert fit.weights[0] == pytest.approx(2.0) and fit.intercept == pytest.approx(1.0)
    r = ridge(m, ["x"], 5.0)
    assert r.weights[0] == pytest.approx(1.0) and r.intercept == pytest.approx(2.5)
    las = lasso(m, ["x"], 1.25)
    assert las.weights[0] == pytest.approx(1.0) and las.intercept == pytest.approx(2.5)
    assert lasso(m, ["x"], 100.0).weights[0] == 0.0


def test_least_squares_matches_numpy_on_collinear_columns(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 2))
    x = np.column_stack([x, x[:, 0] * 2.0])  # collinear: the minimum-norm solution is asked for
    y = x @ np.array([1.0, -2.0, 0.5]) + 3.0 + rng.normal(scale=0.1, size=60)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, y double")
    fit = least_squares(moments(df, ["a", "b", "c"], "y"), ["a", "b", "c"])
    xc = x - x.mean(axis=0)
    w = np.linalg.pinv(xc) @ (y - y.mean())
    assert np.allclose(fit.weights, w, atol=1e-8)


def test_lasso_optimality(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(size=(80, 4))
    y = x @ np.array([3.0, 0.0, -2.0, 0.1]) + rng.normal(scale=0.2, size=80)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, d double, y double")
    alpha = 0.05
    fit = lasso(moments(df, list("abcd"), "y"), list("abcd"), alpha)
    resid = y - x @ fit.weights - fit.intercept
    grad = -(x.T @ resid) / len(y)
    for g, w in zip(grad, fit.weights):
        if w != 0:
            assert g + alpha * np.sign(w) == pytest.approx(0.0, abs=1e-8)
        else:
            assert abs(g) <= alpha + 1e-8


def _classes_data(spark, n=120, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 2)) * 2
    lab = np.where(x[:, 0] + 0.5 * x[:, 1] + rng.normal(scale=1.0, size=n) > 0, 1, 2)
    rows = [(i, float(a), float(b), int(c)) for i, ((a, b), c) in enumerate(zip(x, lab))]
    return spark.createDataFrame(rows, "id long, f1 double, f2 double, label int"), x, lab


@pytest.mark.parametrize("loss", ["logistic", "squared_hinge"])
def test_newton_classifier_is_optimal(spark, loss):
    df, x, lab = _classes_data(spark)
    c = 2.0
    theta = newton_classifier(df, ["f1", "f2"], "label", [1], c, loss=loss)[0]
    xt = np.column_stack([x, np.ones(len(x))])
    y = np.where(lab == 1, 1.0, -1.0)
    z = y * (xt @ theta)
    if loss == "logistic":
        grad = theta - c * (y / (1 + np.exp(z))) @ xt
    else:
        grad = theta - 2 * c * (y * np.maximum(0, 1 - z)) @ xt
    assert np.max(np.abs(grad)) < 1e-6


def test_linear_svc_fixture(spark):
    df = spark.createDataFrame([(-2.0, 0), (-1.0, 0), (1.0, 1), (2.0, 1)], "x double, label int")
    theta = newton_classifier(df, ["x"], "label", [1], 0.05, loss="squared_hinge")[0]
    z = np.array([-2, -1, 1, 2.0])
    y = np.array([-1, -1, 1, 1.0])
    grad = theta - 2 * 0.05 * (y * np.maximum(0, 1 - y * (z * theta[0] + theta[1]))) @ np.column_stack([z, np.ones(4)])
    assert np.max(np.abs(grad)) < 1e-9
    assert theta[1] == pytest.approx(0.0, abs=1e-9)


def test_minmax_and_polynomial(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0), (2, 4.0, 3.0), (3, 6.0, 3.0)], "id long, a double, b double")
    scaler = MinMaxScaler.fit(df.where("id < 3"), ["a", "b"])
    got = {r.id: (r.a, r.b) for r in scaler.transform(df).collect()}
    assert got[3] == (2.0, 0.0)  # no clipping; a constant column maps to x - min
    poly = df.where("id = 1").select(*polynomial_columns(["a", "b"])).collect()[0]
    assert tuple(poly) == (1.0, 2.0, 3.0, 4.0, 6.0, 9.0)


def test_hash_split_value(spark):
    r = with_split(spark.createDataFrame([(0,), (1,)], "id long"), "id").orderBy("id").collect()
    assert r[0].u == pytest.approx(0.24481387347528427, abs=0) and r[0].is_test
    assert r[1].u == pytest.approx(0.5069822371035335, abs=0) and not r[1].is_test


def _brute_knn(train, queries, k):
    out = {}
    for qid, qx in queries:
        d = sorted((round(float(np.sum((np.array(tx) - np.array(qx)) ** 2)), 9), tid, lab) for tid, tx, lab in train)
        labs = [lab for _, _, lab in d[:k]]
        vals, cnt = np.unique(labs, return_counts=True)
        out[qid] = int(vals[np.argmax(cnt)])
    return out


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    pts = np.round(rng.normal(size=(300, 2)), 1)  # rounding makes distance ties
    labs = rng.integers(1, 4, size=300)
    rows = [(i, float(a), float(b), int(c)) for i, ((a, b), c) in enumerate(zip(pts, labs))]
    df = spark.createDataFrame(rows, "id long, a double, b double, label int")
    train = df.where("id % 3 != 0")
    queries = df.where("id % 3 = 0")
    got = {r["_qid"]: r["prediction"] for r in knn_classify(train, queries, ["a", "b"], 5, "id", "id", "label").collect()}
    want = _brute_knn(
        [(r[0], (r[1], r[2]), r[3]) for r in rows if r[0] % 3 != 0], [(r[0], (r[1], r[2])) for r in rows if r[0] % 3 == 0], 5
    )
    assert got == want


def test_knn_small_block_size_same_answer(spark):
    df = spark.createDataFrame([(1, 0.0, 3), (2, 2.0, 1), (3, 1.0, None)], "id long, x double, label int")
    train, q = df.where("id < 3"), df.where("id = 3")
    one = knn_neighbors(train, q, ["x"], 1, "id", "id", "label", block_rows=1)
    assert [r["_lab"] for r in one.collect()] == [3]  # tie at distance 1 goes to the lower id
    two = knn_classify(train, q, ["x"], 2, "id", "id", "label").collect()[0]
    assert two["prediction"] == 1  # vote tie goes to the lowest label


def test_tree_fixture(spark):
    df = spark.createDataFrame([(-2.0, 0), (-1.0, 0), (1.0, 1), (2.0, 1)], "x double, label int")
    tree = fit_tree(df, ["x"], "label", None, 1)
    nodes = tree.preorder()
    assert len(nodes) == 3
    root = nodes[0][0]
    assert root.feature == 0 and root.threshold == 0.0


def _brute_split(x, y, min_leaf=1):
    best = None
    n = len(y)
    classes = sorted(set(y))
    parent = n - sum(y.count(c) ** 2 for c in classes) / n
    for j in range(len(x[0])):
        vals = sorted(set(r[j] for r in x))
        for a, b in zip(vals, vals[1:]):
            thr = (a + b) / 2
            left = [y[i] for i in range(n) if x[i][j] <= thr]
            right = [y[i] for i in range(n) if x[i][j] > thr]
            if len(left) < min_leaf or len(right) < min_leaf:
                continue
            imp = sum(len(s) - sum(s.count(c) ** 2 for c in classes) / len(s) for s in (left, right))
            if imp < parent - 1e-12 and (best is None or imp < best[0] - 1e-12):
                best = (imp, j, thr)
    return best


def test_tree_root_split_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.uniform(size=(60, 3)) * 5, 0)
    y = [int(v) for v in (x[:, 0] + x[:, 2] + rng.integers(0, 3, 60) > 6)]
    df = spark.createDataFrame([(float(a), float(b), float(c), t) for (a, b, c), t in zip(x, y)], "a double, b double, c double, label int")
    tree = fit_tree(df, ["a", "b", "c"], "label", 1, 1)
    root = tree.nodes[(None, 1)]
    imp, j, thr = _brute_split([tuple(r) for r in x], y)
    assert (root.feature, root.threshold) == (j, thr)
    # full-depth tree fits the training rows as well as their duplicates allow
    deep = fit_tree(df, ["a", "b", "c"], "label", None, 1)
    pred = deep.prediction(F.array("a", "b", "c"))
    acc = df.select(F.avg((pred == F.col("label")).cast("double"))).collect()[0][0]
    assert acc >= 0.9


def test_local_subtrees_equal_distributed_growth(spark):
    rng = np.random.default_rng(9)
    x = np.round(rng.normal(size=(200, 3)), 1)
    y = [int(v) for v in np.digitize(x[:, 0] + 0.3 * x[:, 1] + rng.normal(scale=0.5, size=200), [-0.5, 0.5])]
    df = spark.createDataFrame([(float(a), float(b), float(c), t) for (a, b, c), t in zip(x, y)], "a double, b double, c double, label int")
    spread = fit_tree(df, ["a", "b", "c"], "label", 5, 3, local_rows=0)
    local = fit_tree(df, ["a", "b", "c"], "label", 5, 3)

    def shape(t):
        return [(places, v.depth, v.feature, v.threshold, v.counts, round(v.gain, 9)) for v, *places in t.preorder()]

    assert shape(spread) == shape(local)


@pytest.mark.parametrize("local_rows", [20_000, 96])
def test_unlimited_tree_passes_sixty_levels(spark, local_rows):
    df = spark.range(100).select(F.col("id").cast("double").alias("x"), (F.col("id") % 2).cast("int").alias("label"))
    tree = fit_tree(df, ["x"], "label", local_rows=local_rows)  # alternating labels: each split parts one row from the rest
    assert max(nd.depth for nd in tree.nodes.values()) == 99
    assert tree.leaf_count() == 100
    assert df.where(tree.prediction(F.array("x")) != F.col("label")).count() == 0


@pytest.mark.parametrize("max_depth, min_leaf, local_rows", [(None, 1, 20_000), (None, 2, 60), (3, 1, 60), (2, 1, 0)])
def test_scores_equal_those_of_the_whole_tree(spark, max_depth, min_leaf, local_rows):
    rng = np.random.default_rng(12)
    x = np.round(rng.normal(size=(300, 2)), 1)
    y = np.digitize(x[:, 0] + rng.normal(scale=0.5, size=300), [-0.5, 0.5]) + 1
    df = spark.createDataFrame([(float(a), float(b), int(t), i % 4 == 0) for i, ((a, b), t) in enumerate(zip(x, y))], "a double, b double, label int, is_test boolean")
    tree = fit_tree(df.where("not is_test"), ["a", "b"], "label", max_depth, min_leaf)
    leaves, accuracy = tree_scores(df, ["a", "b"], "label", "is_test", max_depth, min_leaf, local_rows)
    assert leaves == tree.leaf_count()
    assert accuracy == pytest.approx(tree_accuracy(df, tree, ["a", "b"], "label", "is_test"))


def test_blocked_running_counts_equal_single_window(spark):
    from tidewater.operators import trees

    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(400, 2)), 2)
    y = [int(v) for v in (x[:, 0] - x[:, 1] + rng.normal(scale=0.7, size=400) > 0)]
    df = spark.createDataFrame([(float(a), float(b), t) for (a, b), t in zip(x, y)], "a double, b double, label int")
    plain = fit_tree(df, ["a", "b"], "label", 4, 2, local_rows=0)
    saved = trees.ROWS_PER_VALUE_BLOCK
    trees.ROWS_PER_VALUE_BLOCK = 40  # forces about ten value ranges per (node, feature)
    try:
        blocked = fit_tree(df, ["a", "b"], "label", 4, 2, local_rows=0)
    finally:
        trees.ROWS_PER_VALUE_BLOCK = saved

    def shape(t):
        return {k: (v.feature, v.threshold, v.counts) for k, v in t.nodes.items()}

    assert shape(plain) == shape(blocked)


def test_wide_moments_equal_aggregate_moments(spark):
    from tidewater.operators.linear import moments_wide

    rng = np.random.default_rng(8)
    x = rng.normal(size=(50, 3)) * [1, 100, 0.01]
    y = x @ [1.0, 0.02, 30.0] + rng.normal(size=50)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, y double").repartition(4)
    a = moments(df, ["a", "b", "c"], "y")
    b = moments_wide(df, ["a", "b", "c"], "y")
    assert a.n == b.n
    assert np.allclose(a.sxx, b.sxx) and np.allclose(a.sxy, b.sxy) and a.syy == pytest.approx(b.syy)


def test_generated_tables(spark):
    from tidewater.sources.generated import generate_blobs, generate_friedman, generate_regression, value_grid

    ids = spark.range(2000).withColumnRenamed("id", "i")
    blobs = generate_blobs(ids, "i", [(0.0, 0.0), (10.0, 10.0)], std=1.0).toPandas()
    means = blobs.groupby("label")[["x1", "x2"]].mean()
    assert abs(means.loc[1, "x1"] - 10) < 0.2 and abs(means.loc[0, "x2"]) < 0.2
    assert 0.85 < blobs.groupby("label")["x1"].std().mean() < 1.15
    fr = generate_friedman(ids, "i", 5).toPandas()
    assert fr[["x0", "x1", "x2", "x3", "x4"]].min().min() >= 0 and fr["y"].between(0, 35).all()
    reg = generate_regression(ids, "i", 3, 1, bias=2.0).toPandas()
    w = np.linalg.lstsq(np.column_stack([reg[["x0", "x1", "x2"]].to_numpy(), np.ones(len(reg))]), reg["y"], rcond=None)[0]
    assert abs(w[1]) < 1e-9 and abs(w[3] - 2.0) < 1e-9
    # the same table on another partitioning
    again = generate_blobs(ids.repartition(7), "i", [(0.0, 0.0), (10.0, 10.0)]).toPandas().sort_values("i")
    assert np.allclose(again[["x1", "x2"]].to_numpy(), blobs.sort_values("i")[["x1", "x2"]].to_numpy())
    g = [r.value for r in value_grid(spark, -3, 2, 6, log=True).orderBy("point").collect()]
    assert g[0] == pytest.approx(1e-3) and g[-1] == pytest.approx(100.0)


def test_newton_problems_with_their_own_penalty_match_single_fits(spark):
    df, _, _ = _classes_data(spark, n=80, seed=12)
    together = newton_classifier(df, ["f1", "f2"], "label", [1, 1, 2], [0.1, 10.0, 1.0], loss="squared_hinge")
    for theta, (cls, c) in zip(together, [(1, 0.1), (1, 10.0), (2, 1.0)]):
        alone = newton_classifier(df, ["f1", "f2"], "label", [cls], c, loss="squared_hinge")[0]
        assert np.allclose(theta, alone, atol=1e-8)


def test_keyed_knn_equals_separate_searches(spark):
    rng = np.random.default_rng(21)
    rows = [(i, float(a), float(b), int(c), int(g)) for i, ((a, b), c, g) in enumerate(zip(np.round(rng.normal(size=(240, 2)), 1), rng.integers(1, 4, 240), rng.integers(0, 5, 240)))]
    df = spark.createDataFrame(rows, "id long, a double, b double, label int, g int")
    train, queries = df.where("id % 4 != 0"), df.where("id % 4 = 0")
    together = knn_neighbors(train, queries, ["a", "b"], 3, "id", "id", "label", keys=["g"], block_rows=16)
    got = {(r["g"], r["_qid"], r["rank"]): r["_tid"] for r in together.collect()}
    want = {}
    for g in range(5):
        sub = knn_neighbors(train.where(f"g = {g}"), queries.where(f"g = {g}"), ["a", "b"], 3, "id", "id", "label")
        want.update({(g, r["_qid"], r["rank"]): r["_tid"] for r in sub.collect()})
    assert got == want


def test_polynomial_kernel_map_is_exact(spark):
    from tidewater.operators.kernels import polynomial_kernel_columns

    df = spark.createDataFrame([(1.0, 2.0), (-0.5, 3.0), (2.0, -1.0)], "a double, b double")
    mapped = np.array([list(r) for r in df.select(*polynomial_kernel_columns(["a", "b"], 3, 0.7)).collect()])
    raw = np.array([[1.0, 2.0], [-0.5, 3.0], [2.0, -1.0]])
    assert np.allclose(mapped @ mapped.T, (0.7 * raw @ raw.T) ** 3)
