"""Exact Gini decision trees grown level by level with Spark aggregates.

Every level is a handful of jobs: class counts per (node, feature, distinct value), running sums
over the values of each (node, feature), and the best split per node.  Candidate thresholds lie
midway between consecutive distinct training values, so the tree is the exact greedy tree rather
than a binned approximation.  Only the tree itself (one row per node) reaches the driver; rows are
routed to their children by a join with that level's split table.

Split choice: the lowest size-weighted Gini impurity, ties to the earlier feature and then the
lower threshold; a node is a leaf when pure, at max_depth, or when no split with at least
``min_leaf`` rows per side lowers its impurity.  A leaf predicts its most common label, ties to
the lowest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

CHECKPOINT_EVERY = 4


@dataclass
class Node:
    key: object
    id: int  # 1 for the root; the others are numbered as they arise, so a tree can have any depth
    depth: int
    counts: list[int]
    prediction: object
    feature: int | None = None
    threshold: float | None = None
    gain: float = 0.0
    left: int | None = None  # the right child has the next id

    @property
    def n(self) -> int:
        return int(sum(self.counts))


@dataclass
class Tree:
    features: list[str]
    classes: list
    nodes: dict = field(default_factory=dict)  # (key, id) -> Node
    last_id: dict = field(default_factory=dict)
    unfinished: list = field(default_factory=list)  # small nodes that were left to be grown elsewhere

    def new_ids(self, key, n: int) -> int:
        """The first of ``n`` unused ids in a row."""
        first = self.last_id.get(key, 1) + 1
        self.last_id[key] = first + n - 1
        return first

    def keys(self):
        return sorted({k for k, _ in self.nodes}, key=lambda v: (v is None, v))

    def leaf_count(self, key=None) -> int:
        return sum(1 for (k, _), nd in self.nodes.items() if k == key and nd.feature is None)

    def prediction(self, x: Column, key=None) -> Column:
        """The tree as a nested Column expression over the feature array ``x``."""
        below: dict[int, Column] = {}
        for nd, node_id, _, left, right in reversed(self.preorder(key)):
            if nd.feature is None:
                below[node_id] = F.lit(nd.prediction)
            else:
                goes_left = F.get(x, F.lit(nd.feature)) <= F.lit(nd.threshold)
                below[node_id] = F.when(goes_left, below.pop(left)).otherwise(below.pop(right))
        return below[0]

    def preorder(self, key=None) -> list[tuple[Node, int, int | None, int | None, int | None]]:
        """(node, node_id, parent_id, left_id, right_id) in preorder, left child first, root 0."""
        out = []
        waiting = [(1, None, None)]
        while waiting:
            at, parent, side = waiting.pop()
            nd = self.nodes[(key, at)]
            if parent is not None:
                out[parent][side] = len(out)
            if nd.feature is not None:
                waiting += [(nd.left + 1, len(out), 4), (nd.left, len(out), 3)]
            out.append([nd, len(out), parent, None, None])
        return [tuple(r) for r in out]

    def importances(self, key=None) -> list[float]:
        gains = [0.0] * len(self.features)
        for (k, _), nd in self.nodes.items():
            if k == key and nd.feature is not None:
                gains[nd.feature] += nd.gain
        total = sum(gains)
        return [g / total if total > 0 else 0.0 for g in gains]


LOCAL_ROWS = 20_000  # a node with at most this many rows is finished inside one task


def _grow_local(classes: list, max_depth: float, min_leaf: int, key_names: list[str], n_features: int):
    """Grow the whole subtree of one small node in NumPy with exactly the distributed rules.

    Nodes are numbered within the subtree: ``_at`` is 0 for its root, ``_left`` the left child's number.

    Integer class counts keep the split scores bit-identical to the Spark path: the score
    numerator is an exact integer below 2^53 for nodes of at most LOCAL_ROWS rows.
    """
    kc = len(classes)
    index = {c: i for i, c in enumerate(classes)}

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x_all = np.stack(pdf["_x"].to_numpy()).astype(np.float64)
        y_all = np.array([index[v] for v in pdf["_y"].to_numpy()], dtype=np.int64)
        depth0 = int(pdf["_depth"].iloc[0])
        out = []
        used = 1
        stack = [(0, depth0, np.arange(len(y_all)))]
        while stack:
            at, depth, idx = stack.pop()
            y = y_all[idx]
            counts = np.bincount(y, minlength=kc)
            m = len(idx)
            row = {"_at": at, "_left": -1, "_depth": depth, "_feature": -1, "_threshold": 0.0, "_gain": 0.0}
            for i in range(kc):
                row[f"c{i}"] = int(counts[i])
            pure = int(np.count_nonzero(counts)) <= 1
            if pure or depth >= max_depth or m < 2 * min_leaf:
                out.append(row)
                continue
            a_parent = int(np.sum(counts * counts))
            best = None  # (score, j, thr, gain)
            for j in range(n_features):
                order = np.argsort(x_all[idx, j], kind="stable")
                xs = x_all[idx, j][order]
                onehot = np.zeros((m, kc), dtype=np.int64)
                onehot[np.arange(m), y[order]] = 1
                left = np.cumsum(onehot, axis=0)[:-1]
                nl = np.arange(1, m, dtype=np.int64)
                nr = m - nl
                ok = (xs[:-1] < xs[1:]) & (nl >= min_leaf) & (nr >= min_leaf)
                if not ok.any():
                    continue
                a_left = np.sum(left * left, axis=1)
                right = counts[None, :] - left
                a_right = np.sum(right * right, axis=1)
                num = a_left * nr + a_right * nl
                ok &= num * m > a_parent * nl * nr
                if not ok.any():
                    continue
                score = num.astype(np.float64) / (nl * nr).astype(np.float64)
                score = np.where(ok, score, -np.inf)
                i = int(np.argmax(score))  # first maximum: the lowest threshold
                cand = (float(score[i]), j, float((xs[i] + xs[i + 1]) / 2))
                if best is None or cand[0] > best[0]:
                    best = cand
            if best is None:
                out.append(row)
                continue
            score, j, thr = best
            row.update(_left=used, _feature=j, _threshold=thr, _gain=score - float(a_parent) / float(m))
            out.append(row)
            go_left = x_all[idx, j] <= thr
            stack.append((used + 1, depth + 1, idx[~go_left]))
            stack.append((used, depth + 1, idx[go_left]))
            used += 2
        frame = pd.DataFrame(out)
        for name in [*key_names, "_node"]:
            frame[name] = pdf[name].iloc[0]
        return frame

    return run


def _local_schema(level: DataFrame, keys: list[str], kc: int) -> StructType:
    fields = [level.schema[k] for k in keys] + [
        StructField("_node", LongType()),
        StructField("_at", IntegerType()),
        StructField("_left", IntegerType()),
        StructField("_depth", IntegerType()),
        StructField("_feature", IntegerType()),
        StructField("_threshold", DoubleType()),
        StructField("_gain", DoubleType()),
    ]
    return StructType(fields + [StructField(f"c{i}", LongType()) for i in range(kc)])


def _majority(counts: list[int], classes: list):
    best = max(counts)
    return classes[counts.index(best)]  # classes are sorted: ties go to the lowest label


def fit_tree(
    rows: DataFrame,
    features: list[str],
    label: str,
    max_depth: int | None = None,
    min_leaf: int = 1,
    key: str | None = None,
    classes: list | None = None,
    local_rows: int = LOCAL_ROWS,
    finish: bool = True,
) -> Tree:
    """Grow one exact Gini tree per value of ``key`` (or a single tree) on ``rows``.

    ``rows`` carries the feature columns (named in ``features``) and the label.  Without ``finish``, nodes of at most
    ``local_rows`` rows that could be split are only listed in ``unfinished``.
    """
    spark = rows.sparkSession
    keys = [key] if key else []
    data = rows.select(
        *keys, F.array(*[F.col(f).cast("double") for f in features]).alias("_x"), F.col(label).alias("_y")
    )
    if classes is None:
        classes = sorted(r[0] for r in data.select("_y").distinct().collect())
    tree = Tree(list(features), list(classes))
    level = data.withColumn("_node", F.lit(1).cast("long")).persist()
    limit = math.inf if max_depth is None else max_depth
    depth = 0
    while True:
        count_cols = [F.count(F.when(F.col("_y") == F.lit(c), 1)).alias(f"c{i}") for i, c in enumerate(classes)]
        totals = level.groupBy(*keys, "_node").agg(*count_cols).collect()  # one row per node: the tree itself
        if not totals:
            break
        splittable, small = [], []
        for r in totals:
            k = r[key] if key else None
            counts = [int(r[f"c{i}"]) for i in range(len(classes))]
            nd = Node(k, int(r["_node"]), depth, counts, _majority(counts, classes))
            tree.nodes[(k, nd.id)] = nd
            pure = sum(1 for c in counts if c > 0) <= 1
            if not pure and depth < limit and nd.n >= 2 * min_leaf:
                (small if nd.n <= local_rows else splittable).append(nd)
        if not finish:
            tree.unfinished += small
        elif small:
            _finish_small(spark, tree, level, small, keys, classes, limit, min_leaf, len(features))
        if not splittable:
            break
        best = _best_splits(spark, level, splittable, keys, classes, min_leaf)
        chosen = []
        for r in best:
            k = r[key] if key else None
            nd = tree.nodes[(k, int(r["_node"]))]
            nd.feature, nd.threshold, nd.gain = int(r["j"]), float(r["thr"]), float(r["gain"])
            nd.left = tree.new_ids(k, 2)
            chosen.append((k, nd.id, nd.feature, nd.threshold, nd.left))
        if not chosen:
            break
        schema = (f"{key} {dict(rows.dtypes)[key]}, " if key else "") + "_node long, _j int, _thr double, _left long"
        table = spark.createDataFrame([(*([k] if key else []), *split) for k, *split in chosen], schema)
        # The split table is one row per node being split: the model, broadcast to the rows.
        routed = level.join(F.broadcast(table), on=keys + ["_node"], how="inner").select(
            *keys,
            "_x",
            "_y",
            F.when(F.get(F.col("_x"), F.col("_j")) <= F.col("_thr"), F.col("_left"))
            .otherwise(F.col("_left") + 1)
            .alias("_node"),
        )
        depth += 1
        nxt = routed.checkpoint(eager=True) if depth % CHECKPOINT_EVERY == 0 else routed.persist()
        level.unpersist()
        level = nxt
    level.unpersist()
    return tree


def _node_keys(spark, level: DataFrame, nodes: list[Node], keys: list[str]) -> DataFrame:
    key = keys[0] if keys else None
    schema = (f"{key} {dict(level.dtypes)[key]}, " if key else "") + "_node long"
    return spark.createDataFrame([(*([nd.key] if key else []), nd.id) for nd in nodes], schema)


def _finish_small(spark, tree: Tree, level: DataFrame, nodes: list[Node], keys, classes, limit, min_leaf, n_features):
    """Grow the subtrees of small nodes, one task per node (each group holds at most LOCAL_ROWS rows)."""
    depth = nodes[0].depth
    rows = level.join(F.broadcast(_node_keys(spark, level, nodes, keys)), on=keys + ["_node"], how="left_semi")
    rows = rows.withColumn("_depth", F.lit(depth))
    grown = rows.groupBy(*keys, "_node").applyInPandas(
        _grow_local(list(classes), limit, min_leaf, list(keys), n_features), _local_schema(level, keys, len(classes))
    )
    subtrees: dict[tuple, list] = {}
    for r in grown.collect():  # the subtrees' nodes: model-sized
        subtrees.setdefault((r[keys[0]] if keys else None, int(r["_node"])), []).append(r)
    for (k, root), below in subtrees.items():
        first = tree.new_ids(k, len(below) - 1) - 1
        for r in below:
            counts = [int(r[f"c{i}"]) for i in range(len(classes))]
            nd = Node(k, first + r["_at"] if r["_at"] else root, int(r["_depth"]), counts, _majority(counts, classes))
            if r["_feature"] >= 0:
                nd.feature, nd.threshold, nd.gain = int(r["_feature"]), float(r["_threshold"]), float(r["_gain"])
                nd.left = first + r["_left"]
            tree.nodes[(k, nd.id)] = nd


ROWS_PER_VALUE_BLOCK = 200_000
MAX_VALUE_BLOCKS = 1024


def _running_counts(per_value: DataFrame, keys: list[str], kc: int, blocks: int) -> DataFrame:
    """Running class counts l_i over the ordered distinct values of each (node, feature), and the
    next distinct value v_next.

    With ``blocks`` > 1 the values of a (node, feature) are cut into ranges at approximate
    quantiles; running sums are taken within each range and shifted by the totals of the lower
    ranges (a small per-range table), so no (node, feature) is sorted in a single task.  The
    ranges only split the work: the sums are exact.
    """
    group = [*keys, "_node", "j"]
    if blocks <= 1:
        w = Window.partitionBy(*group).orderBy("v")
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return per_value.select(
            *group, "v", F.lead("v", 1).over(w).alias("v_next"),
            *[F.sum(f"v{i}").over(running).alias(f"l{i}") for i in range(kc)],
        )
    probs = [i / blocks for i in range(1, blocks)]
    bounds = per_value.groupBy(*group).agg(F.percentile_approx("v", probs, 10_000).alias("_bounds"))
    staged = per_value.join(bounds, on=group, how="inner").withColumn(
        "_b", F.size(F.filter(F.col("_bounds"), lambda x: x < F.col("v")))
    ).drop("_bounds")
    totals = staged.groupBy(*group, "_b").agg(
        *[F.sum(f"v{i}").alias(f"s{i}") for i in range(kc)], F.min("v").alias("_bmin")
    )
    wb = Window.partitionBy(*group).orderBy("_b")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, "_b", F.lead("_bmin", 1).over(wb).alias("_next_block_min"),
        *[F.coalesce(F.sum(f"s{i}").over(before), F.lit(0)).alias(f"o{i}") for i in range(kc)],
    )
    w = Window.partitionBy(*group, "_b").orderBy("v")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.select(
        *group, "_b", "v", F.lead("v", 1).over(w).alias("_v_next_local"),
        *[F.sum(f"v{i}").over(running).alias(f"r{i}") for i in range(kc)],
    )
    joined = local.join(offsets, on=[*group, "_b"], how="inner")
    return joined.select(
        *group, "v", F.coalesce(F.col("_v_next_local"), F.col("_next_block_min")).alias("v_next"),
        *[(F.col(f"r{i}") + F.col(f"o{i}")).alias(f"l{i}") for i in range(kc)],
    )


def _best_splits(spark, level: DataFrame, nodes: list[Node], keys: list[str], classes: list, min_leaf: int):
    key = keys[0] if keys else None
    kc = len(classes)
    node_schema = (f"{key} {dict(level.dtypes)[key]}, " if key else "") + "_node long, _n long, " + ", ".join(
        f"t{i} long" for i in range(kc)
    )
    node_rows = [(*([nd.key] if key else []), nd.id, nd.n, *nd.counts) for nd in nodes]
    node_df = F.broadcast(spark.createDataFrame(node_rows, node_schema))
    sub = level.join(node_df.select(*keys, "_node"), on=keys + ["_node"], how="left_semi")
    long = sub.select(*keys, "_node", F.posexplode("_x").alias("j", "v"), "_y")
    per_value = long.groupBy(*keys, "_node", "j", "v").agg(
        *[F.count(F.when(F.col("_y") == F.lit(c), 1)).alias(f"v{i}") for i, c in enumerate(classes)]
    )
    blocks = min(MAX_VALUE_BLOCKS, max(1, max(nd.n for nd in nodes) // ROWS_PER_VALUE_BLOCK))
    cum = _running_counts(per_value, keys, kc, blocks).where(F.col("v_next").isNotNull())
    cand = cum.join(node_df, on=keys + ["_node"], how="inner")
    n_left = sum((F.col(f"l{i}") for i in range(1, kc)), F.col("l0"))
    cand = cand.withColumn("nl", n_left).withColumn("nr", F.col("_n") - F.col("nl"))
    cand = cand.where((F.col("nl") >= min_leaf) & (F.col("nr") >= min_leaf))
    a_left = sum((F.col(f"l{i}") * F.col(f"l{i}") for i in range(1, kc)), F.col("l0") * F.col("l0"))
    a_right = sum(
        ((F.col(f"t{i}") - F.col(f"l{i}")) * (F.col(f"t{i}") - F.col(f"l{i}")) for i in range(1, kc)),
        (F.col("t0") - F.col("l0")) * (F.col("t0") - F.col("l0")),
    )
    a_parent = sum((F.col(f"t{i}") * F.col(f"t{i}") for i in range(1, kc)), F.col("t0") * F.col("t0"))
    dec = "decimal(38,0)"
    num = a_left.cast(dec) * F.col("nr").cast(dec) + a_right.cast(dec) * F.col("nl").cast(dec)
    # The split lowers impurity iff A_L/n_L + A_R/n_R > A_P/n (compared exactly in integers).
    better = num * F.col("_n").cast(dec) > a_parent.cast(dec) * F.col("nl").cast(dec) * F.col("nr").cast(dec)
    score = num.cast("double") / (F.col("nl") * F.col("nr")).cast("double")
    cand = cand.where(better).select(
        *keys,
        "_node",
        "j",
        ((F.col("v") + F.col("v_next")) / 2).alias("thr"),
        score.alias("score"),
        (score - a_parent.cast("double") / F.col("_n").cast("double")).alias("gain"),
    )
    order = F.struct(F.col("score"), (-F.col("j")).alias("nj"), (-F.col("thr")).alias("nthr"))
    best = cand.groupBy(*keys, "_node").agg(F.max_by(F.struct("j", "thr", "gain"), order).alias("b"))
    return best.select(*keys, "_node", "b.j", "b.thr", "b.gain").collect()


def tree_accuracy(rows: DataFrame, tree: Tree, features: list[str], label: str, split: str, key=None) -> dict:
    x = F.array(*[F.col(f).cast("double") for f in features])
    pred = tree.prediction(x, key)
    out = rows.groupBy(split).agg(F.avg((pred == F.col(label)).cast("double")).alias("acc")).collect()
    return {r[split]: r["acc"] for r in out}


def _leaves(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray, root: int) -> np.ndarray:
    """The leaf of every row of ``x``; leaves have the feature -1, and a right child comes right after the left one."""
    at, moving = np.full(len(x), root), np.arange(len(x))
    while len(moving := moving[feature[at[moving]] >= 0]):
        node = at[moving]
        at[moving] = left[node] + ~(x[moving, feature[node]] <= threshold[node])
    return at


def tree_scores(rows: DataFrame, features: list[str], label: str, split: str, max_depth: int | None = None, min_leaf: int = 1, local_rows: int = LOCAL_ROWS) -> tuple[int, dict]:
    """Leaf count and accuracy by value of ``split`` of the tree that ``fit_tree`` grows on the rows where ``split`` is false.

    The tree is never put together: only nodes of more than ``local_rows`` rows and their children reach the driver.
    Each smaller one is grown in a task that also sees the other rows that fall there, and returns counts.
    """
    top = fit_tree(rows.where(~F.col(split)), features, label, max_depth, min_leaf, local_rows=local_rows, finish=False)
    if not top.nodes:
        return 0, {}
    size = 1 + max(i for _, i in top.nodes)
    feature, threshold, left, depth = np.full(size, -1), np.zeros(size), np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    for (_, i), nd in top.nodes.items():
        depth[i] = nd.depth
        if nd.feature is not None:
            feature[i], threshold[i], left[i] = nd.feature, nd.threshold, nd.left

    @F.pandas_udf(LongType())
    def leaf(*columns: pd.Series) -> pd.Series:
        return pd.Series(_leaves(np.column_stack([c.to_numpy(dtype=float) for c in columns]), feature, threshold, left, 1))

    x = [F.col(f).cast("double") for f in features]
    placed = rows.select(F.col(split).alias("_split"), F.array(*x).alias("_x"), F.col(label).alias("_y"), leaf(*x).alias("_node"))
    below = {nd.id for nd in top.unfinished}
    grow = _grow_local(top.classes, math.inf if max_depth is None else max_depth, min_leaf, [], len(features))
    classes = np.array(top.classes)

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf["_depth"] = depth[pdf["_node"].iloc[0]]
        held_out = pdf["_split"].to_numpy(dtype=bool)
        nodes = grow(pdf[~held_out]).sort_values("_at")
        at = _leaves(np.stack(pdf["_x"].to_numpy()), *[nodes[c].to_numpy() for c in ("_feature", "_threshold", "_left")], 0)
        right = classes[nodes[[f"c{i}" for i in range(len(classes))]].to_numpy().argmax(axis=1)][at] == pdf["_y"].to_numpy()
        n_leaves = int((nodes["_feature"] < 0).sum())
        return pd.DataFrame({"_split": [False, True], "n": [(~held_out).sum(), held_out.sum()], "good": [right[~held_out].sum(), right[held_out].sum()], "leaves": [n_leaves, 0]})

    is_below = F.col("_node").isin(*below) if below else F.lit(False)
    settled = placed.where(~is_below).groupBy("_node", "_split", "_y").count().collect()  # a few rows for each upper leaf
    counts = [(r["_split"], r["count"], r["count"] * (top.nodes[(None, r["_node"])].prediction == r["_y"])) for r in settled]
    n_leaves = top.leaf_count() - len(below)
    if below:
        grown = placed.where(is_below).groupBy("_node").applyInPandas(score, "_split boolean, n long, good long, leaves long")
        for r in grown.groupBy("_split").agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("leaves").alias("leaves")).collect():
            counts.append((r["_split"], r["n"], r["good"]))
            n_leaves += r["leaves"]
    totals = {side: [sum(c[i] for c in counts if c[0] == side) for i in (1, 2)] for side in (False, True)}
    return n_leaves, {side: good / n for side, (n, good) in totals.items() if n}
