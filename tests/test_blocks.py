import numpy as np
import pytest
from tidewater.operators import neighbors
from tidewater.operators.neighbors import knn_neighbors


def _brute(queries, points, ids, k):
    apart = np.round(((queries[:, None] - points[None]) ** 2).sum(axis=-1), 9)
    return [list(ids[np.lexsort((ids, row))[:k]]) for row in apart]


def test_neighbours_across_blocks_and_among_copies(spark):
    rng = np.random.default_rng(9)
    points = np.round(rng.normal(size=(900, 2)), 1)
    points[100:500] = points[0]
    df = spark.createDataFrame([(i, float(a), float(b), i % 3) for i, (a, b) in enumerate(points)], "id long, a double, b double, label int")
    found = knn_neighbors(df, df, ["a", "b"], 4, "id", "id", "label", block_rows=50).orderBy("_qid", "rank").collect()
    got = np.array([r["_tid"] for r in found]).reshape(-1, 4)
    assert [list(r) for r in got] == _brute(points, points, np.arange(900), 4)


@pytest.mark.parametrize("task_packs", [1, 128])
def test_many_features_meet_every_row_without_writing_pairs(spark, monkeypatch, task_packs):
    monkeypatch.setattr(neighbors, "PACK_ROWS", 100)
    monkeypatch.setattr(neighbors, "TASK_PACKS", task_packs)
    rng = np.random.default_rng(3)
    points = np.round(rng.normal(size=(400, 9)), 0)
    points[50:120] = points[0]
    names = [f"f{j}" for j in range(9)]
    df = spark.createDataFrame([(i, *map(float, p), None if i % 5 == 0 else i / 2) for i, p in enumerate(points)], "id long, " + ", ".join(f"{n} double" for n in names) + ", rate double")
    near = knn_neighbors(df, df, names, 6, "id", "id", "rate")
    found = near.orderBy("_qid", "rank").collect()
    assert [list(r) for r in np.array([r["_tid"] for r in found]).reshape(-1, 6)] == _brute(points, points, np.arange(400), 6)
    assert all(r["_lab"] == (None if r["_tid"] % 5 == 0 else r["_tid"] / 2) for r in found)
    assert "CartesianProduct" in near._jdf.queryExecution().toString()  # rows are read past the queries, not dealt to them
