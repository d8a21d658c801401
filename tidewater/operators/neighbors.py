"""Exact k-nearest-neighbour search over blocks of rows that lie close together.

Training rows are cut into blocks by their place in feature space.  Every query first looks into its own block, which
bounds how far its neighbours can be, and then into all blocks that are as close as that.  Equal points are searched once,
and of equal training points only the k lowest ids can be neighbours.  Every task meets one block and a bounded part of the
queries; neither side is collected.

With many features hardly any block is out of reach.  Then a task takes a bounded part of the queries, reads the training
rows past them pack by pack, and keeps only the k nearest so far, so no pairs are written anywhere.  Distances are Euclidean; ties go to the lower training id, and the vote picks the most
common label, ties to the lowest label.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tidewater.operators.blocks import DISTANCE_DECIMALS, Cuts, NearestSoFar, box_gaps, nearest_rows
from tidewater.session import work_dir

#: Queries that one task compares with a block, and rows of each block that are looked at to place the cuts.
TASK_QUERIES, ROWS_TO_CUT = 32_768, 32
#: Partitions that hold all pairs of a block and its queries, at most.
MOST_TASKS = 1_024
#: With more features than this, queries are compared with all training rows.
MOST_CUT_FEATURES = 8
#: Rows that are packed into one, and packs of training rows that one task reads past its queries.
PACK_ROWS, TASK_PACKS = 8_192, 128


def default_block_rows(features: int) -> int:
    """Rows of a block: with more features neighbours are spread over more blocks, so these are larger and fewer."""
    return 2048 << min(features, 6)


def _points(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    x = table["_x"].combine_chunks() if isinstance(table, pa.Table) else table["_x"]
    return x.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def _same_problem(queries: pa.Table, known: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of both sides for every problem that both have."""
    sides = []
    for table in (queries, known):
        coded = pc.dictionary_encode(table["_key"].combine_chunks())
        codes = coded.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        sides.append(dict(zip(coded.dictionary.to_pylist(), np.split(order, np.cumsum(np.bincount(codes))[:-1]))))
    return [(rows, sides[1][key]) for key, rows in sides[0].items() if key in sides[1]]


def _with_columns(table: pa.Table, names: list[str], more: dict[str, pa.Array]) -> pa.Table:
    return pa.table({c: table[c] for c in names} | more)


def _search(queries: pa.Table, known: pa.Table, k: int, reach: np.ndarray):
    """(query row, known row, squared distance), ordered by query and distance within a problem."""
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]
    if len(queries) and len(known):
        xq, xt, ids = _points(queries), _points(known), known["_tid"].to_numpy()
        for q, t in _same_problem(queries, known):
            query, row, distance = nearest_rows(xq[q], reach[q], xt[t], ids[t], k)
            found.append((q[query], t[row], distance))
    return tuple(map(np.concatenate, zip(*found)))


def _meet(wanted: DataFrame, known: DataFrame, run: Callable, schema: StructType) -> DataFrame:
    """``run`` over each block's queries and known rows; blocks with very many queries are dealt to several tasks."""
    parts = wanted.groupBy("_block").agg(F.ceil(F.count("*") / TASK_QUERIES).cast("int").alias("_parts")).checkpoint()
    groups = parts.agg(F.sum("_parts")).collect()[0][0] or 1
    wanted = wanted.join(F.broadcast(parts), "_block").withColumn("_part", F.pmod(F.xxhash64("_x"), "_parts").cast("int"))
    known = known.join(F.broadcast(parts), "_block").withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    # The work is in the distances, not in the size of the input: a fixed number of partitions keeps tasks from being merged.
    tasks = min(groups, MOST_TASKS)
    wanted, known = (side.drop("_parts").repartition(tasks, "_block", "_part") for side in (wanted, known))
    return wanted.groupBy("_block", "_part").cogroup(known.groupBy("_block", "_part")).applyInArrow(run, schema)


def _distinct_points(train: DataFrame, queries: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Training rows that can be neighbours, and the distinct points of ``queries``; neither lacks a feature."""
    point = ["_key", "_x"]
    whole = F.forall("_x", lambda v: v.isNotNull() & ~F.isnan(v))
    lowest = Window.partitionBy(*point).orderBy("_tid")
    known = train.where(whole).withColumn("_place", F.row_number().over(lowest)).where(F.col("_place") <= k).drop("_place")
    return known, queries.select(*point).where(whole).distinct()


def _merged(met: DataFrame, lists: list[str], k: int) -> DataFrame:
    """The k nearest of all that the tasks found for a point."""
    merged = met.groupBy("_key", "_x").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in lists])
    return merged.select("_key", "_x", F.slice(F.array_sort(F.arrays_zip(*lists)), 1, k).alias("_near"))


def _nearest_of_all(train: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """What ``_nearest`` returns, for a single problem: every query is compared with every training row."""
    work_dir(train.sparkSession)  # names the checkpoint folder
    known, wanted = _distinct_points(train, queries, k)
    packs, parts = (max(1, math.ceil(side.count() / PACK_ROWS)) for side in (train, queries))
    known = known.groupBy(F.pmod(F.xxhash64("_tid"), F.lit(packs)).alias("_pack")).agg(
        F.flatten(F.collect_list("_x")).alias("_points"), F.collect_list("_tid").alias("_tids"), F.collect_list(F.struct("_lab")).alias("_labs")
    ).drop("_pack").checkpoint()
    wanted = wanted.groupBy(F.pmod(F.xxhash64("_x"), F.lit(parts)).alias("_part")).agg(
        F.first("_key").alias("_key"), F.size(F.first("_x")).alias("_width"), F.flatten(F.collect_list("_x")).alias("_asked")
    ).repartitionByRange(parts, "_part").checkpoint()
    pieces = math.ceil(packs / TASK_PACKS)
    lists = [("_dist", DoubleType()), ("_tid", LongType()), ("_lab", train.schema["_lab"].dataType)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, tuple[str, NearestSoFar]] = {}
        for batch in batches:
            for i in range(len(batch)):
                part, width = batch["_part"][i].as_py(), batch["_width"][i].as_py()
                if part not in parts:
                    asked = batch["_asked"][i].values.to_numpy().reshape(-1, width).copy()
                    parts[part] = batch["_key"][i].as_py(), NearestSoFar(asked, k)
                parts[part][1].show(batch["_points"][i].values.to_numpy().reshape(-1, width), batch["_tids"][i].values.to_numpy(), batch["_labs"][i].values.field(0))
        for key, near in parts.values():
            near.settle()
            start = np.flatnonzero(np.diff(near.query, prepend=-1))
            ends = pa.array(np.append(start, len(near.query)), pa.int32())
            points = near.queries[near.query[start]]
            x = pa.ListArray.from_arrays(pa.array(np.arange(len(points) + 1) * points.shape[1], pa.int32()), pa.array(points.ravel()))
            found = {"_dist": pa.array(near.distance), "_tid": pa.array(near.ids), "_lab": near.labels}
            yield pa.RecordBatch.from_pydict({"_key": pa.array([key] * len(points)), "_x": x} | {c: pa.ListArray.from_arrays(ends, v) for c, v in found.items()})

    schema = StructType([*[queries.schema[c] for c in ("_key", "_x")], *[StructField(c, ArrayType(t)) for c, t in lists]])
    # The side on the left is read row by row; a task holds its part of the queries.
    met = known.coalesce(pieces).hint("shuffle_replicate_nl").crossJoin(wanted).mapInArrow(search, schema)
    names = [c for c, _ in lists]
    return met.select("_key", "_x", F.arrays_zip(*names).alias("_near")) if pieces == 1 else _merged(met, names, k)


def _nearest(train: DataFrame, queries: DataFrame, k: int, features: int, block_rows: int) -> DataFrame:
    """(_key, _x, _near) for each distinct point of ``queries`` that has a neighbour.

    _near holds (_dist, _tid, _lab) of the k nearest rows of ``train`` with the same _key, with squared distances.
    """
    work_dir(train.sparkSession)  # names the checkpoint folder
    point = ["_key", "_x"]
    known, wanted = _distinct_points(train, queries, k)
    known = known.checkpoint()

    depth = max(0, math.ceil(math.log2(max(known.count(), 1) / block_rows)))
    place = F.lit(0).cast("long")
    if depth:
        some = known.where(F.pmod(F.xxhash64("_tid"), F.lit(max(1, block_rows // ROWS_TO_CUT))) == 0)
        cuts = Cuts.fit(_points(some.select("_x").toArrow()), depth)

        @pandas_udf("long")
        def block(points: pd.Series) -> pd.Series:
            return pd.Series(cuts.block(np.stack(points)) if len(points) else [], dtype="int64")

        place = block("_x")
    known, wanted = known.withColumn("_block", place), wanted.withColumn("_block", place).checkpoint()

    def bound(queries: pa.Table, known: pa.Table) -> pa.Table:
        reach = np.full(len(queries), np.inf)
        query, _, distance = _search(queries, known, k, reach)
        last = np.flatnonzero(np.bincount(query, minlength=len(queries))[query] == k)
        np.maximum.at(farthest := np.zeros(len(queries)), query[last], distance[last])
        reach[query[last]] = farthest[query[last]]
        return _with_columns(queries, point, {"_reach": pa.array(reach)})

    def search(queries: pa.Table, known: pa.Table) -> pa.Table:
        query, row, distance = _search(queries, known, k, queries["_reach"].to_numpy() if len(queries) else np.zeros(0))
        start = np.flatnonzero(np.diff(query, prepend=-1))
        ends = pa.array(np.append(start, len(query)), pa.int32())
        near = {"_dist": pa.array(distance)} | {c: known[c].combine_chunks().take(pa.array(row)) for c in ("_tid", "_lab") if len(known)}
        return _with_columns(queries.take(pa.array(query[start])), point, {c: pa.ListArray.from_arrays(ends, v) for c, v in near.items()})

    fields = [wanted.schema[c] for c in point]
    reached = _meet(wanted, known, bound, StructType([*fields, StructField("_reach", DoubleType())])).checkpoint()
    # Queries look into every block whose box of rows is not farther than the neighbours found so far.
    side = lambda pick: [pick(F.col("_x")[j]) for j in range(features)]
    boxes: dict[str, list] = {}
    for row in known.groupBy("_key", "_block").agg(F.array(*side(F.min)).alias("low"), F.array(*side(F.max)).alias("high")).collect():  # a row for each block
        boxes.setdefault(row["_key"], []).append((row["_block"], row["low"], row["high"]))
    boxes = {key: tuple(map(np.array, zip(*found))) for key, found in boxes.items()}

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, reach, keys = _points(batch), batch["_reach"].to_numpy(), pc.dictionary_encode(batch["_key"])
            for code, key in enumerate(keys.dictionary.to_pylist()):
                if key in boxes:
                    blocks, low, high = boxes[key]
                    rows = np.flatnonzero(keys.indices.to_numpy() == code)
                    row, box = np.nonzero(box_gaps(x[rows], low, high) <= (reach[rows] * (1 + 1e-12) + 1e-8)[:, None])
                    yield pa.RecordBatch.from_pydict({c: batch[c].take(pa.array(rows[row])) for c in (*point, "_reach")} | {"_block": pa.array(blocks[box])})

    visits = reached.mapInArrow(visit, StructType([*fields, StructField("_reach", DoubleType()), StructField("_block", LongType())]))
    lists = [("_dist", DoubleType()), ("_tid", LongType()), ("_lab", train.schema["_lab"].dataType)]
    schema = StructType([*fields, *[StructField(c, ArrayType(t)) for c, t in lists]])
    return _merged(_meet(visits, known, search, schema), [c for c, _ in lists], k)


def _answers(
    train: DataFrame,
    queries: DataFrame,
    features: list[str],
    k: int,
    train_id: str,
    query_id: str,
    label: str,
    query_label: str | None,
    keys: list[str],
    answer: Callable[[Column], Column],
    block_rows: int | None = None,
) -> DataFrame:
    """(keys, _qid, _qlab, answer) for every query with a neighbour; ``answer`` is worked out once for equal queries."""
    point = [(F.to_json(F.struct(*keys)) if keys else F.lit("")).alias("_key"), F.array(*[F.col(c).cast("double") for c in features]).alias("_x")]
    known = train.select(*point, F.col(train_id).cast("long").alias("_tid"), F.col(label).alias("_lab"))
    qlab = F.col(query_label) if query_label else F.lit(None).cast(train.schema[label].dataType)
    asked = queries.select(*keys, *point, F.col(query_id).cast("long").alias("_qid"), qlab.alias("_qlab"))
    if len(features) > MOST_CUT_FEATURES and not keys and not block_rows:
        near = _nearest_of_all(known, asked, k)
    else:
        near = _nearest(known, asked, k, len(features), block_rows or default_block_rows(len(features)))
    return asked.join(near.select("_key", "_x", answer(F.col("_near")).alias("answer")), ["_key", "_x"]).select(*keys, "_qid", "_qlab", "answer")


def _most_common(near: Column) -> Column:
    """The most common label among neighbours, ties to the lowest."""
    labels = F.filter(near["_lab"], lambda v: v.isNotNull())
    votes = F.transform(F.array_distinct(labels), lambda v: F.struct((-F.size(F.filter(labels, lambda w: w == v))).alias("n"), v.alias("label")))
    return F.array_min(votes)["label"]


def knn_neighbors(
    train: DataFrame,
    queries: DataFrame,
    features: list[str],
    k: int,
    train_id: str,
    query_id: str,
    label: str,
    query_label: str | None = None,
    keys: list[str] = (),
    block_rows: int | None = None,
) -> DataFrame:
    """(keys, _qid, _qlab, rank, _tid, _lab, _dist): the k nearest training rows of every query.

    With ``keys``, each key is an independent problem (e.g. one per fold): a query only sees
    training rows with equal keys.  Rows that lack a feature take no part.
    """
    found = _answers(train, queries, features, k, train_id, query_id, label, query_label, list(keys), lambda near: near, block_rows)
    rows = found.select(*keys, "_qid", "_qlab", F.posexplode("answer").alias("rank", "near"))
    return rows.select(*keys, "_qid", "_qlab", "near._tid", "near._lab", F.sqrt("near._dist").alias("_dist"), (F.col("rank") + 1).alias("rank"))


def knn_classify(
    train: DataFrame,
    queries: DataFrame,
    features: list[str],
    k: int,
    train_id: str,
    query_id: str,
    label: str,
    query_label: str | None = None,
    keys: list[str] = (),
) -> DataFrame:
    """(keys, _qid, _qlab, prediction) for every query row: the most common label of its k nearest, ties to the lowest."""
    found = _answers(train, queries, features, k, train_id, query_id, label, query_label, list(keys), _most_common)
    return found.withColumnRenamed("answer", "prediction")


def _for_each(ks: list[int], value: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda near: F.array(*[F.struct(F.lit(int(k)).alias("k"), value(F.slice(near, 1, int(k))).alias("prediction")) for k in ks])


def knn_sweep(train: DataFrame, queries: DataFrame, features: list[str], ks: list[int], train_id: str, query_id: str, label: str, query_label: str | None = None) -> DataFrame:
    """(_qid, _qlab, k, prediction): majority label for every k in ``ks`` from one search at the largest k."""
    found = _answers(train, queries, features, max(ks), train_id, query_id, label, query_label, [], _for_each(ks, _most_common))
    return found.select("_qid", "_qlab", F.inline("answer"))


def knn_regress_sweep(train: DataFrame, queries: DataFrame, features: list[str], ks: list[int], train_id: str, query_id: str, label: str, query_label: str | None = None) -> DataFrame:
    """(_qid, _qlab, k, prediction): mean target of the k nearest for every k in ``ks`` from one search at the largest k."""
    mean = lambda near: F.aggregate(near["_lab"], F.lit(0.0), lambda total, v: total + v) / F.size(near)
    found = _answers(train, queries, features, max(ks), train_id, query_id, label, query_label, [], _for_each(ks, mean))
    return found.select("_qid", "_qlab", F.inline("answer"))


def approximate_knn_classify(
    train: DataFrame,
    queries: DataFrame,
    features: list[str],
    k: int,
    train_id: str,
    query_id: str,
    label: str,
    cell_width: list[float],
    tables: int = 3,
    query_label: str | None = None,
    seed: int = 17,
) -> DataFrame:
    """k-NN restricted to training rows that share a grid cell with the query in any of ``tables``
    randomly shifted grids (locality-sensitive bucketing).

    Within a cell the search is the exact blocked join, so a crowded cell is spread over many
    bounded tasks rather than dropped or cut.  A true neighbour in a different cell of every grid
    is missed.  Queries with fewer than k candidates are answered by the exact search, so every
    query gets k neighbours.  Returns (_qid, _qlab, prediction, exact).
    """
    rng_shift = [[((seed * 7919 + t * 104729 + j * 1299709) % 1000) / 1000.0 for j in range(len(features))] for t in range(tables)]

    def cells(df: DataFrame) -> DataFrame:
        per_table = F.array(
            *[
                F.struct(
                    F.lit(t).alias("_t"),
                    F.concat_ws(
                        ":",
                        *[
                            F.floor(F.col(f) / F.lit(cell_width[j]) + F.lit(rng_shift[t][j])).cast("string")
                            for j, f in enumerate(features)
                        ],
                    ).alias("_cell"),
                )
                for t in range(tables)
            ]
        )
        return df.select("*", F.inline(per_table))

    nb = knn_neighbors(cells(train), cells(queries), features, k, train_id, query_id, label, query_label, keys=["_t", "_cell"])
    # Merge the grids: each training row once per query, nearest first.
    merged = nb.groupBy("_qid", "_tid").agg(F.min(F.round(F.col("_dist") * F.col("_dist"), DISTANCE_DECIMALS)).alias("_dist"), F.first("_lab").alias("_lab"), F.first("_qlab").alias("_qlab"))
    w = Window.partitionBy("_qid").orderBy("_dist", "_tid")
    top = merged.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    approx = top.groupBy("_qid").agg(
        F.first("_qlab").alias("_qlab"),
        F.mode(F.col("_lab"), deterministic=True).alias("prediction"),
        F.count(F.lit(1)).alias("_found"),
    ).checkpoint()  # read three times below
    n_train = train.count()
    full = approx.where(F.col("_found") >= min(k, n_train)).select("_qid", "_qlab", "prediction", F.lit(False).alias("exact"))
    # Queries with too few candidates (none at all, or fewer than k) fall back to the exact search.
    short_ids = approx.where(F.col("_found") < min(k, n_train)).select(F.col("_qid").alias("_sq"))
    missing = queries.join(approx.select(F.col("_qid").alias("_sq")), queries[query_id] == F.col("_sq"), "left_anti")
    rest = queries.join(short_ids, queries[query_id] == F.col("_sq"), "left_semi").unionByName(missing)
    exact = knn_classify(train, rest, features, k, train_id, query_id, label, query_label).select(
        "_qid", "_qlab", "prediction", F.lit(True).alias("exact")
    )
    return full.unionByName(exact)
