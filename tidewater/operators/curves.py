"""Nearest-neighbour predictions along one feature, at the fixed places of a chart.

The places cut the feature's axis into stretches.  The k rows nearest to a place lie next to it in the order of the
feature, so of each stretch only the k lowest and the k highest rows can be among them.  Tasks drop all others before
anything is shuffled, and what is left is as large as the chart, not as the table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def neighbour_curve(train: DataFrame, feature: str, target: str, id_col: str, places: np.ndarray, ks: Sequence[int]) -> dict[int, np.ndarray]:
    """Mean ``target`` of the k rows nearest to each place on ``feature``, for each k; ties go to the lower id.

    With fewer than k rows all of them count; without any row the mean is NaN.  Rows need feature and target; ``places`` ascend.
    """
    k, low, high = max(ks), float(places[0]), float(places[-1])
    rows = train.select(F.col(feature).cast("double").alias("x"), F.col(id_col).alias("id"), F.col(target).cast("double").alias("y"))
    # Any cut that keeps the order will do; even stretches fit the places best when these are even.
    width = (high - low) / max(len(places) - 1, 1) or 1.0
    rows = rows.withColumn("stretch", F.floor((F.least(F.greatest("x", F.lit(low - width)), F.lit(high + width)) - low) / width))
    ends = None
    for order in (F.asc("x"), F.desc("x")):
        ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("stretch").orderBy(order, "id"))).where(F.col("rank") <= k)
        ends = ranked if ends is None else ends.union(ranked)
    found = ends.select("x", "id", "y").distinct().toPandas()  # at most 2 k rows for each stretch
    x, ids, y = found["x"].to_numpy(float), found["id"].to_numpy(), found["y"].to_numpy(float)
    curve = {n: np.full(len(places), np.nan) for n in ks}
    for i, place in enumerate(places):
        away = np.abs(x - place)
        near = np.flatnonzero(away <= np.partition(away, k - 1)[k - 1]) if len(x) > k else np.arange(len(x))
        near = near[np.lexsort((ids[near], away[near]))]
        for n in ks:
            if len(near):
                curve[n][i] = y[near[:n]].mean()
    return curve
