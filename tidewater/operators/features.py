"""Feature preparation: modelling rows, hash splits, min-max scaling and polynomial features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import hash_uniform


def modelling_rows(df: DataFrame, id_col: str, required: list[str]) -> DataFrame:
    """Distinct rows (copies share the id) with every ``required`` column present."""
    return df.dropDuplicates([id_col]).dropna(subset=list(required))


def with_split(df: DataFrame, id_col: str, test_size: float = 0.25, seed: int = 0) -> DataFrame:
    """Add ``u`` (repeatable hash of the id) and ``is_test`` (u < test_size).

    The split is a pure function of the id, so it is identical on any partitioning and needs no
    shuffle, sort or count.
    """
    return df.withColumn("u", hash_uniform(seed, F.col(id_col))).withColumn("is_test", F.col("u") < F.lit(test_size))


@dataclass
class MinMaxScaler:
    """Bounds learned on training rows; applied to any rows without clipping.

    A constant column (max = min) maps x to x - min instead of dividing by zero.
    """

    columns: list[str]
    mins: list[float]
    maxs: list[float]

    @classmethod
    def fit(cls, train: DataFrame, columns: list[str]) -> "MinMaxScaler":
        aggs = [F.min(c).alias(f"lo_{i}") for i, c in enumerate(columns)] + [
            F.max(c).alias(f"hi_{i}") for i, c in enumerate(columns)
        ]
        row = train.agg(*aggs).collect()[0]  # 2 numbers per column: model-sized
        return cls(list(columns), [row[f"lo_{i}"] for i in range(len(columns))], [row[f"hi_{i}"] for i in range(len(columns))])

    def column(self, i: int) -> Column:
        c, lo, hi = self.columns[i], self.mins[i], self.maxs[i]
        if lo is None or hi is None:
            return F.lit(None).cast("double").alias(c)
        span = hi - lo
        expr = (F.col(c) - F.lit(lo)) if span == 0 else (F.col(c) - F.lit(lo)) / F.lit(span)
        return expr.alias(c)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the scaled columns in place, keeping all other columns."""
        scaled = {c: self.column(i) for i, c in enumerate(self.columns)}
        return df.select(*[scaled.get(c, F.col(c)) for c in df.columns])


def polynomial_columns(columns: list[str], bias: bool = True) -> list[Column]:
    """Degree-2 monomials in the order 1, x_1..x_d, then x_i * x_j for i <= j.

    Names: ``bias``, the inputs, ``<a>_sq`` for squares and ``<a>_<b>`` for products.
    """
    out = [F.lit(1.0).alias("bias")] if bias else []
    out += [F.col(c).cast("double").alias(c) for c in columns]
    for i, a in enumerate(columns):
        for b in columns[i:]:
            name = f"{a}_sq" if a == b else f"{a}_{b}"
            out.append((F.col(a) * F.col(b)).cast("double").alias(name))
    return out


def fold_views(rows: DataFrame, features: list[str], folds: tuple[int, ...], fold: str = "fold") -> DataFrame:
    """Every row once for each left-out fold, scaled by the bounds of the other folds, so that no model sees its test rows.

    Adds ``left_out`` and ``is_test`` (the row is in the fold that is left out).  Bounds of all folds come from one pass.
    """
    sides = [F.min, F.max]
    found = rows.groupBy(fold).agg(*[side(c).alias(f"{i}_{j}") for j, side in enumerate(sides) for i, c in enumerate(features)]).collect()
    views = rows.withColumn("left_out", F.explode(F.array(*[F.lit(f) for f in folds])))
    scaled = []
    for i, column in enumerate(features):
        low = [min((r[f"{i}_0"] for r in found if r[fold] != f), default=0.0) for f in folds]
        high = [max((r[f"{i}_1"] for r in found if r[fold] != f), default=0.0) for f in folds]
        own = lambda values: F.element_at(F.create_map(*[F.lit(x) for pair in zip(folds, values) for x in pair]), F.col("left_out"))
        scaled.append(((F.col(column) - own(low)) / own([b - a or 1.0 for a, b in zip(low, high)])).alias(column))
    others = [c for c in views.columns if c not in features]
    return views.select(*others, (F.col(fold) == F.col("left_out")).alias("is_test"), *scaled)
