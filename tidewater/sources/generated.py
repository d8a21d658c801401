"""Generated feature tables, one row per id of a given DataFrame.

Every random draw is a hash of (seed, id, stream), so a generated table is the same on any
partitioning and grows with the id table it is built from.  Normal draws use Box-Muller on two
uniform hashes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import hash_uniform


def uniform(seed: int, stream: int, id_col: Column) -> Column:
    """A repeatable U[0, 1) draw for (seed, stream, id)."""
    return hash_uniform(seed * 1_000_003 + stream, id_col)


def normal(seed: int, stream: int, id_col: Column) -> Column:
    """A repeatable N(0, 1) draw (Box-Muller on two uniform draws)."""
    u1 = uniform(seed, 2 * stream, id_col)
    u2 = uniform(seed, 2 * stream + 1, id_col)
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2 * math.pi) * u2)


def generate_regression(ids: DataFrame, id_col: str, features: int, informative: int, bias: float = 0.0, noise: float = 0.0, seed: int = 0) -> DataFrame:
    """Normal features x0..; y = x . w + bias + noise * N(0, 1), with the first ``informative``
    weights drawn once from 100 * U(0, 1) and the rest 0."""
    import random

    rng = random.Random(seed)
    weights = [100.0 * rng.random() if j < informative else 0.0 for j in range(features)]
    i = F.col(id_col)
    xs = [normal(seed, j + 1, i).alias(f"x{j}") for j in range(features)]
    staged = ids.select(id_col, *xs)
    y = F.lit(float(bias)) + sum((F.col(f"x{j}") * F.lit(w) for j, w in enumerate(weights)), F.lit(0.0))
    return staged.withColumn("y", y + F.lit(float(noise)) * normal(seed, 10_000, i))


def generate_friedman(ids: DataFrame, id_col: str, features: int = 5, noise: float = 0.0, seed: int = 0) -> DataFrame:
    """Uniform features; y = 10 sin(pi x0 x1) + 20 (x2 - 1/2)^2 + 10 x3 + 5 x4 + noise * N(0, 1)."""
    if features < 5:
        raise ValueError("the Friedman target needs at least 5 features")
    i = F.col(id_col)
    staged = ids.select(id_col, *[uniform(seed, j + 1, i).alias(f"x{j}") for j in range(features)])
    x = [F.col(f"x{j}") for j in range(5)]
    y = F.lit(10.0) * F.sin(F.lit(math.pi) * x[0] * x[1]) + F.lit(20.0) * F.pow(x[2] - 0.5, 2) + F.lit(10.0) * x[3] + F.lit(5.0) * x[4]
    return staged.withColumn("y", y + F.lit(float(noise)) * normal(seed, 10_000, i))


def generate_blobs(ids: DataFrame, id_col: str, centres: list[tuple[float, ...]], std: float = 1.0, seed: int = 0) -> DataFrame:
    """Isotropic Gaussian clusters: a centre picked by a hash of the id, plus std * N(0, 1) per axis;
    ``label`` is the centre's index."""
    i = F.col(id_col)
    k = len(centres)
    dims = len(centres[0])
    centre = F.least(F.floor(uniform(seed, 0, i) * k).cast("int"), F.lit(k - 1))
    cols = []
    for d in range(dims):
        table = F.array(*[F.lit(float(c[d])) for c in centres])
        cols.append((F.element_at(table, centre + 1) + F.lit(float(std)) * normal(seed, d + 1, i)).alias(f"x{d + 1}"))
    return ids.select(id_col, *cols, centre.alias("label"))


def generate_classes(ids: DataFrame, id_col: str, features: int = 2, class_sep: float = 1.0, flip: float = 0.01, seed: int = 0) -> DataFrame:
    """Two Gaussian clusters on opposite hypercube corners (+/- class_sep per axis); a ``flip``
    fraction of labels is redrawn at random."""
    i = F.col(id_col)
    label = (uniform(seed, 0, i) < 0.5).cast("int")
    sign = F.when(label == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
    xs = [(sign * F.lit(float(class_sep)) + normal(seed, j + 1, i)).alias(f"x{j}") for j in range(features)]
    flipped = F.when(uniform(seed, 9_999, i) < flip, (uniform(seed, 9_998, i) < 0.5).cast("int")).otherwise(label)
    return ids.select(id_col, *xs, flipped.alias("label"))


def value_grid(spark: SparkSession, lo: float, hi: float, n: int, log: bool = False, name: str = "value") -> DataFrame:
    """n evenly spaced values from lo to hi inclusive (powers of ten of them with ``log``)."""
    step = (hi - lo) / (n - 1) if n > 1 else 0.0
    v = F.lit(float(lo)) + F.col("id") * F.lit(step)
    return spark.range(n).select(F.col("id").cast("int").alias("point"), (F.pow(F.lit(10.0), v) if log else v).alias(name))
