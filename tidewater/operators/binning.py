"""Equal-width binning for chart data: histograms and two-dimensional scatter cells.

Bounds are one small aggregate per key; rows meet their bounds in a join that adaptive
execution turns into a broadcast when the bounds are small, and counts are partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of x in [lo, hi] cut into ``bins`` equal parts; the maximum goes to the last bin
    and a constant range puts everything in bin 1.  The division can round to the wrong side of an
    edge, so the bin is compared with its edges as they are reported."""
    width = (hi - lo) / F.lit(float(bins))
    near = F.floor(F.try_divide(x - lo, width)).cast("int") + 1
    raw = near + F.when(x >= lo + near * width, 1).when(x < lo + (near - 1) * width, -1).otherwise(0)
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))


def value_bounds(df: DataFrame, value: str, keys: list[str]) -> DataFrame:
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.min(value).alias("_lo"), F.max(value).alias("_hi")
    )


def equal_width_histogram(df: DataFrame, value: str, bins: int, keys: list[str]) -> DataFrame:
    """(keys, bin, bin_lo, bin_hi, n) for bins 1..``bins`` of every key with a value; empty bins count 0."""
    vals = df.where(F.col(value).isNotNull()).select(*keys, value)
    bounds = value_bounds(vals, value, keys)
    binned = vals.join(bounds, on=keys, how="inner").select(
        *keys, bin_index(F.col(value), F.col("_lo"), F.col("_hi"), bins).alias("bin")
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(*keys, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    out = grid.join(counts, on=keys + ["bin"], how="left")
    return out.select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
