"""Table operators with semantics beyond a plain DataFrame method: null-tolerant comparisons,
positional takes over an explicit order, per-series slices, masks, arg-min, normalisation to a
chart's scale and composition shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import ratio, round_half_even


def filter_differs(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where a != b; a row with a missing side is kept (it cannot be shown equal)."""
    return df.where(F.coalesce(F.col(a) != F.col(b), F.lit(True)))


def mask_where(col: Column, condition: Column) -> Column:
    """The value, blanked (null) where ``condition`` holds."""
    return F.when(condition, F.lit(None)).otherwise(col)


def take_rows(df: DataFrame, order_by: list[str], positions: list[int], keys: list[str] = ()) -> DataFrame:
    """Rows at the given 0-based positions of each ordered series; negative positions count from
    the end (-1 is the last row).  Positions come from a row number and a count over the series."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    staged = df.withColumn("_pos", F.row_number().over(w) - 1).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    wanted = None
    for p in positions:
        hit = (F.col("_pos") == F.lit(p)) if p >= 0 else (F.col("_pos") == F.col("_n") + F.lit(p))
        wanted = hit if wanted is None else wanted | hit
    return staged.where(wanted).drop("_pos", "_n")


def slice_between(df: DataFrame, col: str, start: Column | str, end: Column | str | None = None) -> DataFrame:
    """Rows with start <= col <= end (both inclusive; no end means open above).  The bounds may be
    columns, e.g. a per-series start joined onto the rows."""
    lo = F.col(start) if isinstance(start, str) else start
    cond = F.col(col) >= lo
    if end is not None:
        cond = cond & (F.col(col) <= (F.col(end) if isinstance(end, str) else end))
    return df.where(cond)


def arg_min(df: DataFrame, value: str, label: str, order_by: str, keys: list[str] = ()) -> DataFrame:
    """Per key, the label of the smallest non-null value; the earliest in ``order_by`` wins a tie."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.min_by(F.col(label), F.struct(F.col(value), F.col(order_by))).alias(f"{label}_at_min")
    )


def range_normalize(df: DataFrame, col: str, keys: list[str] = (), offset: float = 0.0, scale: float = 1.0, out: str | None = None) -> DataFrame:
    """((v - min) / (max - min) + offset) * scale over each key's non-null values; null for a null
    value or a constant range.  With keys the bounds are a window over the key; without keys the
    two bounds are computed first and used as literals."""
    out = out or f"{col}_normalized"
    v = F.col(col)
    if keys:
        w = Window.partitionBy(*keys)
        lo, hi = F.min(v).over(w), F.max(v).over(w)
        return df.withColumn(out, F.when(hi != lo, (F.try_divide(v - lo, hi - lo) + F.lit(offset)) * F.lit(scale)))
    b = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).collect()[0]  # two numbers
    if b.lo is None or b.lo == b.hi:
        return df.withColumn(out, F.lit(None).cast("double"))
    return df.withColumn(out, ((v - F.lit(b.lo)) / F.lit(b.hi - b.lo) + F.lit(offset)) * F.lit(scale))


def composition_shares(df: DataFrame, keys: list[str], parts: list[str], digits: int | None = 1) -> DataFrame:
    """Long rows (keys, part, share_pct): each part's percentage of the parts' row total, rounded
    half to even; a zero total gives null."""
    total = sum((F.col(p) for p in parts[1:]), F.col(parts[0]))
    long = df.select(*keys, total.alias("_total"), F.inline(F.array(*[F.struct(F.lit(p).alias("part"), F.col(p).alias("_n")) for p in parts])))
    share = ratio(F.col("_n"), F.col("_total"), 100.0)
    return long.select(*keys, "part", (round_half_even(share, digits) if digits is not None else share).alias("share_pct"))


def group_size(df: DataFrame, keys: list[str]) -> DataFrame:
    """Row count per key combination; rows with a missing key are left out."""
    return df.dropna(subset=list(keys)).groupBy(*keys).count()
