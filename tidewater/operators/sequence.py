"""Ordered-series operators: downturn detection, forward fill and row offsets.

A series is the rows of one key, ordered by an ordering column.  Offsets count rows, not
calendar steps.  Two forms are offered for downturns:

* long form (one row per period): window functions over ``partitionBy(keys)``.  Every window
  and the final aggregate share one hash exchange on the keys.
* array form (a whole series already in one row, as in a wide monthly panel): pure
  higher-order-function expressions, so no shuffle at all.

Downturn rules (both forms): ``start`` is the first t with v(t) > v(t+1) > v(t+2), i.e. the
peak before two falling periods; ``first_decline`` is the period after it; ``end`` is the first
t after the start with v(t) > v(t-1) > v(t-2); ``bottom`` is the lowest value from start to end
inclusive, the earliest on ties.  Comparisons are strict, so a flat or null period breaks a run.
Only the first downturn is reported, but for ``all_downturns``; without an end there is no bottom.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DOWNTURN_FIELDS = ("start", "first_decline", "bottom", "end")


def _cols(names):
    return [F.col(n) if isinstance(n, str) else n for n in names]


def downturn_summary(
    df: DataFrame,
    value: str,
    order_by: list[str] | str,
    label: str,
    keys: list[str] | tuple = (),
    suffix: str = "_quarter",
) -> DataFrame:
    """One row per key with the labels of the first downturn's start, first decline, bottom and end."""
    keys = list(keys)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    whole = Window.partitionBy(*keys)
    v = F.col(value)
    staged = df.select(
        *keys,
        F.col(label).alias("_label"),
        v.alias("_v"),
        F.row_number().over(w).alias("_rn"),
        F.lead(v, 1).over(w).alias("_n1"),
        F.lead(v, 2).over(w).alias("_n2"),
        F.lag(v, 1).over(w).alias("_p1"),
        F.lag(v, 2).over(w).alias("_p2"),
        F.lead(F.col(label), 1).over(w).alias("_next_label"),
    )
    peak = F.coalesce((F.col("_v") > F.col("_n1")) & (F.col("_n1") > F.col("_n2")), F.lit(False))
    rise = F.coalesce((F.col("_v") > F.col("_p1")) & (F.col("_p1") > F.col("_p2")), F.lit(False))
    staged = staged.withColumn("_start_rn", F.min(F.when(peak, F.col("_rn"))).over(whole))
    staged = staged.withColumn(
        "_end_rn", F.min(F.when(rise & (F.col("_rn") > F.col("_start_rn")), F.col("_rn"))).over(whole)
    )
    in_range = (
        F.col("_rn").between(F.col("_start_rn"), F.col("_end_rn")) & F.col("_v").isNotNull()
    )
    return staged.groupBy(*keys).agg(
        F.max(F.when(F.col("_rn") == F.col("_start_rn"), F.col("_label"))).alias("start" + suffix),
        F.max(F.when(F.col("_rn") == F.col("_start_rn"), F.col("_next_label"))).alias("first_decline" + suffix),
        F.min_by(F.col("_label"), F.when(in_range, F.struct(F.col("_v"), F.col("_rn")))).alias("bottom" + suffix),
        F.max(F.when(F.col("_rn") == F.col("_end_rn"), F.col("_label"))).alias("end" + suffix),
    )


def with_downturn_positions(df: DataFrame, values: str, prefix: str = "_dt_") -> DataFrame:
    """Add 0-based positions ``{prefix}start``, ``first_decline``, ``bottom`` and ``end`` of the
    first downturn in the array column ``values``.

    Uses only higher-order functions over the array, so it runs inside a projection without any
    exchange.  Each position is its own projection and is used outside the lambdas of the next,
    so no search is repeated per element.
    """
    v = F.col(values)
    n = F.size(v)

    def at(i):
        return F.get(v, i)

    idx = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    start = F.try_element_at(
        F.filter(idx, lambda i: (i + 2 < n) & (at(i) > at(i + 1)) & (at(i + 1) > at(i + 2))), F.lit(1)
    )
    out = df.withColumn(prefix + "start", start)
    s = F.col(prefix + "start")
    # The first rise after the start; a start is at most n-3, so the range is never empty.
    rises = F.filter(
        F.sequence(s + 1, n - 1), lambda i: (i >= 2) & (at(i) > at(i - 1)) & (at(i - 1) > at(i - 2))
    )
    out = out.withColumn(prefix + "end", F.try_element_at(rises, F.lit(1)))
    e = F.col(prefix + "end")
    span = F.filter(F.sequence(s, e), lambda i: at(i).isNotNull())
    lowest = F.array_min(F.transform(span, lambda i: F.struct(at(i).alias("v"), i.alias("i"))))
    out = out.withColumn(prefix + "bottom", lowest.getField("i"))
    return out.withColumn(prefix + "first_decline", s + 1)


def with_downturn_labels(
    df: DataFrame, values: str, labels: list[str], keep: list[str], suffix: str = "_quarter"
) -> DataFrame:
    """``keep`` columns plus the four downturn labels of an array series whose i-th element has
    label ``labels[i]``."""
    staged = with_downturn_positions(df, values)
    names = F.array(*[F.lit(x) for x in labels])
    return staged.select(*keep, *[F.get(names, F.col("_dt_" + f)).alias(f + suffix) for f in DOWNTURN_FIELDS])


def all_downturns(values: Column, labels: Column) -> Column:
    """Every downturn of an array series, as an array of (start, bottom, end, last, drop); the i-th value has the i-th label.

    The search for the next downturn begins at the end of the one before it, which may be its start.  A downturn without an
    end lasts to the last label and has no bottom, end or drop.  ``drop`` is the share of the start value lost at the bottom.
    """
    at = lambda i: F.get(values, i)
    falls = lambda i: F.coalesce((at(i) > at(i + 1)) & (at(i + 1) > at(i + 2)), F.lit(False))
    rises = lambda i: F.coalesce((at(i) > at(i - 1)) & (at(i - 1) > at(i - 2)), F.lit(False))
    span = lambda start, end: F.array(F.struct(start.alias("start"), end.alias("end")))
    nowhere = F.lit(None).cast("int")

    def step(state, i):
        ends = state["start"].isNotNull() & rises(i)
        start = F.when(state["start"].isNotNull() & ~ends, state["start"]).when(falls(i), i)
        found = F.when(ends, F.concat(state["found"], span(state["start"], i))).otherwise(state["found"])
        return F.struct(start.alias("start"), found.alias("found"))

    def finish(state):
        return F.when(state["start"].isNotNull(), F.concat(state["found"], span(state["start"], nowhere))).otherwise(state["found"])

    def describe(found):
        places = F.filter(F.sequence(found["start"], found["end"]), lambda i: at(i).isNotNull())
        lowest = F.array_min(F.transform(places, lambda i: F.struct(at(i).alias("v"), i.alias("i"))))
        return F.struct(
            F.get(labels, found["start"]).alias("start"),
            F.get(labels, lowest["i"]).alias("bottom"),
            F.get(labels, found["end"]).alias("end"),
            F.coalesce(F.get(labels, found["end"]), F.element_at(labels, -1)).alias("last"),
            (1 - F.try_divide(lowest["v"], at(found["start"]))).alias("drop"),
        )

    none = F.filter(span(nowhere, nowhere), lambda x: F.lit(False))
    places = F.slice(F.sequence(F.lit(0), F.size(values)), F.lit(1), F.size(values))
    return F.transform(F.aggregate(places, F.struct(nowhere.alias("start"), none.alias("found")), step, finish), describe)


def forward_fill(
    df: DataFrame,
    col: str,
    order_by: list[str] | str,
    keys: list[str] | tuple = (),
    out: str | None = None,
    block_col: str | None = None,
) -> DataFrame:
    """Carry the last non-null ``col`` down each ordered series into ``out``.

    With ``block_col`` (an ordered sub-range of the series, e.g. ``line_no div 100000``), the
    fill runs per (keys, block) and each block then takes the last value of earlier blocks from
    a small per-block summary.  A single huge series is then spread over many tasks instead of
    sorting it in one.
    """
    keys = list(keys)
    out = out or f"{col}_filled"
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    if block_col is None:
        w = Window.partitionBy(*keys).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(out, F.last(F.col(col), ignorenulls=True).over(w))
    w = (
        Window.partitionBy(*keys, block_col)
        .orderBy(*_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = df.withColumn("_local_fill", F.last(F.col(col), ignorenulls=True).over(w))
    # One small row per (keys, block): the block's last non-null value (null if it has none).
    block_last = df.groupBy(*keys, block_col).agg(
        F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.struct(*_cols(order)))).alias("_block_last")
    )
    # Each block carries in the last non-null value of the blocks before it.
    bw = Window.partitionBy(*keys).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    carry = block_last.select(*keys, block_col, F.last("_block_last", ignorenulls=True).over(bw).alias("_carry"))
    joined = local.join(carry, on=keys + [block_col], how="left")
    return joined.withColumn(out, F.coalesce(F.col("_local_fill"), F.col("_carry"))).drop("_local_fill", "_carry")


def shift(df: DataFrame, col: str, offsets: list[int], order_by: list[str] | str, keys=()) -> DataFrame:
    """Add ``{col}_shift_{k}`` columns: the value k rows earlier (k > 0) or -k rows later (k < 0)."""
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    out = df
    for k in offsets:
        name = f"{col}_shift_{k}" if k >= 0 else f"{col}_shift_m{-k}"
        expr = F.lag(F.col(col), k).over(w) if k >= 0 else F.lead(F.col(col), -k).over(w)
        out = out.withColumn(name, expr)
    return out
