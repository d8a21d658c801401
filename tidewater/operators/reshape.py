"""Reshaping operators: month-to-quarter roll-ups of wide panels and unpivots to long rows."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import mean_of

MONTH_COLUMN = re.compile(r"^m(\d{4})_(\d{2})$")


def month_columns(df: DataFrame) -> list[tuple[str, int, int]]:
    """(column, year, month) for every monthly column ``myyyy_mm`` in schema order."""
    out = []
    for name in df.columns:
        m = MONTH_COLUMN.match(name)
        if m:
            out.append((name, int(m.group(1)), int(m.group(2))))
    return out


def quarter_labels(first: str, last: str) -> list[str]:
    """Quarter labels ``yyyyqN`` from ``first`` to ``last`` inclusive (e.g. 2000q1 .. 2016q3)."""
    fy, fq = int(first[:4]), int(first[-1])
    ly, lq = int(last[:4]), int(last[-1])
    out = []
    y, q = fy, fq
    while (y, q) <= (ly, lq):
        out.append(f"{y}q{q}")
        y, q = (y + 1, 1) if q == 4 else (y, q + 1)
    return out


def quarter_index(label: Column, first: str) -> Column:
    """0-based position of a ``yyyyqN`` label counted from quarter ``first``."""
    fy, fq = int(first[:4]), int(first[-1])
    return (F.substring(label, 1, 4).cast("int") - F.lit(fy)) * 4 + F.substring(label, 6, 1).cast("int") - F.lit(fq)


def quarter_mean(df: DataFrame, label: str) -> Column:
    """Mean of the non-null monthly cells of one quarter (null when all are null or absent)."""
    y, q = int(label[:4]), int(label[-1])
    months = {(yy, mm): name for name, yy, mm in month_columns(df)}
    cols = [F.col(months[(y, m)]) for m in range(3 * q - 2, 3 * q + 1) if (y, m) in months]
    return mean_of(cols).alias(label)


def quarterly_means(df: DataFrame, first: str, last: str) -> list[Column]:
    """One mean column per quarter from ``first`` to ``last``: a single projection, no shuffle."""
    return [quarter_mean(df, q) for q in quarter_labels(first, last)]


def quarterly_mean_array(df: DataFrame, first: str, last: str) -> Column:
    """The quarterly means as one ``array<double>`` column, element i = quarter i from ``first``."""
    return F.array(*[c for c in quarterly_means(df, first, last)])


def unpivot_months(df: DataFrame, keys: list[str], value: str = "value", label: str = "month") -> DataFrame:
    """Wide monthly columns to long rows (keys, month 'yyyy-mm', value) with one generator, no shuffle."""
    months = month_columns(df)
    pairs = F.array(*[F.struct(F.lit(f"{y:04d}-{m:02d}").alias(label), F.col(c).cast("double").alias(value))
                      for c, y, m in months])
    return df.select(*keys, F.inline(pairs))


def month_array(df: DataFrame) -> tuple[Column, tuple[int, int]]:
    """All monthly cells as one ``array<double>`` in month order, with the (year, month) of element 0.

    The months must be contiguous; a quarter's mean can then be looked up by position.
    """
    months = sorted(month_columns(df), key=lambda t: (t[1], t[2]))
    first = (months[0][1], months[0][2])
    expected = [(first[0] + (first[1] - 1 + i) // 12, (first[1] - 1 + i) % 12 + 1) for i in range(len(months))]
    if [(y, m) for _, y, m in months] != expected:
        raise ValueError("monthly columns are not contiguous")
    return F.array(*[F.col(c).cast("double") for c, _, _ in months]), first


def quarter_mean_at(months: Column, first: tuple[int, int], label: Column) -> Column:
    """Mean of the non-null cells of the quarter named by ``label`` (yyyyqN), looked up by position
    in a month array starting at ``first``; months outside the array count as missing."""
    y = F.substring(label, 1, 4).cast("int")
    q = F.substring(label, 6, 1).cast("int")
    start = (y - F.lit(first[0])) * 12 + (q * 3 - 2) - F.lit(first[1])
    cells = [F.when(start + i >= 0, F.get(months, start + i)) for i in range(3)]
    return F.when(label.isNotNull(), mean_of(cells))


def transpose_table(df: DataFrame, label_col: str, labels: list[str], period_cols: list[str], keys: list[str] = ()) -> DataFrame:
    """Turn measure rows into columns and period columns into rows: one row per (keys, period)
    with a column per label.  The label list is given, so the pivot needs no distinct pass."""
    keys = list(keys)
    pairs = F.array(*[F.struct(F.lit(p).alias("period"), F.col(f"`{p}`").cast("string").alias("_v")) for p in period_cols])
    long = df.select(*keys, label_col, F.inline(pairs))
    return long.groupBy(*keys, "period").pivot(label_col, labels).agg(F.first("_v"))
