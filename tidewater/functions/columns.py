"""Scalar Column helpers: repeatable hashing, NumPy-style rounding, safe ratios and text slicing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = 4503599627370496.0


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_uniform(seed: int | Column, id_col: Column | str) -> Column:
    """A repeatable uniform number in [0, 1) for a row id and a seed.

    u = (first 13 hex digits of md5('seed:id')) / 2^52.  It depends only on the id and the seed,
    never on partitioning or row order, so a split made from it is the same on any cluster.
    """
    seed_text = F.lit(f"{seed}:") if isinstance(seed, int) else F.concat(seed.cast("string"), F.lit(":"))
    digest = F.md5(F.concat(seed_text, _as_col(id_col).cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint").cast("double") / F.lit(TWO_POW_52)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals the way NumPy's ``around`` does: rint(x * 10^d) / 10^d."""
    scale = float(10**digits)
    return F.rint(_as_col(c) * F.lit(scale)) / F.lit(scale)


def ratio(numerator: Column | str, denominator: Column | str, scale: float = 1.0) -> Column:
    """numerator / denominator * scale; null for a null or zero denominator (never an error)."""
    r = F.try_divide(_as_col(numerator).cast("double"), _as_col(denominator).cast("double"))
    return r if scale == 1.0 else r * F.lit(float(scale))


def text_before(c: Column | str, delimiter: str) -> Column:
    """The text before the first ``delimiter``, or the whole text when it does not occur."""
    return F.substring_index(_as_col(c), delimiter, 1)


def null_if_nan(c: Column | str) -> Column:
    """Turn NaN into null; Spark orders NaN above every number, which would poison min/max."""
    c = _as_col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def mean_of(cols: list[Column]) -> Column:
    """Mean across columns skipping nulls; null when every value is null."""
    if not cols:
        return F.lit(None).cast("double")
    total = cols[0].isNotNull().cast("int")
    acc = F.coalesce(cols[0], F.lit(0.0))
    for c in cols[1:]:
        total = total + c.isNotNull().cast("int")
        acc = acc + F.coalesce(c, F.lit(0.0))
    return F.try_divide(acc, total.cast("double"))
