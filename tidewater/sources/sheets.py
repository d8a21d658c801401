"""Workbook sheets exported as comma-separated text, one landed row per text line.

A sheet has a preamble of titles and blanks, then data rows, then a closing note.  The
quarterly block of a data row sits in cells 5-7: the quarter label ``yyyyqN`` and the quarter's
current-dollar and chained-dollar values.  Numbers may be quoted with thousands separators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHEET_CELLS = "c1 STRING, c2 STRING, c3 STRING, c4 STRING, c5 STRING, c6 STRING, c7 STRING"
QUARTER_LABEL = r"^(\d{4})q([1-4])$"


def parse_number(c) -> F.Column:
    """A spreadsheet number cell: thousands separators removed, empty or junk cells null."""
    return F.regexp_replace(F.trim(c), ",", "").try_cast("double")


def sheet_quarters(lines: DataFrame, preamble_rows: int = 8, first_year: int | None = None) -> DataFrame:
    """Typed quarterly rows of every sheet: (sheet_id, area_code, quarter, year, quarter_of_year, gdp_current, gdp_chained).

    Each line is parsed with Spark's CSV expression (quotes and embedded commas handled in the
    JVM).  Rows after the preamble whose fifth cell is a quarter label are data rows; the
    closing note has none and drops out.
    """
    cells = F.from_csv(F.col("line"), SHEET_CELLS)
    parsed = lines.where(F.col("row_no") > preamble_rows).select(
        "sheet_id", "area_code", F.trim(cells.getField("c5")).alias("quarter"), cells.alias("_c")
    )
    parsed = parsed.where(F.col("quarter").rlike(QUARTER_LABEL))
    out = parsed.select(
        "sheet_id",
        "area_code",
        "quarter",
        F.regexp_extract("quarter", QUARTER_LABEL, 1).cast("int").alias("year"),
        F.regexp_extract("quarter", QUARTER_LABEL, 2).cast("int").alias("quarter_of_year"),
        parse_number(F.col("_c").getField("c6")).alias("gdp_current"),
        parse_number(F.col("_c").getField("c7")).alias("gdp_chained"),
    )
    if first_year is not None:
        out = out.where(F.col("year") >= first_year)
    return out
