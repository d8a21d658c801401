"""Sectioned town lists: header lines ``<State>[edit]`` followed by the towns of that state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import text_before
from tidewater.operators.sequence import forward_fill
from tidewater.sources.tables import read_table

HEADER_SUFFIX = "[edit]"
# Lines per ordered block when filling headers down; a very long list is spread over many tasks.
FILL_BLOCK_LINES = 100_000


def parse_sectioned_list(lines: DataFrame, marker: str = HEADER_SUFFIX, trim: bool = True) -> DataFrame:
    """(list_id, line_no, state, region_name) for every item line of every list.

    Empty lines are skipped; a header line names the state of the items below it (null before
    the first header).  An item's name is its text before the first '(' (trimmed by default).
    """
    kept = lines.where(F.trim(F.col("line")) != "")
    is_header = F.col("line").endswith(marker)
    staged = kept.select(
        "list_id",
        "line_no",
        "line",
        F.when(is_header, F.expr(f"left(line, length(line) - {len(marker)})")).alias("_header"),
        F.floor(F.col("line_no") / FILL_BLOCK_LINES).alias("_block"),
    )
    filled = forward_fill(staged, "_header", "line_no", keys=["list_id"], out="state", block_col="_block")
    name = text_before(F.col("line"), "(")
    return filled.where(~F.col("line").endswith(marker)).select(
        "list_id", "line_no", "state", (F.trim(name) if trim else name).alias("region_name")
    )


def town_list_parse(spark: SparkSession, root: str) -> DataFrame:
    """Turn sectioned town-list lines into (state, town) rows."""
    lines = read_table(spark, root, "town_lines").select("list_id", "line_no", "line")
    return parse_sectioned_list(lines)


def town_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (state, region_name) pairs of the parsed lists, ready for a membership join."""
    return town_list_parse(spark, root).where(F.col("state").isNotNull()).select("state", "region_name").distinct()


# Reference SQL (DuckDB) for the sectioned list parse.
TOWN_LIST_PARSE_SQL = """
WITH l AS (
  SELECT list_id, line_no, line,
         CASE WHEN suffix(line, '[edit]') THEN left(line, length(line) - 6) END AS header
  FROM town_lines WHERE trim(line) <> ''
), f AS (
  SELECT *, last_value(header IGNORE NULLS) OVER (
           PARTITION BY list_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS state
  FROM l
)
SELECT list_id, line_no, state, trim(split_part(line, '(', 1)) AS region_name
FROM f WHERE NOT suffix(line, '[edit]')
"""
