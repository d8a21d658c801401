"""Quarterly GDP jobs over exported workbook sheets: typed quarters, changes and downturns.

The flagship question: when did each area's economy go into its first downturn from 2000 on,
when did it reach bottom and when did it recover?
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import ratio
from tidewater.operators.sequence import downturn_summary
from tidewater.sources.sheets import sheet_quarters
from tidewater.sources.tables import read_table

FIRST_YEAR = 2000


def gdp_quarters(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly block of every sheet from 2000q1 on, typed."""
    lines = read_table(spark, root, "gdp_sheet_lines").select("sheet_id", "area_code", "row_no", "line")
    return sheet_quarters(lines, first_year=FIRST_YEAR)


def gdp_sheet_quarters(spark: SparkSession, root: str) -> DataFrame:
    """Read the quarterly block of every GDP sheet export into typed rows from 2000q1 on."""
    return gdp_quarters(spark, root)


def gdp_quarter_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet and quarter: chained value, the previous and next quarter's value and growth."""
    q = gdp_quarters(spark, root)
    w = Window.partitionBy("sheet_id").orderBy("year", "quarter_of_year")
    return q.select(
        "sheet_id",
        "quarter",
        F.col("gdp_chained").alias("value"),
        F.lag("gdp_chained", 1).over(w).alias("prev_value"),
        F.lead("gdp_chained", 1).over(w).alias("next_value"),
    ).withColumn("growth", ratio(F.col("value") - F.col("prev_value"), F.col("prev_value")))


def sheet_downturns(quarters: DataFrame) -> DataFrame:
    """First downturn per sheet in chained-dollar GDP (one row per sheet)."""
    summary = downturn_summary(
        quarters, value="gdp_chained", order_by=["year", "quarter_of_year"], label="quarter", keys=["sheet_id", "area_code"]
    )
    return summary.select(
        "sheet_id", "area_code", "start_quarter", "first_decline_quarter", "bottom_quarter", "end_quarter"
    )


def gdp_downturn_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet's first downturn start, first decline, bottom and end from 2000q1 on (the flagship).

    A sheet without quarters from then on has a row without a downturn.
    """
    sheets = read_table(spark, root, "gdp_sheet_lines").groupBy("sheet_id").agg(F.min("area_code").alias("area_code"))
    found = sheet_downturns(gdp_quarters(spark, root))
    return sheets.join(found.drop("area_code"), "sheet_id", "left").select(*found.columns)


# Reference SQL (DuckDB) for the flagship; tables are registered as views under their names.
GDP_DOWNTURN_SUMMARY_SQL = r"""
WITH cells AS (
  SELECT sheet_id, area_code, row_no,
         regexp_extract(line, '^(?:"[^"]*"|[^,]*),(?:"[^"]*"|[^,]*),(?:"[^"]*"|[^,]*),(?:"[^"]*"|[^,]*),([^,]*),("[^"]*"|[^,]*),("[^"]*"|[^,]*)', 1) AS quarter,
         regexp_extract(line, '^(?:"[^"]*"|[^,]*),(?:"[^"]*"|[^,]*),(?:"[^"]*"|[^,]*),(?:"[^"]*"|[^,]*),([^,]*),("[^"]*"|[^,]*),("[^"]*"|[^,]*)', 3) AS chained
  FROM gdp_sheet_lines WHERE row_no > 8
), q AS (
  SELECT sheet_id, area_code, trim(quarter) AS quarter,
         TRY_CAST(replace(replace(trim(chained), '"', ''), ',', '') AS DOUBLE) AS v
  FROM cells WHERE regexp_matches(trim(quarter), '^\d{4}q[1-4]$') AND CAST(substr(trim(quarter), 1, 4) AS INT) >= 2000
), w AS (
  SELECT *, row_number() OVER (PARTITION BY sheet_id ORDER BY quarter) AS rn,
         lead(v, 1) OVER (PARTITION BY sheet_id ORDER BY quarter) AS n1,
         lead(v, 2) OVER (PARTITION BY sheet_id ORDER BY quarter) AS n2,
         lag(v, 1) OVER (PARTITION BY sheet_id ORDER BY quarter) AS p1,
         lag(v, 2) OVER (PARTITION BY sheet_id ORDER BY quarter) AS p2,
         lead(quarter, 1) OVER (PARTITION BY sheet_id ORDER BY quarter) AS nq
  FROM q
), s AS (
  SELECT sheet_id, min(rn) FILTER (WHERE v > n1 AND n1 > n2) AS srn FROM w GROUP BY sheet_id
), e AS (
  SELECT w.sheet_id, min(w.rn) FILTER (WHERE w.v > w.p1 AND w.p1 > w.p2 AND w.rn > s.srn) AS ern
  FROM w JOIN s USING (sheet_id) GROUP BY w.sheet_id
), b AS (
  SELECT w.sheet_id,
         (array_agg(w.quarter ORDER BY w.v, w.rn) FILTER (WHERE w.v IS NOT NULL AND w.rn BETWEEN s.srn AND e.ern))[1] AS bq
  FROM w JOIN s USING (sheet_id) JOIN e USING (sheet_id) GROUP BY w.sheet_id
)
, found AS (
SELECT w.sheet_id,
       max(CASE WHEN w.rn = s.srn THEN w.quarter END) AS start_quarter,
       max(CASE WHEN w.rn = s.srn THEN w.nq END) AS first_decline_quarter,
       max(CASE WHEN e.ern IS NOT NULL THEN b.bq END) AS bottom_quarter,
       max(CASE WHEN w.rn = e.ern THEN w.quarter END) AS end_quarter
FROM w JOIN s USING (sheet_id) JOIN e USING (sheet_id) JOIN b USING (sheet_id)
GROUP BY w.sheet_id
)
SELECT sheet_id, area_code, start_quarter, first_decline_quarter, bottom_quarter, end_quarter
FROM (SELECT sheet_id, min(area_code) AS area_code FROM gdp_sheet_lines GROUP BY sheet_id) LEFT JOIN found USING (sheet_id)
"""


# Reference SQL (DuckDB) for the typed quarterly rows.
GDP_SHEET_QUARTERS_SQL = r"""
WITH cells AS (
  SELECT sheet_id, area_code,
         regexp_extract(line, '^(?:"[^"]*"|[^,]*),(?:"[^"]*"|[^,]*),(?:"[^"]*"|[^,]*),(?:"[^"]*"|[^,]*),([^,]*),("[^"]*"|[^,]*),("[^"]*"|[^,]*)', 1) AS quarter,
         regexp_extract(line, '^(?:"[^"]*"|[^,]*),(?:"[^"]*"|[^,]*),(?:"[^"]*"|[^,]*),(?:"[^"]*"|[^,]*),([^,]*),("[^"]*"|[^,]*),("[^"]*"|[^,]*)', 2) AS cur,
         regexp_extract(line, '^(?:"[^"]*"|[^,]*),(?:"[^"]*"|[^,]*),(?:"[^"]*"|[^,]*),(?:"[^"]*"|[^,]*),([^,]*),("[^"]*"|[^,]*),("[^"]*"|[^,]*)', 3) AS chained
  FROM gdp_sheet_lines WHERE row_no > 8
)
SELECT sheet_id, area_code, trim(quarter) AS quarter,
       CAST(substr(trim(quarter), 1, 4) AS INT) AS year,
       CAST(substr(trim(quarter), 6, 1) AS INT) AS quarter_of_year,
       TRY_CAST(replace(replace(trim(cur), '"', ''), ',', '') AS DOUBLE) AS gdp_current,
       TRY_CAST(replace(replace(trim(chained), '"', ''), ',', '') AS DOUBLE) AS gdp_chained
FROM cells
WHERE regexp_matches(trim(quarter), '^\d{4}q[1-4]$') AND CAST(substr(trim(quarter), 1, 4) AS INT) >= 2000
"""

# Reference SQL (DuckDB) for the quarter-on-quarter changes.
GDP_QUARTER_CHANGES_SQL = (
    "WITH q AS (" + GDP_SHEET_QUARTERS_SQL + ")\n"
    + """SELECT sheet_id, quarter, gdp_chained AS value,
       lag(gdp_chained) OVER w AS prev_value, lead(gdp_chained) OVER w AS next_value,
       CASE WHEN lag(gdp_chained) OVER w <> 0
            THEN (gdp_chained - lag(gdp_chained) OVER w) / lag(gdp_chained) OVER w END AS growth
FROM q WINDOW w AS (PARTITION BY sheet_id ORDER BY year, quarter_of_year)"""
)


def downturn_sql(series: str, key: str) -> str:
    """Reference SQL (DuckDB) of the first-downturn rules over ``series``, a query giving
    (key, label, o1, o2, v) with the series ordered by (o1, o2)."""
    return f"""
WITH q AS ({series}), w AS (
  SELECT *, row_number() OVER o AS rn, lead(v, 1) OVER o AS n1, lead(v, 2) OVER o AS n2,
         lag(v, 1) OVER o AS p1, lag(v, 2) OVER o AS p2, lead(label, 1) OVER o AS nq
  FROM q WINDOW o AS (PARTITION BY {key} ORDER BY o1, o2)
), s AS (SELECT {key}, min(rn) FILTER (WHERE v > n1 AND n1 > n2) AS srn FROM w GROUP BY {key}),
e AS (
  SELECT w.{key}, min(w.rn) FILTER (WHERE w.v > w.p1 AND w.p1 > w.p2 AND w.rn > s.srn) AS ern
  FROM w JOIN s USING ({key}) GROUP BY w.{key}
), b AS (
  SELECT w.{key},
         (array_agg(w.label ORDER BY w.v, w.rn) FILTER (WHERE w.v IS NOT NULL AND w.rn BETWEEN s.srn AND e.ern))[1] AS bq
  FROM w JOIN s USING ({key}) JOIN e USING ({key}) GROUP BY w.{key}
)
SELECT w.{key},
       max(CASE WHEN w.rn = s.srn THEN w.label END) AS start_quarter,
       max(CASE WHEN w.rn = s.srn THEN w.nq END) AS first_decline_quarter,
       max(CASE WHEN e.ern IS NOT NULL THEN b.bq END) AS bottom_quarter,
       max(CASE WHEN w.rn = e.ern THEN w.label END) AS end_quarter
FROM w JOIN s USING ({key}) JOIN e USING ({key}) JOIN b USING ({key})
GROUP BY w.{key}
"""
