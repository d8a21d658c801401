"""District indicator panels: national accounts, population, labour force, pension and health costs
joined per district and year, with derived ratios and the chart data drawn from them."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import null_if_nan, ratio, round_half_even
from tidewater.operators.tables import range_normalize
from tidewater.plans.crosstab import final_annual_measures, tidy_exports
from tidewater.plans.feeds import annual_accounts, latest_records, population_bands
from tidewater.session import fresh_path
from tidewater.sources.feeds import ACCOUNTS_FEED, POPULATION_FEED

KEYS = ["area_code", "year"]
# Measure names of the labour-force export lines used by the panel, as they appear in the export.
LABOUR_MEASURES = {"Labour force": "labour_force", "Employed labour force": "employed", "Unemployed labour force": "unemployed"}
# Measure names of the health-cost export lines used by the per-capita panel.
HEALTH_MEASURES = {"Total health care costs": "total_health", "Long-term care": "long_term_care"}
PANEL_MEASURES = [
    "gdp",
    "gross_national_income",
    "total_population",
    "seniors_65_plus",
    "labour_force",
    "employed",
    "pension_costs",
    "pension_pct_gni",
]


def _export_measures(tidy: DataFrame, topic: str, names: dict[str, str] | None) -> DataFrame:
    """(area_code, year, one column per wanted measure) from the exports of one topic."""
    rows = final_annual_measures(tidy.where(F.col("topic") == topic), ["area_code"])
    if names is None:  # a single-line export: its one measure is the value
        return rows.groupBy(*KEYS).agg(F.first("value", ignorenulls=True).alias("value"))
    rows = rows.where(F.col("measure").isin(list(names)))
    return rows.groupBy(*KEYS).agg(*[F.max(F.when(F.col("measure") == k, F.col("value"))).alias(v) for k, v in names.items()])


def panel_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The per-(district, year) inputs of the panels, each keyed by (area_code, year)."""
    tidy = tidy_exports(spark, root)
    accounts = annual_accounts(latest_records(spark, root, ACCOUNTS_FEED)).distinct()
    population = population_bands(latest_records(spark, root, POPULATION_FEED))
    labour = _export_measures(tidy, "labour_force", LABOUR_MEASURES)
    pension = _export_measures(tidy, "pension_costs", None).withColumnRenamed("value", "pension_costs")
    health = _export_measures(tidy, "health_costs", HEALTH_MEASURES)
    return {"accounts": accounts, "population": population, "labour": labour, "pension": pension, "health": health}


def build_indicator_panel(spark: SparkSession, root: str) -> DataFrame:
    """The four-way panel with derived ratios (lazy, not written)."""
    parts = panel_inputs(spark, root)
    joined = (
        parts["accounts"]
        .join(parts["population"], KEYS, "inner")
        .join(parts["labour"], KEYS, "inner")
        .join(parts["pension"], KEYS, "inner")
    )
    return joined.select(
        "area_code",
        "year",
        "gdp",
        "gross_national_income",
        "gross_available_income",
        "total_population",
        "under_20",
        "age_20_65",
        "seniors_65_plus",
        "labour_force",
        "employed",
        "unemployed",
        "pension_costs",
        (F.col("labour_force") / 1000).alias("labor_force_mio"),
        (F.col("employed") / 1000).alias("employed_mio"),
        (F.col("seniors_65_plus") / 1e6).alias("seniors_mio"),
        (F.col("pension_costs") / 1000).alias("pension_costs_bill"),
        ratio(F.col("pension_costs"), F.col("gross_national_income"), 100.0).alias("pension_pct_gni"),
    )


def indicator_panel(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Join annual accounts, population, labour force and pension costs per district; write the panel.

    The panel is written as Parquet (to ``path`` or a new folder under the shared work folder) and
    the written table is returned, so later jobs start from it instead of the raw feeds.
    """
    target = path or fresh_path(spark, "indicator_panel")
    build_indicator_panel(spark, root).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def per_capita_panel(spark: SparkSession, root: str) -> DataFrame:
    """Five-way panel for 2003-2013 adding health costs, with senior and employed shares and euros per senior."""
    parts = panel_inputs(spark, root)
    years = (F.col("year") > 2002) & (F.col("year") < 2014)
    joined = (
        parts["accounts"].where(years)
        .join(parts["population"].where(years), KEYS, "inner")
        .join(parts["labour"].where(years), KEYS, "inner")
        .join(parts["pension"].where(years), KEYS, "inner")
        .join(parts["health"].where(years), KEYS, "inner")
    )
    persons = joined.select(
        "area_code",
        "year",
        "gdp",
        "gross_national_income",
        "gross_available_income",
        "total_population",
        "seniors_65_plus",
        *[(F.col(c) * 1000).cast("bigint").alias(c) for c in ("labour_force", "employed", "unemployed")],
        "pension_costs",
        "total_health",
        "long_term_care",
    )
    return persons.select(
        "*",
        ratio(F.col("seniors_65_plus"), F.col("total_population")).alias("senior_share"),
        ratio(F.col("employed"), F.col("total_population")).alias("employed_share"),
        ratio(F.col("pension_costs") * 1e6, F.col("seniors_65_plus")).alias("euro_per_pensioner"),
    )


def panel_source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which sources have figures for a district's year, and so why the indicator panel lacks it.

    A missing figure in a source that covers the year still counts as covered.
    """
    sources = {name: part.select(*KEYS).withColumn("source", F.lit(name)) for name, part in panel_inputs(spark, root).items()}
    rows = reduce(DataFrame.union, sources.values()).where(F.col("year").isNotNull())
    flags = rows.groupBy(*KEYS).agg(*[F.bool_or(F.col("source") == name).alias(f"has_{name}") for name in sources])
    joined = [F.col(f"has_{name}") for name in ("accounts", "population", "labour", "pension")]
    return flags.withColumn("in_indicator_panel", reduce(lambda a, b: a & b, joined))


def pension_cost_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Per district, the least-squares line of pension costs (billions) on its seniors and on its labour force (millions).

    Lines need two years with different values; r2 is null if the costs never change.
    """
    drivers = F.array(*[F.struct(F.lit(c).alias("driver"), F.col(c).alias("x")) for c in ("seniors_mio", "labor_force_mio")])
    rows = build_indicator_panel(spark, root).select("area_code", F.inline(drivers), F.col("pension_costs_bill").alias("y"))
    both, changes = F.col("x").isNotNull() & F.col("y").isNotNull(), lambda c: F.min(F.when(both, F.col(c))) < F.max(F.when(both, F.col(c)))
    lines = {"slope": F.regr_slope("y", "x"), "intercept": F.regr_intercept("y", "x"), "r2": F.when(changes("y"), F.regr_r2("y", "x"))}
    return rows.groupBy("area_code", "driver").agg(F.count(F.when(both, 1)).alias("n"), *[F.when(changes("x"), line).alias(name) for name, line in lines.items()])


def pension_gni_normalized(spark: SparkSession, root: str, offset: float = 0.09, scale: float = 575000.0) -> DataFrame:
    """Each district's pension share of national income put on a bar chart's scale."""
    panel = build_indicator_panel(spark, root)
    staged = panel.select("area_code", "year", round_half_even(F.col("pension_pct_gni"), 2).alias("pension_pct_gni_rounded"))
    scaled = range_normalize(staged, "pension_pct_gni_rounded", ["area_code"], offset, scale, out="bar_height")
    return scaled.select("area_code", "year", "pension_pct_gni_rounded", "bar_height")


def _measures_long(panel: DataFrame, keys: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x")) for m in PANEL_MEASURES])
    return panel.select(*keys, F.inline(pairs))


def panel_value_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per district and panel measure: smallest and largest yearly value and their difference."""
    long = _measures_long(build_indicator_panel(spark, root), ["area_code"])
    agg = long.groupBy("area_code", "measure").agg(F.min("x").alias("min_value"), F.max("x").alias("max_value"))
    return agg.withColumn("value_range", F.col("max_value") - F.col("min_value"))


def panel_pairwise_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of panel measures over all district-years, in one aggregate."""
    panel = build_indicator_panel(spark, root)
    pairs = [(a, b) for i, a in enumerate(sorted(PANEL_MEASURES)) for b in sorted(PANEL_MEASURES)[i + 1 :]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = (F.when(both, F.col(c).cast("double")) for c in (a, b))
        aggs.append(F.count(x).alias(f"n{i}"))
        aggs.append(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias(f"r{i}"))
    wide = panel.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("col_a"),
                F.lit(b).alias("col_b"),
                F.col(f"n{i}").alias("n"),
                F.when(F.col(f"n{i}") >= 2, null_if_nan(F.col(f"r{i}"))).alias("r"),
            )
            for i, (a, b) in enumerate(pairs)
        ]
    )
    return wide.select(F.inline(rows))


def panel_kernel_density(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of each panel measure at ``points`` evenly spaced values (Scott's bandwidth).

    Each value contributes to every grid point of its measure; the contributions are summed by a
    partial aggregate right where they are generated, so only (measure, point) sums are shuffled.
    """
    long = _measures_long(build_indicator_panel(spark, root), []).where(F.col("x").isNotNull())
    params = long.groupBy("measure").agg(
        F.count("x").alias("n"), F.stddev_samp("x").alias("sd"), F.min("x").alias("lo"), F.max("x").alias("hi")
    )
    params = params.withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    # One row per measure: a fixed handful, broadcast to the value rows.
    joined = long.join(F.broadcast(params.select("measure", "lo", "hi", "h")), "measure")
    grid_x = F.col("lo") + F.col("p") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    contrib = joined.select(
        "measure", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("p"), "x", "lo", "hi", "h"
    ).select("measure", "p", F.exp(-F.pow(F.try_divide(grid_x - F.col("x"), F.col("h")), 2) / 2).alias("k"))
    sums = contrib.groupBy("measure", "p").agg(F.sum("k").alias("s"))
    grid = params.select("measure", "n", "lo", "hi", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("p"))
    out = grid.join(sums, ["measure", "p"], "left")
    density = F.try_divide(F.col("s"), F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    ok = (F.col("n") >= 2) & (F.col("h") > 0)
    return out.select(
        "measure",
        F.col("p").cast("int").alias("point"),
        (F.col("lo") + F.col("p") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))).alias("x"),
        F.when(ok, density).alias("density"),
    )


def _panel_ctes() -> str:
    """The CTEs shared by the panel reference queries: tidy exports, final annual figures, labour,
    pension and health measures, latest documents, accounts and population."""
    from tidewater.plans.crosstab import CROSSTAB_TIDY_LONG_SQL
    from tidewater.plans.feeds import ACCOUNTS_FEED_RECORDS_SQL, POPULATION_FEED_RECORDS_SQL

    def pivot(measures: dict[str, str]) -> str:
        return ",\n         ".join(f"max(CASE WHEN measure = '{k}' THEN value END) AS {v}" for k, v in measures.items())

    def names(measures: dict[str, str]) -> str:
        return ", ".join(f"'{k}'" for k in measures)

    return f"""
WITH tidy AS ({CROSSTAB_TIDY_LONG_SQL}),
fin AS (
  SELECT area_code, topic, year, labels[len(labels)] AS measure,
         arg_min_null(value, (CASE WHEN revision = 'after' THEN 0 WHEN revision IS NULL THEN 1 ELSE 2 END, line_no)) AS value
  FROM tidy WHERE quarter IS NULL AND NOT provisional AND year IS NOT NULL AND len(labels) > 0
  GROUP BY ALL
), lab AS (
  SELECT area_code, year,
         {pivot(LABOUR_MEASURES)}
  FROM fin WHERE topic = 'labour_force' AND measure IN ({names(LABOUR_MEASURES)}) GROUP BY ALL
), hea AS (
  SELECT area_code, year,
         {pivot(HEALTH_MEASURES)}
  FROM fin WHERE topic = 'health_costs' AND measure IN ({names(HEALTH_MEASURES)}) GROUP BY ALL
), pen AS (SELECT area_code, year, max(value) AS pension_costs FROM fin WHERE topic = 'pension_costs' GROUP BY ALL),
latest AS (
  SELECT feed, area_code, arg_max(doc_id, (fetched_at, doc_id)) AS doc_id
  FROM (SELECT DISTINCT doc_id, feed, area_code, fetched_at FROM feed_docs) GROUP BY ALL
), acc_r AS ({ACCOUNTS_FEED_RECORDS_SQL}), pop_r AS ({POPULATION_FEED_RECORDS_SQL}),
acc AS (
  SELECT DISTINCT area_code, year, BrutoBinnenlandsProduct_2 AS gdp, BrutoNationaalInkomen_77 AS gross_national_income,
         BrutoBeschikbaarNationaalInkomen_81 AS gross_available_income
  FROM acc_r WHERE doc_id IN (SELECT doc_id FROM latest) AND quarter IS NULL AND contains(period, 'JJ')
    AND BrutoBinnenlandsProduct_2 IS NOT NULL AND BrutoNationaalInkomen_77 IS NOT NULL AND BrutoBeschikbaarNationaalInkomen_81 IS NOT NULL
), pop AS (
  SELECT area_code, year, TotaleBevolking_1 AS total_population, JongerDan20Jaar_10 AS under_20,
         k_20Tot40Jaar_11 + k_40Tot65Jaar_12 AS age_20_65, k_65Tot80Jaar_13 + k_80JaarOfOuder_14 AS seniors_65_plus
  FROM pop_r WHERE doc_id IN (SELECT doc_id FROM latest) AND quarter IS NULL AND contains(period, 'JJ')
), panel AS (
  SELECT area_code, year, gdp, gross_national_income, gross_available_income, total_population, under_20, age_20_65,
         seniors_65_plus, labour_force, employed, unemployed, pension_costs,
         labour_force / 1000 AS labor_force_mio, employed / 1000 AS employed_mio, seniors_65_plus / 1e6 AS seniors_mio,
         pension_costs / 1000 AS pension_costs_bill,
         CASE WHEN gross_national_income <> 0 THEN pension_costs / gross_national_income * 100 END AS pension_pct_gni
  FROM acc JOIN pop USING (area_code, year) JOIN lab USING (area_code, year) JOIN pen USING (area_code, year)
)"""


# Reference SQL (DuckDB) for the district indicator panel.
INDICATOR_PANEL_SQL = _panel_ctes() + "\nSELECT * FROM panel"

# Reference SQL (DuckDB) for the five-way per-capita panel.
PER_CAPITA_PANEL_SQL = _panel_ctes() + """
, five AS (
  SELECT area_code, year, gdp, gross_national_income, gross_available_income, total_population, seniors_65_plus,
         CAST(trunc(labour_force * 1000) AS BIGINT) AS labour_force, CAST(trunc(employed * 1000) AS BIGINT) AS employed,
         CAST(trunc(unemployed * 1000) AS BIGINT) AS unemployed, pension_costs, total_health, long_term_care
  FROM acc JOIN pop USING (area_code, year) JOIN lab USING (area_code, year) JOIN pen USING (area_code, year)
       JOIN hea USING (area_code, year)
  WHERE year > 2002 AND year < 2014
)
SELECT *, CASE WHEN total_population <> 0 THEN seniors_65_plus::DOUBLE / total_population END AS senior_share,
       CASE WHEN total_population <> 0 THEN employed::DOUBLE / total_population END AS employed_share,
       CASE WHEN seniors_65_plus <> 0 THEN pension_costs * 1e6 / seniors_65_plus END AS euro_per_pensioner
FROM five"""

# Reference SQL (DuckDB) for the bar heights of the pension share.
PENSION_GNI_NORMALIZED_SQL = _panel_ctes() + """
, v AS (SELECT area_code, year, round_even(pension_pct_gni * 100, 0) / 100 AS v FROM panel),
b AS (SELECT area_code, min(v) AS lo, max(v) AS hi FROM v GROUP BY area_code)
SELECT area_code, year, v AS pension_pct_gni_rounded,
       CASE WHEN hi <> lo THEN ((v - lo) / (hi - lo) + 0.09) * 575000 END AS bar_height
FROM v JOIN b USING (area_code)"""

# Reference SQL (DuckDB) for the per-district value ranges of the panel measures.
PANEL_VALUE_RANGES_SQL = _panel_ctes() + """
, long AS (""" + " UNION ALL ".join(
    f"SELECT area_code, '{m}' AS measure, CAST({m} AS DOUBLE) AS x FROM panel" for m in PANEL_MEASURES
) + """)
SELECT area_code, measure, min(x) AS min_value, max(x) AS max_value, max(x) - min(x) AS value_range
FROM long GROUP BY ALL"""

_PAIRS = [(a, b) for i, a in enumerate(sorted(PANEL_MEASURES)) for b in sorted(PANEL_MEASURES)[i + 1 :]]

# Reference SQL (DuckDB) for the pairwise Pearson correlations of the panel measures.
PANEL_PAIRWISE_CORRELATION_SQL = _panel_ctes() + "\n" + " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 AND NOT isnan(corr({a}::DOUBLE, {b}::DOUBLE))
            THEN corr({a}::DOUBLE, {b}::DOUBLE) END AS r FROM panel"""
    for a, b in _PAIRS
)

# Reference SQL (DuckDB) for the kernel density curves of the panel measures.
PANEL_KERNEL_DENSITY_SQL = _panel_ctes() + """
, long AS (""" + " UNION ALL ".join(
    f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS x FROM panel WHERE {m} IS NOT NULL" for m in PANEL_MEASURES
) + """),
p AS (SELECT measure, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM long GROUP BY measure),
g AS (SELECT measure, n, h, lo, hi, point, lo + point * (hi - lo) / 99.0 AS gx FROM p, range(0, 100) t(point)),
s AS (SELECT g.measure, g.point, sum(exp(-pow((g.gx - l.x) / g.h, 2) / 2)) AS k FROM g JOIN long l USING (measure) GROUP BY ALL)
SELECT g.measure, CAST(g.point AS INT) AS point, g.gx AS x,
       CASE WHEN g.n >= 2 AND g.h > 0 THEN s.k / (g.n * g.h * sqrt(2 * pi())) END AS density
FROM g LEFT JOIN s USING (measure, point)"""

# Reference SQL (DuckDB) for the pension cost lines.
PENSION_COST_DRIVERS_SQL = (
    "WITH p AS (" + INDICATOR_PANEL_SQL + """), d AS (
  SELECT area_code, 'seniors_mio' AS driver, seniors_mio AS x, pension_costs_bill AS y FROM p
  UNION ALL SELECT area_code, 'labor_force_mio', labor_force_mio, pension_costs_bill FROM p
), g AS (
  SELECT area_code, driver, regr_count(y, x) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2,
         min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL) AS x_changes, min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL) AS y_changes
  FROM d GROUP BY ALL
)
SELECT area_code, driver, n, CASE WHEN x_changes THEN slope END AS slope, CASE WHEN x_changes THEN intercept END AS intercept,
       CASE WHEN x_changes AND y_changes THEN r2 END AS r2 FROM g"""
)
