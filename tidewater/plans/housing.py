"""Home value jobs over the wide monthly panel (one row per region, one column per month).

Quarterly means, downturns per region and per state, the national downturn's price ratio,
university-town membership and the t-tests that compare the two groups of towns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import ratio
from tidewater.operators.reshape import (
    quarter_labels,
    quarter_mean,
    quarterly_mean_array,
    month_array,
    month_columns,
    quarter_mean_at,
    quarterly_means,
)
from tidewater.operators.sequence import with_downturn_labels
from tidewater.operators.stats import two_sample_t_test
from tidewater.operators.binning import equal_width_histogram
from tidewater.plans.gdp import FIRST_YEAR, gdp_quarters, sheet_downturns
from tidewater.plans.towns import town_pairs
from tidewater.sources.sheets import sheet_quarters
from tidewater.sources.tables import distinct_by, read_table

FIRST_QUARTER, LAST_QUARTER = "2000q1", "2016q3"
NATIONAL_AREA = "ALL"
LATEST_MONTH = "m2016_08"


def home_values(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "home_values")


def distinct_regions(spark: SparkSession, root: str) -> DataFrame:
    """One row per region; rows equal in region_id are exact copies."""
    return distinct_by(home_values(spark, root), "region_id")


def state_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The state code lookup.  It is a fixed table of a few dozen rows, so it is always broadcast."""
    return F.broadcast(read_table(spark, root, "state_codes").select("state_code", "state_name"))


def with_state_name(df: DataFrame, lookup: DataFrame, code_col: str = "state", out: str = "state_name") -> DataFrame:
    """Add the full state name for an exact (case-sensitive) code match; unknown codes get null."""
    joined = df.join(lookup, df[code_col] == lookup["state_code"], "left")
    return joined.drop("state_code").withColumnRenamed("state_name", out) if out != "state_name" else joined.drop("state_code")


def state_name_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Replace each region's two-letter state code by the state's full name from the lookup."""
    regions = distinct_regions(spark, root).select("region_id", "region_name", "state")
    named = with_state_name(regions, state_lookup(spark, root))
    return named.select("region_id", "region_name", F.col("state").alias("state_code"), "state_name")


def regional_price_downturns(spark: SparkSession, root: str) -> DataFrame:
    """First downturn of every region's quarterly mean home value series.

    The whole series of a region is in its row, so the quarterly means and the downturn search
    are one projection (array higher-order functions).  Copies give identical results, so they
    are removed afterwards, when only the id and four labels cross the network.
    """
    rows = home_values(spark, root)
    labels = quarter_labels(FIRST_QUARTER, LAST_QUARTER)
    series = rows.select("region_id", quarterly_mean_array(rows, FIRST_QUARTER, LAST_QUARTER).alias("_q"))
    return distinct_by(with_downturn_labels(series, "_q", labels, keep=["region_id"]), "region_id")


def state_price_series(spark: SparkSession, root: str) -> DataFrame:
    """(state, prices): each state's average regional quarterly means, as one array from FIRST_QUARTER to LAST_QUARTER.

    Each row's 67 quarterly means are packed into one array before copies are removed (a cheap
    one-column aggregate), then averaged per state with partial aggregation, so a state holding
    a large share of the rows is not a hot spot.
    """
    rows = home_values(spark, root)
    packed = distinct_by(
        rows.select("region_id", "state", quarterly_mean_array(rows, FIRST_QUARTER, LAST_QUARTER).alias("_q")), "region_id"
    )
    quarters = range(len(quarter_labels(FIRST_QUARTER, LAST_QUARTER)))
    per_state = packed.groupBy("state").agg(*[F.avg(F.get(F.col("_q"), F.lit(i))).alias(f"q{i}") for i in quarters])
    return per_state.select("state", F.array(*[F.col(f"q{i}") for i in quarters]).alias("prices"))


def state_price_downturns(spark: SparkSession, root: str) -> DataFrame:
    """First downturn of each state's series of average regional quarterly means."""
    labels = quarter_labels(FIRST_QUARTER, LAST_QUARTER)
    return with_downturn_labels(state_price_series(spark, root), "prices", labels, keep=["state"])


def housing_quarterly_means(spark: SparkSession, root: str) -> DataFrame:
    """One row per home_values row (copies kept) with the full state name and the quarterly mean
    home values 2000q1 .. 2016q3 as one column per quarter: the roll-up the price ratios use.

    A single projection: each quarter is the mean of its non-null monthly cells.
    """
    rows = home_values(spark, root)
    named = with_state_name(rows, state_lookup(spark, root))
    return named.select(
        "region_id", F.col("state_name").alias("state"), "region_name", *quarterly_means(rows, FIRST_QUARTER, LAST_QUARTER)
    )


def national_downturn(spark: SparkSession, root: str) -> tuple[str | None, str | None]:
    """(start, bottom) of the all-states GDP sheet.  A single model-sized row reaches the driver."""
    lines = read_table(spark, root, "gdp_sheet_lines").where(F.col("area_code") == NATIONAL_AREA)
    summary = sheet_downturns(sheet_quarters(lines.select("sheet_id", "area_code", "row_no", "line"), first_year=FIRST_YEAR))
    row = summary.orderBy("sheet_id").select("start_quarter", "bottom_quarter").limit(1).collect()
    if not row:
        return None, None
    return row[0].start_quarter, row[0].bottom_quarter


def _price_ratio_columns(start: str | None, bottom: str | None, df: DataFrame) -> list:
    labels = set(quarter_labels(FIRST_QUARTER, LAST_QUARTER))
    p_start = quarter_mean(df, start) if start in labels else F.lit(None).cast("double")
    p_bottom = quarter_mean(df, bottom) if bottom in labels else F.lit(None).cast("double")
    return [
        F.lit(start).cast("string").alias("start_quarter"),
        F.lit(bottom).cast("string").alias("bottom_quarter"),
        p_start.alias("price_start"),
        p_bottom.alias("price_bottom"),
    ]


def downturn_price_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per region row: mean home value in the national downturn's start quarter over that at its bottom.

    Only the six month columns of the two quarters are read from the panel.
    """
    start, bottom = national_downturn(spark, root)
    rows = home_values(spark, root)
    named = with_state_name(rows, state_lookup(spark, root))
    out = named.select(
        "region_id", F.col("state_name").alias("state"), "region_name", *_price_ratio_columns(start, bottom, rows)
    )
    return out.withColumn("price_ratio", ratio("price_start", "price_bottom"))


def state_downturn_price_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per region row: mean value at its own state's GDP downturn start over that at the state's bottom."""
    sheets = sheet_downturns(gdp_quarters(spark, root)).select(
        F.col("area_code").alias("_area"), F.col("start_quarter"), F.col("bottom_quarter")
    )
    # The sheet summary has one row per exported sheet, a fixed small set, so it is broadcast.
    rows = home_values(spark, root)
    named = with_state_name(rows, state_lookup(spark, root))
    months, first = month_array(rows)
    staged = named.select("region_id", "state", "state_name", "region_name", months.alias("_m"))
    joined = staged.join(F.broadcast(sheets), staged["state"] == F.col("_area"), "left")
    has_both = F.col("start_quarter").isNotNull() & F.col("bottom_quarter").isNotNull()
    out = joined.select(
        "region_id",
        F.col("state").alias("state_code"),
        F.col("state_name").alias("state"),
        "region_name",
        F.when(has_both, F.col("start_quarter")).alias("start_quarter"),
        F.when(has_both, F.col("bottom_quarter")).alias("bottom_quarter"),
        F.when(has_both, quarter_mean_at(F.col("_m"), first, F.col("start_quarter"))).alias("price_start"),
        F.when(has_both, quarter_mean_at(F.col("_m"), first, F.col("bottom_quarter"))).alias("price_bottom"),
    )
    return out.withColumn("price_ratio", ratio("price_start", "price_bottom"))


def university_town_membership(spark: SparkSession, root: str) -> DataFrame:
    """Flag every distinct region as a university town when (state name, town) is in the parsed lists."""
    regions = distinct_regions(spark, root).select("region_id", "region_name", "state")
    named = with_state_name(regions, state_lookup(spark, root)).select(
        "region_id", F.col("state_name").alias("state"), "region_name"
    )
    return flag_university_towns(named, town_pairs(spark, root))


def flag_university_towns(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``is_university_town``: an exact (state, region_name) match with the parsed pairs."""
    p = pairs.select(F.col("state").alias("_ps"), F.col("region_name").alias("_pn"), F.lit(True).alias("_hit"))
    joined = df.join(p, (df["state"] == p["_ps"]) & (df["region_name"] == p["_pn"]), "left")
    return joined.withColumn("is_university_town", F.coalesce(F.col("_hit"), F.lit(False))).drop("_ps", "_pn", "_hit")


def _ratios_with_flag(spark: SparkSession, root: str) -> DataFrame:
    ratios = downturn_price_ratio(spark, root).where(F.col("price_ratio").isNotNull())
    return flag_university_towns(ratios.select("state", "region_name", "price_ratio"), town_pairs(spark, root))


TEST_COLUMNS = ["n_towns", "n_others", "mean_towns", "mean_others", "t_stat", "dof", "p_value", "lower_group"]


def university_town_price_test(spark: SparkSession, root: str) -> DataFrame:
    """Pooled two-sample t-test: did university towns lose less value in the national downturn?"""
    return two_sample_t_test(_ratios_with_flag(spark, root), "price_ratio", "is_university_town").select(*TEST_COLUMNS)


def price_ratio_welch_test(spark: SparkSession, root: str) -> DataFrame:
    """The same comparison with Welch's unequal-variance t-test."""
    return two_sample_t_test(
        _ratios_with_flag(spark, root), "price_ratio", "is_university_town", equal_var=False
    ).select(*TEST_COLUMNS)


def price_ratio_state_tests(spark: SparkSession, root: str) -> DataFrame:
    """Per state name, the pooled t-test between its university towns and its other towns."""
    flagged = _ratios_with_flag(spark, root).where(F.col("state").isNotNull())
    return two_sample_t_test(flagged, "price_ratio", "is_university_town", keys=["state"]).select("state", *TEST_COLUMNS)


def university_town_recovery(spark: SparkSession, root: str) -> DataFrame:
    """How many university towns and other towns regained their home value of the national downturn's start, and how fast.

    A region recovers in the first quarter after the bottom whose mean value is at least that of the start.  Regions without a
    value at the start are left out.  The search runs within each region's row.
    """
    start, bottom = national_downturn(spark, root)
    rows, labels = home_values(spark, root), quarter_labels(FIRST_QUARTER, LAST_QUARTER)
    known = start in labels and bottom in labels
    later = labels[labels.index(bottom) + 1 :] if known else []
    value = quarter_mean(rows, start) if known else F.lit(None).cast("double")
    regained = F.array(*[F.coalesce(quarter_mean(rows, q) >= value, F.lit(False)) for q in later]) if later else F.array().cast("array<boolean>")
    place = F.array_position(regained, True)  # 0 if never
    quarters = F.when(place > 0, place + (labels.index(bottom) - labels.index(start) if known else 0))
    towns = with_state_name(rows, state_lookup(spark, root)).select("region_id", F.col("state_name").alias("state"), "region_name", value.alias("value"), quarters.alias("quarters"))
    towns = flag_university_towns(distinct_by(towns, "region_id").where("value is not null"), town_pairs(spark, root))
    counts = towns.groupBy("is_university_town").agg(F.count("*").alias("n_regions"), F.count("quarters").alias("n_recovered"), F.avg("quarters").alias("mean_quarters"))
    groups = spark.createDataFrame([(True,), (False,)], "is_university_town boolean").join(counts, "is_university_town", "left").fillna(0, ["n_regions", "n_recovered"])
    return groups.select("is_university_town", "n_regions", "n_recovered", ratio("n_recovered", "n_regions").alias("recovered_share"), "mean_quarters")


def monthly_prices_forward_filled(spark: SparkSession, root: str) -> DataFrame:
    """Long (region, month) rows with each region's last known value carried forward over gaps.

    The 245 monthly cells are packed into one array before copies are removed by a hash exchange
    on region_id; the months are then generated in place from each row, so the fill window
    reuses that partitioning instead of shuffling again.
    """
    rows = home_values(spark, root)
    months = month_columns(rows)
    packed = distinct_by(rows.select("region_id", F.array(*[F.col(c).cast("double") for c, _, _ in months]).alias("_m")), "region_id")
    names = F.array(*[F.lit(f"{y:04d}-{m:02d}") for _, y, m in months])
    long = packed.select("region_id", F.inline(F.arrays_zip(names.alias("month"), F.col("_m").alias("value"))))
    w = Window.partitionBy("region_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return long.select("region_id", "month", "value", F.last("value", ignorenulls=True).over(w).alias("filled_value"))


def home_value_histogram(spark: SparkSession, root: str, bins: int = 10, month: str = LATEST_MONTH) -> DataFrame:
    """Per state code, an equal-width histogram of the latest month's values of distinct regions."""
    values = distinct_regions(spark, root).select("state", F.col(month).alias("value"))
    return equal_width_histogram(values, "value", bins, keys=["state"]).select("state", "bin", "bin_lo", "bin_hi", "n")


# Reference SQL (DuckDB) for the state name mapping; tables are registered as views under their names.
STATE_NAME_MAPPING_SQL = """
SELECT h.region_id, any_value(h.region_name) AS region_name, any_value(h.state) AS state_code,
       any_value(s.state_name) AS state_name
FROM home_values h LEFT JOIN state_codes s ON h.state = s.state_code
GROUP BY h.region_id
"""

# Reference SQL (DuckDB) for the per-state ten-bin histogram of the latest month.
HOME_VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT DISTINCT region_id, state, m2016_08 AS value FROM home_values WHERE m2016_08 IS NOT NULL),
b AS (SELECT state, min(value) AS lo, max(value) AS hi FROM v GROUP BY state),
c AS (
  SELECT v.state,
         CASE WHEN b.hi = b.lo THEN 1
              ELSE 1 + len(list_filter(range(1, 10), lambda k: v.value >= b.lo + k * ((b.hi - b.lo) / 10.0))) END AS bin,
         count(*) AS n
  FROM v JOIN b USING (state) GROUP BY 1, 2
)
SELECT b.state, g.bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 10.0) AS bin_lo, b.lo + g.bin * ((b.hi - b.lo) / 10.0) AS bin_hi,
       coalesce(c.n, 0) AS n
FROM b CROSS JOIN (SELECT range AS bin FROM range(1, 11)) g
LEFT JOIN c ON c.state = b.state AND c.bin = g.bin
"""


def _town_pairs_sql() -> str:
    from tidewater.plans.towns import TOWN_LIST_PARSE_SQL

    return "SELECT DISTINCT state, region_name FROM (" + TOWN_LIST_PARSE_SQL + ") WHERE state IS NOT NULL"


# Reference SQL (DuckDB) for university-town membership.
UNIVERSITY_TOWN_MEMBERSHIP_SQL = (
    "WITH pairs AS (" + _town_pairs_sql() + """),
h AS (SELECT DISTINCT region_id, region_name, state FROM home_values)
SELECT h.region_id, s.state_name AS state, h.region_name, p.state IS NOT NULL AS is_university_town
FROM h LEFT JOIN state_codes s ON h.state = s.state_code
LEFT JOIN pairs p ON p.state = s.state_name AND p.region_name = h.region_name"""
)


def _quarterly_means_sql(key: str) -> str:
    grid_keys = "region_id" if key == "region_id" else "state"
    return f"""
WITH h AS (SELECT DISTINCT * FROM home_values),
u AS (UNPIVOT h ON COLUMNS('^m[0-9]{{4}}_[0-9]{{2}}$') INTO NAME month VALUE v),
m AS (SELECT region_id, state, CAST(substr(month, 2, 4) AS INT) AS y, CAST(substr(month, 7, 2) AS INT) AS mo, v FROM u),
rq AS (SELECT region_id, state, y, (mo - 1) // 3 + 1 AS q, avg(v) AS v FROM m WHERE v IS NOT NULL GROUP BY ALL),
kq AS (SELECT {key}, y, q, avg(v) AS v FROM rq GROUP BY ALL),
quarters AS (
  SELECT y, q FROM range(2000, 2017) t(y), range(1, 5) s(q) WHERE y * 10 + q <= 20163
), grid AS (SELECT DISTINCT {grid_keys} AS {key} FROM h)
SELECT grid.{key}, quarters.y || 'q' || quarters.q AS label, quarters.y AS o1, quarters.q AS o2, kq.v
FROM grid CROSS JOIN quarters LEFT JOIN kq ON kq.{key} = grid.{key} AND kq.y = quarters.y AND kq.q = quarters.q
"""


def _downturns_sql(key: str) -> str:
    from tidewater.plans.gdp import downturn_sql

    return downturn_sql(_quarterly_means_sql(key), key)


# Reference SQL (DuckDB) for the regional and state home-value downturns.
REGIONAL_PRICE_DOWNTURNS_SQL = _downturns_sql("region_id")
STATE_PRICE_DOWNTURNS_SQL = _downturns_sql("state")


def _region_quarter_means_sql() -> str:
    return """
h AS (SELECT DISTINCT * FROM home_values),
u AS (UNPIVOT h ON COLUMNS('^m[0-9]{4}_[0-9]{2}$') INTO NAME month VALUE v),
rq AS (
  SELECT region_id, CAST(substr(month, 2, 4) AS INT) || 'q' || ((CAST(substr(month, 7, 2) AS INT) - 1) // 3 + 1) AS label, avg(v) AS v
  FROM u WHERE v IS NOT NULL GROUP BY ALL
)"""


def _price_ratio_sql(national: bool) -> str:
    from tidewater.plans.gdp import GDP_DOWNTURN_SUMMARY_SQL

    sheets = "sheets AS (" + GDP_DOWNTURN_SUMMARY_SQL + "),"
    if national:
        pick = "nat AS (SELECT start_quarter AS s, bottom_quarter AS b FROM sheets WHERE area_code = 'ALL' ORDER BY sheet_id LIMIT 1),"
        join = "LEFT JOIN nat ON true"
        cols = "hv.region_id, sc.state_name AS state, hv.region_name"
    else:
        pick = "nat AS (SELECT area_code, start_quarter AS s0, bottom_quarter AS b0 FROM sheets),"
        join = "LEFT JOIN (SELECT area_code, CASE WHEN s0 IS NOT NULL AND b0 IS NOT NULL THEN s0 END AS s, CASE WHEN s0 IS NOT NULL AND b0 IS NOT NULL THEN b0 END AS b FROM nat) nat ON nat.area_code = hv.state"
        cols = "hv.region_id, hv.state AS state_code, sc.state_name AS state, hv.region_name"
    return f"""
WITH {sheets} {pick} {_region_quarter_means_sql()}
SELECT {cols}, nat.s AS start_quarter, nat.b AS bottom_quarter, ps.v AS price_start, pb.v AS price_bottom,
       CASE WHEN pb.v <> 0 THEN ps.v / pb.v END AS price_ratio
FROM home_values hv {join}
LEFT JOIN state_codes sc ON hv.state = sc.state_code
LEFT JOIN rq ps ON ps.region_id = hv.region_id AND ps.label = nat.s
LEFT JOIN rq pb ON pb.region_id = hv.region_id AND pb.label = nat.b
"""


# Reference SQL (DuckDB) for the national and the per-state downturn price ratios.
DOWNTURN_PRICE_RATIO_SQL = _price_ratio_sql(True)
STATE_DOWNTURN_PRICE_RATIO_SQL = _price_ratio_sql(False)


def _quarterly_means_wide_sql() -> str:
    exprs = []
    for label in quarter_labels(FIRST_QUARTER, LAST_QUARTER):
        y, q = int(label[:4]), int(label[-1])
        cells = [f"m{y:04d}_{m:02d}" for m in range(3 * q - 2, 3 * q + 1) if (y, m) <= (2016, 8)]
        total = " + ".join(f"coalesce(h.{c}, 0)" for c in cells)
        count = " + ".join(f"CAST(h.{c} IS NOT NULL AS INT)" for c in cells)
        exprs.append(f'({total}) / nullif({count}, 0) AS "{label}"')
    return (
        "SELECT h.region_id, s.state_name AS state, h.region_name, "
        + ", ".join(exprs)
        + " FROM home_values h LEFT JOIN state_codes s ON h.state = s.state_code"
    )


# Reference SQL (DuckDB) for the wide quarterly means.
HOUSING_QUARTERLY_MEANS_SQL = _quarterly_means_wide_sql()


def _t_statistics_sql(pooled: bool, per_state: bool = False) -> str:
    if pooled:
        se = "sqrt(((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2) * (1.0 / n1 + 1.0 / n2))"
        dof = "CAST(n1 + n2 - 2 AS DOUBLE)"
    else:
        se = "sqrt(v1 / n1 + v2 / n2)"
        dof = "(v1 / n1 + v2 / n2) * (v1 / n1 + v2 / n2) / ((v1 / n1) * (v1 / n1) / (n1 - 1) + (v2 / n2) * (v2 / n2) / (n2 - 1))"
    return (
        "WITH r AS (" + DOWNTURN_PRICE_RATIO_SQL + "), pairs AS (" + _town_pairs_sql() + """),
f AS (
  SELECT r.state, r.price_ratio AS x, p.state IS NOT NULL AS town
  FROM r LEFT JOIN pairs p ON p.state = r.state AND p.region_name = r.region_name
  WHERE r.price_ratio IS NOT NULL""" + (" AND r.state IS NOT NULL" if per_state else "") + """
), g AS (
  SELECT """ + ("state, " if per_state else "") + """count(*) FILTER (WHERE town) AS n1, count(*) FILTER (WHERE NOT town) AS n2,
         avg(x) FILTER (WHERE town) AS m1, avg(x) FILTER (WHERE NOT town) AS m2,
         var_samp(x) FILTER (WHERE town) AS v1, var_samp(x) FILTER (WHERE NOT town) AS v2
  FROM f""" + (" GROUP BY state" if per_state else "") + """
)
SELECT """ + ("state, " if per_state else "") + """n1 AS n_towns, n2 AS n_others, m1 AS mean_towns, m2 AS mean_others,
       CASE WHEN n1 >= 2 AND n2 >= 2 THEN (m1 - m2) / """ + se + """ END AS t_stat,
       CASE WHEN n1 >= 2 AND n2 >= 2 THEN """ + dof + """ END AS dof
FROM g"""
    )


# Reference SQL (DuckDB) for the test statistics (not the p-value, which needs the t distribution).
PRICE_RATIO_POOLED_T_SQL = _t_statistics_sql(True)
PRICE_RATIO_WELCH_T_SQL = _t_statistics_sql(False)
PRICE_RATIO_STATE_T_SQL = _t_statistics_sql(True, per_state=True)
