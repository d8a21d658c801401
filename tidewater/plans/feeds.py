"""Feed document jobs: typed records, distinct annual accounts, district GDP downturns and age shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.tables import composition_shares
from tidewater.operators.sequence import downturn_summary
from tidewater.sources.feeds import (
    ACCOUNTS_FEED,
    ACCOUNTS_MEASURES,
    FEED_MEASURES,
    POPULATION_FEED,
    POPULATION_MEASURES,
    distinct_documents,
    envelope_schema,
    feed_records,
    latest_documents,
)
from tidewater.sources.tables import read_table


def feed_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_docs").select("doc_id", "feed", "area_code", "fetched_at", "body")


def accounts_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """National-accounts documents unwrapped into one typed row per record."""
    return feed_records(distinct_documents(feed_docs(spark, root)), ACCOUNTS_FEED)


def population_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Population documents unwrapped into one typed row per yearly record."""
    return feed_records(distinct_documents(feed_docs(spark, root)), POPULATION_FEED)


def annual_accounts(records: DataFrame) -> DataFrame:
    """Annual (JJ) account records with gdp, national income and disposable income all present."""
    return records.where(F.col("quarter").isNull() & F.col("period").contains("JJ")).select(
        "area_code",
        "year",
        F.col("BrutoBinnenlandsProduct_2").alias("gdp"),
        F.col("BrutoNationaalInkomen_77").alias("gross_national_income"),
        F.col("BrutoBeschikbaarNationaalInkomen_81").alias("gross_available_income"),
    ).dropna(subset=["gdp", "gross_national_income", "gross_available_income"])


def accounts_annual_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct annual account value combinations per district over all fetches, with record counts."""
    recs = accounts_feed_records(spark, root)
    keys = ["area_code", "year", "gdp", "gross_national_income", "gross_available_income"]
    return annual_accounts(recs).groupBy(*keys).agg(F.count(F.lit(1)).alias("record_count"))


def latest_records(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Records of the latest fetched document of each district for one feed."""
    docs = feed_docs(spark, root).where(F.col("feed") == feed)
    return feed_records(latest_documents(docs), feed)


def district_gdp_downturns(spark: SparkSession, root: str) -> DataFrame:
    """Each district's first downturn in quarterly GDP from its latest national-accounts document.

    A district whose latest document has no quarterly records has a row without a downturn.
    """
    latest = latest_documents(feed_docs(spark, root).where(F.col("feed") == ACCOUNTS_FEED))
    recs = feed_records(latest, ACCOUNTS_FEED).where(F.col("quarter").isNotNull())
    series = recs.select(
        "area_code",
        "year",
        "quarter",
        F.concat(F.col("year").cast("string"), F.lit("q"), F.col("quarter").cast("string")).alias("label"),
        F.col("BrutoBinnenlandsProduct_2").alias("v"),
    )
    found = downturn_summary(series, "v", ["year", "quarter"], "label", keys=["area_code"])
    return latest.select("area_code").distinct().join(found, "area_code", "left").select(
        "area_code", "start_quarter", "first_decline_quarter", "bottom_quarter", "end_quarter"
    )


def population_bands(records: DataFrame) -> DataFrame:
    """Annual population with the age bands used by the panel (a band is null if a part is null)."""
    annual = records.where(F.col("quarter").isNull() & F.col("period").contains("JJ"))
    return annual.select(
        "area_code",
        "year",
        F.col("TotaleBevolking_1").alias("total_population"),
        F.col("JongerDan20Jaar_10").alias("under_20"),
        (F.col("k_20Tot40Jaar_11") + F.col("k_40Tot65Jaar_12")).alias("age_20_65"),
        (F.col("k_65Tot80Jaar_13") + F.col("k_80JaarOfOuder_14")).alias("seniors_65_plus"),
    )


AGE_BANDS = ["under_20", "age_20_65", "seniors_65_plus"]


def population_age_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per district, year and age band: the band's share of the population in percent, one decimal."""
    bands = population_bands(latest_records(spark, root, POPULATION_FEED)).dropna(subset=AGE_BANDS)
    shares = composition_shares(bands, ["area_code", "year"], AGE_BANDS, digits=1)
    return shares.select("area_code", "year", F.col("part").alias("band"), "share_pct")


def _changed_figures(docs: DataFrame, feed: str) -> DataFrame:
    """Figures of one feed that differ between a document and the one fetched before it for the same district."""
    measures, dtype = FEED_MEASURES[feed]
    records = F.from_json("body", envelope_schema(measures, dtype))["value"]
    docs = docs.where(F.col("feed") == feed).select("doc_id", "area_code", "fetched_at", records.alias("records")).where(F.size("records") > 0)
    # The order of fetches is found on narrow rows; bodies stay where they are.
    fetches = Window.partitionBy("area_code").orderBy("fetched_at", "doc_id")
    order = docs.select("doc_id", F.lag("doc_id").over(fetches).alias("before"), F.lead("doc_id").over(fetches).alias("after"))
    last = docs.select("doc_id", "area_code", F.posexplode("records").alias("at", "r")).groupBy("doc_id", "area_code", F.col("r.Perioden").alias("period"))
    last = last.agg(F.max_by("r", "at").alias("r"))
    figures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"r.{m}").cast("double").alias("value")) for m in measures]))
    # Each figure is the new one of its own document and the old one of the next: both meet under the later document.
    sides = F.array(
        F.struct(F.col("doc_id").alias("later"), F.col("before").alias("earlier"), F.lit(True).alias("new")),
        F.struct(F.col("after").alias("later"), F.col("doc_id").alias("earlier"), F.lit(False).alias("new")),
    )
    both = last.join(order, "doc_id").select("area_code", "period", figures.alias("f"), sides.alias("sides")).select("area_code", "period", "f.*", F.explode("sides").alias("s"))
    both = both.where("s.later is not null and s.earlier is not null").groupBy("area_code", F.col("s.later").alias("doc_id"), F.col("s.earlier").alias("previous_doc_id"), "period", "measure")
    pairs = both.agg(F.max(F.when(~F.col("s.new"), F.col("value"))).alias("old_value"), F.max(F.when(F.col("s.new"), F.col("value"))).alias("new_value"))
    return pairs.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        F.lit(feed).alias("feed"), "area_code", "doc_id", "previous_doc_id", "period", "measure", "old_value", "new_value", (F.col("new_value") - F.col("old_value")).alias("change")
    )


def feed_figure_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every figure that a later fetch of a feed changed, added or dropped for a district, with its old and new value.

    Documents without records are passed over.  If a period repeats in a document, its last record counts.
    """
    docs = distinct_documents(feed_docs(spark, root))
    return _changed_figures(docs, ACCOUNTS_FEED).union(_changed_figures(docs, POPULATION_FEED))


def _records_sql(feed: str, measures: list[str], dtype: str) -> str:
    fields = ", ".join(['"ID":"BIGINT"', '"Perioden":"VARCHAR"'] + [f'"{m}":"{dtype}"' for m in measures])
    cols = ",\n       ".join(f"rec.{m} AS {m}" for m in measures)
    return f"""
WITH d AS (SELECT DISTINCT * FROM feed_docs WHERE feed = '{feed}'),
r AS (
  SELECT doc_id, area_code, fetched_at, unnest(from_json(body, '{{"value":[{{{fields}}}]}}').value) AS rec FROM d
)
SELECT doc_id, area_code, fetched_at, rec.ID AS record_id, rec.Perioden AS period,
       TRY_CAST(substr(rec.Perioden, 1, 4) AS INT) AS year,
       TRY_CAST(nullif(regexp_extract(rec.Perioden, '^[0-9]{{4}}KW0*([0-9])$', 1), '') AS INT) AS quarter,
       {cols}
FROM r
"""


# Reference SQL (DuckDB) for the unwrapped national-accounts and population records.
ACCOUNTS_FEED_RECORDS_SQL = _records_sql(ACCOUNTS_FEED, ACCOUNTS_MEASURES, "DOUBLE")
POPULATION_FEED_RECORDS_SQL = _records_sql(POPULATION_FEED, POPULATION_MEASURES, "BIGINT")

# Reference SQL (DuckDB) for the distinct annual account value combinations.
ACCOUNTS_ANNUAL_DISTINCT_SQL = (
    "SELECT area_code, year, BrutoBinnenlandsProduct_2 AS gdp, BrutoNationaalInkomen_77 AS gross_national_income, "
    "BrutoBeschikbaarNationaalInkomen_81 AS gross_available_income, count(*) AS record_count FROM ("
    + ACCOUNTS_FEED_RECORDS_SQL
    + ") WHERE quarter IS NULL AND contains(period, 'JJ') AND BrutoBinnenlandsProduct_2 IS NOT NULL "
    "AND BrutoNationaalInkomen_77 IS NOT NULL AND BrutoBeschikbaarNationaalInkomen_81 IS NOT NULL GROUP BY 1, 2, 3, 4, 5"
)


def _district_series_sql() -> str:
    return (
        "WITH r AS (" + ACCOUNTS_FEED_RECORDS_SQL + """),
latest AS (
  SELECT area_code, arg_max(doc_id, (fetched_at, doc_id)) AS doc_id
  FROM (SELECT DISTINCT doc_id, area_code, fetched_at FROM feed_docs WHERE feed = 'national_accounts') GROUP BY area_code
)
SELECT r.area_code, r.year || 'q' || r.quarter AS label, r.year AS o1, r.quarter AS o2, r.BrutoBinnenlandsProduct_2 AS v
FROM r JOIN latest ON r.doc_id = latest.doc_id WHERE r.quarter IS NOT NULL"""
    )


def _district_downturn_sql() -> str:
    from tidewater.plans.gdp import downturn_sql

    districts = "(SELECT DISTINCT area_code FROM feed_docs WHERE feed = 'national_accounts')"
    return f"SELECT * FROM {districts} LEFT JOIN ({downturn_sql(_district_series_sql(), 'area_code')}) USING (area_code)"


# Reference SQL (DuckDB) for the district GDP downturns.
DISTRICT_GDP_DOWNTURNS_SQL = _district_downturn_sql()


def _age_shares_sql() -> str:
    bands = {"under_20": "JongerDan20Jaar_10", "age_20_65": "k_20Tot40Jaar_11 + k_40Tot65Jaar_12", "seniors_65_plus": "k_65Tot80Jaar_13 + k_80JaarOfOuder_14"}
    long = " UNION ALL ".join(f"SELECT area_code, year, '{b}' AS band, {e} AS n, t FROM bands" for b, e in bands.items())
    return (
        "WITH r AS (" + POPULATION_FEED_RECORDS_SQL + """),
latest AS (
  SELECT area_code, arg_max(doc_id, (fetched_at, doc_id)) AS doc_id
  FROM (SELECT DISTINCT doc_id, area_code, fetched_at FROM feed_docs WHERE feed = 'population') GROUP BY area_code
), bands AS (
  SELECT r.*, JongerDan20Jaar_10 + (k_20Tot40Jaar_11 + k_40Tot65Jaar_12) + (k_65Tot80Jaar_13 + k_80JaarOfOuder_14) AS t
  FROM r WHERE doc_id IN (SELECT doc_id FROM latest) AND quarter IS NULL AND contains(period, 'JJ')
    AND JongerDan20Jaar_10 IS NOT NULL AND k_20Tot40Jaar_11 + k_40Tot65Jaar_12 IS NOT NULL
    AND k_65Tot80Jaar_13 + k_80JaarOfOuder_14 IS NOT NULL
), long AS (""" + long + """)
SELECT area_code, year, band, CASE WHEN t <> 0 THEN round_even(n::DOUBLE / t * 100 * 10, 0) / 10 END AS share_pct FROM long"""
    )


# Reference SQL (DuckDB) for the age-band shares.
POPULATION_AGE_SHARES_SQL = _age_shares_sql()
