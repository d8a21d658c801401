"""Partners for university towns: a comparable town for each, and the region that an unmatched name most likely means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import text_before
from tidewater.operators.closest import closest_text, closest_value
from tidewater.plans import housing
from tidewater.plans.towns import town_pairs
from tidewater.sources.tables import distinct_by

#: Home values (dollars) that are ordered together when looking for the closest one.
PRICE_STRETCH = 1_000.0


def university_town_twins(spark: SparkSession, root: str) -> DataFrame:
    """Every university town with the other town of its state whose home value was closest when the national downturn began.

    A negative ``ratio_gap`` means that the university town lost less than its twin.  A town may be the twin of several.
    """
    ratios = housing.downturn_price_ratio(spark, root).where("price_ratio is not null and state is not null")
    ratios = distinct_by(ratios.select("region_id", "state", "region_name", "price_start", "price_ratio"), "region_id")
    flagged = housing.flag_university_towns(ratios, town_pairs(spark, root))
    towns, others = flagged.where("is_university_town"), flagged.where("not is_university_town")
    twins = closest_value(towns, others.select("state", "price_start", "region_id", "price_ratio"), "state", "price_start", "region_id", PRICE_STRETCH)
    return towns.join(twins, ["state", "price_start"], "left").select(
        "region_id",
        "state",
        "region_name",
        "price_ratio",
        F.col("closest.region_id").alias("twin_id"),
        F.col("closest.price_ratio").alias("twin_ratio"),
        (F.col("price_ratio") - F.col("closest.price_ratio")).alias("ratio_gap"),
    )


def unmatched_university_towns(spark: SparkSession, root: str) -> DataFrame:
    """Listed university towns that match no region by name, with the region of the state that is spelled most like each.

    Footnote marks are cut off before names are compared, so ``edits`` is 0 where only such a mark stood in the way.
    """
    rows = housing.home_values(spark, root).select("region_name", "state")
    regions = housing.with_state_name(rows, housing.state_lookup(spark, root)).where("state_name is not null")
    regions = regions.select(F.col("state_name").alias("state"), "region_name").distinct()
    missing = town_pairs(spark, root).join(regions, ["state", "region_name"], "left_anti")
    missing = missing.withColumn("name", F.trim(text_before("region_name", "[")))
    closest = closest_text(missing, regions.withColumnRenamed("region_name", "name"), "state", "name")
    return missing.join(closest, ["state", "name"], "left").select("state", "region_name", F.col("closest").alias("closest_region"), "edits")


# Reference SQL (DuckDB) for the twins: every university town against all other towns of its state.
UNIVERSITY_TOWN_TWINS_SQL = (
    "WITH ratios AS (" + housing.DOWNTURN_PRICE_RATIO_SQL + "), members AS (" + housing.UNIVERSITY_TOWN_MEMBERSHIP_SQL + """),
r AS (
  SELECT DISTINCT ratios.region_id, ratios.state, ratios.region_name, price_start, price_ratio, is_university_town AS town
  FROM ratios JOIN members USING (region_id) WHERE price_ratio IS NOT NULL AND ratios.state IS NOT NULL
), ranked AS (
  SELECT t.region_id, t.state, t.region_name, t.price_ratio, o.region_id AS twin_id, o.price_ratio AS twin_ratio,
         row_number() OVER (PARTITION BY t.region_id ORDER BY round(abs(t.price_start - o.price_start), 2), o.region_id) AS place
  FROM r t LEFT JOIN r o ON o.state = t.state AND NOT o.town
  WHERE t.town
)
SELECT region_id, state, region_name, price_ratio, twin_id, twin_ratio, price_ratio - twin_ratio AS ratio_gap
FROM ranked WHERE place = 1
"""
)
