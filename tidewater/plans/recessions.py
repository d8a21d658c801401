"""Recessions of the states' economies and what home prices did in each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.reshape import quarter_index, quarter_labels
from tidewater.operators.sequence import all_downturns
from tidewater.plans.gdp import gdp_quarters
from tidewater.plans.housing import FIRST_QUARTER, LAST_QUARTER, state_price_series


def recession_price_impact(spark: SparkSession, root: str) -> DataFrame:
    """Every recession of each state since 2000, how far home prices fell with it, and which of the two turned first.

    A recession's price downturn is the state's earliest that shares a quarter with it.  ``lead_quarters`` is positive when
    prices turned first.  A sheet's quarters and a state's prices are one short array each, so all searches run within a row.
    """
    quarters = F.sort_array(F.collect_list(F.struct("year", "quarter_of_year", "quarter", "gdp_chained")))
    sheets = gdp_quarters(spark, root).groupBy("sheet_id", "area_code").agg(quarters.alias("q"))
    recessions = sheets.select("sheet_id", F.col("area_code").alias("state"), F.explode(all_downturns(F.col("q.gdp_chained"), F.col("q.quarter"))).alias("gdp"))

    labels = F.array(*[F.lit(q) for q in quarter_labels(FIRST_QUARTER, LAST_QUARTER)])
    prices = state_price_series(spark, root).select("state", all_downturns(F.col("prices"), labels).alias("falls"))
    shared = F.filter("falls", lambda p: (p["start"] <= F.col("gdp.last")) & (p["last"] >= F.col("gdp.start")))
    found = recessions.join(prices, "state").withColumn("price", F.get(shared, F.lit(0)))
    lead = quarter_index(F.col("gdp.start"), FIRST_QUARTER) - quarter_index(F.col("price.start"), FIRST_QUARTER)
    return found.select(
        "sheet_id",
        F.col("state").alias("state_code"),
        F.col("gdp.start").alias("gdp_start"),
        F.col("gdp.bottom").alias("gdp_bottom"),
        F.col("gdp.end").alias("gdp_end"),
        F.col("gdp.drop").alias("gdp_drop"),
        F.col("price.start").alias("price_start"),
        F.col("price.drop").alias("price_drop"),
        lead.alias("lead_quarters"),
    )
