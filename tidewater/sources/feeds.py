"""JSON documents from a statistics feed: ``{"odata.metadata": ..., "value": [record, ...]}``.

Bodies are parsed with Spark's JSON expression against a fixed schema and unwrapped with one
generator, so parsing is spread over all partitions of the document table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

ACCOUNTS_FEED = "national_accounts"
POPULATION_FEED = "population"

# Measure fields of the national accounts feed (mln euro).
ACCOUNTS_MEASURES = [
    "BrutoBinnenlandsProduct_2",
    "Goederen_16",
    "Diensten_17",
    "BrutoNationaalInkomen_77",
    "BrutoBeschikbaarNationaalInkomen_81",
    "TotaalConsumptieveBestedingen_82",
    "ProductgebondenBelastingen_202",
]
# Measure fields of the population feed (persons).
POPULATION_MEASURES = [
    "TotaleBevolking_1",
    "Mannen_2",
    "Vrouwen_3",
    "JongerDan20Jaar_10",
    "k_20Tot40Jaar_11",
    "k_40Tot65Jaar_12",
    "k_65Tot80Jaar_13",
    "k_80JaarOfOuder_14",
]
FEED_MEASURES = {ACCOUNTS_FEED: (ACCOUNTS_MEASURES, DoubleType()), POPULATION_FEED: (POPULATION_MEASURES, LongType())}


def envelope_schema(measures: list[str], dtype) -> StructType:
    record = StructType(
        [StructField("ID", LongType()), StructField("Perioden", StringType())]
        + [StructField(m, dtype) for m in measures]
    )
    return StructType([StructField("value", ArrayType(record))])


def period_fields(period: Column) -> list[Column]:
    """year (first four digits) and quarter (N of ``yyyyKW0N``, null for ``yyyyJJ00``)."""
    q = F.regexp_extract(period, r"^\d{4}KW0*(\d)$", 1)
    return [
        F.substring(period, 1, 4).try_cast("int").alias("year"),
        F.when(q != "", q.cast("int")).alias("quarter"),
    ]


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Documents with exact copies removed (copies share doc_id)."""
    return docs.dropDuplicates(["doc_id"])


def latest_documents(docs: DataFrame, keys: list[str] = ("feed", "area_code")) -> DataFrame:
    """The latest fetched document per key (equal fetch times go to the higher doc_id), copies removed.

    The choice is made on the narrow (key, fetched_at, doc_id) columns, so bodies are not shuffled
    to pick it; the bodies are then taken with a semi join on doc_id.
    """
    keys = list(keys)
    latest = (
        docs.select(*keys, "fetched_at", "doc_id")
        .groupBy(*keys)
        .agg(F.max_by(F.col("doc_id"), F.struct("fetched_at", "doc_id")).alias("doc_id"))
        .select("doc_id")
    )
    return distinct_documents(docs.join(latest, on="doc_id", how="left_semi"))


def feed_records(docs: DataFrame, feed: str) -> DataFrame:
    """One typed row per record of each document of ``feed`` (an empty array gives no rows)."""
    measures, dtype = FEED_MEASURES[feed]
    parsed = docs.where(F.col("feed") == feed).select(
        "doc_id",
        "area_code",
        "fetched_at",
        F.from_json(F.col("body"), envelope_schema(measures, dtype)).getField("value").alias("_v"),
    )
    rec = parsed.select("doc_id", "area_code", "fetched_at", F.explode(F.col("_v")).alias("_r"))
    return rec.select(
        "doc_id",
        "area_code",
        "fetched_at",
        F.col("_r.ID").alias("record_id"),
        F.col("_r.Perioden").alias("period"),
        *period_fields(F.col("_r.Perioden")),
        *[F.col(f"_r.{m}").alias(m) for m in measures],
    )
