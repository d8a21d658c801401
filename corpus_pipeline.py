"""Turn raw documents into a training mixture: filter, de-duplicate, decontaminate and mix.

Each stage works on all that the one before it kept.  ``run`` writes every stage's result as Parquet to the
shared work folder and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import find_benchmark_text
from tidewater.llm.jaccard_join import drop_near_duplicates
from tidewater.llm.line_quality import keep_good
from tidewater.llm.mixing import mix_sources
from tidewater.llm.suffix_dedup import cut_repeated_strings
from tidewater.session import fresh_path
from tidewater.sources.tables import read_table

#: A repeated passage of more than 50 words is cut; in ordinary text 51 words have more bytes than this.
PASSAGE_BYTES = 200


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the line classifier takes for good."""
    return keep_good(docs, read_table(spark, root, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages of over 50 words that the corpus repeats; n_chars is the new length."""
    return cut_repeated_strings(docs, PASSAGE_BYTES).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def benchmark_free(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    found = find_benchmark_text(docs, read_table(spark, root, "benchmark"), column="_leak")
    return found.where(F.size("_leak.hit") == 0).select(*docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents in the order and number in which training reads them."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", near_duplicates),
    ("repeated strings", repeated_strings),
    ("decontamination", benchmark_free),
    ("source mixing", mixture),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
