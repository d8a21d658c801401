"""Land feed documents as they arrive: a Structured Streaming job that keeps each document once.

Documents are read as a file stream.  A streaming de-duplication on doc_id keeps the ids already
seen in the query's state store, which lives in the checkpoint together with the source offsets
and the sink's commit log; a copy of a document that arrives again, in the same batch or after a
restart, therefore adds nothing, and a restarted query resumes from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tidewater.session import source_path

# Only the size of the record array is needed: records are kept as raw JSON strings.
ENVELOPE = StructType([StructField("value", ArrayType(StringType()))])


def landed_documents(stream: DataFrame) -> DataFrame:
    """doc_id, feed, area_code, fetched_at and n_records of every new document in a stream."""
    unique = stream.dropDuplicates(["doc_id"])
    return unique.select(
        "doc_id",
        "feed",
        "area_code",
        "fetched_at",
        F.coalesce(F.size(F.from_json(F.col("body"), ENVELOPE).getField("value")), F.lit(0))
        .cast("bigint")
        .alias("n_records"),
    )


def land_feed_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Run the landing query over everything available in ``source`` and stop (restartable).

    ``source`` is a folder of feed document Parquet files or a pattern of paths; ``target`` receives the landed rows as Parquet through the exactly-once file
    sink; ``checkpoint`` holds offsets, the sink log and the de-duplication state.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    query = (
        landed_documents(stream)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def feed_docs_stream_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the feed documents of ``root`` as a stream, once each, and return the landed table.

    Every call for the same ``root`` goes on from where the last one stopped.
    """
    base = source_path(spark, "feed_landing", root)
    target, checkpoint = f"{base}/documents", f"{base}/checkpoint"
    # As a pattern, the path may be one file or a folder of part files.
    land_feed_stream(spark, f"{root}/feed_docs.parque[t]", target, checkpoint)
    return spark.read.parquet(target)
