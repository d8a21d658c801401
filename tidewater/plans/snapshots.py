"""Reusable record snapshots of the latest feed documents.

One snapshot per feed holds the records of the latest document of every district, and a list of those
documents.  A snapshot is reused on a later run unless a refresh is asked for.  Each build is written to
a new version folder and only then published by a line in the feed's list of versions, so a run stopped
midway leaves the previous snapshot (or none) in place and never a partial one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import source_path
from tidewater.sources.feeds import ACCOUNTS_FEED, POPULATION_FEED, feed_records, latest_documents
from tidewater.sources.tables import read_table

FEEDS = (ACCOUNTS_FEED, POPULATION_FEED)


def _pointer(spark: SparkSession, base: str, feed: str) -> str | None:
    """The version folder of a feed's snapshot that was published last, if any."""
    try:
        published = spark.read.schema("version string, at long").json(f"{base}/{feed}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return published.agg(F.max_by("version", "at")).first()[0]


def _versions(spark: SparkSession, root: str, base: str | None, refresh: bool) -> dict[str, str]:
    """The version folder of each feed's snapshot, built where there is none or a refresh is asked for."""
    base = base or source_path(spark, "feed_snapshots", root)
    latest = latest_documents(read_table(spark, root, "feed_docs").select("doc_id", "feed", "area_code", "fetched_at", "body"))
    size = F.size(F.from_json("body", "struct<value: array<string>>").getField("value"))
    documents = latest.select("feed", "area_code", "doc_id", "fetched_at", F.greatest(size, F.lit(0)).cast("bigint").alias("n_records"))
    versions = {}
    for feed in FEEDS:
        version = None if refresh else _pointer(spark, base, feed)
        if not version:
            version = f"{base}/{feed}/v-{uuid.uuid4().hex[:12]}"
            feed_records(latest, feed).write.parquet(f"{version}/records")
            documents.where(F.col("feed") == feed).write.parquet(f"{version}/documents")
            # Publishing is the last step.
            line = spark.createDataFrame([(version, time.time_ns())], "version string, at long")
            line.coalesce(1).write.mode("append").json(f"{base}/{feed}/published")
        versions[feed] = version
    return versions


def feed_snapshots(spark: SparkSession, root: str, base: str | None = None, refresh: bool = False) -> dict[str, DataFrame]:
    """The record snapshot of each feed (built on first use, reused afterwards)."""
    return {feed: spark.read.parquet(f"{v}/records") for feed, v in _versions(spark, root, base, refresh).items()}


def feed_snapshot_refresh(spark: SparkSession, root: str, refresh: bool = False, base: str | None = None) -> DataFrame:
    """Land the latest feed documents as record snapshots; report which document each snapshot holds."""
    return spark.read.parquet(*(f"{v}/documents" for v in _versions(spark, root, base, refresh).values()))
