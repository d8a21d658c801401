import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from tidewater.plans.snapshots import _pointer, feed_snapshots
from tidewater.streaming.feed_landing import land_feed_stream

SCHEMA = "doc_id long, feed string, area_code string, fetched_at timestamp_ntz, body string"


def _doc(doc_id, n):
    # Made-up feed document for the test: an envelope with n records.
    body = json.dumps({"odata.metadata": "x", "value": [{"ID": i, "Perioden": f"{2000 + i}JJ00"} for i in range(n)]})
    return (doc_id, "population", "D1", dt.datetime(2018, 1, doc_id), body)


def test_stream_lands_each_document_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="landing-test-")
    src, target, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    spark.createDataFrame([_doc(1, 2), _doc(2, 0), _doc(1, 2)], SCHEMA).coalesce(1).write.parquet(f"{src}/b1")
    land_feed_stream(spark, f"{src}/*", target, ckpt)
    first = {r.doc_id: r.n_records for r in spark.read.parquet(target).collect()}
    assert first == {1: 2, 2: 0}
    # A restart sees a new file with a repeated document and a new one.
    spark.createDataFrame([_doc(2, 0), _doc(3, 5)], SCHEMA).coalesce(1).write.parquet(f"{src}/b2")
    land_feed_stream(spark, f"{src}/*", target, ckpt)
    rows = spark.read.parquet(target).collect()
    assert sorted(r.doc_id for r in rows) == [1, 2, 3]
    assert {r.doc_id: r.n_records for r in rows}[3] == 5
    # Nothing new: another restart adds nothing.
    land_feed_stream(spark, f"{src}/*", target, ckpt)
    assert spark.read.parquet(target).count() == 3


def test_snapshots_are_reused_unless_refreshed(spark, sf0001):
    base = tempfile.mkdtemp(prefix="snapshot-test-")
    first = feed_snapshots(spark, sf0001, base)
    v1 = _pointer(spark, base, "population")
    assert v1 and first["population"].count() > 0
    feed_snapshots(spark, sf0001, base)
    assert _pointer(spark, base, "population") == v1
    feed_snapshots(spark, sf0001, base, refresh=True)
    v2 = _pointer(spark, base, "population")
    assert v2 != v1
    # An unpublished (partial) version folder is never read.
    os.makedirs(f"{base}/population/v-partial", exist_ok=True)
    assert _pointer(spark, base, "population") == v2
    recs = feed_snapshots(spark, sf0001, base)["national_accounts"]
    assert recs.select("doc_id").distinct().count() == recs.select("area_code").distinct().count()
    assert recs.where(F.col("period").isNull()).count() == 0
