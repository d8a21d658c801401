"""Jobs on small made-up tables that lack what the usual tables have."""

import datetime as dt
import json
import tempfile

from tidewater.plans import feeds, gdp, panel, snapshots
from tidewater.streaming.feed_landing import feed_docs_stream_landing

DOCS = "doc_id long, feed string, area_code string, fetched_at timestamp_ntz, body string"


def _accounts(doc_id, area, values, period="{year}KW0{quarter}"):
    # Made-up national-accounts document: one record per value, in consecutive quarters from 2000 on.
    records = [
        {"ID": i, "Perioden": period.format(year=2000 + i // 4, quarter=1 + i % 4), "BrutoBinnenlandsProduct_2": v}
        for i, v in enumerate(values)
    ]
    return doc_id, "national_accounts", area, dt.datetime(2018, 1, doc_id), json.dumps({"value": records})


def _write(spark, rows, schema, table, root=None, mode="errorifexists"):
    root = root or tempfile.mkdtemp(prefix="gaps-")
    spark.createDataFrame(rows, schema).write.mode(mode).parquet(f"{root}/{table}.parquet")
    return root


def test_district_without_quarterly_records_keeps_its_row(spark):
    docs = [_accounts(1, "D1", [5.0, 4.0, 3.0, 4.0, 5.0]), _accounts(2, "D2", [1.0], "{year}JJ00"), _accounts(3, "D3", [])]
    got = {r.area_code: tuple(r)[1:] for r in feeds.district_gdp_downturns(spark, _write(spark, docs, DOCS, "feed_docs")).collect()}
    assert got == {"D1": ("2000q1", "2000q2", "2000q3", "2001q1"), "D2": (None,) * 4, "D3": (None,) * 4}


def test_sheet_without_recent_quarters_keeps_its_row(spark):
    line = ',,,,{},"1,0","{}",'
    lines = [("a", "X", 9 + i, line.format(f"200{i // 4}q{i % 4 + 1}", v)) for i, v in enumerate([5, 4, 3, 4, 5])]
    lines += [("b", "Y", 9, line.format("1999q4", 7))]
    root = _write(spark, lines, "sheet_id string, area_code string, row_no int, line string", "gdp_sheet_lines")
    got = {r.sheet_id: tuple(r)[1:] for r in gdp.gdp_downturn_summary(spark, root).collect()}
    assert got == {"a": ("X", "2000q1", "2000q2", "2000q3", "2001q1"), "b": ("Y", None, None, None, None)}


def test_constant_measures_have_no_density_and_no_correlation(spark, monkeypatch):
    varied, *constant = panel.PANEL_MEASURES
    rows = [("D1", float(i), *[0.1] * len(constant)) for i in range(4)]
    table = spark.createDataFrame(rows, ["area_code", varied, *constant])
    monkeypatch.setattr(panel, "build_indicator_panel", lambda *_: table)
    density = panel.panel_kernel_density(spark, "").toPandas()
    assert density[density.measure == varied].density.notna().all()
    assert density[density.measure != varied].density.isna().all()
    pairs = panel.panel_pairwise_correlation(spark, "").toPandas()
    assert pairs.r.isna().all() and (pairs.n == 4).all()


def test_snapshot_report_names_the_documents_it_holds(spark):
    root = _write(spark, [_accounts(1, "D1", [1.0, 2.0]), _accounts(2, "D2", [])], DOCS, "feed_docs")
    held = lambda **how: {(r.area_code, r.doc_id, r.n_records) for r in snapshots.feed_snapshot_refresh(spark, root, **how).collect()}
    assert held() == {("D1", 1, 2), ("D2", 2, 0)}
    _write(spark, [_accounts(3, "D1", [1.0])], DOCS, "feed_docs", root, "append")
    assert held() == {("D1", 1, 2), ("D2", 2, 0)}
    assert held(refresh=True) == held() == {("D1", 3, 1), ("D2", 2, 0)}


def test_stream_reads_a_table_of_part_files_and_resumes(spark):
    root = _write(spark, [_accounts(1, "D1", [1.0]), _accounts(2, "D2", [])], DOCS, "feed_docs")
    landed = lambda: sorted(r.doc_id for r in feed_docs_stream_landing(spark, root).collect())
    assert landed() == landed() == [1, 2]
    _write(spark, [_accounts(2, "D2", []), _accounts(3, "D1", [1.0])], DOCS, "feed_docs", root, "append")
    assert landed() == [1, 2, 3]


def test_stream_reads_a_table_of_one_file(spark, sf0001):
    ids = {r.doc_id for r in spark.read.parquet(f"{sf0001}/feed_docs.parquet").select("doc_id").collect()}
    assert sorted(r.doc_id for r in feed_docs_stream_landing(spark, sf0001).collect()) == sorted(ids)
