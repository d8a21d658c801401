"""Revisions, coverage, recovery and estimates against plain Python over the landed tables."""

import json

import numpy as np
import pytest

from tidewater.plans.crime import FEATURES, TARGET, crime_rate_estimates
from tidewater.plans.feeds import feed_figure_revisions
from tidewater.plans.housing import housing_quarterly_means, national_downturn, university_town_membership, university_town_recovery
from tidewater.plans.panel import build_indicator_panel, panel_inputs, panel_source_coverage
from tidewater.sources.feeds import FEED_MEASURES
from tidewater.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_revisions(spark, root):
    docs = {r.doc_id: r for r in read_table(spark, root, "feed_docs").collect()}
    chains = {}
    for r in sorted(docs.values(), key=lambda r: (r.fetched_at, r.doc_id)):
        records = json.loads(r.body)["value"] if r.body else None
        if records:
            chains.setdefault((r.feed, r.area_code), []).append((r.doc_id, {x.get("Perioden"): x for x in records}))
    want = {}
    for (feed, area), fetched in chains.items():
        for (before, old), (after, new) in zip(fetched, fetched[1:]):
            for period in old.keys() | new.keys():
                for measure in FEED_MEASURES[feed][0]:
                    a, b = (side.get(period, {}).get(measure) for side in (old, new))
                    if a != b:
                        want[after, period, measure] = (feed, area, before, a, b)
    got = feed_figure_revisions(spark, root).collect()
    assert len(got) == len(want) > 0
    assert {(r.doc_id, r.period, r.measure): (r.feed, r.area_code, r.previous_doc_id, r.old_value, r.new_value) for r in got} == want
    assert all(r.change == (None if None in (r.old_value, r.new_value) else r.new_value - r.old_value) for r in got)


def test_coverage(spark, root):
    got = {(r.area_code, r.year): r for r in panel_source_coverage(spark, root).collect()}
    panel = {tuple(r) for r in build_indicator_panel(spark, root).select("area_code", "year").collect()}
    assert {key for key, r in got.items() if r.in_indicator_panel} == panel
    for name, part in panel_inputs(spark, root).items():
        assert {key for key, r in got.items() if r[f"has_{name}"]} == {tuple(r) for r in part.select("area_code", "year").where("year is not null").collect()}


def test_recovery(spark, root):
    start, bottom = national_downturn(spark, root)
    towns = {r.region_id: r.is_university_town for r in university_town_membership(spark, root).collect()}
    means = housing_quarterly_means(spark, root).toPandas().drop_duplicates("region_id").set_index("region_id")
    quarters = [c for c in means.columns if c[:1] == "2"]
    for row in university_town_recovery(spark, root).collect():
        took, n = [], 0
        for region, values in means[quarters].iterrows():
            if towns[region] == row.is_university_town and not np.isnan(values[start]):
                n += 1
                later = [i for i in range(quarters.index(bottom) + 1, len(quarters)) if values.iloc[i] >= values[start]]
                took += [later[0] - quarters.index(start)] if later else []
        assert (row.n_regions, row.n_recovered) == (n, len(took))
        assert row.recovered_share == pytest.approx(len(took) / n) and row.mean_quarters == pytest.approx(np.mean(took))


def test_estimates(spark, root):
    rows = read_table(spark, root, "community_stats").dropDuplicates(["community_id"]).toPandas()
    known = rows.dropna(subset=[TARGET, *FEATURES])
    low, high = known[FEATURES].min(), known[FEATURES].max()
    x, y = ((known[FEATURES] - low) / (high - low)).to_numpy(), known[TARGET].to_numpy()
    xc = x - x.mean(axis=0)
    w = np.linalg.solve(xc.T @ xc + 20 * np.eye(len(FEATURES)), xc.T @ (y - y.mean()))
    silent = rows[rows[TARGET].isna()].set_index("community_id")
    want = ((silent[FEATURES] - low) / (high - low) - x.mean(axis=0)) @ w + y.mean()
    got = crime_rate_estimates(spark, root).toPandas().set_index("community_id")
    assert sorted(got.index) == sorted(want.index) and len(got)
    assert np.allclose(got["estimated_rate"].astype(float).sort_index(), want.sort_index(), equal_nan=True)
