import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators.reshape import quarter_labels
from tidewater.operators.sequence import all_downturns
from tidewater.plans import gdp, housing, recessions


def downturns(values, labels):
    """All downturns of a series, found by walking along it."""
    n, known, found, begin = len(values), lambda *i: all(values[x] is not None for x in i), [], 0
    while True:
        start = next((i for i in range(begin, n - 2) if known(i, i + 1, i + 2) and values[i] > values[i + 1] > values[i + 2]), None)
        if start is None:
            return found
        end = next((i for i in range(max(start + 1, 2), n) if known(i, i - 1, i - 2) and values[i] > values[i - 1] > values[i - 2]), None)
        if end is None:
            return found + [(labels[start], None, None, labels[-1], None)]
        low = min((values[i], i) for i in range(start, end + 1) if values[i] is not None)
        found.append((labels[start], labels[low[1]], labels[end], labels[end], 1 - low[0] / values[start] if values[start] else None))
        begin = end


def test_all_downturns_equal_a_walk(spark):
    rng = random.Random(3)
    series = [[rng.choice([None, 0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0]) for _ in range(rng.randint(0, 40))] for _ in range(150)]
    series += [[3.0, 2.0, 1.0], [3.0, 2.0, 1.0, 2.0, 3.0, 2.0, 1.0], []]
    rows = [(i, v, [f"t{j:02d}" for j in range(len(v))]) for i, v in enumerate(series)]
    df = spark.createDataFrame(rows, "id int, v array<double>, q array<string>")
    got = {r.id: [tuple(x) for x in r.found] for r in df.select("id", all_downturns(F.col("v"), F.col("q")).alias("found")).collect()}
    assert got == {i: downturns(v, q) for i, v, q in rows}
    assert sum(len(x) > 1 for x in got.values()) > 10


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recessions_equal_a_walk_through_each_series(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    labels = quarter_labels("2000q1", "2016q3")
    prices = {r.state: downturns(r.prices, labels) for r in housing.state_price_series(spark, root).collect()}
    sheets = {}
    for r in gdp.gdp_quarters(spark, root).orderBy("sheet_id", "year", "quarter_of_year").collect():
        sheets.setdefault((r.sheet_id, r.area_code), []).append((r.gdp_chained, r.quarter))
    want = []
    for (sheet, area), rows in sheets.items():
        for start, bottom, end, last, drop in downturns(*map(list, zip(*rows))) if area in prices else ():
            price = next((p for p in prices[area] if p[0] <= last and p[3] >= start), None)
            lead = labels.index(start) - labels.index(price[0]) if price else None
            want.append((sheet, area, start, bottom, end, drop, price and price[0], price and price[4], lead))
    got = sorted(map(tuple, recessions.recession_price_impact(spark, root).collect()), key=repr)
    assert got == sorted(want, key=repr) and got
