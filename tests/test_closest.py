import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tidewater.operators import closest
from tidewater.plans import housing, town_matches
from tidewater.plans.towns import town_pairs


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest_name(name, names):
    return min(((edits(name, n), n.encode(), n) for n in names), default=(None, None, None))[::2]


def test_closest_value_equals_all_pairs(spark):
    rng = random.Random(5)
    price = lambda: rng.choice([rng.randint(0, 3_000), rng.randint(0, 300) / 3, 77.0])
    wanted = [(rng.choice("abz"), float(price())) for _ in range(200)]
    known = [(rng.choice("abc"), float(price()), i, i / 7) for i in range(300)]
    got = closest.closest_value(
        spark.createDataFrame(wanted, "k string, v double"), spark.createDataFrame(known, "k string, v double, id long, extra double"), "k", "v", "id", 50.0
    )
    cents = lambda x: Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    want = {}
    for k, v in wanted:
        near = [(cents(abs(v - w)), i, e) for key, w, i, e in known if key == k]
        if near:
            want[k, v] = min(near)[1:]
    assert {(r.k, r.v): tuple(r.closest) for r in got.collect()} == want


@pytest.mark.parametrize("tile", [3, 10_000])
def test_closest_text_equals_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(closest, "KNOWN_TILE", tile)
    monkeypatch.setattr(closest, "WANTED_TILE", tile)
    rng = random.Random(6)
    text = lambda: "".join(rng.choice("abåÅ𝔸") for _ in range(rng.randint(0, 6)))
    wanted = {(rng.choice("xyz"), text()) for _ in range(40)}
    known = {(rng.choice("xy"), text()) for _ in range(60)} | {("x", "long" * 100)}
    frame = lambda rows: spark.createDataFrame(sorted(rows), "k string, t string")
    got = {(r.k, r.t): (r.edits, r.closest) for r in closest.closest_text(frame(wanted), frame(known), "k", "t").collect()}
    assert got == {(k, t): nearest_name(t, [n for key, n in known if key == k]) for k, t in wanted if k != "z"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unmatched_towns_equal_all_pairs(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    names = {}
    for r in housing.state_name_mapping(spark, root).where("state_name is not null").collect():
        names.setdefault(r.state_name, set()).add(r.region_name)
    want = set()
    for r in town_pairs(spark, root).collect():
        if r.region_name not in names.get(r.state, ()):
            n, name = nearest_name(r.region_name.split("[")[0].strip(" "), names.get(r.state, ()))
            want.add((r.state, r.region_name, name, n))
    got = [tuple(r) for r in town_matches.unmatched_university_towns(spark, root).collect()]
    assert len(got) == len(want) > 0 and set(got) == want
