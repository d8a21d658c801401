"""Distances between sources and their distinguishing terms against direct counting, on documents made up for the test."""

import re
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import source_divergence as module
from tidewater.llm.source_divergence import divergence_report, source_divergence
from tidewater.sources.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def direct(rows, least):
    """(lang, source, other): distance, and (lang, source, term): excess."""
    rows = [tuple(x or "" for x in row) for row in rows]
    pairs, terms = {}, {}
    for lang in {r[0] for r in rows}:
        documents, counts = Counter(), {s: Counter() for own, s, _ in rows if own == lang}
        for own, source, text in rows:
            if own == lang:
                found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
                documents.update(set(found))
                counts[source].update(found)
        kept = [t for t, n in documents.items() if n >= least]
        level = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept}
        levels, whole = {s: level(c) for s, c in counts.items()}, level(sum(counts.values(), Counter()))
        for a in levels:
            pairs |= {(lang, a, b): sum(abs(levels[a][t] - levels[b][t]) for t in kept) for b in levels if b != a}
            terms |= {(lang, a, t): levels[a][t] - whole[t] for t in kept if counts[a][t] and levels[a][t] > whole[t]}
    return pairs, terms


def made_up():
    rng = np.random.default_rng(9)
    words = ["Tide", "tide", "Ebbe", "Übersee", "übersee", "quay", "don't", "x1y", "a", "ß", *(f"{a}{b}" for a in "klmn" for b in "opqrs")]
    rows = []
    for i in range(160):
        source = rng.choice(["harbour", "office", "Ärger", None, "s1", "s2", "s3"])
        own = words[: 20 if source == "office" else None]
        rows.append((rng.choice(["en", "de", None]), source, " ".join(rng.choice(own, int(rng.integers(0, 15))))))
    rows += [("en", "empty", None), ("en", "digits", "1 2 3"), ("fr", "few", "rare words"), ("fr", "one", "rare")]
    return rows + [("en", "copies", "tide again and again")] * 40 + [("en", s, "tide again and again") for s in ("harbour", "office")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "clash") for r in made_up()], "lang string, source string, text string, term string").repartition(4)


@pytest.mark.parametrize("sources, terms, together", [(64, 20_000, 500_000), (2, 5, 10)])
def test_divergence_matches_direct_counting(docs, monkeypatch, sources, terms, together):
    for name, value in {"TILE_SOURCES": sources, "TILE_TERMS": terms, "TERMS_TOGETHER": together}.items():
        monkeypatch.setattr(module, name, value)
    found = source_divergence(docs, 6)
    pairs, distinctive = direct(made_up(), 6)
    rows = found.pairs.collect()
    assert len(rows) == len(pairs) and {tuple(r)[:3]: r.distance for r in rows} == pairs
    assert {tuple(r)[:3]: r.excess for r in found.terms.collect()} == distinctive


def test_large_counts_stay_exact(spark):
    row = spark.createDataFrame([(10**15 + 7, 3 * 10**15 + 1, 10**6)], "n long, total long, terms long")
    got = row.select(module._frequency(row["n"], "total", "terms")).first()[0]
    assert got == 1 + 10**9 * (10**15 + 12) // (3 * 10**15 + 1 + 5 * 10**6)


def test_empty_table(docs):
    found = source_divergence(docs.limit(0))
    assert found.pairs.count() == found.terms.count() == 0


def test_report_on_landed_documents(spark, sf001):
    rows = [tuple(r) for r in read_table(spark, sf001, "documents").select("lang", "source", "text").collect()]
    want = []
    for part, values in zip(("pair", "term"), direct(rows, 30)):
        groups = {}
        for (lang, source, item), value in values.items():
            groups.setdefault((lang, source), []).append((-value, item.encode(), item))
        for (lang, source), found in groups.items():
            ranked = sorted(found)[: None if part == "pair" else 50]
            want += [(lang, source, part, item, -value, i) for i, (value, _, item) in enumerate(ranked, 1)]
    assert sorted(map(tuple, divergence_report(spark, sf001).collect())) == sorted(want)
