"""Filtering, linking, scoring, archives, search and mixing against direct calculations on small made-up tables."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm.decontamination import find_benchmark_text
from tidewater.llm.jaccard_join import drop_near_duplicates, link_documents
from tidewater.llm.language_model import score_texts
from tidewater.llm.licences import find_licences
from tidewater.llm.line_quality import keep_good, score_quality
from tidewater.llm.mixing import mix_sources, source_weights
from tidewater.llm.top_k_search import top_k
from tidewater.llm.warc import assemble_captures, read_records, write_archives
from tidewater.session import fresh_path

RNG = np.random.default_rng(11)
SAY = lambda n: " ".join(RNG.choice([f"word{i}" for i in range(400)], n))


def variants(text, n):
    words = text.split()
    for i in range(n):
        changed = list(words)
        changed[(7 * i) % len(words)] = f"other{i}"
        yield " ".join(changed)


@pytest.fixture(scope="module")
def texts():
    base = SAY(60)
    rows = [base, *variants(base, 12), *(SAY(int(n)) for n in RNG.integers(1, 90, 40)), "a b", "A b", "", None, base, SAY(3000)]
    return [*enumerate(rows), (None, base), (None, None), (3, rows[3])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{k % 3}" if k % 7 else None, "clash") for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string").repartition(4)


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_links_match_all_pairs(docs, texts):
    sets = [shingles(t, 4) for _, t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    name = lambda i: min((d for (d, _), g in zip(texts, group) if g == group[i] and d is not None), default=None)
    want = sorted(((d, len(sets[i]), name(i)) for i, (d, _) in enumerate(texts)), key=repr)
    got = link_documents(docs, 4, 85).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=repr) == want
    assert drop_near_duplicates(docs, 4, 85).where("text is not null and text <> ''").count() == len({g for g, s in zip(group, sets) if s})


def test_benchmark_words_are_found(spark, docs, texts):
    long = dict(texts)[len(texts) - 4].split()
    items = [(1, " ".join(long[5:25]).upper()), (2, "a b"), (3, None), (4, ""), (5, " ".join(long[2990:3000]))]
    found = find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string"), words_per_pass=30)
    got = {(r.doc_id, r.text): r.leak for r in found.collect()}
    assert set(got) == set(texts)
    for (_, text), leak in got.items():
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        hit, names = set(), set()
        for item, wanted in items:
            w = re.findall(r"[a-z0-9]+", (wanted or "").lower())
            for a in range(max(1, len(w) - 9)) if w else ():
                for i in range(len(words)):
                    if words[i : i + len(w[a : a + 10])] == w[a : a + 10]:
                        hit |= set(range(i, i + len(w[a : a + 10])))
                        names.add(str(item))
        assert (leak.n_words, set(leak.hit), leak.items) == (len(words), hit, sorted(names))


def test_model_beats_frequencies_on_held_out_texts(spark):
    tongues = [[f"{c}{i}" for i in range(30)] for c in "xyz"]
    say = lambda k: " ".join(RNG.choice(tongues[k % 3], 120))
    rows = [(i, say(i)) for i in range(900)]
    frame = spark.createDataFrame([*rows, (None, None), (7, ""), (8, "unseen")], "doc_id long, text string").repartition(2)
    got = score_texts(frame.where("doc_id % 10 = 0 or doc_id is null or length(text) < 9"), frame.where("doc_id % 10 > 0 and length(text) > 9")).collect()
    long = [r for r in got if r.n_tokens > 2]
    assert len(got) == 93 and sum(r.score for r in long) > 0.9 * sum(r.base_score for r in long)
    counts = Counter(w for i, t in rows if i % 10 for w in [*t.split(), None])
    n = sum(counts.values())
    assert all(r.train_tokens == n for r in got)
    unseen = next(r for r in got if r.doc_id == 8)
    assert (unseen.n_tokens, unseen.n_known) == (2, 1)
    assert unseen.base_score == pytest.approx(np.log10((counts[None] + 1) / (n + len(counts) + 1)) - np.log10(n + len(counts) + 1))


def test_model_learns_from_every_short_text(spark):
    turns, noise = "ebb flood " * 25, lambda: " ".join(RNG.choice(["ebb", "flood"], 50))
    frame = spark.createDataFrame([(i, turns if i % 16 else noise()) for i in range(4000)], "doc_id long, text string").coalesce(1)
    row = score_texts(frame.where("doc_id = 1"), frame).first()
    assert row.score > 0.6 * row.base_score


def test_quality_is_learned_from_other_documents(spark):
    good = lambda: "\n".join(SAY(12).capitalize() + "." for _ in range(4))
    bad = lambda: "\n".join(SAY(6).upper().replace(" ", "!! ") for _ in range(4))
    rows = [(i, good() if i % 3 else bad()) for i in range(300)]
    frame = spark.createDataFrame([*rows, (None, None), (1000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (1000, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.quality_score for r in score_quality(frame, labels).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in range(300)) and 0 <= scores[None] <= 1
    assert keep_good(frame, labels).columns == frame.columns
    assert score_quality(frame, labels.limit(0)).where("quality_score between 0 and 1").count() == 302


def test_archives_round_trip(spark):
    page = "<p>\r\n\r\nWARC/1.1 é</p>" * 60
    pages = [(1, "http://a", page), (2, "http://b\n", page), (9, None, page), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", page), (9, None, page)]
    path = fresh_path(spark, "test-archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = assemble_captures(read_records(spark, path)).select(F.col("metadata.fields")["page-id"].alias("id"), "response.*").collect()
    assert sorted((r.id or "", r.type) for r in got) == sorted((str(i or ""), "revisit" if h == page and i != 9 else "response") for i, _, h in pages)
    assert all(r.payload.decode() == dict((str(i), h) for i, _, h in pages)[r.id] for r in got if r.type == "response" and r.payload)
    assert {r.payload_bytes for r in got} == {0, 5, len(page.encode())}


def test_top_k_matches_full_search(spark):
    vectors = np.floor(RNG.normal(0, 9, (700, 40)))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (None, [1.0] * 40)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = top_k(frame, frame.where("vec_id % 7 = 0"), 5, queries_per_pass=40).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    want = {(q, r + 1, int(i), scores[q, i]) for q in range(0, 700, 7) for r, i in enumerate(np.lexsort((np.arange(700), -scores[q]))[:5])}
    assert set(map(tuple, got)) == want
    assert top_k(frame, frame.limit(0), 5).count() == 0


def test_licences(spark):
    rows = [(1, "Intro\nReleased under the MIT licence.\nReleased under the MIT License!"), (2, "the MIT"), (3, None), (4, ""), (None, "licensed under cc by 4.0"), (5, "word " * 9000)]
    got = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.licence, round(r.dice, 2)) for r in got), key=repr) == [(1, "MIT", 1.0), (None, "CC-BY-4.0", 1.0)]


def test_licences_within_lines_and_by_version(spark):
    shared = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    clause = "3. Neither the name of the copyright holder nor the names of its\ncontributors may be used to endorse or promote products derived from this\nsoftware without specific prior written permission."
    # The copyright line is made up for this test.
    rows = [
        (1, "Copyright 2020 Example Inc. Released under the MIT License."),
        (2, f"{shared}\n\n{clause}"),
        (3, shared),
        (4, "This work is licensed under the GNU Lesser General Public License, version 2.1."),
        (5, "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright (C) 1989, 1991"),
        (6, "The code is released under the MIT License. The text is licensed under CC BY 4.0."),
    ]
    got = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in got} == {(1, "MIT"), (2, "BSD-3-Clause"), (3, "BSD-2-Clause"), (4, "LGPL-2.1"), (5, "GPL-2.0"), (6, "MIT"), (6, "CC-BY-4.0")}


def test_mixture_keeps_all_and_meets_weights(docs):
    mixed = mix_sources(docs, repeat_limit=3).toPandas()
    assert set(mixed.text.fillna("")) == {r.text or "" for r in docs.collect()}
    weights = source_weights(np.array([100.0, 10.0]), entropy=0.6)
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.6, abs=1e-6)
    weights = source_weights(np.array([100.0, 10.0]), repeat_limit=2)
    assert (weights / [100, 10])[1] / (weights / [100, 10])[0] == pytest.approx(2)
    assert mix_sources(docs.limit(0)).count() == 0
