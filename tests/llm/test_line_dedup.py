"""Frequent lines against direct counting in memory, on a small corpus made up for the test."""

import numpy as np
import pytest

from tidewater.llm.line_dedup import LineRuns, drop_frequent_lines, frequent_line_report
from tidewater.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def kept_lines(texts, characters, documents):
    lines = [(t or "").split("\n") for _, t in texts]
    keys = [[x.strip(BLANKS).translate(LOWER) for x in doc] for doc in lines]
    holders = {}
    for (doc_id, _), doc in zip(texts, keys):
        for key in set(doc):
            holders.setdefault(key, []).append(doc_id)
    out = []
    for (doc_id, _), doc, found in zip(texts, lines, keys):
        stays = []
        for line, key in zip(doc, found):
            ids = [x for x in holders[key] if x is not None]
            if len(key) < characters or len(holders[key]) < documents or doc_id == max(ids, default=None):
                stays.append(line)
        out.append((doc_id, len(doc), len(doc) - len(stays), "\n".join(stays)))
    return sorted(out, key=repr)


def corpus():
    rng = np.random.default_rng(4)
    common = ["All rights reserved by the Harbour Office", "Élan Über ALLES: gezeiten", "short", " padded line of the footer\t", ""]
    texts = []
    for i in range(60):
        lines = [f"own line {i} {j} of this document" for j in range(int(rng.integers(1, 6)))]
        for line in common:
            if rng.random() < 0.4:
                lines.insert(int(rng.integers(0, len(lines) + 1)), rng.choice([line, line.upper() if line.isascii() else line, line + "\r"]))
        texts.append((i * 7 - 50, "\n".join(lines)))
    texts += [(900, None), (901, ""), (902, "\n\n"), (903, f"{common[0]}\n" * 4), (904, "line of a very long text that repeats itself\n" * 5000)]
    texts += [(None, common[0]), (None, common[0]), (None, "x" * 30), texts[3], texts[3], (4, texts[5][1])]
    return texts + [(None, "only documents without a name hold this line")] * 5


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in corpus()], "doc_id long, text string, spans string, key int").repartition(5)


@pytest.mark.parametrize("batches", [1, 3, 10])
def test_lines_match_direct_counting(frame, batches):
    got = drop_frequent_lines(frame, 20, 5, batches).collect()
    assert sorted(map(tuple, got), key=repr) == kept_lines(corpus(), 20, 5)


def test_runs_take_batches_in_any_order_and_are_merged(spark, frame):
    runs = LineRuns(spark, 20, 5)
    for part in frame.randomSplit([1.0] * 5, seed=3):
        runs.add(part)
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    whole = LineRuns(spark, 20, 5)
    whole.add(frame)
    assert set(runs.frequent().collect()) == set(whole.frequent().collect())


def test_known_lines_are_not_counted_again(spark):
    line = "a line that every document of the corpus holds"
    docs = spark.createDataFrame([(i, line) for i in range(20)], "doc_id long, text string")
    runs = LineRuns(spark, full=3)
    runs.add(docs.where("doc_id >= 10"))
    runs.add(docs.where("doc_id < 10"))
    assert [run.count() for run in runs.runs()] == [1, 0]


def test_empty_table(frame):
    assert drop_frequent_lines(frame.limit(0)).count() == 0


def test_report_on_landed_documents(spark, sf0001):
    import hashlib

    texts = [tuple(r) for r in read_table(spark, sf0001, "documents").select("doc_id", "text").collect()]
    want = {(d, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for d, n, gone, kept in kept_lines(texts, 40, 5)}
    assert set(map(tuple, frequent_line_report(spark, sf0001).collect())) == want
