"""Repeated passages and byte strings against direct counting in memory, on small made-up corpora."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import repeated_strings
from tidewater.llm import repeats
from tidewater.llm.substring_dedup import _word_items, remove_repeated_passages, repeated_passage_report
from tidewater.llm.suffix_dedup import cut_repeated_strings, remove_repeated_strings, repeated_string_report


def passages(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in texts]
    counts = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(texts, words):
        gone = {j for i in range(len(w) - window + 1) if counts[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((doc_id, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def strings(texts, length):
    data = [(t or "").encode() for _, t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for (doc_id, _), d in zip(texts, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append((doc_id, int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(x for x, g in zip(d, gone) if not g)))
    return out


def corpus():
    rng = np.random.default_rng(5)
    say = lambda n: " ".join(rng.choice(["tide", "Mole", "Ebbe\u00fc", "quay", "sand,", "a", "b"], n))
    shared, long = say(60), say(4000)
    texts = [(i, say(80)) for i in range(30)]
    texts += [(100, f"{say(20)} {shared}\n{say(9)}"), (101, f"{shared}\t{say(30)}"), (102, f"x {shared} y {shared} z")]
    texts += [(103, long), (104, long[:9000] + " changed " + long[9000:]), (105, None), (106, ""), (107, "one"), (108, "a " * 300)]
    return texts + [texts[3], (None, say(50)), (None, texts[4][1]), (3, say(40))]


@pytest.fixture(scope="module")
def frame(spark):
    rows = [(i, t, "clash", 7) for i, t in corpus()]
    return spark.createDataFrame(rows, "doc_id long, text string, anchor string, spans int").repartition(5)


def test_passages_match_direct_counting(frame):
    got = remove_repeated_passages(frame, window=14).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(passages(corpus(), 14), key=repr)


def test_strings_match_direct_counting(frame):
    got = remove_repeated_strings(frame, length=90).collect()
    assert sorted(((r.doc_id, len(r.removed or ()), bytes(r.kept)) for r in got), key=repr) == sorted(strings(corpus(), 90), key=repr)


def test_cut_texts_keep_other_columns(frame):
    clashing = frame.selectExpr("*", "'a' as removed", "2 as kept", "'r' as repeats_", "doc_id as _id", "'k' as _key")
    got = sorted(map(tuple, cut_repeated_strings(clashing, length=90).collect()), key=repr)
    kept = [(i, None if t is None else left.decode("utf-8", "ignore"), "clash", 7, "a", 2, "r", i, "k") for (i, t), (_, _, left) in zip(corpus(), strings(corpus(), 90))]
    assert got == sorted(kept, key=repr)


def test_common_anchors_match_direct_counting(frame, monkeypatch):
    monkeypatch.setattr(repeats, "MANY_PLACES", 20)
    test_passages_match_direct_counting(frame)
    test_strings_match_direct_counting(frame)


def test_common_anchors_are_dealt_to_many_groups(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MANY_PLACES", 20, raising=False)
    footer, largest = " ".join(f"footer{i}" for i in range(20)), []
    docs = spark.createDataFrame([(i, " ".join(f"{i}w{j}" for j in range(20)) + f" {footer} end{i}" * 2) for i in range(400)], "doc_id long, text string")

    def exchange(runs):
        sizes = runs.groupBy("anchor").agg(F.sum(F.octet_length("body")).alias("n")).agg(F.max("n"), F.sum("n")).first()
        largest.append(sizes[0] / sizes[1])
        return runs.repartition("anchor").sortWithinPartitions("anchor")

    unpack = lambda bodies: np.frombuffer(b"".join(x.as_buffer() for x in bodies), np.uint64)
    repeats.repeated_spans(docs, repeats.Windows(30, 12, _word_items), lambda block, hashes, a, b: hashes.tobytes(), unpack, exchange)
    assert 0 < largest[0] < 0.1


def test_empty_table(frame):
    assert remove_repeated_passages(frame.limit(0)).count() == 0
    assert remove_repeated_strings(frame.limit(0)).count() == 0


def test_reports_on_landed_documents(spark, sf0001):
    import pyarrow.parquet as pq

    table = pq.read_table(f"{sf0001}/documents.parquet").to_pydict()
    texts = list(zip(table["doc_id"], table["text"]))
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = {(d, n, gone, sha(kept.encode())) for d, n, gone, kept in passages(texts, 35)}
    assert set(map(tuple, repeated_passage_report(spark, sf0001).collect())) == want
    got = {(r.doc_id, r.n_spans, r.kept_sha256) for r in repeated_string_report(spark, sf0001).collect()}
    assert got == {(d, n, sha(kept)) for d, n, kept in strings(texts, 400)}


def test_pipeline_cuts_a_repeated_passage_of_51_words(spark):
    rng = np.random.default_rng(8)
    say = lambda n: " ".join(rng.choice(["harbour", "the", "of", "gulls", "at", "slack", "water"], n))
    passage = say(51)
    assert len(passage) < 400
    own = [say(70), say(70)]
    docs = spark.createDataFrame([(i, f"{x} | {passage} | {x[::-1]}", 0) for i, x in enumerate(own)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r for r in repeated_strings(spark, docs, "").collect()}
    assert all(passage[:60] not in r.text and r.n_chars == len(r.text) for r in got.values())
    assert all(got[i].text.startswith(x) and got[i].text.endswith(x[::-1]) for i, x in enumerate(own))
