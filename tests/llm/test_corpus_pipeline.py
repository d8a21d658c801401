"""All stages in a row, on a made-up corpus with one planted case for each."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus():
    rng = np.random.default_rng(11)
    vocabulary = ["".join(rng.choice(list("aeioulmnrst"), rng.integers(3, 9))) for _ in range(3_000)]
    prose = lambda n: " ".join(rng.choice(vocabulary, n)).capitalize() + "."
    junk = lambda n: " ".join(["$$ CLICK || HERE !!! ##"] * n)
    good = {i: "\n".join(prose(20) for _ in range(6)) for i in range(100)}
    bad = {i: "\n".join(junk(5) for _ in range(6)) for i in range(100, 160)}
    item, passage = prose(25), prose(60)
    good[200] = good[3].replace("\n", " \n ")  # equal words
    good[201] = good[4] + " one more"  # a near copy
    good[202], good[203] = (f"{prose(70)}\n{passage}\n{prose(70)}" for _ in range(2))
    good[204] = f"{prose(80)}\n{item}\n{prose(80)}"
    return good, bad, item, passage


@pytest.fixture(scope="module")
def landed(spark, corpus, tmp_path_factory):
    good, bad, item, _ = corpus
    root = str(tmp_path_factory.mktemp("landed"))
    rows = [(i, t, "en", "web" if i % 3 else "books", len(t)) for i, t in (good | bad).items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i in good)) for i in (good | bad)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("item-1", item)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_every_stage_takes_effect(spark, corpus, landed):
    good, bad, _, passage = corpus
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, landed).collect()}
    assert not kept.keys() & bad.keys()  # junk
    assert kept.keys() == good.keys() - {200, 201, 204}  # copies go, the originals stay; benchmark text goes
    assert all(passage[5:60] not in kept[i].text for i in (202, 203))
    assert all(kept[i].text == good[i] for i in range(100))
    assert all(r.n_chars == len(r.text) and r.mix_weight > 0 for r in kept.values())


def test_empty_table(spark, landed):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, landed)
        assert docs.count() == 0
