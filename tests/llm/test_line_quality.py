"""What the line classifier is fitted on, with documents made up for the test."""

from tidewater.llm import line_quality


def test_fitting_takes_whole_documents_within_a_budget(spark, monkeypatch):
    seen = []
    fit = line_quality.fit_field
    monkeypatch.setattr(line_quality, "fit_field", lambda texts, good: (seen.append(texts), fit(texts, good))[1])
    monkeypatch.setattr(line_quality, "SAMPLE_BYTES", 160_000)
    good, bad = "A plain sentence about the tide.\n", "$$$ WIN >>> 99999 !!! <<<\n"
    texts = {i: (good if i % 2 else bad) * (250 if i < 20 else 10) for i in range(60)}
    texts[1] = good * 900  # larger than a sixteenth of the budget
    texts[3] = good * 250 + bad * 50
    docs = spark.createDataFrame([*texts.items(), (5, texts[5]), (7, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in texts], "doc_id long, quality int")
    scores = {r.doc_id: r.quality_score for r in line_quality.score_quality(docs, labels).where("text is not null").collect()}
    assert 20 < len(seen[0]) and set(seen[0]) <= set(texts.values()) - {texts[1]}
    assert sum(map(len, seen[0])) <= 160_000
    assert all((scores[i] > 0.5) == (i % 2 == 1) for i in texts)
