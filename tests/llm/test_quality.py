"""Held-out accuracy of document quality, exact marginals, and odd texts."""

from __future__ import annotations

from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from lightmaps.llm import quality
from lightmaps.llm.quality import FEATURES, LineField, document_quality, good_documents, learn, score_quality


def test_held_out_accuracy(spark, medium):
    truth = spark.read.parquet(f"{medium}/labels.parquet")
    rows = document_quality(spark, medium).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 50 and sum(r.predicted == r.quality for r in rows) > 0.95 * len(rows)


def test_marginals_equal_a_sum_over_all_labellings():
    rnd = np.random.default_rng(0)
    field = LineField()
    field.weights, field.moves = rnd.normal(size=3 * FEATURES + 1), rnd.normal(size=(2, 2))
    counts = np.array([3, 0, 1, 5])
    features = rnd.normal(size=(9, FEATURES))
    scores, at, expected = field.inputs(features, counts) @ field.weights, 0, []
    for n in counts:
        weight, good = 0.0, np.zeros(n)
        for labels in product((0, 1), repeat=int(n)):
            w = np.exp(sum(scores[at + t] * y for t, y in enumerate(labels)) + sum(field.moves[a, b] for a, b in zip(labels, labels[1:])))
            weight, good = weight + w, good + w * np.array(labels)
        expected += list(good / weight)
        at += n
    np.testing.assert_allclose(field.good(features, counts), expected)


def test_odd_texts(spark, odd_documents):
    labels = spark.createDataFrame([(i, i % 2 if i else None) for i in range(10)], "doc_id long, quality int")
    field = learn(odd_documents, labels)
    scores = {r.doc_id: r.score for r in score_quality(odd_documents, field).collect()}
    assert len(scores) == 10 and scores[0] == scores[1] == scores[2] == 0 and all(0 <= s <= 1 for s in scores.values())
    kept = good_documents(odd_documents, field)
    assert kept.columns == odd_documents.columns and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.3}
    unlearned = learn(odd_documents.limit(0), labels)
    assert {r.score for r in score_quality(odd_documents, unlearned).collect()} == {0.0, 0.5}


def test_long_labelled_texts_teach_with_some_lines(spark):
    docs = spark.createDataFrame([(1, "A good line of text.\n" * 100_000), (2, "x 1\n" * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, learn(docs, labels)).collect()}
    assert scores[1] > 0.9 and scores[2] < 0.1


def test_a_batch_is_scored_some_texts_at_a_time(monkeypatch):
    texts = pa.array(["one line\nand another", None, "", "THIRD!! 123\n\nmore words here", "x"] * 5)
    field = quality.LineField()
    field.weights[:] = np.linspace(-1, 1, len(field.weights))
    whole = quality._scores(texts, field)
    lines, sizes = quality.line_features, []
    monkeypatch.setattr(quality, "TEXTS_AT_ONCE", 4)
    monkeypatch.setattr(quality, "line_features", lambda part: sizes.append(len(part)) or lines(part))
    assert np.allclose(quality._scores(texts, field), whole, atol=1e-12) and len(whole) == 25
    assert max(sizes) == 4 and sum(sizes) == 25


def test_good_documents_leave_a_large_batch_in_parts(monkeypatch):
    monkeypatch.setattr(quality, "TEXTS_AT_ONCE", 4)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(25)), "text": ["one line\nand another", None, "", "THIRD!! 123", "x"] * 5})
    docs = SimpleNamespace(columns=batch.schema.names, schema=None, mapInArrow=lambda scan, schema: list(scan([batch])))
    parts = good_documents(docs, LineField())
    assert max(p.num_rows for p in parts) <= 4
    kept = batch.filter(pa.array(quality._scores(batch.column(1), LineField()) >= quality.THRESHOLD))
    assert pa.Table.from_batches(parts).to_pylist() == kept.to_pylist() and kept.num_rows == 15
