"""Held-out accuracy of the language prediction, and its answers for odd texts."""

from __future__ import annotations

from lightmaps.llm import language
from lightmaps.llm.language import document_languages, learn, predict_language


def test_held_out_accuracy(spark, medium):
    truth = spark.read.parquet(f"{medium}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    rows = document_languages(spark, medium).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)


def test_odd_texts(spark, odd_documents):
    rows = predict_language(odd_documents, learn(odd_documents)).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert [r.lang_pred for r in sorted(rows, key=lambda r: r.doc_id)[:7]] == ["und", "und", "und", "en", "en", "und", "en"]
    assert learn(odd_documents.limit(0)) is None
    assert {r.lang_pred for r in predict_language(odd_documents, None).collect()} == {"und"}


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_TEXTS", 60)
    rows = [(i, f"some plain words number {i}", "en") for i in range(3000)] + [(3000 + i, f"μερικές λέξεις {i}", "el") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = learn(docs)
    assert network.languages == ["el", "en"]
    assert {r.lang_pred for r in predict_language(docs.where("lang = 'el'"), network).collect()} == {"el"}
