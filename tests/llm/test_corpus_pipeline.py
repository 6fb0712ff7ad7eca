"""The stages together, on a small corpus with made-up personal data."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    truth = spark.read.parquet(f"{medium}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, medium).checkpoint()
        counts.append(docs.count())
        assert docs.columns == columns, name
        if len(counts) == 2:
            kept = {r.quality: r["count"] for r in docs.join(truth, "doc_id").groupBy("quality").count().collect()}
            assert kept[1] >= 0.99 * truth.where("quality = 1").count() and kept.get(0, 0) <= 0.1 * truth.where("quality = 0").count()
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, medium)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_no_documents(spark, write_tables, odd_documents):
    folder = write_tables(documents=odd_documents.limit(0), labels=spark.createDataFrame([], "doc_id long, quality int"),
                          benchmark=spark.createDataFrame([], "item_id long, text string"))
    assert corpus_pipeline.run(spark, folder).count() == 0
