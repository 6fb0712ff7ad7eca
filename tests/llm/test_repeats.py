"""Removal of repeated strings against a dictionary of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from lightmaps.llm import repeats


def brute(texts: list[bytes]) -> list[tuple[int, int, bytes]]:
    size = repeats.LENGTH
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                gone[i + 1 : i + 1 + size] = True
        runs = int((gone[1:] & ~gone[:-1]).sum())
        out.append((int(gone.sum()), runs, bytes(b for b, g in zip(t, gone[1:]) if not g)))
    return out


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n))
    passage, line = words(90), words(38)[:199]
    texts = [None, "", "short", "x" * 900, "ab" * 300 + words(5), " " * 199, words(400), passage, passage]
    for _ in range(40):
        cut = rng.randint(0, 60)
        texts.append(words(rng.randint(0, 40)) + " " + passage[cut : cut + rng.randint(150, 400)] + " " + words(rng.randint(0, 30)))
        texts.append(words(9) + line + words(9))
    return texts + [texts[6][:1500] + "!" + texts[6][700:]]


@pytest.mark.parametrize("group", [repeats.GROUP, 10])
def test_equals_all_windows_compared(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    texts = made_up_texts()
    rows = [(k if k % 7 else None, t, "other") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string").repartition(3)
    got = sorted((r.doc_id or -1, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs).collect())
    raw = [(t or "").encode() for t in texts]
    want = sorted((i or -1, len(t), *b) for (i, _, _), t, b in zip(rows, raw, brute(raw)))
    assert got == want


def test_long_texts_are_scanned_in_overlapping_parts(spark, monkeypatch):
    rng = random.Random(7)
    text = "".join(rng.choices("abcdefgh ", k=2 * repeats.SCAN + 999))
    docs = spark.createDataFrame([(1, text), (2, "?" + text[100:]), (3, text[repeats.SCAN - 500 : repeats.SCAN + 500])], "doc_id int, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()}
    assert got == {1: (len(text) - 100, 1, text[:100].encode()), 2: (len(text) - 100, 1, b"?"), 3: (1000, 1, b"")}


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_report_digests_what_is_left(spark, tmp_path):
    spark.createDataFrame([(1, "a" * 250), (2, "b")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in repeats.repeats_report(spark, str(tmp_path)).collect()}
    assert got == {1: (250, 250, 1, hashlib.sha256(b"").hexdigest()), 2: (1, 0, 0, hashlib.sha256(b"b").hexdigest())}
