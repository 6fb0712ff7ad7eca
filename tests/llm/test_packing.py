"""Packing: every token has one place, sequences have no gaps, and few are used."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lightmaps.llm import packing


@pytest.mark.parametrize("group", [200_000, 3])
def test_packed_pieces_round_trip(spark, odd_documents, monkeypatch, group):
    monkeypatch.setattr(packing, "NUMBERED", group)
    rnd = random.Random(2)
    texts = [" ".join(rnd.choice(["the", "Wörter", "x1", "...", "\n\n"]) for _ in range(rnd.choice([3, 20, 50, 200]))) for _ in range(60)]
    docs = odd_documents.select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate([*texts, "a <|endoftext|> b"])], "doc_id long, text string"))
    size = 64
    rows = packing.packed(docs, size=size).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in docs.collect():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(by_doc.pop(doc_id), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert all(r.length == size for r in pieces[1:]) and sum(r.length for r in pieces) == len(ids)
        for r in pieces:
            part = np.array(ids[r.start : r.start + r.length], "<u4")
            assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
    assert not by_doc
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    assert len(by_sequence) <= 1.05 * sum(r.length for r in rows) / size + 1


def plain_best_fit(lengths, size):
    free = []
    for length in sorted(lengths, reverse=True):
        fits = [k for k, f in enumerate(free) if f >= length]
        if fits:
            free[min(fits, key=free.__getitem__)] -= length
        else:
            free.append(size - length)
    return len(free)


def test_plan_equals_best_fit_over_pieces():
    rnd = random.Random(4)
    for size in (10, 37, 100):
        for _ in range(30):
            lengths = [rnd.randint(1, size) for _ in range(rnd.randrange(1, 200))]
            counts = {k: lengths.count(k) for k in set(lengths)}
            assert packing.Plan(counts, size).sequences == plain_best_fit(lengths, size)


def test_empty_table(odd_documents):
    assert packing.packed(odd_documents.limit(0)).count() == 0


def test_a_long_run_of_spaces():
    tokenizer = packing.ByteTokenizer(os.environ["TOKENIZER_DIR"])
    assert len(tokenizer.ids(" " * 2_000_000 + "a")) > 1000
