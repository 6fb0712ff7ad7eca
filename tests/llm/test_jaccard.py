"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lightmaps.llm import jaccard
from lightmaps.llm.components import connected_components


def grams(text, size):
    ws = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(ws[i : i + size]) for i in range(max(1, len(ws) - size + 1))} if ws else set()


def brute_force(docs, size, percent):
    sets = {i: grams(t, size) for i, t in docs}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = {k: min(a, b) if g in (a, b) else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up(seed, sizes):
    """Texts of each size with copies that are changed a little more each time, so that links form chains."""
    rnd, docs = random.Random(seed), []
    for size in sizes:
        text = [f"w{rnd.randrange(10**6)}" for _ in range(size)]
        for _ in range(6):
            docs.append(" ".join(text))
            for _ in range(rnd.choice([0, 1, 1, 1 + size // 60])):
                kind, at = rnd.randrange(3), rnd.randrange(len(text))
                if kind == 0:
                    text[at] = f"x{rnd.randrange(10**6)}"
                elif kind == 1 and len(text) > 1:
                    del text[at]
                else:
                    text.append(f"y{rnd.randrange(10**6)}")
    rnd.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("size, percent, group", [(3, 90, 500), (5, 80, 500), (1, 80, 3), (1, 50, 4)])
def test_groups_equal_all_pairs(spark, odd_documents, monkeypatch, size, percent, group):
    monkeypatch.setattr(jaccard, "GROUP", group)
    monkeypatch.setattr(jaccard, "ANCHORS", 4)
    if group == 3:  # as where a table is too large to broadcast
        monkeypatch.setattr(jaccard, "bounded_broadcast", lambda df: df.hint("merge"))
    docs = made_up(7, [*range(1, 30), 60, 80, 100, 150, 300, 301])
    docs += [(1000 + r.doc_id, r.text) for r in odd_documents.collect()]
    out = jaccard.similar_groups(spark.createDataFrame(docs, "doc_id long, text string"), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == brute_force(docs, size, percent) and len(out) == len(docs)


@pytest.mark.parametrize("sample", [40, 10_000])
def test_near_copies_in_many_pieces(spark, monkeypatch, sample):
    """Two large families that share a passage, and chains that only reach them through other pieces."""
    monkeypatch.setattr(jaccard, "GROUP", 10)
    monkeypatch.setattr(jaccard, "SAMPLE_DOCUMENTS", sample)
    monkeypatch.setattr(jaccard, "FREQUENT", 5)
    rnd = random.Random(3)
    shared, docs = [f"s{k}" for k in range(60)], []
    for family in range(2):
        base = shared + [f"f{family}w{k}" for k in range(40)]
        for _ in range(60):
            text = list(base)
            for at in rnd.sample(range(100), rnd.choice([1, 2, 5, 9])):
                text[at] = f"x{rnd.randrange(10**6)}"
            docs.append(" ".join(text))
    rnd.shuffle(docs)
    docs = list(enumerate(docs))
    out = jaccard.similar_groups(spark.createDataFrame(docs, "doc_id long, text string"), 1, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == brute_force(docs, 1, 85)


def test_one_document_of_each_group_stays(spark, odd_documents):
    kept = jaccard.unique_documents(odd_documents.union(odded := odd_documents.withColumn("doc_id", odd_documents.doc_id + 100)))
    texts = [r.text for r in odded.collect()]
    expected = [i for i, t in enumerate(texts) if not grams(t, 5) or t not in texts[:i]]
    assert sorted(r.doc_id for r in kept.where("doc_id < 100").collect()) == expected
    assert kept.columns == odd_documents.columns
    assert jaccard.unique_documents(odd_documents.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    rnd = random.Random(1)
    names = rnd.sample(range(1000), 120)
    links = list(zip(names[:99], names[1:100])) + [(names[110], names[111]), (5000, 5000), (names[0], names[1])]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {n: min(names[:100]) for n in names[:100]} | {n: min(names[110:112]) for n in names[110:112]}


def test_rows_grow_with_a_group_without_similar_documents(spark):
    """Documents that share most words but fall below the threshold, as with one long passage in all."""
    rnd, counts = random.Random(4), []
    passage = " ".join(f"p{k}" for k in range(70))
    for size in (1500, 3000):
        docs = spark.createDataFrame([(i, passage + " " + " ".join(f"u{rnd.randrange(10**9)}" for _ in range(30))) for i in range(size)],
                                     "doc_id long, text string").cache()
        none = spark.createDataFrame([], "doc_id long, hash_1 long")
        members = jaccard.groups_to_compare(docs, none, 5, 80)
        near = spark.createDataFrame([], "hub long, u long, v long, near boolean")
        counts.append(1 + members.count() + jaccard.with_anchors(members).count() + jaccard.across_pieces(members, near).count())
        assert jaccard.similar_groups(docs).where("component_id != doc_id").count() == 0
    assert counts[1] <= 2.2 * max(counts[0], 100)


def test_repeated_rows_and_dotted_names(spark):
    docs = spark.createDataFrame([(1, "a b c", 1), (1, "a b c", 1), (2, "a b c", 1), (3, "d e f", 1), (None, "d e f", 1), (None, None, None)],
                                 "doc_id long, text string, `a.b` int")
    rows = sorted((tuple(r) for r in jaccard.unique_documents(docs).collect()), key=str)
    assert rows == [(1, "a b c", 1), (3, "d e f", 1), (None, "d e f", 1), (None, None, None)]


def test_sketches_tell_large_sets_apart():
    """Only sets that are similar stay, also where their sketches differ in length."""
    rnd = np.random.default_rng(5)
    draw = lambda n: rnd.integers(0, 1 << 63, n).astype(np.uint64)
    base = draw(8500)
    sets = [base[:8000], base, draw(8000), draw(60_000), draw(8500), draw(30), np.zeros(0, np.uint64)]
    keep = jaccard.likely(np.array([len(s) for s in sets]), [jaccard.sketch(s) for s in sets], 80)
    assert keep.tolist()[:6] == [True, True, False, False, False, False]


def test_counts_of_shared_ngrams_take_few_rows(spark):
    """Near copies in every task: their n-grams are counted right, without a row for each n-gram and task."""
    words = [f"w{k}" for k in range(3000)]
    texts = [" ".join([*words, f"x{i}"]) for i in range(40)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(8)
    counts = jaccard.ngram_counts(docs, 5)
    total = jaccard.added_up(counts)
    assert total.sum() == sum(len(grams(t, 5)) for t in texts) and total.max() >= 40
    assert 2900 < np.count_nonzero(total) <= 2996 + 40
    assert counts.count() <= 8 * jaccard.COUNTERS // jaccard.COUNTERS_IN_ROW < 8 * 2900


def test_sets_of_a_large_batch_are_described_slice_by_slice(spark):
    texts = [None, "", *(" ".join(f"w{i}-{k}" for k in range(150)) for i in range(2000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    at_once = jaccard.scanned(docs, 5, "n long, at_once long", lambda sets: [
        pa.array([len(s) for s in sets], pa.int64()), pa.array([len(sets)] * len(sets), pa.int64())]).collect()
    assert [(r.doc_id, r.n) for r in at_once] == [(i, len(grams(t, 5))) for i, t in enumerate(texts)]
    assert max(r.at_once for r in at_once) < 500
