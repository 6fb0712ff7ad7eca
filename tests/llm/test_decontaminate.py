"""Benchmark passages against a brute-force search over all windows."""

from __future__ import annotations

import hashlib
import random
import re
from functools import partial
from types import SimpleNamespace

import pyarrow as pa

from lightmaps.llm import decontaminate
from lightmaps.llm.decontaminate import ItemAutomaton, contamination_report, find_passages, remove_passages
from lightmaps.llm.words import ALNUM_WORDS, hashed_words, word_hashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, window=10):
    ws, hit, owners = words(text), set(), set()
    for item_id, item in items:
        iw = words(item)
        size = min(window, len(iw))
        windows = {tuple(iw[i : i + size]) for i in range(len(iw) - size + 1)} if iw else set()
        for i in range(len(ws) - size + 1):
            if tuple(ws[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                owners.add(item_id)
    return len(ws), len(hit), len(owners), hashlib.sha256(",".join(sorted(map(str, owners))).encode()).hexdigest(), bool(hit)


def made_up(seed=3):
    """Few distinct words, so that passages overlap, nest and repeat."""
    rnd = random.Random(seed)
    some = lambda n: " ".join(rnd.choice("a b C dé e".split()) for _ in range(n))
    items = [(i, some(rnd.choice([0, 3, 7, 10, 12, 30]))) for i in range(30)] + [(40, None), (41, "")]
    docs = [(i, some(rnd.randrange(60))) for i in range(60)]
    docs += [(100 + i, some(8) + " x, " + (t or "") + "! y " + some(5)) for i, t in items]
    return docs, items


def test_report_equals_brute_force(spark, write_tables, odd_documents):
    docs, items = made_up()
    docs += [(1000 + r.doc_id, r.text) for r in odd_documents.collect()]
    folder = write_tables(documents=spark.createDataFrame(docs, "doc_id long, text string"),
                          benchmark=spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: tuple(r)[1:] for r in contamination_report(spark, folder).collect()}
    assert got == {i: brute_force(t, items) for i, t in docs}


def test_passage_after_a_pair_that_collides():
    item = "one two three four five six seven eight nine ten"
    automaton = ItemAutomaton([(7, word_hashes(item, ALNUM_WORDS))], 10)
    automaton.paired.table[:] = True
    (words,) = hashed_words(pa.array(["nothing here", f"elsewhere {item} again", item]), ALNUM_WORDS)
    assert [(text, hit.tolist(), items) for text, hit, items in automaton.hits(words)] == [(1, [*range(1, 11)], {7}), (2, [*range(10)], {7})]


def test_removed_passages_are_gone_and_clean_texts_stay(spark, odd_documents):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    filler = " ".join(f"w{i}" for i in range(30))
    docs = odd_documents.unionByName(spark.createDataFrame(
        [(50, f"{filler}. {item.upper()}! End", None), (51, item, None)], "doc_id long, text string, lang string"), True)
    out = {r.doc_id: r for r in remove_passages(docs, items).collect()}
    assert out[50].text == f"{filler}. \n! End" and out[50].n_chars == len(out[50].text)
    assert 51 not in out
    assert {i: r.text for i, r in out.items() if i < 50} == {r.doc_id: r.text for r in odd_documents.collect()}


def test_parts_share_the_limit_and_the_cuts(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "automata", partial(decontaminate.automata, part_words=12))
    run = lambda name, n: [f"{name}{i}" for i in range(n)]
    one, two = run("a", 12), run("b", 12)
    items = spark.createDataFrame([(1, " ".join(one)), (2, " ".join(two))], "item_id long, text string")
    docs = [(1, one + run("x", 16) + two), (2, one + run("x", 16)), (3, run("x", 30) + one[:6] + two + one[6:] + run("y", 30))]
    out = remove_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in docs], "doc_id long, text string"), items).collect()
    assert {r.doc_id: r.text.split() for r in out} == {2: run("x", 16), 3: run("x", 30) + run("y", 30)}


def test_no_items_or_documents(spark, odd_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert all(r.hit_words == [] for r in find_passages(odd_documents, none).collect())
    assert find_passages(odd_documents.limit(0), none).count() == 0


def test_cleaned_documents_leave_a_large_batch_in_slices(spark):
    item = " ".join(f"q{k}" for k in range(12))
    texts = [None, "", *(" ".join(f"w{i}x{k}" for k in range(150)) + (f" {item} end" if i % 700 == 0 else "") for i in range(2000)), item]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    docs = SimpleNamespace(sparkSession=spark, columns=batch.schema.names, schema=None, mapInArrow=lambda scan, schema: list(scan([batch])))
    parts = remove_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert max(p.num_rows for p in parts) < 500
    want = [{"doc_id": i, "text": t and t.replace(item, "\n")} for i, t in enumerate(texts[:-1])]
    assert pa.Table.from_batches(parts).to_pylist() == want
