"""Licence matches against a brute-force scan of all blocks."""

from __future__ import annotations

import math
import random

from lightmaps.llm.licenses import NAMES, STATEMENTS, Template, TemplateIndex, find_statements, license_report
from lightmaps.llm.words import ALNUM_WORDS, word_hashes

from test_decontaminate import words


def brute_force_blocks(ws, template):
    """First words of all matching blocks."""
    tw = words(template.text)
    size, need = len(tw), math.ceil(template.threshold * len(set(tw)) - 1e-9)
    out = []
    for i in range(max(1, len(ws) - size + 1)):
        block = ws[i : i + size]
        if len(set(tw) & set(block)) >= need and (not template.exact or block == tw):
            out.append(i)
    return out


def test_every_matching_block_is_found(spark, odd_documents):
    templates = (Template("p", "a b", 1.0, True), Template("q", "a b c d e", 0.6), Template("r", "d d e", 1.0))
    rnd = random.Random(5)
    docs = [(100 + i, " ".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.randrange(40)))) for i in range(80)]
    docs += [(r.doc_id, r.text) for r in odd_documents.collect()]
    got = {r.doc_id: r for r in find_statements(spark.createDataFrame(docs, "doc_id long, text string"), templates).collect()}
    for i, text in docs:
        ws = words(text)
        assert got[i].n_words == len(ws)
        for k, t in enumerate(templates):
            mine = sorted(m.first_word for m in got[i].matches if m.template == k)
            every = brute_force_blocks(ws, t)
            if t.exact:
                assert mine == every
            else:  # each block is one of them, and each of them overlaps a chosen one
                size = len(words(t.text))
                assert set(mine) <= set(every) and all(any(abs(m - b) < size for m in mine) for b in every)


def test_blocks_are_skipped_by_position():
    index = TemplateIndex((Template("q", "a b c d e", 0.6),), {})
    blocks = lambda text: {first for _, _, first in index.candidates(word_hashes(text, ALNUM_WORDS))}
    rare = next(w for w in "abcde" if int(word_hashes(w, ALNUM_WORDS)[0]) == index.sets[0][0])
    one, two = [w for w in "abcde" if w != rare][:2]
    assert blocks(f"v w x y {rare} {one} z v w") == set()
    assert blocks(f"v w x y {rare} {one} {two} v w") == {2, 3, 4}


def test_long_text(spark):
    text = "license " * 300_000 + "MIT License " + "software " * 300_000
    (row,) = find_statements(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row.n_words == 600_002 and [(m.template, m.first_word) for m in row.matches] == [(0, 300_000)]


def test_report(spark, write_tables, odd_documents):
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame([
        (50, "Released under the MIT License. See the MIT\nLICENSE!"),
        (51, "License MIT"),
        (52, "Licensed under CC BY-NC 4.0."),
        (53, "GNU General Public License and Apache License"),
    ], "doc_id long, text string"))
    got = {r.doc_id: tuple(r)[1:] for r in license_report(spark, write_tables(documents=docs)).collect()}
    assert got[50] == (9, 2, 3, 7, "mit", "mit", 1.0)
    assert got[51] == (2, 0, None, None, "", "", 0.0)
    assert got[52] == (7, 0, None, None, "", "cc-by-nc", 1.0)
    assert got[53][1:6] == (2, 1, 5, "apache,gpl", "apache,gpl")
    assert got[0] == (0, 0, None, None, "", "", 0.0) and len(got) == docs.count()


def test_empty_table(spark, odd_documents):
    assert find_statements(odd_documents.limit(0)).count() == 0
    assert len(NAMES) == 3 and all(0 < t.threshold <= 1 for t in STATEMENTS)
