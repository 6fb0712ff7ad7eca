"""Licence statements in documents, found by an exact set-similarity join with templates.

A template is a set of words with a threshold.  A text block, as many consecutive words as the
template has, matches where it contains at least that share of the template's distinct words.  The
join is exact and looks at few blocks:

* the template words are counted over the whole corpus and put in order, rarest first;
* a matching block must hold one of a template's rarest words (prefix filter), so only blocks
  around such words are looked at;
* blocks too short for the threshold are skipped (length filter);
* words of no template come first in the order, so a found word's place among the block's words tells how
  many can still match; blocks where that is too few are skipped without a comparison (positional filter).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.llm.words import ALNUM_WORDS, HashFlags, hashed_words, word_hashes


class Template(NamedTuple):
    """``exact``: the block's words must also stand in the template's order."""

    label: str
    text: str
    threshold: float
    exact: bool = False


#: Names of well-known licences, each a phrase that must occur word for word.
NAMES = (
    Template("mit", "mit license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
)
#: Sentences with which works state their licence.
STATEMENTS = (
    Template("all-rights-reserved", "all rights reserved", 1.0),
    Template("apache", "licensed under the apache license version 2.0", 0.8),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 0.8),
    Template("cc-by", "licensed under cc by 4.0", 1.0),
    Template("cc-by", "this work is licensed under a creative commons attribution license", 0.8),
    Template("cc-by-nc", "licensed under cc by-nc 4.0", 1.0),
    Template("cc-by-sa", "licensed under cc by-sa 4.0", 1.0),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu", 0.8),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", 0.8),
    Template("mpl", "subject to the terms of the mozilla public license", 0.8),
    Template("public-domain", "dedicated to the public domain", 1.0),
)

MATCH = "array<struct<template:int,first_word:int,last_word:int,containment:double>>"


class TemplateIndex:
    """Templates with their words in one order, and their rarest words as an index."""

    def __init__(self, templates: tuple[Template, ...], counts: dict[int, int]) -> None:
        self.words = [word_hashes(t.text, ALNUM_WORDS).tolist() for t in templates]
        self.exact = [t.exact for t in templates]
        self.sets = [sorted(set(w), key=lambda h: (counts.get(h, 0), h)) for w in self.words]
        self.need = [max(1, int(np.ceil(t.threshold * len(s) - 1e-9))) for t, s in zip(templates, self.sets)]
        #: word: the templates that have it in their prefix, with its place in their order
        self.prefix: dict[int, list[tuple[int, int]]] = {}
        for k, (order, need) in enumerate(zip(self.sets, self.need)):
            for place, word in enumerate(order[: len(order) - need + 1]):
                self.prefix.setdefault(word, []).append((k, place))
        self.flags = HashFlags(np.array(list(self.prefix), np.uint64))
        self.known = HashFlags(np.array(sorted({w for order in self.sets for w in order}), np.uint64))

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(template, place of the found word in its order, first word) of the blocks that pass all filters."""
        # Known words before each place of the text.
        known = np.concatenate(([0], np.cumsum(self.known(words)))).tolist()
        for at in np.flatnonzero(self.flags(words)).tolist():
            for k, place in self.prefix.get(int(words[at]), ()):
                size, need = len(self.words[k]), self.need[k]
                if len(words) < need:
                    continue
                for first in range(max(0, at - size + 1), min(at, max(0, len(words) - size)) + 1):
                    if known[min(first + size, len(words))] - known[first] >= need:
                        yield k, place, first

    def matches(self, words: np.ndarray) -> list[tuple[int, int, int, float]]:
        """(template, first word, last word, containment) of the matching blocks of one text.

        Of overlapping blocks that match the same statement the fullest counts, then the first.  Of
        an exact template every place counts.
        """
        found: dict[int, dict[int, int]] = {}
        for k, place, first in self.candidates(words):
            if first in found.get(k, ()):
                continue
            order, block = self.sets[k], words[first : first + len(self.words[k])].tolist()
            # No earlier word of the order, or this block belongs to that word.
            if any(w in block for w in order[:place]):
                continue
            common = len(set(order[place:]).intersection(block))
            if common >= self.need[k] and (not self.exact[k] or block == self.words[k]):
                found.setdefault(k, {})[first] = common
        out = []
        for k, blocks in found.items():
            size, taken = len(self.words[k]), []
            for first in sorted(blocks, key=lambda b: (-blocks[b], b)):
                if self.exact[k] or all(abs(first - other) >= size for other in taken):
                    taken.append(first)
            out += [(k, b, min(b + size, len(words)) - 1, blocks[b] / len(self.sets[k])) for b in taken]
        return sorted(out)


def template_word_counts(docs: DataFrame, templates: tuple[Template, ...]) -> dict[int, int]:
    """How often each template word occurs in all texts; at most one entry for each such word."""
    vocabulary = np.unique(np.concatenate([word_hashes(t.text, ALNUM_WORDS) for t in templates]))
    flags = HashFlags(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for words in hashed_words(batch.column(0), ALNUM_WORDS):
                some = words.hashes[flags(words.hashes)]
                at = np.minimum(np.searchsorted(vocabulary, some), len(vocabulary) - 1)
                totals += np.bincount(at[vocabulary[at] == some], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(totals)], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {int(vocabulary[r.word]): r.n for r in rows}


def find_statements(docs: DataFrame, templates: tuple[Template, ...] = NAMES + STATEMENTS) -> DataFrame:
    """Text blocks that match a template: (doc_id, n_words, matches).

    ``docs`` needs doc_id and text; other columns are ignored.  ``matches`` holds the template's
    index, the block's first and last word (from 0) and the share of the template it contains.
    Null and empty texts have no words and no matches.  Repeated rows each get a row.
    """
    index = TemplateIndex(templates, template_word_counts(docs, templates))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            matches: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for words in hashed_words(batch.column(1), ALNUM_WORDS):
                counts[words.first : words.first + len(words.bounds) - 1] = np.diff(words.bounds)
                near = np.flatnonzero(index.flags(words.hashes))
                for text in np.unique(np.searchsorted(words.bounds, near, side="right") - 1).tolist():
                    own = words.hashes[words.bounds[text] : words.bounds[text + 1]]
                    matches[words.first + text] = [
                        dict(zip(("template", "first_word", "last_word", "containment"), m)) for m in index.matches(own)]
            kind = pa.list_(pa.struct([("template", pa.int32()), ("first_word", pa.int32()),
                                       ("last_word", pa.int32()), ("containment", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.array(matches, kind)],
                                             ["doc_id", "n_words", "matches"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, matches {MATCH}")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: places that name a licence, all licence labels, and a score.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about licence names; ``labels``
    also has those of licence statements.  The score is the largest share of a template found.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    templates = NAMES + STATEMENTS
    label = lambda m: F.element_at(F.array(*[F.lit(t.label) for t in templates]), m["template"] + 1)
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, label))), ",")
    starts = F.transform("names", lambda m: m["first_word"].cast("long"))
    return (
        find_statements(docs, templates)
        .withColumn("names", F.filter("matches", lambda m: m["template"] < len(NAMES)))
        .select("doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                F.array_max(starts).alias("last_word"), labels("names").alias("base_labels"), labels("matches").alias("labels"),
                F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"))
    )
