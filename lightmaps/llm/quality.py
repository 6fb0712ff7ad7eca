"""Score the quality of documents by labelling their lines good or bad.

The lines of a document form a linear-chain conditional random field: a line's label depends on its
own features, on those of the lines before and after it, and on the neighbouring labels.  Forward
and backward passes give each line's probability of being good, and a document's score is their
average, weighted by the lines' lengths.

The field is trained here, in NumPy, on a bounded sample of labelled documents, whose lines all take
the document's label.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.llm.sampling import bounded_sample, held_out
from lightmaps.llm.words import SPACED_WORDS, hashed_words

#: Labelled documents that are learned from.
SAMPLE_DOCUMENTS = 4000
#: Consecutive lines that a field learns from one text, at most.  Every line of a text is scored.
SAMPLE_LINES = 400
#: Texts whose lines are scored together.
TEXTS_AT_ONCE = 1000
#: Least score of a good document.
THRESHOLD = 0.3

#: Kinds of bytes that are counted in each line.
KINDS = ("space", "lower", "upper", "digit", "stop", "shout", "symbol", "other")
_KIND = np.full(256, KINDS.index("symbol"), np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = KINDS.index("space")
_KIND[ord("a") : ord("z") + 1] = KINDS.index("lower")
_KIND[ord("A") : ord("Z") + 1] = KINDS.index("upper")
_KIND[ord("0") : ord("9") + 1] = KINDS.index("digit")
_KIND[[ord(c) for c in ".,;:'\"()-"]] = KINDS.index("stop")
_KIND[[ord(c) for c in "!?"]] = KINDS.index("shout")
_KIND[128:] = KINDS.index("other")

#: Features of a line: shares of the kinds of bytes, repeated words, words a byte, and its length.
FEATURES = len(KINDS) + 3


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and bytes of every line that isn't empty, and each text's number of such lines."""
    features, sizes, counts = [np.zeros((0, FEATURES))], [np.zeros(0, np.int64)], []
    for words in hashed_words(texts, SPACED_WORDS):
        n = len(words.data)
        breaks = np.flatnonzero(words.data == 10) + 1
        begins = np.unique(np.r_[words.origins, breaks])
        begins = begins[begins < n]
        length = np.diff(np.r_[begins, n])
        line = np.repeat(np.arange(len(begins)), length)
        kinds = np.bincount(line * len(KINDS) + _KIND[words.data], minlength=len(begins) * len(KINDS)).reshape(-1, len(KINDS))
        of_word = line[words.starts] if len(words.starts) else np.zeros(0, np.int64)
        again = (words.hashes[1:] == words.hashes[:-1]) & (of_word[1:] == of_word[:-1])
        number = np.bincount(of_word, minlength=len(begins))
        repeated = np.bincount(of_word[1:][again], minlength=len(begins))
        own = np.column_stack([kinds / length[:, None], repeated / np.maximum(number, 1), number / length, np.log(length) / 8]) if len(begins) else features[0]
        filled = number > 0
        features.append(own[filled])
        sizes.append(length[filled])
        text = np.searchsorted(words.origins, begins[filled], side="right") - 1
        counts.append(np.bincount(text, minlength=len(words.origins)))
    return np.concatenate(features), np.concatenate(sizes), np.concatenate([np.zeros(0, np.int64), *counts])


class LineField:
    """The conditional random field; state 0 is a bad line, 1 a good one."""

    def __init__(self) -> None:
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.weights = np.zeros(3 * FEATURES + 1)
        self.moves = np.zeros((2, 2))

    def inputs(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Own features, those of the previous and of the next line of the same text, and a constant."""
        own = np.clip((features - self.mean) / self.scale, -6, 6)
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[1:], after[:-1] = own[:-1], own[1:]
        ends = np.cumsum(counts)[counts > 0]
        before[ends - counts[counts > 0]] = 0
        after[ends - 1] = 0
        return np.column_stack([own, before, after, np.ones(len(own))])

    def passes(self, inputs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Evidence, forward and backward messages of every line, each scaled to a sum of 1.

        All texts advance together, line by line; texts that have ended drop out.
        """
        odds = 1 / (1 + np.exp(-np.clip(inputs @ self.weights, -30, 30)))
        evidence = np.column_stack([1 - odds, odds])
        moves = np.exp(self.moves)
        forward, backward = evidence.copy(), np.full_like(evidence, 0.5)
        order = np.argsort(-counts, kind="stable")
        first, sizes = (np.cumsum(counts) - counts)[order], counts[order]
        longest = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(1, longest + 1), side="right")  # texts with over t lines
        for t in range(1, longest):
            at = first[: active[t]] + t
            step = (forward[at - 1] @ moves) * evidence[at]
            forward[at] = step / step.sum(1, keepdims=True)
        for t in range(longest - 1, 0, -1):
            at = first[: active[t]] + t
            step = (backward[at] * evidence[at]) @ moves.T
            backward[at - 1] = step / step.sum(1, keepdims=True)
        return evidence, forward, backward

    def good(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Each line's probability of being good."""
        _, forward, backward = self.passes(self.inputs(features, counts), counts)
        both = forward * backward
        return both[:, 1] / both.sum(1)

    def fit(self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 250, rate: float = 0.1) -> LineField:
        """Adam on the likelihood of the lines' labels; each document weighs the same."""
        self.mean, self.scale = features.mean(0), features.std(0) + 1e-3
        inputs = self.inputs(features, counts)
        text = np.repeat(np.arange(len(counts)), counts)
        weight = 1 / counts[text] / len(counts)
        label = labels[text]
        follows = np.flatnonzero(np.r_[False, text[1:] == text[:-1]])
        seen = np.zeros((2, 2))
        np.add.at(seen, (label[follows - 1], label[follows]), weight[follows])
        params = [self.weights, self.moves]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for step in range(1, steps + 1):
            evidence, forward, backward = self.passes(inputs, counts)
            both = forward * backward
            error = (both[:, 1] / both.sum(1) - label) * weight
            pairs = forward[follows - 1][:, :, None] * np.exp(self.moves) * (evidence * backward)[follows][:, None, :]
            pairs *= (weight[follows] / pairs.sum((1, 2)))[:, None, None]
            grads = [inputs.T @ error + 1e-4 * self.weights, pairs.sum(0) - seen + 1e-3 * self.moves]
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self


def learn(docs: DataFrame, labels: DataFrame) -> LineField:
    """Train on documents (doc_id, text) with a ``quality`` of 0 or 1 in ``labels`` (doc_id, quality).

    A text teaches with at most ``SAMPLE_LINES`` lines, and repeated rows teach again.
    Texts without words and null labels teach nothing.  Without any other the field knows nothing
    and gives every line a probability of one half.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, _, counts = line_features(batch.column(0))
            ends = np.cumsum(counts)
            # Of a longer text, the lines in the middle.
            spare = np.maximum(counts - SAMPLE_LINES, 0)
            rows = [features[e - n + s // 2 : e - n + s // 2 + n - s].astype(np.float32).tobytes() for e, n, s in zip(ends, counts, spare)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["lines", "quality"])

    sample = bounded_sample(labels.where("quality is not null").select("doc_id", "quality"), SAMPLE_DOCUMENTS)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("quality").cast("int")).mapInArrow(
        scan, "lines binary, quality int").where("length(lines) > 0").collect()
    if not rows:
        return LineField()
    lines = [np.frombuffer(r.lines, np.float32).reshape(-1, FEATURES) for r in rows]
    return LineField().fit(np.concatenate(lines).astype(float), np.array([len(x) for x in lines]), np.array([r.quality for r in rows]))


def _scores(texts: pa.Array, field: LineField) -> np.ndarray:
    """The scores of a batch, some texts at a time, as their lines take many times the room of the texts."""
    return np.concatenate([np.zeros(0), *(_scores_at_once(texts.slice(k, TEXTS_AT_ONCE), field) for k in range(0, len(texts), TEXTS_AT_ONCE))])


def _scores_at_once(texts: pa.Array, field: LineField) -> np.ndarray:
    features, sizes, counts = line_features(texts)
    text = np.repeat(np.arange(len(counts)), counts)
    total = np.bincount(text, sizes, minlength=len(counts))
    return np.clip(np.bincount(text, sizes * field.good(features, counts), minlength=len(counts)) / np.maximum(total, 1), 0, 1)


def score_quality(docs: DataFrame, field: LineField) -> DataFrame:
    """(doc_id, score) of every row, from 0 to 1; other columns than doc_id and text are ignored.

    Null texts and texts without words score 0: there is nothing good in them.  Repeated rows each
    get a row.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1), field))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, score double")


def good_documents(docs: DataFrame, field: LineField, threshold: float = THRESHOLD) -> DataFrame:
    """The rows that score at least ``threshold``, unchanged.

    They go out some texts at a time, so that a batch is never copied whole.
    """
    at = docs.columns.index("text")

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(k, TEXTS_AT_ONCE)
                yield part.filter(pa.array(_scores(part.column(at), field) >= threshold))

    return docs.mapInArrow(scan, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    field = learn(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))
    return score_quality(docs, field).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
