"""Predict the language of texts with a convolutional network over bytes.

A text's bytes are cut into windows of fixed length.  Filters of several widths slide over a window,
each keeps its strongest response, and a softmax over those gives the languages' probabilities.  A
text's probabilities are the average over all its windows, weighted by their bytes.

The network is trained here, in NumPy, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.llm.sampling import held_out, sample_of_each
from lightmaps.llm.words import slices, text_bytes

#: Bytes of a window, widths of the filters and filters of each width.
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 8
#: Labelled texts that are learned from, and windows of each of them.
SAMPLE_TEXTS, SAMPLE_WINDOWS = 4000, 4
#: Prediction for texts without letters.
UNDETERMINED = "und"


def windows(data: np.ndarray) -> np.ndarray:
    """The bytes as rows of ``WINDOW``, the last one filled up with zeros."""
    out = np.zeros((max(1, -(-len(data) // WINDOW)), WINDOW), np.uint8)
    out.reshape(-1)[: len(data)] = data
    return out


class ByteNetwork:
    """``taps[w][j]`` holds, for each byte value, what it adds to the filters of a width at place j."""

    def __init__(self, languages: list[str], seed: int = 0) -> None:
        rnd = np.random.default_rng(seed)
        self.languages = languages
        self.taps = [rnd.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(languages), np.float32)
        self.top = rnd.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)

    def fit(self, data: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 128, rate: float = 0.01) -> ByteNetwork:
        """Adam on the cross entropy; only the byte places that win a filter's maximum get a gradient."""
        rnd = np.random.default_rng(1)
        params = [*self.taps, self.top, self.bias]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for step in range(1, steps + 1):
            pick = rnd.integers(0, len(data), batch)
            x, y = data[pick], labels[pick]
            peaks, best = [], []
            for taps in self.taps:
                n = WINDOW - len(taps) + 1
                response = sum(taps[j][x[:, j : j + n]] for j in range(len(taps)))
                best.append(response.argmax(1))
                peaks.append(np.take_along_axis(response, best[-1][:, None], 1)[:, 0])
            hidden = np.maximum(np.concatenate(peaks, 1), 0)
            error = softmax(hidden @ self.top + self.bias)
            error[np.arange(batch), y] -= 1
            error /= batch
            back = (error @ self.top.T) * (hidden > 0)
            grads = []
            for k, taps in enumerate(self.taps):
                grad, own = np.zeros_like(taps), back[:, k * FILTERS : (k + 1) * FILTERS]
                for j in range(len(taps)):
                    np.add.at(grad[j], (np.take_along_axis(x, best[k] + j, 1), np.arange(FILTERS)[None]), own)
                grads.append(grad)
            grads += [hidden.T @ error + 1e-4 * self.top, error.sum(0)]
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self

    def prepare(self) -> ByteNetwork:
        """Join neighbouring places into tables over byte pairs, which halves the look-ups."""
        self.pairs = [[(taps[j][:, None] + taps[j + 1][None]).reshape(-1, FILTERS) for j in range(0, len(taps) - 1, 2)] for taps in self.taps]
        return self

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """One row of probabilities for each window."""
        pair = data[:, :-1].astype(np.int32) * 256 + data[:, 1:]
        peaks = []
        for taps, pairs in zip(self.taps, self.pairs):
            n = WINDOW - len(taps) + 1
            response = pairs[0].take(pair[:, :n], 0)
            for k, table in enumerate(pairs[1:], 1):
                response += table.take(pair[:, 2 * k : 2 * k + n], 0)
            if len(taps) % 2:
                response += taps[-1].take(data[:, len(taps) - 1 :], 0)
            peaks.append(response.max(1))
        return softmax(np.maximum(np.concatenate(peaks, 1), 0) @ self.top + self.bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def learn(labelled: DataFrame) -> ByteNetwork | None:
    """Train on texts with a ``lang``: ``SAMPLE_TEXTS`` of them, about, with a share for every language.

    Null and empty texts teach nothing; without any other text there is no network.  From each text
    come up to ``SAMPLE_WINDOWS`` windows, spread over its whole length.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            rows = [windows(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            rows = [w[np.unique(np.linspace(0, len(w) - 1, SAMPLE_WINDOWS).astype(int))].tobytes() for w in rows]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["windows", "lang"])

    usable = labelled.where("lang is not null and length(text) > 0").select("doc_id", "text", "lang")
    sample = sample_of_each(usable, "lang", SAMPLE_TEXTS)
    rows = sample.select("text", "lang").mapInArrow(cut, "windows binary, lang string").collect()
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    data = [np.frombuffer(r.windows, np.uint8).reshape(-1, WINDOW) for r in rows]
    labels = np.repeat([languages.index(r.lang) for r in rows], [len(d) for d in data])
    return ByteNetwork(languages).fit(np.concatenate(data), labels).prepare()


def predict_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every row; other columns than doc_id and text are ignored.

    Texts that are null or have no letter, and all texts where there was nothing to learn from, are
    ``und`` with a score of 0.  Repeated rows each get a row.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named, scores = np.full(batch.num_rows, UNDETERMINED, object), np.zeros(batch.num_rows)
            data, offsets = text_bytes(batch.column(1))
            for i, j in slices(offsets) if network else ():
                cut = [windows(data[a:b]) for a, b in zip(offsets[i:j], offsets[i + 1 : j + 1])]
                owner = np.repeat(np.arange(j - i), [len(c) for c in cut])
                rows = np.concatenate(cut)
                # In parts, so that the filters' responses stay small.
                odds = np.concatenate([network.probabilities(rows[k : k + 64]) for k in range(0, len(rows), 64)])
                weighted = np.zeros((j - i, odds.shape[1]))
                np.add.at(weighted, owner, odds * (rows != 0).sum(1, keepdims=True))
                named[i:j] = np.array(network.languages, object)[weighted.argmax(1)]
                scores[i:j] = weighted.max(1) / np.maximum(weighted.sum(1), 1e-9)
            letters = batch.column(2).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.where(letters, named, UNDETERMINED), pa.string()),
                                              pa.array(np.where(letters, np.clip(scores, 0, 1), 0.0))], ["doc_id", "lang_pred", "score"])

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letter")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", letter).mapInArrow(scan, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    network = learn(docs.where(~held_out()))
    return predict_language(docs, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
