"""Find and remove passages of benchmark items in training documents.

The normalised items form one generalised suffix automaton.  A document's words are streamed
through it, which gives at every word the length of the longest item passage ending there.  A
passage counts from ``window`` words on; an item with fewer words counts as a whole.

Only stretches in which every pair of neighbouring words also occurs in some item can hold such a
passage, so a hashed table of those pairs, which never misses one, picks the stretches to stream.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.llm.words import ALNUM_WORDS, HashFlags, Words, hashed_words, mix, word_hashes

#: Words a passage needs to count.
WINDOW = 10
#: Item words that one automaton holds (about 300 bytes each); larger sets are scanned in parts.
PART_WORDS = 200_000
#: Share of a document's words from which on it is dropped instead of cleaned.
MAX_COVERAGE = 0.5

_PAIR = np.uint64(0x9E3779B97F4A7C15)


class ItemAutomaton:
    """The suffix automaton of many word sequences, with the items behind each passage."""

    def __init__(self, items: Iterable[tuple[int, np.ndarray]], window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.owners: dict[tuple[int, ...], set[int]] = {}
        words, pairs, self.least = [], [], window
        whole: dict[int, int] = {}
        for item, hashes in items:
            seq = hashes.tolist()
            if not seq:
                continue
            last = 0
            for word in seq:
                last = self._extend(last, word)
            size = min(window, len(seq))
            self.least = min(self.least, size)
            for i in range(len(seq) - size + 1):
                self.owners.setdefault(tuple(seq[i : i + size]), set()).add(item)
            words.append(hashes)
            pairs.append(mix(hashes[:-1] * _PAIR + hashes[1:]))
        for passage in self.owners:
            if len(passage) < window:
                state = 0
                for word in passage:
                    state = self.next[state][word]
                whole[state] = whole.get(state, 0) | 1 << len(passage)
        # short[s]: bit n is set where the last n words of what s stands for are a whole short item
        self.short = [0] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short[s] = whole.get(s, 0) | self.short[self.link[s]]
        none = np.zeros(0, np.uint64)
        self.known = HashFlags(np.concatenate([none, *words]), 22)
        self.paired = HashFlags(np.concatenate([none, *pairs]), 22)

    def _extend(self, last: int, word: int) -> int:
        """Append a word to the sequence that ends in ``last``; the state of the longer one."""
        if (there := self.next[last].get(word)) is not None:
            return there if self.length[there] == self.length[last] + 1 else self._split(last, word, there)
        new = self._state({}, self.length[last] + 1)
        at = last
        while at != -1 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at == -1:
            self.link[new] = 0
        else:
            there = self.next[at][word]
            fits = self.length[there] == self.length[at] + 1
            self.link[new] = there if fits else self._split(at, word, there)
        return new

    def _split(self, at: int, word: int, there: int) -> int:
        """Give the shorter sequences of ``there`` that are reached from ``at`` a state of their own."""
        clone = self._state(dict(self.next[there]), self.length[at] + 1)
        self.link[clone], self.link[there] = self.link[there], clone
        while at != -1 and self.next[at].get(word) == there:
            self.next[at][word] = clone
            at = self.link[at]
        return clone

    def _state(self, following: dict[int, int], length: int) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def stream(self, seq: list[int]) -> Iterator[tuple[int, int]]:
        """(end, words) of each counting passage that ends at a word, the longest for that word."""
        state = matched = 0
        for end, word in enumerate(seq, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            state = self.next[state].get(word, 0)
            matched = matched + 1 if state else 0
            if matched >= self.window:
                yield end, matched
            elif short := self.short[state] & ((2 << matched) - 1):
                yield end, short.bit_length() - 1

    def owners_at(self, seq: list[int], end: int, state_words: int) -> set[int]:
        """The items whose window, or whole short text, ends at this word."""
        found: set[int] = set()
        for size in range(self.least, min(self.window, state_words) + 1):
            found |= self.owners.get(tuple(seq[end - size : end]), set())
        return found

    def hits(self, words: Words) -> Iterator[tuple[int, np.ndarray, set[int]]]:
        """For each text of a slice that holds a passage: its index, hit words and items."""
        n = len(words.hashes)
        if n == 0:
            return
        joined = np.zeros(n + 1, bool)  # joined[i]: word i continues a stretch from word i - 1
        joined[1:n] = self.paired(mix(words.hashes[:-1] * _PAIR + words.hashes[1:]))
        joined[words.bounds] = False
        begins = np.flatnonzero(~joined[:n])
        sizes = np.diff(np.r_[begins, n])
        # A longer stretch may begin with a word of no item, as pairs can share a place in the table.
        keep = (sizes >= self.least) & ((sizes > 1) | self.known(words.hashes[begins]))
        found: dict[int, tuple[list[np.ndarray], set[int]]] = {}
        for begin, size in zip(begins[keep].tolist(), sizes[keep].tolist()):
            seq = words.hashes[begin : begin + size].tolist()
            for end, matched in self.stream(seq):
                text = int(np.searchsorted(words.bounds, begin, side="right")) - 1
                spans, items = found.setdefault(text, ([], set()))
                spans.append(np.arange(begin + end - matched, begin + end) - words.bounds[text])
                items |= self.owners_at(seq, end, matched)
        for text, (spans, items) in found.items():
            yield text, np.unique(np.concatenate(spans)), items


def hit_words(words: Words, parts: list[ItemAutomaton]) -> dict[int, np.ndarray]:
    """For each text of a slice that holds a passage of any part: its hit words."""
    found: dict[int, list[np.ndarray]] = {}
    for automaton in parts:
        for text, hit, _ in automaton.hits(words):
            found.setdefault(text, []).append(hit)
    return {text: np.unique(np.concatenate(hits)) for text, hits in found.items()}


def cleaned(text: str, parts: list[ItemAutomaton]) -> str:
    """The text without its benchmark passages, each replaced by a line break."""
    while True:
        drop: list[tuple[int, int]] = []
        for words in hashed_words(pa.array([text]), ALNUM_WORDS):
            for hit in hit_words(words, parts).values():
                for run in np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1):
                    drop.append((int(words.starts[run[0]]), int(words.ends[run[-1]])))
        if not drop:
            return text
        raw, kept, at = text.encode(), [], 0
        for begin, end in drop:
            kept.append(raw[at:begin].decode())
            at = end
        text = "\n".join([*kept, raw[at:].decode()])


def automata(items: DataFrame, window: int = WINDOW, part_words: int = PART_WORDS) -> Iterator[ItemAutomaton]:
    """Automata over the items (item_id, text), each of at most ``part_words`` words or one item."""
    part: list[tuple[int, np.ndarray]] = []
    size = 0
    for row in items.select("item_id", "text").where("text is not null").orderBy("item_id").toLocalIterator():
        hashes = word_hashes(row.text, ALNUM_WORDS)
        if part and size + len(hashes) > part_words:
            yield ItemAutomaton(part, window)
            part, size = [], 0
        part.append((row.item_id, hashes))
        size += len(hashes)
    yield ItemAutomaton(part, window)


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Benchmark passages in each document: (doc_id, n_words, hit_words, item_ids).

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored.
    ``hit_words`` lists the positions of the words inside any passage, ``item_ids`` the items with
    a passage there.  Null and empty texts have no words; repeated rows are scanned like any other.
    """
    spark = docs.sparkSession
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<long>").alias("item_ids"))
    for automaton in automata(items, window):
        shared = spark.sparkContext.broadcast(automaton)

        def scan(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = np.zeros(batch.num_rows, np.int64)
                hits, owners = batch.column(3).to_pylist(), batch.column(4).to_pylist()
                for words in hashed_words(batch.column(1), ALNUM_WORDS):
                    counts[words.first : words.first + len(words.bounds) - 1] = np.diff(words.bounds)
                    for text, hit, found_items in shared.value.hits(words):
                        k = words.first + text
                        hits[k] = sorted({*hits[k], *hit.tolist()})
                        owners[k] = sorted({*owners[k], *found_items})
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(counts), pa.array(hits, pa.list_(pa.int32())),
                     pa.array(owners, pa.list_(pa.int64()))], ["doc_id", "text", "n_words", "hit_words", "item_ids"])

        found = found.mapInArrow(scan, found.schema)
    return found.drop("text")


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                    max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """The documents without benchmark passages, in the columns of ``docs``.

    Passages are cut out of the texts, and ``n_chars``, where there is one, follows.  A document is
    dropped where passages make up more than ``max_coverage`` of its words.  Clean, null and empty
    texts stay as they are.
    """
    spark, columns = docs.sparkSession, docs.columns
    text_at = columns.index("text")
    # All parts are scanned together: they share the limit, and a cut can join the halves of another part's passage.
    shared = [spark.sparkContext.broadcast(automaton) for automaton in automata(items, window)]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part.value for part in shared]
        for batch in batches:
            # Rows go out slice by slice, so that a batch is never copied whole.
            for words in hashed_words(batch.column(text_at), ALNUM_WORDS):
                part = batch.slice(words.first, len(words.bounds) - 1)
                keep, found = np.ones(part.num_rows, bool), hit_words(words, parts)
                if found:
                    texts = part.column(text_at).to_pylist()
                    for k, hit in found.items():
                        if len(hit) > max_coverage * (words.bounds[k + 1] - words.bounds[k]):
                            keep[k] = False
                        else:
                            texts[k] = cleaned(texts[k], parts)
                    field = part.schema.field(text_at)
                    part = part.set_column(text_at, field, pa.array(texts, field.type))
                yield part.filter(pa.array(keep))

    docs = docs.mapInArrow(scan, docs.schema)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else docs


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it occurs in the benchmark items, and a digest of those items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return find_passages(docs, items).select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
