"""Pack tokenised documents into as few fixed-length sequences as possible.

Best-fit decreasing needs only the lengths, and there are at most as many different lengths as a
sequence has tokens.  So the packing is planned over a histogram: each step puts a number of equal
pieces into a number of equally full sequences.  The plan has a few thousand steps for any number
of documents.  The pieces of each length are then numbered, and a piece's number picks its step,
its sequence and its place there.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lightmaps.llm.storage import stored

#: Tokens a sequence holds, and the id that ends each document.
SEQUENCE = 1024
END_ID = 2
#: Pieces of one length that are numbered in one task, about.
NUMBERED = 200_000

#: How texts are split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The one special token of the vocabulary file.
SPECIAL = "<|endoftext|>"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class ByteTokenizer:
    """The tokenizer of ``byte_bpe_50k.json``.

    Texts are encoded with the same vocabulary in its other form, ``byte_bpe_50k.tiktoken``, which
    gives the same ids in a fifth of the time.  Only texts that spell out the special token, or have
    a run of white space too long for the faster search, need the first.
    """

    def __init__(self, folder: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def ids(self, text: str) -> np.ndarray:
        if SPECIAL not in text:
            try:
                return np.asarray(self.fast.encode_to_numpy(text, disallowed_special=()), np.uint32)
            except ValueError:  # the search ran out of room
                pass
        return np.array(self.full.encode(text, add_special_tokens=False).ids, np.uint32)


_TOKENIZERS: dict[str, ByteTokenizer] = {}


def _tokenizer(folder: str) -> ByteTokenizer:
    """One tokenizer for each worker process and folder."""
    if folder not in _TOKENIZERS:
        _TOKENIZERS[folder] = ByteTokenizer(folder)
    return _TOKENIZERS[folder]


def cut(n: int, size: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of n tokens: all full but the first."""
    start = 0
    length = n % size or min(n, size)
    while start < n:
        yield start, length
        start, length = start + length, size


def token_pieces(docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE) -> DataFrame:
    """Tokenise whole texts, end each with ``END_ID`` and cut those longer than ``size``.

    ``docs`` needs doc_id and text; other columns are ignored.  A null or empty text is the one
    token that ends it.  ``start`` counts the document's tokens before the piece, and ``ids_crc32``
    is the checksum of its ids as little-endian 32-bit numbers.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_dir)
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokenizer.ids(text.as_py() or ""), np.uint32(END_ID)).astype("<u4")
                for k, (start, length) in enumerate(cut(len(ids), size)):
                    out.append((doc_id, k, start, length, zlib.crc32(ids[start : start + length].tobytes())))
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, PIECES)


class Plan:
    """Best-fit decreasing over counts.

    Step i takes the pieces of length ``length[i]`` numbered from ``rank[i]`` on and puts ``each[i]``
    of them into each sequence from ``sequence[i]`` on, behind the ``offset[i]`` tokens already there.
    """

    def __init__(self, counts: dict[int, int], size: int) -> None:
        room: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, sequences)
        self.sequences, steps = 0, []
        for length in sorted(counts, reverse=True):
            rank, left = 0, counts[length]
            while left:
                free = min((r for r in room if r >= length), default=size)
                first, n = room[free].pop() if free in room else (self.sequences, -(-left // (size // length)))
                if free in room and not room[free]:
                    del room[free]
                if first == self.sequences:
                    self.sequences += n
                each = min(free // length, left)
                used = min(n, left // each)
                steps.append((length, rank, each, first, size - free))
                for begin, count, rest in ((first, used, free - each * length), (first + used, n - used, free)):
                    if count and rest:
                        room.setdefault(rest, []).append((begin, count))
                rank, left = rank + each * used, left - each * used
        columns = np.array(sorted(steps), np.int64).reshape(-1, 5).T
        self.length, self.rank, self.each, self.sequence, self.offset = columns
        # Sorted by length and rank, so that one search finds a piece's step.
        self.begin = np.cumsum([0, *(counts[k] for k in sorted(counts))])
        self.lengths = np.array(sorted(counts), np.int64)
        self.key = self.begin[np.searchsorted(self.lengths, self.length)] + self.rank

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers."""
        step = np.searchsorted(self.key, self.begin[np.searchsorted(self.lengths, length)] + rank, side="right") - 1
        nth = rank - self.rank[step]
        return self.sequence[step] + nth // self.each[step], self.offset[step] + nth % self.each[step] * length


def numbered(pieces: DataFrame, total: int) -> DataFrame:
    """Add ``rank``, which numbers the pieces of each length from 0.

    Each length is dealt into groups that are numbered apart and then follow one another, so a
    length that most pieces share is no bottleneck.
    """
    groups = 1 + total // NUMBERED
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(16 * groups)).cast("int"))
    sizes = dealt.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start")) - 1
    return dealt.withColumn("within", within).join(sizes, ["length", "part"]).withColumn(
        "rank", (F.col("within") + F.col("before")).cast("long")).drop("part", "within", "before")


def packed(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE) -> DataFrame:
    """Where each piece of each document goes: the columns of ``token_pieces``, sequence_id and offset.

    Every sequence is filled from offset 0 without gaps.  ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR.  An empty table gives an empty result, and repeated rows are
    each packed.
    """
    pieces = stored(token_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], size), "token-pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = Plan(counts, size)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.place(batch["length"].to_numpy(), batch["rank"].to_numpy())
            columns = [batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return numbered(pieces, sum(counts.values())).mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed(spark.read.parquet(f"{folder}/documents.parquet"))
