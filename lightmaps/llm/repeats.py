"""Removal of long byte strings that occur more than once in a corpus.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts anywhere else, in the same
text or in another.  Such a string is called a window here.

Every window belongs to the least hash of the short grams in it.  Equal windows have the same least
gram at the same place, so they can only meet among the stretches of text that share that gram
(the anchor).  Stretches whose anchor occurs once need no comparison.  Of the others, equal ones
are counted and one of each is compared with the rest of its group.

The comparison sorts all suffixes of a group by columns: from the right, each round inserts one
symbol of every stretch.  Read in the order of the suffixes so far, these symbols are the next part
of the group's Burrows-Wheeler transform, and a stable sort of them gives the order of the suffixes
that are one symbol longer.  The common prefixes of neighbours follow from those of the round
before.  As stretches are aligned at their anchors, a suffix can share a window only with suffixes
of its own column, so a round needs no column but the last.  Groups arrive as sorted shuffle files
that are read once, in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lightmaps.llm.storage import stored
from lightmaps.llm.words import mix, text_bytes

#: Bytes of the shortest string that counts as repeated.
LENGTH = 200
#: Bytes of the grams that windows are grouped by, and the number of them in a window.
GRAM = 24
GRAMS = LENGTH - GRAM + 1
#: Columns of a group: a window starts at most GRAMS - 1 bytes before the anchor.
COLUMNS = GRAMS - 1 + LENGTH
#: Different stretches that are sorted at once.  A group with more is compared by hashes of its windows.
GROUP = 20_000
#: Bytes scanned at once; a longer text is scanned in overlapping parts.
SCAN = 1 << 18

_PLACE = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
_UP = np.cumprod(np.r_[1, np.full(2 * SCAN, _BASE, np.uint64)].astype(np.uint64), dtype=np.uint64)
_DOWN = np.cumprod(np.r_[1, np.full(2 * SCAN, pow(_BASE, -1, 1 << 64), np.uint64)].astype(np.uint64), dtype=np.uint64)

#: ``doc`` and ``part`` name a row by hashes of its doc_id and text.  A stretch has ``n`` windows, of
#: which the first starts at byte ``first``; its anchor lies ``lead`` bytes further on.
STRETCH = "h long, t long, doc long, part int, first long, lead short, n short"


def _parts(offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(first text, end text, begin, end) of runs of bytes to scan; long texts come in overlapping parts."""
    i, texts = 0, len(offsets) - 1
    while i < texts:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SCAN, side="right")) - 1)
        begin, end = int(offsets[i]), int(offsets[j])
        while end - begin > SCAN:
            yield i, j, begin, begin + SCAN
            begin += SCAN - LENGTH + 1
        yield i, j, begin, end
        i = j


def _sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[: len(data)], out=sums[1:])
    return sums


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of all texts: runs of windows with one anchor."""
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        doc, part = (batch[c].to_numpy() for c in ("doc", "part"))
        for i, j, begin, end in _parts(offsets):
            if end - begin < LENGTH:
                continue
            piece = data[begin:end]
            sums = _sums(piece)
            grams = mix((sums[GRAM:] - sums[:-GRAM]) * _DOWN[: len(piece) - GRAM + 1])
            least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
            span = 1
            while 2 * span <= GRAMS:
                least = np.minimum(least[:-span], least[span:])
                span *= 2
            if span < GRAMS:
                least = np.minimum(least[: span - GRAMS], least[GRAMS - span:])
            inside = np.ones(len(least), bool)
            for edge in offsets[i + 1 : j] - begin:
                inside[max(edge - LENGTH + 1, 0) : max(edge, 0)] = False
            new = np.r_[True, (least[1:] != least[:-1]) | (inside[1:] & ~inside[:-1])]
            # A run ends before the next run or before the first window that crosses the end of its text.
            heads = np.flatnonzero(new & inside)
            stops = np.flatnonzero(np.r_[new | ~inside, True])
            ends = stops[np.searchsorted(stops, heads, side="right")]
            anchor = (least[heads] & _PLACE).astype(np.int64)
            lead, n = anchor - heads, ends - heads
            text = mix((sums[ends - 1 + LENGTH] - sums[heads]) * _DOWN[heads] + mix((lead * 1024 + n).astype(np.uint64)))
            owner = np.searchsorted(offsets, heads + begin, side="right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(grams[anchor].view(np.int64)), pa.array(text.view(np.int64)), pa.array(doc[owner]), pa.array(part[owner]),
                pa.array(heads + begin - offsets[owner]), pa.array(lead.astype(np.int16)), pa.array(n.astype(np.int16)),
            ], names=["h", "t", "doc", "part", "first", "lead", "n"])


def sorted_columns(symbols: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which windows occur in several rows of a group: one row per window column, one column per row.

    ``symbols`` holds a column of bytes plus 1 per row, aligned at the anchors, and 0 outside a
    stretch.  ``group`` numbers the groups from 0, in ascending order and below 65,536.
    """
    columns, rows = symbols.shape
    found = np.zeros((columns - LENGTH + 1, rows), bool)
    group = group.astype(np.uint16)
    order, common = np.arange(rows), np.zeros(rows + 1, np.int32)
    for c in range(columns - 1, -1, -1):
        transform = symbols[c][order]
        by_symbol = np.argsort(transform, kind="stable")
        step = by_symbol[np.argsort(group[order[by_symbol]], kind="stable")]
        order = order[step]
        symbol = transform[step]
        a, b = step[:-1], step[1:]
        same = (symbol[1:] == symbol[:-1]) & (symbol[1:] != 0) & (group[order[1:]] == group[order[:-1]])
        longer = np.zeros(rows + 1, np.int32)
        longer[1:-1][same] = common[b[same]] + 1
        apart = np.flatnonzero(same & (b != a + 1))
        if len(apart):
            between = np.stack([a[apart] + 1, b[apart] + 1], axis=1).ravel()
            longer[1 + apart] = np.minimum.reduceat(common, between)[::2] + 1
        common = longer
        if c < len(found):
            found[c, order] = (common[:-1] >= LENGTH) | (common[1:] >= LENGTH)
    return found


def _aligned(rows: pa.Table) -> np.ndarray:
    """The bytes plus 1 of every stretch, a column of the group per row, and 0 outside the stretch."""
    data, offsets = text_bytes_of(rows["bytes"])
    size = np.diff(offsets)
    at = np.repeat(GRAMS - 1 - rows["lead"].to_numpy().astype(np.int64) - offsets[:-1], size) + np.arange(offsets[0], offsets[-1])
    symbols = np.zeros((COLUMNS, len(rows)), np.uint16)
    symbols[at, np.repeat(np.arange(len(rows)), size)] = data[offsets[0] : offsets[-1]].astype(np.uint16) + 1
    return symbols


def text_bytes_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column and the offsets between its values."""
    column = column.cast(pa.large_binary()).combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8), offsets


def _runs(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first, last) of every run of true values in the rows of a table."""
    framed = np.zeros((len(hits), hits.shape[1] + 2), np.int8)
    framed[:, 1:-1] = hits
    change = np.diff(framed, axis=1)
    row, first = np.nonzero(change == 1)
    return row, first, np.nonzero(change == -1)[1] - 1


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of stretches that occur once, from rows sorted by anchor."""

    def compared(rows: pa.Table) -> pa.RecordBatch:
        h = rows["h"].to_numpy()
        group = np.cumsum(np.r_[0, h[1:] != h[:-1]])
        row, first, last = _runs(sorted_columns(_aligned(rows), group).T)
        once = (rows["copies"].to_numpy() == 1)[row]
        row, first, last = row[once], first[once], last[once]
        start = (rows["first"].to_numpy() + rows["lead"].to_numpy() - GRAMS + 1)[row]
        return pa.RecordBatch.from_arrays([pa.array(rows["doc"].to_numpy()[row]), pa.array(rows["part"].to_numpy()[row]),
                                           pa.array(start + first), pa.array(start + last)], names=["doc", "part", "from", "to"])

    held: list[pa.Table] = []
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        if sum(map(len, held)) >= GROUP:
            rows = pa.concat_tables(held)
            h = rows["h"].to_numpy()
            whole = int(np.searchsorted(h, h[-1]))  # the last group may go on in the next batch
            if whole:
                yield compared(rows.slice(0, whole))
            held = [rows.slice(whole)]
    if sum(map(len, held)):
        yield compared(pa.concat_tables(held))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of every window of the given stretches."""
    for batch in batches:
        for k in range(len(batch)):
            row = {c: batch[c][k].as_py() for c in ("h", "doc", "part", "first", "n", "bytes")}
            sums, n = _sums(np.frombuffer(row["bytes"], np.uint8)), row["n"]
            w = mix((sums[LENGTH : LENGTH + n] - sums[:n]) * _DOWN[:n])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n, row["h"])), pa.array(w.view(np.int64)), pa.array(np.full(n, row["doc"])),
                pa.array(np.full(n, row["part"], np.int32)), pa.array(row["first"] + np.arange(n))], names=["h", "w", "doc", "part", "at"])


def _named(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` with the two hashes that name them; equal rows share their names."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("*", F.xxhash64("doc_id", text).alias("doc"), F.hash(text, "doc_id").alias("part"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc, part, from, to): runs of repeated windows, by the byte at which the first and last start."""
    texts = _named(docs.select("doc_id", "text"))
    stretches = texts.select("text", "doc", "part").mapInArrow(_stretches, STRETCH)
    # What rows are joined with is written first, so that the session can split an anchor with very many rows.
    anchors = stored(stretches.groupBy("h").count().where("count > 1").select("h"), "anchors")
    shared = stored(stretches.join(anchors, "h", "left_semi"), "shared-anchors")
    kinds = shared.groupBy("h", "t").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "part", "first", "lead", "n")).alias("one"))
    kinds = stored(kinds.select("h", "t", "copies", "one.*"), "kinds")

    copied = shared.join(kinds.where("copies > 1").select("h", "t"), ["h", "t"], "left_semi").select(
        "doc", "part", F.col("first").alias("from"), (F.col("first") + F.col("n") - 1).alias("to"))

    sizes = stored(kinds.groupBy("h").agg(F.count("*").alias("size")).where("size > 1"), "group-sizes")
    wanted = kinds.join(sizes, "h").groupBy("doc", "part").agg(
        F.collect_list(F.struct("h", "copies", "size", "first", "lead", "n")).alias("wanted"))
    cut = F.transform("wanted", lambda s: F.struct(
        s["h"].alias("h"), s["copies"].alias("copies"), s["size"].alias("size"), s["first"].alias("first"), s["lead"].alias("lead"),
        s["n"].alias("n"), F.substring(F.col("raw"), (s["first"] + 1).cast("int"), s["n"] + F.lit(LENGTH - 1)).alias("bytes")))
    read = stored(texts.select("doc", "part", F.col("text").cast("binary").alias("raw")).join(wanted, ["doc", "part"])
                  .select("doc", "part", F.explode(cut).alias("s")).select("doc", "part", "s.*"), "stretches")

    spans = "doc long, part int, from long, to long"
    few = read.where(F.col("size") <= GROUP).repartition("h").sortWithinPartitions("h").mapInArrow(_compare, spans)
    windows = read.where(F.col("size") > GROUP).mapInArrow(_windows, "h long, w long, doc long, part int, at long")
    twice = windows.groupBy("h", "w").count().where("count > 1").select("h", "w")
    many = windows.join(twice, ["h", "w"], "left_semi").select("doc", "part", F.col("at").alias("from"), F.col("at").alias("to"))
    return copied.union(few).union(many)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes of their repeated windows."""
    for batch in batches:
        names = batch.schema.names
        kept, removed, runs = [], [], []
        for raw, spans in zip(batch["_raw"], batch["_spans"]):
            data, found = memoryview(raw.as_buffer() or b""), spans.values
            left, gone, count, end = [], 0, 0, 0
            if found is not None and len(found):
                first, last = (found.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(first, kind="stable")
                first, stop = first[order], np.maximum.accumulate(last[order] + LENGTH)
                heads = np.flatnonzero(np.r_[True, first[1:] > stop[:-1]])
                for a, b in zip(first[heads].tolist(), stop[np.r_[heads[1:], len(stop)] - 1].tolist()):
                    left.append(data[end:a])
                    gone, count, end = gone + b - a, count + 1, b
            kept.append(b"".join([*left, data[end:]]))
            removed.append(gone)
            runs.append(count)
        columns = [batch[c] for c in names if c not in ("_raw", "_spans")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            names=[*(c for c in names if c not in ("_raw", "_spans")), "kept", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, kept, n_removed, n_spans) for every row of ``docs``: what is left of its text.

    ``kept`` is binary, as a cut may fall inside a character.  Null texts count as empty, and rows
    may share a doc_id, null included.  A row that occurs twice loses every text of ``LENGTH`` bytes
    or more, since each copy repeats the other.  Other columns play no part.
    """
    spans = repeated_windows(docs).groupBy("doc", "part").agg(F.collect_list(F.struct("from", "to")).alias("_spans"))
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = _named(docs.select("doc_id", "text")).select("doc_id", "doc", "part", raw.alias("_raw"))
    joined = texts.join(spans, ["doc", "part"], "left").select("doc_id", F.octet_length("_raw").cast("long").alias("n_bytes"), "_raw", "_spans")
    kind = joined.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(_without, f"doc_id {kind}, n_bytes long, kept binary, n_removed long, n_spans long")


def repeats_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document's text also stands elsewhere, and a digest of the rest."""
    docs = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
