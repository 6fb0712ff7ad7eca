"""Exact joins of documents whose sets of word n-grams have a high Jaccard similarity.

The join treats small and large sets differently.  Two similar small sets share a large subset, so
each small set lists its subsets with the few words left out that the threshold allows.  For large
sets that would be far too many: their n-grams are dealt into more blocks than two similar sets can
differ in, so similar sets agree in at least one whole block, and the blocks' inverted lists are
scanned.  The boundary is the size up to which listing subsets costs no more rows than blocks plus
reading the set again.  Blocks, unlike single n-grams, are rarely shared by texts that merely quote
the same passage.

Documents with equal sets are joined first, at no cost.  Of the others, all that meet in lists with
the same first document form a group.  Small sketches of the sets show which of its documents can't
be similar to any other; the texts of the rest are compared exactly.  The links are returned as a
forest: it connects the same documents as all links do, and has fewer rows than the groups have.

Texts that share a common passage but little else can fill a large group without a single link.  Its
documents are listed anew by their rarest n-grams: of two similar sets each has one that is shared
among the fifth of its n-grams that comes first in any order, and rare ones come first here.

A group that is still large is dealt into pieces that share a few of its documents, the anchors.
Documents linked to the main anchors are linked with one another, so across pieces only the others
still have to be compared.  A group of very many near copies thus costs no more than its size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from lightmaps.llm.components import connected_components
from lightmaps.llm.sampling import bounded_sample
from lightmaps.llm.storage import stored
from lightmaps.llm.words import SPACED_WORDS, Words, hashed_words, mix
from lightmaps.sources.tables import bounded_broadcast

#: Words of an n-gram and least similarity in percent, for near duplicates.
SHINGLE, PERCENT = 5, 80
#: Documents compared in one piece, and those that all pieces of a larger group share, about.
GROUP, ANCHORS = 500, 16
#: Documents sampled to find the longest inverted lists, and how many of them such a list holds at least.
SAMPLE_DOCUMENTS, FREQUENT = 10_000, 20
#: Bits of a set's sketch.
SKETCH = 2048
#: Counters that n-grams of large groups are counted in by their hash; rare n-grams may share one with frequent ones.
COUNTERS = 1 << 18
#: Neighbouring counters that are kept and added up in one row.
COUNTERS_IN_ROW = 1 << 10

_STEPS = [np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64)) for k in range(32)]


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct n-grams; of fewer words the whole sequence is one."""
    n = len(words.hashes)
    grams = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size if len(grams) else 0):
        grams += words.hashes[k : n - size + 1 + k] * _STEPS[k]
    grams = mix(grams)
    for begin, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - begin >= size:
            yield np.unique(grams[begin : end - size + 1])
        elif end > begin:
            total = np.zeros(1, np.uint64)
            for k, word in enumerate(words.hashes[begin:end]):
                total += word * _STEPS[k]
            yield mix(total)
        else:
            yield grams[:0]


class Signatures:
    """Hashes of which any two sets with the given similarity share at least one."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.limits = [1]
        self.boundary = 0
        while self._subsets(self.boundary + 1) <= self._blocks(self._class(self.boundary + 1)) + self.boundary + 1:
            self.boundary += 1

    def most_different(self, n: int) -> int:
        """The most n-grams that are in only one of a set of n and a set similar to it."""
        return (n + 100 * n // self.percent) * (100 - self.percent) // (100 + self.percent)

    def _subsets(self, n: int) -> int:
        return sum(comb(n, k) for k in range(n * (100 - self.percent) // 100 + 1))

    def _class(self, n: int) -> int:
        """Sizes limits[c] .. limits[c + 1] - 1 are class c; similar sets are at most one class apart."""
        while self.limits[-1] <= n:
            self.limits.append(-(-self.limits[-1] * 10_000 // self.percent**2))
        return int(np.searchsorted(self.limits, n, side="right")) - 1

    def _blocks(self, c: int) -> int:
        self._class(self.limits[c])
        most = self.most_different(self.limits[c + 1] - 1)
        return most + most // 12 + 2  # a few more, as some stay empty

    def of(self, grams: np.ndarray) -> np.ndarray:
        n = len(grams)
        if n == 0:
            return grams
        values, out = mix(grams ^ _STEPS[9]), []
        if n <= self.boundary:
            total = values.sum(dtype=np.uint64)
            for left_out in range(n * (100 - self.percent) // 100 + 1):
                picks = np.array(list(combinations(range(n), left_out)), np.int64)
                out.append(mix(total - values[picks].sum(1, dtype=np.uint64) + np.uint64(n - left_out) * _STEPS[10]))
        if 100 * n >= self.percent * (self.boundary + 1):
            c = self._class(n)
            for own in [c, c + 1] if 100 * n >= self.percent * self.limits[c + 1] else [c]:
                out.append(self._block_hashes(grams, values, own))
        return np.concatenate(out)

    def _block_hashes(self, grams: np.ndarray, values: np.ndarray, c: int) -> np.ndarray:
        blocks = self._blocks(c)
        block = ((grams >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        begins = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        salt = np.uint64(c) * _STEPS[11]
        hashes = mix(np.add.reduceat(values, begins) + (block[begins] + np.uint64(1)) * _STEPS[12] + salt)
        if len(begins) <= self.most_different(len(grams)):
            # So few blocks are filled that a similar set may agree in empty ones alone: list those too.
            empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), block[begins])
            hashes = np.r_[hashes, mix((empty + np.uint64(1)) * _STEPS[12] + salt)]
        return hashes


def scanned(docs: DataFrame, shingle: int, schema: str, describe: Callable[[list[np.ndarray]], list[pa.Array]]) -> DataFrame:
    """doc_id and what ``describe`` makes of the documents' n-gram sets, by ``schema``.

    Rows go out slice by slice, as the sets of a whole batch take more room than its texts.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1), SPACED_WORDS):
                sets = list(shingle_sets(words, shingle))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, len(sets)), *describe(sets)], ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, {schema}")


def _sums(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64))


def sketch(grams: np.ndarray) -> bytes:
    """For each bit the parity of the n-grams that fall on it.

    An n-gram that two sets don't share changes one bit, so they differ in at least as many n-grams
    as their sketches do in bits.  Large sets have a bit for each n-gram, as all sketches that are
    too small for their sets look alike.
    """
    bits = max(SKETCH, 1 << (len(grams) - 1).bit_length()) if len(grams) else SKETCH
    return np.packbits(np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def document_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document: the size of its n-gram set, a 128-bit hash of it and its sketch."""
    return scanned(docs, shingle, "n_shingles long, hash_1 long, hash_2 long, sketch binary", lambda sets: [
        pa.array([len(s) for s in sets], pa.int64()), _sums(sets), _sums([mix(s ^ _STEPS[8]) for s in sets]),
        pa.array([sketch(s) for s in sets], pa.binary())])


def document_signatures(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Per document: half the hash of its n-gram set, and the set's signatures."""
    signatures = Signatures(percent)

    def describe(sets: list[np.ndarray]) -> list[pa.Array]:
        signs = [signatures.of(s) for s in sets]
        offsets = np.r_[0, np.cumsum([len(s) for s in signs])].astype(np.int32)
        flat = np.concatenate([np.zeros(0, np.uint64), *signs]).view(np.int64)
        return [_sums(sets), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))]

    return scanned(docs, shingle, "hash_1 long, signatures array<long>", describe)


def likely(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Which sets of a group can be similar to another one of it, by sizes and sketches.

    The halves of a longer sketch, combined by exclusive or, are the set's sketch of half the length.
    """
    lengths = np.array([len(s) for s in sketches])
    keep = np.zeros(len(sizes), bool)
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        larger = np.flatnonzero((lengths > length) & (percent * sizes <= 100 * sizes[own].max()))
        at = np.r_[own, larger]
        bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(sketches[k], np.uint64).reshape(-1, length // 8), 0) for k in at])
        for i, k in enumerate(own):
            rest = at[i + 1 :]
            apart = np.bitwise_count(bits[i + 1 :] ^ bits[i]).sum(1, dtype=np.int64)
            near = apart * (100 + percent) <= (sizes[rest] + sizes[k]) * (100 - percent)
            keep[k] |= near.any()
            keep[rest[near]] = True
    return keep


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(u, v) links that connect exactly the sets which are connected by similarity.

    Each set reached is compared with all those not reached yet, so sets that are similar to many
    others cost little.
    """
    order = np.argsort(ids, kind="stable")
    ids, sets = ids[order], [sets[k] for k in order]
    _, grams = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    own = [grams[e - s : e] for e, s in zip(ends, sizes)]
    mark = np.zeros(len(grams) + 1, bool)
    rest, flat = np.arange(len(sets)), grams
    links, reached = [], []
    while len(rest) or reached:
        if not reached:
            root, reached = rest[0], [rest[0]]
            flat, rest = flat[sizes[root] :], rest[1:]
        at = reached.pop()
        if not len(rest):
            continue
        mark[own[at]] = True
        common = np.add.reduceat(mark[flat], np.r_[0, np.cumsum(sizes[rest])[:-1]], dtype=np.int64)
        mark[own[at]] = False
        near = 100 * common >= percent * (sizes[at] + sizes[rest] - common)
        if near.any():
            links += [(int(ids[k]), int(ids[root])) for k in rest[near]]
            reached += rest[near].tolist()
            flat, rest = flat[np.repeat(~near, sizes[rest])], rest[~near]
    return links


def ngram_counts(docs: DataFrame, shingle: int) -> DataFrame:
    """How many n-grams of each task's texts fall on each counter: (row, counts), COUNTERS_IN_ROW counters to a row.

    Texts that share most of their n-grams fill the same counters in every task, so a row for each
    counter would repeat them all as often as there are tasks.
    """
    shift = np.uint64(65 - COUNTERS.bit_length())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for words in hashed_words(batch.column(0), SPACED_WORDS):
                for grams in shingle_sets(words, shingle):
                    found += np.bincount((grams >> shift).astype(np.int64), minlength=COUNTERS)
        rows = found.reshape(-1, COUNTERS_IN_ROW)
        at = np.flatnonzero(rows.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array([rows[k].tobytes() for k in at], pa.binary())], names=["row", "counts"])

    return docs.select("text").mapInArrow(count, "row long, counts binary")


def added_up(counts: DataFrame) -> np.ndarray:
    """All COUNTERS counters, each the sum over the rows that ``ngram_counts`` gives for it."""

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(COUNTERS_IN_ROW, np.int64)
        for one in rows["counts"]:
            total += np.frombuffer(one.as_py(), np.int64)
        return pa.table({"row": rows["row"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    total = np.zeros((COUNTERS // COUNTERS_IN_ROW, COUNTERS_IN_ROW), np.int64)
    for one in counts.groupBy("row").applyInArrow(add, "row long, counts binary").collect():
        total[one["row"]] = np.frombuffer(one["counts"], np.int64)
    return total.ravel()


def rarest_ngrams(docs: DataFrame, shingle: int, percent: int) -> Callable[[DataFrame], DataFrame]:
    """A function like ``document_signatures``, of which the signatures are a set's rarest n-grams in ``docs``.

    How frequent n-grams are is counted over all of ``docs``, in a table of fixed size.
    """
    shift = np.uint64(65 - COUNTERS.bit_length())
    frequency = added_up(ngram_counts(docs, shingle))

    def describe(sets: list[np.ndarray]) -> list[pa.Array]:
        first = [s[np.lexsort((s, frequency[s >> shift]))][: len(s) - -(-len(s) * percent // 100) + 1] for s in sets]
        offsets = np.r_[0, np.cumsum([len(s) for s in first])].astype(np.int32)
        flat = np.concatenate([np.zeros(0, np.uint64), *first]).view(np.int64)
        return [_sums(sets), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))]

    return lambda some: scanned(some, shingle, "hash_1 long, signatures array<long>", describe)


def inverted_lists(docs: DataFrame, copies: DataFrame, sign: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(hub, doc_id) of each document and one chosen document, the hub, of every list it is in.

    ``sign`` gives documents their signatures, and a list holds those with one signature.  ``copies``
    (doc_id, hash_1) are left out.  A list's hub is its first document.  A list that holds
    a good part of all documents would be one task's work, so such lists are found in a sample
    first: they take their hub from there, and their rows are dealt out evenly.
    """
    copies = bounded_broadcast(copies)

    def signed(some: DataFrame) -> DataFrame:
        return sign(some).join(copies, ["doc_id", "hash_1"], "left_anti").select(F.explode("signatures").alias("signature"), "doc_id")

    long = stored(signed(bounded_sample(docs, SAMPLE_DOCUMENTS)).groupBy("signature").agg(
        F.min("doc_id").alias("known"), F.count("*").alias("n")).where(F.col("n") >= FREQUENT).drop("n"), "long-lists")
    spread = F.when(F.col("known").isNull(), F.col("signature")).otherwise(F.xxhash64("doc_id"))
    first = F.min("doc_id").over(Window.partitionBy("signature"))
    return (signed(docs).join(bounded_broadcast(long), "signature", "left").select(spread.alias("signature"), "doc_id", "known")
            .withColumn("hub", F.coalesce("known", first)).where("hub != doc_id").select("hub", "doc_id").distinct())


def groups_to_compare(docs: DataFrame, copies: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(hub, doc_id, size) of groups in which similar documents meet, the hub included; small ones have size 1."""

    def sized(lists: DataFrame) -> DataFrame:
        sizes = lists.groupBy("hub").agg((F.count("*") + 1).alias("size")).where(F.col("size") > GROUP)
        members = lists.union(lists.select("hub", "hub").distinct())
        return members.join(bounded_broadcast(stored(sizes, "group-sizes")), "hub", "left").withColumn("size", F.coalesce("size", F.lit(1)))

    groups = sized(stored(inverted_lists(docs, copies, lambda some: document_signatures(some, shingle, percent)), "ngram-lists"))
    crowded = stored(groups.where("size > 1").select("doc_id").distinct(), "crowded")
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text").join(bounded_broadcast(crowded), "doc_id", "left_semi"), "crowded-texts")
    lists = stored(inverted_lists(texts, copies, rarest_ngrams(texts, shingle, percent)), "rare-lists")
    return groups.where("size = 1").union(sized(lists))


def with_anchors(members: DataFrame) -> DataFrame:
    """Deal groups (hub, doc_id, size) into pieces (one, two); a group's anchors are in all of its pieces."""
    pieces = F.ceil(F.col("size") / GROUP).cast("int")
    anchor = (pieces > 1) & (F.pmod(F.xxhash64("doc_id", F.lit("anchor")), F.col("size")) < ANCHORS)
    own = F.pmod(F.xxhash64("doc_id"), pieces).cast("int")
    at = F.when(anchor, F.sequence(F.lit(0), pieces - 1)).otherwise(F.array(own))
    return members.select("hub", F.explode(at).alias("one"), F.lit(0).alias("two"), "doc_id", anchor.alias("anchor"))


def across_pieces(members: DataFrame, near: DataFrame) -> DataFrame:
    """Deal what is left to compare in groups of several pieces: documents not ``near`` the main anchors, with all.

    Pieces of those documents meet each other, and pieces of the near ones, which have negative numbers.
    """
    done = near.where("near").select("hub", F.col("u").alias("doc_id")).distinct().withColumn("near", F.lit(True))
    large = stored(members.where(F.col("size") > GROUP).select("hub", "doc_id").join(done, ["hub", "doc_id"], "left"), "large-groups")
    pieces = lambda which: F.ceil(F.count_if(which) / GROUP).cast("int")
    open_ = F.col("near").isNull()
    counts = large.groupBy("hub").agg(pieces(open_).alias("open"), pieces(~open_).alias("closed")).where("open > 0")
    large = large.join(bounded_broadcast(stored(counts, "open-pieces")), "hub")
    own = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    left = large.where(open_).select("hub", "doc_id", own("open").alias("own"), F.explode(
        F.sequence(-F.col("closed"), F.col("open") - 1)).alias("other"))
    left = left.select("hub", F.when(F.col("other") < 0, F.col("own")).otherwise(F.least("own", "other")).alias("one"),
                       F.when(F.col("other") < 0, F.col("other")).otherwise(F.greatest("own", "other")).alias("two"), "doc_id")
    right = large.where(~open_).select("hub", F.explode(F.sequence(F.lit(0), F.col("open") - 1)).alias("one"),
                                       (-1 - own("closed")).alias("two"), "doc_id")
    return left.union(right).withColumn("anchor", F.lit(False))


def compared(docs: DataFrame, members: DataFrame, sketches: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (hub, u, v, near) within each piece of ``members``; ``near`` where they lead to the main anchors.

    The main anchors are the most that are linked with one another.  Similar anchors pass the
    sketches in every piece, so all pieces agree on them.
    """
    piece = ["hub", "one", "two"]

    def sift(rows: pa.Table) -> pa.Table:
        keep = likely(rows["n_shingles"].to_numpy(), rows["sketch"].to_pylist(), percent)
        return rows.select([*piece, "doc_id", "anchor"]).filter(pa.array(keep))

    members = stored(members.join(sketches, "doc_id").groupBy(*piece).applyInArrow(
        sift, "hub long, one int, two int, doc_id long, anchor boolean"), "likely-members")

    def compare(rows: pa.Table) -> pa.Table:
        sets = [s for words in hashed_words(rows["text"], SPACED_WORDS) for s in shingle_sets(words, shingle)]
        ids, anchors = rows["doc_id"].to_numpy(), np.flatnonzero(rows["anchor"].to_numpy())
        links, main = linked(ids, sets, percent), None
        if len(anchors) > 1:
            roots = Counter(v for _, v in linked(ids[anchors], [sets[k] for k in anchors], percent))
            if roots:
                first = min(roots, key=lambda v: (-roots[v], v))
                main = dict(links).get(first, first)
                links.append((main, main))
        return pa.table({"hub": pa.array([rows["hub"][0].as_py()] * len(links), pa.int64()),
                         "u": pa.array([u for u, _ in links], pa.int64()), "v": pa.array([v for _, v in links], pa.int64()),
                         "near": pa.array([v == main for _, v in links], pa.bool_())})

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(bounded_broadcast(members), "doc_id")
    return texts.groupBy(*piece).applyInArrow(compare, "hub long, u long, v long, near boolean")


def similar_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Groups of similar documents: (doc_id, n_shingles, component_id).

    Texts are lower-cased (A-Z) and split at ASCII white space.  Two documents are linked when their
    sets of ``shingle``-word n-grams have a Jaccard similarity of at least ``percent`` / 100; a text
    with fewer words is one n-gram.  ``component_id`` is the least doc_id reachable over links.
    Null texts and texts without words are linked with nothing.  Every row gets a row; other columns
    of ``docs`` are ignored.
    """
    sets = stored(document_sets(docs, shingle), "ngram-sets")
    key = ["n_shingles", "hash_1", "hash_2"]
    distinct = stored(sets.where("n_shingles > 0").groupBy(*key).agg(
        F.min("doc_id").alias("first_id"), F.first("sketch").alias("sketch")), "distinct-sets")
    copies = stored(sets.join(distinct, key).where("doc_id != first_id").select("doc_id", "hash_1").distinct(), "copies")
    members = groups_to_compare(docs, copies, shingle, percent)
    sketches = distinct.select(F.col("first_id").alias("doc_id"), "n_shingles", "sketch")
    near = stored(compared(docs, with_anchors(members), sketches, shingle, percent), "near-anchors")
    rest = compared(docs, across_pieces(members, near), sketches, shingle, percent)
    links = near.select("u", "v").union(rest.select("u", "v"))
    groups = connected_components(links)
    named = distinct.join(groups, distinct.first_id == groups.id, "left").select(
        *key, F.coalesce("component", "first_id").alias("component_id"))
    return sets.select("doc_id", *key).join(named, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def unique_documents(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One document of each group of similar ones, that with the least doc_id, in the columns of ``docs``.

    Of rows that share a doc_id one stays, whichever it is.  Rows without doc_id stay too.
    """
    kept = F.max("component_id") == F.col("doc_id")
    known = stored(similar_groups(docs, shingle, percent).where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        kept.alias("kept"), F.count("*").alias("n")).where("NOT kept OR n > 1"), "double-documents")
    # Few documents go, so their ids are sent to the texts wherever their number allows it.
    once = docs.join(bounded_broadcast(known.select("doc_id")), "doc_id", "left_anti")
    again = known.where("kept")
    if not again.isEmpty():
        once = once.unionByName(docs.join(bounded_broadcast(again), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return once.select([F.col(f"`{c}`") for c in docs.columns])


def trigram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of at least 0.9 between their sets of 3-word n-grams."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle=3, percent=90)
