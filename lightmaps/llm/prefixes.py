"""Prefix trees of conversations, for the text that conversations share from their start.

Every different turn gets a number, and conversations become sequences of these numbers.  Sorted
ranges of sequences go to tasks, of which each builds a ternary search tree of its range.  Nodes
that neighbouring ranges share lie on the path to a range's first or last sequence.  What a range
counts twice there follows from the length of the common start of the two sequences that meet at
its border, so these nodes' figures only need to be added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lightmaps.llm.storage import stored

#: Turns that one range should hold at most; a longer conversation has a range to itself.
RANGE_TURNS = 500_000
#: A conversation may take its first turns, fewer than this, from the first one of its hundred.
HEADS = 6


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as numbers, with their code points.

    Turns are ordered by ``turn``, null first, then by role and text, which count as empty if null.
    Equal turns have equal numbers.  Rows without conv_id belong to no conversation.
    """
    texts = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = stored(texts.select("conv_id", F.row_number().over(order).alias("place"), F.length("text").alias("points"),
                                F.xxhash64("role", "text").alias("a"), F.xxhash64("text", F.lit(1), "role").alias("b")), "turns")
    numbers = stored(turns.select("a", "b").distinct().select("a", "b", F.monotonically_increasing_id().alias("code")), "numbers")
    return turns.join(numbers, ["a", "b"]).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "code", "points"))).alias("turns"))


def with_shared_heads(turns: DataFrame) -> DataFrame:
    """Conversations that begin with the first turns of the first conversation of their hundred.

    A checksum of conv_id says how many turns are replaced.  Conversations of a hundred whose first
    one is missing just lose these turns.
    """
    own, first = F.col("turns"), F.col("conv_id") - F.pmod("conv_id", F.lit(100))
    firsts = turns.where(F.pmod("conv_id", F.lit(100)) == 0).select(F.col("conv_id").alias("first"), F.slice("turns", 1, HEADS - 1).alias("head"))
    taken = (F.crc32(F.col("conv_id").cast("string")) % HEADS).cast("int")
    none = F.slice(own, 1, 0)
    return turns.join(firsts, first == F.col("first"), "left").select("conv_id", F.concat(
        F.slice(F.coalesce("head", none), F.lit(1), taken), F.slice(own, taken + 1, F.greatest(F.size(own), F.lit(1)))).alias("turns"))


class SearchTree:
    """A ternary search tree of sequences; its nodes carry figures of the prefix tree that it holds.

    Node 0 is the empty sequence.  ``low`` and ``high`` lead to siblings, ``down`` to a node's
    children, ``up`` to the node that a child extends.
    """

    def __init__(self) -> None:
        self.code, self.low, self.high, self.down, self.up = [0], [0], [0], [0], [0]
        self.depth, self.points, self.ends = [0], [0], [[]]

    def insert(self, codes: list[int], points: list[int]) -> list[int]:
        """Add a sequence; return the nodes of all its starts, the shortest first."""
        path, at = [0], 0
        for code, size in zip(codes, points):
            links, link, node = self.down, at, self.down[at]
            while node and self.code[node] != code:
                links, link = (self.low if code < self.code[node] else self.high), node
                node = links[node]
            if not node:
                node = links[link] = len(self.code)
                self.code.append(code)
                for links in (self.low, self.high, self.down):
                    links.append(0)
                self.up.append(at)
                self.depth.append(len(path))
                self.points.append(size)
                self.ends.append([])
            at = node
            path.append(at)
        return path

    def figures(self) -> tuple[list[int], list[int], list[int], list[int], list[int]]:
        """Per node: smallest member, members, children, childless nodes below, code points saved below."""
        size = len(self.code)
        least = [min(e, default=None) for e in self.ends]
        members, children, leaves, saved = [len(e) for e in self.ends], [0] * size, [0] * size, [0] * size
        # A node is made after the one it extends, so the way back meets all children first.
        for node in range(size - 1, -1, -1):
            saved[node] += (members[node] - 1) * self.points[node]
            leaves[node] += not children[node]
            if node:
                up = self.up[node]
                if least[up] is None or least[node] < least[up]:
                    least[up] = least[node]
                members[up] += members[node]
                children[up] += 1
                leaves[up] += leaves[node]
                saved[up] += saved[node]
        return least, members, children, leaves, saved


def medians(size: int) -> Iterator[int]:
    """All places of a sorted list, the middle of every part before the parts beside it."""
    parts = [(0, size)]
    while parts:
        a, b = parts.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            parts += [(middle + 1, b), (a, middle)]


NODE = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "parent_conv_id long, key binary, parent_key binary, part int, ends string")


def _nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one range.  Nodes that another range shares have a key and incomplete figures.

    ``before`` and ``after`` are the turns that the range's first and last sequence have in common
    with the neighbouring range, -1 without a neighbour.
    """
    part, before, after = (rows[c][0].as_py() for c in ("part", "before", "after"))
    found = sorted(zip(rows["codes"].to_pylist(), rows["conv_id"].to_pylist(), rows["points"].to_pylist()))
    kinds = [k for k, row in enumerate(found) if not k or row[0] != found[k - 1][0]]
    tree, last = SearchTree(), [*kinds[1:], len(found)]
    borders = {}
    for m in medians(len(kinds)):
        codes, _, points = found[kinds[m]]
        path = tree.insert(codes, points)
        tree.ends[path[-1]] = [conv for _, conv, _ in found[kinds[m] : last[m]]]
        if m == 0:
            borders[0] = path
        if m == len(kinds) - 1:
            borders[1] = path
    least, members, children, leaves, saved = tree.figures()
    keys: dict[int, bytes] = {}
    for path, shared in ((borders[0], before), (borders[1], after)):
        digest = blake2b(digest_size=16)
        for node in path[: shared + 1]:
            if node:
                digest.update(tree.code[node].to_bytes(8, "little", signed=True))
            keys[node] = digest.digest()
    # The next range counts these nodes too: one child each but for the last, the end as a childless node,
    # and one text fewer is saved than if all members were in one range.
    text = 0
    for depth in range(after, -1, -1):
        node = borders[1][depth]
        text += tree.points[node]
        children[node] -= depth < after
        leaves[node] -= len(borders[1]) == after + 1
        saved[node] += text
    up = [None if not k else u for k, u in enumerate(tree.up)]
    ends = [",".join(map(str, e)) for e in tree.ends]
    return pa.table([
        least, tree.depth, members, children, leaves, saved,
        [None if u is None or u in keys else least[u] for u in up], [keys.get(k) for k in range(len(up))],
        [None if u is None else keys.get(u) for u in up], [part] * len(up),
        [e if k in keys else sha256(e.encode()).hexdigest() for k, e in enumerate(ends)],
    ], schema=pa.schema([*((c, pa.int64()) for c in ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "parent_conv_id")),
                         ("key", pa.binary()), ("parent_key", pa.binary()), ("part", pa.int32()), ("ends", pa.string())]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key of its parts' texts, joined by commas; rows are sorted by key and part."""
    key, digest, schema = None, None, pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for at, text in zip(batch["key"].to_pylist(), batch["ends"]):
            if at != key:
                if digest:
                    done.append({"key": key, "ends_sha256": digest.hexdigest()})
                key, digest = at, sha256()
            else:
                digest.update(b",")
            digest.update(text.as_buffer())
        yield pa.RecordBatch.from_pylist(done, schema)
    if digest:
        yield pa.RecordBatch.from_pylist([{"key": key, "ends_sha256": digest.hexdigest()}], schema)


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row per different start of the sequences in ``turns`` (conv_id, turns), the empty one included.

    conv_id: the smallest conversation that begins so; depth: its turns; parent_conv_id: that of the
    start with one turn fewer; n_convs: conversations that begin so; n_children and n_leaves: starts
    with one turn more, and starts that nothing extends; saved_tokens: code points saved by storing
    each start's last turn once, over all starts that extend this one; ends_sha256: a digest of the
    conversations that end here.  Each conv_id may occur once.  Without conversations there is no row.
    """
    spark = turns.sparkSession
    rows = stored(turns.select("conv_id", F.col("turns.code").alias("codes"), F.col("turns.points").alias("points")), "sequences")
    total = rows.agg(F.sum(F.size("codes") + 1)).first()[0] or 0
    count = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // RANGE_TURNS))
    rows = stored(rows.repartitionByRange(count, "codes", "conv_id").withColumn("part", F.spark_partition_id()), "ranges")

    def common(a: str, b: str):
        differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
        return F.when(F.col(a).isNull() | F.col(b).isNull(), -1).when(differ == 0, F.size(a)).otherwise(differ - 1).cast("int")

    edge = F.struct("codes", "conv_id")
    order = Window.orderBy("part")
    borders = rows.groupBy("part").agg(F.min(edge)["codes"].alias("first"), F.max(edge)["codes"].alias("last")).select(
        "part", "first", "last", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("next")).select(
        "part", common("previous", "first").alias("before"), common("last", "next").alias("after"))
    nodes = stored(rows.join(borders, "part").groupBy("part").applyInArrow(_nodes, NODE), "nodes")

    shared = nodes.where("key IS NOT NULL")
    digests = (shared.where("ends != ''").select("key", "part", "ends").repartition("key").sortWithinPartitions("key", "part")
               .mapInArrow(_digests, "key binary, ends_sha256 string"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = stored(shared.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"), *sums)
                    .join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256))), "merged")
    names = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("named"))
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    own = nodes.where("key IS NULL").withColumnRenamed("ends", "ends_sha256")
    inner = own.where("parent_key IS NULL").select("conv_id", "depth", "parent_conv_id", *figures)
    columns = ["parent_key", "conv_id", "depth", *figures]
    outer = own.where("parent_key IS NOT NULL").select(*columns).union(merged.select(*columns)).join(names, "parent_key", "left")
    return inner.union(outer.select("conv_id", "depth", F.col("named").alias("parent_conv_id"), *figures))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """What conversations share from their start, where each hundred shares the first one's turns."""
    return prefix_tree(with_shared_heads(numbered_turns(spark.read.parquet(f"{folder}/conversations.parquet"))))
