"""Prefix trees against a dictionary of all starts."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from lightmaps.llm import prefixes


def brute(rows):
    convs = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(ts)] for c, ts in convs.items()}
    built = {}
    for c, ts in convs.items():
        h = zlib.crc32(str(c).encode()) % 6
        built[c] = tuple(convs.get(c - c % 100, [])[:h] + ts[h:])
    members = {}
    for c in sorted(built):
        for d in range(len(built[c]) + 1):
            members.setdefault(built[c][:d], []).append(c)
    out = []
    for node, found in members.items():
        below = [n for n in members if n[: len(node)] == node]
        kids = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in found if built[c] == node)
        out.append((found[0], len(node), members[node[:-1]][0] if node else None, len(found), len(kids), leaves, saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def check(spark, rows, partitions):
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, code string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = prefixes.prefix_tree(prefixes.with_shared_heads(prefixes.numbered_turns(table)))
        columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
        assert sorted((tuple(r) for r in got.select(*columns).collect()), key=str) == brute(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("partitions", [1, 7])
def test_equals_all_starts(spark, partitions):
    rng = random.Random(partitions)
    rows = []
    for conv in [*range(0, 60), *range(95, 130), *range(207, 220), 1000, 10**12]:
        for turn in range(rng.choice([0, 1, 2, 3, 5, 9])):
            # Made-up turns with few different texts, so that many conversations agree.
            rows.append((conv, turn, rng.choice(["user", "user", None]), rng.choice(["", "é", "hello", "hello", None])))
    rows += [(3, None, "system", "first"), (3, 1, "user", "again"), (3, 1, "user", "again"), (None, 1, "user", "lost")]
    check(spark, rows, partitions)


def test_one_conversation_repeated_over_all_ranges(spark):
    rows = [(conv, turn, "user", "same" * turn) for conv in range(100, 160) for turn in range(7)]
    check(spark, rows + [(161, t, "user", "same" * t) for t in range(300)], 9)


def test_empty_table(spark):
    check(spark, [], 3)
