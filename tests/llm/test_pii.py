"""Personal data against a plain search.  All data here is made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

from lightmaps.llm.pii import KINDS, find_personal_data, grow, personal_data_report, redacted

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute_force(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    listed = ",".join(f"{k}:{a}:{b}" for k, a, b in out)
    return *(sum(k == kind for k, _, _ in out) for kind in PATTERNS), hashlib.sha256(listed.encode()).hexdigest()


SECRET = 'token = "0123456789abcdef0123"'
TEXTS = [
    "a@b.com_x@y.z.org x@y a.b@c-d.e", "1.2.3.4.5.6.7.8 and 256.1.1.1 0.0.0.0255", "4111 1111 1111 1111, 4111-1111-1111-1112",
    "+1 (555) 010-9999. +49 1 +123456789012345678", "é😀 mail@example.org 😀 4111111111111111 ü", "5" * 3000, "a." * 2000 + "@x.y", "1 2 " * 500,
    f"Here is {SECRET} and more",
]


def test_report_equals_a_plain_search(spark, write_tables, odd_documents):
    rnd = random.Random(8)
    texts = TEXTS + ["".join(rnd.choice(["4111111111111111", "1.1", ".", "@", "a", "+", "1", "-", " ", "(", "b.c", "é"]) for _ in range(40)) for _ in range(300)]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    rows = personal_data_report(spark, write_tables(documents=docs)).collect()
    wanted = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == len(wanted)
    for r in rows:
        assert tuple(r)[1:6] == brute_force(wanted[r.doc_id]), wanted[r.doc_id]
        base = ",".join(s for s in r.spans.split(",") if s.split(":")[0] in PATTERNS)
        assert hashlib.sha256(base.encode()).hexdigest() == r.base_sha256
    assert {r.spans for r in rows if r.doc_id == 108} == {f"secret:8:{8 + len(SECRET)}"}


def test_redacted(spark, odd_documents):
    docs = odd_documents.unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string"), True)
    out = {r.doc_id: r for r in redacted(docs).collect()}
    assert redacted(docs).columns == docs.columns and len(out) == docs.count()
    assert out[104].text == "é😀 [email] 😀 [card] ü" and out[104].n_chars == len(out[104].text)
    assert out[108].text == "Here is [secret] and more"
    assert {i: r.text for i, r in out.items() if i < 100} == {r.doc_id: r.text for r in odd_documents.collect()}
    assert redacted(odd_documents.limit(0)).count() == 0


def test_thresholds_keep_the_wanted_precision():
    counts = [((4, d, 0, 0, 0, 0, 0, 0), 100, good) for d, good in ((1, 5), (2, 50), (3, 95), (4, 99))]
    trees = grow(counts, precision=0.9)
    assert [trees.value(x) >= trees.thresholds[4] for x, _, _ in counts] == [False, False, True, True]
    assert grow([]).trees == []


def with_check_digit(start):
    return next(f"{start}{d}" for d in range(10) if luhn(f"{start}{d}"))


def test_numbers_that_pass_their_check_can_be_rejected(spark):
    """Made-up account numbers of 15 digits, and order numbers of 13 that only half of the texts call so."""
    accounts = [with_check_digit(37828224631000 + 7 * i) for i in range(60)]
    orders = [with_check_digit(200000000000 + 7 * i) for i in range(60)]
    texts = [f"Please pay from {a} today" for a in accounts] + [f"About {o} then" for o in orders] + [f"Your order no. {o} has left" for o in orders[::2]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [KINDS[s.kind].name for s in r.spans] for r in find_personal_data(docs).collect()}
    assert all(found[i] == ["account"] for i in range(60))
    assert all(found[i] == [] for i in range(60, len(texts)))


def test_thresholds_come_from_held_out_spans():
    row = lambda digits, n, good: ((4, digits, 0, 0, 0, 0, 0, 0), n, good)
    counts = [row(1, 100, 5), row(2, 100, 95)]
    accepted = lambda trees: [trees.value(x) >= trees.thresholds.get(4, float("inf")) for x, _, _ in counts]
    assert accepted(grow(counts)) == [False, True]
    assert accepted(grow(counts, [row(1, 9, 9), row(2, 9, 9)])) == [True, True]
    assert accepted(grow(counts, [row(1, 9, 0), row(2, 9, 5)])) == [False, False]


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([("kept", 1, 2, "write to me@example.org", "row")], "found string, proposed int, `a.b` int, text string, row string")
    assert [tuple(r) for r in redacted(docs).collect()] == [("kept", 1, 2, "write to [email]", "row")]
