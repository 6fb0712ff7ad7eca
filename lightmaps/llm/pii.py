"""Find and redact personal data with DataFrame expressions only.

Generators propose spans with a high recall; a span may be proposed as several kinds.  Each kind has
a validity check, such as a card number's check digit.  Many numbers pass it and are no personal data,
such as order numbers.  Texts often name them, but not everywhere: a value that is called an order
number once is one wherever it stands.  From these labels boosted trees learn how likely a span of some
format in some context is to be personal.  As every feature takes a few values only, the corpus reduces
to a small table of counts, from which the trees are grown; they are applied as plain column expressions.
A span of a base kind counts whenever it is valid; one of the other kinds also needs a score above its
kind's threshold, which gives a stated precision on values that the trees have not seen.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import groupby
from math import exp, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lightmaps.llm.storage import stored


class Kind(NamedTuple):
    """``needs``: a string without which a text can't hold a span of this kind."""

    name: str
    pattern: str
    needs: str
    base: bool


#: In the order in which spans are listed.  Repeated groups are possessive, so long runs take no stack.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", True),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", True),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "", True),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", True),
    Kind("account", r"[0-9](?:[ -]?[0-9])++", "", False),
    Kind("local_phone", r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", "", False),
    Kind("secret", r"(?i)(?<![a-z0-9])(?:token|secret|password|passwd|api[_-]?key|access[_-]?key) ?[:=] ?[\"']?[a-z0-9_/+=.-]{8,}+[\"']?", "", False),
)
#: Share of personal data among the spans above a threshold, trees and their learning rate.
PRECISION, TREES, RATE = 0.9, 12, 0.5
#: One value in so many is kept from the trees, to set the thresholds.
HELD_OUT = 4
#: Characters around a span that are its context.
CONTEXT = 24

#: What a text calls a number that is not personal, right before it.
IMPERSONAL = (r"(?i)(?<![\p{L}])(?:article|build|catalogue|figure|invoice|isbn|issn|item|model|order|page|parcel|part|product|receipt|release|"
              r"section|serial|sku|ticket|tracking|version)(?: (?:code|id|is|no|nr|number))*[ .:#=]*$")

SPANS = "array<struct<kind:int,start:int,end:int,value:string,before:string,after:string>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for an expression that uses it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def located(text: Column, number: int, kind: Kind) -> Column:
    """All matches of a kind's pattern with their places, in code points, and their surroundings.

    The pieces between the matches and the matches themselves, in turn, make up the whole text.
    """
    none = F.array().cast(SPANS)

    def places(found: Column, pieces: Column) -> Column:
        def step(done: Column, k: Column) -> Column:
            value, before = F.get(found, k), F.get(pieces, k)
            start = done["at"] + F.length(before)
            end = start + F.length(value)
            span = F.struct(F.lit(number).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"),
                            F.right(before, F.lit(CONTEXT)).alias("before"), F.left(F.get(pieces, k + 1), F.lit(CONTEXT)).alias("after"))
            return F.struct(F.concat(done["spans"], F.array(span)).cast(SPANS).alias("spans"), end.alias("at"))

        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), F.struct(none.alias("spans"), F.lit(0).alias("at")), step)["spans"]

    spans = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, let(F.split(text, kind.pattern, -1), lambda pieces: places(found, pieces))).otherwise(none))
    return F.when(text.contains(kind.needs), spans).otherwise(none) if kind.needs else spans


def valid(span: Column) -> Column:
    """Whether a span passes its kind's check."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    n, luhn = F.length(digits), F.call_function("luhn_check", digits)
    octets = F.forall(F.split(span["value"], r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))
    mixed = span["value"].rlike("[0-9]") & span["value"].rlike("[:=].*[A-Za-z]")
    checks = {
        "email": F.lit(True), "ip": octets, "card": n.between(16, 19) & luhn, "phone": n.between(8, 15),
        "account": n.between(13, 15) & luhn, "local_phone": n == 10, "secret": mixed}
    return reduce(lambda rest, k: F.when(span["kind"] == k, checks[KINDS[k].name]).otherwise(rest), range(len(KINDS)), F.lit(False))


def features(span: Column) -> list[Column]:
    """Small whole numbers that describe a span's format and context, but not its check."""
    value, before, after = span["value"], span["before"], span["after"]
    flag = lambda c: F.coalesce(c.cast("int"), F.lit(0))
    return [
        span["kind"], F.least(F.length(F.regexp_replace(value, "[^0-9]", "")), F.lit(20)), F.least(F.length(value), F.lit(40)).cast("int"),
        flag(value.rlike("[0-9][ .()-]+[0-9]")), flag(before.rlike(r"[\p{L}\p{N}_$€£#]$")), flag(after.rlike(r"^[\p{L}\p{N}_%°]")),
        flag(before.rlike("(?i)(?:phone|tel|call|mobile|fax|card|visa|account|mail|contact|address|host|server)[^.]*$")),
        flag(before.rlike(IMPERSONAL))]


class Trees(NamedTuple):
    """Two-level trees (feature, cut, (feature, cut, low, high), (feature, cut, low, high)) and thresholds."""

    trees: list[tuple]
    thresholds: dict[int, float]

    def score(self, values: list[Column]) -> Column:
        """The sum of the trees' leaves, as an expression."""
        branch = lambda f, cut, low, high: F.when(values[f] <= cut, low).otherwise(high)
        leaf = lambda t: branch(t[0], t[1], F.lit(t[2]), F.lit(t[3]))
        return reduce(lambda a, b: a + b, (branch(f, cut, leaf(low), leaf(high)) for f, cut, low, high in self.trees), F.lit(0.0))

    def value(self, row: tuple[int, ...]) -> float:
        """The same sum for one row of features."""
        total = 0.0
        for f, cut, low, high in self.trees:
            f, cut, low, high = low if row[f] <= cut else high
            total += low if row[f] <= cut else high
        return total


def grow(counts: list[tuple[tuple[int, ...], int, int]], held_out: Sequence[tuple[tuple[int, ...], int, int]] = (),
         trees: int = TREES, precision: float = PRECISION) -> Trees:
    """Boost trees on (features, spans, personal spans) by Newton steps, then set each kind's threshold.

    The threshold is the lowest for which at least ``precision`` of a kind's spans above it in ``held_out``
    are personal; a kind that has none there is judged by ``counts``.
    """
    margins = [0.0] * len(counts)
    grown: list[tuple] = []

    def split(rows: list[int], grads: list[tuple[float, float]]) -> tuple[float, int, int, float, float]:
        """The best (gain, feature, cut, low leaf, high leaf) for these rows."""
        g, h = (sum(grads[k][i] for k in rows) for i in (0, 1))
        best = (0.0, 0, 10**6, RATE * g / (h + 1), 0.0)
        for f in range(len(counts[0][0])):
            low_g = low_h = 0.0
            for cut, same in groupby(sorted(rows, key=lambda k: counts[k][0][f]), key=lambda k: counts[k][0][f]):
                for k in same:
                    low_g, low_h = low_g + grads[k][0], low_h + grads[k][1]
                high_g, high_h = g - low_g, h - low_h
                gain = low_g**2 / (low_h + 1) + high_g**2 / (high_h + 1) - g**2 / (h + 1)
                if gain > best[0] + 1e-9:
                    best = (gain, f, cut, RATE * low_g / (low_h + 1), RATE * high_g / (high_h + 1))
        return best

    for _ in range(trees if counts else 0):
        odds = [1 / (1 + exp(-m)) for m in margins]
        grads = [(good - n * p, n * p * (1 - p)) for (_, n, good), p in zip(counts, odds)]
        _, f, cut, _, _ = split(list(range(len(counts))), grads)
        sides = [[k for k, c in enumerate(counts) if (c[0][f] <= cut) == low] for low in (True, False)]
        low, high = (split(side, grads)[1:] if side else (0, 0, 0.0, 0.0) for side in sides)
        grown.append((f, cut, low, high))
        model = Trees(grown[-1:], {})
        margins = [m + model.value(c[0]) for m, c in zip(margins, counts)]
    model, thresholds = Trees(grown, {}), {}
    for kind in range(len(KINDS)):
        own = [c for c in held_out if c[0][0] == kind] or [c for c in counts if c[0][0] == kind]
        rows = sorted(((model.value(x), n, good) for x, n, good in own), reverse=True)
        seen = right = 0
        enough = False
        for score, same in groupby(rows, key=lambda r: r[0]):
            if enough:
                thresholds[kind] = score + 1e-6
            for _, n, good in same:
                seen, right = seen + n, right + good
            enough = right >= precision * seen
        if enough:
            thresholds[kind] = float("-inf")
    return Trees(grown, thresholds)


def proposed(docs: DataFrame) -> DataFrame:
    """``docs`` with all proposed spans, kind by kind, in ``proposed``; null texts have none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    card, account = (next(k for k, kind in enumerate(KINDS) if kind.name == name) for name in ("card", "account"))

    def every(numbers: Column) -> Column:
        """All kinds in order; cards and accounts are the same numbers."""
        own = {card: numbers, account: F.transform(numbers, lambda s: s.withField("kind", F.lit(account)))}
        return F.concat(*[own.get(k, located(text, k, kind)) for k, kind in enumerate(KINDS)])

    long_numbers = F.filter(located(text, card, KINDS[card]), lambda s: F.length(s["value"]) >= 13)
    return docs.withColumn("proposed", let(long_numbers, every))


def learn(spans: DataFrame) -> Trees:
    """Grow trees from every proposed span; only counts for each combination of features are collected.

    A span is personal if it passes its check and no text calls its value something else.
    """
    span = F.col("span")
    named = [f.cast("int").alias(f"f{k}") for k, f in enumerate(features(span))]
    columns = [f"f{k}" for k in range(len(named))]
    value = F.xxhash64(F.regexp_replace(span["value"], "[^0-9A-Za-z]", "")).alias("value")
    rows = spans.select(F.explode("proposed").alias("span")).select(
        *named, value, valid(span).cast("int").alias("valid"), span["before"].rlike(IMPERSONAL).alias("other"))
    # However often a value occurs, it has one row for each combination of features from here on.
    values = rows.groupBy(*columns, "value").agg(F.count("*").alias("n"), F.sum("valid").alias("good"), F.max("other").alias("other"))
    personal = F.when(F.max("other").over(Window.partitionBy("value")), 0).otherwise(F.col("good"))
    held = (F.pmod("value", F.lit(HELD_OUT)) == 0).alias("held")
    counts = (values.select(*columns, held, "n", personal.alias("good"))
              .groupBy(*columns, "held").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).orderBy(*columns, "held").collect())
    part = lambda held: [(tuple(r)[: len(columns)], r.n, r.good) for r in counts if r.held == held]
    return grow(part(False), part(True))


def selected(trees: Trees) -> Column:
    """The spans of ``proposed`` that count, in their order, without those of other kinds that overlap base ones."""
    right = F.filter("proposed", valid)
    base = sum(kind.base for kind in KINDS)
    sure = F.filter(right, lambda s: s["kind"] < base)
    limit = lambda s: reduce(lambda rest, k: F.when(s["kind"] == k, trees.thresholds[k]).otherwise(rest), trees.thresholds, F.lit(float("inf")))
    more = F.filter(right, lambda s: (s["kind"] >= base) & (trees.score(features(s)) >= limit(s)))
    apart = F.filter(more, lambda s: ~F.exists(sure, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return F.when(F.size("proposed") > 0, F.concat(sure, apart)).otherwise(F.col("proposed"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, text, spans) of every row of ``docs`` (doc_id, text); other columns are ignored.

    A span has its kind's index in ``KINDS``, start and end in code points, value and context.  Null
    and empty texts have none.  Repeated rows each get a row.
    """
    few = proposed(docs.select("doc_id", "text"))
    trees = learn(stored(few.where(F.size("proposed") > 0).select("proposed"), "proposed-spans"))
    return few.select("doc_id", "text", selected(trees).alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets, such as ``[email]``.

    ``n_chars``, where there is one, follows the text.  Null and clean texts stay as they are, and so
    do all other columns, whatever their names.  Repeated rows stay repeated.
    """
    few = proposed(docs.select("text"))
    trees = learn(stored(few.where(F.size("proposed") > 0).select("proposed"), "proposed-spans"))
    names = F.array(*[F.lit(f"[{kind.name}]") for kind in KINDS])
    spans = F.array_sort(F.transform(F.col("found"), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    text = F.col("text")

    def cut(done: Column, s: Column) -> Column:
        """Append what stands before a span and its replacement; of overlapping spans the first one counts."""
        kept = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.element_at(names, s["kind"] + 1))
        ahead = s["start"] >= done["at"]
        return F.struct(F.when(ahead, kept).otherwise(done["out"]).alias("out"), F.greatest(done["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    whole = F.aggregate(spans, start, cut, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    # The rows travel as one column, so that no name of theirs meets one from here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    out = proposed(rows).withColumn("found", selected(trees)).withColumn("text", F.when(F.size("found") > 0, whole).otherwise(text))
    fresh = {"text": text, "n_chars": F.length("text").cast("long")}
    return out.select(*[fresh.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much personal data of each base kind it has, and where all of it stands."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    place = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    listed = lambda spans: F.array_join(F.transform(spans, place), ",")
    base = [k for k, kind in enumerate(KINDS) if kind.base]
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{KINDS[k].name}") for k in base],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < len(base))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
