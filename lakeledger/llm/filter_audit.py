"""What each of several document filters removes, in every order they can be applied.

Whether a text occurred before is found with radix tries.  A sample of the texts
gives prefixes, each just long enough to part two neighbours, that cut the order
of all texts into ranges of about equal size.  A task inserts the whole texts of
its ranges into a compressed trie, whose terminals hold the smallest id, and then
looks up at every document's terminal whether a smaller one came.  A first trie
over each batch holds back copies before they travel.

Each document ends up as the letters of the filters that it fails.  Documents
with the same letters fare alike in any order, so the orders are played out on
their counts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import permutations
from math import factorial
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
#: Bytes of text in a task, at most, and ranges that it holds on average; there are as many tasks as in any shuffle at least.
TASK_BYTES, TASK_RANGES = 64 << 20, 3
#: Texts in the sample per range, and characters of a sampled text that may part ranges.
SAMPLE_PER_RANGE, LONGEST_PREFIX = 10, 256
_CAPITALS, _SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
#: What a character has beyond its first byte.
_FOLLOWING_BYTES = bytes(range(0x80, 0xC0))


class _Node:
    """A place in a trie: the edges that go on from it by their first byte, and the smallest id of a text that ends here."""

    __slots__ = ("edges", "least")

    def __init__(self):
        self.edges: dict[int, tuple[bytes, _Node]] = {}
        self.least: int | None = None


def _shared(a: bytes, b: bytes) -> int:
    """How many bytes two texts have in common at their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A radix trie of whole texts."""

    def __init__(self):
        self.root = _Node()

    def insert(self, text: bytes, doc_id: int | None) -> _Node:
        """The terminal of ``text``, which now knows ``doc_id``."""
        node, at = self.root, 0
        while at < len(text):
            if text[at] not in node.edges:
                node.edges[text[at]] = text[at:], _Node()
            label, child = node.edges[text[at]]
            if not text.startswith(label, at):
                shared = _shared(label, text[at : at + len(label)])
                middle = _Node()
                middle.edges[label[shared]] = (label[shared:], child)
                node.edges[text[at]] = (label[:shared], middle)
                label, child = label[:shared], middle
            node, at = child, at + len(label)
        if doc_id is not None and (node.least is None or doc_id < node.least):
            node.least = doc_id
        return node


def failed_filters(text: bytes) -> str:
    """The letters of the filters, but for copies, that a UTF-8 text fails.

    A: under 100 words; B: under four fifths of the words distinct; C: over a
    tenth of the characters capital letters; D: has one of ``#$%&*|``.
    """
    words = text.split()
    capitals, signs = (len(text) - len(text.translate(None, kind)) for kind in (_CAPITALS, _SIGNS))
    fails = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * capitals > 10 * len(text.translate(None, _FOLLOWING_BYTES)),
        "D": signs > 0,
    }
    return "".join(letter for letter, failed in fails.items() if failed)


def _batch(rows: list[tuple], kinds: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), kinds)], schema=kinds) if rows else pa.RecordBatch.from_pylist([], kinds)


_JUDGED = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("fails", pa.string())])
_HELD = pa.schema([*_JUDGED, ("range", pa.int64()), ("text", pa.binary())])


def _tasks(docs: DataFrame) -> int:
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    return max(size // TASK_BYTES + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _range_ends(docs: DataFrame, ranges: int) -> list[bytes]:
    """Prefixes that part the texts into about ``ranges`` of equal size; a crowded one comes several times."""
    share = SAMPLE_PER_RANGE * ranges / max(docs.count(), 1)
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    heads = sample.select(F.substring("text", 1, LONGEST_PREFIX).cast("binary").alias("head"), F.xxhash64("text").alias("hash")).distinct()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, before = 0, b""
        for batch in batches:
            found = []
            for head in batch.column("head").to_pylist():
                number += 1
                if number % SAMPLE_PER_RANGE == 0:
                    found.append(head[: _shared(before, head) + 1])
                before = head
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["end"])

    ordered = heads.select("head").repartitionByRange("head").sortWithinPartitions("head")
    return sorted(row["end"] for row in ordered.mapInArrow(ends, "end binary").collect())


def _range_of(text: bytes, ends: list[bytes]) -> int:
    """The number of the text's range; texts between a crowded prefix and the next are dealt to as many ranges by their checksum."""
    after = bisect_right(ends, text)
    return after - crc32(text) % (after - bisect_left(ends, ends[after - 1])) if after else 0


def _before_travel(ends: list[bytes]):
    """Judge each document, and keep the text only of those that may be the first with it."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trie, rows = TextTrie(), []
            texts, ids = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist()
            terminals = [trie.insert(text, doc_id) for text, doc_id in zip(texts, ids)]
            for number, (doc_id, part, text, terminal) in enumerate(zip(ids, batch.column("part").to_pylist(), texts, terminals)):
                fails = failed_filters(text)
                if doc_id is None:
                    rows.append((doc_id, part, fails, number, None))
                elif doc_id > terminal.least:
                    rows.append((doc_id, part, fails + "E", number, None))
                else:
                    rows.append((doc_id, part, fails, _range_of(text, ends), text))
            yield _batch(rows, _HELD)

    return judged


def _with_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to what each document fails whether its text has a smaller id; a task has whole ranges."""
    trie, waiting = TextTrie(), []
    for batch in batches:
        rows = []
        for doc_id, part, fails, text in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "part", "fails", "text"))):
            if text is None:
                rows.append((doc_id, part, fails))
            else:
                waiting.append((doc_id, part, fails, trie.insert(text, doc_id)))
        yield _batch(rows, _JUDGED)
    for low in range(0, len(waiting), 10_000):
        yield _batch([(i, part, fails + "E" * (i > end.least)) for i, part, fails, end in waiting[low : low + 10_000]], _JUDGED)


def judge_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, fails)`` for every row of ``docs(doc_id, text, lang)``: the letters of all filters that it fails, in order.

    E is failed by a text that a smaller id has too, so never by a row without
    an id.  A null text counts as empty, a null ``lang`` as the empty part.
    """
    text, part = F.coalesce("text", F.lit("")), F.coalesce("lang", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), part.alias("part"), text.alias("text"))
    tasks = _tasks(rows)
    ends = _range_ends(rows, tasks * TASK_RANGES)
    held = rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(_before_travel(ends), "doc_id long, part string, fails string, range long, text binary")
    return held.repartition(tasks, "range").mapInArrow(_with_copies, "doc_id long, part string, fails string")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How the filters fare on ``docs(doc_id, text, lang)`` in every order, per language.

    One row per ``part`` (a value of ``lang``), ``filter_order`` and ``step``,
    whose filter is that letter of the order.  Counts of documents: ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing its filter, but
    gone before), ``unique_fails`` (failing its filter alone), ``good_lost``
    and ``toxic_lost`` (removed by it though ``labels(doc_id, quality, toxic)``
    call them good, or as toxic), and ``shapley``, what the filter removes in
    all orders together.  Documents without a label count as neither.  Rows
    that repeat an id count each.  No documents give no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    alike = judge_documents(docs).join(marks, "doc_id", "left").groupBy("part", "fails")
    counts = alike.agg(F.count("*").alias("rows"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    passes = lambda steps: F.call_function("translate", "fails", F.left("filter_order", steps), F.lit("")) == F.col("fails")
    fails, first = F.contains("fails", letter), passes(F.col("step") - 1)
    orders_first = F.lit(factorial(len(FILTERS))) / F.length("fails")
    total = lambda rows, when, name: F.sum(F.when(when, rows).otherwise(0)).cast("long").alias(name)
    return steps.groupBy("part", "filter_order", "step").agg(
        total(F.col("rows"), passes(F.col("step")), "kept"),
        total(F.col("rows"), fails & first, "removed"),
        total(F.col("rows"), fails & ~first, "redundant"),
        total(F.col("rows"), F.col("fails") == letter, "unique_fails"),
        total(F.col("good"), fails & first, "good_lost"),
        total(F.col("toxic"), fails & first, "toxic_lost"),
        total(F.col("rows") * orders_first.cast("long"), fails, "shapley"),
    )
