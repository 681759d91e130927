"""The filter audit against filters applied one by one, on small made-up documents."""

import itertools
import random
import re
from collections import defaultdict

import pytest

from lakeledger.llm import filter_audit


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.sample(words, draw.choice([20, 99, 100, 150]))) for _ in range(60)]
    texts += [" ".join(draw.choices(words[:120], k=130)) for _ in range(20)]
    texts += [t.upper() for t in texts[:10]] + [t + " |" for t in texts[5:20]] + [t + "é" * 5 for t in texts[:5]]
    texts += texts[:30] + ["same start " * 60 + str(i % 4) for i in range(40)] + [None, "", " ", "", "\x0b\x1c", "Ä🎉" * 9, "Y" * 70_000]
    table = [(i, t, draw.choice(["a", "b", "", None]), 0, "x") for i, t in enumerate(texts)]
    draw.shuffle(table)
    return table + [(None, texts[0], "a", 0, "x"), (None, texts[0], "a", 0, "x")]


SCHEMA = "doc_id long, text string, lang string, part int, fails string"


def one_by_one(rows, quality, toxic):
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    tests = {
        "A": lambda i, t, w: len(w) < 100,
        "B": lambda i, t, w: 100 * len(set(w)) < 80 * len(w),
        "C": lambda i, t, w: 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
        "D": lambda i, t, w: bool(re.search("[#$%&*|]", t)),
        "E": lambda i, t, w: i is not None and first[t] < i,
    }
    docs = defaultdict(list)
    for i, text, lang, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        docs[lang or ""].append((i, {letter for letter, test in tests.items() if test(i, text or "", words)}))
    result, shapley = {}, defaultdict(int)
    for part, order in itertools.product(docs, itertools.permutations("ABCDE")):
        left = docs[part]
        for step, letter in enumerate(order, 1):
            removed = [d for d in left if letter in d[1]]
            left = [d for d in left if letter not in d[1]]
            failing = [d for d in docs[part] if letter in d[1]]
            shapley[part, letter] += len(removed)
            result[part, "".join(order), step] = [
                len(left), len(removed), len(failing) - len(removed), sum(d[1] == {letter} for d in failing),
                sum(d[0] in quality for d in removed), sum(d[0] in toxic for d in removed),
            ]
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in result.items()}


@pytest.mark.parametrize("task_bytes", [1 << 26, 4000])
def test_audit_as_one_by_one(spark, rows, task_bytes, monkeypatch):
    monkeypatch.setattr(filter_audit, "TASK_BYTES", task_bytes)  # small tasks part the texts into many tries
    monkeypatch.setattr(filter_audit, "SAMPLE_PER_RANGE", 2)
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 150, 3)] + [(1, None, None), (None, 1, 1), (0, 0, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    want = one_by_one(rows, {i for i, q, _ in labels if q and i is not None}, {i for i, _, t in labels if t and i is not None})
    assert {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in found} == want and len(found) == len(want)


def test_crowded_ranges_keep_equal_texts_together():
    ends = [b"a", b"k", b"k", b"k", b"p"]
    texts = [f"k{i}".encode() for i in range(50)]
    numbers = {t: filter_audit._range_of(t, ends) for t in texts}
    assert set(numbers.values()) == {2, 3, 4}
    assert [filter_audit._range_of(t, ends) for t in (b"", b"a", b"j", b"p", b"z")] == [0, 1, 1, 5, 5]


def test_trie_holds_whole_texts():
    draw = random.Random(2)
    texts = ["".join(draw.choices("ab", k=draw.randrange(9))).encode() for _ in range(400)]
    trie = filter_audit.TextTrie()
    ends = [trie.insert(text, number) for number, text in enumerate(texts)]
    assert [end.least for end in ends] == [texts.index(text) for text in texts]


def test_no_documents(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
    assert filter_audit.audit_filters(docs, labels).count() == 3 * 600
