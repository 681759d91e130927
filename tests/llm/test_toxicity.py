"""The toxicity classifier on held-out documents, and on pairs of words that are harmless apart.

All texts are made up for the tests.
"""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lakeledger.llm import toxicity
from lakeledger.session import read_table


def learnt(texts, toxic):
    documents = []
    for size, rows, terms in toxicity.hashed_terms(pa.array(texts)):
        documents += np.split(terms, np.searchsorted(rows, np.arange(1, size)))
    return toxicity.fit_machine(documents, np.array(toxic, float))


def test_held_out_documents(spark, sf001):
    folder = sf001.replace("0.01", "0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    machine = toxicity.learn_toxicity(docs, labels, ~held_out)
    rows = docs.join(labels, "doc_id").filter(held_out)
    called = (toxicity.toxicity_score(machine)("text") >= toxicity.TOXIC_SCORE).alias("called")
    found = rows.select("toxic", called).groupBy("toxic").agg(F.avg(F.col("called").cast("int"))).collect()
    assert dict(found)[1] > 0.9 and dict(found)[0] < 0.01


def test_words_that_are_toxic_only_together():
    draw = random.Random(5)
    filler = [f"filler{i} " for i in range(50)]

    def text(*words):
        return "".join([*draw.choices(filler, k=20), *(w + " " for w in words)])

    def corpus(size):
        kinds = [(("rotten",), 0), (("neighbours",), 0), (("rotten", "neighbours"), 1), ((), 0)]
        chosen = [draw.choice(kinds) for _ in range(size)]
        return [text(*words) for words, _ in chosen], [toxic for _, toxic in chosen]

    machine = learnt(*corpus(3000))
    texts, toxic = corpus(500)
    called = machine.score(pa.array(texts)) >= 0.5
    assert (called == np.array(toxic, bool)).mean() > 0.98
    # Without the products of pairs, both words together are no more than the sum of either alone.
    word = lambda *words: machine.score(pa.array([" ".join(words)]))[0]
    strength = lambda p: np.log(p / (1 - p))
    assert strength(word("rotten", "neighbours")) > strength(word("rotten")) + strength(word("neighbours")) - machine.bias + 0.5


def test_odd_texts_and_labels(spark):
    texts = [None, "", " ", "...", "Ä🎉", "x" * 300_000, "so nice", "so nice"]
    rows = [(i, t, "terms", 5) for i, t in enumerate(texts)] + [(None, "nice", "terms", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, terms string, toxic int")
    for known in ([], [(1, None), (None, 1)], [(6, 1)], [(i, i % 2) for i in range(8)]):
        machine = toxicity.learn_toxicity(docs, spark.createDataFrame(known, "doc_id long, toxic int"))
        found = [r[0] for r in docs.select(toxicity.toxicity_score(machine)("text")).collect()]
        assert len(found) == len(rows) and all(0 <= x <= 1 for x in found)
    assert docs.limit(0).select(toxicity.toxicity_score(machine)("text")).count() == 0


def test_terms_end_with_their_text():
    """A word's beginning never goes on from the text before."""
    together = [t for _, rows, found in toxicity.hashed_terms(pa.array(["abcdefgh", "ijklmnop", ""])) for t in found[rows == 1]]
    alone = [t for _, _, found in toxicity.hashed_terms(pa.array(["ijklmnop"])) for t in found]
    assert together == alone and len(alone) == 5
