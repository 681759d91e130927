"""A toxicity classifier that also learns which terms are toxic together.

A factorization machine gives every hashed term a weight and a short vector.  A
text's strength is the sum of its terms' weights and of the products of every
two terms' vectors; the latter tell an insult that meets the name of a group from
either alone, and cost no more than the former.  Terms are the words and their
beginnings, so that inflected forms share what is learnt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.wordhash import hash_words, slices, text_bytes

#: Labelled documents to learn from, at most.
SAMPLE = 20_000
#: A document with this score or more counts as toxic.
TOXIC_SCORE = 0.3
#: Terms are told apart by so many bits of their hash.
TERM_BITS = 22
#: A word's beginnings that are terms too, in bytes.
STEM_BYTES = (4, 5, 6, 7)
#: Length of a term's vector, passes over the sample, documents in a step, and how far a step goes.
FACTORS, PASSES, STEP_ROWS, STEP = 8, 8, 128, 0.1

_BYTE = np.arange(256)
_LETTER = (_BYTE >= 128) | np.isin(_BYTE, list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))
_SPACED = np.where(_LETTER, _BYTE, 32).astype(np.uint8)


def hashed_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of the texts: how many there are, and each distinct pair of a text's place among them and a term."""
    data, ends = text_bytes(texts)
    for first, last in slices(ends):
        part, bounds = _SPACED[data[ends[first] : ends[last]]], ends[first : last + 1] - ends[first]
        index, heads = np.arange(len(part)), bounds[:-1][np.diff(bounds) > 0]
        gap = np.where(part == 32, index, -1)
        gap[heads] = np.maximum(gap[heads], heads - 1)
        place = index - np.maximum.accumulate(gap)
        found = []
        for stem in (*STEM_BYTES, len(part)):
            words, starts = hash_words(np.where(place <= stem, part, np.uint8(32)), bounds)
            rows = np.repeat(np.arange(last - first), np.diff(starts))
            found.append(rows << TERM_BITS | (words >> np.uint64(64 - TERM_BITS)).astype(np.int64))
        pairs = np.unique(np.concatenate(found))
        yield last - first, pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1)


@dataclass(frozen=True)
class FactorizationMachine:
    """The terms it knows, in order, with how much each counts, its weight and its vector."""

    bias: float
    terms: np.ndarray
    values: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def known(self, rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of pairs of a row and a term, those with a known term, which its place stands for."""
        at = np.searchsorted(self.terms, terms)
        at[at == len(self.terms)] = 0
        kept = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        return rows[kept], at[kept]

    def sums(self, size: int, rows: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The strengths of ``size`` rows, their summed vectors, and the vector that each term adds."""
        added = self.vectors[at] * self.values[at, None]
        total = np.stack([np.bincount(rows, column, size) for column in added.T], axis=1)
        single = np.bincount(rows, self.weights[at] * self.values[at] - (added**2).sum(axis=1) / 2, size)
        return self.bias + single + (total**2).sum(axis=1) / 2, total, added

    def score(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1, the chance that each text is toxic."""
        parts = [self.sums(size, *self.known(rows, terms))[0] for size, rows, terms in hashed_terms(texts)]
        return _chance(np.concatenate(parts)) if parts else np.zeros(0)


def _chance(strength: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(strength, -30, 30)))


def fit_machine(documents: list[np.ndarray], toxic: np.ndarray, seed: int = 1) -> FactorizationMachine:
    """Learn from documents, given as their distinct hashed terms, by steps down the logistic loss.

    A term counts by how surely it goes with a label, so that the many terms of
    a few documents can't stand in for what is common to all; one that goes
    with the labels no more than by chance stays out.  With labels of one kind
    only, all texts score alike.
    """
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    # One document at a time: all their terms side by side would fill the memory.
    seen, marked = np.zeros((2, 1 << TERM_BITS), np.int32)
    for document, label in zip(documents, toxic):
        seen[document] += 1
        marked[document] += int(label)
    often = np.flatnonzero(seen >= 5 if 0 < toxic.sum() < len(toxic) else seen < 0)
    expected = seen[often] * rate
    sure = (marked[often] - expected) ** 2 / (expected * (1 - rate) + 1)
    terms, sure = often[sure >= 4], sure[sure >= 4]
    rng = np.random.default_rng(seed)
    values, weights = sure / (sure + 25), np.zeros(len(terms))
    machine = FactorizationMachine(float(np.log(rate / (1 - rate))), terms, values, weights, rng.normal(0, 0.01, (len(terms), FACTORS)))
    places = [machine.known(document, document)[1] for document in documents]
    spent, spent_vectors = np.full(len(terms), 1e-8), np.full((len(terms), FACTORS), 1e-8)
    for _ in range(PASSES if len(terms) else 0):
        order = rng.permutation(len(documents))
        for low in range(0, len(order), STEP_ROWS):
            batch = order[low : low + STEP_ROWS]
            at = np.concatenate([places[i] for i in batch])
            of = np.repeat(np.arange(len(batch)), [len(places[i]) for i in batch])
            strength, total, added = machine.sums(len(batch), of, at)
            pull = (_chance(strength) - toxic[batch])[of] * values[at]
            used, place = np.unique(at, return_inverse=True)
            slope = np.bincount(place, pull, len(used)) + 1e-3 * len(batch) * weights[used]
            spent[used] += slope**2
            weights[used] -= STEP * slope / np.sqrt(spent[used])
            slopes = np.stack([np.bincount(place, pull * side, len(used)) for side in (total[of] - added).T], axis=1)
            slopes += 1e-3 * len(batch) * machine.vectors[used]
            spent_vectors[used] += slopes**2
            machine.vectors[used] -= STEP / 5 * slopes / np.sqrt(spent_vectors[used])
    return machine


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn_from: F.Column | None = None) -> FactorizationMachine:
    """Fit the classifier to ``labels(doc_id, toxic)`` of ``docs(doc_id, text)``.

    Takes ``SAMPLE`` labelled documents at most, the same ones on every run,
    among those for which ``learn_from`` holds.  Null labels don't count, a
    null text counts as empty, and rows that repeat an id count each, as far as
    the sample goes.
    """
    known = labels.filter("doc_id is not null and toxic is not null")
    known = known.filter(learn_from) if learn_from is not None else known
    order = [F.xxhash64("doc_id"), "doc_id", "toxic"]
    sample = known.select("doc_id", "toxic").orderBy(*order).limit(SAMPLE)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = []
            for size, rows, found in hashed_terms(batch.column("text")):
                terms += np.split(found, np.searchsorted(rows, np.arange(1, size)))
            columns = [batch.column("doc_id").cast(pa.int64()), batch.column("toxic").cast(pa.int64()), pa.array(terms, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "toxic", "terms"])

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = rows.mapInArrow(described, "doc_id long, toxic long, terms array<int>").orderBy(*order, F.xxhash64("terms")).limit(SAMPLE).toArrow()
    terms = [row.values.to_numpy() for chunk in found["terms"].chunks for row in chunk]
    return fit_machine(terms, (found["toxic"].to_numpy() == 1).astype(float))


def toxicity_score(machine: FactorizationMachine) -> Callable[..., F.Column]:
    """A column function of the text: the chance that it is toxic.  Null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(machine.score(pa.array(texts, pa.large_string(), from_pandas=True)))

    return score
