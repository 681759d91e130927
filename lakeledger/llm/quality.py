"""A quality classifier learnt from pairs of a better and a worse document.

The Bradley-Terry model gives every document a strength, here a weighted sum
of features of its text, and takes the chance that one is preferred to another
as the logistic function of the difference of strengths.  Learning maximises
the likelihood of the preferences; the cut between keeping and rejecting is
the quantile of the strengths that leaves out as many documents as were
labelled bad.

Every labelled document is learnt from, and every good one is preferred to
every bad one.  These pairs are never listed: what a pair adds depends on the
two strengths, so documents of nearly equal strength are summed up first, and
the sums are paired.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.tables import staged
from lakeledger.llm.wordhash import hash_words, slices, text_bytes

#: Documents whose strengths differ by less than this are paired with others as one group.
STRENGTH_STEP = 1 / 32
#: A document at the cut has this score.
CUT_SCORE = 0.7

_BYTE = np.arange(256)
_CLASSES = np.stack(
    [
        (_BYTE >= 65) & (_BYTE <= 90),
        (_BYTE >= 97) & (_BYTE <= 122),
        (_BYTE >= 48) & (_BYTE <= 57),
        np.isin(_BYTE, list(b".,;:'")),
        np.isin(_BYTE, list(b"!?")),
        np.isin(_BYTE, list(b"#$%&*=+<>@^~")),
        np.isin(_BYTE, list(b"|/\\_[]{}()\"")),
        _BYTE == 10,
        _BYTE >= 128,
    ]
)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: shares of character classes, repetition, word length and text length."""
    data, ends = text_bytes(texts)
    rows = []
    for first, last in slices(ends):
        part, bounds = data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        length = np.maximum(np.diff(bounds), 1)
        words, starts = hash_words(part, bounds)
        count = np.maximum(np.diff(starts), 1)
        before = lambda flags, at: np.append(0, np.cumsum(flags))[at]
        columns = [np.diff(before(members[part], bounds)) / length for members in _CLASSES]
        same = np.append(False, words[1:] == words[:-1]) if len(words) else np.zeros(0, bool)
        columns.append(np.diff(before(same, starts)) / count)
        columns.append(np.array([len(np.unique(words[a:b])) for a, b in zip(starts[:-1], starts[1:])]) / np.sqrt(count) / 10)
        columns += [length / count / 10, np.log1p(np.diff(starts)) / 10, np.diff(starts) < 20, np.diff(starts) == 0]
        rows.append(np.stack(columns, axis=1).astype(np.float64))
    x = np.concatenate(rows) if rows else np.zeros((0, len(_CLASSES) + 6))
    # Square roots tell a little of something from none at all.
    return np.concatenate([x, np.sqrt(x)], axis=1)


@dataclass(frozen=True)
class PreferenceModel:
    """Weights of the scaled features, and the strength at the cut with the spread of strengths."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    spread: float

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8)

    def strength(self, features: np.ndarray) -> np.ndarray:
        return self.scaled(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1, ``CUT_SCORE`` at the cut."""
        above = (self.strength(features) - self.cut) / self.spread + np.log(CUT_SCORE / (1 - CUT_SCORE))
        return 1 / (1 + np.exp(-np.clip(above, -30, 30)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _group_sums(rows: DataFrame, model: PreferenceModel) -> tuple[np.ndarray, np.ndarray]:
    """Groups of equal label and nearly equal strength: which are good, and each one's sum of products of features.

    The features are scaled and followed by a 1, so the last row of a group's
    matrix holds the sums of its features and its number of documents.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if not len(batch):
                continue
            x = model.scaled(_matrix(batch.column("x")))
            good = batch.column("good").to_numpy(zero_copy_only=False)
            group = 2 * np.rint(x @ model.weights / STRENGTH_STEP).astype(np.int64) + good
            order = np.argsort(group, kind="stable")
            x = np.append(x, np.ones((len(x), 1)), axis=1)[order]
            found, starts = np.unique(group[order], return_index=True)
            for one, part in zip(found.tolist(), np.split(x, starts[1:])):
                sums[one] = sums.get(one, 0) + part.T @ part
        columns = [pa.array(list(sums), pa.int64()), pa.array([m.ravel() for m in sums.values()], pa.list_(pa.float64()))]
        yield pa.RecordBatch.from_arrays(columns, ["group", "sums"])

    parts = rows.mapInArrow(summed, "group long, sums array<double>")
    total = vector_to_array(Summarizer.sum(array_to_vector("sums")))
    found = parts.groupBy("group").agg(total.alias("sums")).orderBy("group").toArrow().combine_chunks()
    size = len(model.weights) + 1
    return found["group"].to_numpy() % 2 == 1, np.array(found["sums"].to_pylist()).reshape(-1, size, size)


def _newton_step(good: np.ndarray, sums: np.ndarray, weights: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """The step of Newton's method on the mean logistic loss over all pairs of a good and a bad document."""
    count, total, products = sums[:, -1, -1], sums[:, -1, :-1], sums[:, :-1, :-1]
    strength = total @ weights / count
    gap = strength[good][:, None] - strength[~good]
    wrong = 1 / (1 + np.exp(np.clip(gap, -30, 30)))
    pairs = count[good].sum() * count[~good].sum()
    slope = (wrong @ count[~good]) @ total[good] - (count[good] @ wrong) @ total[~good]
    bend = wrong * (1 - wrong)
    crossed = total[good].T @ bend @ total[~good]
    curve = np.tensordot(bend @ count[~good], products[good], 1) + np.tensordot(count[good] @ bend, products[~good], 1) - crossed - crossed.T
    return np.linalg.solve(curve / pairs + ridge * np.eye(len(weights)), slope / pairs - ridge * weights)


def fit_preferences(rows: DataFrame) -> PreferenceModel:
    """Learn from labelled documents ``rows(good, x)`` with features ``x``: every good one is preferred to every bad one.

    Each step reads all rows.  With labels of one kind only, nothing is
    preferred, and all documents score alike.
    """
    count, n_good = rows.agg(F.count("*"), F.count_if("good")).first()
    if n_good in (0, count):
        size = text_features(pa.array([], pa.string())).shape[1]
        return PreferenceModel(np.zeros(size), np.ones(size), np.zeros(size), -1.0 if n_good or not count else 1.0, 1.0)
    found = rows.agg(Summarizer.metrics("mean", "std").summary(array_to_vector("x"))).first()[0]
    mean, scale = found["mean"].toArray(), found["std"].toArray() + 1e-3
    model = PreferenceModel(mean, scale, np.zeros(len(mean)), 0.0, 1.0)
    for _ in range(25):
        step = _newton_step(*_group_sums(rows, model), model.weights)
        model = replace(model, weights=model.weights + step / max(1.0, np.abs(step).max()))
        if np.abs(step).max() < 1e-3:
            break

    @F.pandas_udf("double")
    def strength(x: pd.Series) -> pd.Series:
        return pd.Series(model.strength(np.stack(x.to_list()))) if len(x) else pd.Series([], dtype=float)

    # The cut lies between the best document to leave out and the next one.
    around = [(count - n_good + side) / count for side in (-0.5, 0.5)]
    strengths = rows.select(strength("x").alias("strength"))
    borders, deviation = strengths.agg(F.percentile_approx("strength", around, 100_000), F.stddev_pop("strength")).first()
    return replace(model, cut=sum(borders) / 2, spread=deviation + 1e-9)


def learn_quality(docs: DataFrame, labels: DataFrame, learn_from: F.Column | None = None) -> PreferenceModel:
    """Fit the classifier to ``labels(doc_id, quality)`` of ``docs(doc_id, text)``.

    Takes every labelled document for which ``learn_from``, a condition on
    ``doc_id``, holds.  Null labels don't count, a null text counts as empty,
    and rows that repeat an id count each.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array(list(text_features(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), x], ["doc_id", "x"])

    texts = docs.filter(learn_from) if learn_from is not None else docs
    # Features are far smaller than texts, so they are what moves to the labels.
    features = texts.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(described, "doc_id long, x array<double>")
    known = labels.filter("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    return fit_preferences(staged(features.join(known, "doc_id").select("good", "x"), "quality-features", free_shuffles=True))


def quality_score(model: PreferenceModel) -> Callable[..., F.Column]:
    """A column function of the text: the model's score.  Null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_features(pa.array(texts, pa.large_string(), from_pandas=True))))

    return score


def drop_low_quality(docs: DataFrame, model: PreferenceModel) -> DataFrame:
    """The rows of ``docs`` whose text scores ``CUT_SCORE`` or more; whole columns stay as they are."""
    return docs.filter(quality_score(model)(F.col("text")) >= CUT_SCORE)
