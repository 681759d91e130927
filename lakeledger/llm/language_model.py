"""Scoring texts by a language model that is a weighted backoff automaton.

A state is the two words just read.  From it an arc leads on for every word that
followed them in training, weighted with the smoothed probability; a failure arc
leads to the state of the last word alone, and from there another one to the
empty state, from which every word can go on by its own frequency.  A failure
arc weighs as much as the state has distinct followers: a state that always goes
on alike hardly fails, one that goes on in many ways often does.  As a state
depends on two words only, all steps of many texts are looked up at once.

The counts come from the whole corpus and are never in one place.  Texts are
packed into chunks; a chunk asks for the counts of the n-grams that it holds,
sorted and compressed, and each range of n-grams answers all chunks.  It also
names one chunk for each n-gram, which then counts it as a follower of its state;
these counts are added up in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.tables import staged
from lakeledger.llm.wordhash import hash_words, mix, slices, text_bytes

#: Bytes of text in a chunk; a longer text is a chunk of its own.
CHUNK_BYTES = 8 << 20
#: Stands for the end of a text, and before its first word.
END = np.uint64(0x1B873593CC9E2D51)
#: N-grams of several words are told apart by the upper 52 bits of their hash, which makes their sorted keys a quarter
#: shorter; among a trillion of them, one in 4,500 shares its counts with another.  Single words keep all 64.
KEPT_BITS = ~np.uint64(0xFFF)


def _pack(values: np.ndarray) -> bytes:
    """Numbers compressed byte place by byte place; :func:`_unpack` needs their count and type."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def _unpack(packed: bytes, count: int, kind: type) -> np.ndarray:
    if not count:
        return np.zeros(0, kind)
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, count * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).ravel()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as rows of many documents: their distinct words' hashes and every word's place among them."""
    part, number = TaskContext.get().partitionId(), 0
    for batch in batches:
        data, ends = text_bytes(batch.column("text"))
        for first, last in slices(ends, CHUNK_BYTES):
            tokens, lengths = [], []
            for a, b in slices(ends[first : last + 1]):
                bounds = ends[first + a : first + b + 1]
                words, starts = hash_words(data[bounds[0] : bounds[-1]], bounds - bounds[0])
                tokens.append(np.insert(words, starts[1:], END))
                lengths.append(np.diff(starts) + 1)
            known, places = np.unique(np.concatenate(tokens), return_inverse=True)
            row = {
                "chunk": (part << 32) + number,
                "ids": batch.column("doc_id")[first:last].to_pylist(),
                "trains": batch.column("trains")[first:last].to_pylist(),
                "lengths": np.concatenate(lengths).tolist(),
                "n_words": len(known),
                "words": _pack(known),
                "places": _pack(places.astype(np.uint32)),
            }
            number += 1
            yield pa.RecordBatch.from_pylist([row], schema=_CHUNK_TYPES)


_CHUNK_TYPES = pa.schema(
    [
        ("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("trains", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())),
        ("n_words", pa.int64()), ("words", pa.binary()), ("places", pa.binary()),
    ]
)
_CHUNK = "chunk long, ids array<long>, trains array<boolean>, lengths array<long>, n_words long, words binary, places binary"


def _joined(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The keys of n-grams that go on from a state with a word."""
    return mix(state * np.uint64(0x9FB21C651E98DF25) + word) & KEPT_BITS


class _Grams:
    """A chunk's n-grams of up to three words: sorted keys of each order, and where each token's are."""

    def __init__(self, row: dict):
        self.lengths = np.array(row["lengths"], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        words = _unpack(row["words"], row["n_words"], np.uint64)
        word = _unpack(row["places"], int(self.lengths.sum()), np.uint32).astype(np.int64)
        before = np.roll(word, 1)
        before[0] = np.searchsorted(words, END)  # the other texts follow the end of the one before
        pairs, pair = np.unique(_joined(words[before], words[word]), return_inverse=True)
        two_before = np.roll(pair, 1)
        triples = _joined(pairs[two_before], words[word])
        triples[self.starts] = 0  # a text's first word has no two before it
        triples, triple = np.unique(triples, return_inverse=True)
        self.keys = {1: words, 2: pairs, 3: triples}
        self.places = {1: word.astype(np.int32), 2: pair.astype(np.int32), 3: triple.astype(np.int32)}
        #: Each token's state, as an n-gram of one order less.
        self.states = {2: before.astype(np.int32), 3: two_before.astype(np.int32)}
        self.trains = np.repeat(np.array(row["trains"], bool), self.lengths)

    def followers(self, order: int, named: np.ndarray) -> np.ndarray:
        """How many of the ``named`` n-grams follow each state."""
        state = np.zeros(len(self.keys[order]), np.int64)
        state[self.places[order]] = self.states[order]
        return np.bincount(state[named & (self.keys[order] > 0)], minlength=len(self.keys[order - 1]))


def _each_chunk(made: Callable[[dict, _Grams], pa.RecordBatch]):
    """A batch made of every chunk; nothing of a chunk is in memory any more when the next one is read."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield _made(made, batch.slice(i, 1))

    return mapped


def _made(made: Callable[[dict, _Grams], pa.RecordBatch], chunk: pa.RecordBatch) -> pa.RecordBatch:
    row = chunk.to_pylist()[0]
    return made(row, _Grams(row))


def _asked(chunk: int, order: int, keys: np.ndarray, seen: np.ndarray, count: int) -> Iterator[tuple]:
    """A row for each of ``count`` equal ranges of the key space that holds some of the sorted ``keys``."""
    number = np.minimum(keys // np.uint64(((1 << 64) - 1) // count), np.uint64(count - 1))
    held, first = np.unique(number, return_index=True)
    for i, a, b in zip(held.tolist(), first.tolist(), [*first[1:].tolist(), len(number)]):
        yield chunk, order, i, b - a, _pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(seen[a:b].astype(np.uint32))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_ASKED_TYPES)
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, _ASKED_TYPES)], schema=_ASKED_TYPES)


_ASKED_TYPES = pa.schema(
    [("chunk", pa.int64()), ("gram", pa.int64()), ("range", pa.int64()), ("size", pa.int64()), ("keys", pa.binary()), ("seen", pa.binary())]
)
_ASKED = "chunk long, gram long, range long, size long, keys binary, seen binary"


def _ask_counts(count: int):
    def asked(row: dict, grams: _Grams) -> pa.RecordBatch:
        rows = []
        for order, keys in grams.keys.items():
            seen = np.bincount(grams.places[order][grams.trains], minlength=len(keys))
            rows += _asked(row["chunk"], order, keys, seen, count)
        return _batch(rows)

    return _each_chunk(asked)


def _ask_followers(count: int):
    def asked(row: dict, grams: _Grams) -> pa.RecordBatch:
        marks, rows = _told(row["answers"], "marks", np.uint8), []
        for order in (1, 2):
            several = marks[order] > 1
            followers = grams.followers(order + 1, marks[order + 1] % 2 > 0)
            rows += _asked(row["chunk"], order, grams.keys[order][several], followers[several], count)
        return _batch(rows)

    return _each_chunk(asked)


def _told(answers: list[dict], name: str, kind: type) -> dict[int, np.ndarray]:
    """What the ranges answered, by order."""
    parts = {1: [np.zeros(0, kind)], 2: [np.zeros(0, kind)], 3: [np.zeros(0, kind)]}
    for answer in sorted(answers or [], key=lambda a: a["range"]):
        parts[answer["gram"]].append(_unpack(answer[name], answer["size"], kind))
    return {order: np.concatenate(p) for order, p in parts.items()}


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up what all chunks have seen of a range of n-grams, and tell each chunk about those it asked for.

    A mark is odd for the one chunk that an n-gram seen in training is named for, and 2 or 3 if it was seen several times.
    """
    sizes = rows["size"].to_numpy()
    keys = np.concatenate([np.cumsum(_unpack(k, n, np.uint64), dtype=np.uint64) for k, n in zip(rows["keys"], sizes)])
    seen = np.concatenate([_unpack(s, n, np.uint32) for s, n in zip(rows["seen"], sizes)])
    _, first, place = np.unique(keys, return_index=True, return_inverse=True)
    total = np.bincount(place, weights=seen).astype(np.uint64)
    marks = (2 * (total > 1)).astype(np.uint8)[place]
    marks[first[total > 0]] += 1
    ends = np.cumsum(sizes)
    answer = rows[["chunk", "gram", "range", "size"]].assign(
        counts=[_pack(total[place[b - n : b]]) for n, b in zip(sizes, ends)], marks=[_pack(marks[b - n : b]) for n, b in zip(sizes, ends)]
    )
    return answer.assign(known=int((total > 0).sum()), total=int(total.sum()))


_ANSWER = "chunk long, gram long, range long, size long, counts binary, marks binary, known long, total long"


def _scores(tokens: int, known: int):
    def scored(row: dict, grams: _Grams) -> pa.RecordBatch:
        counts, several = _told(row["answers"], "counts", np.uint64), _told(row["followers"], "counts", np.uint64)
        word, starts = grams.places[1], grams.starts
        single = ((counts[1] + 0.5) / (tokens + 0.5 * (known + 1)))[word]
        chance = single
        for order in (2, 3):
            # What was seen once has one follower; a state never seen always fails.
            followers = np.ones(len(counts[order - 1]))
            followers[counts[order - 1] > 1] = several[order - 1]
            state, shorter = grams.states[order], chance
            fails = followers[state]
            chance = (counts[order][grams.places[order]] + fails * shorter) / (counts[order - 1][state] + fails)
        chance[starts] = shorter[starts]
        columns = [
            pa.array(row["ids"], pa.int64()),
            pa.array(row["trains"], pa.bool_()),
            pa.array(grams.lengths),
            pa.array(np.add.reduceat((counts[1] > 0)[word].astype(np.int64), starts)),
            pa.array(np.add.reduceat(np.log10(single), starts)),
            pa.array(np.add.reduceat(np.log10(chance), starts)),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "trains", "n_tokens", "n_known", "base_score", "score"])

    return _each_chunk(scored)


def _by_chunk(answers: DataFrame, what: str, name: str) -> DataFrame:
    return answers.groupBy("chunk").agg(F.collect_list(F.struct("gram", "range", "size", what)).alias(name))


def score_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """The log10 probability of every text of ``docs(doc_id, text)`` under a model of those for which ``trains`` holds.

    Tokens are the words, A-Z as a-z, and an end.  Returns one row per input
    row: ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (by single words, half a count
    added to each and to one unknown word) and ``score`` (by the automaton).
    A null text counts as empty: an end only.  ``trains`` being null means no.
    Without training texts every word is as likely.  Rows that repeat an id are
    scored, and count, each for itself.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(trains, F.lit(False)).alias("trains"))
    chunks = staged(rows.mapInArrow(_chunks, _CHUNK), "text-chunks")
    ranges = max(1, chunks.count())
    counted = chunks.mapInArrow(_ask_counts(ranges), _ASKED).groupBy("gram", "range").applyInPandas(_answer, _ANSWER)
    answers = staged(counted, "ngram-counts", free_shuffles=True)
    marked = chunks.join(_by_chunk(answers, "marks", "answers"), "chunk")
    followers = marked.mapInArrow(_ask_followers(ranges), _ASKED).groupBy("gram", "range").applyInPandas(_answer, _ANSWER)
    followers = staged(followers.select("chunk", "gram", "range", "size", "counts"), "ngram-followers", free_shuffles=True)
    per_range = answers.filter("gram = 1").groupBy("range").agg(F.max("known").alias("known"), F.max("total").alias("total"))
    known, tokens = per_range.agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    told = chunks.join(_by_chunk(answers, "counts", "answers"), "chunk").join(_by_chunk(followers, "counts", "followers"), "chunk", "left")
    schema = "doc_id long, trains boolean, n_tokens long, n_known long, base_score double, score double"
    return told.mapInArrow(_scores(tokens, known), schema).select(
        "doc_id", "trains", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
