"""Personal data in texts: patterns, and a skip-chain conditional random field for what they miss.

The patterns find email addresses, network addresses, card and phone numbers
that are written out.  Elsewhere in the same document the same number or name
may stand in another form, such as a phone number without its country code.
The field has a variable for every word that may be such a mention.  Words
side by side share a potential, and so do distant words that agree in their
digits, however these are spaced, or in an address's name; messages pass along both until the labels of
the document agree.  What the patterns found is fixed, and only words that
hang together with it are looked at, so a document without any stays clean.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Documents that the field's potentials are learnt from, at most, and the length of the longest among them.
SAMPLE, SAMPLE_LENGTH = 5_000, 20_000
#: Rounds of messages; a label has to be at least this likely for a word to count as a mention.
ROUNDS, SURE = 20, 0.8
#: Digits that two numbers have to end alike in, and letters of an address's name, to be linked.
LINK_DIGITS, LINK_LETTERS = 7, 5

Span = tuple[int, int, int]  # start, kind, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_MARKED = re.compile(r"[0-9@]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, from the signs ``@`` outwards: a long word without one costs nothing."""
    end = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            yield start, (end := domain.end())
        at += 1


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, in order: matches from the left that don't overlap within a kind and hold good."""
    if not _MARKED.search(text):
        return []
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def spans_text(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, in code points, joined by commas."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def _shape(word: str) -> np.ndarray:
    """Features of a word's form."""
    digits = sum(c.isdigit() for c in word)
    letters = sum(c.isalpha() for c in word)
    counts = [digits == 0, 1 <= digits <= 3, 4 <= digits <= 6, 7 <= digits <= 11, digits >= 12, letters > 0, letters > digits]
    return np.array([1, *counts, "@" in word, "." in word.strip("."), word.count(".") >= 3, "-" in word, "(" in word, "+" in word], float)


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit() and c.isascii())


def _numbers(text: str, words: list[re.Match], within: list[Span | None]) -> Iterator[tuple[int, int, str]]:
    """Numbers of ``LINK_DIGITS`` digits or more, by each word that may end one: the first word needed, the last, the digits.

    A number may be written with blanks, but doesn't go on across the border of a span.
    """
    digits = [_digits(m[0]) for m in words]
    for last, number in enumerate(digits):
        first = last
        while number and len(number) < LINK_DIGITS and _goes_on(text, words, within, first):
            first -= 1
            number = digits[first] + number
        if len(number) >= LINK_DIGITS:
            yield first, last, number


def _goes_on(text: str, words: list[re.Match], within: list[Span | None], i: int) -> bool:
    """Whether word ``i`` may go on with a number that the word before it began."""
    if not i or within[i - 1] != within[i] or text[words[i - 1].end() : words[i].start()].strip():
        return False
    return not any(c.isalpha() or c == "@" for c in words[i - 1][0] + words[i][0])


def _begins(text: str, words: list[re.Match], within: list[Span | None], first: int, number: str, whole: str) -> int:
    """The word that a number begins with if it is ``whole`` written in another form: zeros may stand for its first digits."""
    while whole.endswith(number) and _goes_on(text, words, within, first):
        more = _digits(words[first - 1][0])
        if not more or not whole[: len(whole) - len(number)].endswith(more.lstrip("0")):
            break
        first, number = first - 1, more + number
    return first


def _candidates(text: str, base: list[Span]) -> tuple[list[re.Match], list[int], dict[str, list[int]], set[int]]:
    """Words that may be mentions, their label if a pattern found them, those that agree, and where another number begins."""
    names = {n for a, k, b in base if k == 0 and len(n := text[a:b].partition("@")[0].lower()) >= LINK_LETTERS}
    words, within, groups = [], [], defaultdict(list)
    spans = iter([*base, (len(text) + 1, 0, len(text) + 1)])
    span, reach = next(spans), []
    for m in _WORD.finditer(text):
        while span[0] < m.end():
            reach.append(span)
            span = next(spans)
        reach = [s for s in reach if s[2] > m.start()]
        if reach or _MARKED.search(m[0]) or m[0].strip(".,;:!?()<>[]\"'").lower() in names:
            if (name := m[0].strip(".,;:!?()<>[]\"'").partition("@")[0].lower()) in names:
                groups[name].append(len(words))
            words.append(m)
            within.append(reach[0] if reach else None)
    fixed = [s[1] + 1 if s else 0 for s in within]
    numbers = list(_numbers(text, words, within))
    known = defaultdict(set)
    for _, last, number in numbers:
        if fixed[last]:
            known[number[-LINK_DIGITS:]].add(_digits(text[within[last][0] : words[last].end()]))
    borders, inside = set(), set()  # words that begin something new, and that go on with a linked number
    for first, last, number in numbers:
        if wholes := known.get(key := number[-LINK_DIGITS:]):
            if not fixed[last]:
                first = min(_begins(text, words, within, first, number, whole) for whole in wholes)
                borders.add(last + 1)
                if first and len(_digits(text[words[first - 1].start() : words[last].end()])) > max(map(len, wholes)):
                    borders.add(first)
            groups[key] += range(first, last + 1)
            inside.update(range(first + 1, last + 1))
    borders -= inside
    return words, fixed, {key: sorted(set(g)) for key, g in groups.items()}, borders


@dataclass(frozen=True)
class MentionField:
    """Log potentials: of a word's shape, of two words side by side, and of two distant words linked."""

    shape: np.ndarray
    beside: np.ndarray
    linked: float

    def mentions(self, text: str, base: list[Span]) -> list[Span]:
        """The spans that the field adds to those of the patterns."""
        if not base:
            return []
        words, fixed, groups, borders = _candidates(text, base)
        skips = [g for g in groups.values() if any(fixed[i] for i in g) and not all(fixed[i] for i in g)]
        if not skips:
            return []
        # A group's words agree through its first fixed one: as many links as words, however often one is repeated.
        links = []
        for group in skips:
            hub = next(i for i in group if fixed[i])
            links += [(hub, i, True) for i in group if i != hub]
        links += [(i, i + 1, False) for i in range(len(words) - 1) if not text[words[i].end() : words[i + 1].start()].strip()]
        likely = self._propagate(np.array([_shape(m[0]) for m in words]), np.array(fixed), links)
        # Only what hangs together with a linked word is a mention.
        near = {i for g in skips for i in g}
        for order in (range(1, len(words)), range(len(words) - 2, -1, -1)):
            for i in order:
                j = i - 1 if order.step > 0 else i + 1
                between = text[min(words[i].end(), words[j].end()) : max(words[i].start(), words[j].start())]
                if j in near and not fixed[j] and max(i, j) not in borders and likely[i].argmax() == likely[j].argmax() and not between.strip():
                    near.add(i)
        added: list[Span] = []
        for i in sorted(near):
            kind = int(likely[i].argmax())
            if fixed[i] or not kind or likely[i, kind] < SURE:
                continue
            start = words[i].start() + len(words[i][0]) - len(words[i][0].lstrip(".,;:!?<>[]\"'"))
            end = words[i].end() - len(words[i][0]) + len(words[i][0].rstrip(".,;:!?<>[]\"'"))
            if added and i not in borders and added[-1][1] == kind - 1 and not text[added[-1][2] : start].strip():
                added[-1] = (added[-1][0], kind - 1, end)
            elif start < end:
                added.append((start, kind - 1, end))
        return added

    def _propagate(self, shapes: np.ndarray, fixed: np.ndarray, links: list[tuple[int, int, bool]]) -> np.ndarray:
        """How likely each label of each word is, after loopy belief propagation."""
        own = shapes @ self.shape
        own[fixed > 0] = -50.0
        own[fixed > 0, fixed[fixed > 0]] = 0.0
        a, b, skip = (np.array(x) for x in zip(*links))
        agree = np.eye(len(KINDS) + 1) * self.linked
        there = np.where(skip[:, None, None], agree, self.beside)
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        potential = np.concatenate([there, there.transpose(0, 2, 1)])
        back = np.roll(np.arange(2 * len(a)), len(a))
        message = np.zeros((2 * len(a), len(KINDS) + 1))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, message)
            new = np.logaddexp.reduce((belief[source] - message[back])[:, :, None] + potential, axis=1)
            new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
            done = np.abs(new - message).max() < 1e-6
            message = (new + message) / 2
            if done:
                break
        belief = own.copy()
        np.add.at(belief, target, message)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def fit_field(texts: list[str]) -> MentionField:
    """Learn the potentials from words that the patterns label, each kind of potential by itself."""
    size = len(KINDS) + 1
    shapes, labels, beside = [], [], np.ones((size, size))
    agree = differ = 1.0
    for text in texts:
        if not (base := pattern_spans(text)):
            continue
        words, fixed, groups, _ = _candidates(text, base)
        # What repeats a find in another form is no example of a word that means nothing.
        missed = {i for g in groups.values() if any(fixed[i] for i in g) for i in g if not fixed[i]}
        before, end, same = None, 0, defaultdict(list)
        for i, (m, label) in enumerate(zip(words, fixed)):
            if text[end : m.start()].strip():
                before = None
            end = m.end()
            if i in missed:
                before = None
                continue
            shapes.append(_shape(m[0]))
            labels.append(label)
            if before is not None:
                beside[before, label] += 1
            before = label
            for key in {digits[-LINK_DIGITS:]} if len(digits := _digits(m[0])) >= LINK_DIGITS else ():
                agree += sum(label == x for x in same[key][-8:])
                differ += sum(label != x for x in same[key][-8:])
                same[key].append(label)
    x, y = np.array(shapes or [_shape("")]), np.eye(size)[labels or [0]]
    weights = np.zeros((x.shape[1], size))
    for _ in range(300):  # multinomial logistic regression with a small penalty
        chance = np.exp(x @ weights - np.logaddexp.reduce(x @ weights, axis=1, keepdims=True))
        weights += 0.5 * (x.T @ (y - chance) / len(x) - 1e-3 * weights)
    share = beside.sum(axis=1, keepdims=True) * beside.sum(axis=0, keepdims=True) / beside.sum()
    return MentionField(weights, np.log(beside / share), float(np.log(agree / differ)) + 3.0)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All personal data in ``docs(doc_id, text)``, one row per input row.

    Returns ``doc_id``, the number of ``email``, ``ip``, ``card`` and ``phone``
    matches of the patterns as ``n_`` columns, the digest ``base_sha256`` of
    their :func:`spans_text`, and ``spans``: theirs and those that the field
    adds.  A null text counts as empty.  The field is learnt from ``SAMPLE``
    texts with digits or addresses at most, none above ``SAMPLE_LENGTH``
    characters, the same on every run.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    known = rows.filter(F.col("text").rlike("[0-9]{7}|@|[0-9]-[0-9]|[+][0-9]") & (F.length("text") <= SAMPLE_LENGTH)).select("doc_id", F.xxhash64("doc_id").alias("order"))
    sample = known.orderBy("order", "doc_id").limit(SAMPLE).select("doc_id").distinct()
    picked = rows.filter(F.length("text") <= SAMPLE_LENGTH).join(F.broadcast(sample), "doc_id").orderBy("doc_id", "text").limit(SAMPLE)
    field = fit_field([r.text for r in picked.collect()])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[] for _ in range(len(KINDS) + 2)]
            for text in batch.column("text"):
                text = text.as_py()
                base = pattern_spans(text)
                for k in range(len(KINDS)):
                    columns[k].append(sum(s[1] == k for s in base))
                columns[-2].append(hashlib.sha256(spans_text(base).encode()).hexdigest())
                columns[-1].append(spans_text(base + field.mentions(text, base)))
            kinds = [pa.int64()] * len(KINDS) + [pa.string()] * 2
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return rows.mapInArrow(found, f"doc_id long, {counts}, base_sha256 string, spans string")
