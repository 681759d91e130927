"""SentencePiece encoding and decoding with forward passes shared between words.

The distinct words of a batch of texts, each with the blanks before it, are
sorted, so that neighbours share their longest prefixes as in a trie walked
depth-first.  A forward pass over a word finds for every prefix the last piece
of its best split; for the next word, the pass goes on where the two part.

What is best depends on the model.  A unigram model wants the largest sum of
scores.  A pair-merging (BPE) model wants the split that its merges arrive at;
there a prefix has exactly one last piece that merges next to the piece before
it leave alone, so the same pass finds that.
"""

from __future__ import annotations

import gc
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WORD = re.compile(r" *[^ ]+| +")
_NONE = -1
#: Remembered answers on two pieces side by side; beyond that, the memory starts anew.
_REMEMBERED = 500_000
#: A word shares its forward pass with the next one up to so many characters.
_SHARED = 200
#: So many words keep their pieces for later texts; beyond that, the older half of them goes.
_KEPT_WORDS = 400_000
_BESIDE: dict[str, dict[int, bool]] = defaultdict(dict)
_WORDS: dict[tuple[str, bool], dict[str, bytes]] = defaultdict(dict)
_TRIES: dict[str, dict] = {}


@dataclass(frozen=True)
class PieceModel:
    """The pieces of a model, with blanks instead of their marks, and the ids of its byte pieces."""

    name: str
    scores: dict[str, tuple[int, float]]
    spelled: list[bytes]
    byte_ids: list[int]
    merges: bool = True

    @classmethod
    def load(cls, path: str | None = None, merges: bool = True) -> PieceModel:
        """Read a SentencePiece file; by default the one in the folder that ``TOKENIZER_DIR`` names.

        ``merges`` says that it is a pair-merging model, not a unigram one.
        """
        from sentencepiece import SentencePieceProcessor

        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        model = SentencePieceProcessor(model_file=path)
        scores, spelled, byte_ids = {}, [], [0] * 256
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i).replace("▁", " ")
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                spelled.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                spelled.append(b"")
            else:
                scores[piece] = i, model.get_score(i)
                spelled.append(piece.encode())
        return cls.of(path, scores, spelled, byte_ids, merges)

    @classmethod
    def of(cls, name: str, scores: dict, spelled: list[bytes], byte_ids: list[int], merges: bool) -> PieceModel:
        if any(re.search("[^ ] ", piece) for piece in scores):
            raise ValueError("a piece goes on after the end of a word")
        return cls(name, scores, spelled, byte_ids, merges)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of two pieces gives just these two again."""
        known, key = _BESIDE[self.name], left * len(self.spelled) + right
        answer = known.get(key)
        if answer is None:
            if len(known) >= _REMEMBERED:
                known.clear()
            first, scores = self.spelled[left].decode(), self.scores
            parts = list(first + self.spelled[right].decode())
            while True:
                ranked = [(scores[a + b][1], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
                if not ranked:
                    break
                at = -max(ranked)[1]
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            answer = known[key] = len(parts) == 2 and parts[0] == first
        return answer

    def _trie(self) -> dict:
        """The pieces by their characters; under the empty key, a piece's id and score."""
        root = _TRIES.get(self.name)
        if root is None:
            root = {}
            for piece, found in self.scores.items():
                node = root
                for character in piece:
                    node = node.setdefault(character, {})
                node[""] = found
            _TRIES[self.name] = root
        return root

    def encode_words(self, words: Iterable[str]) -> Iterator[list[int]]:
        """The piece ids of each word, in the given order; sorted words are the fastest.

        Characters that no piece has become their UTF-8 bytes.
        """
        root, merges, known, size = self._trie(), self.merges, _BESIDE[self.name], len(self.spelled)
        # For each prefix length: the last piece, where it starts, the sum of scores, and the pieces that may go on.
        last, start, total, open_, before = array("i", [_NONE]), array("q", [0]), array("d", [0.0]), [[(root, 0)]], ""
        for word in words:
            same = 0
            for character, other in zip(word, before):
                if character != other:
                    break
                same += 1
            del last[same + 1 :], start[same + 1 :], total[same + 1 :], open_[same + 1 :]
            going = open_[same]
            for end, character in enumerate(word[same:], same + 1):
                piece, source, best, longer = _NONE, end - 1, -1e30, []
                for node, at in going:
                    node = node.get(character)
                    if node is None:
                        continue
                    longer.append((node, at))
                    if merges and piece != _NONE or "" not in node:
                        continue
                    found, score = node[""]
                    if merges:
                        left = last[at]
                        apart = left == _NONE or known.get(left * size + found)
                        if apart or apart is None and self._stay_apart(left, found):
                            piece, source, best = found, at, 0.0
                    elif total[at] + score > best:
                        piece, source, best = found, at, total[at] + score
                longer.append((root, end))
                last.append(piece)
                start.append(source)
                total.append(best if piece != _NONE else total[end - 1] - 100.0)
                if end <= _SHARED:
                    open_.append(longer)
                going = longer
            before, ids, end = word[:_SHARED], [], len(word)
            while end:
                piece = last[end]
                if piece == _NONE:
                    ids.extend(self.byte_ids[b] for b in reversed(word[end - 1].encode()))
                else:
                    ids.append(piece)
                end = start[end]
            ids.reverse()
            yield ids

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The piece ids of each text in turn; null counts as empty, which has none.

        Words that earlier texts had are not worked out again.
        """
        number: dict[str, int] = defaultdict(count().__next__)
        texts_as_words = [np.fromiter(map(number.__getitem__, _WORD.findall(" " + t if t else "")), np.int32) for t in texts]
        kept = _WORDS[self.name, self.merges]
        words = sorted(word for word in number if word not in kept)
        new = {word: array("i", ids).tobytes() for word, ids in zip(words, self.encode_words(words))}
        found = [kept.get(word) or new[word] for word in number]
        self._keep(new)
        flat = np.frombuffer(b"".join(found), np.int32)
        length = np.fromiter(map(len, found), np.int64, len(found)) // flat.itemsize
        first = np.cumsum(length) - length
        for text in texts_as_words:
            many = length[text]
            yield flat[np.repeat(first[text] - (np.cumsum(many) - many), many) + np.arange(many.sum())]

    def _keep(self, new: dict[str, bytes]) -> None:
        """Remember the pieces of new words, but for very long ones."""
        kept = _WORDS[self.name, self.merges]
        kept.update((word, ids) for word, ids in new.items() if len(word) <= _SHARED)
        if len(kept) > _KEPT_WORDS:
            for word in list(islice(kept, len(kept) - _KEPT_WORDS // 2)):
                del kept[word]

    def decode(self, ids: np.ndarray) -> str:
        """The text that :meth:`encode` gave these ids for."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode()


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with ``piece_ids``, ``n_pieces`` and ``decodes`` (whether the ids give back the text exactly).

    Texts are encoded whole; a null text counts as empty and has no pieces.
    Columns of ``docs`` with those names give way.
    """
    kept = [c for c in docs.columns if c not in ("piece_ids", "n_pieces", "decodes")]
    schema = T.StructType([docs.schema[c] for c in kept])
    for name, kind in (("piece_ids", T.ArrayType(T.IntegerType())), ("n_pieces", T.IntegerType()), ("decodes", T.BooleanType())):
        schema.add(name, kind)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # nothing here forms cycles, and looking for them would take as long as the encoding
        try:
            yield from encoded_parts(batches)
        finally:
            gc.enable()
            pa.default_memory_pool().release_unused()

    def encoded_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _of_bytes(whole):
                texts = batch.column("text").to_pylist()
                encoding = model.encode(texts)
                for low in range(0, len(texts), 500):
                    ids = list(islice(encoding, 500))
                    ends = np.cumsum([0, *map(len, ids)])
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                    decodes = pa.array([model.decode(x) == (t or "") for x, t in zip(ids, texts[low : low + 500])])
                    columns = [*batch.slice(low, 500).columns, lists, pa.array(np.diff(ends), pa.int32()), decodes]
                    yield pa.RecordBatch.from_arrays(columns, [*kept, "piece_ids", "n_pieces", "decodes"])

    return docs.select(*[F.col(f"`{c}`") for c in kept]).mapInArrow(encoded, schema)


def _of_bytes(batch: pa.RecordBatch, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes each, to bound memory; a longer text is a part of its own."""
    rows = max(1, int(batch.num_rows * most // max(batch.nbytes, 1)))
    for low in range(0, batch.num_rows, rows):
        yield batch.slice(low, rows)
