"""Encoding and decoding with the pieces of a SentencePiece model.

An Aho-Corasick automaton over all pieces reads a text once. Wherever pieces end, its
output links name all of them, and each offers a way to that position: the best score
at its start plus its own. The best way to the end of the text is the encoding.

A piece never runs on from a letter into the next word, so words are encoded by themselves
and remembered. New words of usual length go through the automaton side by side, a character
of each at a time. Characters without a piece are written as their UTF-8 bytes.

A model made by merging pairs has ranks instead of probabilities. They are turned into
such, so the ids can differ from those that merging in order gives; the text is the same.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
#: Added to the lowest score for a character without a piece.
UNKNOWN_PENALTY = -10.0
MAX_REMEMBERED = 300_000
#: Characters of texts whose new words are encoded together.
PORTION = 500_000
#: Most words encoded together, also of a very long text.
MOST_TOGETHER = 20_000
#: Longer words are encoded one by one.
LONGEST_TOGETHER = 50

_WORD = re.compile(" *[^ ]+| +")
#: Leads nowhere; stands after the last piece found in a text.
_END = (1, -math.inf, None)


def _words(text: str) -> list[str]:
    """Words with the spaces before them, but for one that every word has, also the first."""
    spaced = " " + text
    return [word[1:] for word in _WORD.findall(spaced)] if "  " in spaced else text.split(" ")


def _end_to_end(parts: Iterable[bytes | np.ndarray]) -> tuple[np.ndarray, pa.Buffer]:
    """The bytes of all parts behind each other, and where each part begins and the last one ends."""
    data, ends = bytearray(), [0]
    for part in parts:
        data.extend(memoryview(part))
        ends.append(len(data))
    return np.array(ends), pa.py_buffer(data)


class WordTable:
    """The automaton as arrays, for many words at once.

    It has the pieces of the most used characters, ASCII before others, and takes words of
    these and of ASCII characters without a piece."""

    OTHER = 255

    def __init__(self, pieces: dict[str, tuple[int, float, int]], unknown: float, byte_ids: dict[int, int]):
        self.unknown = unknown
        self.byte_ids = np.array([byte_ids.get(value, 0) for value in range(128)], np.int32)
        used = Counter("".join(pieces))
        common = sorted(used, key=lambda char: (char > "\x7f", -used[char]))[:self.OTHER - 1]
        self.kind = np.full(0x110000, self.OTHER, np.uint8)
        self.kind[:128] = 0
        self.kind[list(map(ord, common))] = range(1, len(common) + 1)
        taken = [piece for piece in pieces if set(common).issuperset(piece)]
        starts = ["", *sorted({piece[:end] for piece in taken for end in range(1, len(piece) + 1)}, key=len)]
        state = {start: number for number, start in enumerate(starts)}
        self.step = np.zeros((len(starts), self.OTHER), np.min_scalar_type(len(starts)))
        # The longest piece that ends in a state, and the state of the next shorter one.
        self.longest, self.shorter = np.zeros((2, len(starts)), np.int32)
        for length, group in groupby(starts[1:], len):
            group = list(group)
            at = [state[start] for start in group]
            self.step[[state[start[:-1]] for start in group], self.kind[[ord(start[-1]) for start in group]]] = at
            back = [next(state[start[k:]] for k in range(1, length + 1) if start[k:] in state) for start in group]
            self.step[at] = self.step[back]
            self.shorter[at] = self.longest[back]
            self.longest[at] = [state[start] if start in pieces else self.longest[b] for start, b in zip(group, back)]
        found = [pieces.get(start, (1, 0.0, 0)) for start in starts]
        self.length, self.score, self.number = (np.array(column) for column in zip(*found))

    def taken(self, words: list[str]) -> np.ndarray:
        """Places of the words it takes, the longest first."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        kinds = self.kind[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        usual = np.maximum.reduceat(kinds, np.cumsum(sizes) - sizes) < self.OTHER
        places = np.flatnonzero(usual & (sizes <= LONGEST_TOGETHER))
        return places[np.argsort(-sizes[places])]

    def best(self, words: list[str]) -> list[bytes]:
        """Ids of the pieces of the best way through each word, as 32-bit integers. The longest word is first."""
        count, sizes = len(words), np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        kinds, begin = self.kind[chars], np.cumsum(sizes) - sizes
        score = np.zeros((sizes[0] + 1) * count)
        came = np.zeros((sizes[0] + 1) * count, np.int32)
        state = np.zeros(count, np.int64)
        for end in range(1, sizes[0] + 1):
            live = np.searchsorted(-sizes, -end, side="right")
            state = self.step[state[:live], kinds[begin[:live] + end - 1]]
            top, way = np.full(live, -np.inf), np.zeros(live, np.int32)
            word, piece = np.arange(live), self.longest[state]
            while True:
                some = np.flatnonzero(piece)
                if not len(some):
                    break
                word, piece = word[some], piece[some]
                total = score[(end - self.length[piece]) * count + word] + self.score[piece]
                better = np.flatnonzero(total > top[word])
                top[word[better]], way[word[better]] = total[better], piece[better]
                piece = self.shorter[piece]
            alone = score[(end - 1) * count:][:live] + self.unknown
            score[end * count:][:live] = np.maximum(top, alone)
            came[end * count:][:live] = np.where(alone > top, 0, way)
        steps, taken, at, word = [], np.zeros(count, np.int64), sizes.copy(), np.arange(count)
        while len(word):
            piece = came[at[word] * count + word]
            char = chars[begin[word] + at[word] - 1]
            steps.append((word, np.where(piece, self.number[piece], self.byte_ids[char & 127])))
            taken[word] += 1
            at[word] -= self.length[piece]
            word = word[at[word] > 0]
        ends = np.cumsum(taken)
        ids = np.empty(ends[-1], np.int32)
        for back, (word, number) in enumerate(steps, 1):
            ids[ends[word] - back] = number
        data, ends = ids.tobytes(), (4 * ends).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]


class PieceCoder:
    """Best-scoring encoding by the pieces and scores of a model file."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.bytes_of: list[bytes] = []
        self.byte_ids = {}
        self.automaton = ahocorasick.Automaton()
        lowest, by_word = 0.0, True
        weigh = self._weights(model)
        for number in range(model.vocab_size()):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                value = int(piece[3:-1], 16)
                self.byte_ids[value] = number
                self.bytes_of.append(bytes([value]))
            elif model.is_control(number) or model.is_unknown(number):
                self.bytes_of.append(b"")
            else:
                score = weigh(model.get_score(number))
                self.automaton.add_word(piece, (len(piece), score, number))
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
                lowest = min(lowest, score)
                by_word &= SPACE not in piece.lstrip(SPACE)
        self.automaton.make_automaton()
        self.unknown = lowest + UNKNOWN_PENALTY
        self.words = _words if by_word else lambda text: [text]
        self.table = WordTable(dict(self.automaton.items()), self.unknown, self.byte_ids)
        self.known: dict[str, bytes] = {}
        self.latest: tuple[pa.Array, pa.Array] | None = None

    @staticmethod
    def _weights(model) -> Callable[[float], float]:
        """Scores as log-probabilities. A model made by merging scores a piece with minus its
        rank, and sums of ranks say little. By Zipf's law a piece's share falls with its rank."""
        scores = [model.get_score(number) for number in range(model.vocab_size())]
        if not all(map(float.is_integer, scores)):
            return float
        total = math.log(sum(1 / rank for rank in range(1, len(scores) + 1)))
        return lambda score: -math.log(1 - score) - total

    def best(self, text: str) -> list[int]:
        """Ids of the pieces of the best way through ``text``."""
        size, unknown = len(text), self.unknown
        score, came = [0.0], [None]  # of positions that are settled
        top, way = -math.inf, None  # of the next position
        for last, piece in chain(self.automaton.iter(text), [(size, _END)]):
            while len(score) <= last:
                # A character without a piece leads here too.
                alone = score[-1] + unknown
                if alone > top:
                    top, way = alone, None
                score.append(top)
                came.append(way)
                top = -math.inf
            total = score[-piece[0]] + piece[1]
            if total > top:
                top, way = total, piece
        ids: list[int] = []
        at = size
        while at:
            way = came[at]
            if way is None:
                ids += [self.byte_ids[b] for b in reversed(text[at - 1].encode())]
                at -= 1
            else:
                ids.append(way[2])
                at -= way[0]
        return ids[::-1]

    def _learn(self, words: list[str]) -> None:
        if not words:
            return
        spaced = [SPACE + word.replace(" ", SPACE) for word in words]
        places = self.table.taken(spaced)
        for start in range(0, len(places), MOST_TOGETHER):
            some = places[start:start + MOST_TOGETHER]
            self.known.update(zip([words[place] for place in some], self.table.best([spaced[place] for place in some])))
        for place in np.setdiff1d(np.arange(len(words)), places):
            self.known[words[place]] = array("i", self.best(spaced[place])).tobytes()

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Piece ids of each text."""
        before = 0

        def portion(text: str) -> int:
            nonlocal before
            before += len(text)
            return before // PORTION

        for _, some in groupby(texts, portion):
            if len(self.known) > MAX_REMEMBERED:
                self.known.clear()
            split = [self.words(text.replace(SPACE, " ")) if text else [] for text in some]
            self._learn(list(set().union(*split).difference(self.known)))
            for words in split:
                ids = b"".join(map(self.known.__getitem__, words))
                yield np.frombuffer(ids, np.int32) if ids else np.empty(0, np.int32)

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all([text]))

    def encode_column(self, texts: pa.Array) -> pa.Array:
        """Piece ids of each text of a batch; NULL has none.

        Spark asks twice for the ids of a batch when they are both returned and decoded, so
        they are kept until they are asked for again or the next batch comes."""
        latest, self.latest = self.latest, None
        if latest and latest[0].equals(texts):
            return latest[1]
        del latest
        ends, data = _end_to_end(self.encode_all(text.as_py() or "" for text in texts))
        ids = pa.Array.from_buffers(pa.int32(), ends[-1] // 4, [None, data])
        lists = pa.ListArray.from_arrays(pa.array(ends // 4, pa.int32()), ids)
        self.latest = texts, lists
        return lists

    def decode(self, ids) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.asarray(ids).tolist()))[1:].decode("utf-8", "replace")

    def decode_column(self, lists: pa.Array) -> pa.Array:
        """Text of each list of ids of a batch; NULL gives an empty text."""
        ends, data = _end_to_end(self.decode(ids.values).encode() if ids.is_valid else b"" for ids in lists)
        return pa.StringArray.from_buffers(len(lists), pa.py_buffer(ends.astype(np.int32)), data)


@lru_cache(maxsize=1)
def _coder(model_file: str) -> PieceCoder:
    return PieceCoder(model_file)


def _model_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(text: str | Column, model_file: str | None = None) -> Column:
    """Piece ids of a text. NULL and empty texts have none.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR
    names. The text is taken as it is, without normalisation; the model must have a
    piece for every byte."""
    path = _model_file(model_file)

    def encode(texts: pa.Array) -> pa.Array:
        return _coder(path).encode_column(texts)
    return F.arrow_udf(encode, "array<int>")(text)


def decode_pieces(ids: str | Column, model_file: str | None = None) -> Column:
    """Text of an array of piece ids: the encoded text again, except that the symbol
    which stands for a space in pieces comes back as a space. NULL gives an empty text."""
    path = _model_file(model_file)

    def decode(lists: pa.Array) -> pa.Array:
        return _coder(path).decode_column(lists)
    return F.arrow_udf(decode, "string")(ids)
