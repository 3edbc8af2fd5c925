"""Packing by power-of-two pieces: training sequences without padding or mixed documents.

The tokens of a document are cut into pieces whose lengths are the powers of two
that add up to the document's length (with as many pieces of the longest length as
fit). Each piece is one training sequence, and all sequences of a length form a
bucket, so a batch drawn from a bucket needs no padding and no sequence holds
text of two documents.
"""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockpulse.llm.text import in_portions

#: Words whose tokens a worker remembers before it forgets those not seen lately.
MAX_REMEMBERED = 150_000
#: Bytes of text that a task encodes and sends on together.
PORTION_BYTES = 8 << 20

#: Marks that may follow a word.
_MARKS = ".,;:!?%&$#*|()"
#: Letters, at the start of a line or after a space.
_LETTERS = re.compile(r"\n?[A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-Ωα-ωА-яЀ-Џѐ-ҁ]+")
#: Stands between words; texts that have it themselves are not cut.
_CUT = "\0"
_BEFORE_WORD = re.compile(r" (?=\S)")
_LONG_GAP = re.compile(r"\s\s(?:\s|\Z)")


def _byte_symbols() -> str:
    """The characters by which byte-level BPE writes the 256 bytes: visible Latin-1
    characters stand for themselves, the others for the characters from U+0100 on."""
    hidden = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return "".join(chr(0x100 + hidden.index(byte) if byte in hidden else byte) for byte in range(256))


class WordTokens:
    """Encodes texts word by word and remembers the tokens of each word seen.

    Byte-level BPE never merges across the space or line end in front of a word, so
    the tokens of a text are those of its words end to end. A word is kept without
    the space before it, or with the line end before it. Nor does it merge letters with
    marks, so new words of letters go straight to the tokenizer's merge rules.
    """

    def __init__(self, tokenizer_file: str):
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        named = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        #: Texts that name one of the tokenizer's own tokens, such as an end-of-text mark.
        self.named_token = re.compile("|".join(named) or r"(?!)")
        self.merge = self.tokenizer.model.tokenize
        self.symbols = _byte_symbols()
        self.token_bytes = [number.to_bytes(4, "little") for number in
                            range(self.tokenizer.get_vocab_size())]
        self.apart = lru_cache(10_000)(self._encode)

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([self.token_bytes[number] for number in ids])

    def _merged(self, parts: list[str]) -> list[bytes]:
        """Tokens of runs of letters, each with or without a space before it."""
        if not parts:
            return []
        symbols, _ = charmap_decode("\n".join(parts).encode(), "strict", self.symbols)
        token_bytes, merge = self.token_bytes, self.merge
        return [b"".join([token_bytes[token.id] for token in merge(part)]) for part in symbols.split(self.symbols[10])]

    def _learn(self, words: set[str]) -> None:
        known, apart, letters, marked, after_line = self.known, self.apart, set(), [], []
        for word in words:
            run = word.rstrip(_MARKS)
            if not (run.isascii() and run.isalpha() or _LETTERS.fullmatch(run)):
                known[word] = self._encode(word if word.startswith("\n") else " " + word)
            elif run.startswith("\n"):
                after_line.append(word)
            else:
                if run not in known:
                    letters.add(run)
                if len(run) < len(word):
                    marked.append(word)
        known.update(zip(letters, self._merged([" " + run for run in letters])))
        for word in marked:
            run = word.rstrip(_MARKS)
            known[word] = known[run] + apart(word[len(run):])
        runs = [word[1:].rstrip(_MARKS) for word in after_line]
        for word, run, tokens in zip(after_line, runs, self._merged(runs)):
            known[word] = apart("\n") + tokens + apart(word[1 + len(run):])

    def _remember(self, words: set[str]) -> None:
        """Make sure that the tokens of all ``words`` are known."""
        if len(self.known) > MAX_REMEMBERED:
            self.known, self.earlier = {}, self.known
        missing = words.difference(self.known)
        new = missing.difference(self.earlier)
        again = missing - new
        self.known.update(zip(again, map(self.earlier.__getitem__, again)))
        self._learn(new)

    def _cut(self, text: str) -> tuple[str, str | None]:
        """The text up to the first word after a space, and the words from there on with ``_CUT`` between them.

        The tokenizer cuts a text at tokens that it finds by name before it looks for
        words, so the rare text that has one stays whole."""
        if _CUT in text or self.named_token.search(text):
            return text, None
        # White space of three characters or more can be one token, so it stays whole.
        if _LONG_GAP.search(text):
            text = _BEFORE_WORD.sub(_CUT, text)
        else:
            text = text.replace(" ", _CUT).replace("\n", _CUT + "\n")
        first, cut, words = text.partition(_CUT)
        return first, words if cut else None

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text; a word is looked up once for all of them."""
        cut = list(map(self._cut, texts))
        lists = pc.split_pattern(pa.array([words for _, words in cut], pa.string()), _CUT)
        words = lists.flatten().dictionary_encode()
        names = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._remember(set(names))
        tokens = pa.array(map(self.known.__getitem__, names), pa.large_binary()).take(words.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, tokens), pa.scalar(b"", pa.large_binary()))
        return [self._encode(first) + rest.as_py() for (first, _), rest in zip(cut, joined)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordTokens:
    return WordTokens(tokenizer_file)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``tokens``, longest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def _as_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(zip(*rows), types)],
                                      ["doc_id", "start", "length", "tokens", "doc_tokens"])


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, end_token: int = 1,
                   longest: int = 2048) -> DataFrame:
    """Cut every document of ``docs`` (``doc_id``, ``text``) into training sequences.

    One row per sequence: ``doc_id``, ``start`` (tokens of the document before it),
    ``length`` (a power of two, also its bucket), ``tokens`` (little-endian 32-bit
    ids), ``doc_tokens`` (tokens of the document with the end token), ``sequence_id``
    and ``offset`` (always 0: a sequence is one piece). A NULL or empty text is the
    end token alone; ``longest`` must be a power of two; repeated rows are packed
    each for itself and a NULL ``doc_id`` is carried along. ``tokenizer_file``
    defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = end_token.to_bytes(4, "little")

    schema = (StructType().add("doc_id", docs.schema["doc_id"].dataType).add("start", "long")
              .add("length", "long").add("tokens", "binary").add("doc_tokens", "long"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for texts in in_portions((text.as_py() for text in batch.column(1).cast(pa.binary())), PORTION_BYTES):
                rows = []
                for tokens in encoder.encode_all([text.decode() for text in texts]):
                    tokens += end
                    doc_id, total, start = next(ids), len(tokens) // 4, 0
                    for length in piece_lengths(total, longest):
                        rows.append((doc_id, start, length, tokens[4 * start:4 * (start + length)], total))
                        start += length
                yield _as_batch(rows, batch.schema.field(0).type)

    return docs.select("doc_id", "text").mapInArrow(cut, schema).withColumns({
        "sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences in one folder per length, the unit a batch is drawn from."""
    sequences.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)
