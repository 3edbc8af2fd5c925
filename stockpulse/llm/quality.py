"""Quality rules on repetition: how much of a text lies inside repeated phrases and lines.

Every text is read whole. Word hashes of many texts are laid end to end in one
numpy array, rolling hashes give every n-word phrase a number, and sorting those
numbers finds the phrases that occur twice within a text. A longer phrase can only
repeat where the phrases one word shorter repeat, so each length looks at the
survivors of the one before.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpulse.llm.text import WordHashes, in_portions, mix

#: Largest share of a text's characters that may lie in repeated phrases of n words.
MAX_PHRASE_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters in lines that repeat an earlier line.
MAX_LINE_SHARE = 0.20
#: Fewest words of a text.
MIN_WORDS = 50
#: Largest percentage of words in repeated three-word phrases.
MAX_REPEAT_PERCENT = 50

SYMBOLS = b"#*$%&|<>"

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars"]
_SHARES = [f"phrase_chars_{n}" for n in MAX_PHRASE_SHARE]
_SCHEMA = ", ".join(f"{name} bigint" for name in _COUNTS + _SHARES)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def _covered(starts: np.ndarray, length: int, words: int) -> np.ndarray:
    """True for each word inside a phrase of ``length`` words that begins at ``starts``."""
    steps = np.zeros(words + 1, np.int32)
    steps[starts] += 1
    steps[starts + length] -= 1
    return np.cumsum(steps[:-1]) > 0


def _line_repeats(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the characters in them."""
    lines = text.split(b"\n")
    if len(lines) == 1 or len(set(lines)) == len(lines):
        return 0, 0
    seen: set[bytes] = set()
    count = chars = 0
    for line in lines:
        if line in seen:
            count += 1
            chars += len(b"".join(line.split()).decode("utf-8", "replace"))
        elif line.strip():
            seen.add(line)
    return count, chars


def _measure(texts: list[bytes], hashes: WordHashes) -> pd.DataFrame:
    split = [text.split() for text in texts]
    sizes = np.array([len(words) for words in split])
    words = [word for part in split for word in part]
    number = hashes.of(words)
    owner = np.repeat(np.arange(len(texts)), sizes)
    # Code points: bytes that do not continue a character.
    joined = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(word) for word in words], dtype=np.int64)
    letters = np.concatenate([[0], np.cumsum((joined & 0xC0) != 0x80)])
    chars = np.diff(letters[np.concatenate([[0], ends])]) if words else np.empty(0, np.int64)

    def per_text(values) -> np.ndarray:
        return np.bincount(owner, values, len(texts)).astype(np.int64)

    lines = np.array([_line_repeats(text) for text in texts]).reshape(-1, 2)
    out = {
        "n_words": sizes, "word_chars": per_text(chars),
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": lines[:, 0], "line_chars": lines[:, 1],
    }
    # The rolling hash of the phrase that begins at each start, apart for each text.
    starts = np.arange(len(words))
    rolling = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))[owner] + number
    for length in range(2, max(MAX_PHRASE_SHARE) + 1):
        inside = starts + length <= len(words)
        starts, rolling = starts[inside], rolling[inside]
        inside = owner[starts] == owner[starts + length - 1]
        starts = starts[inside]
        rolling = mix(rolling[inside]) + number[starts + length - 1]
        if length < 3:
            continue
        repeated = _repeated(rolling)
        starts, rolling = starts[repeated], rolling[repeated]
        if length == 3:
            out["n_repeat_words"] = per_text(_covered(starts, length, len(words)))
        if length in MAX_PHRASE_SHARE:
            out[f"phrase_chars_{length}"] = per_text(chars * _covered(starts, length, len(words)))
        # A longer phrase repeats only where this phrase and the next one do.
        begins = np.zeros(len(words) + 1, bool)
        begins[starts] = True
        follows = begins[starts + 1]
        starts, rolling = starts[follows], rolling[follows]
    return pd.DataFrame(out)[_COUNTS + _SHARES]


def _measure_batch(texts: pd.Series) -> pd.DataFrame:
    hashes = WordHashes()
    parts = [_measure(portion, hashes) for portion in in_portions(texts)]
    return pd.concat(parts) if parts else pd.DataFrame(columns=_COUNTS + _SHARES, dtype="int64")


def repetition_measures(text: str | Column = "text") -> Column:
    """Counts of one text as a struct.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols``;
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``line_chars`` in them; ``n_repeat_words`` (words in three-word phrases found
    at least twice, first included); ``phrase_chars_N`` (code points in repeated
    phrases of N words). A NULL or empty text has zeros throughout. The measures
    of a text depend on nothing else, so repeated rows get equal results.
    """
    column = F.col(text) if isinstance(text, str) else text
    return F.pandas_udf(_measure_batch, _SCHEMA)(column.cast("binary"))


def too_short_or_repetitive(measures: Column) -> Column:
    """True for a text of under ``MIN_WORDS`` words or mostly repeated three-word phrases."""
    return ((measures["n_words"] < MIN_WORDS)
            | (100 * measures["n_repeat_words"] > MAX_REPEAT_PERCENT * measures["n_words"]))


def passes_rules(measures: Column) -> Column:
    """True for a text that passes every repetition rule."""
    chars = measures["word_chars"]
    passed = ~too_short_or_repetitive(measures) & (measures["line_chars"] <= MAX_LINE_SHARE * chars)
    for length, share in MAX_PHRASE_SHARE.items():
        passed &= measures[f"phrase_chars_{length}"] <= share * chars
    return passed
