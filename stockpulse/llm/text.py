"""Words and word-sequence hashes shared by the text operators.

A word is a run of bytes other than the six ASCII white-space characters, which
is exactly what ``bytes.split()`` returns, so texts are handled as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

#: Distinct words whose hashes a worker remembers before it starts afresh.
MAX_REMEMBERED = 500_000

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class WordHashes(dict):
    """Maps a word to its 64-bit hash, hashing each distinct word once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > MAX_REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive items; empty when there are fewer.

    Runs of 1, 2, 4, ... items are combined by the binary digits of ``length``,
    so a window of 35 words costs six steps rather than 35.
    """
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, done = np.zeros(count, np.uint64), 0
    block, size = hashes, 1
    while True:
        factor = np.uint64(pow(_BASE, size, 1 << 64))
        if length & size:
            total = total * factor + block[done:done + count]
            done += size
        if done == length:
            return mix(total)
        block = block[:-size] * factor + block[size:]
        size *= 2


def in_portions(texts: Iterable[bytes | None], max_bytes: int = 4 << 20) -> Iterator[list[bytes]]:
    """Cut a batch into runs of texts of about ``max_bytes`` together (a longer
    text stands alone), which bounds what a task holds in word form. NULL becomes
    the empty text."""
    portion: list[bytes] = []
    size = 0
    for text in texts:
        text = text or b""
        if portion and size + len(text) > max_bytes:
            yield portion
            portion, size = [], 0
        portion.append(text)
        size += len(text)
    if portion:
        yield portion
