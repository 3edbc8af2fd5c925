"""Document fingerprints that do not depend on paragraph order and can be updated in place.

Each paragraph (line) is hashed to a wide vector of 32-bit numbers. It is also cut into runs of a
few words, and each run is hashed to a vector of zeros and ones. The fingerprint of a document
is the sum of these vectors, so

* documents with the same paragraphs in any order have the same fingerprint,
* adding or deleting a paragraph adds or subtracts its vectors, without a look at the rest,
* the angle between two fingerprints tells how much text two documents share, also where
  an edit changed a part of a long paragraph.

The words themselves decide where a run ends, so an edit changes only the runs next to it. The
numbers of whole paragraphs tell apart texts that have the same runs in another order.

Everything is made of built-in column functions. A vector is kept as an array of 64-bit
integers: the number of runs, then two counters of 32 bits in each for the runs, then a sum in
each for the paragraphs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run ends after about one word in so many, and after ``_MOST_WORDS`` words at the latest.
_WORDS = 5
_MOST_WORDS = 12
#: Characters that begin a word without a space before them: tabs, and scripts written without spaces.
_WORD_STARTS = r"[\t\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}]"
#: Bits taken from each of the two hashes of a run; a vector has two counters a bit.
_BITS = 32
_TWO_COUNTERS = 0x0000000100000001
_FOUR_COUNTERS = 0x0001000100010001
_LOW_COUNTER = 0xFFFFFFFF
#: Hashes of a paragraph; each gives two numbers of 32 bits.
_PARAGRAPH_SEEDS = (3, 4, 5, 6)
#: Counters of runs enter the written fingerprint modulo this power of two.
_MODULUS = 1 << 16


def _column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _runs(text: Column) -> Column:
    """Runs of words, none of them across a line break; an empty line is one run."""
    spaced = F.regexp_replace(F.replace(text, F.lit("\n"), F.lit(" \n ")), _WORD_STARTS, " $0")
    words = F.transform(F.split(spaced, " ", -1), lambda word: F.when(
        F.pmod(F.xxhash64(word), F.lit(_WORDS)) == 0, F.concat(word, F.lit("\n"))).otherwise(word))
    # Every word now has a space before it; one right before a line break or the end has no word.
    marked = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    return F.regexp_extract_all(marked, F.lit(rf"(?: (?!\n|\z)[^ \n]*){{1,{_MOST_WORDS}}}"), F.lit(0))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is read."""
    return F.transform(F.array(value), use)[0]


def _summed(hashes: Column) -> Column:
    """Two counters of 32 bits in each integer. Up to 32,767 hashes are first summed in
    counters of 16 bits, which takes half the steps."""
    def sums(last_bit: int, counters: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(last_bit)), lambda bit: F.aggregate(
            hashes, F.lit(0).cast("bigint"), lambda total, h: total + F.call_function(
                "shiftrightunsigned", h, bit).bitwiseAND(F.lit(counters))))

    def widened(four: Column) -> Column:
        return F.concat(*[F.transform(four, lambda v: F.shiftrightunsigned(v, shift).bitwiseAND(
            F.lit(_TWO_COUNTERS * 0xFFFF))) for shift in (0, _BITS // 2)])

    return F.when(F.size(hashes) <= 0x7FFF, _once(sums(_BITS // 2 - 1, _FOUR_COUNTERS), widened)) \
        .otherwise(sums(_BITS - 1, _TWO_COUNTERS))


def _paragraphs(text: Column) -> Column:
    """Sums of the paragraphs' numbers."""
    def summed(hashes: Column) -> Column:
        return F.array(*[F.aggregate(hashes, F.lit(0).cast("bigint"), lambda total, h: total + half(h)) for half in (
            lambda h: F.shiftrightunsigned(h, 32), lambda h: h.bitwiseAND(F.lit(_LOW_COUNTER)))])

    return _once(F.split(text, "\n", -1), lambda lines: F.concat(*[
        _once(F.transform(lines, lambda line: F.xxhash64(F.lit(seed), line)), summed) for seed in _PARAGRAPH_SEEDS]))


def paragraph_sum(text: str | Column) -> Column:
    """Summed vector of the paragraphs of a text; a NULL text counts as empty, and an
    empty text is one empty paragraph."""
    def summed(runs: Column) -> Column:
        return F.concat(F.array(F.size(runs).cast("bigint")), *[
            _once(F.transform(runs, lambda run: F.xxhash64(F.lit(seed), run)), _summed) for seed in (1, 2)])

    text = F.coalesce(_column(text), F.lit(""))
    return F.concat(_once(_runs(text), summed), _paragraphs(text))


def with_paragraphs(vector: str | Column, added: str | Column) -> Column:
    """Vector of a document after the paragraphs summed in ``added`` were inserted."""
    return F.zip_with(_column(vector), _column(added), lambda a, b: a + b)


def without_paragraphs(vector: str | Column, deleted: str | Column) -> Column:
    """Vector of a document after the paragraphs summed in ``deleted`` were taken out."""
    return F.zip_with(_column(vector), _column(deleted), lambda a, b: a - b)


def fingerprint(vector: str | Column) -> Column:
    """The vector as text, in hexadecimal: the number of runs, then every counter modulo 65536,
    then the sums over paragraphs modulo 2 to the 32nd."""
    def written(value: Column) -> Column:
        return F.lpad(F.hex(value % _MODULUS), 4, "0")

    vector = _column(vector)
    counters = F.transform(F.slice(vector, 2, 2 * _BITS), lambda v: F.concat(
        written(F.shiftrightunsigned(v, 32)), written(v.bitwiseAND(F.lit(_LOW_COUNTER)))))
    whole = F.transform(F.slice(vector, 2 * _BITS + 2, 2 * len(_PARAGRAPH_SEEDS)),
                        lambda v: F.lpad(F.hex(v.bitwiseAND(F.lit(_LOW_COUNTER))), 8, "0"))
    return F.concat(F.hex(vector[0]), F.lit("-"), F.array_join(counters, ""), F.lit("-"), F.array_join(whole, ""))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Cosine of two vectors, from 0 (no run of words in common) to 1 (the same paragraphs).

    Every counter less half the number of runs is a sum of plus and minus halves, one
    per run, so products over all counters estimate the shared runs. A run that occurs
    n times in both texts counts n * n times.
    Chance moves the result by about a tenth. Equal vectors give exactly 1.
    """
    a, b = _column(a), _column(b)

    def halves(vector: Column) -> Column:
        middle = vector[0] / 2
        return F.flatten(F.transform(F.slice(vector, 2, 2 * _BITS), lambda v: F.array(
            F.shiftrightunsigned(v, 32) - middle, v.bitwiseAND(F.lit(_LOW_COUNTER)) - middle)))

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)

    x, y = halves(a), halves(b)
    cosine = F.try_divide(product(x, y), F.sqrt(product(x, x) * product(y, y)))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(
        F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))
