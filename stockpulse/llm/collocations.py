"""Phrases whose words occur together more often than their parts suggest.

Every word of a text begins one window of three words: the word column beside the same
column moved up by one and by two, padded where the text pauses. Only these longest windows
are counted. A window begins with every shorter phrase at its place, so ROLLUP over the
window's words also gives the counts of pairs and of single words; the texts are not gone
through again for them.

Most windows occur once, and none of these can be part of a result. Before ROLLUP, the last
word of every window that is rare in the whole corpus is therefore taken off, then the last
word of every pair that is; no count of a frequent phrase changes. For this, tasks exchange
their counts in lists: a row holds the windows of one part of the corpus's windows. A part
has no window twice, and the windows of one pair are spread over several parts, so neither a
frequent phrase nor a word that is everywhere makes a large one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.text import WordHashes, in_portions, mix
from stockpulse.session import run_dir

#: Bits of a word's number inside a task; three numbers make a window.
_BITS = 21
#: Windows that a task holds before it counts them and passes them on.
_MOST_WINDOWS = 1 << 20
#: Bytes of text that are cut into words at a time.
_MOST_BYTES = 1 << 21
_PADDING, _PAUSE = 0, 1
#: A text pauses at . , ; : ! ? and at line ends.
_SIMPLER = bytes.maketrans(b".,;:!?\n\v\f\r\t", b"\n" * 10 + b" ")
#: Lists that the windows of one pair are spread over, and parts for the pairs of one word.
_SPREAD, _PAIR_SPREAD = 4, 16
#: Parts for each shuffle partition; a task holds one part at a time.
_PARTS = 4
_WORDS = ["lang", "w1", "w2", "w3"]
#: Many windows in a row: their languages and words, one to a line, and their counts as 64-bit integers.
_LISTS = "part int, third int, lang string, w1 string, w2 string, w3 string, n binary"
#: Parts in which a language's best phrases are first looked for.
_RANKING_PARTS = 64


class _Numbers(dict):
    """Numbers words in the order in which they come up."""

    def __init__(self):
        super().__init__()
        self.start_afresh()

    def start_afresh(self) -> None:
        self.clear()
        self.update({b"": _PADDING, b"\n": _PAUSE})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _word_numbers(text: bytes, numbers: _Numbers) -> Iterator[np.ndarray]:
    """The numbers of the words and pauses of a text, some megabytes at a time; a pause ends it."""
    text = text.lower().translate(_SIMPLER)
    start = 0
    while start < len(text):
        space = text.find(b" ", start + _MOST_BYTES)
        end = len(text) if space < 0 else space
        words = pc.split_pattern(pa.array([text[start:end].replace(b"\n", b" \n ")]), b" ")[0].values.dictionary_encode()
        different = words.dictionary.to_pylist()
        found = np.fromiter(map(numbers.__getitem__, different), np.int64, len(different))[words.indices.to_numpy()]
        yield found[found != _PADDING]
        start = end
    yield np.array([_PAUSE])


def _joined(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """The texts of each language, some megabytes together, with a pause after each."""
    for lang in batch.column("lang").unique().to_pylist():
        texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang)).cast(pa.binary())
        for portion in in_portions(text.as_py() for text in texts):
            yield lang, b"\n".join(portion)


def _windows(words: np.ndarray) -> np.ndarray:
    """One number for each window that begins at a word; the last two places are left out."""
    first, second, third = words[:-2], words[1:-1], words[2:]
    second = np.where(second == _PAUSE, _PADDING, second)
    third = np.where((second == _PADDING) | (third == _PAUSE), _PADDING, third)
    return ((first << 2 * _BITS) | (second << _BITS) | third)[first != _PAUSE]


def _lists(parts: np.ndarray, thirds: np.ndarray, words: list[pa.Array], n: np.ndarray) -> pa.RecordBatch:
    """A row for each run of equal numbers in ``parts`` and ``thirds``."""
    ends = np.flatnonzero(np.diff(parts * _SPREAD + thirds, append=-1)) + 1
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
    sizes = np.concatenate([[0], ends * 8]).astype(np.int32)
    counts = pa.Array.from_buffers(pa.binary(), len(ends), [
        None, pa.py_buffer(sizes), pa.py_buffer(np.ascontiguousarray(n, np.int64))])
    return pa.RecordBatch.from_arrays(
        [pa.array(parts[ends - 1], pa.int32()), pa.array(thirds[ends - 1], pa.int32()),
         *[pc.binary_join(pa.ListArray.from_arrays(offsets, w), "\n") for w in words], counts],
        ["part", "third", *_WORDS, "n"])


def _window_counter(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the windows in batches of ``lang`` and ``text`` and deals them to parts."""
    def counted(found: dict[str, list[np.ndarray]], numbers: _Numbers) -> Iterator[pa.RecordBatch]:
        if not found:
            return
        names = list(numbers)
        words, hashes = pa.array(names, pa.binary()).cast(pa.string()), WordHashes().of(names)
        langs, language_hashes = pa.array(list(found), pa.string()), WordHashes().of([lang.encode() for lang in found])
        each = [np.unique(np.concatenate(some), return_counts=True) for some in found.values()]
        lang = np.repeat(np.arange(len(each)), [len(windows) for windows, _ in each])
        windows, n = (np.concatenate(column) for column in zip(*each))
        w1, w2, w3 = (windows >> shift & (1 << _BITS) - 1 for shift in (2 * _BITS, _BITS, 0))
        part = mix(language_hashes[lang] + hashes[w1] + hashes[w2] % np.uint64(_PAIR_SPREAD)) % np.uint64(parts)
        third = hashes[w3] % np.uint64(_SPREAD)
        order = np.argsort((part * np.uint64(_SPREAD) + third).astype(np.uint32), kind="stable")
        columns = [langs.take(pa.array(lang[order])), *[words.take(pa.array(w[order])) for w in (w1, w2, w3)]]
        yield _lists(part[order].astype(np.int64), third[order].astype(np.int64), columns, n[order])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, found, size = _Numbers(), {}, 0
        for batch in batches:
            for lang, text in _joined(batch):
                rest = np.array([_PAUSE])
                for words in _word_numbers(text, numbers):
                    words = np.concatenate([rest, words])
                    rest = words[-2:]
                    found.setdefault(lang, []).append(_windows(words))
                    size += len(words)
                    if size > _MOST_WINDOWS or len(numbers) > 1 << _BITS - 1:
                        yield from counted(found, numbers)
                        # Numbers start afresh, except for the two words carried on.
                        names = list(numbers)
                        numbers.start_afresh()
                        found, size = {}, 0
                        rest = np.array([numbers[names[w]] for w in rest])
                found.setdefault(lang, []).append(_windows(np.append(rest, _PAUSE)))
        yield from counted(found, numbers)

    return count


def _summed(rows: pa.Table) -> pa.Table:
    """One row for each window."""
    return rows.group_by(_WORDS, use_threads=False).aggregate([("n", "sum")]).rename_columns([*_WORDS, "n"])


def _without_rare(lists: pa.Table, prefix: list[str], least: int) -> pa.Table:
    """The windows in ``lists``, without the last word of ``prefix`` (and what follows it)
    where the prefix occurs fewer than ``least`` times."""
    n = np.frombuffer(b"".join(lists["n"].to_pylist()), np.int64)
    rows = _summed(pa.table([*[pc.list_flatten(pc.split_pattern(lists[w], "\n")) for w in _WORDS], pa.array(n)],
                            [*_WORDS, "n"]))
    if len(prefix) < len(_WORDS):
        totals = rows.group_by(prefix, use_threads=False).aggregate([("n", "sum")])
        rows = rows.join(totals, prefix, use_threads=False)
    rare = pc.less(rows[rows.column_names[-1]], least)
    rest = {w: pc.if_else(rare, "", rows[w]) for w in _WORDS[len(prefix) - 1:]}
    rows = _summed(pa.table({w: rest.get(w, rows[w]) for w in _WORDS} | {"n": rows["n"]}))
    pa.default_memory_pool().release_unused()
    return rows


def phrase_counts(docs: DataFrame, least: int = 10) -> DataFrame:
    """Occurrences ``n`` of every ``phrase`` of one to three words (``size``) that occurs
    ``least`` times or more in its ``lang``, and the number of all words of a language as
    size 0. The result is a stored table."""
    spark = docs.sparkSession

    def shorten_windows(key: tuple, lists: pa.Table) -> pa.Table:
        rows = _without_rare(lists, _WORDS, least)
        same = np.zeros(len(rows), np.int64)
        columns = [rows[w].combine_chunks() for w in _WORDS]
        return pa.Table.from_batches([_lists(same + key[0].as_py(), same, columns, rows["n"].to_numpy())])

    def shorten_pairs(lists: pa.Table) -> pa.Table:
        return _without_rare(lists, _WORDS[:3], least)

    parts = _PARTS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Encoded, a language's name has no line ends.
    lang = F.url_encode(F.coalesce("lang", F.lit("und"))).alias("lang")
    windows = (docs.select(lang, "text").mapInArrow(_window_counter(parts), _LISTS)
               .groupBy("part", "third").applyInArrow(shorten_windows, _LISTS)
               .groupBy("part").applyInArrow(shorten_pairs, "lang string, w1 string, w2 string, w3 string, n bigint"))
    # ROLLUP leaves out w3, w2, w1 and the language in turn, a binary digit for each.
    counts = windows.rollup(*_WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    size = F.when(F.col("left_out") == 0, 3).when(F.col("left_out") == 1, 2).when(F.col("left_out") == 3, 1).otherwise(0)
    padded = (size == 3) & (F.col("w3") == "") | (size == 2) & (F.col("w2") == "")
    path = f"{run_dir(spark, 'phrases')}/table"
    (counts.where((F.col("left_out") < 15) & ~F.coalesce(padded, F.lit(False)) & ((size == 0) | (F.col("n") >= least)))
     .select(F.url_decode("lang").alias("lang"), F.concat_ws(" ", *_WORDS[1:]).alias("phrase"), size.alias("size"), "n").write.parquet(path))
    return spark.read.parquet(path)


def _decimal(column: str):
    """A count for exact products of three numbers."""
    return F.col(column).cast("decimal(15,0)")


def phrase_scores(counts: DataFrame, million: int = 1_000_000) -> DataFrame:
    """Every phrase of two or three words in ``counts`` with its score.

    A phrase is cut in two at every place. A cut scores ``a * a / (l * r)`` in millionths,
    rounded down, for the phrase's occurrences ``a`` and those of its parts, ``l`` and ``r``.
    The lowest score counts, and of equal ones the earliest cut."""
    parts = counts.where("size in (1, 2)").select("lang", "phrase", "n")
    phrases = counts.where("size >= 2").withColumnRenamed("n", "a")
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    halves = phrases.select("lang", "phrase", "size", "a", cut.alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("rest"))
    scored = (halves.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("top", _decimal("a") * _decimal("a") * F.lit(million).cast("decimal(7,0)"))
              .withColumn("bottom", _decimal("l") * _decimal("r"))
              .withColumn("score", F.expr("top div bottom")))
    lowest = F.min(F.struct("score", "k", "l", "r"))
    return (scored.groupBy("lang", "phrase", "a").agg(lowest.alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def inside_longer(counts: DataFrame, percent: int = 50) -> DataFrame:
    """``lang`` and ``phrase`` of the pairs of words that stand in one and the same phrase of
    three words in ``percent`` of their occurrences or more."""
    longer = counts.where("size = 3").select("lang", F.col("n").alias("longer"), F.explode(F.array(
        F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"))
    most = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return (counts.where("size = 2").join(most, ["lang", "phrase"])
            .where(100 * F.col("longer") >= percent * F.col("n")).select("lang", "phrase"))


def collocations(docs: DataFrame, least: int = 10, most: int = 2000, percent: int = 50) -> DataFrame:
    """The ``most`` best phrases of two and three words of each language in ``docs``
    (``lang``, ``text``; other columns are not looked at).

    Letters A to Z are lower-cased, and no phrase goes across a mark or line end at which a
    text pauses. A phrase occurs ``least`` times or more and is not mostly part of a longer
    one (see ``inside_longer``). Returns ``lang, rank, phrase, a, l, r, n, score``, see
    ``phrase_scores``; ``n`` is the number of words of the language. Equal scores are ranked
    by occurrences, then by the phrase's bytes.

    Texts without a language count as one language, ``und``. NULL and empty texts have no
    words, and repeated rows count each time. A language without such phrases has no rows."""
    counts = phrase_counts(docs, least)
    scored = phrase_scores(counts).join(inside_longer(counts, percent), ["lang", "phrase"], "left_anti")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # A language's phrases are cut down in several tasks before one ranks them.
    scored = scored.withColumn("part", F.pmod(F.hash("phrase"), F.lit(_RANKING_PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        scored = (scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best)).cast("bigint"))
                  .where(F.col("rank") <= most))
    words = counts.where("size = 0").select("lang", "n")
    return scored.join(F.broadcast(words), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
