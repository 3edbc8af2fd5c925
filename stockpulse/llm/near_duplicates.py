"""Near-duplicate documents by an inverted join on MinHash coordinates.

1. Every document becomes a set of word shingles and a MinHash signature: per
   coordinate the smallest hash of its shingles. Documents with equal sets are
   represented by the one with the smallest id.
2. Each (coordinate, value) is a posting list. Values that only one document has
   are dropped, and a document that shares too few values to reach the match
   threshold drops out. The others are posted under their rarest values only: two
   signatures with at least ``min_matches`` equal coordinates must meet in one of
   them (prefix filter). The frequent lists are skipped; their coordinates are
   counted by comparing signatures where two documents meet in a rare list.
3. Pairs above the match threshold form clusters. Inside each cluster the full
   shingle sets are compared, and documents at or above the wanted similarity are
   linked.

A list or cluster of any size is dealt out in blocks: tasks see two blocks at a
time, together all pairs of blocks. A task reports links enough to connect what
belongs together instead of all pairs, and stops comparing documents that it has
already connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.components import connected_components
from stockpulse.llm.text import WordHashes, in_portions, mix, window_hashes
from stockpulse.session import run_dir

#: Coordinates of a signature, and how many of them must agree. A pair with a
#: similarity of 0.8 falls short of 34 of 64 with a probability under one in a million.
COORDINATES = 64
MIN_MATCHES = 34
#: Documents of a posting list or cluster that are compared in one block.
BLOCK = 1024
#: Most cluster members whose ids are sent to every executor (some 50 bytes each) to pick
#: their texts where they are read; more of them are joined by a shuffle.
MAX_SENT_MEMBERS = 500_000

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: bytes, words_per_shingle: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the shingles of a text in ASCII lower case.

    A text with fewer words than a shingle has its whole word sequence as one; a
    text without words has none.
    """
    words = hashes.of(text.lower().split())
    return np.unique(window_hashes(words, min(words_per_shingle, max(1, len(words)))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Per coordinate the smallest of the scrambled hashes, as 32-bit values."""
    lowest = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096, None] * _FACTORS
        lowest = np.minimum(lowest, part.min(axis=0))
    return (lowest >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _signatures(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets), ``signature``."""
    def describe(texts: pd.Series) -> pd.DataFrame:
        hashes, rows = WordHashes(), []
        for portion in in_portions(texts):
            for text in portion:
                shingles = shingle_set(text, words_per_shingle, hashes)
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                             signature(shingles)) if len(shingles) else (0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "signature"])

    udf = F.pandas_udf(describe, "n_shingles bigint, set_key binary, signature array<int>")
    return docs.select("doc_id", udf(F.col("text").cast("binary")).alias("d")).select("doc_id", "d.*")


def _spanning_links(ids: np.ndarray, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple]:
    """Links that connect all rows which chains of similar pairs connect.

    ``similar(row, others)`` tells which of ``others`` are similar to ``row``. Rows
    that are connected already are not compared with each other again.
    """
    links, left = [], np.arange(len(ids))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            row = reached.pop()
            found = similar(row, left)
            new = left[found]
            links += [(ids[row], ids[other]) for other in new]
            reached += new.tolist()
            left = left[~found]
    return links


def _in_blocks(rows: DataFrame, group: str, size: str) -> DataFrame:
    """Deal the rows of each ``group`` (of ``size`` rows) to tasks: one for a group of
    a block or less, else one for each pair of blocks. Adds ``task``."""
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    placed = rows.withColumns({"_blocks": blocks, "_block": block})
    pairs = F.when(F.col("_blocks") == 1, F.array(F.lit(0))).when(
        F.col("_blocks") > 1, F.expr(
            "transform(filter(sequence(0, _blocks - 1), i -> i <> _block), "
            "i -> least(i, _block) * _blocks + greatest(i, _block))"))
    return (placed.withColumn("_pair", F.explode(pairs))
            .withColumn("task", F.xxhash64(group, "_pair")).drop("_blocks", "_block", "_pair"))


def _link_groups(rows: DataFrame, values: str, links_of: Callable) -> DataFrame:
    """Apply ``links_of(ids, lists)`` to the rows of each ``task``; returns links (a, b).

    Rows arrive sorted by task, so a worker holds one group and one batch at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, lists = None, [], []

        def finish() -> list:
            return links_of(np.array(ids), lists) if len(ids) > 1 else []

        for batch in batches:
            tasks = batch.column(0).to_numpy()
            doc_ids = batch.column(1).to_numpy()
            column = batch.column(2)
            flat = column.flatten().to_numpy()
            ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
            links = []
            for at, task in enumerate(tasks):
                if task != now:
                    links += finish()
                    now, ids, lists = task, [], []
                ids.append(doc_ids[at])
                lists.append(flat[ends[at]:ends[at + 1]].copy())
            if links:
                yield pa.RecordBatch.from_pydict({"a": [int(x) for x, _ in links],
                                                  "b": [int(y) for _, y in links]})
        if links := finish():
            yield pa.RecordBatch.from_pydict({"a": [int(x) for x, _ in links],
                                              "b": [int(y) for _, y in links]})

    dealt = rows.select("task", "doc_id", values).repartition("task").sortWithinPartitions("task")
    return dealt.mapInArrow(run, "a bigint, b bigint")


def _matching(min_matches: int) -> Callable:
    def links_of(ids: np.ndarray, lists: list[np.ndarray]) -> list[tuple]:
        table = np.array(lists)
        return _spanning_links(ids, lambda row, others: (
            (table[others] == table[row]).sum(axis=1) >= min_matches))
    return links_of


def _overlapping(percent: int) -> Callable:
    def links_of(ids: np.ndarray, lists: list[np.ndarray]) -> list[tuple]:
        sizes = np.array([len(x) for x in lists])
        number = np.unique(np.concatenate(lists), return_inverse=True)[1].astype(np.int32)
        parts = np.split(number, np.cumsum(sizes)[:-1])
        present = np.zeros(number.max() + 1, bool)

        def similar(row: int, others: np.ndarray) -> np.ndarray:
            low, high = np.minimum(sizes[row], sizes[others]), np.maximum(sizes[row], sizes[others])
            able = 100 * low >= percent * high
            found = np.zeros(len(others), bool)
            if able.any():
                present[parts[row]] = True
                near = others[able]
                starts = np.concatenate([[0], np.cumsum(sizes[near])[:-1]])
                common = np.add.reduceat(
                    present[np.concatenate([parts[x] for x in near])].astype(np.int64), starts)
                found[able] = 100 * common >= percent * (sizes[row] + sizes[near] - common)
                present[parts[row]] = False
            return found
        return _spanning_links(ids, similar)
    return links_of


def _candidate_links(unique: DataFrame, min_matches: int) -> DataFrame:
    """Links between documents whose signatures agree in ``min_matches`` coordinates."""
    value = F.expr("transform(signature, (v, i) -> shiftleft(cast(i as bigint), 32) + v + 2147483648L)")
    posted = unique.select("doc_id", F.explode(value).alias("value"))
    shared = posted.groupBy("value").agg(F.count("*").alias("size")).where("size > 1")
    rare_first = F.sort_array(F.collect_list(F.struct("size", "value")))
    prefix = F.slice("shared", 1, F.size("shared") - min_matches + 1)
    able = (posted.join(shared, "value").groupBy("doc_id").agg(rare_first.alias("shared"))
            .where(F.size("shared") >= min_matches)
            .select("doc_id", F.explode(prefix).alias("list")).select("doc_id", "list.*"))
    rows = able.join(unique.select("doc_id", "signature"), "doc_id")
    return _link_groups(_in_blocks(rows, "value", "size"), "signature", _matching(min_matches))


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80,
                          min_matches: int = MIN_MATCHES) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent``.

    Two documents are linked if 100 times the size of the intersection is at least
    ``percent`` times the size of the union; groups are what links connect. Returns
    one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id of the group) and ``kept`` (true for that one).

    A NULL or empty text, or one without words, has no shingles and is linked with
    nothing. A row without ``doc_id`` is linked with nothing and kept, with a NULL
    group. Rows that repeat a ``doc_id`` count as one document.
    """
    spark = docs.sparkSession
    path = f"{run_dir(spark, 'signatures')}/table"
    _signatures(docs, words_per_shingle).write.parquet(path)
    described = spark.read.parquet(path)

    filled = described.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    unique = (filled.join(first.select(F.col("first_id").alias("doc_id"), "set_key"),
                          ["doc_id", "set_key"])
              .dropDuplicates(["doc_id", "set_key"]))
    clusters = connected_components(_candidate_links(unique, min_matches))

    def shingles(texts: pd.Series) -> pd.Series:
        hashes = WordHashes()
        return pd.Series([shingle_set(text, words_per_shingle, hashes).view(np.int64)
                          for portion in in_portions(texts) for text in portion], dtype=object)

    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    members = clusters.join(sizes, "component").withColumnRenamed("node", "doc_id")
    if clusters.count() <= MAX_SENT_MEMBERS:
        members = F.broadcast(members)
    texts = docs.select("doc_id", "text").join(members, "doc_id")
    sets = texts.select("doc_id", "component", "size", F.pandas_udf(shingles, "array<bigint>")(
        F.col("text").cast("binary")).alias("shingles"))
    confirmed = _link_groups(_in_blocks(sets, "component", "size"), "shingles", _overlapping(percent))
    copies = (filled.join(first, "set_key").where("doc_id <> first_id")
              .select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    groups = connected_components(confirmed.unionByName(copies))

    found = described.select("doc_id", "n_shingles").join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        (F.col("doc_id").isNull() | (component == F.col("doc_id"))).alias("kept"))
