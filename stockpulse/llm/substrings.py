"""Removal of passages that occur more than once in a corpus.

A passage is a window of consecutive words. Hashing every window of every document
would move more data than the corpus holds, so repeats are found in two steps:

1. Short windows are hashed only at positions of a difference cover: a set of
   residues modulo a period such that any two positions, moved on by the same
   number of words, can both be brought onto the set. Two equal passages therefore
   share a short window, an anchor, that both have hashed.
2. Around repeated anchors the full windows are hashed, which extends each match to
   the wanted length. Those that occur again mark the words to remove.

Hashes travel in arrays, one per task and bucket, and a hash that repeats within a
task is sent on once, so a passage that a third of all documents share is no larger
a load than any other.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockpulse.llm.text import WordHashes, window_hashes

#: Difference covers: period and residues. Every distance modulo the period is the
#: difference of two residues.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 6, 8, 18),
          31: (0, 1, 3, 8, 12, 18)}
#: Bytes of text whose hashes one bucket takes.
BUCKET_BYTES = 32 << 20

_WORD_AND_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def cover_for(length: int) -> tuple[int, int]:
    """Period of the cover for matches of ``length`` words, and the anchor's length.

    The longest period whose anchors keep at least two fifths of the length, as
    short anchors would repeat by chance."""
    period = max(p for p in COVERS if p == 1 or length - p + 1 >= 0.4 * length)
    return period, length - period + 1


def _places(hashes: np.ndarray, length: int, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Cover positions of a text and the hashes of the anchors there."""
    windows = window_hashes(hashes, length)
    at = np.arange(len(windows))
    at = at[np.isin(at % period, COVERS[period])] if period > 1 else at
    return at, windows[at]


def _marked(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash whether it repeats here, and whether it is the first of its kind."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    repeats, first = np.zeros(len(hashes), bool), np.ones(len(hashes), bool)
    repeats[order[1:][same]] = True
    repeats[order[:-1][same]] = True
    first[order[1:][same]] = False
    return repeats, first


def _dealt(owners: np.ndarray, places: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Places on their way back to the texts they belong to, one row for each bucket of texts."""
    if len(owners):
        bucket = owners.view(np.uint64) % np.uint64(buckets)
        order = np.lexsort((owners, bucket))
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        parts = np.split(order, cuts)
        yield pa.RecordBatch.from_pydict({
            "bucket": [int(bucket[part[0]]) for part in parts],
            "owners": [owners[part].tobytes() for part in parts],
            "places": [places[part].tobytes() for part in parts]})


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    """The texts in the ``row`` column as UTF-8 bytes."""
    return batch.column("row").field("text").cast(pa.binary()).to_pylist()


def _repeated(rows: DataFrame, hashed: Callable, buckets: int) -> DataFrame:
    """Places whose hash occurs more than once: ``key``, ``places`` (32-bit integers).

    ``hashed(word hashes, others)`` gives the places of one text and their hashes.
    ``rows`` has ``key``, ``row`` with the ``text`` in it, and what else ``hashed`` takes.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            keys, _, *others = batch.columns
            found = [hashed(words.of((text or b"").split()), *other)
                     for text, *other in zip(_texts(batch), *[column.to_pylist() for column in others])]
            if not sum(len(at) for at, _ in found):
                continue
            hashes = np.concatenate([h for _, h in found])
            places = np.concatenate([at for at, _ in found]).astype(np.int32)
            owners = np.repeat(keys.to_numpy(), [len(at) for at, _ in found])
            repeats, first = _marked(hashes)
            # Only the first of its kind must meet its equals from other tasks.
            bucket = np.where(first, hashes, owners.view(np.uint64)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order])) + 1
            columns = {"bucket": [], "hashes": [], "owners": [], "places": [], "repeats": []}
            for part in np.split(order, cuts):
                columns["bucket"].append(int(bucket[part[0]]))
                columns["hashes"].append(hashes[part].tobytes())
                columns["owners"].append(owners[part].tobytes())
                columns["places"].append(places[part].tobytes())
                columns["repeats"].append(repeats[part].tobytes())
            yield pa.RecordBatch.from_pydict(columns)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts = None, []

        def finish() -> Iterator[pa.RecordBatch]:
            if not parts:
                return
            hashes, owners, places, repeats = (
                np.concatenate([np.frombuffer(part[i], kind) for part in parts])
                for i, kind in enumerate((np.uint64, np.int64, np.int32, bool)))
            found = repeats | _marked(hashes)[0]
            yield from _dealt(owners[found], places[found], buckets)

        for batch in batches:
            for bucket, *part in zip(*[column.to_pylist() for column in batch.columns]):
                if bucket != now:
                    yield from finish()
                    now, parts = bucket, []
                parts.append(part)
        yield from finish()

    sent = rows.mapInArrow(send, "bucket bigint, hashes binary, owners binary, places binary, repeats binary")
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts = None, []

        def finish() -> Iterator[pa.RecordBatch]:
            if not parts:
                return
            owners, places = (np.concatenate([np.frombuffer(part[i], kind) for part in parts])
                              for i, kind in enumerate((np.int64, np.int32)))
            order = np.argsort(owners, kind="stable")
            owners, places = owners[order], places[order]
            cuts = np.flatnonzero(np.diff(owners)) + 1
            yield pa.RecordBatch.from_pydict({
                "key": owners[np.concatenate([[0], cuts])],
                "places": [part.tobytes() for part in np.split(places, cuts)]})

        for batch in batches:
            for bucket, *part in zip(*[column.to_pylist() for column in batch.columns]):
                if bucket != now:
                    yield from finish()
                    now, parts = bucket, []
                parts.append(part)
        yield from finish()

    def by_bucket(rows: DataFrame) -> DataFrame:
        return rows.repartition(buckets, "bucket").sortWithinPartitions("bucket")

    met = by_bucket(sent).mapInArrow(meet, "bucket bigint, owners binary, places binary")
    return by_bucket(met).mapInArrow(gather, "key bigint, places binary")


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Take out every word inside a passage of ``length`` words that occurs again.

    Occurrences are counted over the input as it is, in any document or twice in
    one, and all of them are removed. Adds to each row of ``docs`` (``doc_id``,
    ``text`` and others, kept as they are in ``row``) the struct ``cleaned``:
    ``text`` without those words, ``n_words`` before, ``n_removed``. A text that
    keeps all its words stays as it is, white space included; a NULL text has no
    words and stays NULL. Texts of repeated rows repeat each other, so all their
    passages of that length go.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, -(-size // BUCKET_BYTES))
    period, anchor = cover_for(length)
    key = F.xxhash64("doc_id", "text").alias("key")
    # Both joins below take these rows whole, so Spark shuffles them once and reads them twice.
    rows = docs.select(key, F.struct("*").alias("row"))

    def around(hashes: np.ndarray, anchors: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Full windows that contain a repeated anchor."""
        windows = window_hashes(hashes, length)
        steps = np.zeros(len(hashes) + 2, np.int32)
        at = np.unique(np.frombuffer(anchors, np.int32))
        np.add.at(steps, np.maximum(at - (period - 1), 0), 1)
        np.add.at(steps, at + 1, -1)
        starts = np.flatnonzero(np.cumsum(steps)[:len(windows)] > 0)
        return starts, windows[starts]

    texts = docs.select(key, F.struct("text").alias("row"))
    anchors = _repeated(texts, lambda hashes: _places(hashes, anchor, period), buckets)
    windows = _repeated(rows.join(anchors, "key"), around, buckets)

    def cleaned(text: bytes | None, found: bytes | None) -> tuple[bytes | None, int, int]:
        if found is None:
            return text, len((text or b"").split()), 0
        words = _WORD_AND_SPACE.findall(text)
        steps = np.zeros(len(words) + 1, np.int32)
        starts = np.frombuffer(found, np.int32)
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + length, -1)
        keep = np.cumsum(steps[:-1]) == 0
        lead = text[:len(text) - len(text.lstrip())]
        return (lead + b"".join([w for w, k in zip(words, keep) if k]), len(words),
                int(len(words) - keep.sum()))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                text, n_words, n_removed = zip(*map(cleaned, _texts(batch), batch.column("places").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(text, pa.binary()), pa.array(n_words, pa.int64()),
                     pa.array(n_removed, pa.int64())], ["row", "text", "n_words", "n_removed"])

    schema = (StructType().add("row", rows.schema["row"].dataType).add("text", "binary")
              .add("n_words", "long").add("n_removed", "long"))
    found = rows.join(windows, "key", "left").mapInArrow(clean, schema)
    return found.select("row", F.struct(F.col("text").cast("string").alias("text"), "n_words",
                                        "n_removed").alias("cleaned"))
