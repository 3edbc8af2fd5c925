"""Each text operator applied to its whole table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import (clusters, collocations, near_duplicates, packing, pieces, quality,
                            quality_classifier, substrings, toxicity)
from stockpulse.llm.workers import send_package

#: Remainder of a document's id checksum modulo 5 that keeps its label from training.
HELD_OUT_FOLD = 0
#: The same modulo 4, for quality labels.
HELD_OUT_QUALITY_FOLD = 2


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    send_package(spark)
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Power-of-two training sequences of every document, with a checksum of their tokens."""
    packed = packing.pack_documents(_documents(spark, sf_dir))
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def repetition_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the quality rules."""
    measured = _documents(spark, sf_dir).select(
        "doc_id", quality.repetition_measures("text").alias("m"))
    m = F.col("m")
    return measured.select("doc_id", *[m[name].alias(name) for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        quality.too_short_or_repetitive(m).alias("base_failed"), quality.passes_rules(m).alias("kept"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets overlap by 85 percent or more."""
    return near_duplicates.near_duplicate_groups(
        _documents(spark, sf_dir), words_per_shingle=3, percent=85, min_matches=38)


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur again."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    found = substrings.remove_repeated_passages(docs, length=35)
    spaced = F.regexp_replace(F.coalesce("cleaned.text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return found.select("row.doc_id", "cleaned.n_words", "cleaned.n_removed",
                        F.sha2(F.trim(spaced), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by models of the labelled documents outside the held-out fold."""
    docs = _documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == HELD_OUT_FOLD
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document and whether decoding them gives the text again."""
    encoded = _documents(spark, sf_dir).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), pieces.encode_pieces("text").alias("pieces"))
    return encoded.select("doc_id", "pieces", F.size("pieces").cast("bigint").alias("n_pieces"),
                          (pieces.decode_pieces("pieces") == F.col("text")).alias("restored"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_documents(spark, sf_dir))


def quality_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is a good one, learnt from the labels outside the held-out fold."""
    docs = _documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT_QUALITY_FOLD
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    model = quality_classifier.train_quality(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding, with a checksum of the cluster's centroid."""
    found = clusters.cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    written = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(written, 256).alias("centroid_sha256"))
