"""A training corpus from raw documents: filter, deduplicate, pack.

Each stage takes the documents that the one before it kept and works on all of them.
``run`` writes every stage to the shared folder and reads it again, so a lost executor
costs at most the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import near_duplicates, packing, quality, substrings, toxicity
from stockpulse.llm.workers import send_package
from stockpulse.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that the toxicity models, trained on all labels, call toxic."""
    send_package(spark)
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(model, docs["text"]) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    send_package(spark)
    rows = docs.select(F.struct("*").alias("row"), quality.repetition_measures("text").alias("m"))
    return rows.where(quality.passes_rules(F.col("m"))).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Of rows that repeat both ``doc_id`` and text one stays; different texts under one id
    are different documents. Rows without an id all stay."""
    send_package(spark)
    # A number for each pair of id and text, as sources put together may use the same ids.
    number = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicate_groups(docs.select(number.alias("doc_id"), "text"))
    ids = docs.select(number.alias("number"), F.col("doc_id").alias("id")).dropna().distinct()
    members = groups.select(F.col("doc_id").alias("number"), "component_id").dropna().distinct().join(ids, "number")
    first = members.groupBy("component_id").agg(F.min(F.struct("id", "number"))["number"].alias("number"))
    copies = members.join(first, "number", "left_anti").select("number")
    kept = docs.select(F.struct("*").alias("row"), number.alias("number")).join(copies, "number", "left_anti")
    # Rows without an id get a number of their own.
    own = F.struct("number", F.when(F.col("number").isNull(), F.monotonically_increasing_id()).alias("nth"))
    return kept.withColumn("own", own).dropDuplicates(["own"]).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words that occur more than once among them."""
    send_package(spark)
    found = substrings.remove_repeated_passages(docs)
    changed = F.col("cleaned.n_removed") > 0
    text = F.col("cleaned.text")
    new = {"text": text, "n_chars": F.when(changed, F.char_length(text)).otherwise(F.col("row.n_chars"))}
    return found.select(*[new.get(c, F.col("row")[c]).cast(docs.schema[c].dataType).alias(c)
                          for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of the documents, each a power of two long."""
    send_package(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed sequences."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
