"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.session import run_dir


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Write an edge table to the shared folder, reread it and summarise its rows."""
    spark = edges.sparkSession
    path = f"{run_dir(spark, 'edges')}/table"
    edges.write.parquet(path)
    stored = spark.read.parquet(path)
    mark = stored.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return stored, tuple(mark)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node id that each node reaches: ``node``, ``component``.

    ``edges`` has two node-id columns ``a`` and ``b``; edges with a NULL or equal
    ends are left out, so nodes without another are not in the result. Alternating
    star contractions: every node links its larger neighbours to its smallest one,
    then its smaller neighbours to the smallest, until each component is a star
    around its smallest node. Neighbour lists are never gathered, only their
    minimum, so a node with very many edges is no burden. Every round is written to
    the shared folder, from which a lost executor's part can be read again.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    current, mark = _stored(edges.where("a <> b").select(larger, smaller).distinct())
    while mark[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(lowest.withColumnRenamed("m", "b")).distinct())
        following, after = _stored(small)
        if after == mark:
            break
        current, mark = following, after
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
