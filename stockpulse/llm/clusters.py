"""Groups of vectors around centroids, found in whole numbers.

Components are scaled and rounded down to integers, so sums and distances are exact and
the result does not depend on how rows are spread over tasks. The centroids are written
into the query as literal arrays: a round is one pass over the vectors, from which only the
component sums of each cluster come back. Everything is made of built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.session import run_dir

#: Components from this size on are too large for squared distances in 64 bits.
_LARGEST = 1 << 17


def whole_vectors(vectors: DataFrame, size: int, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``v``, the floor of each component times ``scale``.

    Rows whose ``embedding`` is NULL, has another number of components than ``size``, or has
    one that is NULL, not finite, or 131,072 or more in absolute value are left out."""
    def usable(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double")) < _LARGEST, F.lit(False))

    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.where((F.size("embedding") == size) & F.forall("embedding", usable)).select("vec_id", whole.alias("v"))


def _literal(centroid: list[int]) -> str:
    return f"array({', '.join(f'{x}L' for x in centroid)})"


def nearest_centroid(vector: str, centroids: list[list[int]]) -> Column:
    """``distance`` (squared) of a column of vectors to the nearest centroid and its number,
    ``cluster``; of equally near ones the first.

    Written as SQL, since building hundreds of constants one by one takes longer than a round."""
    squares = "zip_with({}, {}, (a, b) -> (a - b) * (a - b))"
    distances = [f"aggregate({squares.format(vector, _literal(c))}, 0L, (total, square) -> total + square)"
                 for c in centroids]
    return F.expr("array_min(array({}))".format(", ".join(
        f"struct({distance} as distance, {i} as cluster)" for i, distance in enumerate(distances))))


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids, written after the seed, have the smallest SHA-256 hashes."""
    turn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r["v"] for r in whole.orderBy(turn, "v").limit(clusters).collect()]


def moved_centroids(whole: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    assigned = whole.select("v", nearest_centroid("v", centroids)["cluster"].alias("cluster"))
    sums = F.expr(f"array({', '.join(f'sum(v[{i}])' for i in range(len(centroids[0])))})")
    moved = list(centroids)
    for cluster, count, totals in assigned.groupBy("cluster").agg(F.count("*"), sums).collect():
        moved[cluster] = [total // count for total in totals]
    return moved


def cluster_vectors(vectors: DataFrame, size: int = 64, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """The cluster of every usable vector (see ``whole_vectors``) in ``vectors``, a table with
    ``vec_id`` and ``embedding``; other columns are not looked at.

    Returns ``vec_id, cluster, distance`` (squared, to the cluster's centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all; NULL
    beyond 64 bits) and ``centroid``. Repeated rows count, and are returned, each time. With
    fewer vectors than ``clusters`` there are as many clusters as vectors, and an empty table
    gives an empty one."""
    path = f"{run_dir(vectors.sparkSession, 'clusters')}/vectors"
    whole_vectors(vectors, size).write.parquet(path)
    whole = vectors.sparkSession.read.parquet(path)
    centroids = first_centroids(whole, clusters, seed) or [[0] * size]
    for _ in range(rounds):
        centroids = moved_centroids(whole, centroids)
    assigned = whole.select("vec_id", nearest_centroid("v", centroids).alias("to"))
    spread = {r["cluster"]: r["inertia"] for r in assigned.groupBy("to.cluster").agg(
        F.try_sum("to.distance").alias("inertia")).collect()}
    known = None not in spread.values() and sum(spread.values()) < 1 << 63
    by_cluster = F.array(*[F.lit(spread.get(i)).cast("bigint") for i in range(len(centroids))])
    return assigned.select(
        "vec_id", "to.cluster", "to.distance", by_cluster[F.col("to.cluster")].alias("cluster_inertia"),
        F.lit(sum(spread.values()) if known else None).cast("bigint").alias("inertia"),
        F.expr(f"array({', '.join(map(_literal, centroids))})[to.cluster]").alias("centroid"))
