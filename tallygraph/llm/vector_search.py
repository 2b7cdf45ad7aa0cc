"""Approximate nearest neighbours in balanced posting lists.

Centroids come from a bounded sample.  Every vector joins the list of its nearest centroid,
and vectors near a boundary are copied to further lists.  A graph over the centroids, held
in memory, leads a query to the lists worth reading: those whose distance is within a ratio
of the nearest one's.  Oversized lists are dealt out in parts that are searched separately.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygraph.session import reliable_checkpoint
from tallygraph.sources.tables import read_table

SAMPLE, LISTS, PART = 20_000, 256, 4_000  # sampled vectors, centroids at most, vectors in a part of a list


def _unit(values) -> np.ndarray:
    m = np.stack([np.asarray(v, np.float64) for v in values])
    return m / np.abs(m).max(1, keepdims=True) / np.linalg.norm(m / np.abs(m).max(1, keepdims=True), axis=1)[:, None]


def fit_centroids(vectors: DataFrame, sample: int = SAMPLE, lists: int = LISTS) -> tuple[np.ndarray, np.ndarray]:
    """Centroids by k-means on at most ``sample`` distinct vectors, and each one's nearest others."""
    rows = vectors.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(sample).toPandas()
    if rows.empty:
        return np.empty((0, 0)), np.empty((0, 0), int)
    points = _unit(rows["vector"])
    k = max(1, min(lists, len(points) // 40))
    centroids = points[:k].copy()
    for _ in range(8):
        owner = (points @ centroids.T).argmax(1)
        for c in np.unique(owner):
            total = points[owner == c].sum(0)
            centroids[c] = total / (np.linalg.norm(total) or 1.0)
    return centroids, np.argsort(-centroids @ centroids.T, 1)[:, :17]


def nearest_lists(points: np.ndarray, centroids: np.ndarray, graph: np.ndarray, most: int, ratio: float) -> list:
    """Best-first walk over the centroid graph; keeps lists within ``ratio`` of the least distance."""
    entries = np.arange(0, len(centroids), max(1, len(centroids) // 16))
    starts = entries[(points @ centroids[entries].T).argmax(1)]
    out = []
    for point, start in zip(points, starts):
        far = {int(start): 1 - centroids[start] @ point}
        fresh = [int(start)]
        for _ in range(2 * most):
            if not fresh:
                break
            node = min(fresh, key=far.get)
            fresh.remove(node)
            new = [int(n) for n in graph[node] if int(n) not in far]
            far.update(zip(new, 1 - centroids[new] @ point if new else []))
            fresh += new
        best = sorted(far, key=far.get)[:most]
        out.append([b for b in best if far[b] <= ratio * max(far[best[0]], 1e-12) + 1e-9])
    return out


def rank_found(found: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id, score of the k best rows of each query.

    A row found in several lists counts once, though its scores may differ in the last digit.
    """
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def search_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, copies: int = 6, probes: int = 96) -> DataFrame:
    """query_id, rank, vec_id, score: the k nearest rows found for each query, itself excluded.

    Both tables have id and vector.  Rows whose vector is null, empty, zero or not finite take no
    part, nor do those of another length than most (of equally common lengths, the smallest counts);
    ties go to the smaller id.
    """
    usable = (
        "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        " and exists(vector, x -> x <> 0)"
    )
    vectors = vectors.select("id", F.col("vector").cast("array<double>").alias("vector")).where(usable)
    queries = queries.select("id", F.col("vector").cast("array<double>").alias("vector")).where(usable)
    usual = F.size("vector") == F.lit(vectors.agg(F.mode(F.size("vector"), True)).first()[0])
    vectors, queries = vectors.where(usual), queries.where(usual)
    centroids, graph = fit_centroids(vectors)

    def assign(most, ratio):
        def lists(frames):
            for frame in frames:
                if len(frame):
                    found = nearest_lists(_unit(frame["vector"]), centroids, graph, most, ratio)
                    yield frame.assign(list=found).explode("list")

        return lists

    schema = "id long, vector array<double>, list int"
    placed = vectors.mapInPandas(assign(copies, 1.3), schema)
    placed = reliable_checkpoint(placed)
    sizes = reliable_checkpoint(placed.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")))
    placed = placed.join(F.broadcast(sizes), "list").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    asked = queries.mapInPandas(assign(probes, 2.5), schema).join(F.broadcast(sizes), "list")
    asked = asked.select("id", "vector", "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    placed = placed.select("id", "vector", "list", "part")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(left) and len(right):
            ids, points = right["id"].to_numpy(), _unit(right["vector"])
            for at in range(0, len(left), 500):
                scores = _unit(left["vector"][at : at + 500]) @ points.T
                for query, score in zip(left["id"][at : at + 500], scores.round(15)):
                    score[ids == query] = -2
                    cut = np.partition(score, -min(k, len(score)))[-min(k, len(score))]
                    near = np.flatnonzero((score >= cut) & (score > -2))
                    near = near[np.lexsort((ids[near], -score[near]))][:k]
                    rows += [(query, ids[n], score[n]) for n in near]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    pairs = asked.groupBy("list", "part").cogroup(placed.groupBy("list", "part"))
    return rank_found(pairs.applyInPandas(compare, "query_id long, vec_id long, score double"), k)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return search_vectors(vectors, vectors.where("id % 50 = 0"))
