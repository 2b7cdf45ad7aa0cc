"""Near-duplicate documents from bottom-k sketches of their word shingles.

One hash function gives each document the k smallest hashes of its five-word shingles.
Inverted lists of neighbouring sketch values bring similar documents together; inside such
a cluster the union sketch estimates the similarity, and full shingle sets confirm every
link.  Documents with equal sets are collapsed before that.

Lists are kept for runs of neighbouring values, so that a passage which many documents share
seldom joins them.  Two sets that are 85 % alike always share a run of five, and two that are
80 % alike a run of four, when their sketches hold them whole; otherwise they miss it a few
times in a million.  Small sets may share no run of that length and have shorter ones as well.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.session import reliable_checkpoint
from tallygraph.sources.tables import read_table

SKETCH, BLOCK = 64, 1000  # values in a sketch, documents in a block
# least percentage: (smallest sketch, largest sketch, values in a run) of its lists
RUNS = {85: [(3, 16, 3), (13, SKETCH, 5)], 80: [(4, 5, 2), (3, 15, 3), (13, SKETCH, 4)]}


def shingle_hashes(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; the whole of a shorter text is one."""
    w = (text or "").encode("utf-8", "replace").lower().split()
    runs = {b" ".join(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else ()
    return np.sort(np.fromiter((xxhash.xxh3_64_intdigest(r) >> 1 for r in runs), np.int64, len(runs)))


def components(edges: DataFrame) -> DataFrame:
    """id and component (smallest id reachable) of every vertex of ``edges`` (a, b)."""
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct()
    both = reliable_checkpoint(both.where("a <> b"))
    labels = reliable_checkpoint(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "id"))
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels["id"] == near["a"]).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("new")
        )
        jump = labels.select(F.col("id").alias("new"), F.col("component").alias("further"))
        step = reliable_checkpoint(step.join(jump, "new", "left").select("id", "old", F.least("new", "further").alias("component")))
        labels = step.select("id", "component")
        if step.where("old <> component").isEmpty():
            return labels


def _estimates(place: np.ndarray, size: int, sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Similarity of one set to each sketched one, estimated on the sketch of their union.

    ``place`` gives the rank of every shingle in the one set, or -1.
    """
    rank = place[sketches]
    shared = rank >= 0
    before = np.cumsum(shared, axis=1) - shared
    in_union = rank + np.arange(SKETCH) - before
    return (shared & (in_union < SKETCH)).sum(1) / np.minimum(SKETCH, size + sizes - shared.sum(1))


def _links(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Enough links to connect all rows that are linked, directly or through others."""
    hashes = [shingle_hashes(t) for t in frame["text"]]
    ids, sizes = frame["doc_id"].to_numpy(), np.array([len(h) for h in hashes])
    # shingles get numbers in hash order, so that membership is a look-up
    known, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
    sets = np.split(numbers, np.cumsum(sizes)[:-1])
    place = np.full(len(known) + 1, -1)
    sketches = np.full((len(sets), SKETCH), len(known))
    for row, s in zip(sketches, sets):
        row[: min(len(s), SKETCH)] = s[:SKETCH]
    waiting, queue, out = np.flatnonzero(sizes), [], []
    while len(waiting):
        if not queue:
            queue, waiting = [waiting[0]], waiting[1:]
        pivot = queue.pop()
        size, mine = sizes[pivot], sets[pivot]
        place[mine] = np.arange(size)
        near = waiting[100 * np.minimum(sizes[waiting], size) >= percent * np.maximum(sizes[waiting], size)]
        near = near[_estimates(place, size, sketches[near], sizes[near]) >= percent / 100 - 0.27]
        if len(near):
            found = place[np.concatenate([sets[o] for o in near])] >= 0
            both = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
            linked = near[100 * both >= percent * (size + sizes[near] - both)]
            out += [(ids[pivot], ids[o]) for o in linked]
            queue += linked.tolist()
            waiting = np.setdiff1d(waiting, linked, assume_unique=True)
        place[mine] = -1
    return pd.DataFrame(out, columns=["a", "b"])


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id of every row; links need that Jaccard percentage (80 or more).

    Texts without words, and null ones, have no shingles and form components of their own.
    """

    def sketch(frames):
        for frame in frames:
            sets = [shingle_hashes(t) for t in frame["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "same": [xxhash.xxh3_128_hexdigest(s.tobytes()) for s in sets],
                    "sketch": [s[:SKETCH] for s in sets],
                }
            )

    schema = "doc_id long, n_shingles long, same string, sketch array<long>"
    all_docs = reliable_checkpoint(docs.select("doc_id", "text").mapInPandas(sketch, schema))
    filled = all_docs.where("n_shingles > 0")
    first = reliable_checkpoint(
        filled.groupBy("same").agg(F.min(F.struct("doc_id", "sketch")).alias("d")).select("same", "d.*")
    )
    runs = "if(size(sketch) between {0} and {1}, transform(sequence(1, size(sketch) - {2} + 1), i -> xxhash64(slice(sketch, i, {2}))), array())"
    keys = F.concat(*(F.expr(runs.format(*r)) for r in RUNS[85 if percent >= 85 else 80]))
    keys = first.select("doc_id", F.explode(keys).alias("key"))
    lists = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    clusters = components(keys.join(lists, "key").select(F.col("doc_id").alias("a"), "b"))
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = clusters.join(blocks, "component").withColumn("mine", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # large clusters: every two blocks meet once
    pairs = F.expr("transform(sequence(0, blocks - 1), o -> struct(least(o, mine) as low, greatest(o, mine) as high))")
    placed = placed.select(F.col("id").alias("doc_id"), "component", F.explode(pairs).alias("pair"))
    texts = docs.select("doc_id", "text").join(placed, "doc_id")
    links = texts.groupBy("component", "pair").applyInPandas(lambda f: _links(f, percent), "a long, b long")
    groups = components(reliable_checkpoint(links))
    of_set = first.join(groups, first["doc_id"] == groups["id"], "left").select(
        "same", F.coalesce("component", "doc_id").alias("component_id")
    )
    return all_docs.join(of_set, "same", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document; the smallest doc_id of each is kept."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
