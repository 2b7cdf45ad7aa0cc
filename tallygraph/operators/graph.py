"""Damped rank propagation (PageRank) on DataFrames.

Three update rules are supported, all of the form
``r'(v) = reset + damping * sum over edges u->v of r(u) * w(u, v)``:

* **static** (``vertices`` given): every vertex of a fixed set keeps a rank; a vertex
  without in-edges gets exactly ``reset``.  ``w = multiplicity / out-degree`` or an
  explicit per-edge weight.
* **receivers only** (``vertices=None``): the new table holds just the keys that received
  a share in the round; the rest drop out (the title-keyed join ranking).

Plan per round (the edges are prepared once):

1. Edges are aggregated per ``(src, dst)`` into one weight, hash-partitioned by ``src``
   into a partition count sized from the edge count, sorted within partitions and
   checkpointed, so the per-round join never shuffles or sorts them.
2. Sources with a very large number of distinct out-edges ("hot" sources, at most
   ``hot_bound`` of them by construction) are kept apart, spread round-robin, and joined
   with a broadcast of just their own ranks; one source holding a third of all edges
   then costs no straggler task.
3. The previous round's ranks are read back from Parquet and hash-partitioned by id
   (a shuffle of one row per vertex), divided by the out-degree kept beside them, joined with the edges, multiplied, and summed per
   ``dst`` with a partial (map-side) aggregate.  Popular targets therefore shuffle one
   row per map task.
4. The new ranks (with each vertex's change and out-degree) are written to a new attempt
   folder below ``<state>/round=NNNN``, planned statically (the partitioning above is fixed by construction, so adaptive
   re-planning between the small per-round stages only adds latency).
   Each completed round is kept, which cuts the lineage and lets a stopped run resume
   from the last completed round with the same result.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph import __version__
from tallygraph.session import completed_attempts, fixed_partitioning, work_dir, write_attempt

RESET = 0.15
DAMPING = 0.85
# A source is hot when it has more distinct out-edges than this and than total / partitions.
MIN_HOT_OUT_EDGES = 100_000
# Aggregated edges per partition (about 24 bytes each) when the partition count is derived.
EDGES_PER_PARTITION = 2_000_000


@dataclass
class PreparedGraph:
    """Edges ready for repeated joins, plus the fixed vertex set (or None)."""

    cold_edges: DataFrame  # src, dst, weight; hash-partitioned and sorted by src
    hot_edges: DataFrame | None  # src, dst, weight of hot sources; round-robin
    hot_ids: DataFrame | None  # id of each hot source
    vertices: DataFrame | None  # id, degree (what its rank is divided by); hash-partitioned by id
    partitions: int
    fingerprint: str
    key_type: str = "bigint"


def graph_from_edges(edges: DataFrame) -> DataFrame:
    """``id``: the vertices of an edge list, which are its endpoints."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def build_graph(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, title``: named vertices plus every edge endpoint (null title when unnamed).

    Repeated ids keep their smallest title.
    """
    named = vertices.select("id", "title")
    ends = graph_from_edges(edges).withColumn("title", F.lit(None).cast("string"))
    return named.unionByName(ends).groupBy("id").agg(F.min("title").alias("title"))


def _partitions(spark: SparkSession, partitions: int | None, edge_count: int, edges_per_partition: int) -> int:
    """Partitions for the edges, ranks and per-round shuffles.

    Sized from the data: enough partitions to keep about ``edges_per_partition`` edges in
    each, and never fewer than the cluster's default parallelism.
    """
    if partitions:
        return partitions
    return max(spark.sparkContext.defaultParallelism, -(-edge_count // edges_per_partition))


def prepare_graph(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    weighted: bool = False,
    partitions: int | None = None,
    min_hot_out_edges: int = MIN_HOT_OUT_EDGES,
    edges_per_partition: int = EDGES_PER_PARTITION,
) -> PreparedGraph:
    """Aggregate, partition and checkpoint ``edges`` (``src, dst`` [, ``weight``]).

    Unweighted edges count repeats: an edge's weight is its multiplicity, and each vertex
    keeps its out-degree (repeated edges and self-loops included), so edges never meet their
    degrees in a join.  Weighted edges sum their weights.
    ``vertices`` (column ``id``) marks a static ranking: its vertex set is those ids plus
    every edge endpoint.
    """
    spark = edges.sparkSession
    work_dir(spark)  # make sure a reliable checkpoint folder is configured
    weight = F.sum("weight") if weighted else F.count(F.lit(1)).cast("double")
    per_pair = edges.groupBy("src", "dst").agg(weight.alias("weight")).checkpoint()

    stats = per_pair.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pmod(F.xxhash64("src", "dst", "weight"), F.lit(1_000_003))).alias("s"),
        F.bit_xor(F.xxhash64("src", "dst", "weight")).alias("x"),
    ).first()
    n = _partitions(spark, partitions, stats["n"], edges_per_partition)
    hot_threshold = max(min_hot_out_edges, stats["n"] // n)
    # fewer than n sources can each hold more than total / n distinct edges, so the hot
    # list is bounded by the partition count and is safe to bring to the driver
    hot = []
    if stats["n"] > hot_threshold:  # otherwise no source can pass the threshold
        fan_out = per_pair.groupBy("src").agg(F.count(F.lit(1)).alias("fan_out"))
        hot = sorted(r["src"] for r in fan_out.where(F.col("fan_out") > hot_threshold).select("src").collect())

    with fixed_partitioning(spark, n):
        if hot:
            key_type = dict(per_pair.dtypes)["src"]
            hot_ids = spark.createDataFrame([(h,) for h in hot], f"id {key_type}")
            hot_edges = per_pair.where(F.col("src").isin(hot)).repartition(n).checkpoint()
            cold = per_pair.where(~F.col("src").isin(hot))
        else:
            hot_edges, hot_ids, cold = None, None, per_pair
        cold_edges = cold.repartition(n, "src").sortWithinPartitions("src").checkpoint()
        if vertices is not None:
            source = F.struct(F.col("src").alias("id"), F.col("weight").alias("sent"))
            target = F.struct(F.col("dst").alias("id"), F.lit(0.0).alias("sent"))
            endpoints = per_pair.select(F.inline(F.array(source, target)))
            degree = F.max(F.lit(1.0)) if weighted else F.greatest(F.sum("sent"), F.lit(1.0))
            vertices = vertices.select("id", F.lit(0.0).alias("sent")).unionByName(endpoints)
            vertices = vertices.groupBy("id").agg(degree.alias("degree")).repartition(n, "id").checkpoint()

    parts = [str(stats["n"]), str(stats["s"]), str(stats["x"]), str(len(hot))]
    if vertices is not None:
        vstats = vertices.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("x")).first()
        parts += [str(vstats["n"]), str(vstats["x"])]
    fingerprint = hashlib.sha1("|".join(parts).encode()).hexdigest()[:20]
    key_type = dict(per_pair.dtypes)["src"]
    return PreparedGraph(cold_edges, hot_edges, hot_ids, vertices, n, fingerprint, key_type)


def damped(total: F.Column, reset: float = RESET, damping: float = DAMPING) -> F.Column:
    """The damped update ``reset + damping * total``."""
    return F.lit(reset) + F.lit(damping) * total


def rank_contributions(graph: PreparedGraph, ranks: DataFrame) -> DataFrame:
    """``dst, total``: the sum of rank / degree * weight arriving at each destination.

    ``ranks`` (``id, rank, degree``) should be hash-partitioned by ``id`` into ``graph.partitions``.
    """
    ranks = ranks.select(F.col("id").alias("src"), (F.col("rank") / F.col("degree")).alias("_r"))
    flows = graph.cold_edges.join(ranks, "src").select(
        "dst", (F.col("_r") * F.col("weight")).alias("share")
    )
    if graph.hot_edges is not None:
        # ranks of at most `partitions` hot sources: a size-bounded broadcast
        hot_ranks = ranks.join(F.broadcast(graph.hot_ids.withColumnRenamed("id", "src")), "src", "left_semi")
        hot_flows = graph.hot_edges.join(F.broadcast(hot_ranks), "src").select(
            "dst", (F.col("_r") * F.col("weight")).alias("share")
        )
        flows = flows.unionByName(hot_flows)
    return flows.groupBy("dst").agg(F.sum("share").alias("total"))


def _round_path(state: str, k: int) -> str:
    return f"{state}/round={k:04d}"


def last_completed_round(spark: SparkSession, state: str, limit: int) -> int:
    """Largest k <= limit with a complete attempt (0 when none)."""
    rounds = (int(step.removeprefix("round=")) for step in completed_attempts(spark, state))
    return max((k for k in rounds if k <= limit), default=0)


def read_round(spark: SparkSession, attempt: str, key_type: str = "bigint") -> DataFrame:
    """``id, rank, change, degree`` of one round's complete attempt."""
    return spark.read.schema(f"id {key_type}, rank double, change double, degree double").parquet(attempt)


# Optional session setting that separates the state of independent runs over the same data.
RUN_NAMESPACE_KEY = "tallygraph.state.namespace"


def state_folder(spark: SparkSession, kind: str, graph: PreparedGraph, params: dict) -> str:
    """Stable folder for one ranking: same code version, graph, parameters and namespace give
    the same folder.

    A stopped run started again with the same inputs therefore finds its completed rounds.
    """
    namespace = spark.conf.get(RUN_NAMESPACE_KEY, "")
    # the package version is part of the key: rounds written by other code are not resumed
    text = "|".join([kind, __version__, namespace, graph.fingerprint] + [f"{k}={params[k]}" for k in sorted(params)])
    return f"{work_dir(spark)}/ranks/{kind}-{hashlib.sha1(text.encode()).hexdigest()[:24]}"


def propagate(
    graph: PreparedGraph,
    initial: DataFrame,
    rounds: int,
    state: str,
    reset: float = RESET,
    damping: float = DAMPING,
    tolerance: float | None = None,
) -> tuple[DataFrame, int]:
    """Run up to ``rounds`` rounds from ``initial`` (``id, rank``), resuming from ``state``.

    For a static ranking ``initial`` holds every vertex once; for a receivers-only ranking
    it may hold any keys.  With ``tolerance`` set, stops after the first round whose
    largest change is below it.
    Returns the final ranks (``id, rank, change``) and the number of rounds run.
    """
    spark = initial.sparkSession
    done = last_completed_round(spark, state, rounds)
    if done:
        current = read_round(spark, completed_attempts(spark, state)[f"round={done:04d}"], graph.key_type)
        # a converging run stops at the first round below the tolerance, so only the last
        # completed round can be the converged one
        if tolerance is not None and _max_change(current) < tolerance:
            return current, done
    else:
        start = initial.select("id", F.col("rank").cast("double"), F.lit(None).cast("double").alias("change"))
        if graph.vertices is None:
            current = start.withColumn("degree", F.lit(1.0))
        else:
            current = start.join(graph.vertices, "id")
    for k in range(done + 1, rounds + 1):
        # one shuffle of the current ranks feeds both the edge join and the change column
        # (the explicit not-null filter keeps both uses identical, so the exchange is reused)
        current = current.where(F.col("id").isNotNull()).repartition(graph.partitions, "id")
        sums = rank_contributions(graph, current)
        if graph.vertices is not None:
            # the current ranks hold every vertex (the set is fixed), so they drive the round
            nxt = (
                current.select("id", F.col("rank").alias("_old"), "degree")
                .join(sums.withColumnRenamed("dst", "id"), "id", "left")
                .select("id", damped(F.coalesce("total", F.lit(0.0)), reset, damping).alias("rank"), "_old", "degree")
            )
        else:
            old = current.groupBy("id").agg(F.sum("rank").alias("_old"), F.max("degree").alias("degree"))
            nxt = (
                sums.withColumnRenamed("dst", "id")
                .select("id", damped(F.col("total"), reset, damping).alias("rank"))
                .join(old, "id", "left")
            )
        change = F.abs(F.col("rank") - F.coalesce("_old", F.lit(0.0)))
        nxt = nxt.select("id", "rank", change.alias("change"), F.coalesce("degree", F.lit(1.0)).alias("degree"))
        # the round's partitioning is fixed by construction: co-partitioned joins on the
        # vertex id and one partial-aggregate shuffle per destination
        with fixed_partitioning(spark, graph.partitions):
            attempt = write_attempt(nxt, _round_path(state, k))
        current = read_round(spark, attempt, graph.key_type)
        if tolerance is not None and _max_change(current) < tolerance:
            return current, k
    return current, max(done, rounds) if rounds else 0


def _max_change(ranks: DataFrame) -> float:
    value = ranks.agg(F.max("change")).first()[0]
    return float("inf") if value is None else float(value)


def round_trace(spark: SparkSession, state: str, rounds: int) -> DataFrame:
    """Per completed round: rank sum, largest change and vertex count."""
    attempts = completed_attempts(spark, state)
    parts = [
        read_round(spark, attempts[f"round={k:04d}"]).agg(
            F.lit(k).alias("round"),
            F.sum("rank").alias("rank_sum"),
            F.max("change").alias("max_change"),
            F.count(F.lit(1)).alias("n_vertices"),
        )
        for k in range(1, rounds + 1)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("round").cast("int"), "rank_sum", "max_change", "n_vertices")


def static_ranks(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    rounds: int = 10,
    initial_rank: float = RESET,
    normalize: bool = False,
    weighted: bool = False,
    tolerance: float | None = None,
    partitions: int | None = None,
    min_hot_out_edges: int = MIN_HOT_OUT_EDGES,
    kind: str = "static",
    previous: DataFrame | None = None,
) -> tuple[DataFrame, str, int]:
    """Static damped ranks of every vertex; returns (``id, rank``, state folder, rounds run).

    The vertices are the edge endpoints plus the optional extra ``vertices`` (``id``).
    With ``normalize`` the final ranks are scaled to sum to the vertex count.  With
    ``previous`` (``id, rank``) the rounds start from those ranks (vertices it lacks start
    at ``initial_rank``): a warm start after the graph changed, which reaches the same
    fixed point in fewer rounds than starting from scratch.
    """
    spark = edges.sparkSession
    if vertices is None:
        vertices = edges.select(F.col("src").alias("id")).limit(0)
    graph = prepare_graph(edges, vertices, weighted, partitions, min_hot_out_edges)
    params = {"rounds": rounds, "initial": initial_rank, "weighted": weighted, "tolerance": tolerance}
    initial = graph.vertices.select("id", F.lit(float(initial_rank)).alias("rank"))
    if previous is not None:
        warm = previous.select("id", F.col("rank").alias("_prev"))
        initial = initial.join(warm, "id", "left").select("id", F.coalesce("_prev", "rank").alias("rank"))
        start_fp = initial.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("id", "rank"), F.lit(1_000_003)))).first()
        params["start"] = f"{start_fp[0]}:{start_fp[1]}"
    state = state_folder(spark, kind, graph, params)
    final, ran = propagate(graph, initial, rounds, state, tolerance=tolerance)
    ranks = final.select("id", "rank")
    if normalize:
        total = ranks.agg(F.sum("rank")).scalar()
        count = ranks.agg(F.count(F.lit(1)).cast("double")).scalar()
        ranks = ranks.select("id", (F.col("rank") * count / total).alias("rank"))
    return ranks, state, ran


def receiver_ranks(
    edges: DataFrame,
    initial: DataFrame,
    rounds: int = 10,
    partitions: int | None = None,
    min_hot_out_edges: int = MIN_HOT_OUT_EDGES,
    kind: str = "receivers",
) -> tuple[DataFrame, str]:
    """Ranks where each round keeps only the keys that received a share.

    ``edges`` has ``src, dst, weight`` (already the share of the source's rank per edge);
    ``initial`` has ``id, rank`` and may repeat an id (its entries add up).
    """
    spark = edges.sparkSession
    graph = prepare_graph(edges, None, True, partitions, min_hot_out_edges)
    start = initial.groupBy("id").agg(F.sum("rank").alias("rank"))
    start_fp = start.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("id", "rank"), F.lit(1_000_003)))).first()
    params = {"rounds": rounds, "start": f"{start_fp[0]}:{start_fp[1]}"}
    state = state_folder(spark, kind, graph, params)
    final, _ = propagate(graph, start, rounds, state)
    return final.select("id", "rank"), state
