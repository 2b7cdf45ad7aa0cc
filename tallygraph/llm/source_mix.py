"""Mix sources to target word counts by Pareto order sampling.

Every document first gets the whole copies its source's share grants for certain.  The rest
of the target is drawn without replacement in Pareto order: random odds divided by inclusion
odds, which are proportional to size.  Sums run over bins of that order, so that a source
holding most of the rows is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygraph.session import reliable_checkpoint
from tallygraph.sources.tables import read_table

BINS = 4096


def source_targets(sizes: DataFrame, max_copies: int = 3) -> DataFrame:
    """Target of each source: weights 1, 2, 3 repeating by name (null last) share all words.

    ``sizes`` has one row per source.  Targets above max_copies times the source's size stop
    there, and the excess goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * float(max_copies)
    ranked = sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1).withColumn("cap", cap)
    # the sources that stop at their cap are the first ones by cap / weight
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    fill = F.struct((F.col("cap") / F.col("weight")).alias("fill"), F.row_number().over(by_fill).alias("n"), level.alias("level"))
    filled = ranked.withColumn("fill", fill)
    fits = F.col("fill.level") * F.col("weight") <= F.col("cap")
    # the first source that stays below its cap sets the level of all later ones
    filled = filled.withColumn("common", F.min(F.when(fits, F.col("fill"))).over(everything)["level"])
    return filled.select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("common") * F.col("weight"), "cap")).alias("target")
    )


def mix_sources(docs: DataFrame, max_copies: int = 3, seed: int = 7, passes: int = 4) -> DataFrame:
    """doc_id, source, size, source_size, target, taken (words) and copies of every document.

    Size is the number of words between ASCII white space; null texts have none and are never
    drawn.  Further passes fill what is left of a target with documents that still fit.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.size(F.regexp_extract_all(text, F.lit("[^\\x20\\x09-\\x0D]+"), F.lit(0))).cast("long")
    sized = reliable_checkpoint(docs.select("doc_id", "source", size.alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), max_copies)
    targets = reliable_checkpoint(targets)
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    u = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    rank = u / (1 - u) / F.greatest("size", F.lit(1))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = (
        sized.join(F.broadcast(targets), same(sized, targets), "left")
        .drop(targets["source"])
        .withColumn("copies", F.floor(share + 1e-12))
        .withColumn("extra", F.lit(0).cast("long"))
        .withColumn("rank", rank)
    )
    # bins follow the order itself: rank / (1 + rank x mean size) grows with the rank
    scaled = F.col("rank") * F.lit(500.0)
    state = state.withColumn("bin", F.floor(scaled / (1 + scaled) * BINS))
    for _ in range(passes):
        state = reliable_checkpoint(state)
        taken = (F.col("copies") + F.col("extra")) * F.col("size")
        gaps = state.groupBy("source").agg((F.first("target") - F.sum(taken)).alias("gap"))
        open_docs = state.join(F.broadcast(gaps), same(state, gaps)).drop(gaps["source"])
        open_docs = open_docs.where(
            "extra = 0 and size > 0 and size <= gap and copies < %d" % max_copies
        )
        bins = open_docs.groupBy("source", "bin").agg(F.sum("size").alias("words"))
        before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
        bins = bins.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        bins = bins.select(F.col("source").alias("s"), F.col("bin").alias("b"), "before")
        placed = open_docs.join(bins, open_docs["source"].eqNullSafe(bins["s"]) & (open_docs["bin"] == bins["b"]))
        inside = Window.partitionBy("source", "bin").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
        drawn = placed.where("before < gap").withColumn("sum", F.col("before") + F.sum("size").over(inside))
        drawn = drawn.where("sum <= gap").select("doc_id", F.lit(1).alias("drawn")).distinct()
        state = state.join(drawn, "doc_id", "left").withColumn(
            "extra", F.col("extra") + F.coalesce("drawn", F.lit(0))
        ).drop("drawn")
    copies = F.col("copies") + F.col("extra")
    return state.select(
        "doc_id", "source", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter the training mix."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
