"""Rankings of the saved graph files and of the article dump's link graph.

Saved graph: ``saved_edges`` holds ``src<TAB>dst`` lines of page ids and
``saved_vertices`` one title per line.  Article graph: page-id edges extracted from the
XML bodies of ``articles``.  Every ranking runs 10 rounds of the damped update with
reset 0.15 and damping 0.85 unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.functions.page_id import page_id
from tallygraph.operators import graph as G
from tallygraph.operators import links as L
from tallygraph.operators.ranking import label_ranks, one_title_per_id, top_ranked
from tallygraph.session import reliable_checkpoint
from tallygraph.sources.tables import read_table
from tallygraph.sources.text_files import parse_edge_lines

ROUNDS = 10
CONVERGENCE_TOLERANCE = 1e-6
CONVERGENCE_MAX_ROUNDS = 200
RANK_QUANTILES = [0.5, 0.9, 0.99, 0.999]
QUANTILE_ACCURACY = 100_000

# --- saved graph ----------------------------------------------------------------------------


def saved_edge_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid saved edge lines: ``line_no, src, dst``."""
    valid, _ = parse_edge_lines(read_table(spark, folder, "saved_edges"))
    return valid.select("line_no", "src", "dst")


def saved_edge_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Saved edge lines that cannot be read: ``line_no, line``."""
    _, invalid = parse_edge_lines(read_table(spark, folder, "saved_edges"))
    return invalid.select("line_no", "line")


def saved_vertex_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Per page id of the saved vertex file: smallest title, distinct titles, lines."""
    lines = read_table(spark, folder, "saved_vertices").select(F.col("line").alias("title"))
    per_title = lines.groupBy("title").agg(F.count(F.lit(1)).alias("n")).withColumn("id", page_id("title"))
    return per_title.groupBy("id").agg(
        F.min("title").alias("title"), F.count(F.lit(1)).alias("n_titles"), F.sum("n").alias("n_lines")
    )


def saved_graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Per vertex of the saved edges: out- and in-edge counts."""
    edges = saved_edge_rows(spark, folder)
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.id").alias("id")).agg(
        F.sum("e.o").cast("bigint").alias("out_edges"), F.sum("e.i").cast("bigint").alias("in_edges")
    )


def _saved_ranking(spark: SparkSession, folder: str, **kwargs) -> tuple[DataFrame, str, int]:
    edges = saved_edge_rows(spark, folder).select("src", "dst")
    return G.static_ranks(edges, rounds=kwargs.pop("rounds", ROUNDS), kind="saved", **kwargs)


def saved_graph_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Static ranks of every saved-graph vertex: ``id, rank``."""
    return _saved_ranking(spark, folder)[0]


def labelled_saved_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Saved-graph ranks of ids that have a title in the saved vertex file."""
    return label_ranks(saved_vertex_titles(spark, folder), saved_graph_ranks(spark, folder))


def saved_graph_pagerank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top 100 labelled saved-graph ranks: ``title, id, rank``."""
    labelled = labelled_saved_ranks(spark, folder)
    return top_ranked(labelled, 100, [F.desc("rank"), F.asc("title"), F.asc("id")]).select("title", "id", "rank")


def saved_vertex_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Saved vertex titles whose id is no endpoint of a valid saved edge."""
    edges = saved_edge_rows(spark, folder)
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    titles = saved_vertex_titles(spark, folder)
    return titles.join(ends, "id", "left_anti").select("id", "title", "n_lines")


def normalized_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Saved-graph ranks started at 1.0 and scaled to sum to the vertex count."""
    return _saved_ranking(spark, folder, initial_rank=1.0, normalize=True)[0]


def pagerank_until_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Saved-graph ranks iterated until the largest change is below 1e-6 (at most 200 rounds)."""
    ranks, _, ran = _saved_ranking(
        spark, folder, rounds=CONVERGENCE_MAX_ROUNDS, tolerance=CONVERGENCE_TOLERANCE
    )
    return ranks.select("id", "rank", F.lit(ran).cast("int").alias("rounds"))


def pagerank_convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per round of the saved-graph ranking: rank sum, largest change, vertex count."""
    _, state, ran = _saved_ranking(spark, folder)
    return G.round_trace(spark, state, ran)


def incremental_pagerank_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks once the edge batches found after the saved export are added: ``id, rank, rounds``.

    The rounds start from the saved graph's ranks and run until the largest change is below 1e-6.
    """
    added, _ = parse_edge_lines(read_table(spark, folder, "edge_batches"))
    edges = saved_edge_rows(spark, folder).select("src", "dst").unionByName(added.select("src", "dst"))
    ranks, _, ran = G.static_ranks(
        edges,
        rounds=CONVERGENCE_MAX_ROUNDS,
        tolerance=CONVERGENCE_TOLERANCE,
        previous=saved_graph_ranks(spark, folder),
        kind="refresh",
    )
    return ranks.select("id", "rank", F.lit(ran).cast("int").alias("rounds"))


def approx_rank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles (0.5, 0.9, 0.99, 0.999) of the saved-graph ranks."""
    ranks = saved_graph_ranks(spark, folder)
    qs = ranks.agg(F.percentile_approx("rank", RANK_QUANTILES, QUANTILE_ACCURACY).alias("v"))
    pairs = qs.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in RANK_QUANTILES]).alias("q"), F.col("v").alias("est_rank")))
        .alias("p")
    )
    return pairs.select(F.col("p.q").cast("double").alias("q"), F.col("p.est_rank").alias("est_rank"))


# --- article graph ----------------------------------------------------------------------------


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "articles", spread=True)


def full_graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices of the full article graph: ``id, title`` (smallest, or null), ``n_rows``."""
    arts = _articles(spark, folder)
    per_title = arts.groupBy("title").agg(F.count(F.lit(1)).alias("n")).withColumn("id", page_id("title"))
    titled = per_title.groupBy("id").agg(F.min("title").alias("title"), F.sum("n").alias("n_rows"))
    edges = L.weighted_edges(arts)
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return (
        ends.join(titled, "id", "full")
        .select("id", "title", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
    )


def title_ids(arts: DataFrame) -> DataFrame:
    """``id, title``: the smallest article title of each page id."""
    return one_title_per_id(arts.select("title").distinct().withColumn("id", page_id("title")))



def rank_full_graph(arts: DataFrame, rounds: int = ROUNDS, weighted: bool = False) -> DataFrame:
    """Static ranks (``id, rank``) of the page-id graph of every article row, self-links kept.

    Vertices are the ids of all titles and all link endpoints.  Unweighted ranks divide by
    out-degree; weighted ranks use each row's 1 / (links on the row).
    """
    edges = L.weighted_edges(arts)
    if not weighted:
        edges = edges.select("src", "dst")
    title_vertices = arts.select(page_id("title").alias("id"))
    kind = "weighted" if weighted else "full"
    return G.static_ranks(edges, title_vertices, rounds=rounds, weighted=weighted, kind=kind)[0]


def attach_titles(ranks: DataFrame, arts: DataFrame) -> DataFrame:
    """``id, title, rank``: each ranked id with its smallest article title (null when none)."""
    return ranks.join(title_ids(arts), "id", "left").select("id", "title", "rank")


def rank_by_title_joins(arts: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Title-keyed join ranking (``title, rank``): exact self-links dropped, receivers only."""
    parsed = L.drop_self_links(L.ensure_parsed(arts).select("title", "targets"))
    linked = parsed.where(F.size("targets") > 0).select(
        "title", (1.0 / F.size("targets")).alias("weight"), F.explode("targets").alias("target")
    )
    edges = linked.select(F.col("title").alias("src"), F.col("target").alias("dst"), "weight")
    initial = arts.select(F.col("title").alias("id"), F.lit(1.0).alias("rank"))
    ranks, _ = G.receiver_ranks(edges, initial, rounds=rounds, kind="join")
    return ranks.select(F.col("id").alias("title"), "rank")


def export_edges(arts: DataFrame) -> DataFrame:
    """Page-id edges of every link occurrence with exact self-links dropped: ``src, dst``."""
    return L.weighted_edges(arts, drop_self=True).select("src", "dst")


def rank_edge_list(edges: DataFrame, rounds: int = ROUNDS, kind: str = "edges") -> DataFrame:
    """Static ranks (``id, rank``) of an edge list whose vertices are its endpoints."""
    return G.static_ranks(edges, rounds=rounds, kind=kind)[0]


def full_graph_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Static ranks of every vertex of the full article graph: ``id, title, rank``."""
    arts = _articles(spark, folder)
    return attach_titles(rank_full_graph(arts, ROUNDS), arts)


def full_graph_pagerank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top 100 of the full article graph: ``id, title, rank``."""
    return top_ranked(full_graph_ranks(spark, folder), 100, [F.desc("rank"), F.asc("id")])


def weighted_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Full-graph ranks using the per-article link weights: ``id, title, rank``."""
    arts = _articles(spark, folder)
    return attach_titles(rank_full_graph(arts, ROUNDS, weighted=True), arts)


def _join_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return rank_by_title_joins(_articles(spark, folder), ROUNDS)


def join_pagerank_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Complete title-keyed join ranking after 10 rounds: ``title, rank``."""
    return _join_ranking(spark, folder)


def join_pagerank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top 100 of the title-keyed join ranking: ``title, rank``."""
    return top_ranked(_join_ranking(spark, folder), 100, [F.desc("rank"), F.asc("title")])


def _export_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return rank_edge_list(export_edges(_articles(spark, folder)), ROUNDS, kind="export")


def export_and_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top 100 titled vertices of the export graph: ``title, id, rank``."""
    labelled = label_ranks(title_ids(_articles(spark, folder)), _export_ranking(spark, folder))
    return top_ranked(labelled, 100, [F.desc("rank"), F.asc("title"), F.asc("id")]).select("title", "id", "rank")


def rank_change_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of the earlier saved graph beside those of the current export graph.

    ``id, title, old_rank, new_rank, ratio`` of every page of either graph; titles come from the
    articles, or else from the saved vertex file.
    """
    arts = _articles(spark, folder)
    old = saved_graph_ranks(spark, folder).withColumnRenamed("rank", "old_rank")
    new = _export_ranking(spark, folder).withColumnRenamed("rank", "new_rank")
    saved = saved_vertex_titles(spark, folder).select("id", F.col("title").alias("saved_title"))
    both = old.join(new, "id", "full").join(title_ids(arts), "id", "left").join(saved, "id", "left")
    ratio = (F.col("new_rank") / F.col("old_rank")).alias("ratio")
    return both.select("id", F.coalesce("title", "saved_title").alias("title"), "old_rank", "new_rank", ratio)


def pagerank_method_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct article title: join, full-graph and export-graph ranks side by side.

    The bodies are parsed once; the three rankings share the checkpointed parse.
    """
    parsed = reliable_checkpoint(L.parsed_articles(_articles(spark, folder).select("title", "body")))
    titles = parsed.select("title").distinct().withColumn("id", page_id("title"))
    join_r = rank_by_title_joins(parsed, ROUNDS).withColumnRenamed("rank", "join_rank")
    graph_r = rank_full_graph(parsed, ROUNDS).withColumnRenamed("rank", "graph_rank")
    export_r = rank_edge_list(export_edges(parsed), ROUNDS, kind="export").withColumnRenamed("rank", "export_rank")
    return (
        titles.join(join_r, "title", "left")
        .join(graph_r, "id", "left")
        .join(export_r, "id", "left")
        .select("title", "join_rank", "graph_rank", "export_rank")
    )


# --- equivalent SQL (DuckDB) --------------------------------------------------------------------
# The rounds of a ranking are unrolled into materialised CTEs r1..r10 by the rule below.

PAGE_ID_SQL = (
    "((list_reduce(list_prepend(0::BIGINT, flatten(list_transform("
    "regexp_extract_all(replace(lower({name}), ' ', ''), '(?s).'), lambda x: CASE WHEN unicode(x) > 65535 "
    "THEN [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] "
    "ELSE [unicode(x)] END))), lambda h, u: (h * 31 + u) % 4294967296) + 2147483648) "
    "% 4294967296 - 2147483648)"
)

VALID_SAVED_EDGES_SQL = """
SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS src, TRY_CAST(f[2] AS BIGINT) AS dst
FROM (SELECT line_no, regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]+') AS f
      FROM saved_edges WHERE line <> '' AND NOT starts_with(line, '#'))
WHERE regexp_full_match(coalesce(f[1], ''), '[+-]?[0-9]+') AND regexp_full_match(coalesce(f[2], ''), '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""


def _static_rank_ctes(edges_sql: str, rounds: int, start: str = "0.15") -> str:
    """CTEs e (edges), w (per-row weights), v (vertices), r0..r<rounds> of a static ranking."""
    ctes = [
        f"e AS ({edges_sql})",
        "w AS (SELECT e.src, e.dst, 1.0::DOUBLE / d.n AS w FROM e JOIN (SELECT src, count(*) AS n FROM e GROUP BY src) d USING (src))",
        "v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)",
        f"r0 AS (SELECT id, {start}::DOUBLE AS rank FROM v)",
    ]
    for k in range(1, rounds + 1):
        ctes.append(
            f"r{k} AS MATERIALIZED (SELECT v.id, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(s.t, 0.0) AS rank FROM v "
            f"LEFT JOIN (SELECT w.dst, sum(p.rank * w.w) AS t FROM w JOIN r{k - 1} p ON p.id = w.src GROUP BY w.dst) s "
            f"ON s.dst = v.id)"
        )
    return "WITH " + ",\n".join(ctes)


SAVED_EDGE_ROWS_SQL = VALID_SAVED_EDGES_SQL

SAVED_EDGE_QUARANTINE_SQL = f"""
SELECT line_no, line FROM saved_edges
WHERE line <> '' AND NOT starts_with(line, '#') AND line_no NOT IN (SELECT line_no FROM ({VALID_SAVED_EDGES_SQL}))
"""

SAVED_GRAPH_RANKS_SQL = _static_rank_ctes("SELECT src, dst FROM (" + VALID_SAVED_EDGES_SQL + ")", ROUNDS) + (
    f"\nSELECT id, rank FROM r{ROUNDS}"
)

SAVED_VERTEX_TITLES_SQL = f"""
SELECT {PAGE_ID_SQL.format(name="line")} AS id, min(line) AS title, count(DISTINCT line)::BIGINT AS n_titles,
       count(*)::BIGINT AS n_lines
FROM saved_vertices GROUP BY 1
"""

LABELLED_SAVED_RANKS_SQL = f"""
SELECT r.id, t.title, r.rank FROM ({SAVED_GRAPH_RANKS_SQL}) r JOIN ({SAVED_VERTEX_TITLES_SQL}) t USING (id)
"""

SAVED_GRAPH_PAGERANK_JOB_SQL = f"""
SELECT title, id, rank FROM ({LABELLED_SAVED_RANKS_SQL}) ORDER BY rank DESC, title, id LIMIT 100
"""

SAVED_GRAPH_VERTICES_SQL = f"""
WITH e AS ({VALID_SAVED_EDGES_SQL}),
     o AS (SELECT src AS id, count(*) AS n FROM e GROUP BY src),
     i AS (SELECT dst AS id, count(*) AS n FROM e GROUP BY dst),
     v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT v.id, coalesce(o.n, 0)::BIGINT AS out_edges, coalesce(i.n, 0)::BIGINT AS in_edges
FROM v LEFT JOIN o USING (id) LEFT JOIN i USING (id)
"""

SAVED_VERTEX_ORPHANS_SQL = f"""
WITH e AS ({VALID_SAVED_EDGES_SQL})
SELECT id, title, n_lines FROM ({SAVED_VERTEX_TITLES_SQL})
WHERE id NOT IN (SELECT src FROM e UNION SELECT dst FROM e)
"""

NORMALIZED_PAGERANK_SQL = _static_rank_ctes(
    "SELECT src, dst FROM (" + VALID_SAVED_EDGES_SQL + ")", ROUNDS, start="1.0"
) + (f"\nSELECT id, rank * (SELECT count(*) FROM r{ROUNDS}) / (SELECT sum(rank) FROM r{ROUNDS}) AS rank FROM r{ROUNDS}")
