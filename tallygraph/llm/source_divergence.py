"""Compare how the sources of a corpus use words, language by language.

Texts are split by one byte table that lowers A-Z and turns every other ASCII character into a
blank.  Each document's term counts are added up inside the task before they are shuffled.
Only terms that occur are stored; what absent terms add to the distance of two sources
depends on their sizes alone and is computed from counts of terms.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygraph.session import reliable_checkpoint
from tallygraph.sources.tables import read_table

MIN_DOCUMENTS = 10  # documents of a language that hold a kept term, at least
TOP_TERMS = 10  # terms reported for each source
SCALE = 1_000_000_000  # shares of a group's words are whole numbers of this part
HELD_TERMS = 400_000  # terms of single documents that a task adds up before it passes the sums on

# A-Z become a-z, every other ASCII byte but a-z becomes a space
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), terms AS (
  SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (SELECT lang, term FROM terms GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10
), groups AS (SELECT DISTINCT lang, source FROM docs UNION ALL SELECT DISTINCT lang, NULL FROM docs
), counts AS (
  SELECT lang, source, term, count(*) AS n FROM terms SEMI JOIN kept USING (lang, term)
  GROUP BY GROUPING SETS ((lang, source, term), (lang, term))
), cells AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n
  FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c ON c.lang = g.lang AND c.source IS NOT DISTINCT FROM g.source AND c.term = k.term
), shares AS (
  SELECT *, (1 + (1000000000::HUGEINT * (n + 2)) // (sum(n) OVER w + 2 * count(*) OVER w))::HUGEINT AS p
  FROM cells WINDOW w AS (PARTITION BY lang, source)
), pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(v.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source LEFT JOIN (
    SELECT x.lang, x.source, y.source AS item, sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) AS value
    FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL
  ) v ON v.lang = a.lang AND v.source = a.source AND v.item = b.source
), tops AS (
  SELECT x.lang, x.source, x.term AS item, (x.p - y.p) * (x.p - y.p) // (x.p + y.p) AS value
  FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term AND y.source IS NULL
  WHERE x.source IS NOT NULL AND x.n > 0 AND x.p > y.p
), ranked AS (SELECT *, 'pair' AS part FROM pairs UNION ALL SELECT *, 'term' FROM tops)
SELECT lang, source, part, item, value::BIGINT AS value,
  (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM ranked QUALIFY part = 'pair' OR rank <= 10
"""


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents with the term), in partial sums."""

    def count(batches):
        n, held, seen = {}, {}, 0

        def sums():
            for (lang, source), found in n.items():
                terms = pa.array(found, pa.binary()).cast(pa.string())
                columns = [pa.repeat(lang, len(found)), pa.repeat(source, len(found)), terms, pa.array(found.values(), pa.int64()), pa.array(map(held[lang, source].get, found), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for text, *group in zip(*(batch[c].to_pylist() for c in ("text", "lang", "source"))):
                found, group = Counter(text.encode("utf-8", "replace").translate(_TERMS).split()), tuple(group)
                n.setdefault(group, Counter()).update(found)
                held.setdefault(group, Counter()).update(found.keys())
                seen += len(found)
                if seen > HELD_TERMS:
                    yield from sums()
                    n, held, seen = {}, {}, 0
        yield from sums()

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _share(n: str, total: str) -> Column:
    """Smoothed share of ``total`` words, rounded down; decimals, as 64 bits don't hold the product of a large count."""
    return F.expr(f"1 + cast({SCALE} as decimal(10, 0)) * cast({n} + 2 as decimal(19, 0)) div ({total} + 2 * n_terms)")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def source_distances(present: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (another source of the language) and value, their distance over all kept terms.

    Terms that neither source holds all add the same value, which follows from the two sources'
    sizes; a term of one source or of both adds the difference from it.
    """
    a = groups.select("lang", "source", "n_terms", "absent")
    b = F.broadcast(groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent")))
    neither = a.join(b, "lang").where("source <> item").select(
        "lang", "source", "item", F.when(F.col("n_terms") > 0, F.col("n_terms") * _distance("absent", "item_absent")).otherwise(0).alias("value")
    )
    shares = present.groupBy("lang", "source", "absent", "share").agg(F.count("*").alias("times"))
    one = shares.join(b, "lang").where("source <> item").groupBy("lang", "source", "item").agg(
        F.sum(F.col("times") * (_distance("share", "item_absent") - _distance("absent", "item_absent"))).alias("value")
    )
    other = present.select("lang", "term", F.col("source").alias("item"), F.col("share").alias("item_share"), F.col("absent").alias("item_absent"))
    both = (
        present.join(other, ["lang", "term"])
        .where("source < item")
        .groupBy("lang", "source", "item")
        .agg(
            F.sum(
                _distance("share", "item_share") - _distance("share", "item_absent") - _distance("absent", "item_share") + _distance("absent", "item_absent")
            ).alias("value")
        )
    )
    parts = one.unionByName(both)
    mirrored = parts.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return neither.unionByName(parts).unionByName(mirrored).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def compare_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value, rank: how far each source is from the others, and by which terms.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case; a language keeps those
    in at least ``min_documents`` of its documents.  A group's share of a term is smoothed and
    scaled to a whole number, and two shares p and q are (p - q)^2 / (p + q) apart, rounded down.
    Part ``pair`` has the sum over all kept terms for each other source of the language, part
    ``term`` the ``top`` terms that the source uses more than its language does.

    Null texts, languages and sources count as empty ones.  Sources without terms have pairs
    but no terms; repeated rows count each time; ties go to the smaller item.  Other columns
    don't matter, and no documents give no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = term_counts(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    kept = reliable_checkpoint(kept.where(F.col("docs") >= min_documents))
    cells = kept.select("lang", "term", "total", F.inline("sources"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("lang_size"))
    sizes = cells.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["size", "n_terms", "lang_size"])
    groups = reliable_checkpoint(groups.withColumn("absent", F.when(F.col("n_terms") > 0, _share("0", "size"))))

    # one row for each source: the result has the square of that, so it fits wherever the result does
    present = cells.join(F.broadcast(groups), ["lang", "source"]).withColumn("share", _share("n", "size"))
    above = present.withColumn("usual", _share("total", "lang_size")).where("share > usual")
    terms = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("share", "usual").alias("value"))
    pairs = source_distances(present, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of all documents, and each source's most telling terms."""
    return compare_sources(read_table(spark, folder, "documents"))
