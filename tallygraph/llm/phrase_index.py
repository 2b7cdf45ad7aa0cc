"""Positional inverted index over training documents, searched for benchmark phrases.

The index stores, for each segment (a bounded run of documents) and term, the gaps between
the term's positions.  A phrase is found by intersecting the position lists of its words,
each shifted by the word's place, starting with the rarest.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.llm.words import words
from tallygraph.session import fresh_subdir, reliable_checkpoint
from tallygraph.sources.tables import read_table

SEGMENT_WORDS = 2_000_000
PHRASE_BLOCK = 20_000


def build_index(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(postings, documents) of all words of ``docs``, stored in the shared work folder.

    Documents are laid end to end in a segment with a free position between them.  Null and
    empty texts are listed with no words; repeated rows are indexed each.
    """

    def segments(batches):
        vocabulary: defaultdict = defaultdict()
        vocabulary.default_factory = vocabulary.__len__
        ids, rows, base = [], [], 0

        def flush():
            segment = f"{rows[0][0]}-{rows[-1][0]}-{len(rows)}-{base}"
            terms = np.concatenate([i for _, i in ids]) if ids else np.empty(0, np.int32)
            places = np.concatenate([at + np.arange(len(i)) for at, i in ids]) if ids else np.empty(0, np.int64)
            order = np.argsort(terms, kind="stable")
            terms, places = terms[order], places[order].astype(np.int32)
            starts = np.searchsorted(terms, np.arange(len(vocabulary) + 1)).astype(np.int32)
            gaps = np.diff(places, prepend=np.int32(0))
            gaps[starts[:-1]] = places[starts[:-1]]
            names = [w.decode("utf-8", "replace") for w in vocabulary] + [None] * len(rows)
            ends = np.concatenate([starts, np.full(len(rows), starts[-1], np.int32)])
            none = [None] * len(vocabulary)
            yield pa.RecordBatch.from_pydict(
                {
                    "segment": pa.array([segment] * len(names)),
                    "term": pa.array(names, pa.string()),
                    "gaps": pa.ListArray.from_arrays(pa.array(ends), pa.array(gaps)),
                    "doc_id": pa.array(none + [r[0] for r in rows], pa.int64()),
                    "start": pa.array(none + [r[1] for r in rows], pa.int64()),
                    "n_words": pa.array(none + [r[2] for r in rows], pa.int64()),
                }
            )
            vocabulary.clear()
            ids.clear()
            rows.clear()

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = words(text.as_py())
                if found:
                    ids.append((base, np.fromiter(map(vocabulary.__getitem__, found), np.int32, len(found))))
                rows.append((doc_id, base, len(found)))
                base += len(found) + 1
                if base >= SEGMENT_WORDS:
                    yield from flush()
                    base = 0
        if rows:
            yield from flush()

    schema = "segment string, term string, gaps array<int>, doc_id long, start long, n_words long"
    path = fresh_subdir(docs.sparkSession, "phrase-index")
    docs.select("doc_id", "text").mapInArrow(segments, schema).write.parquet(path)
    index = docs.sparkSession.read.schema(schema).parquet(path)
    return (
        index.where("term is not null").select("segment", "term", "gaps"),
        index.where("term is null").select("segment", "doc_id", "start", "n_words"),
    )


def _exact(lists: dict, phrase: list[str]) -> np.ndarray:
    """Positions where the words of ``phrase`` stand consecutively."""
    order = sorted(range(len(phrase)), key=lambda i: len(lists[phrase[i]]))
    found = lists[phrase[order[0]]] - order[0]
    for i in order[1:]:
        if not len(found):
            break
        other = lists[phrase[i]]
        at = np.searchsorted(other, found + i)
        found = found[(at < len(other)) & (other[np.minimum(at, len(other) - 1)] == found + i)]
    return found


def _near(lists: dict, phrase: list[str], span: int) -> np.ndarray:
    """Starts of the runs of at most ``span`` words that hold every word of ``phrase`` in any order."""
    terms = sorted(set(phrase), key=lambda t: len(lists[t]))
    starts = np.unique(np.concatenate([lists[t] for t in terms]))
    rare = lists[terms[0]]
    for term in [terms[0], *terms[1:]]:
        other = rare if term == terms[0] else lists[term]
        at = np.searchsorted(other, starts)
        starts = starts[(at < len(other)) & (other[np.minimum(at, len(other) - 1)] < starts + span)]
    return starts


def _searcher(wanted: list[tuple], slop: int | None):
    """Search of one segment for a block of phrases."""

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        terms = frame[frame["term"].notna()]
        lists = {t: np.cumsum(g, dtype=np.int64) for t, g in zip(terms["term"], terms["gaps"])}
        docs = frame[frame["term"].isna()].sort_values("start")
        starts, ids, sizes = docs["start"].to_numpy(), docs["doc_id"].to_numpy(), docs["n_words"].to_numpy()
        hits = []
        for phrase in wanted:
            if all(t in lists for t in phrase):
                width = len(phrase) + (slop or 0)
                places = _exact(lists, phrase) if slop is None else _near(lists, phrase, width)
                owner = np.searchsorted(starts, places, "right") - 1
                for o, p in zip(owner, places):
                    if slop is None or all(
                        (x := lists[t])[np.searchsorted(x, p)] < starts[o] + sizes[o] for t in set(phrase)
                    ):
                        hits.append((ids[o], list(phrase), int(p - starts[o])))
        return pd.DataFrame(hits, columns=["doc_id", "phrase", "first_word"])

    return search


def find_phrases(index: tuple[DataFrame, DataFrame], phrases: DataFrame, slop: int | None = None) -> DataFrame:
    """doc_id, phrase, first_word of each place where a phrase (array of words) occurs.

    With ``slop`` the words may stand in any order with up to that many others among them.
    Phrases are searched in blocks of bounded size, each against the whole index.
    """
    postings, documents = index
    # postings have no doc_id, and a column of numbers with nulls would reach pandas as floating-point numbers
    documents = documents.withColumn("doc_id", F.col("doc_id").cast("string"))
    phrases = phrases.where(F.size("phrase") > 0).select("phrase").distinct()
    blocks = -(-phrases.count() // PHRASE_BLOCK)
    out = None
    for block in range(max(blocks, 1)):
        part = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(max(blocks, 1))) == block)
        wanted = [tuple(r["phrase"]) for r in part.toLocalIterator()]

        terms = part.select(F.explode("phrase").alias("term")).distinct()
        rows = postings.join(terms, "term", "left_semi").unionByName(documents, allowMissingColumns=True)
        found = rows.groupBy("segment").applyInPandas(
            _searcher(wanted, slop), "doc_id string, phrase array<string>, first_word long"
        ).withColumn("doc_id", F.col("doc_id").cast("long"))
        out = found if out is None else out.unionByName(found)
    return out


def item_windows(benchmark: DataFrame, length: int = 10) -> DataFrame:
    """item_id and phrase: each run of ``length`` words of an item, or the whole of a shorter one."""

    @F.pandas_udf("array<array<string>>")
    def windows(texts: pd.Series) -> pd.Series:
        def of(text):
            w = [x.decode("utf-8", "replace") for x in words(text)]
            return [w[i : i + length] for i in range(max(1, len(w) - length + 1))] if w else []

        return texts.map(of)

    return benchmark.select("item_id", F.explode(windows("text")).alias("phrase")).distinct()


def contaminated_documents(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """Words of each document that lie in a ten-word passage of a benchmark item, and the items."""
    docs = read_table(spark, folder, "documents") if docs is None else docs
    windows = item_windows(read_table(spark, folder, "benchmark"))
    index = build_index(docs)
    places = reliable_checkpoint(find_phrases(index, windows))
    hit = places.select("doc_id", F.explode(F.sequence("first_word", F.col("first_word") + F.size("phrase") - 1)).alias("w"))
    hits = hit.groupBy("doc_id").agg(F.count_distinct("w").alias("n_hit"))
    items = places.select("doc_id", "phrase").distinct().join(windows, "phrase")
    items = items.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    n_hit, names = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return (
        index[1].join(hits, "doc_id", "left").join(items, "doc_id", "left")
        .select(
            "doc_id", "n_words", n_hit.cast("long").alias("n_hit"), F.size(names).cast("long").alias("n_items"),
            F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        )
    )
