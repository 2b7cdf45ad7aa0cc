"""Find license notices in whole texts, allowing small edits.

A notice with at most k edits, cut into k + 1 pieces, keeps at least one piece unchanged
(pigeonhole).  Exact search for the pieces locates candidates; the regex library's
bounded-error matching then verifies the surrounding text and gives the span.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.llm.words import words
from tallygraph.sources.tables import read_table

# label and normalised phrase of places that must match exactly
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]
# label and normalised wording of notices that may differ by a few characters
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"),
]
SPAN = "array<struct<label:string,first_word:long,n_words:long,edits:int>>"


def _notice_search(notice: str, max_edits: int):
    size = -(-len(notice) // (max_edits + 1))
    pieces = [(i, notice[i : i + size].encode()) for i in range(0, len(notice), size)]
    pattern = regex.compile(b"(?b)(?: %s ){e<=%d}" % (regex.escape(notice.encode()), max_edits))
    return pieces, pattern, len(notice) + 2


def _places(text: bytes, piece: bytes):
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


def scan_licenses(docs: DataFrame, max_edits: int = 3) -> DataFrame:
    """doc_id, n_words, exact and fuzzy license spans of every row of ``docs``.

    Null and empty texts have no words and no spans; repeated rows are scanned each.
    """
    searches = [(label, *_notice_search(notice, max_edits)) for label, notice in NOTICES]

    def scan(text: str | None) -> tuple:
        found = words(text)
        line = b" " + b" ".join(found) + b" "
        spaces = None

        def word_at(place: int) -> int:
            """Number of spaces before ``place``; they are looked up once for each text with a hit."""
            nonlocal spaces
            if spaces is None:
                spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
            return int(np.searchsorted(spaces, place))

        exact = [
            (label, word_at(at), len(phrase.split()), 0)
            for label, phrase in PHRASES
            for at in _places(line, b" %s " % phrase.encode())
        ]
        fuzzy = set()
        for label, pieces, pattern, length in searches:
            windows = {max(0, at - i - 1 - max_edits) for i, piece in pieces for at in _places(line, piece)}
            for start in windows:
                hit = pattern.search(line, start, start + length + 2 * max_edits)
                if hit:
                    matched = line[hit.start() : hit.end()]
                    first = word_at(hit.start() + 1) - 1
                    fuzzy.add((label, max(first, 0), len(matched.split()), sum(hit.fuzzy_counts)))
        return len(found), exact, sorted(fuzzy)

    def batches(frames):
        for frame in frames:
            rows = [scan(t) for t in frame["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"],
                    "n_words": [r[0] for r in rows],
                    "exact": [[dict(zip(("label", "first_word", "n_words", "edits"), s)) for s in r[1]] for r in rows],
                    "fuzzy": [[dict(zip(("label", "first_word", "n_words", "edits"), s)) for s in r[2]] for r in rows],
                }
            )

    return docs.select("doc_id", "text").mapInPandas(batches, f"doc_id long, n_words long, exact {SPAN}, fuzzy {SPAN}")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document; the score is 1 for an exact phrase, less for edited notices."""
    spans = scan_licenses(read_table(spark, folder, "documents"))
    exact, fuzzy = F.col("exact"), F.col("fuzzy")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return spans.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact["first_word"]).alias("first_word"),
        F.array_max(exact["first_word"]).alias("last_word"),
        joined(exact["label"]).alias("base_labels"),
        joined(F.concat(exact["label"], fuzzy["label"])).alias("labels"),
        F.when(F.size(exact) > 0, 1.0)
        .otherwise(F.coalesce(1.0 / (1.0 + F.array_min(fuzzy["edits"])), F.lit(0.0)))
        .alias("score"),
    )
