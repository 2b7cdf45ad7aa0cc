"""Quality scores from compression with labelled dictionaries.

Two zstandard dictionaries are built from good and from bad labelled texts.  A text that
compresses better with the good one resembles good texts: the difference of the compressed
sizes, divided by the text's size, becomes a probability by a logistic curve fitted on
labelled texts that the dictionaries have not seen.  Texts are compressed in pieces, each with
a fresh dictionary, because a long text soon resembles its own beginning more than either.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.sources.tables import read_table

TRAINING_ROWS = 4000  # labelled rows of each class that are used, by hash order
DICTIONARY_BYTES = 110_000
LEVEL = 3
PIECE = 2000  # bytes compressed at once


def _difference(text: str | None, good, bad) -> float:
    data = (text or "").encode("utf-8", "replace")
    pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)] or [b""]
    return sum(len(bad.compress(p)) - len(good.compress(p)) for p in pieces) / max(len(data), 1)


def _compressors(dictionaries: tuple[bytes, bytes]):
    return [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d)) for d in dictionaries]


def _dictionary(texts: list[str]) -> bytes:
    samples = [t.encode("utf-8", "replace")[:4000] for t in texts if t]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: the texts themselves serve
        return b" " * 8 + b"\n".join(samples)[-DICTIONARY_BYTES:]


def fit_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS) -> dict:
    """Model from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0/1).

    It is fitted on at most rows_per_class rows of each class, of which it takes 20,000
    characters at most; scoring always reads whole texts.
    """
    # the rows are chosen by id alone, so no text is shuffled or sorted
    chosen = [
        labels.where(f"quality = {q}").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        for q in (0, 1)
    ]
    rows = docs.where("text <> ''").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = rows.select("doc_id", "quality", F.substring("text", 1, 20_000).alias("text")).toPandas().sort_values("doc_id")
    parts = [rows["text"][rows["quality"] == q].tolist() for q in (0, 1)]
    dictionaries = tuple(_dictionary(p[::2]) for p in (parts[1], parts[0]))
    good, bad = _compressors(dictionaries)
    unseen = [(_difference(t, good, bad), q) for q in (0, 1) for t in parts[q][1::2]]
    x, y = np.array([u[0] for u in unseen]), np.array([u[1] for u in unseen], float)
    model = {"dictionaries": dictionaries, "slope": 0.0, "offset": 0.0, "mean": 0.0, "scale": 1.0}
    if len(set(y)) < 2:
        return model
    mean, scale = x.mean(), x.std() or 1.0
    design, weights = np.c_[(x - mean) / scale, np.ones(len(x))], np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        weights += np.linalg.solve(hessian, design.T @ (y - p) - 1e-3 * weights)
    return model | {"slope": weights[0], "offset": weights[1], "mean": mean, "scale": scale}


def score_quality(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id and score (0 to 1) of every row; null and empty texts compress alike and score so."""

    def score(frames):
        good, bad = _compressors(model["dictionaries"])
        for frame in frames:
            x = np.array([_difference(t, good, bad) for t in frame["text"]])
            z = model["slope"] * (x - model["mean"]) / model["scale"] + model["offset"]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": 1 / (1 + np.exp(-np.clip(z, -30, 30)))})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """Quality of every document (or of ``docs``), learned from labels that are not held out."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = fit_quality(documents.select("doc_id", "text"), labels)
    scored = score_quality(documents if docs is None else docs, model)
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
