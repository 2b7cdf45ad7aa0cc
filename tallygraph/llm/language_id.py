"""Language identification with hyperdimensional profiles.

Each letter has a fixed random +1/-1 vector.  A trigram's vector binds its letters' vectors
after rotating each by its place; a text's profile is the sum over its trigrams.  Language
prototypes are sums of profiles, and a text gets the language whose prototype has the
largest cosine with its profile.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.sources.tables import read_table

DIMENSIONS = 1024
SLOTS = 128  # letters are folded into this many vectors; slot 0 stands for everything else
CHUNK = 1_000_000  # letters encoded at once


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Slot of every code point, and the vector of every slot."""
    slots = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        if chr(code).isalpha():
            slots[code] = 1 + code % (SLOTS - 1)
    vectors = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (SLOTS, DIMENSIONS))
    return slots, vectors


def _profiles(texts: list[str]) -> np.ndarray:
    """Profile of each text; zero for texts without letters."""
    slots, vectors = _letters()
    codes = [slots[np.frombuffer(f" {t.lower()} ".encode("utf-32-le", "replace"), np.uint32)] for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
    a = np.concatenate(codes)
    grams = (a[:-2] * SLOTS + a[1:-1]) * SLOTS + a[2:]
    inside = (owner[:-2] == owner[2:]) & (a[1:-1] > 0)
    grams, owner = grams[inside], owner[:-2][inside]
    seen = np.zeros(SLOTS**3, bool)
    seen[grams] = True
    distinct = np.flatnonzero(seen)
    place = np.zeros(SLOTS**3, np.int32)
    place[distinct] = np.arange(len(distinct))
    first, second, third = distinct // SLOTS**2, distinct // SLOTS % SLOTS, distinct % SLOTS
    bound = np.roll(vectors, 2, 1)[first] * np.roll(vectors, 1, 1)[second] * vectors[third]
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    step = max(1, 4_000_000 // max(1, len(distinct)))
    for at in range(0, len(texts), step):
        lo, hi = np.searchsorted(owner, [at, at + step])
        rows = min(step, len(texts) - at)
        cells = (owner[lo:hi] - at) * len(distinct) + place[grams[lo:hi]]
        counts = np.bincount(cells, minlength=rows * len(distinct)).reshape(rows, len(distinct))
        out[at : at + rows] = counts.astype(np.float32) @ bound
    return out


def _chunked_profiles(texts):
    """(start, profiles) of consecutive runs of texts with a bounded number of letters."""
    start, letters = 0, 0
    for i, text in enumerate(texts):
        letters += len(text)
        if letters >= CHUNK or i == len(texts) - 1:
            yield start, _profiles(texts[start : i + 1])
            start, letters = i + 1, 0


def train_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Prototype of each non-null ``lang`` from all rows of ``labelled`` (lang, text).

    Every partition sends one vector for each language it holds, and the sums of these
    are all that reaches Spark's driver.
    """

    def bundle(frames):
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            langs, texts = frame["lang"].tolist(), frame["text"].tolist()
            for start, profiles in _chunked_profiles(texts):
                norms = np.linalg.norm(profiles, axis=1, keepdims=True)
                for lang, row in zip(langs[start:], profiles / np.maximum(norms, 1e-9)):
                    sums[lang] = sums.get(lang, 0) + row.astype(np.float64)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": total})

    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    parts = rows.mapInPandas(bundle, "lang string, place int, value double")
    sums = parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas()
    return {k: g.sort_values("place")["value"].to_numpy() for k, g in sums.groupby("lang")}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score (cosine, 0 to 1) of every row.

    ``und`` with score 0 for null texts, texts without a letter, and without prototypes.
    """
    names = sorted(k for k, v in prototypes.items() if np.linalg.norm(v) > 0)
    matrix = np.array([prototypes[k] / np.linalg.norm(prototypes[k]) for k in names], np.float32)

    def predict(frames):
        for frame in frames:
            langs, scores = [], []
            for _, profiles in _chunked_profiles(frame["text"].fillna("").tolist()):
                norms = np.linalg.norm(profiles, axis=1)
                cosines = profiles @ matrix.T / np.maximum(norms, 1e-9)[:, None] if names else np.zeros((len(norms), 1))
                best = cosines.argmax(1)
                langs += [names[b] if n > 0 and names else "und" for b, n in zip(best, norms)]
                scores += np.where(norms > 0, np.clip(cosines.max(1), 0, 1), 0).tolist()
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": langs, "score": scores})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify(docs, train_prototypes(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
