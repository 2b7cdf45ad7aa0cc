"""Remove text passages that occur more than once, byte by byte.

Suffixes are taken at every byte but handled in runs: neighbouring suffixes whose first
``length`` bytes share the same least fingerprint form one run, and equal strings always
get equal fingerprints.  Spark's sampled splitters range-partition the runs by this leading
token, so equal strings meet in one bucket, which sorts them and compares neighbours.  Runs
that are equal as a whole are settled by counting, and only one of each is sorted.  A token
with many distinct runs, as a passage gets that stands amid ever different text, has no
bucket: its strings are dealt out by their own hashes and counted.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.session import fresh_subdir, reliable_checkpoint
from tallygraph.sources.tables import read_table

GRAM = 32  # bytes in a fingerprint
PIECE = 4096  # suffixes in a run at most
BUCKET = 1000  # distinct runs of one token that are sorted together
KNOWN_IDS = 2_000_000  # document ids that are broadcast at most, to leave other texts where they are
_BYTES = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64)


def _hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position, built from halves."""
    level, out, done, size = _BYTES[data], None, 0, 1
    while True:
        if width & size:
            if out is None:
                out = level
            else:
                n = len(level) - done
                out = (out[:n] * np.uint64(0x9E3779B97F4A7C15)) ^ (out[:n] >> np.uint64(29)) + level[done : done + n]
            done += size
        if done == width:
            return out
        level = (level[:-size] * np.uint64(0xD6E8FEB86659FD93) ^ (level[:-size] >> np.uint64(32))) + level[size:]
        size *= 2


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    pad = -len(values) % width
    blocks = np.concatenate([values, np.full(pad, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _runs(text: bytes, length: int):
    """(start, suffixes, token, hash of the whole run, whether it may repeat itself) of each run."""
    data = np.frombuffer(text, np.uint8)
    grams = _hashes(data, GRAM)
    token = _least(grams, length - GRAM + 1)
    cuts = np.flatnonzero(np.diff(token)) + 1
    starts = np.unique(np.concatenate([[0], cuts, np.arange(0, len(token), PIECE)]))
    ends = np.append(starts[1:], len(token))
    values, counts = np.unique(grams[np.isin(grams, token[starts])], return_counts=True)
    repeated = np.isin(token[starts], values[counts > 1])
    for s, e, again in zip(starts.tolist(), ends.tolist(), repeated.tolist()):
        whole = hashlib.blake2b(text[s : e + length - 1], digest_size=8).digest()
        yield s, e - s, int(token[s].astype(np.int64)), int.from_bytes(whole, "little", signed=True), again


def _spans(at: np.ndarray, length: int):
    """(low, high) of the bytes that strings from the ascending positions ``at`` cover."""
    breaks = np.flatnonzero(np.diff(at) > length)
    return zip(at[np.append(0, breaks + 1)], at[np.append(breaks, len(at) - 1)] + length)


def sorted_repeats(samples: DataFrame, length: int) -> DataFrame:
    """token, whole, low, high of the repeated parts of ``samples``, each token's runs in one bucket."""

    def compare(frame: pd.DataFrame):
        hashes = [_hashes(np.frombuffer(b, np.uint8), length) for b in frame["bytes"]]
        sizes = np.array([len(h) for h in hashes])
        values = np.concatenate(hashes) ^ np.repeat(frame["token"].to_numpy().astype(np.uint64), sizes)
        order = np.argsort(values, kind="stable")
        same = values[order][1:] == values[order][:-1]
        twice = np.zeros(len(values), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        edges = np.cumsum(sizes) - sizes
        for i, (token, whole) in enumerate(zip(frame["token"], frame["whole"])):
            at = np.flatnonzero(twice[edges[i] : edges[i] + sizes[i]])
            if len(at):
                for low, high in _spans(at, length):
                    yield token, whole, low, high

    def buckets(frames):
        held = None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            last = frame["token"] == frame["token"].iloc[-1] if len(frame) else None
            held = frame[last] if len(frame) else None
            if len(frame) and not last.all():
                yield pd.DataFrame(list(compare(frame[~last])), columns=["token", "whole", "low", "high"])
        if held is not None and len(held):
            yield pd.DataFrame(list(compare(held)), columns=["token", "whole", "low", "high"])

    ranged = samples.repartitionByRange("token").sortWithinPartitions("token")
    return ranged.mapInPandas(buckets, "token long, whole long, low long, high long")


def counted_repeats(samples: DataFrame, length: int) -> DataFrame:
    """The same as ``sorted_repeats``, by counting every string; no task needs all runs of a token."""

    def strings(frames):
        for frame in frames:
            for i in range(0, len(frame), 100):
                part = frame[i : i + 100]
                hashes = [_hashes(np.frombuffer(b, np.uint8), length).astype(np.int64) for b in part["bytes"]]
                sizes = [len(h) for h in hashes]
                yield pd.DataFrame(
                    {
                        "token": np.repeat(part["token"].to_numpy(), sizes),
                        "whole": np.repeat(part["whole"].to_numpy(), sizes),
                        "at": np.concatenate([np.arange(n) for n in sizes]),
                        "string": np.concatenate(hashes),
                    }
                )

    def join(frames):
        for frame in frames:
            rows = [
                (token, whole, low, high)
                for token, whole, at in zip(frame["token"], frame["whole"], frame["at"])
                for low, high in _spans(np.sort(at), length)
            ]
            yield pd.DataFrame(rows, columns=["token", "whole", "low", "high"])

    found = samples.mapInPandas(strings, "token long, whole long, at long, string long")
    twice = found.groupBy("token", "string").count().where("count > 1").select("token", "string")
    places = found.join(twice, ["token", "string"]).groupBy("token", "whole").agg(F.collect_list("at").alias("at"))
    return places.mapInPandas(join, "token long, whole long, low long, high long")


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` from a table in the shared work folder."""
    path = fresh_subdir(rows.sparkSession, "repeats")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _with_ids(docs: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Documents that ``rows`` may be about, and all others, split without moving a text.

    With more ids than can be broadcast, the first part is all documents and the other is None.
    """
    ids = rows.select("doc_id").distinct()
    if ids.count() > KNOWN_IDS:
        return docs, None
    ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", "left_semi"), docs.join(ids, "doc_id", "left_anti")


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, first_byte, end_byte of strings of ``length`` bytes or more that also start elsewhere.

    Null and shorter texts have none; rows are told apart by doc_id.
    """

    def runs(frames):
        for frame in frames:
            rows = [
                (doc_id, *run)
                for doc_id, text in zip(frame["doc_id"], frame["text"])
                if text and len(data := text.encode("utf-8", "replace")) >= length
                for run in _runs(data, length)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "n", "token", "whole", "again"])

    schema = "doc_id long, start long, n long, token long, whole long, again boolean"
    found = _stored(docs.select("doc_id", "text").mapInPandas(runs, schema))
    # most tokens occur once, so that none of their strings can start elsewhere
    tokens = found.groupBy("token").agg(F.count("*").alias("runs"), F.max("again").alias("again"))
    found = _stored(found.join(tokens.where("runs > 1 or again").select("token"), "token", "left_semi"))
    wholes = found.groupBy("token", "whole").agg(
        F.count("*").alias("times"), F.min(F.struct("doc_id", "start", "n")).alias("at"), F.max("again").alias("again")
    )
    wholes = _stored(wholes)
    mixed = wholes.groupBy("token").agg(F.count("*").alias("kinds"), F.max("again").alias("self"))
    mixed = mixed.where("kinds > 1 or self").select("token", "kinds")
    samples = reliable_checkpoint(wholes.join(mixed, "token").select("token", "whole", "kinds", "at.*"))
    text = F.col("text").cast("binary")
    samples = _with_ids(docs.select("doc_id", "text"), samples)[0].join(samples, "doc_id").select(
        "token", "whole", "kinds", F.substring(text, F.col("start").cast("int") + 1, F.col("n").cast("int") + length - 1).alias("bytes")
    )
    few, many = F.col("kinds") <= BUCKET, F.col("kinds") > BUCKET
    partial = sorted_repeats(samples.where(few), length).unionByName(counted_repeats(samples.where(many), length))
    copied = wholes.where("times > 1").select("token", "whole")
    whole_runs = found.join(copied, ["token", "whole"], "left_semi").select(
        "doc_id", F.col("start").alias("first_byte"), (F.col("start") + F.col("n") + length - 1).alias("end_byte")
    )
    parts = found.join(partial, ["token", "whole"]).select(
        "doc_id", (F.col("start") + F.col("low")).alias("first_byte"), (F.col("start") + F.col("high")).alias("end_byte")
    )
    return whole_runs.unionByName(parts)


def find_repeats(docs: DataFrame, length: int = 400, column: str = "spans") -> tuple[DataFrame, DataFrame]:
    """Documents with and without repeated passages; the first have a further column with their places.

    It lists first_byte and end_byte of passages, which can overlap, in order.  Documents without
    any are not shuffled, unless too many have some.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("first_byte", "end_byte"))).alias(column))
    spans = reliable_checkpoint(spans)
    some, others = _with_ids(docs, spans)
    if others is None:
        others = docs.join(spans.select("doc_id"), "doc_id", "left_anti")
    return some.join(spans, "doc_id").select(*docs.columns, column), others


def _cut(data: bytes, spans) -> tuple[bytes, int]:
    """What is left of ``data`` outside of ``spans``, and the number of gaps."""
    kept, at, n = [], 0, 0
    for span in spans:
        if span["first_byte"] > at or not n:
            kept.append(data[at : span["first_byte"]])
            n += 1
        at = max(at, span["end_byte"])
    return b"".join([*kept, data[at:]]), n


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept`` (binary) of every row of ``docs``."""

    def cut(frames):
        for frame in frames:
            rows = []
            for doc_id, text, found in zip(frame["doc_id"], frame["text"], frame["spans"]):
                data = (text or "").encode("utf-8", "replace")
                left, n = _cut(data, found) if found is not None else (data, 0)
                rows.append((doc_id, len(data), len(data) - len(left), n, left))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    some, others = find_repeats(docs.select("doc_id", "text"), length)
    rows = some.unionByName(others.withColumn("spans", F.lit(None).cast(some.schema["spans"].dataType)))
    return rows.mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def cut_repeats(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text``; characters that lie partly in one stay whole.

    Null texts stay null, and all other columns as they are.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def left(text, found):
            data = text.encode("utf-8", "replace")
            inner = lambda i: i < len(data) and data[i] & 0xC0 == 0x80  # not the first byte of a character
            whole = []
            for span in found:
                low, high = span["first_byte"], span["end_byte"]
                while inner(low):
                    low += 1
                while inner(high):
                    high -= 1
                whole.append({"first_byte": low, "end_byte": high})
            return _cut(data, whole)[0].decode()

        return pd.Series([left(t, f) for t, f in zip(texts, spans)], dtype=object)

    some, others = find_repeats(docs, length, "_repeats")
    return some.withColumn("text", cut("text", "_repeats")).drop("_repeats").unionByName(others)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without its passages of 400 bytes that occur elsewhere."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
