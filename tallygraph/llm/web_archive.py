"""WARC archives whose records can be read one by one.

Archives written as a single gzip stream can only be read from the start.  The normaliser
inflates such a file once, as a stream, writes every record as a gzip member of its own and
lists the members' offsets in an index beside the new file.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.session import fresh_subdir, reliable_checkpoint
from tallygraph.sources.tables import read_table

PART = 1 << 20  # bytes inflated or read at once


def _header(row) -> bytes:
    fields = [("WARC-Type", row.record_type), ("WARC-Record-ID", f"<urn:page:{row.page_id}>")]
    url = "".join(c for c in row.url or "" if c.isprintable())
    fields += [("WARC-Target-URI", url), ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", f"sha256:{row.digest}")]
    if row.record_type == "revisit":
        fields.append(("WARC-Refers-To", f"<urn:page:{row.refers_to}>"))
    fields.append(("X-Payload-Length", str(row.size)))
    return "".join(f"{k}: {v}\r\n" for k, v in fields).encode()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one single-stream archive per task into ``folder``; returns the files' paths.

    Rows have page_id, url, html, size, digest, record_type and refers_to; a revisit's block is
    empty, and null html is an empty payload.  File names are unique to each attempt, and only
    the returned files count.
    """

    def write(frames):
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        name, count = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        packer = zlib.compressobj(1, zlib.DEFLATED, 31)
        with target.open_output_stream(name, compression=None) as out:
            for frame in frames:
                for row in frame.itertuples(index=False):
                    block = b"" if row.record_type == "revisit" else (row.html or "").encode("utf-8", "replace")
                    head = b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n" % (_header(row), len(block))
                    out.write(packer.compress(head + block + b"\r\n\r\n"))
                    count += 1
            out.write(packer.flush())
        if count:
            yield pd.DataFrame({"path": [name]})

    # ids travel as text: with nulls, pandas would make them floating-point numbers
    ids = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("page_id", "refers_to")}
    return reliable_checkpoint(pages.withColumns(ids).mapInPandas(write, "path string"))


def _records(stream):
    """Whole records of a gzip file, inflated part by part."""
    inflater, held = zlib.decompressobj(31), b""
    while part := stream.read(PART):
        while part:
            held += inflater.decompress(part)
            part = inflater.unused_data
            if inflater.eof:
                inflater = zlib.decompressobj(31)
        at = 0
        while (end := held.find(b"\r\n\r\n", at)) >= 0:
            length = int(held[at:end].rpartition(b"Content-Length: ")[2])
            if len(held) < end + 8 + length:
                break
            yield held[at : end + 8 + length]
            at = end + 8 + length
        held = held[at:]


def normalise_archives(paths: DataFrame, folder: str) -> DataFrame:
    """path, offset, length of every record, each rewritten as its own gzip member.

    The same list stands beside each new file, one JSON line a record, in ``<path>.index``.
    """

    def rewrite(frames):
        target, _ = fs.FileSystem.from_uri(folder)
        for frame in frames:
            for source in frame["path"]:
                name, offset, index = f"{source[:-8]}-{uuid.uuid4().hex}.members.warc.gz", 0, []
                with target.open_input_stream(source, compression=None) as stream:
                    with target.open_output_stream(name, compression=None) as out:
                        for record in _records(stream):
                            packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                            member = packer.compress(record) + packer.flush()
                            out.write(member)
                            index.append((name, offset, len(member)))
                            offset += len(member)
                with target.open_output_stream(f"{name}.index") as out:
                    out.write("".join(json.dumps({"offset": o, "length": n}) + "\n" for _, o, n in index).encode())
                yield pd.DataFrame(index, columns=["path", "offset", "length"])

    spread = paths.repartition(max(1, paths.count()))
    return reliable_checkpoint(spread.mapInPandas(rewrite, "path string, offset long, length long"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to and payload of indexed records."""

    def read(frames):
        target, _ = fs.FileSystem.from_uri(folder)
        for frame in frames:
            rows = []
            for path, members in frame.groupby("path"):
                with target.open_input_file(path) as file:
                    for offset, length in zip(members["offset"], members["length"]):
                        file.seek(offset)
                        head, _, block = zlib.decompress(file.read(length), 31).partition(b"\r\n\r\n")
                        field = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                        payload, of = block[:-4], field.get("WARC-Refers-To")
                        whole = field["WARC-Type"] == "response"
                        digest = hashlib.sha256(payload).hexdigest() if whole else field["WARC-Payload-Digest"][7:]
                        size = len(payload) if whole else int(field["X-Payload-Length"])
                        page = field["WARC-Record-ID"][10:-1]
                        rows.append((page or None, size, digest, field["WARC-Type"], of and of[10:-1], payload))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    schema = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"
    return index.mapInPandas(read, schema).withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, equal payloads once, and list the records read back."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    pages = pages.withColumn("size", F.length(payload)).withColumn("digest", F.sha2(payload, 256))
    firsts = pages.where("size >= 100").groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    firsts = firsts.where("n > 1").select("digest", "first")
    again = F.col("first") < F.col("page_id")
    pages = pages.join(firsts, "digest", "left").select(
        "page_id", "url", "html", "size", "digest",
        F.when(again, "revisit").otherwise("response").alias("record_type"), F.when(again, F.col("first")).alias("refers_to"),
    )
    target = fresh_subdir(spark, "archives")
    target = target if "://" in target or target.startswith("file:") else f"file://{target}"
    index = normalise_archives(write_archives(pages, target), target)
    return read_records(index, target).drop("payload")
