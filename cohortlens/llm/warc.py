"""WARC archives: writing pages, cutting monolithic gzip files into records, reading back.

A WARC file that was compressed as one gzip stream can only be read from its start.
The normaliser inflates such a stream once, writes every record as a gzip member of
its own, and lists the members in a sidecar file, so that any record can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.staging import staged

END = "\r\n"
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Rows of repeated digests up to which they are sent to every task (about 60 bytes each).
BROADCAST_ROWS = 500_000
CHUNK = 1 << 20
INDEX_SUFFIX = ".offsets.tsv"
INDEX_SCHEMA = "archive string, offset bigint, length bigint"


def base32_sha1(text: Column) -> Column:
    """SHA-1 in base 32, as WARC digests are written: five hex digits are four characters."""
    digest = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0) -> None:
    """One WARC record per row of ``page_id, url, html``, each file one gzip stream.

    Of equal payloads of ``min_revisit_bytes`` or more, the smallest ``page_id`` is a
    response and the others revisit it, without the payload. A null ``html`` is an empty
    payload; a null ``url`` leaves its header out; other columns are not read."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    copied = staged(
        pages.select("page_id", payload.alias("payload"))
        .filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy(base32_sha1(F.col("payload")).alias("copied_digest"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .filter("n > 1").drop("n"),
        "copied-payloads",
    )
    if copied.count() <= BROADCAST_ROWS:
        copied = F.broadcast(copied)
    size = F.octet_length("payload")
    revisit = F.col("first_id") != F.col("page_id")
    http = F.concat_ws(
        END, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), size), F.lit(END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    uri = F.regexp_replace("url", r"[\x00-\x20]+", "")
    record = F.concat_ws(
        END,
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_ID}"), "page_id", F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{RECORD_ID}"), "first_id", F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
        F.concat(F.lit(END), "block"),
    )
    joined = rows.join(copied, (F.col("digest") == F.col("copied_digest")) & (size >= min_revisit_bytes), "left")
    (
        joined.withColumn("block", block).select(record.alias("value")).write
        .option("compression", "gzip").option("lineSep", END * 2).option("maxRecordsPerFile", 20_000).text(folder)
    )


def _inflated(content: bytes) -> Iterator[bytes]:
    """The bytes of one gzip file, piece by piece, whether of one member or many."""
    while content:
        stream = zlib.decompressobj(31)
        while content and not stream.eof:
            yield stream.decompress(content, CHUNK)
            content = stream.unconsumed_tail
        if not stream.eof:
            yield stream.flush()
            if not stream.eof:
                raise ValueError("the gzip stream breaks off")
        content = stream.unused_data


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split(END)[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def split_records(content: bytes) -> Iterator[bytes]:
    """The records of a gzipped WARC file, each with its headers, block and end."""
    held, gap = bytearray(), (END * 2).encode()
    need = None
    for piece in _inflated(content):
        held += piece
        while True:
            if need is None:
                at = held.find(gap)
                if at < 0:
                    break
                need = at + 2 * len(gap) + int(_headers(bytes(held[:at]))["content-length"])
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = None
    if held.strip():
        raise ValueError("the last record breaks off")


def _put(filesystem: FileSystem, path: str, parts: Iterator[bytes]) -> None:
    """A file that appears under its name only when whole, so a task may be run again."""
    part = f"{path}.{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(part, compression=None) as out:
        for data in parts:
            out.write(data)
    filesystem.move(part, path)


def normalise(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Rewrites each gzipped WARC file under ``source`` into ``folder``, a member per record.

    Returns ``archive, n_records``. Beside each archive lies its sidecar of tab-separated
    archive, offset and length. A file without records makes no archive; one that breaks off
    stops the job."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                if next(split_records(content), None) is None:
                    continue
                name = path.rsplit("/", 1)[-1].split(".")[0] + ".warc.gz"
                index: list[str] = []

                def members(content: bytes = content, name: str = name, index: list[str] = index) -> Iterator[bytes]:
                    offset = 0
                    for record in split_records(content):
                        deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = deflate.compress(record) + deflate.flush()
                        index.append(f"{name}\t{offset}\t{len(member)}\n")
                        offset += len(member)
                        yield member

                _put(filesystem, f"{root}/{name}", members())
                _put(filesystem, f"{root}/{name}{INDEX_SUFFIX}", iter(["".join(index).encode()]))
                yield pd.DataFrame({"archive": [name], "n_records": [len(index)]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    # Few files fit a batch: a batch holds the whole content of each.
    return staged(files.select("path", "content").mapInPandas(run, "archive string, n_records bigint"), "archives")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, record_type, refers_to, payload_bytes, payload_digest, payload`` of every
    record that the sidecars under ``folder`` list, each read by its offset alone.

    Size and digest are those of the full payload; a revisit has a null ``payload`` and
    takes both from its headers. A payload that does not match its digest stops the job."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = FileSystem.from_uri(folder)
        name, archive = None, None
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if row.archive != name:
                    name, archive = row.archive, filesystem.open_input_file(f"{root}/{row.archive}")
                record = zlib.decompress(archive.read_at(row.length, row.offset), 31)
                head, _, rest = record.partition((END * 2).encode())
                warc = _headers(head)
                http, _, payload = rest[: int(warc["content-length"])].partition((END * 2).encode())
                digest = warc["warc-payload-digest"].removeprefix("sha1:")
                whole = warc["warc-type"] != "revisit"
                if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"payload and digest differ in {row.archive} at {row.offset}")
                rows.append((
                    warc["warc-record-id"].strip("<>"), warc["warc-type"],
                    warc["warc-refers-to"].strip("<>") if "warc-refers-to" in warc else None,
                    int(_headers(http)["content-length"]), digest, payload if whole else None,
                ))
            yield pd.DataFrame(rows, columns=fields)

    fields = ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    schema = ("record_id string, record_type string, refers_to string, payload_bytes bigint,"
              " payload_digest string, payload binary")
    index = (
        spark.read.schema(INDEX_SCHEMA).option("sep", "\t").option("pathGlobFilter", f"*{INDEX_SUFFIX}").csv(folder)
    )
    return index.mapInPandas(run, schema)


def page_key(record_id: Column) -> Column:
    """The ``page_id`` within a record id."""
    return F.substring_index(record_id, ":", -1).cast("bigint")
