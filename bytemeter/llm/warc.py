"""Web pages in WARC archives, written and read as a table of chunks.

A payload is cut into chunks of 64 KB before it leaves the table it is stored in,
and archives are read in steps of that size. A record is thus a series of rows
(record, chunk number, bytes), and no Python process ever holds a whole one. Each
row carries the SHA-1 and the length of the payload up to its end; those of the last
row belong to the whole payload and are checked against the record's header.

Payloads of some size that stand in several pages are stored once. The page with the
largest id gets the response record, the others revisit it.

Every task writes one archive, a series of gzip members as crawlers write them. The
folder's ``archives`` table lists the complete ones, so that what a lost or repeated
task leaves behind is never read. The folder must be on a file system that pyarrow
can open.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.llm.common import if_small, read_table
from bytemeter.session import join_path, new_work_path

CHUNK = 65_536
LEAST_SHARED = 1000        # bytes; shorter payloads are stored each time
SMALL = 1_000_000          # shared payloads of which the digests may be broadcast
ROWS_OUT = 128             # chunks handed to Spark at a time
NAME = "urn:page:"
CHUNKS = "record_id string, record_type string, refers_to string, chunk_no bigint, data binary, payload_bytes bigint, payload_digest string, last boolean"
ARCHIVES = "archive string, records bigint"


def shared_payloads(pages: DataFrame) -> DataFrame:
    """Digests of the payloads that several pages have, with the largest page id of each."""
    return (pages.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
            .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("pages"))
            .where("pages > 1").select("digest", "original"))


def record_chunks(pages: DataFrame) -> DataFrame:
    """The rows to write: one per chunk of each record, in order; revisits have a single empty one."""
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    joined = pages.join(if_small(shared_payloads(pages), SMALL), "digest", "left")
    revisit = F.coalesce(F.col("page_id") < F.col("original"), F.col("page_id").isNull() & F.col("original").isNotNull())
    size = F.octet_length("payload")
    last = F.when(revisit, 0).otherwise(F.greatest(F.ceil(size / CHUNK) - 1, F.lit(0))).cast("int")
    return (joined.select("page_id", "url", "digest", "payload", size.alias("size"), last.alias("last_chunk"),
                          F.when(revisit, F.col("original")).alias("original"), F.explode(F.sequence(F.lit(0), last)).alias("chunk_no"))
            .select(F.col("page_id").cast("string").alias("page_id"), "url", "digest", "size", F.col("original").cast("string").alias("original"), "chunk_no", (F.col("chunk_no") == F.col("last_chunk")).alias("last"),
                    F.when(F.col("original").isNull(), F.substring("payload", F.col("chunk_no") * CHUNK + 1, F.lit(CHUNK))).alias("data")))


def record_head(row) -> bytes:
    """The WARC header of a record, and the HTTP header that its block begins with."""
    revisit = row.original is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.size}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{NAME}{row.page_id or ''}>",
        "WARC-Date": "1970-01-01T00:00:00Z",    # the pages have no time of their own
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row.digest)).decode(),
        "Content-Length": len(http) + (0 if revisit else row.size),
    }
    if isinstance(row.url, str) and row.url.strip():
        fields["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in row.url.strip())
    if revisit:
        fields |= {"WARC-Refers-To": f"<{NAME}{row.original}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http).encode()


def write_archives(pages: DataFrame, folder: str) -> None:
    """Store every row of ``pages`` (page_id, url, html) as a record of an archive in ``folder``.

    A null html has an empty payload, a null url gives no target, a null page_id an
    id without a number. Other columns are left out.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        name, records, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                if row.chunk_no == 0:
                    member = zlib.compressobj(1, wbits=31)
                    out.write(member.compress(record_head(row)))
                out.write(member.compress(row.data or b""))
                if row.last:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    records += 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [name], "records": [records]})
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    record_chunks(pages).mapInPandas(write, ARCHIVES).write.parquet(join_path(folder, "archives"))


def header(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Fields by lower-case name up to the next empty line, and the bytes read."""
    fields, size = {}, 0
    while (line := stream.readline()).strip():
        size += len(line)
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size + len(line)


def record_id(field: str | None) -> str | None:
    return field and field.strip("<>")


def chunks(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The chunk rows of an archive, read record by record."""
    while stream.readline():
        fields, _ = header(stream)
        http, skipped = header(stream)
        left = int(fields["content-length"]) - skipped
        about = record_id(fields["warc-record-id"]), fields["warc-type"], record_id(fields.get("warc-refers-to"))
        whole = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        if about[1] == "revisit":
            yield *about, 0, b"", int(http["content-length"]), whole, True
        else:
            digest, number, size = hashlib.sha1(), 0, 0
            while left or not number:
                data = stream.read(min(CHUNK, left))
                if left and not data:
                    raise EOFError(f"{about[0]} ends {left} bytes early")
                left, size = left - len(data), size + len(data)
                digest.update(data)
                yield *about, number, data, size, digest.hexdigest(), not left
                number += 1
            if digest.hexdigest() != whole:
                raise ValueError(f"{about[0]} does not have the payload that its header names")
        stream.read(4)    # two line breaks end a record


def batched(rows: Iterable[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_OUT:
            yield pd.DataFrame(held, columns=columns)
            held = []
    if held:
        yield pd.DataFrame(held, columns=columns)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records in ``folder`` as chunk rows; see the module's description.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to the end of the
    row's chunk. A revisit has one empty chunk that names length and digest of the
    payload it refers to.
    """
    columns = [field.split()[0] for field in CHUNKS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["archive"]:
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as unpacked:
                    yield from batched(chunks(io.BufferedReader(unpacked, CHUNK)), columns)
    archives = spark.read.schema(ARCHIVES).parquet(join_path(folder, "archives")).select("archive")
    return archives.repartition(max(archives.count(), 1)).mapInPandas(read, CHUNKS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives of all pages hold: length, digest and type of every record."""
    folder = new_work_path(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), folder)

    def page(name: str):
        return F.regexp_extract(name, f"^{NAME}([0-9-]+)$", 1).try_cast("bigint")
    return read_archives(spark, folder).where("last").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
