"""Write web archives (WARC) and read them back in byte ranges.

Each record is a gzip member of its own. A reading task gets a range of bytes
and looks for the mark that starts a gzip member. A mark may also occur inside
compressed data, so a candidate counts only if it decodes to the head of a WARC
record. A task owns the records that start in its range and reads on past its end
to finish the last one; large archives thus split over many tasks.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairlift.llm.text import fan_out
from chairlift.session import new_work_dir

MARK = b"\x1f\x8b\x08"
RANGE = 8 << 20
RECORD = ("record_id string, record_type string, uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary, file string, offset long")


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind an address in Spark's spelling."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def encode_record(record_id: str, uri: str | None, digest: str, payload: bytes, refers_to: str | None) -> bytes:
    """One compressed record. A revisit keeps the response's HTTP head, with the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{record_id}>",
              "WARC-Target-URI": (uri or "").replace("\r", "%0D").replace("\n", "%0A"), "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines) if k}


def decode_record(data: bytes) -> dict:
    """A record's fields and payload; the payload of a revisit is None."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = block[:int(fields.get("content-length", len(block)))]
    payload, length = block, None
    if "application/http" in fields.get("content-type", ""):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = _fields(http).get("content-length")
    revisit = fields.get("warc-type") == "revisit"
    return {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": fields.get("warc-type"),
            "uri": fields.get("warc-target-uri"), "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload_bytes": int(length) if revisit and length else len(payload), "payload": None if revisit else payload}


def _inflate(source: io.BufferedReader, at: int) -> tuple[bytes, int] | None:
    """The WARC record compressed at a position and the position after it; None if there is none."""
    source.seek(at)
    member, out, read = zlib.decompressobj(31), [], 0
    while not member.eof:
        chunk = source.read(1 << 14)
        if not chunk:
            return None
        read += len(chunk)
        try:
            out.append(member.decompress(chunk))
        except zlib.error:
            return None
        if len(out) == 1 and not out[0].startswith(b"WARC/"):
            return None
    return b"".join(out), at + read - len(member.unused_data)


def records_in(source: io.BufferedReader, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """(position, content) of each record that starts from `start` up to but not at `end`."""
    while start < end:
        source.seek(start)
        chunk = source.read(1 << 16)
        at = chunk.find(MARK)
        if at < 0:
            if len(chunk) < len(MARK):
                return
            start += len(chunk) - len(MARK) + 1
            continue
        at += start
        if at >= end:
            return
        found = _inflate(source, at)
        if found:
            yield at, found[0]
        start = found[1] if found else at + 1


def write_archives(pages: DataFrame, folder: str) -> int:
    """Write ``id, uri, payload`` (binary) rows as one archive per task below `folder`; the number of records.

    Of rows with equal payloads the one with the largest id is written as a
    response and the others as revisits of it; rows that repeat that id are all
    responses. Files appear under their final name only when complete, so a task
    that runs again replaces its own file.
    """
    store, path = store_of(folder)
    store.create_dir(path, recursive=True)
    pages = pages.withColumn("digest", F.sha1("payload"))
    repeated = pages.groupBy(F.col("digest").alias("of")).agg(F.max("id").alias("response"), F.count("*").alias("n")).where("n > 1")
    pages = pages.join(repeated, F.col("digest") == F.col("of"), "left")
    # As text, since pandas turns a nullable number into a float, which loses digits.
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    pages = pages.select(name("id").alias("name"), F.when(F.col("response") != F.col("id"), name("response")).alias("refers_to"), "uri", "digest", "payload")

    known = lambda text: None if pd.isna(text) else text

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = store_of(folder)
        name, written = f"{path}/part-{TaskContext.get().partitionId():05d}.warc.gz", 0
        draft = f"{path}/_{uuid.uuid4().hex}"
        with store.open_output_stream(draft) as out:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    digest = b32encode(bytes.fromhex(row.digest)).decode()
                    out.write(encode_record(row.name, known(row.uri), digest, row.payload, known(row.refers_to)))
                    written += 1
        store.move(draft, name)
        yield pd.DataFrame({"records": [written]})

    return pages.mapInPandas(run, "records long").agg(F.sum("records")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE) -> DataFrame:
    """All records of the archives in a folder, with the columns of RECORD.

    A file that is not an archive gives no rows. A record that is itself an
    uncompressed copy of an archive can give that archive's records as well if a
    range starts inside it.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "length")
    step = F.lit(range_bytes).cast("long")
    ranges = fan_out(files.where("length > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, step)).alias("start")),
                     "path", "start")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in batch.itertuples(index=False):
                store, name = store_of(path)
                rows, held = [], 0
                with io.BufferedReader(store.open_input_file(name), 1 << 20) as source:
                    for at, data in records_in(source, start, start + range_bytes):
                        rows.append(decode_record(data) | {"file": path, "offset": at})
                        held += len(data)
                        if held > 4 << 20:
                            yield pd.DataFrame(rows)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    return ranges.mapInPandas(run, RECORD)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``page_id, url, html`` rows below `folder`, read the archives back and list each page's record.

    A null page is an empty payload. Returns ``page_id, payload_bytes,
    payload_digest, record_type, refers_to``.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    write_archives(pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), payload.alias("payload")), folder)
    number = lambda c: F.expr(f"try_cast(nullif(substring({c}, 10), '') as bigint)")
    return read_archives(pages.sparkSession, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """All pages written as web archives in the shared folder and read back."""
    return archive_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), new_work_dir(spark, "archives"))
