"""WARC archives: one transaction per page, written and read back as nested rows.

A capture is three records: the request, the response and metadata.  Request and
metadata name the response in ``WARC-Concurrent-To``; a reader may find the three
in any order and in any file and joins them through that identifier.  A payload
that another capture already holds is written as a ``revisit`` record, which has
the headers and the digest but not the payload.
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.storage import arrow_uri, file_system
from skyfold.llm.tables import stored
from skyfold.session import new_work_dir

# Payloads shorter than this are always written in full.
LEAST_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
                 "date string, payload_digest string, payload_bytes long, headers string, payload binary")
_NAMES = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")


def _record_id(kind: str, page_id: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(_NAMES, f'{kind}/{page_id}')}>"


def _record(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *[f"{k}: {v}" for k, v in headers.items() if v is not None],
             f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1)


def _transaction(page_id: int | None, url: str | None, html: str | None, sha1: str, refers_to: int | None,
                 date: str) -> bytes:
    payload = (html or "").encode()
    # Control characters and spaces would break a header line.
    uri = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    host, path = re.match(r"(?:[^:]*://)?([^/?#]*)([^#]*)", uri or "").groups()
    response_id = _record_id("response", page_id)
    common = {"WARC-Target-URI": uri, "WARC-Date": date}
    digest = "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    answer = common | {"WARC-Record-ID": response_id, "WARC-Payload-Digest": digest,
                       "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        answer |= {"WARC-Refers-To": _record_id("response", refers_to), "WARC-Profile": REVISIT_PROFILE}
    fields = {"page": page_id, "same-payload-as": refers_to}
    notes = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode()
    return b"".join([
        _record("request", common | {"WARC-Record-ID": _record_id("request", page_id), "WARC-Concurrent-To": response_id,
                                     "Content-Type": "application/http; msgtype=request"},
                f"GET {path or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()),
        _record("response" if refers_to is None else "revisit", answer, http + (payload if refers_to is None else b"")),
        _record("metadata", common | {"WARC-Record-ID": _record_id("metadata", page_id),
                                      "WARC-Concurrent-To": response_id, "Content-Type": "application/warc-fields"}, notes),
    ])


def write_warc(pages: DataFrame, folder: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every row as WARC files into ``folder``, shared storage.

    Of pages with the same payload of at least ``LEAST_REVISIT_BYTES`` bytes the
    one with the largest id holds it and the others refer to it.  Null html is
    an empty payload, a null url is left out of the headers.  Ids name the
    captures and have to be unique.
    """
    arrow_uri(folder)  # Storage that cannot be written to is told before any work.
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.sha1(html).alias("sha1"), F.octet_length(html).alias("bytes"))
    repeated = stored(rows.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("sha1")
                      .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    planned = rows.join(repeated, "sha1", "left").select(
        "page_id", "url", "html", "sha1", F.expr("nullif(holder, page_id)").alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, base = file_system(folder)
        name = f"{base}/pages-{task.partitionId():06d}.warc.gz"
        attempt, written = f"{name}.{task.taskAttemptId()}", 0
        with store.open_output_stream(attempt, compression=None) as out:
            for batch in batches:
                for start in range(0, len(batch), 100):
                    for row in batch.slice(start, 100).to_pylist():
                        out.write(_transaction(row["page_id"], row["url"], row["html"], row["sha1"], row["refers_to"], date))
                        written += 1
        store.move(attempt, name)
        yield pa.RecordBatch.from_pydict({"captures": [written]})

    planned.mapInArrow(write, "captures long").agg(F.sum("captures")).collect()


def _records(stream: gzip.GzipFile) -> Iterator[dict]:
    """Records of one archive in file order."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        http = headers.get("content-type", "").startswith("application/http")
        head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
        length = re.search(rb"(?i)^content-length:\s*(\d+)", head, re.M)
        digest = headers.get("warc-payload-digest")
        yield {"record_id": headers["warc-record-id"], "type": headers["warc-type"],
               "concurrent_to": headers.get("warc-concurrent-to"), "refers_to": headers.get("warc-refers-to"),
               "target_uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
               "payload_digest": digest and base64.b32decode(digest.partition(":")[2]).hex(),
               "payload_bytes": int(length[1]) if length else len(payload), "headers": head.decode("latin-1"),
               "payload": payload}


def read_records(spark: SparkSession, folder: str, *types: str) -> DataFrame:
    """The records of the given types (all, if none is given) in the WARC files in ``folder``, one row each."""
    store, base = file_system(folder)
    files = sorted(f.path for f in store.get_file_info(pa.fs.FileSelector(base)) if f.path.endswith(".warc.gz"))
    kinds = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()),
                       ("refers_to", pa.string()), ("target_uri", pa.string()), ("date", pa.string()),
                       ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("headers", pa.string()),
                       ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(folder)
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                rows, held = [], 0
                for record in (r for r in _records(stream) if not types or r["type"] in types):
                    rows.append(record)
                    held += len(record["payload"])
                    if held > 1 << 22 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    paths = spark.createDataFrame([(p,) for p in files], "path string").repartition(max(len(files), 1), "path")
    return paths.mapInArrow(read, RECORD_SCHEMA)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One nested row per capture: its ``response`` or revisit, its ``request`` and its ``metadata`` fields.

    A capture without a request or metadata record has null there.  Records
    that repeat an identifier count once as request or metadata.
    """
    answers = read_records(spark, folder, "response", "revisit").select("record_id", F.struct(
        "type", "refers_to", "target_uri", "date", "payload_digest", "payload_bytes", "headers", "payload").alias("response"))
    requests = (read_records(spark, folder, "request").groupBy(F.col("concurrent_to").alias("record_id"))
                .agg(F.max("headers").alias("request")))
    lines = F.str_to_map(F.decode("payload", "UTF-8"), F.lit("\r\n"), F.lit(": "))
    metadata = (read_records(spark, folder, "metadata").groupBy(F.col("concurrent_to").alias("record_id"))
                .agg(F.max("payload").alias("payload")).select("record_id", lines.alias("metadata")))
    return answers.join(requests, "record_id", "left").join(metadata, "record_id", "left")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC files and report each capture as the archives tell it."""
    folder = new_work_dir(spark, "warc")
    write_warc(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    captures = read_captures(spark, folder)
    response, full = F.col("response"), F.col("response.type") == "response"
    return captures.select(
        F.try_element_at("metadata", F.lit("page")).cast("long").alias("page_id"),
        F.when(full, F.octet_length(response["payload"])).otherwise(response["payload_bytes"]).cast("long").alias("payload_bytes"),
        F.when(full, F.sha1(response["payload"])).otherwise(response["payload_digest"]).alias("payload_digest"),
        response["type"].alias("record_type"),
        F.try_element_at("metadata", F.lit("same-payload-as")).cast("long").alias("refers_to"),
        response["target_uri"].alias("target_uri"), F.split("request", "\r\n")[0].alias("request_line"))
