"""Web archives: pages written as WARC records in ZIP packages, and read back by range.

A package holds two stored members: the records, each compressed on its own,
and an index of where each record begins.  A reader finds both in the ZIP
directory, so it can fetch any run of records without unpacking the file.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdocs.plans.tables import fresh_folder, stored

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 256 << 20
RANGE_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, written_at: str) -> bytes:
    """One compressed WARC record.  A revisit keeps the page's HTTP header and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": written_at,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload, refers_to``: pages whose payload another one with a smaller id has refer to the smallest.

    Payloads under ``least_bytes`` refer to none.  Only ids of repeated
    payloads are joined back, so pages are not moved while these are few.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    given = pages.select("page_id", "url", payload.alias("payload"))
    hashes = given.where(F.octet_length("payload") >= least_bytes).select("page_id", F.sha2("payload", 256).alias("hash"))
    first = hashes.groupBy("hash").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    repeated = hashes.join(first.where("refers_to < last"), "hash").where("page_id > refers_to")
    return given.join(stored(repeated.select("page_id", "refers_to").distinct(), "revisits"), "page_id", "left")


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``with_first_copies`` as packages into a new folder and list them as ``package``.

    Names are unique to each attempt of a task.  Only packages on the list
    count, so those of a lost or repeated attempt do no harm.
    """
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            package = f"{folder}/{uuid.uuid4().hex}.wacz"
            store, path = located(package)
            store.create_dir(path.rpartition("/")[0], recursive=True)
            index, size = [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package_file:
                with package_file.open(RECORDS, "w", force_zip64=True) as records:
                    while row is not None and size < PACKAGE_BYTES:
                        first = None if pd.isna(row.refers_to) else int(row.refers_to)
                        packed = record(row.page_id, row.url, row.payload, first, now)
                        records.write(packed)
                        index.append(json.dumps({"page": row.page_id, "offset": size, "length": len(packed)}))
                        size += len(packed)
                        row = next(rows, None)
                package_file.writestr(INDEX, "\n".join(index))
            yield pd.DataFrame({"package": [package]})

    return stored(pages.mapInPandas(write, "package STRING"), "packages")


def member_start(file, member: zipfile.ZipInfo) -> int:
    """Where a stored member's bytes begin: after its local header, whose names and extras vary in length."""
    file.seek(member.header_offset)
    name, extra = struct.unpack("<26x2H", file.read(30))
    return member.header_offset + 30 + name + extra


def ranges(packages: DataFrame) -> DataFrame:
    """``package, start, length``: runs of whole records, from each package's directory and index."""

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for package in (p for batch in batches for p in batch["package"]):
            store, path = located(package)
            with store.open_input_file(path) as file:
                members = zipfile.ZipFile(file)  # reads the central directory, in its 64-bit form where there is one
                start = member_start(file, members.getinfo(RECORDS))
                entries = pd.read_json(members.open(INDEX), lines=True)
            runs = entries.groupby(entries["offset"] // RANGE_BYTES).agg(start=("offset", "min"), length=("length", "sum"))
            yield pd.DataFrame({"package": package, "start": runs["start"] + start, "length": runs["length"]})

    return packages.mapInPandas(locate, "package STRING, start BIGINT, length BIGINT")


def unpacked(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, the HTTP ones included, and payload of each record in a run."""
    while data:
        unpacker = zlib.decompressobj(31)
        text = unpacker.decompress(data)
        data = unpacker.unused_data
        head, _, block = text.partition(b"\r\n\r\n")
        http, _, payload = block[:-4].partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        fields |= {f"HTTP {k}": v for k, v in (line.split(": ", 1) for line in http.decode().split("\r\n")[1:])}
        yield fields, payload


def read_records(packages: DataFrame) -> DataFrame:
    """``page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to`` of every record.

    A revisit has a null payload, and the length and digest of the one it refers to.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in (r for batch in batches for r in batch.itertuples(index=False)):
            store, path = located(run.package)
            with store.open_input_file(path) as file:
                file.seek(run.start)
                data = file.read(run.length)
            yield pd.DataFrame([row(*r) for r in unpacked(data)])

    def row(fields: dict[str, str], payload: bytes) -> dict:
        whole = fields["WARC-Type"] == "response"
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if whole and digest_of(payload) != digest:
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        refers_to = fields.get("WARC-Refers-To")
        return {
            "page_id": page_of(fields["WARC-Record-ID"]),
            "url": fields["WARC-Target-URI"],
            "payload": payload if whole else None,
            "payload_bytes": int(fields["HTTP Content-Length"]),
            "payload_digest": digest,
            "record_type": fields["WARC-Type"],
            "refers_to": str(page_of(refers_to)) if refers_to else None,
        }

    def page_of(record_id: str) -> int:
        return int(record_id.removeprefix("<urn:page:").removesuffix(">"))

    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = ranges(packages).repartition(tasks, "package", "start")  # a few rows here stand for many bytes
    schema = "page_id BIGINT, url STRING, payload BINARY, payload_bytes BIGINT, payload_digest STRING, record_type STRING, refers_to STRING"
    return spread.mapInPandas(fetch, schema).withColumn("refers_to", F.col("refers_to").cast("bigint"))


def archived(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write pages as web archives in the shared folder and read all records back.

    A null page has an empty payload.  Of equal payloads the smallest
    ``page_id`` is a response and the others revisit it; repeated rows of that page are
    responses too.  An empty table gives no package and no record.
    """
    folder = fresh_folder(pages.sparkSession, "web-archives")
    return read_records(write_packages(with_first_copies(pages, least_bytes), folder))
