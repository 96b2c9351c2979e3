"""Write pages to WARC 1.1 archives and read archives record by record.

Each record is a separate gzip member. A task reads a file sequentially and decompresses one block at a time, so the
parser holds only one record in memory regardless of file size. Records are framed by their Content-Length and
validated against their digests. Tasks open files through PyArrow, so PyArrow needs access to the storage.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    md5,
    raise_error,
    regexp_replace,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from lakeloom.llm.steps import stored, workspace
from lakeloom.plans.sizing import get_shuffle_partitions
from lakeloom.sources.folders import Folder, escape_glob
from lakeloom.sources.schema import BIGINT, BINARY, STRING, build_schema

RECORD_SCHEMA = build_schema(
    path=STRING,
    offset=BIGINT,
    record_type=STRING,
    record_id=STRING,
    refers_to_id=STRING,
    page_id=BIGINT,
    url=STRING,
    date=STRING,
    payload_digest=STRING,
    payload=BINARY,
    error=STRING,
)

_MANIFEST = "manifest.parquet"
_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**14
_BUFFER_BYTES = 4 * 2**20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**28,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a directory with no existing archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response, and the others as revisit records that refer to it. Null ids rank lowest. Null HTML is written as an empty
    payload, and a null URL as ``about:blank``. Rows with the same id and payload get the same record type and record
    id. Other columns are ignored, and empty input produces no archives. Files roll over after ``archive_bytes``.

    The manifest lists only the files of successful tasks, so orphaned files from a lost executor are never read.
    """
    spark = pages.sparkSession
    date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    rows = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    # Deduplicate on SHA-256: the archive identifies payloads by SHA-1, which is vulnerable to collision attacks.
    rows = rows.withColumn("content", unhex(sha2("payload", 256))).withColumn(
        "record_id", _build_record_id("page_id")
    )
    output_uri = Folder(spark, output_dir).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _build_gzip_member(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for first_member in members:
            path = f"{output_uri}/{uuid.uuid4().hex}.warc.gz"
            fs, fs_path = _resolve_filesystem(path)
            fs.create_dir(fs_path.rpartition("/")[0])
            with fs.open_output_stream(
                fs_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as archive:
                for member in itertools.chain([first_member], members):
                    archive.write(member)
                    if archive.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"path": [path]})

    with workspace(spark) as materialize:
        dedup_candidates = materialize(
            rows.where(length("payload") >= min_revisit_bytes).select(
                "page_id", "content"
            )
        )
        payload_groups = dedup_candidates.groupBy("content").agg(
            F.max("page_id").alias("original"), count("*").alias("size")
        )
        duplicates = dedup_candidates.join(
            materialize(payload_groups.where("size > 1")), "content"
        ).where("NOT page_id <=> original")
        revisits = duplicates.select(
            _build_record_id("page_id").alias("record_id"),
            _build_record_id("original").alias("refers_to_id"),
        )
        records = rows.join(materialize(revisits.distinct()), "record_id", "left").drop(
            "content"
        )
        records.mapInArrow(write_partition, "path string").write.parquet(
            f"{output_dir}/{_MANIFEST}"
        )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the archives listed in a directory's manifest, or all ``.warc.gz`` files under it if there is no manifest.

    Rows follow ``RECORD_SCHEMA``, with nulls for missing fields. ``offset`` is the byte offset of the record's gzip
    member, and ``payload_digest`` is a base32 SHA-1 without the algorithm prefix. ``error`` is set for invalid framing,
    a digest mismatch, or a corrupt or truncated gzip member. In the last case the rest of the file is skipped, since
    the next member cannot be located.
    """
    if Folder(spark, input_dir).exists(_MANIFEST):
        paths = spark.read.schema("path string").parquet(
            f"{escape_glob(input_dir)}/{_MANIFEST}"
        )
    else:
        reader = spark.read.format("binaryFile").options(
            pathGlobFilter="*.warc.gz", recursiveFileLookup=True
        )
        paths = reader.load(escape_glob(input_dir)).select(
            col("_metadata.file_path").alias("path")
        )
    arrow_schema = to_arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, fs_path = _resolve_filesystem(path)
            with fs.open_input_stream(
                fs_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as archive:
                for records in _batch_records(
                    {"path": path, **record} for record in read_records(archive)
                ):
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return paths.repartition(get_shuffle_partitions(paths)).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Index the response and revisit records, resolving each revisit to the payload size and page id of its response.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. A revisit whose
    response is missing has a null size. Any record with an error fails the job.
    """
    error_expr = raise_error(
        concat_ws(" ", "error", lit("at byte"), "offset", lit("of"), "path")
    )
    validated = records.withColumn(
        "record_type",
        when(col("error").isNull(), col("record_type")).otherwise(error_expr),
    )
    payload_size = length("payload").cast("long").alias("size")
    entries = stored(
        validated.select(
            "page_id",
            "record_type",
            "record_id",
            "refers_to_id",
            "payload_digest",
            payload_size,
        )
    )
    response_lookup = entries.where("record_type = 'response'").groupBy(
        col("record_id").alias("refers_to_id")
    )
    response_lookup = stored(
        response_lookup.agg(
            F.max("page_id").alias("refers_to"), F.max("size").alias("payload_bytes")
        )
    )
    revisits = entries.where("record_type = 'revisit'").join(
        response_lookup, "refers_to_id", "left"
    )
    responses = entries.where("record_type = 'response'").withColumn(
        "payload_bytes", col("size")
    )
    pages = responses.unionByName(revisits, allowMissingColumns=True)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def read_records(archive: BinaryIO) -> Iterator[dict]:
    """Yield the records of an open archive in order, as dicts of ``RECORD_SCHEMA`` fields."""
    position, pending = 0, b""
    while pending := pending or archive.read(_READ_BYTES):
        offset = position
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        try:
            while not decompressor.eof:
                block = pending or archive.read(_READ_BYTES)
                if not block:
                    raise zlib.error("the file ends inside it")
                chunks.append(decompressor.decompress(block))
                pending = decompressor.unused_data
                position += len(block) - len(pending)
        except zlib.error as error:
            yield {"offset": offset, "error": f"Damaged gzip member: {error}"}
            return
        try:
            yield {"offset": offset, **_parse_record(b"".join(chunks))}
        except ValueError as error:
            yield {"offset": offset, "error": str(error)}


def _parse_record(record: bytes) -> dict:
    header_bytes, _, body = record.partition(_DOUBLE_CRLF)
    version, *lines = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    if not version.startswith("WARC/"):
        raise ValueError("Not a WARC record")
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = int(headers.get("content-length", -1))
    if content_length < 0 or body[content_length:] != _DOUBLE_CRLF:
        raise ValueError("Content-Length does not frame the record")
    block = body[:content_length]
    payload = (
        block.partition(_DOUBLE_CRLF)[2]
        if headers.get("content-type", "").startswith("application/http")
        else block
    )
    _verify_digest(headers.get("warc-block-digest"), block, "Block")
    if headers.get("warc-type") == "revisit":
        digest = headers.get("warc-payload-digest", "").partition(":")[2] or None
    else:
        _verify_digest(headers.get("warc-payload-digest"), payload, "Payload")
        digest = _compute_digest(payload)
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_id": headers.get("warc-refers-to"),
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload_digest": digest,
        "payload": payload,
    }


def _verify_digest(expected: str | None, data: bytes, label: str) -> None:
    """Validate ``data`` against an optional digest such as ``sha1:VALUE``, encoded in base32 or hexadecimal."""
    if expected is not None:
        algorithm, _, value = expected.partition(":")
        actual = hashlib.new(algorithm.lower(), data).digest()
        value = value.upper().rstrip("=")
        if (
            value != base64.b32encode(actual).decode().rstrip("=")
            and value != actual.hex().upper()
        ):
            raise ValueError(f"{label} digest does not match")


def _compute_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _build_record_id(page_id_col: str) -> Column:
    """Build a deterministic, name-based UUID from the page id and payload hash, so task retries write the same id."""
    hex_digest = md5(concat_ws(":", col(page_id_col).cast("string"), F.hex("content")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_gzip_member(page: dict, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["refers_to_id"] is not None
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_header + _DOUBLE_CRLF + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%:/?#[]@!$&'()*+,;="
        ),
        "WARC-Profile": (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            if is_revisit
            else None
        ),
        "WARC-Refers-To": page["refers_to_id"],
        "WARC-Block-Digest": f"sha1:{_compute_digest(block)}",
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        warc_header.encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF,
        level=3,
        wbits=_GZIP_WBITS,
    )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path, accounting for differences in schemes and escaping."""
    scheme, host, path, *_ = urlsplit(uri)
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}://{host}{quote(path, safe='/%')}")


def _batch_records(records: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record.get("payload", b"")) + 500
        if batch_bytes >= _BUFFER_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
