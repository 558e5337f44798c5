"""Read and write web pages as WARC 1.1 archives with payload deduplication.

An output folder contains ``archives/``, whose files have one gzip member per record, and the Parquet table
``manifest/``. The manifest lists the committed archives; files from failed task attempts are never listed.
"""

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, unix_seconds, when

from rankmill.llm.batches import slice_batches
from rankmill.llm.tasks import task_attempt_tag, create_file, open_file, qualify_path
from rankmill.operators.skew import join_skewed
from rankmill.runtime.scratch import materialize
from rankmill.sources import folders

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Below this size, a revisit record would take more space than the payload it replaces.
MIN_DEDUP_BYTES = 100

# Roll over to a new archive at either limit. The record limit bounds how much a task must sort to index an archive.
MAX_ARCHIVE_BYTES = 256 * 2**20
MAX_ARCHIVE_RECORDS = 100_000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_MANIFEST_SCHEMA = "archive STRING, n_records BIGINT, n_bytes BIGINT"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT, _GZIP_LEVEL = 31, 3
_READ_BYTES = 2**15


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str | datetime = EPOCH,
    min_dedup_bytes: int = MIN_DEDUP_BYTES,
    archive_records: int = MAX_ARCHIVE_RECORDS,
) -> DataFrame:
    """Write a WARC record for every ``(page_id, url, html)`` row and return the manifest.

    ``captured_at`` is a fixed capture time or the name of a timestamp column. Payloads of at least ``min_dedup_bytes``
    are deduplicated: the page with the smallest id gets a response record and the others get revisit records.

    Payloads are never truncated. Null HTML is treated as empty, a null time as ``EPOCH``, and a null or empty URL as
    ``UNKNOWN_URL``; spaces and control characters in URLs are percent-encoded. Revisit records never refer to a page
    with a null id. Duplicate rows produce identical records. Other columns are ignored. Fails if the folder already
    has a manifest.
    """
    spark = pages.sparkSession
    archive_folder = get_archive_folder(spark, folder)
    payload = coalesce("html", lit("")).cast("binary")
    capture_time = (
        col(captured_at) if isinstance(captured_at, str) else lit(captured_at)
    )
    captures = pages.select(
        col("page_id").cast("long"),
        "url",
        coalesce(unix_seconds(capture_time.cast("timestamp")), lit(0)).alias("seconds"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    capture_ref = when(col("page_id").isNotNull(), struct("page_id", "seconds", "url"))
    originals = (
        captures.filter(F.length("payload") >= min_dedup_bytes)
        .groupBy("digest")
        .agg(F.min(capture_ref).alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_record(**row)
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        for first_record in records:
            yield pa.RecordBatch.from_pylist(
                [
                    _write_archive(
                        archive_folder, chain([first_record], records), archive_records
                    )
                ]
            )

    with_originals = join_skewed(
        captures, materialize(originals.drop("pages")), "digest", "left"
    )
    with_originals.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        folders.join(folder, "manifest")
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest as ``(archive, n_records, n_bytes)``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(folders.join(folder, "manifest"))


def get_archive_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of the ``archives/`` subfolder for use in tasks."""
    return qualify_path(spark, folders.join(folder, "archives"))


def read_captures(archive_folder: str, archive: str, offset: int = 0) -> Iterator[dict]:
    """Yield an archive's records starting at byte ``offset``. A corrupt or truncated record raises an error.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for revisit records, which omit it.
    """
    with open_file(archive_folder, archive) as file:
        file.seek(offset)
        for length, record in _iter_gzip_members(file):
            yield {
                **_parse_record(record),
                "archive": archive,
                "offset": offset,
                "length": length,
            }
            offset += length


def _write_archive(folder: str, records: Iterable[bytes], max_records: int) -> dict:
    """Write records to one archive, up to its record or size limit, and return its manifest entry."""
    name = f"{TaskContext.get().partitionId():06d}-{task_attempt_tag()}.warc.gz"
    count = 0
    with create_file(folder, name) as file:
        for count, record in enumerate(records, 1):
            file.write(zlib.compress(record, _GZIP_LEVEL, _GZIP_FORMAT))
            if count == max_records or file.tell() >= MAX_ARCHIVE_BYTES:
                break
        return {"archive": name, "n_records": count, "n_bytes": file.tell()}


def _serialize_record(
    page_id: int | None,
    url: str | None,
    seconds: int,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _format_record_id(digest, page_id),
        "WARC-Date": _format_warc_date(seconds),
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if original is None or original["page_id"] == page_id:
        block += payload
    else:
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(digest, original["page_id"]),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": _format_warc_date(original["seconds"]),
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def _format_record_id(digest: str, page_id: int | None) -> str:
    return f"<urn:capture:{digest[:32]}:{'' if page_id is None else page_id}>"


def _parse_page_id(record_id: str) -> int | None:
    raw_page_id = record_id.rpartition(":")[2].rstrip(">")
    return int(raw_page_id) if raw_page_id else None


def _format_warc_date(seconds: int) -> str:
    return (EPOCH + timedelta(seconds=seconds)).isoformat().replace("+00:00", "Z")


def _format_target_uri(url: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or UNKNOWN_URL)


def _iter_gzip_members(file: pa.NativeFile) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each gzip member."""
    buffer = b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        parts = [decompressor.decompress(buffer)]
        length = len(buffer)
        while not decompressor.eof:
            if not (buffer := file.read(_READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            parts.append(decompressor.decompress(buffer))
            length += len(buffer)
        buffer = decompressor.unused_data
        yield length - len(buffer), b"".join(parts)


def _parse_record(record: bytes) -> dict:
    headers, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": _parse_page_id(headers["WARC-Record-ID"]),
        "url": headers["WARC-Target-URI"],
        "timestamp": headers["WARC-Date"],
        "record_type": headers["WARC-Type"],
        "refers_to": _parse_page_id(headers.get("WARC-Refers-To", "")),
        "payload": payload if is_response else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its header fields and body, skipping the start line."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )
