"""Read and write deduplicated WARC archives, which store each payload once and its duplicates as revisit records.

Deduplication and revisit matching use only record headers, shuffled by payload digest. Each task streams whole
archives, so the archive folder must be on a filesystem that Arrow can access.
"""

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    expr,
    length,
    sha1,
    struct,
    unhex,
    xxhash64,
)

from turnout.llm.corpus import bytes_or_empty, map_rows, deduplicate_by_id, iter_rows
from turnout.llm.storage import keep, workspace
from turnout.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    digest_to_hex,
    format_record,
    format_digest,
    parse_records,
)
from turnout.operators.dedupe import first_per_key, last_per_key
from turnout.operators.lookups import skew_aware_join
from turnout.sources import task_files
from turnout.sources.folders import Location
from turnout.sources.outputs import VersionedOutput
from turnout.sources.tables import Materializer

# Below this payload size, a revisit record saves negligible space.
MIN_REVISIT_BYTES = 1000

_RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, captured_at string, payload_digest string,"
    " payload_bytes long, block_type string, http_head binary, payload binary"
)
_CONTENT_COLUMNS = ("block_type", "http_head", "payload")
_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: Location,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: datetime | None = None,
) -> Location:
    """Write one record per page to ``.warc.gz`` files as the folder's next version, and return its location.

    The payload is the ``html`` column (string or binary), with null written as empty. Among identical payloads of at
    least ``min_revisit_bytes``, the page with the largest id becomes the response and the rest become revisits. All
    records get new ids and digests and are stamped with ``date`` (default: now). A null URL is written as about:blank,
    and spaces and control characters in URLs are percent-encoded. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    deduplicated = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    null_columns = map(
        expr,
        (
            "string(NULL) AS captured_at",
            "string(NULL) AS block_type",
            "binary(NULL) AS http_head",
        ),
    )
    captures = deduplicated.select(
        "page_id", "url", *null_columns, bytes_or_empty("html").alias("payload")
    )
    return _write_captures(captures, folder, min_revisit_bytes, date)


def read_archives(folder: Location, payloads: bool = True) -> DataFrame:
    """Recursively read the response and revisit records from all ``.warc`` and ``.warc.gz`` files in the folder.

    Returns ``page_id`` (null for archives written by other tools), ``url``, ``record_id``, ``record_type``,
    ``captured_at``, ``payload_digest`` and ``payload_bytes``. If ``payloads`` is true, also returns the record's
    content type as ``block_type`` and its block split into ``http_head`` and ``payload``. Revisits have a null payload
    and size. The read fails on a corrupt archive or a block digest mismatch.
    """
    reader = folder.spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    uris = reader.load(folder.path).select("_metadata.file_path")
    records = map_rows(
        uris, partial(_read_archive_file, payloads=payloads), _RECORD_SCHEMA
    )
    return records if payloads else records.drop(*_CONTENT_COLUMNS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's size, and its payload if that column exists, from the response with the same digest.

    Adds that response's page id and record id as ``refers_to`` and ``refers_to_record``. If several responses match,
    the one with the largest ids is used. Both columns are null for responses and for unmatched revisits.
    """
    records = keep(records)
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses, revisits = (
        records.filter(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    candidates = responses.selectExpr(
        "payload_digest",
        "page_id AS refers_to",
        "record_id AS refers_to_record",
        *payload_columns,
    )
    originals = keep(
        last_per_key(
            candidates, ["payload_digest"], struct("refers_to", "refers_to_record")
        )
    )
    resolved = skew_aware_join(
        revisits.drop(*payload_columns),
        originals,
        ["payload_digest"],
        spread_by="record_id",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    source: Location, target: Location, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> Location:
    """Rewrite archives, e.g. from several crawls, with deduplicated payloads and new WARC headers.

    Every capture keeps its URL, date, HTTP status and HTTP headers, which are needed to decode a compressed payload.
    Each payload is stored with its earliest capture. Captures get new ids from a hash of their headers, and
    duplicate records are dropped. Raises ``ValueError`` if a revisit has no matching response.
    """
    captures = resolve_revisits(read_archives(source))
    if unresolved := captures.filter("payload IS NULL").first():
        raise ValueError(f"no response holds the payload of {unresolved.record_id}")
    surrogate_key = xxhash64("record_id", "url", "captured_at", "payload_digest")
    keyed_captures = captures.select(
        surrogate_key.alias("page_id"), "url", "captured_at", *_CONTENT_COLUMNS
    )
    return _write_captures(
        deduplicate_by_id(keyed_captures, "page_id", "payload"),
        target,
        min_revisit_bytes,
    )


def _write_captures(
    captures: DataFrame, folder: Location, min_bytes: int, date: datetime | None = None
) -> Location:
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    timestamped = captures.fillna({"captured_at": timestamp})

    with workspace(captures.sparkSession) as materializer:
        records = timestamped.join(
            _find_revisits(timestamped, min_bytes, materializer), "page_id", "left"
        ).select(*_Capture._fields)

        def write_partitions(path: str) -> None:
            uri = Location(folder.spark, path).make().uri
            task_files.for_each_partition(
                records, partial(_ArchiveWriter(uuid.uuid4(), timestamp).write, uri)
            )

        return VersionedOutput(folder).publish(write_partitions)


def _find_revisits(
    captures: DataFrame, min_bytes: int, materializer: Materializer
) -> DataFrame:
    """Return each revisit's ``page_id`` and its ``original``: the earliest capture, with ties broken by largest id."""
    eligible = captures.filter(length("payload") >= min_bytes)
    headers = materializer(
        eligible.select(
            "page_id", "url", "captured_at", unhex(sha1("payload")).alias("digest")
        )
    )
    sort_key = struct("captured_at", bitwise_not("page_id"))
    originals = first_per_key(
        headers, ["digest"], sort_key, captures=count("*")
    ).filter("captures > 1")
    originals = materializer(
        originals.select(
            "digest", struct("page_id", "url", "captured_at").alias("original")
        )
    )
    revisits = skew_aware_join(
        headers.select("page_id", "digest"),
        originals,
        ["digest"],
        spread_by="page_id",
        how="inner",
    )
    return materializer(
        revisits.filter("page_id <> original.page_id").select("page_id", "original")
    )


class _Capture(NamedTuple):
    """A page capture. If ``http_head`` is None, it is written as a 200 OK HTML response."""

    page_id: int
    url: str | None
    captured_at: str
    block_type: str | None
    http_head: bytes | None
    payload: bytes
    original: dict | None


@dataclass(frozen=True)
class _ArchiveWriter:
    """Writer for one set of archives. File names and record ids are stable across task retries."""

    namespace: uuid.UUID
    date: str

    def write(self, folder_uri: str, batches: Iterator[pa.RecordBatch]) -> None:
        """Write the partition's pages to a single archive. An empty partition produces no file."""
        records = (
            self._page_record(_Capture(*row))
            for batch in batches
            for row in iter_rows(batch)
        )
        if first_record := next(records, None):
            filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
            with task_files.create(folder_uri, filename) as archive:
                archive.writelines(
                    chain([self._info_record(filename), first_record], records)
                )

    def _info_record(self, filename: str) -> bytes:
        fields = self._fields("warcinfo", filename) | {
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        return format_record(
            fields, b"software: turnout\r\nformat: WARC File Format 1.1\r\n"
        )

    def _page_record(self, page: _Capture) -> bytes:
        if page.http_head is None:
            page = page._replace(
                block_type=_HTTP_RESPONSE_CONTENT_TYPE,
                http_head=_HTTP_HEADER_TEMPLATE % len(page.payload),
            )
        fields = self._fields(
            "revisit" if page.original else "response", page.page_id
        ) | {
            "WARC-Date": page.captured_at,
            "WARC-Target-URI": _encode_target_uri(page.url),
            "WARC-Payload-Digest": format_digest(hashlib.sha1(page.payload).digest()),
            "Content-Type": page.block_type,
            "Page-ID": page.page_id,
        }
        if not page.original:
            return format_record(fields, page.http_head + page.payload)
        revisit_fields = {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": self._record_id(page.original["page_id"]),
            "WARC-Refers-To-Target-URI": _encode_target_uri(page.original["url"]),
            "WARC-Refers-To-Date": page.original["captured_at"],
        }
        return format_record(fields | revisit_fields, page.http_head)

    def _fields(self, record_type: str, key: object) -> dict[str, str]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(key),
            "WARC-Date": self.date,
        }

    def _record_id(self, key: object) -> str:
        return f"<urn:uuid:{uuid.uuid5(self.namespace, str(key))}>"


def _encode_target_uri(url: str | None) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _read_archive_file(uri: str, payloads: bool) -> Iterator[tuple]:
    with task_files.open_file(uri) as file:
        stream = pa.CompressedInputStream(file, "gzip") if uri.endswith(".gz") else file
        for fields, block in parse_records(io.BufferedReader(stream, 1 << 20)):
            record_type, page_id = fields.get("warc-type"), fields.get("page-id")
            if record_type not in ("response", "revisit"):
                continue
            expected_digest = fields.get("warc-block-digest", "")
            if (
                expected_digest.startswith("sha1:")
                and digest_to_hex(expected_digest) != hashlib.sha1(block).hexdigest()
            ):
                raise ValueError(
                    f"record {fields.get('warc-record-id')} in {uri} does not match its digest"
                )
            payload_digest = (
                digest_to_hex(fields.get("warc-payload-digest", "")) or None
            )
            is_http = fields.get("content-type", "").startswith("application/http")
            header_end = _HEADER_END_PATTERN.search(block).end() if is_http else 0
            http_head, payload = block[:header_end], block[header_end:]
            if record_type == "response":
                payload_digest, size = payload_digest or hashlib.sha1(
                    payload
                ).hexdigest(), len(payload)
            else:
                http_head, payload, size = (
                    http_head.rstrip(b"\r\n") + b"\r\n\r\n" if http_head else None,
                    None,
                    None,
                )
            content = (
                (fields.get("content-type"), http_head, payload)
                if payloads
                else (None,) * len(_CONTENT_COLUMNS)
            )
            metadata = (
                fields.get("warc-target-uri"),
                fields.get("warc-record-id"),
                record_type,
                fields.get("warc-date"),
            )
            yield (
                int(page_id) if page_id else None
            ), *metadata, payload_digest, size, *content
