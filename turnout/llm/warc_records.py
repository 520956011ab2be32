"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

# WARC-Profile value for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_LEVEL = 3
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member so that readers can seek to it. Fields set to None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block),
        _GZIP_LEVEL,
        _GZIP_WBITS,
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Raises ``ValueError`` if the archive is malformed or truncated.
    """
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        length = fields.get("content-length", "")
        if not length.isdigit() or len(block := stream.read(int(length))) < int(length):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def digest_to_hex(digest: str) -> str:
    """Convert a ``sha1:``-prefixed Base32 or hex digest to plain lowercase hex. Other algorithms keep their prefix."""
    algorithm, _, value = digest.lower().partition(":")
    if algorithm != "sha1":
        return digest.lower()
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value
