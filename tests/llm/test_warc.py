"""Test that WARC archives deduplicate payloads and round-trip every page. The pages are synthetic test data."""

import gzip
import re
from datetime import UTC, datetime
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.comparing import assert_same_rows, run_sql
from tests.llm.made_up import collect_sorted_rows, with_conflicting_columns
from turnout.llm import queries
from turnout.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from turnout.sources.tables import create_local_dataframe

PAGES_SCHEMA = "page_id long, url string, html string"
NESTED_WARC_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0" * 40


def read_decompressed_bytes(archive_dir) -> bytes:
    return b"".join(
        gzip.decompress(path.read_bytes())
        for path in Path(archive_dir.path).glob("*.warc.gz")
    )


def make_external_record(
    record_type: str,
    record_number: int,
    payload: bytes,
    http_headers: bytes = b"HTTP/1.1 200 OK\r\n\r\n",
) -> bytes:
    block = http_headers + payload * (record_type == "response")
    warc_headers = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:x:{record_number}>\r\n"
        f"WARC-Date: 2020-01-0{record_number}T00:00:00Z\r\n"
        f"WARC-Target-URI: http://example.org/{record_number}\r\nWARC-Payload-Digest: sha1:{sha1(payload).hexdigest()}\r\n"
        "Content-Type: application/http;\r\n msgtype=response"
    )
    return (
        f"{warc_headers}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_job_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.archived_pages(spark, small_dir).toArrow(),
        run_sql(queries.ARCHIVED_PAGES_SQL, small_dir),
    )


def test_round_trips_all_payloads_and_deduplicates_large_ones(spark, root, as_if_large):
    htmls = [
        None,
        "",
        "x" * 999,
        "x" * 999,
        "é" * 500,
        "é" * 500,
        "y" * 5_000_000,
        *[NESTED_WARC_PAYLOAD] * 30,
    ]
    pages = create_local_dataframe(
        spark,
        [(n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)],
        PAGES_SCHEMA,
    )
    archives = write_archives(
        pages, root / "a b%41ü", date=datetime(2024, 3, 5, tzinfo=UTC)
    )
    records = resolve_revisits(read_archives(archives))

    refers_to = {4: 5} | dict.fromkeys(range(7, 36), 36)
    assert collect_sorted_rows(
        records,
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    ) == [
        (
            n,
            "revisit" if n in refers_to else "response",
            refers_to.get(n),
            payload,
            len(payload),
            sha1(payload).hexdigest(),
        )
        for n, payload in enumerate((html or "").encode() for html in htmls)
    ]
    archive_bytes = read_decompressed_bytes(archives)
    assert archive_bytes.count(NESTED_WARC_PAYLOAD.encode()) == 1
    assert archive_bytes.count(b"WARC-Refers-To-Date: 2024-03-05T00:00:00Z") == len(
        refers_to
    )
    referenced_ids = {
        match.decode() for match in re.findall(rb"WARC-Refers-To: (\S+)", archive_bytes)
    }
    assert referenced_ids == {
        row.record_id for row in records.filter("page_id IN (5, 36)").collect()
    }


def test_handles_edge_case_ids_urls_and_conflicting_columns(spark, root):
    rows = [
        (None, "u", "a"),
        (1, None, "a"),
        (1, None, "a"),
        (2, "u", "a"),
        (2, "http://é/a b\r\nPage-ID: 9", "b"),
    ]
    archives = write_archives(
        with_conflicting_columns(create_local_dataframe(spark, rows, PAGES_SCHEMA)),
        root,
    )
    expected = [(1, "about:blank", b"a"), (2, "http://é/a%20b%0D%0APage-ID:%209", b"b")]
    assert (
        collect_sorted_rows(read_archives(archives), "page_id", "url", "payload")
        == expected
    )


def test_failed_task_attempt_leaves_no_partial_output(spark, root):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost for the test")

    pages = (
        create_local_dataframe(
            spark, [(n, "u", NESTED_WARC_PAYLOAD) for n in range(6)], PAGES_SCHEMA
        )
        .coalesce(2)
        .mapInArrow(fail_once, PAGES_SCHEMA)
    )
    assert collect_sorted_rows(
        read_archives(write_archives(pages, root)), "page_id"
    ) == [(n,) for n in range(6)]


def test_deduplicates_archives_from_external_tools(root):
    payload = b"\xff<p>" * 300
    input_dir = Path((root / "in").make().path)
    (input_dir / "a.warc").write_bytes(
        make_external_record("request", 1, b"")
        + make_external_record("response", 2, payload)
    )
    later_records = make_external_record("revisit", 3, payload) + make_external_record(
        "response", 4, payload
    )
    (input_dir / "b.warc.gz").write_bytes(gzip.compress(later_records))
    deduplicated = deduplicate_archives(root / "in", root / "out")

    assert read_decompressed_bytes(deduplicated).count(payload) == 1
    expected = [(f"http://example.org/{n}", payload) for n in (2, 3, 4)]
    assert (
        collect_sorted_rows(
            resolve_revisits(read_archives(deduplicated)), "url", "payload"
        )
        == expected
    )


def test_deduplication_preserves_capture_dates_and_http_headers(root):
    payload = b"\x1f\x8b" * 600
    http_headers = {
        1: b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n",
        2: b"HTTP/1.0 404 Not Found\nServer: old\n\n",
        3: b"HTTP/1.1 200 OK\r\nETag: 3\r\n\r\n",
    }
    records = [
        make_external_record("revisit" if n == 3 else "response", n, payload, headers)
        for n, headers in http_headers.items()
    ]
    records.append(
        make_external_record("response", 4, b"A 192.0.2.1", b"").replace(
            b"application/http", b"text/dns"
        )
    )
    Path((root / "in").make().path, "a.warc").write_bytes(b"".join(records * 2))
    deduplicated = deduplicate_archives(root / "in", root / "out")

    assert collect_sorted_rows(
        read_archives(deduplicated),
        "captured_at",
        "record_type",
        "http_head",
        "payload",
    ) == [
        ("2020-01-01T00:00:00Z", "response", http_headers[1], payload),
        (
            "2020-01-02T00:00:00Z",
            "revisit",
            b"HTTP/1.0 404 Not Found\nServer: old\r\n\r\n",
            None,
        ),
        ("2020-01-03T00:00:00Z", "revisit", http_headers[3], None),
        ("2020-01-04T00:00:00Z", "response", b"", b"A 192.0.2.1"),
    ]
    assert (
        read_decompressed_bytes(deduplicated).count(
            b"WARC-Refers-To-Date: 2020-01-01T00:00:00Z"
        )
        == 2
    )


@pytest.mark.parametrize(
    ("damaged", "message"),
    [
        # Synthetic corrupt archives.
        (make_external_record("response", 1, b"payload")[:-8], "cut short"),
        (
            make_external_record("response", 1, b"payload").replace(
                b"Payload-Digest", b"Block-Digest"
            ),
            "match its digest",
        ),
        (make_external_record("revisit", 1, b"payload"), "no response holds"),
    ],
    ids=["cut", "changed", "response missing"],
)
def test_corrupt_archive_raises_error(root, damaged, message):
    Path((root / "in").make().path, "a.warc").write_bytes(damaged)
    with pytest.raises(Exception, match=message):
        deduplicate_archives(root / "in", root / "out")


def test_empty_input_returns_no_records(spark, root):
    assert (
        resolve_revisits(
            read_archives(
                write_archives(create_local_dataframe(spark, [], PAGES_SCHEMA), root)
            )
        ).collect()
        == []
    )
