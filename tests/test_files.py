"""Round-trip tests for CSV chunks and raw text files."""

import csv
from pathlib import Path

import pytest

from tests.made_up import (
    HEADER,
    EDGE_CASE_TEXTS,
    booking,
    make_csv_line,
    make_file_lines,
    frame,
)
from turnout.operators import chunking
from turnout.plans.ingest.uploads import split_csv_export
from turnout.schema import SOURCE_COLUMNS
from turnout.sources.chunks import validate_chunks, read_chunks, write_chunks
from turnout.sources.folders import Location
from turnout.sources.lines import read_lines, write_lines
from turnout.sources.records import parse_csv, scan_csv
from turnout.sources.tables import materialize


def export(spark, row_count: int):
    return frame(
        spark, "appointments", [booking(line_id) for line_id in range(row_count)]
    )


@pytest.mark.parametrize(
    "max_cuts", [chunking.MAX_CUTS, 2], ids=["few chunks", "more chunks than cuts"]
)
def test_chunks_preserve_values_and_row_order(spark, root, monkeypatch, max_cuts):
    monkeypatch.setattr(chunking, "MAX_CUTS", max_cuts)
    rows = [
        booking(i**3, neighbourhood=text, no_show=text)
        for i, text in enumerate(EDGE_CASE_TEXTS, start=-3)
    ]
    rows.append(booking(2**63 - 1, **dict.fromkeys(SOURCE_COLUMNS)))
    write_chunks(frame(spark, "appointments", reversed(rows)), root, chunk_rows=6)

    actual = (
        read_chunks(root)
        .orderBy("line_id")
        .select("file_name", *SOURCE_COLUMNS)
        .collect()
    )
    assert actual == [
        (f"chunk_{i // 6 + 1:03}.csv", *(row[name] for name in SOURCE_COLUMNS))
        for i, row in enumerate(rows)
    ]


def test_chunks_are_readable_by_standard_csv_reader(spark, root):
    texts = [text for text in EDGE_CASE_TEXTS if text is not None]
    write_chunks(
        frame(
            spark,
            "appointments",
            [booking(i, neighbourhood=text) for i, text in enumerate(texts)],
        ),
        root,
    )

    with open(Path(root.path, "chunk_001.csv"), newline="", encoding="utf-8") as file:
        reader = csv.DictReader(file, strict=True)
        assert [row["Neighbourhood"] for row in reader] == texts
    assert ",".join(reader.fieldnames) == HEADER


def test_write_chunks_replaces_only_csv_files(spark, root):
    write_chunks(export(spark, 9), root, chunk_rows=3)
    Path(root.path, "notes.txt").write_text("keep me")
    write_chunks(export(spark, 2), root, chunk_rows=3)

    assert root.names() == ["_replaced", "chunk_001.csv", "notes.txt"]
    assert read_chunks(root).count() == 2
    assert len((root / "_replaced" / "version=1").names()) == 3


def test_driver_file_operations_are_independent_of_chunk_count(
    spark, root, monkeypatch
):
    init_calls, original_init = [], Location.__init__
    monkeypatch.setattr(
        Location, "__init__", lambda *args: init_calls.append(original_init(*args))
    )

    def count_locations_created(chunk_rows: int) -> int:
        init_calls.clear()
        for _ in range(2):
            write_chunks(export(spark, 40), root / str(chunk_rows), chunk_rows)
        return len(init_calls)

    assert count_locations_created(chunk_rows=1) == count_locations_created(
        chunk_rows=20
    )


def test_validation_detects_missing_chunk(spark, root):
    manifest = write_chunks(export(spark, 5), root, chunk_rows=3)
    (root / "chunk_002.csv").move_to(root / "chunk_002.tmp")
    with pytest.raises(OSError, match="chunk_002.csv holds 0 rows instead of 2"):
        validate_chunks(root, manifest)


def test_read_chunks_fails_on_header_mismatch(root):
    swapped_header = HEADER.replace(
        "PatientId,AppointmentID", "AppointmentID,PatientId"
    )
    Path(root.make().path, "chunk_001.csv").write_text(
        f"{swapped_header}\n1,2{',' * 12}\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_chunks(root).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_split_csv_export_preserves_records_across_partitions(
    root, tmp_path, configure, line_end
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    false_record_boundaries = [
        f"x\n{make_csv_line()}\n{HEADER}\n",
        "\n,",
        ',\n",\n',
        "\n\n\r\n",
        'a""\n""b',
    ]
    texts = [*EDGE_CASE_TEXTS, *false_record_boundaries] * 3
    rows = [
        booking(i, gender=text, neighbourhood=text, no_show=texts[i - 1])
        for i, text in enumerate(texts)
    ]
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        file.write(HEADER + line_end)
        csv.writer(file, lineterminator=line_end).writerows(
            [row[name] for name in SOURCE_COLUMNS] for row in rows
        )
    source = Location(root.spark, file.name)
    report_df = split_csv_export(source, root, chunk_rows=40)

    assert scan_csv(source).selectExpr("spark_partition_id()").distinct().count() > 10
    assert report_df.collect() == [(len(rows), 3, len(rows))]
    actual = (
        read_chunks(root / "chunks")
        .orderBy("line_id")
        .select(*SOURCE_COLUMNS)
        .collect()
    )
    assert actual == [
        tuple(None if row[name] == "" else row[name] for name in SOURCE_COLUMNS)
        for row in rows
    ]


def test_parse_csv_matches_read_chunks_on_written_chunks(spark, root):
    rows = [
        booking(i, neighbourhood=text, no_show=text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    write_chunks(frame(spark, "appointments", rows), root, chunk_rows=6)
    parsed_df = (
        parse_csv(scan_csv(root), materialize)
        .filter("verdict <> 'header'")
        .orderBy("file_name", "line_no")
    )
    chunks_df = read_chunks(root).orderBy("line_id")
    assert (
        parsed_df.select(*SOURCE_COLUMNS).collect()
        == chunks_df.select(*SOURCE_COLUMNS).collect()
    )


def test_unmatched_quote_invalidates_only_its_own_line(root):
    # The malformed lines are synthetic test data.
    lines = [
        HEADER,
        '1,"open',
        make_csv_line(),
        make_csv_line(neighbourhood='"two\nlines"'),
        '5" nail',
        make_csv_line(),
    ]
    Path(root.make().path, "a.csv").write_text("\n".join(lines))
    statuses = dict(
        parse_csv(scan_csv(root), materialize).select("line_no", "verdict").collect()
    )
    assert statuses == {
        1: "header",
        2: "malformed",
        3: "accepted",
        4: "accepted",
        6: "malformed",
        7: "accepted",
    }


def test_lines_round_trip_through_files(spark, root):
    texts = [
        text
        for text in EDGE_CASE_TEXTS
        if text is not None and not set(text) & set("\r\n")
    ]
    names = ["a.csv", "_b.csv", "007", "ü +%41:[*].csv", "ö" * 120 + ".csv", ""]
    lines = [
        line
        for name in names
        for line in make_file_lines(name, "\ufefffirst", *texts, "")
    ]
    write_lines(frame(spark, "chunk_lines", lines), root, piece_lines=10)
    assert sorted(read_lines(root).collect()) == sorted(
        tuple(line.values()) for line in lines
    )


def test_line_numbers_are_correct_across_partitions(root, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    texts = [f"line {i}" * (i % 4) for i in range(400)]
    Path(root.make().path, "a +%41.csv").write_bytes("\r\n".join(texts).encode())
    Path(root.path, "stray.tmp").write_text("not wanted")

    expected = [
        ("a +%41.csv", line_no, text) for line_no, text in enumerate(texts, start=1)
    ]
    assert sorted(read_lines(root, ".csv").collect()) == expected
