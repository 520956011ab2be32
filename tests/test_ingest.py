"""Tests for consecutive ingest runs, including recovery from failures between writes."""

from pathlib import Path

import pytest

from tests.brute_force import md5_of_fields
from tests.made_up import (
    HEADER,
    booking,
    make_csv_line,
    make_history_row,
    make_file_lines,
    frame,
    write_tables,
)
from turnout.functions.fingerprints import row_hash, safe_hash
from turnout.plans.changes.fingerprints import merge_hash_store, row_fingerprints
from turnout.plans.history.maintenance import (
    backfill_lost_appointments,
    find_missing_rows,
    upsert_current_appointments,
)
from turnout.plans.ingest.runs import Ingest, incremental_ingest
from turnout.plans.ingest.uploads import ingest_csv_folder
from turnout.schema import SOURCE_COLUMNS
from turnout.sources import tables
from turnout.sources.folders import Location
from turnout.sources.outputs import VersionedOutput
from turnout.sources.state import HashStore, History
from turnout.sources.tables import read_table


def run(ingest: Ingest, *rows: dict, batch_no: int | None = None) -> list[int]:
    """Ingest the given rows and return the sorted line IDs that were appended."""
    appended_df = ingest.run(frame(ingest.root.spark, "appointments", rows), batch_no)
    return sorted(row.line_id for row in appended_df.collect())


def test_appends_only_new_and_modified_rows(root):
    ingest = Ingest(root, itemize=False)
    assert run(ingest, booking(1), booking(2)) == [1, 2]
    assert run(ingest, booking(1), booking(2, file_name="moved.csv")) == []
    assert run(ingest, booking(1), booking(2, no_show="Yes"), booking(3)) == [2, 3]

    history_rows = ingest.history.read().orderBy("entry_id").collect()
    assert [row.batch_no for row in history_rows] == [1, 1, 3, 3]
    assert len({row.entry_id for row in history_rows}) == 4


@pytest.mark.parametrize(("accumulate", "appended"), [(False, [1]), (True, [])])
def test_reappearing_row_is_appended_unless_hash_store_accumulates(
    root, accumulate, appended
):
    ingest = Ingest(root, accumulate=accumulate, itemize=False)
    run(ingest, booking(1))
    run(ingest, booking(2))
    assert run(ingest, booking(1), booking(2)) == appended


@pytest.mark.parametrize(
    ("fingerprint", "appended"), [(row_hash, []), (safe_hash, [1])]
)
def test_only_safe_hash_detects_null_position_change(root, fingerprint, appended):
    ingest = Ingest(root, fingerprint=fingerprint, itemize=False)
    run(ingest, booking(1, diabetes=None, alcoholism=1))
    assert run(ingest, booking(1, diabetes=1, alcoholism=None)) == appended


@pytest.mark.parametrize(
    "failing", [(History, "append"), (HashStore, "record")], ids=["history", "store"]
)
def test_restart_after_failure_does_not_lose_or_duplicate_rows(
    root, monkeypatch, failing
):
    def interrupt(*_, **__):
        raise InterruptedError

    run(Ingest(root, itemize=False), booking(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*failing, interrupt)
        run(Ingest(root, itemize=False), booking(1), booking(2))

    restarted = Ingest(root, itemize=False)
    run(restarted, booking(1), booking(2), booking(3))
    assert sorted(row.line_id for row in restarted.history.read().collect()) == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize(
    "output", ["intake", "history", "files", "labels", "processed", "hash_store"]
)
def test_restart_after_failure_completes_outputs_and_reports(root, monkeypatch, output):
    rows = [booking(1), booking(2, no_show="Yes"), booking(3, file_name="b.csv")]
    move_to = Location.move_to

    def fail_before_publish(source: Location, target: Location) -> None:
        if Path(target.path).parent.name == output:
            raise InterruptedError
        move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", fail_before_publish)
        run(Ingest(root), *rows)
    restarted = Ingest(root)
    run(restarted, *rows, booking(4))

    for table in (restarted.history, restarted.processed):
        assert sorted(row.line_id for row in table.read().collect()) == [1, 2, 3, 4]
    assert restarted.file_reports.read().groupBy().sum(
        "new_rows", "duplicate_rows", "kept_rows"
    ).first() == (4, 0, 4)
    assert dict(
        restarted.label_reports.read().groupBy("label").sum("kept_rows").collect()
    ) == {0: 3, 1: 1}


def test_entry_ids_scale_with_row_count_not_partition_count(spark, root, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    ids = [
        row.entry_id
        for row in Ingest(root)
        .run(frame(spark, "appointments", map(booking, range(200))))
        .collect()
    ]
    assert len(set(ids)) == 200 and 0 < min(ids) < max(ids) < 10_000


def test_catch_up_retries_only_interrupted_run(spark, root):
    exports_df = frame(
        spark,
        "export_rows",
        [booking(number, export_no=number) for number in (2, 5, 10)],
    )
    attempts = []

    def fail_once_on_second_export(export_no: int) -> None:
        attempts.append(export_no)
        if attempts == [2, 5]:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        Ingest(root, itemize=False).catch_up(exports_df, fail_once_on_second_export)
    history_df = Ingest(root, itemize=False).catch_up(
        exports_df, fail_once_on_second_export
    )

    assert attempts == [2, 5, 5, 10]
    assert sorted(history_df.select("batch_no", "line_id").collect()) == [
        (2, 2),
        (5, 5),
        (10, 10),
    ]


def test_skips_completed_batch_and_rejects_older_batch(root):
    ingest = Ingest(root, itemize=False)
    run(ingest, booking(1), batch_no=5)
    assert run(ingest, booking(2), batch_no=5) == [1]
    with pytest.raises(ValueError, match="older"):
        run(ingest, booking(2), batch_no=4)


def test_incremental_ingest_writes_partitions_reports_and_updated_hash_store(
    spark, tmp_path, root
):
    known_row = booking(1, file_name="old.csv")
    rows = [
        known_row,
        booking(2, no_show="Yes"),
        booking(3, appointment_id=2),
        booking(4, age=116),
        booking(5),
    ]
    data_dir = write_tables(
        tmp_path, appointments=rows, hash_store=[{"row_hash": md5_of_fields(known_row)}]
    )
    incremental_ingest(spark, data_dir, root.path)

    ingest = Ingest(root)
    assert ingest.processed.part(1).names() == ["_SUCCESS", "file=a.csv"]
    assert sorted(ingest.file_reports.read().drop("batch_no").collect()) == [
        ("a.csv", 4, 4, 1, 1, 2, False),
        ("old.csv", 1, 0, 0, 0, 0, True),
    ]
    assert sorted(ingest.label_reports.read().drop("batch_no").collect()) == [
        (0, 1),
        (1, 1),
    ]
    assert {row.row_hash for row in ingest.store.read().collect()} == set(
        map(md5_of_fields, rows)
    )
    assert incremental_ingest(spark, data_dir, root.path).isEmpty()


def test_missing_hash_store_is_empty_but_corrupt_store_raises(spark, tmp_path):
    data_dir = write_tables(tmp_path, appointments=[booking(1)])
    assert incremental_ingest(spark, data_dir).count() == 1

    # Simulate a corrupt hash store.
    Path(data_dir, "hash_store.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="hash_store.parquet"):
        incremental_ingest(spark, data_dir)


def test_upload_quarantines_bad_lines_and_records_hashes_of_dropped_rows(
    spark, tmp_path, root
):
    # The malformed lines are synthetic.
    csv_lines = [
        HEADER,
        make_csv_line(),
        make_csv_line(age="999"),
        make_csv_line(age="old"),
        "",
        '1,"2',
    ]
    lines = [
        *make_file_lines("a.csv", *csv_lines),
        *make_file_lines("b.csv", "Age"),
        *make_file_lines("c.tmp", "stray"),
    ]
    appended_df = ingest_csv_folder(
        spark, write_tables(tmp_path, chunk_lines=lines), root.path
    )

    assert appended_df.select("file_name", "line_no").collect() == [("a.csv", 2)]
    assert Ingest(root).store.read().count() == 2
    assert sorted(VersionedOutput(root / "rejected_lines").read().collect()) == [
        ("a.csv", 4, csv_lines[3], "bad_number"),
        ("a.csv", 6, csv_lines[5], "malformed"),
        ("b.csv", 1, "Age", "bad_header"),
    ]


def test_upload_is_staged_at_most_twice_and_raw_copies_are_deleted(
    spark, tiny_dir, root, monkeypatch
):
    write_and_read = tables._write_and_read
    staging_dirs = []

    def spy_write_and_read(df, folder):
        if {"line_text", "patient_id", "row_hash"} & set(df.columns):
            staging_dirs.append(folder)
        return write_and_read(df, folder)

    monkeypatch.setattr(tables, "_write_and_read", spy_write_and_read)
    appended_df = ingest_csv_folder(spark, tiny_dir, root.path)

    assert [folder.exists() for folder in staging_dirs] == [False, False]
    assert appended_df.count() > 0


def test_upload_without_csv_files_writes_no_state(spark, tmp_path, root):
    data_dir = write_tables(
        tmp_path, chunk_lines=make_file_lines("a.CSV", HEADER, make_csv_line())
    )
    assert ingest_csv_folder(spark, data_dir, root.path).isEmpty()
    assert Ingest(root).next_batch_no() == 1


def test_upsert_is_idempotent_and_applies_new_data(spark, awkward_dir, tiny_dir, root):
    first_df, second_df = (
        upsert_current_appointments(spark, awkward_dir, root.path) for _ in range(2)
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())
    assert VersionedOutput(root / "current").numbers() == [1, 2]
    assert (
        upsert_current_appointments(spark, tiny_dir, root.path).count()
        > first_df.count()
    )


def test_merge_hash_store_is_idempotent(spark, awkward_dir, root):
    first_df, second_df = (
        merge_hash_store(spark, awkward_dir, root.path) for _ in range(2)
    )
    assert first_df.count() == second_df.count()
    assert second_df.filter("hash_status = 'added'").isEmpty()


def test_backfill_appends_after_existing_history_and_leaves_no_missing_rows(
    spark, tmp_path, root
):
    rows = [booking(1), booking(2)]
    hashes = [{"row_hash": md5_of_fields(row)} for row in rows]
    existing_history = [make_history_row(70, appointment_id=1, batch_no=4)]
    data_dir = write_tables(
        tmp_path, appointments=rows, hash_store=hashes, cleaned_history=existing_history
    )
    backfill_lost_appointments(spark, data_dir, root.path)

    backfilled_df = History(root / "history").read()
    assert backfilled_df.selectExpr(
        "appointment_id", "batch_no", "entry_id > 70"
    ).collect() == [(2, 5, True)]
    history_df = read_table(spark, data_dir, "cleaned_history").unionByName(
        backfilled_df, allowMissingColumns=True
    )
    assert find_missing_rows(
        frame(spark, "appointments", rows),
        frame(spark, "hash_store", hashes),
        history_df,
    ).isEmpty()


def test_repeated_backfill_recovers_only_rows_still_missing(spark, tmp_path, root):
    def run_backfill(max_appointment_id: int) -> list[int]:
        rows = [booking(number) for number in range(1, max_appointment_id + 1)]
        hashes = [{"row_hash": md5_of_fields(row)} for row in rows]
        data_dir = write_tables(
            tmp_path,
            appointments=rows,
            hash_store=hashes,
            cleaned_history=[make_history_row(1)],
        )
        return [
            row.appointment_id
            for row in backfill_lost_appointments(spark, data_dir, root.path).collect()
        ]

    assert [run_backfill(2), run_backfill(3), run_backfill(3)] == [[2], [3], []]
    backfilled_df = History(root / "history").read().orderBy("entry_id")
    assert backfilled_df.select("appointment_id", "batch_no").collect() == [
        (2, 2),
        (3, 3),
    ]


def test_safe_hashes_match_if_and_only_if_fields_are_equal(spark, awkward_dir):
    rows = (
        row_fingerprints(spark, awkward_dir)
        .join(read_table(spark, awkward_dir, "export_rows"), "line_id")
        .collect()
    )
    pairs = {
        (row.safe_hash, tuple(row[name] for name in SOURCE_COLUMNS)) for row in rows
    }

    assert (
        len(pairs)
        == len({digest for digest, _ in pairs})
        == len({fields for _, fields in pairs})
    )
    assert all(row.row_hash == md5_of_fields(row) for row in rows)
