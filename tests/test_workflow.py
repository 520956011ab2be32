"""Test the workflow stages and the CLI."""

import re
from pathlib import Path

import pytest

from tests.made_up import HEADER, booking, make_csv_line, frame
from turnout.catalog import jobs
from turnout.cli import main
from turnout.plans.workflow import (
    Workflow,
    export_to_best_model,
    score_export_with_best_model,
)
from turnout.schema import MODEL_NAMES
from turnout.sources import chunks
from turnout.sources.outputs import VersionedOutput
from turnout.sources.state import History


@pytest.fixture
def export_file(tmp_path) -> str:
    lines = [
        make_csv_line(appointment_id=key, no_show=outcome)
        for key, outcome in zip("1213", ("No", "", "No", "Yes"))
    ]
    path = tmp_path / "export.csv"
    path.write_text("\n".join([HEADER, *lines]))
    return str(path)


def read_appointment_ids(root) -> list[int]:
    return sorted(
        row.appointment_id for row in History(root / "history").read().collect()
    )


def test_workflow_stops_at_first_failing_stage(spark, empty_dir, root):
    with pytest.raises(ValueError, match="no usable rows"):
        export_to_best_model(spark, empty_dir, root.path)
    assert not (root / "hash_store").exists()
    assert not (root / "models").exists()
    assert not Workflow(root).comparison.numbers()


@pytest.mark.parametrize(
    ("options", "expected"),
    [([], [1, 1, 2, 3]), (["--strict", "--across-files"], [1, 3])],
)
def test_cli_runs_individual_stages(export_file, root, options, expected):
    main(["split", export_file, root.path, "--chunk-rows", "2"])
    main(["ingest", root.path, *options])

    assert read_appointment_ids(root) == expected
    if "--strict" in options:
        assert [
            row.reasons for row in VersionedOutput(root / "quarantine").read().collect()
        ] == [["unknown_outcome"]]


def test_stream_command_ingests_only_new_files(root):
    input_dir = Path((root / "inbox").make().path)
    (input_dir / "notes.txt").write_text("not a chunk")
    for number in "12":
        (input_dir / f"chunk_00{number}.csv").write_text(
            f"{HEADER}\n{make_csv_line(appointment_id=number)}\n"
        )
        main(["stream", str(input_dir), root.path])
    assert read_appointment_ids(root) == [1, 2]


@pytest.mark.parametrize("command", ["stream", "ingest"])
def test_ingests_external_chunks_and_rejects_invalid_lines_without_failing(
    spark, root, command
):
    # The malformed lines are synthetic test data.
    files = {
        "chunk_001.csv": [
            HEADER,
            make_csv_line(patient_id="29872499824296.0"),
            make_csv_line(age="old"),
            '1,"2',
        ],
        "chunk_002.csv": ["Age", "40"],
        "chunk_003.csv": [
            HEADER,
            make_csv_line(appointment_id="2", neighbourhood='"two\nlines"'),
        ],
    }
    input_dir = Path((root / "chunks").make().path)
    for name, lines in files.items():
        (input_dir / name).write_text("\n".join(lines))
    main(
        ["stream", str(input_dir), root.path, "--files-per-batch", "2"]
        if command == "stream"
        else ["ingest", root.path]
    )

    assert read_appointment_ids(root) == [1, 2]
    reasons = (
        spark.read.parquet((root / "rejected_lines").path)
        .orderBy("file_name", "line_no")
        .select("reason")
    )
    assert [row.reason for row in reasons.collect()] == [
        "bad_number",
        "malformed",
        "bad_header",
        "bad_header",
    ]


def test_ingest_rejects_incomplete_split_to_avoid_duplicates(spark, root, monkeypatch):
    export = frame(spark, "appointments", map(booking, range(6)))
    workflow = Workflow(root)
    workflow.split(export, chunk_rows=2)
    workflow.ingest()

    gather_chunks = chunks.gather_chunks
    with monkeypatch.context() as patch, pytest.raises(OSError, match="holds 0 rows"):
        patch.setattr(
            chunks,
            "gather_chunks",
            lambda *args: gather_chunks(*args).filter("chunk_no = 1"),
        )
        workflow.split(export, chunk_rows=2)
    with pytest.raises(OSError, match="did not finish"):
        workflow.ingest()
    workflow.split(export, chunk_rows=2)
    workflow.ingest()

    assert read_appointment_ids(root) == list(range(6))


def test_scoring_returns_no_rows_without_training_data(spark, empty_dir):
    assert score_export_with_best_model(spark, empty_dir).isEmpty()


def test_cli_lists_and_runs_jobs_by_name(spark, tiny_dir, root, capsys):
    main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(jobs())

    main(["job", "confusion_matrices", tiny_dir, "--save", root.path])
    assert spark.read.parquet(root.path).count() == 2 * len(MODEL_NAMES)
    with pytest.raises(SystemExit):
        main(["job", "confusion_matrices", tiny_dir, "--out", root.path])


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^### (\w+)$", job_docs, re.MULTILINE)) == sorted(jobs())
