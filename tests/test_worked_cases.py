"""Test report jobs on small inputs against hand-calculated results."""

from datetime import date
from math import exp

import pytest

from tests.made_up import (
    booking,
    make_history_row,
    make_file_lines,
    prediction,
    write_tables,
)
from turnout.catalog import jobs
from turnout.schema import FEATURES
from turnout.sources.outputs import VersionedOutput

# A model with log odds equal to (age - 40) / 10.
AGE_ONLY_COEFFICIENTS = [
    {"term": "intercept", "coefficient": -4.0, "train_std": 1.0},
    *(
        {"term": name, "coefficient": float(name == "age"), "train_std": 10.0}
        for name in FEATURES
    ),
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns rows sorted by the first three columns."""

    def run_job(
        name: str, *columns: str, out_dir: str | None = None, **tables
    ) -> list[tuple]:
        options = {"out_dir": out_dir} if out_dir else {}
        result = jobs()[name](
            spark, write_tables(tmp_path, **tables), **options
        ).select(*columns or ["*"])
        return [tuple(row) for row in result.orderBy(result.columns[:3]).collect()]

    return run_job


def make_exports(*snapshots: dict[int, dict]) -> list[dict]:
    """Build rows for exports 10, 20, ... from mappings of appointment ID to overrides of the default booking."""
    return [
        booking(
            100 * index + appointment_id,
            export_no=10 * index,
            appointment_id=appointment_id,
            **overrides,
        )
        for index, snapshot in enumerate(snapshots, start=1)
        for appointment_id, overrides in snapshot.items()
    ]


def march_timestamp(day: int, hour: int = 0) -> str:
    return f"2024-03-{day:02}T{hour:02}:00:00Z"


def approx_rows(rows: list[tuple]) -> list:
    return [pytest.approx(row) for row in rows]


def test_diff_exports_detects_inserts_updates_and_deletes(run):
    first = {1: {}, 2: {}, 3: {}, 5: {"gender": None}}
    second = {
        1: {"file_name": "moved.csv"},
        2: {"no_show": "no", "age": None},
        4: {},
        5: {"gender": None},
    }
    later_duplicate = booking(299, export_no=20, appointment_id=1, age=1)
    assert run(
        "diff_exports", export_rows=[*make_exports(first, second), later_duplicate]
    ) == [
        (20, 2, "updated", "age,no_show"),
        (20, 3, "deleted", None),
        (20, 4, "inserted", None),
    ]


def test_version_spans_close_on_update_or_delete(run):
    rows = make_exports(
        {1: {}, 2: {}}, {1: {}}, {1: {"sms_received": 1}, 2: {}}, {1: {}, 2: {}}
    )
    columns = (
        "appointment_id",
        "version_no",
        "valid_from",
        "valid_to",
        "line_id",
        "sms_received",
    )
    assert run("appointment_version_spans", *columns, export_rows=rows) == [
        (1, 1, 10, 30, 101, 0),
        (1, 2, 30, 40, 301, 1),
        (1, 3, 40, None, 401, 0),
        (2, 1, 10, 20, 102, 0),
        (2, 2, 30, None, 302, 0),
    ]


def test_detects_rows_that_reappear_in_later_export(run):
    rows = make_exports({1: {}, 2: {}}, {1: {}, 2: {}}, {2: {}}, {1: {}, 2: {}, 3: {}})
    rows.append(booking(400, export_no=40, appointment_id=1))
    columns = ("export_no", "last_seen_export", "row_count", "first_line_id")
    assert run("returning_rows", *columns, export_rows=rows) == [(40, 20, 2, 400)]


def test_compaction_keeps_latest_entry_per_appointment(run):
    versions = [
        make_history_row(1, row_hash="a"),
        make_history_row(2, appointment_id=1, row_hash="a"),
        make_history_row(3, appointment_id=1, label=1),
    ]
    history = [
        *versions,
        make_history_row(4, appointment_id=None),
        make_history_row(5, appointment_id=None),
    ]
    columns = ("entry_id", "entry_count", "version_count", "label_changed")
    assert run("compact_history", *columns, cleaned_history=history) == [
        (3, 3, 2, True),
        (4, 1, 1, False),
        (5, 1, 1, False),
    ]


def test_prior_visits_count_only_outcomes_known_before_booking(run):
    visits = [(1, 2, "Yes"), (2, 5, "No"), (3, 6, None), (9, 12, "Yes"), (20, 5, "yes")]
    rows = [
        booking(
            n,
            scheduled_day=march_timestamp(booking_day, 9),
            appointment_day=march_timestamp(visit_day),
            no_show=outcome,
        )
        for n, (booking_day, visit_day, outcome) in enumerate(visits, start=1)
    ]
    rows += [booking(6, patient_id=8), booking(7, patient_id=None)]
    rows.append(booking(8, appointment_id=1, appointment_day=march_timestamp(1)))
    assert run("patient_prior_visits", appointments=rows) == [
        (1, 0, 0, None),
        (2, 0, 0, None),
        (3, 1, 1, 1),
        (4, 2, 1, 4),
        (5, 1, 1, 3),
        (6, 0, 0, None),
    ]


def test_frequent_absentees_reports_no_show_counts_and_streaks(run):
    outcomes_by_patient = {
        9: ["Yes", "No", "Yes", None, "Yes"],
        8: ["Yes", "No", "Yes"],
        7: ["No", "Yes", "Yes"],
        6: ["No"],
    }
    rows = [
        booking(
            10 * patient_id - day,
            patient_id=patient_id,
            appointment_day=march_timestamp(day),
            no_show=outcome,
        )
        for patient_id, outcomes in outcomes_by_patient.items()
        for day, outcome in enumerate(outcomes, start=1)
    ]
    assert run("frequent_absentees", appointments=rows) == [
        (7, 2, 3, 2, 2),
        (8, 3, 3, 2, 1),
        (9, 1, 4, 3, 2),
    ]


def test_gains_by_decile_handles_tied_scores_and_no_positives(run):
    cases = [(1, 0.75), (0, 0.5), (1, 0.5), (0, 0.25), (None, 1.0)]
    rows = [
        *(prediction(n, "gbt", *case) for n, case in enumerate(cases)),
        prediction(1, "random_forest", 0, 0.5),
    ]
    assert run("gains_by_decile", predictions=rows) == [
        ("gbt", 1, 1, 1, 0.25, 0.5, 2.0),
        ("gbt", 3, 1, 0, 0.0, 0.5, 0.0),
        ("gbt", 6, 1, 1, 0.0, 1.0, 2.0),
        ("gbt", 8, 1, 0, -0.25, 1.0, 0.0),
        ("random_forest", 1, 1, 0, 0.0, None, None),
    ]


def test_call_list_selects_top_decile_per_day_rounded_up(run):
    rows = [
        booking(n, age=age, no_show=None)
        for n, age in enumerate([40] * 8 + [50, 50, 60])
    ]
    rows += [booking(20, age=90), booking(21, appointment_id=20, age=90, no_show=None)]
    rows += [
        booking(30, appointment_day=march_timestamp(9), no_show=None),
        booking(31, age=99, diabetes=None, no_show=None),
    ]
    assert run(
        "reminder_call_list", appointments=rows, saved_weights=AGE_ONLY_COEFFICIENTS
    ) == [
        (8, date(2024, 3, 8), 2, 7, pytest.approx(1 / (1 + exp(-1)))),
        (10, date(2024, 3, 8), 1, 7, pytest.approx(1 / (1 + exp(-2)))),
        (30, date(2024, 3, 9), 1, 7, 0.5),
    ]


def test_feature_drift_compares_against_all_prior_batches(run):
    batch_wait_days = [(1, 0), (1, 2), (4, 2), (4, None), (5, 6)]
    history = [
        make_history_row(n, batch_no=batch_no, wait_days=wait_days)
        for n, (batch_no, wait_days) in enumerate(batch_wait_days)
    ]
    drift = run("feature_drift_by_batch", cleaned_history=history)

    assert [row for row in drift if row[-1]] == approx_rows(
        [(4, "wait_days", 2, 1, 0.5), (5, "wait_days", 6, 4 / 3, 1)]
    )
    assert len(drift) == 2 * len(FEATURES)


def test_metrics_by_patient_group(run):
    history = [
        make_history_row(1, age=49),
        make_history_row(2),
        make_history_row(3, scholarship=None),
        make_history_row(4, age=50, scholarship=None),
    ]
    cases = [(1, 0.75), (0, 0.75), (0, 0.25), (0, 0.9), (1, 0.1)]
    rows = [prediction(n, "gbt", *case) for n, case in enumerate(cases, start=1)]
    assert run(
        "metrics_by_patient_group", predictions=rows, cleaned_history=history
    ) == approx_rows(
        [
            ("gbt", "age_decade", 40, 3, 1, 2 / 3, 1, 0.75),
            ("gbt", "age_decade", 50, 1, 0, 1, None, None),
            ("gbt", "gender_encoded", 0, 4, 1, 0.75, 1, 0.5),
            ("gbt", "scholarship", 0, 2, 1, 1, 1, 0.5),
            ("gbt", "sms_received", 0, 4, 1, 0.75, 1, 0.5),
        ]
    )


def test_schema_inference_flags_type_mismatches(run):
    # The malformed lines are synthetic test data.
    lines = [
        *make_file_lines(
            "a.csv", "n,t", f"-1,{march_timestamp(1)}", '"2",', "x,y,z", '"x,y'
        ),
        *make_file_lines("b.csv", "n,t", "1,2024-02-30T00:00:00Z", "2.5,"),
        *make_file_lines("c.csv", "n,e", "7,"),
        *make_file_lines("d.CSV", "n", "x"),
    ]
    assert run("infer_chunk_schemas", chunk_lines=lines) == [
        ("a.csv", 1, "n", 2, "integer", False),
        ("a.csv", 2, "t", 1, "timestamp", True),
        ("b.csv", 1, "n", 2, "decimal", True),
        ("b.csv", 2, "t", 1, "string", False),
        ("c.csv", 1, "n", 1, "integer", False),
        ("c.csv", 2, "e", 0, "empty", False),
    ]


def test_late_bookings_use_watermark_from_prior_files(run):
    times_by_file = {
        "B.csv": [march_timestamp(5), march_timestamp(1)],
        "a.csv": ["soon"],
        "c.csv": [
            march_timestamp(5),
            march_timestamp(4, 23),
            march_timestamp(4),
            march_timestamp(9),
        ],
    }
    file_time_pairs = [
        (name, time) for name, times in times_by_file.items() for time in times
    ]
    rows = [
        booking(n, file_name=name, scheduled_day=time)
        for n, (name, time) in enumerate(file_time_pairs)
    ]
    assert run("late_bookings_by_file", appointments=rows) == [
        ("B.csv", 2, None, 0, None),
        ("a.csv", 0, march_timestamp(5), 0, None),
        ("c.csv", 4, march_timestamp(5), 2, 86_400),
    ]


def test_matches_scores_to_first_subsequent_outcome(run, root):
    no_outcome = {"no_show": None}
    rows = make_exports(
        {
            1: no_outcome | {"age": 50},
            2: {"no_show": "Yes"},
            3: no_outcome | {"age": None},
            4: {},
        },
        {2: no_outcome, 3: no_outcome | {"age": 30}},
        {1: {"no_show": "Yes", "age": None}, 2: {"no_show": "yes"}, 3: {}},
        {1: {}},
    )
    assert run(
        "match_scores_to_outcomes",
        out_dir=root.path,
        export_rows=rows,
        saved_weights=AGE_ONLY_COEFFICIENTS,
    ) == approx_rows(
        [
            (1, 10, 1 / (1 + exp(-1)), 1, 30, 1),
            (2, 20, 0.5, 0, None, None),
            (3, 20, 1 / (1 + exp(1)), 0, 30, 0),
        ]
    )
    assert VersionedOutput(root / "reports" / "pending").read().collect() == [(3, 1)]
    metrics = VersionedOutput(root / "reports" / "metrics").read()
    assert metrics.select("auc_roc", "accuracy", "tp", "tn").collect() == [(1, 1, 1, 1)]


def test_attributes_tree_score_changes_to_split_features(run):
    nodes = [
        (1, 1, "age", 0.25),
        (1, 2, None, 0.0),
        (1, 3, "wait_days", 0.5),
        (1, 6, None, 0.375),
        (2, 1, None, 0.75),
    ]
    trees = [
        dict(zip(("tree_no", "node_no", "feature", "node_value"), node))
        | {
            "model_name": name,
            "tree_weight": 3.0 if node[0] == 1 else 1.0,
            "threshold": 30.0,
            "row_count": 1,
        }
        for name in ("gbt", "random_forest")
        for node in nodes
    ]
    columns = (
        "model_name",
        "base_score",
        "age_effect",
        "wait_days_effect",
        "diabetes_effect",
        "score",
    )
    history = [make_history_row(1), make_history_row(2, wait_days=None)]
    assert run(
        "explain_tree_scores", *columns, saved_trees=trees, cleaned_history=history
    ) == [
        ("gbt", 1.5, 0.75, -0.375, 0, 1.875),
        ("random_forest", 0.375, 0.1875, -0.09375, 0, 0.46875),
    ]


def test_preview_returns_latest_batch_and_writes_schema_report(run, root):
    history = [make_history_row(n, batch_no=1 + (n > 2)) for n in range(10, 0, -1)]
    preview = run(
        "preview_latest_batch", "entry_id", out_dir=root.path, cleaned_history=history
    )
    assert preview == [(n,) for n in range(3, 8)]
    columns = sorted(VersionedOutput(root / "reports" / "schema").read().collect())
    assert (columns[0], columns[-1]) == (
        (1, "entry_id", "bigint"),
        (15, "label", "int"),
    )
