"""Tests for streaming jobs across micro-batches, restarts and batch replays."""

from datetime import datetime, timedelta
from itertools import count, groupby
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.brute_force import (
    ReferenceLogisticRegression,
    md5_of_fields,
    parse_time,
    load_usable_history,
)
from tests.made_up import booking, make_history_row, prediction
from turnout.models.logistic import LogisticModel
from turnout.sources.records import stream_csv
from turnout.sources.tables import read_table
from turnout.streaming.dedupe import (
    RecentBookingDeduplicator,
    RowHashDeduplicator,
    stream_dedupe_recent_bookings,
    stream_unseen_fingerprints,
)
from turnout.streaming.ingest import CsvIngestStream, IngestStream
from turnout.streaming.job import StreamJob, read_parquet_stream
from turnout.streaming.monitors import (
    DailyAttendanceAggregator,
    ModelMonitor,
    stream_daily_attendance,
)
from turnout.streaming.scoring import (
    BookingScorer,
    ModelRetrainer,
    stream_refresh_model,
)
from turnout.streaming.upsert import LatestVersionUpserter


class StreamFeeder:
    """Feeds rows of one table to a streaming job, writing one file and restarting the query for each delivery."""

    def __init__(self, job: StreamJob, table: str):
        self.job = job
        self.table = table
        self.file_numbers = count()
        self.inbox = (job.root / "inbox").make()
        self.stream = read_parquet_stream(
            self.inbox, made_up.frame(job.root.spark, table, []).schema
        )

    def deliver(self, *rows: dict) -> None:
        pq.write_table(
            made_up.table(self.table, rows),
            Path(self.inbox.path, f"{next(self.file_numbers)}.parquet"),
        )
        self.job.catch_up(self.stream)

    def deliver_and_stop_before_commit(self, *rows: dict) -> None:
        """Fail after the job writes the batch but before Spark commits it, so the batch is replayed on restart."""
        original_handle = self.job.handle

        def handle_then_fail(batch_df, batch_no):
            original_handle(batch_df, batch_no)
            raise RuntimeError("stopped by the test")

        self.job.handle = handle_then_fail
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            self.deliver(*rows)
        self.job.handle = original_handle


def collect_line_ids(df) -> list[int]:
    return sorted(row.line_id for row in df.collect())


def test_ingest_stream_appends_each_batch_once_and_records_all_hashes(spark, root):
    known_hashes_df = made_up.frame(
        spark, "hash_store", [{"row_hash": md5_of_fields(booking(1))}]
    )
    job = IngestStream(root, known_hashes_df)
    feeder = StreamFeeder(job, "appointments")
    feeder.deliver_and_stop_before_commit(booking(2), booking(3, age=None))
    feeder.deliver(booking(1, file_name="b.csv"))

    assert collect_line_ids(job.history.read()) == [2]
    assert job.history.batches.numbers() == [0]
    assert job.hashes.read().count() == 3


def test_replayed_csv_batch_is_ingested_and_quarantined_once(root):
    job = CsvIngestStream(root)
    feeder = StreamFeeder(job, "appointments")
    feeder.stream = stream_csv(feeder.inbox)
    for file_name, deliver in [
        ("a.csv", feeder.deliver_and_stop_before_commit),
        ("b.csv", feeder.deliver),
    ]:
        # The malformed line is synthetic.
        Path(feeder.inbox.path, file_name).write_text(
            f"{made_up.HEADER}\n{made_up.make_csv_line()}\ncut,line"
        )
        deliver()

    for df in (job.history.read(), job.rejected_lines()):
        assert sorted(row.file_name for row in df.collect()) == ["a.csv", "b.csv"]


def test_deduplicator_retains_hashes_from_replayed_batch(root):
    job = RowHashDeduplicator(root)
    feeder = StreamFeeder(job, "export_rows")
    feeder.deliver_and_stop_before_commit(booking(1), booking(2, appointment_id=1))
    feeder.deliver(booking(0, appointment_id=1), booking(3))
    assert collect_line_ids(job.read()) == [1, 3]


def test_booking_state_expires_after_30_days_without_emitting_duplicates(root):
    def make_booking(line_id: int, appointment_id: int, day: int) -> dict:
        scheduled_at = datetime(2024, 1, 1) + timedelta(days=day)
        return booking(
            line_id,
            appointment_id=appointment_id,
            scheduled_day=f"{scheduled_at.isoformat()}Z",
        )

    job = RecentBookingDeduplicator(root)
    feeder = StreamFeeder(job, "appointments")
    feeder.deliver(make_booking(1, 1, day=0), make_booking(2, 2, day=100))
    feeder.deliver_and_stop_before_commit(
        make_booking(3, 1, day=0), make_booking(4, 4, day=71)
    )
    feeder.deliver(
        make_booking(5, 1, day=0),
        make_booking(6, 4, day=71),
        make_booking(7, 7, day=71),
        make_booking(8, 8, day=69),
    )
    assert collect_line_ids(job.read()) == [1, 2, 4, 7]


def test_late_export_does_not_overwrite_newer_version(root):
    job = LatestVersionUpserter(root)
    feeder = StreamFeeder(job, "export_rows")
    feeder.deliver_and_stop_before_commit(
        booking(21, appointment_id=1, export_no=2), booking(22, export_no=2)
    )
    feeder.deliver(
        booking(11, appointment_id=1, export_no=1),
        booking(31, appointment_id=22, export_no=3),
    )
    assert collect_line_ids(job.latest.read()) == [21, 31]


def test_replayed_batch_is_counted_once(root):
    job = DailyAttendanceAggregator(root)
    feeder = StreamFeeder(job, "appointments")
    feeder.deliver_and_stop_before_commit(
        booking(1, no_show="Yes"), booking(2, no_show=None)
    )
    feeder.deliver(booking(3))
    assert job.days.read().drop("appointment_date").collect() == [(3, 1, 1, 1, 0.5)]


def test_monitor_counts_prediction_once_in_each_of_seven_windows(root):
    job = ModelMonitor(root)
    feeder = StreamFeeder(job, "predictions")
    feeder.deliver_and_stop_before_commit(prediction(1, "gbt", 1, 0.9))
    feeder.deliver(prediction(1, "gbt", 1, 0.9), prediction(2, "gbt", 1, 0.1))
    assert job.periods.read().select("row_count", "recall").collect() == [(2, 0.5)] * 7


def test_unscorable_bookings_are_quarantined(spark, root):
    job = BookingScorer(
        root,
        LogisticModel.from_table(
            made_up.frame(spark, "saved_weights", made_up.weights())
        ),
    )
    feeder = StreamFeeder(job, "appointments")
    feeder.deliver_and_stop_before_commit(booking(1), booking(2, age=116))
    feeder.deliver(booking(3, diabetes=None))
    assert (collect_line_ids(job.read()), collect_line_ids(job.unscored.read())) == (
        [1],
        [2, 3],
    )


def test_retrainer_saves_model_after_both_labels_arrive_and_counts_batches_once(root):
    job = ModelRetrainer(root)
    feeder = StreamFeeder(job, "cleaned_history")
    feeder.deliver_and_stop_before_commit(make_history_row(1, appointment_id=1))
    feeder.deliver(make_history_row(2, appointment_id=1, age=20, label=1))

    assert job.models.numbers() == [1]
    assert sorted(job.patterns.read().select("label", "row_count").collect()) == [
        (0, 1),
        (1, 1),
    ]
    assert job.latest_model().coefficients[0] < 0


def test_table_replay_runs_in_multiple_batches_and_rejects_rerun(spark, tiny_dir, root):
    stream_daily_attendance(spark, tiny_dir, root.path)
    assert DailyAttendanceAggregator(root).days.numbers() == [0, 1, 2]
    with pytest.raises(FileExistsError):
        stream_daily_attendance(spark, tiny_dir, root.path)


def test_stream_leaves_session_config_unchanged(spark, root):
    original_conf = spark.conf.getAll
    job = RowHashDeduplicator(root)
    job.catch_up(StreamFeeder(job, "export_rows").stream, state_partitions=3)
    assert spark.conf.getAll == original_conf


def test_each_distinct_export_row_is_emitted_once(spark, awkward_dir):
    rows_by_id = {
        row.line_id: row
        for row in read_table(spark, awkward_dir, "export_rows").collect()
    }
    emitted_rows = stream_unseen_fingerprints(spark, awkward_dir).collect()

    assert sorted(row.row_hash for row in emitted_rows) == sorted(
        set(map(md5_of_fields, rows_by_id.values()))
    )
    for row in emitted_rows:
        assert (row.row_hash, row.export_no) == (
            md5_of_fields(rows_by_id[row.line_id]),
            rows_by_id[row.line_id].export_no,
        )


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_each_booking_within_watermark_is_emitted_once(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = read_table(spark, data_dir, "appointments").orderBy("file_name").collect()
    valid_rows = [
        row
        for row in rows
        if row.appointment_id is not None and parse_time(row.scheduled_day)
    ]
    on_time_keys, max_event_time = set(), datetime.min
    for _, file_rows in groupby(valid_rows, key=lambda row: row.file_name):
        event_times = {
            (row.appointment_id, row.scheduled_day): parse_time(row.scheduled_day)
            for row in file_rows
        }
        on_time_keys |= {
            key
            for key, ts in event_times.items()
            if max_event_time - ts < timedelta(days=30)
        }
        max_event_time = max(max_event_time, *event_times.values())

    emitted_rows = stream_dedupe_recent_bookings(spark, data_dir).collect()
    emitted_keys = {(row.appointment_id, row.scheduled_day) for row in emitted_rows}
    assert len(emitted_keys) == len(emitted_rows)
    assert emitted_keys >= on_time_keys
    assert set(emitted_rows) <= {
        (row.appointment_id, row.scheduled_day, row.line_id) for row in valid_rows
    }


def test_refreshed_model_matches_batch_fit_on_all_training_rows(spark, small_dir):
    history_pdf = load_usable_history(small_dir)
    test_pdf = history_pdf[history_pdf.is_test].sort_values("entry_id")
    scored_pdf = (
        stream_refresh_model(spark, small_dir).toPandas().sort_values("entry_id")
    )

    assert scored_pdf.entry_id.tolist() == test_pdf.entry_id.tolist()
    log_odds = np.log(scored_pdf.probability / (1 - scored_pdf.probability))
    np.testing.assert_allclose(
        log_odds,
        ReferenceLogisticRegression(history_pdf[~history_pdf.is_test]).margins(
            test_pdf
        ),
        atol=0.01,
    )
