"""Incremental ingest of full exports: only new or modified rows are appended to the history."""

import logging
from collections.abc import Callable
from contextlib import suppress
from functools import partial
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from turnout.functions.fingerprints import row_hash, safe_hash
from turnout.operators.execution import run_in_parallel
from turnout.operators.lookups import with_exists_flag
from turnout.plans.ingest.steps import (
    build_expected_file_report,
    build_file_report,
    intake,
    mark_known_hashes,
    hash_and_clean,
    new_rows,
    prepare_export,
    prepare_parsed_records,
    write_per_file,
)
from turnout.plans.quality.validation import quarantine_invalid_rows
from turnout.schema import CLEANED_COLUMNS
from turnout.sources.folders import Location, resolve_output_folder
from turnout.sources.outputs import BatchTable, VersionedOutput
from turnout.sources.state import HashStore, History, read_hashes
from turnout.sources.tables import (
    read_table,
    staged,
    staged_by,
    staging_area,
    table_location,
)
from turnout.sources.uploads import quarantine

log = logging.getLogger(__name__)


class Ingest:
    """Incremental ingest for one clinic group, with all state under ``root``. Supports one writer at a time.

    ==================  ==========================================================
    ``history``         cleaned rows, one batch per run
    ``hash_store``      hashes of previously seen raw rows
    ``processed``       copy of each run's cleaned rows, partitioned by file
    ``reports/intake``  raw, new and invalid-age row counts per run and file
    ``reports/files``   the intake counts, plus duplicate and kept row counts
    ``reports/labels``  kept row counts per run and label
    ==================  ==========================================================

    A run writes the intake report first and the hash store last. If it fails before the history write, its rows
    still count as new. If it fails later, the next run backfills its folders and reports without duplicating rows.
    """

    def __init__(
        self,
        root: Location,
        *,
        accumulate: bool = False,
        per_file: bool = True,
        itemize: bool = True,
        inherited_store: Location | None = None,
        fingerprint: Callable[[], Column] = row_hash,
    ):
        """Configure the ingest. All runs under one ``root`` must use the same ``accumulate`` and ``fingerprint``.

        :param accumulate: retain the hashes of all previous runs instead of only the latest
        :param per_file: deduplicate by appointment and file instead of by appointment only
        :param itemize: also write ``processed`` and the reports
        :param inherited_store: a read-only table of ``row_hash`` values used to seed the hash store
        :param fingerprint: the hash function, either ``row_hash`` (used by existing stores) or ``safe_hash``
        """
        self.root = root
        self.history = History(root / "history")
        self.store = HashStore(root / "hash_store", accumulate, inherited_store)
        self.processed = BatchTable(root / "processed")
        self.intakes = VersionedOutput(root / "reports" / "intake")
        self.file_reports = BatchTable(root / "reports" / "files")
        self.label_reports = BatchTable(root / "reports" / "labels")
        self.per_file = per_file
        self.itemize = itemize
        self.fingerprint = fingerprint

    def run(self, export: DataFrame, batch_no: int | None = None) -> DataFrame:
        """Ingest an export and return the rows appended for its batch.

        ``batch_no`` defaults to the next batch number. A given number must always identify the same export;
        rerunning a committed batch is a no-op.
        """
        if batch_no is None:
            batch_no = self.next_batch_no()
        if not self.store.runs.has(batch_no):
            # Stage the export so it is read once and every write in the run sees the same rows.
            with staged(
                prepare_export(export, self.store.read(), self.fingerprint)
            ) as flagged_df:
                self._append(batch_no, flagged_df)
                self._finish(batch_no, flagged_df, flagged_df)
        return self.history.batch(batch_no)

    def run_unless_empty(self, export: DataFrame) -> DataFrame:
        """Like ``run``, but treat an empty export as a failed delivery so it does not clear the hash store."""
        return self._nothing_ingested() if export.isEmpty() else self.run(export)

    def run_parsed(self, parsed_df: DataFrame) -> DataFrame:
        """Like ``run_unless_empty``, for parsed CSV records. Rejected records are written to ``rejected_lines``."""
        batch_no = self.next_batch_no()
        with staging_area(self.root.spark) as materializer:
            flagged_df, rejected_df = prepare_parsed_records(
                parsed_df, self.store.read(), materializer, self.fingerprint
            )
            quarantine(rejected_df, self.root)
            if flagged_df.isEmpty():
                return self._nothing_ingested()
            self._append(batch_no, flagged_df)
            self._finish(batch_no, flagged_df, flagged_df)
        return self.history.batch(batch_no)

    def catch_up(
        self, exports: DataFrame, after_append: Callable[[int], None] | None = None
    ) -> DataFrame:
        """Ingest each uncommitted ``export_no`` in ascending order and return the history.

        The table is scanned once, regardless of the number of exports. ``after_append`` is called with the batch
        number after the history write; if it raises, the batch stays uncommitted.
        """
        pending_df = exports.filter(~col("export_no").isin(self.store.runs.numbers()))
        hashed_df = hash_and_clean(pending_df, self.fingerprint, "export_no")
        reader = self.root.spark.read.schema(hashed_df.drop("export_no").schema)
        with staged_by(hashed_df, "export_no") as folders:
            for batch_no, folder in folders.items():
                batch_df = reader.parquet(folder.path)
                flagged_df = mark_known_hashes(batch_df, self.store.read())
                self._append(batch_no, flagged_df)
                if after_append:
                    after_append(batch_no)
                self._finish(batch_no, batch_df, flagged_df)
        return self.history.read()

    def next_batch_no(self) -> int:
        return max(
            self.intakes.next(), self.history.batches.next(), self.store.runs.next()
        )

    def _nothing_ingested(self) -> DataFrame:
        log.warning("there are no rows to ingest into %s", self.root.path)
        return self.history.read([])

    def _finish(
        self, batch_no: int, batch_df: DataFrame, flagged_df: DataFrame
    ) -> None:
        self.store.record(
            batch_no, batch_df, unknown_rows=flagged_df.filter(~col("is_known"))
        )
        log.info("finished ingest run %d in %s", batch_no, self.root.path)

    def _append(self, batch_no: int, flagged_df: DataFrame) -> None:
        """Perform all of a run's writes that precede the hash store commit."""
        written = self.history.batches.numbers()
        committed = self.store.runs.numbers()
        if any(run_no > batch_no for run_no in written + committed):
            raise ValueError(
                f"run {batch_no} is older than the latest run in {self.root.path}"
            )

        # Runs that failed after their history write have rows that are not in the hash store yet.
        uncommitted = [
            run_no
            for run_no in written
            if max(committed, default=-inf) < run_no < batch_no
        ]
        for run_no in filter(self.intakes.has, uncommitted):
            self._itemize(run_no, self.intakes.read(run_no))
        if uncommitted:
            flagged_df = with_exists_flag(
                flagged_df,
                self.history.read(uncommitted),
                "row_hash",
                "is_written",
                "line_id",
            )
            # Already-written rows are no longer new, but still take precedence over later duplicates.
            deduped_df = new_rows(flagged_df, self.per_file).filter("NOT is_written")
            flagged_df = flagged_df.withColumn(
                "is_known", expr("is_known OR is_written")
            )
        else:
            deduped_df = new_rows(flagged_df, self.per_file)

        intake_counts = (
            self.intakes.replace(intake(flagged_df), batch_no) if self.itemize else None
        )
        self.history.append(batch_no, deduped_df)
        if self.itemize:
            self._itemize(batch_no, intake_counts)

    def _itemize(self, batch_no: int, intake_counts: DataFrame) -> None:
        """Write any missing per-file folders and reports for a batch, using only persisted data."""
        batch_df = self.history.batch(batch_no).drop(BatchTable.key)
        label_counts = batch_df.groupBy("label").agg(count("*").alias("kept_rows"))
        writes = [
            partial(
                self.file_reports.append,
                batch_no,
                build_file_report(intake_counts, batch_df),
            ),
            partial(self.label_reports.append, batch_no, label_counts),
        ]
        if self.history.batches.has(batch_no):
            writes.append(
                partial(
                    self.processed.publish, partial(write_per_file, batch_df), batch_no
                )
            )
        run_in_parallel(self.root.spark, writes)


def incremental_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the standard ingest: append the cleaned ``appointments`` rows whose hash is not in ``hash_store``.

    The input hash store is read-only. Later runs with the same ``out_dir`` use the updated store instead.
    """
    root = resolve_output_folder(spark, out_dir, "ingest")
    ingest = Ingest(root, inherited_store=table_location(spark, data_dir, "hash_store"))
    appended_df = ingest.run(read_table(spark, data_dir, "appointments"))
    return appended_df.select("line_id", "file_name", "row_hash", *CLEANED_COLUMNS)


def ingest_valid_appointments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a strict ingest of ``appointments`` against ``hash_store``, appending only rows valid for training.

    Rows that fail validation are written to ``quarantine``. The remaining new rows are deduplicated, keeping
    the first per appointment.
    """
    root = resolve_output_folder(spark, out_dir, "ingest")
    valid_df, _ = quarantine_invalid_rows(
        read_table(spark, data_dir, "appointments"), root
    )
    ingest = Ingest(
        root,
        per_file=False,
        inherited_store=table_location(spark, data_dir, "hash_store"),
    )
    return ingest.run_unless_empty(valid_df).select(
        "line_id", "file_name", "row_hash", *CLEANED_COLUMNS
    )


def ingest_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ``incremental_ingest``: return its per-file row counts without writing anything."""
    known_hashes = read_hashes(table_location(spark, data_dir, "hash_store"))
    return build_expected_file_report(
        prepare_export(read_table(spark, data_dir, "appointments"), known_hashes)
    )


def replay_export_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the exports in ``export_rows`` in order, diffing each against the previous one; return the history."""
    ingest = Ingest(resolve_output_folder(spark, out_dir, "replay"), itemize=False)
    return _with_export_number(
        ingest.catch_up(read_table(spark, data_dir, "export_rows"))
    )


def replay_with_safe_fingerprints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Like ``replay_export_runs``, with hashes that also detect a null or separator moving between fields."""
    ingest = Ingest(
        resolve_output_folder(spark, out_dir, "replay"),
        itemize=False,
        fingerprint=safe_hash,
    )
    return _with_export_number(
        ingest.catch_up(read_table(spark, data_dir, "export_rows"))
    ).drop("row_hash")


def resume_ingest_after_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery on ``export_rows``, with a cumulative hash store and one row per appointment and run.

    The last run is interrupted between its history write and its hash store commit. A new ``Ingest`` then resumes
    from the persisted state alone. The returned history matches that of an uninterrupted job.
    """
    exports = read_table(spark, data_dir, "export_rows")
    last_export_no = exports.agg(F.max("export_no")).first()[0]
    create_ingest = partial(
        Ingest,
        resolve_output_folder(spark, out_dir, "resume"),
        accumulate=True,
        per_file=False,
        itemize=False,
    )

    def fail_on_last_export(export_no: int) -> None:
        if export_no == last_export_no:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        create_ingest().catch_up(exports, after_append=fail_on_last_export)
    return _with_export_number(create_ingest().catch_up(exports))


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt of the recovery simulation."""


def _with_export_number(history_df: DataFrame) -> DataFrame:
    return history_df.select(
        "line_id", col("batch_no").alias("export_no"), "row_hash", *CLEANED_COLUMNS
    )
