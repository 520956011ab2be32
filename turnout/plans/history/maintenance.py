"""Compaction, upsert and backfill jobs for the history. None of them modifies the input history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from turnout.functions.features import has_valid_age
from turnout.operators.dedupe import first_per_key, last_per_key
from turnout.operators.lookups import with_exists_flag
from turnout.plans.appointments import get_latest_entries
from turnout.plans.ingest.steps import new_rows, prepare_export
from turnout.schema import CLEANED_COLUMNS, FEATURES
from turnout.sources.folders import resolve_output_folder
from turnout.sources.outputs import VersionedOutput
from turnout.sources.state import History
from turnout.sources.tables import read_table


def compact(history: DataFrame) -> DataFrame:
    """Return each appointment's latest entry, with entry and version counts and a flag for label changes.

    Each entry with a null appointment id is treated as a separate appointment.
    """
    latest = last_per_key(
        history.filter(isnotnull("appointment_id")),
        ["appointment_id"],
        "entry_id",
        entry_count=count("*"),
        version_count=count_distinct("row_hash"),
        label_changed=F.min("label") != F.max("label"),
    )
    null_key_defaults = {
        "entry_count": lit(1),
        "version_count": lit(1),
        "label_changed": lit(False),
    }
    return latest.unionByName(
        history.filter(col("appointment_id").isNull()).withColumns(null_key_defaults)
    )


def merge_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert whole rows by ``appointment_id``, which must be unique in each input. No rows are deleted."""
    columns = [
        name
        for name in target.columns
        if name not in ("appointment_id", "merge_action")
    ]
    old = target.select("appointment_id", struct(*columns).alias("old"))
    new = changes.select("appointment_id", struct(*columns).alias("new"))
    action = (
        when(isnull("new"), "kept").when(isnull("old"), "inserted").otherwise("updated")
    )
    merged = old.join(new, "appointment_id", "full").withColumn(
        "row", coalesce("new", "old")
    )
    return merged.select("appointment_id", "row.*", action.alias("merge_action"))


def find_missing_rows(
    export: DataFrame, known_hashes: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the first cleaned row with a known hash for each appointment missing from the history."""
    candidates = export.filter(isnotnull("appointment_id")).filter(has_valid_age())
    known_rows = prepare_export(candidates, known_hashes).filter("is_known")
    flagged_rows = with_exists_flag(
        known_rows,
        history,
        "appointment_id",
        "arrived",
        spread_by="line_id",
        sample=candidates,
    )
    missing_rows = flagged_rows.filter(~col("arrived")).drop("is_known", "arrived")
    return first_per_key(missing_rows, ["appointment_id"], "line_id")


def compact_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest entry of each appointment in ``cleaned_history`` to the ``compacted`` table."""
    table = VersionedOutput(
        resolve_output_folder(spark, out_dir, "compaction") / "compacted"
    )
    return table.replace(compact(read_table(spark, data_dir, "cleaned_history")))


def upsert_current_appointments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and modified ``appointments`` into ``current``, a table with one row per appointment.

    The table is initialised from ``cleaned_history``. Each merge writes a new version, so a failure leaves the
    previous version intact. Rerunning the last merge is a no-op.
    """
    target = VersionedOutput(
        resolve_output_folder(spark, out_dir, "upsert") / "current"
    )
    if not target.numbers():
        history = read_table(spark, data_dir, "cleaned_history")
        target.replace(get_latest_entries(history, *FEATURES, "label", "row_hash"))
    export = read_table(spark, data_dir, "appointments").filter(
        isnotnull("appointment_id")
    )
    prepared = prepare_export(export, read_table(spark, data_dir, "hash_store")).drop(
        "file_name"
    )
    current = target.read()
    changes = new_rows(prepared, per_file=False)
    return (
        current
        if _matches_last_merge(current, changes)
        else target.replace(merge_changes(current, changes))
    )


def backfill_lost_appointments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill ``appointments`` that are recorded in ``hash_store`` but missing from ``cleaned_history``.

    They are appended to the ``history`` folder as the next batch, continuing the entry id sequence. Previous
    backfills in that folder are treated as part of the history.
    """
    table_names = ("appointments", "hash_store", "cleaned_history")
    export, known_hashes, source_history = (
        read_table(spark, data_dir, name) for name in table_names
    )
    backfill_store = History(
        resolve_output_folder(spark, out_dir, "backfill") / "history"
    )
    history = source_history.unionByName(
        backfill_store.read(), allowMissingColumns=True
    )
    last_batch, last_entry = history.agg(F.max("batch_no"), F.max("entry_id")).first()
    batch_no = (last_batch or 0) + 1

    backfill_store.append(
        batch_no,
        find_missing_rows(export, known_hashes, history),
        after_entry=last_entry or 0,
    )
    return backfill_store.batch(batch_no).select(
        "line_id", "row_hash", *CLEANED_COLUMNS
    )


def _matches_last_merge(current: DataFrame, changes: DataFrame) -> bool:
    """Return whether the changes are identical to those that produced the current version."""
    if "merge_action" not in current.columns:
        return False
    columns = [*CLEANED_COLUMNS, "row_hash"]
    combined = (
        current.filter("merge_action <> 'kept'")
        .select(columns)
        .union(changes.select(columns))
    )
    return combined.groupBy(columns).count().filter("count = 1").isEmpty()
