"""Change data capture for appointments and rows across successive full exports.

Each export is first deduplicated by appointment or hash, so each window partition holds at most one
row per export, regardless of how many duplicates an appointment has.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from turnout.functions.fingerprints import row_hash
from turnout.operators.bounded import collect_run_numbers
from turnout.operators.dedupe import first_per_key
from turnout.schema import SOURCE_COLUMNS
from turnout.sources.folders import resolve_output_folder
from turnout.sources.outputs import VersionedOutput
from turnout.sources.tables import create_local_dataframe, read_table


def build_change_feed(exports: DataFrame) -> DataFrame:
    """Return the appointments inserted, updated or deleted by each export, with the changed fields for updates."""
    field_diffs = (
        when(~col(f"now.{c}").eqNullSafe(col(f"before.{c}")), c) for c in SOURCE_COLUMNS
    )
    is_inserted = col("previous_export").isNotNull() & col("before").isNull()
    is_updated = col("now") != col("before")
    is_deleted = col("next_export").isNotNull() & ~col("stays")

    def build_change_event(
        export_col: str, change_type: Column, changed_fields: Column
    ) -> Column:
        return struct(
            col(export_col).alias("export_no"),
            "appointment_id",
            change_type.alias("change_type"),
            changed_fields.alias("changed_fields"),
        )

    upsert_event = build_change_event(
        "export_no",
        when(is_inserted, "inserted").when(is_updated, "updated"),
        when(is_updated, concat_ws(",", *field_diffs)),
    )
    delete_event = build_change_event(
        "next_export", when(is_deleted, "deleted"), lit(None).cast("string")
    )
    return (
        _compare_adjacent_exports(exports)
        .select(inline(array(upsert_event, delete_event)))
        .filter(isnotnull("change_type"))
    )


def build_validity_intervals(exports: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows, one per range of consecutive exports in which an appointment is unchanged.

    ``valid_to`` is exclusive.
    """
    is_new_version = ~col("now").eqNullSafe(col("before"))
    versioned_rows = _compare_adjacent_exports(exports).select(
        "appointment_id",
        count_if(is_new_version)
        .over(_export_window("appointment_id"))
        .cast("int")
        .alias("version_no"),
        col("export_no").alias("valid_from"),
        "next_export",
        "line_id",
        "now.appointment_day",
        "now.sms_received",
        "now.no_show",
    )
    valid_to = max_by("next_export", "valid_from")
    versions = first_per_key(
        versioned_rows,
        ["appointment_id", "version_no"],
        "valid_from",
        valid_to=valid_to,
    )
    return versions.select(
        *(
            "valid_to" if name == "next_export" else name
            for name in versioned_rows.columns
        )
    )


def find_reappearing_hashes(exports: DataFrame) -> DataFrame:
    """Return each ``row_hash`` that reappears in an export after being absent from the previous one."""
    hashes = exports.groupBy("export_no", row_hash().alias("row_hash")).agg(
        count("*").alias("row_count"), F.min("line_id").alias("first_line_id")
    )
    occurrences = hashes.withColumn(
        "last_seen_export", lag("export_no").over(_export_window("row_hash"))
    )
    return (
        _with_adjacent_exports(occurrences, exports)
        .filter(col("last_seen_export") < col("previous_export"))
        .select(
            "export_no", "row_hash", "last_seen_export", "row_count", "first_line_id"
        )
    )


def _compare_adjacent_exports(exports: DataFrame) -> DataFrame:
    """Return one row per export and appointment, with its current (``now``) and previous (``before``) fields.

    ``stays`` flags whether the appointment is also present in the next export.
    """
    rows = exports.filter(isnotnull("appointment_id")).select(
        "export_no", "appointment_id", "line_id", struct(*SOURCE_COLUMNS).alias("now")
    )
    deduplicated = _with_adjacent_exports(
        first_per_key(rows, ["appointment_id", "export_no"], "line_id"), exports
    )
    window = _export_window("appointment_id")
    in_previous_export = lag("export_no").over(window) == col("previous_export")
    return deduplicated.withColumns(
        {
            "before": when(in_previous_export, lag("now").over(window)),
            "stays": lead("export_no").over(window).eqNullSafe(col("next_export")),
        }
    )


def _with_adjacent_exports(df: DataFrame, exports: DataFrame) -> DataFrame:
    """Add ``previous_export`` and ``next_export``, since export numbers may have gaps."""
    export_numbers = collect_run_numbers(exports, "export_no")
    adjacent_exports = create_local_dataframe(
        df.sparkSession,
        zip(export_numbers, [None, *export_numbers], [*export_numbers[1:], None]),
        "export_no int, previous_export int, next_export int",
    )
    return df.join(broadcast(adjacent_exports), "export_no")


def _export_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("export_no")


def diff_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the full exports in ``export_rows`` into a change feed."""
    return build_change_feed(read_table(spark, data_dir, "export_rows"))


def appointment_version_spans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the validity interval of each appointment version in ``export_rows`` to the ``versions`` table."""
    table = VersionedOutput(resolve_output_folder(spark, out_dir, "spans") / "versions")
    return table.replace(
        build_validity_intervals(read_table(spark, data_dir, "export_rows"))
    )


def returning_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in ``export_rows`` that would be reingested as new if the hash store retained only the last run."""
    return find_reappearing_hashes(read_table(spark, data_dir, "export_rows"))
