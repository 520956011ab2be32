"""Deduplicate to one row per appointment. Rows with a null appointment id are dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from turnout.operators.dedupe import first_per_key, last_per_key


def get_first_rows(export: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns of each appointment's first row in an export."""
    rows = export.filter(isnotnull("appointment_id")).select(
        "appointment_id", "line_id", *columns
    )
    return first_per_key(rows, ["appointment_id"], "line_id").drop("line_id")


def get_latest_entries(history: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns of each appointment's latest entry in a history."""
    rows = history.filter(isnotnull("appointment_id")).select(
        "appointment_id", "entry_id", *columns
    )
    return last_per_key(rows, ["appointment_id"], "entry_id").drop("entry_id")
