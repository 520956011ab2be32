"""Expressions that derive features and a label from a raw appointment."""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, dayofweek, expr, greatest, when

from turnout.functions.times import utc_date
from turnout.schema import (
    ATTENDED,
    CLEANED_COLUMNS,
    FEATURES,
    FEMALE,
    MAX_AGE,
    MIN_AGE,
    MISSED,
)


def has_valid_age() -> Column:
    """Check whether age is non-null and within the valid range. The result is never null."""
    return expr(f"age IS NOT NULL AND age >= {MIN_AGE} AND age <= {MAX_AGE}")


def all_not_null(*columns: str) -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def is_scorable() -> Column:
    """Check whether a cleaned row has a valid age and no null features. The result is never null."""
    return has_valid_age() & all_not_null(*FEATURES)


def outcome() -> Column:
    """Return 1 if the appointment was missed, 0 if it was attended, or null if the outcome is unknown."""
    return when(col("no_show") == MISSED, 1).when(col("no_show") == ATTENDED, 0)


def cleaned_columns() -> list[Column | str]:
    """Derive ``CLEANED_COLUMNS`` from the source fields. Strings are never trimmed or case-folded."""
    appointment_date = utc_date("appointment_day")
    wait_days = datediff(appointment_date, utc_date("scheduled_day"))
    derived = {
        # Multiplying by 0 preserves nulls, unlike a literal 0. A conditional would parse the timestamps twice.
        "wait_days": greatest(wait_days, 0 * wait_days),
        "gender_encoded": col("gender").eqNullSafe(FEMALE).cast("int"),
        "appointment_weekday": dayofweek(appointment_date),
        "label": col("no_show").eqNullSafe(MISSED).cast("int"),
    }
    return [
        derived[name].alias(name) if name in derived else name
        for name in CLEANED_COLUMNS
    ]
