"""Parse untrusted CSV uploads, given as a table of lines, and validate them against the source schema.

Each line is one RFC 4180 record and line 1 is the header. Columns are matched by header name, so column
order and extra columns are ignored. Values are never trimmed or repaired.
"""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_sort,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from turnout.functions.csv_text import (
    are_integers,
    record_values,
    split_record,
    parse_integer,
)
from turnout.operators.lookups import skew_aware_join
from turnout.operators.sizes import materialize_for_size_estimate
from turnout.schema import SOURCE_COLUMNS, SOURCE_FIELDS
from turnout.sources.folders import Location
from turnout.sources.outputs import VersionedOutput

log = logging.getLogger(__name__)

# Line validation statuses. The first two apply to every line of a file.
IGNORED = "ignored"
BAD_HEADER = "bad_header"
HEADER = "header"
EMPTY = "empty"
MALFORMED = "malformed"
BAD_NUMBER = "bad_number"
ACCEPTED = "accepted"
REJECTED_STATUSES = (BAD_HEADER, MALFORMED, BAD_NUMBER)


def is_csv_file() -> Column:
    return col("file_name").endswith(".csv")


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``column_names`` for each .csv file whose first line is a well-formed record."""
    is_header = is_csv_file() & (col("line_no") == 1) & (col("line_text") != "")
    # Repeat the condition because Spark may evaluate a filter on column_names before the one on line_no.
    column_names = when(is_header, split_record(col("line_text")))
    return (
        lines.filter(is_header)
        .select("file_name", column_names.alias("column_names"))
        .filter(isnotnull("column_names"))
    )


def parse_lines(lines: DataFrame, whole_records: bool = False) -> DataFrame:
    """Return every line with its status (``verdict``) and typed source fields, valid only for accepted lines.

    Empty fields become null. With ``whole_records``, strings may contain line breaks and ``""`` is an empty string.
    """
    numeric_types = {
        field.name: field.type for field in SOURCE_FIELDS if field.type != "string"
    }

    def build_field_sql(name: str) -> str:
        value_sql = f"try_element_at(values, {name}_at)"
        return (
            value_sql
            if whole_records and name not in numeric_types
            else f"nullif({value_sql}, '')"
        )

    with_layout_df = skew_aware_join(
        lines,
        materialize_for_size_estimate(_parse_header_layouts(lines)),
        ["file_name"],
        spread_by="line_no",
    )
    split_df = with_layout_df.withColumn(
        "values", (record_values if whole_records else split_record)(col("line_text"))
    )
    raw_fields_df = split_df.selectExpr(
        "*", *(f"{build_field_sql(name)} AS {name}_text" for name in SOURCE_COLUMNS)
    )

    raw_cols = {name: col(f"{name}_text") for name in SOURCE_COLUMNS}
    typed_df = raw_fields_df.withColumns(
        raw_cols
        | {
            name: parse_integer(raw_cols[name], dtype)
            for name, dtype in numeric_types.items()
        }
    )
    has_overflow = reduce(
        or_, (raw_cols[name].isNotNull() & isnull(name) for name in numeric_types)
    )
    has_bad_number = has_overflow | ~are_integers(
        *(raw_cols[name] for name in numeric_types)
    )
    status = (
        when(~is_csv_file(), IGNORED)
        .when(col("field_count").isNull(), BAD_HEADER)
        .when(col("line_no") == 1, HEADER)
        .when(col("line_text") == "", EMPTY)
        .when(~array_size("values").eqNullSafe(col("field_count")), MALFORMED)
        .when(has_bad_number, BAD_NUMBER)
        .otherwise(ACCEPTED)
    )
    return typed_df.select(
        "file_name", "line_no", "line_text", status.alias("verdict"), *SOURCE_COLUMNS
    )


def with_rejections(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted and rejected lines. Only rejected lines keep their text, in the ``rejection`` column."""
    status = col("verdict")
    rejection = when(
        status != ACCEPTED, struct("line_no", "line_text", status.alias("reason"))
    )
    # Filter with explode to prevent predicate pushdown, which would parse each line twice.
    exploded_rejection = explode(
        when(status.isin(ACCEPTED, *REJECTED_STATUSES), array(rejection))
    )
    return parsed_df.withColumn("rejection", exploded_rejection).drop(
        "verdict", "line_text"
    )


def split_accepted_rejected(materialized_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into accepted rows and rejected lines (file name, line number, text and reason)."""
    is_accepted = isnull("rejection.reason")
    return materialized_df.filter(is_accepted).drop(
        "rejection"
    ), materialized_df.filter(~is_accepted).select("file_name", "rejection.*")


def quarantine(rejected_df: DataFrame, root: Location) -> None:
    """Write the next version of ``rejected_lines`` and log a warning if it is not empty."""
    table = VersionedOutput(root / "rejected_lines")
    if not table.replace(rejected_df).isEmpty():
        log.warning("some lines could not be read; see %s", table.current().path)


def _parse_header_layouts(lines: DataFrame) -> DataFrame:
    """Return the field count and field positions of each file whose header has every source field exactly once."""
    required_headers = sorted(field.header for field in SOURCE_FIELDS)
    matched_headers = array_sort(
        F.filter("column_names", lambda name: name.isin(required_headers))
    )
    position_exprs = (
        f"int(array_position(column_names, '{field.header}')) AS {field.name}_at"
        for field in SOURCE_FIELDS
    )
    valid_headers_df = parse_headers(lines).filter(
        matched_headers == lit(required_headers)
    )
    return valid_headers_df.selectExpr(
        "file_name", "array_size(column_names) AS field_count", *position_exprs
    )
