"""Strict RFC 4180 parsing and serialization of CSV records.

Spark's CSV reader silently repairs malformed quoting and matches columns by position. Uploads need
strict quoting and matching by name, so their lines are parsed here. All regex quantifiers are possessive,
which keeps matching linear and avoids stack overflows on long lines. A line never contains a newline,
so a newline is a safe delimiter between its values.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

_FIELD_PATTERN = r'(?>"((?:[^"]++|"")*+)"|([^",]*+))'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_OPEN_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z'
_CLOSE_QUOTE_PATTERN = rf'\A(?:[^"]++|"")*+"(?:,{_FIELD_PATTERN})*+\r?\z'
_INTEGERS_PATTERN = r"\A(?:-?[0-9]++(?:\.0)?(?:\n|\z))*+\z"


def split_record(line: Column) -> Column:
    """Split a line into unquoted values, or return null if it has an unclosed or stray quote."""
    newline_delimited = substr(
        regexp_replace(concat(lit(","), line), f",{_FIELD_PATTERN}", "\n$1$2"), lit(2)
    )
    unquoted = split(replace(newline_delimited, lit('""'), lit('"')), "\n")
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), unquoted
    )


def record_values(record: Column) -> Column:
    """Split a record like ``split_record``, but allow line breaks. Unquoted empty values become null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).when(field != "", field)

    quoted_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    fields = when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), quoted_fields
    )
    return transform(fields, unquote)


def has_unbalanced_quotes(line: Column) -> Column:
    return line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)


def opens_quote(line: Column) -> Column:
    """Check whether the line starts a multiline record by ending inside a quoted value."""
    return line.rlike(_OPEN_QUOTE_PATTERN)


def closes_quote(line: Column) -> Column:
    """Check whether the line starts inside a quoted value and completes a multiline record."""
    return line.rlike(_CLOSE_QUOTE_PATTERN)


def are_integers(*values: Column | str) -> Column:
    """Check whether every value is null, or digits with an optional minus sign and an optional '.0' suffix."""
    return concat_ws("\n", *values).rlike(_INTEGERS_PATTERN)


def parse_integer(value: Column | str, data_type: str) -> Column:
    """Cast a value that passes ``are_integers`` to ``data_type``, returning null on overflow."""
    return substring_index(value, ".", 1).try_cast(data_type)


def to_csv_record(columns: Iterable[tuple[str, str]]) -> Column:
    """Serialize (name, type) columns as a CSV record. Nulls become empty fields, and empty strings are quoted."""

    def build_field_sql(name: str, data_type: str) -> str:
        if data_type != "string":
            return f"string(`{name}`)"
        has_special = " OR ".join(
            f"contains(`{name}`, chr({ord(char)}))" for char in ',"\r\n'
        )
        return f"""if(`{name}` = '' OR {has_special}, concat('"', replace(`{name}`, '"', '""'), '"'), `{name}`)"""

    return concat_ws(
        ",", *(expr(f"coalesce({build_field_sql(*column)}, '')") for column in columns)
    )
