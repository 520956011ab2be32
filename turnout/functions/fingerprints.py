"""Row fingerprints for change detection."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.schema import SOURCE_COLUMNS


def row_hash(columns: Sequence[str] = SOURCE_COLUMNS) -> Column:
    """Return the hex MD5 of the pipe-delimited values, skipping nulls. This is the format used by hash stores.

    It does not detect changes that shift a null to an adjacent field or a pipe across a field boundary.
    """
    return F.expr(f"md5(concat_ws('|', {', '.join(_cast_to_string(columns))}))")


def safe_hash(columns: Sequence[str] = SOURCE_COLUMNS) -> Column:
    """Return a hex SHA-256 hash that matches between two rows only if all their values are equal.

    Each value is length-prefixed, with a length of -1 for null, so the encoding is unambiguous.
    """
    length_prefixed = (
        f"string(coalesce(octet_length({expr}), -1)), {expr}"
        for expr in _cast_to_string(columns)
    )
    return F.expr(f"sha2(concat_ws('|', {', '.join(length_prefixed)}), 256)")


def _cast_to_string(columns: Sequence[str]) -> list[str]:
    return [f"string(`{name}`)" for name in columns]
