"""Reference implementations of the jobs in plain DuckDB SQL, used by the tests to cross-check results.

Each statement lives in ``<job>.sql`` next to the job's module and reads the input tables as views. Shared
SQL fragments are defined here and substituted for ``$name`` placeholders.
"""

from pathlib import Path
from string import Template

from turnout.schema import FEATURES, SOURCE_COLUMNS, SOURCE_FIELDS


def _parse_timestamp_sql(column: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"
    return (
        f"(CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000%'"
        f" THEN try_strptime({column}, '%Y-%m-%dT%H:%M:%SZ') END)"
    )


def _hash_bucket_sql(column: str) -> str:
    return f"(('0x' || md5({column}::VARCHAR)[:8])::BIGINT % 100)::INTEGER"


def _render_per_field(
    template: str, separator: str = ", ", numbers_only: bool = False
) -> str:
    fields = (
        field for field in SOURCE_FIELDS if not numbers_only or field.type != "string"
    )
    return separator.join(template.format(**field._asdict()) for field in fields)


_ROW_HASH_SQL = f"md5(concat_ws('|', {', '.join(SOURCE_COLUMNS)}))"
_WAIT_DAYS_SQL = f"({_parse_timestamp_sql('appointment_day')}::DATE - {_parse_timestamp_sql('scheduled_day')}::DATE)"
_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_PARSE_INTEGER_SQL = r"CASE WHEN regexp_full_match({name}, '-?[0-9]+(\.0)?') THEN TRY_CAST(split_part({name}, '.', 1) AS {type}) END"

# Each line of chunk_lines with its unquoted fields, or null if the quoting is malformed.
_CSV_RECORDS_SQL = f"""(
    SELECT *, CASE WHEN regexp_full_match(line_text, '({_CSV_FIELD_PATTERN})(,({_CSV_FIELD_PATTERN}))*') THEN [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)
    ] END AS fields
    FROM chunk_lines
)"""

# The same lines with file status, line status and typed source fields.
_CSV_ROWS_SQL = f"""(
    WITH records AS {_CSV_RECORDS_SQL},
    texts AS (
        SELECT r.*, len(h.fields) AS width,
            CASE WHEN NOT ends_with(r.file_name, '.csv') THEN 'ignored'
                WHEN {_render_per_field("len([n FOR n IN h.fields IF n = '{header}']) = 1", " AND ")} THEN 'read'
                ELSE 'bad_header' END AS file_status,
            {_render_per_field("nullif(r.fields[list_position(h.fields, '{header}')], '') AS {name}")}
        FROM records r LEFT JOIN records h ON h.file_name = r.file_name AND h.line_no = 1
    )
    SELECT * REPLACE ({_render_per_field(_PARSE_INTEGER_SQL + " AS {name}", numbers_only=True)}),
        CASE WHEN file_status <> 'read' OR line_no = 1 THEN NULL
            WHEN line_text = '' THEN 'empty'
            WHEN len(fields) IS DISTINCT FROM width THEN 'malformed'
            WHEN {_render_per_field("({name} IS NOT NULL AND " + _PARSE_INTEGER_SQL + " IS NULL)", " OR ", True)}
                THEN 'bad_number'
            ELSE 'accepted' END AS line_status
    FROM texts
)"""

_SQL_FRAGMENTS = {
    "fields": ", ".join(SOURCE_COLUMNS),
    "features": ", ".join(FEATURES),
    "has_features": " AND ".join(f"{name} IS NOT NULL" for name in FEATURES),
    "changed_fields": _render_per_field(
        "CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    ),
    "row_hash": _ROW_HASH_SQL,
    "scheduled_at": _parse_timestamp_sql("scheduled_day"),
    "appointment_at": _parse_timestamp_sql("appointment_day"),
    "value_at": _parse_timestamp_sql("value"),
    "derived": (
        f"{_ROW_HASH_SQL} AS row_hash,"
        f" (CASE WHEN {_WAIT_DAYS_SQL} < 0 THEN 0 ELSE {_WAIT_DAYS_SQL} END)::INTEGER AS wait_days,"
        " CASE WHEN gender = 'F' THEN 1 ELSE 0 END AS gender_encoded,"
        f" (dayofweek({_parse_timestamp_sql('appointment_day')}) + 1)::INTEGER AS appointment_weekday,"
        " CASE WHEN no_show = 'Yes' THEN 1 ELSE 0 END AS label"
    ),
    "appointment_bucket": _hash_bucket_sql("appointment_id"),
    "patient_bucket": _hash_bucket_sql("patient_id"),
    "labelled": "(SELECT *, raw_prediction[2] AS score, probability[2] AS p FROM predictions WHERE label IN (0, 1))",
    "csv_records": _CSV_RECORDS_SQL,
    "csv_rows": _CSV_ROWS_SQL,
}


def load_statements() -> dict[str, str]:
    """Return the rendered SQL statements, keyed by job name."""
    sql_files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {
        file.stem: Template(file.read_text(encoding="utf-8")).substitute(_SQL_FRAGMENTS)
        for file in sql_files
    }
