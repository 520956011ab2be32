"""Test column expressions against pure Python reference implementations."""

import csv
import hashlib
from datetime import datetime
from itertools import product

from pyspark.sql.functions import col, count_distinct, when

from tests.brute_force import md5_of_fields, parse_time
from tests.made_up import EDGE_CASE_TEXTS, EDGE_CASE_TIMESTAMPS, booking, frame
from turnout.functions.csv_text import are_integers, split_record, parse_integer
from turnout.functions.features import cleaned_columns, has_valid_age
from turnout.functions.file_names import sanitize_file_name
from turnout.functions.fingerprints import row_hash, safe_hash
from turnout.functions.splits import split_bucket, split_name
from turnout.functions.times import epoch_seconds, format_timestamp, utc_date
from turnout.sources.tables import create_local_dataframe


def evaluate_expression(spark, texts, expression) -> dict:
    """Evaluate an expression over the ``text`` column and return a mapping from each input to its result."""
    return dict(
        create_local_dataframe(spark, [(text,) for text in texts], "text string")
        .select("text", expression)
        .collect()
    )


def test_timestamp_parsing_requires_exact_format_and_valid_datetime(spark):
    parsed = {text: parse_time(text) for text in EDGE_CASE_TIMESTAMPS}
    seconds = {
        text: dt and (dt - datetime(1970, 1, 1)).total_seconds()
        for text, dt in parsed.items()
    }

    assert evaluate_expression(spark, EDGE_CASE_TIMESTAMPS, utc_date("text")) == {
        text: dt and dt.date() for text, dt in parsed.items()
    }
    assert (
        evaluate_expression(spark, EDGE_CASE_TIMESTAMPS, epoch_seconds("text"))
        == seconds
    )


def test_valid_timestamps_round_trip_through_epoch_seconds(spark):
    valid = [text for text in EDGE_CASE_TIMESTAMPS if parse_time(text)]
    assert evaluate_expression(
        spark, valid, format_timestamp(epoch_seconds("text"))
    ) == dict(zip(valid, valid))


def test_age_bounds_are_inclusive_and_null_is_invalid(spark):
    df = frame(
        spark, "appointments", [booking(1, age=age) for age in (-1, 0, 115, 116, None)]
    )
    validity_by_age = dict(df.select("age", has_valid_age()).collect())
    assert validity_by_age == {-1: False, 0: True, 115: True, 116: False, None: False}


def test_cleaning_derives_wait_weekday_gender_and_label(spark):
    rows = [
        booking(
            1,
            scheduled_day="2024-03-09T23:59:59Z",
            appointment_day="2024-03-10T00:00:00Z",
            no_show="Yes",
        ),
        booking(
            2,
            scheduled_day="2024-03-11T08:00:00Z",
            appointment_day="2024-03-09T00:00:00Z",
            gender="M",
        ),
        booking(3, scheduled_day="soon", gender="f", no_show="yes"),
        booking(4, appointment_day=None, gender=None, no_show=None),
    ]
    cleaned_df = frame(spark, "appointments", rows).select(*cleaned_columns())
    derived = cleaned_df.select(
        "wait_days", "appointment_weekday", "gender_encoded", "label"
    ).collect()

    assert derived == [(1, 1, 1, 1), (0, 7, 0, 0), (None, 6, 0, 0), (None, None, 0, 0)]
    assert not {
        "patient_id",
        "neighbourhood",
        "scheduled_day",
        "appointment_day",
    } & set(cleaned_df.columns)


def test_row_hash_matches_hash_store_md5(spark):
    rows = [booking(i, neighbourhood=text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    hashes = frame(spark, "appointments", rows).select(row_hash()).collect()
    assert hashes == [(md5_of_fields(row),) for row in rows]


def test_safe_hash_avoids_row_hash_collisions(spark):
    values = [None, "", "a", "|", "a|", "-1", "1|a", "0|"]
    df = create_local_dataframe(
        spark, product(values, repeat=3), "x string, y string, z string"
    )
    row_hash_count, safe_hash_count = df.agg(
        *(count_distinct(hash_fn(df.columns)) for hash_fn in (row_hash, safe_hash))
    ).first()
    assert row_hash_count < safe_hash_count == len(values) ** 3


def test_train_test_split_depends_only_on_appointment_id(spark):
    ids = [-(2**63), -1, *range(200), 2**63 - 1]
    df = create_local_dataframe(
        spark, [(key,) for key in (*ids, None)], "appointment_id bigint"
    )
    buckets = [
        int(hashlib.md5(str(key).encode()).hexdigest()[:8], 16) % 100 for key in ids
    ]
    expected = [(bucket, "test" if bucket >= 80 else "train") for bucket in buckets]
    assert df.select(split_bucket(), split_name()).collect() == [
        *expected,
        (None, "train"),
    ]


def test_split_record_follows_rfc_4180_for_all_short_lines(spark):
    def quote_field(value: str) -> str:
        return '"' + value.replace('"', '""') + '"'

    def split_strict(line: str) -> list[str] | None:
        values = next(csv.reader([line])) or [""]
        valid_encodings = (
            [quote_field(value)] + [value] * set(value).isdisjoint('",')
            for value in values
        )
        return values if line in map(",".join, product(*valid_encodings)) else None

    lines = [
        "".join(chars) for length in range(7) for chars in product('é,"', repeat=length)
    ]
    assert evaluate_expression(spark, lines, split_record(col("text"))) == {
        line: split_strict(line) for line in lines
    }


def test_integer_parsing_allows_only_point_zero_suffix(spark):
    accepted = {"34": 34, "34.0": 34, "-0": 0, "007": 7, "-2147483648": -(2**31)}
    rejected = dict.fromkeys(
        ["37.5", " 42", "42 ", "+4", "4.00", "4.", ".0", "-", "1e3", "٣", "2147483648"]
    )
    integer_expr = when(are_integers("text"), parse_integer("text", "int"))
    assert (
        evaluate_expression(spark, accepted | rejected, integer_expr)
        == accepted | rejected
    )


def test_sanitized_file_names_stay_distinct_and_keep_their_extension(spark):
    names = [
        "chunk_001.csv",
        "größe.csv",
        "grösse.csv",
        "a b:c.csv",
        "x" * 300 + ".csv",
    ]
    sanitized = evaluate_expression(spark, names, sanitize_file_name(col("text")))

    assert sanitized["chunk_001.csv"] == "chunk_001.csv"
    assert len(set(sanitized.values())) == len(names)
    assert all(
        name.isascii() and name.endswith(".csv") and len(name) < 100
        for name in sanitized.values()
    )
