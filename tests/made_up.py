"""Small synthetic test tables. All patients, locations and malformed lines are fictitious."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.brute_force import md5_of_fields
from turnout.schema import (
    FEATURES,
    FLAG_COLUMNS,
    MODEL_NAMES,
    SOURCE_COLUMNS,
    SOURCE_FIELDS,
)

_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_SOURCE_TYPES = {
    field.name: {"int": _INT, "bigint": _LONG, "string": _TEXT}[field.type]
    for field in SOURCE_FIELDS
}
SCHEMAS = {
    "appointments": {"line_id": _LONG, "file_name": _TEXT} | _SOURCE_TYPES,
    "export_rows": {"line_id": _LONG, "export_no": _INT, "file_name": _TEXT}
    | _SOURCE_TYPES,
    "chunk_lines": {"file_name": _TEXT, "line_no": _LONG, "line_text": _TEXT},
    "hash_store": {"row_hash": _TEXT},
    "cleaned_history": {
        "entry_id": _LONG,
        "batch_no": _INT,
        "row_hash": _TEXT,
        "appointment_id": _LONG,
    }
    | dict.fromkeys((*FEATURES, "label"), _INT),
    "predictions": {
        "entry_id": _LONG,
        "model_name": _TEXT,
        "scored_at": pa.timestamp("us"),
        "label": _INT,
    }
    | {
        "prediction": _DOUBLE,
        "probability": pa.list_(_DOUBLE),
        "raw_prediction": pa.list_(_DOUBLE),
    },
    "saved_weights": {"term": _TEXT, "coefficient": _DOUBLE, "train_std": _DOUBLE},
    "saved_trees": {
        "model_name": _TEXT,
        "tree_no": _INT,
        "node_no": _INT,
        "tree_weight": _DOUBLE,
    }
    | {
        "feature": _TEXT,
        "threshold": _DOUBLE,
        "node_value": _DOUBLE,
        "gain": _DOUBLE,
        "row_count": _LONG,
    },
}
HEADER = ",".join(field.header for field in SOURCE_FIELDS)

EDGE_CASE_TIMESTAMPS = [
    *(
        "0001-01-01T00:00:00Z",
        "1582-10-10T12:00:00Z",
        "1969-12-31T23:59:59Z",
        "9999-12-31T23:59:59Z",
    ),
    *(
        "2024-02-29T23:59:59Z",
        "2024-03-10T02:30:00Z",
        "2024-11-03T01:30:00Z",
        "0000-01-01T00:00:00Z",
    ),
    *(
        "2023-02-29T00:00:00Z",
        "2024-04-31T00:00:00Z",
        "2024-13-01T00:00:00Z",
        "2024-00-10T00:00:00Z",
    ),
    *(
        "2024-03-05T24:00:00Z",
        "2024-03-05T10:60:00Z",
        "2024-03-05T10:00:60Z",
        "2024-03-05T10:00:00Z\n",
    ),
    *(
        " 2024-03-05T10:00:00Z",
        "2024-03-05t10:00:00z",
        "2024-03-05T10:00:00",
        "2024-3-5T10:00:00.0Z",
    ),
    *(
        "2024-3-5  T10:00:00Z",
        "+024-03-05T10:00:00Z",
        "12024-3-05T10:00:00Z",
        "2024-03-05 10:00:00Z",
    ),
    *("２０２４-03-05T10:00:00Z", "2024-03-05", "", None),
]
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "\ttab\t",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "a|b",
        "a|0",
        "back\\slash\\",
        '\\"',
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "return\ronly",
        "\n",
        "#note",
        "null",
        "\\N",
        "x" * 6_000,
    ),
    *("ÉLM ROW", "E\u0301LM ROW", "élm row", "\u00a0elm row", "\ufeffmark", "🏥", None),
]


def table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def frame(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def booking(line_id: int, **changes) -> dict:
    """Build a valid raw appointment row. ``appointment_id`` defaults to ``line_id``."""
    return {
        "line_id": line_id,
        "export_no": 1,
        "file_name": "a.csv",
        "patient_id": 7,
        "appointment_id": line_id,
        "gender": "F",
        "scheduled_day": "2024-03-05T09:41:07Z",
        "appointment_day": "2024-03-08T00:00:00Z",
        "age": 40,
        "neighbourhood": "ELM ROW",
        **dict.fromkeys(FLAG_COLUMNS, 0),
        "no_show": "No",
    } | changes


def make_history_row(entry_id: int, **changes) -> dict:
    """Build a fully populated history row. ``appointment_id`` defaults to ``entry_id``."""
    identifiers = {
        "entry_id": entry_id,
        "batch_no": 1,
        "row_hash": f"{entry_id:032x}",
        "appointment_id": entry_id,
    }
    return (
        identifiers
        | dict.fromkeys((*FEATURES, "label"), 0)
        | {"age": 40, "appointment_weekday": 2}
        | changes
    )


def prediction(
    entry_id: int, model_name: str, label: int | None, score: float, **changes
) -> dict:
    """Build a prediction row whose raw score is its probability minus 0.5."""
    return {
        "entry_id": entry_id,
        "model_name": model_name,
        "scored_at": datetime(2024, 3, 5),
        "label": label,
        "prediction": float(score > 0.5),
        "probability": [1 - score, score],
        "raw_prediction": [0.5 - score, score - 0.5],
    } | changes


def make_file_lines(file_name: str, *texts: str) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, start=1)
    ]


def make_csv_line(**overrides: str) -> str:
    """Build a CSV line from valid defaults, writing overrides verbatim without quoting or escaping."""
    row = booking(1) | overrides
    return ",".join(str(row[name]) for name in SOURCE_COLUMNS)


def weights() -> list[dict]:
    """Generate logistic regression weights in which one feature has zero standard deviation."""
    rng = random.Random(1)
    terms = [
        (name, rng.uniform(-1, 1), rng.uniform(1, 30) * (name != "diabetes"))
        for name in FEATURES
    ]
    return [
        dict(zip(SCHEMAS["saved_weights"], term))
        for term in [("intercept", -0.2, 1.0), *terms]
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all tables with nulls, ties, extreme values and skewed keys covering a third of the rows."""
    rng = random.Random(seed)
    appointments = _generate_raw_rows(rng, 900)
    hashes = [md5_of_fields(row) for row in rng.choices(appointments, k=300)]
    tables = {
        "appointments": appointments,
        "export_rows": _generate_exports(rng),
        "chunk_lines": _generate_upload(rng),
        "hash_store": [
            {"row_hash": text}
            for text in (*hashes[5:], *map(str.upper, hashes[:5]), "", "no hash")
        ],
        "cleaned_history": _generate_history(rng, 600),
        "predictions": _generate_predictions(rng, 300),
        "saved_weights": weights(),
        "saved_trees": _generate_trees(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _sample_with_edge_cases(rng: random.Random, default, *edge_cases):
    return default if rng.random() < 0.85 else rng.choice(edge_cases)


def _generate_raw_rows(rng: random.Random, count: int) -> list[dict]:
    def generate_timestamp() -> str:
        valid_timestamp = (
            f"2024-03-{rng.randint(8, 12):02}T{rng.choice([0, 2, 23]):02}:30:00Z"
        )
        return _sample_with_edge_cases(rng, valid_timestamp, *EDGE_CASE_TIMESTAMPS)

    rows = []
    for i in range(count):
        fields = {
            "patient_id": rng.choice(
                [
                    7,
                    7,
                    rng.randint(1, 40),
                    _sample_with_edge_cases(rng, i, None, -(2**63)),
                ]
            ),
            "appointment_id": _sample_with_edge_cases(
                rng, rng.randint(1, count // 2), None, 2**63 - 1, -5
            ),
            "gender": _sample_with_edge_cases(
                rng, rng.choice("FM"), "f", "F ", "", None
            ),
            "scheduled_day": generate_timestamp(),
            "appointment_day": generate_timestamp(),
            "age": _sample_with_edge_cases(
                rng, rng.choice([0, 40, 115]), -1, 116, None, -(2**31)
            ),
            "neighbourhood": rng.choice(["ELM ROW", rng.choice(EDGE_CASE_TEXTS)]),
            rng.choice(FLAG_COLUMNS): _sample_with_edge_cases(
                rng, rng.randint(0, 1), None, 4
            ),
            "no_show": _sample_with_edge_cases(
                rng, rng.choice(["Yes", "No", None]), "yes", "Yes ", ""
            ),
        }
        # Duplicates of one row. Some have the null in a different flag column, which yields the same hash.
        duplicate = {
            "appointment_id": 3,
            "no_show": "Yes",
            _sample_with_edge_cases(rng, "diabetes", *FLAG_COLUMNS): None,
        }
        name = rng.choice(
            [
                "a.csv",
                "a.csv",
                "B.csv",
                "_c.csv",
                "d e%20:[*].csv",
                "größe.csv",
                "",
                "f" * 300,
            ]
        )
        rows.append(
            booking(
                i * 10**15 - 10**17, file_name=name, **(fields if i % 3 else duplicate)
            )
        )
    return rows


def _generate_exports(rng: random.Random) -> list[dict]:
    base_rows, rows = _generate_raw_rows(rng, 150), []
    for export_no in (-2, 0, 3, 9, 10):
        for row in base_rows:
            if rng.random() < 0.8:
                change = _sample_with_edge_cases(
                    rng, {}, {"no_show": "Yes"}, {"gender": None, "age": 41}
                )
                rows.append(
                    row
                    | change
                    | {"export_no": export_no, "line_id": len(rows) - 1000 * export_no}
                )
    return [*rows, booking(10**6, export_no=5, appointment_id=None)]


def _generate_upload(rng: random.Random) -> list[dict]:
    numbers = [
        "34.0",
        "37.5",
        " 42",
        "+4",
        "-0",
        "007",
        "4.00",
        ".0",
        "-",
        "1e3",
        '"12"',
        '""',
        "",
        "٣",
    ]
    numbers += [
        "2147483647",
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "0" * 30 + "1",
    ]
    texts = [
        '"a,b"',
        '"say ""hi"""',
        '""""',
        'stray"quote',
        '"open',
        '"a"b',
        ' "a"',
        '""',
        "",
        " é ",
        "a,b",
    ]
    texts += ['"' + 'long ""note"", ' * 2_000 + '"', "\u2028"]

    def generate_line() -> str:
        valid_line = make_csv_line(appointment_id=str(rng.randint(1, 30)))
        bad_number = make_csv_line(
            **{rng.choice(["patient_id", "appointment_id", "age"]): rng.choice(numbers)}
        )
        bad_text = make_csv_line(
            **{rng.choice(["neighbourhood", "no_show"]): rng.choice(texts)}
        )
        return _sample_with_edge_cases(
            rng,
            rng.choice([valid_line, bad_number, bad_text]),
            "",
            " ",
            HEADER,
            valid_line[:30],
            "," * 13,
        )

    def generate_lines(count: int) -> list[str]:
        return [generate_line() for _ in range(count)]

    def reverse_fields(text: str) -> str:
        return ",".join(reversed(text.split(",")))

    return [
        *make_file_lines("large.csv", HEADER, *generate_lines(400), ""),
        *make_file_lines(
            "backwards.csv", *map(reverse_fields, [HEADER, *generate_lines(30)])
        ),
        *make_file_lines(
            "_wider ü+%41.csv",
            *(f'"x,",{text},' for text in [HEADER, *generate_lines(30)]),
        ),
        *make_file_lines(
            ".csv",
            HEADER.replace("Age", '"Age"'),
            make_csv_line(age="7.0"),
            make_csv_line(age="8"),
        ),
        *make_file_lines("header_only.csv", HEADER),
        *make_file_lines("twice.csv", HEADER + ",Age", make_csv_line() + ",3"),
        *make_file_lines("lacking.csv", HEADER.replace("Age", "age"), make_csv_line()),
        *make_file_lines("marked.csv", "\ufeff" + HEADER, make_csv_line()),
        *make_file_lines("unclosed.csv", '"' + HEADER, make_csv_line()),
        *make_file_lines("late_header.csv", "", HEADER, make_csv_line()),
        *make_file_lines("one_column.csv", "Age", "", '""', "1.5"),
        *make_file_lines("upper.CSV", HEADER, make_csv_line()),
        *make_file_lines("12", HEADER, make_csv_line()),
    ]


def _generate_history(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for entry_id in range(count):
        fields = {
            "appointment_id": _sample_with_edge_cases(
                rng, rng.randint(1, count // 2), None
            ),
            "age": rng.randint(0, 115),
            "wait_days": _sample_with_edge_cases(rng, rng.randint(0, 20), None, -3),
            "handcap": _sample_with_edge_cases(rng, 0, 1, 2**31 - 1),
            "scholarship": _sample_with_edge_cases(rng, rng.randint(0, 1), None),
            "sms_received": _sample_with_edge_cases(rng, rng.randint(0, 1), None, 2),
            "gender_encoded": rng.randint(0, 1),
            "label": int(rng.random() < 0.3),
        }
        duplicate = {"appointment_id": 4, "row_hash": rng.choice("ab")}
        rows.append(
            make_history_row(
                entry_id,
                batch_no=rng.choice([-1, 2, 7]),
                **(fields if entry_id % 3 else duplicate),
            )
        )
    return [
        *rows,
        make_history_row(count, batch_no=40, wait_days=None),
        make_history_row(count + 1, batch_no=40, wait_days=None),
    ]


def _generate_predictions(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for entry_id in range(0, 3 * count, 3):
        label = _sample_with_edge_cases(rng, int(rng.random() < 0.3), None, 2)
        for name in rng.sample(MODEL_NAMES, _sample_with_edge_cases(rng, 3, 1, 2)):
            score = rng.choice([0.5, rng.random(), rng.randint(0, 10) / 10])
            scored_at = datetime(2024, 2, 29, 23) + timedelta(
                hours=_sample_with_edge_cases(rng, rng.randint(0, 300), 0, 1)
            )
            row = prediction(
                entry_id + entry_id % 2, name, label, score, scored_at=scored_at
            )
            rows.append(
                row
                | (
                    {"raw_prediction": [0.0, -0.0]}
                    if score == 0.5 and entry_id % 2
                    else {}
                )
            )
    hot_key_row = prediction(-1, "gbt", 1, 0.9, scored_at=datetime(2024, 12, 31))
    return [*rows, *rows[:40], *[hot_key_row] * count]


def _generate_trees(rng: random.Random) -> list[dict]:
    def generate_subtree(tree: dict, node_no: int) -> list[dict]:
        node = tree | {
            "node_no": node_no,
            "feature": _sample_with_edge_cases(
                rng, rng.choice(["age", "wait_days", "handcap", "sms_received"]), None
            ),
            "threshold": _sample_with_edge_cases(
                rng, rng.choice([0.0, 0.5, 10.0, 40.0]), None
            ),
            "node_value": rng.uniform(-(tree["model_name"] == "gbt"), 1),
            "gain": _sample_with_edge_cases(rng, rng.random(), None, 0.0),
            "row_count": rng.randint(0, 99),
        }
        children = [
            child
            for child in (2 * node_no, 2 * node_no + 1)
            if child < 32 and rng.random() < 0.8
        ]
        return [
            node,
            *(
                descendant
                for child in children
                for descendant in generate_subtree(tree, child)
            ),
        ]

    trees = [
        {"model_name": name, "tree_no": 5 * i, "tree_weight": rng.uniform(0.1, 2)}
        for name in ("random_forest", "gbt")
        for i in range(8)
    ]
    unreachable = generate_subtree(trees[0], 2**31 - 1)
    return [
        *unreachable,
        *(node for tree in trees for node in generate_subtree(tree, 1)),
    ]
