"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from turnout.sources.tables import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One two\x0bTHREE\x0cfour\r\nfive",
    "É  ß 🏥 中文 \x00\x1c",
    "la " * 300,
]
# Column names used internally by the operators.
CONFLICTING_COLUMNS = (
    "group rest digit keep_id group_size kept count score predicted label row block epoch position n_tokens lot ids"
    " fingerprint component_id spans payload digest folder license n_chars counts _salt _row others a.b"
).split()


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = Random(seed)
    syllables = "ba co di fu ga he ki lo mu na pe ri sa tu vo we".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_docs_df(spark, enumerate(texts))


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
