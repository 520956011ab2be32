"""Read CSV files as numbered records, with support for multiline quoted values.

Spark's multiline reader assigns each file to a single task. This module reads files as splittable text instead and
reassembles the few multiline records afterwards. Only a line with an odd number of quotes can start or end one.
If a line opens a quote that the next such line does not close, it is kept as a separate, malformed record, so an
unmatched quote does not consume the rest of the file.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    explode,
    expr,
    left,
    length,
    lit,
    sequence,
    struct,
    when,
)

from turnout.functions.csv_text import closes_quote, has_unbalanced_quotes, opens_quote
from turnout.operators.running import with_running_aggregates
from turnout.sources.folders import Location
from turnout.sources.lines import number_lines, scan_lines
from turnout.sources.tables import Materializer
from turnout.sources.uploads import parse_lines

# A quote that stays open for more lines than this is treated as unmatched.
MAX_RECORD_LINES = 100_000

# Split on line feeds only, to preserve carriage returns inside values.
_TEXT_OPTIONS = {"lineSep": "\n", "pathGlobFilter": "*.csv"}


def scan_csv(source: Location) -> DataFrame:
    """Read a .csv file, or a folder of them, as raw text for ``parse_csv``."""
    return scan_lines(
        source.spark.read.options(**_TEXT_OPTIONS).format("text").load(source.path),
        ".csv",
    )


def stream_csv(folder: Location, files_per_batch: int | None = None) -> DataFrame:
    """Stream incoming .csv files as raw text, whole files at a time. Apply ``parse_csv`` to each micro-batch."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    text_df = (
        folder.spark.readStream.options(**_TEXT_OPTIONS, **rate_limit_options)
        .format("text")
        .load(folder.path)
    )
    return scan_lines(text_df, ".csv")


def parse_csv(raw_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Assemble records, numbered by their first line, then validate and cast them with ``uploads.parse_lines``."""
    lines = number_lines(raw_df, materializer)
    span_lines_df = materializer(
        _find_multiline_spans(lines, materializer).withColumn(
            "line_no", explode(sequence("first", "line_no"))
        )
    )
    sorted_lines = array_sort(collect_list(struct("line_no", "line_text")))
    multiline_records = lines.join(span_lines_df, ["file_name", "line_no"]).groupBy(
        "file_name", col("first")
    )
    multiline_records = multiline_records.agg(
        array_join(sorted_lines["line_text"], "\n").alias("line_text")
    )
    records_df = lines.join(span_lines_df, ["file_name", "line_no"], "left_anti").union(
        multiline_records
    )

    text = col("line_text")
    without_trailing_cr = when(
        text.endswith("\r"), left(text, length(text) - 1)
    ).otherwise(text)
    return parse_lines(
        records_df.withColumn("line_text", without_trailing_cr), whole_records=True
    )


def _find_multiline_spans(lines: DataFrame, materializer: Materializer) -> DataFrame:
    """Return the start (``first``) and end (``line_no``) line numbers of each multiline record.

    Some lines could either close or open a quote. In a chain where each line can close the previous line's quote,
    lines are paired from the start of the chain.
    """
    text = col("line_text")
    unbalanced_df = lines.filter(has_unbalanced_quotes(text)).select(
        "file_name",
        "line_no",
        when(opens_quote(text), col("line_no")).alias("opening"),
        closes_quote(text).alias("closes"),
        lit(1).alias("lines"),
    )
    window_args = (["file_name"], [col("line_no")])
    closes_previous = expr(
        f"closes AND opening_before = line_no_before AND line_no - line_no_before < {MAX_RECORD_LINES}"
    )
    running_df = with_running_aggregates(
        materializer(unbalanced_df),
        *window_args,
        sums=["lines"],
        maxima=["line_no", "opening"],
    )
    chains_df = materializer(
        running_df.withColumn(
            "start", when(closes_previous, None).otherwise(col("lines_before"))
        )
    )
    closing_lines_df = with_running_aggregates(
        chains_df, *window_args, maxima=["start"]
    ).filter("start IS NULL AND (lines_before - start_before) % 2 = 1")
    return closing_lines_df.select(
        "file_name", col("line_no_before").alias("first"), "line_no"
    )
