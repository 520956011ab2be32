"""Split a table into fixed-size chunks, ordered by a unique integer id."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, floor, row_number, shiftright

from turnout.operators.ranges import MAX_CUTS, Cuts
from turnout.operators.running import with_running_aggregates
from turnout.sources.tables import materialize


def compute_chunk_boundaries(
    rows: DataFrame, id_column: str, chunk_rows: int
) -> DataFrame:
    """Return a materialized table of each chunk's 1-based ``chunk_no``, ``row_count``, ``first_id`` and ``last_id``.

    The ids are packed into 64-bit bitmap words before the shuffle, and only words containing a chunk boundary
    are unpacked. For dense ids, this reduces the number of rows to sort by a factor of 64.
    """
    word_index = shiftright(id_column, 6).alias("word")
    bitmap = expr(f"bit_or(shiftleft(1L, int({id_column} & 63))) AS bits")
    words = materialize(rows.groupBy(word_index).agg(bitmap)).withColumn(
        "ids", bit_count("bits")
    )
    has_boundary = f"ids_before % {chunk_rows} NOT BETWEEN 1 AND {chunk_rows} - ids - 1 OR ids_before + ids = ids_total"
    return materialize(
        with_running_aggregates(words, [], [col("word")], sums=["ids"])
        .filter(has_boundary)
        .selectExpr(
            "*",
            "posexplode(filter(sequence(0, 63), bit -> getbit(bits, bit) = 1)) AS (place, bit)",
        )
        .selectExpr(
            "ids_before + place AS rows_before", "shiftleft(word, 6) + bit AS id"
        )
        .groupBy(expr(f"int(rows_before div {chunk_rows} + 1) AS chunk_no"))
        .agg(
            (F.max("rows_before") - F.min("rows_before") + 1).alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )


def gather_chunks(
    rows: DataFrame, id_column: str, borders: DataFrame, chunk_rows: int
) -> DataFrame:
    """Add ``chunk_no`` and co-locate each chunk's rows in one sorted partition, using a single shuffle.

    Rows are assigned by the chunk boundaries in ``borders``. If there are too many to send to every task,
    adjacent chunks are shuffled as one range and then separated by row number.
    """
    chunks_per_range = max(1, ceil(borders.count() / MAX_CUTS))
    boundaries = Cuts.at(
        borders.filter(f"(chunk_no - 1) % {chunks_per_range} = 0").select("first_id")
    )
    if chunks_per_range == 1:
        chunked = boundaries.locate(rows, "chunk_no", col(id_column)).repartition(
            "chunk_no"
        )
    else:
        row_index = (
            row_number().over(Window.partitionBy("_range").orderBy(id_column)) - 1
        )
        chunk_no = (
            (col("_range") - 1) * chunks_per_range + floor(row_index / chunk_rows) + 1
        ).cast("int")
        chunked = (
            boundaries.locate(rows, "_range", col(id_column))
            .withColumn("chunk_no", chunk_no)
            .drop("_range")
        )
    return chunked.sortWithinPartitions("chunk_no", id_column)
