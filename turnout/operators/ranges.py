"""Range partitioning with a limited number of boundary keys.

Unlike with ``repartitionByRange``, the boundaries are constants in the query plan. A row therefore falls into
the same range in every branch of a query and in every task retry.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, struct, to_json, try_element_at, when
from pyspark.sql.types import ArrayType

from turnout.operators.bounded import collect_at_most
from turnout.sources.tables import create_local_dataframe

MAX_CUTS = 32_767
SAMPLES_PER_RANGE = 8
MIN_SAMPLES = 1_000


class Cuts:
    """Range boundary keys in ascending order. A key has one or more fields, compared lexicographically."""

    def __init__(self, table: DataFrame, boundaries: Sequence[Row]):
        """Use ``at`` or ``sampled`` instead of calling this directly."""
        self.fields = table.columns
        self.leading_values = [key.leading for key in boundaries]
        # A scalar subquery sends the array to the tasks in compact form. A literal would be parsed,
        # printed and serialised key by key wherever the plan uses it.
        json_df = create_local_dataframe(
            table.sparkSession,
            [(f"[{','.join(key.json for key in boundaries)}]",)],
            "json string",
        )
        self.keys = json_df.select(from_json("json", ArrayType(table.schema))).scalar()

    @classmethod
    def at(cls, keys: DataFrame) -> "Cuts":
        """Use the given rows as boundaries. At most ``MAX_CUTS`` rows are allowed."""
        return cls(keys, _collect_sorted_keys(keys, MAX_CUTS))

    @classmethod
    def sampled(cls, keys: DataFrame, max_ranges: int, min_rows: int = 1) -> "Cuts":
        """Sample boundaries that split the keys into up to ``max_ranges`` ranges of similar size.

        Uses fewer ranges, down to a single one with no boundaries, if each would have fewer than ``min_rows`` rows.
        """
        row_count = keys.count()
        num_ranges = min(max_ranges, MAX_CUTS, row_count // min_rows)
        if num_ranges < 2:
            return cls(keys, [])
        sample_size = max(SAMPLES_PER_RANGE * num_ranges, MIN_SAMPLES)
        sampled_keys = _collect_sorted_keys(
            keys.sample(min(sample_size / row_count, 1.0), seed=0), 2 * sample_size
        )
        boundary_indices = sorted(
            {len(sampled_keys) * i // num_ranges for i in range(1, num_ranges)}
        )
        return cls(keys, [sampled_keys[index] for index in boundary_indices])

    def __len__(self) -> int:
        return len(self.leading_values)

    def locate(self, df: DataFrame, output_col: str, *key_cols: Column) -> DataFrame:
        """Add the range index as ``output_col``: the number of boundaries at or below the row's key.

        Uses a binary search with one projection per step, all of which Spark compiles into one method.
        """
        fields = (
            col.alias(field) for col, field in zip(key_cols, self.fields, strict=True)
        )
        df = df.withColumns({"_key": struct(*fields), output_col: lit(0)})
        index = F.col(output_col)
        search_key = F.col("_key")
        for bit in reversed(range(len(self).bit_length())):
            probe = index + (1 << bit)
            df = df.withColumn(
                output_col,
                when(try_element_at(self.keys, probe) <= search_key, probe).otherwise(
                    index
                ),
            )
        return df.drop("_key")


def _collect_sorted_keys(keys: DataFrame, limit: int) -> list[Row]:
    """Collect the distinct keys in ascending order, each as its ``leading`` field and its ``json`` encoding."""
    encoded = keys.orderBy(*keys.columns).select(
        keys[0].alias("leading"), to_json(struct("*")).alias("json")
    )
    return list(dict.fromkeys(collect_at_most(encoded, limit, "keys to cut at")))
