"""Query plan tests for performance on large tables: shuffle count and width, scan pruning and codegen size."""

import re

import pytest
from pyspark.sql import DataFrame

from turnout.catalog import jobs
from turnout.plans.ingest.exports import clean_export
from turnout.plans.ingest.steps import index_hashes, new_rows, prepare_export
from turnout.plans.quality.validation import with_reasons
from turnout.sources.tables import read_table
from turnout.sources.uploads import parse_lines

# The JVM interprets methods larger than this instead of JIT-compiling them.
MAX_METHOD_BYTES = 8_000


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that captures the physical plan Spark would use for large tables."""
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(df: DataFrame, mode: str = "formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)


def test_clean_export_prunes_scan_and_aggregates_before_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(clean_export(read_table(spark, tiny_dir, "appointments")))

    assert "GreaterThanOrEqual(age,0), LessThanOrEqual(age,115)" in plan
    assert "neighbourhood" not in plan
    assert "partial_min_by" in plan
    assert len(shuffled_columns(plan)) == 1


def test_ingest_does_not_shuffle_raw_text(spark, tiny_dir, plan_of):
    export_df, store_df = (
        read_table(spark, tiny_dir, name) for name in ("appointments", "hash_store")
    )
    shuffles = shuffled_columns(plan_of(new_rows(prepare_export(export_df, store_df))))

    assert len(shuffles) == 3
    assert not re.search(
        "neighbourhood|scheduled_day|appointment_day|patient_id", "".join(shuffles)
    )


@pytest.mark.parametrize(
    ("prepare", "store_shuffles"), [(index_hashes, 0), (lambda store_df: store_df, 1)]
)
def test_hot_key_adds_no_hash_store_shuffles(
    spark, awkward_dir, as_if_large, plan_of, prepare, store_shuffles
):
    export_df, store_df = (
        read_table(spark, awkward_dir, name) for name in ("appointments", "hash_store")
    )
    prepared_df = prepare_export(export_df, prepare(store_df))
    plan = plan_of(prepared_df)

    assert (
        "CASE WHEN" in re.search(r"Arguments: hashpartitioning.*", plan)[0]
    ), "a hot row should be spread"
    assert (
        sum("line_id" not in columns for columns in shuffled_columns(plan))
        == store_shuffles
    )
    known_hashes = {row.row_hash for row in store_df.collect()}
    assert all(
        row.is_known == (row.row_hash in known_hashes) for row in prepared_df.collect()
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("row_fingerprints", 0),
        ("class_weights", 0),
        ("scaled_feature_vectors", 0),
        ("preview_latest_batch", 0),
        ("confusion_matrices", 1),
        ("calibration_bins", 1),
        ("diff_exports", 2),
        ("paired_model_comparison", 2),
    ],
)
def test_jobs_have_no_unnecessary_shuffles(spark, tiny_dir, plan_of, name, shuffles):
    plan = plan_of(jobs()[name](spark, tiny_dir))
    assert len(shuffled_columns(plan)) == shuffles
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)


@pytest.mark.parametrize(
    ("step", "table"),
    [
        (parse_lines, "chunk_lines"),
        (clean_export, "appointments"),
        (with_reasons, "appointments"),
    ],
)
def test_generated_methods_stay_within_jit_size_limit(
    spark, tiny_dir, plan_of, configure, step, table
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    generated_code = plan_of(step(read_table(spark, tiny_dir, table)), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        <= MAX_METHOD_BYTES
    )
