"""Command-line interface for running the workflow, individual stages, streaming ingestion, or any job by name."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from turnout.catalog import jobs, writes_tables
from turnout.functions.fingerprints import row_hash, safe_hash
from turnout.plans.history.summary import compute_label_balance
from turnout.plans.ingest.uploads import csv_export
from turnout.plans.workflow import Workflow
from turnout.sources.chunks import CHUNK_ROWS
from turnout.sources.folders import Location
from turnout.sources.records import stream_csv
from turnout.streaming.ingest import CsvIngestStream


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        print(
            "\n".join(
                f"{name}: {_get_docstring_summary(job)}" for name, job in jobs().items()
            )
        )
        return
    if (
        arguments.command == "job"
        and arguments.out
        and not writes_tables(jobs()[arguments.name])
    ):
        parser.error(
            f"{arguments.name} writes no tables; use --save to keep its result"
        )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("turnout").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("turnout").getOrCreate()
    arguments.action(spark, arguments).show(truncate=False)


def _run_stage(spark: SparkSession, arguments: Namespace) -> DataFrame:
    root = Location(spark, arguments.root)
    option_names = ("strict", "accumulate", "per_file", "fingerprint")
    workflow = Workflow(
        root,
        **{
            name: getattr(arguments, name) for name in option_names if name in arguments
        },
    )
    stage = getattr(workflow, arguments.command)
    if "export" not in arguments:
        return stage()
    if arguments.export.endswith(".csv"):
        export_context = csv_export(Location(spark, arguments.export), root)
    else:
        export_context = nullcontext(spark.read.parquet(arguments.export))
    with export_context as export:
        return (
            stage(export, arguments.chunk_rows)
            if "chunk_rows" in arguments
            else stage(export)
        )


def _run_stream(spark: SparkSession, arguments: Namespace) -> DataFrame:
    known_hashes = spark.read.parquet(arguments.known) if arguments.known else None
    job = CsvIngestStream(Location(spark, arguments.root), known_hashes)
    chunks = stream_csv(Location(spark, arguments.chunks), arguments.files_per_batch)
    if arguments.every:
        job.start(chunks, processingTime=arguments.every).awaitTermination()
    else:
        job.catch_up(chunks)
    return compute_label_balance(job.history.read()).orderBy("batch_no", "label")


def _run_job(spark: SparkSession, arguments: Namespace) -> DataFrame:
    options = {"out_dir": arguments.out} if arguments.out else {}
    result = jobs()[arguments.name](spark, arguments.data_dir, **options)
    if not arguments.save:
        return result
    result.write.parquet(arguments.save)
    return spark.read.parquet(arguments.save)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="turnout", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    for name in ("run", "split", "ingest", "train", "evaluate", "score"):
        stage_parser = subparsers.add_parser(
            name, help=_get_docstring_summary(getattr(Workflow, name))
        )
        stage_parser.set_defaults(action=_run_stage)
        if name in ("run", "split", "score"):
            stage_parser.add_argument(
                "export",
                help="a .csv file, or a Parquet table with line_id and the source fields",
            )
        if name in ("run", "split"):
            stage_parser.add_argument(
                "--chunk-rows", type=int, default=CHUNK_ROWS, help="rows per CSV chunk"
            )
        if name in ("run", "ingest"):
            _add_ingest_options(stage_parser)
        stage_parser.add_argument(
            "root", help="the folder that holds the workflow's files"
        )

    stream_parser = subparsers.add_parser(
        "stream",
        help="Ingest the CSV chunks that have arrived in a folder since last time.",
    )
    stream_parser.set_defaults(action=_run_stream)
    stream_parser.add_argument("chunks", help="the folder that the chunks arrive in")
    stream_parser.add_argument(
        "root", help="the folder for the stream's history, hashes and checkpoint"
    )
    stream_parser.add_argument(
        "--known", help="a Parquet table with the row_hash of rows to leave out"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="by default, all that are waiting"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '1 minute'",
    )

    job_parser = subparsers.add_parser(
        "job", help="Run one job and show the start of its result."
    )
    job_parser.set_defaults(action=_run_job)
    job_parser.add_argument(
        "name", choices=sorted(jobs()), metavar="name", help="see the command 'list'"
    )
    job_parser.add_argument("data_dir", help="the folder with the input tables")
    job_parser.add_argument(
        "--out", help="the folder for the tables that the job writes"
    )
    job_parser.add_argument(
        "--save", help="a new folder to write the whole result to, as Parquet"
    )

    subparsers.add_parser("list", help="List the jobs.")
    return parser


def _add_ingest_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="quarantine the rows that break a validation rule",
    )
    parser.add_argument(
        "--accumulate",
        action="store_true",
        help="remember the rows of all runs, not only the last",
    )
    parser.add_argument(
        "--across-files",
        dest="per_file",
        action="store_false",
        help="keep one row per appointment over all chunks",
    )
    parser.add_argument(
        "--safe-hash",
        dest="fingerprint",
        action="store_const",
        const=safe_hash,
        default=row_hash,
        help="use fingerprints that notice every change; not for a store that was begun without them",
    )


def _get_docstring_summary(function: Callable) -> str:
    return " ".join(inspect.getdoc(function).split("\n\n")[0].replace("``", "").split())
