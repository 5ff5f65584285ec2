"""Failure analytics for hardware test logs."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc

from yieldlens.defaults import ERROR_TAXONOMY, READING_LIMITS
from yieldlens.operators.cleaning import CleaningRules
from yieldlens.operators.units import standardize_units
from yieldlens.plans.digest import render_digest
from yieldlens.plans.full_run import run_full_analysis
from yieldlens.queries.catalogue import discover_jobs
from yieldlens.schema import READING_COLUMNS, MissingColumnsError
from yieldlens.session import LOCAL_SETTINGS, build_session
from yieldlens.sources.csv_files import parse_csv_files, stream_csv_lines
from yieldlens.sources.deliveries import parse_files
from yieldlens.sources.parquet import read_parquet
from yieldlens.storage.results import FORMAT_OPTIONS, write_table
from yieldlens.streaming.ingest import FolderIngest


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 1 if an input or the output directory is invalid, otherwise 0."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        print(
            "\n".join(
                f"{name:<33}{job.__doc__}" for name, job in discover_jobs().items()
            )
        )
        return 0
    is_local = args.master and args.master.startswith("local")
    spark = SparkSession.getActiveSession() or build_session(
        args.master, LOCAL_SETTINGS if is_local else None
    )
    try:
        args.command(spark, args)
    except (FileNotFoundError, FileExistsError, MissingColumnsError) as error:
        print(f"yieldlens: {error}", file=sys.stderr)
        return 1
    return 0


def _analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    rules = _build_cleaning_rules(spark, args)
    taxonomy = read_parquet(spark, args.taxonomy) if args.taxonomy else ERROR_TAXONOMY
    parsed_df = (
        parse_files(read_parquet(spark, args.input))
        if args.deliveries
        else parse_csv_files(spark, args.input)
    )
    if args.standardize_units:
        parsed_df = standardize_units(parsed_df, rules.limits)
    outputs = run_full_analysis(
        parsed_df, args.output, taxonomy, rules, args.report_format
    )
    print(render_digest(outputs.report))


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    job = FolderIngest(spark, args.output, rules=_build_cleaning_rules(spark, args))
    job.start(stream_csv_lines(spark, args.input), args.every).awaitTermination()
    job.read().orderBy(desc("received_date")).show()


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, args.data_dir, args.output)
        if accepts_output_dir
        else job(spark, args.data_dir)
    )
    (
        write_table(result_df, args.output, f"{args.job}_result", args.format)
        if args.output
        else result_df
    ).show()


def _build_cleaning_rules(
    spark: SparkSession, args: argparse.Namespace
) -> CleaningRules:
    limits = dict(READING_LIMITS)
    if args.limits:
        overrides_df = read_parquet(spark, args.limits).filter(
            col("feature").isin(*READING_COLUMNS)
        )
        limits |= {row.feature: (row.lo, row.hi) for row in overrides_df.collect()}
    return CleaningRules(limits, args.timestamp_pattern)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="yieldlens", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, like 'local[*]'; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True)

    cleaning_parser = argparse.ArgumentParser(add_help=False)
    cleaning_parser.add_argument(
        "--limits",
        help="Parquet table of feature, lo and hi that overrides valid ranges",
    )
    cleaning_parser.add_argument(
        "--timestamp-pattern",
        help="Spark pattern of the times, like 'dd.MM.yyyy HH:mm'",
    )

    analyze_parser = subparsers.add_parser(
        "analyze", parents=[cleaning_parser], help="run the whole analysis on CSV logs"
    )
    analyze_parser.add_argument(
        "input", help="a CSV file, a folder of them or a pattern"
    )
    analyze_parser.add_argument(
        "output", help="the folder for tables, charts and report"
    )
    analyze_parser.add_argument(
        "--deliveries",
        action="store_true",
        help="the input is a Parquet table of CSV texts",
    )
    analyze_parser.add_argument(
        "--taxonomy", help="Parquet table of error_code and failure_category"
    )
    analyze_parser.add_argument(
        "--standardize-units",
        action="store_true",
        help="convert readings like '1045 mV'",
    )
    analyze_parser.add_argument(
        "--report-format", choices=FORMAT_OPTIONS, default="parquet"
    )
    analyze_parser.set_defaults(command=_analyze)

    watch_parser = subparsers.add_parser(
        "watch",
        parents=[cleaning_parser],
        help="clean and store CSV logs as they arrive",
    )
    watch_parser.add_argument("input", help="the folder in which the files land")
    watch_parser.add_argument(
        "output", help="the folder for the tables and the checkpoint"
    )
    watch_parser.add_argument(
        "--every", help="look this often, like '1 minute'; by default catch up and stop"
    )
    watch_parser.set_defaults(command=_watch)

    run_parser = subparsers.add_parser(
        "run", help="run one ready-made job on a folder of Parquet tables"
    )
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="see 'yieldlens jobs'"
    )
    run_parser.add_argument(
        "data_dir", help="the folder with test_logs.parquet and the other tables"
    )
    run_parser.add_argument(
        "output",
        nargs="?",
        help="the folder for the result; by default it is only shown",
    )
    run_parser.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    run_parser.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=None
    )
    return parser
