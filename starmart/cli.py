"""Command-line interface to refresh a mart, run its order report, or run any job."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmart.jobs import discover_jobs
from starmart.mart.refresh import UnfinishedMartError, open_mart, refresh
from starmart.plans.calendar import CalendarSpan
from starmart.plans.variants import ALT, MAIN
from starmart.reports.orders import build_order_report
from starmart.session import build_session
from starmart.sources.schemas import SchemaError
from starmart.sources.tables import Source, Sources, load_catalog_tables
from starmart.storage.catalog import Mart, NameInUseError

_VARIANTS = {"main": MAIN, "alt": ALT}


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    try:
        options.command(options)
    except (
        AnalysisException,
        NameInUseError,
        SchemaError,
        UnfinishedMartError,
    ) as error:
        raise SystemExit(f"starmart: {error}") from error


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    source_parser, mart_parser, output_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder with one <table>.parquet per source table"
    )
    source_group.add_argument(
        "--source-schema", help="catalog schema that holds the source tables"
    )
    mart_parser.add_argument("--target", required=True, help="folder of the mart")
    mart_parser.add_argument(
        "--name", default="sales", help="prefix of the mart's catalog schemas"
    )
    output_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[source_parser, mart_parser], help="build or rebuild a mart"
    )
    refresh_parser.add_argument("--variant", choices=_VARIANTS, default="main")
    refresh_parser.add_argument(
        "--start",
        type=date.fromisoformat,
        help="first day of the calendar, as yyyy-mm-dd",
    )
    refresh_parser.add_argument("--years", type=int, help="length of the calendar")
    refresh_parser.add_argument(
        "--order-buckets",
        type=int,
        help="bucket the order tables, so the facts need no shuffle",
    )
    refresh_parser.set_defaults(command=_run_refresh)

    report_parser = subparsers.add_parser(
        "report",
        parents=[mart_parser, output_parser],
        help="sales by order from a refreshed mart",
    )
    report_parser.set_defaults(command=_run_report)

    run_parser = subparsers.add_parser(
        "run",
        parents=[source_parser, output_parser],
        help="run one job on the source tables",
    )
    run_parser.add_argument("job", help="a name shown by the jobs command")
    run_parser.add_argument(
        "--target", help="folder for the job's tables, if it stores any"
    )
    run_parser.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _run_refresh(options: argparse.Namespace) -> None:
    variant = _VARIANTS[options.variant]
    years = variant.span.years if options.years is None else options.years
    try:
        span = CalendarSpan(options.start or variant.span.start, years)
    except ValueError as error:
        raise SystemExit(f"starmart: {error}") from error
    spark = _get_spark_session(options)
    mart = Mart(spark, options.target, options.name)
    refresh(
        Sources(spark, _source(options)),
        mart,
        variant,
        span,
        order_buckets=options.order_buckets,
    )


def _run_report(options: argparse.Namespace) -> None:
    _write_or_show(
        build_order_report(
            open_mart(_get_spark_session(options), options.target, options.name)
        ),
        options,
    )


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs().get(options.job)
    if job is None:
        raise SystemExit(
            f"starmart: there is no job {options.job}; see the jobs command"
        )
    if options.target and "target" not in inspect.signature(job).parameters:
        raise SystemExit(f"starmart: {options.job} stores no tables; use --output")
    job_kwargs = {"target": options.target} if options.target else {}
    _write_or_show(
        job(_get_spark_session(options), _source(options), **job_kwargs), options
    )


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:36} {inspect.getdoc(job).splitlines()[0]}")


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master)


def _source(options: argparse.Namespace) -> Source:
    return options.source or load_catalog_tables(
        _get_spark_session(options), options.source_schema
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(30, truncate=40)
