"""Command-line interface with subcommands for lake operations and for each query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from skytally import queries
from skytally.plans import upkeep
from skytally.plans.batch import apply_delivery, run_batch
from skytally.runtime import build_session
from skytally.sources.lake import Lake
from skytally.sources.tables import Tables


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse `argv` and run the subcommand, creating a session if `spark` is not provided."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skytally").setLevel(logging.INFO)
    command = options.pop("command")
    command(spark or build_session(), **options)


def _run_batch(spark: SparkSession, **options: object) -> None:
    for name, path in run_batch(spark, **options).items():
        print(name, path, sep="\t")


def _apply_delivery(
    spark: SparkSession, input_folder: str, lake_root: str, number: int
) -> None:
    inputs = Tables(spark, input_folder)
    apply_delivery(inputs["landed_details"], number, inputs, Lake(spark, lake_root))


def _read_day(spark: SparkSession, lake_root: str, **options: object) -> DataFrame:
    return Lake(spark, lake_root).read_day(**options)


def _run_maintenance(
    spark: SparkSession, lake_root: str, current_day: date | None, **days: int
) -> DataFrame:
    return upkeep.maintain(Lake(spark, lake_root), days, current_day)


def _run_query(
    query: Callable[..., DataFrame],
    spark: SparkSession,
    output: str | None,
    **options: object,
) -> None:
    result = query(spark, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skytally", description="Air-traffic ETL and analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, summary: str) -> argparse.ArgumentParser:
        return subparsers.add_parser(name, help=summary, description=summary)

    batch = add_command("batch", "Extract, clean, analyse and publish what has landed.")
    deliver = add_command(
        "deliver", "Add detail responses to a lake, and republish the runs that grew."
    )
    for subparser, handler in ((batch, _run_batch), (deliver, _apply_delivery)):
        subparser.add_argument(
            "input_folder", help="where the landed feeds and the lookups lie"
        )
        subparser.add_argument("lake_root", help="the lake to write to")
        subparser.set_defaults(command=handler)
    batch.add_argument(
        "--batch-time", type=_parse_utc_time, help="the results' stamp (default: now)"
    )
    batch.add_argument("--input-format", choices=["parquet", "json"], default="parquet")
    deliver.add_argument("number", type=int, help="the number of the delivery")

    read = add_command(
        "read", "Read one day of any dataset, without writing to the lake."
    )
    for name in ("lake_root", "zone", "dataset"):
        read.add_argument(name)
    read.add_argument("--day", type=date.fromisoformat, help="default: today")
    read.add_argument(
        "--format", dest="file_format", choices=["parquet", "csv"], default="parquet"
    )
    _set_query_handler(read, _read_day)

    maintenance = add_command(
        "upkeep", "Expire the old days of a lake and compact the finished ones."
    )
    maintenance.add_argument("lake_root")
    maintenance.add_argument(
        "--current-day", type=date.fromisoformat, help="default: today"
    )
    for zone, days in upkeep.RETENTION_DAYS.items():
        maintenance.add_argument(
            f"--{zone}-days", dest=zone, type=int, default=days, metavar=str(days)
        )
    _set_query_handler(maintenance, _run_maintenance)

    for name, query in queries.get_queries_by_name().items():
        _add_options(add_command(name, inspect.getdoc(query)), query)
    return parser


def _set_query_handler(
    subparser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    subparser.add_argument(
        "--output", help="a new folder for the result (default: show 20 rows)"
    )
    subparser.set_defaults(command=partial(_run_query, query))


def _add_options(
    subparser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    """Add an option to `subparser` for each optional parameter of `query`."""
    converters = {date: date.fromisoformat, datetime: _parse_utc_time}
    subparser.add_argument("data_dir", help="the folder of input tables")
    for name, parameter in inspect.signature(query).parameters.items():
        if parameter.default is not parameter.empty:
            param_type = (*get_args(parameter.annotation), parameter.annotation)[0]
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=converters.get(param_type, param_type),
                default=parameter.default,
                help="default: %(default)s",
            )
    _set_query_handler(subparser, query)


def _parse_utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp as a naive UTC datetime. Assume UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )
