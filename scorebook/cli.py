"""Run a job or query by name. Its options are the parameters of its function."""

import argparse
import inspect
import json
import logging
import tomllib
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorebook.catalog import JOBS
from scorebook.plans.load import (
    load_csv_folder,
    load_csv_tables,
    load_csv_to_database,
    publish_to_database,
)
from scorebook.plans.reports import run_all_reports
from scorebook.plans.stages import run_all_stages
from scorebook.session import build_session
from scorebook.sources.csv_files import csv_path, write_csv
from scorebook.sources.storage import new_scratch_path
from scorebook.sources.tables import table_path, write_table

# These jobs continue after a failed step and log it with a null ``row_count``.
_JOBS_WITH_STEPS = (
    load_csv_tables,
    load_csv_to_database,
    publish_to_database,
    run_all_reports,
    run_all_stages,
)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run the CLI and return the exit code: 1 if any step of the job failed, otherwise 0."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, config, save_dir, as_csv, num_rows = map(
        options.pop, ("job", "config", "save", "csv", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("scorebook").setLevel(logging.INFO)

    spark = build_session(read_settings(config) if config else None)
    result, step_log = _run_job(job, spark, options)
    if save_dir and as_csv:
        write_csv(result, csv_path(save_dir, f"{job.__name__}_result"))
    elif save_dir:
        write_table(result, save_dir, f"{job.__name__}_result")
    else:
        result.show(num_rows, truncate=60)
    return int(step_log is not None and _has_failed_step(step_log))


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="scorebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="input folder, JDBC URL, or catalog:NAMESPACE"
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--config", metavar="FILE", help="TOML file of Spark settings"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write JOB_result.parquet there"
        )
        subparser.add_argument("--csv", action="store_true", help="save as CSV instead")
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def read_settings(path: str) -> dict[str, str]:
    """Read Spark settings from a TOML file, flattening nested tables into dotted keys."""
    with open(path, "rb") as file:
        return dict(_flatten_settings(tomllib.load(file), prefix=""))


def _run_job(
    job: Callable, spark: SparkSession, options: dict
) -> tuple[DataFrame, DataFrame | None]:
    """Run the job and return its result and its step log (None if it has no steps)."""
    if job is load_csv_folder:
        out_dir = options["out_dir"] or new_scratch_path(spark, "load")
        result = job(spark, **{**options, "out_dir": out_dir})
        return result, spark.read.parquet(table_path(out_dir, "load_log"))
    result = job(spark, **options)
    return result, result if job in _JOBS_WITH_STEPS else None


def _flatten_settings(table: dict[str, Any], prefix: str) -> Iterator[tuple[str, str]]:
    for key, value in table.items():
        if isinstance(value, dict):
            yield from _flatten_settings(value, f"{prefix}{key}.")
        else:
            yield prefix + key, value if isinstance(value, str) else json.dumps(value)


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _spark, _data_dir, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        # The type of an optional parameter is the first member of its union with None.
        arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        if arg_type is bool:
            subparser.add_argument(flag, action="store_true")
        elif get_origin(arg_type) is dict:
            subparser.add_argument(flag, type=json.loads, metavar="JSON")
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            subparser.add_argument(
                flag, type=arg_type, default=parameter.default, help=help_text
            )


def _has_failed_step(step_log: DataFrame) -> bool:
    return not step_log.filter(col("row_count").isNull()).isEmpty()
