"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from types import NoneType, UnionType
from typing import get_args

from pyspark.sql import SparkSession

from staycurve.catalog import Job, get_all_jobs
from staycurve.forest.settings import ForestSettings
from staycurve.sources.database import DatabaseError
from staycurve.sources.folders import Folder
from staycurve.sources.model_store import ModelError
from staycurve.sources.tables import SourceError

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

logger = logging.getLogger("staycurve")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and write its result to the Parquet table ``<output>/<job>``."""
    options = vars(build_parser().parse_args(argv))
    name, source, output, show, conf = map(
        options.pop, ("job", "source", "output", "show", "conf")
    )
    job = get_all_jobs()[name]
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"staycurve {name}")
    spark = builder.config(map=SESSION_SETTINGS | dict(conf)).getOrCreate()
    output_folder = Folder(spark, output)
    try:
        target = output_folder.fresh(name)
        result = output_folder.write_table(name, job(spark, source, **options))
    except (SourceError, ModelError, DatabaseError, FileExistsError) as error:
        logger.error("%s", error)
        return 1
    logger.info("Wrote %d rows to %s", result.count(), target.path)
    if show:
        result.show(show)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each registered job."""
    parser = argparse.ArgumentParser(
        prog="staycurve", description="Churn and survival analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def timestamp(text: str) -> datetime:
    """Parse an ISO timestamp or the literal ``now``."""
    return datetime.now() if text == "now" else datetime.fromisoformat(text)


def integers(text: str) -> list[int]:
    """Parse a comma-separated list of integers."""
    return [int(part) for part in text.split(",") if part]


def setting(text: str) -> tuple[str, str]:
    """Parse a ``name=value`` pair."""
    name, value = text.split("=", maxsplit=1)
    return name, value


def forest_settings(text: str) -> ForestSettings:
    """Parse forest settings such as ``n_trees=50,max_depth=8``."""
    return ForestSettings(
        **{name: int(value) for name, value in map(setting, text.split(","))}
    )


_ARG_PARSERS = {
    datetime: timestamp,
    Sequence[int]: integers,
    ForestSettings: forest_settings,
}


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    _, source_param, *keyword_params = inspect.signature(job).parameters.values()
    subparser.add_argument(
        "source",
        nargs="?" if source_param.default is None else None,
        help="the folder of Parquet tables, or a JDBC URL",
    )
    subparser.add_argument("--output", required=True, help="the folder to deliver to")
    subparser.add_argument(
        "--show", type=int, metavar="ROWS", help="print some of the result"
    )
    subparser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        help="a Spark setting, as name=value",
    )
    for param in keyword_params:
        param_type = param.annotation
        if isinstance(param_type, UnionType):
            (param_type,) = set(get_args(param_type)) - {NoneType}
        if param.name == "store_dir":
            subparser.add_argument(
                "--store-dir", required=True, help="the folder kept between runs"
            )
        elif param.name != "output_dir":
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                type=_ARG_PARSERS.get(param_type, param_type),
                default=param.default,
                help="default: %(default)s",
            )
