"""Command-line interface with one subcommand per job. Options are derived from each job's signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from acclaim.plans import (
    categories,
    classifiers,
    comparisons,
    delivery,
    evaluation,
    feature_selection,
    incremental,
    ingest,
    live,
    maintenance,
    products,
    searches,
    stored,
    text,
    text_classifiers,
)
from acclaim.plans.dataset import Dataset
from acclaim.scratch import scratch_scope
from acclaim.session import build_session
from acclaim.sources.versions import publish

_JOB_MODULES = (
    delivery,
    categories,
    ingest,
    text,
    products,
    stored,
    classifiers,
    text_classifiers,
    evaluation,
    comparisons,
    searches,
    feature_selection,
    incremental,
    live,
    maintenance,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules whose first parameter is `spark`, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(member).parameters)) == "spark"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "acclaim", description="Review analytics and product classification on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="store the returned table here instead of showing it",
        )
    return parser


@scratch_scope()
def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job, show or publish its result, and clean up its intermediate tables."""
    job, job_args = discover_jobs()[options.job], {"spark": spark, **vars(options)}
    if "tables" in job_args:
        job_args["source"] = Dataset(
            spark, options.tables, options.json_category, options.stored_features
        )
    result_df = job(
        **{name: job_args[name] for name in inspect.signature(job).parameters}
    )
    if options.result:
        publish(result_df, options.result)
    else:
        result_df.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the job in its own Spark session."""
    options = build_parser().parse_args(argv)
    with build_session() as spark:
        run(spark, options)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.name == "source":
        parser.add_argument(
            "--tables", metavar="FOLDER", required=True, help="the Parquet input tables"
        )
        parser.add_argument(
            "--json-category",
            metavar="FOLDER",
            help="read reviews and products from raw JSON",
        )
        parser.add_argument(
            "--stored-features",
            metavar="PATH",
            help="reload this feature table, do not build it",
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, required=True)
    elif parameter.default is None:
        parser.add_argument(flag, help="default: a folder below spark.checkpoint.dir")
    else:
        parser.add_argument(
            flag,
            type=parameter.annotation,
            default=parameter.default,
            help="default: %(default)r",
        )
