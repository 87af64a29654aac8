"""Command-line interface for the corpus jobs."""

import argparse
import inspect

from acclaim.llm import jobs
from acclaim.scratch import scratch_scope
from acclaim.session import build_session
from acclaim.sources.versions import publish

JOBS = (
    jobs.page_texts,
    jobs.document_languages,
    jobs.document_licenses,
    jobs.quality_verdicts,
    jobs.quality_scores,
    jobs.near_duplicate_groups,
    jobs.repeated_passages,
    jobs.benchmark_contamination,
    jobs.stored_token_checksums,
    jobs.packed_pieces,
    jobs.token_counts,
    jobs.token_budgets,
    jobs.spelling_variants,
    jobs.respelt_documents,
    jobs.whitened_embeddings,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "acclaim.llm", description="Prepare a text corpus for language-model training."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.add_argument(
            "--tables", metavar="FOLDER", required=True, help="the Parquet input tables"
        )
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="store the returned table here instead of showing it",
        )
        if "output" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output",
                metavar="PATH",
                help="default: a folder below spark.checkpoint.dir",
            )
        subparser.set_defaults(job=job)
    return parser


def main() -> None:
    """Run the selected job in its own Spark session, and show or write the result."""
    options = vars(build_parser().parse_args())
    job, tables_dir, result_path = (
        options.pop(name) for name in ("job", "tables", "result")
    )
    with build_session() as spark, scratch_scope():
        result_df = job(spark, tables_dir, **options)
        if result_path:
            publish(result_df, result_path)
        else:
            result_df.show()


if __name__ == "__main__":
    main()
