"""CLI for the corpus jobs: ``python -m geoloom.llm JOB --tables DIR --output DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from geoloom.llm import queries
from geoloom.session import build_session

JOBS = (
    queries.page_texts,
    queries.archived_pages,
    queries.archive_gaps,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.language_scores,
    queries.near_duplicate_classes,
    queries.simhash_components,
    queries.embedding_neighbours,
    queries.embedding_clusters,
    queries.source_mix,
    queries.sampled_pieces,
    queries.packed_token_ids,
    queries.token_alignments,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job, writing rows to ``<output>/rows`` and any extra files to ``<output>/files``."""
    parser = argparse.ArgumentParser(
        prog="geoloom.llm", description="Corpus jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(arguments)

    writes_files = "output_dir" in inspect.signature(options.job).parameters
    paths = (
        [options.tables, f"{options.output}/files"]
        if writes_files
        else [options.tables]
    )
    spark = build_session(f"geoloom {options.job.__name__}")
    options.job(spark, *paths).write.parquet(f"{options.output}/rows")


if __name__ == "__main__":
    main()
