"""Command-line interface for corpus queries: ``python -m fadeout.llm QUERY --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fadeout.llm import queries
from fadeout.session import build_session
from fadeout.storage import write_table

_CORPUS_QUERIES = (
    queries.page_texts,
    queries.license_matches,
    queries.secret_spans,
    queries.personal_data_spans,
    queries.toxicity_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.fingerprints,
    queries.source_mix,
    queries.sequence_packing,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="fadeout.llm", description="Corpus preparation on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _CORPUS_QUERIES:
        name = query.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.set_defaults(query=query)
        command.add_argument(
            "--data", required=True, help="folder with documents.parquet and more"
        )
        command.add_argument(
            "--output", required=True, help="folder in which the result is kept"
        )
    args = parser.parse_args(argv)
    result = args.query(spark or build_session(), args.data)
    write_table(result, f"{args.output}/{args.query.__name__}")


if __name__ == "__main__":
    main()
