"""Run one operator on a folder of tables: `python -m hirelake.llm NAME DATA_DIR OUTPUT`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hirelake.llm import queries
from hirelake.session import build_session

QUERIES = (
    queries.page_texts,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.document_licenses,
    queries.secret_spans,
    queries.near_duplicate_classes,
    queries.benchmark_overlap,
    queries.section_token_counts,
    queries.packed_pieces,
    queries.chat_transcripts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected on the command line and write its full result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m hirelake.llm")
    subparsers = parser.add_subparsers(metavar="NAME", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument("output", help="new folder for the result as Parquet")
        subparser.set_defaults(run=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
