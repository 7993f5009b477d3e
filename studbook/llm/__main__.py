"""``python -m studbook.llm QUERY DATA_DIR OUTPUT_DIR`` writes the full result of a corpus query."""

import argparse
from collections.abc import Sequence

from studbook.llm import queries
from studbook.session import session_builder

QUERIES = [
    queries.predicted_languages,
    queries.stated_licenses,
    queries.secret_spans,
    queries.shared_line_removal,
    queries.duplicate_documents,
    queries.duplicate_embeddings,
    queries.nearest_embeddings,
    queries.token_round_trip,
    queries.packed_pieces,
    queries.document_shards,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="studbook.llm")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir", help="holds documents.parquet or embeddings.parquet"
        )
        subparser.add_argument(
            "output_dir", help="a new folder for the result, as Parquet"
        )
    args = parser.parse_args(argv)
    spark = session_builder("studbook-corpus").getOrCreate()
    args.query(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
