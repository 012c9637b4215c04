"""Apply one corpus query to the tables of a data folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from trackpulse.llm import queries
from trackpulse.session import build_session

QUERIES = (
    queries.url_verdicts,
    queries.token_counts,
    queries.formatted_conversations,
    queries.quality_scores,
    queries.packed_sequences,
    queries.benchmark_overlap,
    queries.document_languages,
    queries.archived_captures,
    queries.document_fingerprints,
    queries.near_duplicate_groups,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m trackpulse.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data_folder", help="holds the tables, each named <table>.parquet"
    )
    parser.add_argument("output", help="a new location for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data_folder).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
