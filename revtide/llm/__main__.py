"""Command-line entry point: ``python -m revtide.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from revtide.llm import queries
from revtide.session import create_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.benchmark_overlap,
        queries.quality_grades,
        queries.toxicity_scores,
        queries.language_model_scores,
        queries.url_verdicts,
        queries.archived_pages,
        queries.nearest_vectors,
        queries.token_round_trip,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m revtide.llm", description=queries.__doc__
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("tables", help="folder of the corpus tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](create_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
