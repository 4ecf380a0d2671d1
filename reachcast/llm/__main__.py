"""Run one corpus query from the command line: ``python -m reachcast.llm QUERY DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from reachcast.llm import plans
from reachcast.session import build_session
from reachcast.sources.tables import write_table

_QUERIES = (
    plans.quality_verdicts,
    plans.near_duplicate_groups,
    plans.deduplicated_passages,
    plans.benchmark_leaks,
    plans.personal_data_spans,
    plans.toxicity_scores,
    plans.language_model_scores,
    plans.source_mix,
    plans.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Write the query's result as Parquet and show its first rows."""
    parser = argparse.ArgumentParser(
        "reachcast.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.add_argument("data_dir", help="folder with the corpus tables")
        subparser.add_argument(
            "output", help="folder for the result; a rerun replaces it"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    write_table(args.query(build_session(), args.data_dir), args.output).show(
        truncate=40
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())
