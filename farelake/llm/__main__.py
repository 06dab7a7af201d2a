"""Run one corpus operator on a dataset directory and write the full result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from farelake.llm.queries import QUERIES
from farelake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query. Fails if the output directory already exists."""
    parser = argparse.ArgumentParser(prog="python -m farelake.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder with the input tables, such as documents.parquet"
        )
        subparser.add_argument("output_dir", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
