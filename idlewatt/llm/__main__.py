"""``python -m idlewatt.llm QUERY DATA_DIR RESULT_DIR`` writes a query's result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from idlewatt.llm import queries
from idlewatt.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="idlewatt.llm", description=queries.__doc__.split("\n")[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in queries.QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("``", "")
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the corpus tables"
        )
        subparser.add_argument("result_dir", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.result_dir)


if __name__ == "__main__":
    main()
