"""Command-line interface: one subcommand per query, with keyword-only parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

import idlewatt
from idlewatt.session import build_session
from idlewatt.sources.json_lines import write_json_lines
from idlewatt.sources.table import MissingTableError

ARGPARSE_OPTIONS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "Sequence[str]": {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="idlewatt", description=idlewatt.__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name in idlewatt.__all__:
        query = getattr(idlewatt, name)
        doc = inspect.getdoc(query).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_arguments(subparser, query)
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, query: Callable) -> None:
    subparser.set_defaults(query=query)
    subparser.add_argument("data_dir", help="the folder that holds the tables")
    for param in inspect.signature(query).parameters.values():
        if param.kind is param.KEYWORD_ONLY:
            required = param.default is param.empty
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if required or not param.default
                    else f"default: {param.default}"
                ),
                **ARGPARSE_OPTIONS_BY_TYPE.get(param.annotation, {}),
            )
    subparser.add_argument(
        "--json", metavar="FOLDER", help="write the whole result to a new folder"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="otherwise print this many rows"
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    query, json_dir, num_rows = (
        options.pop(name) for name in ("query", "json", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("idlewatt").setLevel(logging.INFO)
    try:
        result = query(build_session(), **options)
    except (ValueError, MissingTableError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    if json_dir:
        write_json_lines(result, json_dir)
    else:
        result.show(num_rows, truncate=60)
