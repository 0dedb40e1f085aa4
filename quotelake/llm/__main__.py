"""Run a corpus query: ``python -m quotelake.llm NAME --tables FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from quotelake.llm import queries
from quotelake.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Write the result of the named query as Parquet."""
    parser = argparse.ArgumentParser(prog="quotelake.llm")
    commands = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if (
            list(inspect.signature(query).parameters) == ["spark", "tables_dir"]
            and name[0] != "_"
        ):
            command = commands.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            command.add_argument(
                "--tables", required=True, help="folder of the input tables"
            )
            command.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
