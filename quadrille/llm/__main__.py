"""Run one corpus query over a data folder, and store its result as a new Parquet table."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from quadrille import filesystem
from quadrille.llm import queries
from quadrille.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="quadrille.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "sf_dir"]:
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(query).replace("%", "%%")
            )
            subparser.set_defaults(query=query)
            subparser.add_argument("folder")
            subparser.add_argument("output")
    args = parser.parse_args(argv)

    spark = build_session(f"quadrille {args.name}", args.master)
    filesystem.require_absent(spark, args.output)
    args.query(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
