"""Run one corpus query over a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from gavelpost.llm import queries
from gavelpost.session import build_session
from gavelpost.storage.scratch import staging_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="gavelpost.llm", description=__doc__)
    parser.add_argument("query", choices=queries.__all__)
    parser.add_argument("--source", required=True, help="folder of Parquet tables")
    parser.add_argument(
        "--save", required=True, help="new Parquet folder for the result"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    args = parser.parse_args(argv)
    with staging_scope():
        result_df = getattr(queries, args.query)(
            build_session(args.master), args.source
        )
        result_df.write.parquet(args.save)


if __name__ == "__main__":
    main()
