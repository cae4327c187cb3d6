"""Command-line interface to run the reminder cycle or any query, or ingest the source tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gavelpost.catalog import all_queries, summary
from gavelpost.domain import (
    CURRENT_RULES,
    KINDS,
    LEGACY_RULES,
    LISTED_END,
    TENANT_RULES,
    Run,
)
from gavelpost.jobs.history import read_bidder_timelines, update_history
from gavelpost.jobs.ingest import import_database, load_dump
from gavelpost.jobs.reminders import reminder_cycle
from gavelpost.session import build_session
from gavelpost.sources.database import Database
from gavelpost.sources.schemas import SPECS, SourceError
from gavelpost.sources.snapshot import open_source
from gavelpost.storage.runs import RunConflictError
from gavelpost.storage.scratch import staging_scope
from gavelpost.streaming.feeds import REPLAYS, FeedConfig

RULES = {"current": CURRENT_RULES, "legacy": LEGACY_RULES, "tenant": TENANT_RULES}

log = logging.getLogger("gavelpost")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for invalid source tables or a run conflict."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:36}{summary(query)}" for name, query in all_queries().items()
            )
        )
        return 0
    if "run_id" in options:
        try:
            options.run = _run(options)
        except ValueError as error:
            parser.error(str(error))
    if options.command == "query":
        params = inspect.signature(all_queries()[options.name]).parameters
        if unknown := [
            name for name, _ in options.set + options.table if name not in params
        ]:
            parser.error(f"{options.name} has no parameters {unknown}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with staging_scope():
            result = options.action(build_session(options.master), options)
            if options.save:
                result.write.parquet(options.save)
            else:
                result.show(truncate=60)
    except (SourceError, RunConflictError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_cycle_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    tables = open_source(spark, options.source)
    return reminder_cycle(spark, tables, options.run, options.out, options.kinds)


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = all_queries()[options.name]
    common = {
        "run": options.run,
        "now": options.run.now,
        "lot_end": options.run.lot_end,
        "out": options.out,
        "until": options.until,
        "feed": FeedConfig(
            folder=options.feed,
            bytes_per_batch=options.batch_bytes,
            replay=options.replay,
            updates=options.updates,
            every=options.every,
        ),
    }
    kwargs = {
        name: common[name]
        for name in inspect.signature(query).parameters
        if name in common
    }
    overrides = {name: _parse_value(text) for name, text in options.set}
    input_dfs = {name: spark.read.parquet(path) for name, path in options.table}
    return query(
        spark, open_source(spark, options.source), **kwargs, **overrides, **input_dfs
    )


def _run_history_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.update:
        update_history(spark, options.out)
    return read_bidder_timelines(spark, options.out, options.user_ids).orderBy(
        "user_id", "entry_no"
    )


def _run_import_database_command(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    jdbc_options = json.loads(options.connection.read_text())
    database = Database(jdbc_options.pop("url"), jdbc_options, options.connections)
    return import_database(spark, database, options.out, options.rows_per_file)


def _run_load_dump_command(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    return load_dump(spark, options.dump, options.table, options.out)


def _run(options: argparse.Namespace) -> Run:
    return Run(
        f"{options.now:%Y%m%dT%H%M%S}" if options.run_id is None else options.run_id,
        options.now,
        rules=RULES[options.rules],
        script_interval_hours=options.interval,
        main_account_id=options.main_account,
        template_keys=dict(options.template),
        names=dict(options.label),
        lot_end=options.lot_end,
        mailbox_limit=options.mailbox_limit,
    )


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_value(text: str) -> object:
    """Parse a value as JSON, such as a number or list, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gavelpost", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    def add_command(name: str, handler: object, text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=text, description=text)
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        subparser.add_argument(
            "--out", required=name != "query", help="folder for stored outputs"
        )
        subparser.add_argument(
            "--save", help="new Parquet folder for the result, instead of a preview"
        )
        return subparser

    cycle = add_command(
        "cycle", _run_cycle_command, "run the reminder jobs and commit their outputs"
    )
    cycle.add_argument("--kinds", nargs="+", choices=KINDS, default=KINDS)
    _add_run_options(cycle, required=True)

    query = add_command(
        "query", _run_query_command, "run a job, report, stream, model or step by name"
    )
    query.add_argument("name", choices=all_queries(), metavar="NAME", help="see 'list'")
    query.add_argument(
        "--feed", help="folder in which a stream's files arrive, by table"
    )
    query.add_argument(
        "--every", help="keep a stream running at this interval, like '1 minute'"
    )
    query.add_argument(
        "--updates", help="folder of newer versions of a stream's other tables"
    )
    query.add_argument("--replay", choices=REPLAYS, default=FeedConfig.replay)
    query.add_argument("--batch-bytes", type=int, default=FeedConfig.bytes_per_batch)
    query.add_argument(
        "--until", type=datetime.fromisoformat, help="how far a dispatch may go"
    )
    _add_key_value_option(
        query, "--set", "PARAMETER=VALUE", "a further parameter of the query"
    )
    _add_key_value_option(
        query, "--table", "PARAMETER=PATH", "a parameter that takes a Parquet table"
    )
    _add_run_options(query, required=False)

    history = add_command(
        "history",
        _run_history_command,
        "show what some bidders were sent, and what not",
    )
    history.add_argument("user_ids", nargs="+", type=int, metavar="USER_ID")
    history.add_argument(
        "--update", action="store_true", help="first add the newest decisions"
    )

    database = add_command(
        "import-database",
        _run_import_database_command,
        "land a snapshot of the database",
    )
    database.add_argument(
        "connection", type=Path, help="JSON file with 'url' and JDBC options"
    )
    database.add_argument("--connections", type=int, default=Database.connections)
    database.add_argument(
        "--rows-per-file", type=int, help="sort and bucket the large tables"
    )

    dump = add_command(
        "load-dump",
        _run_load_dump_command,
        "load a tab-separated dump as a typed table",
    )
    dump.add_argument("table", choices=[name for name in SPECS if name != "accounts"])
    dump.add_argument("dump", help="file or folder of the dump")
    return parser


def _add_run_options(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--source", required=True, help="folder of Parquet tables, or of snapshots"
    )
    parser.add_argument(
        "--run-id", required=required, help="a retry repeats it, with its clock"
    )
    parser.add_argument(
        "--now",
        required=required,
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="the clock in ISO format; UTC unless it has an offset",
    )
    parser.add_argument("--rules", choices=RULES, default="current")
    parser.add_argument(
        "--main-account", type=int, help="by default the smallest account id"
    )
    parser.add_argument(
        "--interval",
        type=int,
        default=Run.script_interval_hours,
        help="hours between calls, for accounts without a cursor",
    )
    parser.add_argument(
        "--lot-end", default=LISTED_END, help="SQL for when a timed lot ends"
    )
    parser.add_argument(
        "--mailbox-limit", type=int, help="the most messages per mailbox and run"
    )
    _add_key_value_option(
        parser, "--template", "KIND=KEY", "another template for a kind"
    )
    _add_key_value_option(
        parser, "--label", "KIND=NAME", "a kind's label in the audit log"
    )


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, text: str
) -> None:
    parser.add_argument(
        flag,
        type=_parse_assignment,
        action="append",
        default=[],
        metavar=metavar,
        help=text,
    )
