"""The command line: every job by its name, plus single moves, additions, streams and CSV files."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfworks.definitions import Job, find_jobs
from shelfworks.integrity.checks import validate_database
from shelfworks.maintenance.additions import add_books, append_rows
from shelfworks.plans.load import LoadedTables
from shelfworks.schema import TABLES
from shelfworks.session import build_session
from shelfworks.sources import files
from shelfworks.sources.database import as_shop
from shelfworks.sources.delimited import export_csv, load_csv
from shelfworks.sources.scratch import cleaned_up
from shelfworks.sources.shop import Shop
from shelfworks.sources.snapshots import SnapshotFolder
from shelfworks.streaming import demand, reviews, stock
from shelfworks.streaming.inbox import read_inbox
from shelfworks.transfers.moves import move_book

# How an option is read, and what its help calls it, by the type of the job's parameter.
_OPTION_TYPES = {
    "int": (int, "N"),
    "str": (str, "TEXT"),
    "Output": (str, "FOLDER"),
    "date": (date.fromisoformat, "DATE"),
    "date | None": (datetime.fromisoformat, "TIME"),
    "timedelta": (lambda hours: timedelta(hours=float(hours)), "HOURS"),
}

# Each stream's starter, the feeds that it reads from the inbox, and whether it needs the shop.
_STREAMS = {
    "transfers": (stock.start_transfers, ["move_requests"], True),
    "hourly_requests": (demand.start_hourly_requests, ["move_requests"], False),
    "picking_sessions": (demand.start_picking_sessions, ["move_requests"], False),
    "review_inserts": (reviews.start_review_inserts, ["insert_feed"], True),
    "book_ratings": (reviews.start_book_ratings, ["reviews"], True),
    "review_links": (reviews.start_review_links, ["reviews", "book_reviews"], True),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit code is 1 for a failed audit or a refused move."""
    args = build_parser().parse_args(argv)
    settings = {"spark.checkpoint.dir": args.work_dir} if args.work_dir else None
    spark = spark or build_session(settings)
    with cleaned_up(spark):
        return args.run(spark, args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shelfworks", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        name: str, run: Callable, documented: Callable | None = None
    ) -> ArgumentParser:
        description = inspect.getdoc(documented or run)
        summary = description.splitlines()[0].replace("%", "%%")
        options = commands.add_parser(name, help=summary, description=description)
        options.set_defaults(run=run)
        options.add_argument(
            "--work-dir",
            metavar="FOLDER",
            help="for intermediate tables: spark.checkpoint.dir",
        )
        return options

    for name, job in find_jobs().items():
        _add_job_options(
            _add_source_options(command(name, partial(_run_job, job), job)), job
        )

    move = _add_source_options(command("move_book", _move_book))
    move.add_argument("--from-store", type=int, required=True)
    move.add_argument("--to-store", type=int, required=True)
    move.add_argument("--isbn", required=True)
    move.add_argument("--quantity", type=int, default=1)

    stream = _add_source_options(command("stream", _stream))
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="holds a folder of Parquet files per feed"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch this often, such as '1 minute'"
    )
    stream.add_argument(
        "--batch-bytes", type=int, metavar="N", help="cut a backlog into batches"
    )

    export = _add_source_options(command("export_csv", _export_csv))
    export.add_argument("--table", choices=TABLES, required=True)

    load = command("load_csv", _load_csv)
    load.add_argument("source", help="a folder of CSV files")
    load.add_argument("--table", choices=TABLES, required=True)
    load.add_argument(
        "--crlf", action="store_true", help="rows end in CR LF rather than LF"
    )

    adders = [
        command(add.__name__, partial(_add, add), add)
        for add in (add_books, append_rows)
    ]
    for options in adders:
        options.add_argument(
            "source", help="a folder with one <table>.parquet per offered table"
        )
        options.add_argument(
            "--to",
            metavar="FOLDER",
            required=True,
            help="the output of a load or of this command",
        )

    for options in (move, stream, export, load, *adders):
        options.add_argument("--output", metavar="FOLDER", required=True)
    return parser


def _add_source_options(options: ArgumentParser) -> ArgumentParser:
    options.add_argument("source", help="a folder with one <table>.parquet per table")
    options.add_argument(
        "--loaded",
        metavar="FOLDER",
        help="read the stored tables from a load's output instead",
    )
    options.add_argument(
        "--latest",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "FOLDER"),
        help="read a table from the newest snapshot in a job's output folder instead",
    )
    return options


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_options(options: ArgumentParser, job: Job) -> None:
    for parameter in _get_job_parameters(job):
        read, placeholder = _OPTION_TYPES[parameter.annotation]
        flag = f"--{parameter.name.replace('_', '-')}"
        add = partial(options.add_argument, flag, type=read, metavar=placeholder)
        if parameter.name == "output":
            add(required=True, help="where the job writes its snapshots")
        elif parameter.name == "as_of":
            add(help="default: now")
        else:
            add(default=parameter.default, help="default: %(default)s")
    options.add_argument(
        "--save", metavar="FOLDER", help="write the result there as Parquet"
    )
    options.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )


def _load_shop(spark: SparkSession, args: Namespace) -> Shop:
    shop = Shop.from_folder(spark, args.source)
    if args.loaded:
        shop = LoadedTables(SnapshotFolder(spark, args.loaded).latest()).in_place_of(
            shop
        )
    newer = {
        name: SnapshotFolder(spark, folder)
        .latest()
        .read(name)
        .select(*TABLES[name].columns)
        for name, folder in args.latest
    }
    return shop.replace(**newer)


def _run_job(job: Job, spark: SparkSession, args: Namespace) -> int:
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    result = job(spark, _load_shop(spark, args), **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)
    if job is not validate_database:
        return 0
    passed = result.isEmpty()
    print("PASS" if passed else "FAIL")
    return 0 if passed else 1


def _move_book(spark: SparkSession, args: Namespace) -> int:
    """Move copies of one book between two stores and write the new stock."""
    call = (args.from_store, args.to_store, args.isbn, args.quantity)
    result = move_book(_load_shop(spark, args), *call, output=args.output)
    print(
        result.status
        if result.message is None
        else f"{result.status}: {result.message}"
    )
    return 0 if result.status == "moved" else 1


def _add(add: Callable[..., DataFrame], spark: SparkSession, args: Namespace) -> int:
    snapshot = SnapshotFolder(spark, args.to).latest()
    nothing = Shop.from_frames(spark)
    if files.exists(spark, snapshot.location("books")):
        held = as_shop(spark, snapshot.read)
    else:
        held = LoadedTables(snapshot).in_place_of(nothing)
    delivery = Shop.from_folder(spark, args.source)
    given = (
        name for name in TABLES if files.exists(spark, f"{args.source}/{name}.parquet")
    )
    offered = Shop.from_frames(
        spark, **{name: delivery.delivered(name) for name in given}
    )
    add(held, offered, args.output).groupBy("status").count().orderBy("status").show()
    return 0


def _stream(spark: SparkSession, args: Namespace) -> int:
    """Work through what has arrived in an inbox, resuming where the last run stopped."""
    start, feeds, needs_shop = _STREAMS[args.name]
    if needs_shop:
        start = partial(start, _load_shop(spark, args))
    streams = [read_inbox(spark, args.inbox, feed, args.batch_bytes) for feed in feeds]
    start(*streams, args.output, args.every).awaitTermination()
    return 0


def _export_csv(spark: SparkSession, args: Namespace) -> int:
    """Write a table as CSV files to a new folder."""
    export_csv(_load_shop(spark, args).delivered(args.table), args.output)
    return 0


def _load_csv(spark: SparkSession, args: Namespace) -> int:
    """Load a table from a folder of CSV files into a snapshot."""
    load_csv(spark, args.source, args.table, args.output, "\r\n" if args.crlf else "\n")
    return 0
