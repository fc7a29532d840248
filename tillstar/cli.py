"""Publish sales files, load them into a star schema, and run checks, reports and models on it."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tillstar.jobs import JOBS, JOBS_BY_SUBJECT
from tillstar.plans.compaction import compact_facts
from tillstar.plans.loading import load_csv_files
from tillstar.plans.publishing import publish_files, build_sent_report
from tillstar.plans.star import set_up_star
from tillstar.quality.counts import facts_per_file, table_counts
from tillstar.session import build_session
from tillstar.sources.csv_folder import read_csv_folder
from tillstar.sources.tables import Tables
from tillstar.sources.targets import open_star, open_target
from tillstar.sources.topics import open_topic
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming import csv_feed, live_tables, monitors, star_load
from tillstar.streaming.ordering import OutOfOrder
from tillstar.streaming.runner import Progress

LIVE_TABLES = {
    "customers": live_tables.follow_customers,
    "revenue": live_tables.follow_revenue,
    "hours": monitors.monitor_hours,
    "sending": monitors.monitor_sending,
}

OPTIONS = {
    "job": {
        "choices": JOBS,
        "metavar": "JOB",
        "help": "a name that the jobs command lists",
    },
    "table": {"choices": LIVE_TABLES},
    "--data": {"required": True, "help": "the folder of sales CSV files"},
    "--topic": {
        "required": True,
        "help": "a message folder, or kafka://HOST:PORT/NAME?group=ID",
    },
    "--star": {"required": True, "help": "a warehouse folder, or a JDBC URL"},
    "--warehouse": {"required": True, "help": "a warehouse folder"},
    "--alerts": {"required": True, "help": "the folder that alerts are appended to"},
    "--tables": {
        "required": True,
        "help": "a warehouse folder, or a folder of NAME.parquet",
    },
    "--checkpoint": {
        "required": True,
        "help": "the shared folder for this stream's progress",
    },
    "--continuous": {
        "action": "store_true",
        "help": "go on, with a batch every 10 seconds",
    },
    "--drain": {
        "action": "store_true",
        "help": "at the end, stop waiting for lagging partitions",
    },
    "--strict": {
        "action": "store_true",
        "help": "halt at the first unloadable message",
    },
    "--take-over": {"help": "a folder with an existing star whose rows are copied in"},
    "--pace": {"type": float, "help": "the most messages to send per second"},
    "--files-per-batch": {"type": int, "default": csv_feed.FILES_PER_BATCH},
    "--versions-kept": {
        "type": int,
        "default": 1,
        "help": "how many commits must stay readable",
    },
    "--output": {
        "help": "where the job keeps what it writes; without it nothing is kept"
    },
    "--result": {"help": "a new folder that gets the whole result as Parquet"},
    "--show": {
        "type": int,
        "default": 50,
        "help": "how many rows of a report to print",
    },
}


def init(spark: SparkSession, args: Namespace) -> None:
    """Create the seven star schema tables if they do not exist."""
    existing_tables = Tables(spark, args.take_over) if args.take_over else None
    set_up_star(open_target(spark, args.star), existing_tables)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish every record in a CSV folder to the topic."""
    files = read_csv_folder(spark, args.data)
    publish_files(files, open_topic(spark, args.topic), args.pace)
    build_sent_report(files.index).orderBy("source_file").show(
        args.show, truncate=False
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Watch a CSV folder and publish the records of each new file to the topic."""
    topic = open_topic(spark, args.topic)
    csv_feed.watch_folder(
        spark, args.data, topic, _build_progress(args), args.files_per_batch
    )


def probe(spark: SparkSession, args: Namespace) -> None:
    """Publish a CSV folder to an empty topic and read it back to check for message loss."""
    files = read_csv_folder(spark, args.data)
    topic = open_topic(spark, args.topic)
    csv_feed.verify_round_trip(files, topic).orderBy("source_file").show(
        args.show, truncate=False
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the star schema."""
    job = star_load.load_stream_strictly if args.strict else star_load.load_stream
    job(
        open_topic(spark, args.topic),
        open_target(spark, args.star),
        _build_progress(args),
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV folder directly into the star schema and print the row counts."""
    load_csv_files(read_csv_folder(spark, args.data), open_target(spark, args.star))
    check(spark, args)


def check(spark: SparkSession, args: Namespace) -> None:
    """Print row counts per star schema table and fact counts per source file."""
    star = open_star(spark, args.star)
    table_counts(star).show()
    facts_per_file(star).show(args.show, truncate=False)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table up to date from the topic."""
    target = Warehouse(spark, args.warehouse)
    LIVE_TABLES[args.table](
        open_topic(spark, args.topic), target, _build_progress(args)
    )


def alert(spark: SparkSession, args: Namespace) -> None:
    """Append alerts for streamed sales whose totals deviate widely from the stored list prices."""
    topic = open_topic(spark, args.topic)
    star = open_star(spark, args.star)
    monitors.monitor_prices(topic, star, args.alerts, _build_progress(args))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the fact table into a few files per sale month."""
    compact_facts(Warehouse(spark, args.warehouse))


def unused(spark: SparkSession, args: Namespace) -> None:
    """List the warehouse paths that the retained commits do not reference."""
    warehouse = Warehouse(spark, args.warehouse)
    versions_to_keep = args.versions_kept
    for path in warehouse.old_commits(versions_to_keep) + warehouse.unused_folders(
        versions_to_keep
    ):
        print(path)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a job on a folder of tables."""
    job_kwargs = {"output": args.output} if args.output else {}
    result_df = JOBS[args.job](spark, args.tables, **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(args.show, truncate=False)


COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    init: "--star --take-over",
    publish: "--data --topic --pace --show",
    watch: "--data --topic --checkpoint --continuous --files-per-batch",
    probe: "--data --topic --show",
    load: "--topic --star --checkpoint --continuous --drain --strict",
    backfill: "--data --star --show",
    check: "--star --show",
    follow: "table --topic --warehouse --checkpoint --continuous --drain",
    alert: "--topic --star --alerts --checkpoint --continuous",
    compact: "--warehouse",
    unused: "--warehouse --versions-kept",
    run: "job --tables --output --result --show",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.add_parser("jobs", help="List the jobs that run takes.").set_defaults(
        command=None
    )
    args = parser.parse_args(argv)

    if args.command is None:
        _print_jobs()
        return 0
    if args.command is run and args.output:
        if "output" not in inspect.signature(JOBS[args.job]).parameters:
            parser.error(
                f"{args.job} writes no tables; use --result to keep its result"
            )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    # Micro-batch failures propagate here, so suppress Py4J's duplicate error logs.
    logging.getLogger("py4j").setLevel(logging.CRITICAL)
    try:
        args.command(build_session(f"tillstar {args.command.__name__}"), args)
    except (FileNotFoundError, OutOfOrder, star_load.UnloadableMessage) as error:
        print(f"tillstar: {error}", file=sys.stderr)
        return 1
    return 0


def _build_progress(args: Namespace) -> Progress:
    return Progress(args.checkpoint, args.continuous, getattr(args, "drain", False))


def _print_jobs() -> None:
    for subject, jobs in JOBS_BY_SUBJECT.items():
        print(f"{subject}:")
        for job in jobs:
            print(f"  {job.__name__:28}{inspect.getdoc(job).splitlines()[0]}")
