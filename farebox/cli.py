"""Command-line interface for running the feed-to-warehouse pipeline steps or a single job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.columns import MissingColumnsError
from farebox.plans.feed import jobs as feed
from farebox.plans.feed.raw_table import refresh_raw_table
from farebox.plans.feed.snapshot_folder import SnapshotFolder
from farebox.plans.feed.snapshots import MAX_AGE
from farebox.plans.maintenance import jobs as maintenance
from farebox.plans.maintenance.retention import superseded_folders
from farebox.plans.models import jobs as models
from farebox.plans.quality import jobs as quality
from farebox.plans.reports import jobs as reports
from farebox.plans.sheets import jobs as sheets
from farebox.plans.sheets.loading import (
    NothingToLoadError,
    load_master,
    load_master_from_chunks,
    load_uniform_master,
)
from farebox.plans.warehouse import jobs as warehouse
from farebox.plans.warehouse.build import TABLES, BuildRefusedError, WarehouseBuild
from farebox.plans.warehouse.external import (
    get_configured_database,
    publish_to_database,
)
from farebox.plans.warehouse.master import MASTER_TABLE
from farebox.session import build_session
from farebox.sinks.database import Database, TableNotFoundError
from farebox.sources.csv_files import MalformedCsvError, read_pieces
from farebox.sources.paged_feed import HttpPages, Paging
from farebox.streaming import jobs as streaming

log = logging.getLogger(__name__)

# Input errors are reported with a message and exit code 1 instead of a stack trace.
_INPUT_ERRORS = (
    BuildRefusedError,
    FileNotFoundError,
    MalformedCsvError,
    MissingColumnsError,
    NothingToLoadError,
    TableNotFoundError,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that run on a directory of input tables, keyed by name."""
    return {
        name: member
        for module in (
            feed,
            sheets,
            warehouse,
            quality,
            maintenance,
            reports,
            models,
            streaming,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in get_all_jobs().items():
            print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("farebox").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    target = Database(spark, arguments.database, arguments.root)
    target.repair_catalog()
    try:
        arguments.run(arguments, target)
    except _INPUT_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farebox", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs.")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace, Database], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--root", required=True, help="folder in which the tables are stored"
        )
        subparser.add_argument(
            "--database", default="transit", help="their namespace in the catalog"
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command("refresh-feed", _refresh_feed)
    refresh_parser.add_argument(
        "feeds", help="CSV file with the columns feed_id and url"
    )
    refresh_parser.add_argument(
        "--max-age-days",
        type=int,
        default=MAX_AGE.days,
        help="how long a snapshot is reused",
    )
    refresh_parser.add_argument(
        "--page-size", type=int, default=Paging.page_size, help="records per request"
    )
    refresh_parser.add_argument(
        "--connections",
        type=int,
        default=Paging.connections_per_feed,
        help="connections per feed",
    )
    refresh_parser.add_argument(
        "--order-by",
        help="field by which the server sorts, so that pages do not overlap",
    )

    load_parser = add_command("load-master", _load_master)
    load_parser.add_argument("path", help="a CSV sheet, or a folder or glob of sheets")
    layout_group = load_parser.add_mutually_exclusive_group()
    layout_group.add_argument(
        "--one-sheet",
        action="store_true",
        help="a single file of any size, with any line breaks",
    )
    layout_group.add_argument(
        "--one-layout",
        action="store_true",
        help="all files share one header and may be of any size",
    )
    load_parser.add_argument(
        "--multi-line",
        action="store_true",
        help="with --one-layout: cells may hold line breaks",
    )

    build_parser = add_command("build", _build)
    build_parser.add_argument(
        "--strict", action="store_true", help="publish only if no rule is violated"
    )
    build_parser.add_argument(
        "--build-id", help="name of the build; give it again to resume one that stopped"
    )

    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument("url", help="JDBC address of the database")

    run_parser = add_command("run", _run_job)
    run_parser.add_argument(
        "job",
        choices=get_all_jobs(),
        metavar="job",
        help="a name from the command 'list'",
    )
    run_parser.add_argument(
        "--data",
        help="folder of input tables; by default, the job reads the master under --root",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    add_command("superseded", _list_superseded)
    return parser


def _refresh_feed(arguments: argparse.Namespace, target: Database) -> None:
    """Download the feeds that have no fresh snapshot, and replace the raw table."""
    spark, now = target.spark, datetime.now(UTC)
    feeds_df = spark.read.csv(
        arguments.feeds, "feed_id bigint, url string", header=True, mode="FAILFAST"
    )
    order_params = {"$order": arguments.order_by} if arguments.order_by else {}
    paging = Paging(
        arguments.page_size,
        connections_per_feed=arguments.connections,
        params=order_params,
    )
    source = HttpPages(feeds_df, download_id=int(now.timestamp()), paging=paging)
    snapshot_folder = SnapshotFolder(spark, target.folder("snapshots"))
    refresh_raw_table(
        snapshot_folder, source, now, target, timedelta(days=arguments.max_age_days)
    )


def _load_master(arguments: argparse.Namespace, target: Database) -> None:
    """Replace the master table with curated CSV sheets."""
    if arguments.one_sheet:
        load_master_from_chunks(read_pieces(target.spark, arguments.path), target)
    elif arguments.one_layout:
        load_uniform_master(target.spark, arguments.path, target, arguments.multi_line)
    else:
        load_master(target.spark, arguments.path, target).rejected.rows.show(
            truncate=False
        )


def _build(arguments: argparse.Namespace, target: Database) -> None:
    """Build the warehouse from the master table."""
    build = WarehouseBuild(target.table(MASTER_TABLE), target, arguments.build_id)
    if arguments.strict:
        build.run_strict()
    else:
        build.run()
    target.table("non_numeric_profile").orderBy("severity_rank").show(
        len(build.master.columns), truncate=False
    )
    build.row_counts().show(truncate=False)


def _publish(arguments: argparse.Namespace, target: Database) -> None:
    """Replace the master and the built warehouse in a relational database."""
    tables = target.tables(MASTER_TABLE, *TABLES)
    database = get_configured_database(target.spark, arguments.url)
    publish_to_database(tables[MASTER_TABLE], tables, database).show(truncate=False)


def _run_job(arguments: argparse.Namespace, target: Database) -> None:
    """Run one job on the loaded master or on input tables, and store its result as the table <job>_result."""
    job = get_all_jobs()[arguments.job]
    parameters = inspect.signature(job).parameters
    context_kwargs = {"target": target, "root": target.folder(arguments.job)}
    job_kwargs = {
        name: value for name, value in context_kwargs.items() if name in parameters
    }
    job_kwargs |= dict(
        _parse_job_option(option, parameters) for option in arguments.set
    )
    result_df = job(target.spark, arguments.data or target.root, **job_kwargs)
    result_table = target.replace_table(f"{arguments.job}_result", result_df)
    result_table.rows.show()
    log.info("Stored %d rows in %s", result_table.row_count, result_table.path)


def _parse_job_option(
    option: str, parameters: Mapping[str, inspect.Parameter]
) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, converting the value to the type of the parameter's default."""
    type_parsers = {int: int, float: float, datetime: datetime.fromisoformat}
    parsers = {
        name: parse
        for name, param in parameters.items()
        if (parse := type_parsers.get(type(param.default)))
    }
    name, _, value = option.partition("=")
    if name not in parsers:
        raise SystemExit(
            f"Cannot set {name}; this job takes: {', '.join(parsers) or 'nothing'}"
        )
    return name, parsers[name](value)


def _list_superseded(arguments: argparse.Namespace, target: Database) -> None:
    """List directories no longer needed by any table. They can be deleted once no query is reading them."""
    for folder in superseded_folders(target):
        print(folder)
