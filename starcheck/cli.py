"""Run warehouse loads, streaming jobs and reports.

Exits with 0 on success, 1 if a load or an enforced check failed, and 2 for an invalid or missing
argument, in which case nothing has been started or written.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starcheck import model
from starcheck.catalog import discover_queries, get_query_options
from starcheck.errors import GateFailed, LoadFailed, NoSuchTable
from starcheck.model import Masters
from starcheck.operators.loads import compact_table, truncate_tables
from starcheck.plans import (
    batch,
    feeds,
    holds,
    market,
    masters,
    orders,
    schedules,
    staging,
)
from starcheck.runtime import build_session, checkpoint
from starcheck.sources.step_log import SUCCEEDED, read_step_log
from starcheck.sources.tables import scan_table
from starcheck.sources.warehouse import Warehouse
from starcheck.streaming.jobs import STREAM_JOBS

MASTER_UPLOADS = {
    "product": model.PRODUCT_UPLOAD,
    "manufacturer": model.MANUFACTURER_UPLOAD,
    "class-map": model.CLASS_MAP_UPLOAD,
}
HOLD_STRATEGIES = {
    "all": holds.hold_doubtful,
    "resent": holds.hold_resent,
    "unusual": holds.hold_unusual,
}
# Status columns used by reports, each mapped to the value that indicates a failure.
CHECK_FAILURE_VALUES = {"passed": False, "stale": True}
PATH_OPTIONS = {
    "--input": "folder of the input tables, one <name>.parquet each",
    "--warehouse": "folder of the warehouse",
    "--uploads": "upload folder, or a folder that holds upload_files.parquet",
    "--landing": "folder in which new files arrive",
}

logger = logging.getLogger("starcheck")


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{_get_docstring_summary(query)}")
        return 0
    if args.command == "report":
        args.options = _parse_report_options(
            parser, discover_queries()[args.name], args.set
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except (GateFailed, LoadFailed, NoSuchTable) as exc:
        logger.error("%s", exc)
        return 1


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "starcheck", description=__doc__, allow_abbrev=False
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(handler), allow_abbrev=False
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(option, required=True, help=PATH_OPTIONS[option])
        return subparser

    batch_parser = add_command("batch", _batch, "--input", "--warehouse")
    batch_parser.add_argument(
        "--batch-id", default=str(date.today()), help="give it again to resume"
    )
    batch_parser.add_argument("--stop-after", choices=list(batch.LOADS))

    import_parser = add_command("import", _import, "--input", "--warehouse")
    import_parser.add_argument(
        "tables", nargs="+", choices=list(staging.STORED_SCHEMAS)
    )

    truncate_parser = add_command("truncate", _truncate, "--warehouse")
    truncate_parser.add_argument("table")
    truncate_parser.add_argument("second_table", nargs="?")

    master_parser = add_command("master", _master, "--uploads", "--warehouse")
    master_parser.add_argument("kind", choices=list(MASTER_UPLOADS))
    master_parser.add_argument(
        "--load-date", type=int, help="yymmdd, stored as create_date"
    )

    monthly_parser = add_command("monthly", _monthly, "--uploads", "--warehouse")
    monthly_parser.add_argument(
        "--hold",
        choices=list(HOLD_STRATEGIES),
        help="screen deliveries before the rebuild",
    )

    add_command("schedule", _schedule, "--warehouse").add_argument(
        "name", choices=schedules.SCHEDULES
    )
    add_command("quarantine", _quarantine, "--warehouse")
    add_command("rebuild", _rebuild, "--warehouse")
    add_command("patch", _patch, "--input", "--warehouse")
    add_command("screen", _screen, "--warehouse").add_argument(
        "--hold", choices=HOLD_STRATEGIES, default="all"
    )
    release_parser = add_command("release", _release, "--warehouse")
    release_parser.add_argument(
        "deliveries", nargs="*", type=int, help="their ids; all if none is given"
    )
    add_command("merge", _merge, "--input", "--warehouse")
    add_command("repair", _repair, "--warehouse")
    add_command("catch-up", _catch_up, "--input", "--warehouse")

    watch_parser = add_command("watch", _watch, "--landing", "--warehouse")
    watch_parser.add_argument("job", choices=list(STREAM_JOBS))
    watch_parser.add_argument(
        "--every", help="keep running, with a trigger such as '5 minutes'"
    )

    report_parser = add_command("report", _report)
    source_group = report_parser.add_mutually_exclusive_group(required=True)
    for option in ("--input", "--warehouse"):
        source_group.add_argument(option, help=PATH_OPTIONS[option])
    report_parser.add_argument(
        "name", choices=list(discover_queries()), metavar="name", help="see 'list'"
    )
    report_parser.add_argument(
        "--set", action="append", default=[], metavar="OPTION=VALUE"
    )

    drift_parser = add_command("drift", _drift, "--warehouse")
    sql_parser = add_command("sql", _sql, "--warehouse")
    sql_parser.add_argument("statement")
    for output_parser in (
        report_parser,
        drift_parser,
        sql_parser,
        add_command("log", _log, "--warehouse"),
    ):
        output_parser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
        output_parser.set_defaults(enforce=False)
    for check_parser in (report_parser, drift_parser, sql_parser):
        check_parser.add_argument(
            "--enforce",
            action="store_true",
            help="fail on a row that has not passed or is stale, or on any row without a verdict",
        )

    add_command("compact", _compact, "--warehouse").add_argument("table")
    subparsers.add_parser("list", help="Name all reports, dry runs and replays.")
    return parser


def _batch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Refresh the customer dimension and rebuild both fact tables."""
    warehouse = Warehouse(spark, args.warehouse)
    statuses = batch.run_batch(warehouse, args.input, args.batch_id, args.stop_after)
    return 0 if set(statuses.values()) == {SUCCEEDED} else 1


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy input tables into the warehouse without validation."""
    staging.import_tables(Warehouse(spark, args.warehouse), args.input, args.tables)


def _truncate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Truncate one or two tables, keeping their definitions."""
    warehouse = Warehouse(spark, args.warehouse)
    truncate_tables(warehouse, args.table, args.second_table)
    if feeds.RAW_SALES in (args.table, args.second_table):
        feeds.reset_feed_ledger(warehouse)


def _master(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a master table from its uploaded workbooks."""
    warehouse = Warehouse(spark, args.warehouse)
    masters.load_master(
        warehouse, args.uploads, MASTER_UPLOADS[args.kind], args.load_date
    )


def _monthly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest delivered sales files, rebuild the market fact table and record its gaps."""
    warehouse = Warehouse(spark, args.warehouse)
    market.load_month(
        warehouse,
        args.uploads,
        Masters.stored(warehouse),
        HOLD_STRATEGIES.get(args.hold),
    )


def _schedule(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily or monthly quality gates on the stored tables and publish only if they pass."""
    schedules.SCHEDULES[args.name](Warehouse(spark, args.warehouse))


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine order lines with no matching customer and sales with no matching master row."""
    schedules.quarantine_unmatched(Warehouse(spark, args.warehouse))


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the market fact table from the stored sales and master tables."""
    market.rebuild_stored_fact(Warehouse(spark, args.warehouse))


def _patch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert requested products missing from the master and rebuild the market fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    requests = scan_table(spark, args.input, "product_master_patch")
    sales = warehouse.table(market.RAW_SALES).read()
    market.patch_and_rebuild(
        warehouse, requests, sales, Masters.stored(warehouse).class_map
    )


def _screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Withhold re-sent and anomalous deliveries from the stored sales and market fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    holds.hold_deliveries(
        warehouse, Masters.stored(warehouse), HOLD_STRATEGIES[args.hold]
    )


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore held deliveries to the stored sales and market fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    holds.release_deliveries(
        warehouse, Masters.stored(warehouse), args.deliveries or None
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert all requested additions and corrections into the product master."""
    requests = scan_table(spark, args.input, "product_master_patch")
    masters.merge_master_requests(Warehouse(spark, args.warehouse), requests)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate the customer dimension."""
    orders.repair_customer_dim(Warehouse(spark, args.warehouse))


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the nightly order line loads missing from the warehouse."""
    order_lines = scan_table(spark, args.input, "fct_order_line")
    orders.catch_up_order_lines(Warehouse(spark, args.warehouse), order_lines)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that have landed since its last run."""
    stream = STREAM_JOBS[args.job].build(Warehouse(spark, args.warehouse), args.landing)
    if args.every:
        stream.follow(args.every)
    else:
        stream.catch_up()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, dry run or replay on input tables or warehouse tables."""
    session = (
        _create_session_with_views(spark, args.warehouse) if args.warehouse else spark
    )
    _output_result(
        discover_queries()[args.name](session, args.input, **args.options), args
    )


def _drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the stored market fact table with a recomputed one, listing stale groups first."""
    drift = market.fact_drift(Warehouse(spark, args.warehouse))
    _output_result(
        drift.orderBy(drift.stale.desc(), "datekey", "item_class_group"), args
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query against the warehouse tables."""
    _output_result(
        _create_session_with_views(spark, args.warehouse).sql(args.statement), args
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's files and print the directories it no longer needs."""
    table = Warehouse(spark, args.warehouse).table(args.table)
    compact_table(table)
    print(*table.retired_folders(), sep="\n")


def _log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the latest entries of the step log."""
    steps = read_step_log(Warehouse(spark, args.warehouse))
    _output_result(steps.orderBy(steps.logged_at.desc()), args)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    """Write the result or show its first rows, then raise on failed rows if `--enforce` is set."""
    if args.enforce:
        result = checkpoint(result)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(100, truncate=False)
    if args.enforce:
        for name in CHECK_FAILURE_VALUES.keys() & result.columns:
            result = result.filter(result[name] == CHECK_FAILURE_VALUES[name])
        if failed_count := result.count():
            raise GateFailed("the check did not pass", {"failed_rows": failed_count})


def _create_session_with_views(spark: SparkSession, warehouse_dir: str) -> SparkSession:
    """Create an isolated session with the warehouse tables registered as views."""
    session = spark.newSession()
    Warehouse(session, warehouse_dir).create_views()
    return session


def _parse_report_options(
    parser: argparse.ArgumentParser, query: Callable, settings: Sequence[str]
) -> dict[str, object]:
    defaults, options = get_query_options(query), {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in defaults:
            parser.error(
                f"{query.__name__} has no option {name!r}; it has {list(defaults)}"
            )
        try:
            options[name] = (
                value if defaults[name] is None else type(defaults[name])(value)
            )
        except ValueError:
            parser.error(f"{name} cannot be {value!r}")
    return options


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
