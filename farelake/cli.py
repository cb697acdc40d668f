"""Load, maintain and query a bus ticketing warehouse."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from farelake.defaults import CUTOFF
from farelake.errors import FarelakeError
from farelake.plans import (
    dimensions,
    extract,
    facts,
    incremental,
    maintenance,
    publish,
    retention,
    validation,
)
from farelake.plans.refresh import refresh
from farelake.quality.audits import source_warehouse_reconciliation
from farelake.quality.checks import check_source_counts
from farelake.registry import Query, all_queries
from farelake.schemas import (
    ENTITIES,
    MART_ENTITIES,
    ROUTES,
    TRAFFIC_ENTITIES,
    TRIPS,
    Entity,
)
from farelake.scratch import scratch_scope
from farelake.session import build_session
from farelake.sources import (
    CsvExport,
    Database,
    Source,
    TableFolder,
    Warehouse,
    catalog,
    raw_tables,
)
from farelake.streaming import LIVE_TABLES
from farelake.streaming.backfill import backfill

log = logging.getLogger(__name__)

ENTITY_BY_NAME = {entity.name: entity for entity in ENTITIES}

# Option parsers, keyed by the type of the option's default value.
PARSERS = {datetime: datetime.fromisoformat, int: int, float: float}

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _build_source(
    spark: SparkSession, args: Namespace, exact_types: bool = False
) -> Source:
    if args.parquet_source:
        return TableFolder(spark, args.parquet_source, exact_types)
    if args.csv_source:
        return CsvExport(spark, args.csv_source, "\r\n" if args.crlf else "\n")
    return replace(Database.from_settings(spark), exact_types=exact_types)


def _get_selected_entities(args: Namespace) -> list[Entity]:
    return [ENTITY_BY_NAME[name] for name in args.tables]


def _get_cutoffs(warehouse: Warehouse, args: Namespace) -> extract.Cutoffs:
    if args.all_rows:
        return None
    if args.overlap_hours is None:
        return args.cutoff
    overlap = timedelta(hours=args.overlap_hours)
    return extract.next_cutoffs(
        warehouse,
        _get_selected_entities(args),
        args.run_time,
        overlap,
        first=args.cutoff,
    )


def _get_namespaces(spark: SparkSession, args: Namespace) -> publish.Namespaces:
    if not catalog.is_shared(spark):
        log.warning(
            "the views will end with this application; set spark.sql.catalogImplementation=hive to keep them"
        )
    return publish.Namespaces(args.raw_database, args.database)


def _check_source(spark: SparkSession, args: Namespace) -> DataFrame:
    """check that the source tables are readable and report their row counts"""
    return check_source_counts(_build_source(spark, args), _get_selected_entities(args))


def _import_history(spark: SparkSession, args: Namespace) -> None:
    """copy raw tables from a Parquet folder into the warehouse"""
    extract.import_history(
        TableFolder(spark, args.folder),
        Warehouse(spark, args.warehouse),
        _get_selected_entities(args),
    )


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """extract, recreate the marts and report the validation totals"""
    warehouse = Warehouse(spark, args.warehouse)
    cutoffs = _get_cutoffs(warehouse, args)
    options = {
        "only_changes": args.only_changes,
        "names": _get_namespaces(spark, args),
        "export_to": args.export_to,
    }
    return refresh(
        _build_source(spark, args),
        warehouse,
        cutoffs,
        args.run_time,
        _get_selected_entities(args),
        **options,
    ).report


def _extract(spark: SparkSession, args: Namespace) -> None:
    """append changed source rows to the raw tables"""
    warehouse = Warehouse(spark, args.warehouse)
    source = _build_source(spark, args)
    cutoffs = _get_cutoffs(warehouse, args)
    extract.extract(
        source,
        warehouse,
        _get_selected_entities(args),
        cutoffs,
        args.run_time,
        only_changes=args.only_changes,
    )


def _load_payments(spark: SparkSession, args: Namespace) -> DataFrame:
    """load valid payments and quarantine invalid ones"""
    source = _build_source(spark, args, exact_types=True)
    warehouse = Warehouse(spark, args.warehouse)
    load_result = validation.validated_payment_load(
        source, warehouse, args.cutoff, args.run_time
    )
    return load_result.verdicts.groupBy("outcome", "reason").count()


def _merge_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    """upsert changed trips into the current trips table"""
    warehouse = Warehouse.existing(spark, args.warehouse)
    batch = extract.with_version_ts(
        _build_source(spark, args).read(TRIPS, args.cutoff), TRIPS, args.run_time
    )
    return (
        dimensions.upsert_current_trips(warehouse, warehouse, batch)
        .groupBy("action")
        .count()
    )


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """recreate the live mart views without loading data, and report the validation totals"""
    return publish.publish_marts(
        Warehouse.existing(spark, args.warehouse), _get_namespaces(spark, args)
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """update the materialized marts and point the views at them, so dashboards avoid deduplicating raw history"""
    warehouse = Warehouse.existing(spark, args.warehouse)
    namespaces = _get_namespaces(spark, args)
    if args.whole_copy:
        publish.export_marts(warehouse, warehouse, namespaces.marts)
    else:
        publish.export_updated_marts(warehouse, namespaces.marts)
    publish.publish_raw(warehouse, namespaces.raw, ENTITIES)


def _write_boarding_facts(spark: SparkSession, args: Namespace) -> None:
    """write the boarding_facts table: every ride joined to its trip, route, bus and payment"""
    warehouse = Warehouse.existing(spark, args.warehouse)
    facts.store_boarding_facts(warehouse, warehouse, _get_namespaces(spark, args).marts)


def _expire_personal_data(spark: SparkSession, args: Namespace) -> None:
    """clear names and accounts from records past retention, and print the superseded folders that still contain them"""
    warehouse = Warehouse.existing(spark, args.warehouse)
    for expiry in retention.expire_rider_details(
        warehouse, timedelta(days=args.retention_days), args.run_time
    ):
        if expiry.superseded_folders:
            log.warning(
                "%s: old rows stay on disk until the printed folders are removed",
                expiry.table_name,
            )
            print(*expiry.superseded_folders, sep="\n")


def _update_marts(spark: SparkSession, args: Namespace) -> None:
    """update the materialized daily revenue, trip operations and route history tables"""
    warehouse = Warehouse.existing(spark, args.warehouse)
    incremental.update_daily_revenue(warehouse)
    incremental.update_trip_operations(warehouse)
    dimensions.store_route_versions(warehouse.history(ROUTES), warehouse)


def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """list records that differ between the source and the warehouse"""
    return source_warehouse_reconciliation(
        _build_source(spark, args), Warehouse.existing(spark, args.warehouse)
    )


def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """snapshot the current rows, so reports only need to deduplicate later loads"""
    warehouse = Warehouse.existing(spark, args.warehouse)
    for entity in _get_selected_entities(args):
        log.info(
            "stored %d current rows of %s",
            warehouse.take_snapshot(entity),
            entity.raw_name,
        )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """compact raw tables, keeping only their current rows"""
    for entity in _get_selected_entities(args):
        maintenance.compact(Warehouse.existing(spark, args.warehouse), entity)


def _purge_deleted_boardings(spark: SparkSession, args: Namespace) -> DataFrame:
    """purge boardings that were hard-deleted at the source"""
    warehouse = Warehouse.existing(spark, args.warehouse)
    return maintenance.purge_hard_deletes(
        _build_source(spark, args), warehouse, args.max_share
    )


def _tables(spark: SparkSession, args: Namespace) -> None:
    """list the tables stored in the warehouse"""
    print(*Warehouse.existing(spark, args.warehouse).table_names(), sep="\n")


def _print_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """list unused folders for one table or for all tables"""
    warehouse = Warehouse(spark, args.warehouse)
    for name in [args.table] if args.table else warehouse.table_names():
        for path in warehouse.table(name).unused_folders():
            print(path)


def _show_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """read a table stored in the warehouse"""
    return Warehouse(spark, args.warehouse).table(args.table).read()


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """stream new files from an inbox folder into a live table"""
    live_table = LIVE_TABLES[args.name](Warehouse(spark, args.warehouse))
    if args.backfill_from:
        backfill(live_table, raw_tables(spark, args.backfill_from), args.inbox)
    live_table.follow(args.inbox, args.every)
    return live_table.read()


def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a SQL statement against the marts and the raw_ and current_ views"""
    publish.create_session_views(Warehouse.existing(spark, args.warehouse), ENTITIES)
    return spark.sql(args.statement)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a report, audit, model or dry run by name"""
    query = all_queries()[args.name]
    return query(
        spark,
        args.location,
        **{name: getattr(args, name) for name in _get_optional_params(query)},
    )


def _get_optional_params(query: Query) -> dict[str, object]:
    """Return a query's optional parameters and their defaults. Each is exposed as a CLI option."""
    parameters = inspect.signature(query).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
    return defaults | (
        {"run_time": datetime.now(UTC)} if "run_time" in defaults else {}
    )


def _add_source_args(parser: ArgumentParser) -> None:
    source_group = parser.add_argument_group(
        "source (default: the database in FARELAKE_DB_URL)"
    )
    format_group = source_group.add_mutually_exclusive_group()
    format_group.add_argument("--parquet-source", metavar="FOLDER")
    format_group.add_argument("--csv-source", metavar="FOLDER")
    source_group.add_argument(
        "--crlf", action="store_true", help="the CSV records end in CR LF"
    )


def _add_warehouse_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, metavar="FOLDER")


def _add_namespace_args(parser: ArgumentParser) -> None:
    parser.add_argument("--database", default="marts", help="default: %(default)s")
    parser.add_argument("--raw-database", default="raw", help="default: %(default)s")


def _add_cutoff_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        default=CUTOFF,
        help="default: %(default)s",
    )


def _add_run_time_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )


def _add_incremental_args(parser: ArgumentParser) -> None:
    range_group = parser.add_mutually_exclusive_group()
    range_group.add_argument(
        "--overlap-hours",
        type=float,
        help="read only from this long before each table's newest stored change",
    )
    range_group.add_argument(
        "--all-rows",
        action="store_true",
        help="read the whole source, also rows without timestamps",
    )
    parser.add_argument(
        "--only-changes",
        action="store_true",
        help="do not append rows that are already stored",
    )


def _make_tables_arg_adder(
    default_entities: Sequence[Entity] = (),
) -> Callable[[ArgumentParser], object]:
    default_names = [entity.name for entity in default_entities]
    return lambda parser: parser.add_argument(
        "--tables",
        nargs="+",
        choices=ENTITY_BY_NAME,
        default=default_names,
        required=not default_names,
    )


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result as Parquet to a new folder",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="otherwise, how many rows to print"
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="farelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *arg_adders: Callable[[ArgumentParser], object]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_args in arg_adders:
            add_args(subparser)
        return subparser

    load_args = (
        _add_source_args,
        _add_warehouse_arg,
        _add_cutoff_arg,
        _add_run_time_arg,
    )
    add_command(
        "check-source",
        _check_source,
        _add_source_args,
        _make_tables_arg_adder(ENTITIES),
        _add_output_args,
    )
    add_command(
        "import-history",
        _import_history,
        _add_warehouse_arg,
        _make_tables_arg_adder(ENTITIES),
    ).add_argument("folder")
    refresh_args = (
        *load_args,
        _add_incremental_args,
        _make_tables_arg_adder(MART_ENTITIES),
        _add_namespace_args,
        _add_output_args,
    )
    add_command("refresh", _refresh, *refresh_args).add_argument(
        "--export-to",
        metavar="DATABASE",
        help="publish stored marts there, instead of live views",
    )
    add_command(
        "extract",
        _extract,
        *load_args,
        _add_incremental_args,
        _make_tables_arg_adder(ENTITIES),
    )
    add_command("load-payments", _load_payments, *load_args, _add_output_args)
    add_command("merge-trips", _merge_trips, *load_args, _add_output_args)
    add_command(
        "publish", _publish, _add_warehouse_arg, _add_namespace_args, _add_output_args
    )
    add_command(
        "export", _export, _add_warehouse_arg, _add_namespace_args
    ).add_argument(
        "--whole-copy",
        action="store_true",
        help="write every mart afresh as a table of its own",
    )
    add_command("facts", _write_boarding_facts, _add_warehouse_arg, _add_namespace_args)
    add_command(
        "expire", _expire_personal_data, _add_warehouse_arg, _add_run_time_arg
    ).add_argument("--retention-days", type=float, required=True)
    add_command("update", _update_marts, _add_warehouse_arg)
    add_command(
        "reconcile", _reconcile, _add_source_args, _add_warehouse_arg, _add_output_args
    )
    add_command(
        "snapshot",
        _snapshot,
        _add_warehouse_arg,
        _make_tables_arg_adder(TRAFFIC_ENTITIES),
    )
    add_command("compact", _compact, _add_warehouse_arg, _make_tables_arg_adder())
    add_command(
        "purge",
        _purge_deleted_boardings,
        _add_source_args,
        _add_warehouse_arg,
        _add_output_args,
    ).add_argument(
        "--max-share",
        type=float,
        default=0.05,
        help="fail rather than purge more of the rows; default: %(default)s",
    )
    add_command("tables", _tables, _add_warehouse_arg)
    add_command("unused", _print_unused_folders, _add_warehouse_arg).add_argument(
        "table", nargs="?"
    )
    add_command("show", _show_table, _add_warehouse_arg, _add_output_args).add_argument(
        "table"
    )
    add_command("sql", _run_sql, _add_warehouse_arg, _add_output_args).add_argument(
        "statement"
    )

    stream_parser = add_command("stream", _stream, _add_warehouse_arg, _add_output_args)
    stream_parser.add_argument("name", choices=LIVE_TABLES)
    stream_parser.add_argument("--inbox", required=True, metavar="FOLDER")
    stream_parser.add_argument(
        "--backfill-from", metavar="LOCATION", help="first deliver these raw tables"
    )
    stream_parser.add_argument(
        "--every", help='such as "1 minute"; default: stop once caught up'
    )

    query_subparsers = add_command("run", _run_query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in all_queries().items():
        subparser = query_subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "location", help="a warehouse, or a folder of Parquet tables"
        )
        _add_output_args(subparser)
        for param_name, default in _get_optional_params(query).items():
            parse = PARSERS.get(type(default), str)
            subparser.add_argument(
                f"--{param_name.replace('_', '-')}",
                type=parse,
                default=default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return exit code 0 on success. Failed commands are safe for a scheduler to retry."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            result = args.command(spark, args)
            if result is not None and args.output:
                result.write.parquet(args.output)
            elif result is not None:
                result.show(args.rows, truncate=False)
    except FarelakeError as error:
        log.error("%s", error)
        return 1
    return 0
