"""The command line: one subcommand per job, for a scheduler or a person to start.

A command is a function whose name and docstring are the subcommand's name and help. If it returns rows, they are
printed, or stored where ``--output`` says.
"""

from __future__ import annotations

import argparse
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.calendar import Month
from farelake.operators import validation, zones
from farelake.plans import (
    export,
    file_skipping,
    gold,
    history,
    landing,
    maintenance,
    medallion,
    serving,
    silver,
)
from farelake.plans.lakehouse import LAYER_TABLES, SERVING_TABLES, TABLES, Lakehouse
from farelake.registry import QUERIES
from farelake.reports import by_name
from farelake.reports.estimates import estimate_distinct_routes
from farelake.session import build_session
from farelake.sources import raw_area, schemas
from farelake.sources.zone_file import read_zone_list
from farelake.streaming import aggregates, ingest
from farelake.streaming.inbox import Inbox
from farelake.streaming.serving import upsert_daily_zone

Options = argparse.Namespace

_STREAMS: dict[str, Callable[[Inbox, Lakehouse, str], object]] = {
    "bronze": lambda inbox, lake, state: ingest.ingest_bronze(
        inbox, lake.bronze, state
    ),
    "distinct": lambda inbox, lake, state: ingest.ingest_distinct(
        inbox, lake.bronze, state
    ),
    "deliveries": lambda inbox, lake, state: ingest.apply_deliveries(
        inbox, lake.bronze, state
    ),
    "silver": lambda inbox, lake, state: ingest.ingest_silver(
        inbox, lake.silver, state
    ),
    "marts": lambda inbox, lake, state: aggregates.refresh_marts(
        inbox,
        _read_zone_dimension(lake),
        lake.gold,
        state,
        silver.get_active_rules(lake.silver),
    ),
    "hourly-demand": lambda inbox, lake, state: aggregates.refresh_hourly_demand(
        inbox, lake.gold, state, silver.get_active_rules(lake.silver)
    ),
    "serving": lambda inbox, lake, state: upsert_daily_zone(inbox, lake.serving, state),
}
# How a query's parameter is read from text, by its type. Any other type reads the text itself.
_PARAMETER_PARSERS: dict[object, Callable[[str], object]] = {
    Month: Month.parse,
    Sequence[Month]: lambda text: [Month.parse(month) for month in text.split(",")],
    Sequence[str]: lambda text: text.split(",") if text else [],
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    lake = Lakehouse.at(
        build_session(), options.folder, options.raw, options.zone_list, options.export
    )
    result = options.command(lake, options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def land(lake: Lakehouse, options: Options) -> None:
    """Land one published month in the raw area, replacing only that month."""
    if not landing.land_month(
        _read_published_files(lake.spark, options, [options.month]),
        lake.raw,
        *options.month,
    ):
        raise SystemExit(1)


def backfill(lake: Lakehouse, options: Options) -> DataFrame:
    """Land a range of published months; started again, it lands only the unfinished ones."""
    months = options.first.through(options.last)
    return landing.backfill(
        _read_published_files(lake.spark, options, months), lake.raw, months
    )


def run(lake: Lakehouse, options: Options) -> DataFrame:
    """Rebuild the layers from the raw area."""
    medallion.run(lake, options.run_id, options.layers)
    return medallion.count_layer_rows(lake, options.layers)


def resume(lake: Lakehouse, options: Options) -> DataFrame:
    """Finish a run that stopped, without repeating its finished layers."""
    return medallion.resume(lake, options.run_id)


def refresh(lake: Lakehouse, options: Options) -> DataFrame:
    """Land one published month and bring every layer up to date."""
    published = _read_published_files(lake.spark, options, [options.month])
    medallion.refresh_month(lake, published, *options.month, options.rejection_limit)
    return medallion.count_layer_rows(lake)


def deliver(lake: Lakehouse, options: Options) -> DataFrame:
    """Take reissued monthly files through every layer, keeping the replaced editions."""
    medallion.apply_deliveries(
        lake, lake.spark.read.option("mergeSchema", True).parquet(options.deliveries)
    )
    return medallion.count_layer_rows(lake)


def as_of(lake: Lakehouse, options: Options) -> DataFrame:
    """Read the bronze trips as they stood at an earlier moment."""
    return history.read_as_of(lake.bronze, options.moment)


def restore(lake: Lakehouse, options: Options) -> DataFrame:
    """Undo the deliveries that came after a moment, in every layer."""
    medallion.restore(lake, options.moment)
    return medallion.count_layer_rows(lake)


def change_rules(lake: Lakehouse, options: Options) -> DataFrame:
    """Put other validation rules in force, and reprocess the stored trips by them."""
    rules = validation.Rules(
        options.max_miles, options.max_base_fare, tuple(options.switch_off)
    )
    return medallion.change_rules(lake, rules).orderBy(*schemas.MONTH)


def upsert_zones(lake: Lakehouse, options: Options) -> DataFrame:
    """Merge a newer zone file into the zone dimension, and rewrite the mart partitions that use a renamed zone."""
    merged = silver.preview_zone_upsert(
        read_zone_list(lake.spark, options.zone_file), lake.silver
    )
    medallion.rename_zones(lake, options.zone_file)
    return merged


def sketch_routes(lake: Lakehouse, options: Options) -> DataFrame:
    """Update the stored monthly route sketches, and estimate from them each company's routes in every period."""
    sketches = gold.store_route_sketches(
        lake.table("silver.trips").read(options.months), lake.gold, options.months
    )
    return estimate_distinct_routes(sketches.read())


def reconcile(lake: Lakehouse, _: Options) -> DataFrame:
    """Rebuild the quarantine of rejected trips, then check per month that the layers agree."""
    silver.quarantine_trips(lake.table("bronze.trips").read(), lake.silver)
    return medallion.reconcile(lake).orderBy("balanced", *schemas.MONTH)


def list_stage(lake: Lakehouse, _: Options) -> DataFrame:
    """List the exported files with their sizes and row counts."""
    return export.list_stage(lake.export, lake.serving).read()


def load(lake: Lakehouse, options: Options) -> DataFrame:
    """Load staged JSON records into the serving tables, and quarantine the bad ones."""
    stage = _read(lake.spark, options.stage, schemas.STAGED_RECORDS)
    serving.quarantine_rejects(stage, lake.serving)
    return serving.load_stage(stage, lake.serving)


def compact(lake: Lakehouse, options: Options) -> DataFrame:
    """Merge a table's small files."""
    return maintenance.compact_table(lake.table(options.table), options.file_bytes)


def cluster(lake: Lakehouse, options: Options) -> None:
    """Rewrite a table in Z-order, so that lookups by any of the columns skip files."""
    maintenance.cluster_table(
        lake.table(options.table), options.columns, options.file_bytes, options.months
    )


def lookup_costs(lake: Lakehouse, options: Options) -> DataFrame:
    """Measure the files and bytes that lookups by a table's clustering columns have to read."""
    table = lake.table(options.table)
    return file_skipping.lookup_costs(table, table.spec.cluster_by)


def stream(lake: Lakehouse, options: Options) -> None:
    """Process the files that have arrived in a folder since the stream's last run."""
    inbox = Inbox(lake.spark, options.inbox, options.files_per_batch)
    _STREAMS[options.stream](inbox, lake, f"{lake.runs}/stream-{options.stream}")


def sql(lake: Lakehouse, options: Options) -> DataFrame:
    """Run a SQL statement on the stored tables, which are named like gold.daily_zone."""
    lake.register(options.prefix)
    lake.spark.catalog.setCurrentDatabase(f"{options.prefix}{options.layer}")
    return lake.spark.sql(options.statement)


def inventory(lake: Lakehouse, options: Options) -> DataFrame:
    """Name the stored tables in the catalog, and count by name what each holds per month."""
    lake.register(options.prefix)
    stored = {
        tuple(name.split(".")): f"{options.prefix}{name}"
        for name in TABLES
        if lake.table(name).exists()
    }
    return by_name.count_catalog_rows(lake.spark, stored).orderBy(
        "layer", "table_name", *schemas.MONTH
    )


def insights(lake: Lakehouse, options: Options) -> DataFrame:
    """Run one of the seven business reports on the serving tables, or list the figures of all of them."""
    database = f"{options.prefix}serving"
    lake.serving.register(database, SERVING_TABLES.values())
    reports = by_name.build_serving_reports(lake.spark, database)
    if options.report and options.report not in reports:
        raise SystemExit(f"The reports are {', '.join(reports)}.")
    return (
        reports[options.report]
        if options.report
        else by_name.unpivot_reports(lake.spark, reports)
    )


def query(lake: Lakehouse, options: Options) -> DataFrame:
    """Run a query by name: a report or model on a lakehouse, or any query on a dataset."""
    function = QUERIES[options.name]
    kinds = typing.get_type_hints(function)
    parameters = {}
    for name, _, text in (parameter.partition("=") for parameter in options.parameters):
        if name not in kinds:
            raise SystemExit(f"{options.name} has no parameter {name}.")
        parameters[name] = _PARAMETER_PARSERS.get(kinds[name], kinds[name])(text)
    return function(lake.spark, options.folder, **parameters)


def _read_published_files(
    spark: SparkSession, options: Options, months: Sequence[Month]
) -> DataFrame:
    return raw_area.read_published_files(
        spark, options.source, months, options.file_name
    )


def _read_zone_dimension(lake: Lakehouse) -> DataFrame:
    return zones.build_dimension(read_zone_list(lake.spark, lake.zone_list))


def _read(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farelake", description="A lakehouse for ride-hail trip records."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    common, publisher, rewriting, naming = _build_parent_parsers()

    def add(
        command: Callable, *groups: argparse.ArgumentParser, **settings
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        subparser = commands.add_parser(
            name,
            help=purpose,
            description=purpose,
            parents=[common, *groups],
            **settings,
        )
        subparser.set_defaults(command=command)
        return subparser

    add(land, publisher).add_argument("month", type=Month.parse, help="YYYY-MM")

    subparser = add(backfill, publisher)
    subparser.add_argument("first", type=Month.parse, help="YYYY-MM")
    subparser.add_argument("last", type=Month.parse, help="YYYY-MM")

    subparser = add(run)
    subparser.add_argument(
        "--run-id", help="with a fixed id, a retry goes on where the run stopped"
    )
    subparser.add_argument(
        "--layers", nargs="+", choices=medallion.LAYERS, default=medallion.LAYERS
    )

    add(resume).add_argument("run_id", help="as logged at the start of the run")

    subparser = add(refresh, publisher)
    subparser.add_argument("month", type=Month.parse, help="YYYY-MM")
    subparser.add_argument(
        "--rejection-limit",
        type=float,
        metavar="PERCENT",
        help="refuse a file this invalid",
    )

    add(deliver).add_argument(
        "deliveries", help="a Parquet table of trips with year, month and delivered_at"
    )
    add(as_of).add_argument(
        "moment", type=datetime.fromisoformat, help="YYYY-MM-DD, with or without a time"
    )
    add(restore).add_argument(
        "moment", type=datetime.fromisoformat, help="YYYY-MM-DD, with or without a time"
    )

    subparser, standard = add(change_rules), validation.DEFAULT_RULES
    subparser.add_argument(
        "--max-miles",
        type=float,
        default=standard.max_miles,
        help="(default: %(default)s)",
    )
    subparser.add_argument(
        "--max-base-fare",
        type=float,
        default=standard.max_base_fare,
        help="(default: %(default)s)",
    )
    subparser.add_argument(
        "--switch-off",
        nargs="+",
        choices=standard.conditions(),
        default=(),
        metavar="RULE",
    )

    add(upsert_zones).add_argument("zone_file", help="the newer zone CSV file")
    add(sketch_routes).add_argument(
        "--months", nargs="+", type=Month.parse, help="read only these (default: all)"
    )
    add(reconcile)
    add(list_stage)
    add(load).add_argument(
        "stage", help="a Parquet table of record_id, folder, file_name and payload"
    )
    add(compact, rewriting)
    add(lookup_costs).add_argument(
        "table", choices=[name for name, spec in TABLES.items() if spec.cluster_by]
    )

    subparser = add(cluster, rewriting)
    subparser.add_argument("columns", nargs="+", help="the columns that lookups use")
    subparser.add_argument(
        "--months",
        nargs="+",
        type=Month.parse,
        help="rewrite only these (default: all)",
    )

    subparser = add(stream)
    subparser.add_argument("stream", choices=_STREAMS)
    subparser.add_argument("inbox", help="the folder in which Parquet files arrive")
    subparser.add_argument("--files-per-batch", type=int)

    subparser = add(sql, naming)
    subparser.add_argument("statement")
    subparser.add_argument(
        "--layer",
        choices=LAYER_TABLES,
        default="serving",
        help="where bare table names are found",
    )
    add(inventory, naming)
    add(insights, naming).add_argument(
        "report", nargs="?", help="such as market_growth (default: all, in one table)"
    )

    listing = "\n".join(
        f"  {name:27} {function.__doc__}" for name, function in QUERIES.items()
    )
    subparser = add(
        query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.add_argument("name", choices=QUERIES, metavar="name")
    subparser.add_argument("parameters", nargs="*", metavar="PARAMETER=VALUE")
    return parser


def _build_parent_parsers() -> list[argparse.ArgumentParser]:
    """The options of all commands, and of those that read published files, rewrite a table or use the catalog."""
    common, publisher, rewriting, naming = groups = [
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    ]
    common.add_argument("folder", help="where the lakehouse's tables are")
    common.add_argument("--raw", help="the raw area (default: FOLDER/raw/trips)")
    common.add_argument(
        "--zone-list", help="the zone list (default: FOLDER/raw/zones.csv)"
    )
    common.add_argument("--export", help="the export root (default: FOLDER/export)")
    common.add_argument(
        "--output",
        help="store the whole result as Parquet at this new path instead of printing it",
    )
    common.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many rows to print (default: 50)",
    )
    publisher.add_argument(
        "--source", required=True, help="the folder with the published monthly files"
    )
    publisher.add_argument(
        "--file-name",
        default=raw_area.PUBLISHED_FILE_NAME,
        help="(default: %(default)s)",
    )
    rewriting.add_argument(
        "table", choices=TABLES, metavar="table", help="one of %(choices)s"
    )
    rewriting.add_argument(
        "--file-bytes",
        type=int,
        default=maintenance.TARGET_FILE_BYTES,
        help="the target file size",
    )
    naming.add_argument(
        "--prefix",
        default="",
        help="put before the database names, in a shared catalog",
    )
    return groups
