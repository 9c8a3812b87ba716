"""Command-line interface with one subcommand per job. See `python -m skyledger --help`."""

import argparse
import inspect
import logging
import os
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger import catalogue
from skyledger.dashboard.refresh import refresh_dashboard
from skyledger.incremental.job import IncrementalMarts
from skyledger.plans import (
    daily,
    database_ingest,
    export,
    ingest,
    marts,
    transform,
    upkeep,
)
from skyledger.quality import repair
from skyledger.quality.checks import run_checks
from skyledger.session import build_session
from skyledger.settings import MissingSettingError
from skyledger.sources.cities import read_city_geo
from skyledger.sources.database import Database
from skyledger.sources.files import Folder
from skyledger.sources.inputs import SchemaMismatchError, validate_raw_schema
from skyledger.sources.scratch import shared_folder
from skyledger.sources.tables import DEFAULT_GRAIN, GRAINS
from skyledger.sources.warehouse import NameConflictError, Schemas, Warehouse
from skyledger.streaming import jobs

CHECKS_FAILED, BAD_INPUT = 1, 2


def _get_schemas(args: Namespace) -> Schemas | None:
    """Return the catalog schemas, or None if the command does not register tables."""
    if "target_schema" not in args:
        return None
    return Schemas(args.target_schema, args.staging_schema, args.mart_schema)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(Folder(spark, args.warehouse), _get_schemas(args))


def _require_raw_layer(spark: SparkSession, args: Namespace) -> ingest.RawLayer:
    """Return the raw layer. Raise if it is missing, so a mistyped path is not read as empty."""
    raw = ingest.RawLayer(_get_warehouse(spark, args))
    if raw.last_id.get() is None:
        raise FileNotFoundError(f"no raw table in {args.warehouse}")
    return raw


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def import_history(spark: SparkSession, args: Namespace) -> None:
    """Initialize the raw table from existing observations in Parquet or a database table."""
    if args.from_database:
        history = Database.configured(spark, os.environ).read(spark, args.source)
    else:
        history = spark.read.parquet(args.source)
    ingest.RawLayer(_get_warehouse(spark, args), args.grain).import_history(
        validate_raw_schema(history)
    )


def load_responses(spark: SparkSession, args: Namespace) -> None:
    """Append landed API responses to the raw table and quarantine invalid ones."""
    responses = ingest.read_landed(Folder(spark, args.landing), args.format)
    ingest.RawLayer(_get_warehouse(spark, args), args.grain).load(responses)


def load_responses_into_database(spark: SparkSession, args: Namespace) -> None:
    """Ingest landed API responses and append the accepted ones to a database table."""
    database = Database.configured(spark, os.environ)
    responses = ingest.read_landed(Folder(spark, args.landing), args.format)
    raw = ingest.RawLayer(_get_warehouse(spark, args), args.grain)
    database_ingest.ingest_into_database(raw, responses, database, args.table)


def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the intermediate table with the deduplicated raw table."""
    raw = _require_raw_layer(spark, args)
    transform.replace_intermediate(raw.warehouse, raw.observations.read())


def deduplicate_in_database(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate one database table into another."""
    database = Database.configured(spark, os.environ)
    transform.transform_database(spark, database, args.source, args.target)


def build_marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the twelve marts from the warehouse's observations or any catalog table."""
    warehouse = (
        _get_warehouse(spark, args)
        if args.source_table
        else _require_raw_layer(spark, args).warehouse
    )
    source = args.source_table or daily.publish_mart_source(
        warehouse, args.deduplicated
    )
    marts.rebuild_marts(warehouse, source, read_city_geo(spark, args.city_geo))


def run_daily(spark: SparkSession, args: Namespace) -> int:
    """Ingest, transform and build the marts. Reuse the run name to resume a failed run."""
    settings = daily.DailySettings(
        run=args.run,
        warehouse=args.warehouse,
        landing=args.landing,
        landing_format=args.format,
        city_geo=args.city_geo,
        grain=args.grain,
        deduplicated_marts=args.deduplicated,
        checks=args.checks,
        schemas=_get_schemas(args),
    )
    warehouse = daily.run_daily(spark, settings)
    return CHECKS_FAILED if daily.has_failed_checks(warehouse, args.run) else 0


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Merge raw rows loaded since the last run into the incremental marts."""
    IncrementalMarts(_require_raw_layer(spark, args)).catch_up()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the incremental marts' change logs into their partitions."""
    IncrementalMarts(_require_raw_layer(spark, args)).compact()


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard datasets from the stored marts."""
    refresh_dashboard(_get_warehouse(spark, args))


def check(spark: SparkSession, args: Namespace) -> int:
    """Run data quality checks on the raw table, store failing ids, and exit with 1 on failure."""
    raw = _require_raw_layer(spark, args)
    city_geo = read_city_geo(spark, args.city_geo)
    report = run_checks(
        raw.observations.read(), city_geo, raw.warehouse.folder("quality.failures")
    )
    report.orderBy("check_name").show(truncate=False)
    return 0 if report.filter("not passed").isEmpty() else CHECKS_FAILED


def clean(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the cleaned observations and backfill the coordinate lookup from the payloads."""
    raw = _require_raw_layer(spark, args)
    city_geo = read_city_geo(spark, args.city_geo)
    observations = raw.observations.read()
    repair.replace_clean_table(raw.warehouse, observations)
    raw.warehouse.replace(
        repair.LOOKUP_TABLE, repair.backfill_city_geo(observations, city_geo)
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the raw table, or one month of it, into compacted monthly partitions."""
    raw_archive = upkeep.RawArchive(Folder(spark, args.target), ingest.RAW_TABLE_SCHEMA)
    raw_archive.store(_require_raw_layer(spark, args).observations.read(), args.month)


def export_marts(spark: SparkSession, args: Namespace) -> None:
    """Export the marts to a database schema."""
    database = Database.configured(spark, os.environ)
    export.export_marts(_get_warehouse(spark, args), database, args.schema)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on landed Parquet files. Reuse the job folder to resume it."""
    folder = Folder(spark, args.folder)
    job = jobs.create_job(
        args.job, folder, args.grain, read_city_geo(spark, args.city_geo)
    )
    job.start(
        Folder(spark, args.landing), args.interval, args.files_per_batch
    ).awaitTermination()


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement against the warehouse tables."""
    raw = _require_raw_layer(spark, args)
    daily.publish_all(raw.warehouse)
    for name, mart in IncrementalMarts(raw).marts().items():
        mart.createOrReplaceTempView(f"incremental_{name}")
    _write_or_show(spark.sql(args.statement), args)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory containing the five input tables."""
    _write_or_show(catalogue.get_all_queries()[args.name](spark, args.data), args)


def list_queries() -> None:
    """List the named queries."""
    for topic in catalogue.TOPICS:
        print(topic)
        for name, query in catalogue.get_topic_queries(topic).items():
            print(f"  {name:32}{_get_doc_summary(query)}")


_ARGUMENTS = {
    "name": {
        "choices": sorted(catalogue.get_all_queries()),
        "metavar": "NAME",
        "help": "see `list`",
    },
    "job": {"choices": jobs.JOB_NAMES},
    "statement": {"help": "for example: select * from marts.cities_at_risk"},
    "--warehouse": {"required": True, "help": "the root folder of all tables"},
    "--landing": {"required": True, "help": "the folder in which new files land"},
    "--data": {"required": True, "help": "the folder with the input tables"},
    "--folder": {
        "required": True,
        "help": "where the job keeps its tables and its progress",
    },
    "--run": {"required": True, "help": "a name for this run, such as its date"},
    "--source": {"required": True, "help": "the raw table"},
    "--target": {"required": True, "help": "the table to replace"},
    "--table": {
        "required": True,
        "help": "the raw table in the database; created if absent",
    },
    "--source-table": {
        "help": "a catalog table to build on instead of the warehouse's own"
    },
    "--target-schema": {
        "help": "the catalog schema for all layers; by default each has its own"
    },
    "--staging-schema": {"help": "the catalog schema for the staging view"},
    "--mart-schema": {"help": "the catalog schema for the marts"},
    "--checks": {
        "action": "store_true",
        "help": "test all layers; exit with 1 if a test fails",
    },
    "--from-database": {
        "action": "store_true",
        "help": "the source names a database table",
    },
    "--format": {
        "choices": ("parquet", "json"),
        "default": "parquet",
        "help": "of landed files",
    },
    "--grain": {
        "choices": tuple(GRAINS),
        "default": DEFAULT_GRAIN,
        "help": "of new tables",
    },
    "--city-geo": {
        "help": "the coordinate lookup; by default, nineteen Spanish cities"
    },
    "--deduplicated": {
        "action": "store_true",
        "help": "count a repeated pull only once",
    },
    "--month": {
        "type": date.fromisoformat,
        "help": "any date in the month, as YYYY-MM-DD",
    },
    "--schema": {"default": "marts", "help": "the schema in the database"},
    "--interval": {
        "help": 'keep running and look for files this often, such as "5 minutes"'
    },
    "--files-per-batch": {
        "type": int,
        "help": "take a backlog in batches of this many files",
    },
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing some"
    },
    "--show": {"type": int, "default": 20, "help": "how many rows to show"},
}

_SCHEMA_OPTIONS = "--target-schema --staging-schema --mart-schema"
_LOAD_OPTIONS = "--warehouse --landing --format --grain"
_COMMANDS = {
    "import-history": (import_history, "--warehouse --source --from-database --grain"),
    "ingest": (load_responses, _LOAD_OPTIONS),
    "ingest-database": (load_responses_into_database, f"{_LOAD_OPTIONS} --table"),
    "transform": (deduplicate, f"--warehouse {_SCHEMA_OPTIONS}"),
    "transform-database": (deduplicate_in_database, "--source --target"),
    "marts": (
        build_marts,
        f"--warehouse --city-geo --deduplicated --source-table {_SCHEMA_OPTIONS}",
    ),
    "daily": (
        run_daily,
        f"--run {_LOAD_OPTIONS} --city-geo --deduplicated --checks {_SCHEMA_OPTIONS}",
    ),
    "catch-up": (catch_up, "--warehouse"),
    "compact": (compact, "--warehouse"),
    "dashboard": (refresh, f"--warehouse {_SCHEMA_OPTIONS}"),
    "check": (check, "--warehouse --city-geo"),
    "clean": (clean, f"--warehouse --city-geo {_SCHEMA_OPTIONS}"),
    "archive": (archive, "--warehouse --target --month"),
    "export": (export_marts, "--warehouse --schema"),
    "stream": (
        stream,
        "job --folder --landing --interval --files-per-batch --grain --city-geo",
    ),
    "sql": (run_sql, f"statement --warehouse --output --show {_SCHEMA_OPTIONS}"),
    "query": (run_query, "name --data --output --show"),
    "list": (list_queries, ""),
}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "skyledger", description="City weather analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        command.set_defaults(handler=handler)
        for argument in arguments.split():
            command.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    if args.handler is list_queries:
        list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    session = spark or build_session()
    try:
        shared_folder(session)
        return args.handler(session, args) or 0
    except (
        MissingSettingError,
        SchemaMismatchError,
        NameConflictError,
        FileNotFoundError,
    ) as error:
        print(f"skyledger: {error}", file=sys.stderr)
        return BAD_INPUT
    finally:
        if not spark:
            session.stop()
