"""Command-line interface: `python -m orderloom <command> --input ... --output ...`."""

import argparse
import datetime as dt
import os
import re
import sys
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from orderloom.audits.sign_off import LoadMismatchError, reconcile_load
from orderloom.catalog import available_queries, get_query_parameters, parse_arguments
from orderloom.learning import jobs as models
from orderloom.learning import service_scoring
from orderloom.learning.comments import all_comments
from orderloom.learning.service_client import HttpService, ServiceLimits
from orderloom.plans import (
    backfill,
    order_changes,
    sampling,
    staging,
    typed_load,
    upsert,
)
from orderloom.plans.due_orders import extract_due_orders
from orderloom.plans.nested_load import load_nested_orders, monthly_orders
from orderloom.plans.replay import replay_quarantine
from orderloom.plans.screening import SourceValidationError, Screening
from orderloom.runtime.session import start_session
from orderloom.schemas.source import CUSTOMER, ITEM, NATION, ORDER, REGION
from orderloom.sinks.plain_files import export_files
from orderloom.sinks.table import Table
from orderloom.sinks.text import export_json_lines
from orderloom.sources.database import Database
from orderloom.sources.delimited import read_export
from orderloom.sources.parquet import read_sources, read_table
from orderloom.streaming import deliveries, ingest, nesting, order_book
from orderloom.streaming.running import StreamConfig

# Read secrets from environment variables, because CLI arguments appear in process lists and logs.
DATABASE_VARIABLES = {"user": "ORDERLOOM_DB_USER", "password": "ORDERLOOM_DB_PASSWORD"}
SERVICE_TOKEN_VARIABLE = "ORDERLOOM_SERVICE_TOKEN"

_FORMATS = ("parquet", "orc", "json")
_TABLE_NAME = re.compile(r"\w+(\.\w+)?")

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "query":
        try:
            options.set = parse_arguments(
                available_queries()[options.name], dict(options.set)
            )
        except ValueError as exc:
            parser.error(str(exc))
    spark = start_session(f"orderloom {options.command}", dict(options.conf))
    try:
        options.run(spark, options)
    except (SourceValidationError, LoadMismatchError, FileNotFoundError) as exc:
        print(f"orderloom: {exc}", file=sys.stderr)
        return 1
    return 0


def _resolve_location(spark: SparkSession, table: str) -> str:
    """Resolve a table name to a path in the warehouse directory; treat anything else as a path."""
    if not _TABLE_NAME.fullmatch(table):
        return table
    database = table.rpartition(".")[0]
    if database and not spark.catalog.databaseExists(database):
        raise FileNotFoundError(
            f"There is no database {database}; for a path, write ./{table}"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/{table}"


def _report_and_register_table(table: Table, output: str) -> None:
    """Print the table's version and location; register it in the catalog if `output` is a name."""
    if _TABLE_NAME.fullmatch(output):
        table.register(output)
    print(f"Published version {table.version()} of {table.location}")


def _open_sources(spark: SparkSession, options: Options) -> Screening:
    if options.source == "tables":
        return Screening(read_sources(spark, options.input))
    export = read_export(
        spark, options.input, options.respect_quotes, options.spread_over
    )
    return Screening(export, parse_once=True)


def _load(spark: SparkSession, options: Options) -> None:
    """Build the nested order table, and create or replace it."""
    location = _resolve_location(spark, options.output)
    sources = _open_sources(spark, options)
    table = load_nested_orders(
        sources,
        location,
        options.strict,
        options.by_day,
        options.format,
        dict(options.option),
    )
    _report_and_register_table(table, options.output)


def _load_typed(spark: SparkSession, options: Options) -> None:
    """Build the nested order table from typed tables with TPC-H column names."""
    tables = {
        name: read_table(spark, options.input, name) for name in typed_load.TYPED_TABLES
    }
    table = typed_load.load_typed_orders(
        tables, _resolve_location(spark, options.output)
    )
    _report_and_register_table(table, options.output)


def _upsert(spark: SparkSession, options: Options) -> None:
    """Upsert orders into the nested table, keeping existing orders that are not in the input."""
    table = Table(spark, _resolve_location(spark, options.output))
    upsert.upsert_orders(_open_sources(spark, options), table.location)
    _report_and_register_table(table, options.output)


def _backfill(spark: SparkSession, options: Options) -> None:
    """Backfill the order months that are missing from the nested table."""
    table = monthly_orders(spark, _resolve_location(spark, options.output))
    sources = _open_sources(spark, options)
    stop_before = options.stop_before
    backfill.backfill_orders(sources, table, stop_before=stop_before)
    _report_and_register_table(table, options.output)


def _replay(spark: SparkSession, options: Options) -> None:
    """Repair a load's quarantined orders and items, and merge them into its table."""
    table = Table(spark, _resolve_location(spark, options.output))
    sources = _open_sources(spark, options)
    respect_quotes = options.respect_quotes
    print(
        f"Recovered {replay_quarantine(sources, table.location, respect_quotes=respect_quotes)} rows"
    )
    _report_and_register_table(table, options.output)


def _reconcile(spark: SparkSession, options: Options) -> None:
    """Reconcile a load's row counts and totals against its sources, and fail on a mismatch."""
    reconcile_load(
        _open_sources(spark, options),
        Table(spark, _resolve_location(spark, options.output)),
    ).show()


def _merge_changes(spark: SparkSession, options: Options) -> None:
    """Apply the order versions that have arrived since the last run."""
    table = order_changes.latest_versions(
        spark, _resolve_location(spark, options.output)
    )
    versions = read_table(spark, options.input, "purchase_orders")
    print(
        f"Applied {order_changes.apply_new_versions(table, versions, options.period)} batches"
    )


def _stage(spark: SparkSession, options: Options) -> None:
    """Copy the eight delimited files into staging tables."""
    staged = staging.stage_files(
        spark, options.input, options.output, options.spread_over
    )
    staging.line_counts(staged).show()


def _database_from_options(options: Options) -> Database:
    credentials = {
        key: os.environ[var]
        for key, var in DATABASE_VARIABLES.items()
        if var in os.environ
    }
    properties = dict(options.property) | credentials
    return Database(options.input, properties, options.connections, quote=options.quote)


def _extract(spark: SparkSession, options: Options) -> None:
    """Copy the eight source tables from a database into staging tables."""
    staging.stage_database(spark, _database_from_options(options), options.output)
    print(f"Staged the source tables under {options.output}")


def _extract_due(spark: SparkSession, options: Options) -> None:
    """Extract the current state of orders due on or after a given date from a database."""
    location = _resolve_location(spark, options.output)
    table = extract_due_orders(
        spark, _database_from_options(options), location, options.day, options.customer
    )
    _report_and_register_table(table, options.output)


def _sample(spark: SparkSession, options: Options) -> None:
    """Export a sample of orders with all the rows they depend on."""
    sampling.export_sample(
        read_sources(spark, options.input), options.output, options.lots
    )
    print(f"Wrote the sample under {options.output}")


def _export(spark: SparkSession, options: Options) -> None:
    """Export a published table as a directory of plain files, overwriting the previous export."""
    df = Table(spark, _resolve_location(spark, options.input)).read()
    if options.format == "json":
        export_json_lines(df, options.output)
    else:
        export_files(df, options.output, options.format)
    print(f"Exported to {options.output}")


def _query(spark: SparkSession, options: Options) -> None:
    """Run a built-in report, audit or model, and publish its result."""
    table = Table(spark, _resolve_location(spark, options.output))
    query = available_queries()[options.name]
    arguments = options.set
    if "location" in get_query_parameters(query):
        arguments.setdefault("location", f"{table.location}/runs/{uuid.uuid4().hex}")
        print(f"Its tables, quarantine or model go to {arguments['location']}")
    if "output" in get_query_parameters(query):
        query(spark, options.input, **arguments | {"output": table.location})
    else:
        table.replace(query(spark, options.input, **arguments))
    _report_and_register_table(table, options.output)


def _train(spark: SparkSession, options: Options) -> None:
    """Train a model and save it for use by the score command."""
    models.train(
        spark,
        options.kind,
        options.input,
        options.output,
        options.day or dt.date.today(),
    )
    print(f"Saved the model at {options.output}")


def _score(spark: SparkSession, options: Options) -> None:
    """Score items or comments with a model saved by the train command."""
    location = _resolve_location(spark, options.output)
    table = models.score(spark, options.kind, options.input, options.model, location)
    _report_and_register_table(table, options.output)


def _score_comments(spark: SparkSession, options: Options) -> None:
    """Send unscored comments to a sentiment service."""
    token = os.environ.get(SERVICE_TOKEN_VARIABLE)
    service = HttpService(
        options.url, {"Authorization": f"Bearer {token}"} if token else {}
    )
    limits = ServiceLimits(options.requests_per_second, options.connections)
    comments = all_comments(*read_sources(spark, options.input, [ORDER, ITEM]).values())
    store = service_scoring.score_store(spark, _resolve_location(spark, options.output))
    service_scoring.score_new_comments(comments, store, service, limits)
    _report_and_register_table(store, options.output)


def _stream(spark: SparkSession, options: Options) -> None:
    """Incrementally update a table from files arriving in a landing directory."""
    paths = options.input, _resolve_location(spark, options.output)
    config = StreamConfig(options.interval, options.files_per_batch)
    if options.job == "ingest":
        job = ingest.ingest_order_files(spark, *paths, config)
    elif options.job == "enrich":
        sources = Screening(
            read_sources(spark, options.customers, [REGION, NATION, CUSTOMER])
        )
        job = ingest.enrich_arriving_orders(
            ingest.customer_lookup(sources), *paths, config
        )
    elif options.job == "nest":
        job = nesting.nest_arriving_orders(spark, options.orders, *paths, config)
    elif options.job == "order-book":
        job = order_book.maintain_order_book(spark, *paths, config)
    else:
        job = deliveries.count_late_deliveries(spark, *paths, config)
    job.awaitTermination()


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_settings_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _add_common_options(
    parser: argparse.ArgumentParser, input_help: str, output_help: str
) -> None:
    parser.add_argument("--input", required=True, help=input_help)
    parser.add_argument("--output", required=True, help=output_help)
    _add_settings_option(parser, "--conf", "a Spark setting")


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        choices=["files", "tables"],
        default="files",
        help="whether the input is delimited files or a data folder (default: files)",
    )
    parser.add_argument(
        "--respect-quotes",
        action="store_true",
        help="treat a semicolon inside quotes as text",
    )
    parser.add_argument(
        "--spread-over", type=int, help="deal each file's lines to so many tasks"
    )


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    _add_settings_option(parser, "--property", "for JDBC")
    parser.add_argument(
        "--connections", type=int, default=Database.connections, help="per table"
    )
    parser.add_argument(
        "--quote", default=Database.quote, help="the database's quote for names"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Build and use nested orders."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    prefix_help = "prefix of the eight sources"
    folder_help = "data folder"
    table_help = "table name or location"

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Options], None],
        input_help: str,
        output_help: str = table_help,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        _add_common_options(subparser, input_help, output_help)
        return subparser

    load_parser = add_command("load", _load, prefix_help)
    _add_load_options(load_parser)
    load_parser.add_argument(
        "--strict", action="store_true", help="fail on any faulty row"
    )
    load_parser.add_argument(
        "--by-day", action="store_true", help="partition the table by order date"
    )
    load_parser.add_argument("--format", choices=_FORMATS, default="parquet")
    _add_settings_option(load_parser, "--option", "for Spark's writer")

    add_command("load-typed", _load_typed, folder_help)
    _add_load_options(add_command("upsert", _upsert, prefix_help))
    _add_load_options(
        add_command(
            "replay", _replay, prefix_help, "the table that was loaded from them"
        )
    )
    _add_load_options(
        add_command(
            "reconcile", _reconcile, prefix_help, "the table that was loaded from them"
        )
    )

    backfill_parser = add_command("backfill", _backfill, prefix_help)
    _add_load_options(backfill_parser)
    backfill_parser.add_argument(
        "--stop-before", type=dt.date.fromisoformat, help="first month to leave"
    )

    merge_parser = add_command(
        "merge-changes", _merge_changes, "data folder with purchase_orders"
    )
    periods = ["year", "quarter", "month", "week"]
    merge_parser.add_argument(
        "--period", choices=periods, default="quarter", help="span of one batch"
    )

    stage_parser = add_command("stage", _stage, prefix_help, folder_help)
    stage_parser.add_argument(
        "--spread-over", type=int, help="deal each file's lines to so many tasks"
    )

    _add_database_options(add_command("extract", _extract, "JDBC URL", folder_help))
    due_parser = add_command("extract-due", _extract_due, "JDBC URL")
    _add_database_options(due_parser)
    due_parser.add_argument(
        "--day", type=dt.date.fromisoformat, help="earliest due day (default: today)"
    )
    due_parser.add_argument("--customer", type=int, help="only this customer's orders")

    sample_parser = add_command("sample", _sample, folder_help, folder_help)
    sample_parser.add_argument(
        "--lots",
        type=int,
        default=sampling.DEFAULT_SAMPLE_BUCKETS,
        help="size, in 256ths",
    )

    export_parser = add_command("export", _export, table_help, "folder")
    export_parser.add_argument("--format", choices=_FORMATS, default="json")

    query_parser = add_command("query", _query, folder_help)
    query_parser.add_argument("name", choices=sorted(available_queries()))
    _add_settings_option(
        query_parser,
        "--set",
        "a parameter of the query, such as day=today or customer_id=7",
    )

    train_parser = add_command("train", _train, folder_help, "where to save the model")
    train_parser.add_argument("kind", choices=models.MODELS)
    train_parser.add_argument(
        "--day", type=dt.date.fromisoformat, help="learn from before it, or today"
    )
    score_parser = add_command("score", _score, folder_help)
    score_parser.add_argument("kind", choices=models.MODELS)
    score_parser.add_argument("--model", required=True, help="where train has saved it")

    comments_parser = add_command("score-comments", _score_comments, folder_help)
    comments_parser.add_argument(
        "--url", required=True, help="where the service takes its requests"
    )
    comments_parser.add_argument(
        "--requests-per-second", type=float, default=ServiceLimits.requests_per_second
    )
    comments_parser.add_argument(
        "--connections", type=int, default=ServiceLimits.connections
    )

    stream_parser = subparsers.add_parser(
        "stream", help=_stream.__doc__, description=_stream.__doc__
    )
    stream_parser.set_defaults(run=_stream)
    job_subparsers = stream_parser.add_subparsers(dest="job", required=True)
    for name in ("ingest", "enrich", "nest", "order-book", "late-deliveries"):
        job_parser = job_subparsers.add_parser(name)
        _add_common_options(job_parser, "folder in which the files land", table_help)
        job_parser.add_argument(
            "--interval", help="such as '1 minute'; without it, catch up and stop"
        )
        job_parser.add_argument(
            "--files-per-batch", type=int, default=StreamConfig.files_per_batch
        )
    job_subparsers.choices["enrich"].add_argument(
        "--customers", required=True, help="their data folder"
    )
    job_subparsers.choices["nest"].add_argument(
        "--orders",
        required=True,
        help="folder in which the orders land; --input is for the items",
    )
    return parser
