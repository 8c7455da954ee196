"""Jobs for weather readings, job-market studies, campaign analysis and hospital admissions."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyworks.errors import JobError
from tallyworks.functions.clock import in_utc
from tallyworks.operators.sampling import preview as preview_rows
from tallyworks.plans.campaign import model
from tallyworks.plans.campaign import queries as campaign_queries
from tallyworks.plans.campaign.clients import Campaign, run_cleaning
from tallyworks.plans.campaign.study import run_study
from tallyworks.plans.health import admissions
from tallyworks.plans.health import queries as health_queries
from tallyworks.plans.jobs import queries as jobs_queries
from tallyworks.plans.jobs import studies
from tallyworks.plans.weather import ingest, job, live, publishing, reports
from tallyworks.plans.weather import queries as weather_queries
from tallyworks.plans.weather.conditions import CurrentConditionsTable
from tallyworks.plans.weather.layouts import LEGACY_LAYOUT, TYPED_LAYOUT
from tallyworks.plans.weather.store import READINGS, WeatherStore
from tallyworks.plans.weather.upkeep import compact, run_maintenance
from tallyworks.session import SETTINGS_PREFIX, build_session, get_required_setting
from tallyworks.sources.csv_files import get_latest_export_path, is_export_root
from tallyworks.sources.database import Database
from tallyworks.sources.datasets import SCHEMAS, read_parquet, read_table
from tallyworks.sources.manifest import Manifest
from tallyworks.sources.results import Results, publish
from tallyworks.sources.weather_service import create_service_from_config
from tallyworks.streaming import queries as stream_queries
from tallyworks.streaming import weather as streams
from tallyworks.streaming.runner import (
    BATCH_BYTES,
    ROCKSDB_STATE_STORE_CONF,
    read_stream,
)

QUERIES = {
    name: function
    for module in (
        weather_queries,
        stream_queries,
        jobs_queries,
        campaign_queries,
        health_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "ingest": streams.ingestion,
    "latest": streams.latest_readings,
    "alerts": streams.active_alerts,
    "summary": streams.city_summaries,
    "hourly": streams.hourly_means,
    "closed-hours": streams.closed_hours,
}

CommandResult = DataFrame | Results | str | None
Command = Callable[[SparkSession, argparse.Namespace], CommandResult]
Argument = tuple[str, dict]

_PARSER = argparse.ArgumentParser(prog="tallyworks", description=__doc__)
_PARSER.add_argument(
    "--set",
    action="append",
    default=[],
    metavar="NAME=VALUE",
    help=f"set {SETTINGS_PREFIX}NAME",
)
_PARSER.add_argument(
    "--show",
    type=int,
    default=50,
    metavar="ROWS",
    help="how many rows of a report to print",
)
_COMMANDS = _PARSER.add_subparsers(required=True, metavar="COMMAND")


def _argument(name: str, description: str, **options) -> Argument:
    return name, {"help": description, **options}


def _flag(name: str, description: str) -> Argument:
    return _argument(name, description, action="store_true")


def _command(*arguments: Argument) -> Callable[[Command], Command]:
    """Register a function as a subcommand, using its name as the command name and its docstring as the help text."""

    def register(handler: Command) -> Command:
        parser = _COMMANDS.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        for name, options in arguments:
            parser.add_argument(name, **options)
        parser.set_defaults(run=handler)
        return handler

    return register


_DATA_ARG = _argument("data", "the folder with the input tables")
_OUTPUT_ARG = _argument("output", "the folder to publish the results in")
_LAYOUT_ARG = _argument(
    "--legacy",
    "the store has the older layout",
    action="store_const",
    dest="layout",
    const=LEGACY_LAYOUT,
    default=TYPED_LAYOUT,
)
_FIRST_ARG = _argument(
    "--first", "use only the first so many clients", type=int, metavar="ROWS"
)
_CSV_ARG = _argument("files", "a CSV file of admissions, or a folder of them")


def _get_weather_store(spark: SparkSession, args: argparse.Namespace) -> WeatherStore:
    return WeatherStore(
        spark,
        get_required_setting(spark, "weather.store"),
        getattr(args, "layout", TYPED_LAYOUT),
    )


def _read_responses(spark: SparkSession) -> DataFrame:
    return read_parquet(
        spark, get_required_setting(spark, "weather.responses"), "weather_responses"
    )


def _load_campaign(spark: SparkSession, args: argparse.Namespace) -> Campaign:
    campaign = Campaign.read(spark, args.data, verify=True)
    return campaign if args.first is None else campaign.first(args.first)


@_command(
    _flag("--migrate", "append the readings at weather.legacy"),
    _flag("--query", "report each city's latest reading"),
    _flag("--export", "write all readings as CSV under weather.export"),
    _flag("--only-missing", "when migrating, skip polls that are stored already"),
    _LAYOUT_ARG,
)
def weather(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Ingest weather.responses into weather.store, or do the first of migrate, query and export that is flagged."""
    flags = job.Flags(args.migrate, args.query, args.export)
    result = job.run(
        spark, job.Locations.from_settings(spark), flags, args.layout, args.only_missing
    )
    counts = f"{result.rows_out} rows, {result.rows_rejected} rejected, {result.rows_skipped} skipped"
    print(f"{result.mode}: {counts}; the store holds {result.table_rows}")
    if result.folder:
        print(f"The export is in {result.folder}")
    return result.report


@_command(
    _argument(
        "reports",
        "one or more of: %(choices)s",
        choices=live.REPORTS,
        nargs="+",
        metavar="report",
    ),
    _argument(
        "--city", "the city whose trends are shown", default=weather_queries.REPORT_CITY
    ),
    _argument(
        "--warm-above",
        "the temperature limit in Celsius",
        type=float,
        default=reports.WARM_THRESHOLD,
    ),
    _argument(
        "--humid-above",
        "the humidity limit in percent",
        type=float,
        default=reports.HUMIDITY_THRESHOLD,
    ),
    _argument(
        "--windy-above",
        "the wind limit in metres per second",
        type=float,
        default=reports.WIND_THRESHOLD,
    ),
    _argument("--hours", "how far the hourly trend looks back", type=int, default=24),
    _argument(
        "--now",
        "an ISO time, by default in UTC, instead of the present",
        type=datetime.fromisoformat,
    ),
    _argument(
        "--output",
        "publish the whole reports in this folder instead of printing their first rows",
    ),
)
def weather_report(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Report trends, conditions, alerts or statistics from the readings in weather.store."""
    store = _get_weather_store(spark, args)
    thresholds = (args.warm_above, args.humid_above, args.windy_above)
    options = live.ReportOptions(args.city, *thresholds, args.hours, in_utc(args.now))
    if args.output:
        return live.publish_reports(store, options, args.output, args.reports)
    for name in args.reports:
        _print_result(live.REPORTS[name](store, options), args.show)


@_command(_LAYOUT_ARG)
def weather_poll(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Ask the weather service about every city in weather.cities and store the readings."""
    cities_df = read_parquet(
        spark,
        get_required_setting(spark, "weather.cities"),
        "weather_cities",
        verify=True,
    )
    return ingest.poll(
        _get_weather_store(spark, args), cities_df, create_service_from_config(spark)
    )


@_command(
    _argument("--keep-days", "the retention period", type=int, default=30), _LAYOUT_ARG
)
def weather_upkeep(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Ingest new responses, purge expired readings and merge small files."""
    return run_maintenance(
        _get_weather_store(spark, args), _read_responses(spark), args.keep_days
    )


@_command(_argument("keep_days", "the retention period in days", type=int), _LAYOUT_ARG)
def weather_purge(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Delete expired readings from the store."""
    return f"Purged {_get_weather_store(spark, args).purge(args.keep_days)} readings"


@_command(
    _argument("--target-mib", "the size that files should have", type=int, default=128),
    _LAYOUT_ARG,
)
def weather_compact(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Merge the small files that frequent appends have left in the store."""
    compact(_get_weather_store(spark, args), args.target_mib * 2**20)


@_command(_LAYOUT_ARG)
def weather_size(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Report the row count and storage size of the stored readings."""
    store = _get_weather_store(spark, args)
    return reports.compute_table_stats(
        store.readings(), store.manifest.folders(READINGS)
    )


@_command(
    _argument("sql", "a Spark SQL query over the views weather and latest_weather"),
    _LAYOUT_ARG,
)
def weather_sql(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Run a query of your own on the stored readings."""
    return _get_weather_store(spark, args).spark.sql(args.sql)


@_command(_OUTPUT_ARG, _flag("--rebuild", "first start over from the stored readings"))
def weather_conditions(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Merge weather.responses into a stored table of current conditions."""
    conditions = CurrentConditionsTable(spark, args.output)
    if args.rebuild:
        conditions.rebuild(_get_weather_store(spark, args).readings())
    conditions.merge(_read_responses(spark))
    return conditions.read()


@_command(
    _argument("--table", "the database table", default="weather"),
    _argument(
        "--source",
        "the name under which the database remembers this store; by default its location",
    ),
)
def weather_to_database(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Append the stored readings that have not yet been sent to the database at database.url."""
    readings_df = _get_weather_store(spark, args).readings()
    source = args.source or get_required_setting(spark, "weather.store").rstrip("/")
    rows_added = publishing.append_to_database(
        readings_df, Database.from_settings(spark), source, args.table
    )
    return f"Added {rows_added} readings"


@_command(
    _argument("job", "the table to maintain", choices=STREAMS),
    _argument(
        "source",
        "the folder in which Parquet files of readings, or for ingest of responses, arrive",
    ),
    _OUTPUT_ARG,
    _argument(
        "--every",
        "keep running with this interval, like '1 minute', instead of stopping when caught up",
    ),
    _argument(
        "--batch-bytes",
        "how much Parquet data one batch may take",
        type=int,
        default=BATCH_BYTES,
    ),
)
def weather_stream(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Maintain a table from arriving files, continuing where the last run stopped."""
    table = "weather_responses" if args.job == "ingest" else "weather_readings"
    stream = STREAMS[args.job](
        read_stream(spark, args.source, table, args.batch_bytes), args.output
    )
    if args.every:
        stream.start(args.every, ROCKSDB_STATE_STORE_CONF).awaitTermination()
    else:
        stream.catch_up(ROCKSDB_STATE_STORE_CONF)
    return stream.read()


@_command(_OUTPUT_ARG)
def jobs_extract(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Copy the job-market tables from the database at database.url. The studies accept the copy as their data."""
    return studies.extract_market(Database.from_settings(spark), args.output)


@_command(_DATA_ARG, _OUTPUT_ARG)
def jobs_demand(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Publish the study of which titles and skills are in demand."""
    return studies.run_demand_study(studies.open_market(spark, args.data), args.output)


@_command(_DATA_ARG, _OUTPUT_ARG)
def jobs_salaries(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Publish the study of what titles, companies and skills pay."""
    return studies.run_salary_study(studies.open_market(spark, args.data), args.output)


@_command(_DATA_ARG, _OUTPUT_ARG, _FIRST_ARG)
def campaign_clean(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Publish the cleaned clients, with the fill values and the missing counts before and after."""
    return run_cleaning(_load_campaign(spark, args), args.output)


@_command(_DATA_ARG, _OUTPUT_ARG, _FIRST_ARG)
def campaign_study(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Publish the description of the clients and of who subscribes."""
    return run_study(_load_campaign(spark, args), args.output)


@_command(
    _DATA_ARG,
    _OUTPUT_ARG,
    _FIRST_ARG,
    _flag("--strict", "learn fills, codes and scaling from the training rows only"),
)
def campaign_evaluate(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Fit the subscription model on a training split and report its quality on the rest."""
    return model.evaluate(_load_campaign(spark, args), args.output, args.strict).read(
        "report"
    )


@_command(_DATA_ARG, _OUTPUT_ARG, _FIRST_ARG)
def campaign_train(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Fit the subscription model on all labelled clients and save it."""
    return model.train(_load_campaign(spark, args)).save(args.output).read("weights")


@_command(_DATA_ARG, _argument("model", "the folder of a saved model"), _OUTPUT_ARG)
def campaign_score(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Publish every client's chance of subscribing under a saved model."""
    return model.score_clients(
        read_table(spark, args.data, "campaign_features", verify=True),
        args.model,
        args.output,
    )


@_command(_CSV_ARG, _OUTPUT_ARG)
def admissions_load(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Publish admissions as a typed table, setting bad records aside."""
    return admissions.load(
        admissions.read_admission_records(spark, args.files), args.output
    )


@_command(
    _CSV_ARG,
    _OUTPUT_ARG,
    _argument("--size", "the number of records to draw", type=int, default=200),
    _argument("--seed", "the same seed draws the same records", type=int, default=42),
)
def admissions_sample(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Export a repeatable random sample of admissions as CSV."""
    records = admissions.read_admission_records(spark, args.files)
    sampled_records = admissions.sample(records, args.output, args.size, args.seed)
    print(f"The sample is in {get_latest_export_path(spark, f'{args.output}/sample')}")
    return sampled_records


@_command(
    _DATA_ARG,
    _argument("table", "the table", choices=SCHEMAS),
    _argument("--columns", "only these", nargs="+"),
)
def preview(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Look at ten rows of an input table."""
    return preview_rows(read_table(spark, args.data, args.table), columns=args.columns)


@_command(
    _argument("name", "one of: %(choices)s", choices=QUERIES, metavar="name"),
    _DATA_ARG,
    _argument(
        "--output",
        "publish the whole result in this folder instead of printing its first rows",
    ),
)
def query(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """Run a named query on the tables in a data folder."""
    result = QUERIES[args.name](spark, args.data)
    return publish(args.output, {args.name: result}) if args.output else result


@_command(
    _argument("folder", "where a job has published its results"),
    _argument("table", "a table", nargs="?"),
)
def results(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """List the published result tables or print one; or name the folder that holds the current CSV export."""
    if is_export_root(spark, args.folder):
        return get_latest_export_path(spark, args.folder)
    published = Results(spark, args.folder)
    return published.read(args.table) if args.table else published


@_command(_argument("folder", "a store, or where a job has published its results"))
def obsolete(spark: SparkSession, args: argparse.Namespace) -> CommandResult:
    """List the data folders that are no longer in use, for your own tools to remove."""
    return "\n".join(Manifest(spark, args.folder).obsolete_folders()) or None


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _PARSER.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"tallyworks {args.run.__name__}"
    )
    for assignment in args.set:
        name, _, value = assignment.partition("=")
        spark.conf.set(SETTINGS_PREFIX + name, value)
    try:
        _print_result(args.run(spark, args), args.show)
    except (JobError, AnalysisException) as error:
        print(f"tallyworks: {error}", file=sys.stderr)
        return 1
    return 0


def _print_result(result: CommandResult, max_rows: int) -> None:
    if isinstance(result, DataFrame):
        result.show(max_rows, truncate=40)
    elif isinstance(result, Results):
        for name in result.names():
            print(f"{name}\t{result.location(name)}")
    elif result is not None:
        print(result)
