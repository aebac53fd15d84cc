"""Command-line interface with one command per job. Exits with status 1 if the quality gate fails."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import UTC, date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pacelake.dashboard.pages import read_page
from pacelake.dashboard.selection import Selection
from pacelake.ml.heartrate_fill import impute_heartrates
from pacelake.ml.race_times import predict_race_times
from pacelake.ml.segments import segment_athletes
from pacelake.ml.workout_types import classify_workout_types
from pacelake.models.catalog import Models, StaleBuildError
from pacelake.models.views import StatementError, attach_warehouse, run_statement
from pacelake.models.zones import DEFAULT_ZONES, collect_zones, read_zones_csv
from pacelake.periods import CALENDAR, Period, get_date_presets
from pacelake.plans import archives, bronze, ingest, workflows
from pacelake.plans.build import build_models
from pacelake.plans.load_refresh import apply_edits, refresh_training_load
from pacelake.plans.publish import DATASETS, read_page_rows, publish_dashboard
from pacelake.quality import gate
from pacelake.ready_made import QUERIES
from pacelake.session import build_session
from pacelake.sources.activity_feed import DEFAULT_SYNC_LIMIT
from pacelake.sources.archives import read_folder
from pacelake.sources.tables import InputFolder, limit_document_batch_size
from pacelake.streaming.bronze_sync import sync_activities, sync_samples
from pacelake.streaming.daily_totals import keep_daily_totals
from pacelake.streaming.delivery_match import keep_delivery_pairs
from pacelake.streaming.gear_alerts import keep_gear_alerts
from pacelake.streaming.quality_monitor import monitor_deliveries
from pacelake.streaming.zone_seconds import keep_zone_seconds
from pacelake.warehouse import Warehouse

FILE_TABLES = {"csv": "export_files", "gpx": "gpx_files", "fit": "fit_files"}
STREAMS = (
    "activities",
    "samples",
    "daily-totals",
    "zone-seconds",
    "gear-alerts",
    "delivery-match",
    "quality",
)
ML_MODELS = ("workout-types", "heartrates", "race-times", "segments")


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def parameter(text: str) -> tuple[str, object]:
    """Parse `NAME=VALUE`, reading the value as JSON or an ISO date and falling back to a plain string."""
    name, value = text.split("=", 1)
    for parse in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


OPTIONS = {
    "--warehouse": {
        "required": True,
        "dest": "location",
        "help": "where the warehouse's tables are kept",
    },
    "--input": {
        "required": True,
        "help": "the folder that holds the input as <table>.parquet",
    },
    "--output": {"required": True, "help": "where to write"},
    "--as-of": {
        "type": date.fromisoformat,
        "dest": "day",
        "help": "the last day (default: today, or the build's)",
    },
    "--calendar": {
        "type": Period.parse,
        "default": CALENDAR,
        "help": "the calendar's days (default: %(default)s)",
    },
    "--newest": {
        "type": int,
        "default": DEFAULT_SYNC_LIMIT,
        "help": "activities to sync per athlete",
    },
    "--positions": {
        "action": "store_true",
        "help": "also load positions and speeds from sensor responses",
    },
    "--strict": {
        "action": "store_true",
        "help": "refuse a batch in which a key comes twice",
    },
    "--after": {"type": instant, "help": "only activities that start later than this"},
    "--before": {
        "type": instant,
        "help": "only activities that start earlier than this",
    },
    "--unpacked": {
        "action": "store_true",
        "help": "the input folder holds an archive's files instead of tables",
    },
    "--athlete": {"type": int, "help": "the owner of an unpacked archive"},
    "--suites": {
        "type": Path,
        "help": "a folder of JSON suites to run instead of the built-in ones",
    },
    "--failed-rows": {
        "action": "store_true",
        "help": f"write the failing activities to {gate.FAILED_ROWS_TABLE}",
    },
    "--range": {
        "choices": list(get_date_presets(CALENDAR.end)),
        "help": "one date preset (default: each dataset's own)",
    },
    "--days": {
        "type": Period.parse,
        "help": "a first and last day instead of a preset, like 2027-01-01/2027-03-31",
    },
    "--activity": {
        "type": int,
        "help": "the listed activity whose splits to show (default: the first)",
    },
    "--sports": {
        "nargs": "*",
        "default": ["Run"],
        "help": "sports to show (default: Run; none means all)",
    },
    "--workout-types": {
        "nargs": "*",
        "default": [],
        "help": "workout types to show (none means all)",
    },
    "--interval": {
        "help": "keep running, with a batch every so often, like '1 minute' (default: catch up and end)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files that one micro-batch reads",
    },
    "--zones": {
        "help": "a CSV file of zone, min_hr and max_hr (default: the zones of the last build)"
    },
    "--param": {
        "type": parameter,
        "action": "append",
        "default": [],
        "help": "NAME=VALUE for a :NAME marker",
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
    "format": {"choices": list(FILE_TABLES)},
    "dataset": {
        "choices": list(DATASETS),
        "metavar": "dataset",
        "help": "one of %(choices)s",
    },
    "owner": {
        "type": int,
        "help": "the athlete's id, or the activity's for split_analysis",
    },
    "athlete_id": {"type": int},
    "stream": {"choices": STREAMS},
    "learner": {"choices": ML_MODELS},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of those that list-queries prints",
    },
    "statement": {"help": "SQL over models like gold.fct_activities"},
}
_LOAD_OPTIONS = ("--input", "--warehouse", "--positions", "--strict")
_DATE_OPTIONS = ("--as-of", "--calendar")
_ARCHIVE_OPTIONS = ("--input", "--warehouse", "--unpacked", "--athlete")
_FILTER_OPTIONS = ("--as-of", "--range", "--days", "--sports", "--workout-types")


class Call(argparse.Namespace):
    """Parsed command arguments, with accessors for the objects built from them."""

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.location)

    def inputs(self) -> InputFolder:
        return InputFolder(self.spark, self.input)

    def as_of(self) -> date:
        return self.day or datetime.now(UTC).date()

    def load_options(self) -> ingest.LoadOptions:
        return ingest.LoadOptions(self.positions, self.strict)

    def built_models(self) -> Models:
        """Return the models stored by the last build, using its as-of date."""
        return Models.stored_in(self.warehouse(), self.day)

    def selection(self) -> Selection:
        models = self.built_models()
        return Selection(
            models,
            self.days or get_date_presets(models.as_of).get(self.range),
            self.sports,
            self.workout_types,
        )

    def fresh_models(self) -> Models:
        """Return the models computed from the current bronze tables."""
        return Models.over_bronze(self.warehouse(), self.as_of(), self.calendar)

    def files(self, file_format: str) -> DataFrame:
        """Read archive files of the given format from their input table or an unpacked folder."""
        if self.unpacked:
            return read_folder(self.spark, self.input, file_format, self.athlete)
        return self.inputs().read(FILE_TABLES[file_format])

    def archive(self) -> list[DataFrame]:
        """Read the activity lists, GPX files and FIT files."""
        if self.unpacked and self.athlete is None:
            raise SystemExit("An unpacked archive needs --athlete")
        return [self.files(file_format) for file_format in FILE_TABLES]


Command = Callable[[Call], gate.Verdict | None]
COMMANDS: dict[Command, tuple[str, ...]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, using its docstring as help text."""

    def register(handler: Command) -> Command:
        COMMANDS[handler] = options
        return handler

    return register


@command(*_LOAD_OPTIONS, *_DATE_OPTIONS)
def setup(call: Call) -> gate.Verdict:
    """Load all deliveries, build all models and validate."""
    return workflows.run_setup(
        call.warehouse(),
        call.inputs(),
        call.as_of(),
        call.load_options(),
        call.calendar,
    ).verdict


@command(*_LOAD_OPTIONS, *_DATE_OPTIONS, "--newest")
def nightly(call: Call) -> gate.Verdict:
    """Load the newest activities, rebuild all models and validate."""
    return workflows.run_nightly(
        call.warehouse(),
        call.inputs(),
        call.as_of(),
        call.newest,
        call.load_options(),
        call.calendar,
    ).verdict


@command("--input", "--warehouse")
def adopt(call: Call) -> None:
    """Initialize a warehouse from existing bronze tables without copying or modifying their files."""
    warehouse = call.warehouse()
    bronze.adopt_tables(warehouse, call.inputs())
    warehouse.commit()


@command(*_LOAD_OPTIONS)
def backfill(call: Call) -> None:
    """Merge all deliveries into the bronze tables."""
    ingest.backfill(call.warehouse(), call.inputs(), call.load_options())


@command(*_LOAD_OPTIONS, "--newest")
def sync(call: Call) -> None:
    """Merge each athlete's newest activities into the bronze tables."""
    ingest.sync_newest(
        call.warehouse(), call.inputs(), call.newest, call.load_options()
    )


@command("--input", "--warehouse", "--after", "--before")
def fill_range(call: Call) -> None:
    """Insert missing activities for a date range, leaving existing rows unchanged."""
    ingest.fill_date_range(call.warehouse(), call.inputs(), call.after, call.before)


@command("format", *_ARCHIVE_OPTIONS)
def parse(call: Call) -> None:
    """Parse CSV, GPX or FIT files into a typed table and report unreadable files."""
    archives.parse_files(call.warehouse(), call.format, call.files(call.format))


@command(*_ARCHIVE_OPTIONS)
def import_archives(call: Call) -> None:
    """Import activities found only in account archives and load their track files."""
    activity_lists, *track_files = call.archive()
    archives.import_activity_lists(call.warehouse(), activity_lists)
    archives.load_track_files(call.warehouse(), activity_lists, *track_files)


@command(*_ARCHIVE_OPTIONS, *_DATE_OPTIONS)
def import_and_build(call: Call) -> gate.Verdict:
    """Import account archives, rebuild all models and validate."""
    return workflows.run_archive_import(
        call.warehouse(), *call.archive(), call.as_of(), calendar=call.calendar
    ).verdict


@command(*_ARCHIVE_OPTIONS)
def report_tracks(call: Call) -> None:
    """Write a dry-run import report for all GPX and FIT files without loading them."""
    archives.report_track_files(call.warehouse(), *call.archive())


@command("--input", "--warehouse")
def load_records(call: Call) -> None:
    """Merge decoded device records into the samples."""
    archives.load_device_records(call.warehouse(), call.inputs().read("fit_records"))


@command("--warehouse", *_DATE_OPTIONS, "--zones")
def build(call: Call) -> None:
    """Rebuild all models from the bronze tables."""
    zones = read_zones_csv(call.spark, call.zones) if call.zones else None
    build_models(call.warehouse(), call.as_of(), zones, call.calendar)


@command("--warehouse", *_DATE_OPTIONS)
def refresh_load(call: Call) -> None:
    """Incrementally refresh the training-load table."""
    models = call.fresh_models()
    refresh_training_load(
        call.warehouse(), models["raw_activities"], models.logged_days
    )


@command("--input", "--warehouse", *_DATE_OPTIONS)
def edit(call: Call) -> None:
    """Replace stored activities with their edited versions and refresh the training load."""
    apply_edits(
        call.warehouse(),
        call.inputs().read("activity_edits"),
        call.calendar.until(call.as_of()),
    )


@command("--warehouse", "--as-of", "--suites", "--failed-rows")
def validate(call: Call) -> gate.Verdict:
    """Run the expectation suites."""
    models = call.built_models()
    gate_result = gate.run_gate(models, call.suites)
    gate_result.report(call.spark).show(len(gate_result.outcomes), truncate=False)
    if call.failed_rows:
        gate.write_failing_activities(call.warehouse(), models, call.suites)
    return gate_result


@command("--warehouse", "--output", *_FILTER_OPTIONS)
def publish(call: Call) -> None:
    """Write all dashboard datasets as of the last build."""
    publish_dashboard(Warehouse(call.spark, call.output), call.selection())


@command("dataset", "owner", "--warehouse", "--range", "--rows")
def show(call: Call) -> None:
    """Print one athlete's rows from a published dataset in display order."""
    read_page_rows(call.warehouse(), call.dataset, call.owner, call.range).show(
        call.rows, truncate=False
    )


@command("athlete_id", "--warehouse", *_FILTER_OPTIONS, "--activity", "--rows")
def page(call: Call) -> None:
    """Print one athlete's panels for a date range, choosing each layout by range length."""
    for name, panel in read_page(
        call.selection(), call.athlete_id, call.activity
    ).items():
        print(name)
        panel.show(call.rows, truncate=False)


@command("stream", "--input", "--warehouse", "--interval", "--files-per-batch")
def stream(call: Call) -> None:
    """Run a streaming query that updates a table as files arrive in the input folder."""
    warehouse = call.warehouse()
    inputs = call.inputs()
    interval = call.interval

    def read_stream(table: str) -> DataFrame:
        return inputs.stream(table, call.files_per_batch)

    match call.stream:
        case "activities":
            stream_query = sync_activities(
                warehouse, read_stream("activity_payloads"), interval
            )
        case "samples":
            stream_query = sync_samples(
                warehouse, read_stream("stream_payloads"), interval
            )
        case "daily-totals":
            stream_query = keep_daily_totals(
                warehouse, read_stream("activity_payloads"), interval
            )
        case "zone-seconds":
            zones = (
                collect_zones(inputs.read("hr_zones"))
                if "hr_zones" in inputs
                else DEFAULT_ZONES
            )
            stream_query = keep_zone_seconds(
                warehouse, read_stream("raw_streams"), zones, interval
            )
        case "gear-alerts":
            stream_query = keep_gear_alerts(
                warehouse,
                read_stream("raw_activities"),
                lambda: inputs.read("raw_gear"),
                interval,
            )
        case "delivery-match":
            feeds = read_stream("activity_payloads"), read_stream("stream_payloads")
            stream_query = keep_delivery_pairs(warehouse, *feeds, interval)
        case _:
            stream_query = monitor_deliveries(
                warehouse, read_stream("activity_payloads"), interval
            )
    stream_query.awaitTermination()


@command("learner", "--warehouse", *_DATE_OPTIONS)
def train(call: Call) -> None:
    """Train and save a model. Race times are predicted for the three months up to the as-of date."""
    warehouse = call.warehouse()
    models = call.fresh_models()
    match call.learner:
        case "workout-types":
            classify_workout_types(warehouse, models["raw_activities"])
        case "heartrates":
            impute_heartrates(warehouse, models["raw_activities"])
        case "race-times":
            predict_race_times(
                warehouse,
                models.run_facts,
                get_date_presets(models.as_of)["3 months"].start,
            )
        case _:
            segment_athletes(warehouse, models.run_facts)


@command("statement", "--warehouse", "--param", "--rows")
def sql(call: Call) -> None:
    """Run a SQL statement against the models of a built warehouse and print the result."""
    attach_warehouse(call.warehouse())
    run_statement(call.spark, call.statement, dict(call.param)).show(
        call.rows, truncate=False
    )


@command("query", "--input", "--output")
def query(call: Call) -> None:
    """Run a predefined query on an input folder and write the result to a new Parquet folder."""
    with limit_document_batch_size(call.spark):
        QUERIES[call.query](call.spark, call.input).write.parquet(call.output)


@command()
def list_queries(_call: Call) -> None:
    """Print the name and description of every predefined query."""
    print(
        "\n".join(f"{name:28}{query_fn.__doc__}" for name, query_fn in QUERIES.items())
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pacelake", description="A running-analytics warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    call = build_parser().parse_args(argv, Call())
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pacelake").setLevel(logging.INFO)
    try:
        gate_result = call.run(call)
    except (StaleBuildError, StatementError) as error:
        raise SystemExit(str(error)) from error
    return 1 if gate_result and not gate_result.passed else 0
