"""Model catalog: the dependencies between models and their table names in the warehouse."""

from collections.abc import Callable
from datetime import date
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pacelake.functions.dates import is_in_period
from pacelake.models import gold, metrics, silver, zones
from pacelake.operators.blocks import get_partitioned_samples
from pacelake.operators.merge import VERSIONS_COLUMN
from pacelake.periods import CALENDAR, STORED_AS_OF, Period
from pacelake.sources.tables import InputFolder
from pacelake.warehouse import Warehouse

TABLES_BY_LAYER = {
    "bronze": ("raw_activities", "raw_streams", "raw_laps", "raw_gear"),
    "lookups": ("hr_zones",),
    "silver": ("stg_activities", "stg_gps_points", "stg_heartrate_zones", "stg_splits"),
    "gold": (
        "dim_date",
        "dim_gear",
        "fct_activities",
        "fct_daily_training_log",
        "fct_weekly_summary",
        "fct_monthly_volume",
    ),
    "metrics": ("training_load", "pace_trend", "hr_zone_distribution"),
}
LAYER_BY_TABLE = {
    name: layer for layer, names in TABLES_BY_LAYER.items() for name in names
}


def get_table_name(name: str) -> str:
    """Return the qualified name of a source table or model, such as `gold.dim_gear`."""
    return f"{LAYER_BY_TABLE[name]}.{name}"


class StaleBuildError(RuntimeError):
    """Raised when the materialized models are missing or were not all built as of the requested date."""


class Models:
    """Exposes each model as a DataFrame, which is a lazy plan over the source tables until it is materialized."""

    def __init__(
        self,
        spark: SparkSession,
        source: Callable[[str], DataFrame],
        as_of: date,
        calendar: Period = CALENDAR,
    ):
        """`source` loads a bronze table or the zone lookup by name, and is called at most once per table."""
        self.spark = spark
        self.source = cache(source)
        self.as_of = as_of
        self.calendar = calendar
        self.logged_days = calendar.until(as_of)
        self._stored: set[str] = set()

    @classmethod
    def over_folder(
        cls, spark: SparkSession, data_dir: str, as_of: date = STORED_AS_OF
    ) -> "Models":
        """Return models computed on the fly from the tables in an input directory."""
        return cls(spark, InputFolder(spark, data_dir).read, as_of)

    @classmethod
    def over_bronze(
        cls, warehouse: Warehouse, as_of: date, calendar: Period = CALENDAR
    ) -> "Models":
        """Return models computed on the fly from a warehouse's bronze tables."""
        return cls(
            warehouse.spark,
            lambda name: warehouse.read(get_table_name(name)).drop(VERSIONS_COLUMN),
            as_of,
            calendar,
        )

    @classmethod
    def stored_in(cls, warehouse: Warehouse, as_of: date | None = None) -> "Models":
        """Load the models from a warehouse's latest build. If given, `as_of` must match that build's as-of date."""
        if get_table_name("fct_activities") not in warehouse:
            raise StaleBuildError(
                f"No models have been built in {warehouse.location} yet"
            )
        tables = {
            name: warehouse.read(get_table_name(name))
            for name in (*TABLES_BY_LAYER["gold"], *TABLES_BY_LAYER["metrics"])
        }
        period, *other_periods = {
            Period.parse(warehouse.notes(get_table_name(name))["days"])
            for name in tables
        }
        if other_periods or as_of not in (None, period.end):
            coverage = " and ".join(sorted(map(str, [period, *other_periods])))
            raise StaleBuildError(
                f"The stored models cover {coverage}. Rebuild them as of {as_of or 'one day'} first"
            )
        models = cls.over_bronze(warehouse, period.end, period)
        for name, table in tables.items():
            models._use(name, table)
        return models

    def of_athlete(self, athlete_id: int) -> "Models":
        """Return the same models, with every table that has an `athlete_id` filtered to this athlete."""

        def filter_to_athlete(df: DataFrame) -> DataFrame:
            return (
                df.filter(col("athlete_id") == athlete_id)
                if "athlete_id" in df.columns
                else df
            )

        def read_source(name: str) -> DataFrame:
            # Leave gear unfiltered, since a run can reference shoes borrowed from another athlete.
            return (
                self.source(name)
                if name == "raw_gear"
                else filter_to_athlete(self.source(name))
            )

        athlete_models = Models(self.spark, read_source, self.as_of, self.calendar)
        for name in self._stored:
            athlete_models._use(name, filter_to_athlete(self[name]))
        return athlete_models

    def log_during(self, period: Period) -> DataFrame:
        """Return the daily training log for a period. If it is not materialized, only those days are generated."""
        if "fct_daily_training_log" in self._stored:
            return _filter_to_period(self.fct_daily_training_log, period)
        return gold.fct_daily_training_log(
            self.run_facts, self.logged_days.overlap(period)
        )

    def load_during(self, period: Period) -> DataFrame:
        """Return the training load for a period. If not materialized, only the period and its lookback are computed."""
        if "training_load" in self._stored:
            return _filter_to_period(self.training_load, period)
        return _filter_to_period(
            metrics.training_load(
                self.log_during(period.reaching_back(metrics.FITNESS_DAYS))
            ),
            period,
        )

    def zone_time_during(self, period: Period) -> DataFrame:
        """Return the time in heart rate zones for a period. If not materialized, only its runs' samples are sorted."""
        if "hr_zone_distribution" in self._stored:
            return _filter_to_period(self.hr_zone_distribution, period)
        return self._zone_time_of(
            self.run_facts.filter(is_in_period(col("start_date"), period))
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Return a model or source table by name."""
        return (
            self.source(name)
            if LAYER_BY_TABLE.get(name) in ("bronze", "lookups")
            else getattr(self, name)
        )

    def store(self, name: str, warehouse: Warehouse) -> DataFrame:
        """Materialize a model with a full overwrite. Models first accessed afterwards read the written table."""
        table = warehouse.replace(get_table_name(name), self[name])
        warehouse.annotate(get_table_name(name), days=str(self.logged_days))
        self._use(name, table)
        return table

    def _zone_time_of(self, runs: DataFrame) -> DataFrame:
        samples = get_partitioned_samples(self.source("raw_streams"), runs)
        return metrics.hr_zone_distribution(
            runs, zones.stg_heartrate_zones(samples, self._zones)
        )

    def _use(self, name: str, table: DataFrame) -> None:
        self._stored.add(name)
        setattr(self, name, table)
        if name == "fct_activities":
            self.run_facts = table.drop("gear_name")

    @cached_property
    def _zones(self) -> list[zones.HeartRateZone]:
        return zones.collect_zones(self.source("hr_zones"))

    @cached_property
    def stg_activities(self) -> DataFrame:
        return silver.stg_activities(self.source("raw_activities"))

    @cached_property
    def stg_gps_points(self) -> DataFrame:
        return silver.stg_gps_points(self.source("raw_streams"))

    @cached_property
    def stg_heartrate_zones(self) -> DataFrame:
        return zones.stg_heartrate_zones(self.source("raw_streams"), self._zones)

    @cached_property
    def stg_splits(self) -> DataFrame:
        return silver.stg_splits(self.source("raw_laps"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.spark, self.calendar)

    @cached_property
    def dim_gear(self) -> DataFrame:
        return gold.dim_gear(self.source("raw_gear"), self.stg_activities)

    @cached_property
    def run_facts(self) -> DataFrame:
        return gold.run_facts(self.stg_activities)

    @cached_property
    def fct_activities(self) -> DataFrame:
        return gold.fct_activities(self.run_facts, self.source("raw_gear"))

    @cached_property
    def fct_daily_training_log(self) -> DataFrame:
        return gold.fct_daily_training_log(self.run_facts, self.logged_days)

    @cached_property
    def fct_weekly_summary(self) -> DataFrame:
        return gold.fct_weekly_summary(self.fct_daily_training_log)

    @cached_property
    def fct_monthly_volume(self) -> DataFrame:
        return gold.fct_monthly_volume(self.fct_daily_training_log)

    @cached_property
    def training_load(self) -> DataFrame:
        return metrics.training_load(self.fct_daily_training_log)

    @cached_property
    def pace_trend(self) -> DataFrame:
        return metrics.pace_trend(self.fct_weekly_summary)

    @cached_property
    def hr_zone_distribution(self) -> DataFrame:
        return self._zone_time_of(self.run_facts)


def _filter_to_period(df: DataFrame, period: Period) -> DataFrame:
    return df.filter(col("date_day").between(period.start, period.end))
