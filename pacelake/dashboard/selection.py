"""The filters selected in the dashboard sidebar."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from pacelake.functions.dates import is_in_period
from pacelake.models.catalog import Models, StaleBuildError
from pacelake.periods import Period, get_date_presets


@dataclass(frozen=True)
class Selection:
    """The models to query, with date range, sport and workout type filters. An empty filter matches all values."""

    models: Models
    period: Period | None = None
    sports: Sequence[str] = ("Run",)
    workout_types: Sequence[str] = ()

    def __post_init__(self):
        if self.period and self.period.end > self.models.as_of:
            raise StaleBuildError(
                f"The range {self.period} ends after {self.models.as_of}, the models' last day"
            )

    def date_range(self, default: str = "1 year") -> Period:
        """Return the selected date range, falling back to the `default` preset."""
        return self.period or get_date_presets(self.models.as_of)[default]

    def date_ranges(self) -> list[Period]:
        """Return the selected date range, or all presets if none is selected. All ranges share the same end date."""
        return (
            [self.period]
            if self.period
            else list(get_date_presets(self.models.as_of).values())
        )

    def has_sport(self) -> Column:
        return _matches_filter("sport_type", self.sports)

    def has_sport_and_type(self) -> Column:
        return self.has_sport() & _matches_filter("workout_type", self.workout_types)

    def shows_run(self, period: Period | None = None) -> Column:
        """Return a predicate combining all three filters. If given, `period` overrides the selected date range."""
        return self.has_sport_and_type() & is_in_period(
            col("start_date"), period or self.date_range()
        )


def _matches_filter(column: str, allowed_values: Sequence[str]) -> Column:
    return col(column).isin(*allowed_values) if allowed_values else lit(True)
