"""UTC date ranges: the warehouse calendar and the dashboard's date presets."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `start` to `end`. Empty if `end` is before `start`."""

    start: date
    end: date
    name: str = "custom"

    @classmethod
    def ending(cls, end: date, days: int, name: str = "custom") -> "Period":
        """Create a period of the given number of days, up to and including `end`."""
        return cls(end - timedelta(days=days - 1), end, name)

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse an ISO 8601 interval like `2027-01-01/2027-05-19`."""
        start, end = text.split("/")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    def __str__(self) -> str:
        return f"{self.start}/{self.end}"

    @property
    def length(self) -> int:
        return max((self.end - self.start).days + 1, 0)

    def days(self) -> list[date]:
        return [self.start + timedelta(days=offset) for offset in range(self.length)]

    def previous(self) -> "Period":
        """Return the period of the same length that ends the day before this one starts."""
        return Period.ending(self.start - timedelta(days=1), self.length, self.name)

    def reaching_back(self, lookback_days: int) -> "Period":
        """Return this period with its start moved back by `lookback_days`."""
        return Period(self.start - timedelta(days=lookback_days), self.end, self.name)

    def overlap(self, other: "Period") -> "Period":
        """Return the intersection of the two periods."""
        return Period(max(self.start, other.start), min(self.end, other.end), self.name)

    def until(self, end_date: date) -> "Period":
        """Return this period truncated at `end_date` (inclusive), which must not be after the current end."""
        if end_date > self.end:
            raise ValueError(f"{end_date} lies beyond the {self.name} period {self}")
        return Period(self.start, end_date, self.name)


# Range covered by the date dimension. Daily, weekly and monthly tables start on its first day.
CALENDAR = Period(date(2026, 4, 1), date(2030, 12, 31), "calendar")

# As-of dates for the predefined queries: over the stored tables only, and after merging the deliveries.
STORED_AS_OF = date(2027, 5, 19)
SYNCED_AS_OF = date(2027, 5, 26)


def get_date_presets(as_of: date) -> dict[str, Period]:
    """Return the dashboard's date ranges keyed by name, all ending on `as_of`."""
    periods = [
        Period.ending(as_of, 7, "7 days"),
        Period.ending(as_of, 30, "30 days"),
        Period.ending(as_of, 90, "3 months"),
        Period.ending(as_of, 180, "6 months"),
        Period(date(as_of.year, 1, 1), as_of, "YTD"),
        Period.ending(as_of, 365, "1 year"),
    ]
    return {period.name: period for period in periods}


def span(periods: list[Period]) -> Period:
    """Return the shortest period that covers all the given periods."""
    return Period(
        min(period.start for period in periods), max(period.end for period in periods)
    )


def start_of_day_utc(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time.min, UTC)
