"""A fixed reference time per run, used for load timestamps and age calculations."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column

from rollbook.functions.dates import age_in_years, date_literal, timestamp_literal


@dataclass(frozen=True)
class RunClock:
    """The timezone-naive wall-clock time of a run.

    The time is embedded in every query plan as a literal, so both layers and all task retries see
    the same value, regardless of the session or system time zone.
    """

    run_time: datetime

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is not None:
            raise ValueError(
                "run_time must have no zone; use RunClock.at for an instant"
            )

    @classmethod
    def at(
        cls,
        instant: datetime | None = None,
        zone: str = "UTC",
        whole_seconds: bool = True,
    ) -> RunClock:
        """Create a clock from `instant` (default: now), converted to local time in `zone`."""
        instant = instant or datetime.now(UTC)
        if instant.tzinfo is None:
            raise ValueError("An instant needs a time zone")
        local_time = instant.astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        return cls(local_time.replace(microsecond=0) if whole_seconds else local_time)

    @property
    def processing_date(self) -> date:
        """The as-of date for age calculations."""
        return self.run_time.date()

    @property
    def load_timestamp(self) -> Column:
        """The load timestamp added to every row in the run."""
        return timestamp_literal(self.run_time)

    def age(self, birth_date: Column) -> Column:
        """Return the age in completed years as of the processing date."""
        return age_in_years(birth_date, date_literal(self.processing_date))

    def is_older_than(self, birth_date: Column, years: int) -> Column:
        """Check `age(birth_date) > years` with a single comparison against a cutoff date."""
        today = self.processing_date
        year = today.year - years - 1
        day = min(today.day, calendar.monthrange(year, today.month)[1])
        return birth_date <= date_literal(date(year, today.month, day))


# Default as-of time for the built-in queries.
REPORT_CLOCK = RunClock(datetime(2026, 2, 9))
