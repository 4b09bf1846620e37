"""Settings shared by the batch and streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from feedtally.vocabulary import STOPWORDS


@dataclass(frozen=True)
class CountingRules:
    """Settings for aggregating events into fact tables.

    Attributes:
        window_seconds: duration of the epoch-aligned aggregation windows.
        lateness_seconds: allowed lateness, in event time, between a window ending and closing.
        words_per_window: maximum number of words stored per window and language.
        stopwords: words excluded from the counts.
    """

    window_seconds: int = 30
    lateness_seconds: int = 60
    words_per_window: int = 50
    stopwords: tuple[str, ...] = STOPWORDS


DEFAULT_RULES = CountingRules()


@dataclass(frozen=True)
class TimeRange:
    """A time range with inclusive bounds. Naive datetimes are treated as UTC."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_utc(self.start))
        object.__setattr__(self, "end", as_utc(self.end))
        if self.start > self.end:
            raise ValueError(
                f"the range starts at {self.start}, after its end at {self.end}"
            )

    @classmethod
    def recent(cls, hours: float = 3, end: datetime | None = None) -> TimeRange:
        """Return the range covering `hours` hours up to `end`, which defaults to now."""
        end = end or utc_now()
        return cls(end - timedelta(hours=hours), end)

    @classmethod
    def parse(cls, interval: str) -> TimeRange:
        """Parse a range from two ISO 8601 timestamps separated by a slash."""
        start, end = map(datetime.fromisoformat, interval.split("/"))
        return cls(start, end)


@dataclass(frozen=True)
class JobDateDefaults:
    """Default date parameters for the built-in jobs.

    Attributes:
        period: time range for the dashboard panels.
        post_period: time range for the list of latest posts.
        today: reference date for retention, and the end of the models' holdout period.
    """

    period: TimeRange
    post_period: TimeRange
    today: date

    @classmethod
    def at(cls, now: datetime) -> JobDateDefaults:
        """Build defaults from the three hours up to `now` and its UTC date."""
        return cls(
            TimeRange.recent(end=now), TimeRange.recent(end=now), as_utc(now).date()
        )

    def days_back(self, days: int) -> datetime:
        """Return midnight UTC `days` days before `today`."""
        return datetime.combine(
            self.today - timedelta(days=days), datetime.min.time(), UTC
        )


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive values as already in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)
