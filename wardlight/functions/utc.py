"""SQL expressions for a timestamp's UTC hour, day and week, independent of the session time zone."""

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def _periods_since_epoch(timestamp: str, period_micros: int) -> str:
    micros = f"unix_micros({timestamp})"
    return f"(({micros} - pmod({micros}, {period_micros})) div {period_micros})"


def epoch_hour(timestamp: str) -> str:
    """Return the number of whole hours from the Unix epoch to a timestamp."""
    return _periods_since_epoch(timestamp, HOUR_MICROS)


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({_periods_since_epoch(timestamp, DAY_MICROS)}))"


def utc_week(timestamp: str) -> str:
    """Return the Monday of a timestamp's UTC week."""
    return f"trunc({utc_day(timestamp)}, 'week')"
