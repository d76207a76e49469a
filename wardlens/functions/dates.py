"""Date and time grouping keys that are independent of the session time zone."""

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def month_start(date: str) -> str:
    """Truncate a date to the first day of its month. Cheaper to group by than `month_label`."""
    return f"trunc({date}, 'month')"


def month_label(date: str) -> str:
    """Format a date as yyyy-MM."""
    return f"date_format({date}, 'yyyy-MM')"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hours = f"floor(unix_seconds({timestamp}) / {SECONDS_PER_HOUR})"
    return f"timestamp_seconds({epoch_hours} * {SECONDS_PER_HOUR})"
