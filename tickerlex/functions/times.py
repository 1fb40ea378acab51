"""Column expressions for wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, regexp_extract

UNDATED = "undated"

_MINUTE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def parse_minute(date: Column, time: Column) -> Column:
    """Strictly parse a `yyyy-MM-dd` date and `HH:mm` time into a timestamp, or null if invalid."""
    text = regexp_extract(concat(date, lit("T"), time), _MINUTE_PATTERN, 0)
    return text.try_cast("timestamp_ntz")


def format_month(column: str) -> Column:
    """Format a date or timestamp column as `yyyy-MM`, returning `UNDATED` for nulls."""
    return expr(
        f"coalesce(substring_index(string(date(`{column}`)), '-', 2), '{UNDATED}')"
    )


def floor_hours(column: str, hours: int) -> Column:
    """Round a timestamp column down to a multiple of `hours` since midnight."""
    return expr(
        f"timestampadd(HOUR, hour(`{column}`) div {hours} * {hours},"
        f" cast(date(`{column}`) AS timestamp_ntz))"
    )
