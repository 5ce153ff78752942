"""Run id and date functions, independent of the session's time zone and parser settings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    substring_index,
    translate,
    trunc,
    when,
)

# A run id is a logical timestamp formatted as yyyyMMdd_HHmmss; dates use yyyy-MM-dd. Years start at 1.
RUN_ID_PATTERN = r"\A(?!0000)[0-9]{8}_(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def day_parts(run_id: Column) -> dict[str, Column]:
    """Return the zero-padded year, month and day of a valid run id."""
    return {
        "year": run_id.substr(1, 4),
        "month": run_id.substr(5, 2),
        "day": run_id.substr(7, 2),
    }


def run_date_text(run_id: Column) -> Column:
    """Format a valid run id's date as yyyy-MM-dd."""
    return concat_ws("-", *day_parts(run_id).values())


def is_valid_run(run_id: Column) -> Column:
    """Return whether the run id is a valid timestamp in strict yyyyMMdd_HHmmss format. Never null."""
    is_valid_date = run_date_text(run_id).try_cast("date").isNotNull()
    return run_id.isNotNull() & run_id.rlike(RUN_ID_PATTERN) & is_valid_date


def run_time(run_id: Column) -> Column:
    """Parse a run id into its logical timestamp, or return null if it is invalid."""
    time_text = concat_ws(
        ":", run_id.substr(10, 2), run_id.substr(12, 2), run_id.substr(14, 2)
    )
    timestamp_text = concat_ws(" ", run_date_text(run_id), time_text)
    return when(is_valid_run(run_id), timestamp_text.try_cast("timestamp_ntz"))


def format_run_id(timestamp: Column) -> Column:
    """Format a timestamp without time zone as a run id, truncating fractional seconds."""
    return translate(substring_index(timestamp.cast("string"), ".", 1), " -:", "_")


def strict_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, or return null if it is invalid."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp without time zone to microseconds since the Unix epoch."""
    elapsed = timestamp - lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("long")
