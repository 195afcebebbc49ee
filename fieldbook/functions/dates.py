"""Parse dates and timestamps from the ERP and the visit workbook.

All timestamps are timezone-naive, so results do not depend on the session time zone.
"""

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbook.functions import ColumnOrName, as_column

MICROS_PER_MINUTE = 60_000_000
MILLIS_PER_DAY = 86_400_000

# Workbook timestamp formats: days since the spreadsheet epoch, or a day-first or ISO
# date with an optional time of day.
SPREADSHEET_EPOCH = "1899-12-30"
DAY_SERIAL_PATTERN = r"\A(\d+(\.\d*)?|\.\d+)\z"
DAY_FIRST_DATE_PATTERN = r"(\d{1,2})/(\d{1,2})/((?!0000)\d{4})"
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIME_OF_DAY_PATTERN = r"[ T]\d{1,2}:\d{2}(:\d{2})?"


def compact_date(text: ColumnOrName) -> Column:
    """Parse a `yyyyMMdd` string, returning null for blank, malformed or invalid dates.

    Avoids regular expressions because Spark builds no runtime join filter from a regex predicate.
    """
    is_eight_digits = (F.length(text) == 8) & (F.btrim(text, F.lit(digits)) == "")
    year = F.substring(text, 1, 4)
    month = F.substring(text, 5, 2)
    day = F.substring(text, 7, 2)
    parsed = F.concat_ws("-", year, month, day).try_cast("date")
    return F.when(is_eight_digits & (year != "0000"), parsed)


def month_key(day: ColumnOrName) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.substring_index(as_column(day).cast("string"), "-", 2)


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return F.weekday(day) >= 5


def visit_timestamp(text: ColumnOrName) -> Column:
    """Parse a workbook cell as a timestamp, returning null for unsupported formats.

    `46223.375`, `20/07/2026 09:00` and `2026-07-20T9:00:00` give the same timestamp. Serial dates
    must be below 100000 and are rounded to the nearest millisecond.
    """
    text = as_column(text)
    millis = F.round(text.try_cast("decimal(28,23)") * MILLIS_PER_DAY).cast("bigint")
    epoch = F.lit(SPREADSHEET_EPOCH).cast("timestamp_ntz")
    year_first = F.regexp_replace(text, DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    return F.when(
        text.rlike(DAY_SERIAL_PATTERN), F.timestamp_add("MILLISECOND", millis, epoch)
    ).when(
        text.rlike(
            rf"\A({DAY_FIRST_DATE_PATTERN}|{ISO_DATE_PATTERN})({TIME_OF_DAY_PATTERN})?\z"
        ),
        year_first.try_cast("timestamp_ntz"),
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed wall-clock duration from `start` to `end` in microseconds."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed duration from `start` to `end` in fractional minutes."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01."""
    return micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def floor_to_interval(timestamp: ColumnOrName, minutes: int) -> Column:
    """Round a timestamp down to the start of its fixed-length interval."""
    offset_micros = F.pmod(epoch_micros(timestamp), F.lit(minutes * MICROS_PER_MINUTE))
    return F.timestamp_add("MICROSECOND", -offset_micros, timestamp)
