"""Shared SQL expressions for the DuckDB reference queries."""

from datetime import date

from fieldbook.plans.defaults import PLAN_MONTH, REPORT_DATE

TODAY = f"DATE '{REPORT_DATE}'"
IN_PLAN_MONTH = f"date_trunc('month', route_date) = DATE '{PLAN_MONTH}'"
CUSTOMER_KEY = "customer_id || '_' || store_id"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def day(value: date) -> str:
    """Format a date as a SQL literal."""
    return f"DATE '{value}'"


def strip(text: str) -> str:
    """Trim leading and trailing ASCII spaces."""
    return f"trim({text}, ' ')"


def strip_columns(*columns: str) -> str:
    """Build a select list that trims leading and trailing ASCII spaces from each column."""
    return ", ".join(f"{strip(column)} AS {column}" for column in columns)


def tidy(text: str) -> str:
    """Trim leading and trailing Unicode whitespace, and replace null with ''."""
    return f"regexp_replace(coalesce({text}, ''), '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def zero_pad(text: str, width: int) -> str:
    """Left-pad text with zeros to `width` without truncating longer values."""
    return f"repeat('0', {width} - length({text})) || {text}"


def number(text: str) -> str:
    """Parse text with a decimal point or comma as a double, or null if invalid or non-finite."""
    normalized = f"replace({text}, ',', '.')"
    return f"""CASE WHEN regexp_full_match({normalized}, '[-+.0-9eE]+')
                     AND isfinite(try_cast({normalized} AS DOUBLE)) THEN {normalized}::DOUBLE END"""


def to_money(amount: str) -> str:
    """Cast an amount to DECIMAL(18,2), replacing null with 0."""
    return f"coalesce({amount}, 0)::DECIMAL(18,2)"


def divide_by_twelve(amount: str) -> str:
    """Divide an amount by 12, rounding half away from zero.

    Uses integer cents because DuckDB divides decimals in floating point.
    """
    return f"(sign({amount}) * (((abs({amount}) * 100)::HUGEINT + 6) // 12) * 0.01)::DECIMAL(14,2)"


def is_valid_position(lat: str = "lat", lon: str = "lon") -> str:
    """Check that latitude and longitude are non-null and within range."""
    return f"coalesce({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180, false)"


def km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Compute the haversine distance in km, or null if either position is invalid."""
    return f"""CASE WHEN {is_valid_position(lat_a, lon_a)} AND {is_valid_position(lat_b, lon_b)} THEN
        2 * 6371 * asin(sqrt(least(1, sin(radians({lat_b} - {lat_a}) / 2) ** 2
            + cos(radians({lat_a})) * cos(radians({lat_b}))
              * sin(radians({lon_b} - {lon_a}) / 2) ** 2))) END"""


def current(table: str, keys: list[str], *columns: str) -> str:
    """Select the latest non-deleted, shared (blank `branch`) record per key of a master table."""
    return f"""
        SELECT * FROM (SELECT rec_no, {strip_columns(*keys, *columns)} FROM {table}
                       WHERE {strip("deleted")} = '' AND {strip("branch")} = '')
        WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)}
        QUALIFY rec_no = max(rec_no) OVER (PARTITION BY {", ".join(keys)})"""
