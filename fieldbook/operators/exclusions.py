"""Apply the manually maintained list of customers, sectors and days excluded from planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.operators.erp import trim_text
from fieldbook.rules import CUSTOMER_KEY_COLUMNS


def get_excluded_customers(exclusions: DataFrame) -> DataFrame:
    """Return the excluded stores. Duplicates are possible, so use them in semi and anti joins."""
    return _select_exclusions(exclusions, "customer", CUSTOMER_KEY_COLUMNS)


def get_excluded_sectors(exclusions: DataFrame) -> DataFrame:
    """Return the excluded sector names. Duplicates are possible."""
    return _select_exclusions(exclusions, "sector", ["sector"])


def get_holidays(exclusions: DataFrame) -> DataFrame:
    """Return the holiday dates as `route_date`. Duplicates are possible."""
    return _select_exclusions(exclusions, "holiday", ["holiday"]).toDF("route_date")


def exclude_customers(rows: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop the excluded stores. Other stores with the same customer code are kept."""
    return rows.join(
        get_excluded_customers(exclusions), CUSTOMER_KEY_COLUMNS, "left_anti"
    )


def exclude_sectors(rows: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop the rows whose sector is excluded or null."""
    rows_with_sector = rows.filter(F.isnotnull("sector"))
    return rows_with_sector.join(
        get_excluded_sectors(exclusions), "sector", "left_anti"
    )


def _select_exclusions(
    exclusions: DataFrame, kind: str, columns: list[str]
) -> DataFrame:
    return trim_text(exclusions.filter(F.trim("kind") == kind).select(*columns))
