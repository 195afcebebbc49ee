"""Parse the visit workbook and compute visit duration metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.dates import MICROS_PER_MINUTE, micros_between, visit_timestamp
from fieldbook.functions.numbers import exact_ratio
from fieldbook.functions.text import clean_text, customer_key, null_to_empty, pad_code
from fieldbook.operators.portfolio import in_portfolio
from fieldbook.operators.skew import lookup
from fieldbook.rules import (
    CUSTOMER_KEY_COLUMNS,
    DEFAULT_SERVICE_MINUTES,
    MAX_VISIT_MINUTES,
    MIN_VISIT_MINUTES,
    VISIT_PREFIX,
    get_sales_window,
)
from fieldbook.sources.visit_exports import CELL_POSITIONS

# ERP code widths, and patterns matching codes that a spreadsheet has coerced to numbers.
CUSTOMER_CODE_WIDTH = 8
STORE_WIDTH = 4
NUMERIC_CODE_PATTERN = r"\A(\d+)(\.0+)?\z"
DECIMAL_NUMBER_PATTERN = r"\A[+-]?(\d+\.\d*|\.\d+)\z"

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def extract_visit_cells(visit_rows: DataFrame) -> DataFrame:
    """Extract the required cells, skipping header and empty rows, as in `read_visit_exports`."""
    data_rows = visit_rows.filter((F.col("row_no") > 0) & (F.array_max("cells") != ""))
    return data_rows.select(
        "sheet",
        "row_no",
        *[
            null_to_empty(F.get("cells", index)).alias(name)
            for name, index in CELL_POSITIONS.items()
        ],
    )


def decode_visits(cells: DataFrame) -> DataFrame:
    """Parse text cells into typed visits, with a `status` of 'ok' or a rejection reason.

    `micros` is the exact duration in microseconds; `minutes` is that duration as a double.
    """
    parsed_fields = F.struct(
        clean_text("customer_code").alias("customer_id"),
        _normalize_store_id(F.col("store_code")).alias("store_id"),
        visit_timestamp(clean_text("check_in")).alias("check_in"),
        visit_timestamp(clean_text("check_out")).alias("check_out"),
    )
    micros = F.col("micros")
    status = (
        F.when(~F.col("activity").rlike(rf"(?i)\A{VISIT_PREFIX}"), "not_visit")
        .when(F.col("customer_id") == "", "no_customer")
        .when(micros.isNull(), "no_time")
        .when(micros < MIN_VISIT_MINUTES * MICROS_PER_MINUTE, "too_short")
        .when(micros > MAX_VISIT_MINUTES * MICROS_PER_MINUTE, "too_long")
        .otherwise("ok")
    )
    passthrough_columns = [name for name in cells.columns if name not in CELL_POSITIONS]
    # Use `inline` to parse each cell once; with a plain projection, predicate pushdown would
    # copy the parsing expressions into every filter.
    return (
        cells.withColumn("store_code", clean_text("store_code"))
        .select(*passthrough_columns, "activity", F.inline(F.array(parsed_fields)))
        .withColumn("micros", micros_between("check_in", "check_out"))
        .withColumns({"minutes": micros / MICROS_PER_MINUTE, "status": status})
    )


def _normalize_store_id(code: Column) -> Column:
    """Restore a store ID such as '0001' that a spreadsheet coerced to 1 or 1.0.

    Half-even rounding is applied to the digit string, so numbers of any length are supported.
    """
    integer_digits = F.concat(
        F.lit("0"), F.ltrim(F.substring_index(code, ".", 1), F.lit("+-"))
    )
    fraction = F.rtrim(F.substring_index(code, ".", -1), F.lit("0"))
    should_round_up = (fraction > "5") | (
        (fraction == "5") & integer_digits.rlike("[13579]$")
    )
    prefix = F.rtrim(integer_digits, F.lit("9"))
    next_digit = F.char(F.ascii(F.right(prefix, F.lit(1))) + 1)
    incremented = F.concat(F.left(prefix, F.length(prefix) - 1), next_digit)
    rounded = F.when(
        should_round_up, F.rpad(incremented, F.length(integer_digits), "0")
    ).otherwise(integer_digits)
    sign = F.when(code.startswith("-"), "-").otherwise("")
    signed = F.concat(sign, F.nullif(F.ltrim(rounded, F.lit("0")), F.lit("")))
    integer_code = F.coalesce(signed, F.lit("0"))
    return pad_code(
        F.when(code.rlike(DECIMAL_NUMBER_PATTERN), integer_code).otherwise(code),
        STORE_WIDTH,
    )


def repaired_customer_id() -> Column:
    """Restore the leading zeros of a numeric `customer_id`: '4321.0' becomes '00004321'."""
    code = F.col("customer_id")
    padded_code = pad_code(
        F.regexp_extract(code, NUMERIC_CODE_PATTERN, 1), CUSTOMER_CODE_WIDTH
    )
    return F.when(code.rlike(NUMERIC_CODE_PATTERN), padded_code).otherwise(code)


def parse_valid_visits(cells: DataFrame) -> DataFrame:
    """Parse the cells and keep only customer visits with a duration in the valid range."""
    return decode_visits(cells).filter(F.col("status") == "ok")


def extract_valid_visits(visit_rows: DataFrame) -> DataFrame:
    """Extract valid visits from raw workbook rows using `parse_valid_visits`."""
    return parse_valid_visits(extract_visit_cells(visit_rows))


def compute_mean_service_minutes(visits: DataFrame) -> DataFrame:
    """Compute each customer's visit count, latest check-in and mean duration (rounded half-even).

    Durations are summed as integer microseconds, so the mean is exact in batch and streaming.
    """
    mean_minutes = exact_ratio(F.sum("micros"), F.count("*") * MICROS_PER_MINUTE)
    return visits.groupBy(*CUSTOMER_KEY_COLUMNS).agg(
        F.count("*").alias("visit_count"),
        F.bround(mean_minutes).cast("bigint").alias("service_minutes"),
        F.max("check_in").alias("last_check_in"),
    )


def service_times(visits: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return the mean visit duration for each portfolio customer with at least one visit."""
    mean_durations = in_portfolio(compute_mean_service_minutes(visits), portfolio)
    return mean_durations.select(
        customer_key().alias("customer_key"), "service_minutes"
    )


def with_service_minutes(portfolio: DataFrame, visits: DataFrame) -> DataFrame:
    """Add each customer's mean visit duration, using the default for customers with no visits."""
    mean_durations = compute_mean_service_minutes(visits).select(
        *CUSTOMER_KEY_COLUMNS, "service_minutes"
    )
    enriched_portfolio = portfolio.join(mean_durations, CUSTOMER_KEY_COLUMNS, "left")
    return enriched_portfolio.fillna(DEFAULT_SERVICE_MINUTES, "service_minutes")


def summarize_portfolio_visits(
    portfolio: DataFrame, visits: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate deduplicated visits per portfolio customer over the trailing twelve months."""
    visit_totals = (
        visits.filter(
            F.col("check_in")
            .cast("date")
            .between(get_sales_window(as_of).first_day, as_of)
        )
        .select(*CUSTOMER_KEY_COLUMNS, "check_in", "micros")
        .distinct()
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(
            F.count("*").alias("visit_count"),
            (F.sum("micros") / MICROS_PER_MINUTE).alias("visit_minutes"),
            F.max("check_in").cast("date").alias("last_visit"),
        )
    )
    return (
        portfolio.select(*CUSTOMER_KEY_COLUMNS, "rep_id")
        .join(visit_totals, CUSTOMER_KEY_COLUMNS, "left")
        .fillna(0, ["visit_count", "visit_minutes"])
        .withColumn("days_since_visit", F.datediff(F.lit(as_of), "last_visit"))
    )


def estimate_visit_quantiles(visits: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Compute approximate p10, p50 and p90 visit durations for each sales class."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = F.percentile_approx(
        "minutes", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        lookup(
            visits,
            portfolio.select(*CUSTOMER_KEY_COLUMNS, "sales_class"),
            CUSTOMER_KEY_COLUMNS,
            "inner",
        )
        .groupBy("sales_class")
        .agg(
            F.count("*").alias("visit_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
