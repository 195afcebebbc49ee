"""Numeric parsing and rounding rules for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbook.functions import ColumnOrName, as_column
from fieldbook.functions.text import decimal_point
from fieldbook.rules import HISTORY_MONTHS

MONEY_TYPE = "decimal(18,2)"
MONTHLY_MONEY_TYPE = "decimal(14,2)"

# Spark's cast also accepts 'NaN', '1d' and hexadecimal, which are not valid numbers in this data.
DECIMAL_NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def null_to_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite double with a decimal point or comma, returning null for anything else."""
    normalized = decimal_point(text)
    number = normalized.try_cast("double")
    return F.when(
        normalized.rlike(DECIMAL_NUMBER_PATTERN) & (F.abs(number) < float("inf")),
        number,
    )


def money_sum(amount: ColumnOrName) -> Column:
    """Sum monetary amounts exactly, returning 0 if there are no non-null values."""
    return null_to_zero(F.sum(amount)).cast(MONEY_TYPE)


def exact_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide integers using decimal arithmetic, so that exact halves round correctly."""
    return as_column(numerator).cast("decimal(20,0)") / as_column(denominator)


def monthly_mean(total: ColumnOrName) -> Column:
    """Return the monthly mean of a twelve-month total, rounded half away from zero to cents."""
    return (as_column(total) / HISTORY_MONTHS).cast(MONTHLY_MONEY_TYPE)


def whole_monthly_revenue(total: ColumnOrName) -> Column:
    """Return the monthly mean of a twelve-month total, rounded to an integer.

    Ties round towards positive infinity: a total of 30 gives 3 and -30 gives -2.
    """
    return F.floor(
        (null_to_zero(total) * 2 + HISTORY_MONTHS) / (2 * HISTORY_MONTHS)
    ).cast("bigint")


def fraction_matching(condition: Column) -> Column:
    """Return the fraction of a group's rows that meet a condition, ignoring null results."""
    return F.avg(condition.cast("int"))
