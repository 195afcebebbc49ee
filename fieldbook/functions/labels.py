"""Format short labels for calendars, day sheets and audit reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbook.functions import ColumnOrName, as_column

# Portuguese weekday abbreviations, starting with Sunday.
WEEKDAY_NAMES = ["Dom", "Seg", "Ter", "Qua", "Qui", "Sex", "Sáb"]
CURRENCY = "R$"
NAME_WIDTH = 26


def day_label(day: ColumnOrName) -> Column:
    """Format a date as weekday and day/month, e.g. 'Seg 6/07'."""
    weekday = F.element_at(F.lit(WEEKDAY_NAMES), F.dayofweek(day))
    return F.concat(weekday, F.lit(" "), F.date_format(day, "d/MM"))


def name_label(name: ColumnOrName) -> Column:
    """Truncate a name with an ellipsis if it exceeds the sheet's column width."""
    name = as_column(name)
    truncated = F.concat(name.substr(1, NAME_WIDTH - 1), F.lit("…"))
    return F.when(F.length(name) > NAME_WIDTH, truncated).otherwise(name)


def class_label(sales_class: ColumnOrName) -> Column:
    """Return the sales class, or '?' if it is null or empty."""
    sales_class = as_column(sales_class)
    return F.when(sales_class != "", sales_class).otherwise("?")


def revenue_label(revenue: ColumnOrName) -> Column:
    """Format an integer amount like 'R$999', or like 'R$1.3k' for 1000 and above."""
    revenue = as_column(revenue)
    thousands = (revenue.cast("decimal(19,0)") / 1000).cast("decimal(18,1)")
    abbreviated = F.concat(thousands.cast("string"), F.lit("k"))
    return F.concat(
        F.lit(CURRENCY),
        F.when(revenue > 999, abbreviated).otherwise(revenue.cast("string")),
    )


def grouped_digits(number: ColumnOrName) -> Column:
    """Format an integer with dots as thousands separators, e.g. '-12.345'."""
    return F.translate(F.format_number(number, 0), ",", ".")


def matching_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true for each row."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
