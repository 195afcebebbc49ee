"""Business rules and key columns shared across jobs."""

import calendar
from datetime import date, timedelta
from typing import NamedTuple

# A customer is keyed by customer code and store. A route is keyed by rep and date.
CUSTOMER_KEY_COLUMNS = ["customer_id", "store_id"]
ROUTE_DAY_COLUMNS = ["rep_id", "route_date"]

# ERP codes: the branch whose orders are included, the master data branch, and the blocked flag.
MAIN_BRANCH = "01"
SHARED_BRANCH = ""
BLOCKED = "1"

# Sales metrics cover twelve months. A customer stays active for 120 days after a purchase.
HISTORY_MONTHS = 12
ACTIVE_DAYS = 120

# Manually assigned customer classes, highest priority first.
SALES_CLASSES = ("A", "B", "C")

# An activity is a visit if it has this prefix, and valid if its duration is within these bounds.
VISIT_PREFIX = "VISITA"
MIN_VISIT_MINUTES = 5
MAX_VISIT_MINUTES = 180

# Planning defaults for customers with no visit history and reps with no known home location.
DEFAULT_SERVICE_MINUTES = 60
DEFAULT_HOME = (-20.5386, -47.4005)


class SalesWindow(NamedTuple):
    """Inclusive date bounds for a run."""

    first_day: date
    active_since: date
    last_day: date


def month_end(day: date) -> date:
    """Return the last day of the month containing `day`."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def shift_months(day: date, months: int) -> date:
    """Shift `day` by `months` calendar months, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    last_day = month_end(date(year, month + 1, 1))
    return last_day.replace(day=min(day.day, last_day.day))


def get_sales_window(as_of: date) -> SalesWindow:
    """Return the sales history range and active-customer cutoff for a run on `as_of`."""
    return SalesWindow(
        shift_months(as_of, -HISTORY_MONTHS), as_of - timedelta(days=ACTIVE_DAYS), as_of
    )
