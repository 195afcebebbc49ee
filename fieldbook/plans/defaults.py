"""Default dates for the predefined queries.

Queries never read the system clock, so results are deterministic for the same arguments. The CLI
does not use these defaults and requires explicit dates.
"""

from datetime import date

REPORT_DATE = date(2026, 7, 20)
PLAN_MONTH = REPORT_DATE.replace(day=1)
EXPORT_TIMESTAMP = f"{REPORT_DATE}T09:00:00.000Z"
LAST_QUARTER = (date(2026, 4, 1), date(2026, 6, 30))
PRIOR_YEAR_QUARTER = (date(2025, 4, 1), date(2025, 6, 30))


def get_refresh_timestamp(as_of: date) -> str:
    """Return the formatted timestamp of the scheduled morning refresh on `as_of`."""
    return f"{as_of:%d/%m/%Y} 06:00"
