"""Date arithmetic for job parameters and the monthly payroll schedule."""

import calendar
from datetime import UTC, date, datetime

# Payroll runs on the 15th of each month at 09:00 UTC.
RUN_DAY = 15
RUN_HOUR = 9


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def add_months(day: date, months: int) -> date:
    """Add calendar months to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def count_days_inclusive(start_date: date, end_date: date) -> int:
    """Return the number of days in a date range, including both endpoints."""
    return (end_date - start_date).days + 1


def get_runs_between(start_date: date, end_date: date) -> list[datetime]:
    """Return the payroll run timestamps within an inclusive date range."""
    return [
        run
        for run in get_monthly_runs(start_date, end_date)
        if start_date <= run.date() <= end_date
    ]


def get_monthly_runs(start_month: date, end_month: date) -> list[datetime]:
    """Return the payroll run timestamp for each month in an inclusive range."""
    count = (
        (end_month.year - start_month.year) * 12
        + end_month.month
        - start_month.month
        + 1
    )
    if count < 1:
        raise ValueError(f"{end_month:%Y-%m} lies before {start_month:%Y-%m}")
    months = (add_months(start_month, offset) for offset in range(count))
    return [
        datetime(month.year, month.month, RUN_DAY, RUN_HOUR, tzinfo=UTC)
        for month in months
    ]
