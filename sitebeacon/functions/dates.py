"""Calendar arithmetic. Timestamps have no time zone, and results are independent of the session time zone."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def midnight(day: date) -> Column:
    """Return the start of `day` as a timestamp literal."""
    return F.expr(f"TIMESTAMP_NTZ'{day.isoformat()}'")


def count_weekdays_between(start: Column | str, end: Column | str) -> Column:
    """Count the weekdays (Monday to Friday) between the dates of `start` and `end`, inclusive.

    Returns 0 if `end` falls on an earlier date and null if either is null. Uses a closed-form formula instead of a
    range join to a calendar table, so the cost is independent of the length of the range.
    """
    epoch_monday = F.expr("DATE'0001-01-01'")
    start_offset = F.datediff(start, epoch_monday)
    stop_offset = F.datediff(end, epoch_monday) + 1
    count = _count_weekdays_before(stop_offset) - _count_weekdays_before(start_offset)
    return F.when(stop_offset <= start_offset, 0).otherwise(count).cast("int")


def _count_weekdays_before(days_since_monday: Column) -> Column:
    return F.floor(days_since_monday / 7) * 5 + F.least(
        F.pmod(days_since_monday, 7), F.lit(5)
    )


def month_number(day: Column | str) -> Column:
    """Convert `day` to a sequential month index, so month ranges can be handled as integer ranges."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a `month_number` index."""
    return F.add_months(F.expr("DATE'0001-01-01'"), month_index - 12)


def last_completed_month(day: Column | str) -> Column:
    """Return the `month_number` of the latest month that ends on or before `day`."""
    return month_number(F.date_add(day, 1)) - 1


def get_month_ends(first_day: date, last_day: date) -> list[date]:
    """Return the month-end dates from `first_day` to `last_day`, inclusive."""
    years = range(first_day.year, last_day.year + 1)
    month_ends = (
        date(year, month, monthrange(year, month)[1])
        for year in years
        for month in range(1, 13)
    )
    return [month_end for month_end in month_ends if first_day <= month_end <= last_day]


def explode_range(start: Column, end: Column, step: int = 1) -> Column:
    """Explode the inclusive integer range from `start` to `end` into rows. Produces no rows if `end` < `start`."""
    return F.explode(F.when(start <= end, F.sequence(start, end, F.lit(step))))
