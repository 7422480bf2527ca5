"""Row-level business definitions shared by marts, metrics and reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_column: str) -> Column:
    """Truncate a date column to the first day of the month."""
    return F.trunc(date_column, "month")


def month_start_before(as_of: date, months: int = 1) -> date:
    """Return the first day of the month `months` months before `as_of`."""
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    return date(year, month + 1, 1)


def month_index(date_column: Column) -> Column:
    """Return a sequential calendar month index, ignoring the day of the month."""
    return F.year(date_column) * 12 + F.month(date_column)


def is_finite_positive(column: str) -> Column:
    """Check whether a column's value is finite and greater than zero."""
    return (F.col(column) > 0) & (F.col(column) < float("inf"))


def discount_rate() -> Column:
    """Return a contract's discount as a fraction of the listing price at the time of sale."""
    return F.try_divide("discount_amount", "listing_price")


def days_on_market(as_of: date) -> Column:
    """Return the number of days since a property was listed, regardless of its status."""
    return F.datediff(F.lit(as_of), "listed_at")


def income_range(annual_income: Column) -> Column:
    """Bucket annual income in yen into the bands used by the customer master."""
    return (
        F.when(annual_income < 4_000_000, "400万円未満")
        .when(annual_income < 7_000_000, "400万円以上700万円未満")
        .when(annual_income < 10_000_000, "700万円以上1000万円未満")
        .when(annual_income.isNotNull(), "1000万円以上")
    )


def is_holdout(id_column: str) -> Column:
    """Flag ids divisible by five as the holdout set, so models are evaluated on rows excluded from training."""
    return F.col(id_column) % 5 == 0
