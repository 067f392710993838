"""Monthly reporting periods as ``yyyyMM`` text.

Period windows depend only on parameters (an as-of date, a year, a start
date), never on data, so they are computed here as short lists; jobs turn
them into literal filters that reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MONTHLY_PERIOD = r"\A[0-9]{6}\z"


def _date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _shift(year: int, month: int, delta: int) -> tuple[int, int]:
    index = year * 12 + (month - 1) + delta
    return index // 12, index % 12 + 1


def trailing_month_list(as_of, n: int = 6) -> list[str]:
    """The ``n`` full months before the month of ``as_of``, oldest first."""
    d = _date(as_of)
    return [f"{y:04d}{m:02d}" for y, m in (_shift(d.year, d.month, -i) for i in range(n, 0, -1))]


def year_month_list(year: int, as_of) -> list[str]:
    """All twelve months of a past year, the finished months of the as-of year
    (none in January), nothing for a later year."""
    d = _date(as_of)
    last = 12 if year < d.year else (d.month - 1 if year == d.year else 0)
    return [f"{year:04d}{m:02d}" for m in range(1, last + 1)]


def months_between_list(start, end) -> list[str]:
    """Months lying wholly inside [start, end]."""
    start, end = _date(start), _date(end)
    y, m = start.year, start.month
    if start.day != 1:
        y, m = _shift(y, m, 1)
    out = []
    while True:
        ny, nm = _shift(y, m, 1)
        if dt.date(ny, nm, 1) - dt.timedelta(days=1) > end:
            break
        out.append(f"{y:04d}{m:02d}")
        y, m = ny, nm
    return out


def window_period_list(start_date, as_of) -> list[str]:
    """The relay window: six trailing months without a start date, otherwise
    every month wholly between the start date and ``as_of``."""
    if as_of is None:
        raise ValueError("as_of is required: the window ends at that date")
    return trailing_month_list(as_of) if start_date is None else months_between_list(start_date, as_of)


def trailing_months_col(as_of, n: int = 6) -> Column:
    """The trailing months as an array column."""
    return F.array(*[F.lit(p) for p in trailing_month_list(as_of, n)])


def trailing_months(spark: SparkSession, as_of, n: int = 6) -> DataFrame:
    """Rows (position, period) for the ``n`` full months before ``as_of``'s month."""
    rows = [(i + 1, p) for i, p in enumerate(trailing_month_list(as_of, n))]
    return spark.createDataFrame(rows, "position int, period string")


def year_months(spark: SparkSession, year: int, as_of) -> DataFrame:
    """Rows of ``period`` for ``year_month_list``."""
    return spark.createDataFrame([(p,) for p in year_month_list(year, as_of)], "period string")


def months_between_dates(spark: SparkSession, start, end) -> DataFrame:
    """Rows of ``period`` for the months wholly inside [start, end]."""
    return spark.createDataFrame([(p,) for p in months_between_list(start, end)], "period string")


def window_periods(spark: SparkSession, start_date, as_of) -> DataFrame:
    """Rows of ``period`` for the relay window."""
    return spark.createDataFrame([(p,) for p in window_period_list(start_date, as_of)], "period string")
