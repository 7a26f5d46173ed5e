"""Date range utilities. Jobs take dates as parameters and never read the system clock."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`; empty if `last` is before `first`."""

    first: date
    last: date

    @classmethod
    def of(cls, days: date | DateRange) -> DateRange:
        return days if isinstance(days, DateRange) else cls(days, days)

    def __len__(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def with_days_before(self, days: int) -> DateRange:
        return DateRange(self.first - timedelta(days=days), self.last)

    def without_first_days(self, days: int) -> DateRange:
        return self.with_days_before(-days)

    def covers(self, column: str = "report_date") -> Column:
        """Return a range filter on the raw column, allowing partition pruning and predicate pushdown."""
        return expr(
            f"{column} >= DATE '{self.first}' AND {column} <= DATE '{self.last}'"
        )


_EMPTY_DATE_RANGE = DateRange(date(1970, 1, 2), date(1970, 1, 1))


def get_comparison_date_range(run_dates: date | DateRange) -> DateRange:
    """Return the range needed for a day-over-day comparison: the run dates plus the preceding day."""
    return DateRange.of(run_dates).with_days_before(1)


def get_loaded_date_range(*history_dfs: DataFrame) -> DateRange:
    """Return the range from the earliest to the latest `report_date` across the history tables."""
    dates_df = reduce(DataFrame.union, (df.select("report_date") for df in history_dfs))
    [(first, last)] = dates_df.agg(F.min("report_date"), F.max("report_date")).collect()
    return _EMPTY_DATE_RANGE if first is None else DateRange(first, last)
