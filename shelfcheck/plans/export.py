"""Customer-facing exports of the search history."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcheck.dates import DateRange
from shelfcheck.operators.joins import semi_join
from shelfcheck.schemas import SEARCH_HISTORY
from shelfcheck.sources import Source
from shelfcheck.sources.customer_csv import write_customer_csv

Customers = DataFrame | Iterable[int]


def customer_search_extract(
    search_history: DataFrame, customers: Customers, days: DateRange
) -> DataFrame:
    """Filter the search history by date range and customer.

    `customers` is either an iterable of IDs or a DataFrame with a `customers_id` column.
    """
    search_df = search_history.filter(days.covers())
    if isinstance(customers, DataFrame):
        return semi_join(search_df, customers, ["customers_id"]).select(
            *search_df.columns
        )
    return search_df.filter(col("customers_id").isin(list(customers)))


def export_search_history(
    source: Source, customers: Customers, days: DateRange, folder: str
) -> str:
    """Write each customer's raw search rows to a compressed CSV file and return the output path.

    Each date range is written to its own subfolder of `folder`, which a rerun overwrites.
    """
    path = f"{folder}/search_{days.first}_{days.last}"
    write_customer_csv(
        customer_search_extract(source.read_raw(SEARCH_HISTORY, days), customers, days),
        path,
    )
    return path
