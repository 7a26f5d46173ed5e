"""Schemas of the six input tables, and the grouping keys used across the library.

A *customer* (or brand owner) is a manufacturer whose products are monitored. An *RPC* is a
store's product code. A *feed* is one customer at one store, and a *listing* is one product in a feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STORE_KEY = ("region", "online_store")
FEED = (*STORE_KEY, "customers_id")
NAMED_FEED_KEY = (*FEED, "brand_owner")
LISTING = (*FEED, "trusted_rpc")

# The search history calls its region column "market".
MARKET_STORE_KEY = ("market", "online_store")


@dataclass(frozen=True)
class Table:
    """An input table's name in the source and its declared schema."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def without(self, *columns: str) -> Table:
        """Return a copy without `columns`, so a job that does not read them does not require them in the source."""
        return Table(
            self.name,
            StructType([field for field in self.schema if field.name not in columns]),
        )


def _table(table_name: str, /, **columns: DataType) -> Table:
    return Table(
        table_name,
        StructType(
            [StructField(name, data_type) for name, data_type in columns.items()]
        ),
    )


PRODUCT_HISTORY = _table(
    "rpt_product_hist",
    report_date=DateType(),
    region=StringType(),
    online_store=StringType(),
    customers_id=LongType(),
    brand_owner=StringType(),
    brand=StringType(),
    trusted_rpc=StringType(),
    availability=StringType(),
    number_of_customer_reviews=LongType(),
    normalised_ratings=DoubleType(),
    change_on_last_period=DoubleType(),
    loaded_at=TimestampType(),
)

SEARCH_HISTORY = _table(
    "rpt_share_of_search_hist",
    report_date=DateType(),
    market=StringType(),
    online_store=StringType(),
    customers_id=LongType(),
    brand_owner=StringType(),
    search_term=StringType(),
    trusted_rpc=StringType(),
    score=LongType(),
    loaded_at=TimestampType(),
)

PRODUCTS = _table(
    "products",
    rpc=StringType(),
    customer_id=LongType(),
    online_store_id=LongType(),
    active=IntegerType(),
)
ONLINE_STORES = _table("online_stores", id=LongType(), name=StringType())
CUSTOMERS = _table("customers", id=LongType(), name=StringType())
SCHEDULE = _table(
    "customers_reports",
    customer_id=LongType(),
    frequency=StringType(),
    day=StringType(),
)

METADATA_TABLES = (PRODUCTS, ONLINE_STORES, CUSTOMERS, SCHEDULE)
ALL_TABLES = (PRODUCT_HISTORY, SEARCH_HISTORY, *METADATA_TABLES)
