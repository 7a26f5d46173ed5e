"""Test data factories. All names, codes and texts are synthetic, and many are deliberate edge cases."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcheck.schemas import (
    ALL_TABLES,
    CUSTOMERS,
    ONLINE_STORES,
    PRODUCT_HISTORY,
    PRODUCTS,
    SCHEDULE,
    SEARCH_HISTORY,
    Table,
)
from shelfcheck.sources import conform

TODAY = date(2024, 3, 1)
YESTERDAY = date(2024, 2, 29)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "null",
    "bath & <body>",
    "&amp; &#10; </td><td>",
    'pan 12", non-stick',
    '"',
    '""',
    "a\\b\tc\\",
    '\\"',
    "soap\nrefill",
    "soap\r\nrefill\r",
    "  outer spaces  ",
    "#hash",
    "100%s",
    "007",
    'nul\x00, \x00\x00 and \x00"',
    "\ufeffmark\u2028\x85",
    "crème",
    "crème",
    "洗发水 \U0001f56f",
    "～",
]


def day(offset: int) -> date:
    return TODAY + timedelta(days=offset)


def utc_timestamp(on: date, hour: float = 2) -> datetime:
    return datetime.combine(on, time(), UTC) + timedelta(hours=hour)


def product(on: date = TODAY, **values) -> dict:
    return {
        "report_date": on,
        "region": "UK",
        "online_store": "Shop",
        "customers_id": 1,
        "brand_owner": "Maker UK",
        "brand": "Brand",
        "trusted_rpc": "p",
        "availability": "in stock",
        "loaded_at": utc_timestamp(on),
    } | values


def hit(on: date = TODAY, **values) -> dict:
    return {
        "report_date": on,
        "market": "UK",
        "online_store": "Shop",
        "customers_id": 1,
        "brand_owner": "Maker UK",
        "search_term": "soap",
        "trusted_rpc": "p",
        "loaded_at": utc_timestamp(on),
    } | values


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Build a conformed DataFrame from the rows, filling missing columns with null."""
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(table.schema))
    return conform(spark.createDataFrame(arrow_table, table.schema))


def products_of(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, PRODUCT_HISTORY, rows)


def hits_of(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, SEARCH_HISTORY, rows)


def write_file(path: Path, table: Table, rows: list[dict]) -> None:
    """Write rows to Parquet with timezone-naive UTC load timestamps, matching the source systems."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(table.schema, timestamp_utc=False)),
        path,
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all six tables to Parquet; any missing from `tables` are written empty."""
    for table in ALL_TABLES:
        write_file(
            output_dir / f"{table.name}.parquet", table, tables.get(table.name, [])
        )
    return str(output_dir)


_NAMES = {
    -3: "Minus UK",
    1: "One & <Co> uk",
    2: "Dansk A/S",
    9: "Zed Global",
    10: "Trailing X ",
    11: "é",
    12: "",
    13: None,
    14: "Star *%",
    1 << 40: "Wide CN",
}
_STORES = ["Shop", "shop ", "L'<Épicerie> & Co", "", "마켓", "\U0001f6d2", "Ｓ"]
_REGIONS = ["UK", "UK", "uk", "Uk ", " UK", "CN", "/S", "É", "", "*%"]
_STATES = [
    "in stock",
    "IN STOCK ",
    "out of stock",
    "void",
    "Void  ",
    " void",
    "unknown",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small tables with scattered nulls, duplicates, ties, renames, late data, anomalies and a missing day."""
    rng = random.Random(seed)
    product_rows, search_rows, catalog = [], [], []
    for _ in range(36):
        customer_id = rng.choice(list(_NAMES))
        store = rng.choice(_STORES)
        codes = rng.sample(
            ["", "0", "00", *(f"p{number}" for number in range(40))],
            rng.choice([2, 14, 30]),
        )
        feed = {
            "region": rng.choice(_REGIONS),
            "online_store": store,
            "customers_id": customer_id,
        }
        product_rows += _generate_product_feed(rng, feed, codes)
        search_rows += _generate_search_feed(rng, feed, codes)
        catalog_keys = {
            "customer_id": customer_id,
            "online_store_id": _STORES.index(store),
        }
        catalog += [
            catalog_keys | {"rpc": code, "active": rng.choice([1, 1, 0, 2])}
            for code in codes[1:]
        ]
    product_rows += [
        product(online_store="Closing down", trusted_rpc=f"p{n}", availability="void")
        for n in range(90)
    ]
    schedule = [
        {
            "customer_id": rng.choice([*_NAMES, 404, None]),
            "frequency": rng.choice(
                ["daily", "DAILY ", " daily", "weekly", "Weekly", "monthly", None]
            ),
            "day": rng.choice(
                [
                    "Friday",
                    "FRIDAY ",
                    " friday",
                    "Fri",
                    "monday",
                    "mon-fri",
                    "Mon-Fri",
                    None,
                ]
            ),
        }
        for _ in range(30)
    ]
    return {
        PRODUCT_HISTORY.name: _inject_nulls_and_duplicates(rng, product_rows),
        SEARCH_HISTORY.name: _inject_nulls_and_duplicates(rng, search_rows),
        PRODUCTS.name: _inject_nulls_and_duplicates(
            rng, [*catalog, catalog[0] | {"online_store_id": 404}]
        ),
        CUSTOMERS.name: [
            {"id": cust_id, "name": name}
            for cust_id, name in _NAMES.items()
            if cust_id != 9
        ],
        ONLINE_STORES.name: [
            {"id": n, "name": name}
            for n, name in enumerate([*_STORES[:-1], "Shop", None])
        ],
        SCHEDULE.name: schedule,
    }


def _sample_report_dates(rng: random.Random) -> list[date]:
    return [
        day(offset) for offset in range(-12, 2) if offset != -9 and rng.random() > 0.12
    ]


def _sample_brand_owner(rng: random.Random, customer_id: int) -> str:
    return rng.choice(
        [_NAMES[customer_id] or "Unnamed"] * 9 + [f"Former {customer_id % 4}"]
    )


def _sample_load_time(rng: random.Random, on: date) -> datetime:
    hour = rng.choice([-0.5, 1, 1.5, 2, 2, 2.5, 7, 24, 100])
    return utc_timestamp(on, hour) + timedelta(microseconds=rng.choice([0, 0, 1, -1]))


def _generate_product_feed(
    rng: random.Random, feed: dict, codes: list[str]
) -> list[dict]:
    rows, snapshot = [], []
    for report_date in _sample_report_dates(rng):
        if not snapshot or rng.random() > 0.25:
            states = rng.choice([_STATES, _STATES[:3], ["void"], ["void"]])
            price_change = rng.choice([0.0, 0.0, -12.5, 8.25])
            snapshot = [
                {
                    "trusted_rpc": code,
                    "availability": rng.choice(states),
                    "number_of_customer_reviews": rng.choice([None, -1, 0, 3, 3, 250]),
                    "normalised_ratings": rng.choice(
                        [None, -0.5, 0.0, 3.25, 4.5, 5.0, 9.0625]
                    ),
                    "change_on_last_period": rng.choice(
                        [None, -0.0, price_change, price_change]
                    ),
                }
                for code in [*codes, *rng.choices(codes, k=3)]
            ]
        batch_fields = feed | {
            "brand_owner": _sample_brand_owner(rng, feed["customers_id"])
        }
        for values in snapshot:
            brand = rng.choice(["Brand", "BRAND", ""])
            rows.append(
                product(
                    report_date,
                    **batch_fields,
                    **values,
                    brand=brand,
                    loaded_at=_sample_load_time(rng, report_date),
                )
            )
    return rows


def _generate_search_feed(
    rng: random.Random, feed: dict, codes: list[str]
) -> list[dict]:
    rows = []
    terms = [
        *rng.sample(EDGE_CASE_TEXTS, 2),
        rng.choice(["Éclair", "éclair ", "ÉCLAIR"]),
    ]
    for report_date in _sample_report_dates(rng):
        batch_fields = feed | {
            "market": feed["region"],
            "brand_owner": _sample_brand_owner(rng, feed["customers_id"]),
        }
        base_score = rng.choice([-100, 0, 300, 9000])
        for term in terms:
            for code in rng.choices(codes, k=rng.choice([1, len(codes)])):
                values = {
                    "search_term": term,
                    "trusted_rpc": code,
                    "score": base_score + rng.randrange(-2, 3),
                }
                rows.append(
                    hit(
                        report_date,
                        **batch_fields,
                        **values,
                        loaded_at=_sample_load_time(rng, report_date),
                    )
                )
    return rows


def _inject_nulls_and_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Set one field to null in a sample of rows, add duplicate rows and shuffle the result."""
    for row in rng.sample(rows, len(rows) // 25):
        row[rng.choice(sorted(row.keys() - {"report_date", "loaded_at"}))] = None
    rows = rows + rng.choices(rows, k=len(rows) // 20)
    rng.shuffle(rows)
    return rows
