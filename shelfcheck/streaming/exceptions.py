"""Daily exceptions, updated incrementally while the product and search histories load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfcheck.functions.comparison import DEFAULT_THRESHOLDS, Thresholds
from shelfcheck.functions.keys import all_not_null, null_safe_join_condition
from shelfcheck.operators.exceptions import (
    EXCEPTION_SCHEMA,
    EXCEPTION_SUBJECT,
    CheckInputs,
    check_inputs,
    find_exceptions,
)
from shelfcheck.operators.frames import empty_dataframe, union_by_name
from shelfcheck.operators.tallies import sum_daily_tallies
from shelfcheck.schemas import NAMED_FEED_KEY, STORE_KEY
from shelfcheck.sources.keyed import DEFAULT_BUCKETS, KeyedTable
from shelfcheck.streaming.counts import find_unseen_keys
from shelfcheck.streaming.job import StreamJob
from shelfcheck.workspace import checkpoint

_SEARCH_HIT_KEY = ("report_date", *NAMED_FEED_KEY, "search_term", "trusted_rpc")


def live_exceptions(
    product_stream: DataFrame,
    search_stream: DataFrame,
    run_date: date,
    folder: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    n_buckets: int = DEFAULT_BUCKETS,
) -> StreamJob:
    """After each batch, write the exceptions from all eleven checks over the rows read so far.

    Each batch is merged into running totals per feed, where a product code is counted only once per
    search term. No check spans multiple stores, so only the stores in the batch are re-evaluated.
    Exceptions invalidated by later rows are removed from the next result.
    """
    spark = product_stream.sparkSession
    inputs = check_inputs(product_stream, search_stream, run_date)
    tallies = union_by_name(
        df.withColumn("kind", lit(kind)) for kind, df in inputs._asdict().items()
    )

    def sum_tallies(df: DataFrame) -> DataFrame:
        return sum_daily_tallies(df, ("kind", *EXCEPTION_SUBJECT))

    codes_table = KeyedTable(
        spark,
        f"{folder}/found_codes",
        tallies.select(*_SEARCH_HIT_KEY).schema,
        _SEARCH_HIT_KEY,
        n_buckets,
    )
    totals_table = KeyedTable(
        spark,
        f"{folder}/sums",
        sum_tallies(empty_dataframe(spark, tallies.schema)).schema,
        STORE_KEY,
        n_buckets,
    )
    exceptions_table = KeyedTable(
        spark, f"{folder}/exceptions", EXCEPTION_SCHEMA, STORE_KEY, n_buckets
    )

    def update_exceptions(batch_df: DataFrame, batch_name: str) -> None:
        changed_stores = checkpoint(batch_df.select(*STORE_KEY).distinct()).alias(
            "changed"
        )
        if not (partitions := totals_table.parts_of(changed_stores)):
            return
        new_codes = find_unseen_keys(
            batch_df.filter(all_not_null(_SEARCH_HIT_KEY)), codes_table
        )
        # Write the totals first: if only the codes were written, a replay would skip them as already seen.
        combined_tallies = union_by_name(
            [
                totals_table.read(partitions),
                batch_df,
                new_codes.selectExpr("*", "'search' AS kind", "1 AS n_rpc"),
            ]
        )
        totals_table.replace(sum_tallies(combined_tallies), partitions, batch_name)
        codes_table.append(new_codes, batch_name)

        def join_changed_stores(df: DataFrame, how: str) -> DataFrame:
            return df.alias("stored").join(
                changed_stores,
                null_safe_join_condition("stored", "changed", STORE_KEY),
                how,
            )

        running_totals = checkpoint(
            join_changed_stores(totals_table.read(partitions), "left_semi")
        )
        totals_by_kind = CheckInputs(
            *(
                running_totals.filter(col("kind") == kind)
                for kind in CheckInputs._fields
            )
        )
        exceptions = find_exceptions(
            totals_by_kind, run_date, thresholds, codes_counted=True
        )
        partitions = exceptions_table.parts_of(changed_stores)
        exceptions_table.replace(
            join_changed_stores(
                exceptions_table.read(partitions), "left_anti"
            ).unionByName(exceptions),
            partitions,
        )

    return StreamJob(
        tallies, "append", update_exceptions, exceptions_table.read, folder
    )
