"""Aggregations of the exceptions table for triage and prioritisation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_union,
    arrays_overlap,
    bit_count,
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    flatten,
    min_by,
    rank,
    row_number,
    sort_array,
    unix_date,
)

from shelfcheck.dates import get_comparison_date_range
from shelfcheck.functions.keys import all_not_null, null_safe_join_condition
from shelfcheck.operators.exceptions import EXCEPTION_KEY, SECTIONS, daily_exceptions
from shelfcheck.operators.ordered import consecutive_runs
from shelfcheck.operators.repeats import compact
from shelfcheck.operators.tallies import union_histories, product_tallies
from shelfcheck.schemas import FEED, STORE_KEY
from shelfcheck.workspace import checkpoint

# The sections that measure one customer's search results, reviews, ratings and prices.
INCIDENT_SECTIONS = (7, 8, 9, 10, 11)


def regions_with_exceptions(exceptions: DataFrame) -> DataFrame:
    """Return the exception count for each region that has exceptions."""
    return exceptions.groupBy("region").agg(count("*").alias("n_exceptions"))


def due_customer_exceptions(
    due_customers: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """Return the exception count, affected store count and sections for each customer due a report."""
    sections = array_join(sort_array(collect_set("section")).cast("array<string>"), ",")
    summary_df = exceptions.groupBy("customers_id").agg(
        count("*").alias("n_exceptions"),
        count_distinct("online_store").alias("n_stores"),
        sections.alias("sections"),
    )
    customers_df = due_customers.filter("customers_id IS NOT NULL").join(
        summary_df, "customers_id", "left"
    )
    return customers_df.fillna({"n_exceptions": 0, "n_stores": 0, "sections": ""})


def exception_outcomes(earlier_run: DataFrame, later_run: DataFrame) -> DataFrame:
    """Compare two runs for the same run date and label each exception `raised`, `cleared` or `kept`."""
    joined_df = earlier_run.alias("earlier").join(
        later_run.alias("later"),
        null_safe_join_condition("earlier", "later", EXCEPTION_KEY),
        "full",
    )
    return joined_df.selectExpr(
        *(f"coalesce(earlier.{key}, later.{key}) AS {key}" for key in EXCEPTION_KEY),
        """CASE WHEN earlier.section IS NULL THEN 'raised'
                WHEN later.section IS NULL THEN 'cleared'
                ELSE 'kept' END AS outcome""",
        "earlier.tday AS first_tday",
        "earlier.yday AS first_yday",
        "later.tday",
        "later.yday",
    )


def double_load_exceptions(
    product_history: DataFrame, search_history: DataFrame, run_date: date
) -> DataFrame:
    """Return the exceptions caused or masked by duplicate product rows.

    Uses `exception_outcomes` to compare results before and after deduplicating by listing and day:
    `cleared` exceptions were false positives, and `raised` ones were masked by the duplicates.
    """
    product_df = product_history.filter(get_comparison_date_range(run_date).covers())
    sections = [
        section.number
        for section in SECTIONS
        if section.standard.tallies is product_tallies
    ]
    before_dedup_df, after_dedup_df = (
        daily_exceptions(df, search_history, run_date).filter(
            col("section").isin(sections)
        )
        for df in (product_df, compact(product_df).kept)
    )
    return exception_outcomes(before_dedup_df, after_dedup_df).filter(
        "outcome != 'kept'"
    )


def exception_streaks(exceptions: DataFrame) -> DataFrame:
    """Return the streaks of consecutive days on which each exception was reported, numbered in date order."""
    streaks_df = consecutive_runs(exceptions, EXCEPTION_KEY, "run_date")
    streak_window = Window.partitionBy(*EXCEPTION_KEY).orderBy("first_date")
    return streaks_df.withColumn("streak_no", row_number().over(streak_window))


def store_scorecard(
    product_history: DataFrame, search_history: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """Rank the stores in each region by exceptions per thousand delivered rows, highest first."""
    history_df = union_histories(product_history, search_history, *STORE_KEY).filter(
        all_not_null(STORE_KEY)
    )
    row_counts_df = history_df.groupBy(*STORE_KEY).agg(count("*").alias("n_rows"))
    exception_counts_df = exceptions.groupBy(*STORE_KEY).agg(
        count("*").alias("n_exceptions"), count_distinct("run_date").alias("n_bad_days")
    )
    rank_window = Window.partitionBy("region").orderBy(desc("per_thousand"))
    return (
        row_counts_df.join(exception_counts_df, list(STORE_KEY), "left")
        .fillna({"n_exceptions": 0, "n_bad_days": 0})
        .withColumn("per_thousand", 1000 * col("n_exceptions") / col("n_rows"))
        .withColumn("rank_in_region", rank().over(rank_window))
    )


def incident_clusters(exceptions: DataFrame) -> DataFrame:
    """Group each customer's exceptions into incidents (connected components).

    Two exceptions are linked if they occur at the same store at most one day apart, or share a *slot*:
    a (run date, section) pair. An incident is therefore a set of slots. A customer has at most five slots
    per day regardless of its exception count, so they can be merged in a single row without iterative joins.
    """
    slot = unix_date("run_date") * (len(SECTIONS) + 1) + col("section")
    store_days_df = checkpoint(
        exceptions.filter(col("section").isin(*INCIDENT_SECTIONS))
        .groupBy(*FEED, "run_date")
        .agg(
            sort_array(collect_set(slot)).alias("slots"),
            F.min("section").alias("first_section"),
            expr("bit_or(shiftleft(1, section))").alias("section_bits"),
            count("*").alias("n_exceptions"),
        )
    )
    two_day_window = (
        Window.partitionBy(*FEED).orderBy(unix_date("run_date")).rangeBetween(-1, 0)
    )
    links_df = store_days_df.select(
        "customers_id",
        flatten(collect_list("slots").over(two_day_window)).alias("link"),
    )
    incident_slots_df = (
        links_df.groupBy("customers_id")
        .agg(collect_set("link").alias("links"))
        .select(
            "customers_id",
            explode(_merge_overlapping_sets(col("links"))).alias("slots"),
        )
        .selectExpr(
            "customers_id", "array_min(slots) AS incident", "explode(slots) AS slot"
        )
    )
    return (
        store_days_df.withColumn("slot", col("slots")[0])
        .join(incident_slots_df, ["customers_id", "slot"])
        .groupBy("customers_id", "incident")
        .agg(
            F.min("run_date").alias("first_date"),
            min_by("first_section", "slot").alias("first_section"),
            F.max("run_date").alias("last_date"),
            F.sum("n_exceptions").alias("n_exceptions"),
            count_distinct(*STORE_KEY).alias("n_stores"),
            bit_count(bit_or("section_bits")).alias("n_sections"),
        )
        .drop("incident")
    )


def _merge_overlapping_sets(sets: Column) -> Column:
    """Merge the overlapping integer arrays in `sets` into disjoint sets."""

    def merge_set(groups: Column, new_set: Column) -> Column:
        overlapping = F.filter(groups, lambda group: arrays_overlap(group, new_set))
        disjoint = F.filter(groups, lambda group: ~arrays_overlap(group, new_set))
        return array_append(disjoint, array_union(flatten(overlapping), new_set))

    return aggregate(sets, array().cast("array<array<int>>"), merge_set)
