"""Drill-down queries that trace an exception to the listings that caused it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    row_number,
    when,
    xxhash64,
)

from shelfcheck.functions import measures
from shelfcheck.functions.codes import IS_LIVE, UNKNOWN, VOID
from shelfcheck.functions.keys import latest_record_sort_key, all_not_null
from shelfcheck.operators.compare import (
    day_over_day,
    day_over_day_aggregates,
    aggregate_day_pairs,
    explode_run_dates,
)
from shelfcheck.operators.frames import shared
from shelfcheck.operators.joins import semi_join
from shelfcheck.operators.listings import LISTING_SORT_KEY, filter_valid_listings
from shelfcheck.operators.tallies import rename_market_to_region
from shelfcheck.schemas import LISTING, NAMED_FEED_KEY, STORE_KEY


def listing_churn(product_history: DataFrame, run_date: date) -> DataFrame:
    """Return listings that were added or removed, or whose duplicate count changed, since yesterday."""
    counts = day_over_day(
        product_history, LISTING, measures.count("trusted_rpc"), run_date
    )
    change_type = (
        when(col("yday") == 0, "added")
        .when(col("tday") == 0, "removed")
        .otherwise("repeated")
    )
    return counts.filter("tday != yday").select(
        *LISTING, "tday", "yday", change_type.alias("kind")
    )


def void_spike_listings(
    product_history: DataFrame, spikes: DataFrame, run_date: date
) -> DataFrame:
    """Return listings that became void at the stores in `spikes`, with yesterday's status."""
    df = filter_valid_listings(product_history).select(
        "report_date", *LISTING, "availability", "loaded_at"
    )
    df = semi_join(explode_run_dates(df, run_date), spikes, STORE_KEY)
    return (
        df.groupBy(*LISTING_SORT_KEY)
        .agg(
            *day_over_day_aggregates(
                measures.minimum(latest_record_sort_key("availability"))
            )
        )
        .filter(
            (col("tday.availability") == VOID)
            & ~col("yday.availability").eqNullSafe(VOID)
        )
        .selectExpr(
            *LISTING,
            "yday IS NOT NULL AS listed_yday",
            "yday.availability AS yday_status",
        )
    )


def review_drop_top_listings(
    product_history: DataFrame, drops: DataFrame, run_date: date, top: int = 5
) -> DataFrame:
    """Return the `top` products by reviews lost for each review check result in `drops`.

    A product missing today counts as losing all its reviews. Ties are broken by ascending product code.
    """
    keys = (*NAMED_FEED_KEY, "trusted_rpc")
    reviews_col = "number_of_customer_reviews"
    df = semi_join(
        product_history.select("report_date", *keys, reviews_col), drops, NAMED_FEED_KEY
    )
    decreases = day_over_day(df, keys, measures.total(reviews_col), run_date).filter(
        "nom_diff < 0"
    )
    ranked_df = _top_n_per_group(
        decreases,
        Window.partitionBy(*NAMED_FEED_KEY).orderBy("nom_diff", "trusted_rpc"),
        top,
    )
    return ranked_df.selectExpr(
        *NAMED_FEED_KEY, "position", "trusted_rpc", "tday", "yday", "abs_diff AS lost"
    )


def price_drop_top_listings(
    product_history: DataFrame, drops: DataFrame, run_date: date, top: int = 5
) -> DataFrame:
    """Return the `top` products by decrease in price change for each price check result in `drops`.

    Decreases have `kind` "fell". Products with no value today are "vanished", ranked by yesterday's value.
    """
    live_df = product_history.filter(IS_LIVE)
    df = live_df.selectExpr(
        "report_date", *NAMED_FEED_KEY, "trusted_rpc", "change_on_last_period AS value"
    )
    return _rank_largest_drops(
        df, drops, "trusted_rpc", measures.mean("value"), run_date, top
    )


def score_drop_top_terms(
    search_history: DataFrame, drops: DataFrame, run_date: date, top: int = 5
) -> DataFrame:
    """Return the `top` search terms by decrease in mean score for each score check result in `drops`.

    Decreases have `kind` "fell". Terms with no score today are "vanished", ranked by yesterday's score.
    """
    df = rename_market_to_region(search_history).select(
        "report_date", *NAMED_FEED_KEY, "search_term", "score"
    )
    mean_score = measures.round_to_integer(measures.mean("score"))
    ranked_df = _rank_largest_drops(
        df, rename_market_to_region(drops), "search_term", mean_score, run_date, top
    )
    return ranked_df.withColumnRenamed("region", "market")


def _rank_largest_drops(
    df: DataFrame,
    drops: DataFrame,
    item_col: str,
    measure: measures.Measure,
    run_date: date,
    top: int,
) -> DataFrame:
    """Rank items by largest decrease, then by `item_col`. Null is not 0, so items missing today rank separately."""
    keys = (*NAMED_FEED_KEY, item_col)
    items = aggregate_day_pairs(
        semi_join(df, drops, NAMED_FEED_KEY).filter(all_not_null(keys)),
        keys,
        measure,
        run_date,
    )
    decreases = items.filter(
        "yday IS NOT NULL AND (tday IS NULL OR tday < yday)"
    ).selectExpr(
        "*", "if(tday IS NULL, 'vanished', 'fell') AS kind", "yday - tday AS lost"
    )
    window = Window.partitionBy(*NAMED_FEED_KEY, "kind").orderBy(
        coalesce("lost", "yday").desc(), item_col
    )
    ranked_df = _top_n_per_group(decreases, window, top)
    return ranked_df.select(
        *NAMED_FEED_KEY, "kind", "position", item_col, "tday", "yday", "lost"
    )


def _top_n_per_group(df: DataFrame, window: WindowSpec, top: int) -> DataFrame:
    """Keep the first `top` rows per group. Spark applies the limit in each task before the window shuffle."""
    return df.withColumn("position", row_number().over(window)).filter(
        col("position") <= top
    )


def rating_shift_like_for_like(
    product_history: DataFrame, shifts: DataFrame, run_date: date
) -> DataFrame:
    """Enrich the rating check results in `shifts` with mean ratings of products rated on both days.

    If those means match, the shift comes from a change in product mix rather than from new ratings.
    """
    keys = (*NAMED_FEED_KEY, "trusted_rpc")
    rating_col = "normalised_ratings"
    ratings_df = (
        filter_valid_listings(product_history)
        .filter(IS_LIVE)
        .select("report_date", *keys, rating_col)
    )
    matched_df = (
        semi_join(explode_run_dates(ratings_df, run_date), shifts, NAMED_FEED_KEY)
        .groupBy(*keys)
        .agg(*day_over_day_aggregates(measures.mean(rating_col)))
        .filter("tday IS NOT NULL AND yday IS NOT NULL")
        .groupBy(*NAMED_FEED_KEY)
        .agg(
            count("*").alias("n_matched"),
            avg("tday").alias("matched_tday"),
            avg("yday").alias("matched_yday"),
        )
    )
    return shifts.join(matched_df, list(NAMED_FEED_KEY), "left").fillna(
        {"n_matched": 0}
    )


def search_coverage_products(
    product_history: DataFrame,
    search_history: DataFrame,
    shifts: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return the products lost and gained for each search term check result in `shifts`.

    `listed_today` indicates whether the store has a live listing for the product. A product that
    drops out of the search results while still listed suggests a problem with the search scrape.
    """
    term_keys = (*NAMED_FEED_KEY, "search_term")
    keys = (*term_keys, "trusted_rpc")
    df = semi_join(
        rename_market_to_region(search_history).select("report_date", *keys),
        rename_market_to_region(shifts),
        term_keys,
    )
    changed_df = day_over_day(df, keys, measures.count("trusted_rpc"), run_date).filter(
        "tday = 0 OR yday = 0"
    )
    today_df = product_history.filter(col("report_date") == run_date)
    live_df = (
        today_df.filter(IS_LIVE)
        .select(*LISTING)
        .distinct()
        .withColumn("is_live", lit(True))
    )
    products = changed_df.join(live_df, list(LISTING), "left").selectExpr(
        *keys,
        "if(tday = 0, 'lost', 'gained') AS kind",
        "is_live IS NOT NULL AS listed_today",
    )
    return products.withColumnRenamed("region", "market")


def listing_audit_sample(
    product_history: DataFrame, run_date: date, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of `size` void and `size` unknown listings per store for manual review.

    Selects the distinct listings with the lowest seeded hash, so duplicates do not affect the
    selection probability and the sample is deterministic for a given seed, regardless of row order.
    """
    stratum_keys = [*STORE_KEY, "availability"]
    item_keys = ["customers_id", "trusted_rpc"]
    today_df = filter_valid_listings(product_history).filter(
        col("report_date") == run_date
    )
    candidates = shared(
        today_df.filter(col("availability").isin(VOID, UNKNOWN))
        .select(*stratum_keys, *item_keys)
        .distinct()
    )
    window = Window.partitionBy(*stratum_keys).orderBy(
        xxhash64(lit(seed), *stratum_keys, *item_keys), *item_keys
    )
    sample_df = candidates.withColumn("place", row_number().over(window)).filter(
        col("place") <= size
    )
    stratum_sizes = candidates.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    return sample_df.drop("place").join(stratum_sizes, stratum_keys)
