"""Daily data quality checks. Each is called as `check(history, run_date, regions=None, thresholds=...)`."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shelfcheck.functions import measures
from shelfcheck.functions.codes import (
    IS_UNKNOWN,
    IS_VOID,
    lower_code,
    normalise_region_codes,
)
from shelfcheck.functions.comparison import DEFAULT_THRESHOLDS, Thresholds
from shelfcheck.functions.keys import nulls_last
from shelfcheck.operators.evaluation import Check, evaluate_checks
from shelfcheck.operators.tallies import (
    MEAN_PRICE_CHANGE,
    MEAN_RATING,
    MEAN_SCORE,
    sum_daily_tallies,
    product_tallies,
    search_tallies,
)
from shelfcheck.schemas import FEED, NAMED_FEED_KEY, STORE_KEY

_LISTING_COUNT = measures.total("n_rpc")


def _voids_per_owner(tallies: DataFrame) -> DataFrame:
    return sum_daily_tallies(tallies.filter(IS_VOID), (*STORE_KEY, "brand_owner"))


def _attribute_store_counts_to_min_customer(tallies: DataFrame) -> DataFrame:
    keys = ("report_date", *STORE_KEY, "availability")
    min_customer = expr(f"min(struct({nulls_last('customers_id', 'brand_owner')}))")
    counts = tallies.groupBy(*keys).agg(
        F.sum("n_rpc").alias("n_rpc"), min_customer.alias("label")
    )
    return counts.selectExpr(*keys, "label.customers_id", "label.brand_owner", "n_rpc")


def _deduplicate_products(tallies: DataFrame) -> DataFrame:
    distinct_df = tallies.selectExpr(
        "report_date", *NAMED_FEED_KEY, "search_term", "trusted_rpc"
    ).distinct()
    return distinct_df.selectExpr("*", "if(trusted_rpc IS NOT NULL, 1, 0) AS n_rpc")


#: Flags customers with any change in their listed product count at a store.
product_count_change = Check(
    name="product_count_change",
    keys=FEED,
    measure=_LISTING_COUNT,
    rule=lambda _, comparison: f"{comparison.nom_diff} != 0",
    values=("tday", "yday", "nom_diff"),
)

#: Flags today's listings with unknown availability. A failed scrape often loses the keys as well,
#: so null keys are reported, as are groups in which no row has a product code.
unknown_availability = Check(
    name="unknown_availability",
    keys=NAMED_FEED_KEY,
    measure=_LISTING_COUNT,
    rule=lambda *_: "true",
    where=IS_UNKNOWN,
    values=("tday",),
    today_only=True,
    keep_null_keys=True,
    labels={"tday": "rpc"},
)

#: Flags stores with a spike in void listings.
void_spike_store = Check(
    name="void_spike_store",
    keys=STORE_KEY,
    measure=_LISTING_COUNT,
    rule=Thresholds.is_spike,
    where=IS_VOID,
)

#: Flags customers with a spike in void listings at a store.
void_spike_customer = replace(
    void_spike_store, name="void_spike_customer", keys=NAMED_FEED_KEY
)

#: Flags stores with a spike in mean void count, averaged over the brand owners with voids that day.
void_spike_customer_mean = Check(
    name="void_spike_customer_mean",
    keys=STORE_KEY,
    measure=measures.mean("n_rpc"),
    rule=Thresholds.is_spike,
    regroup=_voids_per_owner,
)

#: Flags stores whose listing count for an availability state changed sharply.
availability_shift_store = Check(
    name="availability_shift_store",
    keys=(*STORE_KEY, "availability"),
    measure=_LISTING_COUNT,
    rule=Thresholds.is_shift,
)

#: Flags customers whose listing count for an availability state at a store changed sharply.
availability_shift_customer = replace(
    availability_shift_store,
    name="availability_shift_customer",
    keys=(*NAMED_FEED_KEY, "availability"),
)

#: Compares store-level availability counts, each attributed to the minimum customer id in its group.
#: If that customer changes between days, the count disappears from one key and appears under another.
availability_shift_attributed = replace(
    availability_shift_customer,
    name="availability_shift_attributed",
    regroup=_attribute_store_counts_to_min_customer,
)

#: Flags search terms where a customer's distinct product count in the results changed sharply.
search_term_coverage_shift = Check(
    name="search_term_coverage_shift",
    keys=(*NAMED_FEED_KEY, "search_term"),
    measure=_LISTING_COUNT,
    rule=Thresholds.is_shift,
    tallies=search_tallies,
    regroup=_deduplicate_products,
    labels={"region": "market"},
)

#: Flags customers whose mean search score at a store, rounded to an integer, dropped sharply.
search_score_drop = Check(
    name="search_score_drop",
    keys=NAMED_FEED_KEY,
    measure=measures.round_to_integer(MEAN_SCORE),
    rule=Thresholds.is_score_drop,
    tallies=search_tallies,
    labels={"region": "market"},
)

#: Flags customers whose total review count at a store dropped. Includes void listings.
review_count_drop = Check(
    name="review_count_drop",
    keys=NAMED_FEED_KEY,
    measure=measures.total("reviews"),
    rule=Thresholds.is_review_drop,
)

#: Flags customers whose mean rating across live listings at a store shifted in either direction.
rating_shift = Check(
    name="rating_shift",
    keys=NAMED_FEED_KEY,
    measure=MEAN_RATING,
    rule=Thresholds.is_rating_move,
)

#: Flags customers whose mean price change across live listings at a store dropped sharply.
price_change_drop = Check(
    name="price_change_drop",
    keys=NAMED_FEED_KEY,
    measure=MEAN_PRICE_CHANGE,
    rule=Thresholds.is_price_drop,
    values=("tday", "yday", "nom_diff", "abs_diff", "dec_diff"),
)


def status_spike(
    product_history: DataFrame,
    run_date: date,
    states: Collection[str] | None = None,
    exclude_regions: Collection[str] = ("CN",),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Apply the store-level void spike rule to the given availability states (all by default)."""
    df = product_history.filter(
        ~col("region").isin(normalise_region_codes(exclude_regions))
    )
    if states is not None:
        df = df.filter(
            col("availability").isin([lower_code(lit(state)) for state in states])
        )
    state_check = replace(
        void_spike_store,
        name="status_spike",
        keys=("availability", *STORE_KEY),
        where="true",
    )
    return state_check(df, run_date, thresholds=thresholds)


def brand_measure_shifts(
    product_history: DataFrame,
    run_date: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the review, rating and price checks per brand to catch issues masked by owner-level totals."""
    keys = (*NAMED_FEED_KEY, "brand")
    tallies = product_tallies(product_history)
    brand_checks = [
        replace(check, keys=keys, values=("tday", "yday"))
        for check in (review_count_drop, rating_shift, price_change_drop)
    ]
    flagged_df = evaluate_checks(
        dict.fromkeys(brand_checks, tallies), run_date, thresholds
    )
    return flagged_df.select("check_name", *keys, "tday", "yday")
