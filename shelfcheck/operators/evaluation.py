"""The `Check` definition and the evaluation of checks, individually or in batches."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import grouping_id

from shelfcheck.dates import DateRange
from shelfcheck.functions.comparison import DEFAULT_THRESHOLDS, Comparison, Thresholds
from shelfcheck.functions.keys import all_not_null
from shelfcheck.functions.measures import Measure
from shelfcheck.operators.compare import (
    Regions,
    filter_by_regions,
    day_over_day_aggregates,
    aggregate_day_pairs,
    explode_run_dates,
)
from shelfcheck.operators.frames import union_by_name
from shelfcheck.operators.tallies import product_tallies


@dataclass(frozen=True, eq=False)
class Check:
    """A day-over-day comparison of a measure by key, with a rule for flagging keys.

    Call it with a history DataFrame and a run date to get the flagged keys.

    Attributes:
        rule: builds the SQL predicate that flags a key.
        tallies: converts the history into the additive metrics that `measure` aggregates.
        regroup: an optional aggregation applied to the tallies before the comparison.
        where: a SQL predicate that filters the tallies.
        values: the comparison columns to include in the output.
        today_only: whether to ignore the previous day.
        keep_null_keys: whether keys containing nulls can be flagged.
        labels: a mapping from column names to output aliases.
    """

    name: str
    keys: tuple[str, ...]
    measure: Measure
    rule: Callable[[Thresholds, Comparison], str]
    tallies: Callable[[DataFrame], DataFrame] = product_tallies
    regroup: Callable[[DataFrame], DataFrame] | None = None
    where: str = "true"
    values: tuple[str, ...] = ("tday", "yday")
    today_only: bool = False
    keep_null_keys: bool = False
    labels: Mapping[str, str] = field(default_factory=dict)

    def __call__(
        self,
        history: DataFrame,
        run_dates: date | DateRange,
        regions: Regions = None,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> DataFrame:
        """Return the flagged keys and their values, plus `run_date` when given a date range."""
        comparison = Comparison()
        keys = (
            ["run_date", *self.keys]
            if isinstance(run_dates, DateRange)
            else list(self.keys)
        )
        aggregated_df = self.measured(
            filter_by_regions(self.tallies(history), regions), run_dates
        )
        flagged_df = aggregated_df.filter(self.rule(thresholds, comparison)).selectExpr(
            *keys, *comparison.columns(self.values)
        )
        return flagged_df.withColumnsRenamed(dict(self.labels))

    def measured(self, tallies: DataFrame, run_dates: date | DateRange) -> DataFrame:
        """Return this check's `aggregate_day_pairs` result, before the rule is applied."""
        if self.regroup is not None:
            tallies = self.regroup(tallies)
        if self.today_only:
            tallies = tallies.filter(DateRange.of(run_dates).covers())
        filtered_df = tallies.filter(f"({self.where}) AND {self.has_valid_key}")
        return aggregate_day_pairs(
            filtered_df, self.keys, self.measure, run_dates
        ).filter(self.has_value())

    def has_value(self, prefix: str = "") -> str:
        """Return a SQL predicate matching keys with a non-null measure. Other keys are never flagged."""
        value = (
            f"{prefix}tday"
            if self.today_only
            else f"coalesce({prefix}tday, {prefix}yday)"
        )
        return f"{value} IS NOT NULL"

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, *self.values)

    @property
    def has_valid_key(self) -> str:
        return all_not_null(() if self.keep_null_keys else self.keys)


def evaluate_checks(
    tallies_by_check: Mapping[Check, DataFrame],
    run_dates: date | DateRange,
    thresholds: Thresholds,
) -> DataFrame:
    """Evaluate each check on its tallies and return all flagged rows in one DataFrame.

    Checks that are given the same DataFrame share one aggregation, unless they set `regroup`. Returns
    `run_date`, `check_name`, all checks' keys, and their values as doubles. Key and value columns
    that do not apply to a row's check are null.
    """
    groups = defaultdict(list)
    for check, tallies in tallies_by_check.items():
        groups[check if check.regroup else id(tallies)].append(check)
    aggregated_df = union_by_name(
        _aggregate_grouping_sets(group, tallies_by_check[group[0]], run_dates)
        for group in groups.values()
    )

    comparison = Comparison()
    checks_by_rule = defaultdict(list)
    checks_by_column = defaultdict(list)
    for check in tallies_by_check:
        checks_by_rule[check.rule(thresholds, comparison)].append(check)
        for column in check.values:
            checks_by_column[column].append(check)
    when_clauses = " ".join(
        f"WHEN {_check_name_predicate(group)} THEN {rule}"
        for rule, group in checks_by_rule.items()
    )
    value_exprs = (
        f"if({_check_name_predicate(group)}, {getattr(comparison, column)}, NULL) AS {column}"
        for column, group in checks_by_column.items()
    )
    flagged_df = aggregated_df.filter(f"CASE {when_clauses} END")
    return flagged_df.selectExpr(
        "run_date", "check_name", *_all_keys(list(tallies_by_check)), *value_exprs
    )


def _aggregate_grouping_sets(
    checks: Sequence[Check], tallies: DataFrame, run_dates: date | DateRange
) -> DataFrame:
    """Compute each check's `aggregate_day_pairs` result, tagged with `check_name`, in one grouping sets aggregation."""
    if len(checks) == 1:
        return (
            checks[0]
            .measured(tallies, run_dates)
            .selectExpr("*", f"'{checks[0].name}' AS check_name")
        )
    keys = _all_keys(checks)
    grouping_sets = {
        _grouping_id(keys, check.keys): ["run_date", *check.keys] for check in checks
    }
    aggregates = [grouping_id().alias("key_set")]
    result_structs = []
    for index, check in enumerate(checks):
        prefix = f"check{index}_"
        aggregates += day_over_day_aggregates(check.measure, check.where, prefix)
        predicate = f"key_set = {_grouping_id(keys, check.keys)} AND {check.has_valid_key} AND {check.has_value(prefix)}"
        comparison = Comparison(f"{prefix}tday", f"{prefix}yday")
        result_structs.append(
            f"struct({predicate}, '{check.name}', double({comparison.tday}), double({comparison.yday}))"
        )
    unpivot_expr = f"inline(array({', '.join(result_structs)})) AS (applies, check_name, tday, yday)"
    grouped = explode_run_dates(tallies, run_dates).groupingSets(
        list(grouping_sets.values()), "run_date", *keys
    )
    return (
        grouped.agg(*aggregates)
        .selectExpr("run_date", *keys, unpivot_expr)
        .filter("applies")
    )


def _check_name_predicate(checks: Sequence[Check]) -> str:
    return f"check_name IN ({', '.join(repr(check.name) for check in checks)})"


def _all_keys(checks: Sequence[Check]) -> list[str]:
    return list(dict.fromkeys(key for check in checks for key in check.keys))


def _grouping_id(all_keys: Sequence[str], grouping_set: Sequence[str]) -> int:
    """Return a grouping set's `grouping_id()`: one bit set per omitted key, with the last key least significant."""
    return sum(
        1 << bit
        for bit, key in enumerate(reversed(all_keys))
        if key not in grouping_set
    )
