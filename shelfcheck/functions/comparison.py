"""SQL expression builders for day-over-day differences and the threshold rules that flag exceptions."""

from __future__ import annotations

from dataclasses import dataclass

COMPARISON_COLUMNS = ("tday", "yday", "nom_diff", "abs_diff", "dec_diff", "change")


def double(value: float) -> str:
    """Format `value` as an exact SQL double. Spark would parse a bare literal as a decimal."""
    return f"double('{float(value)!r}')"


def signed_ratio(numerator: str, denominator: str) -> str:
    """Build a division expression where x / 0 is infinity with the sign of x, and 0 / 0 is null.

    A key that is new today must exceed the relative thresholds, and one that is 0 on both days
    must not. Plain `/` would raise, and Spark treats NaN as larger than any other number.
    """
    zero_division_expr = f"nanvl({numerator} * double('inf'), NULL)"
    return f"if({denominator} = 0, {zero_division_expr}, try_divide({numerator}, {denominator}))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


class Comparison:
    """SQL expressions comparing a current value with a previous one. Nulls are treated as 0.

    `dec_diff` keeps the sign of `yday`, so it never exceeds a relative threshold when the baseline is negative.
    """

    def __init__(self, current: str = "tday", previous: str = "yday"):
        self.tday = f"coalesce({current}, 0)"
        self.yday = f"coalesce({previous}, 0)"
        self.nom_diff = f"({self.tday} - {self.yday})"
        self.abs_diff = f"abs({self.nom_diff})"
        self.dec_diff = signed_ratio(self.abs_diff, self.yday)
        self.change = signed_ratio(self.tday, self.yday)

    def columns(self, names: tuple[str, ...] = COMPARISON_COLUMNS) -> list[str]:
        return [f"{getattr(self, name)} AS {name}" for name in names]


def _exceeds_both_thresholds(
    amount: str, min_amount: float, fraction: str, min_fraction: float
) -> str:
    return f"({amount} > {double(min_amount)} AND {fraction} > {double(min_fraction)})"


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for reporting a change in a metric. Only the two ratio bounds are inclusive."""

    spike_min_rise: float = 20
    spike_min_fraction: float = 0.05
    shift_min_move: float = 10
    shift_low_ratio: float = 0.8
    shift_high_ratio: float = 1.2
    score_min_drop: float = 50
    score_min_fraction: float = 0.05
    review_min_drop: float = 10
    rating_min_move: float = 0.8
    price_min_drop: float = 5
    price_min_fraction: float = 0.05

    def is_spike(self, diff: Comparison) -> str:
        return _exceeds_both_thresholds(
            diff.nom_diff, self.spike_min_rise, diff.dec_diff, self.spike_min_fraction
        )

    def is_shift(self, diff: Comparison) -> str:
        low = double(self.shift_low_ratio)
        high = double(self.shift_high_ratio)
        exceeds_min_move = f"{diff.abs_diff} > {double(self.shift_min_move)}"
        return f"({exceeds_min_move} AND ({diff.change} <= {low} OR {diff.change} >= {high}))"

    def is_score_drop(self, diff: Comparison) -> str:
        return _exceeds_both_thresholds(
            f"-{diff.nom_diff}",
            self.score_min_drop,
            diff.dec_diff,
            self.score_min_fraction,
        )

    def is_review_drop(self, diff: Comparison) -> str:
        return f"(-{diff.nom_diff} > {double(self.review_min_drop)})"

    def is_rating_move(self, diff: Comparison) -> str:
        return f"({diff.abs_diff} > {double(self.rating_min_move)})"

    def is_price_drop(self, diff: Comparison) -> str:
        return _exceeds_both_thresholds(
            f"-{diff.nom_diff}",
            self.price_min_drop,
            diff.dec_diff,
            self.price_min_fraction,
        )


DEFAULT_THRESHOLDS = Thresholds()
