"""Standard code values and helpers that normalise codes for comparison.

The source database ignores case and trailing spaces, so the stored codes vary in both.
"""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, initcap, lit, lower, rtrim, upper

# Availability states. Other values are allowed; only these get special handling.
VOID = "void"
UNKNOWN = "unknown"
IN_STOCK = "in stock"
OUT_OF_STOCK = "out of stock"

# SQL predicates. A null availability matches none of them.
IS_VOID = f"availability = '{VOID}'"
IS_UNKNOWN = f"availability = '{UNKNOWN}'"
IS_LIVE = f"availability != '{VOID}'"


def upper_code(column: Column | str) -> Column:
    return upper(rtrim(column))


def lower_code(column: Column | str) -> Column:
    return lower(rtrim(column))


def title_code(column: Column | str) -> Column:
    return initcap(rtrim(column))


def normalise_region_codes(regions: Collection[str]) -> list[str]:
    """Return sorted, distinct region codes, normalised as in `upper_code`. Also accepts a single string."""
    return sorted(
        {
            code.rstrip(" ").upper()
            for code in ([regions] if isinstance(regions, str) else regions)
        }
    )


def matches_region(column: str, regions: Collection[str]) -> Column:
    """Return a predicate matching any of `regions`, ignoring case and trailing spaces.

    A predicate on `upper_code` cannot be pushed down, so it is combined with a prefix filter that file
    scans and database indexes can use: the raw column must start with a case variant of a code's
    first two letters.
    """
    codes = normalise_region_codes(regions)
    prefixes = sorted(
        {prefix for code in codes for prefix in _case_variant_prefixes(code, 2)}
    )
    prefix_filter = reduce(
        operator.or_, map(col(column).startswith, prefixes), lit(False)
    )
    return prefix_filter & upper_code(column).isin(codes)


def _case_variant_prefixes(code: str, length: int) -> list[str]:
    """Return the first `length` characters of every string that uppercases to `code`."""
    if not code or not length:
        return [""]
    first_chars = [
        code[0],
        *(char for char in _lowercase_chars() if code.startswith(char.upper())),
    ]
    return [
        char + suffix
        for char in first_chars
        for suffix in _case_variant_prefixes(code[len(char.upper()) :], length - 1)
    ]


@cache
def _lowercase_chars() -> list[str]:
    """Return the characters that change when uppercased. All are in the first two Unicode planes."""
    return [char for char in map(chr, range(0x20000)) if char.upper() != char]
