"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

_SYLLABLES = "an ble ch de en ing la on qué re st the tion ü".split()

# Tokenizer edge cases: whitespace variants, contractions, special tokens, combining marks and letter case.
_EDGE_CASE_FRAGMENTS = [
    *[
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\xa0",
        "\x85",
        "\x1c",
        "　",
        "\0",
        "'",
        "s",
        "re",
        "ll",
        "'T",
        "a",
        "The",
    ],
    *[
        "1",
        "00",
        "½",
        "!",
        "=",
        "-",
        "<",
        "<|end",
        "<|endoftext|>",
        "<|startoftext|>",
        "é",
        "é",
        "́",
    ],
    *["中文", "😀", "İ", "ΟΔΟΣ", "가", "\U0001e4d0"],
]

# Column names that operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = [
    *"id key Salt band place rows_before count cell plan draw lines dropped position hash stays marked row".split(),
    *"document chunk fingerprint root first digest bytes label vector is_query".split(),
    *["a.b", "odd `name`"],
]


def generate_text(seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_edge_case_texts(count: int, max_fragments: int = 80) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and duplicate ids."""
    return [
        *[
            (doc_id, generate_text(doc_id, 10 + 7 * doc_id), f"source {doc_id % 3}")
            for doc_id in range(20)
        ],
        (20, None, "source 0"),
        (21, "", None),
        (22, " \t\n", "source 1"),
        (23, "One", None),
        (24, generate_text(24, 90_000), "source 2"),
        *[(25, generate_text(25), "source 1")] * 3,
        (26, generate_text(26), "source 0"),
        (26, generate_text(27), "source 0"),
        (None, generate_text(28), "source 2"),
        (None, generate_text(3, 31), "source 2"),
        (None, None, None),
        (-(2**63), generate_text(4, 38), "source 1"),
        (2**63 - 1, generate_text(29), "source 1"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from tuples of id, text and optional source."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("tags"))


def value_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in `columns`."""
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_extra_columns_preserved(df: DataFrame) -> None:
    table = df.toArrow()
    assert all(
        set(table[name].to_pylist()) == {"extra"} for name in CONFLICTING_COLUMNS
    )


def final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
