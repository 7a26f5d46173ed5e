"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002; Manku et al., 2007)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from shelfcheck.llm.columns import document_key, text_or_empty
from shelfcheck.llm.hamming import hamming_components
from shelfcheck.llm.tasks import batch_udf, iter_values
from shelfcheck.operators.frames import unique_column_name
from shelfcheck.operators.joins import Lookup, find_hot_keys, salted_join
from shelfcheck.workspace import checkpoint

# Matches the seed of Spark's built-in `xxhash64`.
_SEED = 42

# Long texts are split into words one slice at a time. Slices end on word boundaries.
_TEXT_SLICE_PATTERN = re.compile(rb"(?s).{1,262144}\S*")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the 64-bit SimHash: a strict bitwise majority of the shingles' XXH64 hashes, including duplicates.

    ASCII letters are lowercased, and the words in a shingle are joined by spaces. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint(text_col: str, shingle_words: int = 4) -> Column:
    """Return the `simhash` of each row's full text as a signed 64-bit integer column."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in iter_values(texts)], pa.int64()
        )

    return batch_udf(fingerprint_batch, "long")(text_or_empty(text_col).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `fingerprint`, `component_id` and `group_size` for each row.

    Groups are the connected components formed by linking fingerprints within Hamming distance
    `max_distance`. `component_id` is the group's smallest id, or null if all its ids are null. Texts with
    no words are grouped like any other. Duplicate rows are preserved and count towards `group_size`.
    """
    members = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    component_id = col("first.id").alias("component_id")
    return members.select(
        col("id").alias(id_col), "fingerprint", component_id, "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping only the row with the smallest id in each of the `near_duplicate_groups`.

    Null ids sort last, and ties are broken by text hash. If both the id and the hash match, one
    arbitrary row is kept. Retained rows are unchanged.
    """
    key_col = unique_column_name("key", docs)
    keep_col = unique_column_name("stays", docs)
    key_counts = (
        _assign_duplicate_groups(docs, shingle_words, max_distance, id_col, text_col)
        .filter("group_size > 1")
        .groupBy(col("key").alias(key_col), expr("key = first.key").alias(keep_col))
        .count()
    )
    # The lookup holds the keys to drop, plus retained keys that occur more than once.
    duplicate_lookup = Lookup(
        key_counts.filter(~col(keep_col) | (col("count") > 1)).drop("count"), [key_col]
    )
    keyed_df = docs.withColumn(key_col, document_key(id_col, text_col))
    unique_df = duplicate_lookup.join(keyed_df, "left_anti").drop(key_col)

    repeated_keys = duplicate_lookup.table.filter(col(keep_col))
    if repeated_keys.isEmpty():
        return unique_df
    deduplicated_df = (
        Lookup(repeated_keys, [key_col])
        .join(keyed_df, "left_semi")
        .dropDuplicates([key_col])
    )
    return unique_df.union(deduplicated_df.drop(key_col))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's `id`, `key`, `fingerprint` and `group_size`, plus its group's canonical id and key (`first`)."""
    fingerprints_df = checkpoint(
        docs.select(
            col(id_col).alias("id"),
            document_key(id_col, text_col).alias("key"),
            fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )
    # Deduplicate fingerprints first so that exact copies add no work to the Hamming search.
    sort_key = expr("named_struct('has_no_id', id IS NULL, 'id', id, 'key', key)")
    distinct_df = checkpoint(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_rows")
        )
    )
    components = hamming_components(distinct_df.select("fingerprint"), max_distance)
    duplicates_df = checkpoint(
        distinct_df.join(components, "fingerprint", "left")
        .filter("root IS NOT NULL OR n_rows > 1")
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    groups = duplicates_df.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("n_rows").alias("group_size")
    )
    labels = salted_join(
        duplicates_df.select("fingerprint", "root"),
        groups,
        ["root"],
        find_hot_keys(duplicates_df, ["root"]),
    )
    labelled_df = salted_join(
        fingerprints_df,
        labels,
        ["fingerprint"],
        find_hot_keys(distinct_df, ["fingerprint"], "n_rows"),
        "left",
    )
    return labelled_df.withColumns(
        {
            "first": coalesce("first", sort_key),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def _shingles(text: bytes, n_words: int) -> Iterator[Iterator[bytes]]:
    words, has_full_shingle = [], False
    for match in _TEXT_SLICE_PATTERN.finditer(text):
        words = words[max(len(words) - n_words + 1, 0) :] + match[0].lower().split()
        if len(words) >= n_words:
            has_full_shingle = True
            yield map(b" ".join, zip(*(words[start:] for start in range(n_words))))
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])
