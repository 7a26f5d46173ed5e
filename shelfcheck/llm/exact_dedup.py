"""Exact deduplication by fingerprint exchange (Sanders et al., "Communication Efficient Algorithms", 2013).

1. Each partition sorts short fingerprints of its texts. The fingerprints are range-partitioned and
   sent to the owner of each range, Golomb-coded in a few bytes each.
2. An owner replies to each message with a bitmap of the fingerprints it received more than once.
3. Only these candidate texts are shuffled and compared byte by byte. All others are guaranteed unique.

Candidate ids are broadcast-joined to their texts when there are few of them. Otherwise a regular join
on id is used, which shuffles no other text if the corpus is bucketed by id, and each text once if not.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
)

from shelfcheck.llm import golomb
from shelfcheck.llm.columns import WHITE_SPACE, text_or_empty
from shelfcheck.llm.tasks import Batches, iter_values, map_batches, map_groups
from shelfcheck.operators.joins import Lookup, find_hot_keys, salted_join
from shelfcheck.workspace import checkpoint

_ROWS_PER_SENDER = 1 << 18
_ROWS_PER_OWNER = 1 << 21


def without_white_space(text: Column) -> Column:
    return regexp_replace(text, f"[{WHITE_SPACE}]+", "")


def find_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    false_suspect_rate: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `keep_id`, `group_size`, `kept`, and the `text_sha256` of its normalised text.

    Rows with equal normalised texts form a group. The row with the longest original text is kept,
    with ties broken by smallest id, nulls last. Exactly one row per group is kept, even among
    identical rows. `false_suspect_rate` is the approximate fraction of unique texts shuffled as
    false positives; it affects the fingerprint length, never the result.
    """
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    digests = _compute_text_digests(texts, normalise)
    candidates = _DuplicateCandidates(digests, false_suspect_rate)
    unique = candidates.others(digests).selectExpr(
        "id", "id AS keep_id", "1L AS group_size", "true AS kept", "digest"
    )
    verified = _verify(candidates.among(texts), normalise).select(*unique.columns)
    return unique.union(verified).select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    false_suspect_rate: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `find_duplicates` keeps, with all their columns."""
    rows = docs.select(
        col(id_col).alias("id"),
        text_or_empty(text_col).alias("text"),
        struct("*").alias("row"),
    )
    candidates = _DuplicateCandidates(
        _compute_text_digests(rows, normalise), false_suspect_rate
    )
    verified = _verify(candidates.among(rows), normalise)
    return (
        candidates.others(rows)
        .select("row.*")
        .union(verified.filter("kept").select("row.*"))
    )


def _compute_text_digests(
    texts: DataFrame, normalise: Callable[[Column], Column]
) -> DataFrame:
    return checkpoint(
        texts.select("id", unhex(sha2(normalise(col("text")), 256)).alias("digest"))
    )


class _DuplicateCandidates:
    """Ids flagged by the fingerprint exchange. Rows with a null id cannot be ruled out and are always candidates."""

    def __init__(self, digests: DataFrame, false_suspect_rate: float):
        n_rows = digests.count()
        n_cores = digests.sparkSession.sparkContext.defaultParallelism
        n_owners = max(math.ceil(n_rows / _ROWS_PER_OWNER), n_cores)
        exchange = FingerprintExchange(
            n_owners,
            math.ceil(min((n_rows + 1) / false_suspect_rate, 2**60) / n_owners),
        )
        leading_bits = conv(substring(F.hex("digest"), 1, 15), 16, 10).cast("long")
        fingerprints = digests.select(
            "id", (leading_bits % (n_owners * exchange.range_size)).alias("fingerprint")
        )
        # Fewer, larger senders produce longer messages with smaller deltas, which compress better.
        fingerprints = fingerprints.coalesce(
            max(math.ceil(n_rows / _ROWS_PER_SENDER), n_cores)
        )
        self._marked = Lookup(
            exchange.repeated_ids(fingerprints).distinct().withColumn("marked", lit(1)),
            ["id"],
        )

    def among(self, rows: DataFrame) -> DataFrame:
        return (
            self._marked.join(rows, "left")
            .filter("marked IS NOT NULL OR id IS NULL")
            .drop("marked")
        )

    def others(self, rows: DataFrame) -> DataFrame:
        return self._marked.join(rows.filter("id IS NOT NULL"), "left_anti")


@dataclass(frozen=True)
class FingerprintExchange:
    """Range-partitioned duplicate detection. Owner k handles `range_size` fingerprints starting at `k * range_size`."""

    n_owners: int
    range_size: int

    def repeated_ids(self, fingerprints: DataFrame) -> DataFrame:
        """Return the `id` of each row that shares its `fingerprint` with another row."""
        id_type = fingerprints.schema["id"].dataType.simpleString()
        blocks = map_batches(
            fingerprints,
            _encode_fingerprint_blocks,
            f"fingerprints binary, ids array<{id_type}>",
        )
        # Reply bitmaps are positional, so checkpoint the senders' lists to survive executor loss.
        senders = checkpoint(blocks.withColumn("sender", monotonically_increasing_id()))
        messages = map_batches(
            senders.drop("ids"), self._send, "sender long, owner long, code binary"
        )
        replies = map_groups(
            messages,
            ["owner"],
            _mark_duplicate_fingerprints,
            "sender long, owner long, bitmap binary",
        )
        ordered_bitmaps = F.expr(
            "sort_array(collect_list(struct(owner, bitmap))).bitmap"
        )
        replies_by_sender = replies.groupBy("sender").agg(
            ordered_bitmaps.alias("bitmaps")
        )
        senders_with_replies = Lookup(replies_by_sender, ["sender"]).join(senders)
        return map_batches(senders_with_replies, self._receive, f"id {id_type}")

    def _by_owner(self, distinct: np.ndarray) -> list[tuple[int, np.ndarray]]:
        owners, starts = np.unique(distinct // self.range_size, return_index=True)
        return list(
            zip(owners.tolist(), np.split(distinct % self.range_size, starts[1:]))
        )

    def _send(self, batches: Batches) -> Batches:
        """Build each sender's messages, deduplicating fingerprints so that a hot key does not overload its owner."""
        for batch in batches:
            for sender, encoded in zip(
                iter_values(batch["sender"]), iter_values(batch["fingerprints"])
            ):
                owners, parts = zip(*self._by_owner(np.unique(golomb.decode(encoded))))
                payloads = [golomb.encode(part) for part in parts]
                yield pa.record_batch(
                    {
                        "sender": [sender] * len(payloads),
                        "owner": owners,
                        "code": payloads,
                    }
                )

    def _receive(self, batches: Batches) -> Batches:
        for batch in batches:
            for encoded, ids, bitmaps in zip(
                iter_values(batch["fingerprints"]),
                batch["ids"],
                iter_values(batch["bitmaps"]),
            ):
                distinct, local_counts = np.unique(
                    golomb.decode(encoded), return_counts=True
                )
                remote_flags = [
                    np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(part))
                    for bitmap, (_, part) in zip(
                        bitmaps, self._by_owner(distinct), strict=True
                    )
                ]
                is_duplicate = local_counts + np.concatenate(remote_flags) > 1
                yield pa.record_batch(
                    {"id": ids.values.filter(np.repeat(is_duplicate, local_counts))}
                )


def _encode_fingerprint_blocks(batches: Batches) -> Batches:
    """Yield one row per sender: a bounded block of sorted, Golomb-coded fingerprints and their ids in that order."""
    while True:
        block, n_rows = [], 0
        for batch in batches:
            block.append(batch)
            if (n_rows := n_rows + len(batch)) >= _ROWS_PER_SENDER:
                break
        if not n_rows:
            return
        rows = pa.concat_batches(block).sort_by("fingerprint")
        encoded = golomb.encode(rows["fingerprint"].to_numpy())
        yield pa.record_batch(
            {
                "fingerprints": [encoded],
                "ids": pa.ListArray.from_arrays([0, n_rows], rows["id"]),
            }
        )


def _mark_duplicate_fingerprints(messages: pa.Table) -> pa.Table:
    parts = [golomb.decode(payload) for payload in iter_values(messages["code"])]
    _, inverse, n_senders = np.unique(
        np.concatenate(parts), return_inverse=True, return_counts=True
    )
    masks = np.split(
        n_senders[inverse] > 1, np.cumsum([len(part) for part in parts])[:-1]
    )
    return messages.drop_columns("code").append_column(
        "bitmap", [[np.packbits(mask).tobytes() for mask in masks]]
    )


def _verify(suspects: DataFrame, normalise: Callable[[Column], Column]) -> DataFrame:
    """Group the candidates by their normalised bytes, adding `keep_id`, `group_size`, `kept` and `digest`."""
    derived_cols = {
        "bytes": normalise(col("text")).cast("binary"),
        "length": length("text"),
    }
    rows = checkpoint(
        suspects.withColumns(
            {**derived_cols, "number": monotonically_increasing_id()}
        ).drop("text")
    )
    groups = rows.groupBy("bytes").agg(
        F.expr("min(struct(-length, id IS NULL, id, number))").alias("best"),
        count("*").alias("group_size"),
    )
    output_exprs = {
        "keep_id": "best.id",
        "kept": "number = best.number",
        "digest": "unhex(sha2(bytes, 256))",
    }
    joined = salted_join(rows, groups, ["bytes"], find_hot_keys(rows, ["bytes"]))
    return joined.withColumns(
        {name: F.expr(expr) for name, expr in output_exprs.items()}
    )
