"""Convert conversations into training examples: one per assistant turn, with prior turns as context."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    isnull,
    lead,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

# Approximate characters per part when splitting a conversation's examples across tasks.
_PART_CHARS = 8 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `opening`, role, `separator`, text, `closing` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker. This prevents turn injection, and unescaping restores the original text.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        markers = self._markers
        marker_suffixes = "".join(marker[1:] for marker in markers)
        if any(
            len(marker) < 2
            or "\\" in marker
            or marker[0] in marker_suffixes + "\n"
            or sum(map(marker.startswith, markers)) > 1
            for marker in markers
        ):
            raise ValueError(
                "markers need two characters or more, no backslash, and must not be able to overlap"
            )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    @property
    def ending(self) -> str:
        return self.closing + "\n"

    def escape(self, text: Column) -> Column:
        text = replace(text, lit("\\"), lit("\\\\"))
        for marker in self._markers:
            text = replace(text, lit(marker), lit(f"{marker[0]}\\{marker[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each a struct of `role` and `text`."""

        def parse_turn(turn: Column) -> Column:
            role = substr(
                substring_index(turn, self.separator, 1), lit(len(self.opening) + 1)
            )
            text = substring_index(turn, self.separator, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.ending)), ""), parse_turn
        )


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Expand rows of `conv_id`, `turn`, `role` and `text` into one example per `target_role` turn.

    Each example has `conv_id`, `n_turns`, the formatted `text` of those turns, `is_whole` (no later
    turns), and a loss mask: the zero-based code point range [`loss_start`, `loss_end`), which covers
    only the last reply. Turns after the final reply provide no training signal and are dropped,
    unless `keep_unanswered` is set, which adds a full-conversation example with an empty mask.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation.

    A conversation must fit in a single string because its last example contains all of it. Total output
    size is quadratic in conversation length, so those flagged `is_long` are split across tasks.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    normalised_df = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    )

    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    header = concat(
        lit(template.opening), template.escape(col("role")), lit(template.separator)
    )
    formatted_df = (
        normalised_df.withColumn("n_turns", row_number().over(turn_window))
        .withColumn("is_whole", isnull(lead("role").over(turn_window)))
        .withColumn("body", template.escape(col("text")))
        .withColumn("written", concat(header, "body", lit(template.ending)))
        .withColumn(
            "n_chars",
            F.sum(length("written")).over(
                turn_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )

    is_reply = col("role") == target_role
    loss_chars = when(is_reply, length("body")).otherwise(0).alias("loss_chars")
    ends_example = is_reply | (col("is_whole") & keep_unanswered)
    example_boundary = when(
        ends_example, struct("n_turns", "n_chars", "is_whole", loss_chars)
    )
    conversations_df = formatted_df.groupBy("conv_id").agg(
        array_join(
            sort_array(collect_list(struct("n_turns", "written")))["written"], ""
        ).alias("transcript"),
        collect_list(example_boundary).alias("cuts"),
        least(
            ceil(F.sum(example_boundary["n_chars"]) / _PART_CHARS),
            count(example_boundary),
        ).alias("n_parts"),
    )

    short_conversations_df = conversations_df.filter("n_parts = 1").selectExpr(
        "conv_id", "false AS is_long", "transcript", "cuts"
    )
    long_conversations_df = (
        conversations_df.filter("n_parts > 1")
        .withColumn("part", expr("explode(sequence(0, n_parts - 1))"))
        .withColumn(
            "cuts", expr("filter(cuts, cut -> pmod(hash(cut.n_turns), n_parts) = part)")
        )
        .repartition("conv_id", "part")
        .selectExpr("conv_id", "true AS is_long", "transcript", "cuts")
    )
    loss_end = col("n_chars") - len(template.ending)
    return (
        short_conversations_df.union(long_conversations_df)
        .select("conv_id", "is_long", "transcript", inline("cuts"))
        .select(
            "conv_id",
            col("n_turns").cast("long"),
            expr("left(transcript, int(n_chars))").alias("text"),
            "is_whole",
            (loss_end - col("loss_chars")).alias("loss_start"),
            loss_end.alias("loss_end"),
            "is_long",
        )
    )


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests from the examples alone, for reconciliation with the source.

    `n_turns` and `turns_sha256` (role, newline, text, newline for each turn) come from the
    full-conversation example, and are null if there is none. `loss_chars` and `loss_sha256` cover the
    unescaped text in all loss masks, in order. `formatted_chars` is the total length of all `n_examples`.
    """
    # A short conversation's examples are already in one partition. Aggregate them separately to avoid a shuffle.
    return _compute_conversation_digests(
        examples_df.filter("NOT is_long"), template
    ).union(_compute_conversation_digests(examples_df.filter("is_long"), template))


def _compute_conversation_digests(
    examples_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    reply_text = expr(
        "substring(text, int(loss_start) + 1, int(loss_end - loss_start))"
    )
    plain_transcript = expr(
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    )
    parsed_df = examples_df.select(
        "conv_id",
        struct("n_turns", template.unescape(reply_text).alias("text")).alias("reply"),
        when(col("is_whole"), template.parse(col("text"))).alias("turns"),
        length("text").alias("n_chars"),
    )
    loss_text = array_join(sort_array(collect_list("reply"))["text"], "")
    return (
        parsed_df.withColumns(
            {"n_turns": array_size("turns"), "turns": sha2(plain_transcript, 256)}
        )
        .groupBy("conv_id")
        .agg(
            F.max("n_turns").cast("long").alias("n_turns"),
            F.max("turns").alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            F.sum("n_chars").alias("formatted_chars"),
            count("*").alias("n_examples"),
        )
    )
