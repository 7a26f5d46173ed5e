"""Tests for expanding conversations into training examples. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from shelfcheck.llm import chat
from shelfcheck.llm.chat import ChatTemplate, audit_examples, expand_conversations
from tests.llm.corpus import value_counts, generate_text, with_conflicting_columns


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def collect_loss_spans(examples) -> list[tuple]:
    rows = examples.orderBy("conv_id", "n_turns").collect()
    return [(row.text, row.text[row.loss_start : row.loss_end]) for row in rows]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_becomes_an_example_with_prior_turns_as_context(spark):
    messages = [
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "Why?"),
        ("assistant", "So."),
        ("user", "Bye"),
    ]
    turns = make_turns_df(
        spark, [(1, index, *message) for index, message in enumerate(messages)][::-1]
    )
    first_example = "<turn>user<says>Hi 😀</turn>\n<turn>assistant<says>Hello</turn>\n"
    second_example = (
        first_example + "<turn>user<says>Why?</turn>\n<turn>assistant<says>So.</turn>\n"
    )
    assert collect_loss_spans(expand_conversations(turns)) == [
        (first_example, "Hello"),
        (second_example, "So."),
    ]
    full_conversation = second_example + "<turn>user<says>Bye</turn>\n"
    assert collect_loss_spans(expand_conversations(turns, keep_unanswered=True))[
        2:
    ] == [(full_conversation, "")]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|end|>")]
)
def test_delimiters_in_messages_cannot_inject_turns(spark, template):
    rng = random.Random(0)
    fragments = [
        "\\",
        "<",
        "\n",
        "x",
        "$1",
        "turn>",
        "<\\turn>",
        template.opening,
        template.separator,
        template.ending,
    ]
    messages = [
        tuple("".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in "rt")
        for _ in range(300)
    ]
    turns = make_turns_df(
        spark, [(1, index, *message) for index, message in enumerate(messages)]
    )
    examples = expand_conversations(turns, template, keep_unanswered=True)
    [(parsed,)] = examples.select(template.parse(col("text"))).collect()
    assert list(map(tuple, parsed)) == messages


def test_edge_case_rows_round_trip(spark):
    long_text = generate_text(1, 90_000)
    rows = [
        *[
            (1, None, "assistant", "last"),
            (1, 0, None, "b"),
            (1, 0, None, "a"),
            (1, 1, "assistant", None),
        ],
        *[(2, 0, "assistant", "\\twice")] * 2,
        (3, 0, "user", "alone"),
        (None, 0, "assistant", long_text),
    ]
    audit_df = audit_examples(
        expand_conversations(make_turns_df(spark, rows), keep_unanswered=True)
    )
    assert value_counts(
        audit_df,
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "n_examples",
    ) == Counter(
        [
            (
                1,
                4,
                digest("\na\n\nb\nassistant\n\nassistant\nlast\n"),
                4,
                digest("last"),
                2,
            ),
            (2, 2, digest("assistant\n\\twice\n" * 2), 12, digest("\\twice" * 2), 2),
            (3, 1, digest("user\nalone\n"), 0, digest(""), 1),
            (
                None,
                1,
                digest(f"assistant\n{long_text}\n"),
                len(long_text),
                digest(long_text),
                1,
            ),
        ]
    )


def test_long_conversation_is_expanded_by_multiple_tasks(
    spark, monkeypatch, as_if_large
):
    turns = make_turns_df(
        spark,
        [
            (1, n, "assistant" if n % 2 else "user", generate_text(n, 5))
            for n in range(100)
        ],
    )
    single_task_df = expand_conversations(turns)
    monkeypatch.setattr(chat, "_PART_CHARS", 5000)
    multi_task_df = expand_conversations(turns)
    assert collect_loss_spans(multi_task_df) == collect_loss_spans(single_task_df)
    assert (
        audit_examples(multi_task_df).collect()
        == audit_examples(single_task_df).collect()
    )
    assert multi_task_df.select(spark_partition_id()).distinct().count() > 1


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_examples(expand_conversations(make_turns_df(spark, []))).collect() == []
    )


@pytest.mark.parametrize("closing", ["<turn>", "<turn>x", "###", "<\\end>", "|"])
def test_rejects_ambiguous_delimiters(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
