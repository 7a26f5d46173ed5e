from __future__ import annotations

from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcheck.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from shelfcheck.llm.token_counts import TokenCounter, compose_prefixes, count_tokens
from shelfcheck.llm.transducer import END_OF_TEXT, Vocabulary
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    value_counts,
    make_edge_case_rows,
    generate_text,
    generate_edge_case_texts,
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary.parse(Path(path).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def count(counter: TokenCounter, texts: list[str]) -> list[int]:
    stream = b"".join(text.encode() + bytes([END_OF_TEXT]) for text in texts)
    return counter.count(np.frombuffer(stream, np.uint8)).tolist()


def test_prefix_scan_composes_maps_in_order():
    maps = np.random.default_rng(0).permuted(np.tile(np.arange(5), (37, 1)), axis=1)
    assert (
        compose_prefixes(maps)
        == list(accumulate(maps, lambda acc, transition: transition[acc]))
    ).all()


@pytest.mark.parametrize(
    "sizes",
    [{}, {"chunk_bytes": 5}, {"chunk_bytes": 16, "block_bytes": 999, "max_states": 50}],
)
def test_counts_are_independent_of_chunk_block_and_state_limits(
    vocabulary, library_count, sizes
):
    texts = [
        *generate_edge_case_texts(600),
        generate_text(1, 500),
        "",
        "it's we'll 'tis ''s 'r",
        "x  \n\n y \t",
    ]
    assert count(TokenCounter(vocabulary, **sizes), texts) == list(
        map(library_count, texts)
    )


def test_counts_long_runs_with_start_dependent_tokenization(vocabulary, library_count):
    texts = [
        f"x{unit * 20_001}y"
        for unit in ("a", "=", "0", " ", "\n", "ab", "abc", "'s", "中")
    ]
    assert count(TokenCounter(vocabulary), texts) == list(map(library_count, texts))


def test_counts_concatenated_vocabulary_tokens(vocabulary, library_count):
    tokens = np.random.default_rng(0).permutation(
        [(a + b).decode(errors="ignore") for a, b in vocabulary.merges]
    )
    texts = [
        "".join(token.strip() if i % 3 else token for i, token in enumerate(batch))
        for batch in np.split(tokens, 500)
    ]
    assert count(TokenCounter(vocabulary), texts) == list(map(library_count, texts))


def test_handles_edge_case_rows(odd_docs, path, library_count):
    result = count_tokens(odd_docs.withColumn("n_tokens", odd_docs.source), path)
    assert value_counts(result, "doc_id", "n_tokens") == Counter(
        (n, library_count(text)) for n, text, _ in make_edge_case_rows()
    )
    assert_extra_columns_preserved(result)


def test_invalid_utf8_counts_as_replacement_characters(spark, path, library_count):
    # Deliberately corrupted for the test.
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert count_tokens(docs, path).select("n_tokens").first()[0] == library_count(
        "a�b"
    )


def test_handles_empty_input_and_rejects_unsupported_tokenizer(no_docs, path):
    assert count_tokens(no_docs, path).collect() == []
    with pytest.raises(ValueError):
        count_tokens(no_docs, tokenizer_path(WORD_TOKENIZER))
