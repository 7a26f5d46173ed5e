from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from shelfcheck.llm import bpe
from shelfcheck.llm.chunking import split_chunks
from shelfcheck.llm.codec import BpeCodec, merge_chunk_encodings
from shelfcheck.llm.merges import ID_TYPE
from shelfcheck.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from tests.llm.corpus import (
    value_counts,
    make_documents_df,
    final_plan,
    make_edge_case_rows,
    generate_text,
    generate_edge_case_texts,
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def assert_batch_encoding_matches_reference(
    texts: list[str], path: str, reference: Tokenizer
) -> None:
    encodings = BpeCodec(Path(path).read_text(encoding="utf-8")).encode_many(
        [text.encode() for text in texts]
    )
    for text, ids in zip(texts, encodings, strict=True):
        assert (
            np.frombuffer(ids, ID_TYPE).tolist()
            == reference.encode(text, add_special_tokens=False).ids
        ), text


def test_chunk_boundaries_are_shift_invariant():
    passage = generate_text(1, 3000).encode()
    chunks = split_chunks(passage, 128)
    shifted_chunks = split_chunks(b"Another opening. " + passage, 128)
    assert b"".join(chunks) == passage and all(chunk.decode() for chunk in chunks)
    assert len(chunks) > 50 and set(chunks[2:]) <= set(shifted_chunks)


@pytest.mark.parametrize("chunk_bytes", [2, 16, 100])
def test_merged_chunk_encodings_match_full_text_encoding(path, library, chunk_bytes):
    encode = BpeCodec(Path(path).read_text(encoding="utf-8")).encode
    n_repaired = 0
    for text in [
        *generate_edge_case_texts(400),
        generate_text(1, 500),
        generate_text(2, 300).replace(" ", ""),
        "a" + " \n" * 200 + "b",
    ]:
        chunks = split_chunks(text.encode(), chunk_bytes)
        chunk_encodings = [encode(chunk) for chunk in chunks]
        merged = merge_chunk_encodings(chunks, chunk_encodings, encode)
        assert (
            np.frombuffer(merged, ID_TYPE).tolist()
            == library.encode(text, add_special_tokens=False).ids
        )
        n_repaired += merged != b"".join(chunk_encodings)
    assert n_repaired > 20


def test_word_case_variants_match_reference_when_cache_is_full(
    path, library, monkeypatch
):
    monkeypatch.setattr("shelfcheck.llm.codec._MAX_REMEMBERED_WORDS", 50)
    words = [*generate_text(3, 300).split(), "", "s", "<|endoftext|>"]
    variants = [
        case_fn(word) for word in words for case_fn in (str, str.title, str.upper)
    ]
    text = " ".join(
        variant + suffix
        for variant in variants
        for suffix in ("", ".", ",", ".,", "'s")
    )
    assert_batch_encoding_matches_reference([text], path, library)


def test_low_code_points_match_reference_in_mixed_contexts(path, library, monkeypatch):
    monkeypatch.setattr("shelfcheck.llm.codec._BLOCK_BYTES", 20_000)
    rng = random.Random(0)
    characters = list(map(chr, range(0x900)))
    context_texts = [f"{c} {c}{c} a{c}A 1{c}2 !{c}? {c}'s" for c in characters]
    random_texts = [
        "".join(rng.choices(characters, k=rng.randint(1, 6))) for _ in range(8000)
    ]
    assert_batch_encoding_matches_reference(
        [*context_texts, *random_texts, *generate_edge_case_texts(300, 12)],
        path,
        library,
    )


@pytest.mark.parametrize("texts", [[], [""], [" ", "\n"], ["a"], ["中文"], ["x" * 300]])
def test_blocks_with_few_or_no_plain_words_match_reference(path, library, texts):
    assert_batch_encoding_matches_reference(texts, path, library)


def test_tied_merges_apply_left_to_right_at_any_length(path, library):
    runs = [
        unit * count
        for unit in ("a", "o", "ha", "!", ".", "é", "ии")
        for count in range(1, 60)
    ]
    assert_batch_encoding_matches_reference(runs, path, library)


def test_edge_case_rows_match_reference_encoding_and_decoding(
    spark, odd_docs, path, library, as_if_large
):
    extra_rows = [
        (100 + n, f"{text} {generate_text(9, 200)}{text}", None)
        for n, text in enumerate(generate_edge_case_texts(30))
    ]
    docs = odd_docs.unionByName(
        make_documents_df(spark, extra_rows), allowMissingColumns=True
    )
    expected = Counter()
    for doc_id, text, _ in make_edge_case_rows() + extra_rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[
            doc_id, len(ids), tuple(ids), library.decode(ids, skip_special_tokens=False)
        ] += 1
    rows = bpe.encode_documents(
        docs, path, with_decoded=True, chunk_bytes=256
    ).collect()
    assert (
        Counter((doc_id, n, tuple(ids), text) for doc_id, n, ids, text in rows)
        == expected
    )


def test_shared_passage_is_encoded_once_and_texts_are_shuffled_once(
    spark, monkeypatch, settings
):
    encoded_bytes = spark.sparkContext.accumulator(0)
    path = tokenizer_path(WORD_TOKENIZER)
    passage = generate_text(1, 4000)
    codec = BpeCodec(Path(path).read_text(encoding="utf-8"))

    class ByteCountingCodec:
        value, shrink, widen = property(lambda self: self), codec.shrink, codec.widen

        def encode(self, text):
            encoded_bytes.add(len(text))
            return codec.encode(text)

        def encode_many(self, texts):
            return list(map(self.encode, texts))

    monkeypatch.setattr(bpe, "_broadcast_codec", lambda *_: ByteCountingCodec())
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = make_documents_df(
        spark,
        [(doc_id, f"{generate_text(doc_id, 5)} {passage}") for doc_id in range(40)],
    )
    plan = final_plan(bpe.encode_documents(docs, path, packed=True))
    assert len(passage) < encoded_bytes.value < 40 * len(passage) / 4
    assert "ReusedExchange" in plan and plan.count("ArrowEvalPython [_compress") == 1


def test_heavily_duplicated_row_is_encoded_by_multiple_tasks(spark, as_if_large):
    docs = spark.range(4000, numPartitions=8).select(
        lit(1).alias("doc_id"), lit(generate_text(1, 200)).alias("text")
    )
    encoded_df = bpe.encode_documents(docs, tokenizer_path(WORD_TOKENIZER), packed=True)
    counts_by_task = value_counts(
        encoded_df.withColumn("task", spark_partition_id()), "task", "token_ids"
    )
    assert (
        counts_by_task.total() == 4000
        and len(counts_by_task) > 1
        and len({ids for _, ids in counts_by_task}) == 1
    )


def test_decoding_skips_null_and_unknown_ids(spark, path, library):
    df = spark.createDataFrame(
        [([320, None, -1, 10**9, 1000],), ([],), (None,)], "token_ids array<long>"
    )
    decoded = [row.decoded for row in bpe.decode_documents(df, path).collect()]
    assert decoded == [library.decode([320, 1000]), "", ""]


def test_empty_input_returns_no_rows(no_docs):
    assert bpe.encode_documents(no_docs, tokenizer_path(WORD_TOKENIZER)).collect() == []


def test_rejects_tokenizer_with_add_prefix_space():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer.add_prefix_space = True
    with pytest.raises(ValueError):
        BpeCodec(tokenizer.to_str())
