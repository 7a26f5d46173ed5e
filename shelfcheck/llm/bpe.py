"""BPE encoding and decoding. Chunks shared across documents are deduplicated and encoded once."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfcheck.llm.chunking import chunk_name, split_chunks
from shelfcheck.llm.codec import (
    BpeCodec,
    initial_boundary_windows,
    batch_by_bytes,
    merge_chunk_encodings,
)
from shelfcheck.llm.columns import to_utf8_bytes
from shelfcheck.llm.merges import ID_TYPE
from shelfcheck.llm.tasks import Batches, batch_udf, iter_values, map_batches
from shelfcheck.operators.joins import find_hot_keys, salted_join
from shelfcheck.workspace import checkpoint


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    packed: bool = False,
    with_decoded: bool = False,
    chunk_bytes: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_tokens` and `token_ids`, exactly matching `tokenizers` on the full text.

    Texts are split into content-defined chunks of about `chunk_bytes`. Shared chunks are encoded
    once and joined back to their documents. The remaining chunks are encoded with each document,
    and tokens at chunk boundaries are corrected. Only chunk hashes, shared token ids and one
    compressed copy of the texts are shuffled.

    `token_ids` is an array, or little-endian 32-bit integers as bytes if `packed` is set. No special
    tokens are added. `with_decoded` decodes the ids into a `decoded` column in the same pass.
    Null or empty text has no tokens. Each input row yields one output row, even with a null or duplicate id.
    """
    codec = _broadcast_codec(docs, tokenizer_path)
    texts_df = docs.select(
        col(id_col).alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    # Salt with the partition id to avoid skew from heavily duplicated rows. Chunks are looked up by
    # content, so keys that collide or differ between the two scans affect performance, not correctness.
    texts_df = texts_df.withColumn(
        "document", xxhash64("id", "text", spark_partition_id())
    )

    hash_chunks = partial(_hash_chunks, chunk_bytes=chunk_bytes)
    doc_chunks_df = checkpoint(
        map_batches(texts_df.drop("id"), hash_chunks, "document long, chunk binary")
    )
    shared_chunks_df = checkpoint(
        doc_chunks_df.groupBy("chunk")
        .agg(count("*").alias("n_holders"), F.min("document").alias("document"))
        .filter("n_holders > 1")
    )

    # Both joins below reuse this shuffle.
    partitioned_df = texts_df.withColumn(
        "text", batch_udf(_compress_texts, "binary")("text")
    ).repartition("document")

    # Encode each shared chunk once, from the containing document with the smallest key.
    assignments_df = shared_chunks_df.groupBy("document").agg(
        collect_list("chunk").alias("chunks")
    )
    encode_shared = partial(_encode_shared_chunks, codec=codec, chunk_bytes=chunk_bytes)
    encoded_chunks_df = map_batches(
        partitioned_df.join(assignments_df, "document"),
        encode_shared,
        "chunk binary, ids binary",
    )
    shared_encodings_df = (
        salted_join(
            doc_chunks_df,
            encoded_chunks_df,
            ["chunk"],
            find_hot_keys(shared_chunks_df, ["chunk"], "n_holders"),
        )
        .groupBy("document")
        .agg(collect_set(struct("chunk", "ids")).alias("received"))
    )

    output_ddl = (
        f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
        + ", decoded string" * with_decoded
    )
    schema = StructType([texts_df.schema["id"], *StructType.fromDDL(output_ddl)])
    assemble = partial(
        _assemble_documents,
        codec=codec,
        chunk_bytes=chunk_bytes,
        packed=packed,
        with_decoded=with_decoded,
    )
    return map_batches(
        partitioned_df.join(shared_encodings_df, "document", "left"), assemble, schema
    ).withColumnRenamed("id", id_col)


def decode_documents(
    df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids into a `decoded` column, including special tokens.

    Unknown ids are skipped, as in `tokenizers`. Null ids are also skipped, and a null array is treated as empty.
    """
    codec = _broadcast_codec(df, tokenizer_path)
    valid_ids = F.filter(
        coalesce(ids_col, array()),
        lambda token_id: token_id.between(0, codec.value.n_ids - 1),
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.value.decode(id_lists)

    return df.withColumn(
        "decoded", batch_udf(decode, "string")(valid_ids.cast("array<int>"))
    )


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> Broadcast[BpeCodec]:
    return df.sparkSession.sparkContext.broadcast(
        BpeCodec(Path(tokenizer_path).read_text(encoding="utf-8"))
    )


def _compress_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, iter_values(texts)), pa.binary()
    )


def _decompress_and_chunk(
    compressed_texts: pa.Array, chunk_bytes: int
) -> Iterator[list[bytes]]:
    for text in map(
        zstandard.ZstdDecompressor().decompress, iter_values(compressed_texts)
    ):
        yield split_chunks(text, chunk_bytes)


def _hash_chunks(batches: Batches, chunk_bytes: int) -> Batches:
    for batch in batches:
        doc_keys, chunk_hashes = [], []
        for doc_key, text in zip(
            iter_values(batch["document"]), iter_values(batch["text"])
        ):
            distinct_hashes = dict.fromkeys(
                map(chunk_name, split_chunks(text, chunk_bytes))
            )
            chunk_hashes += distinct_hashes
            doc_keys += [doc_key] * len(distinct_hashes)
        yield pa.record_batch(
            {
                "document": pa.array(doc_keys, pa.int64()),
                "chunk": pa.array(chunk_hashes, pa.binary()),
            }
        )


def _encode_shared_chunks(
    batches: Batches, codec: Broadcast[BpeCodec], chunk_bytes: int
) -> Batches:
    def iter_assigned_chunks(batch: pa.RecordBatch) -> Iterator[bytes]:
        seen_hashes = set()
        for chunks, assigned_hashes in zip(
            _decompress_and_chunk(batch["text"], chunk_bytes),
            map(set, iter_values(batch["chunks"])),
        ):
            for chunk_hash, chunk in zip(map(chunk_name, chunks), chunks):
                if chunk_hash in assigned_hashes and chunk_hash not in seen_hashes:
                    seen_hashes.add(chunk_hash)
                    yield chunk

    for batch in batches:
        for chunks in batch_by_bytes(iter_assigned_chunks(batch), len):
            ids = map(codec.value.shrink, codec.value.encode_many(chunks))
            yield pa.record_batch(
                {"chunk": list(map(chunk_name, chunks)), "ids": list(ids)}
            )


def _assemble_documents(
    batches: Batches,
    codec: Broadcast[BpeCodec],
    chunk_bytes: int,
    packed: bool,
    with_decoded: bool,
) -> Batches:
    for batch in batches:
        for texts in batch_by_bytes(
            _decompress_and_chunk(batch["text"], chunk_bytes),
            lambda chunks: sum(map(len, chunks)),
        ):
            rows, batch = batch[: len(texts)], batch[len(texts) :]
            chunk_hashes, shared_ids = (
                column.to_pylist() for column in rows["received"].flatten().flatten()
            )
            encodings = _encode_texts(
                texts, dict(zip(chunk_hashes, shared_ids)), codec.value
            )

            token_counts = [len(encoding) // ID_TYPE.itemsize for encoding in encodings]
            id_lists = pa.ListArray.from_arrays(
                [0, *accumulate(token_counts)],
                np.frombuffer(b"".join(encodings), "<i4"),
            )
            token_ids = pa.array(encodings, pa.binary()) if packed else id_lists
            decoded = {"decoded": codec.value.decode(id_lists)} if with_decoded else {}
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "n_tokens": token_counts,
                    "token_ids": token_ids,
                    **decoded,
                }
            )


def _encode_texts(
    texts: Sequence[list[bytes]],
    shared_encodings: Mapping[bytes, bytes],
    codec: BpeCodec,
) -> list[bytes]:
    """Return packed token ids for each chunked text.

    Chunks missing from `shared_encodings` are encoded in one batch with the boundary windows.
    """
    encoding_cache, to_encode = {}, set()
    for chunks in texts:
        to_encode.update(initial_boundary_windows(chunks))
        for chunk in chunks:
            if (ids := shared_encodings.get(chunk_name(chunk))) is None:
                to_encode.add(chunk)
            else:
                encoding_cache[chunk] = codec.widen(ids)
    encoding_cache.update(zip(to_encode, codec.encode_many(to_encode)))

    def encode(text: bytes) -> bytes:
        return encoding_cache[text] if text in encoding_cache else codec.encode(text)

    return [
        merge_chunk_encodings(
            chunks, [encoding_cache[chunk] for chunk in chunks], encode
        )
        for chunks in texts
    ]
