"""Predefined corpus queries. Each runs one operator with production settings on a directory of tables.

Queries return hashes instead of long texts so that runs are cheap to compare. Queries that can be
expressed in SQL are followed by a `*_SQL` constant with the DuckDB equivalent.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from shelfcheck.llm import (
    bpe,
    exact_dedup,
    knn,
    line_dedup,
    mixing,
    quality,
    sharding,
    simhash,
    token_counts,
)
from shelfcheck.llm.columns import text_or_empty, word_count

N_SHARDS = 8
MIN_QUALITY = 0.3
COMMON_LINE_DOCUMENTS = 10
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MAX_COPIES = 3
CONTEXT_TOKENS = 512
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a file in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def source_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 5, 2 and 1."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def is_held_out() -> Column:
    """Flag the holdout set excluded from training: about 20% of documents by id hash, plus those with null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def quality_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> quality.QualityModel:
    """Train a quality classifier on the labels in `folder`, excluding the holdout set."""
    return quality.fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out())
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard with nine (`grown_shard`)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", N_SHARDS + 1)
    )
    return sharding.assign_shards(docs, N_SHARDS).select(
        "doc_id",
        (octet_length(text_or_empty("text")).cast("long") + 1).alias("size"),
        crc32(text_or_empty("text")).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label. Use the `held_out` rows to evaluate the model."""
    docs = read_table(spark, folder, "documents")
    return quality.score_quality(docs, quality_model(spark, docs, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its packed token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    path = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return bpe.encode_documents(docs, path, packed=True, with_decoded=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    return exact_dedup.find_duplicates(read_table(spark, folder, "documents"))


EXACT_DUPLICATES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, length(coalesce(text, '')) AS length,
               regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
        FROM documents)
    SELECT doc_id, first(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY normalised) AS group_size,
           row_number() OVER best = 1 AS kept, sha256(normalised) AS text_sha256
    FROM texts WINDOW best AS (PARTITION BY normalised ORDER BY length DESC, doc_id NULLS LAST)"""


def common_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents and return each document's line counts and cleaned text hash."""
    cleaned_df = line_dedup.drop_common_lines(
        read_table(spark, folder, "documents"), COMMON_LINE_DOCUMENTS
    )
    return cleaned_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty("text"), 256).alias("kept_sha256"),
    )


COMMON_LINES_REMOVED_SQL = r"""
    WITH texts AS (
        SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS text,
               string_split(coalesce(text, ''), chr(10)) AS lines
        FROM documents),
    lines AS (
        SELECT number, doc_id, coalesce('id ' || doc_id, 'text ' || md5(text)) AS document,
               unnest(lines) AS line, generate_subscripts(lines, 1) AS position
        FROM texts),
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
        FROM lines),
    judged AS (SELECT *, key <> '' AND count(DISTINCT document) OVER (PARTITION BY key) >= 10 AS goes FROM keyed)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), '')) AS kept_sha256
    FROM judged GROUP BY number, doc_id"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count (`taken`) in a corpus-sized mix with source weights cycling 5, 2, 1."""
    planned_df = mixing.plan_mix(
        read_table(spark, folder, "documents"),
        source_weights,
        word_count("text"),
        MAX_COPIES,
    )
    return planned_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th `vec_id`, with embeddings quantised to 1/64."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", knn.quantise("embedding", 64).alias("vector")
    )
    return knn.top_inner_products(vectors, col("vec_id") % 20 == 0, k=20)


NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT row_number() OVER () AS number, vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT q.number, q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.number <> c.number WHERE q.vec_id % 20 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY number ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 20"""


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context window."""
    docs = read_table(spark, folder, "documents")
    path = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return token_counts.count_tokens(docs, path).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
