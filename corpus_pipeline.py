"""Five-stage pipeline that converts raw documents into a tokenized training mix.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All but the last
preserve their input columns, including extra ones. Each stage's output is written as Parquet to
shared storage before the next stage reads it, so losing an executor only reruns its own tasks.
Every stage accepts an empty table.

Usage: `spark-submit corpus_pipeline.py TABLES WORK`. Prints the output path of the token ids.
"""

from __future__ import annotations

import argparse
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfcheck.llm import bpe, line_dedup, mixing, quality, queries, simhash
from shelfcheck.llm.columns import word_count
from shelfcheck.session import build_session
from shelfcheck.sources.folders import Folder
from shelfcheck.workspace import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on `labels`.

    Null and empty texts are also scored. Duplicate rows are kept or dropped together.
    If there are no labels, all rows are kept.
    """
    return quality.drop_low_quality(
        docs, queries.quality_model(spark, docs, sf_dir), queries.MIN_QUALITY
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, and recompute `n_chars` if present.

    Rows are kept even if their text becomes empty. Null text stays null, and duplicate rows count as one document.
    """
    cleaned_df = line_dedup.drop_common_lines(
        docs, queries.COMMON_LINE_DOCUMENTS, with_counts=False
    )
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near-duplicates.

    Identical rows count as duplicates, as do all texts with no words.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times, preserving its id, to match each source's target share of words.

    Null is treated as a separate source, and a document with no words is sampled once.
    """
    return mixing.mix_sources(
        docs, queries.source_weights, word_count("text"), queries.MAX_COPIES
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return `doc_id`, `n_tokens`, `token_ids` and `decoded`.

    Null or empty text produces no tokens.
    """
    return bpe.encode_documents(
        docs, queries.tokenizer_path(queries.WORD_TOKENIZER), with_decoded=True
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    return spark.read.parquet(
        run_pipeline_stages(spark, sf_dir, scratch_folder(spark, "corpus"))
    )


def run_pipeline_stages(spark: SparkSession, sf_dir: str, work_dir: str) -> str:
    """Run the stages with no completed output under `work_dir` and return the final output path.

    An interrupted job resumes at its first incomplete stage. Each attempt writes to a new directory
    keyed by a hash of its input path, and output is reused only for the same input path.
    Nothing is overwritten or deleted. Use a new `work_dir` when the tables or settings change.
    """
    work_folder = Folder(spark, work_dir)
    path = f"{sf_dir.rstrip('/')}/documents.parquet"
    for name, stage in STAGES:
        prefix = f"{name}/{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        if success_markers := work_folder.glob(f"{prefix}-*/_SUCCESS"):
            attempt_dir = min(success_markers).removesuffix("/_SUCCESS")
        else:
            attempt_dir = f"{prefix}-{uuid.uuid4().hex}"
            stage(spark, spark.read.parquet(path), sf_dir).write.parquet(
                f"{work_folder.path}/{attempt_dir}"
            )
        path = f"{work_folder.path}/{attempt_dir}"
    return path


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "work", help="a shared folder for the stages' results; name it again to resume"
    )
    arguments = parser.parse_args(argv)
    print(run_pipeline_stages(build_session(), arguments.tables, arguments.work))


if __name__ == "__main__":
    main()
