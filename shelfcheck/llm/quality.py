"""A fastText-style classifier on averaged subword embeddings (Joulin et al., "Bag of Tricks", 2017).

Each text is represented by the mean embedding of its hashed word and character n-grams, and a
softmax layer maps that mean to class probabilities. The model is trained with stochastic gradient
descent on a bounded sample and can then score any number of texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from shelfcheck.llm.columns import to_utf8_bytes
from shelfcheck.llm.tasks import batch_udf, iter_values
from shelfcheck.operators.frames import unique_column_name
from shelfcheck.workspace import checkpoint

# Chunk size in characters, to bound memory use on long texts. N-grams do not cross chunk boundaries.
_PIECE = 1 << 16

# Substrings use a polynomial rolling hash modulo 2**32, computed from prefix sums. Any odd constants work.
_BASE = 0x01000193
_WORD_FACTOR = np.uint32(0x85EBCA6B)
_SCRAMBLE = np.uint32(0x9E3779B1)
_POWERS = np.cumprod(np.full(_PIECE + 3, _BASE, np.uint32), dtype=np.uint32)
_INVERSE_POWERS = np.cumprod(
    np.full(_PIECE + 3, pow(_BASE, -1, 1 << 32), np.uint32), dtype=np.uint32
)

# A word that repeats the previous word gets this sentinel hash and no character n-grams, so the
# model can detect repetition even for words not seen in training.
_DITTO = np.uint32(1)

# LRU cache size. N-gram features are several times larger than their text, so only small training sets are fully cached.
_KEPT_BAGS = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters.

    Training uses at most `max_examples` labelled texts totalling at most `max_sample_bytes`,
    sampled by id hash. These two limits bound all data collected to the driver.
    """

    max_examples: int = 5_000
    max_sample_bytes: int = 32 << 20
    max_word_ngram: int = 2
    char_ngrams: tuple[int, ...] = (3, 4)
    bucket_bits: int = 18
    dimensions: int = 8
    steps: int = 10_000
    vector_rate: float = 2.0
    layer_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained binary classifier: one embedding per hash bucket, plus the softmax weights and biases."""

    training: TrainingConfig
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train a classifier to predict `labels[label_col]` (0 or 1) from the texts in `docs`, joined on `id_col`.

    Null ids, invalid labels and ids with conflicting labels are ignored, and rows are deduplicated.
    With no training examples, the model scores every text 0.5. Training is deterministic.
    """
    texts = docs.select(col(id_col).alias("id"), to_utf8_bytes(text_col).alias("text"))
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).try_cast("double").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .join(texts.select("id").distinct(), "id")
        .orderBy(xxhash64("id", lit(training.seed)), "id")
        .limit(training.max_examples)
    )
    sample = _limit_training_sample(
        texts.join(broadcast(sampled_labels), "id"), training
    )
    return _descend(
        sample["text"].to_pylist(),
        [int(label) for label in iter_values(sample["label"])],
        training,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add `score_col`, the predicted probability of label 1 for each row's full text.

    The score depends only on the text, so duplicate rows get the same score. Empty and null texts
    have no n-grams and are scored from the biases alone.
    """
    training, biases = model.training, model.biases
    # The output layer is linear, so each bucket's margin can be precomputed and then averaged per text.
    margins = docs.sparkSession.sparkContext.broadcast(
        model.vectors @ (model.weights[1] - model.weights[0])
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        logits = np.tile(biases.astype(np.float64), (len(texts), 1))
        for row, text in enumerate(iter_values(texts)):
            margin_sum, n_ngrams = 0.0, 0
            for buckets in hashed_ngrams(text.decode(), training):
                margin_sum += margins.value.take(buckets).sum(dtype=np.float64)
                n_ngrams += len(buckets)
            logits[row, 1] += margin_sum / max(n_ngrams, 1)
        return pa.array(_softmax(logits)[:, 1])

    return docs.withColumn(
        score_col, batch_udf(score_batch, "double")(to_utf8_bytes(text_col))
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float, text_col: str = "text"
) -> DataFrame:
    """Filter `docs` to rows with a `score_quality` score of at least `min_score`."""
    score_col = unique_column_name("score", docs)
    return (
        score_quality(docs, model, text_col, score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )


def hashed_ngrams(text: str, training: TrainingConfig) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all word and character n-grams, one array per chunk of text."""
    for start in range(0, len(text), _PIECE):
        padded = f"  {text[start : start + _PIECE]} ".encode("utf-32-le")
        code_points = np.maximum(np.frombuffer(padded, "<u4"), ord(" "))
        prefix_sums = np.cumsum(
            code_points * _POWERS[: len(code_points)], dtype=np.uint32
        )

        is_space = code_points == ord(" ")
        starts, ends = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
        word_hashes = (prefix_sums[ends] - prefix_sums[starts]) * _INVERSE_POWERS[
            starts
        ]
        word_hashes[1:][word_hashes[1:] == word_hashes[:-1]] = _DITTO
        ngrams = [word_hashes]
        for offset in range(1, training.max_word_ngram):
            ngrams.append(ngrams[-1][:-1] * _WORD_FACTOR + word_hashes[offset:])

        char_mask = np.repeat(
            np.append(True, word_hashes != _DITTO),
            np.diff(starts, prepend=0, append=len(code_points)),
        )
        for n in training.char_ngrams:
            ngrams.append(
                (
                    (prefix_sums[n:] - prefix_sums[:-n])
                    * _INVERSE_POWERS[: len(prefix_sums[n:])]
                    + n
                )[char_mask[:-n]]
            )
        yield (np.concatenate(ngrams) * _SCRAMBLE) >> (32 - training.bucket_bits)


def _limit_training_sample(examples: DataFrame, training: TrainingConfig) -> pa.Table:
    """Collect deduplicated examples in hash order, within the row and byte limits. Texts are never truncated."""
    examples = checkpoint(
        examples.withColumn("draw", xxhash64("id", "text")).dropDuplicates(["draw"])
    )
    sizes = (
        examples.select("draw", octet_length("text"))
        .orderBy("draw")
        .limit(training.max_examples)
    )
    selected_hashes = []
    remaining_bytes = training.max_sample_bytes
    for sample_hash, n_bytes in sizes.collect():
        if n_bytes <= remaining_bytes:
            selected_hashes.append(sample_hash)
            remaining_bytes -= n_bytes
    selected_df = examples.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    return (
        examples.join(broadcast(selected_df), "draw")
        .select("draw", "text", "label")
        .toArrow()
        .sort_by("draw")
    )


def _bag_of_ngrams(
    text: str, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-gram buckets and their relative frequencies."""
    ngrams = np.concatenate([np.empty(0, np.uint32), *hashed_ngrams(text, training)])
    buckets, counts = np.unique(ngrams, return_counts=True)
    return buckets, (counts / max(len(ngrams), 1)).astype(np.float32)


def _descend(
    texts: Sequence[bytes], labels: Sequence[int], training: TrainingConfig
) -> QualityModel:
    """Minimise cross-entropy with per-example SGD, decaying the learning rates linearly to zero."""
    rng = np.random.default_rng(training.seed)
    vectors = np.zeros((1 << training.bucket_bits, training.dimensions), np.float32)
    weights = rng.normal(
        0, training.dimensions**-0.5, (2, training.dimensions)
    ).astype(np.float32)
    biases = np.zeros(2, np.float32)
    if not texts:
        return QualityModel(training, vectors, weights, biases)

    get_features = lru_cache(_KEPT_BAGS)(
        lambda idx: _bag_of_ngrams(texts[idx].decode(), training)
    )
    for step, idx in enumerate(np.resize(rng.permutation(len(texts)), training.steps)):
        buckets, freqs = get_features(idx)
        bucket_vectors = vectors.take(buckets, axis=0)
        mean = freqs @ bucket_vectors
        error = _softmax(weights @ mean + biases)
        error[labels[idx]] -= 1
        error *= 1 - step / training.steps
        # Normalise updates by the squared norm of their input so long and short texts contribute equally.
        vectors[buckets] = bucket_vectors - np.outer(
            freqs / (freqs @ freqs), training.vector_rate * error @ weights
        )
        weights -= training.layer_rate * np.outer(error, mean) / (1 + mean @ mean)
        biases -= training.layer_rate * error
    return QualityModel(training, vectors, weights, biases)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
