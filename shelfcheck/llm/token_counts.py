"""Exact token counting with a compiled finite-state transducer, without materialising tokens.

A transducer consumes bytes sequentially. To vectorise it, texts are concatenated and split into
fixed-size chunks. Each chunk gets a map from its candidate entry states to its exit states, and
a parallel prefix scan composes these maps to resolve each chunk's actual entry state
(Mytkowicz et al., "Data-Parallel Finite-State Machines", 2014).
"""

from __future__ import annotations

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from shelfcheck.llm.columns import to_utf8_bytes
from shelfcheck.llm.tasks import batch_udf
from shelfcheck.llm.transducer import END_OF_TEXT, START, Transducer, Vocabulary

_NO_STATE = -1


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text, using a byte-level BPE file in `tokenizers` format.

    No special tokens, truncation or padding are applied. A special token in the text counts as one token.
    Null and empty texts have zero tokens. Each row, including duplicates, is counted without a shuffle.
    """
    vocabulary = Vocabulary.parse(Path(tokenizer_path).read_text(encoding="utf-8"))
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(vocabulary))

    def count_batch(terminated_texts: pa.Array) -> pa.Array:
        texts = terminated_texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        start, end = np.frombuffer(offsets, np.int64)[
            [texts.offset, texts.offset + len(texts)]
        ]
        return pa.array(counter.value.count(np.frombuffer(data, np.uint8)[start:end]))

    terminated_text = concat(to_utf8_bytes(text_col), lit(bytes([END_OF_TEXT])))
    return docs.withColumn("n_tokens", batch_udf(count_batch, "long")(terminated_text))


class TokenCounter:
    """Counts tokens one block of bytes at a time, so memory use is independent of text length.

    The compiled transition table is cached across tasks and reset once it exceeds `max_states`.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        chunk_bytes: int = 128,
        block_bytes: int = 1 << 19,
        max_states: int = 400_000,
    ):
        self._vocabulary = vocabulary
        self._chunk_bytes = chunk_bytes
        self._block_bytes = max(block_bytes // chunk_bytes, 1) * chunk_bytes
        self._max_states = max_states

    @cached_property
    def _machine(self) -> Transducer:
        return Transducer(self._vocabulary)

    def count(self, stream: np.ndarray) -> np.ndarray:
        """Return the token count of each text in a byte stream of `END_OF_TEXT`-terminated texts."""
        state = START
        total = 0
        boundary_totals = [np.zeros(1, np.int64)]
        for start in range(0, len(stream), self._block_bytes):
            if len(self._machine) > self._max_states:
                state = self._machine.forget(state)
            block = stream[start : start + self._block_bytes]
            padded = np.pad(
                block, (0, -len(block) % self._chunk_bytes), constant_values=END_OF_TEXT
            )
            state, emitted = self._read_chunks(
                state, padded.reshape(-1, self._chunk_bytes)
            )
            cumulative_counts = np.cumsum(emitted, dtype=np.int64)
            boundary_totals.append(
                total + cumulative_counts[np.flatnonzero(block == END_OF_TEXT)]
            )
            total += cumulative_counts[-1]
        return np.diff(np.concatenate(boundary_totals))

    def _read_chunks(self, state: int, chunks: np.ndarray) -> tuple[int, np.ndarray]:
        """Return the final state and the token count emitted at each byte, matching a sequential scan."""
        entry_states, exit_states, runs = self._state_maps(state, chunks)
        # Map each candidate entry state to the index of the next chunk's candidate that it transitions to.
        maps = (exit_states[:-1, :, None] == entry_states[1:, None, :]).argmax(axis=2)
        resolved_columns = np.append(0, compose_prefixes(maps)[:, 0])

        emitted = np.empty(chunks.shape, np.int16)
        for column, (chunk_idx, counts) in enumerate(runs):
            is_selected = resolved_columns[chunk_idx] == column
            emitted[chunk_idx[is_selected]] = counts[is_selected]
        return int(exit_states[-1, resolved_columns[-1]]), emitted

    def _state_maps(
        self, state: int, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Run each chunk from every candidate exit state of the previous chunk.

        The transducer converges quickly regardless of entry state, so the tail of the previous chunk predicts
        a first candidate that is nearly always the only one. Each further pass adds a column of candidates.
        """
        predicted, _ = self._machine.run(
            np.full(len(chunks) - 1, START, np.int32),
            chunks[:-1, -chunks.shape[1] // 6 :],
        )
        candidates = np.append(np.int32(state), predicted)
        entry_states, exit_states, runs = [], [], []
        while len(chunk_idx := np.flatnonzero(candidates != _NO_STATE)):
            candidate_exits = np.full(len(chunks), _NO_STATE, np.int32)
            candidate_exits[chunk_idx], counts = self._machine.run(
                candidates[chunk_idx], chunks[chunk_idx]
            )
            entry_states.append(candidates)
            exit_states.append(candidate_exits)
            runs.append((chunk_idx, counts))
            candidates = _mask_tried_states(
                np.append(np.int32(_NO_STATE), candidate_exits[:-1]), entry_states
            )
            # The same states recur in a long run of one character. Growing the lookahead exponentially
            # covers such a run in a logarithmic number of passes.
            candidates = _mask_tried_states(
                _forward_fill(candidates, min(4 ** (len(runs) - 1), len(chunks))),
                entry_states,
            )
        return np.column_stack(entry_states), np.column_stack(exit_states), runs


def compose_prefixes(maps: np.ndarray) -> np.ndarray:
    """Compose maps 0 through i for each row i, using a log2(rows)-step prefix scan (Hillis and Steele, 1986)."""
    composed, stride = maps.copy(), 1
    while stride < len(composed):
        composed[stride:] = np.take_along_axis(
            composed[stride:], composed[:-stride], axis=1
        )
        stride *= 2
    return composed


def _mask_tried_states(
    states: np.ndarray, tried_states: list[np.ndarray]
) -> np.ndarray:
    return np.where(
        (np.array(tried_states) == states).any(axis=0), np.int32(_NO_STATE), states
    )


def _forward_fill(states: np.ndarray, span: int) -> np.ndarray:
    """Forward-fill `_NO_STATE` gaps, with each state covering at most `span` positions including its own."""
    positions = np.arange(len(states))
    last_valid_idx = np.maximum.accumulate(np.where(states != _NO_STATE, positions, 0))
    return np.where(
        positions - last_valid_idx < span, states[last_valid_idx], np.int32(_NO_STATE)
    )
