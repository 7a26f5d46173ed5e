"""A byte-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

Two automata run in series. `PreTokenizerAutomaton` matches special tokens and splits the remaining
text into pre-tokens, whose boundaries merges never cross. `MergeAutomaton` applies the merges within
a pre-token. `Transducer` is their product: a transition table of (state, byte) -> (next state, token
count delta). A later byte can merge tokens that were already counted, so a delta may be negative;
at the end of a text the sum is exact.

The full table would have tens of millions of entries, of which a corpus needs few. Each transition
is therefore compiled on first use, as in lazy DFA regular expression engines.
"""

from __future__ import annotations

import json
import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

#: Sentinel byte that never occurs in UTF-8. It terminates a text and resets the state to `START`.
END_OF_TEXT = 0xFF
START = 0

# Suffixes that the byte-level split pattern treats as separate pre-tokens.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Control symbols that the pre-tokenizer passes to the merge automaton alongside bytes.
_NEW_PIECE, _SPECIAL_TOKEN = -1, -2

# A table entry packs the next state into its high bits and the count delta into its low bits.
# The delta is offset so that no compiled entry is 0.
_COUNT_BITS = 10
_COUNT_OFFSET = 1 << (_COUNT_BITS - 1)
_MAX_STATES = 1 << (31 - _COUNT_BITS)


class Vocabulary(NamedTuple):
    """A byte-level tokenizer's merges, in rank order, and its special tokens."""

    merges: list[tuple[bytes, bytes]]
    specials: tuple[bytes, ...]

    @classmethod
    def parse(cls, tokenizer_json: str) -> Vocabulary:
        """Parse a `tokenizers` JSON file, rejecting any feature that the transducer would miscount."""
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        special_tokens = tuple(token["content"].encode() for token in added_tokens)
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(map(model.get, unsupported_options))
            or not model["vocab"].keys() >= set(ByteLevel.alphabet())
            or any(
                token["single_word"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            )
            or any(
                token != other and token in other
                for token in special_tokens
                for other in special_tokens
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")

        # Byte-level vocabularies encode printable bytes as themselves, and the rest as code points from U+0100.
        printable = {ord(char) for char in ByteLevel.alphabet()}
        to_byte = dict(
            enumerate((byte for byte in range(256) if byte not in printable), 256)
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            tuple(part.translate(to_byte).encode("latin-1") for part in pair)
            for pair in pairs
        ]

        tokens = {bytes([byte]) for byte in range(256)}
        for left, right in merges:
            if (
                left + right in tokens
                or not tokens >= {left, right}
                or len(left + right) >= _COUNT_OFFSET
            ):
                raise ValueError(
                    f"every merge must make a new, short token of earlier ones: {left!r} + {right!r}"
                )
            tokens.add(left + right)
        return cls(merges, special_tokens)


class PreTokenizerAutomaton:
    """Passes bytes through, marking pre-token boundaries and replacing special tokens with a marker.

    A state is (pending bytes that may still form a character or a special token, the character class
    of the current pre-token, buffered characters whose pre-token depends on lookahead).
    """

    START = (b"", None, "")

    def __init__(self, special_tokens: tuple[bytes, ...]):
        self._specials = special_tokens
        self._pattern = ByteLevel(add_prefix_space=False)
        self.step = lru_cache(1 << 16)(self._step)
        self._kind = lru_cache(1 << 16)(self._classify)

    def _step(self, state: tuple, byte: int) -> tuple[tuple, list[int]]:
        pending, kind, buffer = state
        output: list[int] = []
        if byte == END_OF_TEXT:
            self._release(
                kind, buffer + pending.decode(errors="ignore"), output, at_end=True
            )
            return self.START, [*output, _NEW_PIECE]

        pending += bytes([byte])
        for special in self._specials:
            if pending.endswith(special):
                self._release(
                    kind,
                    buffer + pending.removesuffix(special).decode(errors="ignore"),
                    output,
                    at_end=True,
                )
                return self.START, [*output, _SPECIAL_TOKEN]
        n_complete = next(
            start
            for start in range(len(pending) + 1)
            if self._is_unfinished(pending[start:])
        )
        kind, buffer = self._release(
            kind,
            buffer + pending[:n_complete].decode(errors="ignore"),
            output,
            at_end=False,
        )
        return (pending[n_complete:], kind, buffer), output

    def _is_unfinished(self, pending: bytes) -> bool:
        if not pending or any(
            special.startswith(pending) for special in self._specials
        ):
            return True
        return len(pending) < 1 + (pending[0] >= 0xC0) + (pending[0] >= 0xE0) + (
            pending[0] >= 0xF0
        )

    def _release(
        self, kind: str | None, buffer: str, output: list[int], at_end: bool
    ) -> tuple[str | None, str]:
        """Flush characters that need no more lookahead; return the current character class and remaining buffer."""
        while buffer:
            next_kind = self._kind(buffer[0])
            consumed = buffer[0]
            if next_kind != kind:
                output.append(_NEW_PIECE)
                kind = None
            if next_kind == "space":
                if len(buffer) == 1 and not at_end:
                    break
                if len(buffer) > 1 and self._kind(buffer[1]) != "space":
                    # Split off the last character of a whitespace run. A space then prefixes the next pre-token.
                    output.append(_NEW_PIECE)
                    next_kind = self._kind(buffer[1]) if consumed == " " else None
            elif kind is None:
                if contraction := next(filter(buffer.startswith, _CONTRACTIONS), None):
                    next_kind, consumed = None, contraction
                elif not at_end and any(
                    contraction.startswith(buffer) for contraction in _CONTRACTIONS
                ):
                    break
            output.extend(consumed.encode())
            kind, buffer = next_kind, buffer[len(consumed) :]
        return kind, buffer

    def _classify(self, char: str) -> str:
        """Classify a character with the tokenizer's own pattern, whose Unicode tables may differ from Python's."""
        for kind, example in (("letter", "a"), ("number", "1"), ("other", "!")):
            if len(self._pattern.pre_tokenize_str(example + char)) == 1:
                return kind
        return "space"


class MergeAutomaton:
    """Consumes the bytes of one pre-token and emits token count deltas.

    The tokens before the last one are exactly the tokenization of the bytes before it, so it is
    enough to track where the last token starts. It begins as the new byte, and merges with its left
    neighbour whenever that merge ranks before the one that would otherwise consume the neighbour.

    A state lists the candidate start positions of a future last token, nearest first. Each holds the
    suffix read since that position, the successive left neighbours that end there (each with the rank
    of the merge that consumes it), and the number of preceding tokens minus the number counted so far.
    """

    START = ((b"", (), 0),)

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._right_parts = {
            left + right: (right, rank) for (left, right), rank in self._ranks.items()
        }
        self._can_grow = {
            token[:end] for token in self._right_parts for end in range(1, len(token))
        }
        self._earliest: dict[tuple[bytes, bytes], int] = {}
        for (left, right), rank in self._ranks.items():
            for end in range(1, len(right)):
                self._earliest.setdefault((left, right[:end]), rank)
        self._grow = lru_cache(1 << 16)(self._grow_place)
        self._neighbours = lru_cache(None)(self._stages_of)

    def step(self, state: tuple, byte: int) -> tuple[tuple, int]:
        token_length, candidates = 1, []
        for suffix, neighbours, count_offset in state:
            suffix, neighbours, left_length = self._grow(suffix, neighbours, byte)
            if len(suffix) == token_length:
                token_length, last_token, delta = (
                    token_length + left_length,
                    suffix,
                    count_offset + 1,
                )
            if neighbours is not None:
                candidates.append((suffix, neighbours, count_offset))
        current = (b"", self._neighbours(last_token), 0)
        return (
            current,
            *[
                (suffix, neighbours, offset - delta)
                for suffix, neighbours, offset in candidates
            ],
        ), delta

    def _grow_place(
        self, suffix: bytes, neighbours: tuple, byte: int
    ) -> tuple[bytes, tuple | None, int]:
        """Extend a candidate by one byte.

        Returns the new suffix, the neighbours that can still merge (None if no longer token starts
        with the suffix), and the length of the left neighbour that merges now (0 if none does).
        """
        suffix += bytes([byte])
        left_lengths = (
            len(left)
            for left, rank in neighbours
            if self._ranks.get((left, suffix), math.inf) < rank
        )
        remaining = tuple(
            entry
            for entry in neighbours
            if self._earliest.get((entry[0], suffix), math.inf) < entry[1]
        )
        return (
            suffix,
            remaining if suffix in self._can_grow else None,
            next(left_lengths, 0),
        )

    def _stages_of(self, token: bytes) -> tuple:
        """Return the right spine of a token's merge tree, from its last byte up to the token itself."""
        stages = [(token, math.inf)]
        while stages[-1][0] in self._right_parts:
            stages.append(self._right_parts[stages[-1][0]])
        return tuple(reversed(stages))


class Transducer:
    """A lazily compiled transition table over state IDs that processes a batch of inputs at once.

    Each byte is looked up one nibble at a time, because most states see only a few of the 256 values.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._splitter = PreTokenizerAutomaton(vocabulary.specials)
        self._merger = MergeAutomaton(vocabulary.merges)
        self._clear()

    def __len__(self) -> int:
        return len(self._states)

    def run(
        self, states: np.ndarray, inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of bytes from its initial state. Return the final states and the count delta per byte."""
        columns = np.ascontiguousarray(inputs.T)
        entries = np.empty(columns.shape, np.int32)
        for found, column, high, low in zip(
            entries, columns, columns >> 4, columns & 15
        ):
            self._table.take(
                self._table.take(self._rows.take(states) + high) + low, out=found
            )
            if not found.all():
                missing = np.flatnonzero(found == 0)
                keys, inverse = np.unique(
                    states[missing] << 8 | column[missing], return_inverse=True
                )
                found[missing] = np.array(
                    [self._compile(*divmod(key, 256)) for key in keys.tolist()]
                )[inverse]
            states = found >> _COUNT_BITS
        return (
            states,
            ((entries & (2 * _COUNT_OFFSET - 1)) - _COUNT_OFFSET).astype(np.int16).T,
        )

    def forget(self, state_id: int) -> int:
        """Clear the table to free memory, and return the new ID of the given state."""
        state = self._states[state_id]
        self._clear()
        return self._number(state)

    def _clear(self) -> None:
        self._states: list[tuple] = []
        self._numbers: dict[tuple, int] = {}
        self._parts: dict[tuple, tuple] = {}
        self._rows = np.zeros(_MAX_STATES, np.int32)
        # The first row stays zero, because lookups of uncompiled transitions resolve to it.
        self._table, self._used = np.zeros(1 << 16, np.int32), 16
        self._number((PreTokenizerAutomaton.START, *MergeAutomaton.START))

    def _compile(self, state_id: int, byte: int) -> int:
        split_state, symbols = self._splitter.step(self._states[state_id][0], byte)
        merge_state, count = self._states[state_id][1:], 0
        for symbol in symbols:
            if symbol < 0:
                merge_state = MergeAutomaton.START
                delta = symbol == _SPECIAL_TOKEN
            else:
                merge_state, delta = self._merger.step(merge_state, symbol)
            count += delta
        entry = (
            self._number((split_state, *merge_state)) << _COUNT_BITS
            | count + _COUNT_OFFSET
        )

        high_index = self._rows.item(state_id) + (byte >> 4)
        low_row = self._table.item(high_index) or self._new_row()
        self._table[high_index], self._table[low_row + (byte & 15)] = low_row, entry
        return entry

    def _number(self, state: tuple) -> int:
        state_id = self._numbers.get(state)
        if state_id is None:
            state = tuple([self._parts.setdefault(part, part) for part in state])
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            self._rows[state_id] = self._new_row()
        return state_id

    def _new_row(self) -> int:
        if self._used == len(self._table):
            resized = np.zeros(2 * self._used, np.int32)
            resized[: self._used] = self._table
            self._table = resized
        self._used += 16
        return self._used - 16
