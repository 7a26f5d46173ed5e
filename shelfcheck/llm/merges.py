"""Vectorised BPE merges over batches of short words, for tokenizers with end-of-word suffixes."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Packed ids are little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Supported pipeline steps, in tokenizer JSON format. Their effect on a word can be derived per character.
_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_OTHER, _LETTER, _DIGIT, _SIGN = range(4)

# Merging is quadratic in the word length.
_MAX_WORD_BYTES = 48


class WordMerger:
    """Vectorised BPE encoder for short words made of context-independent one- or two-byte characters.

    This covers Latin, Greek and Cyrillic script, except for combining marks, apostrophes and characters
    that could start a special token. Each character's byte-level symbols and splitting behaviour are
    obtained from the `tokenizers` library.
    """

    @staticmethod
    def supports(spec: Mapping) -> bool:
        model = spec["model"]
        return (
            (spec["normalizer"] or {}).get("normalizers") == _NORMALISERS
            and spec["pre_tokenizer"].get("pretokenizers") == _PRE_TOKENIZERS
            and not (
                model.get("continuing_subword_prefix") or model.get("ignore_merges")
            )
            and not any(token["normalized"] for token in spec["added_tokens"])
        )

    def __init__(self, spec: Mapping, tokenizer: Tokenizer):
        vocab = spec["model"]["vocab"]
        word_suffix = spec["model"].get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._no_merge = len(merges)
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        ranks = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        pairs, ranks = zip(*sorted(ranks.items()), (2**63 - 1, self._no_merge))
        self._pairs = np.array(pairs, np.int64)
        self._ranks = np.array(ranks, np.int32)

        # Both lookup tables are indexed by a character's UTF-8 bytes as an integer. The id table is further
        # indexed by whether the byte ends its character and whether it ends a pre-token.
        self._kinds = np.zeros(1 << 16, np.uint8)
        self._byte_ids = np.zeros((1 << 16, 2, 2), np.int32)
        reserved = {"'", *(token["content"][0] for token in spec["added_tokens"])}
        for character in set(map(chr, range(0x800))) - reserved:
            kind, symbols = _classify_character(tokenizer, character)
            tokens = [(symbol, symbol + word_suffix) for symbol in symbols]
            if len(tokens) == len(character.encode()) and all(
                token in vocab for pair in tokens for token in pair
            ):
                char_code = int.from_bytes(character.encode())
                self._kinds[char_code] = kind
                self._byte_ids[char_code, -len(tokens) :] = [
                    [vocab[token] for token in pair] for pair in tokens
                ]

    def encode(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return the packed token ids of each word, or null for unsupported words."""
        word_offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset :][
            : len(words) + 1
        ]
        data = np.frombuffer(words.buffers()[2], np.uint8)[
            word_offsets[0] : word_offsets[-1]
        ].astype(np.uint16)
        word_offsets = word_offsets - word_offsets[0]
        is_lead = data >= 0xC0
        is_continuation = data & 0xC0 == 0x80
        char_codes = np.where(
            is_lead,
            data << 8 | np.roll(data, -1),
            is_continuation * (np.roll(data, 1) << 8) | data,
        )
        kinds = self._kinds.take(char_codes)

        is_supported = np.diff(word_offsets) <= _MAX_WORD_BYTES
        is_supported[
            np.searchsorted(word_offsets, np.flatnonzero(kinds == _OTHER), "right") - 1
        ] = False
        is_boundary = np.append(
            (kinds != np.roll(kinds, 1)) | ((kinds == _DIGIT) & ~is_continuation), True
        )
        is_boundary[word_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = (
            np.diff(boundaries)
            * np.repeat(is_supported, np.diff(word_offsets))[boundaries[:-1]]
        )

        byte_ids = self._byte_ids.take(
            char_codes * np.int32(4) + ~is_lead * np.int32(2) + is_boundary[1:]
        )
        tokens = self._merge(byte_ids, boundaries[:-1], lengths.astype(np.uint8))
        positions = np.flatnonzero(tokens >= 0)
        id_offsets = (
            np.searchsorted(positions, word_offsets) * ID_TYPE.itemsize
        ).astype(np.int32)
        buffers = (
            np.packbits(is_supported, bitorder="little"),
            id_offsets,
            tokens.take(positions).astype(ID_TYPE),
        )
        return pa.Array.from_buffers(
            pa.binary(), len(words), list(map(pa.py_buffer, buffers))
        )

    def _merge(
        self, byte_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges, returning each pre-token's ids at its leading byte positions and -1 elsewhere.

        Pre-tokens with the same token count form the rows of one matrix. Each row applies its lowest-rank
        merge, the leftmost on a tie, and moves on to the matrix that is one token narrower.
        """
        result = np.full(len(byte_ids), -1, np.int32)
        max_length = int(lengths.max(initial=0))
        offsets = starts[:0]
        tokens = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            columns = np.arange(width)
            new_offsets = starts[lengths == width]
            new_tokens = byte_ids.take(new_offsets[:, None] + columns)
            new_ranks = np.full(new_tokens.shape, self._no_merge, np.int32)
            new_ranks[:, :-1] = self._rank(new_tokens[:, :-1], new_tokens[:, 1:])
            offsets, tokens, ranks = map(
                np.concatenate,
                ((offsets, new_offsets), (tokens, new_tokens), (ranks, new_ranks)),
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks.take(np.arange(len(merge_pos)) * width + merge_pos)
            can_merge = min_ranks != self._no_merge
            result[offsets[~can_merge, None] + columns] = tokens[~can_merge]

            keep_mask = (columns != merge_pos[:, None]) & can_merge[:, None]
            offsets = offsets[can_merge]
            merge_pos = merge_pos[can_merge]
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]
            merged_idx = np.arange(len(merge_pos)) * (width - 1) + merge_pos
            tokens[merged_idx] = self._merged.take(min_ranks[can_merge])
            stale_idx = np.concatenate(
                [merged_idx[merge_pos > 0] - 1, merged_idx[merge_pos < width - 2]]
            )
            ranks[stale_idx] = self._rank(
                tokens.take(stale_idx), tokens.take(stale_idx + 1)
            )
            tokens = tokens.reshape(len(merge_pos), width - 1)
            ranks = ranks.reshape(len(merge_pos), width - 1)
        return result

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair. Pairs repeat often, so only distinct pairs are looked up."""
        pairs = pa.array(
            (left.astype(np.int64) << 32 | right).ravel()
        ).dictionary_encode()
        distinct_pairs = pairs.dictionary.to_numpy()
        positions = np.searchsorted(self._pairs, distinct_pairs)
        ranks = np.where(
            self._pairs.take(positions) == distinct_pairs,
            self._ranks.take(positions),
            self._no_merge,
        )
        return ranks.take(pairs.indices.to_numpy()).reshape(left.shape)


def _classify_character(tokenizer: Tokenizer, character: str) -> tuple[int, str]:
    """Return a character's kind and the byte-level symbols of its normalised form."""

    def pre_tokenize(text: str) -> list[str]:
        return [
            token
            for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(text)
            )
        ]

    if (
        unicodedata.category(character).startswith(("M", "Cn"))
        or len(pre_tokens := pre_tokenize(character)) != 1
    ):
        return _OTHER, ""
    if len(pre_tokenize("a" + character)) == 1:
        return _LETTER, pre_tokens[0]
    return _SIGN if len(pre_tokenize("!" + character)) == 1 else _DIGIT, pre_tokens[0]
