"""A BPE tokenizer from UTF-8 bytes to packed token ids, with merging of separately encoded chunks."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import accumulate
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfcheck.llm.merges import ID_TYPE, WordMerger

_TOKEN_ID_BYTES = ID_TYPE.itemsize

# Approximate size of an encoding batch. Larger batches deduplicate more words but use more memory.
_BLOCK_BYTES = 2 << 20

_MAX_REMEMBERED_WORDS = 100_000
_MAX_CACHED_WORD_BYTES = 32
_INITIAL_WINDOW_RADIUS = 8


class BpeCodec:
    """Wrapper for a `tokenizers` BPE definition, loaded lazily so that it is cheap to serialise to tasks.

    Tokens must not span the space before a word, and the tokenizer must not add a start-of-text
    marker. This holds for byte-level BPE and for BPE with end-of-word suffixes.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        steps_json = json.dumps([spec["normalizer"], spec["pre_tokenizer"]])
        alters_boundaries = any(
            marker in steps_json
            for marker in (
                '"add_prefix_space": true',
                '"Metaspace"',
                '"Prepend"',
                '"Strip"',
            )
        )
        if (
            spec["model"]["type"] != "BPE"
            or spec["model"].get("dropout")
            or not spec["pre_tokenizer"]
            or alters_boundaries
        ):
            raise ValueError(
                "chunks can only be reused with a BPE that splits at words and marks no start of text"
            )
        self._json = tokenizer_json
        self.n_ids = (
            max(
                [
                    *spec["model"]["vocab"].values(),
                    *(token["id"] for token in spec["added_tokens"]),
                ]
            )
            + 1
        )
        self._short_type = np.min_scalar_type(self.n_ids - 1)

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: bytes) -> bytes:
        """Encode one text as packed token ids."""
        ids = self._library.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids
        return pack(f"<{len(ids)}I", *ids)

    def encode_many(self, texts: Iterable[bytes]) -> list[bytes]:
        """Encode each text. For end-of-word BPE, merges are vectorised over the distinct words of each batch."""
        if self._merger is None:
            return list(map(self.encode, texts))
        return [
            ids
            for batch in batch_by_bytes(texts, len)
            for ids in self._encode_by_word(batch)
        ]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of valid token ids to texts, including special tokens."""
        if self._library.decoder is None:
            return pc.binary_join(
                pa.ListArray.from_arrays(
                    id_lists.offsets, self._tokens.take(id_lists.values)
                ),
                " ",
            )
        return pa.array(
            (
                self._library.decode(ids.as_py(), skip_special_tokens=False)
                for ids in id_lists
            ),
            pa.string(),
        )

    def shrink(self, ids: bytes) -> bytes:
        """Downcast packed ids to the smallest integer type that fits the vocabulary. `widen` is the inverse."""
        return np.frombuffer(ids, ID_TYPE).astype(self._short_type).tobytes()

    def widen(self, ids: bytes) -> bytes:
        return np.frombuffer(ids, self._short_type).astype(ID_TYPE).tobytes()

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(map(self._library.id_to_token, range(self.n_ids)), pa.string())

    @cached_property
    def _merger(self) -> WordMerger | None:
        spec = json.loads(self._json)
        spans_words = any(
            len(token["content"].split()) != 1 for token in spec["added_tokens"]
        )
        return (
            WordMerger(spec, self._library)
            if WordMerger.supports(spec) and not spans_words
            else None
        )

    @cached_property
    def _encode_word(self) -> Callable[[bytes], bytes]:
        cached_encode = lru_cache(_MAX_REMEMBERED_WORDS)(self.encode)
        return lambda word: (
            cached_encode(word)
            if len(word) <= _MAX_CACHED_WORD_BYTES
            else self.encode(word)
        )

    def _encode_by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.values.dictionary_encode()
        ids = self._merger.encode(words.dictionary)
        fallback_words = (
            words.dictionary.filter(ids.is_null()).view(pa.binary()).to_pylist()
        )
        ids = pc.replace_with_mask(
            ids,
            ids.is_null(),
            pa.array(map(self._encode_word, fallback_words), pa.binary()),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
        ).to_pylist()


def batch_by_bytes(items: Iterable, size_fn: Callable[..., int]) -> Iterator[list]:
    """Group consecutive items into encoding batches. The item that reaches the target size closes its batch."""
    batch, remaining_bytes = [], _BLOCK_BYTES
    for item in items:
        batch.append(item)
        if (remaining_bytes := remaining_bytes - size_fn(item)) <= 0:
            yield batch
            batch, remaining_bytes = [], _BLOCK_BYTES
    if batch:
        yield batch


def initial_boundary_windows(chunks: Sequence[bytes]) -> Iterator[bytes]:
    """Yield the spans `merge_chunk_encodings` is likely to request, so they can be batch-encoded in advance."""
    text = b"".join(chunks)
    for boundary in accumulate(map(len, chunks[:-1])):
        start, end = _find_boundary_window(text, boundary, _INITIAL_WINDOW_RADIUS)
        yield from (text[start:end], text[start:boundary], text[boundary:end])


def merge_chunk_encodings(
    chunks: Sequence[bytes],
    chunk_ids: Sequence[bytes],
    encode: Callable[[bytes], bytes],
) -> bytes:
    """Merge per-chunk encodings into the packed token ids of the full text.

    A chunk boundary can change the tokens on both sides of it, so they are replaced by re-encoding
    a space-delimited window around it. The window radius doubles until both ends match the existing
    encoding exactly, in both the token boundary and the outermost token. Every pair of adjacent
    tokens then comes from a contiguous encoding, which for BPE guarantees a correct result.
    """
    text = b"".join(chunks)
    offsets = [0, *accumulate(map(len, chunks))]
    ids = bytearray(chunk_ids[0])
    n_merged = 1
    radius = _INITIAL_WINDOW_RADIUS
    while n_merged < len(chunks):
        boundary = offsets[n_merged]
        start, end = _find_boundary_window(text, boundary, radius)
        last_chunk = bisect_left(offsets, end) - 1

        window_ids = encode(text[start:end])
        left_ids = encode(text[start:boundary])
        right_ids = encode(text[offsets[last_chunk] : end])
        start_matches = start == 0 or (
            left_ids
            and ids.endswith(left_ids)
            and window_ids[:_TOKEN_ID_BYTES] == left_ids[:_TOKEN_ID_BYTES]
        )
        end_matches = end == len(text) or (
            right_ids
            and chunk_ids[last_chunk].startswith(right_ids)
            and window_ids[-_TOKEN_ID_BYTES:] == right_ids[-_TOKEN_ID_BYTES:]
        )
        if start_matches and end_matches:
            ids[len(ids) - len(left_ids) :] = (
                window_ids + chunk_ids[last_chunk][len(right_ids) :]
            )
            n_merged = last_chunk + 1
            radius = _INITIAL_WINDOW_RADIUS
        else:
            radius *= 2
    return bytes(ids)


def _find_boundary_window(text: bytes, boundary: int, radius: int) -> tuple[int, int]:
    """Return the offsets `radius` bytes either side of `boundary`, extended to a space or the edge of the text."""
    end = text.find(b" ", boundary + radius)
    return max(text.rfind(b" ", 0, max(boundary - radius, 0)), 0), (
        end if end >= 0 else len(text)
    )
