"""Vectorized tokenization of Arrow text batches into hashed words and word n-grams."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word separators. They must be ASCII so that texts can be split without decoding.
WHITE_SPACE = string.whitespace
NOT_ALPHANUMERIC = "".join(char for char in map(chr, range(128)) if not char.isalnum())

_CHUNK_BYTES = 1 << 19
_BYTES_PER_ROW = 64

# The odd multiplier and the finalizer of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


@dataclass(frozen=True)
class RaggedArray:
    """A variable-length list per text, where text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.bounds[text] : self.bounds[text + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The number of values per text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    for shift, factor in _MIX_STEPS:
        values = (values ^ (values >> shift)) * factor
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_arange(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``0, 1, ..., size - 1`` for each size."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices weighing at most ``limit``, not counting their last item."""
    chunk_ids = sizes_to_offsets(weights)[:-1] // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(weights)]))


def text_slices(texts: pa.Array, max_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, roughly ``max_bytes`` each, to bound memory usage."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slice_by_weight(sizes + _BYTES_PER_ROW, max_bytes)


def text_chunks(
    batches: Iterable[pa.Array], max_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split each batch into chunks using ``text_slices``, preserving order."""
    return (
        texts[chunk] for texts in batches for chunk in text_slices(texts, max_bytes)
    )


def hash_words(texts: pa.Array, separators: str) -> RaggedArray:
    """Return a 64-bit hash of every ASCII-lowercased word. Null texts have no words."""
    data, starts, ends, bounds = _find_words(texts, separators)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    n_blocks = (ends - starts + 7) >> 3
    block_idx = ragged_arange(n_blocks)
    offsets = np.repeat(starts, n_blocks) + 8 * block_idx
    bytes_left = (np.repeat(ends, n_blocks) - offsets).astype(np.uint64)
    blocks = uint64_view[offsets] << (64 - 8 * np.minimum(bytes_left, 8))
    hashes = np.add.reduceat(
        mix64(mix64(blocks) + bytes_left * GOLDEN_RATIO_64),
        np.flatnonzero(block_idx == 0),
    )
    return RaggedArray(hashes, bounds)


def split_words(texts: pa.Array, separators: str) -> tuple[pa.Array, RaggedArray]:
    """Tokenize texts into a dictionary of distinct words and each text's indices into it."""
    data, starts, ends, bounds = _find_words(texts, separators)
    word_bytes = data[_word_byte_table(separators)[data]]
    buffers = map(pa.py_buffer, (sizes_to_offsets(ends - starts), word_bytes))
    words = pa.LargeStringArray.from_buffers(len(starts), *buffers).dictionary_encode()
    return words.dictionary, RaggedArray(words.indices.to_numpy(), bounds)


def hash_ngrams(words: RaggedArray, length: int) -> RaggedArray:
    """Hash every n-gram of ``length`` words. A shorter, non-empty text yields a single n-gram."""
    sizes = words.sizes
    starts = sizes_to_offsets(sizes + length - 1)
    padded = np.zeros(starts[-1] + length - 1, np.uint64)
    padded[np.arange(len(words.values)) + (length - 1) * words.owners] = words.values
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(length):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset + len(hashes)]
    ngram_counts = np.maximum(sizes - length + 1, sizes > 0)
    valid_idx = np.repeat(starts[:-1], ngram_counts) + ragged_arange(ngram_counts)
    return RaggedArray(mix64(hashes[valid_idx]), sizes_to_offsets(ngram_counts))


def _word_byte_table(separators: str) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators.encode("ascii"))] = False
    return table


def _find_words(texts: pa.Array, separators: str) -> tuple[np.ndarray, ...]:
    """Return the lowercased bytes, word start and end offsets, and each text's first word index."""
    # Copy the array so that it starts at buffer offset 0, which a slice may not.
    lowercased = pc.ascii_lower(
        pa.concat_arrays([texts]).cast(pa.large_string()).fill_null("")
    )
    _, offset_buffer, data_buffer = lowercased.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(lowercased) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])

    in_word = _word_byte_table(separators)[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return data, starts, ends, np.searchsorted(starts, offsets)
