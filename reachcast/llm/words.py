"""Vectorized tokenization, n-grams and 64-bit hashing over Arrow batches.

Texts remain UTF-8 bytes and words are stored as offsets, which avoids a Python object per word.
Variable-length runs, such as the words of each text, share one flat array indexed by ``bounds``:
run ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19

_ROW_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_TERM_BYTES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice a batch at text boundaries into chunks of about ``chunk_bytes`` to limit memory use."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64)
        // chunk_bytes
    )
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(bounds))


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive runs to bounds."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the run index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def run_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return sums


def run_counts(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the flags set in each run."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def equal_run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [
            [0],
            np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1,
            [len(sorted_values)],
        ]
    )


def deduplicate_within_runs(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each run, returning the values and their new bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[bounds] = True
    unique_indices = np.flatnonzero(is_new[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, bounds)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert runs to an Arrow list array."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric Arrow list array into values and bounds."""
    return pc.list_flatten(lists).to_numpy(), counts_to_bounds(
        pc.list_value_length(lists).to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash pairs of integers. At least one value in each pair must already be a hash."""
    return mix64(
        first.astype(np.uint64, copy=False) * _HASH_MULTIPLIER
        + second.astype(np.uint64, copy=False)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges of any length in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    head = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(head + lengths.astype(np.uint64) * _HASH_MULTIPLIER)

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_blocks)
    block_ids = concat_ranges(1, n_tail_blocks)
    offsets = starts[span_ids] + 8 * block_ids
    tail_hashes = combine_hashes(
        block_ids,
        mix64(
            blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(ends[span_ids] - offsets, 8)]
        ),
    )
    hashes[long_spans] += run_sums(
        tail_hashes, counts_to_bounds(n_tail_blocks), np.uint64
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, offsets: range | tuple[int, ...]) -> np.ndarray:
    """Hash the n-gram at the given offsets from each word, ignoring text boundaries."""
    padded = np.concatenate([hashes, np.zeros(offsets[-1], np.uint64)])
    combined = np.full(len(hashes), offsets[-1], np.uint64)
    for offset in offsets:
        combined *= _HASH_MULTIPLIER
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)


def hash_shingles(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's ``width``-word shingle hashes, including duplicates, and their bounds.

    A run shorter than ``width`` produces a single shingle, and an empty run produces none.
    """
    n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
    bounds = counts_to_bounds(n_shingles)
    values = hash_ngrams(hashes, range(width))[concat_ranges(starts, n_shingles)]
    short_runs = np.flatnonzero((counts > 0) & (counts < width))
    positional_hashes = combine_hashes(
        concat_ranges(1, counts[short_runs]),
        hashes[concat_ranges(starts[short_runs], counts[short_runs])],
    )
    values[bounds[short_runs]] = run_sums(
        positional_hashes, counts_to_bounds(counts[short_runs]), np.uint64
    )
    return values.view(np.int64), bounds


def fingerprint_runs(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an order-independent 128-bit digest of each run of hashes, as two 64-bit halves."""
    return run_sums(values.view(np.int64), bounds), run_sums(
        mix64(values).view(np.int64), bounds
    )


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words.

    ``data`` holds the newline-terminated texts, delimited by ``text_bounds``.
    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` groups the words by text.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    is_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace."""
        data, text_bounds = _concat_texts(texts)
        return cls._marked(
            data, text_bounds, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )

    @classmethod
    def lowered(cls, texts: pa.Array) -> Words:
        """Lowercase ASCII letters, then tokenize with :meth:`split`."""
        return cls.split(pc.ascii_lower(texts))

    @classmethod
    def terms(cls, texts: pa.Array) -> Words:
        """Lowercase and tokenize on whitespace and punctuation, for search and classification."""
        data, text_bounds = _concat_texts(pc.utf8_lower(texts))
        is_word = np.frombuffer(bytearray(data).translate(_TERM_BYTES), bool)
        # Split on UTF-8 Latin-1 symbols (C2 xx), general (E2 80 xx) and CJK (E3 80 xx) punctuation.
        symbols = np.flatnonzero(data == 0xC2)
        punctuation = np.flatnonzero((data | 1) == 0xE3)
        punctuation = punctuation[data[punctuation + 1] == 0x80]
        is_word[
            np.concatenate(
                [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
            )
        ] = False
        return cls._marked(data, text_bounds, is_word)

    @classmethod
    def _marked(
        cls, data: np.ndarray, text_bounds: np.ndarray, is_word: np.ndarray
    ) -> Words:
        edges = np.flatnonzero(np.diff(is_word, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data,
            text_bounds,
            is_word,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self, indices: np.ndarray | None = None) -> pa.StringArray:
        """Return the words as Arrow strings, optionally only those at ``indices``."""
        if indices is None:
            lengths = self.ends - self.starts
            byte_selector = self.is_word
        else:
            lengths = self.ends[indices] - self.starts[indices]
            byte_selector = concat_ranges(self.starts[indices], lengths)
        buffers = map(
            pa.py_buffer,
            (counts_to_bounds(lengths).astype(np.int32), self.data[byte_selector]),
        )
        return pa.StringArray.from_buffers(len(lengths), *buffers)

    def line_bounds(self) -> np.ndarray:
        """Return the bounds of each line in ``data``, including its trailing newline."""
        return np.concatenate([[0], np.flatnonzero(self.data == 0x0A) + 1])

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and their bounds."""
        return deduplicate_within_runs(
            *hash_shingles(self.hashes(), self.bounds[:-1], self.counts, width)
        )


def _concat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    text_bounds = counts_to_bounds(pc.binary_length(terminated).to_numpy())
    return (
        np.frombuffer(terminated.buffers()[2], np.uint8, text_bounds[-1]),
        text_bounds,
    )
