"""Array kernels for batches of texts: size-bounded slicing, byte ranges, word tokenization and hashing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearkin.functions.arrays import lengths_to_offsets, expand_ranges

# Target bytes of text per slice, chosen so that a slice's intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

# Lookup tables for bytes.translate that mark which bytes belong to words.
NON_SPACE = bytes(not (byte == 0x20 or 0x09 <= byte <= 0x0D) for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# 2^64 divided by the golden ratio, an odd number with well-distributed bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def frees_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Release unused Arrow memory when a task ends. Python workers are reused and would otherwise hold it while idle."""

    @wraps(task)
    def wrapper(*args):
        yield from task(*args)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` in each segment delimited by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def slice_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return row ranges whose ``sizes`` sum to about ``target_size``. An oversized row ends its range."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch of non-null texts into slices of about ``target_bytes`` bytes."""
    return (
        slice(*row_range)
        for row_range in slice_bounds(pc.binary_length(texts).to_numpy(), target_bytes)
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the texts' concatenated bytes and their offsets into it. The texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy the given byte ranges, which may overlap, into an Arrow binary array."""
    view = memoryview(data)
    return pa.array(
        [
            view[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
        pa.binary(),
    )


def lists_from_offsets(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit words in which every input bit affects all output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def eight_byte_words(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the 64-bit word starting at each byte offset, zero-padded past the end of ``data``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    words = eight_byte_words(data)
    hashes = mix64(
        (words[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        n_tail_words = (lengths[long_indices] - 1) >> 3
        tail_offsets = 8 * expand_ranges(np.ones_like(n_tail_words), n_tail_words)
        remaining_bytes = np.repeat(lengths[long_indices], n_tail_words) - tail_offsets
        tail_words = (
            words[np.repeat(starts[long_indices], n_tail_words) + tail_offsets]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[long_indices] += np.add.reduceat(
            mix64(tail_words + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_tail_words)[:-1],
        )
    return hashes


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words, with A-Z lower-cased.

    ``data`` holds each text followed by a space, at the byte offsets in ``text_bounds``. ``starts`` and ``ends``
    are the words' byte offsets in ``data``, and ``bounds`` delimits the word indices of each text.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_table: bytes) -> "Words":
        joined = b" ".join([*texts.to_pylist(), b""]).lower()
        is_word_byte = np.frombuffer(b"\0" + joined.translate(word_byte_table), bool)
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = word_boundaries[::2].copy()
        ends = word_boundaries[1::2].copy()
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        return cls(
            np.frombuffer(joined, np.uint8),
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends - self.starts)


def segment_distinct(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``values`` of each segment delimited by ``offsets``, and the new offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], lengths_to_offsets(is_first)[offsets]


def build_shingle_sets(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct ``shingle_size``-word shingles, and per-text offsets into them.

    A text with fewer than ``shingle_size`` words has one shingle, and a text with no words has none.
    """
    n_words = np.diff(offsets)
    padded_offsets = lengths_to_offsets(n_words + shingle_size - 1)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[expand_ranges(padded_offsets[:-1], n_words)] = word_hashes
    shingle_hashes = padded[:-shingle_size].copy()
    for shift in range(1, shingle_size):
        shingle_hashes *= GOLDEN_GAMMA
        shingle_hashes += padded[shift : shift - shingle_size]
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    return segment_distinct(
        mix64(shingle_hashes[expand_ranges(padded_offsets[:-1], n_shingles)]),
        lengths_to_offsets(n_shingles),
    )
