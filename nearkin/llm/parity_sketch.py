"""Parity sketches of sets of 64-bit hashes.

Each element flips the bit indexed by its hash. Elements common to both sets cancel out, so the Hamming
distance of two sketches never exceeds the size of the sets' symmetric difference. The sketch has two forms:

- Full width: 2^64 bits partitioned into blocks. A block's signature is the XOR of the positions of its
  set bits, which avoids chance collisions between unrelated sets regardless of corpus size.
- Folded: reduced to a few bits per element by XOR-ing neighbouring bits, which can only lower the distance.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from nearkin.functions.arrays import lengths_to_offsets, expand_ranges
from nearkin.llm.texts import mix64

# Band b covers pairs whose larger set has 2^b to 2^(b+1) - 1 elements. Block keys store the band in their low bits.
N_BANDS = 32

# Emit one spare block per this many blocks, in addition to those required by the pigeonhole principle.
BLOCKS_PER_SPARE = 12

FOLDED_BITS_PER_MEMBER = 8


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold stored as an exact fraction, with the bounds derived from it."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0.1 <= similarity <= 1:
            raise ValueError("The similarity threshold must lie between 0.1 and 1.")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def is_met(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sets, given as arrays of distinct values, meet the threshold."""
        n_common = len(np.intersect1d(left, right, assume_unique=True))
        return (
            n_common * self.denominator
            >= (len(left) + len(right) - n_common) * self.numerator
        )

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self.denominator // self.numerator

    def difference_from_any(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum symmetric difference between a set of ``size`` elements and any similar set."""
        return size * (self.denominator - self.numerator) // self.numerator

    def difference_between(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between similar sets of the given sizes."""
        return (
            (size + other_sizes)
            * (self.denominator - self.numerator)
            // (self.denominator + self.numerator)
        )

    def block_bits(self) -> np.ndarray:
        """Return log2 of each band's block count. The count is at least twice the number of blocks that can differ."""
        return np.array(
            [
                max(2 * self.difference_from_any(2 << band) - 1, 0).bit_length()
                for band in range(N_BANDS)
            ]
        )

    def spare_blocks(self) -> np.ndarray:
        """Return, for each band, how many of its keys from ``compute_block_keys`` a set may discard."""
        return (1 << self.block_bits()) // BLOCKS_PER_SPARE


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1] - 1


def compute_block_keys(
    hashes: np.ndarray, offsets: np.ndarray, threshold: Threshold
) -> tuple[np.ndarray, np.ndarray]:
    """Return the join keys of the sorted sets delimited by ``offsets``, and each set's offsets into those keys.

    Two similar sets differ in at most d blocks. Each emits its d + 1 + spare most populated blocks, so in
    the band of the larger set they have more than ``spare_blocks`` keys in common.
    """
    sizes = np.diff(offsets)
    n_bands = np.where(
        sizes > 0,
        _size_band(threshold.largest_partner(sizes)) - _size_band(sizes) + 1,
        0,
    )
    set_indices = np.repeat(np.arange(len(sizes)), n_bands)
    bands = expand_ranges(_size_band(sizes), n_bands)
    n_elements = sizes[set_indices]
    block_bits = threshold.block_bits()[bands]
    sketch_offsets = lengths_to_offsets(1 << block_bits)

    positions = hashes[expand_ranges(offsets[set_indices], n_elements)]
    block_in_sketch = (positions >> np.uint64(1)).view(np.int64) >> np.repeat(
        63 - block_bits, n_elements
    )
    occupancy = np.bincount(
        block_in_sketch + np.repeat(sketch_offsets[:-1], n_elements),
        minlength=sketch_offsets[-1],
    )

    sort_keys = (
        np.repeat(np.arange(len(set_indices)) << 40, 1 << block_bits)
        | np.maximum(255 - occupancy, 0) << 32
        | np.arange(len(occupancy))
    )
    sort_keys.sort()
    n_keys = (
        threshold.difference_from_any(n_elements) + 1 + threshold.spare_blocks()[bands]
    )
    selected_blocks = sort_keys[expand_ranges(sketch_offsets[:-1], n_keys)] & 0xFFFFFFFF

    prefix_xor = np.concatenate(
        [np.zeros(1, np.uint64), np.bitwise_xor.accumulate(positions)]
    )
    block_offsets = lengths_to_offsets(occupancy)
    parity = (
        prefix_xor[block_offsets[selected_blocks]]
        ^ prefix_xor[block_offsets[selected_blocks + 1]]
    )
    local_indices = (selected_blocks - np.repeat(sketch_offsets[:-1], n_keys)).view(
        np.uint64
    )
    keys = mix64(parity + local_indices).view(np.int64) & -N_BANDS | np.repeat(
        bands, n_keys
    )
    return keys, lengths_to_offsets(n_keys)[lengths_to_offsets(n_bands)]


def build_folded_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of 64-bit words for each set delimited by ``offsets``, sized for the largest set."""
    sizes = np.diff(offsets)
    index_bits = max(int(FOLDED_BITS_PER_MEMBER * sizes.max() - 1).bit_length(), 6)
    positions = hashes >> np.uint64(64 - index_bits)
    word_indices = np.repeat(np.arange(len(sizes)) << index_bits - 6, sizes) + (
        positions >> np.uint64(6)
    ).view(np.int64)
    sketches = np.zeros(len(sizes) << index_bits - 6, np.uint64)
    np.bitwise_xor.at(
        sketches, word_indices, np.uint64(1) << (positions & np.uint64(63))
    )
    return sketches.reshape(len(sizes), -1)


def hamming_distances(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    return np.bitwise_count(other_sketches ^ sketch).sum(axis=1, dtype=np.int64)
