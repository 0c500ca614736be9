"""Bit signatures, stored as arrays of non-negative words with the most significant bit first."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bit_count,
    bit_get,
    cos,
    lit,
    lower,
    lpad,
    sequence,
    shiftright,
    transform,
)

from nearkin.functions.arrays import to_list_array, to_matrix
from nearkin.functions.vectors import VectorMeasure, unit_rows

WORD_BITS = 63


def random_hyperplanes(n_bits: int, dimension: int, seed: int) -> np.ndarray:
    """Generate one row of standard normal weights per signature bit."""
    return np.random.default_rng(seed).standard_normal((n_bits, dimension))


def random_permutations(n_permutations: int, n_bits: int, seed: int) -> np.ndarray:
    """Generate one random permutation per row; entry k is the target position of bit k."""
    return np.random.default_rng(seed).permuted(
        np.tile(np.arange(n_bits), (n_permutations, 1)), axis=1
    )


def splitmix64(states: np.ndarray, step: int) -> np.ndarray:
    """Return the output at ``step`` of the SplitMix64 generators seeded with ``states``."""
    mixed = states + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def _place_values(word_bits: int) -> np.ndarray:
    if not 1 <= word_bits <= WORD_BITS:
        raise ValueError(f"A word holds 1 to {WORD_BITS} bits, not {word_bits}.")
    return 1 << np.arange(word_bits - 1, -1, -1, dtype=np.int64)


def _pack_bits(bits: np.ndarray, place_values: np.ndarray) -> pa.Array:
    word_bits = len(place_values)
    padded = np.pad(bits, [(0, 0), (0, -bits.shape[1] % word_bits)])
    return to_list_array(padded.reshape(len(bits), -1, word_bits) @ place_values)


def sign_bits(values: Column | str, word_bits: int = WORD_BITS) -> Column:
    """Build a signature where bit k is set if ``values[k]`` is positive. The last word is zero-padded."""
    place_values = _place_values(word_bits)

    @arrow_udf("array<bigint>")
    def pack_signs(rows: pa.Array) -> pa.Array:
        return _pack_bits(to_matrix(rows) > 0, place_values)

    return pack_signs(values)


def hyperplane_signature(
    vec: Column | str, planes: np.ndarray, word_bits: int = WORD_BITS
) -> Column:
    """Build a signature where bit k is set if the vector's dot product with plane k is positive."""
    place_values = _place_values(word_bits)

    @arrow_udf("array<bigint>")
    def project_signs(vectors: pa.Array) -> pa.Array:
        return _pack_bits(unit_rows(to_matrix(vectors)) @ planes.T > 0, place_values)

    return project_signs(vec)


def permute_word(word: Column | str, permutations: np.ndarray) -> Column:
    """Apply each permutation to a single-word signature, returning an array in permutation order."""
    place_values = _place_values(permutations.shape[1])
    permuted_place_values = place_values[permutations].T

    @arrow_udf("array<bigint>")
    def permute(words: pa.Array) -> pa.Array:
        return to_list_array(
            ((words.to_numpy()[:, None] & place_values) != 0) @ permuted_place_values
        )

    return permute(word)


def permute_to_bytes(signature: Column | str, permutations: np.ndarray) -> Column:
    """Apply each permutation to a signature of any length, returning binary keys that sort in bit order."""
    inverse_permutations = np.argsort(permutations)
    place_values = _place_values(WORD_BITS)

    @arrow_udf("array<binary>")
    def permute(signatures: pa.Array) -> pa.Array:
        bits = (to_matrix(signatures)[:, :, None] & place_values != 0).reshape(
            len(signatures), -1
        )
        keys = np.stack(
            [np.packbits(bits[:, order], axis=1) for order in inverse_permutations],
            axis=1,
        )
        values = pa.Array.from_buffers(
            pa.binary(keys.shape[2]),
            len(keys) * len(inverse_permutations),
            [None, pa.py_buffer(keys.tobytes())],
        )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1, dtype=np.int32) * len(inverse_permutations),
            values.cast(pa.binary()),
        )

    return permute(signature)


def expand_block_permutations(permutations: np.ndarray, n_bits: int) -> np.ndarray:
    """Expand permutations of equal-sized blocks into permutations of ``n_bits`` individual bits."""
    block_size, remainder = divmod(n_bits, permutations.shape[1])
    if remainder:
        raise ValueError(
            f"{n_bits} bits cannot be cut into {permutations.shape[1]} equal runs."
        )
    return (permutations[:, :, None] * block_size + np.arange(block_size)).reshape(
        len(permutations), n_bits
    )


def set_bit_positions(word: Column, word_bits: int) -> Column:
    """Return the positions of the set bits in a word, in ascending order."""
    positions = sequence(lit(0), lit(word_bits - 1))
    return F.filter(
        positions, lambda position: bit_get(word, word_bits - 1 - position) == 1
    )


def to_hex(signature: Column | str, word_bits: int) -> Column:
    """Format a signature as lowercase hex. ``word_bits`` must be a multiple of four."""
    return lower(
        array_join(
            transform(signature, lambda word: lpad(F.hex(word), word_bits // 4, "0")),
            "",
        )
    )


def hamming_distance(
    left: Column, right: Column, n_bits: int, word_bits: int = WORD_BITS
) -> Column:
    """Compute the Hamming distance over the first ``n_bits`` bits of two signatures."""
    distance = lit(0)
    for word_idx in range(math.ceil(n_bits / word_bits)):
        unused_bits = max((word_idx + 1) * word_bits - n_bits, 0)
        distance += bit_count(
            shiftright(left[word_idx].bitwiseXOR(right[word_idx]), unused_bits)
        )
    return distance


def estimate_cosine(distance: Column, n_bits: int) -> Column:
    """Estimate cosine similarity from the Hamming distance between hyperplane signatures."""
    return cos(math.pi * distance / n_bits)


def max_hamming_distance(min_cosine: float, n_bits: int) -> int:
    """Return the largest Hamming distance whose estimated cosine is at least ``min_cosine``."""
    return math.floor(round(math.acos(min_cosine) / math.pi * n_bits, 9))


def _negated_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = np.zeros((len(left), len(right)), dtype=np.uint16)
    # Process rows in chunks to keep intermediate results in the CPU cache.
    chunk_size = max(2**16 // len(right), 1)
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        for word_idx in range(left.shape[1]):
            distances[chunk] += np.bitwise_count(
                left[chunk, word_idx, None] ^ right[:, word_idx]
            )
    return np.negative(distances, dtype=np.float64)


def _to_column_major(signatures: np.ndarray) -> np.ndarray:
    return np.asfortranarray(signatures, dtype=np.uint64)


# Hamming distance between signatures, negated so that higher means more similar.
NEGATED_HAMMING = VectorMeasure(_negated_distances, _to_column_major)
