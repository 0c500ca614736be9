"""Dense vector validation and similarity measures, for individual pairs and for matrix tiles."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    arrow_udf,
    coalesce,
    exists,
    lit,
    size,
    zip_with,
)

from nearkin.functions.arrays import get_list_offsets, to_list_array, to_matrix
from nearkin.functions.cones import TOLERANCE
from nearkin.functions.numeric import EPSILON

# Upper bound on the per-dimension float32 error in the dot product of two unit vectors.
SINGLE_PRECISION_ERROR = 2**-22


def is_valid_vector(vec: Column, dimension: int | Column) -> Column:
    """Check that the vector has exactly ``dimension`` elements, all finite. Never returns null."""
    # NaN sorts above every other value, and array_contains returns null for an array with a null and no match.
    all_finite = (array_max(vec) < math.inf) & ~array_contains(vec, -math.inf)
    return coalesce((size(vec) == dimension) & all_finite, lit(False))


def is_nonzero(vec: Column) -> Column:
    """Check that the vector has at least one nonzero element."""
    return exists(vec, lambda value: value != 0)


def as_doubles(matrix: np.ndarray) -> np.ndarray:
    return np.asarray(matrix, dtype=np.float64)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows; zero rows stay zero. Dividing by the maximum absolute value first avoids overflow."""
    matrix = as_doubles(matrix)
    scaled = np.abs(matrix)
    max_abs = scaled.max(axis=1, keepdims=True)
    np.divide(matrix, np.where(max_abs == 0, 1, max_abs), out=scaled)
    scaled /= np.sqrt(np.maximum(np.einsum("ij,ij->i", scaled, scaled), 1))[:, None]
    return scaled


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two equal-length vectors, or null if either is null."""
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def vector_sum(vectors: Column) -> Column:
    """Return the element-wise sum of a non-empty array of valid vectors."""

    @arrow_udf("array<double>")
    def sum_vectors(groups: pa.Array) -> pa.Array:
        return to_list_array(
            np.add.reduceat(
                as_doubles(to_matrix(groups.flatten())), get_list_offsets(groups)[:-1]
            )
        )

    return sum_vectors(vectors)


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two valid vectors, or 0 if either is all zeros."""

    @arrow_udf("double")
    def row_cosines(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum(
                "ij,ij->i",
                unit_rows(to_matrix(left_batch)),
                unit_rows(to_matrix(right_batch)),
            )
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    return row_cosines.asNondeterministic()(left, right)


Prefilter = Callable[
    [np.ndarray, np.ndarray, float], tuple[np.ndarray, np.ndarray, float]
]


@dataclass(frozen=True)
class VectorMeasure:
    """A vector similarity measure, where higher means more similar. Callers may define their own.

    ``score`` maps an m-row and an n-row matrix to their m-by-n similarity matrix.
    ``prepare`` is applied once to each side of a tile before scoring. The optional ``screen`` prefilter speeds up
    threshold joins: it maps both prepared sides and the threshold to two float32 matrices
    and a lower bound on the row dot product of any pair that could meet the threshold.
    The optional ``cone`` prunes candidates further: it maps the norms of prepared rows and the threshold
    to each row's minimum cosine with a match and the maximum norm difference between matching rows.
    """

    score: Callable[[np.ndarray, np.ndarray], np.ndarray]
    prepare: Callable[[np.ndarray], np.ndarray] = as_doubles
    screen: Prefilter | None = None
    cone: Callable[[np.ndarray, float], tuple[np.ndarray, float]] | None = None


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left @ right.T


def _euclidean_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left_squared_norms = np.einsum("ij,ij->i", left, left)[:, None]
    squared_distances = (-2 * left) @ right.T
    squared_distances += left_squared_norms
    squared_distances += np.einsum("ij,ij->i", right, right)
    # The expansion above suffers catastrophic cancellation for near-duplicates, so subtract those directly.
    is_imprecise = squared_distances <= 1e-4 * left_squared_norms
    for row in np.flatnonzero(is_imprecise.any(axis=1)):
        difference = right[is_imprecise[row]] - left[row]
        squared_distances[row, is_imprecise[row]] = np.einsum(
            "ij,ij->i", difference, difference
        )
    distances = np.sqrt(squared_distances, out=squared_distances)
    distances += 1
    return np.reciprocal(distances, out=distances)


def _prefilter_cosine(left: np.ndarray, right: np.ndarray, threshold: float):
    return (
        left.astype(np.float32),
        right.astype(np.float32),
        threshold - left.shape[1] * SINGLE_PRECISION_ERROR,
    )


def _prefilter_euclidean(left: np.ndarray, right: np.ndarray, threshold: float):
    """Express the negated squared distance as a dot product, scaled to avoid overflow.

    Distances are slightly underestimated so that rounding cannot drop a match.
    """
    scale = float(max(np.abs(left).max(), np.abs(right).max(), 1))
    left, right = left / scale, right / scale
    shrink_factor = 1 - (left.shape[1] + 2) * SINGLE_PRECISION_ERROR
    augmented_left = np.column_stack(
        [
            2 * left,
            -shrink_factor * np.einsum("ij,ij->i", left, left),
            np.ones(len(left)),
        ]
    )
    augmented_right = np.column_stack(
        [
            right,
            np.ones(len(right)),
            -shrink_factor * np.einsum("ij,ij->i", right, right),
        ]
    )
    radius = (
        (1 / (threshold - EPSILON) - 1) / scale if threshold > EPSILON else math.inf
    )
    return (
        augmented_left.astype(np.float32),
        augmented_right.astype(np.float32),
        -(radius**2) - EPSILON**2,
    )


def _cosine_cone(lengths: np.ndarray, threshold: float) -> tuple[np.ndarray, float]:
    return np.full(len(lengths), max(threshold - EPSILON, -1)), math.inf


def _euclidean_cone(lengths: np.ndarray, threshold: float) -> tuple[np.ndarray, float]:
    """Return the cone tangent to each row's search ball. If the ball contains the origin, any direction can match."""
    radius = (
        max(1 / (threshold - EPSILON) - 1, EPSILON) * (1 + TOLERANCE)
        if threshold > EPSILON
        else math.inf
    )
    min_cosines = np.full(len(lengths), -1.0)
    excludes_origin = lengths > radius
    min_cosines[excludes_origin] = np.sqrt(1 - (radius / lengths[excludes_origin]) ** 2)
    return min_cosines, radius


COSINE = VectorMeasure(_dot_products, unit_rows, _prefilter_cosine, _cosine_cone)
DOT_PRODUCT = VectorMeasure(_dot_products)

# 1 / (1 + Euclidean distance).
EUCLIDEAN_SIMILARITY = VectorMeasure(
    _euclidean_similarity, screen=_prefilter_euclidean, cone=_euclidean_cone
)
