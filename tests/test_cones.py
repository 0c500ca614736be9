"""Test that cone pruning preserves all threshold join matches and avoids the slower fallback screening."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from nearkin.functions.arrays import to_list_array
from nearkin.functions.vectors import COSINE, VectorMeasure, unit_rows
from nearkin.operators.tiles import LEFT, RIGHT, Tile, min_passing_score

N_ROWS = 3100


def generate_pairs_with_cosines(
    cosines: float | np.ndarray, dimension: int = 100, drift: float = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate two matrices of unit vectors whose corresponding rows have the given cosine similarities."""
    rng = np.random.default_rng(0)
    base, noise = (
        unit_rows(rng.standard_normal((N_ROWS, dimension)) + drift) for _ in range(2)
    )
    orthogonal = unit_rows(noise - base * (base * noise).sum(axis=1, keepdims=True))
    return base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal


def assert_finds_all_matches(
    left: np.ndarray, right: np.ndarray, measure: VectorMeasure, threshold: float
) -> int:
    sides = np.repeat([LEFT, RIGHT], [len(left), len(right)])
    tile = Tile(
        pa.table(
            {
                "id": np.arange(len(sides)),
                "vec": to_list_array(np.vstack([left, right])),
                "_side": sides,
            }
        )
    )
    match_counts = np.zeros((len(left), len(right)), np.int8)
    for rows, columns, _ in tile.matches(measure, threshold):
        np.add.at(match_counts, (rows, columns), 1)
    expected = measure.score(
        measure.prepare(left), measure.prepare(right)
    ) >= min_passing_score(threshold)
    assert np.array_equal(match_counts, expected)
    return np.count_nonzero(match_counts)


def forbid_screening(measure: VectorMeasure) -> VectorMeasure:
    return replace(
        measure, screen=lambda *_: pytest.fail("The cones should have been enough.")
    )


@pytest.mark.parametrize(
    "dimension, threshold",
    [(100, 0.45), (100, 0.5), (100, 0.9), (64, 1), (20, 0.95), (400, 0.5)],
)
def test_cone_pruning_finds_pairs_at_cosine_threshold_without_fallback(
    dimension, threshold
):
    left, right = generate_pairs_with_cosines(threshold, dimension)
    left[:5], right[5:10], right[10:60] = 0, 0, -left[60:110]
    assert (
        assert_finds_all_matches(
            1e200 * left, 1e-200 * right, forbid_screening(COSINE), threshold
        )
        >= N_ROWS - 60
    )


@pytest.mark.parametrize(
    "dimension, drift, threshold",
    [(100, 0.6, 0.5), (100, 0, 0.3), (3, 0, 0.99), (100, 0, 1.5)],
)
def test_finds_all_cosine_matches_when_cone_pruning_is_ineffective(
    dimension, drift, threshold
):
    assert_finds_all_matches(
        *generate_pairs_with_cosines(min(threshold, 1), dimension, drift),
        COSINE,
        threshold
    )
