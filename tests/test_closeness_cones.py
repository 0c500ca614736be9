"""Test cone-based candidate pruning with Euclidean similarity."""

import numpy as np
import pytest

from nearkin.functions.vectors import EUCLIDEAN_SIMILARITY
from tests.test_cones import (
    N_ROWS,
    assert_finds_all_matches,
    generate_pairs_with_cosines,
    forbid_screening,
)

RADIUS = 1 / 0.7 - 1


def generate_pairs_at_radius() -> tuple[np.ndarray, np.ndarray]:
    """Generate vector pairs with the maximum angle or maximum norm difference that RADIUS allows."""
    norms = np.linspace(0.8, 3, N_ROWS)[:, None]
    cosines = np.sqrt(1 - (RADIUS / norms) ** 2)
    unit_vectors, rotated_vectors = generate_pairs_with_cosines(cosines)
    boundary_vectors = [
        norms * cosines * rotated_vectors,
        (norms + RADIUS) * unit_vectors,
        (norms - RADIUS) * unit_vectors,
    ]
    return norms * unit_vectors, np.choose(
        np.arange(N_ROWS)[:, None] % 3, boundary_vectors
    )


def test_cone_pruning_finds_pairs_at_distance_threshold_without_fallback():
    assert (
        assert_finds_all_matches(
            *generate_pairs_at_radius(), forbid_screening(EUCLIDEAN_SIMILARITY), 0.7
        )
        == N_ROWS
    )


@pytest.mark.parametrize("shrink", [0, 1e-200, 0.3])
def test_small_norm_vectors_match_in_any_direction(shrink):
    left, right = generate_pairs_at_radius()
    left[:200] *= shrink
    right[:200] *= -shrink
    assert assert_finds_all_matches(left, right, EUCLIDEAN_SIMILARITY, 0.7) > 2 * N_ROWS
