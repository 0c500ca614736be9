"""A fast prefilter for vector pairs within a given angle, with no false negatives.

Normalized vectors are quantized to small integers, so the dot products of several rows fit in the bit fields of
one double and a single matrix multiplication computes them all. The bounds account for each row's quantization error.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np

from nearkin.functions.arrays import pieces
from nearkin.functions.numeric import MANTISSA_BITS

# Rows per slab (a multiple of every field count) and slabs per batch. The left rows in a slab share one candidate set.
SLAB_ROWS = 120
SWEEP_SLABS = 24

# Sized so that a matrix product and its operands fit in one core's cache. Panels are narrow enough for BLAS
# to multiply them directly, without first copying the operands and zeroing the output.
PRODUCT_SLABS = 8
PRODUCT_PANELS = 5
PANEL_COLUMNS = 32
CACHE_LINE_BYTES = 64

# To be selective, a cone widened for quantization error must stay this many standard deviations above random cosines.
QUANTIZATION_MARGIN = 3.7

# Stop prefiltering once more than this fraction of the columns passes.
MAX_PASS_RATE = 0.15

# Upper bound on the relative error of a norm or distance in double precision.
TOLERANCE = 1e-6

# Maps row norms to each row's minimum cosine with a match and the maximum norm difference between matching rows.
Cone = Callable[[np.ndarray], tuple[np.ndarray, float]]


def find_cone_candidates(
    left: np.ndarray, right: np.ndarray, cone: Cone
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield slabs of left row indices, each with the indices of all right rows that may lie in their cones.

    Left rows that do not benefit from prefiltering are omitted; the caller must compare them separately.
    """
    left_norms = _safe_row_norms(left)
    right_norms = _safe_row_norms(right)
    if left_norms is None or right_norms is None:
        return
    min_cosines, max_norm_diff = cone(left_norms)
    median_cosine = min(float(np.median(min_cosines)), 1)
    n_fields = _choose_field_count(median_cosine, left.shape[1])
    if not n_fields:
        return
    field_bits = MANTISSA_BITS // n_fields
    scale = _compute_quantization_scale(n_fields, median_cosine)
    flag_bit = 1 << field_bits - 1
    shifts = field_bits * np.arange(n_fields)

    left_order = np.lexsort((-left_norms, -min_cosines))[
        : np.count_nonzero(min_cosines > 0)
    ]
    right_order = np.argsort(right_norms)
    codes, code_norms, errors = _quantize_rows(right, right_norms, scale)
    right_norms = right_norms[right_order]
    right_errors = errors[right_order]
    max_right_code_norm = code_norms.max()
    right_operand = np.ones((right.shape[1] + 2, len(right)), np.float32)
    for chunk in pieces(len(right)):
        right_operand[:-2, chunk] = codes[right_order[chunk]].T

    for start in range(0, len(left_order), SLAB_ROWS * SWEEP_SLABS):
        row_indices = left_order[start : start + SLAB_ROWS * SWEEP_SLABS]
        padded_indices = np.pad(row_indices, (0, -len(row_indices) % SLAB_ROWS), "edge")
        norms = left_norms[padded_indices]
        right_start = np.searchsorted(
            right_norms, norms.min() * (1 - TOLERANCE) - max_norm_diff
        )
        right_end = np.searchsorted(
            right_norms, norms.max() * (1 + TOLERANCE) + max_norm_diff, "right"
        )

        # For quantized rows A and B, scale^2 * cosine <= A.B + scale * (error of A) + |A| * (error of B).
        codes, code_norms, errors = _quantize_rows(left[padded_indices], norms, scale)
        error_bounds = np.ceil(code_norms.max() * right_errors)
        max_dot = math.ceil(code_norms.max() * max_right_code_norm)
        # Each field holds flag_bit + A.B + error bound - threshold and must not borrow from or carry into the next.
        thresholds = np.minimum(
            np.floor(
                scale**2 * (min_cosines[padded_indices] - TOLERANCE) - scale * errors
            ),
            flag_bit - max_dot,
        )
        if max_dot + error_bounds.max() - thresholds.min() >= flag_bit:
            return
        right_operand[-2] = error_bounds
        weights = np.column_stack(
            [codes, np.ones(len(padded_indices)), flag_bit - thresholds]
        )
        weights = 2.0**shifts @ weights.reshape(-1, n_fields, weights.shape[1])
        weights[:, -1] += 2.0**MANTISSA_BITS
        candidate_mask = _find_flagged_columns(
            weights,
            right_operand[:, right_start:right_end],
            len(padded_indices) // SLAB_ROWS,
            (flag_bit << shifts).sum(),
        )
        if np.count_nonzero(candidate_mask) > MAX_PASS_RATE * len(candidate_mask) * len(
            right
        ):
            return
        for slab_idx, column_mask in enumerate(candidate_mask):
            yield row_indices[
                slab_idx * SLAB_ROWS : (slab_idx + 1) * SLAB_ROWS
            ], right_order[right_start + np.flatnonzero(column_mask)]


def _safe_row_norms(matrix: np.ndarray) -> np.ndarray | None:
    """Return the L2 norm of each row, or None if any squared norm overflows or loses precision."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return (
        norms if np.isfinite(norms).all() and not matrix[norms < 1e-140].any() else None
    )


def _compute_quantization_scale(n_fields: int, cosine: float) -> float:
    """Return the norm at which dot products for cosines from -1 to ``cosine`` span half a bit field's range."""
    return math.sqrt(2 ** (MANTISSA_BITS // n_fields - 1) / (1 + cosine))


def _choose_field_count(cosine: float, dimension: int) -> int:
    """Return the most bit fields per double that leave enough precision for this ``cosine``, or 0 if none do."""
    margin = cosine - QUANTIZATION_MARGIN / math.sqrt(dimension)
    error = 2 * math.sqrt(dimension / 12)
    return next(
        (
            count
            for count in (5, 4, 3)
            if margin > 0
            and margin * _compute_quantization_scale(count, cosine) >= error
        ),
        0,
    )


def _quantize_rows(
    matrix: np.ndarray, norms: np.ndarray, scale: float
) -> tuple[np.ndarray, ...]:
    """Scale rows to norm ``scale`` and round them. Return the integer codes, their norms and the error norms."""
    scale_factors = scale / np.where(norms > 0, norms, 1)
    codes = np.empty(matrix.shape, np.int16)
    squared_norms = np.empty((2, len(matrix)))
    for chunk in pieces(len(matrix)):
        errors = matrix[chunk] * scale_factors[chunk, None]
        codes[chunk] = rounded = np.rint(errors)
        errors -= rounded
        squared_norms[:, chunk] = [
            np.einsum("ij,ij->i", rows, rows) for rows in (rounded, errors)
        ]
    return codes, *np.sqrt(squared_norms)


def _find_flagged_columns(
    weights: np.ndarray, right_operand: np.ndarray, n_slabs: int, flag_mask: int
) -> np.ndarray:
    """For each ``weights`` slab and ``right_operand`` column, test whether any product sets a bit in ``flag_mask``."""
    slab_height = len(weights) // n_slabs
    tile_width = PRODUCT_PANELS * PANEL_COLUMNS
    column_buffer = _aligned_zeros(len(right_operand), tile_width)
    product_buffer = _aligned_zeros(PRODUCT_SLABS * slab_height, tile_width)
    reduced_bits = np.empty((n_slabs, tile_width), np.int64)
    candidate_mask = np.empty((n_slabs, right_operand.shape[1]), bool)
    panels = _split_into_panels(column_buffer)
    batches = []
    for slab_slice in pieces(n_slabs, PRODUCT_SLABS):
        # Interleave the slabs' rows so that the bitwise OR reduces over long contiguous ranges.
        rows = (
            weights.reshape(n_slabs, slab_height, -1)[slab_slice]
            .swapaxes(0, 1)
            .reshape(-1, len(right_operand))
        )
        products = product_buffer[: len(rows)]
        batches.append(
            (
                rows,
                _split_into_panels(products),
                products.view(np.int64).reshape(slab_height, -1),
                reduced_bits[slab_slice].reshape(-1),
            )
        )

    for chunk in pieces(right_operand.shape[1], tile_width):
        n_cols = chunk.stop - chunk.start
        column_buffer[:, :n_cols] = right_operand[:, chunk]
        for rows, product_panels, products, slab_bits in batches:
            np.matmul(rows, panels, out=product_panels)
            np.bitwise_or.reduce(products, axis=0, out=slab_bits)
        candidate_mask[:, chunk] = reduced_bits[:, :n_cols] & flag_mask
    return candidate_mask


def _split_into_panels(matrix: np.ndarray) -> np.ndarray:
    """View the columns of ``matrix`` as a stack of narrow matrices."""
    return matrix.reshape(len(matrix), -1, PANEL_COLUMNS).swapaxes(0, 1)


def _aligned_zeros(n_rows: int, n_cols: int) -> np.ndarray:
    """Allocate a zero-filled matrix of doubles aligned to a cache line."""
    buffer = np.zeros(n_rows * n_cols + CACHE_LINE_BYTES)
    offset = -buffer.ctypes.data % CACHE_LINE_BYTES // buffer.itemsize
    return buffer[offset : offset + n_rows * n_cols].reshape(n_rows, n_cols)
