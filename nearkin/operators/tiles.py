"""Partition vector comparisons into tiles of bounded size, each computed as a matrix product in one task.

A tiling defines which rows are compared; a kernel defines each tile's output. Only that output leaves the
task, never the full set of compared pairs. Rows have an ``id``, a ``vec`` and any columns the kernel needs.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearkin import limits
from nearkin.functions.arrays import pieces, to_matrix
from nearkin.functions.cones import find_cone_candidates
from nearkin.functions.numeric import EPSILON
from nearkin.functions.packing import serialize_table, deserialize_table
from nearkin.functions.vectors import VectorMeasure
from nearkin.operators.joins import (
    replicate_rows,
    find_oversized_keys,
    salt_skewed_keys,
    deterministic_salt,
    add_column_suffix,
)
from nearkin.workspace import (
    run_concurrently,
    materialize_in_rounds,
    repartition_for_compute,
)

# Bit flags for the side of the tile that a row belongs to.
LEFT, RIGHT, BOTH = 1, 2, 3

# Number of scores a task holds in memory at once, and the minimum row count for an efficient matrix product.
SLAB_CELLS = 2**21
MIN_SLAB_ROWS = 128

# Minimum rows per side for cone pruning to be worth its setup cost.
MIN_CONE_ROWS = 2_000

# Cap on the task count. With more tiles than this, a task processes several tiles sequentially.
MAX_TASKS = 100_000

# Target tiles per core, so cores spend little time idle waiting for stragglers.
TILES_PER_CORE = 8

# Up to this replication factor, rows are replicated in the tasks that read them, without repartitioning first.
SMALL_STRIPE_COUNT = 16

# Number of rows of a shared stripe serialized into one binary value.
BUNDLE_ROWS = 500

IdPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Slab(NamedTuple):
    """A block of a tile's score matrix: left indices (``rows``), right indices (``columns``) and their ``scores``."""

    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray

    def cells(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the left indices, right indices and scores where ``mask`` is true."""
        rows, columns = find_nonzero_indices(mask)
        return self.rows[rows], self.columns[columns], self.scores[rows, columns]


class Tile:
    """The left and right rows compared in one task. In a ``diagonal`` tile both sides are the same rows."""

    def __init__(self, table: pa.Table):
        self._table = table
        sides = table["_side"].to_numpy()
        self._left = np.flatnonzero(sides & LEFT)
        self._right = np.flatnonzero(sides & RIGHT)
        self.diagonal = bool(sides[0] == BOTH)
        self.left_ids, self.right_ids = self.column("id")

    def by_id(self) -> "Tile":
        """Return a copy of the tile with each side sorted by ascending id."""
        return Tile(self._table.sort_by("id"))

    def by_falling(self, col_name: str) -> "Tile":
        """Return a copy of the tile with each side sorted by ``col_name`` in descending order."""
        return Tile(self._table.sort_by([(col_name, "descending")]))

    def column(self, col_name: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right values of a column. Array columns are returned as matrices."""
        values = self._table[col_name]
        values = (
            values.to_numpy()
            if pa.types.is_primitive(values.type)
            else to_matrix(values)
        )
        return values[self._left], values[self._right]

    def slabs(self, measure: VectorMeasure, threshold: float) -> Iterator[Slab]:
        """Yield the score matrix in blocks of rows. Columns with no score meeting ``threshold`` may be pruned."""
        left, right = map(measure.prepare, self.column("vec"))
        return _iter_slabs(left, right, np.arange(len(left)), measure, threshold)

    def _slabs_in_any_order(
        self, measure: VectorMeasure, threshold: float
    ) -> Iterator[Slab]:
        """Like ``slabs``, but start with the rows that are eligible for the measure's cone pruning."""
        left, right = map(measure.prepare, self.column("vec"))
        is_pending = np.ones(len(left), bool)
        if measure.cone and min(len(left), len(right)) >= MIN_CONE_ROWS:
            for rows, columns in find_cone_candidates(
                left, right, lambda norms: measure.cone(norms, threshold)
            ):
                is_pending[rows] = False
                if len(columns):
                    yield Slab(rows, columns, measure.score(left[rows], right[columns]))
        yield from _iter_slabs(
            left, right, np.flatnonzero(is_pending), measure, threshold
        )

    def matches(
        self, measure: VectorMeasure, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the left indices, right indices and scores of the unique pairs that meet ``threshold``."""
        for slab in self._slabs_in_any_order(measure, threshold):
            rows, columns, scores = slab.cells(
                slab.scores >= min_passing_score(threshold)
            )
            dedup_mask = (
                self.left_ids[rows] < self.right_ids[columns]
                if self.diagonal
                else slice(None)
            )
            yield rows[dedup_mask], columns[dedup_mask], scores[dedup_mask]


Kernel = Callable[[Tile], Iterable[Sequence[np.ndarray]]]


def _run_kernel(
    table: pa.Table, kernel: Kernel, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Run ``kernel`` on one tile and yield its output as record batches. Skip the tile if either side is empty."""
    tile = Tile(table)
    if len(tile.left_ids) and len(tile.right_ids):
        for columns in kernel(tile):
            yield pa.record_batch(list(columns), schema=schema)


def _iter_slabs(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    measure: VectorMeasure,
    threshold: float,
) -> Iterator[Slab]:
    """Yield the slabs for the prepared ``left`` rows at ``left_indices``."""
    use_prefilter = measure.screen is not None and len(left_indices) > MIN_SLAB_ROWS
    if use_prefilter:
        approx_left, approx_right, cutoff = measure.screen(
            left[left_indices], right, threshold
        )
    rows_per_slab = (
        MIN_SLAB_ROWS if use_prefilter else max(SLAB_CELLS // len(right), MIN_SLAB_ROWS)
    )
    for start in range(0, len(left_indices), rows_per_slab):
        rows = left_indices[start : start + rows_per_slab]
        if not use_prefilter:
            yield Slab(rows, np.arange(len(right)), measure.score(left[rows], right))
            continue
        max_scores = (approx_left[start : start + rows_per_slab] @ approx_right.T).max(
            axis=0
        )
        columns = np.flatnonzero(max_scores.astype(np.float64) >= cutoff)
        # Prefiltering costs half as much as scoring, so disable it once at least half the columns pass.
        use_prefilter = 2 * len(columns) < len(right)
        if len(columns):
            yield Slab(rows, columns, measure.score(left[rows], right[columns]))


def min_passing_score(threshold: float) -> float:
    """Return the lowest score that rounds to ``threshold``."""
    return threshold - EPSILON / 2


def find_nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of nonzero entries. Faster than ``np.nonzero`` on a sparse mask."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


@dataclass(frozen=True)
class Tiling:
    """Partitioned rows tagged with ``_side``, their tile key columns, and the row count if known."""

    rows: DataFrame
    tile: list[str]
    n_rows: int = 0

    def run(self, kernel: Kernel, schema: str) -> DataFrame:
        """Apply ``kernel``, which yields one array per column of ``schema``, to every tile with rows on both sides."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _run_kernel(
                pa.Table.from_batches(list(batches)), kernel, arrow_schema
            )

        return self.rows.groupBy(*self.tile).applyInArrow(process_tile, schema)

    def run_in_rounds(
        self, kernel: Kernel, schema: str, bytes_per_row: int
    ) -> DataFrame:
        """Like ``run``, but process the tiles in rounds to bound disk usage."""

        def run_round(round_index: int, n_rounds: int) -> DataFrame:
            return Tiling(
                self.rows.where(
                    deterministic_salt(n_rounds, *self.tile) == round_index
                ),
                self.tile,
            ).run(kernel, schema)

        return materialize_in_rounds(self.rows, self.n_rows * bytes_per_row, run_round)


class SharedTiling(Tiling):
    """A tiling whose tiles read the same stored stripes. Each row holds a serialized ``_bundle`` and its ``_side``."""

    def run(self, kernel: Kernel, schema: str) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        tile_cols = self.tile

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tables_by_tile = defaultdict(list)
            for batch in batches:
                keys = zip(*[batch[col_name].to_pylist() for col_name in tile_cols])
                for key, side, bundle in zip(keys, batch["_side"], batch["_bundle"]):
                    table = deserialize_table(bundle)
                    tables_by_tile[key].append(
                        table.append_column("_side", pa.repeat(side, len(table)))
                    )
            for tables in tables_by_tile.values():
                yield from _run_kernel(
                    pa.concat_tables(tables, promote_options="permissive"),
                    kernel,
                    arrow_schema,
                )

        # Each partition already holds complete tiles; grouping by tile would add a full shuffle.
        return self.rows.mapInArrow(process_partition, schema)

    def run_in_rounds(
        self, kernel: Kernel, schema: str, bytes_per_row: int
    ) -> DataFrame:
        """Run in a single round, since no tiles are written to disk."""
        return self.run(kernel, schema)


def build_grid_tiling(
    left: DataFrame, right: DataFrame, rows_per_vector: int = 1, left_cost: float = 1
) -> Tiling:
    """Build a tiling that compares every left row with every right row once. Triggers a count of both inputs.

    If ``rows_per_vector`` rows use the memory of one vector, tiles grow accordingly as long as each core
    still gets many. If a left row costs as much per tile as ``left_cost`` right rows, for example when a list
    is kept for it, tiles take more right rows and fewer left rows, within the memory limit.
    """
    n_left, n_right = run_concurrently(left.count, right.count)
    n_pairs = n_left * n_right
    tile_size = max(
        _tile_side(left, n_pairs),
        _tile_side(left, n_pairs // TILES_PER_CORE, rows_per_vector),
    )
    grid_height = max(math.ceil(n_left / tile_size), 1)
    grid_width = max(math.ceil(n_right / tile_size), 1)
    if left_cost > 1:
        tile_width = min(
            tile_size * math.sqrt(left_cost),
            rows_per_vector * limits.VECTOR_TILE_ROWS.of(left),
        )
        grid_width = max(math.ceil(n_right / tile_width), 1)
        grid_height = max(
            round(n_pairs / tile_size**2 / grid_width),
            math.ceil(n_left / tile_width),
            1,
        )
    n_rows = n_left * grid_width + n_right * grid_height
    if n_rows > limits.COPIED_ROWS.of(left):
        return _build_shared_tiling(
            _cross_join_stripes(
                _partition_into_stripes(left, grid_height),
                _partition_into_stripes(right, grid_width),
            )
        )
    tiled_left = _replicate_across_stripes(left, grid_width).withColumn(
        "_tile", deterministic_salt(grid_height, "id") * grid_width + col("_other")
    )
    tiled_right = _replicate_across_stripes(right, grid_height).withColumn(
        "_tile", expr(f"_other * {grid_width}L") + deterministic_salt(grid_width, "id")
    )
    return _partition_round_robin(
        _union_sides(tiled_left, tiled_right), grid_height * grid_width, n_rows
    )


def build_triangular_tiling(vectors: DataFrame) -> Tiling:
    """Build a tiling that compares each unordered pair of rows once. Triggers a count of the input."""
    n_vectors = vectors.count()
    n_stripes = max(
        math.ceil(n_vectors / _tile_side(vectors, n_vectors * n_vectors // 2)), 1
    )
    if n_vectors * n_stripes > limits.COPIED_ROWS.of(vectors):
        stripes = _partition_into_stripes(vectors, n_stripes)
        upper_triangle = _cross_join_stripes(stripes, stripes).where(
            f"if(_stripe_a = _stripe_b, _side = {LEFT}, _stripe_a < _stripe_b)"
        )
        return _build_shared_tiling(
            upper_triangle.withColumn(
                "_side", expr(f"if(_stripe_a = _stripe_b, {BOTH}, _side)")
            )
        )
    own_stripe = deterministic_salt(n_stripes, "id")
    other_stripe = col("_other")
    low = least(own_stripe, other_stripe)
    high = greatest(own_stripe, other_stripe)
    tiled = _replicate_across_stripes(vectors, n_stripes).withColumns(
        {
            "_tile": shiftright(high * (high + 1), 1) + low,
            "_side": when(own_stripe < other_stripe, LEFT)
            .when(own_stripe > other_stripe, RIGHT)
            .otherwise(BOTH),
        }
    )
    return _partition_round_robin(
        tiled, n_stripes * (n_stripes + 1) // 2, n_vectors * n_stripes
    )


def build_bucket_tiling(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> Tiling:
    """Build a tiling that compares rows with equal ``join_keys``. Oversized buckets are salted into several tiles."""
    skewed_keys = find_oversized_keys(
        left,
        right,
        join_keys,
        limits.VECTOR_TILE_ROWS.of(left),
        "_left_fill > 1 OR _right_fill > 1",
    )
    left, right, tile_cols = salt_skewed_keys(left, right, join_keys, skewed_keys)
    return Tiling(
        repartition_for_compute(_union_sides(left, right), *tile_cols), tile_cols
    )


def build_block_tiling(vectors: DataFrame, block_cols: Sequence[str]) -> Tiling:
    """Build a tiling that compares rows within each block. The caller must bound the block size."""
    return Tiling(
        repartition_for_compute(vectors.withColumn("_side", lit(BOTH)), *block_cols),
        list(block_cols),
    )


def _tile_side(df: DataFrame, n_pairs: int, rows_per_vector: int = 1) -> int:
    """Return the largest tile side length that fits in memory and leaves no core idle. Larger tiles shuffle less."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    max_rows = limits.VECTOR_TILE_ROWS.of(df)
    return max(
        min(math.isqrt(n_pairs // n_cores), rows_per_vector * max_rows),
        min(math.isqrt(SLAB_CELLS), max_rows),
    )


def _replicate_across_stripes(df: DataFrame, n_stripes: int) -> DataFrame:
    """Replicate each row once per stripe of the opposite side, with the stripe index in ``_other``."""
    return replicate_rows(
        repartition_for_compute(df, "id") if n_stripes > SMALL_STRIPE_COUNT else df,
        "_other",
        n_stripes,
    )


def _partition_into_stripes(df: DataFrame, n_stripes: int) -> DataFrame:
    """Build one partition per ``_stripe``, with serialized row batches (``_bundle``) and one empty ``_heading`` row."""

    def serialize_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in pieces(len(batch), BUNDLE_ROWS):
                bundle = serialize_table(batch[row_slice].drop_columns("_stripe"))
                yield pa.record_batch(
                    {"_stripe": batch["_stripe"][:1], "_bundle": [bundle]}
                )

    partitioned = df.withColumn(
        "_stripe", deterministic_salt(n_stripes, "id").cast("int")
    ).repartitionById(n_stripes, "_stripe")
    bundles = partitioned.groupBy("_stripe").applyInArrow(
        serialize_stripe, "_stripe int, _bundle binary"
    )
    headers = df.sparkSession.range(n_stripes, numPartitions=1).selectExpr(
        "int(id)", "binary(null)", "true"
    )
    # Header rows have a dedicated flag because a join condition copies every bundle it reads.
    return (
        bundles.withColumn("_heading", lit(False))
        .union(headers)
        .repartitionById(n_stripes, "_stripe")
    )


def _cross_join_stripes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each ``_bundle``, tagged with its ``_side``, once per header row of the opposite side.

    The hint creates one task per pair of partitions that fetches both, so a stripe is written once and read many times.
    """
    left = add_column_suffix(left, "_a")
    right = add_column_suffix(right, "_b").hint("shuffle_replicate_nl")
    return left.join(right, col("_heading_a") != col("_heading_b")).selectExpr(
        "_stripe_a",
        "_stripe_b",
        f"if(_heading_b, {LEFT}, {RIGHT}) AS _side",
        "coalesce(_bundle_a, _bundle_b) AS _bundle",
    )


def _build_shared_tiling(stripe_pairs: DataFrame) -> Tiling:
    return SharedTiling(stripe_pairs, ["_stripe_a", "_stripe_b"])


def _union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    tagged_left = left.withColumn("_side", lit(LEFT))
    tagged_right = right.withColumn("_side", lit(RIGHT))
    return tagged_left.unionByName(tagged_right, allowMissingColumns=True)


def _partition_round_robin(df: DataFrame, n_tiles: int, n_rows: int) -> Tiling:
    """Assign the numbered tiles to tasks round-robin; hash partitioning would distribute them unevenly."""
    n_tasks = min(n_tiles, MAX_TASKS)
    task_id = pmod("_tile", lit(n_tasks)).cast("int")
    partitioned = (
        df.drop("_other").withColumn("_task", task_id).repartitionById(n_tasks, "_task")
    )
    return Tiling(partitioned, ["_task", "_tile"], n_rows)
