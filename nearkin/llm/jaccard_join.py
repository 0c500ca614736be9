"""Group near-duplicate documents as the exact connected components of a Jaccard join on word shingles.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Each node emits the blocks of its parity sketch as blocking keys. By the pigeonhole principle, similar
   nodes share a key in their size band. Each node drops its most frequent keys, up to its number of spare
   blocks, which avoids candidate pairs that only share boilerplate.
3. The nodes in a bucket are verified against the node with the smallest id, the *pivot*. This connects a
   large cluster of near-duplicates with a few comparisons per node.
4. Only nodes outside their pivot's component are compared with the rest of its buckets, in tiles of bounded
   size. A Hamming distance filter prunes most pairs, and each tile returns at most a spanning forest.

No link that would connect two components is missed. Shingles are compared by 64-bit hashes and whole sets by
128-bit fingerprints.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from nearkin.functions.arrays import get_list_offsets
from nearkin.llm import texts
from nearkin.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    doc_key_columns,
    store,
    store_and_clean_up,
    text_bytes,
)
from nearkin.llm.parity_sketch import (
    N_BANDS,
    Threshold,
    compute_block_keys,
    build_folded_sketches,
    hamming_distances,
)
from nearkin.llm.sparse_join import split_by_bloom_filter
from nearkin.operators.components import find_component_roots
from nearkin.operators.joins import skew_aware_join, join_pair_attributes
from nearkin.workspace import repartition_for_compute

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# Target shingle count per side of a tile. Short documents count as MIN_WEIGHT, which also bounds the row count.
TILE_SHINGLES = 250_000
MIN_WEIGHT = 125

# Number of salt values for a hot key. It is prime because node ids step by powers of two.
N_SALTS = 65_521

SKETCH_SCHEMA = f"doc_id bigint, {DOC_KEY_SCHEMA}, n_shingles bigint, fingerprint binary, keys array<bigint>"
LINK_SCHEMA = "id_a bigint, id_b bigint"

Batches = Iterator[pa.RecordBatch]


def near_duplicate_groups(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    width: int = SHINGLE_WORDS,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each (``doc_id``, ``text``) row.

    Text is tokenized on ASCII whitespace, with A-Z lower-cased. A document's shingle set holds its distinct
    n-grams of ``width`` words, or its whole word sequence if that is shorter. Documents are linked if their
    Jaccard similarity is at least ``similarity``, and ``component_id`` is the smallest id in the connected
    component. ``tile_shingles`` controls task size and does not affect the result.

    A text that is null or has no words is never linked. Every input row gets a result, including duplicate
    rows and rows that share an id. Rows with a null id are linked as usual, but ``component_id`` is null
    only if every id in the component is null. Other columns are ignored, and empty input gives an empty result.
    """
    grouped = store_and_clean_up(
        docs.sparkSession,
        lambda: _assign_groups(docs, Threshold.of(similarity), width, tile_shingles),
    )
    return grouped.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row per group of ``near_duplicate_groups``: the one with the smallest id, with all its columns."""
    grouped = store_and_clean_up(
        docs.sparkSession,
        lambda: _assign_groups(docs, Threshold.of(similarity), width, TILE_SHINGLES),
    )
    is_representative = expr(
        "bool_and(rank_id = first.rank_id AND variant = first.variant) AS leads"
    )
    key_stats = grouped.groupBy(*DOC_KEY).agg(
        is_representative, count("*").alias("n_rows")
    )
    duplicate_keys = store(key_stats.filter("n_rows > 1 OR NOT leads"))
    candidates, unique_rows = split_by_bloom_filter(
        docs.select(struct("*").alias("row"), *doc_key_columns()),
        duplicate_keys,
        DOC_KEY,
    )
    representatives = candidates.dropDuplicates(DOC_KEY).join(
        duplicate_keys.filter("NOT leads"), DOC_KEY, "left_anti"
    )
    return unique_rows.unionByName(representatives).select("row.*")


def _assign_groups(
    docs: DataFrame, threshold: Threshold, width: int, tile_shingles: int
) -> DataFrame:
    """Return each row's ``doc_id``, key and ``n_shingles``, plus its group representative's key and id as ``first``."""
    keyed_docs = docs.select(
        col("doc_id").cast("bigint"), *doc_key_columns(), text_bytes().alias("bytes")
    )
    raw_sketches = keyed_docs.mapInArrow(
        partial(_sketch_batches, threshold, width), SKETCH_SCHEMA
    )
    sketches = store(raw_sketches.withColumn("id", monotonically_increasing_id()))
    doc_ref = struct(*DOC_KEY, "doc_id")
    nodes = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    nodes = store(nodes.agg(F.min("id").alias("id"), F.min(doc_ref).alias("first")))

    duplicates = skew_aware_join(
        sketches, nodes.selectExpr("fingerprint", "id AS node"), "fingerprint"
    ).filter("id != node")
    duplicates = store(duplicates.select("id"))
    possible_duplicates, unique_nodes = split_by_bloom_filter(
        sketches.select("id", "keys"), duplicates, ["id"]
    )
    # A key's salt depends on the other rows in its batch, so a retried task must see the same batches.
    false_positives = possible_duplicates.join(
        duplicates, "id", "left_anti"
    ).sortWithinPartitions("id")
    pivot_pairs = _find_pivot_pairs(unique_nodes.union(false_positives), threshold)

    candidate_nodes = sketches.join(
        pivot_pairs.select(explode(array("id_a", "id_b")).alias("id")).distinct(), "id"
    )
    candidate_nodes = store(candidate_nodes.select("id", "n_shingles", *DOC_KEY))
    contents = skew_aware_join(
        split_by_bloom_filter(keyed_docs, candidate_nodes, DOC_KEY)[0],
        candidate_nodes,
        DOC_KEY,
    )
    contents = store(
        contents.select("id", "n_shingles", "bytes").dropDuplicates(["id"])
    )

    links = join_pair_attributes(pivot_pairs, contents.drop("n_shingles")).mapInArrow(
        partial(_verify_pairs, threshold, width), LINK_SCHEMA
    )
    initial_roots = find_component_roots(links)
    merged_roots = find_component_roots(
        _find_cross_component_links(
            pivot_pairs, initial_roots, contents, threshold, width, tile_shingles
        )
    )

    nodes_with_roots = _with_root(
        _with_root(nodes, initial_roots, "id", "root"), merged_roots, "root", "root"
    )
    representatives = nodes_with_roots.groupBy("root").agg(
        F.min("first").alias("first")
    )
    node_representatives = skew_aware_join(
        nodes_with_roots.select("fingerprint", "root"), representatives, "root"
    )
    return skew_aware_join(
        sketches, node_representatives, "fingerprint", "left"
    ).select(
        "doc_id", *DOC_KEY, "n_shingles", coalesce("first", doc_ref).alias("first")
    )


def _with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component root of the node in ``node_col``."""
    joined = skew_aware_join(df, roots.toDF(node_col, "_root"), node_col, "left")
    return joined.withColumn(output_col, coalesce("_root", node_col)).drop("_root")


def _find_pivot_pairs(nodes: DataFrame, threshold: Threshold) -> DataFrame:
    """Materialize (pivot, node) pairs from the pigeonhole join. Any two similar nodes form a pair or share a pivot."""
    keys = nodes.mapInArrow(
        _explode_salted_keys, "key bigint, salt int, repeated boolean, id bigint"
    )
    is_repeated = col("repeated") | (
        count("*").over(Window.partitionBy("key", "salt")) > 1
    )
    shared_keys = store(
        keys.withColumn("repeated", is_repeated).filter("repeated").select("key", "id")
    )

    # Keys shared by the same set of nodes form one bucket. A bucket hash collision only adds candidates.
    buckets = shared_keys.groupBy("key").agg(
        count("*").alias("size"), bit_xor(xxhash64("id")).alias("bucket")
    )
    bucketed_keys = skew_aware_join(shared_keys, buckets, "key").withColumn(
        "band", pmod("key", lit(N_BANDS)).cast("int")
    )
    frequency_window = Window.partitionBy("id", "band").orderBy(
        desc("size"), "bucket", "key"
    )
    n_spare_blocks = lit(threshold.spare_blocks().tolist())[col("band")]
    required_keys = bucketed_keys.withColumn(
        "needed", row_number().over(frequency_window) > n_spare_blocks
    ).filter("needed")
    members = store(required_keys.select("id", "band", "bucket").distinct())

    pivots = members.groupBy("bucket").agg(F.min("id").alias("id_a"))
    pairs = skew_aware_join(members, pivots, "bucket").select(
        "id_a", col("id").alias("id_b")
    )
    return store(pairs.filter("id_a != id_b").distinct())


def _find_cross_component_links(
    pivot_pairs: DataFrame,
    roots: DataFrame,
    contents: DataFrame,
    threshold: Threshold,
    width: int,
    tile_shingles: int,
) -> DataFrame:
    """Find links between the components in ``roots``.

    For each pivot, candidates outside its component (flagged ``loose``) are compared with all its candidates.
    """
    members = _with_root(
        _with_root(pivot_pairs, roots, "id_a", "pivot_root"), roots, "id_b", "root"
    )
    members = members.selectExpr(
        "id_a AS pivot", "id_b AS id", "root", "root != pivot_root AS loose"
    )
    weights = contents.select(
        "id", greatest("n_shingles", lit(MIN_WEIGHT)).alias("weight")
    )
    members = store(skew_aware_join(members, weights, "id"))

    tile_fraction = least(col("weight") / tile_shingles, lit(1.0))
    grids = members.groupBy("pivot").agg(
        count("*").alias("n_nodes"),
        ceil(F.sum(when(col("loose"), tile_fraction))).alias("n_rows"),
        ceil(F.sum(tile_fraction)).alias("n_columns"),
    )
    grid_positions = skew_aware_join(
        members, grids.filter("n_rows > 0 AND n_nodes > 1"), "pivot"
    ).withColumns(
        {
            "own_row": when(col("loose"), pmod(xxhash64("id"), "n_rows")).otherwise(-1),
            "own_column": pmod(xxhash64("id"), "n_columns"),
        }
    )
    cells = array_union(
        transform(
            sequence(lit(0), col("n_rows") - 1), lambda row: array(row, "own_column")
        ),
        transform(
            sequence(lit(0), col("n_columns") - 1),
            lambda column: array("own_row", column),
        ),
    )
    tiled = (
        skew_aware_join(grid_positions, contents, "id")
        .withColumn("cell", explode(cells))
        .filter("cell[0] >= 0")
    )
    tiled = tiled.selectExpr(
        "pivot",
        "cell[0] * n_columns + cell[1] AS tile",
        "cell[0] = own_row AS probes",
        "cell[1] = own_column AS is_probed",
        *("id", "root", "loose", "bytes"),
    )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(tile, threshold, width)

    return (
        repartition_for_compute(tiled, "pivot", "tile")
        .groupBy("pivot", "tile")
        .applyInArrow(find_tile_links, LINK_SCHEMA)
    )


def _compute_shingles(contents: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = texts.Words.of(contents, texts.NON_SPACE)
    return texts.build_shingle_sets(words.hashes(), words.bounds, width)


def _split_sets(shingles: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [shingles[start:end] for start, end in pairwise(offsets.tolist())]


@texts.frees_memory
def _sketch_batches(threshold: Threshold, width: int, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in texts.iter_text_slices(batch["bytes"]):
            shingles, offsets = _compute_shingles(batch["bytes"][row_slice], width)
            sketches = {
                "n_shingles": np.diff(offsets),
                "fingerprint": pa.array(
                    map(xxhash.xxh3_128_digest, _split_sets(shingles, offsets)),
                    pa.binary(),
                ),
                "keys": texts.lists_from_offsets(
                    *compute_block_keys(shingles, offsets, threshold)
                ),
            }
            yield pa.record_batch(
                {name: batch[name][row_slice] for name in ("doc_id", *DOC_KEY)}
                | sketches
            )


@texts.frees_memory
def _explode_salted_keys(batches: Batches) -> Batches:
    """Yield one row per node and key. To spread hot keys, all but a key's smallest node id in a batch are salted.

    The salt is derived from the id so that it is deterministic. A salt based on the sort order of ties could
    differ between CPUs, and a retried task would then send rows to partitions that have already been read.
    """
    for batch in batches:
        keys = batch["keys"].flatten().to_numpy()
        order = np.argsort(keys)
        keys = keys[order]
        ids = np.repeat(
            batch["id"].to_numpy(), np.diff(get_list_offsets(batch["keys"]))
        )[order]
        is_run_start = texts.run_start_mask(keys)
        min_ids = np.minimum.reduceat(ids, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
        salt = np.where(ids == min_ids, 0, 1 + ids % N_SALTS).astype(np.int32)
        yield pa.record_batch(
            {
                "key": keys,
                "salt": salt,
                "repeated": ~(is_run_start & np.roll(is_run_start, -1)),
                "id": ids,
            }
        )


def _verify_pairs(threshold: Threshold, width: int, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in texts.iter_text_slices(batch["bytes_b"]):
            sets_by_side = (
                _split_sets(*_compute_shingles(batch[name][row_slice], width))
                for name in ("bytes_a", "bytes_b")
            )
            yield batch[row_slice].select(["id_a", "id_b"]).filter(
                pa.array(map(threshold.is_met, *sets_by_side), pa.bool_())
            )


def _find_spanning_links(tile: pa.Table, threshold: Threshold, width: int) -> pa.Table:
    """Return a spanning forest over the component roots connected by a tile's similar pairs."""
    shingles, offsets = _compute_shingles(tile["bytes"].combine_chunks(), width)
    shingle_sets = _split_sets(shingles, offsets)
    sizes = np.diff(offsets)
    sketches = build_folded_sketches(shingles, offsets)
    ids, roots, outside_pivot_component, is_probe, is_target = (
        tile[name].to_numpy() for name in ("id", "root", "loose", "probes", "is_probed")
    )
    component_ids, links = roots.copy(), []
    for row in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(
            is_target
            & (component_ids != component_ids[row])
            & (~outside_pivot_component | (ids > ids[row]))
        )
        distances = hamming_distances(sketches[row], sketches[candidates])
        candidates = candidates[
            distances <= threshold.difference_between(sizes[row], sizes[candidates])
        ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if threshold.is_met(shingle_sets[row], shingle_sets[candidate]):
                links.append((roots[row], roots[candidate]))
                component_ids[component_ids == component_ids[candidate]] = (
                    component_ids[row]
                )
                candidates = candidates[component_ids[candidates] != component_ids[row]]
    endpoints = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"id_a": endpoints[:, 0], "id_b": endpoints[:, 1]})
