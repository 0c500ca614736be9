"""MinHash signatures for sets and a banded locality-sensitive hashing (LSH) index over them."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    transform,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from nearkin import limits
from nearkin.functions.arrays import (
    lengths_to_offsets,
    expand_ranges,
    get_list_offsets,
    get_run_offsets,
    to_list_array,
    to_matrix,
)
from nearkin.functions.bits import splitmix64
from nearkin.functions.overlap import JACCARD
from nearkin.operators.joins import (
    replicate_rows,
    join_pair_attributes,
    tiled_self_join,
)
from nearkin.operators.pairs import PAIR_COLUMNS, expand_self_join_duplicates
from nearkin.operators.set_join import self_join_with_adaptive_dedup, verify_pairs
from nearkin.operators.sets import Sets
from nearkin.workspace import materialize, repartition_for_compute

PRIME = 2**31 - 1

# A dictionary-encoded signature: hash k is computed from ``holders[slots[k]]``, its argmin member modulo PRIME.
# Slots are stored as byte planes, low bytes first. The higher bytes are mostly 0 and compress well.
ENCODED_SIGNATURE_TYPE = "struct<holders: array<int>, slots: binary>"

# Target number of sets per shard. A band's fingerprints are sorted one shard at a time.
SHARD_SETS = 500_000


@dataclass(frozen=True)
class HashFamily:
    """A family of hash functions of the form ``(multiplier * member + offset) mod PRIME``."""

    multipliers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def seeded(cls, n_hashes: int, seed: int) -> "HashFamily":
        rng = np.random.default_rng(seed)
        return cls(rng.integers(1, PRIME, n_hashes), rng.integers(0, PRIME, n_hashes))

    def __len__(self) -> int:
        return len(self.multipliers)

    def minima(self, members: Column) -> Column:
        """Return the minimum of each hash function over a non-empty array of members."""

        @arrow_udf("array<bigint>")
        def compute_min_hashes(member_lists: pa.Array) -> pa.Array:
            residues = member_lists.flatten().to_numpy().astype(np.int64) % PRIME
            starts = get_list_offsets(member_lists)[:-1]
            minima = [
                np.minimum.reduceat((multiplier * residues + offset) % PRIME, starts)
                for multiplier, offset in zip(
                    self.multipliers, self.offsets, strict=True
                )
            ]
            return to_list_array(np.stack(minima, axis=1))

        return compute_min_hashes(members)

    @property
    def _slot_type(self) -> np.dtype:
        return np.min_scalar_type(len(self)).newbyteorder("<")

    def _tagged_minima(self, member_lists: pa.Array) -> np.ndarray:
        """Pack the minimum hash (high 32 bits) and its member's residue (low 32 bits) per list and hash function."""
        residues = member_lists.flatten().to_numpy().astype(np.int64) % PRIME
        starts = get_list_offsets(member_lists)[:-1]
        minima = [
            np.minimum.reduceat(
                (multiplier * residues + offset) % PRIME << 32 | residues, starts
            )
            for multiplier, offset in zip(self.multipliers, self.offsets, strict=True)
        ]
        return np.stack(minima, axis=1)

    def tagged_minima(self, members: Column) -> Column:
        """Return the ``minima``, each packed as the hash times 2^32 plus the residue of its argmin member."""

        @arrow_udf("array<bigint>")
        def compute_tagged_hashes(member_lists: pa.Array) -> pa.Array:
            return to_list_array(self._tagged_minima(member_lists))

        return compute_tagged_hashes(members)

    def coded_minima(self, members: Column) -> Column:
        """Return the ``minima`` encoded as ``ENCODED_SIGNATURE_TYPE``."""

        @arrow_udf(ENCODED_SIGNATURE_TYPE)
        def encode_hashes(member_lists: pa.Array) -> pa.Array:
            row_member_keys = (
                np.arange(len(member_lists))[:, None] << 32
                | self._tagged_minima(member_lists) & PRIME
            )
            sorted_keys = np.sort(row_member_keys).ravel()
            distinct_keys = sorted_keys[get_run_offsets(sorted_keys)[:-1]]
            row_offsets = get_run_offsets(distinct_keys >> 32).astype(np.int32)
            slots = (
                np.searchsorted(distinct_keys, row_member_keys) - row_offsets[:-1, None]
            ).astype(self._slot_type)
            encoded_slots = pa.array(
                [row.T.tobytes() for row in slots[:, :, None].view(np.uint8)],
                pa.binary(),
            )
            argmin_members = pa.ListArray.from_arrays(
                row_offsets, (distinct_keys & PRIME).astype(np.int32)
            )
            return pa.StructArray.from_arrays(
                [argmin_members, encoded_slots], ["holders", "slots"]
            )

        return encode_hashes.asNondeterministic()(members)

    def decoded(self, signature: Column) -> Column:
        """Decode an ``ENCODED_SIGNATURE_TYPE`` column into arrays of hashes."""

        @arrow_udf("array<bigint>")
        def decode_hashes(argmin_members: pa.Array, slots: pa.Array) -> pa.Array:
            byte_planes = np.frombuffer(b"".join(slots.to_pylist()), np.uint8).reshape(
                len(slots), -1, len(self)
            )
            indices = np.ascontiguousarray(byte_planes.mT).view(self._slot_type)[
                :, :, 0
            ]
            residues = (
                argmin_members.flatten()
                .to_numpy()
                .astype(np.int64)[get_list_offsets(argmin_members)[:-1, None] + indices]
            )
            return to_list_array((self.multipliers * residues + self.offsets) % PRIME)

        return decode_hashes(signature["holders"], signature["slots"])


def _member_as_bigint(sets: Sets) -> Column:
    is_integer = isinstance(sets.members.schema["member"].dataType, IntegralType)
    return col("member").cast("bigint") if is_integer else xxhash64("member")


def signatures(sets: Sets, family: HashFamily) -> DataFrame:
    """Return the ``id``, ``size`` and ``signature`` of each set. Non-integer members are hashed to integers first."""
    max_group_size = limits.GROUP_ROWS.of(sets.members)
    aggregated = sets.sizes.fold(
        sets.members, _member_as_bigint(sets), max_group_size, family.minima, F.min
    )
    return aggregated.withColumnRenamed("result", "signature")


def compute_signature_updates(
    additions: Sets, existing_signatures: DataFrame, family: HashFamily
) -> DataFrame:
    """Return the ``id`` and encoded ``signature`` of each set whose signature ``additions`` creates or changes.

    A signature's argmin members represent all earlier members, so only they are shuffled, never the hashes.
    """
    new_members = additions.sizes.fold(
        additions.members,
        _member_as_bigint(additions),
        limits.GROUP_ROWS.of(additions.members),
        summarise=family.tagged_minima,
        combine=F.min,
        finish=lambda tagged_hashes: transform(
            tagged_hashes, lambda packed: packed.bitwiseAND(PRIME)
        ),
        shortcut=lambda members: members,
    )
    joined = new_members.join(
        existing_signatures.select("id", "signature.holders"), "id", "left"
    )
    members = coalesce(concat("result", col("holders").cast("array<bigint>")), "result")
    new_signatures = joined.withColumn("signature", family.coded_minima(members))
    return new_signatures.filter(
        ~col("signature.holders").eqNullSafe(col("holders"))
    ).select("id", "signature")


def _validate_bands(n_hashes: int, band_rows: int) -> None:
    if n_hashes % band_rows:
        raise ValueError(f"{n_hashes} hashes cannot be cut into bands of {band_rows}.")


def build_band_index(sketches: DataFrame, n_hashes: int, band_rows: int) -> DataFrame:
    """Return one row per ``id`` and ``band``, with the band's ``band_rows`` hashes in ``bucket``."""
    _validate_bands(n_hashes, band_rows)
    hash_fields = ", ".join(
        f"signature[band * {band_rows} + {row}] AS hash_{row}"
        for row in range(band_rows)
    )
    return replicate_rows(sketches, "band", n_hashes // band_rows).selectExpr(
        "band", f"struct({hash_fields}) AS bucket", "id"
    )


def compute_bucket_size_histogram(index: DataFrame) -> DataFrame:
    """Count the buckets per ``band`` and ``bucket_size`` as ``n_buckets``."""
    entries = index.select("band", "bucket.*")
    buckets = entries.groupBy(*entries.columns).agg(count("*").alias("bucket_size"))
    return buckets.groupBy("band", "bucket_size").agg(count("*").alias("n_buckets"))


def _find_bucket_collisions(
    sketches: DataFrame, n_hashes: int, band_rows: int
) -> DataFrame:
    """Return one row per pair and shared bucket. The join key is a 64-bit hash, so callers must verify the pairs."""
    index = build_band_index(sketches, n_hashes, band_rows).selectExpr(
        "xxhash64(band, bucket) AS bucket", "id"
    )
    return tiled_self_join(index, "bucket", "id").select(*PAIR_COLUMNS)


def find_collisions_by_layout(
    sets: Sets, family: HashFamily, band_sizes: Sequence[int]
) -> DataFrame:
    """Find pairs that match on a full band for any of ``band_sizes``. The ``layouts`` bitmask has one bit per size.

    Bands are shuffled as lists of ids and 64-bit fingerprints, sharded by each band's first hash. Most buckets
    hold a single set and are dropped within the shard. The rest are split into tiles that Spark explodes into pairs.
    """
    for band_rows in band_sizes:
        _validate_bands(len(family), band_rows)
    n_shards = sets.summaries.count() // SHARD_SETS + 1
    tile_rows = limits.JOIN_TILE_ROWS.of(sets.members)

    def shard_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch["id"]
            hashes = np.ascontiguousarray(to_matrix(batch["signature"]).T)
            for layout_index, band_rows in enumerate(band_sizes):
                fingerprints = np.uint64(0)
                for row in range(band_rows):
                    fingerprints = splitmix64(
                        fingerprints ^ hashes[row::band_rows].astype(np.uint64), 1
                    )
                shards = (
                    np.arange(len(fingerprints))[:, None] * n_shards
                    + hashes[::band_rows] % n_shards
                ).ravel()
                order = np.argsort(shards, kind="stable")
                offsets = get_run_offsets(shards[order])
                entries = ids.take(order % len(ids)), fingerprints.ravel()[order].view(
                    np.int64
                )
                list_arrays = [
                    pa.ListArray.from_arrays(offsets.astype(np.int32), values)
                    for values in entries
                ]
                columns = [
                    np.full(len(offsets) - 1, 1 << layout_index),
                    shards[order[offsets[:-1]]],
                    *list_arrays,
                ]
                yield pa.record_batch(columns, ["layout", "shard", "ids", "prints"])

    def build_collision_tiles(shard: pa.Table) -> pa.Table:
        entries = pa.table(
            {name: shard[name].combine_chunks().flatten() for name in ("prints", "ids")}
        )
        entries = entries.take(np.argsort(entries["prints"].to_numpy()))
        offsets = get_run_offsets(entries["prints"].to_numpy())
        bucket_sizes = np.diff(offsets)
        n_chunks = np.where(bucket_sizes > 1, -(-bucket_sizes // tile_rows), 0)
        buckets = np.repeat(np.arange(len(bucket_sizes)), n_chunks**2)
        tiles = {"layout": np.full(len(buckets), shard["layout"][0].as_py())}
        for name, chunk_indices in zip(
            PAIR_COLUMNS,
            np.divmod(expand_ranges(0, n_chunks**2), n_chunks[buckets]),
            strict=True,
        ):
            lengths = np.minimum(
                bucket_sizes[buckets] - chunk_indices * tile_rows, tile_rows
            )
            ids = (
                entries["ids"]
                .combine_chunks()
                .take(
                    expand_ranges(offsets[buckets] + chunk_indices * tile_rows, lengths)
                )
            )
            tiles[name] = pa.ListArray.from_arrays(
                lengths_to_offsets(lengths).astype(np.int32), ids
            )
        return pa.table(tiles)

    id_array_type = f"array<{sets.members.schema['id'].dataType.simpleString()}>"
    bands = signatures(sets, family).mapInArrow(
        shard_bands,
        f"layout bigint, shard bigint, ids {id_array_type}, prints array<bigint>",
    )
    by_shard = repartition_for_compute(bands, "layout", "shard").groupBy(
        "layout", "shard"
    )
    collision_tiles = materialize(
        by_shard.applyInArrow(
            build_collision_tiles,
            f"layout bigint, id_a {id_array_type}, id_b {id_array_type}",
        )
    )
    pairs = (
        repartition_for_compute(collision_tiles, *PAIR_COLUMNS)
        .withColumn("id_a", explode("id_a"))
        .withColumn("id_b", explode("id_b"))
    )
    return (
        pairs.filter("id_a < id_b")
        .groupBy(*PAIR_COLUMNS)
        .agg(bit_or("layout").alias("layouts"))
    )


def _find_band_matches(sketches: DataFrame, n_hashes: int, band_rows: int) -> DataFrame:
    """Return colliding pairs with their matching band count (``n_bands``) and fraction of equal hashes (``estimate``)."""

    @arrow_udf("array<int>")
    def count_matches(signatures_a: pa.Array, signatures_b: pa.Array) -> pa.Array:
        is_equal = to_matrix(signatures_a) == to_matrix(signatures_b)
        counts = [
            is_equal.reshape(len(is_equal), -1, width).all(axis=2).sum(axis=1)
            for width in (band_rows, 1)
        ]
        return to_list_array(np.stack(counts, axis=1).astype(np.int32))

    candidates = repartition_for_compute(
        _find_bucket_collisions(sketches, n_hashes, band_rows), *PAIR_COLUMNS
    ).distinct()
    pairs = join_pair_attributes(candidates, sketches.select("id", "signature"))
    match_counts = pairs.select(
        *PAIR_COLUMNS,
        count_matches.asNondeterministic()("signature_a", "signature_b").alias(
            "counts"
        ),
    )
    return match_counts.selectExpr(
        *PAIR_COLUMNS, "counts[0] AS n_bands", f"counts[1] / {n_hashes} AS estimate"
    ).filter("n_bands > 0")


def find_candidate_pairs(sets: Sets, family: HashFamily, band_rows: int) -> DataFrame:
    """Return pairs that match on at least one full band, with ``n_bands`` and a Jaccard similarity ``estimate``."""
    sketches = materialize(
        signatures(sets.leaders() if sets.has_many_copies else sets, family)
    )
    pairs = _find_band_matches(sketches, len(family), band_rows)
    if not sets.has_many_copies:
        return pairs
    duplicated_sets = sets.copy_counts().filter("n_copies > 1")
    self_pairs = duplicated_sets.select(
        "id", "id", lit(len(family) // band_rows), lit(1.0)
    )
    return expand_self_join_duplicates(
        pairs, self_pairs.toDF(*pairs.columns), sets.copies
    )


def minhash_join(
    sets: Sets, family: HashFamily, band_rows: int = 3, threshold: float = 0.5
) -> DataFrame:
    """Return LSH candidates with exact Jaccard similarity of at least ``threshold``. Columns match ``similar_sets``.

    With b bands of r hashes, a pair of similarity s is missed with probability (1 - s^r)^b.
    """

    def find_verified_pairs(distinct_sets: Sets) -> DataFrame:
        candidates = _find_bucket_collisions(
            materialize(signatures(distinct_sets, family)), len(family), band_rows
        )
        return verify_pairs(distinct_sets, candidates, JACCARD, threshold)

    return self_join_with_adaptive_dedup(sets, find_verified_pairs).withColumn(
        "similarity", JACCARD.value()
    )
