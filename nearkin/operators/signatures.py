"""Random-hyperplane signatures for vectors and sets, and search by Hamming distance.

The fraction of bits that differ between two signatures estimates the angle between the original vectors
divided by pi (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", STOC 2002).
"""

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, col, count, lit, xxhash64

from nearkin import limits
from nearkin.functions import bits
from nearkin.functions.arrays import get_list_offsets, to_list_array
from nearkin.operators.hamming_search import nearest_signatures
from nearkin.operators.joins import join_pair_attributes
from nearkin.operators.pairs import PAIR_COLUMNS
from nearkin.operators.ranking import top_k
from nearkin.operators.sets import Sets
from nearkin.operators.tiles import min_passing_score
from nearkin.operators.vector_join import match_order, with_cosine
from nearkin.workspace import materialize, repartition_for_compute


def compute_vector_signatures(
    vectors: DataFrame, planes: np.ndarray, word_bits: int = bits.WORD_BITS
) -> DataFrame:
    """Return ``id`` and ``signature`` for each vector, with one bit per row of ``planes``."""
    return vectors.select(
        "id", bits.hyperplane_signature("vec", planes, word_bits).alias("signature")
    )


def compute_set_signatures(
    sets: Sets, n_bits: int, seed: int, word_bits: int = bits.WORD_BITS
) -> DataFrame:
    """Return ``id``, ``size`` and ``signature`` for each set, treating it as a binary vector over all members.

    Neither the vector nor the hyperplanes are built: each member's weights are derived from its hash.
    """
    signatures = sets.sizes.fold(
        sets.members,
        xxhash64(lit(seed), "member"),
        limits.GROUP_ROWS.of(sets.members),
        summarise=lambda hashes: _sum_member_weights(hashes, n_bits),
        combine=F.sum,
        finish=lambda sums: bits.sign_bits(sums, word_bits),
    )
    return signatures.withColumnRenamed("result", "signature")


def _sum_member_weights(hashes: Column, n_bits: int) -> Column:
    """Sum the members' Gaussian weights per bit. Weights are integers, so summation order cannot change a sign."""
    quantiles = np.array(
        [
            round(10_000 * NormalDist().inv_cdf((byte + 0.5) / 256))
            for byte in range(256)
        ]
    )

    @arrow_udf("array<bigint>")
    def sum_weights(hash_lists: pa.Array) -> pa.Array:
        states = hash_lists.flatten().to_numpy().view(np.uint64)
        offsets = get_list_offsets(hash_lists)[:-1]
        sums = []
        for step in range(1, math.ceil(n_bits / 8) + 1):
            random_bytes = (
                bits.splitmix64(states, step)
                .astype("<u8")
                .view(np.uint8)
                .reshape(-1, 8)
            )
            sums.append(np.add.reduceat(quantiles[random_bytes], offsets))
        return to_list_array(np.hstack(sums)[:, :n_bits])

    return sum_weights(hashes)


def summarise_signature_buckets(vectors: DataFrame, planes: np.ndarray) -> DataFrame:
    """Return ``bucket_key`` (the set bit positions), ``size`` and ``first_id`` per distinct single-word signature."""
    words = compute_vector_signatures(vectors, planes, len(planes)).select(
        "id", col("signature")[0].alias("word")
    )
    buckets = words.groupBy("word").agg(
        count("*").alias("size"), F.min("id").alias("first_id")
    )
    bucket_key = array_join(
        bits.set_bit_positions(col("word"), len(planes)).cast("array<string>"), ","
    )
    return buckets.select(bucket_key.alias("bucket_key"), "size", "first_id")


class VectorSignatureIndex:
    """A reusable index of ``vectors`` and their materialized signatures for the given ``planes``."""

    def __init__(self, vectors: DataFrame, planes: np.ndarray):
        self.vectors = vectors
        self.planes = planes
        self.n_bits = len(planes)
        self.signatures = materialize(compute_vector_signatures(vectors, planes))

    def nearest_by_hamming(
        self, queries: DataFrame, k: int, min_estimate: float = -1.0
    ) -> DataFrame:
        """Find the ``k`` nearest rows ``id_b`` per query ``id_a``, with ``place``, ``hamming`` and ``estimate``."""
        query_signatures = materialize(compute_vector_signatures(queries, self.planes))
        matches = nearest_signatures(
            query_signatures,
            self.signatures,
            k,
            bits.max_hamming_distance(min_estimate, self.n_bits),
        )
        estimate = bits.estimate_cosine(col("hamming"), self.n_bits)
        return matches.select(
            "id_a", "place", "id_b", "hamming", estimate.alias("estimate")
        )

    def nearest_reranked(
        self, queries: DataFrame, k: int, threshold: float, n_candidates: int
    ) -> DataFrame:
        """Retrieve candidates by Hamming distance, then keep the top ``k`` per query by exact cosine similarity."""
        candidates = repartition_for_compute(
            self.nearest_by_hamming(queries, n_candidates).select(*PAIR_COLUMNS), "id_a"
        )
        scored = with_cosine(candidates, queries, self.vectors)
        return top_k(
            scored.filter(col("similarity") >= min_passing_score(threshold)),
            "id_a",
            match_order(),
            k,
        )

    def score_pairs(self, pairs: DataFrame) -> DataFrame:
        """Return exact cosine ``similarity``, ``signature_a`` and ``signature_b`` for pairs with both ids indexed."""
        return join_pair_attributes(
            with_cosine(pairs.select(*PAIR_COLUMNS), self.vectors, self.vectors),
            self.signatures,
        )


def pair_hamming_distance(n_bits: int) -> Column:
    """Return the Hamming distance between the first ``n_bits`` bits of ``signature_a`` and ``signature_b``."""
    return bits.hamming_distance(col("signature_a"), col("signature_b"), n_bits)
