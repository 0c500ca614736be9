"""Deterministic hash-based sampling."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SAMPLE_HASH_BITS = 53


def is_sampled(fraction: float, seed: int, *key_cols: str) -> Column:
    """Sample each distinct key with probability ``fraction``, regardless of row order or partitioning."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}.")
    key_hash = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - SAMPLE_HASH_BITS)
    return key_hash < int(fraction * 2**SAMPLE_HASH_BITS)
