"""Pre-filtering for joins of large rows, such as full texts, with a table that matches only a small fraction of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# Bloom filter sizing: the number of keys per 64-bit word, and the number of bits set per key.
KEYS_PER_WORD = 5
BITS_PER_KEY = 4

# Maximum number of filter words to broadcast. Beyond about ten million keys, the false positive rate increases.
MAX_WORDS = 1 << 21


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to split ``df`` into rows whose key may be in ``lookup_df`` and rows whose key is not.

    Neither output is shuffled, and only the first needs an exact join. ``lookup_df`` should already be
    materialized, and the join keys must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = expr(
        f"pmod(shiftright({key_hash}, 32), {min(lookup_df.count() // KEYS_PER_WORD + 1, max_words)})"
    )
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
            for i in range(BITS_PER_KEY)
        )
    )
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed_df = df.withColumn("_word", word_index).join(
        broadcast(bloom_df), "_word", "left"
    )
    might_match = col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed_df.filter(might_match).select(*df.columns), probed_df.filter(
        ~might_match
    ).select(*df.columns)
