"""Size thresholds above which work is split further. Each can be set in the Spark configuration.

Limits never drop rows: exceeding one selects a different execution strategy with the same result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum rows per key in a single window partition or collected list.
GROUP_ROWS = Limit("spark.nearkin.groupRows", 50_000)

# Maximum vectors per key in a single collected list.
GROUP_VECTORS = Limit("spark.nearkin.groupVectors", 2_000)

# Rows per side of one tile of a many-to-many join.
JOIN_TILE_ROWS = Limit("spark.nearkin.joinTileRows", 2_000)

# Vectors per side of one tile of a matrix product.
VECTOR_TILE_ROWS = Limit("spark.nearkin.vectorTileRows", 50_000)

# Maximum total rows, across all tiles of a comparison, for replicating the input to each tile.
COPIED_ROWS = Limit("spark.nearkin.copiedRows", 1_000_000)

# Maximum items per user (or sets per member) for enumerating all their pairs.
HUB_DEGREE = Limit("spark.nearkin.hubDegree", 500)

# Maximum duplicate sets to compare individually instead of through one representative.
COPIES = Limit("spark.nearkin.copies", 100)

# Broadcast threshold, as the number of elements in a model's larger factor matrix.
BROADCAST_NUMBERS = Limit("spark.nearkin.broadcastNumbers", 1_000_000)

# Uncompressed shuffle bytes per core in each round of a multi-round operation.
ROUND_BYTES = Limit("spark.nearkin.roundBytes", 400_000_000)

# Ratings per block of a factor model. A task holds a whole block in memory.
BLOCK_RATINGS = Limit("spark.nearkin.blockRatings", 5_000_000)

# Co-occurrences (two sets sharing a member) that a task holds in memory.
SHARD_COOCCURRENCES = Limit("spark.nearkin.shardMeetings", 1_500_000)
