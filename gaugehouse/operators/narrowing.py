"""Prefilter rows ahead of expensive operations when this can be done without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size limit for broadcasting keys. Each key is estimated as its string length in bytes plus a fixed overhead.
MAX_BROADCAST_BYTES = 32 << 20
BYTES_PER_KEY = 32


def prefilter_if_broadcastable(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Keep rows whose `key` is in `lookup_df` if those keys are small enough to broadcast; otherwise keep all rows.

    Shuffling just to filter would cost more than it saves. The caller's own join, on its much smaller result,
    removes any remaining unmatched rows.
    """
    keys = lookup_df.select(key)
    estimated_bytes = keys.selectExpr(
        f"zeroifnull(sum(octet_length(string({key})) + {BYTES_PER_KEY}))"
    ).first()[0]
    return (
        df.join(F.broadcast(keys), key, "left_semi")
        if estimated_bytes <= MAX_BROADCAST_BYTES
        else df
    )
