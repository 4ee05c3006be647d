"""Repeatable, content-independent assignment of packets to training shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SHARDS = 16_384
DEFAULT_SEED = 0


def shard_of(num_shards: int = NUM_SHARDS, seed: int = DEFAULT_SEED) -> Column:
    """Shard number in 0..num_shards-1 from a seeded 64-bit hash of (path, pkt_idx).

    It depends only on the packet's key and the seed, never on its bytes or label, and
    is the same on every run; the hash spreads keys evenly over the shards.
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.col("path"), F.col("pkt_idx"))
    return F.pmod(h, F.lit(num_shards)).cast("int")


def random_sharding(keys: DataFrame, num_shards: int = NUM_SHARDS, seed: int = DEFAULT_SEED) -> DataFrame:
    return keys.select("path", "pkt_idx", shard_of(num_shards, seed).alias("shard"))
