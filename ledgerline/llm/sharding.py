"""Rendezvous hashing of record keys over weighted shards.

Every (key, shard) pair has a pseudo-random score that favours heavier shards;
a record belongs to the shard of its highest score. The choice depends on the
key and the shard list alone, so adding a shard moves rows only into the new one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import number_within, spread
from ledgerline.session import fresh_dir


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) that wins ``key``; null keys share one shard. Weights must be positive."""
    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")

    def score(shard: int, weight: float) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((F.lit(-float(weight)) / F.ln(unit)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[score(s, w) for s, w in enumerate(weights)]))["shard"]


def shard_records(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard`` (with one more
    shard of mean weight). Existing columns of these names are replaced; no row is dropped.

    Repeated keys stay in one shard; an empty table gives an empty result.
    """
    df = df.drop("shard", "slot", "grown_shard")
    grown = [*weights, sum(weights) / len(weights)]
    placed = (df.withColumn("shard", rendezvous_shard(F.col(key), weights))
              .withColumn("grown_shard", rendezvous_shard(F.col(key), grown)))
    bands = spread(df.count())
    return number_within(placed, "shard", F.pmod(F.xxhash64(F.lit(7), F.col(key)), F.lit(bands)), [key], "slot")


def write_shards(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Write the records as one folder per shard under the shared folder and read them back."""
    path = fresh_dir(df.sparkSession, "shards")
    shards = shard_records(df, key, weights)
    shards.write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(shards.schema).parquet(path)
