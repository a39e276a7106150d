"""Seeded, partitioning-independent sampling and exact-size train/test splits.

Every row gets a 53-bit hash of the seed and its content; the rows with the k smallest hashes are
chosen. The largest hash among them is an exact order statistic computed from bounded slices, so no
task ever sorts or numbers the table, and the choice does not depend on how Spark partitions it.
Copies of a row have the same hash. Only where the limit runs through such a group is it split, by the next key.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import order_statistics, rank_target

_HASH_BITS = (1 << 53) - 1


def row_hash(seed: int, identity: Column) -> Column:
    """Hash in [0, 2^53) of the seed and a row identity, exact as a double."""
    return F.xxhash64(F.lit(seed), identity).bitwiseAND(F.lit(_HASH_BITS)).cast("double")


def _smallest(df: DataFrame, keys: Sequence[str], seed: int, k: int, n: int) -> Column:
    """Whether a row is among the ``k`` of ``n`` rows with the smallest hashes of the first key, ties by the next ones."""
    if k <= 0 or k >= n:
        return F.lit(k > 0)
    if not keys:
        raise ValueError(f"{n} rows have the same keys, and {k} of them would have to be chosen")
    h = row_hash(seed, F.col(keys[0]))
    limit = F.lit(order_statistics(df.select(h.alias("_h")), "_h", [rank_target("t", k, k / n)]).first()["t"])
    sizes = df.agg(F.count_if(h < limit).alias("below"), F.count_if(h == limit).alias("tied")).first()
    return (h < limit) | ((h == limit) & _smallest(df.where(h == limit), keys[1:], seed, k - sizes["below"], sizes["tied"]))


def exact_split(df: DataFrame, keys: str | Sequence[str], test_share: float = 0.2, seed: int = 42,
                min_rows: int = 20, flag: str = "is_test") -> DataFrame:
    """Add ``flag``: exactly ceil(test_share * n) rows are True, chosen by seeded hash.

    ``keys`` together tell all rows apart; the later ones are used for rows that share the first.
    """
    if not 0.05 <= test_share <= 0.5:
        raise ValueError("test_share must lie between 0.05 and 0.5")
    n = df.count()
    if n < min_rows:
        raise ValueError(f"need at least {min_rows} rows to split, got {n}")
    return df.withColumn(flag, _smallest(df, [keys] if isinstance(keys, str) else keys, seed, math.ceil(test_share * n), n))


def seeded_sample(df: DataFrame, keys: str | Sequence[str], n: int = 50_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for the same input and seed; ``keys`` as in ``exact_split``."""
    if n < 100:
        raise ValueError("sample size must be at least 100")
    rows = df.count()
    return df.where(_smallest(df, [keys] if isinstance(keys, str) else keys, seed, n, rows))
