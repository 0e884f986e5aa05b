"""Reproducible shuffle into equal shards by a permutation of global row numbers.

A Feistel network permutes the numbers ``0 .. 4^k - 1``, whatever its round function is. Walking
its cycles until a value is below the number of rows gives a permutation of exactly those. A
row's shard and slot thus follow from its number alone, and the inverse finds the row at any
place, without a stored shuffle order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genrekit.operators.ordering import sequential_ids

SHARDS = 8
SEED = 20_250_101
ROUNDS = 6


def _mixed(half: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit finaliser (xor-shift and multiply) of each value and a round key."""
    x = half ^ np.uint64(key)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _round_keys(seed: int) -> list[int]:
    return [int(k) for k in np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)]


def permute(numbers: np.ndarray, n_rows: int, seed: int = SEED, inverse: bool = False):
    """Where each row number goes in the shuffle of ``n_rows`` rows, or where it came from."""
    half_bits = max(1, ((n_rows - 1).bit_length() + 1) // 2)
    shift, mask = np.uint64(half_bits), np.uint64((1 << half_bits) - 1)
    keys = _round_keys(seed)
    out = np.array(numbers, np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        if inverse:
            for key in reversed(keys):
                left, right = right ^ (_mixed(left, key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (_mixed(right, key) & mask)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= n_rows]
    return out.astype(np.int64)


def assign_shards(
    docs: DataFrame, order_cols: list[str], shards: int = SHARDS, seed: int = SEED
) -> DataFrame:
    """``docs`` with ``shard`` (int) and ``slot`` (long), the row's place in its shard from 0.

    Rows are numbered by ``order_cols``, nulls first. Shard sizes differ by at most one row.
    Reruns over the same rows agree; rows equal in all these columns may swap their places.
    Columns of ``docs`` that are named ``shard`` or ``slot`` are replaced.
    """
    kept = docs.drop("shard", "slot")
    numbered = sequential_ids(kept, order_cols, "_row")
    n_rows = numbered.count()

    @F.pandas_udf(T.LongType())
    def place(rows: pd.Series) -> pd.Series:
        return pd.Series(permute(rows.to_numpy(), n_rows, seed))

    placed = numbered.withColumn("_place", place("_row"))
    return placed.select(
        *[F.col(f"`{c}`") for c in kept.columns],
        F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.expr(f"_place div {shards}").alias("slot"),
    )
