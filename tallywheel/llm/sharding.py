"""Sharding by weighted rendezvous hashing.

Each (key, shard) pair gets a pseudorandom score, scaled by the shard's weight, and the key is assigned to the
highest-scoring shard. A score depends only on that key and shard, so keys move only to an added shard or from a
removed one. Each shard's expected fraction of the keys equals its fraction of the total weight.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywheel.functions.numeric import quoted
from tallywheel.llm.columns import pack_input_columns, unpack_input_columns
from tallywheel.llm.hot_keys import with_offset


def equal_shard_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``n_shards - 1``."""
    return dict.fromkeys(range(n_shards), 1.0)


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard assigned to a key.

    Keys are hashed as strings, so widening an id's type does not change its shard. Null is a valid key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "Sharding needs at least one shard, and a positive, finite weight for each."
        )
    float_weights = [float(weight) for weight in weights.values()]
    shards = F.arrays_zip(
        F.lit(list(weights)).alias("shard"), F.lit(float_weights).alias("weight")
    )

    def score_shard(candidate: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), candidate["shard"]), 12
        )
        uniform = (hash_bits + 0.5) / float(1 << 52)
        return F.struct(
            (-candidate["weight"] / F.log(uniform)).alias("bid"),
            candidate["shard"].alias("shard"),
        )

    return F.array_max(F.transform(shards, score_shard))["shard"]


def assign_shards(
    df: DataFrame, key_col: str, weights: Mapping[int, float]
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the whole row, which gives a deterministic pseudorandom order and lets a shard be
    numbered in parallel, even if one hot key fills it. Rows with equal keys, including null, share a shard. Duplicate
    rows are preserved and get adjacent slots.
    """
    hashable_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    sharded_df = pack_input_columns(
        df,
        shard=rendezvous_shard(F.col(key_col), weights),
        place=F.xxhash64(*hashable_cols),
    )
    max_shard_fraction = max(weights.values()) / sum(weights.values())
    numbered_df = with_offset(
        sharded_df, "shard", ["place"], F.lit(1), max_shard_fraction
    )
    return unpack_input_columns(
        numbered_df.withColumnRenamed("offset", "slot"), "shard", "slot"
    )


def write_shards(
    df: DataFrame, key_col: str, weights: Mapping[int, float], path: str
) -> DataFrame:
    """Write the rows to a new directory as ``shard=<n>/*.parquet``, each file sorted by slot, and read them back."""
    sharded_df = assign_shards(df, key_col, weights)
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)
