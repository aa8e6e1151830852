"""Bit maps of hashed values, to pick rows where they lie instead of
shuffling a large table to join it with a short list.

A map has some 64 bits per value up to a fixed size, so it can be broadcast
whatever the length of the list.  Other rows can share the bit of a value;
they pass too and have to be harmless to what follows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.session import stored

MOST_BITS = 1 << 28
LEAST_BITS = 1 << 12


def marks(df: DataFrame, value: Column) -> np.ndarray:
    """The map with the bit of every row's hashed 64-bit ``value`` set."""
    size = min(MOST_BITS, max(LEAST_BITS, 1 << (64 * df.count()).bit_length()))
    bits = df.select(value.bitwiseAND(F.lit(size - 1)).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("bits"))
    found = words.toArrow()
    out = np.zeros(size // 64, np.int64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out


def marked(known: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether the bit of each value is set."""
    bit = value & (64 * len(known) - 1)
    return (known[bit >> 6] >> (bit & 63)) & 1 == 1


def join_few(df: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """The left join of ``df`` with ``few``, which has partners for a small
    part of its rows.  Only that part is shuffled, and only once: it is stored
    for all later uses.  The other rows are read where they lie."""
    same_type = few.withColumn(key, F.col(key).cast(df.schema[key].dataType))
    known = df.sparkSession.sparkContext.broadcast(marks(same_type, F.xxhash64(key)))

    @F.pandas_udf("boolean")
    def may_match(hashes: pd.Series) -> pd.Series:
        return pd.Series(marked(known.value, hashes.to_numpy()))

    joined = stored(df.filter(may_match(F.xxhash64(key))).join(same_type.hint("merge"), key, "left"), "joined-few")
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in few.schema if f.name != key]
    return df.filter(~may_match(F.xxhash64(key))).select("*", *nothing).unionByName(joined)
