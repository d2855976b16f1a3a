"""Documents dealt to shards by jump consistent hashing.

The shard follows from the document's key and the number of shards alone: no
table of shards is kept, and when one shard is added, only the share of keys
that it takes over moves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.llm.common import documents, numbered

SHARDS = 16


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each 64-bit key."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    active = np.arange(len(state))
    while len(active):
        state[active] = state[active] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[active] >> np.uint64(33)).astype(np.float64) + 1.0
        target = ((shard[active] + 1) * (2.0**31 / draw)).astype(np.int64)
        stays = target >= shards
        active, target = active[~stays], target[~stays]
        shard[active] = target
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Column form of :func:`jump_hash`; a null key counts as key 0."""
    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards), dtype="int32")

    return place(F.coalesce(key.cast("long"), F.lit(0).cast("long")))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every document in a shard, at a slot of its own.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``law`` (always
    ``key``), ``shard``, ``slot`` (gapless from 0 in each shard) and
    ``grown_shard``, the shard if there were one more.  A null text counts as
    empty; rows with one key share a shard; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = rows.select("*", F.lit("key").alias("law"), shard_of(F.col("doc_id"), shards).alias("shard"))
    slotted = numbered(placed, "shard", ["doc_id", "size", "text_crc32"], "slot")
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                          shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))


def shard_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents in 16 shards."""
    return shard_documents(documents(spark, root, "doc_id", "text"))
