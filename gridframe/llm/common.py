"""What several corpus operations need: shared checkpoints and gapless numbering."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows of one group are numbered in so many independent parts.
NUMBERING_PARTS = 1024
# Bits that tell which keys a table may hold; sent to all tasks as at most a 64th as many rows.
MARK_BITS = 1 << 24


def checkpointed(df: DataFrame) -> DataFrame:
    """Store a result in the cluster's checkpoint folder and cut its lineage.

    The folder is the session's ``spark.checkpoint.dir``.  Only where that is
    unset (a local session) a temporary folder takes its place.
    """
    spark = df.sparkSession
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridframe-checkpoints-"))
    return df.checkpoint()


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The stored documents, narrowed to ``columns``."""
    return stored(spark, root, "documents", *columns)


def stored(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """A stored table, narrowed to ``columns``."""
    table = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return table.select(*columns) if columns else table


def numbered(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... without gaps within each value of ``group`` (never null).

    A group is spread over parts by a hash of ``order`` and every part is
    sorted by itself, so a group may hold any share of the rows.  The parts'
    sizes, at most ``NUMBERING_PARTS`` a group, tell where each part starts.
    Meant for a bounded number of groups.  Rows that agree on all of ``order``
    may swap numbers.
    """
    part, start = f"{name}_part", f"{name}_start"
    spread = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PARTS)).cast("int"))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy(group, part).count().select(
        group, part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(start))
    inside = Window.partitionBy(group, part).orderBy(*order)
    return (spread.withColumn(name, F.row_number().over(inside).cast("long") - 1)
            .join(F.broadcast(starts), [group, part])
            .withColumn(name, F.col(name) + F.col(start))
            .drop(part, start))


def marked(df: DataFrame, key: Sequence[Column], others: DataFrame, other_key: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: false only where no row of ``others`` has the same key, true for all others and a few more.

    Rows marked false need not be shuffled for a join with ``others``, which
    pays where rows are wide and few of them have a partner.  The keys are
    hashed to ``MARK_BITS`` bits, so what tasks hold of them is bounded; with
    very many keys more rows are marked than have a partner.
    """
    word, bits = f"{name}_word", f"{name}_bits"

    def place(columns: Sequence[Column]) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(MARK_BITS))

    at = place(other_key)
    words = others.groupBy(F.shiftright(at, 6).alias(word)).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))).alias(bits))
    at = place(key)
    return (df.withColumn(word, F.shiftright(at, 6)).join(F.broadcast(words), word, "left")
            .withColumn(name, F.coalesce(F.getbit(bits, at.bitwiseAND(F.lit(63)).cast("int")) == 1, F.lit(False)))
            .drop(word, bits))


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new path for files that all executors and the driver can reach, in the checkpoint folder."""
    top = spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="gridframe-")
    return f"{top.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
