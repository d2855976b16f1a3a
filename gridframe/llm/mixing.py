"""Sources interleaved so that every stretch of the corpus keeps their target weights.

A document is the unit of work of a fair schedule.  The i-th document (from 0)
of a stream that gets the share p of all turns is released at turn i / p and
due at turn (i + 1) / p, and the earliest deadline goes first.  Of two streams,
that order has a closed form: a document waits for those of its own stream
before it and for the other stream's with earlier deadlines.  So the sources
are paired like players of a tournament, winners of one level being one stream
on the next, and every document finds its turn by itself from one step a level.

A level puts a stream less than one document off its share, and there are at
most 64 levels.  So at any point each source is less than a block of
``BLOCK_ROWS`` documents off its exact weight, however many sources there are.
One that runs dry leaves its turns to the others, whose shares grow in
proportion.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.llm.common import checkpointed, documents

# Documents in a block of the mixed corpus.
BLOCK_ROWS = 64
# Sources are numbered in so many parts altogether, and one more each.
NUMBERING_PARTS = 8192
# Tables of so many sources are sent to every task (some 10 MB); larger ones are joined as the planner sees fit.
BROADCAST_SOURCES = 10_000
# Weights are whole parts of this sum, so that deadlines compare exactly.
WEIGHT_PARTS = 10**12
# No corpus has so many documents: turns beyond it, those of vanishing weights, all come last.
LAST_TURN = 10**15


def _matches(sources: DataFrame, levels: int) -> DataFrame:
    """For each source, the streams it meets on its way up the tournament.

    Returns ``leaf`` and ``path``: by level, whether its side wins ties, the
    weight of its own side and that of the other.  Levels without another side
    are left out.
    """
    climbed = sources.select("phase", "leaf", "weight", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level"))
    climbed = climbed.withColumn("match", F.expr("shiftright(leaf, level + 1)")).withColumn(
        "first", F.expr("shiftright(leaf, level) % 2 = 0"))
    sides = climbed.groupBy("phase", "level", "match").agg(
        F.sum(F.when(F.col("first"), F.col("weight"))).alias("left"),
        F.sum(F.when(~F.col("first"), F.col("weight"))).alias("right")).where("left is not null and right is not null")
    met = climbed.join(sides, ["phase", "level", "match"]).select("leaf", F.struct(
        "level", "first", F.when(F.col("first"), F.col("left")).otherwise(F.col("right")).alias("own"),
        F.when(F.col("first"), F.col("right")).otherwise(F.col("left")).alias("other")).alias("step"))
    return met.groupBy("leaf").agg(F.array_sort(F.collect_list("step")).alias("path"))


def _turn(place: Column, path: Column) -> Column:
    """The turn of a source's document number ``place`` when the earliest deadline always goes first."""
    def merged(turn: Column, step: Column) -> Column:
        # Deadlines are (turn + 1) / share.  So many of the other side's fall before this one, in whole numbers:
        # a rounding error between two small sources would grow with every level.
        ahead = (turn + 1).cast("decimal(18,0)") * step["other"].cast("decimal(14,0)") - F.when(step["first"], 1).otherwise(0)
        far = (turn + 1).cast("double") * step["other"] / step["own"] > LAST_TURN
        return F.when(far, F.lit(LAST_TURN)).otherwise(
            F.least(turn + F.call_function("div", ahead, step["own"].cast("decimal(14,0)")), F.lit(LAST_TURN)))

    return F.when(path.isNull(), place).otherwise(F.aggregate(path, place, merged))


def _schedule(docs: DataFrame, weights: Mapping[str, float] | None, flatten: float) -> tuple[DataFrame, bool]:
    """Each source's phase and path through the tournament, and whether the table is small.

    All sources with a weight share the first phase.  Those without one follow
    in the second, in proportion to their documents.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("rows"))
    if weights:
        given = F.from_json(F.lit(json.dumps({name: float(weight) for name, weight in weights.items()})), "map<string,double>")
        wanted = docs.sparkSession.range(1).select(F.explode(given).alias("name", "wanted"))
        counts = counts.join(wanted, F.col("source").cast("string") == F.col("name"), "left")
    else:
        counts = counts.withColumn("wanted", F.pow(F.col("rows").cast("double"), F.lit(flatten)))
    weighted = F.coalesce(F.col("wanted") > 0, F.lit(False))
    sources = checkpointed(counts.select(
        F.struct("source").alias("of"), "rows", F.when(weighted, 0).otherwise(1).alias("phase"),
        F.when(weighted, F.col("wanted")).otherwise(F.col("rows")).alias("share"),
        F.monotonically_increasing_id().alias("leaf")))
    number, total, last, first_sum, second_sum = sources.agg(
        F.count("*"), F.sum("rows"), F.max("leaf"), *[F.sum(F.when(F.col("phase") == n, F.col("share"))) for n in (0, 1)]).first()
    phase_sum = F.when(F.col("phase") == 0, F.lit(first_sum or 1.0)).otherwise(F.lit(second_sum or 1.0))
    weight = F.greatest(F.round(F.col("share") / phase_sum * WEIGHT_PARTS).cast("long"), F.lit(1))
    paths = _matches(sources.withColumn("weight", weight), max((last or 0).bit_length(), 1))
    return sources.join(paths, "leaf", "left").select(
        "of", "phase", "path", F.ceil(F.col("rows") * (NUMBERING_PARTS / (total or 1))).alias("parts")), number <= BROADCAST_SOURCES


def mix_times(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.7) -> DataFrame:
    """All rows of ``docs`` with ``mix_time``; sorted by it, they keep every source at its target weight.

    ``weights`` names the target weight of each source; those it leaves out
    come after all others.  Without it, a source weighs its number of documents
    to the power ``flatten``, which lifts small sources.  A null source is a
    source like others.  Repeated rows each get a turn of their own.
    """
    schedule, small = _schedule(docs, weights, flatten)

    def sent(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if small else table

    # The row travels as one column, so its other columns may have any names.
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "doc_id",
                        F.struct("source").alias("mix_source"))
    spread = named.join(sent(schedule.select("of", "parts")), F.col("mix_source") == F.col("of")).drop("of").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    # A source's documents are numbered without gaps: within each part, and on from the parts before it.
    before = Window.partitionBy("mix_source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy("mix_source", "part").count().select(
        "mix_source", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    # The paths join here, after the rows' shuffle, which so stays narrow.
    starts = starts.join(schedule.select(F.col("of").alias("mix_source"), "phase", "path"), "mix_source")
    inside = Window.partitionBy("mix_source", "part").orderBy("doc_id")
    placed = spread.withColumn("place", F.row_number().over(inside) - 1).join(sent(starts), ["mix_source", "part"])
    turn = F.col("phase") * F.lit(2 * LAST_TURN) + _turn(F.col("start") + F.col("place"), F.col("path"))
    return placed.select(*[F.col(f"document.`{c}`") for c in docs.columns if c != "mix_time"], turn.alias("mix_time"))


def in_mixed_order(timed: DataFrame) -> DataFrame:
    """Rows with a ``mix_time`` sorted by it, over all partitions."""
    return timed.repartitionByRange("mix_time", "doc_id").sortWithinPartitions("mix_time", "doc_id")


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.7) -> DataFrame:
    """Give every document its place in a corpus mixed to target weights (see ``mix_times``).

    Returns all rows of ``docs`` with ``mix_slot`` (the block's turn, from 0)
    and ``mix_rank`` (the document's place in its block).  Every block but the
    last holds ``BLOCK_ROWS`` documents.
    """
    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "doc_id", "source")
    # Stored, the partitions stay as they are while their rows are counted and numbered.
    ordered = checkpointed(in_mixed_order(mix_times(kept, weights, flatten)).select("document")).withColumn(
        "row", F.monotonically_increasing_id())
    # The upper bits of a row's id are its partition's number, the lower 33 its place there.
    ordered = ordered.select("document", F.shiftright("row", 33).alias("part"), F.col("row").bitwiseAND((1 << 33) - 1).alias("place"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("place")
    return ordered.join(F.broadcast(starts), "part").select(
        *[F.col(f"document.`{c}`") for c in docs.columns if c not in ("mix_slot", "mix_rank")],
        F.floor(place / BLOCK_ROWS).alias("mix_slot"), (place % BLOCK_ROWS).alias("mix_rank"))


def mix_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The mixed order of all stored documents."""
    return mix_sources(documents(spark, root, "doc_id", "source"))
