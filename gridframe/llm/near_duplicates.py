"""Groups of documents whose word shingles have a high Jaccard similarity.

Two sets that are similar enough share a signature (see ``partenum``), so
sets joined by chains of shared signatures form groups that no link leaves.
Within a group the exact similarity decides.  Equal sets count as one from the
start, and each task sends a set's signatures on once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.llm.common import checkpointed, documents, marked
from gridframe.llm.components import connected_components
from gridframe.llm.partenum import SPARE_BITS, signatures
from gridframe.llm.shingles import ShingleSets, mix, shingle_sets, slices

# Shingles that one task compares; larger groups are cut into chunks of this size, and every two chunks meet once.
CHUNK_SHINGLES = 6_000_000
# Holders of a set's shingles that are counted at once.
MET_AT_ONCE = 1 << 20
# Shingles whose signatures one task sorts in memory; a set has about half as many signatures as shingles.
SIGNED_SHINGLES = 4_000_000


def set_numbers(sets: ShingleSets) -> np.ndarray:
    """A 64-bit number for each set, the same for equal sets; 0 for an empty one."""
    sums = np.zeros(len(sets.sizes), np.uint64)
    filled = sets.sizes > 0
    if filled.any():
        sums[filled] = np.add.reduceat(mix(sets.values), sets.offsets[:-1][filled])
        sums[filled] = mix(sums[filled] + sets.sizes[filled].astype(np.uint64)) | np.uint64(1)
    return sums.view(np.int64)


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            sets = shingle_sets(batch.column(1), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sets.sizes), pa.array(set_numbers(sets))],
                ["doc_id", "text_hash", "n_shingles", "number"])
    return run


def _sign(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, 0):
            sets = shingle_sets(batch.column(0), width)
            numbers = set_numbers(sets)
            _, first = np.unique(numbers, return_index=True)
            first = np.array([i for i in first if numbers[i] not in seen], np.int64)
            seen.update(numbers[first].tolist())
            sets, numbers = sets.take(first), numbers[first]
            row, signature, spare = signatures(sets, percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signature.view(np.int64)), pa.array(numbers[row]), pa.array(spare)], ["signature", "number", "spare"])
    return run


def _telling(signed: DataFrame) -> DataFrame:
    """``signature`` and ``number`` without signatures of a single set, and without the commonest ones of each set.

    Texts that share a passage, but little else, share signatures that many
    texts hold.  A set leaves out as many of these as it can spare, so such
    passages do not chain most of a corpus into one group.
    """
    holders = Window.partitionBy("signature")
    shared = signed.select(
        "*", F.count("*").over(holders).alias("holders"), F.min("number").over(holders).alias("first"),
        F.max("number").over(holders).alias("last")).where("first < last")
    # Several tasks may have sent the same set, so equal rows count once.
    commonest = Window.partitionBy("number", "spare").orderBy(F.desc("holders"), "signature")
    return shared.withColumn("place", F.dense_rank().over(commonest)).where(
        F.col("place") > F.col("spare").bitwiseAND(F.lit((1 << SPARE_BITS) - 1))).select("signature", "number")


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by signature and set: each set with the first one that has the same signature."""
    last, hub = None, None
    for batch in batches:
        if not len(batch):
            continue
        signature, number = (column.to_numpy() for column in batch.columns)
        new = np.ones(len(signature), bool)
        new[1:] = signature[1:] != signature[:-1]
        start = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        first = number[start]
        if signature[0] == last:
            first[start == 0] = hub
        last, hub = signature[-1], first[-1]
        pairs = np.unique(np.stack([first, number], 1)[first != number], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["one", "other"])


def linked_sets(sets: ShingleSets, percent: int) -> np.ndarray:
    """For every set, a set of its component under ``percent`` / 100 similarity: the one it was reached from first.

    Sets are reached from one another breadth first.  Each is compared with
    those that are not reached yet and share a shingle with it.
    """
    sizes = sets.sizes
    n = len(sizes)
    order = np.argsort(sets.values, kind="stable")
    ranked = sets.values[order]
    same = ranked[1:] == ranked[:-1]
    del ranked
    # Only shingles that several sets hold can link them, so the others are left out from here on.
    new = np.ones(len(order), bool)
    new[1:] = ~same
    common = ~new
    common[:-1] |= same
    order, new = order[common], new[common]
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(order)))
    run = np.full(len(sets.values), -1, np.int32)
    run[order] = np.cumsum(new, dtype=np.int32) - 1
    holders = np.repeat(np.arange(n, dtype=np.int32), sizes)[order]
    del order, new, common, same
    root = np.full(n, -1, np.int64)

    def meetings(runs: np.ndarray) -> np.ndarray:
        """The holders of these shingles that are not reached yet, once for each shingle."""
        count = lengths[runs]
        met = holders[np.repeat(starts[runs] - (np.cumsum(count) - count), count) + np.arange(count.sum())]
        return met[root[met] < 0]

    for seed in range(n):
        if root[seed] >= 0:
            continue
        root[seed] = seed
        queue = [seed]
        while queue:
            at = queue.pop()
            runs = run[sets.offsets[at]:sets.offsets[at + 1]]
            runs = runs[runs >= 0]
            if not len(runs):
                continue
            ends = np.cumsum(lengths[runs])
            if ends[-1] <= MET_AT_ONCE:
                shared = np.bincount(meetings(runs))
            else:
                parts = np.split(runs, np.searchsorted(ends, np.arange(MET_AT_ONCE, ends[-1], MET_AT_ONCE)))
                shared = reduce(np.add, (np.bincount(meetings(part), minlength=n) for part in parts))
            other = np.flatnonzero(shared)
            shared = shared[other]
            near = other[100 * shared >= percent * (sizes[at] + sizes[other] - shared)]
            root[near] = seed
            queue.extend(near.tolist())
    return root


def _joined_sets(batches: list[pa.RecordBatch], width: int) -> ShingleSets:
    """The shingle sets of the texts in all batches, in order."""
    parts = [shingle_sets(part.column(0), width) for part in slices(batches, 0)]
    sizes = np.concatenate([part.sizes for part in parts])
    return ShingleSets(np.concatenate([part.values for part in parts]), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))


def _compare(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        sets = _joined_sets(table.select(["text"]).to_batches(), width)
        number = table.column("number").to_numpy()
        # Where a doc_id is repeated, the join also brought its other texts.
        own = np.flatnonzero(set_numbers(sets) == number)
        if len(own) < len(number):
            sets, number = sets.take(own), number[own]
        root = linked_sets(sets, percent)
        away = root != np.arange(len(root))
        return pa.table({"one": number[root[away]], "other": number[away]})
    return run


def _cut_by_size(members: DataFrame, percent: int) -> DataFrame:
    """Members of groups too large for one task, regrouped with those of about their size.

    Two sets of the wanted similarity differ in size by a factor of at most
    100 / ``percent``.  A size range spans twice that factor on a logarithmic
    scale, so a set joins its own range and, if a partner can lie there, the next.
    """
    reach = log(100 / percent)
    step = max(2 * reach, 0.01)
    size = F.log(F.col("n").cast("double"))
    ranges = F.sequence(F.floor(size / step), F.floor((size + reach + 1e-9) / step))
    large = members.groupBy("group").agg((F.sum("n") > CHUNK_SHINGLES).alias("large"))
    return members.join(large, "group").select(
        "doc_id", "number", "n", "group", "large",
        F.explode(F.when(F.col("large"), ranges).otherwise(F.array(F.lit(0).cast("long")))).alias("range")).select(
        "doc_id", "number", "n", F.when(F.col("large"), F.xxhash64("group", "range")).otherwise(F.col("group")).alias("group"))


def _classes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``class`` of every row; rows of one class are linked.

    A text without words gets the class number 0, which it shares with all others of its kind.
    """
    texts = docs.select("doc_id", "text")
    key = dict(texts.dtypes)["doc_id"]
    known = checkpointed(texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        _describe(width), f"doc_id {key}, text_hash long, n_shingles long, number long"))
    parts = 1 + (known.agg(F.sum("n_shingles")).first()[0] or 0) // SIGNED_SHINGLES
    signed = texts.select("text").mapInArrow(_sign(width, percent), "signature long, number long, spare long").repartition(
        parts, "signature")
    shared = _telling(signed).repartition("signature").sortWithinPartitions("signature", "number").mapInArrow(
        _meet, "one long, other long")
    groups = checkpointed(connected_components(shared, "one", "other").withColumnsRenamed(
        {"node": "number", "component": "group"}))

    members = known.groupBy("number").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n")).join(groups, "number")
    members = checkpointed(_cut_by_size(checkpointed(members), percent))
    total = members.agg(F.sum("n")).first()[0] or 0
    bins = 1 + total // CHUNK_SHINGLES
    sizes = members.groupBy("group").agg(F.ceil(F.sum("n") / CHUNK_SHINGLES).cast("int").alias("chunks"))
    large = F.col("chunks") > 1
    own = F.pmod(F.xxhash64("number"), F.col("chunks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda x: F.struct(
        F.col("group").alias("bin"), F.least(own, x).alias("low"), F.greatest(own, x).alias("high")))
    alone = F.array(F.struct(F.pmod(F.xxhash64("group"), F.lit(bins)).alias("bin"), F.lit(-1).alias("low"), F.lit(-1).alias("high")))
    dealt = members.join(sizes, "group").select(
        "doc_id", "number", F.explode(F.when(large, others).otherwise(alone)).alias("task"))
    named = marked(texts.where("text is not null"), [F.col("doc_id")], members, [F.col("doc_id")], "wanted")
    first_rows = named.where("wanted").drop("wanted").join(dealt, "doc_id")
    links = first_rows.select("task.*", "number", "text").groupBy("bin", "low", "high").applyInArrow(
        _compare(width, percent), "one long, other long")
    linked = connected_components(links, "one", "other").withColumnsRenamed({"node": "number", "component": "class"})

    # Sets without links are a class of their own.
    return known.join(linked, "number", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("class", "number").alias("class"))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links of at least ``percent`` / 100 Jaccard similarity of ``width``-word shingles.

    Reads ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links, itself
    included.  Texts without words are linked with nothing; a null text has no
    words.  Repeated rows are equal sets like other copies.
    """
    placed = _classes(docs, width, percent).withColumn("class", F.struct(
        F.col("class").alias("number"), F.when(F.col("n_shingles") == 0, F.col("doc_id")).alias("empty")))
    heads = placed.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return placed.join(heads, placed["class"].eqNullSafe(heads["class"])).select("doc_id", "n_shingles", "component_id")


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that with the smallest ``doc_id``.

    Where that document has several texts in the group, the one with the
    smallest hash stays, and of rows that repeat both, any one.  Texts without
    words are near duplicates of nothing, so only their repeated rows go.
    """
    placed = _classes(docs, width, percent)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    rows = checkpointed(placed.groupBy(row.alias("row")).agg(
        F.first("class").alias("class"), F.max("n_shingles").alias("n"), F.count("*").alias("times")))
    heads = rows.where("n > 0").groupBy("class").agg(F.min("row").alias("head"))
    # Most rows stay as they are, so only the others are looked up.
    gone = rows.where("n > 0").join(heads, "class").where("row != head").select("row")
    repeated = rows.where("times > 1").select("row").join(gone, "row", "left_anti")

    changed = checkpointed(gone.withColumn("repeated", F.lit(False)).unionByName(repeated.withColumn("repeated", F.lit(True))))
    mark = "near_duplicate_mark"
    seen = marked(docs, [F.col("doc_id"), F.xxhash64("text")], changed, [F.col("row.doc_id"), F.col("row.text_hash")], mark)

    def among(keys: DataFrame, how: str) -> DataFrame:
        looked_up = seen.where(mark).drop(mark)
        return looked_up.join(keys, looked_up["doc_id"].eqNullSafe(keys["row.doc_id"]) & (
            F.xxhash64(looked_up["text"]) == keys["row.text_hash"]), how)

    return seen.where(~F.col(mark)).drop(mark).unionByName(among(changed, "left_anti")).unionByName(
        among(changed.where("repeated"), "left_semi").dropDuplicates(["doc_id", "text"]))


def similar_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The groups of all stored documents by four-word shingles at a similarity of 0.85."""
    return similar_documents(documents(spark, root, "doc_id", "text"), 4, 85)
