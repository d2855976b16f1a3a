"""Conversations that begin alike, merged into one tree of their turns.

Many conversations share a system prompt or their first turns.  Each distinct
sequence of first turns is a node of a prefix tree, which tells how much a
cache of prefixes would save.  Every task inserts its conversations into a
z-fast trie: a compacted trie whose nodes are found by the hash of one prefix
each, so that a conversation of n turns meets its place after about log n
lookups.  The edges are then expanded to one row a turn and added up over all
tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.llm.common import checkpointed

# A longer conversation is cut into stretches of so many turns, which different tasks insert.
STRETCH = 1024
# A trie is emptied into rows when it holds so many turns.
TRIE_TURNS = 1_000_000
# Ids are joined into texts for so many neighbouring numbers at once.
ID_RANGE = 1 << 16
_KEY = 16  # bytes of a prefix's hash


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the greatest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class _Node:
    """An edge of the trie and the prefix that it leads to."""

    __slots__ = ("keys", "sizes", "start", "low", "high", "parent", "totals", "least")

    def __init__(self, keys: bytes, sizes: np.ndarray, start: int, low: int, high: int, parent: _Node | None):
        self.keys, self.sizes, self.start = keys, sizes, start
        self.low, self.high, self.parent = low, high, parent
        self.totals, self.least = (0, 0), None

    def key(self, length: int) -> bytes:
        return self.keys[length * _KEY:(length + 1) * _KEY]

    def add(self, totals: tuple[int, int], least: int) -> None:
        self.totals = self.totals[0] + totals[0], self.totals[1] + totals[1]
        self.least = least if self.least is None else min(self.least, least)


class ZFastTrie:
    """Sequences given by the hashes of all their prefixes.

    An edge from length ``low`` to ``high`` is stored under the hash of one of
    its prefixes, that whose length is the two-fattest number between them.
    Sequences may continue different prefixes: their first hash tells which.
    """

    def __init__(self) -> None:
        self.turns = 0
        self._nodes: list[_Node] = []
        self._handles: dict[bytes, _Node] = {}
        self._branches: dict[bytes, _Node] = {}

    def _store(self, node: _Node) -> None:
        self._handles[node.key(two_fattest(node.low, node.high))] = node
        self._branches[node.key(node.low + 1)] = node

    def _exit(self, keys: bytes, length: int) -> tuple[_Node | None, int]:
        """The node in which a sequence ends or leaves the trie, and the length up to which they agree."""
        low, high, node = 0, length, None
        while low < high:
            at = two_fattest(low, high)
            found = self._handles.get(keys[at * _KEY:(at + 1) * _KEY])
            if found is None:
                high = at - 1
                continue
            node = found
            if node.high > length or keys[node.high * _KEY:(node.high + 1) * _KEY] != node.key(node.high):
                return node, self._agree(node, keys, at, min(node.high, length))
            low = node.high
        # The next edge may be left before the prefix under which it is stored.
        below = self._branches.get(keys[(low + 1) * _KEY:(low + 2) * _KEY]) if low < length else None
        return (below, self._agree(below, keys, low + 1, min(below.high, length))) if below else (node, low)

    @staticmethod
    def _agree(node: _Node, keys: bytes, known: int, most: int) -> int:
        while known < most:
            middle = (known + most + 1) // 2
            if keys[middle * _KEY:(middle + 1) * _KEY] == node.key(middle):
                known = middle
            else:
                most = middle - 1
        return known

    def insert(self, keys: bytes, sizes: np.ndarray, start: int, totals: tuple[int, int], least: int) -> None:
        """Add a sequence of ``len(sizes)`` turns, the first at depth ``start``; ``keys`` has one hash more."""
        length = len(sizes)
        node, agreed = self._exit(keys, length)
        if node is not None and agreed < node.high:
            upper = _Node(node.keys, node.sizes, node.start, node.low, agreed, node.parent)
            del self._handles[node.key(two_fattest(node.low, node.high))]
            node.low, node.parent = agreed, upper
            self._nodes.append(upper)
            self._store(upper)
            self._store(node)
            node = upper
        if agreed < length:
            node = _Node(keys, sizes, start, agreed, length, node)
            self._nodes.append(node)
            self._store(node)
            self.turns += length - agreed
        node.add(totals, least)

    def expand(self) -> pa.Table:
        """One row for every prefix: its hash and its parent's, depth, last turn's size, totals and least id."""
        for node in sorted(self._nodes, key=lambda node: -node.high):
            if node.parent is not None:
                node.parent.add(node.totals, node.least)
        lengths = np.array([node.high - node.low for node in self._nodes], np.int64)

        def joined(shift: int) -> np.ndarray:
            parts = [node.keys[(node.low + shift) * _KEY:(node.high + shift) * _KEY] for node in self._nodes]
            return np.frombuffer(b"".join(parts), np.int64).reshape(-1, 2)

        own, above = joined(1), joined(0)
        return pa.table({
            "one": own[:, 0], "two": own[:, 1], "above_one": above[:, 0], "above_two": above[:, 1],
            "depth": np.concatenate([node.start + np.arange(node.low, node.high) for node in self._nodes]),
            "size": np.concatenate([node.sizes[node.low:node.high] for node in self._nodes]),
            "first": np.repeat(np.array([node.totals[0] for node in self._nodes], np.int64), lengths),
            "second": np.repeat(np.array([node.totals[1] for node in self._nodes], np.int64), lengths),
            "least": np.repeat(np.array([node.least for node in self._nodes], np.int64), lengths)})


_PREFIXES = ("one long, two long, above_one long, above_two long, depth long, size long, "
             "first long, second long, least long")


def _prefix_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All prefix hashes of a batch of stretches, each led by that of what comes before it."""
    turns = batch.column("turns")
    lengths = np.diff(turns.offsets.to_numpy())
    flat = turns.flatten()
    ends = np.cumsum(lengths + 1)
    starts = ends - lengths - 1
    place = np.ones(int(ends[-1]), bool)
    place[starts] = False
    keys = np.zeros((len(place), 2), np.int64)
    for column, name in enumerate(("one", "two")):
        keys[place, column] = flat.field(name).to_numpy()
        run = np.bitwise_xor.accumulate(keys[:, column])
        # What earlier rows left in the running value is taken out again.
        left = np.concatenate([[0], run[ends[:-1] - 1]]) ^ batch.column(f"before_{name}").to_numpy()
        keys[:, column] = run ^ np.repeat(left, lengths + 1)
    return keys, starts, lengths


def _insert_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = ZFastTrie()
    for batch in batches:
        if not len(batch):
            continue
        keys, starts, lengths = _prefix_keys(batch)
        sizes = batch.column("turns").flatten().field("size").to_numpy()
        ends = np.cumsum(lengths)
        rows = zip(starts.tolist(), lengths.tolist(), ends.tolist(), *(
            batch.column(name).to_pylist() for name in ("stretch", "first", "second", "conv_id")), strict=True)
        for start, length, end, stretch, first, second, conv_id in rows:
            trie.insert(keys[start:start + length + 1].tobytes(), sizes[end - length:end],
                        stretch * STRETCH, (first, second), conv_id)
            if trie.turns >= TRIE_TURNS:
                yield from trie.expand().to_batches(max_chunksize=100_000)
                trie = ZFastTrie()
    if trie.turns:
        yield from trie.expand().to_batches(max_chunksize=100_000)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the rows of each conversation from 1, in the order in which they come."""
    part, last, count = TaskContext.get().partitionId(), None, 0
    for batch in batches:
        if not len(batch):
            continue
        ids = batch.column("conv_id").to_numpy()
        new = np.append(True, ids[1:] != ids[:-1])
        begins = np.flatnonzero(new)
        place = np.arange(len(ids)) - np.repeat(begins, np.diff(np.append(begins, len(ids)))) + 1
        if ids[0] == last:
            place[:begins[1] if len(begins) > 1 else len(ids)] += count
        last, count = ids[-1], int(place[-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(ids), part, np.int32)), batch.column("conv_id"), pa.array(place),
             *(batch.column(name) for name in ("one", "two", "size"))],
            ["part", "conv_id", "place", "one", "two", "size"])


def place_turns(turns: DataFrame) -> DataFrame:
    """Replace each turn's text by a 128-bit hash and its size, and number every conversation's turns from 1.

    Turns are ordered by ``turn`` (null first); ties by role, then text.  A
    null role or text is empty; turns without a ``conv_id`` belong to no
    conversation.  Rows are sorted by ranges, so one conversation may span
    any number of tasks.  Returns ``conv_id``, ``place``, ``one``, ``two``
    (the hash) and ``size`` (UTF-8 bytes of the text).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.concat(role, F.lit("\0"), text).alias("said"),
        F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), text, role).alias("two"),
        F.octet_length(text).cast("long").alias("size"))
    # Ranges are told apart by the start of a text, because their bounds pass through the driver.
    rows = checkpointed(
        said.repartitionByRange("conv_id", "turn", F.substring("said", 1, 32))
        .sortWithinPartitions("conv_id", "turn", "said").select("conv_id", "one", "two", "size")
        .mapInArrow(_number, "part int, conv_id long, place long, one long, two long, size long"))
    # Only the conversations at the ends of a part go on in another: at most one a part.
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    moved = rows.groupBy("conv_id", "part").agg(F.count("*").alias("rows")).select(
        "conv_id", "part", F.sum("rows").over(before).alias("moved")).where("moved > 0")
    return rows.join(F.broadcast(moved), ["conv_id", "part"], "left").select(
        "conv_id", (F.col("place") + F.coalesce("moved", F.lit(0))).alias("place"), "one", "two", "size")


def _stretches(placed: DataFrame, conversations: DataFrame) -> DataFrame:
    """The turns of each conversation in arrays of at most ``STRETCH``, led by an empty turn at depth 0."""
    top = conversations.select("conv_id", *(F.lit(0).cast("long").alias(x) for x in ("place", "one", "two", "size")))
    depth = F.col("place")
    # The depth is part of every hash, so a prefix is told by the exclusive or of its turns.
    rows = top.unionByName(placed).select(
        "conv_id", F.floor(depth / STRETCH).cast("long").alias("stretch"),
        F.struct(depth, F.xxhash64(depth, "one", "two").alias("one"), F.xxhash64("two", "one", depth).alias("two"),
                 "size").alias("turn"))
    return rows.groupBy("conv_id", "stretch").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.bit_xor("turn.one").alias("one"), F.bit_xor("turn.two").alias("two"))


def _continued(stretches: DataFrame) -> DataFrame:
    """Add the hash of everything before each stretch."""
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = stretches.select("conv_id", "stretch", *(
        F.coalesce(F.bit_xor(name).over(earlier), F.lit(0)).alias(f"before_{name}") for name in ("one", "two")))
    return stretches.drop("one", "two").join(before, ["conv_id", "stretch"])


def _through(stretches: DataFrame, first: Column, second: Column) -> DataFrame:
    """Every prefix with the sums of two values, and the least id, over the conversations that begin with it."""
    found = stretches.withColumns({"first": first, "second": second}).mapInArrow(_insert_all, _PREFIXES)
    same = [F.min(name).alias(name) for name in ("above_one", "above_two", "depth", "size", "least")]
    return found.groupBy("one", "two").agg(F.sum("first").alias("first"), F.sum("second").alias("second"), *same)


def _saved_above(nodes: DataFrame) -> DataFrame:
    """Add up ``saved`` over the nodes above each one that have the same ``conv_id``."""
    block = nodes.select("one", "two", "conv_id", "depth", "saved", F.floor(F.col("depth") / STRETCH).alias("block"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = block.groupBy("conv_id", "block").agg(F.sum("saved").alias("total")).select(
        "conv_id", "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("blocks_above"))
    within = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    return block.withColumn("above", F.coalesce(F.sum("saved").over(within), F.lit(0))).join(
        blocks, ["conv_id", "block"]).select("one", "two", (F.col("above") + F.col("blocks_above")).alias("above"))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the joined texts of rows that follow each other with the same key."""
    last, digest = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"one": [last[0]], "two": [last[1]], "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        done: list[tuple[int, int, str]] = []
        for one, two, ids in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if (one, two) == last:
                digest.update(b"," + ids.encode())
                continue
            if last is not None:
                done.append((*last, digest.hexdigest()))
            last, digest = (one, two), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)],
                                             ["one", "two", "ends_sha256"])
    if last is not None:
        yield result()


def _ends(stretches: DataFrame) -> DataFrame:
    """For each prefix that is a whole conversation, the SHA-256 of the ids of all such, ascending, comma-joined.

    A hash is taken in order, so the ids of one prefix pass through one task,
    which holds ``ID_RANGE`` of them at a time.
    """
    ends = stretches.groupBy("conv_id").agg(F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
    ids = ends.groupBy("one", "two", F.expr(f"conv_id div {ID_RANGE}").alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return ids.repartition("one", "two").sortWithinPartitions("one", "two", "block").select(
        "one", "two", "ids").mapInArrow(_hash_ids, "one long, two long, ends_sha256 string")


def merge_prefixes(placed: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of conversations whose turns are placed as by ``place_turns``.

    ``conversations`` may name more of them by ``conv_id``, which have no turns.
    The columns are those of ``prefix_tree``.
    """
    ids = placed.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where("conv_id is not null"))
    hashed = checkpointed(_stretches(placed, ids.distinct()))
    stretches = _continued(hashed)
    key = ["one", "two"]
    found = _through(stretches, F.lit(1).cast("long"), F.lit(0).cast("long"))
    found = checkpointed(found.select(
        *key, "above_one", "above_two", "depth", F.col("least").alias("conv_id"), F.col("first").alias("n_convs"),
        ((F.col("first") - 1) * F.col("size")).alias("saved")))
    children = found.groupBy(F.col("above_one").alias("one"), F.col("above_two").alias("two")).agg(
        F.count("*").alias("n_children"))
    nodes = checkpointed(found.join(children, key, "left").fillna(0, ["n_children"]))

    # Each node counts for its smallest conversation.  Those nodes are the end of that conversation's
    # path, so for any node above them the conversation stands for all of them at once.
    owners = nodes.groupBy("conv_id").agg(
        F.sum("saved").alias("owned"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = _through(stretches.join(owners, "conv_id"), F.col("owned"), F.col("leaves")).select(
        *key, F.col("first").alias("owned"), F.col("second").alias("n_leaves"))
    parents = nodes.select(F.col("one").alias("above_one"), F.col("two").alias("above_two"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(below, key).join(_saved_above(nodes), key).join(_ends(hashed), key, "left")
            .join(parents, ["above_one", "above_two"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("owned") - F.col("above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row for every distinct sequence of first turns (role and text) in a table of conversations.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; ``place_turns`` tells
    how turns are ordered and what nulls mean.  A node's members are the
    conversations that begin with its turns; the top node, at depth 0, has
    them all.  Returns

    - ``conv_id``: the smallest member, which with ``depth`` names the node,
    - ``parent_conv_id``: the same of the node one turn shorter (top: null),
    - ``n_convs``, ``n_children``: members, and nodes one turn longer,
    - ``n_leaves``: nodes without children at or below it,
    - ``saved_tokens``: UTF-8 bytes that needn't be read again, at or below it,
      when every node's last text is read once for all its members,
    - ``ends_sha256``: hash of the ids of the members that end here.

    Repeated rows are turns of their own.  An empty table gives no rows.
    """
    return merge_prefixes(place_turns(turns))
