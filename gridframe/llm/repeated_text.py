"""Removal of long strings that a corpus holds more than once.

A byte goes if it lies in a string of ``length`` bytes that also starts
anywhere else.  Every such string has an anchor, the ``KEY``-byte piece in it
with the smallest hash, so equal strings have equal anchors.  Only strings
around anchors that occur twice are compared: their right-hand sides are
sorted as suffixes, neighbours tell how far each can match at most, and the
strings within that reach are matched by fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.llm.common import checkpointed, documents
from gridframe.llm.shingles import mix, powers, slices, text_buffer
from gridframe.llm.suffixes import common_prefix, deep_shallow_order

LENGTH = 400
# Bytes that a task hashes at once, and pieces of text around one anchor, or some, that a task compares.
BLOCK_BYTES = 1 << 21
TASK_PIECES = 20_000
_U = np.uint64
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_CODES = mix(np.arange(1001, 1257, dtype=_U))


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From these, the hash of any string follows by its start and end."""
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_CODES[data] * powers(len(data), _ODD), out=sums[1:])
    return sums, powers(len(data) + 1, _INVERSE)


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length``-byte string in ``data``, by start."""
    if len(data) < length:
        return np.zeros(0, _U)
    sums, shifts = _prefix_sums(data)
    return mix((sums[length:] - sums[:-length]) * shifts[:len(data) - length + 1])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(_U).max, _U)
    padded[:len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchors(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Pieces of a text of ``length`` bytes or more, one for each anchor.

    A piece reaches from the first string with the anchor to the end of the
    last.  Returns the anchors' hashes, hashes of the whole pieces, the
    anchors' places in them, the pieces' starts and their sizes.
    """
    key = length // 2
    out, strings = [], len(data) - length + 1
    for at in range(0, strings, BLOCK_BYTES):
        sums, shifts = _prefix_sums(data[at:at + BLOCK_BYTES + length - 1])
        hashes = mix((sums[key:] - sums[:-key]) * shifts[:len(sums) - key])
        ranked = (hashes & ~_U(0xFFFFFF)) | np.arange(len(hashes), dtype=_U)
        place = (_sliding_least(ranked, length - key + 1) & _U(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        size = np.append(first[1:], len(place)) - 1 - first + length
        inside = place[first] - first
        whole = mix((sums[first + size] - sums[first]) * shifts[first] + (size * length + inside).astype(_U))
        out.append((hashes[place[first]], whole, inside, first + at, size))
    return [np.concatenate(part) for part in zip(*out, strict=True)]


def _find_anchors(length: int):
    """One row for each distinct piece of a text, with all its starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, 1):
            data, starts = text_buffer(batch.column(1))
            rows = []
            for i, number in enumerate(batch.column(0).to_pylist()):
                if number in seen:
                    continue
                seen.add(number)
                anchor, whole, inside, first, size = anchors(data[starts[i]:starts[i + 1]], length)
                order = np.argsort(whole, kind="stable")
                new = np.flatnonzero(np.append(True, whole[order[1:]] != whole[order[:-1]]))
                one = order[new]
                rows.append((anchor[one].view(np.int64), whole[one].view(np.int64), np.full(len(one), number), inside[one],
                             size[one], first[order], np.diff(np.append(new, len(order)))))
            if rows:
                *columns, firsts, counts = [np.concatenate(part) for part in zip(*rows, strict=True)]
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(firsts))
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), lists],
                                                 ["anchor", "whole", "number", "place", "size", "starts"])
    return run


def _named_rows(texts: DataFrame, names: DataFrame) -> DataFrame:
    """The rows of ``texts`` with the ``number`` and ``doc_id`` of a row of ``names``, and its other columns.

    A missing ``doc_id`` names the rows that have none.
    """
    names = names.withColumnsRenamed({"number": "named_number", "doc_id": "named_id"})
    return texts.join(names, (F.col("number") == F.col("named_number")) & F.col("doc_id").eqNullSafe(F.col("named_id")))


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Copies of a text that share their doc_id, or have none, all arrive here; one is enough.
    seen: set[int] = set()
    for batch in batches:
        rows = []
        for number, text, found in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            if number in seen:
                continue
            seen.add(number)
            data = text.encode()
            rows += [(a["anchor"], a["whole"], number, a["first"], a["place"], a["twice"], data[a["first"]:a["first"] + a["size"]])
                     for a in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                             ["anchor", "whole", "number", "first", "place", "twice", "piece"])


def repeated_starts(pieces: list[bytes], places: list[int], length: int) -> list[np.ndarray]:
    """Starts in each of some distinct pieces of the strings that occur in another piece or twice in one.

    ``places`` tells where in its piece the anchor is.  From there on, a piece
    matches none other further than one of its neighbours in sorted order.
    """
    tails = [piece[place:] for piece, place in zip(pieces, places, strict=True)]
    reach: dict[bytes, int] = {}
    for tail in tails:
        reach[tail] = len(tail) if tail in reach else 0
    distinct = list(reach)
    order = deep_shallow_order(distinct)
    for a, b in zip(order, order[1:], strict=False):
        same = common_prefix(distinct[a], distinct[b])
        for one in (a, b):
            reach[distinct[one]] = max(reach[distinct[one]], same)
    hashes, counts = [], []
    for piece, place, tail in zip(pieces, places, tails, strict=True):
        # A string that starts d bytes before the anchor needs a match of length - d bytes from the anchor on.
        last = min(place + reach[tail], len(piece)) - length
        found = window_hashes(np.frombuffer(piece, np.uint8)[:last + length], length) if last >= 0 else np.zeros(0, _U)
        hashes.append(found)
        counts.append(len(found))
    _, which, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    return [np.flatnonzero(part) for part in np.split(times[which] > 1, np.cumsum(counts)[:-1])]


def _match(length: int):
    def run(table: pa.Table) -> pa.Table:
        numbers, firsts, places, twice, pieces = (
            table.column(c).to_pylist() for c in ("number", "first", "place", "twice", "piece"))
        out = []
        for number, first, done, starts in zip(numbers, firsts, twice, repeated_starts(pieces, places, length), strict=True):
            if done or not len(starts):
                continue
            gaps = np.flatnonzero(np.diff(starts) > length)
            begins, ends = starts[np.append(0, gaps + 1)], starts[np.append(gaps, len(starts) - 1)] + length
            out += [(number, [first + int(b)], int(e - b)) for b, e in zip(begins, ends, strict=True)]
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(
            ("number", "starts", "size"), columns, (pa.int64(), pa.list_(pa.int64()), pa.int64()), strict=True)})
    return run


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans joined where they touch or overlap, in order."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((start, start + s["size"]) for s in spans for start in s["starts"]):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((begin, end))
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for number, text, spans in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            data, spans = text.encode(), merged(spans)
            ends = [0, *[end for _, end in spans]]
            begins = [*[begin for begin, _ in spans], len(data)]
            rows.append((number, b"".join(data[a:b] for a, b in zip(ends, begins, strict=True)), len(spans)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["number", "rest", "spans"])


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """All rows of ``docs`` with what is left of their texts.

    Adds ``n_spans``, the removed stretches, and ``kept``, the remaining bytes,
    null where nothing was removed.  Every occurrence of a repeated string
    goes.  Texts are judged as they are, not as they are left; a null text is
    empty.  A text of ``length`` bytes or more that another row repeats whole
    goes entirely.
    """
    # The row travels as one column, so its other columns may have any names.
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
                        F.xxhash64("text").alias("cut_number"))
    long_texts = docs.where(F.octet_length("text") >= length).select(F.xxhash64("text").alias("number"), "doc_id", "text")
    heads = checkpointed(long_texts.groupBy("number").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")))

    found = long_texts.select("number", "text").mapInArrow(
        _find_anchors(length), "anchor long, whole long, number long, place long, size long, starts array<long>")
    same, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "whole")
    several = F.size("starts") > 1
    shared = found.withColumns({
        "often": F.bool_or(several).over(same) | (F.min("number").over(same) != F.max("number").over(same)),
        "kinds": F.min("whole").over(same) != F.max("whole").over(same),
    }).where("often or kinds").withColumns({
        "twice": F.bool_or(several).over(equal) | (F.min("number").over(equal) != F.max("number").over(equal)),
        "head": F.min("number").over(equal) == F.col("number"),
    }).drop("often")
    shared = checkpointed(shared)

    # A piece that occurs twice is repeated from end to end.  One of its copies is still compared with other pieces.
    varied = shared.where("kinds and head")
    counts = varied.groupBy("anchor").count()
    bins = 1 + varied.count() // TASK_PIECES
    chunks = counts.select("anchor", F.ceil(F.col("count") / TASK_PIECES).cast("int").alias("chunks")).where("chunks > 1")
    by_text = varied.groupBy("number").agg(F.collect_set(F.struct(
        "anchor", "whole", "place", "size", "twice", F.col("starts")[0].alias("first"))).alias("found"))
    pieces = _named_rows(long_texts, heads.join(by_text, "number")).select("number", "text", "found").mapInArrow(
        _cut_pieces, "anchor long, whole long, number long, first long, place long, twice boolean, piece binary")
    own = F.pmod(F.col("whole"), F.col("chunks")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda x: F.struct(
        F.col("anchor").alias("bin"), F.least(own, x).alias("low"), F.greatest(own, x).alias("high")))
    alone = F.array(F.struct(F.pmod(F.xxhash64("anchor"), F.lit(bins)).alias("bin"), F.lit(-1).alias("low"), F.lit(-1).alias("high")))
    dealt = pieces.join(chunks, "anchor", "left").select(
        "number", "first", "place", "twice", "piece", F.explode(F.when(F.col("chunks") > 1, meetings).otherwise(alone)).alias("task"))
    matched = dealt.select("task.*", "number", "first", "place", "twice", "piece").groupBy("bin", "low", "high").applyInArrow(
        _match(length), "number long, starts array<long>, size long")
    spans = matched.unionByName(shared.where("twice").select("number", "starts", "size")).groupBy("number").agg(
        F.collect_list(F.struct("starts", "size")).alias("spans"))

    single = heads.where("copies = 1").join(spans, "number")
    cut = _named_rows(long_texts, single).select("number", "text", "spans").mapInArrow(
        _cut, "number long, rest binary, spans long")
    outcome = heads.where("copies > 1").select("number", F.lit(b"").alias("rest"), F.lit(1).cast("long").alias("spans")).unionByName(cut)
    return named.join(outcome.withColumnsRenamed({"number": "cut_number", "rest": "kept", "spans": "n_spans"}), "cut_number", "left").select(
        *[F.col(f"document.`{c}`") for c in docs.columns if c not in ("n_spans", "kept")], F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), "kept")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every document."""
    texts = docs.select("doc_id", "text")
    # The texts' own digests are taken before the join, so it moves no text.
    known = texts.select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                         F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("whole_sha256"))
    done = without_repeats(known, length)
    return done.select("doc_id", "n_bytes", F.when(F.col("kept").isNull(), F.lit(0)).otherwise(
        F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"), "n_spans",
        F.coalesce(F.sha2("kept", 256), "whole_sha256").alias("kept_sha256"))


def cut_texts(docs: DataFrame, length: int) -> DataFrame:
    """All rows of ``docs`` with their texts shortened by what repeats, and ``n_chars`` to match.

    Characters that a removed string cuts in two go as well.
    """
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    done = without_repeats(docs, length)
    text = F.when(F.col("kept").isNull(), F.col("text")).otherwise(rest)
    changed = {"text": text.alias("text"), "n_chars": F.when(F.col("kept").isNull(), F.col("n_chars")).otherwise(
        F.length(rest)).cast("long").alias("n_chars") if "n_chars" in docs.columns else None}
    return done.select(*[changed.get(c) if changed.get(c) is not None else F.col(f"`{c}`") for c in docs.columns])


def clean_corpus(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every stored document without strings of 400 bytes that occur twice."""
    return remove_repeats(documents(spark, root, "doc_id", "text"))
