"""Phrases whose words stand together far more often than apart.

All runs of two and three words are counted exactly.  Words that are frequent
enough to be part of a phrase get small ids, and a run of ids is packed into 63
bits.  Each task counts its runs in a quotient filter: the packed value is
scrambled by a permutation, its upper bits (the quotient) say where it is kept,
and only the rest (the remainder) is stored.  The permutation can be undone, so
the counters lose nothing.  Filters are sorted, and those of all tasks are
merged range by range.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.llm.common import checkpointed, documents
from gridframe.llm.shingles import mix, slices, text_buffer, word_hashes

# Phrases seen less often are no candidates.
LEAST_COUNT = 10
MOST_WORDS = 3
# A phrase goes when one longer phrase around it makes up this share of its places, in percent.
CONTAINED_PERCENT = 50
TOP_PHRASES = 2000
# A language's phrases are ranked in so many parts first.
RANKING_PARTS = 64
# Three ids fit into 64 bits.  Phrases with other words are counted by their words' hashes.
ID_BITS = 21
# Distinct runs that a task gathers before it hands on its filter, and runs that fall to one range.
FILTER_RUNS = 1 << 21
RANGE_RUNS = 1 << 20

# Bytes of text that are cut into words at once.
SLICE_BYTES = 1 << 19

_U = np.uint64
_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_SEPARATORS = _BREAKS.copy()
_SEPARATORS[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def unmix(values: np.ndarray) -> np.ndarray:
    """Undo ``shingles.mix``."""
    values = values ^ (values >> _U(31)) ^ (values >> _U(62))
    values = values * _U(pow(0x94D049BB133111EB, -1, 1 << 64))
    values = values ^ (values >> _U(27)) ^ (values >> _U(54))
    values = values * _U(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return values ^ (values >> _U(30)) ^ (values >> _U(60))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with their counts added up."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


@dataclass
class Words:
    """The words of some texts in order."""

    hashes: np.ndarray  # one value for each pair of language and word
    joined: np.ndarray  # whether the next word follows in the same piece of text
    starts: np.ndarray  # where they begin in ``data``
    texts: np.ndarray  # which text holds them
    data: np.ndarray


def read_words(batch: pa.RecordBatch) -> Words:
    """Cut the column ``text`` into words, told apart by the column ``lang`` too."""
    texts = batch.column("text")
    hashes, owner = word_hashes(texts, _SEPARATORS)
    data, bounds = text_buffer(texts)
    inside = ~_SEPARATORS[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    bounds = bounds[1:-1][bounds[1:-1] < len(data)]
    first[bounds] = inside[bounds]
    starts = np.flatnonzero(first)
    piece = np.cumsum(_BREAKS[data])[starts]
    joined = np.zeros(len(starts), bool)
    joined[:-1] = (owner[1:] == owner[:-1]) & (piece[1:] == piece[:-1])
    langs = batch.column("lang").dictionary_encode()
    names, _ = word_hashes(langs.dictionary, np.zeros(256, bool))
    # An empty name has no hash of its own.
    codes = np.zeros(len(langs.dictionary), _U)
    codes[[len(name) > 0 for name in langs.dictionary.to_pylist()]] = names
    return Words(mix(hashes ^ mix(codes + _U(1))[langs.indices.to_numpy()[owner]]), joined, starts, owner, data)


def _spelled(words: Words, at: np.ndarray) -> pa.Array:
    """The lower-cased words at some places, as texts."""
    starts = words.starts[at]
    separators = np.append(np.flatnonzero(_SEPARATORS[words.data]), len(words.data))
    ends = separators[np.searchsorted(separators, starts)]
    # The last word of a text ends where the next text begins.
    following = np.append(words.starts, len(words.data))[at + 1]
    ends = np.minimum(ends, following)
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    chars = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.large_binary(), len(at), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_LOWER[words.data[chars]])]).cast(pa.large_string())


_WORD_FIELDS = "hash long, lang string, word string, count long"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of all texts with their counts, and a null word with the sum for each language."""
    gathered: list[pa.Table] = []

    def merged() -> pa.Table:
        sums = pa.concat_tables(gathered).group_by(["hash", "lang"]).aggregate([("count", "sum"), ("word", "min")])
        return sums.select(["hash", "lang", "word_min", "count_sum"]).rename_columns(["hash", "lang", "word", "count"])

    for batch in slices(batches, 0, SLICE_BYTES):
        words = read_words(batch)
        if not len(words.hashes):
            continue
        keys, at, counts = np.unique(words.hashes, return_index=True, return_counts=True)
        langs = batch.column("lang").take(pa.array(words.texts[at]))
        table = pa.table({"hash": keys.view(np.int64), "lang": langs, "word": _spelled(words, at), "count": counts})
        total = table.group_by("lang").aggregate([("count", "sum")])
        gathered += [table, pa.table({
            "hash": pa.nulls(len(total), pa.int64()), "lang": total["lang"],
            "word": pa.nulls(len(total), pa.large_string()), "count": total["count_sum"]})]
        if sum(map(len, gathered)) > FILTER_RUNS // 8:
            yield from merged().cast(_WORD_TYPES).to_batches(max_chunksize=100_000)
            gathered = []
    if gathered:
        yield from merged().cast(_WORD_TYPES).to_batches(max_chunksize=100_000)


_WORD_TYPES = pa.schema([("hash", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("count", pa.int64())])
_SEGMENT_FIELDS = "range int, bits int, slots binary, remainders binary, counts binary"


@dataclass
class QuotientFilter:
    """Counters of 64-bit values, sorted by the permuted value."""

    keys: list[np.ndarray] = field(default_factory=list)
    counts: list[np.ndarray] = field(default_factory=list)

    def add(self, values: np.ndarray) -> None:
        keys, counts = np.unique(mix(values), return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """The permuted values and their counts; the filter then holds each once."""
        if len(self.keys) != 1:
            keys, counts = summed(np.concatenate([np.zeros(0, _U), *self.keys]),
                                  np.concatenate([np.zeros(0, np.int64), *self.counts]))
            self.keys, self.counts = [keys], [counts]
        return self.keys[0], self.counts[0]

    def __len__(self) -> int:
        return sum(map(len, self.keys))

    def segments(self, range_bits: int) -> pa.RecordBatch:
        """The filter in ranges of the quotient's first ``range_bits`` bits.

        ``slots`` holds how many values have each quotient, ``remainders`` their
        other bits in as few bytes as these take.
        """
        keys, counts = self.merge()
        ranges = (keys >> _U(64 - range_bits)).astype(np.int64) if range_bits else np.zeros(len(keys), np.int64)
        first = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1]))
        slot_bits = max(1, (len(keys) // len(first)).bit_length() - 1)
        rest = 64 - range_bits - slot_bits
        width = (rest + 7) // 8
        slots = ((keys >> _U(rest)) & _U((1 << slot_bits) - 1)).astype(np.int64)
        remainders = (keys & _U((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        columns: list[list] = [[], [], [], [], []]
        for start, end in zip(first, np.append(first[1:], len(keys)), strict=True):
            used = np.bincount(slots[start:end], minlength=1 << slot_bits).astype("<u2")
            row = (int(ranges[start]), slot_bits, used.tobytes(), remainders[start:end].tobytes(),
                   counts[start:end].astype("<u4").tobytes())
            for column, value in zip(columns, row, strict=True):
                column.append(value)
        types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          ["range", "bits", "slots", "remainders", "counts"])

    def load(self, row: dict, range_bits: int) -> None:
        """Add one range of another filter."""
        rest = 64 - range_bits - row["bits"]
        used = np.frombuffer(row["slots"], "<u2").astype(np.int64)
        counts = np.frombuffer(row["counts"], "<u4").astype(np.int64)
        stored = np.frombuffer(row["remainders"], np.uint8).reshape(len(counts), -1)
        remainders = np.zeros((len(counts), 8), np.uint8)
        remainders[:, :stored.shape[1]] = stored
        keys = np.repeat(np.arange(len(used), dtype=_U), used) << _U(rest) | remainders.view("<u8")[:, 0]
        self.keys.append(keys | _U(row["range"] << (64 - range_bits)) if range_bits else keys)
        self.counts.append(counts)


def _runs(words: Words) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the places where a run of so many words begins."""
    whole = np.ones(len(words.hashes), bool)
    for length in range(2, MOST_WORDS + 1):
        whole[:len(whole) - length + 2] &= words.joined[length - 2:]
        whole[max(0, len(whole) - length + 1):] = False
        yield length, np.flatnonzero(whole)


def _ids(listed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places in ``listed``, from 1; 0 for other words."""
    if not len(listed):
        return np.zeros(len(hashes), _U)
    at = np.minimum(np.searchsorted(listed, hashes), len(listed) - 1)
    return np.where(listed[at] == hashes, at + 1, 0).astype(_U)


def _listed_runs(docs: DataFrame, listed, range_bits: int) -> DataFrame:
    """Runs of listed words with their counts, when these reach ``LEAST_COUNT``."""

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = QuotientFilter()
        for batch in slices(batches, 0, SLICE_BYTES):
            words = read_words(batch)
            ids = _ids(listed.value, words.hashes)
            for length, at in _runs(words):
                packed, known = np.zeros(len(at), _U), np.ones(len(at), bool)
                for i in range(length):
                    packed |= ids[at + i] << _U(ID_BITS * (MOST_WORDS - 1 - i))
                    known &= ids[at + i] > 0
                counters.add(packed[known])
            if len(counters) > FILTER_RUNS:
                counters.merge()
                if len(counters) > FILTER_RUNS // 2:
                    yield counters.segments(range_bits)
                    counters = QuotientFilter()
        if len(counters):
            yield counters.segments(range_bits)

    def merge(_: tuple[pa.Scalar, ...], segments: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = QuotientFilter()
        for batch in segments:
            for row in batch.to_pylist():
                counters.load(row, range_bits)
        keys, counts = counters.merge()
        often = counts >= LEAST_COUNT
        packed = unmix(keys[often])
        hashes = np.append(_U(0), listed.value).view(np.int64)
        parts = [hashes[(packed >> _U(ID_BITS * (MOST_WORDS - 1 - i)) & _U((1 << ID_BITS) - 1)).astype(np.int64)]
                 for i in range(MOST_WORDS)]
        lengths = 2 + (packed & _U((1 << ID_BITS) - 1) > 0)
        flat = np.stack(parts, 1)[np.arange(MOST_WORDS) < lengths[:, None]]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), pa.array(counts[often])], ["phrase", "a"])

    return docs.mapInArrow(fill, _SEGMENT_FIELDS).groupBy("range").applyInArrow(merge, "phrase array<long>, a long")


def _other_runs(docs: DataFrame, listed) -> DataFrame:
    """Runs with a word that isn't listed, as rows that Spark adds up."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, SLICE_BYTES):
            words = read_words(batch)
            ids = _ids(listed.value, words.hashes)
            for length, at in _runs(words):
                window = at[:, None] + np.arange(length)
                flat = words.hashes[window[(ids[window] == 0).any(1)]].view(np.int64).ravel()
                offsets = np.arange(0, len(flat) + 1, length, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], ["phrase"])

    runs = docs.mapInArrow(write, "phrase array<long>")
    return runs.groupBy("phrase").agg(F.count("*").alias("a")).where(F.col("a") >= LEAST_COUNT)


def count_phrases(docs: DataFrame, words: DataFrame, total: int, most_listed: int) -> DataFrame:
    """``phrase`` (its words' hashes) and ``a``, for every run of words with enough places.

    ``words`` are those with ``LEAST_COUNT`` places; no others can be in such a run.
    """
    classes = words.groupBy(F.floor(F.log2("count")).alias("class")).count().orderBy(F.desc("class")).collect()
    least, taken = None, 0
    for row in classes:
        taken += row["count"]
        if taken > most_listed:
            break
        least = 1 << row["class"]
    # Frequent words, 8 bytes each and no more than have ids, are known to every task.
    chosen = words.where(F.col("count") >= least) if least else words.limit(0)
    hashes = np.sort(chosen.select("hash").toArrow()["hash"].to_numpy().view(_U))
    listed = docs.sparkSession.sparkContext.broadcast(hashes)
    phrases = _listed_runs(docs, listed, max(0, (2 * total // RANGE_RUNS).bit_length()))
    return phrases if taken <= most_listed else phrases.unionByName(_other_runs(docs, listed))


def _scored(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """Add the score of the weakest cut of each phrase, its parts' counts and its text."""
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1))).withColumns({
        "left": F.slice("phrase", F.lit(1), F.col("k")),
        "right": F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k"))})
    left = known.select(F.col("phrase").alias("left"), "lang", F.col("text").alias("head"), F.col("a").alias("l"))
    right = known.select(F.col("phrase").alias("right"), F.col("text").alias("tail"), F.col("a").alias("r"))
    wide = "decimal(15,0)"
    score = F.expr(f"cast(cast(a as {wide}) * cast(a as {wide}) * 1000000 div (cast(l as {wide}) * cast(r as {wide})) as long)")
    cut = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.join(left, "left").join(right, "right").groupBy("phrase", "a").agg(
        cut, F.min("lang").alias("lang"), F.min(F.concat_ws(" ", "head", "tail")).alias("text")).select(
        "phrase", "a", "lang", "text", "cut.l", "cut.r", "cut.score")


def find_collocations(docs: DataFrame, top: int = TOP_PHRASES, most_listed: int = (1 << ID_BITS) - 1) -> DataFrame:
    """The strongest phrases of two and three words in each language.

    Reads ``text`` and ``lang`` (null: ``und``).  Letters A-Z are lower-cased
    and phrases don't cross ``.,;:!?`` or line ends.  A phrase with ``a``
    places is cut in two; its parts have ``l`` and ``r`` places, and the lowest
    ``1000000 * a * a / (l * r)``, rounded down, is its ``score``.  A phrase
    goes when a longer one holds it at half of its places.  Returns ``lang``,
    ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's
    words) and ``score`` for the ``top`` phrases of each language.

    A null text is empty, repeated rows count again, ties go by ``a`` and then
    by the phrase's bytes.  An empty table gives no rows.  ``most_listed`` is
    how many words get ids; it changes the work, not the result.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counted = docs.mapInArrow(_count_words, _WORD_FIELDS).groupBy("lang", "word").agg(
        F.sum("count").alias("count"), F.min("hash").alias("hash"))
    counted = checkpointed(counted.where((F.col("count") >= LEAST_COUNT) | F.col("word").isNull()))
    words, totals = counted.where("word is not null"), counted.where("word is null").select("lang", F.col("count").alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    phrases = checkpointed(count_phrases(docs, words, total, most_listed))

    known = words.select(F.array("hash").alias("phrase"), F.col("word").alias("text"), "lang", F.col("count").alias("a"))
    scored = []
    for length in range(2, MOST_WORDS + 1):
        level = checkpointed(_scored(phrases.where(F.size("phrase") == length), known))
        known = known.unionByName(level.select(known.columns))
        scored.append(level)
    kept = scored[-1]
    for shorter, longer in zip(scored[-2::-1], scored[:0:-1], strict=True):
        size = F.size("phrase") - 1
        around = longer.select(F.explode(F.array(F.slice("phrase", F.lit(1), size), F.slice("phrase", F.lit(2), size))).alias(
            "phrase"), "a").groupBy("phrase").agg(F.max("a").alias("longer"))
        kept = kept.unionByName(shorter.join(around, "phrase", "left").where(
            F.coalesce(100 * F.col("longer") < CONTAINED_PERCENT * F.col("a"), F.lit(True))).select(kept.columns))
    # Each part of a language hands on its own best, so one language is never ranked by one task.
    order = [F.desc("score"), F.desc("a"), F.col("text")]
    part = F.pmod(F.xxhash64("text"), F.lit(RANKING_PARTS))
    for groups in (["lang", part], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= top)
    return kept.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score")


def mine_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of all stored documents."""
    return find_collocations(documents(spark, root, "text", "lang"))
