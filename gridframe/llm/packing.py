"""Documents packed into training sequences of several lengths.

A document's full windows stand alone.  What is left of it is routed to the
shortest tier of windows that holds it.  Tiers are packed from the longest to
the shortest: a window takes a document of its tier, then the largest
remainders of shorter tiers that fit, and at last a cut one, so it has no
padding.  Step groups draw on all tiers evenly and hold about equally many
tokens.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.llm.common import checkpointed, documents

# Window lengths, longest first; each is a power of two.
TIERS = (1024, 512, 256)
STEP_TOKENS = 1 << 17
# A sequence's number within its task takes so many bits of its id.
TASK_BITS = 36
END_ID = 0
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_COLUMNS = {"start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
            "sequence_id": pa.int64(), "offset": pa.int64(), "window": pa.int32(), "tier_place": pa.int64()}


@cache
def _encoders(folder: str):
    """The vocabulary's fast encoder, and the full one that also knows special tokens."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return fast, Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> np.ndarray:
    """The text's token ids and the end id."""
    fast, full = _encoders(folder)
    ids = full.encode(text, add_special_tokens=False).ids if "<|endoftext|>" in text else fast.encode_ordinary(text)
    ids.append(END_ID)
    return np.array(ids, np.uint32)


def pack(lengths: Sequence[int], tiers: Sequence[int] = TIERS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Sequences as (window, [(document, start, length), ...]) that hold every token once.

    All windows are full.  The tokens that remain at the end are cut into
    sequences of smaller powers of two.  Sequences come in the order of the
    documents that they begin with.
    """
    top = tiers[0]
    done: list[tuple[int, list[tuple[int, int, int]]]] = []
    shelves: list[list[tuple[int, int]]] = [[] for _ in range(top + 1)]
    filled = 0  # bit n is set while shelf n holds remainders of n tokens

    def put(doc: int, start: int, length: int) -> None:
        nonlocal filled
        shelves[length].append((doc, start))
        filled |= 1 << length

    def take(most: int) -> tuple[int, int, int] | None:
        """The longest remainder of at most ``most`` tokens."""
        nonlocal filled
        length = (filled & ((2 << most) - 1)).bit_length() - 1
        if length < 1:
            return None
        doc, start = shelves[length].pop()
        if not shelves[length]:
            filled &= ~(1 << length)
        return doc, start, length

    for doc, length in enumerate(lengths):
        for start in range(0, length - top + 1, top):
            done.append((top, [(doc, start, top)]))
        if length % top:
            put(doc, length - length % top, length % top)
    for tier, shorter in zip(tiers, [*tiers[1:], 0], strict=True):
        while filled >> (shorter + 1):
            pieces, gap = [], tier
            while gap:
                piece = take(gap)
                if piece is None:
                    piece = take(tier)
                    if piece is None:
                        break
                    doc, start, length = piece
                    put(doc, start + gap, length - gap)
                    piece = doc, start, gap
                pieces.append(piece)
                gap -= piece[2]
            if gap:
                done += _powers_of_two(pieces, tier - gap)
            else:
                done.append((tier, pieces))
    return sorted(done, key=lambda sequence: sequence[1][0][0])


def _powers_of_two(pieces: list[tuple[int, int, int]], total: int) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """The pieces cut into sequences whose lengths are the binary digits of their total."""
    out, left = [], list(reversed(pieces))
    while total:
        window = 1 << (total.bit_length() - 1)
        total -= window
        taken, gap = [], window
        while gap:
            doc, start, length = left.pop()
            if length > gap:
                left.append((doc, start + gap, length - gap))
                length = gap
            taken.append((doc, start, length))
            gap -= length
        out.append((window, taken))
    return out


def with_step_groups(packed: DataFrame, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Deal sequences to steps of about ``step_tokens``, with every tier spread evenly over all steps.

    Reads ``sequence_id``, whose upper bits tell the task, ``offset``,
    ``window`` and ``tier_place``, the sequence's place among those of its
    window length in its task, which gives way to ``step_group``.
    """
    task = F.shiftright("sequence_id", TASK_BITS)
    before = Window.partitionBy("window").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tier = Window.partitionBy("window")
    counts = packed.where("offset = 0").groupBy(task.alias("task"), "window").count()
    counts = checkpointed(counts.select("task", "window", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"),
                                        F.sum("count").over(tier).alias("in_tier")))
    tokens = counts.agg(F.sum(F.col("count") * F.col("window"))).first()[0] or 0
    steps = max(1, round(tokens / step_tokens))
    # Place n of r, from 0, goes to step floor((n + 1/2) s / r) of s.
    step = F.floor((F.col("earlier") + F.col("tier_place") + 0.5) * steps / F.col("in_tier"))
    return packed.withColumn("task", task).join(F.broadcast(counts), ["task", "window"]).select(
        *[step.alias("step_group") if c == "tier_place" else c for c in packed.columns])


def pack_documents(docs: DataFrame, tokenizers: str) -> DataFrame:
    """Pack every document, reading ``doc_id`` and ``text``.

    ``tokenizers`` is the folder of the vocabulary files, the same on every
    machine.  Returns one row for each piece of a document: ``doc_id``,
    ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset``, ``window`` (the sequence's length) and ``step_group``.  Each
    batch of documents that a task reads is packed by itself, so no text is
    shuffled and memory is bounded.  The pieces are stored before sequences are
    dealt to steps.  A null or empty text is the end id alone.
    Repeated rows are packed once each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        next_id = (task.partitionId() if task else 0) << TASK_BITS
        in_tier: Counter[int] = Counter()
        for batch in batches:
            ids = [token_ids(text or "", tokenizers) for text in batch.column(1).to_pylist()]
            sequences = pack([len(x) for x in ids])
            if not sequences:
                continue
            owners, rows = [], []
            for number, (window, pieces) in enumerate(sequences):
                offset = 0
                for doc, start, length in pieces:
                    owners.append(doc)
                    rows.append((start, length, zlib.crc32(ids[doc][start:start + length].tobytes()), len(ids[doc]),
                                 next_id + number, offset, window, in_tier[window]))
                    offset += length
                in_tier[window] += 1
            next_id += len(sequences)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _COLUMNS.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners)), *columns], ["doc_id", *_COLUMNS])

    key = dict(docs.dtypes)["doc_id"]
    fields = ", ".join(f"{n} {'int' if t == pa.int32() else 'long'}" for n, t in _COLUMNS.items())
    return with_step_groups(checkpointed(docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, {fields}")))


def pack_corpus(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All stored documents in sequences of at most 1024 tokens."""
    return pack_documents(documents(spark, root, "doc_id", "text"), tokenizers or os.environ["TOKENIZER_DIR"])
