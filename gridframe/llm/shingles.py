"""Word shingles of whole texts, hashed in bulk.

Texts are lower-cased (A-Z only) and cut into words at ASCII white space.  A
text's set holds one 64-bit hash for each distinct run of ``width`` words; a
text with fewer words has one entry for its whole word sequence, and a text
without words has none.  Work is done on the UTF-8 buffer of an Arrow column,
so a batch costs a few array passes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text that are hashed at once; the arrays for it take some fifty times as much.
SLICE_BYTES = 1 << 21
_U = np.uint64
_SEPARATORS = b" \t\n\x0b\x0c\r"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(_SEPARATORS)] = True
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    values = (values ^ (values >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U(27))) * _U(0x94D049BB133111EB)
    return values ^ (values >> _U(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U))


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """1, base, base^2 ... (n values, modulo 2^64)."""
    out = np.full(max(n, 1), base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts; a null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[starts[0]:starts[-1]], starts - starts[0]


def slices(batches: Iterable[pa.RecordBatch], column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts in ``column`` take about ``most`` bytes, or are a single one."""
    for batch in batches:
        _, starts = text_buffer(batch.column(column))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(starts, starts[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


@dataclass
class ShingleSets:
    """Distinct shingle hashes of several texts, ascending within each text."""

    values: np.ndarray  # uint64, one text after the other
    offsets: np.ndarray  # where each text's values start; one more than there are texts

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> ShingleSets:
        """Some of the sets, in the order of ``rows``."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        at = np.repeat(self.offsets[rows] - (ends - sizes), sizes) + np.arange(sizes.sum())
        return ShingleSets(self.values[at], np.concatenate([[0], ends]).astype(np.int64))


def word_hashes(texts: pa.Array, separators: np.ndarray = _IS_SPACE, head: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, and the number of the text that holds it.

    ``separators`` tells for each byte value whether it parts words.  With
    ``head``, only the first bytes of each word count.
    """
    data, starts = text_buffer(texts)
    if not len(data):
        return np.zeros(0, _U), np.zeros(0, np.int64)
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    bounds = starts[1:-1]
    bounds = bounds[bounds < len(data)]
    first[bounds] = inside[bounds]
    at = np.flatnonzero(first)
    if not len(at):
        return np.zeros(0, _U), np.zeros(0, np.int64)
    chars = np.flatnonzero(inside)
    runs = np.searchsorted(chars, at)
    lengths = np.diff(np.append(runs, len(chars)))
    place = np.arange(len(chars)) - np.repeat(runs, lengths)
    if head:
        short = place < head
        chars, place, lengths = chars[short], place[short], np.minimum(lengths, head)
        runs = np.cumsum(lengths) - lengths
    codes = _BYTE_CODES[_LOWER[data[chars]]] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(codes, runs) + lengths.astype(_U)), np.searchsorted(starts, at, "right") - 1


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """The set of ``width``-word shingles of each text."""
    words, owner = word_hashes(texts)
    n = len(texts)
    counts = np.bincount(owner, minlength=n)
    ends = np.cumsum(counts)
    factors = powers(width + 1, 0xD6E8FEB86659FD93)[1:]
    if len(words) >= width:
        m = len(words) - width + 1
        joined = np.zeros(m, _U)
        for i in range(width):
            joined += words[i:i + m] * factors[i]
        whole = owner[:m] == owner[width - 1:]
        hashes, texts_of = mix(joined[whole]), owner[:m][whole]
    else:
        hashes, texts_of = np.zeros(0, _U), np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        total = np.zeros(len(short), _U)
        for i in range(width - 1):
            has = counts[short] > i
            total[has] += words[(ends - counts)[short[has]] + i] * factors[i]
        hashes = np.append(hashes, mix(total + counts[short].astype(_U)))
        texts_of = np.append(texts_of, short)
    order = np.lexsort((hashes, texts_of))
    hashes, texts_of = hashes[order], texts_of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts_of[1:] != texts_of[:-1])
    sizes = np.bincount(texts_of[new], minlength=n)
    return ShingleSets(hashes[new], np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
