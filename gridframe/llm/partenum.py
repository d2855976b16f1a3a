"""Signatures that similar sets are certain to share.

Sets are put into bands by size.  Within a band, sets whose Jaccard similarity
reaches the threshold differ in at most ``k`` elements.  The domain of hashes is
cut into more than ``k`` groups, and each gives one signature: a hash of the
elements that fall into it.  A difference spoils one group, so similar sets
share the signatures of all others.

As there are more groups than differences, two similar sets share several
signatures.  Each set may therefore do without some of those that most sets
hold, and still meets every set similar to it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from math import ceil

import numpy as np

from gridframe.llm.shingles import ShingleSets, mix

# Groups beyond those that ``k`` differences can spoil, as a share of ``k``.
MORE_GROUPS = 0.3
# A band's number stands above so many bits.
SPARE_BITS = 32
_U = np.uint64


@dataclass(frozen=True)
class Band:
    """Sets of ``low`` to ``high`` elements, and how their domain is cut."""

    number: int
    low: int
    high: int
    k: int
    groups: int


@cache
def bands(percent: int, largest: int) -> tuple[Band, ...]:
    """Bands up to sets of ``largest`` elements for a similarity of ``percent`` / 100.

    A band spans the sizes that two steps of the threshold allow.  A set also
    takes part in the next band when a partner there can be similar enough.
    """
    out: list[Band] = []
    low = 1
    while low <= largest:
        high = low
        for _ in range(2):
            high = max(high, high * 100 // percent)
        k = 2 * high * (100 - percent) // (100 + percent)
        groups = k + 1 + (ceil(MORE_GROUPS * k) + 1 if k else 0)
        out.append(Band(len(out), low, high, k, groups))
        low = high + 1
    return tuple(out)


def _band_signatures(sets: ShingleSets, rows: np.ndarray, band: Band, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of some of the sets within one band: (row, signature, spare)."""
    sizes = sets.sizes[rows]
    at = np.repeat(sets.offsets[rows] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    values = sets.values[at]
    cell = ((values >> _U(32)) * _U(band.groups) >> _U(32)).astype(np.int64) + np.repeat(np.arange(len(rows)), sizes) * band.groups
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    sums = np.zeros(len(rows) * band.groups, _U)
    sums[cell[starts]] = np.add.reduceat(mix(values ^ _U(0xA0761D6478BD642F)), starts)
    sums = sums.reshape(len(rows), band.groups)
    tag = mix(mix(np.array([band.number], _U)) + np.arange(band.groups, dtype=_U) * _U(0x9FB21C651E98DF25))
    nothing = sums == 0
    empty = nothing.sum(axis=1)
    # Agreeing on nothing is no evidence. It is left out unless so many groups of a set are empty that it could be
    # all that two similar sets share.
    needed = empty >= band.groups - band.k
    # A set differs in fewer elements from its partners than the largest sets of the band do.
    differing = (100 - percent) * (sizes + np.minimum(band.high, sizes * 100 // percent)) // (100 + percent)
    spare = np.where(needed, 0, band.groups - np.minimum(band.k, differing) - 1 - empty)
    row, column = np.nonzero(~nothing | needed[:, None])
    return rows[row], mix(mix(sums) ^ tag)[row, column], (spare + (band.number << SPARE_BITS))[row]


def signatures(sets: ShingleSets, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All signatures of all sets: (row, signature, band and spare).  Empty sets have none.

    Of a set's signatures in one band, so many as the lowest ``SPARE_BITS`` bits
    of the last number tell may be left out, if they are the last ones in an
    order that all sets follow.  The bits above tell the band.
    """
    sizes = sets.sizes
    if not len(sizes) or not sizes.max():
        return np.zeros(0, np.int64), np.zeros(0, _U), np.zeros(0, np.int64)
    plan = bands(percent, int(sizes.max()) * 2)
    own = np.searchsorted([b.low for b in plan], sizes, "right") - 1
    out = []
    for band in plan[:int(own.max()) + 2]:
        reach = (own == band.number) | ((own == band.number - 1) & (100 * sizes >= percent * band.low))
        rows = np.flatnonzero(reach & (sizes > 0))
        if len(rows):
            out.append(_band_signatures(sets, rows, band, percent))
    row, signature, spare = (np.concatenate(part) for part in zip(*out))
    return row, signature, spare
