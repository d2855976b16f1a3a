"""Choosing among overlapping sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridframe.functions._cols import as_col


def first_available(pairs: Sequence[tuple[str, object]]) -> tuple[Column, Column]:
    """First non-NULL value of ``(label, column)`` pairs, and its label.

    When every value is NULL the value is NULL and the label is the last one
    in the order, so a reader can still tell which source was tried last.
    """
    if not pairs:
        return F.lit(None).cast("double"), F.lit(None).cast("string")
    cols = [as_col(c) for _, c in pairs]
    value = F.coalesce(*cols) if len(cols) > 1 else cols[0]
    label = None
    for (name, _), c in zip(pairs[:-1], cols[:-1]):
        label = F.when(c.isNotNull(), F.lit(name)) if label is None else label.when(c.isNotNull(), F.lit(name))
    last = F.lit(pairs[-1][0])
    label = last if label is None else label.otherwise(last)
    return value, label
