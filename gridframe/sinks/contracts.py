"""Checking a table against its declared contract."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnRule:
    """A rule on one column: allowed values, a minimum, or not NULL.  NULL values break only ``not_null``."""

    column: str
    rule: str
    allowed: Sequence[str] | None = None
    minimum: float | None = None
    not_null: bool = False

    def broken(self):
        c = F.col(self.column)
        if self.not_null:
            return c.isNull()
        if self.allowed is not None:
            return c.isNotNull() & ~c.isin(*self.allowed)
        if self.minimum is not None:
            return c.isNotNull() & (c < self.minimum)
        raise ValueError(f"rule {self.rule} checks nothing")


def enforce_contract(df: DataFrame, key: Sequence[str], rules: Sequence[ColumnRule] = (),
                     rule_col: str = "rule") -> DataFrame:
    """One row per violating input row and broken rule, with the rule's name first.

    Built-in rules: ``null_key`` (a key column is NULL) and ``duplicate_key``
    (the row shares its key with another row; every such row is listed).
    Duplicate keys are found by a partial-plus-final count per key joined
    back to the rows, so a hot key is counted without gathering its rows.
    """
    renamed = [F.col(k).alias(f"_k{i}") for i, k in enumerate(key)]
    counts = (df.groupBy(*renamed).agg(F.count(F.lit(1)).alias("_copies"))
              .filter(F.col("_copies") > 1))
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(key)]
    flagged = df.join(counts, cond, "left").select(*df.columns, "_copies")
    null_key = None
    for k in key:
        null_key = F.col(k).isNull() if null_key is None else (null_key | F.col(k).isNull())
    checks = [F.when(null_key, F.lit("null_key")),
              F.when(F.col("_copies").isNotNull(), F.lit("duplicate_key"))]
    checks += [F.when(r.broken(), F.lit(r.rule)) for r in rules]
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (flagged.select(F.explode(broken).alias(rule_col), *df.columns))
