"""Time intervals: overlaps, gaps between covered days, and histories of changes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTER_SECONDS = 900
# Sums of many losses stay exact, so that they return to zero.
EXACT = "decimal(28,10)"


def _quarter(time: str) -> Column:
    """Number of the first quarter-hour that starts at ``time`` or later, counted from 1970."""
    return F.ceil(F.unix_micros(time) / (QUARTER_SECONDS * 1_000_000)).cast("long")


def _start_of(quarter: Column) -> Column:
    return F.timestamp_seconds(quarter * QUARTER_SECONDS)


def _greatest_over_time(spans: pd.DataFrame) -> pd.DataFrame:
    """Stretches of equal loss for one unit and month."""
    first = int(spans["first"].min())
    loss = np.full(int(spans["last"].max()) - first + 1, np.nan)
    # The greatest loss is painted last, over all others.
    for start, end, value in spans.sort_values("loss")[["first", "last", "loss"]].itertuples(index=False):
        loss[int(start) - first:int(end) - first] = value
    # The value after the last quarter-hour ends the last stretch.
    before = np.append(np.nan, loss[:-1])
    change = np.flatnonzero((loss != before) & ~(np.isnan(loss) & np.isnan(before)))
    values = loss[change]
    ends = np.append(change[1:], len(loss))
    kept = ~np.isnan(values)
    return pd.DataFrame({"month": spans["month"].iloc[0], "first": first + change[kept], "last": first + ends[kept],
                         "loss": values[kept]})


def overlapping_losses(spans: DataFrame, unit: str, start: str, end: str, loss: str) -> DataFrame:
    """Units out and their summed loss for each quarter-hour that any span covers.

    A span covers the quarter-hours that start in ``[start, end)``.  Where
    spans of one unit overlap, the greatest loss counts once.  Returns
    ``for_date``, ``units_out`` and ``loss``.

    Spans are cut at month ends and equal ones merged, so what one unit has in
    a month is bounded by the calendar, not by the number of messages.  After
    that only the changes at the ends of stretches are added up, and the
    quarter-hours are made last.
    """
    quarters = spans.select(F.col(unit).alias("unit"), _quarter(start).alias("first"), _quarter(end).alias("last"),
                            F.col(loss).cast("double").alias("loss")).where("first < last")
    months = F.sequence(F.date_trunc("month", _start_of(F.col("first"))),
                        F.date_trunc("month", _start_of(F.col("last") - 1)), F.expr("interval 1 month"))
    pieces = quarters.withColumn("month", F.explode(months)).withColumns({
        "first": F.greatest("first", _quarter("month")),
        "last": F.least("last", F.ceil(F.unix_seconds(F.add_months("month", 1).cast("timestamp")) / QUARTER_SECONDS))})
    pieces = pieces.groupBy("unit", "month", "first", "last").agg(F.max("loss").alias("loss"))
    stretches = pieces.groupBy("unit", "month").applyInPandas(
        _greatest_over_time, "month timestamp, first long, last long, loss double")
    change = F.inline(F.array(
        F.struct(F.col("first").alias("at"), F.lit(1).alias("units"), F.col("loss").cast(EXACT).alias("change")),
        F.struct(F.col("last").alias("at"), F.lit(-1).alias("units"), (-F.col("loss").cast(EXACT)).alias("change"))))
    changes = stretches.select("month", change).groupBy("month", "at").agg(
        F.sum("units").alias("units"), F.sum("change").alias("change"))
    # Nothing reaches over a month's end, so every month starts from nothing.
    order = Window.partitionBy("month").orderBy("at")
    levels = changes.select(
        "at", F.lead("at").over(order).alias("until"), F.sum("units").over(order).alias("units_out"),
        F.sum("change").over(order).alias("loss")).where("units_out > 0")
    return levels.withColumn("at", F.explode(F.sequence(F.col("at"), F.col("until") - 1))).select(
        _start_of(F.col("at")).alias("for_date"), F.col("units_out").cast("long").alias("units_out"),
        F.col("loss").cast("double").alias("loss"))


def missing_runs(groups: DataFrame, covered: DataFrame, keys: Sequence[str], first_day: str, last_day: str) -> DataFrame:
    """Longest runs of days from ``first_day`` to ``last_day`` that ``covered`` lacks, for each of ``groups``.

    ``covered`` has the ``keys`` and a ``day``.  A gap lies between two covered
    days that aren't neighbours; the days just outside the range bound it.
    Returns ``keys``, ``first_day``, ``last_day`` and ``days``.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    bounds = groups.select(*keys).distinct().withColumn("day", F.explode(F.array(F.date_sub(first, 1), F.date_add(last, 1))))
    days = covered.where(F.col("day").between(first, last)).select(*keys, "day").distinct().unionByName(bounds)
    before = F.lag("day").over(Window.partitionBy(*keys).orderBy("day"))
    return days.withColumn("before", before).where(F.datediff("day", "before") > 1).select(
        *keys, F.date_add("before", 1).alias("first_day"), F.date_sub("day", 1).alias("last_day"),
        (F.datediff("day", "before") - 1).alias("days"))


def change_history(reports: DataFrame, keys: Sequence[str], at: str, value: str) -> DataFrame:
    """Versions of a value with the time from which and until which each was the latest known.

    ``reports`` has one row for each key and time ``at``.  A report that
    repeats the value before it opens no version.  Returns ``keys``,
    ``version`` (from 1), ``value``, ``known_from`` and ``known_to`` (the
    latest version: null).
    """
    order = Window.partitionBy(*keys).orderBy(at)
    changed = reports.withColumns({"_before": F.lag(value).over(order), "_number": F.row_number().over(order)}).where(
        (F.col("_number") == 1) | ~F.col(value).eqNullSafe(F.col("_before")))
    return changed.select(*keys, F.row_number().over(order).alias("version"), value, F.col(at).alias("known_from"),
                          F.lead(at).over(order).alias("known_to"))
