"""Time-series operators: staging, windows of time, resampling, deduplication and ordering."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridframe.functions import local_day_bounds

# Rows that one task sorts when a whole table is ordered.
SORTED_ROWS = 500_000


def normalize_name(name: str) -> str:
    """Lower case; `` - `` and spaces become ``_``."""
    return re.sub(r" ", "_", name.lower().replace(" - ", "_"))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_name`; colliding names are an error."""
    names = [normalize_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {names}")
    return df.toDF(*names)


def market_day_filter(df: DataFrame, col: str, first_day, last_day, tz, last_hour: int | None = None) -> DataFrame:
    """Rows whose instant lies inside local market days ``first_day``..``last_day``.

    Days are local to ``tz`` and last 23, 24 or 25 hours.  The range is
    half-open at local midnight after ``last_day``; with ``last_hour`` it
    ends inclusively at that local hour of ``last_day``.  Bounds may be
    literals or per-row columns; with literals the filter reaches the scan.
    """
    lower, upper, inclusive = local_day_bounds(first_day, last_day, tz, last_hour)
    t = F.col(col)
    return df.filter((t >= lower) & ((t <= upper) if inclusive else (t < upper)))


def publication_window(df: DataFrame, col: str, start: str, end: str) -> DataFrame:
    """Rows whose ``col`` lies in ``[start 00:00, end + 1 day 00:00)`` UTC."""
    lo = F.lit(start).cast("date").cast("timestamp")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp")
    return df.filter((F.col(col) >= lo) & (F.col(col) < hi))


def stage_series(df: DataFrame, columns: Mapping[str, str], resolution: str | None = "PT15M",
                 time_col: str = "datetime") -> DataFrame:
    """Keep one resolution and rename: ``columns`` maps output names to input names."""
    out = df.filter(F.col("resolutioncode") == resolution) if resolution else df
    return out.select(F.col(time_col).alias("for_date"), *[F.col(src).alias(dst) for dst, src in columns.items()])


def select_series(df: DataFrame, col: str, include: Sequence[str] | None = None,
                  exclude: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Keep rows whose ``col`` is in a named group and drop excluded values of other columns.

    Groups are short code lists, so membership is an ``IN`` filter that the
    scan can evaluate.
    """
    out = df
    if include is not None:
        out = out.filter(F.col(col).isin(*include))
    for other, values in (exclude or {}).items():
        out = out.filter(~F.col(other).isin(*values))
    return out


def hourly_mean(df: DataFrame, keys: Sequence[str], values: Sequence[str], time_col: str = "for_date") -> DataFrame:
    """Unweighted mean of the non-NULL points of each UTC hour; gaps stay gaps."""
    return (df.groupBy(*keys, F.date_trunc("hour", F.col(time_col)).alias(time_col))
            .agg(*[F.avg(v).alias(v) for v in values]))


# Grains a resample can use: Spark truncation units, and minute buckets.
CALENDAR_GRAINS = {"hour": "hour", "day": "day", "month": "month", "year": "year"}
MINUTE_GRAINS = {"five_minutes": 5, "ten_minutes": 10, "fifteen_minutes": 15}


def period_start(t: Column, grain: str) -> Column:
    """Start of the period of ``grain`` containing ``t``, in ``t``'s own clock."""
    if grain in MINUTE_GRAINS:
        step = MINUTE_GRAINS[grain]
        hour = F.date_trunc("hour", t)
        minutes = F.floor(F.minute(t) / step) * step
        return F.timestamp_add("MINUTE", minutes.cast("int"), hour)
    if grain in CALENDAR_GRAINS:
        return F.date_trunc(CALENDAR_GRAINS[grain], t)
    raise ValueError(f"unknown grain {grain!r}")


def resample(df: DataFrame, keys: Sequence[str], time_col: str, value: str, grains: Sequence[str],
             out_time: str = "period_start", names: Mapping[str, str] | None = None,
             tz: str | None = None) -> DataFrame:
    """Mean, sum and count of non-NULL values per key and period, for several grains at once.

    Every input row is tagged with its period for each grain (a narrow
    generate), so all grains share one partial-plus-final aggregation and one
    shuffle.  With ``tz`` the periods follow that zone's calendar and are
    returned as UTC instants of the local period start.
    """
    names = {"avg": "avg_value", "sum": "sum_value", "count": "points", **(names or {})}
    t = F.col(time_col)
    local = F.from_utc_timestamp(t, tz) if tz else t
    tagged = F.array(*[F.struct(F.lit(g).alias("grain"),
                                (F.to_utc_timestamp(period_start(local, g), tz) if tz else period_start(local, g)).alias(out_time))
                       for g in grains])
    exploded = df.select(*keys, value, F.inline(tagged))
    return (exploded.groupBy(*keys, "grain", out_time)
            .agg(F.avg(value).alias(names["avg"]), F.sum(value).alias(names["sum"]),
                 F.count(value).alias(names["count"])))


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Implemented as ``max_by`` over a struct, a partial-plus-final hash
    aggregation: each task pre-reduces its rows before the shuffle, so a key
    repeated many times never gathers in one place as raw rows.  ``order``
    must break every tie (for instance landing time, path and ordinal).
    """
    payload = [c for c in df.columns if c not in key]
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), rank).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in payload])


def dedupe(df: DataFrame, key: Sequence[str], order: Sequence[str], keep: str = "first") -> DataFrame:
    """Keep the first or last row per key in the given order (for instance path, then ordinal)."""
    if not order:
        raise ValueError("dedupe needs an order that breaks ties, such as path and ordinal")
    cols = [F.col(c) for c in order]
    if keep == "first":
        w = Window.partitionBy(*key).orderBy(*[c.asc() for c in cols])
    elif keep == "last":
        w = Window.partitionBy(*key).orderBy(*[c.desc() for c in cols])
    else:
        raise ValueError("keep must be 'first' or 'last'")
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def dedupe_best(df: DataFrame, key: Sequence[str], by: str, tiebreak: Sequence[str]) -> DataFrame:
    """Per key, the row with the smallest non-NULL ``by`` (NULLs last), then the first tie-breaker."""
    order = [F.col(by).asc_nulls_last()] + [F.col(c).asc() for c in tiebreak]
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def duplicate_report(df: DataFrame, key: Sequence[str], copies: str = "copies") -> DataFrame:
    """Every row whose key occurs in two or more rows, with the number of rows sharing it.

    Counts per key are aggregated (with map-side partial counts) and joined
    back, rather than windowed, so a hot key is never sorted or buffered as
    one group.  Keys compare NULL-safely.
    """
    renamed = [F.col(k).alias(f"_k{i}") for i, k in enumerate(key)]
    counts = df.groupBy(*renamed).agg(F.count(F.lit(1)).alias(copies)).filter(F.col(copies) > 1)
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(key)]
    return df.join(counts, cond, "inner").select(*df.columns, copies)


def sort_in_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows in this order, dealt out in as many ranges as keep each task's share small.

    The rows are counted first, which is cheap for a stored table.  A plain
    sort has a fixed number of ranges, so its tasks grow with the table.
    """
    return df.repartitionByRange(1 + df.count() // SORTED_ROWS, *order).sortWithinPartitions(*order)


def order_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows in ascending order of ``keys``, NULLs last."""
    return sort_in_ranges(df, [F.col(k).asc_nulls_last() for k in keys])


def union_series(*dfs: DataFrame) -> DataFrame:
    """Stack relations by column name, keeping duplicates; missing columns become NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def splice_feeds(old: DataFrame, new: DataFrame, cutover: str, time_col: str = "for_date") -> DataFrame:
    """The old feed before ``cutover`` and the new one from that UTC day on."""
    cut = F.lit(cutover).cast("date").cast("timestamp")
    return union_series(old.filter(F.col(time_col) < cut), new.filter(F.col(time_col) >= cut))
