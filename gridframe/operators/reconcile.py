"""Aligning and reconciling overlapping publishers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions import first_available
from gridframe.operators.series import hourly_mean

# Source priority per production type for Belgian generation: the first
# source with a value wins.  Types not listed get no value and no source.
GENERATION_SOURCE_ORDER = {
    "B01": ("entsoe",),
    "B11": ("entsoe",),
    "B17": ("entsoe",),
    "B04": ("entsoe", "elia_rt", "elia_da"),
    "B10": ("entsoe", "elia_rt", "elia_da"),
    "B14": ("entsoe", "elia_rt", "elia_da"),
    "B06": ("entsoe", "elia_rt"),
    "B20": ("entsoe", "elia_rt"),
    "B16": ("entsoe", "elia_rt_solar"),
    "B18": ("entsoe", "elia_rt_wind", "elia_rt"),
    "B19": ("entsoe", "elia_rt_wind"),
}

OPERATOR_GENERATION_COLUMNS = ("elia_rt_generation", "elia_da_generation", "elia_rt_wind", "elia_rt_solar")


def align_demand(grid: DataFrame, total: DataFrame) -> DataFrame:
    """Grid load and total load on the union of their instants (full outer join)."""
    g = grid.select("for_date", "grid_load")
    t = total.select("for_date", "total_load")
    return g.join(t, "for_date", "full").select("for_date", "grid_load", "total_load")


def align_generation(rt: DataFrame, da: DataFrame, wind: DataFrame, solar: DataFrame) -> DataFrame:
    """Four operator sources side by side per production type and interval.

    Chained full outer joins on ``(psr_type, for_date)``; joining on column
    names coalesces the keys, so every key of any source appears.  A key
    repeated in one source gives one row per repeat.
    """
    keys = ["psr_type", "for_date"]
    a = rt.select(*keys, F.col("total_generation").alias("elia_rt_generation"))
    b = da.select(*keys, F.col("total_generation").alias("elia_da_generation"))
    c = wind.select(*keys, F.col("generation").alias("elia_rt_wind"))
    d = solar.select(F.lit("B16").alias("psr_type"), "for_date", F.col("generation").alias("elia_rt_solar"))
    return (a.join(b, keys, "full").join(c, keys, "full").join(d, keys, "full")
            .select(*keys, *OPERATOR_GENERATION_COLUMNS))


def reconcile_demand(primary: DataFrame, aligned: DataFrame, fill_gaps: bool = False) -> DataFrame:
    """Demand per interval: the primary load where present, else the operator's total load.

    ``primary`` holds one zone's ``for_date, load_mw``.  The left join keeps
    only the primary's instants; ``fill_gaps`` makes it a full outer join so
    instants only the operator reports also get a row.
    """
    p = primary.select("for_date", F.col("load_mw").alias("entsoe"))
    a = aligned.select("for_date", F.col("grid_load").alias("elia_grid_load"), F.col("total_load").alias("elia_total_load"))
    joined = p.join(a, "for_date", "full" if fill_gaps else "left")
    demand, source = first_available([("entsoe", F.col("entsoe")), ("elia_total_load", F.col("elia_total_load"))])
    return joined.select("for_date", "entsoe", "elia_grid_load", "elia_total_load",
                         demand.alias("demand"), source.alias("data_source"))


def reconcile_generation(primary: DataFrame, aligned: DataFrame, zone: str = "BE",
                         rules: Mapping[str, Sequence[str]] | None = None, fill_gaps: bool = False) -> DataFrame:
    """Generation per fuel and interval from the first available source in a per-fuel order.

    ``primary`` holds ``psr_type, for_date, generation_mw`` of one zone.  The
    operator side is averaged per UTC hour first (the hourly table is far
    smaller than the points it summarises), then joined, so primary
    intervals off the hour find no operator values.  ``fill_gaps`` keeps
    operator-only keys through a full outer join.
    """
    rules = rules or GENERATION_SOURCE_ORDER
    hourly = hourly_mean(aligned, ["psr_type"], list(OPERATOR_GENERATION_COLUMNS)).select(
        "psr_type", "for_date",
        F.col("elia_rt_generation").alias("elia_rt"), F.col("elia_da_generation").alias("elia_da"),
        "elia_rt_wind", "elia_rt_solar")
    p = primary.select("psr_type", "for_date", F.col("generation_mw").alias("entsoe"))
    joined = p.join(hourly, ["psr_type", "for_date"], "full" if fill_gaps else "left")
    psr = F.col("psr_type")
    value = source = None
    for code, order in rules.items():
        v, s = first_available([(name, F.col(name)) for name in order])
        value = F.when(psr == code, v) if value is None else value.when(psr == code, v)
        source = F.when(psr == code, s) if source is None else source.when(psr == code, s)
    if value is None:
        value, source = F.lit(None).cast("double"), F.lit(None).cast("string")
    return joined.select(F.lit(zone).alias("bidding_zone"), "psr_type", "for_date", "entsoe", "elia_rt", "elia_da",
                         "elia_rt_wind", "elia_rt_solar", value.alias("generation_mw"), source.alias("generation_source"))
