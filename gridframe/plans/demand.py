"""Reconciled Belgian demand and generation: the pan-European publisher first, the operator as fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.catalog import read_table
from gridframe.operators import balances as bal
from gridframe.operators import reconcile as rec
from gridframe.plans import belgium
from gridframe.plans.feeds import grid_load
from gridframe.plans.generation import generation, signed_generation_from
from gridframe.plans.ingest import zone_load

QUARTER_HOUR = "PT15M"


def align_demand(spark: SparkSession, root: str) -> DataFrame:
    """Grid load (from landed files) and total load on the union of their quarter-hours."""
    grid = (grid_load(spark, root).filter(F.col("resolutioncode") == QUARTER_HOUR)
            .select(F.col("datetime").alias("for_date"), F.col("eliagridload").alias("grid_load")))
    total = (read_table(spark, root, "be_load", ["datetime", "resolutioncode", "totalload"])
             .filter(F.col("resolutioncode") == QUARTER_HOUR)
             .select(F.col("datetime").alias("for_date"), F.col("totalload").alias("total_load")))
    return rec.align_demand(grid, total)


def _zone_demand(spark: SparkSession, root: str, zone: str) -> DataFrame:
    areas = read_table(spark, root, "areas", ["code", "name"]).filter(F.col("name") == zone)
    # A zone has a code or two, and they tell which documents need parsing.
    codes = [r.code for r in areas.select("code").distinct().collect()]
    return bal.demand_by_zone(zone_load(spark, root, codes), areas)


def reconcile_demand(spark: SparkSession, root: str, zone: str = "BE", fill_gaps: bool = False) -> DataFrame:
    """Belgian demand: the pan-European load where present, else the operator's total load."""
    return rec.reconcile_demand(_zone_demand(spark, root, zone), align_demand(spark, root), fill_gaps=fill_gaps)


def reconcile_demand_fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Belgian demand, with a row also for instants only the operator reports."""
    return reconcile_demand(spark, root, fill_gaps=True)


def reconcile_generation(spark: SparkSession, root: str, zone: str = "BE", fill_gaps: bool = False) -> DataFrame:
    """Belgian generation per fuel and interval from the first available source of a per-fuel order."""
    net = bal.net_generation(signed_generation_from(generation(spark, root), spark, root))
    primary = net.filter(F.col("bidding_zone") == zone)
    return rec.reconcile_generation(primary, belgium.align_generation(spark, root), zone=zone, fill_gaps=fill_gaps)


def reconcile_generation_fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Belgian generation, with rows also for hours and fuels only the operator reports."""
    return reconcile_generation(spark, root, fill_gaps=True)
