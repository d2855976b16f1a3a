"""Belgian operator models: wind and solar summaries, fuel pivots and the aligned generation sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.catalog import read_table
from gridframe.operators import balances as bal
from gridframe.operators import reconcile as rec
from gridframe.operators import series as ser
from gridframe.plans.more import publications
from gridframe.sources.json_feeds import operator_feed
from gridframe.sinks import TableSpec, Warehouse
from gridframe.sinks.warehouse import month_of

# Day the operator switched its load feed to the new publication.
FEED_CUTOVER = "2024-05-22"


def _wind(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "be_wind", ["datetime", "offshoreonshore", "resolutioncode", "measured", "monitoredcapacity"])


def _solar(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "be_solar", ["datetime", "region", "resolutioncode", "measured", "monitoredcapacity", "loadfactor"])


def _fuel_map(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "local_fuel_map", ["elia_fuel_code", "psr_type"])


def wind_summary(spark: SparkSession, root: str) -> DataFrame:
    """Offshore and onshore wind side by side per quarter-hour."""
    return bal.wind_summary(_wind(spark, root))


def stack_wind(spark: SparkSession, root: str) -> DataFrame:
    """Wind summary as production-type rows: offshore ``B18``, onshore ``B19``."""
    return bal.stack_wind(bal.wind_summary(_wind(spark, root)))


def solar_national(spark: SparkSession, root: str) -> DataFrame:
    """The national Belgian solar row per quarter-hour."""
    return bal.solar_national(_solar(spark, root))


def staged_realtime(spark: SparkSession, root: str) -> DataFrame:
    gen = read_table(spark, root, "be_generation", ["datetime", "fuelcode", "resolutioncode", "generatedpower"])
    return bal.map_fuel_codes(gen, _fuel_map(spark, root), "generatedpower")


def staged_day_ahead(spark: SparkSession, root: str) -> DataFrame:
    gen = read_table(spark, root, "be_generation_da", ["datetime", "fuelcode", "resolutioncode", "dayaheadgenerationschedule"])
    return bal.map_fuel_codes(gen, _fuel_map(spark, root), "dayaheadgenerationschedule")


def map_fuel_codes(spark: SparkSession, root: str) -> DataFrame:
    """Real-time generation quarter-hours with local fuel codes mapped to production types."""
    return staged_realtime(spark, root)


def _pivot_spec(df: DataFrame, name: str) -> TableSpec:
    return TableSpec(name, df.schema, key=("for_date", "psr_type"), partitions=(("for_month", month_of("for_date")),))


def pivot_fuels_realtime(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Real-time generation with one column per local fuel code, stored by full refresh."""
    wh = warehouse or Warehouse.for_run(spark)
    pivot = bal.pivot_fuels(staged_realtime(spark, root))
    return wh.replace(pivot, _pivot_spec(pivot, "pivot_fuels_realtime"))


def pivot_fuels_day_ahead(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Day-ahead scheduled generation with one column per local fuel code, stored by full refresh."""
    wh = warehouse or Warehouse.for_run(spark)
    pivot = bal.pivot_fuels(staged_day_ahead(spark, root))
    return wh.replace(pivot, _pivot_spec(pivot, "pivot_fuels_day_ahead"))


def _totals(staged: DataFrame) -> DataFrame:
    # The aligned view needs only each pivot's total, which does not depend
    # on the fuel columns: skip the code scan and the conditional sums.
    return (staged.filter(F.col("psr_type").isNotNull()).groupBy("for_date", "psr_type")
            .agg(F.sum("generation").alias("total_generation")))


def align_generation(spark: SparkSession, root: str) -> DataFrame:
    """Real-time, day-ahead, wind and solar operator generation per production type and quarter-hour."""
    return rec.align_generation(_totals(staged_realtime(spark, root)), _totals(staged_day_ahead(spark, root)),
                                bal.stack_wind(bal.wind_summary(_wind(spark, root))),
                                bal.solar_national(_solar(spark, root)))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every real-time generation row whose key is shared with another row, with the copy count."""
    gen = read_table(spark, root, "be_generation", ["datetime", "fuelcode", "resolutioncode", "generatedpower", "totalgeneratedpower"])
    return ser.duplicate_report(gen, ["datetime", "fuelcode", "resolutioncode"])


def splice_feeds(spark: SparkSession, root: str, cutover: str = FEED_CUTOVER) -> DataFrame:
    """One total-load series from the old feed before the cut-over day and the new feed from it on.

    The operator replaced its load publication on the cut-over day.  The old
    feed is the stored load table, the new one comes from its landed files;
    each row is tagged with its feed.
    """
    columns = {"resolution": "resolutioncode", "total_load": "totalload"}
    stored = read_table(spark, root, "be_load", ["datetime", "resolutioncode", "totalload"])
    landed = operator_feed(publications(spark, root), "total_load").rows
    old = ser.stage_series(stored, columns, resolution=None).withColumn("feed", F.lit("old"))
    new = ser.stage_series(landed, columns, resolution=None).withColumn("feed", F.lit("new"))
    return ser.splice_feeds(old, new, cutover)


WIND_SUMMARY_SQL = """
WITH s AS (
  SELECT datetime AT TIME ZONE 'UTC' AS for_date,
         sum(measured) FILTER (WHERE offshoreonshore = 'Offshore') AS og,
         sum(monitoredcapacity) FILTER (WHERE offshoreonshore = 'Offshore') AS oc,
         sum(measured) FILTER (WHERE offshoreonshore = 'Onshore') AS ng,
         sum(monitoredcapacity) FILTER (WHERE offshoreonshore = 'Onshore') AS nc
  FROM be_wind WHERE resolutioncode = 'PT15M' GROUP BY 1
)
SELECT for_date, og AS offshore_generation, oc AS offshore_capacity, og / nullif(oc, 0) AS offshore_loadfactor,
       ng AS onshore_generation, nc AS onshore_capacity, ng / nullif(nc, 0) AS onshore_loadfactor
FROM s
"""

STACK_WIND_SQL = f"""
SELECT 'B18' AS psr_type, for_date, offshore_generation AS generation FROM ({WIND_SUMMARY_SQL})
UNION ALL
SELECT 'B19', for_date, onshore_generation FROM ({WIND_SUMMARY_SQL})
"""

SOLAR_NATIONAL_SQL = """
SELECT datetime AT TIME ZONE 'UTC' AS for_date, measured AS generation, monitoredcapacity AS capacity, loadfactor
FROM be_solar WHERE resolutioncode = 'PT15M' AND region = 'Belgium'
"""

MAP_FUEL_CODES_SQL = """
SELECT g.datetime AT TIME ZONE 'UTC' AS for_date, g.fuelcode AS elia_fuel_code, m.psr_type, g.generatedpower AS generation
FROM be_generation g LEFT JOIN local_fuel_map m ON g.fuelcode = m.elia_fuel_code
WHERE g.resolutioncode = 'PT15M'
"""

# Fuel columns of the stored pivots for the given tables, in code order.
_PIVOT_CODES = ["BF", "Gas Turbine", "LF", "NG", "NU", "OT", "Other Fuel", "PS", "RR", "SO", "WF", "WN", "WR", "XX"]


def _pivot_sql(table: str, value: str) -> str:
    cols = ",\n       ".join(
        f"coalesce(sum({value}) FILTER (WHERE g.fuelcode = '{c}'), 0) AS {c.lower().replace(' ', '_')}"
        for c in _PIVOT_CODES)
    return f"""
SELECT g.datetime AT TIME ZONE 'UTC' AS for_date, m.psr_type,
       {cols},
       sum({value}) AS total_generation
FROM {table} g JOIN local_fuel_map m ON g.fuelcode = m.elia_fuel_code
WHERE g.resolutioncode = 'PT15M'
GROUP BY 1, 2
"""


PIVOT_FUELS_REALTIME_SQL = _pivot_sql("be_generation", "generatedpower")
PIVOT_FUELS_DAY_AHEAD_SQL = _pivot_sql("be_generation_da", "dayaheadgenerationschedule")

DUPLICATE_REPORT_SQL = """
SELECT datetime AT TIME ZONE 'UTC' AS datetime, fuelcode, resolutioncode, generatedpower, totalgeneratedpower, copies
FROM (SELECT *, count(*) OVER (PARTITION BY datetime, fuelcode, resolutioncode) AS copies FROM be_generation)
WHERE copies > 1
"""
