"""Generation-by-fuel models: the signed fact table, net generation, resampling, checks and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridframe.catalog import query_tables, read_table
from gridframe.operators import balances as bal
from gridframe.operators import series as ser
from gridframe.sinks import TableSpec, Warehouse
from gridframe.sinks.contracts import ColumnRule, enforce_contract
from gridframe.sinks.export import export_csv
from gridframe.sinks.warehouse import month_of

GENERATION_COLUMNS = ["for_date", "bidding_zone", "psr_type", "flow_type", "generation_mw", "unit", "doc_type"]
GENERATION_KEY = ("bidding_zone", "psr_type", "flow_type", "for_date")

GENERATION = TableSpec(
    "generation_by_fuel",
    T.StructType([T.StructField("for_date", T.TimestampType()), T.StructField("bidding_zone", T.StringType()),
                  T.StructField("psr_type", T.StringType()), T.StructField("flow_type", T.StringType()),
                  T.StructField("generation_mw", T.DoubleType()), T.StructField("unit", T.StringType()),
                  T.StructField("doc_type", T.StringType())]),
    key=GENERATION_KEY,
    partitions=(("for_month", month_of("for_date")),),
)

SIGNED_GENERATION = TableSpec(
    "signed_generation",
    T.StructType([T.StructField("bidding_zone_code", T.StringType()), T.StructField("psr_type", T.StringType()),
                  T.StructField("bidding_zone", T.StringType()), T.StructField("fuel", T.StringType()),
                  T.StructField("flow_type", T.StringType()), T.StructField("for_date", T.TimestampType()),
                  T.StructField("generation_mw", T.DoubleType())]),
    partitions=(("for_month", month_of("for_date")),),
)

ORDERED_GENERATION = TableSpec(
    "generation_ordered", GENERATION.schema, key=GENERATION_KEY,
    partitions=(("for_month", month_of("for_date")),),
    sort_by=("bidding_zone", "psr_type", "flow_type", "for_date", "generation_mw"),
)

# Production types counted as renewable, and the flow types a renewable
# selection leaves out.
RENEWABLE_TYPES = ("B01", "B09", "B11", "B12", "B13", "B15", "B16", "B18", "B19")
EXCLUDED_FLOWS = ("consumption",)

FLOW_TYPES = ("generation", "consumption", "unknown")


def generation(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "generation_by_fuel", GENERATION_COLUMNS)


def _dims(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, root, "areas", ["code", "name"]),
            read_table(spark, root, "fuel_types", ["fuel_code", "long_name"]))


def signed_generation_from(gen: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    areas, fuels = _dims(spark, root)
    return bal.signed_generation(gen, areas, fuels)


def signed_generation(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the signed generation fact table (full refresh) and return it."""
    wh = warehouse or Warehouse.for_run(spark)
    return wh.replace(signed_generation_from(generation(spark, root), spark, root), SIGNED_GENERATION)


def net_generation_by_fuel(spark: SparkSession, root: str) -> DataFrame:
    """Generation minus own consumption per zone, fuel and interval, with names."""
    net = bal.net_generation(signed_generation_from(generation(spark, root), spark, root))
    return net.select("bidding_zone_code", "bidding_zone", "psr_type", "fuel", "for_date", "generation_mw")


def hourly_mean_generation(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted hourly mean of the reported points per zone, type and flow."""
    return ser.hourly_mean(generation(spark, root), ["bidding_zone", "psr_type", "flow_type"], ["generation_mw"])


def daily_mean_generation_local(spark: SparkSession, root: str) -> DataFrame:
    """Mean and count of points per local calendar day of each zone (23, 24 or 25 hours)."""
    zones = (read_table(spark, root, "areas", ["code", "tz"]).filter(F.col("tz").isNotNull())
             .withColumnRenamed("code", "bidding_zone"))
    local_day = F.to_date(F.from_utc_timestamp(F.col("for_date"), F.col("tz"))).alias("local_day")
    return (generation(spark, root).join(zones, "bidding_zone", "inner")
            .groupBy("bidding_zone", "psr_type", "flow_type", local_day)
            .agg(F.avg("generation_mw").alias("mean_mw"), F.count("generation_mw").alias("points")))


def market_day_window(spark: SparkSession, root: str, first_day: str = "2024-10-26", last_day: str = "2024-10-27",
                      tz: str = "Europe/Brussels") -> DataFrame:
    """Generation rows inside local market days; the bounds are constants, so they reach the scan."""
    return ser.market_day_filter(generation(spark, root), "for_date", F.lit(first_day), F.lit(last_day), F.lit(tz))


def select_renewable_series(spark: SparkSession, root: str) -> DataFrame:
    """Generation rows of renewable production types, own consumption left out."""
    return ser.select_series(generation(spark, root), "psr_type", RENEWABLE_TYPES, {"flow_type": EXCLUDED_FLOWS})


# Read one zone and month of generation with bound parameters.
GENERATION_FOR_ZONE_QUERY = """
SELECT g.for_date, g.bidding_zone, g.psr_type, g.flow_type, g.generation_mw, g.unit, g.doc_type
FROM {gen} g
WHERE g.bidding_zone IN (SELECT code FROM {areas} WHERE name = :zone)
  AND g.for_date >= :start AND g.for_date < :end
"""


def read_generation_with_parameters(spark: SparkSession, root: str, zone: str = "BE",
                                    start: dt.datetime = dt.datetime(2024, 3, 1, tzinfo=dt.UTC),
                                    end: dt.datetime = dt.datetime(2024, 4, 1, tzinfo=dt.UTC)) -> DataFrame:
    """One zone and one month of generation through a query with bound parameters (UTC bounds)."""
    return query_tables(spark, GENERATION_FOR_ZONE_QUERY,
                        {"gen": generation(spark, root), "areas": read_table(spark, root, "areas", ["code", "name"])},
                        {"zone": zone, "start": start, "end": end})


def ordered_generation(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The generation table written sorted by series and time within each month, read back in order."""
    wh = warehouse or Warehouse.for_run(spark)
    stored = wh.replace(generation(spark, root), ORDERED_GENERATION)
    return ser.order_series(stored, ["bidding_zone", "psr_type", "flow_type", "for_date", "generation_mw"])


def resample_generation_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sum and count of points per UTC day, month and year, in one aggregation."""
    out = ser.resample(generation(spark, root), ["bidding_zone", "psr_type", "flow_type"], "for_date",
                       "generation_mw", ["day", "month", "year"],
                       names={"avg": "mean_mw", "sum": "sum_mw", "count": "points"})
    return out.select("bidding_zone", "psr_type", "flow_type", "grain", "period_start", "mean_mw", "sum_mw", "points")


def generation_contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every generation row breaking the table's contract, once per broken rule."""
    rules = [ColumnRule("flow_type", allowed=FLOW_TYPES, rule="bad_flow_type"),
             ColumnRule("generation_mw", minimum=0.0, rule="negative_value")]
    return enforce_contract(generation(spark, root), list(GENERATION_KEY), rules)


def export_generation_csv(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stage generation as CSV per UTC day and zone; return each folder's row count and MW sum."""
    wh = warehouse or Warehouse.for_run(spark)
    staged = generation(spark, root).withColumn("day", F.to_date("for_date"))
    back = export_csv(staged, wh.path("generation_csv"), ["day", "bidding_zone"], spread_by=["for_date"])
    return (back.groupBy("day", "bidding_zone")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("generation_mw").alias("mw_sum")))


SIGNED_GENERATION_SQL = """
SELECT g.bidding_zone AS bidding_zone_code, g.psr_type, a.name AS bidding_zone, f.long_name AS fuel, g.flow_type,
       g.for_date AT TIME ZONE 'UTC' AS for_date,
       CASE WHEN g.flow_type = 'generation' THEN g.generation_mw ELSE -g.generation_mw END AS generation_mw
FROM generation_by_fuel g
JOIN areas a ON g.bidding_zone = a.code
JOIN fuel_types f ON g.psr_type = f.fuel_code
"""

NET_GENERATION_BY_FUEL_SQL = f"""
SELECT bidding_zone_code, bidding_zone, psr_type, fuel, for_date, sum(generation_mw) AS generation_mw
FROM ({SIGNED_GENERATION_SQL}) s
GROUP BY ALL
"""

HOURLY_MEAN_GENERATION_SQL = """
SELECT bidding_zone, psr_type, flow_type, date_trunc('hour', for_date AT TIME ZONE 'UTC') AS for_date,
       avg(generation_mw) AS generation_mw
FROM generation_by_fuel GROUP BY ALL
"""

DAILY_MEAN_GENERATION_LOCAL_SQL = """
SELECT g.bidding_zone, g.psr_type, g.flow_type, CAST(timezone(a.tz, g.for_date) AS DATE) AS local_day,
       avg(g.generation_mw) AS mean_mw, count(g.generation_mw) AS points
FROM generation_by_fuel g JOIN areas a ON g.bidding_zone = a.code
WHERE a.tz IS NOT NULL
GROUP BY ALL
"""

MARKET_DAY_WINDOW_SQL = """
SELECT for_date AT TIME ZONE 'UTC' AS for_date, bidding_zone, psr_type, flow_type, generation_mw, unit, doc_type
FROM generation_by_fuel
WHERE for_date >= TIMESTAMPTZ '2024-10-25 22:00:00+00' AND for_date < TIMESTAMPTZ '2024-10-27 23:00:00+00'
"""

SELECT_RENEWABLE_SERIES_SQL = """
SELECT for_date AT TIME ZONE 'UTC' AS for_date, bidding_zone, psr_type, flow_type, generation_mw, unit, doc_type
FROM generation_by_fuel
WHERE psr_type IN ('B01', 'B09', 'B11', 'B12', 'B13', 'B15', 'B16', 'B18', 'B19') AND flow_type <> 'consumption'
"""

READ_GENERATION_WITH_PARAMETERS_SQL = """
SELECT for_date AT TIME ZONE 'UTC' AS for_date, bidding_zone, psr_type, flow_type, generation_mw, unit, doc_type
FROM generation_by_fuel
WHERE bidding_zone IN (SELECT code FROM areas WHERE name = 'BE')
  AND for_date >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND for_date < TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""

ORDERED_GENERATION_SQL = """
SELECT for_date AT TIME ZONE 'UTC' AS for_date, bidding_zone, psr_type, flow_type, generation_mw, unit, doc_type
FROM generation_by_fuel
ORDER BY bidding_zone, psr_type, flow_type, for_date, generation_mw NULLS LAST
"""

RESAMPLE_GENERATION_CALENDAR_SQL = """
SELECT bidding_zone, psr_type, flow_type, grain,
       date_trunc(grain, for_date AT TIME ZONE 'UTC') AS period_start,
       avg(generation_mw) AS mean_mw, sum(generation_mw) AS sum_mw, count(generation_mw) AS points
FROM generation_by_fuel, (VALUES ('day'), ('month'), ('year')) g(grain)
GROUP BY ALL
"""

GENERATION_CONTRACT_VIOLATIONS_SQL = """
WITH k AS (
  SELECT *, count(*) OVER (PARTITION BY bidding_zone, psr_type, flow_type, for_date) AS n FROM generation_by_fuel
), r AS (
  SELECT 'null_key' AS rule, * FROM k
  WHERE bidding_zone IS NULL OR psr_type IS NULL OR flow_type IS NULL OR for_date IS NULL
  UNION ALL SELECT 'duplicate_key', * FROM k WHERE n > 1
  UNION ALL SELECT 'bad_flow_type', * FROM k WHERE flow_type NOT IN ('generation', 'consumption', 'unknown')
  UNION ALL SELECT 'negative_value', * FROM k WHERE generation_mw < 0
)
SELECT rule, for_date AT TIME ZONE 'UTC' AS for_date, bidding_zone, psr_type, flow_type, generation_mw, unit, doc_type
FROM r
"""

EXPORT_GENERATION_CSV_SQL = """
SELECT CAST(for_date AT TIME ZONE 'UTC' AS DATE) AS day, bidding_zone, count(*) AS rows, sum(generation_mw) AS mw_sum
FROM generation_by_fuel GROUP BY ALL
"""
