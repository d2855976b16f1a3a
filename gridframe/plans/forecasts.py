"""How good forecasts were, and what was known when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.catalog import read_table
from gridframe.operators.intervals import change_history
from gridframe.operators.load_model import forecast_load
from gridframe.plans.ingest import demand_by_zone, landed
from gridframe.sinks import TableSpec, Warehouse
from gridframe.sinks.warehouse import month_of
from gridframe.sources import market_xml as mx

HORIZONS = {"mostrecent": "mostrecentforecast", "dayahead": "dayaheadforecast", "weekahead": "weekaheadforecast"}
# Each series: its table and the column with measured values.
MEASURED = {"load": ("be_load", "totalload"), "wind": ("be_wind", "measured"), "solar": ("be_solar", "measured")}
SERIES_COLUMNS = ("offshoreonshore", "region", "gridconnectiontype")


def error_moments(errors: DataFrame, keys: list[str], error: str = "error") -> DataFrame:
    """Count, bias, mean absolute error and root mean square error of each group.

    All four come from sums that tasks merge.  Rounding could put equal errors
    a little out of order, so ``|bias| <= mae <= rmse`` is kept explicitly.
    """
    sums = errors.groupBy(*keys).agg(
        F.count(error).alias("points"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(F.col(error) * F.col(error))).alias("rmse"))
    mae = F.greatest("mae", F.abs("bias"))
    return sums.select(*keys, "points", "bias", mae.alias("mae"), F.greatest("rmse", mae).alias("rmse"))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Monthly error of the Belgian load, wind and solar forecasts at three horizons."""
    parts = []
    for name, (table, actual) in MEASURED.items():
        rows = read_table(spark, root, table).where("resolutioncode = 'PT15M'")
        forecasts = F.inline(F.array(*[F.struct(F.lit(h).alias("horizon"), (F.col(c) - F.col(actual)).alias("error"))
                                       for h, c in HORIZONS.items()]))
        parts.append(rows.select(
            F.lit(name).alias("series"),
            *[(F.col(c) if c in rows.columns else F.lit(None).cast("string")).alias(c) for c in SERIES_COLUMNS],
            F.date_trunc("month", "datetime").alias("month"), forecasts))
    errors = parts[0].unionByName(parts[1]).unionByName(parts[2]).where("error is not null")
    return error_moments(errors, ["series", *SERIES_COLUMNS, "month", "horizon"])


def zone_load_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every value that a zone's load was reported with, and from when until when it was the latest."""
    return change_history(mx.load_reports(landed(spark, root)), mx.LOAD_KEY, "modification_time", "load_mw").select(
        *mx.LOAD_KEY, "version", "load_mw", "known_from", "known_to")


def forecast_zone_load(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """A load forecast for every zone and interval, learned from earlier months only.

    The side table ``load_forecast_errors`` holds each month's mean absolute
    error beside that of the zone's earlier mean at the same hour of day.
    """
    wh = warehouse or Warehouse.for_run(spark)
    demand = demand_by_zone(spark, root).select("bidding_zone_code", "for_date", "load_mw")
    # Stored, the documents are parsed once for learning, forecasting and the report.
    load = wh.replace(demand, TableSpec("zone_demand", demand.schema, key=("bidding_zone_code", "for_date"),
                                        partitions=(("for_month", month_of("for_date")),)))
    rows = forecast_load(load)
    both = rows.where("load_mw is not null and forecast_mw is not null and baseline_mw is not null")
    wh.write_side(both.groupBy(F.date_trunc("month", "for_date").alias("month")).agg(
        F.count(F.lit(1)).alias("points"), F.avg(F.abs(F.col("forecast_mw") - F.col("load_mw"))).alias("mae"),
        F.avg(F.abs(F.col("baseline_mw") - F.col("load_mw"))).alias("baseline_mae")), "load_forecast_errors")
    return rows.drop("baseline_mw")
