"""Cross-border exchange models: named flows, hourly net exchanges, reconciliation and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridframe.catalog import read_table
from gridframe.operators import flows as fl
from gridframe.sinks import TableSpec, Warehouse
from gridframe.sinks.warehouse import month_of

EXCHANGE_COLUMNS = ["for_date", "in_domain", "out_domain", "value", "unit", "doc_type", "feed"]
FEEDS = ("physical_flow", "da_comex", "da_total_comex")

TRANSMISSION_HISTORY = TableSpec(
    "transmission_history",
    T.StructType([T.StructField("flow_type", T.StringType()), T.StructField("bidding_zone_from", T.StringType()),
                  T.StructField("bidding_zone_to", T.StringType()), T.StructField("for_date", T.TimestampType()),
                  T.StructField("value", T.DoubleType())]),
    key=("flow_type", "bidding_zone_from", "bidding_zone_to", "for_date"),
    partitions=(("flow_type_part", "flow_type"), ("for_month", month_of("for_date"))),
)

IMPORT_POSITION = TableSpec(
    "net_import_position",
    T.StructType([T.StructField("bidding_zone_from", T.StringType()), T.StructField("for_date", T.TimestampType()),
                  T.StructField("value", T.DoubleType())]),
    key=("bidding_zone_from", "for_date"),
    partitions=(("for_month", month_of("for_date")),),
)


def _exchanges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "border_exchanges", ["feed", "for_date", "in_domain", "out_domain", "value"])


def _areas(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "areas", ["code", "name"])


def name_flow_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Every cross-border row with both ends named (sending area *from*, receiving *to*)."""
    return fl.name_flow_endpoints(_exchanges(spark, root), _areas(spark, root))


def net_exchanges(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Hourly net exchange per ordered zone pair of one feed."""
    return fl.net_exchanges(_exchanges(spark, root), _areas(spark, root), (feed,))


def net_exchanges_physical(spark: SparkSession, root: str) -> DataFrame:
    """Hourly net physical flow per ordered zone pair."""
    return net_exchanges(spark, root, "physical_flow")


def net_exchanges_da_comex(spark: SparkSession, root: str) -> DataFrame:
    """Hourly net day-ahead commercial schedule per ordered zone pair."""
    return net_exchanges(spark, root, "da_comex")


def net_exchanges_da_total_comex(spark: SparkSession, root: str) -> DataFrame:
    """Hourly net total day-ahead commercial schedule per ordered zone pair."""
    return net_exchanges(spark, root, "da_total_comex")


def transmission_history(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The three hourly net-exchange models stacked, stored by full refresh.

    The three feeds are netted in one aggregation keyed by feed, which gives
    the same rows as stacking three separate models with one scan and one
    shuffle instead of three.
    """
    wh = warehouse or Warehouse.for_run(spark)
    history = fl.net_exchanges(_exchanges(spark, root), _areas(spark, root), FEEDS)
    return wh.replace(history, TRANSMISSION_HISTORY)


def be_border_flows(spark: SparkSession, root: str) -> DataFrame:
    """Belgian operator border flows as hourly, mirrored zone-pair exchanges."""
    flows = read_table(spark, root, "be_border_flow", ["datetime", "controlarea", "resolutioncode", "physicalflowatborder"])
    return fl.border_flows(flows)


def reconciled_flows_from(exchanges: DataFrame, areas: DataFrame, border_flow: DataFrame) -> DataFrame:
    primary = fl.net_exchanges(exchanges, areas, ("physical_flow",))
    return fl.reconcile_flows(primary, fl.border_flows(border_flow))


def reconciled_flows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly physical exchanges from both publishers; the pan-European one wins."""
    flows = read_table(spark, root, "be_border_flow", ["datetime", "controlarea", "resolutioncode", "physicalflowatborder"])
    return reconciled_flows_from(_exchanges(spark, root), _areas(spark, root), flows)


def net_import_position(spark: SparkSession, root: str) -> DataFrame:
    """Hourly net import position of each zone over its reconciled exchanges; positive means importing."""
    return fl.net_import_position(reconciled_flows(spark, root))


# DuckDB statement over the same tables stating what the named flows are.
NAME_FLOW_ENDPOINTS_SQL = """
SELECT e.feed, a_out.name AS bidding_zone_from, a_in.name AS bidding_zone_to,
       e.for_date AT TIME ZONE 'UTC' AS for_date, e.value
FROM border_exchanges e
LEFT JOIN areas a_out ON e.out_domain = a_out.code
LEFT JOIN areas a_in ON e.in_domain = a_in.code
"""
