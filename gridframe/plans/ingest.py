"""Loading landed market documents into stored tables, and the models read from them."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridframe.catalog import read_table
from gridframe.operators import balances as bal
from gridframe.operators import flows as fl
from gridframe.operators import reconcile as rec
from gridframe.plans import belgium, exchanges
from gridframe.plans.generation import GENERATION, SIGNED_GENERATION, generation
from gridframe.sinks import TableSpec, Warehouse
from gridframe.sinks.warehouse import month_of
from gridframe.sources import market_xml as mx
from gridframe.sources.landed import LANDED_COLUMNS, parsed_once, scan_documents

EXCHANGES = TableSpec(
    "border_exchanges",
    T.StructType([T.StructField("for_date", T.TimestampType()), T.StructField("in_domain", T.StringType()),
                  T.StructField("out_domain", T.StringType()), T.StructField("value", T.DoubleType()),
                  T.StructField("unit", T.StringType()), T.StructField("doc_type", T.StringType()),
                  T.StructField("feed", T.StringType())]),
    key=tuple(mx.EXCHANGE_KEY),
    partitions=(("feed_part", "feed"), ("for_month", month_of("for_date"))),
)

ZONE_LOAD = TableSpec(
    "zone_load",
    T.StructType([T.StructField("for_date", T.TimestampType()), T.StructField("out_bidding_zone_mrid", T.StringType()),
                  T.StructField("load_mw", T.DoubleType()), T.StructField("mrid", T.StringType()),
                  T.StructField("business_type", T.StringType()), T.StructField("object_aggregation", T.StringType()),
                  T.StructField("quantity_measure_unit", T.StringType()), T.StructField("curve_type", T.StringType())]),
    key=tuple(mx.LOAD_KEY),
    partitions=(("for_month", month_of("for_date")),),
)

PRICES = TableSpec(
    "day_ahead_prices",
    T.StructType([T.StructField("for_date", T.TimestampType()), T.StructField("bidding_zone", T.StringType()),
                  T.StructField("resolution", T.StringType()), T.StructField("price", T.DoubleType()),
                  T.StructField("currency", T.StringType()), T.StructField("unit", T.StringType())]),
    key=tuple(mx.PRICE_KEY),
    partitions=(("for_month", month_of("for_date")),),
)

UNIT_GENERATION = TableSpec(
    "unit_generation",
    T.StructType([T.StructField("for_date", T.TimestampType()), T.StructField("registered_resource", T.StringType()),
                  T.StructField("psr_mrid", T.StringType()), T.StructField("value", T.DoubleType()),
                  T.StructField("unit", T.StringType()), T.StructField("domain", T.StringType()),
                  T.StructField("psr_type", T.StringType()), T.StructField("business_type", T.StringType()),
                  T.StructField("psr_name", T.StringType())]),
    key=tuple(mx.UNIT_KEY),
    partitions=(("for_month", month_of("for_date")),),
)


def landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files", LANDED_COLUMNS)


def scan_landed_documents(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Classify every landed file; rejected files and their reasons go to a side table."""
    wh = warehouse or Warehouse.for_run(spark)
    # The classification is one small row per file: store it once, then derive the report from the stored rows
    # rather than parsing every payload twice.
    wh.write_side(scan_documents(landed(spark, root)), "landed_documents")
    scanned = wh.read_side("landed_documents")
    wh.write_side(scanned.filter(F.col("status") == "rejected").select("path", "feed", "reason"), "rejected_files")
    return scanned.select("path", "feed", "doc_type", "status", "length")


# -- generation by fuel ----------------------------------------------------

def load_generation(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """Seed the stored table from ``generation_by_fuel``, upsert the landed A75 batch, rebuild the fact table."""
    wh.replace(generation(spark, root), GENERATION)
    with parsed_once(mx.generation_by_fuel(landed(spark, root))) as parsed:
        wh.write_side(parsed.rejects, "rejected_generation_files")
        stored = wh.upsert(parsed.rows, GENERATION)
    areas = read_table(spark, root, "areas", ["code", "name"])
    fuels = read_table(spark, root, "fuel_types", ["fuel_code", "long_name"])
    wh.replace(bal.signed_generation(stored, areas, fuels), SIGNED_GENERATION)
    return stored


def ingest_generation_by_fuel(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stored generation after upserting landed A75 documents (latest landing wins per key)."""
    return load_generation(spark, root, warehouse or Warehouse.for_run(spark))


def insert_if_absent_generation(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stored generation plus landed rows for keys it lacks; stored rows never change."""
    wh = warehouse or Warehouse.for_run(spark)
    wh.replace(generation(spark, root), GENERATION)
    parsed = mx.generation_by_fuel(landed(spark, root))
    return wh.insert_if_absent(parsed.rows, GENERATION)


def generation_mix_from_landed_files(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """End to end: landed A75 documents through the upsert and fact rebuild to reconciled Belgian generation."""
    wh = warehouse or Warehouse.for_run(spark)
    load_generation(spark, root, wh)
    signed = wh.read(SIGNED_GENERATION)
    return reconciled_generation_from(spark, root, signed)


def reconciled_generation_from(spark: SparkSession, root: str, signed: DataFrame, zone: str = "BE",
                               fill_gaps: bool = False) -> DataFrame:
    net = bal.net_generation(signed).filter(F.col("bidding_zone") == zone)
    return rec.reconcile_generation(net, belgium.align_generation(spark, root), zone=zone, fill_gaps=fill_gaps)


# -- exchanges -------------------------------------------------------------

def load_exchanges(spark: SparkSession, root: str, wh: Warehouse, files: DataFrame | None = None,
                   feeds: Sequence[str] = mx.EXCHANGE_FEEDS) -> DataFrame:
    """Seed the stored table from ``border_exchanges`` and upsert the given feeds of the landed files."""
    wh.replace(read_table(spark, root, "border_exchanges", exchanges.EXCHANGE_COLUMNS), EXCHANGES)
    with parsed_once(mx.cross_border_exchanges(landed(spark, root) if files is None else files, feeds)) as parsed:
        wh.write_side(parsed.rejects, "rejected_exchange_files")
        return wh.upsert(parsed.rows, EXCHANGES)


def ingest_cross_border_exchanges(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stored cross-border exchanges after upserting landed flow and schedule documents."""
    return load_exchanges(spark, root, warehouse or Warehouse.for_run(spark))


def import_position_from_landed_files(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """End to end: landed exchange documents to each zone's hourly net import position."""
    wh = warehouse or Warehouse.for_run(spark)
    stored = load_exchanges(spark, root, wh)
    areas = read_table(spark, root, "areas", ["code", "name"])
    flows = read_table(spark, root, "be_border_flow", ["datetime", "controlarea", "resolutioncode", "physicalflowatborder"])
    position = fl.net_import_position(exchanges.reconciled_flows_from(stored, areas, flows))
    return wh.replace(position, exchanges.IMPORT_POSITION)


# -- load, prices, units ---------------------------------------------------

def ingest_zone_load(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stored zone load from landed A65 documents, latest landing winning per zone and interval."""
    wh = warehouse or Warehouse.for_run(spark)
    files = landed(spark, root)
    with parsed_once(mx.zone_load(files)) as parsed:
        wh.write_side(parsed.rejects, "rejected_load_files")
        return wh.upsert(parsed.rows, ZONE_LOAD)


def zone_load(spark: SparkSession, root: str, zones: Sequence[str] | None = None) -> DataFrame:
    """Zone load as a first load of the landed A65 documents stores it, as one lazy plan.

    With ``zones`` (area codes), only documents that mention one of them are
    parsed; those may hold rows of other zones too.
    """
    files = landed(spark, root)
    if zones is not None:
        files = files.where(F.col("content").cast("string").rlike("|".join(map(re.escape, zones))) if zones else F.lit(False))
    return mx.zone_load(files).rows


def demand_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Zone load with zone names: the demand model read by reconciliation."""
    areas = read_table(spark, root, "areas", ["code", "name"])
    return bal.demand_by_zone(zone_load(spark, root), areas)


def ingest_day_ahead_prices(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stored day-ahead prices from landed A44 documents, each resolution kept."""
    wh = warehouse or Warehouse.for_run(spark)
    with parsed_once(mx.day_ahead_prices(landed(spark, root))) as parsed:
        wh.write_side(parsed.rejects, "rejected_price_files")
        return wh.upsert(parsed.rows, PRICES)


def day_ahead_prices(spark: SparkSession, root: str) -> DataFrame:
    """Day-ahead prices as a first load of the landed A44 documents stores them, as one lazy plan."""
    return mx.day_ahead_prices(landed(spark, root)).rows


def prices_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Day-ahead prices with zone names, at every resolution."""
    areas = read_table(spark, root, "areas", ["code", "name"])
    return bal.prices_by_zone(day_ahead_prices(spark, root), areas)


def hourly_prices(spark: SparkSession, root: str) -> DataFrame:
    """Hourly day-ahead prices per named zone."""
    return bal.hourly_prices(prices_by_zone(spark, root))


def ingest_unit_generation(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stored per-unit generation from landed A73 documents; skipped series are reported."""
    wh = warehouse or Warehouse.for_run(spark)
    parsed, skipped = mx.generation_by_unit(landed(spark, root))
    with parsed_once(parsed):
        wh.write_side(parsed.rejects, "rejected_unit_files")
        wh.write_side(skipped, "skipped_unit_series")
        return wh.upsert(parsed.rows, UNIT_GENERATION)
