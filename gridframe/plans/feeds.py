"""Loading the operator publications (JSON and text) into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridframe.operators import flows as fl
from gridframe.operators import series as ser
from gridframe.plans.ingest import landed
from gridframe.sinks import TableSpec, Warehouse
from gridframe.sinks.warehouse import bucket_of, month_of
from gridframe.sources import archives
from gridframe.sources import json_feeds as jf
from gridframe.sources import text_feeds as tf
from gridframe.sources.landed import parsed_once

S, D, TS = T.StringType(), T.DoubleType(), T.TimestampType()


def _spec(name, fields, key, partitions, append_loads=0) -> TableSpec:
    return TableSpec(name, T.StructType([T.StructField(n, t) for n, t in fields]), key=tuple(key),
                     partitions=tuple(partitions), append_loads=append_loads)


GRID_LOAD = _spec("grid_load", [("datetime", TS), ("resolutioncode", S), ("eliagridload", D)],
                  ["datetime"], [("for_month", month_of("datetime"))])
OUTAGES = _spec("outages", [("feed", S), ("mrid", S), ("version", T.LongType()), ("startdatetime", TS),
                            ("enddatetime", TS), ("startoutagetstime", TS), ("endoutagetstime", TS),
                            ("productionunitname", S), ("uniteic", S), ("technicalpmax", D),
                            ("availablepowerduringoutage", D), ("outagereason", S), ("outagestatus", S),
                            ("lastupdated", TS)],
                # Messages revise old and new ones alike, so every load would touch nearly all partitions.
                jf.OUTAGE_KEY, [("feed_part", "feed"), ("mrid_bucket", bucket_of("mrid", 16))], append_loads=16)
FRENCH_FLOWS = _spec("french_flows", [("counterparty", S), ("for_date", TS), ("imports", D), ("exports", D),
                                      ("net_imports", D)],
                     ["counterparty", "for_date"], [("for_month", month_of("for_date"))])
RTE_UNITS = _spec("rte_unit_generation", [("unit_code", S), ("start_date", TS), ("production_type", S),
                                          ("unit_name", S), ("end_date", TS), ("updated_date", TS),
                                          ("value", T.LongType())],
                  ["unit_code", "start_date"], [("for_month", month_of("start_date"))])
RTE_BY_TYPE = _spec("rte_generation_by_type", [("production_type", S), ("start_date", TS), ("end_date", TS),
                                               ("updated_date", TS), ("value", D)],
                    ["production_type", "start_date"], [("for_month", month_of("start_date"))])
RTE_MIX = _spec("rte_generation_mix", [("production_type", S), ("production_subtype", S), ("start_date", TS),
                                       ("end_date", TS), ("updated_date", TS), ("value", D)],
                ["production_type", "production_subtype", "start_date"], [("for_month", month_of("start_date"))])
RTE_CONSUMPTION = _spec("rte_consumption", [("data_type", S), ("start_date", TS), ("end_date", TS),
                                            ("updated_date", TS), ("value", D)],
                        ["start_date"], [("for_month", month_of("start_date"))])
RTE_CONSOLIDATED = _spec("rte_consolidated_consumption", [("start_date", TS), ("end_date", TS),
                                                          ("updated_date", TS), ("value", D)],
                         ["start_date"], [("for_month", month_of("start_date"))])
INDICATORS = _spec("indicator_values", [("indicator_id", T.IntegerType()), ("short_name", S),
                                        ("geo_id", T.LongType()), ("geo_name", S), ("for_date", TS),
                                        ("for_date_cet", T.TimestampNTZType()), ("value", D),
                                        ("composited", T.BooleanType()), ("step_type", S),
                                        ("disaggregated", T.BooleanType()), ("values_updated_at", TS)],
                   jf.INDICATOR_KEY, [("for_month", month_of("for_date"))])
HYDRO = _spec("hydro_production", [("for_date", T.TimestampNTZType()), ("small_hydro", D), ("run_of_river", D),
                                   ("reservoir", D), ("pumped_storage", D), ("total_hydro", D)],
              ["for_date"], [("for_month", "date_format(for_date, 'yyyy-MM')")])
NATIONAL_BALANCE = _spec("national_balance",
                         [("perimeter", S), ("nature", S), ("for_date", TS)]
                         + [(m, D) for m in tf.NATIONAL_BALANCE_MEASURES],
                         tf.NATIONAL_BALANCE_KEY, [("for_month", month_of("for_date"))])
BID_CURVES = _spec("bid_curves", [("for_day", T.DateType()), ("hour_ending", T.IntegerType()), ("country", S),
                                  ("unit_code", S), ("offer_type", S), ("volume", D), ("price", D),
                                  ("bid_offer", S)], [], [("partition_month", "partition_month_value")])
MARGINAL_PRICES = _spec("marginal_prices", [("year", T.IntegerType()), ("month", T.IntegerType()),
                                            ("day", T.IntegerType()), ("hour", T.IntegerType()), ("pt", D), ("es", D)],
                        tf.MARGINAL_KEY, [("year_part", "cast(year as string)")])


def _wh(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse.for_run(spark)


# -- Belgian operator ------------------------------------------------------

def grid_load(spark: SparkSession, root: str) -> DataFrame:
    """Grid load as a first load of the landed JSON arrays stores it, as one lazy plan."""
    return jf.grid_load(landed(spark, root)).rows


def ingest_grid_load(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stored Belgian grid load from landed JSON arrays, latest landing winning per instant."""
    wh = _wh(spark, warehouse)
    parsed = jf.grid_load(landed(spark, root))
    with parsed_once(parsed):
        wh.write_side(parsed.rejects, "rejected_grid_load_files")
        return wh.upsert(parsed.rows, GRID_LOAD)


def ingest_outages(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stored outage messages, every version kept, upserted on feed, message and version."""
    wh = _wh(spark, warehouse)
    parsed = jf.outages(landed(spark, root))
    with parsed_once(parsed):
        wh.write_side(parsed.rejects, "rejected_outage_files")
        return wh.upsert(parsed.rows, OUTAGES)


def outages_updated_in_window(spark: SparkSession, root: str, start: str = "2024-06-01",
                              end: str = "2024-06-30") -> DataFrame:
    """Outage versions last updated in the publication window ``[start, end + 1 day)`` UTC."""
    return ser.publication_window(jf.outages(landed(spark, root)).rows, "lastupdated", start, end)


# -- French operator -------------------------------------------------------

def rte_flow_points(spark: SparkSession, root: str) -> DataFrame:
    """Every point of the landed French physical-flow files, times in UTC."""
    return jf.rte_flow_points(landed(spark, root)).rows.select(*jf.FLOW_POINT_COLUMNS)


def ingest_rte_physical_flows(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """French imports, exports and net imports per counterparty and hour, stored by upsert."""
    wh = _wh(spark, warehouse)
    parsed = jf.rte_flow_points(landed(spark, root))
    with parsed_once(parsed):
        wh.write_side(parsed.rejects, "rejected_flow_files")
        key = ["sender_country_name", "receiver_country_name", "start_date"]
        cols = ["sender_country_name", "receiver_country_name", "start_date", "value"]
        points = jf.dedupe_landings(parsed.rows, key, cols, ["f_i", "v_i"], first_in_file=True)
        return wh.upsert(fl.import_export_balance(points), FRENCH_FLOWS)


def ingest_rte_unit_generation(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """French output per unit trimmed to the requested market days, stored by upsert."""
    wh = _wh(spark, warehouse)
    parsed, repeats = jf.rte_unit_generation(landed(spark, root))
    with parsed_once(parsed):
        wh.write_side(repeats, "repeated_unit_keys")
        return wh.upsert(parsed.rows, RTE_UNITS)


def ingest_rte_generation_by_type(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """French hourly generation per production type without the total, stored by upsert."""
    wh = _wh(spark, warehouse)
    parsed, repeats = jf.rte_generation_by_type(landed(spark, root))
    with parsed_once(parsed):
        wh.write_side(repeats, "repeated_by_type_keys")
        return wh.upsert(parsed.rows, RTE_BY_TYPE)


def ingest_rte_generation_mix(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """French quarter-hour generation per type and subtype, totals kept, stored by upsert."""
    wh = _wh(spark, warehouse)
    parsed, no_data, repeats = jf.rte_generation_mix(landed(spark, root))
    with parsed_once(parsed):
        wh.write_side(no_data, "no_data_mix_files")
        wh.write_side(repeats, "repeated_mix_keys")
        return wh.upsert(parsed.rows, RTE_MIX)


def ingest_rte_consumption(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Observed French consumption (first series of each file), stored by upsert on start time."""
    wh = _wh(spark, warehouse)
    parsed, repeats = jf.rte_consumption(landed(spark, root))
    with parsed_once(parsed):
        wh.write_side(repeats, "repeated_consumption_keys")
        return wh.upsert(parsed.rows, RTE_CONSUMPTION)


def ingest_consolidated_consumption(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Consolidated French consumption trimmed to the requested days, stored by upsert."""
    wh = _wh(spark, warehouse)
    parsed, repeats = jf.rte_consolidated_consumption(landed(spark, root))
    with parsed_once(parsed):
        wh.write_side(repeats, "repeated_consolidated_keys")
        return wh.upsert(parsed.rows, RTE_CONSOLIDATED)


def expand_archives(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every member of every landed ZIP archive; unreadable archives are reported."""
    wh = _wh(spark, warehouse)
    zips = landed(spark, root).filter(F.col("path").endswith(".zip"))
    members = archives.archive_members(zips, with_content=False)
    wh.write_side(members.filter(F.col("error").isNotNull()).select("path", F.col("error").alias("reason")),
                  "rejected_archives")
    return members.filter(F.col("error").isNull()).select("path", "member", "size")


def load_national_balance(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """French national balance from landed archives: decoded, cleaned, converted to UTC, upserted."""
    wh = _wh(spark, warehouse)
    parsed, collisions = tf.national_balance(landed(spark, root))
    with parsed_once(parsed):
        wh.write_side(parsed.rejects, "rejected_balance_archives")
        wh.write_side(collisions, "collided_balance_keys")
        return wh.upsert(parsed.rows, NATIONAL_BALANCE)


# -- Iberian market operator and system operators --------------------------

def parse_bid_details(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every fixed-width bid detail line."""
    return tf.bid_details(landed(spark, root))


def parse_marginal_prices(spark: SparkSession, root: str) -> DataFrame:
    """Hourly marginal prices for Portugal and Spain, latest landing winning."""
    return tf.marginal_prices(landed(spark, root))


def load_monthly_bid_curves(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Aggregated bid curves, each month's partition replaced whole (cleared even when empty)."""
    wh = _wh(spark, warehouse)
    rows, months = tf.bid_curves(landed(spark, root))
    staged = rows.withColumn("partition_month_value", F.col("partition_month"))
    spec = BID_CURVES
    # One partition value per month folder of the batch: bounded by the calendar.
    listed = [{"partition_month": r[0]} for r in months.collect() if r[0] is not None]
    wh.replace_partitions(staged, spec, listed)
    return wh.read(spec, keep_partitions=True).select(*tf.BID_CURVE_COLUMNS)


def ingest_indicator_values(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Spanish indicator values per geography and hour, last value winning, stored by upsert."""
    wh = _wh(spark, warehouse)
    parsed, no_data = jf.indicator_values(landed(spark, root))
    with parsed_once(parsed):
        wh.write_side(no_data, "no_data_indicator_files")
        return wh.upsert(parsed.rows, INDICATORS)


INDICATOR_GRAINS = ("five_minutes", "ten_minutes", "fifteen_minutes", "hour", "day", "month", "year")


def resample_indicator_values(spark: SparkSession, root: str) -> DataFrame:
    """Indicator values resampled on Madrid wall-clock time to seven grains, as mean, sum and count."""
    values = jf.indicator_values(landed(spark, root))[0].rows
    out = ser.resample(values, ["indicator_id", "geo_id"], "for_date_cet", "value", INDICATOR_GRAINS)
    return out.select("indicator_id", "geo_id", "grain", F.col("period_start").cast("timestamp_ntz").alias("period_start"),
                      "avg_value", "sum_value", "points")


def ingest_hydro_production(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Portuguese hydro production per quarter-hour, latest landing winning."""
    wh = _wh(spark, warehouse)
    parsed = jf.hydro_production(landed(spark, root))
    with parsed_once(parsed):
        wh.write_side(parsed.rejects, "rejected_hydro_files")
        return wh.upsert(parsed.rows, HYDRO)
