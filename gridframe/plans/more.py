"""Loading the further publications: plant registry, Dutch utilisation, indicator catalogue,
capacity-allocation records and the Portuguese and Spanish files.

Each ``*_from`` job takes a DataFrame of landed files, so it runs the same
over a landing folder or a table of landed payloads, and stores its result;
``ingest_*`` runs it over the stored table of landed publications.  Where a
key was published again, the latest landing wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.catalog import read_table
from gridframe.operators.series import latest_per_key
from gridframe.sinks import TableSpec, Warehouse
from gridframe.sinks.warehouse import bucket_of
from gridframe.sources import more_feeds as mf
from gridframe.sources.landed import LANDED_COLUMNS, parsed_once


def _wh(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse.for_run(spark)


def publications(spark: SparkSession, root: str) -> DataFrame:
    """Landed files of the further publications."""
    return read_table(spark, root, "landed_publications", LANDED_COLUMNS)


def _store(wh: Warehouse, rows: DataFrame, name: str, key: tuple[str, ...], partition: tuple[str, str]) -> DataFrame:
    """Upsert the latest landing of each key."""
    latest = latest_per_key(rows, list(key), [F.col("landing")]).select(*[c for c in rows.columns if c != "landing"])
    return wh.upsert(latest, TableSpec(name, latest.schema, key=key, partitions=(partition,)))


def plant_registry_from(spark: SparkSession, files: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
    """Store versioned plants keyed by resource and implementation date; the latest landing wins."""
    wh = _wh(spark, warehouse)
    parsed, skipped = mf.plant_registry(files)
    with parsed_once(parsed):
        wh.write_side(parsed.rejects, "rejected_plant_files")
        wh.write_side(skipped, "skipped_plant_series")
        return _store(wh, parsed.rows, "plant_registry", ("resource_mrid", "implementation_date"),
                      ("resource_bucket", bucket_of("resource_mrid", 16)))


def dutch_utilization_from(spark: SparkSession, files: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
    """Store Dutch generation by type, upserted on point, type, granularity, activity, classification and start."""
    wh = _wh(spark, warehouse)
    parsed = mf.dutch_utilization(files)
    with parsed_once(parsed):
        wh.write_side(parsed.rejects, "rejected_utilization_files")
        return _store(wh, parsed.rows, "dutch_utilization",
                      ("point", "type", "granularity", "activity", "classification", "validfrom"),
                      ("valid_month", "substring(validfrom, 1, 7)"))


def indicator_catalog_from(spark: SparkSession, files: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the indicator catalogue, replaced whole."""
    wh = _wh(spark, warehouse)
    parsed = mf.indicator_catalog(files)
    with parsed_once(parsed):
        wh.write_side(parsed.rejects, "rejected_catalog_files")
        rows = latest_per_key(parsed.rows, ["id"], [F.col("landing")]).drop("landing")
        return wh.replace(rows, TableSpec("indicator_catalog", rows.schema, key=("id",)))


def allocation_records_from(spark: SparkSession, files: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the allocation feeds' records merged on feed and ``id``; fields are typed by their content.

    One aggregation pass finds each field's type (a timestamp if any text
    looks like one); the latest landing wins per feed and id.
    """
    wh = _wh(spark, warehouse)
    parsed = mf.allocation_records(files)
    with parsed_once(parsed):
        wh.write_side(parsed.rejects, "rejected_allocation_files")
        latest = latest_per_key(parsed.rows, ["feed", "id"], [F.col("landing")])
        typed = mf.type_records(latest, mf.record_columns(parsed.rows))
        spec = TableSpec("allocation_records", typed.schema, key=("feed", "id"),
                         partitions=(("feed_part", "feed"), ("id_bucket", bucket_of("id", 16))))
        return wh.upsert(typed, spec)


def water_balance_from(spark: SparkSession, files: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the Portuguese water balance, one row per field, day and hydro type."""
    return _store(_wh(spark, warehouse), mf.water_balance(files), "water_balance", ("field", "for_day", "hydro_type"),
                  ("for_month", "date_format(for_day, 'yyyy-MM')"))


def capacities_from(spark: SparkSession, files: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
    """Store Portuguese daily capacity per technology."""
    return _store(_wh(spark, warehouse), mf.capacities(files), "capacities", ("for_day", "field"),
                  ("for_month", "date_format(for_day, 'yyyy-MM')"))


POWER_BALANCE_MEASURES = ("hydro", "wind", "solar", "biomass", "wave", "natural_gas_combined_cycle",
                          "natural_gas_cogeneration", "coal", "other_thermal", "imports", "exports", "pumping",
                          "consumption")


def power_balance_from(spark: SparkSession, files: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the Portuguese quarter-hour power balance with its 13 measures as columns."""
    raw = mf.power_balance(files)
    rows = raw.select("date_and_time", *[F.col("measures")[m].alias(m) for m in POWER_BALANCE_MEASURES], "landing")
    return _store(_wh(spark, warehouse), rows, "power_balance", ("date_and_time",),
                  ("for_month", "substring(date_and_time, 1, 7)"))


def water_reserves_from(spark: SparkSession, files: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
    """Store French reservoir stock intervals keyed by start."""
    wh = _wh(spark, warehouse)
    parsed = mf.water_reserves(files)
    with parsed_once(parsed):
        wh.write_side(parsed.rejects, "rejected_reserve_files")
        return _store(wh, parsed.rows, "water_reserves", ("start_date",), ("for_year", "date_format(start_date, 'yyyy')"))


def daily_balances_from(spark: SparkSession, files: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
    """Store Spanish daily balances keyed by system and Madrid wall-clock time."""
    wh = _wh(spark, warehouse)
    parsed = mf.daily_balances(files)
    with parsed_once(parsed):
        wh.write_side(parsed.rejects, "rejected_daily_balance_files")
        return _store(wh, parsed.rows, "daily_balances", ("requested_system", "ts"),
                      ("for_month", "date_format(ts, 'yyyy-MM')"))


def ingest_plant_registry(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Versioned plants with their generating units, from landed registry documents."""
    return plant_registry_from(spark, publications(spark, root), warehouse)


def ingest_dutch_utilization(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Dutch generation by type, from landed JSON-LD members."""
    return dutch_utilization_from(spark, publications(spark, root), warehouse)


def ingest_indicator_catalog(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Spanish indicator ids, names and plain-text descriptions."""
    return indicator_catalog_from(spark, publications(spark, root), warehouse)


def ingest_allocation_records(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Capacity-allocation records of all landed feeds."""
    return allocation_records_from(spark, publications(spark, root), warehouse)


def ingest_water_balance_csv(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Portuguese daily water balance per field and hydro type."""
    return water_balance_from(spark, publications(spark, root), warehouse)


def ingest_capacities_csv(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Portuguese daily capacity per technology."""
    return capacities_from(spark, publications(spark, root), warehouse)


def ingest_power_balance_csv(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Portuguese quarter-hour power balance."""
    return power_balance_from(spark, publications(spark, root), warehouse)


def ingest_water_reserves(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """French weekly reservoir stock."""
    return water_reserves_from(spark, publications(spark, root), warehouse)


def ingest_daily_balances(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Spanish daily balances per system, without the repeated autumn hour."""
    return daily_balances_from(spark, publications(spark, root), warehouse)
