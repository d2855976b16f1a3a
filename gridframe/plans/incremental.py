"""Incremental loads of landed documents: each micro-batch parsed and upserted by latest landing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridframe.catalog import read_table, table_path
from gridframe.plans.exchanges import EXCHANGE_COLUMNS
from gridframe.plans.feeds import NATIONAL_BALANCE, OUTAGES
from gridframe.plans.generation import GENERATION, GENERATION_COLUMNS
from gridframe.plans.ingest import EXCHANGES, PRICES, ZONE_LOAD
from gridframe.sinks import TableSpec, Warehouse
from gridframe.sinks.warehouse import month_of
from gridframe.sources import Parsed
from gridframe.sources import json_feeds as jf
from gridframe.sources import market_xml as mx
from gridframe.sources import text_feeds as tf
from gridframe.streaming.incremental import (LANDED_SCHEMA, incremental_ingest, landed_stream, landing_type_of,
                                             seed, streamed_spec)


def run_incremental(spark: SparkSession, stream: DataFrame, parse: Callable[[DataFrame], Parsed], spec: TableSpec,
                    warehouse: Warehouse, initial: DataFrame | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run an incremental load until everything landed is processed; return the stored table.

    The checkpoint defaults to a folder inside the warehouse, so a second
    run over the same warehouse resumes where the first stopped.
    """
    landing = landing_type_of(spark, parse)
    sspec = streamed_spec(spec, landing)
    if initial is not None and not warehouse.exists(sspec):
        seed(warehouse, sspec, initial, landing)
    query = incremental_ingest(stream, parse, sspec, warehouse, checkpoint or warehouse.path(f"_checkpoints/{spec.name}"),
                               rejects=f"rejected_{spec.name}_files")
    query.awaitTermination()
    return warehouse.read(sspec).select(*spec.columns)


def _landed(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    # A stream reads a single file only by a pattern; this one also matches a dataset folder.
    return landed_stream(spark, f"{root.rstrip('/')}/landed_files.parque[t]", max_files_per_trigger=max_files_per_trigger)


def _version(spark: SparkSession, root: str) -> str:
    """Tells a single-file table from a later one of the same name; a dataset folder only gains files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, "landed_files"))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return f"-{status.getModificationTime()}-{status.getLen()}" if status.isFile() else ""


def _ingest(spark: SparkSession, root: str, parse: Callable[[DataFrame], Parsed], spec: TableSpec,
            warehouse: Warehouse, initial: DataFrame | None = None) -> DataFrame:
    """Stream the stored table of landed files; a replaced single file is read anew, which changes no loaded row."""
    checkpoint = warehouse.path(f"_checkpoints/{spec.name}{_version(spark, root)}")
    return run_incremental(spark, _landed(spark, root), parse, spec, warehouse, initial, checkpoint)


def incremental_generation_ingest(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream landed generation documents into the stored generation table (seeded from ``generation_by_fuel``)."""
    wh = warehouse or Warehouse.for_run(spark)
    initial = read_table(spark, root, "generation_by_fuel", GENERATION_COLUMNS)
    return _ingest(spark, root, lambda f: mx.generation_by_fuel(f, with_landing=True),
                           GENERATION, wh, initial)


def incremental_exchange_ingest(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream landed flow and schedule documents into the stored exchange table (seeded from ``border_exchanges``)."""
    wh = warehouse or Warehouse.for_run(spark)
    initial = read_table(spark, root, "border_exchanges", EXCHANGE_COLUMNS)
    return _ingest(spark, root, lambda f: mx.cross_border_exchanges(f, with_landing=True),
                           EXCHANGES, wh, initial)


def incremental_price_ingest(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream landed price documents into the stored price table."""
    wh = warehouse or Warehouse.for_run(spark)
    return _ingest(spark, root, lambda f: mx.day_ahead_prices(f, with_landing=True), PRICES, wh)


def incremental_load_ingest(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream landed total-load documents into the stored demand table."""
    wh = warehouse or Warehouse.for_run(spark)
    return _ingest(spark, root, lambda f: mx.zone_load(f, with_landing=True), ZONE_LOAD, wh)


def incremental_outage_ingest(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream landed outage messages into the stored outage table, every version its own row."""
    wh = warehouse or Warehouse.for_run(spark)
    return _ingest(spark, root, lambda f: jf.outages(f, with_landing=True), OUTAGES, wh)


def incremental_national_balance(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream landed French balance archives into the stored balance table."""
    wh = warehouse or Warehouse.for_run(spark)
    return _ingest(spark, root, lambda f: tf.national_balance(f, with_landing=True)[0],
                           NATIONAL_BALANCE, wh)


def incremental_operator_feed(spark: SparkSession, landing_folder: str, feed: str,
                              warehouse: Warehouse | None = None) -> DataFrame:
    """Stream one Belgian operator array feed straight from its landing folder into a stored table."""
    wh = warehouse or Warehouse.for_run(spark)
    key = jf.OPERATOR_FEEDS[feed][1]

    def parse(files: DataFrame) -> Parsed:
        return jf.operator_feed(files, feed, with_landing=True)

    fields = [f for f in parse(spark.createDataFrame([], LANDED_SCHEMA)).rows.schema.fields if f.name != "landing"]
    spec = TableSpec(f"operator_{feed}", T.StructType(fields), key=tuple(key),
                     partitions=(("for_month", month_of("datetime")),))
    return run_incremental(spark, landed_stream(spark, landing_folder, fmt="binaryFile"), parse, spec, wh)
