"""Reading the stored tables a job starts from.

A *root* is a folder holding one Parquet dataset per table, named
``<table>.parquet``.  Paths always come from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridframe.session import configure

# Declared schemas of the stored input tables.  Reading with a declared
# schema skips footer-based inference and fails loudly on a type change.
_TS = "timestamp"
_BE_FORECASTS = "mostrecentforecast double, dayaheadforecast double, weekaheadforecast double"
TABLE_SCHEMAS = {
    "areas": "code string, name string, meaning string, tz string",
    "fuel_types": "fuel_code string, long_name string",
    "local_fuel_map": "elia_fuel_code string, psr_type string",
    "generation_by_fuel": f"for_date {_TS}, bidding_zone string, psr_type string, flow_type string, "
                          "generation_mw double, unit string, doc_type string",
    "border_exchanges": f"for_date {_TS}, in_domain string, out_domain string, value double, unit string, "
                        "doc_type string, feed string",
    "be_load": f"datetime {_TS}, resolutioncode string, totalload double, mostrecentforecast double, "
               "mostrecentconfidence10 double, mostrecentconfidence90 double, dayaheadforecast double, "
               "dayaheadconfidence10 double, dayaheadconfidence90 double, weekaheadforecast double",
    "be_generation": f"datetime {_TS}, fuelcode string, resolutioncode string, generatedpower double, "
                     "totalgeneratedpower double",
    "be_generation_da": f"datetime {_TS}, fuelcode string, resolutioncode string, dayaheadgenerationschedule double",
    "be_wind": f"datetime {_TS}, offshoreonshore string, region string, gridconnectiontype string, "
               f"resolutioncode string, measured double, monitoredcapacity double, loadfactor double, {_BE_FORECASTS}, "
               "decrementalbidid string",
    "be_solar": f"datetime {_TS}, region string, resolutioncode string, measured double, monitoredcapacity double, "
                f"loadfactor double, {_BE_FORECASTS}",
    "be_border_flow": f"datetime {_TS}, controlarea string, resolutioncode string, physicalflowatborder double",
    "landed_files": f"path string, modification_time {_TS}, length bigint, content binary",
    "landed_publications": f"path string, modification_time {_TS}, length bigint, content binary",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One stored table; ``columns`` narrows the scan to what the job needs.

    Jobs read times as UTC instants, so the session is pinned to UTC first.
    """
    configure(spark)
    ddl = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(ddl) if ddl else spark.read
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def query_tables(spark: SparkSession, query: str, tables: Mapping[str, DataFrame],
                 params: Mapping[str, object] | None = None) -> DataFrame:
    """Run SQL over named DataFrames with parameters bound as values.

    Parameters are passed to Spark as named markers (``:zone``) and are never
    spliced into the query text.
    """
    return spark.sql(query, args=dict(params or {}), **dict(tables))
