"""Code lists: loading, checking keys and replacing the stored dimension tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.catalog import read_table
from gridframe.operators.series import normalize_columns
from gridframe.sinks import TableSpec, Warehouse

# Each code list and its key column.
CODE_LISTS = (("areas", "code"), ("fuel_types", "fuel_code"), ("local_fuel_map", "elia_fuel_code"))


def check_keys(df: DataFrame, name: str, key: str) -> DataFrame:
    """One row: the list's size, its distinct non-NULL keys and whether the key is valid."""
    return df.agg(F.lit(name).alias("list_name"), F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(F.col(key)).alias("distinct_keys"),
                  F.count(F.col(key)).alias("_non_null"))


def load_code_lists(spark: SparkSession, root: str, warehouse: Warehouse | None = None,
                    strict: bool = False, lists: Sequence[tuple[str, str]] = CODE_LISTS) -> DataFrame:
    """Check each code list's key and replace the stored list whole when it is valid.

    ``lists`` names the tables and their key columns; lists of document types,
    business types or statuses load in the same way.  Column names are
    normalised first.  An invalid list is never written; with ``strict`` it
    raises instead.  The result has one row per list.
    """
    wh = warehouse or Warehouse.for_run(spark)
    reports = []
    for name, key in lists:
        df = normalize_columns(read_table(spark, root, name))
        report = check_keys(df, name, key).collect()[0]
        valid = report["_non_null"] == report["rows"] and report["distinct_keys"] == report["rows"]
        if valid:
            wh.replace(df, TableSpec(name, df.schema, key=(key,)))
        else:
            message = f"code list {name} has NULL or repeated keys in {key}; stored table left unchanged"
            if strict:
                raise ValueError(message)
            logging.getLogger(__name__).error(message)
        reports.append((name, report["rows"], report["distinct_keys"], valid))
    return spark.createDataFrame(reports, "list_name string, rows bigint, distinct_keys bigint, valid boolean")
