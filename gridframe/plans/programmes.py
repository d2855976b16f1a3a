"""Belgian operator feeds and unit lists, Iberian day-ahead programmes and the French intraday forecast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridframe.plans.ingest import landed
from gridframe.plans.more import publications
from gridframe.sinks import TableSpec, Warehouse
from gridframe.sinks.warehouse import month_of
from gridframe.sources import json_feeds as jf
from gridframe.sources import text_feeds as tf
from gridframe.sources.landed import parsed_once

# The operator feeds loaded together, in the order of their result.
LOADED_FEEDS = ("total_load", "da_gen_byfuel", "rt_gen_byfuel", "wind_generation_hist", "solar_generation_hist",
                "itc_phys_flow", "itc_da_comex", "itc_total_comex")


def _measures(stored: DataFrame, feed: str) -> DataFrame:
    """Stored rows of one feed as one row per number, NULLs left out."""
    element, key = jf.OPERATOR_FEEDS[feed]
    numbers = [f.name for f in element.fields if isinstance(f.dataType, T.DoubleType)]
    series = F.concat_ws("|", *[k for k in key if k != "datetime"])
    pairs = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).alias("value")) for n in numbers])
    return (stored.select(F.lit(feed).alias("feed"), "datetime", series.alias("series"), "resolutioncode", F.inline(pairs))
            .filter(F.col("value").isNotNull())
            .select("feed", "datetime", "series", "measure", "resolutioncode", "value"))


def ingest_operator_feeds(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load eight Belgian operator feeds, each into its own table, and return all their measures in long form."""
    wh = warehouse or Warehouse.for_run(spark)
    files = publications(spark, root)
    stored = []
    for feed in LOADED_FEEDS:
        with parsed_once(jf.operator_feed(files, feed)) as parsed:
            wh.write_side(parsed.rejects, f"rejected_operator_files/feed={feed}")
            spec = TableSpec(f"operator_{feed}", parsed.rows.schema, key=tuple(jf.OPERATOR_FEEDS[feed][1]),
                             partitions=(("for_month", month_of("datetime")),))
            stored.append(_measures(wh.upsert(parsed.rows, spec), feed))
    return reduce(DataFrame.unionByName, stored)


def ingest_generating_units(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The Belgian operator's daily list of generating units, stored by day and unit name."""
    wh = warehouse or Warehouse.for_run(spark)
    parsed = jf.operator_units(publications(spark, root))
    wh.write_side(parsed.rejects, "rejected_generating_unit_files")
    spec = TableSpec("generating_units", parsed.rows.schema, key=("date", "technicalunitname"),
                     partitions=(("for_month", "date_format(date, 'yyyy-MM')"),))
    return wh.upsert(parsed.rows, spec)


def ingest_unit_programmes(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Iberian day-ahead programme of every unit, before and after bilateral contracts.

    The archives are expanded once into a stored table of lines, from which
    the latest archive of each day and the report of unreadable ones follow.
    """
    wh = warehouse or Warehouse.for_run(spark)
    wh.write_side(tf.programme_lines(publications(spark, root)), "unit_programme_lines")
    lines = wh.read_side("unit_programme_lines")
    wh.write_side(lines.filter(F.col("error").isNotNull()).select("path", F.col("error").alias("reason")),
                  "rejected_programme_archives")
    return tf.unit_programmes(lines)


def ingest_programme_totals(spark: SparkSession, root: str) -> DataFrame:
    """Iberian day-ahead programme totals per concept and country, one column per hour."""
    return tf.programme_totals(publications(spark, root))


def ingest_rte_intraday_forecast(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """French intraday consumption forecast per quarter-hour, stored by upsert on start time."""
    wh = warehouse or Warehouse.for_run(spark)
    parsed, repeats = jf.rte_intraday_forecast(landed(spark, root))
    wh.write_side(parsed.rejects, "rejected_short_term_files")
    wh.write_side(repeats, "repeated_forecast_keys")
    spec = TableSpec("rte_intraday_forecast", parsed.rows.schema, key=("start_date",),
                     partitions=(("for_month", month_of("start_date")),))
    return wh.upsert(parsed.rows, spec)
