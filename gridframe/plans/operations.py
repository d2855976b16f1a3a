"""What keeps a power system and its data short: plants that are out, and days that never landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.operators.intervals import missing_runs, overlapping_losses
from gridframe.operators.series import latest_per_key
from gridframe.plans.ingest import landed
from gridframe.sources import json_feeds as jf
from gridframe.sources.landed import path_part, scan_documents, under


def lost_capacity(outages: DataFrame) -> DataFrame:
    """Units out and capacity lost per quarter-hour, from outage messages in all their versions.

    Only a message's highest version counts, and only while it is ``Active``.
    An unknown available power counts as 0.  Messages without unit, capacity,
    start or end are left out.
    """
    latest = latest_per_key(outages.select("feed", "mrid", "version", "outagestatus", "uniteic", "technicalpmax",
                                           "availablepowerduringoutage", "startdatetime", "enddatetime"),
                            ["feed", "mrid"], [F.col("version")])
    lost = F.greatest(F.col("technicalpmax") - F.coalesce("availablepowerduringoutage", F.lit(0.0)), F.lit(0.0))
    active = latest.where("outagestatus = 'Active'").where(
        "uniteic is not null and technicalpmax is not null and startdatetime is not null and enddatetime is not null")
    return overlapping_losses(active.withColumn("lost", lost), "uniteic", "startdatetime", "enddatetime", "lost").select(
        "for_date", "units_out", F.col("loss").alias("unavailable_mw"))


def unavailable_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Belgian capacity lost to forced and planned outages per quarter-hour."""
    return lost_capacity(jf.outages(landed(spark, root)).rows)


def backfill_plan(spark: SparkSession, root: str, first_day: str = "2024-01-01", last_day: str = "2024-12-31") -> DataFrame:
    """Runs of days without a usable market document, per feed and region.

    A document without data covers its day; a rejected one covers nothing, but
    shows that its region is wanted.
    """
    files = under(landed(spark, root), "entsoe/").where(F.size(F.split("path", "/")) == 5).where(
        path_part(2).rlike(r"^\d{4}-\d\d-\d\d$") & path_part(2).try_cast("date").isNotNull())
    scanned = scan_documents(files).select(path_part(1).alias("feed"), path_part(3).alias("region"),
                                           path_part(2).cast("date").alias("day"), "status")
    # One small row per feed, region and day, so the documents are read once.
    days = scanned.groupBy("feed", "region", "day").agg(F.bool_or(F.col("status").isin("ok", "no_data")).alias("usable"))
    return missing_runs(days, days.where("usable"), ["feed", "region"], first_day, last_day)
