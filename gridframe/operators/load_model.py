"""A load forecast that every month learns anew from the months before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The shape of a day in all zones counts as much as this many points of the zone's own hour.
PRIOR_POINTS = 16


def monthly_forecasts(load: DataFrame) -> DataFrame:
    """``forecast_mw`` for every zone, month, hour of day and kind of day (weekend or not) in ``load``.

    ``load`` has ``bidding_zone_code``, ``for_date`` and ``load_mw``.  A forecast
    has two parts, both learned from earlier months only:

    - the zone's profile: its mean load at that hour, drawn towards its mean
      over all hours times the shape of a day in all zones, the more so the
      fewer points there are;
    - its level: by how much the zone's last month differed from its profile,
      times the part of such a difference that lasted into the next month so
      far, over all zones.

    It is NULL where the zone has no earlier rows.  The points are summed up
    once; all else runs on these sums, whose number doesn't grow with the
    resolution.
    """
    kind = ["hour", "weekend"]
    sums = load.groupBy(
        "bidding_zone_code", (F.year("for_date") * 12 + F.month("for_date")).alias("month"), F.hour("for_date").alias("hour"),
        (F.dayofweek("for_date").isin(1, 7)).alias("weekend")).agg(
        F.count("load_mw").alias("points"), F.coalesce(F.sum("load_mw"), F.lit(0.0)).alias("total"))

    def earlier(column: str, *keys: str) -> Column:
        past = Window.partitionBy("bidding_zone_code", *keys).orderBy("month").rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(past), F.lit(0))

    known = sums.withColumn("hour_total", earlier("total", "hour")).withColumn("hour_points", earlier("points", "hour")).withColumn("zone_mean", F.try_divide(earlier("total"), earlier("points"))).withColumn(
        "hour_mean", F.coalesce(F.try_divide("hour_total", "hour_points"), "zone_mean"))
    # The shape of a day, which all zones share in: one row a month, hour and kind of day.
    past_days = Window.partitionBy(*kind).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    shapes = known.groupBy("month", *kind).agg(
        F.sum(F.when(F.col("zone_mean").isNotNull(), F.col("total"))).alias("actual"),
        F.sum(F.col("points") * F.col("zone_mean")).alias("level")).select(
        "month", *kind, F.try_divide(F.sum("actual").over(past_days), F.sum("level").over(past_days)).alias("shape"))
    prior = F.coalesce(F.col("zone_mean") * F.col("shape"), "hour_mean")
    profiles = known.join(shapes, ["month", *kind]).withColumn("profile", (
        F.col("hour_total") + PRIOR_POINTS * prior) / (F.col("hour_points") + PRIOR_POINTS))

    expected = F.sum(F.when(F.col("profile").isNotNull(), F.col("points") * F.col("profile")))
    actual = F.sum(F.when(F.col("profile").isNotNull(), F.col("total")))
    zone_months = Window.partitionBy("bidding_zone_code").orderBy("month")
    levels = profiles.groupBy("bidding_zone_code", "month").agg((F.try_divide(actual, expected) - 1).alias("gap")).withColumn(
        "last_gap", F.lag("gap").over(zone_months))
    # One row a month from here on.
    months = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    lasting = levels.groupBy("month").agg(F.sum(F.col("gap") * F.col("last_gap")).alias("both"),
                                          F.sum(F.when(F.col("gap").isNotNull(), F.col("last_gap") ** 2)).alias("square")).select(
        "month", F.coalesce(F.try_divide(F.sum("both").over(months), F.sum("square").over(months)), F.lit(0.0)).alias("part"))
    level = levels.join(lasting, "month").select("bidding_zone_code", "month", (
        1 + F.greatest(F.lit(0.0), F.least(F.lit(1.0), "part")) * F.coalesce("last_gap", F.lit(0.0))).alias("level"))
    return profiles.join(level, ["bidding_zone_code", "month"]).select(
        "bidding_zone_code", "month", *kind, (F.col("profile") * F.col("level")).alias("forecast_mw"),
        F.try_divide("hour_total", "hour_points").alias("baseline_mw"))


def forecast_load(load: DataFrame) -> DataFrame:
    """Every row of ``load`` with its ``forecast_mw`` and, as ``baseline_mw``, the zone's earlier mean at that hour."""
    keyed = load.select("bidding_zone_code", "for_date", "load_mw", (F.year("for_date") * 12 + F.month("for_date")).alias("month"),
                        F.hour("for_date").alias("hour"), F.dayofweek("for_date").isin(1, 7).alias("weekend"))
    return keyed.join(monthly_forecasts(load), ["bidding_zone_code", "month", "hour", "weekend"], "left").select(
        "bidding_zone_code", "for_date", "load_mw", "forecast_mw", "baseline_mw")
