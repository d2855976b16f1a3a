"""What the power plants do: how much of the registered capacity runs, and whom its power reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridframe.operators.origins import trace_origins
from gridframe.operators.series import hourly_mean
from gridframe.plans import exchanges, generation
from gridframe.plans.more import ingest_plant_registry
from gridframe.sinks import Warehouse


def capacity_changes(plants: DataFrame) -> DataFrame:
    """Daily changes of the capacity in service per ``bidding_zone`` and ``psr_type``.

    Each version of a plant adds its nominal power from its implementation date
    and takes it away when the next one begins.  Powers are exact to the watt,
    so that a closed fleet comes back to 0.  An unknown power counts as 0.
    """
    versions = Window.partitionBy("resource_mrid").orderBy("implementation_date")
    power = F.coalesce(F.col("nominal_power").try_cast("decimal(24,6)"), F.lit(0).cast("decimal(24,6)"))
    lasting = plants.where("implementation_date is not null").select(
        "bidding_zone", "psr_type", F.to_date("implementation_date").alias("begin"), power.alias("power"),
        F.to_date(F.lead("implementation_date").over(versions)).alias("end"))
    steps = F.array(F.struct(F.col("begin").alias("day"), F.col("power").alias("change")),
                    F.struct(F.col("end").alias("day"), (-F.col("power")).alias("change")))
    return (lasting.select("bidding_zone", "psr_type", F.inline(steps)).where("day is not null")
            .groupBy("bidding_zone", "psr_type", "day").agg(F.sum("change").alias("change")))


def utilization(output: DataFrame, plants: DataFrame) -> DataFrame:
    """Monthly generation per zone and fuel against the capacity in service in the same hours.

    ``output`` is net generation at any resolution.  It is reduced to days
    first.  Days and capacity changes then share one running total per zone and
    fuel, so no plant is paired with the days it serves.
    """
    series = ["bidding_zone_code", "psr_type"]
    daily = (hourly_mean(output, [*series, "bidding_zone", "fuel"], ["generation_mw"]).where("generation_mw is not null")
             .groupBy(*series, "bidding_zone", "fuel", F.to_date("for_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("hours"), F.sum("generation_mw").alias("generation_mwh")))
    changes = capacity_changes(plants).withColumnRenamed("bidding_zone", "bidding_zone_code")
    so_far = Window.partitionBy(*series).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_service = F.coalesce(F.sum("change").over(so_far).cast("double"), F.lit(0.0))
    monthly = (daily.unionByName(changes, allowMissingColumns=True).withColumn("capacity", in_service).where("hours is not null")
               .groupBy(*series, F.date_trunc("month", "day").alias("month"), "bidding_zone", "fuel")
               .agg(F.sum("hours").alias("hours"), F.sum("generation_mwh").alias("generation_mwh"),
                    F.sum(F.col("capacity") * F.col("hours")).alias("capacity_mwh")))
    return monthly.withColumn("utilization", F.try_divide("generation_mwh", "capacity_mwh"))


def fleet_utilization(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Monthly use of the installed plants per zone and fuel."""
    return utilization(generation.net_generation_by_fuel(spark, root), ingest_plant_registry(spark, root, warehouse))


def trace_power_origin(spark: SparkSession, root: str) -> DataFrame:
    """Hourly fuel shares of each zone's supply, following imports back through every zone they passed."""
    output = hourly_mean(generation.net_generation_by_fuel(spark, root), ["bidding_zone", "psr_type"], ["generation_mw"])
    return trace_origins(output, exchanges.reconciled_flows(spark, root))
