"""Market summaries: scheduled positions, the Belgian balance, what fuels earn, clearing prices, border use and congestion rent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridframe.catalog import read_table
from gridframe.operators import flows as fl
from gridframe.operators import series as ser
from gridframe.operators.curves import clear_curves
from gridframe.plans import demand, exchanges, feeds, generation, ingest
from gridframe.plans.more import publications
from gridframe.sinks import Warehouse
from gridframe.sources import market_xml as mx


def scheduled_exchanges_positions(spark: SparkSession, root: str) -> DataFrame:
    """Hourly net position of each zone from the day-ahead commercial schedules; positive means importing."""
    return fl.net_import_position(exchanges.net_exchanges_da_comex(spark, root))


def belgian_power_balance(spark: SparkSession, root: str) -> DataFrame:
    """Hourly Belgian demand, generation and net imports side by side, and the residual they leave."""
    load = ser.hourly_mean(demand.reconcile_demand_fill_gaps(spark, root), [], ["demand"])
    by_type = ser.hourly_mean(demand.reconcile_generation_fill_gaps(spark, root), ["psr_type"], ["generation_mw"])
    output = by_type.groupBy("for_date").agg(F.sum("generation_mw").alias("generation_mw"))
    imports = (exchanges.net_import_position(spark, root).filter(F.col("bidding_zone_from") == "BE")
               .select("for_date", F.col("value").alias("net_import_mw")))
    joined = (load.withColumnRenamed("demand", "demand_mw").join(output, "for_date", "full")
              .join(imports, "for_date", "full"))
    residual = F.col("generation_mw") + F.col("net_import_mw") - F.col("demand_mw")
    return joined.select("for_date", "demand_mw", "generation_mw", "net_import_mw", residual.alias("residual_mw"))


def capture_prices(spark: SparkSession, root: str) -> DataFrame:
    """Monthly generation-weighted price of each fuel and zone, beside the zone's plain average price."""
    month = F.date_trunc("month", "for_date").alias("month")
    prices = ingest.hourly_prices(spark, root).select("bidding_zone_code", "currency", "for_date", "price")
    base = prices.groupBy("bidding_zone_code", "currency", month).agg(F.avg("price").alias("base_price"))
    hourly = ser.hourly_mean(generation.net_generation_by_fuel(spark, root),
                             ["bidding_zone_code", "bidding_zone", "psr_type", "fuel"], ["generation_mw"])
    earned = (hourly.filter(F.col("generation_mw") > 0)
              .join(prices.filter(F.col("price").isNotNull()), ["bidding_zone_code", "for_date"])
              .groupBy("bidding_zone_code", "currency", "psr_type", month, "bidding_zone", "fuel")
              .agg(F.count(F.lit(1)).alias("hours"), F.sum("generation_mw").alias("generation_mwh"),
                   F.sum(F.col("price") * F.col("generation_mw")).alias("_earned")))
    return (earned.join(base, ["bidding_zone_code", "currency", "month"])
            .select("bidding_zone_code", "currency", "psr_type", "month", "bidding_zone", "fuel", "hours",
                    "generation_mwh", (F.col("_earned") / F.col("generation_mwh")).alias("capture_price"), "base_price"))


def clear_bid_curves(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Hourly Iberian clearing price and volume, rebuilt from the submitted sell (``V``) and purchase (``C``) offers."""
    offers = feeds.load_monthly_bid_curves(spark, root, warehouse).where("bid_offer = 'O' and price is not null")
    sides = offers.select(
        "for_day", "hour_ending", "country", "price",
        *[F.when(F.col("offer_type") == code, F.col("volume")).alias(side) for code, side in (("V", "supply"), ("C", "demand"))])
    return clear_curves(sides, ["for_day", "hour_ending", "country"])


CAPACITY_FEEDS = ("transfer_capacity", "da_total_comex")


def directed_utilization(flows: DataFrame, areas: DataFrame) -> DataFrame:
    """Share of each border direction's hourly transfer capacity that the day-ahead schedules use."""
    capacity, scheduled = (F.when(F.col("feed") == feed, F.col("value")) for feed in CAPACITY_FEEDS)
    hourly = (flows.where(F.col("feed").isin(*CAPACITY_FEEDS))
              .groupBy("out_domain", "in_domain", F.date_trunc("hour", "for_date").alias("for_date"))
              .agg(F.avg(capacity).alias("capacity"), F.avg(scheduled).alias("scheduled"),
                   F.bool_or(F.col("feed") == CAPACITY_FEEDS[0]).alias("_listed")).where("_listed"))
    for domain, name in (("out_domain", "bidding_zone_from"), ("in_domain", "bidding_zone_to")):
        hourly = hourly.join(areas.select(F.col("code").alias(domain), F.col("name").alias(name)), domain, "left")
    return hourly.select("out_domain", "in_domain", "for_date", "bidding_zone_from", "bidding_zone_to", "capacity", "scheduled",
                         F.try_divide("scheduled", "capacity").alias("utilization"))


def border_utilization(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load landed transfer capacities and schedules, then compare them per border direction and hour."""
    wh = warehouse or Warehouse.for_run(spark)
    stored = ingest.load_exchanges(spark, root, wh, publications(spark, root), CAPACITY_FEEDS)
    return directed_utilization(stored, read_table(spark, root, "areas", ["code", "name"]))


def rent_of_schedules(schedules: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly worth of the price differences that scheduled exchanges bridge, per border direction.

    ``schedules`` are hourly net exchanges, of which the positive ones count;
    ``prices`` are hourly prices in euros by zone name.  Hours in which power is
    scheduled towards the cheaper zone lower the rent.  The zones of one hour
    form one small map, so both ends get their prices in one join.
    """
    by_hour = (prices.where("currency = 'EUR' and bidding_zone is not null").groupBy("for_date", "bidding_zone")
               .agg(F.avg("price").alias("price")).where("price is not null")
               .groupBy("for_date").agg(F.map_from_entries(F.collect_list(F.struct("bidding_zone", "price"))).alias("_prices")))
    scheduled = schedules.where("value > 0 and bidding_zone_from is not null and bidding_zone_to is not null")
    gain = F.try_element_at("_prices", F.col("bidding_zone_to")) - F.try_element_at("_prices", F.col("bidding_zone_from"))
    return (scheduled.join(by_hour, "for_date", "left").withColumn("_gain", gain)
            .groupBy("bidding_zone_from", "bidding_zone_to", F.date_trunc("month", "for_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("scheduled_hours"), F.count("_gain").alias("priced_hours"),
                 F.count_if(F.col("_gain") < 0).alias("adverse_hours"),
                 F.sum(F.when(F.col("_gain").isNotNull(), F.col("value"))).alias("priced_mwh"),
                 F.sum(F.col("value") * F.col("_gain")).alias("rent_eur")))


def congestion_rent(spark: SparkSession, root: str) -> DataFrame:
    """Monthly congestion rent of the day-ahead schedules per border direction."""
    return rent_of_schedules(exchanges.net_exchanges_da_comex(spark, root), ingest.hourly_prices(spark, root))
