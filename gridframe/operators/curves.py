"""Market clearing: where the supply of a price ladder meets its demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def clear_curves(offers: DataFrame, keys: Sequence[str], price: str = "price", supply: str = "supply",
                 demand: str = "demand") -> DataFrame:
    """The lowest price of each auction at which supply covers demand, and the volume traded there.

    ``offers`` holds volumes offered (``supply``) and wanted (``demand``) at a
    price.  At price p, supply is everything offered at p or less and demand
    everything wanted at p or more.  Both are rounded to three decimals, so
    the order in which they are added up doesn't matter.  An auction whose
    supply never suffices gets no price and volume 0.

    Volumes are first added up per price, so an auction's ladder has one step
    for each distinct price, however many offers it holds.
    """
    steps = offers.groupBy(*keys, price).agg(F.coalesce(F.sum(supply), F.lit(0.0)).alias(supply),
                                             F.coalesce(F.sum(demand), F.lit(0.0)).alias(demand))
    # Two windows that each grow row by row; one that shrinks would be added up anew for every row.
    up = Window.partitionBy(*keys).orderBy(F.col(price).asc()).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*keys).orderBy(F.col(price).desc()).rowsBetween(Window.unboundedPreceding, 0)
    curve = steps.select(*keys, price, F.round(F.sum(supply).over(up), 3).alias("_offered"),
                         F.round(F.sum(demand).over(down), 3).alias("_wanted"))
    met = F.when(F.col("_offered") >= F.col("_wanted"), F.struct(
        F.col(price).alias("price"), F.least("_offered", "_wanted").alias("volume")))
    return curve.groupBy(*keys).agg(F.min(met).alias("_met")).select(
        *keys, F.col("_met.price").alias("clearing_price"),
        F.coalesce("_met.volume", F.lit(0.0)).alias("cleared_volume"))
