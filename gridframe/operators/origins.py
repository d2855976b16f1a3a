"""Where power comes from: the mix of each zone's supply, followed back through its imports."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TRACED = "hour long, zone string, origin string, supply double, share double"
UNKNOWN = "unknown"


def mix_of_supply(output: np.ndarray, inflow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Supply of each zone and the share of each fuel in it.

    ``output`` holds own generation by zone and fuel, ``inflow`` what each zone
    (row) gets from each other (column).  A zone passes on the mix that it has
    itself, so the shares solve one linear system.  Zones that no generation
    reaches are left out of it: power that only circles has no known origin.
    """
    supply = output.sum(axis=1) + inflow.sum(axis=1)
    reached, before = output.sum(axis=1) > 0, None
    while before is None or (reached != before).any():
        before, reached = reached, reached | (inflow[:, reached].sum(axis=1) > 0)
    shares, some = np.zeros_like(output), np.flatnonzero(reached)
    passed_on = inflow[np.ix_(some, some)] / supply[some, None]
    shares[some] = np.linalg.solve(np.eye(len(some)) - passed_on, output[some] / supply[some, None])
    return supply, shares.clip(0, 1)


def _trace_hour(rows: pd.DataFrame) -> pd.DataFrame:
    made, sent = rows[~rows["imported"]], rows[rows["imported"]]
    zones = pd.Index(pd.concat([rows["zone"], sent["origin"]]).unique())
    fuels = pd.Index(np.sort(made["origin"].unique()))
    output, inflow = np.zeros((len(zones), len(fuels))), np.zeros((len(zones), len(zones)))
    np.add.at(output, (zones.get_indexer(made["zone"]), fuels.get_indexer(made["origin"])), made["mw"])
    np.add.at(inflow, (zones.get_indexer(sent["zone"]), zones.get_indexer(sent["origin"])), sent["mw"])
    supply, shares = mix_of_supply(output, inflow)
    shares = np.column_stack([shares, (1 - shares.sum(axis=1)).clip(0)])
    supplied = np.flatnonzero(supply > 0)
    return pd.DataFrame({
        "hour": rows["hour"].iloc[0], "zone": np.repeat(zones[supplied], len(fuels) + 1),
        "origin": np.tile([*fuels, UNKNOWN], len(supplied)), "supply": np.repeat(supply[supplied], len(fuels) + 1),
        "share": shares[supplied].ravel()})


def trace_origins(output: DataFrame, flows: DataFrame) -> DataFrame:
    """Hourly shares of every fuel in each zone's supply, imports included.

    ``output`` has ``bidding_zone``, ``psr_type``, ``for_date`` (the hour) and
    ``generation_mw``; ``flows`` has ``bidding_zone_from``, ``bidding_zone_to``,
    ``for_date`` and ``value``.  Rows without a zone or without a positive value
    count for nothing.  Hours are solved one by one, so a task holds the zones
    and borders of one hour, whatever the length of the history.  ``unknown`` is
    the share of imports from zones whose own supply isn't reported.
    """
    hour = F.unix_micros("for_date").alias("hour")
    made = output.where("generation_mw > 0 and bidding_zone is not null and psr_type is not null and for_date is not null").select(
        hour, F.col("bidding_zone").alias("zone"), F.col("psr_type").alias("origin"), F.col("generation_mw").alias("mw"),
        F.lit(False).alias("imported"))
    sent = flows.where("value > 0 and bidding_zone_from is not null and bidding_zone_to is not null and for_date is not null").select(
        hour, F.col("bidding_zone_to").alias("zone"), F.col("bidding_zone_from").alias("origin"), F.col("value").alias("mw"),
        F.lit(True).alias("imported"))
    return made.unionByName(sent).groupBy("hour").applyInPandas(_trace_hour, _TRACED).select(
        F.col("zone").alias("bidding_zone"), F.timestamp_micros("hour").alias("for_date"), F.col("origin").alias("psr_type"),
        F.col("supply").alias("supply_mw"), "share")
