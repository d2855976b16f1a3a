"""Generation and demand balances: naming, signing, netting, pivots and wind/solar summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.operators.series import normalize_name

# Fuel-code staging keeps quarter-hour rows only.
QUARTER_HOUR = "PT15M"


def signed_generation(gen: DataFrame, areas: DataFrame, fuels: DataFrame) -> DataFrame:
    """Generation rows with zone and fuel names; own consumption counts negative.

    Rows whose zone is not an area code, or whose production type is not a
    listed fuel, drop out (inner joins on exact text).  Repeats stay.
    """
    a = areas.select(F.col("code").alias("bidding_zone"), F.col("name").alias("_zone_name"))
    f = fuels.select(F.col("fuel_code").alias("psr_type"), F.col("long_name").alias("fuel"))
    signed = F.when(F.col("flow_type") == "generation", F.col("generation_mw")).otherwise(-F.col("generation_mw"))
    return (gen.join(a, "bidding_zone", "inner").join(f, "psr_type", "inner")
            .select(F.col("bidding_zone").alias("bidding_zone_code"), "psr_type",
                    F.col("_zone_name").alias("bidding_zone"), "fuel", "flow_type", "for_date",
                    signed.alias("generation_mw")))


def net_generation(signed: DataFrame) -> DataFrame:
    """Generation minus own consumption per zone, fuel and interval; no resampling."""
    return (signed.groupBy("bidding_zone_code", "bidding_zone", "psr_type", "fuel", "for_date")
            .agg(F.sum("generation_mw").alias("generation_mw")))


def demand_by_zone(load: DataFrame, areas: DataFrame) -> DataFrame:
    """Stored zone load with zone names; unlisted zones drop out."""
    a = areas.select(F.col("code").alias("out_bidding_zone_mrid"), F.col("name").alias("bidding_zone"))
    return (load.join(a, "out_bidding_zone_mrid", "inner")
            .select(F.col("out_bidding_zone_mrid").alias("bidding_zone_code"), "bidding_zone", "for_date", "load_mw"))


def prices_by_zone(prices: DataFrame, areas: DataFrame) -> DataFrame:
    """Stored day-ahead prices with zone names, at every resolution."""
    a = areas.select(F.col("code").alias("bidding_zone"), F.col("name").alias("_zone_name"))
    return (prices.join(a, "bidding_zone", "inner")
            .select(F.col("bidding_zone").alias("bidding_zone_code"), F.col("_zone_name").alias("bidding_zone"),
                    "resolution", "currency", "unit", "for_date", "price"))


def hourly_prices(prices: DataFrame, resolution: str = "60min") -> DataFrame:
    """Prices published at hourly resolution; quarter-hour prices are not averaged."""
    return prices.filter(F.col("resolution") == resolution)


def map_fuel_codes(gen: DataFrame, codes: DataFrame, value: str = "generatedpower",
                   resolution: str = QUARTER_HOUR) -> DataFrame:
    """Stage operator generation: quarter-hour rows with the local fuel code mapped.

    Unmapped codes keep a NULL ``psr_type``; matching is exact.
    """
    m = codes.select(F.col("elia_fuel_code").alias("fuelcode"), "psr_type")
    return (gen.filter(F.col("resolutioncode") == resolution)
            .join(m, "fuelcode", "left")
            .select(F.col("datetime").alias("for_date"), F.col("fuelcode").alias("elia_fuel_code"),
                    "psr_type", F.col(value).alias("generation")))


def fuel_columns(codes: Sequence[str]) -> list[tuple[str, str]]:
    """Column name for each local fuel code, in ascending code order.

    Names are lower case with spaces as ``_``; two codes giving one name is an
    error.
    """
    named: dict[str, str] = {}
    for code in sorted(set(codes)):
        name = normalize_name(code)
        if name in named:
            raise ValueError(f"fuel codes {named[name]!r} and {code!r} both give column {name!r}")
        named[name] = code
    return [(code, name) for name, code in named.items()]


def distinct_fuel_codes(staged: DataFrame) -> list[str]:
    """The distinct local fuel codes of a staged table.

    The pivot's columns are these codes, so the driver has to know them all.
    """
    rows = staged.select("elia_fuel_code").distinct().collect()
    return [r[0] for r in rows if r[0] is not None]


def pivot_fuels(staged: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """One column per local fuel code plus ``total_generation``, per interval and production type.

    Each fuel column is the sum of that code's non-NULL values, 0 when there
    are none; the total is NULL when the group has no value.  Rows without a
    production type drop out, but their codes still get (all-zero) columns.
    One aggregation of conditional sums: no pivot shuffle and no self-join.
    """
    pairs = fuel_columns(codes if codes is not None else distinct_fuel_codes(staged))
    code = F.col("elia_fuel_code")
    sums = [F.coalesce(F.sum(F.when(code == c, F.col("generation"))), F.lit(0.0)).alias(n) for c, n in pairs]
    return (staged.filter(F.col("psr_type").isNotNull())
            .groupBy("for_date", "psr_type")
            .agg(*sums, F.sum("generation").alias("total_generation")))


def wind_summary(wind: DataFrame, resolution: str = QUARTER_HOUR) -> DataFrame:
    """Offshore and onshore generation, capacity and load factor per quarter-hour.

    Load factor is a ratio of sums, NULL when capacity is 0 or missing.
    """
    kind = F.col("offshoreonshore")
    cols = []
    for label, prefix in (("Offshore", "offshore"), ("Onshore", "onshore")):
        cols += [F.sum(F.when(kind == label, F.col("measured"))).alias(f"{prefix}_generation"),
                 F.sum(F.when(kind == label, F.col("monitoredcapacity"))).alias(f"{prefix}_capacity")]
    summed = (wind.filter(F.col("resolutioncode") == resolution)
              .groupBy(F.col("datetime").alias("for_date")).agg(*cols))
    return summed.select(
        "for_date",
        "offshore_generation", "offshore_capacity",
        F.try_divide("offshore_generation", "offshore_capacity").alias("offshore_loadfactor"),
        "onshore_generation", "onshore_capacity",
        F.try_divide("onshore_generation", "onshore_capacity").alias("onshore_loadfactor"),
    )


def stack_wind(summary: DataFrame) -> DataFrame:
    """Offshore generation as a ``B18`` row and onshore as ``B19``, NULLs kept."""
    rows = F.array(F.struct(F.lit("B18").alias("psr_type"), F.col("offshore_generation").alias("generation")),
                   F.struct(F.lit("B19").alias("psr_type"), F.col("onshore_generation").alias("generation")))
    return summary.select("for_date", F.inline(rows)).select("psr_type", "for_date", "generation")


def solar_national(solar: DataFrame, region: str = "Belgium", resolution: str = QUARTER_HOUR) -> DataFrame:
    """The publisher's national solar row per quarter-hour; regions are never summed."""
    return (solar.filter((F.col("resolutioncode") == resolution) & (F.col("region") == region))
            .select(F.col("datetime").alias("for_date"), F.col("measured").alias("generation"),
                    F.col("monitoredcapacity").alias("capacity"), "loadfactor"))
