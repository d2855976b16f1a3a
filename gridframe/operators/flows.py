"""Cross-border flows: naming endpoints, hourly netting, mirroring and positions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions import decode_code

FROM, TO, T, V = "bidding_zone_from", "bidding_zone_to", "for_date", "value"

# Belgian operator control areas and the bidding zones they border.
BELGIAN_CONTROL_AREAS = {
    "France": "FR",
    "Germany": "DE_LU",
    "Luxembourg": "DE_LU",
    "UnitedKingdom": "GB",
    "Netherlands": "NL",
}


def name_flow_endpoints(flows: DataFrame, areas: DataFrame, lead: Sequence[str] = ("feed",),
                        tail: Sequence[str] = (T, V)) -> DataFrame:
    """Name both ends of each flow row: ``out_domain`` is *from*, ``in_domain`` is *to*.

    Returns ``*lead, from, to, *tail``.  Unlisted codes give a NULL name and
    the row stays.  ``areas`` is a code list; Spark broadcasts it when its
    size is under the broadcast threshold and falls back to a shuffled join
    otherwise.
    """
    a_out = areas.select(F.col("code").alias("_out_code"), F.col("name").alias(FROM))
    a_in = areas.select(F.col("code").alias("_in_code"), F.col("name").alias(TO))
    named = (flows.join(a_out, flows["out_domain"] == a_out["_out_code"], "left")
             .join(a_in, flows["in_domain"] == a_in["_in_code"], "left"))
    return named.select(*lead, FROM, TO, *tail)


def _ordered_pair(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Orient an unordered pair: returns (low, high, a_is_low), NULL sorting first."""
    a_low = a.isNull() | (b.isNotNull() & (a <= b))
    return F.when(a_low, a).otherwise(b), F.when(a_low, b).otherwise(a), a_low


def _sum_or_null(*cols: Column) -> Column:
    """Sum of the non-NULL columns; NULL when all are NULL."""
    present = F.greatest(*[c.isNotNull().cast("int") for c in cols]) if len(cols) > 1 else cols[0].isNotNull().cast("int")
    total = None
    for c in cols:
        total = F.coalesce(c, F.lit(0.0)) if total is None else total + F.coalesce(c, F.lit(0.0))
    return F.when(present == 1, total)


def net_hourly_pairs(named: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Hourly net exchange per ordered zone pair, both directions emitted.

    Each direction is averaged per UTC hour first (non-NULL values, every row
    counting), then the two means are netted: ``A->B = mean(A->B) - mean(B->A)``
    with a missing direction adding nothing, and ``B->A`` is its negation.
    Rows under unlisted zones pool under a NULL name.

    Both directions of a pair and hour are grouped together, so the whole
    job is one partial-plus-final aggregation (one shuffle on pair and hour)
    followed by a narrow generate; no union or second aggregation.
    """
    low, high, fwd = _ordered_pair(F.col(FROM), F.col(TO))
    hour = F.date_trunc("hour", F.col(T)).alias(T)
    pairs = (named.groupBy(*group, low.alias("_lo"), high.alias("_hi"), hour)
             .agg(F.avg(F.when(fwd, F.col(V))).alias("_fwd"),
                  F.avg(F.when(~fwd, F.col(V))).alias("_bwd")))
    lo, hi, fw, bw = F.col("_lo"), F.col("_hi"), F.col("_fwd"), F.col("_bwd")
    forward = _sum_or_null(fw, -bw)
    backward = _sum_or_null(bw, -fw)
    self_pair = lo.eqNullSafe(hi)
    # A zone paired with itself nets its own mirror: mean - mean.
    rows = F.when(self_pair, F.array(F.struct(lo.alias(FROM), hi.alias(TO), (fw - fw).alias(V))))\
        .otherwise(F.array(F.struct(lo.alias(FROM), hi.alias(TO), forward.alias(V)),
                           F.struct(hi.alias(FROM), lo.alias(TO), backward.alias(V))))
    return (pairs.select(*group, T, F.inline(rows))
            .select(*group, FROM, TO, T, V))


def net_exchanges(flows: DataFrame, areas: DataFrame, flow_types: Sequence[str] = ("physical_flow",)) -> DataFrame:
    """Hourly net exchanges of one or more feeds, tagged with ``flow_type``.

    Several feeds are computed in one pass and one shuffle; ``flow_type``
    tells them apart.
    """
    picked = flows.filter(F.col("feed").isin(*flow_types))
    named = name_flow_endpoints(picked, areas).withColumnRenamed("feed", "flow_type")
    return net_hourly_pairs(named, group=["flow_type"]).select("flow_type", FROM, TO, T, V)


def mirror_flows(flows: DataFrame) -> DataFrame:
    """Add ``(to, from, -value)`` for every ``(from, to, value)`` in one scan."""
    others = [c for c in flows.columns if c not in (FROM, TO, V)]
    rows = F.array(F.struct(F.col(FROM).alias(FROM), F.col(TO).alias(TO), F.col(V).alias(V)),
                   F.struct(F.col(TO).alias(FROM), F.col(FROM).alias(TO), (-F.col(V)).alias(V)))
    return flows.select(*others, F.inline(rows)).select(FROM, TO, *others, V)


def border_flows(flows: DataFrame, area_map: Mapping[str, str] | None = None, home: str = "BE",
                 resolution: str = "PT15M") -> DataFrame:
    """Belgian operator border flows as hourly, mirrored zone-pair exchanges.

    Control areas map to zones (others to a NULL zone, pooled as one); flows
    are summed per quarter-hour and zone, averaged per hour and emitted as
    ``(home, zone, +mean)`` and ``(zone, home, -mean)``.  Positive means export
    from ``home``.  Rows are clustered once on zone and hour so both
    aggregations run without a second shuffle.
    """
    zone = decode_code("controlarea", area_map or BELGIAN_CONTROL_AREAS).alias("_zone")
    hour = F.date_trunc("hour", F.col("datetime")).alias("_hour")
    staged = (flows.filter(F.col("resolutioncode") == resolution)
              .select("datetime", "physicalflowatborder", zone, hour)
              .repartition("_zone", "_hour"))
    per_quarter = (staged.groupBy("_zone", "_hour", "datetime")
                   .agg(F.sum("physicalflowatborder").alias("_q")))
    hourly = per_quarter.groupBy("_zone", "_hour").agg(F.avg("_q").alias("_m"))
    rows = F.array(F.struct(F.lit(home).alias(FROM), F.col("_zone").alias(TO), F.col("_m").alias(V)),
                   F.struct(F.col("_zone").alias(FROM), F.lit(home).alias(TO), (-F.col("_m")).alias(V)))
    return hourly.select(F.col("_hour").alias(T), F.inline(rows)).select(FROM, TO, T, V)


def reconcile_flows(primary: DataFrame, fallback: DataFrame,
                    labels: tuple[str, str] = ("entsoe", "elia")) -> DataFrame:
    """Full outer join of two hourly exchange tables; the primary wins.

    Keys match by plain equality, so a NULL zone never pairs.  Keeps both
    inputs and records the winner; when both are NULL the label is the
    fallback's.
    """
    p_label, f_label = labels
    p = primary.select(F.col(FROM).alias("_pf"), F.col(TO).alias("_pt"), F.col(T).alias("_pd"), F.col(V).alias(p_label))
    f = fallback.select(F.col(FROM).alias("_ff"), F.col(TO).alias("_ft"), F.col(T).alias("_fd"), F.col(V).alias(f_label))
    cond = (p["_pf"] == f["_ff"]) & (p["_pt"] == f["_ft"]) & (p["_pd"] == f["_fd"])
    joined = p.join(f, cond, "full")
    has_p = F.col("_pf").isNotNull() | F.col("_pt").isNotNull() | F.col("_pd").isNotNull()
    return joined.select(
        F.when(has_p, F.col("_pf")).otherwise(F.col("_ff")).alias(FROM),
        F.when(has_p, F.col("_pt")).otherwise(F.col("_ft")).alias(TO),
        F.when(has_p, F.col("_pd")).otherwise(F.col("_fd")).alias(T),
        F.col(p_label), F.col(f_label),
        F.coalesce(F.col(p_label), F.col(f_label)).alias(V),
        F.when(F.col(p_label).isNotNull(), F.lit(p_label)).otherwise(F.lit(f_label)).alias("data_source"),
    )


def net_import_position(flows: DataFrame) -> DataFrame:
    """Hourly net import position per zone: minus the sum over all counterparties.

    Positive means importing.  Every counterparty counts, overlapping zones
    included; positions are never added across zones.
    """
    return flows.groupBy(FROM, T).agg((-F.sum(V)).alias(V))


def import_export_balance(points: DataFrame, home: str = "France") -> DataFrame:
    """Imports, exports and net imports of ``home`` per counterparty and interval.

    A point received by ``home`` is an import from its sender, one sent by
    ``home`` an export to its receiver; other points are ignored.  A missing
    direction gives NULL, and so does the net.
    """
    snd, rcv = F.col("sender_country_name"), F.col("receiver_country_name")
    directed = (points.filter((rcv == home) | (snd == home))
                .select(F.when(rcv == home, snd).otherwise(rcv).alias("counterparty"),
                        F.col("start_date").alias(T),
                        F.when(rcv == home, F.lit("imports")).otherwise(F.lit("exports")).alias("_dir"),
                        F.col("value").cast("double").alias("_v")))
    return (directed.groupBy("counterparty", T)
            .agg(F.sum(F.when(F.col("_dir") == "imports", F.col("_v"))).alias("imports"),
                 F.sum(F.when(F.col("_dir") == "exports", F.col("_v"))).alias("exports"))
            .withColumn("net_imports", F.col("imports") - F.col("exports")))
