"""Clearing prices, lost capacity, load versions, missing days, border use, forecast errors and indicator groups."""

import datetime as dt
import math
from collections import defaultdict

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridframe.operators import intervals
from gridframe.operators.curves import clear_curves
from gridframe.plans import forecasts, indicators, market, operations
from gridframe.sinks import Warehouse
from tests import brute
from tests.oracle import assert_same_rows

SCALES = ["sf_mid", "sf_odd"]
QUARTER = dt.timedelta(minutes=15)


def check(df, rows):
    assert_same_rows(df, pd.DataFrame(rows, columns=df.columns, dtype=object))


# -- clearing ---------------------------------------------------------------

OFFERS = "hour int, price double, supply double, demand double"


def cleared(spark, rows):
    return {r.hour: (r.clearing_price, r.cleared_volume) for r in clear_curves(
        spark.createDataFrame(rows, OFFERS).repartition(4), ["hour"]).collect()}


def test_supply_meets_demand_at_the_lowest_sufficient_price(spark):
    rows = [(1, 10.0, 50.0, None), (1, 30.0, 50.0, None), (1, 40.0, None, 60.0), (1, 20.0, None, 30.0)]
    # Hour 2 never clears; hour 3 has repeated offers and a price with both sides; hour 4 has no demand.
    rows += [(2, 50.0, 10.0, None), (2, 60.0, None, 11.0), (3, 5.0, 10.0, 7.5), (3, 5.0, 10.0, 7.5), (3, 4.0, 10.0, 0.0005)]
    rows += [(4, -1.0, 3.0, None), (4, -2.0, None, None)]
    assert cleared(spark, rows) == {1: (30.0, 60.0), 2: (None, 0.0), 3: (5.0, 15.0), 4: (-2.0, 0.0)}
    # A further sell offer never raises the price.
    assert cleared(spark, [*rows, (1, 20.0, 10.0, None)])[1] == (30.0, 60.0)
    assert cleared(spark, [*rows, (1, 20.0, 40.0, None)])[1] == (20.0, 90.0)


@pytest.mark.parametrize("scale", SCALES)
def test_clearing_of_landed_curves(spark, request, scale):
    root = request.getfixturevalue(scale)
    groups = defaultdict(list)
    for _, day, hour, country, _, kind, volume, price, state in brute.bid_curve_rows(root):
        if state == "O" and price is not None:
            groups[day, hour, country].append((kind, volume, price))
    expected = []
    for key, offers in groups.items():
        result = (None, 0.0)
        for p in sorted({price for *_, price in offers}):
            supply = round(math.fsum(v for k, v, q in offers if k == "V" and q <= p), 3)
            demand = round(math.fsum(v for k, v, q in offers if k == "C" and q >= p), 3)
            if supply >= demand:
                result = (p, min(supply, demand))
                break
        expected.append((*key, *result))
    check(market.clear_bid_curves(spark, root), expected)


# -- outages ----------------------------------------------------------------

def plain_losses(messages):
    latest = {}
    for m in messages:
        if (m["mrid"], m["feed"]) in latest and latest[m["mrid"], m["feed"]]["version"] > m["version"]:
            continue
        latest[m["mrid"], m["feed"]] = m
    out = defaultdict(dict)
    for m in latest.values():
        if m["status"] != "Active" or None in (m["unit"], m["most"], m["start"], m["end"]):
            continue
        first = math.ceil((m["start"] - dt.datetime(1970, 1, 1)) / QUARTER)
        for n in range(first, math.ceil((m["end"] - dt.datetime(1970, 1, 1)) / QUARTER)):
            at = dt.datetime(1970, 1, 1) + n * QUARTER
            out[at][m["unit"]] = max(out[at].get(m["unit"], 0.0), m["most"] - (m["left"] or 0.0))
    return [(at, len(units), math.fsum(units.values())) for at, units in out.items()]


@pytest.mark.parametrize("scale", SCALES)
def test_lost_capacity_of_landed_outages(spark, request, scale):
    root = request.getfixturevalue(scale)
    messages = [dict(feed=r[0], mrid=r[1], version=r[2], start=r[3], end=r[4], unit=r[8], most=r[9], left=r[10], status=r[12])
                for r in brute.outage_batch(root)]
    check(operations.unavailable_capacity(spark, root), plain_losses(messages))


def test_overlapping_outages_of_a_unit_count_once(spark):
    t = dt.datetime(2024, 1, 31, 23, 0)
    # Made-up outages: u1 overlaps itself over a month's end, u2 starts between two quarter-hours, u3 loses nothing.
    rows = [("u1", t, t + 8 * QUARTER, 0.1), ("u1", t + QUARTER, t + 3 * QUARTER, 0.7), ("u1", t, t + 8 * QUARTER, 0.1),
            ("u1", t + 2 * QUARTER, t + 5 * QUARTER, 0.3), ("u2", t + dt.timedelta(minutes=1), t + 2 * QUARTER, 5.0),
            ("u3", t + 7 * QUARTER, t + 9 * QUARTER, 0.0), ("u4", t, t, 9.0), ("u4", t + QUARTER, t, 9.0)]
    found = intervals.overlapping_losses(spark.createDataFrame(rows, "u string, a timestamp, b timestamp, loss double"),
                                         "u", "a", "b", "loss").orderBy("for_date").collect()
    assert [(r.units_out, r.loss) for r in found] == [
        (1, 0.1), (2, 5.7), (1, 0.7), (1, 0.3), (1, 0.3), (1, 0.1), (1, 0.1), (2, 0.1), (1, 0.0)]
    assert [r.for_date for r in found] == [t + i * QUARTER for i in range(9)]


# -- versions ---------------------------------------------------------------

@pytest.mark.parametrize("scale", SCALES)
def test_load_versions_are_gapless_and_end_at_the_stored_value(spark, request, scale):
    root = request.getfixturevalue(scale)
    reports = defaultdict(dict)
    for path, landing, content in sorted(brute.landed(root, "entsoe/load/")):
        for series, _, at, value, _ in brute.market_points(content, ["GL_MarketDocument"], ["A65"]) or []:
            reports[brute._text(series, "outBiddingZone_Domain.mRID"), at][landing] = value
    expected = []
    for key, values in reports.items():
        opened = []
        for landing, value in sorted(values.items()):
            if not opened or opened[-1][0] != value:
                opened.append((value, landing))
        ends = [landing for _, landing in opened[1:]] + [None]
        expected += [(*key, n, value, landing, end) for n, ((value, landing), end) in enumerate(zip(opened, ends, strict=True), 1)]
    found = forecasts.zone_load_versions(spark, root)
    check(found, expected)
    current = found.where("known_to is null").select("for_date", "out_bidding_zone_mrid", "load_mw")
    check(current, [r[:3] for r in brute.zone_load_batch(root)])


def test_a_value_that_returns_is_a_new_version(spark):
    reports = spark.createDataFrame([("a", i, v) for i, v in enumerate([1.0, 1.0, 2.0, 1.0, None, None])], "k string, at int, v double")
    found = intervals.change_history(reports, ["k"], "at", "v").orderBy("version").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 1.0, 0, 2), (2, 2.0, 2, 3), (3, 1.0, 3, 4), (4, None, 4, None)]


# -- missing days -----------------------------------------------------------

@pytest.mark.parametrize("scale", SCALES)
def test_missing_and_covered_days_make_the_year(spark, request, scale):
    root = request.getfixturevalue(scale)
    covered = defaultdict(set)
    for path, _, _, status, _ in brute.classify(root):
        parts = path.split("/")
        if parts[0] == "entsoe" and len(parts) == 5:
            day = dt.date.fromisoformat(parts[2])
            covered[parts[1], parts[3]] |= {day} if status != "rejected" and day.year == 2024 else set()
    found = defaultdict(list)
    for row in operations.backfill_plan(spark, root).collect():
        found[row.feed, row.region].append((row.first_day, row.last_day, row.days))
    assert set(found) <= set(covered)
    for key, days in covered.items():
        listed = set()
        for first, last, length in found[key]:
            run = {first + dt.timedelta(i) for i in range(length)}
            assert max(run) == last and not run & days and not run & listed
            # A run can't be longer.
            for beside in (first - dt.timedelta(1), last + dt.timedelta(1)):
                assert beside in days or beside.year != 2024
            listed |= run
        assert len(listed) + len(days) == 366


# -- border use -------------------------------------------------------------

@pytest.mark.parametrize("scale", SCALES)
def test_border_use_is_never_netted(spark, request, scale):
    root = request.getfixturevalue(scale)
    con = duckdb.connect()
    feeds = ("transfer_capacity", "da_total_comex")
    batch = {(r[6], r[1], r[2], r[0]): r[3] for r in brute.exchange_batch(root, feeds, "landed_publications")}
    rows = [(*key, value) for key, value in batch.items()]
    rows += [r for r in con.execute(f"SELECT feed, in_domain, out_domain, for_date, value FROM '{root}/border_exchanges.parquet' "
                                    "WHERE feed IN (?, ?)", feeds).fetchall() if r[:4] not in batch]
    names = dict(con.execute(f"SELECT code, name FROM '{root}/areas.parquet'").fetchall())
    hours = defaultdict(lambda: {feed: [] for feed in feeds})
    for feed, into, out, at, value in rows:
        hours[out, into, at.replace(minute=0)][feed].append(value)
    expected = []
    for (out, into, at), values in hours.items():
        if values[feeds[0]]:
            capacity, scheduled = (brute._mean([v for v in values[feed] if v is not None]) for feed in feeds)
            used = scheduled / capacity if capacity and scheduled is not None else None
            expected.append((out, into, at, names.get(out), names.get(into), capacity, scheduled, used))
    warehouse = Warehouse.for_run(spark)
    check(market.border_utilization(spark, root, warehouse), expected)
    rejected = {r.path for r in warehouse.read_side("rejected_exchange_files").collect()}
    unreadable = {path for feed in feeds for path, _, content in brute.landed(root, f"entsoe/{feed}/", "landed_publications")
                  if brute.market_points(content, ["Publication_MarketDocument"], ["A61", "A09"]) is None}
    assert rejected == unreadable


# -- forecasts --------------------------------------------------------------

@pytest.mark.parametrize("scale", SCALES)
def test_forecast_errors(spark, request, scale):
    root = request.getfixturevalue(scale)
    errors = defaultdict(list)
    for name, (table, actual) in forecasts.MEASURED.items():
        frame = duckdb.connect().execute(f"SELECT * FROM '{root}/{table}.parquet' WHERE resolutioncode = 'PT15M'")
        columns = [c[0] for c in frame.description]
        for values in frame.fetchall():
            row = dict(zip(columns, values, strict=True))
            for horizon in ("mostrecent", "dayahead", "weekahead"):
                if row[actual] is not None and row[f"{horizon}forecast"] is not None:
                    key = (name, row.get("offshoreonshore"), row.get("region"), row.get("gridconnectiontype"),
                           row["datetime"].astimezone(dt.timezone.utc).replace(day=1, hour=0, minute=0, tzinfo=None), horizon)
                    errors[key].append(row[f"{horizon}forecast"] - row[actual])
    found = forecasts.forecast_accuracy(spark, root)
    moments = {tuple(r)[:6]: tuple(r)[6:] for r in found.collect()}
    assert moments == {key: pytest.approx((len(e), math.fsum(e) / len(e), math.fsum(map(abs, e)) / len(e),
                                           math.sqrt(math.fsum(x * x for x in e) / len(e)))) for key, e in errors.items()}
    assert found.where("not (abs(bias) <= mae and mae <= rmse)").count() == 0


def test_equal_errors_keep_the_order_of_moments(spark):
    rows = spark.range(3000).select((F.col("id") % 30).alias("k"), (-(F.col("id") % 30) / 7 - 0.1).alias("error"))
    assert forecasts.error_moments(rows, ["k"]).where("not (abs(bias) <= mae and mae <= rmse)").count() == 0


# -- indicator groups -------------------------------------------------------

def test_an_indicator_in_two_groups_gives_rows_in_both(spark):
    values = spark.createDataFrame([(557, 1.0), (1293, 2.0), (7, 3.0), (999_999, 4.0)], "indicator_id int, value double")
    found = sorted(map(tuple, indicators.tag_groups(values).collect()))
    assert found == [("daily_operating_history", 7, 3.0), ("demand_history", 1293, 2.0), ("interchange_france_history", 557, 1.0),
                     ("interchange_portugal_history", 557, 1.0), ("realtime_history", 557, 1.0)]
    assert len(indicators.INDICATOR_GROUPS) == 11 and indicators.members("3 5-7 6") == [3, 5, 6, 7]


def test_grouped_values_of_landed_files(spark, sf_mid):
    groups = {name: set(indicators.members(ids)) for name, ids in indicators.INDICATOR_GROUPS.items()}
    check(indicators.select_indicator_groups(spark, sf_mid),
          [(name, *row) for row in brute.indicator_batch(sf_mid) for name, ids in groups.items() if row[0] in ids])
