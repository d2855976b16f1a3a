"""Congestion rent, use of the fleet and the origin of power, against plain Python.  Small inputs are made up for the tests."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from gridframe.operators.origins import trace_origins
from gridframe.plans import exchanges, fleet, generation, ingest, market, more
from tests.brute import _hour, _mean
from tests.oracle import assert_same_rows

SCALES = ["sf_small", "sf_odd"]


def check(df, rows):
    assert rows
    assert_same_rows(df, pd.DataFrame(rows, columns=df.columns, dtype=object))


def month_of(t):
    return dt.datetime(t.year, t.month, 1)


@pytest.mark.parametrize("scale", SCALES)
def test_rent_of_stored_schedules(spark, request, scale):
    root = request.getfixturevalue(scale)
    quotes, groups = defaultdict(list), defaultdict(list)
    for r in ingest.hourly_prices(spark, root).collect():
        if r.currency == "EUR":
            quotes[r.bidding_zone, r.for_date].append(r.price)
    for r in exchanges.net_exchanges_da_comex(spark, root).collect():
        a, b = r.bidding_zone_from, r.bidding_zone_to
        if r.value is not None and r.value > 0 and a is not None and b is not None:
            ends = [_mean(quotes.get((zone, r.for_date), [])) for zone in (a, b)]
            groups[a, b, month_of(r.for_date)].append((r.value, None if None in ends else ends[1] - ends[0]))
    expected = []
    for key, hours in groups.items():
        priced = [(mw, gain) for mw, gain in hours if gain is not None]
        expected.append((*key, len(hours), len(priced), sum(gain < 0 for _, gain in priced),
                         sum(mw for mw, _ in priced) if priced else None, sum(mw * gain for mw, gain in priced) if priced else None))
    check(market.congestion_rent(spark, root), expected)


def test_power_sent_to_the_cheaper_zone_lowers_the_rent(spark):
    noon = dt.datetime(2024, 5, 1, 12)
    flows = spark.createDataFrame([("A", "B", noon, 100.0), ("A", "B", noon.replace(hour=13), 10.0), ("B", "A", noon, -100.0)],
                                  "bidding_zone_from string, bidding_zone_to string, for_date timestamp, value double")
    prices = spark.createDataFrame([("A", "EUR", noon, 40.0), ("B", "EUR", noon, 50.0), ("B", "EUR", noon, 60.0), ("B", "GBP", noon, 1.0),
                                    ("A", "EUR", noon.replace(hour=13), 5.0), ("B", "EUR", noon.replace(hour=13), 3.0)],
                                   "bidding_zone string, currency string, for_date timestamp, price double")
    row = market.rent_of_schedules(flows, prices).collect()
    assert [tuple(r)[3:] for r in row] == [(2, 2, 1, 110.0, 1480.0)]


@pytest.mark.parametrize("scale", SCALES)
def test_use_of_the_stored_fleet(spark, request, scale):
    root = request.getfixturevalue(scale)
    versions, points, months = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in more.ingest_plant_registry(spark, root).collect():
        versions[r.resource_mrid].append((r.implementation_date, r.bidding_zone, r.psr_type, r.nominal_power or 0.0))
    for r in generation.net_generation_by_fuel(spark, root).collect():
        points[r.bidding_zone_code, r.psr_type, r.bidding_zone, r.fuel, _hour(r.for_date)].append(r.generation_mw)

    def in_service(zone, psr, t):
        latest = [max(v for v in plant if v[0] <= t) for plant in versions.values() if any(v[0] <= t for v in plant)]
        return sum(v[3] for v in latest if v[1:3] == (zone, psr))

    known = {}
    for (zone, psr, name, fuel, t), values in points.items():
        if (mean := _mean(values)) is not None:
            day = (zone, psr, t.date())
            known[day] = known[day] if day in known else in_service(zone, psr, t)
            months[zone, psr, month_of(t), name, fuel].append((mean, known[day]))
    expected = []
    for key, hours in months.items():
        made, able = (sum(column) for column in zip(*hours, strict=True))
        expected.append((*key, len(hours), made, able, made / able if able else None))
    check(fleet.fleet_utilization(spark, root), expected)


def test_a_plant_registered_again_counts_once(spark):
    day = dt.datetime(2024, 4, 15)
    plants = spark.createDataFrame([("p", day.replace(year=2020), "Z", "B14", 100.0), ("p", day.replace(day=16), "Z", "B14", 200.1),
                                    ("q", day.replace(day=17), "Z", "B14", None)],
                                   "resource_mrid string, implementation_date timestamp, bidding_zone string, psr_type string, "
                                   "nominal_power double")
    output = spark.createDataFrame([("Z", "B14", "Zone", "Nuclear", day.replace(day=d), 50.0) for d in (15, 16, 17)]
                                   + [("Y", "B14", "Other", "Nuclear", day, 50.0)],
                                   "bidding_zone_code string, psr_type string, bidding_zone string, fuel string, for_date timestamp, "
                                   "generation_mw double")
    found = {r.bidding_zone_code: (r.hours, r.generation_mwh, r.capacity_mwh, r.utilization)
             for r in fleet.utilization(output, plants).collect()}
    assert found["Z"] == (3, 150.0, pytest.approx(500.2), pytest.approx(150 / 500.2)) and found["Y"] == (1, 50.0, 0.0, None)


def traced(spark, made, sent):
    noon = dt.datetime(2024, 5, 1, 12)
    output = spark.createDataFrame([(*r[:2], noon, r[2]) for r in made],
                                   "bidding_zone string, psr_type string, for_date timestamp, generation_mw double")
    flows = spark.createDataFrame([(*r[:2], noon, r[2]) for r in sent],
                                  "bidding_zone_from string, bidding_zone_to string, for_date timestamp, value double")
    rows = trace_origins(output, flows).collect()
    assert {r.for_date for r in rows} <= {noon}
    return {(r.bidding_zone, r.psr_type): round(r.share, 9) for r in rows}


def test_imports_carry_the_senders_mix(spark):
    found = traced(spark, [("A", "B14", 100.0), ("B", "B04", 50.0), ("B", "B16", -3.0), (None, "B16", 9.0)],
                   [("A", "B", 50.0), ("B", "A", -50.0), ("B", "C", 10.0), ("X", "C", 10.0), ("C", "D", None)])
    assert found == {("A", "B14"): 1, ("A", "B04"): 0, ("A", "unknown"): 0, ("B", "B14"): 0.5, ("B", "B04"): 0.5, ("B", "unknown"): 0,
                     ("C", "B14"): 0.25, ("C", "B04"): 0.25, ("C", "unknown"): 0.5}


def test_power_that_only_circles_has_no_origin(spark):
    circle = [("P", "Q", 5.0), ("Q", "P", 5.0)]
    assert traced(spark, [], circle) == {("P", "unknown"): 1, ("Q", "unknown"): 1}
    assert traced(spark, [("A", "B14", 1.0)], [*circle, ("A", "P", 1.0)])["Q", "B14"] == 1
    assert traced(spark, [], []) == {}


@pytest.mark.parametrize("scale", SCALES)
def test_origin_of_stored_power(spark, request, scale):
    root = request.getfixturevalue(scale)
    points, hours = defaultdict(list), defaultdict(lambda: (defaultdict(dict), []))
    for r in generation.net_generation_by_fuel(spark, root).collect():
        points[_hour(r.for_date), r.bidding_zone, r.psr_type].append(r.generation_mw)
    for (t, zone, psr), values in points.items():
        if zone is not None and (_mean(values) or 0) > 0:
            hours[t][0][zone][psr] = _mean(values)
    for r in exchanges.reconciled_flows(spark, root).collect():
        if None not in (r.bidding_zone_from, r.bidding_zone_to, r.value) and r.value > 0:
            hours[r.for_date][1].append((r.bidding_zone_from, r.bidding_zone_to, r.value))
    found = defaultdict(dict)
    for r in fleet.trace_power_origin(spark, root).collect():
        found[r.for_date][r.bidding_zone, r.psr_type] = (r.supply_mw, r.share)
    assert found.keys() == hours.keys()
    for t, (made, sent) in hours.items():
        fuels = sorted({psr for mix in made.values() for psr in mix})
        zones = sorted(made.keys() | {b for _, b, _ in sent})
        supply = {z: sum(made[z].values() if z in made else []) + sum(mw for _, b, mw in sent if b == z) for z in zones}
        own = {z: np.array([made[z].get(f, 0.0) if z in made else 0.0 for f in fuels]) for z in zones}
        shares = {z: np.zeros(len(fuels)) for z in zones}
        # From nothing upwards, one border further each time, until nothing changes.
        for _ in range(10_000):
            following = {z: own[z] / supply[z] for z in zones}
            for a, b, mw in sent:
                if a in shares:
                    following[b] = following[b] + mw / supply[b] * shares[a]
            moved = max((abs(following[z] - shares[z]).max(initial=0) for z in zones), default=0)
            shares = following
            if moved < 1e-13:
                break
        expected = {(z, f): (supply[z], s) for z in zones for f, s in zip([*fuels, "unknown"], [*shares[z], 1 - shares[z].sum()], strict=True)}
        assert found[t].keys() == expected.keys()
        assert np.allclose([found[t][k] for k in expected], list(expected.values()), rtol=1e-9, atol=1e-9)
