"""Results of reports and summaries against plain Python."""

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest

from gridframe.plans import belgium, codes, demand, exchanges, feeds, generation, ingest, market, programmes
from gridframe.sinks import Warehouse
from tests import brute
from tests.oracle import assert_same_rows

SCALES = ["sf_mid", "sf_odd"]


def check(df, rows):
    assert_same_rows(df, pd.DataFrame(rows, columns=df.columns, dtype=object))


def test_code_lists_are_stored_when_their_keys_are_good(spark, sf_mid, tmp_path):
    warehouse = Warehouse.for_run(spark)
    sizes = {name: len(brute.stored(sf_mid, name, key)) for name, key in codes.CODE_LISTS}
    check(codes.load_code_lists(spark, sf_mid, warehouse), [(name, n, n, True) for name, n in sizes.items()])
    assert {name: warehouse.read_side(name).count() for name in sizes} == sizes
    # Made-up lists: one repeats a key, one lacks it in a row.
    spark.createDataFrame([("A01", "x"), ("A01", "y")], "Code string, meaning string").write.parquet(str(tmp_path / "statuses.parquet"))
    spark.createDataFrame([("A44", "x"), (None, "y")], "code string, meaning string").write.parquet(str(tmp_path / "types.parquet"))
    lists = [("statuses", "code"), ("types", "code")]
    check(codes.load_code_lists(spark, str(tmp_path), warehouse, lists=lists), [("statuses", 2, 1, False), ("types", 2, 1, False)])
    assert warehouse.read_side("statuses") is None
    with pytest.raises(ValueError):
        codes.load_code_lists(spark, str(tmp_path), warehouse, strict=True, lists=lists)


def test_indicator_grains_follow_the_madrid_clock(spark, sf_mid):
    groups = defaultdict(list)
    for row in brute.indicator_batch(sf_mid):
        wall = row[5]
        steps = {"five_minutes": 5, "ten_minutes": 10, "fifteen_minutes": 15}
        starts = {name: wall.replace(minute=wall.minute // n * n) for name, n in steps.items()}
        starts["hour"] = wall.replace(minute=0)
        starts["day"] = starts["hour"].replace(hour=0)
        starts["month"] = starts["day"].replace(day=1)
        starts["year"] = starts["month"].replace(month=1)
        for grain, start in starts.items():
            groups[row[0], row[2], grain, start].append(row[6])
    expected = []
    for key, values in groups.items():
        known = [v for v in values if v is not None]
        expected.append((*key, brute._mean(known), sum(known) if known else None, len(known)))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in feeds.resample_indicator_values(spark, sf_mid).collect()}
    assert found == {row[:4]: pytest.approx(row[4:]) for row in expected}


def test_outages_of_a_publication_window(spark, sf_mid):
    rows = [r for r in brute.outage_batch(sf_mid) if r[13] is not None]
    days = sorted(r[13].date() for r in rows)
    first, last = days[len(days) // 4], days[len(days) // 2]
    expected = [r for r in rows if first <= r[13].date() <= last]
    assert expected
    check(feeds.outages_updated_in_window(spark, sf_mid, str(first), str(last)), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_spliced_load_takes_each_feed_on_its_side(spark, request, scale):
    root = request.getfixturevalue(scale)
    cut = dt.datetime.fromisoformat(belgium.FEED_CUTOVER)
    rows = [(*r, "old") for r in brute.stored(root, "be_load", "datetime", "resolutioncode", "totalload") if r[0] < cut]
    landed = []
    for path, landing, content in brute.landed(root, "elia/total_load/", "landed_publications"):
        try:
            records = brute.json.loads(content)
        except ValueError:
            continue
        for i, r in enumerate(records if isinstance(records, list) else []):
            landed.append((landing, path, i, (brute._instant(r["datetime"]), r["resolutioncode"], r["totalload"], "new")))
    rows += [r for r in brute.latest(landed, lambda r: r[0]) if r[0] >= cut]
    check(belgium.splice_feeds(spark, root).select("for_date", "resolution", "total_load", "feed"), rows)


def test_programme_totals_come_from_the_latest_file_of_a_day(spark, sf_mid):
    latest = {}
    for path, landing, content in brute.landed(sf_mid, "omie/pdbc_stota/", "landed_publications"):
        day = dt.datetime.strptime(path.split("pdbc_stota_")[-1][:8], "%Y%m%d").date()
        latest[day] = max(latest.get(day, (landing, path, content)), (landing, path, content))
    expected = []
    for day, (_, _, content) in latest.items():
        lines = [line for line in content.decode("latin-1").split("\r\n")[3:] if line][:-1]
        for fields in (line.split(";") for line in lines):
            values = [float(v) if v.strip() else None for v in (fields[3:] + [""] * 25)[:25]]
            expected.append((day, *fields[:3], *values))
    check(programmes.ingest_programme_totals(spark, sf_mid), expected)


def test_power_balance_leaves_what_is_unexplained(spark, sf_mid):
    hours = defaultdict(lambda: [[], defaultdict(list), None])
    for r in demand.reconcile_demand_fill_gaps(spark, sf_mid).collect():
        hours[r.for_date.replace(minute=0)][0].append(r.demand)
    for r in demand.reconcile_generation_fill_gaps(spark, sf_mid).collect():
        hours[r.for_date.replace(minute=0)][1][r.psr_type].append(r.generation_mw)
    for r in exchanges.net_import_position(spark, sf_mid).where("bidding_zone_from = 'BE'").collect():
        hours[r.for_date][2] = r.value
    expected = {}
    for hour, (load, by_type, imports) in hours.items():
        means = [brute._mean([v for v in values if v is not None]) for values in by_type.values()]
        made = sum(m for m in means if m is not None) if any(m is not None for m in means) else None
        used = brute._mean([v for v in load if v is not None])
        rest = None if None in (made, used, imports) else made + imports - used
        expected[hour] = (used, made, imports, rest)
    found = {r[0]: tuple(r)[1:] for r in market.belgian_power_balance(spark, sf_mid).collect()}
    assert found == {hour: pytest.approx(values, abs=1e-6) for hour, values in expected.items()}


def test_capture_prices_weigh_hours_by_generation(spark, sf_mid):
    prices, base = {}, defaultdict(list)
    for r in ingest.hourly_prices(spark, sf_mid).collect():
        prices.setdefault((r.bidding_zone_code, r.for_date), []).append((r.currency, r.price))
        base[r.bidding_zone_code, r.currency, r.for_date.replace(day=1, hour=0)].append(r.price)
    hours = defaultdict(list)
    for r in generation.net_generation_by_fuel(spark, sf_mid).collect():
        hours[r.bidding_zone_code, r.psr_type, r.for_date.replace(minute=0)].append(r.generation_mw)
    earned = defaultdict(list)
    for (zone, psr_type, hour), values in hours.items():
        mean = brute._mean([v for v in values if v is not None])
        for currency, price in prices.get((zone, hour), []):
            if mean is not None and mean > 0 and price is not None:
                earned[zone, currency, psr_type, hour.replace(day=1, hour=0)].append((mean, price))
    expected = {}
    for key, pairs in earned.items():
        total, known = sum(mw for mw, _ in pairs), [p for p in base[key[0], key[1], key[3]] if p is not None]
        expected[key] = (len(pairs), total, sum(mw * p for mw, p in pairs) / total, brute._mean(known))
    found = {(r.bidding_zone_code, r.currency, r.psr_type, r.month): (r.hours, r.generation_mwh, r.capture_price, r.base_price)
             for r in market.capture_prices(spark, sf_mid).collect()}
    assert expected and found == {key: pytest.approx(values) for key, values in expected.items()}

