"""Landed-file jobs against plain-Python readings of the same files."""

import pytest

from gridframe.catalog import read_table
from gridframe.sources import json_feeds as jf
from gridframe.sources import market_xml as mx
from tests import brute
from tests.oracle import assert_same_rows

import pandas as pd


def _frame(rows, columns):
    return pd.DataFrame(rows, columns=columns)


CASES = [
    ("generation", lambda f: mx.generation_by_fuel(f).rows, brute.generation_batch, mx.GENERATION_COLUMNS),
    ("load", lambda f: mx.zone_load(f).rows, brute.zone_load_batch, mx.LOAD_COLUMNS),
    ("prices", lambda f: mx.day_ahead_prices(f).rows, brute.price_batch, mx.PRICE_COLUMNS),
    ("exchanges", lambda f: mx.cross_border_exchanges(f).rows, brute.exchange_batch, mx.EXCHANGE_COLUMNS),
    ("units", lambda f: mx.generation_by_unit(f)[0].rows, brute.unit_batch, mx.UNIT_COLUMNS),
    ("grid_load", lambda f: jf.grid_load(f).rows, brute.grid_load_batch, jf.GRID_LOAD_COLUMNS),
]


@pytest.mark.parametrize("name,job,python_reading,columns", CASES, ids=[c[0] for c in CASES])
def test_landed_job_matches_python_reading(spark, sf_mid, name, job, python_reading, columns):
    files = read_table(spark, sf_mid, "landed_files")
    got = job(files).select(*columns)
    assert_same_rows(got, _frame(python_reading(sf_mid), columns))


JSON_CASES = [
    ("rte_by_type", lambda f: jf.rte_generation_by_type(f)[0].rows,
     lambda r: brute.rte_series_batch(r, "rte/actual_generations_per_production_type/",
                                      "actual_generations_per_production_type", ["production_type"], drop_total=True),
     ["production_type", "start_date", "end_date", "updated_date", "value"]),
    ("rte_mix", lambda f: jf.rte_generation_mix(f)[0].rows,
     lambda r: brute.rte_series_batch(r, "rte/generation_mix_15min_time_scale/", "generation_mix_15min_time_scale",
                                      ["production_type", "production_subtype"]),
     ["production_type", "production_subtype", "start_date", "end_date", "updated_date", "value"]),
    ("rte_consolidated", lambda f: jf.rte_consolidated_consumption(f)[0].rows,
     lambda r: brute.rte_series_batch(r, "rte/consolidated_power_consumption/", "consolidated_power_consumption",
                                      [], first_only=True, trim=True),
     ["start_date", "end_date", "updated_date", "value"]),
    ("rte_units", lambda f: jf.rte_unit_generation(f)[0].rows, brute.rte_unit_batch, jf.RTE_UNIT_COLUMNS),
    ("outages", lambda f: jf.outages(f).rows, brute.outage_batch, jf.OUTAGE_COLUMNS),
    ("indicators", lambda f: jf.indicator_values(f)[0].rows, brute.indicator_batch, jf.INDICATOR_COLUMNS),
    ("hydro", lambda f: jf.hydro_production(f).rows, brute.hydro_batch, jf.HYDRO_COLUMNS),
]


@pytest.mark.parametrize("name,job,python_reading,columns", JSON_CASES, ids=[c[0] for c in JSON_CASES])
def test_json_job_matches_python_reading(spark, sf_mid, name, job, python_reading, columns):
    files = read_table(spark, sf_mid, "landed_files")
    assert_same_rows(job(files).select(*columns), _frame(python_reading(sf_mid), columns))


def test_french_flow_balance_matches_python_reading(spark, sf_mid):
    from gridframe.plans import feeds
    cols = ["counterparty", "for_date", "imports", "exports", "net_imports"]
    got = feeds.ingest_rte_physical_flows(spark, sf_mid).select(*cols)
    assert_same_rows(got, _frame(brute.french_flow_batch(sf_mid), cols))


@pytest.mark.parametrize("scale", ["sf_small", "sf_mid", "sf_odd"])
def test_scan_matches_python_classification(spark, request, scale):
    from gridframe.plans import ingest
    root = request.getfixturevalue(scale)
    cols = ["path", "feed", "doc_type", "status", "length"]
    assert_same_rows(ingest.scan_landed_documents(spark, root).select(*cols), _frame(brute.classify(root), cols))


@pytest.mark.parametrize("name,job,python_reading,columns", CASES + JSON_CASES, ids=[c[0] for c in CASES + JSON_CASES])
def test_landed_jobs_on_odd_tables(spark, sf_odd, name, job, python_reading, columns):
    files = read_table(spark, sf_odd, "landed_files")
    assert_same_rows(job(files).select(*columns), _frame(python_reading(sf_odd), columns))


def _upserted(stored: pd.DataFrame, batch: list[tuple], columns: list[str], key: list[str]) -> pd.DataFrame:
    fresh = _frame(batch, columns)
    keys = set(map(tuple, fresh[key].astype(str).values.tolist()))
    kept = stored[[tuple(map(str, k)) not in keys for k in stored[key].values.tolist()]]
    return pd.concat([kept[columns], fresh], ignore_index=True)


def test_generation_upsert_matches_python(spark, sf_mid):
    from gridframe.plans import ingest
    stored = _stored(sf_mid, "generation_by_fuel", mx.GENERATION_COLUMNS)
    want = _upserted(stored, brute.generation_batch(sf_mid), mx.GENERATION_COLUMNS, mx.GENERATION_KEY)
    assert_same_rows(ingest.ingest_generation_by_fuel(spark, sf_mid).select(*mx.GENERATION_COLUMNS), want)


def _stored(root: str, table: str, columns: list[str]) -> pd.DataFrame:
    import duckdb
    cols = ", ".join(f"{c} AT TIME ZONE 'UTC' AS {c}" if c == "for_date" else c for c in columns)
    return duckdb.connect().execute(f"SELECT {cols} FROM read_parquet('{root}/{table}.parquet')").df()


def test_exchange_upsert_matches_python(spark, sf_mid):
    from gridframe.plans import ingest
    want = _upserted(_stored(sf_mid, "border_exchanges", mx.EXCHANGE_COLUMNS), brute.exchange_batch(sf_mid),
                     mx.EXCHANGE_COLUMNS, mx.EXCHANGE_KEY)
    assert_same_rows(ingest.ingest_cross_border_exchanges(spark, sf_mid).select(*mx.EXCHANGE_COLUMNS), want)


def test_insert_if_absent_matches_python(spark, sf_mid):
    from gridframe.plans import ingest
    stored = _stored(sf_mid, "generation_by_fuel", mx.GENERATION_COLUMNS)
    keys = set(map(tuple, stored[mx.GENERATION_KEY].astype(str).values.tolist()))
    fresh = _frame(brute.generation_batch(sf_mid), mx.GENERATION_COLUMNS)
    new = fresh[[tuple(map(str, k)) not in keys for k in fresh[mx.GENERATION_KEY].values.tolist()]]
    want = pd.concat([stored, new], ignore_index=True)
    assert_same_rows(ingest.insert_if_absent_generation(spark, sf_mid).select(*mx.GENERATION_COLUMNS), want)


def test_named_prices_and_demand_match_python(spark, sf_mid):
    from gridframe.plans import ingest
    areas = dict(_stored(sf_mid, "areas", ["code", "name"]).values.tolist())
    prices = [(z, areas[z], res, cur, unit, t, p) for t, z, res, p, cur, unit in brute.price_batch(sf_mid) if z in areas]
    pcols = ["bidding_zone_code", "bidding_zone", "resolution", "currency", "unit", "for_date", "price"]
    assert_same_rows(ingest.prices_by_zone(spark, sf_mid).select(*pcols), _frame(prices, pcols))
    hourly = [r for r in prices if r[2] == "60min"]
    assert_same_rows(ingest.hourly_prices(spark, sf_mid).select(*pcols), _frame(hourly, pcols))
    load = [(r[1], areas[r[1]], r[0], r[2]) for r in brute.zone_load_batch(sf_mid) if r[1] in areas]
    dcols = ["bidding_zone_code", "bidding_zone", "for_date", "load_mw"]
    assert_same_rows(ingest.demand_by_zone(spark, sf_mid).select(*dcols), _frame(load, dcols))


def test_reconciled_demand_matches_python(spark, sf_mid):
    from gridframe.plans import demand
    grid = pd.DataFrame([(t, v) for t, res, v in brute.grid_load_batch(sf_mid) if res == "PT15M"],
                        columns=["for_date", "grid_load"])
    load = _stored(sf_mid, "be_load", ["datetime", "resolutioncode", "totalload"])
    load = load[load["resolutioncode"] == "PT15M"]
    total = pd.DataFrame({"for_date": pd.to_datetime(load["datetime"]).dt.tz_convert("UTC").dt.tz_localize(None),
                          "total_load": load["totalload"]})
    aligned = grid.merge(total, on="for_date", how="outer")
    assert_same_rows(demand.align_demand(spark, sf_mid).select("for_date", "grid_load", "total_load"), aligned)
    areas = dict(_stored(sf_mid, "areas", ["code", "name"]).values.tolist())
    be = pd.DataFrame([(r[0], r[2]) for r in brute.zone_load_batch(sf_mid) if areas.get(r[1]) == "BE"],
                      columns=["for_date", "entsoe"])
    for how, job in (("left", demand.reconcile_demand), ("outer", demand.reconcile_demand_fill_gaps)):
        merged = be.merge(aligned.rename(columns={"grid_load": "elia_grid_load", "total_load": "elia_total_load"}),
                          on="for_date", how=how)
        merged["demand"] = merged["entsoe"].where(merged["entsoe"].notna(), merged["elia_total_load"])
        merged["data_source"] = ["entsoe" if pd.notna(v) else "elia_total_load" for v in merged["entsoe"]]
        cols = ["for_date", "entsoe", "elia_grid_load", "elia_total_load", "demand", "data_source"]
        assert_same_rows(job(spark, sf_mid).select(*cols), merged[cols])
