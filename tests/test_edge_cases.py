"""Edge cases on small hand-made inputs (all values below are made up for the tests)."""

import datetime as dt
import io
import json
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from gridframe.functions import decode_text, local_to_utc, locale_number, to_instant
from gridframe.operators import balances as bal
from gridframe.operators import flows as fl
from gridframe.operators import reconcile as rec
from gridframe.operators import series as ser
from gridframe.sinks import TableSpec, Warehouse
from gridframe.sinks.warehouse import month_of
from gridframe.sources import json_feeds as jf
from gridframe.sources import market_xml as mx

T0 = dt.datetime(2024, 3, 5, 10, 0)
LANDED = "path string, modification_time timestamp, length bigint, content binary"


def files(spark, items):
    """Landed files from (path, landing time, bytes) triples."""
    return spark.createDataFrame([(p, t, len(c), bytearray(c)) for p, t, c in items], LANDED)


def test_q4_each_direction_averaged_then_netted_and_mirrored(spark):
    flows = spark.createDataFrame(
        [("A", "B", T0, 100.0), ("A", "B", T0.replace(minute=15), 200.0), ("B", "A", T0, 40.0)],
        "bidding_zone_from string, bidding_zone_to string, for_date timestamp, value double")
    got = {(r[0], r[1]): r[3] for r in fl.net_hourly_pairs(flows).collect()}
    assert got == {("A", "B"): 110.0, ("B", "A"): -110.0}
    pos = {r[0]: r[2] for r in fl.net_import_position(fl.net_hourly_pairs(flows)).collect()}
    assert pos == {"A": -110.0, "B": 110.0}


def test_q4_lone_direction_and_null_zone(spark):
    flows = spark.createDataFrame(
        [("A", None, T0, 10.0), ("A", None, T0, None), ("C", "C", T0, 5.0)],
        "bidding_zone_from string, bidding_zone_to string, for_date timestamp, value double")
    got = sorted((r[0] or "", r[1] or "", r[3]) for r in fl.net_hourly_pairs(flows).collect())
    assert got == [("", "A", -10.0), ("A", "", 10.0), ("C", "C", 0.0)]


def test_q5_border_flows_sum_quarter_hours_then_average(spark):
    rows = [(T0, "Germany", "PT15M", 10.0), (T0.replace(minute=15), "Germany", "PT15M", 30.0),
            (T0, "Luxembourg", "PT15M", 2.0), (T0, "Narnia", "PT15M", 7.0), (T0, "France", "PT60M", 99.0)]
    df = spark.createDataFrame(rows, "datetime timestamp, controlarea string, resolutioncode string, physicalflowatborder double")
    got = {(r[0], r[1]): r[3] for r in fl.border_flows(df).collect()}
    assert got[("BE", "DE_LU")] == 21.0 and got[("DE_LU", "BE")] == -21.0
    assert got[("BE", None)] == 7.0
    assert ("BE", "FR") not in got


def test_q6_positions_count_overlapping_zones(spark):
    flows = spark.createDataFrame([("FR", "IT", T0, 50.0), ("FR", "IT_NORD", T0, 50.0)],
                                  "bidding_zone_from string, bidding_zone_to string, for_date timestamp, value double")
    assert fl.net_import_position(flows).collect()[0]["value"] == -100.0


def test_q5_null_zones_never_pair_in_reconciliation(spark):
    schema = "bidding_zone_from string, bidding_zone_to string, for_date timestamp, value double"
    primary = spark.createDataFrame([("BE", None, T0, 1.0), ("BE", "FR", T0, None)], schema)
    fallback = spark.createDataFrame([("BE", None, T0, 2.0), ("BE", "FR", T0, 3.0)], schema)
    got = list((r["bidding_zone_to"] or "", r["entsoe"], r["elia"], r["value"], r["data_source"])
               for r in fl.reconcile_flows(primary, fallback).collect())
    assert sorted(map(str, got)) == sorted(map(str, [("", 1.0, None, 1.0, "entsoe"), ("", None, 2.0, 2.0, "elia"),
                                                     ("FR", None, 3.0, 3.0, "elia")]))


def test_q14_import_export_balance(spark):
    pts = spark.createDataFrame([("Germany", "France", T0, 500), ("France", "Germany", T0, 200),
                                 ("Spain", "France", T0, 7), ("Italy", "Spain", T0, 1)],
                                "sender_country_name string, receiver_country_name string, start_date timestamp, value bigint")
    got = {r[0]: (r[2], r[3], r[4]) for r in fl.import_export_balance(pts).collect()}
    assert got == {"Germany": (500.0, 200.0, 300.0), "Spain": (7.0, None, None)}


def test_q7_wind_load_factor(spark):
    rows = [(T0, "Offshore", "PT15M", 10.0, 20.0), (T0, "Offshore", "PT15M", 10.0, 80.0),
            (T0, "Onshore", "PT15M", 5.0, 0.0)]
    df = spark.createDataFrame(rows, "datetime timestamp, offshoreonshore string, resolutioncode string, measured double, monitoredcapacity double")
    r = bal.wind_summary(df).collect()[0]
    assert r["offshore_loadfactor"] == pytest.approx(0.2) and r["onshore_loadfactor"] is None
    stacked = bal.stack_wind(bal.wind_summary(df)).collect()
    assert sorted(x["psr_type"] for x in stacked) == ["B18", "B19"]


def test_q3_pivot_fills_zero_and_keeps_unmapped_columns(spark):
    staged = spark.createDataFrame([(T0, "NG", "B04", 5.0), (T0.replace(hour=11), "NU", "B14", 3.0),
                                    (T0, "XX", None, 8.0), (T0, "NU", "B14", None)],
                                   "for_date timestamp, elia_fuel_code string, psr_type string, generation double")
    out = bal.pivot_fuels(staged)
    assert out.columns == ["for_date", "psr_type", "ng", "nu", "xx", "total_generation"]
    got = {(r["for_date"], r["psr_type"]): (r["ng"], r["nu"], r["xx"], r["total_generation"]) for r in out.collect()}
    assert got[(T0, "B04")] == (5.0, 0.0, 0.0, 5.0)
    assert got[(T0, "B14")] == (0.0, 0.0, 0.0, None)


def test_pivot_rejects_colliding_names():
    with pytest.raises(ValueError):
        bal.fuel_columns(["Gas Turbine", "gas turbine"])


def test_q2_generation_source_rules(spark):
    primary = spark.createDataFrame([("B04", T0, None), ("B05", T0, 7.0), ("B18", T0, None)],
                                    "psr_type string, for_date timestamp, generation_mw double")
    aligned = spark.createDataFrame([("B18", T0, 4.0, None, None, None), ("B18", T0.replace(minute=15), 6.0, None, None, None)],
                                    "psr_type string, for_date timestamp, elia_rt_generation double, elia_da_generation double, elia_rt_wind double, elia_rt_solar double")
    got = {r["psr_type"]: (r["generation_mw"], r["generation_source"])
           for r in rec.reconcile_generation(primary, aligned).collect()}
    assert got == {"B04": (None, "elia_da"), "B05": (None, None), "B18": (5.0, "elia_rt")}


def test_q1_fill_gaps_keeps_operator_only_instants(spark):
    primary = spark.createDataFrame([(T0, 10.0)], "for_date timestamp, load_mw double")
    aligned = spark.createDataFrame([(T0, 1.0, 2.0), (T0.replace(minute=15), None, 3.0)],
                                    "for_date timestamp, grid_load double, total_load double")
    assert rec.reconcile_demand(primary, aligned).count() == 1
    filled = {r["for_date"]: (r["demand"], r["data_source"]) for r in rec.reconcile_demand(primary, aligned, fill_gaps=True).collect()}
    assert filled == {T0: (10.0, "entsoe"), T0.replace(minute=15): (3.0, "elia_total_load")}


def test_q8_paris_clock_changes(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 10, 27, 2, 30),), (dt.datetime(2024, 3, 31, 2, 30),),
                                (dt.datetime(2024, 3, 31, 3, 30),), (dt.datetime(2024, 7, 1, 12, 0),)], "w timestamp")
    got = [r[0] for r in df.select(local_to_utc(F.col("w"), F.lit("Europe/Paris"))).collect()]
    assert got == [dt.datetime(2024, 10, 27, 1, 30), dt.datetime(2024, 3, 31, 1, 30),
                   dt.datetime(2024, 3, 31, 1, 30), dt.datetime(2024, 7, 1, 10, 0)]


def test_q9_market_days_inclusive_last_hour(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 22, 0),), (dt.datetime(2024, 1, 2, 22, 30),),
                                (dt.datetime(2023, 12, 31, 23, 0),), (dt.datetime(2023, 12, 31, 22, 45),)], "t timestamp")
    kept = ser.market_day_filter(df, "t", F.lit("2024-01-01"), F.lit("2024-01-02"), F.lit("Europe/Paris"), last_hour=23)
    assert sorted(r[0] for r in kept.collect()) == [dt.datetime(2023, 12, 31, 23, 0), dt.datetime(2024, 1, 2, 22, 0)]
    autumn = spark.createDataFrame([(dt.datetime(2024, 10, 27, 22, 59),), (dt.datetime(2024, 10, 27, 23, 0),),
                                    (dt.datetime(2024, 10, 25, 22, 0),)], "t timestamp")
    kept = ser.market_day_filter(autumn, "t", F.lit("2024-10-26"), F.lit("2024-10-27"), F.lit("Europe/Brussels"))
    assert kept.count() == 2


def test_q10_upsert_null_wins_insert_if_absent_keeps(spark):
    spec = TableSpec("t", spark.createDataFrame([], "k string, for_date timestamp, v double").schema,
                     key=("k", "for_date"), partitions=(("for_month", month_of("for_date")),))
    stored = spark.createDataFrame([("a", T0, 5.0), ("b", T0, 1.0)], "k string, for_date timestamp, v double")
    batch = spark.createDataFrame([("a", T0, None), ("c", T0, 2.0)], "k string, for_date timestamp, v double")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.replace(stored, spec)
    up = {r["k"]: r["v"] for r in wh.upsert(batch, spec).collect()}
    assert up == {"a": None, "b": 1.0, "c": 2.0}
    again = {r["k"]: r["v"] for r in wh.upsert(batch, spec).collect()}
    assert again == up
    wh2 = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh2.replace(stored, spec)
    ins = sorted((r["k"], r["v"]) for r in wh2.insert_if_absent(batch, spec).collect())
    assert ins == [("a", 5.0), ("b", 1.0), ("c", 2.0)]
    assert wh2.insert_if_absent(batch, spec).count() == 3


def _a75(points, start="2024-01-01T23:00Z", resolution="PT15M", zone_tag="inBiddingZone_Domain.mRID"):
    pts = "".join(f"<Point><position>{p}</position>{'' if q is None else f'<quantity>{q}</quantity>'}</Point>"
                  for p, q in points)
    return (f'<?xml version="1.0" encoding="UTF-8"?><GL_MarketDocument xmlns="urn:test"><type>A75</type>'
            f"<TimeSeries><{zone_tag}>10YBE----------T</{zone_tag}><quantity_Measure_Unit.name>MAW</quantity_Measure_Unit.name>"
            f"<MktPSRType><psrType>B04</psrType></MktPSRType><Period><timeInterval><start>{start}</start>"
            f"<end>2024-01-02T23:00Z</end></timeInterval><resolution>{resolution}</resolution>{pts}</Period>"
            f"</TimeSeries></GL_MarketDocument>").encode()


def test_q12_positions_give_times_and_gaps_stay(spark):
    f = files(spark, [("entsoe/generation_by_fuel/2024-01-01/x/a.xml", T0, _a75([(1, 10), (4, 40)]))])
    got = sorted((r["for_date"], r["generation_mw"]) for r in mx.generation_by_fuel(f).rows.collect())
    assert got == [(dt.datetime(2024, 1, 1, 23, 0), 10.0), (dt.datetime(2024, 1, 1, 23, 45), 40.0)]


def test_q13_missing_quantity_loses_the_file(spark):
    f = files(spark, [("entsoe/generation_by_fuel/2024-01-01/x/a.xml", T0, _a75([(1, 10), (2, None)])),
                      ("entsoe/generation_by_fuel/2024-01-01/x/b.xml", T0, _a75([(1, 10)])[:-30]),
                      ("entsoe/generation_by_fuel/2024-01-01/x/c.xml", T0, b"")])
    parsed = mx.generation_by_fuel(f)
    assert parsed.rows.count() == 0
    assert dict((r[0].split("/")[-1], r[1]) for r in parsed.rejects.collect()) == {
        "a.xml": "bad_point", "b.xml": "malformed_xml", "c.xml": "empty"}


def test_latest_landing_wins_then_greatest_path(spark):
    later = T0.replace(day=9)
    f = files(spark, [("entsoe/generation_by_fuel/2024-01-01/x/a.xml", later, _a75([(1, 1)])),
                      ("entsoe/generation_by_fuel/2024-01-01/x/b.xml", T0, _a75([(1, 2)])),
                      ("entsoe/generation_by_fuel/2024-01-01/x/a_replay.xml", later, _a75([(1, 3)]))])
    assert [r["generation_mw"] for r in mx.generation_by_fuel(f).rows.collect()] == [3.0]


def test_q13_unit_generation_skips_single_points(spark):
    doc = ('<GL_MarketDocument><type>A73</type><TimeSeries><businessType>A01</businessType>'
           '<inBiddingZone_Domain.mRID>Z</inBiddingZone_Domain.mRID><registeredResource.mRID>R</registeredResource.mRID>'
           '<quantity_Measure_Unit.name>MAW</quantity_Measure_Unit.name><MktPSRType><psrType>B04</psrType>'
           '<PowerSystemResources><mRID>P1</mRID><name>Unit 1</name></PowerSystemResources>'
           '<PowerSystemResources><mRID>P2</mRID><name>Unit 2</name></PowerSystemResources></MktPSRType>'
           '<Period><timeInterval><start>2024-01-01T00:00Z</start></timeInterval><resolution>PT60M</resolution>'
           '<Point><position>1</position><quantity>5</quantity></Point><Point><position>2</position></Point>'
           '<Point><position>3</position><quantity>x</quantity></Point></Period></TimeSeries>'
           '<TimeSeries><businessType>A01</businessType><registeredResource.mRID>R2</registeredResource.mRID>'
           '<Period><timeInterval><start>2024-01-01T00:00Z</start></timeInterval><resolution>PT60M</resolution>'
           '<Point><position>1</position><quantity>9</quantity></Point></Period></TimeSeries></GL_MarketDocument>').encode()
    parsed, skipped = mx.generation_by_unit(files(spark, [("entsoe/generation_by_unit/d/z/u.xml", T0, doc)]))
    rows = parsed.rows.collect()
    assert [(r["psr_mrid"], r["psr_name"], r["value"]) for r in rows] == [("P1", "Unit 1", 5.0)]
    assert skipped.count() == 1


def test_q16_hydro_pumping_positive_total_without_pumping(spark):
    doc = json.dumps({"series": [{"name": "Small Hydro", "data": [1.0]}, {"name": "Run-of-River", "data": [None]},
                                 {"name": "Reservoirs", "data": [2.0]}, {"name": None, "data": [-3.0]}]}).encode()
    r = jf.hydro_production(files(spark, [("ren/hydro/2024-10-27/h.json", T0, doc)])).rows.collect()[0]
    assert (r["pumped_storage"], r["total_hydro"], r["for_date"]) == (3.0, 3.0, dt.datetime(2024, 10, 27))


def test_french_flow_files_give_signed_balances(spark):
    def flow(sender, receiver, *values):
        return {"sender_country_name": sender, "receiver_country_name": receiver, "values": [
            {"start_date": f"2024-07-0{d}T09:00:00+02:00", "end_date": f"2024-07-0{d}T10:00:00+02:00",
             "updated_date": "2024-07-05T06:30:00+02:00", "value": v} for d, v in enumerate(values, 1)]}

    doc = {"physical_flows": [flow("Spain", "France", 31, 8), flow("France", "Spain", 74), flow("France", "Italy", 12)]}
    landed = files(spark, [("rte/physical_flows/2024-07-01/flows.json", T0, json.dumps(doc).encode())])
    got = {(r["counterparty"], r["for_date"].day): (r["imports"], r["exports"], r["net_imports"])
           for r in fl.import_export_balance(jf.rte_flow_points(landed).rows).collect()}
    assert got == {("Spain", 1): (31.0, 74.0, -43.0), ("Spain", 2): (8.0, None, None), ("Italy", 1): (None, 12.0, None)}


def test_french_unit_files_end_at_the_last_requested_hour(spark):
    starts = ["2024-07-01T00:00", "2024-07-03T22:45", "2024-07-03T23:00", "2024-07-03T23:15", "2024-07-04T00:00"]
    doc = {"actual_generations_per_unit": [
        {"unit": {"eic_code": "17W-MADE-UP-7", "name": "Made-up dam 7", "production_type": "HYDRO"},
         "values": [{"start_date": f"{s}:00+02:00", "end_date": None, "updated_date": None, "value": n}
                    for n, s in enumerate(starts)]}]}
    landed = files(spark, [("rte/actual_generations_per_unit/2024-07-01_2024-07-03/units.json", T0,
                            json.dumps(doc).encode())])
    assert sorted(r["value"] for r in jf.rte_unit_generation(landed)[0].rows.collect()) == [0, 1, 2]


def test_intraday_forecast_is_the_first_series_of_its_type(spark):
    def series(kind, value):
        return {"type": kind, "values": [{"start_date": "2024-03-05T00:00:00+01:00", "value": value}]}

    doc = {"short_term": [series("REALISED", 1), series("ID", 2), series("ID", 3)]}
    landed = files(spark, [("rte/short_term/d/a.json", T0, json.dumps(doc).encode()),
                           ("rte/short_term/d/b.json", T0.replace(day=9), b'{"short_term": []}')])
    assert [(r["data_type"], r["value"]) for r in jf.rte_intraday_forecast(landed)[0].rows.collect()] == [
        ("intraday_forecast", 2.0)]


def test_insert_if_absent_leaves_stored_files_alone(spark):
    import glob
    schema = "k string, for_date timestamp, v double"
    spec = TableSpec("t", spark.createDataFrame([], schema).schema, key=("k", "for_date"),
                     partitions=(("for_month", month_of("for_date")),))
    folder = tempfile.mkdtemp(prefix="wh-")
    wh = Warehouse(spark, folder)
    wh.replace(spark.createDataFrame([("a", T0, 5.0)], schema), spec)
    before = set(glob.glob(f"{folder}/t/*/*.parquet"))
    assert wh.insert_if_absent(spark.createDataFrame([("a", T0, 6.0), ("b", T0, 1.0)], schema), spec).count() == 2
    assert before < set(glob.glob(f"{folder}/t/*/*.parquet"))


def test_scalar_helpers(spark):
    df = spark.createDataFrame([("1.234,5", bytearray(b"l\x92eau"), "2024-01-01T23:00Z")], "n string, b binary, t string")
    r = df.select(locale_number("n"), decode_text(F.col("b"), "windows-1252"), to_instant("t")).collect()[0]
    assert (r[0], r[1], r[2]) == (1234.5, "l’eau", dt.datetime(2024, 1, 1, 23, 0))


def test_duplicate_report_lists_every_copy(spark):
    df = spark.createDataFrame([(T0, "NU", "PT15M", 1.0), (T0, "NU", "PT15M", 1.0), (T0, "NU", "PT15M", 2.0),
                                (T0, "NG", "PT15M", 3.0)], "datetime timestamp, fuelcode string, resolutioncode string, v double")
    got = sorted((r["fuelcode"], r["v"], r["copies"]) for r in ser.duplicate_report(df, ["datetime", "fuelcode", "resolutioncode"]).collect())
    assert got == [("NU", 1.0, 3), ("NU", 1.0, 3), ("NU", 2.0, 3)]


def test_landing_folder_scan(spark):
    from gridframe.sources.landed import landed_files, scan_documents
    import os
    folder = tempfile.mkdtemp(prefix="land+ing.")
    os.makedirs(os.path.join(folder, "entsoe", "generation_by_fuel", "2024-01-01", "x"))
    with open(os.path.join(folder, "entsoe", "generation_by_fuel", "2024-01-01", "x", "a.xml"), "wb") as fh:
        fh.write(_a75([(1, 10)]))
    files = landed_files(spark, folder)
    assert [r["path"] for r in files.collect()] == ["entsoe/generation_by_fuel/2024-01-01/x/a.xml"]
    scanned = scan_documents(files).collect()[0]
    assert (scanned["feed"], scanned["doc_type"], scanned["status"]) == ("entsoe/generation_by_fuel", "A75", "ok")
    assert mx.generation_by_fuel(files).rows.count() == 1


def test_operator_feeds_and_units(spark):
    wind = [{"datetime": "2024-01-01T00:00:00+01:00", "offshoreonshore": "Offshore", "region": "Federal",
             "gridconnectiontype": "Elia", "resolutioncode": "PT15M", "measured": v} for v in (1.0, 2.0)]
    units = {"total_count": 1, "results": [{"date": "2024-01-01", "technicalunitname": "U1", "unittype": "CCGT",
                                            "technicalpmax": 400.0, "fueltypepublication": "NG"}]}
    f = files(spark, [("elia/wind_generation_hist/2024-01-01/w.json", T0, json.dumps(wind).encode()),
                      ("elia/generation_units/2024-01-01/u.json", T0, json.dumps(units).encode())])
    w = jf.operator_feed(f, "wind_generation_hist").rows.collect()
    assert [(r["datetime"], r["measured"]) for r in w] == [(dt.datetime(2023, 12, 31, 23, 0), 2.0)]
    u = jf.operator_units(f).rows.collect()
    assert [(r["date"], r["technicalunitname"], r["technicalpmax"]) for r in u] == [(dt.date(2024, 1, 1), "U1", 400.0)]
