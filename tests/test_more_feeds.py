"""Jobs for the further publications, on small hand-made payloads (all made up for the tests)."""

import datetime as dt
import json
import tempfile

import pytest

from gridframe.plans import more
from gridframe.sinks import Warehouse
from gridframe.sources import more_feeds as mf
from tests.test_edge_cases import T0, files


def test_plant_registry_units_counts_and_skips(spark):
    unit = ("<GeneratingUnit_PowerSystemResources><mRID codingScheme='A01'>U{n}</mRID><name>Unit {n}</name>"
            "<nominalP unit='MAW'>{p}</nominalP><generatingUnit_PSRType.psrType>B14</generatingUnit_PSRType.psrType>"
            "</GeneratingUnit_PowerSystemResources>")
    base = ("<TimeSeries><mRID>{m}</mRID><businessType>B11</businessType>"
            "<implementation_DateAndOrTime.date>2024-01-01</implementation_DateAndOrTime.date>"
            "<registeredResource.name>Plant</registeredResource.name><registeredResource.mRID>R{m}</registeredResource.mRID>"
            "<registeredResource.location.name>Here</registeredResource.location.name>"
            "<biddingZone_Domain.mRID>Z</biddingZone_Domain.mRID><ControlArea_Domain><mRID>C</mRID></ControlArea_Domain>"
            "<MktPSRType><psrType>B14</psrType>"
            "<production_PowerSystemResources.highVoltageLimit unit='KVT'>380</production_PowerSystemResources.highVoltageLimit>"
            "{units}</MktPSRType></TimeSeries>")
    doc = ("<GL_MarketDocument><type>A95</type>"
           + base.format(m=1, units=unit.format(n=1, p=100) + unit.format(n=2, p=50))
           + base.format(m=2, units="")
           + base.replace("<registeredResource.location.name>Here</registeredResource.location.name>", "").format(m=3, units="")
           + "</GL_MarketDocument>").encode()
    parsed, skipped = mf.plant_registry(files(spark, [("entsoe/production_units/d/p.xml", T0, doc)]))
    got = {r["resource_mrid"]: r for r in parsed.rows.collect()}
    assert got["R1"]["unit_count"] == 2 and got["R1"]["total_unit_power"] == 150.0
    assert got["R1"]["unit_names"] == ["Unit 1", "Unit 2"] and got["R1"]["voltage_unit"] == "KVT"
    assert got["R2"]["unit_count"] is None and got["R2"]["unit_names"] is None
    assert "R3" not in got and skipped.count() == 1


def test_dutch_utilization_decodes_uris(spark):
    member = {"id": 7, "point": "/v1/points/35", "type": "/v1/types/2", "granularity": "/v1/granularities/5",
              "granularitytimezone": "/v1/granularity_time_zones/1", "activity": "/v1/activities/1",
              "classification": "/v1/classifications/99", "capacity": 1.0, "volume": 2.0, "percentage": 0.5,
              "emission": 0.0, "emissionfactor": 0.0, "validfrom": "2024-01-01T00:00:00+00:00",
              "validto": "2024-01-01T01:00:00+00:00", "lastupdate": "2024-01-02T00:00:00+00:00"}
    doc = json.dumps({"hydra:member": [member, {**member, "point": "/v1/points/99"}]}).encode()
    rows = mf.dutch_utilization(files(spark, [("ned/utilizations/d/2/u.json", T0, doc)])).rows.collect()
    assert [(r["point"], r["type"], r["granularity"], r["timezone"], r["classification"]) for r in rows] == [
        ("WINDPARK_HOLLANDSE_KUST_ZUID", "SOLAR", "HOUR", "CET", "99"), ("99", "SOLAR", "HOUR", "CET", "99")]


def test_catalog_balances_and_reserves(spark):
    cat = json.dumps({"indicators": [{"id": 1, "name": "N", "short_name": "n", "description": "<p>Hello <b>x</b></p>"}]})
    bal = 'null({"valoresHorariosGeneracion": [{"ts": "2024-10-27 02:00", "dem": 1.5}, {"ts": "2024-10-27 2A:00", "dem": 2}]});'
    res = json.dumps({"water_reserves": {"values": [{"start_date": "2024-01-01T00:00:00+01:00",
                                                      "end_date": "2024-01-08T00:00:00+01:00",
                                                      "updated_date": "2024-01-09T00:00:00+01:00", "value": 5.0}]}})
    f = files(spark, [("esios/catalog/d/c.json", T0, cat.encode()), ("ree/balances/2024-10-27/peninsula/b.json", T0, bal.encode()),
                      ("rte/water_reserves/d/w.json", T0, res.encode())])
    assert mf.indicator_catalog(f).rows.collect()[0]["description"] == "Hello x"
    b = mf.daily_balances(f).rows.collect()
    assert len(b) == 1 and b[0]["measures"] == {"dem": 1.5} and b[0]["requested_system"] == "peninsula"
    assert mf.water_reserves(f).rows.collect()[0]["start_date"] == dt.datetime(2023, 12, 31, 23, 0)


def test_portuguese_csv_files(spark):
    water = "title\nProduction;1;2;3;6\n[%];10;20;30;60\n"
    caps = "title\nHydro;7000;5000;2024-01-01\n"
    power = "a\nb\nDate and Time;Hydro;Natural Gas - Combined Cycle\n2024-01-01 00:00;5;6\n"
    f = files(spark, [("ren/water_balance/2024-01-01/w.csv", T0, water.encode()),
                      ("ren/capacities/2024-01-01/c.csv", T0, caps.encode()),
                      ("ren/power_balance/2024-01-01/p.csv", T0, power.encode())])
    w = mf.water_balance(f).collect()
    assert len(w) == 4 and {r["hydro_type"]: r["value"] for r in w}["total_hydro"] == 6.0
    assert mf.capacities(f).collect()[0]["capacity"] == 7000.0
    assert mf.power_balance(f).collect()[0]["measures"] == {"hydro": 5.0, "natural_gas_combined_cycle": 6.0}


def test_allocation_records_typed_by_content(spark):
    doc = json.dumps({"data": [{"id": 1, "dateTimeUtc": "2024-01-01T00:00:00Z", "value": 3.5, "code": "007", "nested": {"a": 1}},
                               {"id": 2, "dateTimeUtc": None, "value": 4, "code": "12", "nested": [1, 2]}]})
    recs = mf.allocation_records(files(spark, [("jao/max_bex/d/m.json", T0, doc.encode()),
                                         ("jao/max_bex/d/broken.json", T0, b'{"data": [')]))
    assert [r["path"] for r in recs.rejects.collect()] == ["jao/max_bex/d/broken.json"]
    recs = recs.rows
    cols = mf.record_columns(recs)
    assert dict(cols) == {"code": "string", "dateTimeUtc": "timestamp", "id": "double", "nested": "string", "value": "double"}
    typed = {r["id"]: r for r in mf.type_records(recs, cols).collect()}
    assert typed[1]["datetimeutc"] == dt.datetime(2024, 1, 1) and typed[2]["value"] == 4.0
    assert json.loads(typed[1]["nested"]) == {"a": 1} and typed[1]["code"] == "007"


def _power(value):
    return f"a\nb\nDate and Time;Hydro\n2024-01-01 00:00;{value}\n"


def _reserves(value):
    return json.dumps({"water_reserves": {"values": [{"start_date": "2024-01-01T00:00:00+01:00", "value": value}]}})


REVISED = [
    (more.dutch_utilization_from, "ned/utilizations/d/2/{}.json", "volume",
     lambda v: json.dumps({"hydra:member": [{"id": 1, "point": "/v1/points/0", "type": "/v1/types/2", "volume": v,
                                             "validfrom": "2024-01-01T00:00:00+00:00"}]})),
    (more.indicator_catalog_from, "esios/catalog/d/{}.json", "name",
     lambda v: json.dumps({"indicators": [{"id": 1, "name": str(v)}]})),
    (more.allocation_records_from, "jao/lta/d/{}.json", "value", lambda v: json.dumps({"data": [{"id": 1, "value": v}]})),
    (more.water_balance_from, "ren/water_balance/2024-01-01/{}.csv", "value", lambda v: f"title\nInflow;{v};{v};{v};{v}\n"),
    (more.capacities_from, "ren/capacities/2024-01-01/{}.csv", "capacity", lambda v: f"title\nHydro;{v};1;x\n"),
    (more.power_balance_from, "ren/power_balance/2024-01-01/{}.csv", "hydro", _power),
    (more.water_reserves_from, "rte/water_reserves/d/{}.json", "value", _reserves),
    (more.daily_balances_from, "ree/balances/2024-01-01/nacional/{}.json", "dem",
     lambda v: 'null({"valoresHorariosGeneracion": [{"ts": "2024-01-01 02:00", "dem": %s}]});' % v),
]


@pytest.mark.parametrize("job,path,column,payload", REVISED, ids=[c[0].__name__ for c in REVISED])
def test_later_revision_wins(spark, job, path, column, payload):
    # The newer file has the smaller path, so only its landing time can make it win.
    landed = files(spark, [(path.format("a"), T0.replace(day=9), payload(2).encode()),
                           (path.format("b"), T0, payload(1).encode())])
    rows = job(spark, landed, Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))).collect()
    got = {r["measures"]["dem"] if column == "dem" else r[column] for r in rows}
    assert {float(v) for v in got} == {2.0} and len(rows) == (4 if job is more.water_balance_from else 1)
