"""Load forecasts learn from earlier months only.  The loads of the small tests are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridframe.operators.load_model import forecast_load
from gridframe.plans import forecasts, ingest
from gridframe.sinks import Warehouse

SCHEMA = "bidding_zone_code string, for_date timestamp, load_mw double"


def forecast(load):
    return {(r.bidding_zone_code, r.for_date): r.forecast_mw for r in forecast_load(load).collect()}


def test_later_load_changes_no_earlier_forecast(spark, sf_mid):
    load = ingest.demand_by_zone(spark, sf_mid).select("bidding_zone_code", "for_date", "load_mw").cache()
    june = F.col("for_date") >= "2024-06-01"
    # From June on, every other row goes and the rest doubles.
    changed = load.where(~june | (F.hour("for_date") % 2 == 0)).withColumn("load_mw", F.when(june, F.col("load_mw") * 2).otherwise(F.col("load_mw")))
    before, after = forecast(load), forecast(changed)
    july = dt.datetime(2024, 7, 1)
    assert {k for k in before if k[1] < july} > {k for k in after if k[1] < july}
    assert all(before[k] is None if v is None else before[k] == pytest.approx(v) for k, v in after.items() if k[1] < july)
    assert any(v is not None and before[k] != pytest.approx(v, rel=1e-3) for k, v in after.items() if k[1] >= july)


@pytest.mark.parametrize("scale", ["sf_mid", "sf_odd"])
def test_forecasts_of_landed_load(spark, request, scale):
    root, warehouse = request.getfixturevalue(scale), Warehouse.for_run(spark)
    rows = forecasts.forecast_zone_load(spark, root, warehouse).collect()
    load = [tuple(r) for r in ingest.demand_by_zone(spark, root).select("bidding_zone_code", "for_date", "load_mw").collect()]
    assert sorted(r[:3] for r in rows) == sorted(load)
    first = {}
    for zone, t, _ in load:
        first[zone] = min(first.get(zone, (9999, 12)), (t.year, t.month))
    errors = []
    for r in rows:
        assert (r.forecast_mw is None) == (first[r.bidding_zone_code] == (r.for_date.year, r.for_date.month))
        past = [mw for zone, t, mw in load if zone == r.bidding_zone_code and t.hour == r.for_date.hour
                and (t.year, t.month) < (r.for_date.year, r.for_date.month)]
        if past:
            errors.append((abs(r.forecast_mw - r.load_mw), abs(sum(past) / len(past) - r.load_mw)))
    learned, plain = (sum(column) for column in zip(*errors, strict=True))
    assert learned < plain
    report = warehouse.read_side("load_forecast_errors").collect()
    assert sum(r.points for r in report) == len(errors)
    assert sum(r.points * r.mae for r in report) == pytest.approx(learned)
    assert sum(r.points * r.baseline_mae for r in report) == pytest.approx(plain)


def test_steady_load_is_forecast_exactly(spark):
    rows = [(zone, dt.datetime(2024, month, day, hour), size * (1 + (hour > 7))) for zone, size in (("A", 100.0), ("B", 7.0), ("Z", 0.0))
            for month in (1, 2, 5) for day in (1, 2, 3, 4) for hour in (0, 12)]
    found = forecast(spark.createDataFrame(rows, SCHEMA))
    assert all(found[zone, t] is None if t.month == 1 else found[zone, t] == pytest.approx(mw) for zone, t, mw in rows)
    assert forecast(spark.createDataFrame([], SCHEMA)) == {}
