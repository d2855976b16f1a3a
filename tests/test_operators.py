"""Series and flow operators on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridframe.operators import flows as fl
from gridframe.operators import series as ser

T0 = dt.datetime(2024, 3, 5, 10, 7)


def test_dedupe_first_last_and_best(spark):
    df = spark.createDataFrame([("k", "a.xml", 2, 5.0), ("k", "a.xml", 1, None), ("k", "b.xml", 0, 3.0)],
                               "key string, path string, ordinal int, v double")
    assert ser.dedupe(df, ["key"], ["path", "ordinal"], "first").collect()[0]["ordinal"] == 1
    assert ser.dedupe(df, ["key"], ["path", "ordinal"], "last").collect()[0]["path"] == "b.xml"
    assert ser.dedupe_best(df, ["key"], "v", ["path", "ordinal"]).collect()[0]["v"] == 3.0
    with pytest.raises(ValueError):
        ser.dedupe(df, ["key"], [])


def test_latest_per_key_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("k", T0, "a", 1.0), ("k", T0, "b", 2.0), ("j", T0, "a", 3.0)],
                               "key string, t timestamp, path string, v double")
    got = {r["key"]: r["v"] for r in ser.latest_per_key(df, ["key"], [F.col("t"), F.col("path")]).collect()}
    assert got == {"k": 2.0, "j": 3.0}


def test_mirror_flows(spark):
    df = spark.createDataFrame([("A", "B", T0, 5.0)], "bidding_zone_from string, bidding_zone_to string, for_date timestamp, value double")
    got = sorted((r[0], r[1], r[3]) for r in fl.mirror_flows(df).select(fl.FROM, fl.TO, fl.T, fl.V).collect())
    assert got == [("A", "B", 5.0), ("B", "A", -5.0)]


def test_splice_and_union(spark):
    old = spark.createDataFrame([(dt.datetime(2024, 5, 21, 23, 45), 1.0), (dt.datetime(2024, 5, 22), 9.0)], "for_date timestamp, v double")
    new = spark.createDataFrame([(dt.datetime(2024, 5, 21, 23, 45), 9.0, "x"), (dt.datetime(2024, 5, 22), 2.0, "y")],
                                "for_date timestamp, v double, extra string")
    got = sorted((r["v"], r["extra"]) for r in ser.splice_feeds(old, new, "2024-05-22").collect())
    assert got == [(1.0, None), (2.0, "y")]


def test_publication_window_and_normalize(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 30, 23, 59),), (dt.datetime(2024, 7, 1),), (None,)], "`Last Updated` timestamp")
    norm = ser.normalize_columns(df)
    assert norm.columns == ["last_updated"]
    assert ser.publication_window(norm, "last_updated", "2024-06-01", "2024-06-30").count() == 1
    with pytest.raises(ValueError):
        ser.normalize_columns(spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int"))


def test_resample_grains_and_local_calendar(spark):
    df = spark.createDataFrame([("z", T0, 1.0), ("z", T0.replace(minute=14), 3.0), ("z", T0.replace(minute=16), None),
                                ("z", dt.datetime(2024, 3, 30, 23, 30), 5.0)], "k string, t timestamp, v double")
    out = ser.resample(df, ["k"], "t", "v", ["five_minutes", "fifteen_minutes", "day"])
    got = {(r["grain"], r["period_start"]): (r["avg_value"], r["sum_value"], r["points"]) for r in out.collect()}
    assert got[("five_minutes", T0.replace(minute=5))] == (1.0, 1.0, 1)
    assert got[("fifteen_minutes", T0.replace(minute=0))] == (2.0, 4.0, 2)
    assert got[("fifteen_minutes", T0.replace(minute=15))] == (None, None, 0)
    local = ser.resample(df, ["k"], "t", "v", ["day"], tz="Europe/Madrid")
    days = {r["period_start"] for r in local.collect()}
    assert dt.datetime(2024, 3, 30, 23, 0) in days


def test_ordering_deals_out_more_ranges_as_a_table_grows(spark, monkeypatch):
    monkeypatch.setattr(ser, "SORTED_ROWS", 10)
    rows = [(None if i % 13 == 0 else i * 7 % 50, i) for i in range(300)]
    out = ser.order_series(spark.createDataFrame(rows, "k int, i int"), ["k", "i"])
    assert [tuple(r) for r in out.collect()] == sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    parts = out.groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) > 20 and max(r["count"] for r in parts) <= 20
