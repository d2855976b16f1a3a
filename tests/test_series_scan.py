"""Market documents read series by series give the same rows as whole files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridframe.catalog import read_table
from gridframe.sources import market_xml as mx
from gridframe.sources.landed import landed_files, landed_series, under

JOBS = {"load": mx.zone_load, "generation_by_fuel": mx.generation_by_fuel, "prices": mx.day_ahead_prices,
        "physical_flow": mx.cross_border_exchanges}


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def same(folder, spark, job):
    whole, parts = job(landed_files(spark, folder)), job(landed_series(spark, folder))
    for a, b in ((whole.rows, parts.rows), (whole.rejects, parts.rejects)):
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.select(*a.columns).collect()))
    return parts


def test_landed_documents_read_in_parts(spark, sf_small, tmp_path, small_splits):
    for feed, job in JOBS.items():
        folder = tmp_path / feed
        rows = under(read_table(spark, sf_small, "landed_files"), f"entsoe/{feed}/").select("path", "modification_time", "content").collect()
        for row in rows:
            target = folder / row.path
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(row.content)
            os.utime(target, (row.modification_time.timestamp(),) * 2)
        same(str(folder), spark, job)


def document(series, end="</GL_MarketDocument>"):
    """A made-up load document with several series of three hours each."""
    return ('﻿<?xml version="1.0"?><GL_MarketDocument><mRID>x</mRID><type>A65</type>' + "\n".join(series) + end).encode()


def series(n, quantity="1"):
    points = "".join(f"<Point><position>{i}</position><quantity>{quantity}</quantity></Point>" for i in (1, 2, 3))
    start = (dt.datetime(2024, 1, 1) + dt.timedelta(hours=n % 700)).strftime("%Y-%m-%dT%H:%MZ")
    return (f"<TimeSeries><mRID>{n}</mRID><outBiddingZone_Domain.mRID>zone{n % 3}</outBiddingZone_Domain.mRID><Period><timeInterval>"
            f"<start>{start}</start><end>x</end></timeInterval><resolution>PT60M</resolution>{points}</Period></TimeSeries>")


def test_a_large_document_is_shared_by_tasks(spark, tmp_path, small_splits):
    files = {"large": document([series(n, str(n)) for n in range(2000)]), "cut": document([series(n) for n in range(90)], ""),
             "broken": document([series(1), series(2).replace("</Period>", "")]), "bad": document([series(1), series(2, "many")]),
             "none": document([]), "other": document([series(1)]).replace(b"A65", b"A75"), "text": b"no document",
             "no_data": b"<Acknowledgement_MarketDocument><type>x</type></Acknowledgement_MarketDocument>"}
    folder = tmp_path / "landing"
    (folder / "entsoe" / "load").mkdir(parents=True)
    for name, content in files.items():
        (folder / "entsoe" / "load" / f"{name}.xml").write_bytes(content)
    parts = same(str(folder), spark, mx.zone_load)
    assert {r.path.split("/")[-1][:-4] for r in parts.rejects.collect()} == set(files) - {"large", "none"}
    tasks = landed_series(spark, str(folder)).where(F.col("path").endswith("large.xml")).select(F.spark_partition_id()).distinct().count()
    assert tasks > 10
