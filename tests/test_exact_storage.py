"""Payload text is read whole, and stored rows come back as they were.  All payloads here are made up."""

import datetime as dt

from gridframe.sinks.export import export_csv
from gridframe.sources.landed import scan_documents
from gridframe.streaming.incremental import LANDED_SCHEMA, landed_stream

XML = "<GL_MarketDocument><type>A65</type></GL_MarketDocument>"


def landed(spark, **files):
    rows = [(path, dt.datetime(2024, 1, 1), len(content), bytearray(content)) for path, content in files.items()]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def test_marks_and_long_comments_do_not_hide_a_document(spark):
    comment = f"<!-- {'long ' * 10_000}-->"
    files = landed(spark, **{
        "entsoe/load/a": b"\xef\xbb\xbf" + XML.encode(), "entsoe/load/b": (comment + XML).encode(),
        "elia/grid_load/c": b'[{"a": 1, "a": 2}]', "elia/grid_load/d": b'[{"a": 1}, {'})
    assert {r.path[-1]: r.status for r in scan_documents(files).collect()} == {
        "a": "ok", "b": "ok", "c": "ok", "d": "rejected"}


def test_csv_keeps_blanks_and_missing_values(spark, tmp_path):
    rows = spark.createDataFrame([(1, " B01 "), (2, ""), (3, None), (4, 'a "b", c')], "part int, code string")
    back = export_csv(rows, str(tmp_path / "csv"), ["part"])
    assert sorted(map(tuple, back.select("part", "code").collect())) == sorted(map(tuple, rows.collect()))


def test_streams_read_a_file_and_a_folder(spark, tmp_path):
    landed(spark, **{"entsoe/load/a": b"x", "entsoe/load/b": b"y"}).repartition(2).write.parquet(str(tmp_path / "landed_files.parquet"))
    query = landed_stream(spark, str(tmp_path / "landed_files.parque[t]")).writeStream.format("memory").queryName(
        "folder_rows").option("checkpointLocation", str(tmp_path / "log")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_rows").count() == 2
