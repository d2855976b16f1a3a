"""Archives cut into members.  All archives here are made up for the tests."""

import datetime as dt
import io
import zipfile

import pandas as pd
from pyspark.sql import functions as F

from gridframe.plans import feeds
from gridframe.sinks import Warehouse
from gridframe.sources.archives import archive_members
from tests import brute
from tests.oracle import assert_same_rows

T0 = dt.datetime(2024, 3, 5)
SCHEMA = "path string, modification_time timestamp, content binary"


def packed(members, method=zipfile.ZIP_DEFLATED):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", method) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return data.getvalue()


def test_members_come_back_whole_and_in_several_tasks(spark):
    members = {f"day{i}.csv": f"é;{i}\r\n".encode("latin-1") * i * 50 for i in range(40)}
    broken = packed({"a": b"first " * 99, "b": b"second " * 99})
    at = broken.index(b"b", 40)
    broken = broken[:at + 4] + bytes([broken[at + 4] ^ 255]) + broken[at + 5:]
    files = {"deflated": packed(members), "stored": packed(members, zipfile.ZIP_STORED), "bzip2": packed(members, zipfile.ZIP_BZIP2),
             "none": packed({}), "cut": packed(members)[:900], "text": b"no archive", "empty": b"", "null": None, "broken": broken}
    landed = spark.createDataFrame([(p, T0, None if c is None else bytearray(c)) for p, c in files.items()], SCHEMA)
    # Spark would join the few bytes of a test into one task again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = archive_members(landed).withColumn("task", F.spark_partition_id()).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for kind in ("deflated", "stored", "bzip2"):
        own = {r.member_index: r for r in found if r.path == kind}
        assert {r.member: bytes(r.content) for r in own.values()} == members
        assert [own[i].member for i in range(40)] == list(members) and all(r.size == len(members[r.member]) for r in own.values())
        assert len({r.task for r in own.values()}) > 1
    assert {r.path for r in found if r.error} == {"cut", "text", "empty", "null", "broken"}
    # A broken member doesn't take the others with it.
    assert [r.member for r in found if r.path == "broken" and not r.error] == ["a"]
    assert archive_members(landed, with_content=False).where("error is null").count() == 122


def test_landed_archives_are_listed(spark, sf_mid):
    expected, unreadable = [], set()
    for path, _, content in brute.landed(sf_mid, ""):
        if path.endswith(".zip"):
            try:
                expected += [(path, m.filename, m.file_size) for m in zipfile.ZipFile(io.BytesIO(content)).infolist()]
            except zipfile.BadZipFile:
                unreadable.add(path)
    warehouse = Warehouse.for_run(spark)
    found = feeds.expand_archives(spark, sf_mid, warehouse)
    assert_same_rows(found, pd.DataFrame(expected, columns=["path", "member", "size"], dtype=object))
    assert {r.path for r in warehouse.read_side("rejected_archives").collect()} == unreadable
