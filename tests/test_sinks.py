"""Stored-table loads: partition replacement, landing-ordered upserts, contracts and CSV export (made-up rows)."""

import datetime as dt
import itertools
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridframe import session
from gridframe.operators import series
from gridframe.sinks import TableSpec, Warehouse, warehouse
from gridframe.sinks.contracts import ColumnRule, enforce_contract
from gridframe.sinks.export import export_csv
from gridframe.sinks.warehouse import merge_latest

T0 = dt.datetime(2024, 3, 5, 10, 0)


def test_replace_partitions_clears_listed_month_without_rows(spark):
    rows = spark.createDataFrame([("2024-01-01", 1.0, "2024-01-01"), ("2024-02-01", 2.0, "2024-02-01")],
                                 "m string, v double, partition_month_value string")
    spec = TableSpec("curves", spark.createDataFrame([], "m string, v double").schema,
                     partitions=(("partition_month", "partition_month_value"),))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.replace_partitions(rows, spec, [{"partition_month": "2024-01-01"}, {"partition_month": "2024-02-01"}])
    again = spark.createDataFrame([("2024-02-01", 3.0, "2024-02-01")], "m string, v double, partition_month_value string")
    out = wh.replace_partitions(again, spec, [{"partition_month": "2024-01-01"}, {"partition_month": "2024-02-01"}])
    assert sorted((r["m"], r["v"]) for r in out.collect()) == [("2024-02-01", 3.0)]


def test_merge_latest_is_order_free(spark):
    schema = "k string, v double, landing struct<t:timestamp,p:string>"
    seed = spark.createDataFrame([("a", 0.0, None), ("a", 0.5, None), ("z", 9.0, None)], schema)
    batches = [spark.createDataFrame([("a", 1.0, (T0, "f1")), ("b", 1.0, (T0, "f1"))], schema),
               spark.createDataFrame([("a", 2.0, (T0.replace(day=6), "f2"))], schema),
               spark.createDataFrame([("b", 3.0, (T0, "f3"))], schema)]
    results = set()
    for perm in itertools.permutations(batches):
        table = seed
        for b in perm + (perm[0],):
            table = merge_latest(table, b, ["k"])
        results.add(tuple(sorted((r["k"], r["v"]) for r in table.collect())))
    assert results == {(("a", 2.0), ("b", 3.0), ("z", 9.0))}


def test_contract_rules(spark):
    df = spark.createDataFrame([("BE", "B01", "generation", T0, 1.0), ("BE", "B01", "generation", T0, -1.0),
                                (None, "B01", "bogus", T0, None)],
                               "bidding_zone string, psr_type string, flow_type string, for_date timestamp, generation_mw double")
    out = enforce_contract(df, ["bidding_zone", "psr_type", "flow_type", "for_date"],
                           [ColumnRule("flow_type", "bad_flow_type", allowed=("generation", "consumption", "unknown")),
                            ColumnRule("generation_mw", "negative_value", minimum=0.0)])
    assert sorted(r["rule"] for r in out.collect()) == ["bad_flow_type", "duplicate_key", "duplicate_key",
                                                        "negative_value", "null_key"]


def test_export_csv_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), "BE", T0, 1.5), (dt.date(2024, 1, 1), "BE", T0, None),
                                (dt.date(2024, 1, 2), "Unknown", T0.replace(day=2), 2.0)],
                               "day date, bidding_zone string, for_date timestamp, generation_mw double")
    back = export_csv(df, tempfile.mkdtemp(prefix="csv-") + "/out", ["day", "bidding_zone"], spread_by=["for_date"])
    assert sorted(map(tuple, back.select(*df.columns).collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert back.filter(F.col("generation_mw").isNull()).count() == 1


def test_exported_texts_come_back_as_they_were(spark):
    # Made-up texts that other CSV settings would split, trim or lose.
    texts = ["two\nlines", "\r\nwindows", "\\N", "\\\\N", "\\", None, "", " blanks ", 'a "quoted" one', 'back\\"slash', "a,b;c", "\r"]
    df = spark.createDataFrame([(i % 2, i, t) for i, t in enumerate(texts)], "part int, i int, t string")
    back = export_csv(df, tempfile.mkdtemp(prefix="csv-") + "/out", ["part"])
    assert [r.t for r in back.orderBy("i").collect()] == texts


def test_query_parameters_are_bound_not_spliced(spark, sf_small):
    from gridframe.plans import generation as gen
    # A made-up hostile zone name: bound as a value it matches nothing.
    hostile = gen.read_generation_with_parameters(spark, sf_small, zone="BE' OR '1'='1")
    assert hostile.count() == 0
    assert gen.read_generation_with_parameters(spark, sf_small).count() > 0


def test_run_warehouse_lies_under_the_shared_checkpoint_folder(spark):
    folder = tempfile.mkdtemp(prefix="shared-")
    spark.conf.set("spark.gridframe.warehouse.dir", folder)
    try:
        wh = Warehouse.for_run(spark)
        assert wh.root.startswith(folder + "/gridframe-")
        assert Warehouse.for_run(spark).root != wh.root
    finally:
        spark.conf.unset("spark.gridframe.warehouse.dir")


# -- appended tables --------------------------------------------------------

MESSAGES = TableSpec("messages", T.StructType().add("k", "string").add("at", "integer").add("v", "double"), key=("k", "at"),
                     partitions=(("k_part", "k"),), append_loads=4)


def test_appended_loads_read_like_an_upsert(spark):
    appended, rewritten = (Warehouse(spark, tempfile.mkdtemp(prefix="wh-")) for _ in range(2))
    plain = TableSpec("messages", MESSAGES.schema, MESSAGES.key, MESSAGES.partitions)
    for n in range(9):
        batch = spark.createDataFrame([(k, at, None if at == n else float(n)) for k in ("a", None, "c") for at in range(n % 3, n + 1)],
                                      MESSAGES.schema)
        before = set(spark.read.parquet(appended.path("messages")).inputFiles()) if n else set()
        loads = len(appended._loads(MESSAGES)) if n else 0
        found = sorted(map(repr, appended.upsert(batch, MESSAGES).collect()))
        assert found == sorted(map(repr, rewritten.upsert(batch, plain).collect()))
        if loads < MESSAGES.append_loads - 1:
            # The load has written its own rows only.
            assert before < set(spark.read.parquet(appended.path("messages")).inputFiles())
        else:
            assert len(appended._loads(MESSAGES)) == 1
    with pytest.raises(ValueError):
        appended.replace(batch, MESSAGES)


def test_appended_loads_keep_the_latest_landing(spark):
    spec = TableSpec("messages", T.StructType.fromDDL("k string, v int, landing struct<t:int>"), key=("k",), append_loads=3)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    for v, landing in [(1, (5,)), (2, (9,)), (3, (7,)), (4, None), (5, (9,))]:
        stored = wh.upsert_latest(spark.createDataFrame([("a", v, landing)], spec.schema), spec)
        assert stored.count() == 1
    assert stored.first().v == 5 and wh.read(spec, keep_partitions=True).columns == spec.columns


def test_stored_files_hold_no_more_rows_than_a_task_can_sort(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "FILE_ROWS", 10)
    spec = TableSpec("t", T.StructType([T.StructField("k", T.LongType())]), key=("k",), partitions=(("p", "k % 2"),))
    wh = Warehouse(spark, str(tmp_path))
    wh.replace(spark.range(0, 70, 1, 1).withColumnRenamed("id", "k"), spec)
    stored = wh.upsert(spark.range(60, 90, 1, 1).withColumnRenamed("id", "k"), spec)
    rows = stored.groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in rows) == 90 and max(r["count"] for r in rows) <= 10


def test_a_sorted_table_is_written_in_small_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(series, "SORTED_ROWS", 10)
    spec = TableSpec("t", T.StructType([T.StructField("k", T.LongType())]), partitions=(("p", "k % 2"),), sort_by=("k",))
    rows = spark.range(0, 200, 1, 1).select((F.col("id") * 77 % 200).alias("k"))
    stored = Warehouse(spark, str(tmp_path)).replace(rows, spec)
    files = stored.groupBy(F.input_file_name()).agg(F.count("*").alias("n"), (F.max("k") - F.min("k")).alias("span")).collect()
    assert sum(f.n for f in files) == 200 and max(f.n for f in files) <= 20
    assert all(f.span == 2 * (f.n - 1) for f in files)


def test_tasks_read_no_more_than_they_can_sort(spark):
    before = {limit: spark.conf.get(limit) for limit in session.TASK_LIMITS}
    try:
        for given, wanted in (("128MB", session.TASK_BYTES), ("4m", 4 << 20), ("134217728b", session.TASK_BYTES), ("1000", 1000)):
            for limit in session.TASK_LIMITS:
                spark.conf.set(limit, given)
            session.configure(spark)
            assert {session.size_in_bytes(spark.conf.get(limit)) for limit in session.TASK_LIMITS} == {wanted}
    finally:
        for limit, value in before.items():
            spark.conf.set(limit, value)
