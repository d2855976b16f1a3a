"""A folder of Parquet tables that jobs load into idempotently.

Each table is described by a :class:`TableSpec`: its schema, key and the
partition columns derived from the key.  Because partitions derive from the
key, a revised row always lands in the partition holding its old version,
so an upsert only rewrites the partitions a batch touches.

Loads are staged: the merged partitions are first written to a staging
folder inside the warehouse and then swapped in with a dynamic partition
overwrite.  Staging cuts the lineage, so a lost executor recomputes from
files rather than from the whole parse, and no job reads and overwrites
the same path at once.  Writers are single-writer per table and not atomic
across partitions.

A table whose batches touch nearly every partition can be *appended*
instead: each load only adds its own rows, under its own number, and a
read takes the latest row of every key.  After a number of loads the table
is compacted, so reads never merge more than that many.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_CONF = "spark.gridframe.warehouse.dir"
# Folder level that separates the loads of an appended table.
LOAD_COLUMN = "load_number"
# A file is read by one task, so it holds no more rows than a task can sort in memory.
FILE_ROWS = 1_000_000


@dataclass(frozen=True)
class TableSpec:
    """A stored table: name, schema, key and partition columns.

    ``partitions`` pairs each partition column with a SQL expression over
    the key columns, for instance ``("for_month", "date_format(for_date, 'yyyy-MM')")``.
    With ``append_loads``, upserts add rows and reads merge them; the table is
    compacted after so many loads.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    partitions: tuple[tuple[str, str], ...] = ()
    sort_by: tuple[str, ...] = ()
    append_loads: int = 0

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def partition_columns(self) -> list[str]:
        return [name for name, _ in self.partitions]

    def stored_schema(self) -> T.StructType:
        fields = list(self.schema.fields) + [T.StructField(n, T.StringType()) for n in self.partition_columns]
        return T.StructType(fields)

    def with_partitions(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields],
                         *[F.expr(expr).cast("string").alias(name) for name, expr in self.partitions])


def merge_upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Stored rows whose key the batch lacks, plus every batch row.

    The batch replaces every non-key column of a stored key, even with NULL.
    Keys compare NULL-safely.  Anti and semi joins only test for a match,
    so the key lists need no ``distinct`` (and no extra shuffle).
    """
    keys = batch.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)])
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(key)]
    kept = target.join(keys, cond, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def merge_insert_if_absent(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Batch rows whose key no stored row has; stored rows never change."""
    keys = target.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)])
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(key)]
    return batch.join(keys, cond, "left_anti")


def merge_latest(target: DataFrame, batch: DataFrame, key: Sequence[str], order: str = "landing") -> DataFrame:
    """Upsert that keeps, per key, the row with the greatest ``order`` (stored rows without one lose).

    Stored keys the batch lacks stay as they are, repeats included.  For a
    contested key the latest landing wins whichever arrives first, so
    loading batches in any order, or loading one twice, gives the same
    table.
    """
    from gridframe.operators.series import latest_per_key

    keys = batch.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)])
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(key)]
    kept = target.join(keys, cond, "left_anti")
    contested = target.join(keys, cond, "left_semi").unionByName(batch.select(*target.columns))
    rank = F.struct(F.col(order).isNotNull().cast("int"), F.col(order))
    best = latest_per_key(contested, list(key), [rank])
    return kept.unionByName(best.select(*target.columns))


class Warehouse:
    """Stored tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, name: str = "gridframe") -> "Warehouse":
        """A fresh warehouse folder for one run.

        It lies under ``spark.gridframe.warehouse.dir`` when set, else under
        the cluster's shared ``spark.checkpoint.dir``.  A local session with
        neither gets a new temporary folder; a cluster session must name one.
        """
        base = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            master = spark.sparkContext.master
            if not master.startswith("local"):
                raise RuntimeError(f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a shared folder")
            import tempfile
            base = tempfile.mkdtemp(prefix="gridframe-")
        return cls(spark, f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}")

    # -- paths -----------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _staging(self, name: str) -> str:
        return f"{self.root}/_staging/{name}-{uuid.uuid4().hex}"

    def _fs_delete(self, path: str) -> None:
        # Only ever called on staging folders this object created.
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(conf).delete(p, True)

    def _fs_exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return bool(p.getFileSystem(conf).exists(p))

    def exists(self, spec: TableSpec) -> bool:
        return self._fs_exists(self.path(spec.name))

    # -- reads -----------------------------------------------------------
    def read(self, spec: TableSpec, keep_partitions: bool = False) -> DataFrame:
        """The stored table; an absent table reads as empty."""
        path = self.path(spec.name)
        if not self._fs_exists(path):
            return self.spark.createDataFrame([], spec.schema)
        if spec.append_loads:
            return self._read_loads(spec, keep_partitions)
        df = self.spark.read.schema(spec.stored_schema()).parquet(path)
        return df if keep_partitions else df.select(*spec.columns)

    def _read_loads(self, spec: TableSpec, keep_partitions: bool) -> DataFrame:
        """The row that counts of every key: that with the latest landing, where rows tell it, then of the last load."""
        from gridframe.operators.series import latest_per_key

        schema = spec.stored_schema().add(LOAD_COLUMN, T.LongType())
        rows = self.spark.read.schema(schema).parquet(self.path(spec.name))
        order = [F.col(LOAD_COLUMN)]
        if "landing" in spec.columns:
            order = [F.struct(F.col("landing").isNotNull().cast("int"), F.col("landing")), *order]
        # Partition columns follow from the key, so grouping by them too keeps filters on them cheap.
        best = latest_per_key(rows, [*spec.key, *spec.partition_columns], order)
        return best.select(*spec.columns, *(spec.partition_columns if keep_partitions else []))

    def _loads(self, spec: TableSpec) -> list[int]:
        """Numbers of the stored loads, at most ``append_loads`` of them."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(spec.name))
        names = [status.getPath().getName() for status in
                 path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)]
        return [int(name.split("=")[1]) for name in names if name.startswith(f"{LOAD_COLUMN}=")]

    def _append_load(self, batch: DataFrame, spec: TableSpec) -> DataFrame:
        loads = self._loads(spec) if self.exists(spec) else []
        number = max(loads, default=0) + 1
        # A failed load leaves no success marker; its number is written again.
        self._write(batch, spec, f"{self.path(spec.name)}/{LOAD_COLUMN}={number}", "overwrite")
        if len(loads) + 1 >= spec.append_loads:
            self.compact(spec)
        return self.read(spec)

    def compact(self, spec: TableSpec) -> None:
        """Merge the loads of an appended table into one, partition by partition."""
        merged = self._staging(spec.name)
        self.read(spec, keep_partitions=True).write.option("maxRecordsPerFile", FILE_ROWS).parquet(merged)
        number = max(self._loads(spec)) + 1
        staged = self.spark.read.schema(spec.stored_schema()).parquet(merged).withColumn(LOAD_COLUMN, F.lit(number))
        (staged.write.mode("overwrite").option("maxRecordsPerFile", FILE_ROWS).option("partitionOverwriteMode", "static")
         .partitionBy(LOAD_COLUMN, *spec.partition_columns).parquet(self.path(spec.name)))
        self._fs_delete(merged)

    def read_side(self, name: str) -> DataFrame | None:
        path = self.path(name)
        if not self._fs_exists(path):
            return None
        return self.spark.read.parquet(path)

    # -- writes ----------------------------------------------------------
    def _write(self, df: DataFrame, spec: TableSpec, path: str, mode: str) -> None:
        writer_df = spec.with_partitions(df)
        if spec.sort_by:
            from gridframe.operators.series import sort_in_ranges

            # Stored files can hold far more rows than a task can sort, so they are not sorted as they are read.
            writer_df = sort_in_ranges(writer_df, [F.col(c) for c in (*spec.partition_columns, *spec.sort_by)])
        writer = writer_df.write.mode(mode).option("maxRecordsPerFile", FILE_ROWS)
        if mode == "overwrite":
            # A full write replaces every partition, whatever the session's overwrite mode.
            writer = writer.option("partitionOverwriteMode", "static")
        if spec.partitions:
            writer = writer.partitionBy(*spec.partition_columns)
        writer.parquet(path)

    def replace(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Replace the whole table (full refresh) and return it as stored.

        The rows are written straight to the table.  When ``df`` itself reads
        the table, they are staged first, since Spark cannot overwrite a path
        it is reading.
        """
        if spec.append_loads:
            raise ValueError(f"table {spec.name} is appended to; upsert its rows")
        target = self.path(spec.name)
        reads_target = self._fs_exists(target) and any(f.startswith(self._qualified(target)) for f in df.inputFiles())
        if not reads_target:
            self._write(df, spec, target, "overwrite")
            return self.read(spec)
        staging = self._staging(spec.name)
        self._write(df, spec, staging, "overwrite")
        staged = self.spark.read.schema(spec.stored_schema()).parquet(staging)
        writer = staged.write.mode("overwrite").option("maxRecordsPerFile", FILE_ROWS).option("partitionOverwriteMode", "static")
        if spec.partitions:
            writer = writer.partitionBy(*spec.partition_columns)
        writer.parquet(target)
        self._fs_delete(staging)
        return self.read(spec)

    def _qualified(self, path: str) -> str:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return str(p.getFileSystem(conf).makeQualified(p).toString())

    def write_side(self, df: DataFrame, name: str) -> None:
        """Write a small report table (rejected files, collisions) next to the stored tables."""
        df.write.mode("overwrite").parquet(self.path(name))

    def append(self, df: DataFrame, spec: TableSpec) -> None:
        self._write(df, spec, self.path(spec.name), "append")

    def _touched(self, staged: DataFrame, spec: TableSpec) -> list[dict]:
        # One row per partition the batch touches: bounded by the number of
        # partitions (months, feeds), not by the rows.
        return [r.asDict() for r in staged.select(*spec.partition_columns).distinct().collect()]

    def _existing_in(self, spec: TableSpec, touched: list[dict]) -> DataFrame:
        stored = self.read(spec, keep_partitions=True)
        cond = None
        for part in touched:
            c = None
            for k, v in part.items():
                t = F.col(k).isNull() if v is None else (F.col(k) == v)
                c = t if c is None else (c & t)
            cond = c if cond is None else (cond | c)
        return stored.filter(cond) if cond is not None else stored.limit(0)

    def _swap_in(self, merged: DataFrame, spec: TableSpec) -> None:
        staging = self._staging(spec.name)
        (merged.write.mode("overwrite").option("maxRecordsPerFile", FILE_ROWS)
         .partitionBy(*spec.partition_columns).parquet(staging))
        staged = self.spark.read.schema(spec.stored_schema()).parquet(staging)
        (staged.write.mode("overwrite").option("maxRecordsPerFile", FILE_ROWS).option("partitionOverwriteMode", "dynamic")
         .partitionBy(*spec.partition_columns).parquet(self.path(spec.name)))
        self._fs_delete(staging)

    def upsert(self, batch: DataFrame, spec: TableSpec) -> DataFrame:
        """Upsert a batch holding one row per key; only touched partitions are rewritten, or the batch is appended."""
        if spec.append_loads:
            return self._append_load(batch, spec)
        return self._merge(batch, spec, merge_upsert)

    def upsert_latest(self, batch: DataFrame, spec: TableSpec, order: str = "landing") -> DataFrame:
        """Upsert where the latest landing wins per key, whatever order batches arrive in."""
        if spec.append_loads:
            if order != "landing":
                raise ValueError("appended tables are merged by their landing column")
            return self._append_load(batch, spec)
        return self._merge(batch, spec, lambda existing, staged, key: merge_latest(existing, staged, key, order))

    def append_side(self, df: DataFrame, name: str) -> None:
        """Append rows to a report table (one per micro-batch, for instance)."""
        df.write.mode("append").parquet(self.path(name))

    def insert_if_absent(self, batch: DataFrame, spec: TableSpec) -> DataFrame:
        """Append batch rows for keys the table lacks; stored rows and their files never change."""
        if not spec.key:
            raise ValueError(f"table {spec.name} has no key")
        if not self.exists(spec):
            return self.replace(batch, spec)
        # The new rows are staged, since they come from the table they are appended to.
        staging = self._staging(spec.name + "_batch")
        spec.with_partitions(batch).write.option("maxRecordsPerFile", FILE_ROWS).parquet(staging)
        staged = self.spark.read.schema(spec.stored_schema()).parquet(staging)
        touched = self._touched(staged, spec) if spec.partitions else []
        existing = self._existing_in(spec, touched) if spec.partitions else self.read(spec)
        new = self._staging(spec.name + "_new")
        merge_insert_if_absent(existing, staged, list(spec.key)).select(*spec.columns).write.option("maxRecordsPerFile", FILE_ROWS).parquet(new)
        self.append(self.spark.read.schema(spec.schema).parquet(new), spec)
        self._fs_delete(staging)
        self._fs_delete(new)
        return self.read(spec)

    def _merge(self, batch: DataFrame, spec: TableSpec, how) -> DataFrame:
        if not spec.key:
            raise ValueError(f"table {spec.name} has no key")
        if not spec.partitions:
            existing = self.read(spec)
            merged = how(existing, spec.with_partitions(batch).select(*spec.columns), list(spec.key))
            return self.replace(merged, spec)
        if not self.exists(spec):
            self.replace(batch, spec)
            return self.read(spec)
        # Stage the batch once so the parse runs once and the lineage is cut.
        staging = self._staging(spec.name + "_batch")
        spec.with_partitions(batch).write.mode("overwrite").option("maxRecordsPerFile", FILE_ROWS).parquet(staging)
        staged = self.spark.read.schema(spec.stored_schema()).parquet(staging)
        touched = self._touched(staged, spec)
        if touched:
            existing = self._existing_in(spec, touched)
            merged = how(existing, staged, list(spec.key))
            self._swap_in(merged.select(*spec.columns, *spec.partition_columns), spec)
        self._fs_delete(staging)
        return self.read(spec)

    def replace_partitions(self, df: DataFrame, spec: TableSpec, partitions: Sequence[dict]) -> DataFrame:
        """Replace whole partitions, clearing each listed one even when ``df`` has no rows for it.

        Partitions with rows are swapped in by a dynamic overwrite.  A listed
        partition without rows is cleared by a static ``INSERT OVERWRITE ...
        PARTITION`` of an empty selection, which Spark applies to that
        partition alone.
        """
        staging = self._staging(spec.name)
        self._write(df, spec, staging, "overwrite")
        staged = self.spark.read.schema(spec.stored_schema()).parquet(staging)
        present = {tuple(sorted(p.items())) for p in self._touched(staged, spec)}
        if present:
            (staged.write.mode("overwrite").option("maxRecordsPerFile", FILE_ROWS).option("partitionOverwriteMode", "dynamic")
             .partitionBy(*spec.partition_columns).parquet(self.path(spec.name)))
        empty = [p for p in partitions if tuple(sorted(p.items())) not in present]
        if empty:
            self._clear_partitions(spec, empty)
        self._fs_delete(staging)
        return self.read(spec)

    def _clear_partitions(self, spec: TableSpec, partitions: Sequence[dict]) -> None:
        for part in partitions:
            for k, v in part.items():
                if k not in spec.partition_columns or not re.fullmatch(r"[0-9A-Za-z_\-]+", str(v)):
                    raise ValueError(f"bad partition {k}={v!r} for table {spec.name}")
        if not self.exists(spec):
            return
        view = f"_gridframe_{uuid.uuid4().hex}"
        data_cols = [f for f in spec.schema.fields]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
        parts = ", ".join(f"`{c}` string" for c in spec.partition_columns)
        self.spark.sql(f"CREATE TABLE {view} ({ddl}, {parts}) USING parquet "
                       f"PARTITIONED BY ({', '.join(spec.partition_columns)}) LOCATION '{self.path(spec.name)}'")
        try:
            self.spark.sql(f"ALTER TABLE {view} RECOVER PARTITIONS")
            empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
            for part in partitions:
                pspec = ", ".join(f"{k} = '{v}'" for k, v in part.items())
                self.spark.sql(f"INSERT OVERWRITE TABLE {view} PARTITION ({pspec}) SELECT {empty} WHERE false")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {view}")


def month_of(col: str) -> str:
    """Partition expression: the UTC month of a timestamp column."""
    return f"date_format({col}, 'yyyy-MM')"


def bucket_of(col: str, buckets: int = 64) -> str:
    """Partition expression: a hash bucket of an id column."""
    return f"pmod(xxhash64({col}), {buckets})"

