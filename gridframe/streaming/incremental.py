"""Incremental ingest: parse each micro-batch of newly landed files and upsert it.

The stream source is a file source, whose checkpoint log records every
file it has handed out, so a restarted query never reprocesses a file.
Each micro-batch runs the same parse and deduplication as the batch job
and upserts with :func:`gridframe.sinks.warehouse.merge_latest`: a stored
row is replaced only by a row that landed later (then from a greater
path).  The final table therefore equals the batch load whatever the
micro-batch boundaries, a replayed file changes nothing, and a late
revision still wins.  There is no watermark: revisions may land weeks
after the data they revise, and a watermark would drop them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridframe.sinks import TableSpec, Warehouse
from gridframe.sources.landed import LANDED_COLUMNS, Parsed, parsed_once, relative_path

LANDED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


# The columns a binaryFile scan produces.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def landed_stream(spark: SparkSession, folder: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream of landed files from ``folder``.

    ``fmt="parquet"`` reads tables of landed files ``(path,
    modification_time, length, content)``; ``fmt="binaryFile"`` reads the
    payload files themselves.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if fmt == "binaryFile":
        stream = (reader.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                  .option("recursiveFileLookup", "true").load(folder))
        rel = relative_path(F.col("path"), folder)
        return stream.select(rel.alias("path"), F.col("modificationTime").alias("modification_time"),
                             "length", "content")
    return reader.schema(LANDED_SCHEMA).parquet(folder).select(*LANDED_COLUMNS)


def streamed_spec(spec: TableSpec, landing_type: T.DataType) -> TableSpec:
    """The stored table's spec plus the ``landing`` order of each row."""
    fields = list(spec.schema.fields) + [T.StructField("landing", landing_type)]
    return TableSpec(spec.name, T.StructType(fields), spec.key, spec.partitions, spec.sort_by,
                     spec.append_loads)


def landing_type_of(spark: SparkSession, parse: Callable[[DataFrame], Parsed]) -> T.DataType:
    """The type of the ``landing`` column a parse produces (analysis only, no job runs)."""
    empty = spark.createDataFrame([], LANDED_SCHEMA)
    return parse(empty).rows.schema["landing"].dataType


def seed(warehouse: Warehouse, spec: TableSpec, initial: DataFrame, landing_type: T.DataType) -> None:
    """Start the stored table from existing rows, which any landed row later replaces."""
    warehouse.replace(initial.withColumn("landing", F.lit(None).cast(landing_type)), spec)


def incremental_ingest(stream: DataFrame, parse: Callable[[DataFrame], Parsed], spec: TableSpec,
                       warehouse: Warehouse, checkpoint: str, rejects: str | None = None,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a query that parses each micro-batch and upserts it by latest landing.

    ``parse`` must return rows with a ``landing`` column.  Rejected files of
    each micro-batch form one ``batch_id`` partition of the ``rejects``
    report, which a retried batch writes again.  ``available_now`` processes what has landed and stops; otherwise
    the query runs every ``processing_time``.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        with parsed_once(parse(batch)) as parsed:
            warehouse.upsert_latest(parsed.rows, spec)
            if rejects:
                warehouse.write_side(parsed.rejects, f"{rejects}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
