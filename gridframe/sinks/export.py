"""Staging tables as CSV for other tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps in exported files carry their offset so they read back as the same instant.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Text keeps its outer blanks and line breaks, quotes are doubled, and a missing value differs from an empty one.
CSV_OPTIONS = {"header": True, "timestampFormat": CSV_TIMESTAMP_FORMAT, "nullValue": "\\N", "emptyValue": "", "escape": '"',
               "multiLine": True, "lineSep": "\n", "quoteAll": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str, partition_by: Sequence[str], spread_by: Sequence[str] = ()) -> DataFrame:
    """Write CSV with a header, one folder per partition value; return the files read back.

    Rows are range-partitioned on the partition columns and then
    ``spread_by`` (for instance the timestamp), so each folder is written by
    few tasks and a folder holding a large share of the rows is still split
    across several tasks.  The returned DataFrame reads the written files
    with the original schema.

    A missing value is written as ``\\N``.  A text that begins with a backslash
    gets another one in front, so that none reads as missing.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in partition_by]
    marked = df.withColumns({name: F.when(F.col(name).startswith("\\"), F.concat(F.lit("\\"), name)).otherwise(F.col(name))
                             for name in texts})
    (marked.repartitionByRange(*partition_by, *spread_by).write.mode("overwrite")
     .options(**CSV_OPTIONS)
     .partitionBy(*partition_by).csv(path))
    back = df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS).csv(path)
    return back.withColumns({name: F.when(F.col(name).startswith("\\"), F.substring(name, 2, 2**31 - 1)).otherwise(F.col(name))
                             for name in texts})
