"""End-to-end jobs over a folder of stored tables.

Each job is a function ``job(spark, root)`` that reads the tables it needs
from ``root`` (one ``<table>.parquet`` per table), composes operators into
one lazy plan and returns the result DataFrame.  Jobs that load data write
into a fresh :class:`gridframe.sinks.Warehouse` and return the stored table.
"""
