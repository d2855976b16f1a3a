"""Stored tables: idempotent loads (upsert, insert-if-absent, partition replace), contracts and exports."""

from gridframe.sinks.warehouse import TableSpec, Warehouse, merge_upsert, merge_insert_if_absent

__all__ = ["TableSpec", "Warehouse", "merge_upsert", "merge_insert_if_absent"]
