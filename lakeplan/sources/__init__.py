"""Readers and writers: input tables, versioned datasets and model folders."""

from lakeplan.sources.tables import TABLE_SCHEMAS, read_table, stream_table
from lakeplan.sources.datasets import read_version, write_csv, write_version

__all__ = ["TABLE_SCHEMAS", "read_table", "stream_table", "read_version", "write_csv", "write_version"]
