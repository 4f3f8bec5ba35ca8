"""Atomic snapshots and append-only tables on plain Parquet folders.

A snapshot table is a folder of versions ``v=<n>``.  Publishing writes a
whole new version in one Spark job; readers take the greatest version that
was written completely, also if it holds no rows.  Spark moves task output into place only at job commit, so a
failed or half-finished publish leaves no readable version behind and
readers keep seeing the previous one: the overwrite is atomic for them.

An append-only table is a folder of batches ``batch=<id>``.  Appending a
batch writes only its own folder, so the batch being appended never
overwrites the table being read, and replaying a batch id replaces exactly
that batch.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeplan.sources.versions import committed_folders, committed_versions


def publish_snapshot(df: DataFrame, table_root: str, version: int | None = None) -> int:
    """Write ``df`` as a new version of the snapshot table and return its number."""
    version = version if version is not None else time.time_ns() // 1000
    df.write.mode("overwrite").parquet(f"{table_root.rstrip('/')}/v={version}")
    return version


def read_snapshot(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest published version of a snapshot table."""
    versions = committed_versions(spark, table_root)
    if not versions:
        raise FileNotFoundError(f"no published version under {table_root}")
    return spark.read.parquet(f"{table_root.rstrip('/')}/v={versions[-1]}")


def append_batch(df: DataFrame, table_root: str, batch_id: str) -> str:
    """Write ``df`` as batch ``batch_id`` of an append-only table."""
    path = f"{table_root.rstrip('/')}/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def appended_batches(spark: SparkSession, table_root: str) -> list[str]:
    """Ids of the complete batches of an append-only table."""
    return committed_folders(spark, table_root, "batch")


def read_appended(spark: SparkSession, table_root: str, schema=None) -> DataFrame:
    """All batches of an append-only table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", table_root).parquet(f"{table_root.rstrip('/')}/batch=*").drop("batch")
