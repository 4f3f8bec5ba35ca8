"""Versioned datasets: every stage writes a new version, never the one it reads.

A version is a folder ``<root>/<dataset>/run_id=<run_id>``.  Writing the
same run id again replaces that run only; other runs stay untouched.  Spark
commits a version with its ``_SUCCESS`` marker, so a reader never sees a
half-written one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    """A run id that is also a version stamp: ``yyyyMMdd_HHmmss`` in UTC."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


def version_path(root: str, dataset: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{dataset}/run_id={run_id}"


def write_version(
    df: DataFrame,
    root: str,
    dataset: str,
    run_id: str,
    partition_by: Iterable[str] = (),
) -> str:
    """Write ``df`` as version ``run_id`` of ``dataset`` and return its path."""
    path = version_path(root, dataset, run_id)
    writer = df.write.mode("overwrite")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return path


def write_versions(datasets: Mapping[str, DataFrame], root: str, run_id: str) -> dict[str, str]:
    """Write several datasets of one stage under one run id.

    They are not split into folders, so that an empty one still has a file that
    holds its schema.
    """
    return {name: write_version(df, root, name, run_id) for name, df in datasets.items()}


def publish(datasets: Mapping[str, DataFrame], root: str, run_id: str | None = None) -> DataFrame:
    """Write the datasets of one stage as a new version and read the first one back."""
    run_id = run_id or new_run_id()
    write_versions(datasets, root, run_id)
    first, df = next(iter(datasets.items()))
    return read_version(df.sparkSession, root, first, run_id)


def read_version(spark: SparkSession, root: str, dataset: str, run_id: str, schema=None) -> DataFrame:
    """Read one version back; an explicit schema keeps an empty version typed."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(root, dataset, run_id))


def write_csv(df: DataFrame, path: str) -> str:
    """UTF-8 CSV with a header row, quoting with doubled quotes."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .csv(path)
    )
    return path


def written_files(spark: SparkSession, root: str) -> DataFrame:
    """Every data file below ``root`` with its path from there, its bytes and the time it was written, without reading any."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "part-*").load(root)
    # Spark may write the root in another form, with or without a scheme, so it is found by its last folder.
    last = root.rstrip("/").rsplit("/", 1)[-1]
    path = F.substring_index("path", f"/{last}/", -1)
    return files.select(path.alias("archivo"), F.col("length").alias("tamano_bytes"), F.col("modificationTime").alias("modificado"))
