"""The folder of test tables, and builders for small model corpora written inside tests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakeplan.sources.tables import TABLE_SCHEMAS


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def files_df(spark: SparkSession, files, area: str = "A", model: str = "m") -> DataFrame:
    """A ``model_files`` frame from (kind, file_name, text) triples of one model."""
    rows = [(area, model, kind, name, text, len(text.encode("utf-8")), 0) for kind, name, text in files]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["model_files"])


def rows(df: DataFrame, *cols) -> list[tuple]:
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())
