"""Applying the design to real tables: catalog rows from schemas, Bronze landing, partitioning."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark type -> the source label a BI model would declare for it.
SOURCE_LABELS = {
    T.LongType: "int64",
    T.IntegerType: "int32",
    T.ShortType: "int16",
    T.ByteType: "int8",
    T.DoubleType: "double",
    T.FloatType: "double",
    T.DecimalType: "decimal",
    T.StringType: "string",
    T.BooleanType: "boolean",
    T.TimestampType: "dateTime",
    T.TimestampNTZType: "dateTime",
    T.DateType: "date",
    T.BinaryType: "binary",
    T.DayTimeIntervalType: "duration",
}

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.StringType()),
        T.StructField("pbix_source", T.StringType()),
        T.StructField("tabla", T.StringType()),
        T.StructField("columna", T.StringType()),
        T.StructField("tipo", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)


def source_label(dt: T.DataType) -> str:
    for cls, label in SOURCE_LABELS.items():
        if isinstance(dt, cls):
            return label
    return dt.simpleString().split("(")[0].split("<")[0]


def catalog_from_schemas(spark: SparkSession, tables: dict[str, DataFrame], area_id: str, pbix_source: str) -> DataFrame:
    """One catalog row per column of each table, from its schema alone.

    Only metadata travels to the driver; the rows are the same whatever the
    tables hold, so the existing design jobs can run on real tables.
    """
    rows = [
        (area_id, pbix_source, name, f.name, source_label(f.dataType), i + 1)
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def canonical_name(name: str) -> str:
    """The identifier rule applied to a column name (schema metadata, not data)."""
    return re.sub(r"^_+|_+$", "", re.sub(r"[^a-z0-9]+", "_", name.lower()))


def _as_text(df: DataFrame, name: str):
    dt = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def land_bronze(df: DataFrame, source: str, table: str) -> DataFrame:
    """Bronze rows: canonical column names, original values as text, a trace key.

    Nothing is dropped.  Raises before anything is written when two columns
    would land under the same canonical name.
    """
    names = df.columns
    canon = [canonical_name(n) for n in names]
    seen: dict[str, str] = {}
    for raw, c in zip(names, canon):
        if c in seen:
            raise ValueError(f"columns {seen[c]!r} and {raw!r} both land as {c!r}")
        seen[c] = raw
    raw_map = F.create_map(*[x for n in names for x in (F.lit(n), _as_text(df, n))])
    return df.select(
        *[F.col(f"`{n}`").alias(c) for n, c in zip(names, canon)],
        raw_map.alias("raw"),
        F.lit(f"{source}::{table}").alias("trazabilidad"),
    )


def with_month_partition(df: DataFrame, time_col: str, out: str = "particion") -> DataFrame:
    """Add the first day of the calendar month of ``time_col`` as a date."""
    return df.withColumn(out, F.trunc(F.col(time_col), "month"))


#: How much time a partition of each granularity of the design holds.
GRANULARITIES = {"mensual": "month", "trimestral": "quarter"}


def partition_day(time_col: str | None, granularity: str | None) -> Column:
    """The first day of the month or quarter of a column, which may be text; null where it holds no date."""
    if time_col is None or granularity is None:
        return F.lit(None).cast("date")
    return F.trunc(F.col(f"`{time_col}`").try_cast("date"), GRANULARITIES[granularity])


def write_partitioned(df: DataFrame, path: str, partition_col: str, keep_others: bool = False) -> str:
    """Write ``df`` partitioned by ``partition_col``.

    Spark splits large partitions and joins small ones by their measured size.
    With ``keep_others`` only partitions that ``df`` has rows of are replaced, and
    the files of all others stay untouched.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .partitionBy(partition_col)
        .parquet(path)
    )
    return path
