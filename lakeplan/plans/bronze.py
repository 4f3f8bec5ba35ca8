"""Jobs that create and fill Bronze tables as the specification says."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeplan.operators import bronze, design
from lakeplan.plans.design import Dictionaries
from lakeplan.session import stage, work_dir


def create_bronze_tables(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Create every specified Bronze table, empty, in Spark's catalog; the fields with their agreed types.

    Without ``database`` the tables go to a new one.
    """
    fields = stage(bronze.agreed_fields(design.bronze_columns(Dictionaries(spark, root).columnas())), "bronze_fields")
    bronze.create_tables(spark, fields, database or f"bronze_{uuid.uuid4().hex}")
    return fields


def land_text_batches(spark: SparkSession, files: str, spec: DataFrame, by: str = "lote", out_root: str | None = None) -> DataFrame:
    """Land CSV files with a header in typed Bronze columns; values that do not fit are kept as text in ``rescatado``.

    ``spec`` has a row for each field (``bronze_campo``, ``tipo_dato_canon``).  An
    empty field is null and ``""`` an empty text; quotes are doubled.  All files must
    have the same header, or the job fails before it writes.  The typed table
    (``bronze``) and the number of rescued values by ``by`` and field
    (``rescatados``) are written under ``out_root`` (default: a fresh folder in the
    shared work area).
    """
    # A field without quotes reads as this text, which stands for null; a quoted empty one stays ''.
    absent = "\u0000null\u0000"
    options = {"header": True, "escape": '"', "multiLine": True, "nullValue": absent, "emptyValue": "", "enforceSchema": False, "mode": "FAILFAST"}
    reader = spark.read.options(**options)
    raw = reader.schema(reader.csv(files).schema).csv(files)
    fields = [tuple(r) for r in spec.select("bronze_campo", "tipo_dato_canon").collect()]
    out_root = (out_root or work_dir(spark, "text_batches")).rstrip("/")
    bronze.land_typed(raw, fields).write.mode("overwrite").parquet(f"{out_root}/bronze")
    landed = spark.read.parquet(f"{out_root}/bronze")
    bronze.rescue_report(landed, by).write.mode("overwrite").parquet(f"{out_root}/rescatados")
    return landed
