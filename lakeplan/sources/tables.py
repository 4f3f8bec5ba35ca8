"""Input tables of the catalog and of the transit data, with declared schemas.

Each table is a Parquet dataset ``<root>/<name>.parquet``.  Reading with a
declared schema keeps empty inputs typed and lets streaming readers start
without inferring anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, I, D, B = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType()
TS, DT = TimestampNTZType(), DateType()

TABLE_SCHEMAS: dict[str, StructType] = {
    "model_files": _schema(
        ("area_id", S), ("pbix_source", S), ("kind", S), ("file_name", S), ("text", S), ("size", L), ("mtime_ns", L)
    ),
    "model_listing": _schema(
        ("pbix_path", S), ("area_id", S), ("pbix_name", S), ("pbix_size", L), ("pbix_mtime_ns", L)
    ),
    "extract_state": _schema(
        ("pbix_name", S), ("area_id", S), ("pbix_path", S), ("pbix_size", L), ("pbix_mtime_ns", L), ("extracted_at", TS)
    ),
    "extract_folders": _schema(
        ("area_id", S), ("pbix_source", S), ("location_rank", I), ("has_tables_dir", B),
        ("version_mtime_ns", L), ("folder_mtime_ns", L),
    ),
    "dict_tables": _schema(("area_id", S), ("pbix_source", S), ("workbook_stamp", S), ("tabla", S), ("tipo", S)),
    "dict_columns": _schema(
        ("area_id", S), ("pbix_source", S), ("workbook_stamp", S), ("tabla", S), ("columna", S), ("tipo", S),
        ("tipo_tabla", S),
    ),
    "dict_measures": _schema(
        ("area_id", S), ("pbix_source", S), ("workbook_stamp", S), ("tabla", S), ("medida", S), ("dax", S)
    ),
    "dict_relationships": _schema(
        ("area_id", S), ("pbix_source", S), ("workbook_stamp", S), ("tabla_origen", S), ("columna_origen", S),
        ("tabla_destino", S), ("columna_destino", S), ("tipo_relacion", S),
    ),
    "artifacts": _schema(("area_id", S), ("run_id", S), ("kind", S), ("path", S), ("size", L), ("mtime_ns", L)),
    "usage_records": _schema(
        ("usage_id", L), ("fecha", TS), ("ruta", S), ("estacion", S), ("tipologia", S), ("medio_pago", S),
        ("usos_pagos", L), ("usos_total", L), ("valor_recaudo", D), ("cargado_en", TS), ("lote", S),
    ),
    "route_updates": _schema(
        ("update_id", L), ("ruta", S), ("nombre_ruta", S), ("clase_servicio", S), ("concesionario", S),
        ("estado", S), ("vigencia_desde", DT), ("actualizado_en", TS),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` under ``root``; known tables get their declared column order."""
    df = spark.read.parquet(table_path(root, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def read_whole_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` with every column that its files hold."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read input table ``name`` as a stream of landed Parquet files, with its declared schema.

    A table that is a folder of landed files is streamed as that folder.  A
    table stored as one file is streamed from its parent folder, filtered to
    that file name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").load(root)
    return reader.load(path)
