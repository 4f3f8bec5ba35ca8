"""Loading real data tables the way their own lakehouse design advises."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeplan.operators import design, dictionary, history, materialize
from lakeplan.session import work_dir
from lakeplan.sources.datasets import written_files
from lakeplan.sources.tables import read_whole_table


@dataclass(frozen=True)
class TableLoad:
    """What the design can't know about a table.

    ``kind`` is its class (HECHO, DIMENSION or OTRO), ``key`` identifies a row,
    ``order`` tells earlier rows from later ones, and a change of a ``tracked``
    column makes a new version (all columns but key and order, if none are given).
    """

    name: str
    kind: str
    key: str
    order: Sequence[str] = ()
    tracked: Sequence[str] = ()


TRANSIT_LOADS = (
    TableLoad("usage_records", "HECHO", "usage_id", ("cargado_en",)),
    TableLoad("orders", "HECHO", "o_orderkey", ("o_orderdate",)),
    TableLoad(
        "route_updates", "DIMENSION", "ruta", ("actualizado_en", "update_id"), ("nombre_ruta", "clase_servicio", "concesionario", "estado")
    ),
    TableLoad("customer", "DIMENSION", "c_custkey"),
)


def design_of_tables(spark: SparkSession, tables: dict[str, DataFrame], kinds: dict[str, str]) -> DataFrame:
    """Partitioning and history advice for real tables, each an entity of its own, from their schemas alone."""
    rows = materialize.catalog_from_schemas(spark, tables, "DATOS", "lakehouse").withColumn("pbix_source", F.col("tabla"))
    attributes = design.build_attributes(dictionary.normalize_columns(rows.drop("position")))
    sheet = spark.createDataFrame([("DATOS", name, name, kinds[name]) for name in tables], "area_id string, pbix_source string, tabla string, tipo string")
    # Tables whose names differ only in how they are written would pool their attributes.
    own = {"entidad": F.col("tabla")}
    entities = design.build_entities(dictionary.normalize_tables(sheet)).withColumns(own)
    profile = design.attribute_profile(attributes.withColumns(own))
    parts = design.recommend_partitioning(entities, profile).withColumnRenamed("justificacion", "justificacion_particion")
    policy = design.recommend_history(entities, profile).withColumnRenamed("justificacion", "justificacion_historia")
    return parts.join(policy.drop("entidad_tipo"), ["area_id", "entidad"])


def rows_to_keep(df: DataFrame, load: TableLoad, policy: str) -> DataFrame:
    """The rows of a table that a history policy keeps."""
    if policy == "sin_historizacion":
        return df
    order = list(load.order) or [load.key]
    if policy == "append_only":
        # Rows without a value to order by come last, and equal ones are told apart by all their columns.
        first = [f"{c} is null" for c in order]
        ranked = df.withColumns({f"_null_{k}": F.expr(e) for k, e in enumerate(first)})
        kept = history.earliest_per_key(ranked, [load.key], [*(f"_null_{k}" for k in range(len(first))), *order, *df.columns])
        return kept.select(*df.columns)
    if policy == "scd1":
        return history.latest_per_key(df, [load.key], [*order, *df.columns])
    tracked = list(load.tracked) or [c for c in df.columns if c not in (load.key, *order)]
    return history.scd2(df, [load.key], order, tracked, order[0])


def load_tables_by_design(
    spark: SparkSession,
    root: str,
    loads: Sequence[TableLoad] = TRANSIT_LOADS,
    out_root: str | None = None,
    only_partition: str | None = None,
) -> DataFrame:
    """Derive the design of each table and load the table as it advises; the stored rows of every partition.

    Under ``out_root`` (default: a fresh folder in the shared work area) this writes
    the design (``diseno``), every table partitioned by ``particion``, and, last, the
    ``manifiesto`` of all files with bytes and times.  With ``only_partition``
    (``yyyy-MM-dd``) only that partition of each partitioned table is loaded again,
    and the files of all others stay as they are.
    """
    out_root = (out_root or work_dir(spark, "tables_by_design")).rstrip("/")
    tables = {load.name: read_whole_table(spark, root, load.name) for load in loads}
    advice_path = f"{out_root}/diseno"
    design_of_tables(spark, tables, {load.name: load.kind for load in loads}).write.mode("overwrite").parquet(advice_path)
    advice = {r["entidad"]: r for r in spark.read.parquet(advice_path).collect()}  # one row a table
    result = None
    for load in loads:
        row = advice[load.name]
        names = {materialize.canonical_name(c) or c: c for c in tables[load.name].columns}
        time_col = names.get(row["columna_particion"])
        day = materialize.partition_day(time_col, row["granularidad"])
        rows = rows_to_keep(tables[load.name], load, row["estrategia_historizacion"]).withColumn("particion", day)
        path = f"{out_root}/tablas/{load.name}"
        if only_partition is None:
            materialize.write_partitioned(rows, path, "particion")
        elif time_col is not None:
            materialize.write_partitioned(rows.filter(F.col("particion") == only_partition), path, "particion", keep_others=True)
        stored = spark.read.schema(rows.schema).parquet(path).groupBy("particion").agg(F.count(F.lit(1)).alias("filas"))
        part = stored.select(
            F.lit(load.name).alias("tabla"),
            "particion",
            F.lit(row["estrategia_historizacion"]).alias("estrategia_historizacion"),
            F.lit(row["columna_particion"]).cast("string").alias("columna_particion"),
            F.lit(row["granularidad"]).cast("string").alias("granularidad"),
            "filas",
        )
        result = part if result is None else result.unionByName(part)
    written_files(spark, f"{out_root}/tablas").coalesce(1).write.mode("overwrite").json(f"{out_root}/manifiesto")
    return result
