"""Jobs that find keys and references in the data of real tables."""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeplan.operators import design, dictionary, discovery
from lakeplan.plans.usage import route_scd1
from lakeplan.session import stage, work_dir
from lakeplan.sources.datasets import new_run_id, write_version
from lakeplan.sources.tables import read_whole_table

TABLES = ("usage_records", "route_updates", "customer", "supplier", "part", "orders", "lineitem", "nation", "region", "events")
#: Tables whose small jobs run side by side.
TABLES_AT_ONCE = 4
_REFERENCES = (
    "tabla string, columna string, referencia_tabla string, referencia_columna string, "
    "filas bigint, huerfanas bigint, claves_usadas bigint, claves bigint"
)


def _distinct_rows(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {name: discovery.without_repeats(read_whole_table(spark, root, name)) for name in names}


def discover_primary_keys(spark: SparkSession, root: str, names: Sequence[str] = TABLES, max_columns: int = 3) -> DataFrame:
    """The smallest sets of columns that identify every row of each table; repeated rows count once.

    A table without such a set has one row with no columns.
    """

    def keys(item: tuple[str, DataFrame]) -> list[tuple]:
        name, rows = item
        total, found = discovery.minimal_keys(rows, max_columns)
        return [(name, ", ".join(k), len(k), total) for k in found] or [(name, None, 0, total)]

    tables = _distinct_rows(spark, root, names)
    with ThreadPool(TABLES_AT_ONCE) as pool:
        found = pool.map(inheritable_thread_target(spark)(keys), tables.items())
    return spark.createDataFrame([r for rows in found for r in rows], "tabla string, columnas string, n_columnas int, filas bigint")


def discover_foreign_keys(
    spark: SparkSession, root: str, names: Sequence[str] = TABLES, min_found: float = 0.95, min_used: float = 0.9, out_root: str | None = None
) -> DataFrame:
    """Columns that refer to a key of another table, some broken references allowed.

    Repeated rows count once; routes enter with their current state.  The references
    are also written as canonical relationships (``relaciones_canon``) under
    ``out_root`` (default: a fresh folder in the shared work area), from which foreign
    keys can be inferred.
    """
    tables = _distinct_rows(spark, root, [n for n in names if n != "route_updates"])
    if "route_updates" in names:
        tables["route_updates"] = stage(route_scd1(spark, root), "distinct_route_updates")
    found = discovery.references(tables, min_found, min_used)
    found = spark.createDataFrame([], _REFERENCES) if found is None else stage(found, "references")
    edges = found.select(
        F.lit("DATOS").alias("area_id"),
        F.lit("lakehouse").alias("pbix_source"),
        F.col("tabla").alias("tabla_origen"),
        F.col("columna").alias("columna_origen"),
        F.col("referencia_tabla").alias("tabla_destino"),
        F.col("referencia_columna").alias("columna_destino"),
        F.lit("negocio").alias("tipo_relacion"),
    )
    edges = design.build_relationships(dictionary.normalize_relationships(edges))
    write_version(edges, out_root or work_dir(spark, "references"), "relaciones_canon", new_run_id())
    return found
