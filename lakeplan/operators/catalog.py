"""Per-model dictionary sheets: classified tables, columns and edges, glossary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeplan import rules
from lakeplan.functions.labels import edge_class, table_class

MODEL_KEY = ["area_id", "pbix_source"]
SHEETS = ("Tablas", "Columnas", "Medidas", "Relaciones", "Glosario")


def classify_tables(
    tables: DataFrame,
    fact_keywords=rules.FACT_KEYWORDS,
    dimension_keywords=rules.DIMENSION_KEYWORDS,
    overrides=rules.TABLE_CLASS_OVERRIDES,
) -> DataFrame:
    """Add ``tipo`` (HECHO, DIMENSION or OTRO) to every table row, by name only."""
    return tables.withColumn("tipo", table_class("tabla", fact_keywords, dimension_keywords, overrides))


def classify_relationships(edges: DataFrame) -> DataFrame:
    """Add ``tipo_relacion``: ``tecnica`` when an end is an automatic date table."""
    return edges.withColumn("tipo_relacion", edge_class("tabla_origen", "tabla_destino"))


def classify_columns(columns: DataFrame, classified_tables: DataFrame) -> DataFrame:
    """Copy each table's class onto its columns; null when the table is unknown.

    The class depends on the table name only, so the table side is reduced
    to one row per (model, table) before the join and the column row count
    never changes.
    """
    classes = classified_tables.groupBy(*MODEL_KEY, "tabla").agg(F.first("tipo").alias("tipo_tabla"))
    return columns.join(classes, on=[*MODEL_KEY, "tabla"], how="left").select(
        *MODEL_KEY, "tabla", "columna", "tipo", "tipo_tabla"
    )


def glossary_rows(models: DataFrame, rows=rules.GLOSSARY_ROWS) -> DataFrame:
    """The fixed glossary sheet, once per model, numbered from 1.

    Generated with an explode of a literal array: no join, no shuffle.
    """
    lit_rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(e).alias("Elemento"), F.lit(d).alias("Detalle"))
            for i, (e, d) in enumerate(rows)
        ]
    )
    return models.select(*MODEL_KEY, F.explode(lit_rows).alias("g")).select(
        *MODEL_KEY, F.col("g.position").cast("int").alias("position"), "g.Elemento", "g.Detalle"
    )


def sheet_sizes(models: DataFrame, sheets: dict[str, DataFrame]) -> DataFrame:
    """Rows per model and sheet, zero-filled, so every model has one row per sheet."""
    counts = None
    for name, df in sheets.items():
        c = df.groupBy(*MODEL_KEY).agg(F.count(F.lit(1)).alias("filas")).withColumn("sheet", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    grid = models.select(*MODEL_KEY, F.explode(F.array(*[F.lit(s) for s in sheets])).alias("sheet"))
    return grid.join(counts, on=[*MODEL_KEY, "sheet"], how="left").select(
        *MODEL_KEY, "sheet", F.coalesce(F.col("filas"), F.lit(0)).cast("long").alias("filas")
    )


#: Where each sheet's fields stand when all sheets are laid out alike; other fields are null.
SHEET_LAYOUT = {
    "Tablas": {"tabla": "tabla", "clase": "tipo"},
    "Columnas": {"tabla": "tabla", "nombre": "columna", "detalle": "tipo", "clase": "tipo_tabla"},
    "Medidas": {"tabla": "tabla", "nombre": "medida", "detalle": "dax"},
    "Relaciones": {
        "tabla": "tabla_origen", "nombre": "columna_origen", "clase": "tipo_relacion",
        "tabla_destino": "tabla_destino", "columna_destino": "columna_destino",
    },
}
LAYOUT_COLUMNS = ["tabla", "nombre", "detalle", "clase", "tabla_destino", "columna_destino"]


def sheet_rows(sheets: dict[str, DataFrame]) -> DataFrame:
    """The rows of all four sheets in one table, repeats kept."""
    out = None
    for sheet, places in SHEET_LAYOUT.items():
        fields = [F.col(places[c]).alias(c) if c in places else F.lit(None).cast("string").alias(c) for c in LAYOUT_COLUMNS]
        part = sheets[sheet].select("area_id", "pbix_source", F.lit(sheet).alias("hoja"), *fields)
        out = part if out is None else out.unionByName(part)
    return out
