"""Stored dictionaries: workbook discovery, consolidation and normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeplan.functions.text import (
    blank_to_null,
    is_known_type,
    normalize_identifier,
    normalize_text,
    normalize_type,
    ntz_from_ns,
)

MODEL_KEY = ["area_id", "pbix_source"]
WORKBOOK_KEY = ["area_id", "pbix_source", "workbook_stamp"]

SHEET_COLUMNS = {
    "tablas": ["tabla", "tipo"],
    "columnas": ["tabla", "columna", "tipo", "tipo_tabla"],
    "medidas": ["tabla", "medida", "dax"],
    "relaciones": ["tabla_origen", "columna_origen", "tabla_destino", "columna_destino", "tipo_relacion"],
}


def workbooks(*sheets: DataFrame) -> DataFrame:
    """Distinct workbooks (area, model, stamp) found in any stored sheet."""
    out = None
    for s in sheets:
        w = s.select(*WORKBOOK_KEY)
        out = w if out is None else out.unionByName(w)
    return out.distinct()


def listed_sources(listing: DataFrame) -> DataFrame:
    """(area_id, pbix_name) of every listed model file, once."""
    return listing.select("area_id", "pbix_name").distinct()


def live_dictionaries(books: DataFrame, listing: DataFrame) -> DataFrame:
    """Flag each workbook: ``vigente`` when its model is still listed, ``ultimo`` when newest.

    Stamps are ``yyyyMMdd_HHmmss``, so text order is time order.
    """
    live = listed_sources(listing).withColumn("vigente", F.lit(True))
    newest = books.groupBy(*MODEL_KEY).agg(F.max("workbook_stamp").alias("max_stamp"))
    return (
        books.withColumn("pbix_name", F.concat(F.col("pbix_source"), F.lit(".pbix")))
        .join(live, on=["area_id", "pbix_name"], how="left")
        .join(newest, on=MODEL_KEY, how="left")
        .select(
            *WORKBOOK_KEY,
            F.coalesce(F.col("vigente"), F.lit(False)).alias("vigente"),
            (F.col("workbook_stamp") == F.col("max_stamp")).alias("ultimo"),
        )
    )


def selected_workbooks(live: DataFrame) -> DataFrame:
    """Workbooks that feed consolidation: the newest of every live model."""
    return live.filter(F.col("vigente") & F.col("ultimo")).select(*WORKBOOK_KEY)


def orphan_workbooks(live: DataFrame) -> DataFrame:
    """Workbooks whose model is no longer listed."""
    return live.filter(~F.col("vigente")).select(*WORKBOOK_KEY)


def consolidate(sheet: DataFrame, selected: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of selected workbooks, union all, stamp dropped, ``''`` read as null.

    The selection is a left semi join: the workbook list is one row per
    model, so it never multiplies sheet rows.
    """
    kept = sheet.join(selected, on=WORKBOOK_KEY, how="left_semi")
    return kept.select(*MODEL_KEY, *[blank_to_null(c).alias(c) for c in columns])


def normalize_tables(tablas: DataFrame) -> DataFrame:
    return tablas.withColumns(
        {"tabla_canon": normalize_identifier("tabla"), "tipo_canon": F.upper(normalize_text("tipo"))}
    )


def normalize_columns(columnas: DataFrame) -> DataFrame:
    return columnas.withColumns(
        {
            "tabla_canon": normalize_identifier("tabla"),
            "columna_canon": normalize_identifier("columna"),
            "tipo_dato_canon": normalize_type("tipo"),
        }
    )


def normalize_measures(medidas: DataFrame) -> DataFrame:
    return medidas.withColumns(
        {"tabla_canon": normalize_identifier("tabla"), "medida_canon": normalize_identifier("medida")}
    )


def normalize_relationships(relaciones: DataFrame) -> DataFrame:
    return relaciones.withColumns(
        {
            "tabla_origen_canon": normalize_identifier("tabla_origen"),
            "tabla_destino_canon": normalize_identifier("tabla_destino"),
            "columna_origen_canon": normalize_identifier("columna_origen"),
            "columna_destino_canon": normalize_identifier("columna_destino"),
            "tipo_relacion_canon": F.lower(normalize_text("tipo_relacion")),
        }
    )


def identifier_collisions(dict_tables: DataFrame, dict_columns: DataFrame) -> DataFrame:
    """Canonical identifiers reached by two or more distinct raw names in one area."""
    names = (
        dict_tables.select("area_id", F.lit("tabla").alias("nivel"), F.col("tabla").alias("raw"))
        .unionByName(dict_columns.select("area_id", F.lit("columna").alias("nivel"), F.col("columna").alias("raw")))
        .filter(F.col("raw").isNotNull())
        .distinct()
        .withColumn("canon", normalize_identifier("raw"))
    )
    return (
        names.groupBy("area_id", "nivel", "canon")
        .agg(F.count(F.lit(1)).alias("n_raw"), F.sort_array(F.collect_list("raw")).alias("raw_names"))
        .filter(F.col("n_raw") >= 2)
    )


def diff_dictionary_versions(dict_columns: DataFrame) -> DataFrame:
    """Column rows added or removed between each model's two newest workbooks."""
    stamps = dict_columns.select(*WORKBOOK_KEY).distinct()
    ranked = stamps.withColumn(
        "rk", F.row_number().over(Window.partitionBy(*MODEL_KEY).orderBy(F.desc("workbook_stamp")))
    ).filter(F.col("rk") <= 2)
    pairs = ranked.groupBy(*MODEL_KEY).agg(F.max("rk").alias("n")).filter(F.col("n") == 2).select(*MODEL_KEY)
    versions = ranked.join(pairs, on=MODEL_KEY, how="left_semi")
    counted = (
        dict_columns.join(versions, on=WORKBOOK_KEY, how="inner")
        .groupBy(*MODEL_KEY, "tabla", "columna", "tipo")
        .agg(
            F.count_if(F.col("rk") == 1).alias("nuevo"),
            F.count_if(F.col("rk") == 2).alias("viejo"),
        )
        .filter(F.col("nuevo") != F.col("viejo"))
    )
    return counted.select(
        *MODEL_KEY,
        F.when(F.col("nuevo") > F.col("viejo"), F.lit("agregada")).otherwise(F.lit("eliminada")).alias("cambio"),
        "tabla",
        "columna",
        "tipo",
        F.abs(F.col("nuevo") - F.col("viejo")).cast("long").alias("veces"),
    )


def latest_stamps(*sheets: DataFrame) -> DataFrame:
    """Newest workbook stamp of every (area, model) across the given sheets."""
    return workbooks(*sheets).groupBy(*MODEL_KEY).agg(F.max("workbook_stamp").alias("ultimo_stamp"))


def stale_dictionary_report(listing: DataFrame, newest: DataFrame) -> DataFrame:
    """Listed models without a dictionary, or whose newest one predates the model file."""
    models = listing.select(
        "area_id",
        F.regexp_replace("pbix_name", r"\.pbix$", "").alias("pbix_source"),
        "pbix_mtime_ns",
    )
    whole_seconds = ntz_from_ns((F.col("pbix_mtime_ns").cast("decimal(20,0)") / F.lit(1_000_000_000)).cast("long") * F.lit(1_000_000_000))
    joined = models.join(newest, on=MODEL_KEY, how="left").select(
        *MODEL_KEY,
        "ultimo_stamp",
        ntz_from_ns("pbix_mtime_ns").alias("modelo_modificado"),
        whole_seconds.alias("modificado_s"),
        F.try_to_timestamp(F.col("ultimo_stamp"), F.lit("yyyyMMdd_HHmmss")).cast("timestamp_ntz").alias("stamp_ts"),
    )
    motivo = F.when(F.col("ultimo_stamp").isNull(), F.lit("sin_diccionario")).when(
        F.col("stamp_ts") < F.col("modificado_s"), F.lit("desactualizado")
    )
    return (
        joined.withColumn("motivo", motivo)
        .filter(F.col("motivo").isNotNull())
        .select(*MODEL_KEY, "ultimo_stamp", "modelo_modificado", "motivo")
    )


def type_label_profile(dict_columns: DataFrame) -> DataFrame:
    """Every raw type label with its canonical label and how widely it is used."""
    return dict_columns.groupBy("tipo").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_distinct("area_id", "pbix_source").alias("modelos"),
    ).select(
        "tipo",
        normalize_type("tipo").alias("tipo_dato_canon"),
        "filas",
        "modelos",
        is_known_type("tipo").alias("conocido"),
    )


def conform(df: DataFrame, schema) -> DataFrame:
    """Project ``df`` onto ``schema``: missing columns become typed nulls, extra ones are dropped."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def union_catalogs(*catalogs: DataFrame) -> DataFrame:
    """UNION ALL of catalog sheets by column name, no deduplication; absent columns become null."""
    out = catalogs[0]
    for c in catalogs[1:]:
        out = out.unionByName(c, allowMissingColumns=True)
    return out
