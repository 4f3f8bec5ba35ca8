"""Jobs that use the models as they are now, instead of or against their stored dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeplan.operators import catalog, design, dictionary, quality, runs
from lakeplan.plans.corpus import MODEL_KEY, Corpus
from lakeplan.plans.design import SHEET_TABLES, Dictionaries, write_design
from lakeplan.plans.runs import catalog_counts, list_models
from lakeplan.session import stage, work_dir
from lakeplan.sources.datasets import new_run_id, read_version, write_version, write_versions
from lakeplan.sources.tables import read_table


def catalogued(spark: SparkSession, root: str) -> tuple[Corpus, DataFrame]:
    """The parsed models, and the status of every listed one."""
    corpus = Corpus(spark, root).parse_once()
    status = runs.model_status(list_models(spark, root), read_table(spark, root, "extract_folders"), catalog_counts(corpus))
    return corpus, stage(status, "model_status")


def design_from_model_files(spark: SparkSession, root: str, run_id: str | None = None, out_root: str | None = None) -> DataFrame:
    """Catalogue all decomposed models and derive their lakehouse design from these fresh dictionaries in one run.

    The dictionaries, the status of every model and all stages of the design are
    written under one run id below ``out_root`` (default: a fresh folder in the shared
    work area), the manifest last.  Models that failed or are not listed take no part,
    and stored dictionaries are not read.  Returns the design of every table.
    """
    run_id, out_root = run_id or new_run_id(), out_root or work_dir(spark, "design_from_files")
    corpus, status = catalogued(spark, root)
    ok = status.filter("status = 'ok'").select(*MODEL_KEY)
    sheets = {name.lower(): df.join(ok, MODEL_KEY, "left_semi") for name, df in corpus.sheets().items()}
    write_versions({f"diccionario_{name}": df for name, df in sheets.items()}, out_root, run_id)
    write_version(status, out_root, "model_status", run_id)
    written = {name: read_version(spark, out_root, f"diccionario_{name}", run_id) for name in SHEET_TABLES}
    d = Dictionaries(spark, root, {name: df.withColumn("workbook_stamp", F.lit(run_id)) for name, df in written.items()})
    d.freeze()
    write_design(d, run_id, out_root)

    n_fk = d.fks().groupBy("area_id", "entidad").agg(F.count(F.lit(1)).alias("n_fk"))
    bronze = design.bronze_objects(d.tablas()).select(*MODEL_KEY, "tabla", "bronze_objeto")
    tables = d.tablas().select(*MODEL_KEY, "tabla", "tipo")
    overview = design.table_design_overview(d.entities(), d.profile()).join(n_fk, ["area_id", "entidad"], "left")
    key = [*MODEL_KEY, "tabla"]
    # Dictionaries hold no empty texts, but a file can be named by its ending alone.
    overview, tables, bronze = (df.na.fill("", ["tabla"]) for df in (overview, tables, bronze))
    result = overview.join(tables, key).join(bronze, key).na.fill(0, ["n_fk"])
    columns = [
        *key, "tipo", "entidad", "entidad_tipo", "pk_atributo", "pk_confianza", "n_fk", "estrategia", "columna_particion", "granularidad",
        "estrategia_historizacion", "bronze_objeto",
    ]
    result = stage(result.select(*columns), "tables_design")
    d.release()
    return result


def catalog_drift(spark: SparkSession, root: str, out_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Compare the catalogue extracted now with the newest stored dictionary of every live model, over all four sheets.

    Also writes how many rows each model and sheet has on both sides
    (``filas_por_hoja``) under ``out_root`` (default: a fresh folder in the shared work
    area).
    """
    corpus, status = catalogued(spark, root)
    stored = Dictionaries(spark, root)
    selected = stage(stored.selected(), "selected_workbooks")
    compared = status.filter("status = 'ok'").select(*MODEL_KEY).join(selected.select(*MODEL_KEY), MODEL_KEY, "left_semi")
    names = {name.lower(): name for name in catalog.SHEET_LAYOUT}
    old = {names[k]: dictionary.consolidate(sheet, selected, dictionary.SHEET_COLUMNS[k]) for k, sheet in stored.raw.items()}
    fresh, before = (
        stage(catalog.sheet_rows(sheets).join(compared, MODEL_KEY, "left_semi"), "sheet_rows") for sheets in (corpus.sheets(), old)
    )
    sides = fresh.withColumn("n", F.lit(1)).unionByName(before.withColumn("n", F.lit(0)))
    counts = sides.groupBy(*MODEL_KEY, "hoja").agg(F.sum("n").alias("extraidas"), F.sum(1 - F.col("n")).alias("guardadas"))
    write_version(counts, out_root or work_dir(spark, "catalog_drift"), "filas_por_hoja", run_id or new_run_id())
    drift = quality.sheet_drift(fresh, before)
    return drift.select(*MODEL_KEY, "hoja", "cambio", *catalog.LAYOUT_COLUMNS, "veces")
