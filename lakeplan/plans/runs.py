"""Batch cataloguing jobs: list models, detect changes, extract, report, package."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeplan.operators import runs
from lakeplan.plans.corpus import Corpus
from lakeplan.session import stage, work_dir
from lakeplan.sources.datasets import new_run_id, publish, write_version, write_versions
from lakeplan.sources.tables import read_table

MODEL_KEY = ["area_id", "pbix_source"]


def list_models(spark: SparkSession, root: str) -> DataFrame:
    """Model files found in each area with size and modification time."""
    return runs.list_models(read_table(spark, root, "model_listing"))


def order_models(spark: SparkSession, root: str) -> DataFrame:
    """Listed models numbered per area in case-insensitive name order."""
    return runs.order_models(read_table(spark, root, "model_listing"))


def detect_model_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per listed model: reuse its decomposition, back-fill its state, or re-extract."""
    return runs.detect_changes(
        list_models(spark, root), read_table(spark, root, "extract_state"), read_table(spark, root, "extract_folders")
    )


def update_extract_state(
    spark: SparkSession, root: str, run_ts: str = "2026-07-01 00:00:00", out_root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Write the next version of the stored extraction signatures (default: to a fresh work folder)."""
    models = list_models(spark, root)
    state = read_table(spark, root, "extract_state")
    changes = runs.detect_changes(models, state, read_table(spark, root, "extract_folders"))
    following = runs.next_state(models, changes, state, run_ts)
    return publish({"extract_state": following}, out_root or work_dir(spark, "extract_state"), run_id)


COUNT_NAMES = ["n_tablas", "n_columnas", "n_medidas", "n_relaciones", "encabezados_medida"]


def catalog_counts(corpus: Corpus) -> DataFrame:
    """Per model with files: extracted row counts, measure headers and whether edges exist.

    One tagged row per extracted item is unioned and counted in a single
    aggregation (partial counts per task), instead of one aggregation and
    one join per count.
    """
    def tag(df: DataFrame, name: str) -> DataFrame:
        return df.select(*MODEL_KEY, F.lit(name).alias("what"))

    header_lines = corpus.lines.filter(
        (F.col("kind") == "table") & F.col("file_name").endswith(".tmdl") & F.col("line").startswith("measure ")
    )
    tagged = (
        tag(corpus.tables(), "n_tablas")
        .unionByName(tag(corpus.columns(), "n_columnas"))
        .unionByName(tag(corpus.measures(), "n_medidas"))
        .unionByName(tag(corpus.edges(), "n_relaciones"))
        .unionByName(tag(header_lines, "encabezados_medida"))
        .unionByName(tag(corpus.files.filter(F.col("kind") == "relationships"), "archivo_relaciones"))
        .unionByName(tag(corpus.files, "archivo"))
    )
    return tagged.groupBy(*MODEL_KEY).agg(
        *[F.count_if(F.col("what") == n).alias(n) for n in COUNT_NAMES],
        (F.count_if(F.col("what") == "archivo_relaciones") > 0).alias("has_relationships"),
    )


def model_status(spark: SparkSession, root: str) -> DataFrame:
    """Per listed model: catalogued or why not, and how much was extracted."""
    corpus = Corpus(spark, root).parse_once()
    return runs.model_status(list_models(spark, root), read_table(spark, root, "extract_folders"), catalog_counts(corpus))


def run_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per area: listed models, catalogued and failed."""
    return runs.run_summary(model_status(spark, root))


def process_area_models(
    spark: SparkSession, root: str, out_root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Catalogue every model of every area in one job and report per-model status.

    It writes under ``out_root`` (default: a fresh folder in the shared work
    area), under one run id: the five dictionary sheets
    of the models that catalogued fine, the models still needing decoding,
    the run summary, and, last, the next extraction state.
    """
    corpus = Corpus(spark, root).parse_once()
    models = list_models(spark, root)
    folders = read_table(spark, root, "extract_folders")
    state = read_table(spark, root, "extract_state")
    status = runs.model_status(models, folders, catalog_counts(corpus))
    out_root = out_root or work_dir(spark, "process_area_models")
    run_id = run_id or new_run_id()
    status = stage(status, "model_status")
    ok = status.filter(F.col("status") == "ok").select(*MODEL_KEY)
    sheets = {name.lower(): df.join(ok, on=MODEL_KEY, how="left_semi") for name, df in corpus.sheets().items()}
    write_versions(sheets, out_root, run_id)
    changes = runs.detect_changes(models, state, folders)
    write_version(changes.filter(F.col("action") == "stale"), out_root, "needs_decoding", run_id)
    write_version(runs.run_summary(status), out_root, "run_summary", run_id)
    write_version(status, out_root, "model_status", run_id)
    run_ts = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    write_version(runs.next_state(models, changes, state, run_ts), out_root, "extract_state", run_id)
    return status


def incremental_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per listed model: its change action and whether the refresh must process it.

    A model is skipped only when its decomposition is reusable and a
    dictionary of it is already stored; everything else is (re)processed.
    """
    models = list_models(spark, root)
    changes = runs.detect_changes(models, read_table(spark, root, "extract_state"), read_table(spark, root, "extract_folders"))
    done = read_table(spark, root, "dict_tables").select(*MODEL_KEY).distinct().withColumn("stored", F.lit(True))
    return changes.join(done, on=MODEL_KEY, how="left").select(
        *MODEL_KEY,
        "action",
        (~((F.col("action") == "reuse") & F.coalesce(F.col("stored"), F.lit(False)))).alias("reprocessed"),
    )


def incremental_catalog_refresh(
    spark: SparkSession, root: str, out_root: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Redo only models that changed or have no stored dictionary.

    The dictionaries of the reprocessed models that have tables are written
    under ``out_root`` (default: a fresh shared work folder) first; a rerun of
    the same run id replaces them, so a resumed run never duplicates rows.  The
    extraction state follows.  It signs every model whose decomposition is at
    least as new as the model, so the next refresh skips those; models that
    still need decoding stay stale.
    """
    plan = incremental_plan(spark, root)
    out_root = out_root or work_dir(spark, "incremental_refresh")
    run_id = run_id or new_run_id()
    plan = stage(plan, "refresh_plan")
    folders = read_table(spark, root, "extract_folders")
    decomposed = folders.filter("has_tables_dir").select(*MODEL_KEY)
    todo = plan.filter(F.col("reprocessed")).select(*MODEL_KEY).join(decomposed, on=MODEL_KEY, how="left_semi")
    # Files of unchanged models are never parsed.
    files = read_table(spark, root, "model_files").join(todo, on=MODEL_KEY, how="left_semi")
    sheets = Corpus(spark, root, files).parse_once().sheets()
    write_versions({name.lower(): df for name, df in sheets.items()}, out_root, run_id)
    models = list_models(spark, root)
    state = read_table(spark, root, "extract_state")
    changes = runs.sign_decomposed(runs.detect_changes(models, state, folders), models, folders)
    run_ts = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    write_version(runs.next_state(models, changes, state, run_ts), out_root, "extract_state", run_id)
    return plan


def latest_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """The newest output file of each packaged kind per area."""
    return runs.latest_artifacts(read_table(spark, root, "artifacts"))


def package_silver_manifest(
    spark: SparkSession, root: str, generado_en: str = "2026-07-01T00:00:00", out_root: str | None = None
) -> DataFrame:
    """Each area's package manifest of its newest design artifacts.

    The manifest is written as JSON under ``out_root`` (default: a fresh shared
    work folder), one file set per area, after everything it lists already exists.
    """
    manifest = runs.build_manifest(latest_artifacts(spark, root), generado_en)
    out_root = out_root or work_dir(spark, "silver_package")
    manifest.write.mode("overwrite").partitionBy("area_id").json(f"{out_root.rstrip('/')}/manifest")
    return manifest
