"""Run bookkeeping: model listing, change detection, extraction state, status, packaging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeplan import rules
from lakeplan.functions.text import iso_micros_from_ns

MODEL_KEY = ["area_id", "pbix_source"]
PBIX_SUFFIX = ".pbix"


def list_models(listing: DataFrame) -> DataFrame:
    """Listed ``.pbix`` files with their model name (the file stem)."""
    return listing.filter(F.col("pbix_name").endswith(PBIX_SUFFIX)).select(
        "area_id",
        F.expr(f"substring(pbix_name, 1, length(pbix_name) - {len(PBIX_SUFFIX)})").alias("pbix_source"),
        "pbix_name",
        "pbix_path",
        "pbix_size",
        "pbix_mtime_ns",
    )


def order_models(listing: DataFrame) -> DataFrame:
    """Number each area's models in case-insensitive name order, from 1."""
    w = Window.partitionBy("area_id").orderBy(F.lower("pbix_name"), "pbix_name", "pbix_path")
    return listing.select("area_id", "pbix_name", "pbix_path", F.row_number().over(w).cast("int").alias("position"))


def chosen_folders(folders: DataFrame) -> DataFrame:
    """The decomposition folder used for each model: the lowest rank that has tables."""
    order = F.struct("location_rank", "version_mtime_ns", "folder_mtime_ns")
    return (
        folders.filter(F.col("has_tables_dir"))
        .groupBy(*MODEL_KEY)
        .agg(F.min(order).alias("f"))
        .select(
            *MODEL_KEY,
            F.col("f.location_rank").alias("chosen_rank"),
            F.col("f.version_mtime_ns").alias("version_mtime_ns"),
            F.col("f.folder_mtime_ns").alias("folder_mtime_ns"),
        )
    )


def detect_changes(models: DataFrame, state: DataFrame, folders: DataFrame) -> DataFrame:
    """Per listed model: ``reuse``, ``reuse_backfill`` or ``stale``.

    * no usable folder: stale;
    * a newest state row equal to the listing on name, case-folded path,
      size and nanosecond mtime (null never equal): reuse;
    * no state at all, and the folder (version file, else folder) is at
      least as new as the model: reuse_backfill;
    * anything else: stale.
    """
    latest_at = Window.partitionBy("area_id", "pbix_name")
    st = state.select(
        "area_id",
        "pbix_name",
        F.col("pbix_path").alias("s_path"),
        F.col("pbix_size").alias("s_size"),
        F.col("pbix_mtime_ns").alias("s_mtime"),
        (F.col("extracted_at") == F.max("extracted_at").over(latest_at)).alias("is_latest"),
    )
    match = (
        F.col("is_latest")
        & (F.lower(F.col("s_path")) == F.lower(F.col("pbix_path")))
        & (F.col("s_size") == F.col("pbix_size"))
        & (F.col("s_mtime") == F.col("pbix_mtime_ns"))
    )
    judged = (
        models.join(st, on=["area_id", "pbix_name"], how="left")
        .groupBy(*MODEL_KEY, "pbix_name", "pbix_mtime_ns")
        .agg(
            F.count("is_latest").alias("n_state"),
            F.coalesce(F.bool_or(F.coalesce(match, F.lit(False))), F.lit(False)).alias("matches"),
        )
    )
    out = judged.join(chosen_folders(folders), on=MODEL_KEY, how="left")
    ref_mtime = F.coalesce("version_mtime_ns", "folder_mtime_ns")
    action = (
        F.when(F.col("chosen_rank").isNull(), F.lit("stale"))
        .when(F.col("matches"), F.lit("reuse"))
        .when((F.col("n_state") == 0) & (ref_mtime >= F.col("pbix_mtime_ns")), F.lit("reuse_backfill"))
        .otherwise(F.lit("stale"))
    )
    return out.select(*MODEL_KEY, F.col("chosen_rank").cast("int").alias("chosen_rank"), action.alias("action"))


def sign_decomposed(changes: DataFrame, models: DataFrame, folders: DataFrame) -> DataFrame:
    """Turn ``stale`` into ``reuse_backfill`` where the chosen decomposition is at least as new as the model.

    That is the state after a refresh has catalogued those models.
    """
    fresh = (
        models.join(chosen_folders(folders), on=MODEL_KEY)
        .filter(F.coalesce("version_mtime_ns", "folder_mtime_ns") >= F.col("pbix_mtime_ns"))
        .select(*MODEL_KEY, F.lit(True).alias("_fresh"))
        .distinct()
    )
    signed = F.when((F.col("action") == "stale") & F.col("_fresh"), F.lit("reuse_backfill")).otherwise(F.col("action"))
    return changes.join(fresh, on=MODEL_KEY, how="left").withColumn("action", signed).drop("_fresh")


def next_state(models: DataFrame, changes: DataFrame, state: DataFrame, run_ts) -> DataFrame:
    """The next version of extraction signatures.

    Back-filled models take their listing signature stamped ``run_ts``; every
    other model keeps its newest stored row (ties: smallest path), listed or
    not.
    """
    backfill = (
        changes.filter(F.col("action") == "reuse_backfill")
        .join(models, on=MODEL_KEY, how="inner")
        .select(
            "area_id",
            "pbix_name",
            "pbix_path",
            "pbix_size",
            "pbix_mtime_ns",
            F.lit(run_ts).cast("timestamp_ntz").alias("extracted_at"),
        )
    )
    max_at = state.groupBy("area_id", "pbix_name").agg(F.max("extracted_at").alias("max_at"))
    newest_rows = state.join(max_at, on=["area_id", "pbix_name"], how="inner").filter(
        F.col("extracted_at") == F.col("max_at")
    )
    tie_broken = newest_rows.groupBy("area_id", "pbix_name").agg(
        F.min(F.struct("pbix_path", "pbix_size", "pbix_mtime_ns", "extracted_at")).alias("r")
    ).select("area_id", "pbix_name", "r.pbix_path", "r.pbix_size", "r.pbix_mtime_ns", "r.extracted_at")
    others = tie_broken.join(backfill.select("area_id", "pbix_name"), on=["area_id", "pbix_name"], how="left_anti")
    return others.unionByName(backfill)


def model_status(models: DataFrame, folders: DataFrame, counts: DataFrame) -> DataFrame:
    """Per listed model: ok or the failure reason, and how much was extracted."""
    f = folders.groupBy(*MODEL_KEY).agg(
        F.count(F.lit(1)).alias("n_folders"),
        F.coalesce(F.bool_or("has_tables_dir"), F.lit(False)).alias("any_tables"),
    )
    motivo = F.when(F.col("n_folders").isNull(), F.lit("sin_descomposicion")).when(
        ~F.col("any_tables"), F.lit("sin_tablas")
    )
    names = ["n_tablas", "n_columnas", "n_medidas", "n_relaciones", "encabezados_medida"]
    return (
        models.select(*MODEL_KEY)
        .join(f, on=MODEL_KEY, how="left")
        .join(counts, on=MODEL_KEY, how="left")
        .select(
            *MODEL_KEY,
            F.when(motivo.isNull(), F.lit("ok")).otherwise(F.lit("fallido")).alias("status"),
            motivo.alias("motivo"),
            *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names],
            (~F.coalesce(F.col("has_relationships"), F.lit(False))).alias("sin_relaciones"),
        )
    )


def run_summary(status: DataFrame) -> DataFrame:
    """Per area: listed models, catalogued ones and failures."""
    return status.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "fallido").alias("fallidos"),
    )


def latest_artifacts(artifacts: DataFrame, kinds=rules.ARTIFACT_KINDS) -> DataFrame:
    """The newest artifact of each packaged kind per area; ties go to the smallest path."""
    best = (
        artifacts.filter(F.col("kind").isin(list(kinds)))
        .groupBy("area_id", "kind")
        .agg(
            F.min(
                F.struct(
                    (-F.col("mtime_ns")).alias("neg_mtime"),
                    F.col("path"),
                    F.col("run_id"),
                    F.col("size"),
                    F.col("mtime_ns"),
                )
            ).alias("a")
        )
    )
    return best.select("area_id", "kind", "a.run_id", "a.path", "a.size", "a.mtime_ns")


def build_manifest(latest: DataFrame, generado_en: str) -> DataFrame:
    """Per area: the packaged artifacts sorted by path, with sizes and UTC times."""
    item = F.struct(
        F.col("path").alias("archivo"),
        F.col("size").alias("tamano_bytes"),
        iso_micros_from_ns("mtime_ns").alias("modificado"),
    )
    return latest.groupBy("area_id").agg(
        F.lit(generado_en).alias("generado_en"),
        F.count(F.lit(1)).alias("total_artefactos"),
        F.sort_array(F.collect_list(item)).alias("artefactos"),
    )
