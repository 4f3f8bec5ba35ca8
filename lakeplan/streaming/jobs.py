"""Streaming jobs: usage upserts, route history, daily counts with lateness, model catalog counts.

Every micro-batch appends its rows to a plain Parquet table, as a folder of its own
that is replaced when the batch is replayed.  So a restart neither loses nor
repeats rows, and the arrival order does not matter: the current state is the
latest row of each key, taken when the table is read.  The history of routes is
kept in Spark's own keyed state instead, since one late update restates all
versions of its route.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from lakeplan.operators import extract, history
from lakeplan.operators.usage import route_norm
from lakeplan.session import work_dir
from lakeplan.sources.snapshots import append_batch, read_appended
from lakeplan.sources.tables import TABLE_SCHEMAS, stream_table

USAGE = TABLE_SCHEMAS["usage_records"]
ROUTES = TABLE_SCHEMAS["route_updates"]
ROUTE_TRACKED = ["nombre_ruta", "clase_servicio", "concesionario", "estado"]


def run_until_done(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop.

    ``availableNow`` keeps the batch limits of the source (for example
    ``maxFilesPerTrigger``), so the same code runs continuously with
    another trigger.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# usage upserts ------------------------------------------------------------

def stream_usage_upsert(
    spark: SparkSession, root: str, out_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the current usage table (latest load per usage_id) from a stream of records.

    A replayed row or an older correction arriving late never replaces a newer one.
    """
    base = out_root or work_dir(spark, "stream_usage_upsert")

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(history.latest_per_key(batch, ["usage_id"], ["cargado_en"]), f"{base}/table", str(batch_id))

    run_until_done(stream_table(spark, root, "usage_records", max_files_per_trigger), handle, f"{base}/_checkpoint")
    return history.latest_per_key(read_appended(spark, f"{base}/table", USAGE), ["usage_id"], ["cargado_en"])


# route history ------------------------------------------------------------

VERSIONS = T.StructType(
    [T.StructField("ruta", T.StringType()), T.StructField("update_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ROUTE_TRACKED]
    + [
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


class RouteHistory(StatefulProcessor):
    """Holds every update of a route, and restates all its versions when one arrives."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        kept = ["actualizado_en", *ROUTE_TRACKED]
        self.updates = handle.getMapState("updates", "update_id long", T.StructType([ROUTES[c] for c in kept]))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        for r in rows:
            self.updates.updateValue((r["update_id"],), (r["actualizado_en"], *(r[c] for c in ROUTE_TRACKED)))
        versions = []
        for (at, *values), (update_id,) in sorted(((tuple(v), tuple(k)) for k, v in self.updates.iterator()), key=lambda u: (u[0][0], u[1])):
            if not versions or versions[-1][1] != values:
                versions.append((update_id, values, at))
        ends = [at for _, _, at in versions[1:]] + [None]
        version = Row(*VERSIONS.fieldNames())
        for k, ((update_id, values, at), end) in enumerate(zip(versions, ends, strict=True), 1):
            yield version(*key, update_id, *values, at, end, k == len(versions))

    def close(self) -> None:
        pass


def stream_route_history(
    spark: SparkSession, root: str, out_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the type 2 history of every route current from its change feed.

    The updates of each route lie in Spark's keyed state.  A batch appends the whole
    history of the routes it touched, so an update older than the current version
    restates the affected intervals; readers take each route's newest history.
    """
    base = out_root or work_dir(spark, "stream_route_history")
    setting, store = "spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    before = spark.conf.get(setting)
    spark.conf.set(setting, store)  # the store that keyed state needs
    try:
        feed = stream_table(spark, root, "route_updates", max_files_per_trigger)
        versions = feed.groupBy("ruta").transformWithState(RouteHistory(), VERSIONS, "Update", "None")

        def handle(batch: DataFrame, batch_id: int) -> None:
            append_batch(batch.withColumn("_batch", F.lit(batch_id)), f"{base}/history", str(batch_id))

        run_until_done(versions, handle, f"{base}/_checkpoint", "update")
    finally:
        spark.conf.set(setting, before)
    stored = read_appended(spark, f"{base}/history", T.StructType([*VERSIONS.fields, T.StructField("_batch", T.IntegerType())]))
    newest = stored.groupBy("ruta").agg(F.max("_batch").alias("_batch"))
    return stored.join(newest, ["ruta", "_batch"], "left_semi").select(*VERSIONS.fieldNames())


# daily usage with lateness ----------------------------------------------------

def stream_daily_usage_lateness(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    max_delay_days: int = 7,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily paid boardings per route from a stream, with late records quarantined.

    Records loaded more than ``max_delay_days`` after their event go to a
    quarantine table with their delay and are never counted.  Of accepted records the
    latest load of each usage_id counts.
    """
    base = out_root or work_dir(spark, "stream_daily_usage")
    used = ["usage_id", "fecha", "ruta", "usos_pagos", "cargado_en"]
    delay = F.timestamp_diff("SECOND", F.col("fecha"), F.col("cargado_en"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        is_late = F.col("cargado_en") > F.col("fecha") + F.make_dt_interval(F.lit(max_delay_days))
        append_batch(batch.filter(is_late).withColumn("retraso_segundos", delay), f"{base}/quarantine", str(batch_id))
        accepted = history.latest_per_key(batch.filter(~is_late).select(*used), ["usage_id"], ["cargado_en"])
        append_batch(accepted, f"{base}/accepted", str(batch_id))

    run_until_done(stream_table(spark, root, "usage_records", max_files_per_trigger), handle, f"{base}/_checkpoint")
    accepted = read_appended(spark, f"{base}/accepted", T.StructType([USAGE[c] for c in used]))
    current = history.latest_per_key(accepted, ["usage_id"], ["cargado_en"])
    return current.groupBy(F.to_date("fecha").alias("dia"), route_norm().alias("ruta_norm")).agg(
        F.count(F.lit(1)).alias("registros"), F.sum("usos_pagos").alias("usos_pagos")
    )


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """Records held back as too late, with their delay in seconds."""
    return read_appended(spark, f"{out_root}/quarantine")


# model file catalog ---------------------------------------------------------

FILE_COUNTS = ["n_tablas", "n_columnas", "n_medidas", "n_relaciones"]


def file_counts(model_files: DataFrame) -> DataFrame:
    """What each distinct model file adds to its model's catalogue."""
    files = extract.distinct_files(model_files)
    lines = extract.to_lines(files)
    # Parsers give rows by model, so each file takes its own identity for a model's name.
    own = F.to_json(F.struct(*extract.FILE_KEY))
    files, lines = (df.withColumn("pbix_source", own) for df in (files.withColumn("_model", F.col("pbix_source")), lines))
    parts = {
        "n_tablas": extract.extract_tables(files),
        "n_columnas": extract.extract_columns(lines),
        "n_medidas": extract.extract_measures(lines),
        "n_relaciones": extract.extract_relationships(lines),
    }
    found = None
    for name, df in parts.items():
        part = df.select("pbix_source", F.lit(name).alias("what"))
        found = part if found is None else found.unionByName(part)
    counts = found.groupBy("pbix_source").agg(*(F.count_if(F.col("what") == n).alias(n) for n in parts))
    named = files.select("area_id", F.col("_model").alias("modelo"), "kind", "file_name", "pbix_source")
    return named.join(counts, "pbix_source", "left").na.fill(0, FILE_COUNTS).drop("pbix_source")


def stream_model_file_catalog(
    spark: SparkSession, root: str, out_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-model catalogue counts kept current as decomposed model files land.

    Every count is a sum over files, so each batch parses only its new files and
    appends what each adds.  A file that lands again counts once.
    """
    base = out_root or work_dir(spark, "stream_model_catalog")

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(file_counts(batch), f"{base}/files", str(batch_id))

    run_until_done(stream_table(spark, root, "model_files", max_files_per_trigger), handle, f"{base}/_checkpoint")
    schema = "area_id string, modelo string, kind string, file_name string, " + ", ".join(f"{c} long" for c in FILE_COUNTS)
    files = read_appended(spark, f"{base}/files", schema).distinct()
    return files.groupBy("area_id", F.col("modelo").alias("pbix_source")).agg(
        F.count(F.lit(1)).alias("archivos"), *(F.sum(c).alias(c) for c in FILE_COUNTS)
    )
