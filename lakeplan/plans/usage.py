"""Jobs over transit usage records and the route change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeplan.functions.text import strip_ws
from lakeplan.operators import history, materialize, usage
from lakeplan.session import stage, work_dir
from lakeplan.sources import snapshots
from lakeplan.sources.tables import TABLE_SCHEMAS, read_table, read_whole_table

USAGE_KEY = ["usage_id"]
ROUTE_TRACKED = ["nombre_ruta", "clase_servicio", "concesionario", "estado"]


def _usage(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "usage_records")


def latest_usage(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The latest corrected version of every usage record; only the key and ``columns`` are shuffled, if any are given."""
    records = _usage(spark, root)
    if columns:
        records = records.select(*USAGE_KEY, *columns, "cargado_en")
    return history.latest_per_key(records, USAGE_KEY, ["cargado_en"])


def usage_latest_correction(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Type 1 usage table: one row per usage_id, the version loaded last.

    The result is published as a new version of the current table (under
    ``table_root``, or a fresh folder in the shared work area) and read back.
    """
    table_root = table_root or work_dir(spark, "usage_current")
    snapshots.publish_snapshot(latest_usage(spark, root), table_root)
    return snapshots.read_snapshot(spark, table_root)


def daily_route_usage(spark: SparkSession, root: str) -> DataFrame:
    """Daily paid and total boardings and revenue per route, after corrections."""
    return usage.daily_route_usage(latest_usage(spark, root, "fecha", "ruta", "usos_pagos", "usos_total", "valor_recaudo"))


def route_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Full validity history of every route from its change feed."""
    versions = history.scd2(
        read_table(spark, root, "route_updates"),
        keys=["ruta"],
        order=["actualizado_en", "update_id"],
        tracked=ROUTE_TRACKED,
        valid_from="actualizado_en",
    )
    return versions.select("ruta", "update_id", *ROUTE_TRACKED, "valid_from", "valid_to", "is_current")


def route_scd1(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every route: its latest update."""
    return history.latest_per_key(
        read_table(spark, root, "route_updates").distinct(), ["ruta"], ["actualizado_en", "update_id"]
    ).select("ruta", "update_id", *ROUTE_TRACKED, "vigencia_desde", "actualizado_en")


def _with_route_version(spark: SparkSession, root: str, facts: DataFrame) -> DataFrame:
    facts = facts.withColumn("ruta_norm", usage.route_norm())
    return history.as_of_join(
        facts,
        route_scd2(spark, root),
        fact_key="ruta_norm",
        version_key="ruta",
        event_time="fecha",
        keep=["update_id", "concesionario", "clase_servicio", "estado"],
    )


def route_version_at_usage(spark: SparkSession, root: str) -> DataFrame:
    """Every usage record with the route version valid at its event time."""
    facts = _usage(spark, root).select("usage_id", "cargado_en", "fecha", "ruta")
    return _with_route_version(spark, root, facts).select(
        "usage_id", "cargado_en", "fecha", "ruta_norm", "update_id", "concesionario", "clase_servicio", "estado"
    )


def monthly_usage_by_operator(spark: SparkSession, root: str) -> DataFrame:
    """Monthly paid boardings per operator valid when each boarding happened."""
    facts = latest_usage(spark, root, "fecha", "ruta", "usos_pagos").drop("cargado_en")
    return usage.monthly_by_operator(_with_route_version(spark, root, facts))


def route_usage_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Monthly paid boardings per service class valid when each boarding happened."""
    facts = latest_usage(spark, root, "fecha", "ruta", "usos_pagos").drop("cargado_en")
    return usage.monthly_by_class(_with_route_version(spark, root, facts))


def build_silver_usage(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Carry boardings and route changes through Bronze into a fact table and a route history.

    Under ``out_root`` (default: a fresh folder in the shared work area) this
    writes every landed row of both inputs, the type 2 history of the routes, the
    corrected boardings by month, and apart from them, in quarantine, those whose
    route is unknown.  It returns the boardings of both tables.
    """
    out_root = (out_root or work_dir(spark, "silver_usage")).rstrip("/")
    for name in ("usage_records", "route_updates"):
        snapshots.publish_snapshot(materialize.land_bronze(read_whole_table(spark, root, name), "transito", name), f"{out_root}/bronze_{name}")
    snapshots.publish_snapshot(route_scd2(spark, root), f"{out_root}/silver_routes")

    known = read_table(spark, root, "route_updates").select(F.col("ruta").alias("ruta_norm")).distinct().withColumn("_known", F.lit(True))
    medio = F.upper(strip_ws("medio_pago"))
    boardings = _with_route_version(spark, root, latest_usage(spark, root)).join(known, "ruta_norm", "left")
    columns = TABLE_SCHEMAS["usage_records"].fieldNames()
    boardings = boardings.withColumns({"ruta": F.col("ruta_norm"), "medio_pago": F.when(medio != "", medio)}).select(
        *columns,
        F.col("update_id").alias("version_ruta"),
        F.trunc("fecha", "month").alias("particion"),
        F.when(F.col("_known"), F.lit("silver")).otherwise(F.lit("cuarentena")).alias("destino"),
    )
    boardings = stage(boardings, "boardings")
    facts, quarantine = f"{out_root}/silver_usage", f"{out_root}/quarantine_usage"
    materialize.write_partitioned(boardings.filter("destino = 'silver'"), facts, "particion")
    boardings.filter("destino = 'cuarentena'").write.mode("overwrite").parquet(quarantine)
    written = spark.read.schema(boardings.schema)
    return written.parquet(facts).select(*boardings.columns).unionByName(written.parquet(quarantine))


def late_arrival_profile(spark: SparkSession, root: str, threshold_days: int = 2) -> DataFrame:
    """Per route: how late records arrive relative to their event time."""
    return usage.late_arrival_profile(_usage(spark, root), threshold_days * 86400)


def payment_mix_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Share of paid boardings per payment channel on each route."""
    return usage.payment_mix(latest_usage(spark, root, "ruta", "medio_pago", "usos_pagos"))


def usage_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    """Route-days far from the route's typical day."""
    return usage.anomaly_days(daily_route_usage(spark, root))


def top_routes_by_month(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k routes with most paid boardings in each month."""
    return usage.top_routes_by_month(daily_route_usage(spark, root), k)


def check_usage_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """How far usage_id is from being a primary key."""
    return usage.check_primary_key(_usage(spark, root), USAGE_KEY)


def check_usage_route_fk(spark: SparkSession, root: str) -> DataFrame:
    """Orphan route codes of usage records against the route feed (exact match)."""
    return usage.check_foreign_key(_usage(spark, root), "ruta", read_table(spark, root, "route_updates"), "ruta")


def catalog_from_schemas(
    spark: SparkSession, root: str, area_id: str = "DATOS", pbix_source: str = "lakehouse"
) -> DataFrame:
    """Catalog rows describing the usage and route tables, from their schemas."""
    tables = {name: read_whole_table(spark, root, name) for name in ("usage_records", "route_updates")}
    return materialize.catalog_from_schemas(spark, tables, area_id, pbix_source)


def land_bronze_usage(
    spark: SparkSession, root: str, fuente: str = "transito", table_root: str | None = None
) -> DataFrame:
    """Usage records landed in Bronze, published as an atomic snapshot and read back."""
    bronze = materialize.land_bronze(read_whole_table(spark, root, "usage_records"), fuente, "usage_records")
    table_root = table_root or work_dir(spark, "bronze_usage_records")
    snapshots.publish_snapshot(bronze, table_root)
    return snapshots.read_snapshot(spark, table_root)


def partition_usage_monthly(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Usage records written partitioned by the month of their event time, read back."""
    path = path or work_dir(spark, "usage_by_month")
    df = materialize.with_month_partition(_usage(spark, root), "fecha")
    materialize.write_partitioned(df, path, "particion")
    cols = TABLE_SCHEMAS["usage_records"].fieldNames()
    return spark.read.parquet(path).select(*cols, F.col("particion").cast("date").alias("particion"))


def append_usage_batch(
    spark: SparkSession, root: str, cutoff: str = "2025-07-01 00:00:00", table_root: str | None = None
) -> DataFrame:
    """Append-only usage fact table: records loaded before ``cutoff`` form the table,
    the rest arrive as one batch that adds only unseen usage ids."""
    records = _usage(spark, root)
    before = F.col("cargado_en") < F.lit(cutoff).cast("timestamp_ntz")
    table_root = table_root or work_dir(spark, "usage_append_only")
    for part in (before, ~before):
        # A table that is there already only grows, whatever it was made from.
        batches = snapshots.appended_batches(spark, table_root)
        target = snapshots.read_appended(spark, table_root) if batches else spark.createDataFrame([], TABLE_SCHEMAS["usage_records"])
        snapshots.append_batch(history.append_only(target, records.filter(part), USAGE_KEY, ["cargado_en"]), table_root, str(len(batches)))
    return snapshots.read_appended(spark, table_root)


def approx_distinct_usage_per_route_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct usage ids per route and month."""
    return _usage(spark, root).groupBy(
        F.trunc("fecha", "month").alias("mes"), usage.route_norm().alias("ruta_norm")
    ).agg(F.approx_count_distinct("usage_id", rsd).cast("double").alias("distintos_aprox"))


def approx_usage_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of paid boardings per record on each route."""
    q = F.percentile_approx("usos_pagos", [0.5, 0.9, 0.99], accuracy)
    return (
        latest_usage(spark, root, "ruta", "usos_pagos")
        .filter(F.col("usos_pagos").isNotNull())
        .groupBy(usage.route_norm().alias("ruta_norm"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("ruta_norm", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_top_routes(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``min_share`` of all usage records, with their share.

    Per-route counts are combined map-side, so the result of the shuffle is
    one row per route; the total is a window over that small result.
    """
    counts = _usage(spark, root).groupBy(usage.route_norm().alias("ruta_norm")).agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.select("ruta_norm", share.alias("cuota_aprox")).filter(F.col("cuota_aprox") >= min_share)


def forecast_route_usage(spark: SparkSession, root: str, horizon_days: int = 28, weeks: int = 8) -> DataFrame:
    """Daily paid boardings per route forecast for the next ``horizon_days``.

    Seasonal by weekday: each future day gets the mean of the same weekday
    over the route's last ``weeks`` weeks of history (a robust baseline for
    transit demand, which repeats weekly).  Routes and their history are
    aggregated per route; the future calendar is generated per route with a
    sequence, never by joining with a global table.
    """
    daily = daily_route_usage(spark, root).filter(F.col("usos_pagos").isNotNull()).select("ruta_norm", "dia", "usos_pagos")
    last = daily.groupBy("ruta_norm").agg(F.max("dia").alias("ultimo_dia"))
    recent = daily.join(last, on="ruta_norm").filter(F.col("dia") > F.date_sub(F.col("ultimo_dia"), 7 * weeks))
    by_dow = recent.groupBy("ruta_norm", F.dayofweek("dia").alias("dow")).agg(
        F.avg("usos_pagos").alias("pronostico"), F.count(F.lit(1)).alias("semanas_base")
    )
    # The coming days begin after the last day of all data, also for routes that stopped earlier.
    ahead = last.withColumn("hoy", F.max("ultimo_dia").over(Window.partitionBy()))
    future = ahead.select(
        "ruta_norm", F.explode(F.sequence(F.date_add("hoy", 1), F.date_add("hoy", horizon_days))).alias("dia")
    ).withColumn("dow", F.dayofweek("dia"))
    return future.join(by_dow, on=["ruta_norm", "dow"], how="left").select(
        "ruta_norm", "dia", "pronostico", F.coalesce("semanas_base", F.lit(0)).cast("long").alias("semanas_base")
    )
