"""Transit usage analytics over paid-boarding records and the route change feed.

Aggregations are keyed by (day or month, route); Spark combines them
map-side, so the heavy route (a tenth of all rows) is reduced inside each
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeplan.functions.text import strip_ws

USAGE_COLUMNS = [
    "usage_id", "fecha", "ruta", "estacion", "tipologia", "medio_pago",
    "usos_pagos", "usos_total", "valor_recaudo", "cargado_en", "lote",
]


def route_norm(c="ruta") -> Column:
    """Route code trimmed and upper-cased, so ``t40 `` and ``T40`` meet."""
    return F.upper(strip_ws(c))


def daily_route_usage(latest: DataFrame) -> DataFrame:
    """Per day and route: records, paid and total boardings, revenue."""
    return (
        latest.groupBy(F.to_date("fecha").alias("dia"), route_norm().alias("ruta_norm"))
        .agg(
            F.count(F.lit(1)).alias("registros"),
            F.sum("usos_pagos").alias("usos_pagos"),
            F.sum("usos_total").alias("usos_total"),
            F.sum("valor_recaudo").alias("recaudo"),
        )
    )


def monthly_by_operator(with_version: DataFrame) -> DataFrame:
    """Per month and route operator valid at boarding time: records, paid boardings, routes."""
    return with_version.groupBy(
        F.trunc("fecha", "month").alias("mes"),
        F.coalesce(F.col("concesionario"), F.lit("SIN_VERSION")).alias("concesionario"),
    ).agg(
        F.count(F.lit(1)).alias("registros"),
        F.sum("usos_pagos").alias("usos_pagos"),
        F.count_distinct("ruta_norm").alias("rutas"),
    )


def monthly_by_class(with_version: DataFrame) -> DataFrame:
    """Per month and service class valid at boarding time: records, paid boardings, routes."""
    service = F.when(F.col("update_id").isNull(), F.lit("SIN_VERSION")).otherwise(F.col("clase_servicio"))
    return with_version.groupBy(F.trunc("fecha", "month").alias("mes"), service.alias("clase_servicio")).agg(
        F.count(F.lit(1)).alias("registros"),
        F.sum("usos_pagos").alias("usos_pagos"),
        F.count_distinct("ruta_norm").alias("rutas"),
    )


def late_arrival_profile(usage: DataFrame, threshold_seconds: int = 2 * 86400) -> DataFrame:
    """Per route: how many records arrive later than the threshold after their event time."""
    delay = F.timestamp_diff("SECOND", F.col("fecha"), F.col("cargado_en"))
    return (
        usage.select(route_norm().alias("ruta_norm"), delay.alias("retraso"), "lote")
        .groupBy("ruta_norm")
        .agg(
            F.count(F.lit(1)).alias("registros"),
            F.count_if(F.col("retraso") > threshold_seconds).alias("tardios"),
            F.max("retraso").cast("long").alias("max_retraso_segundos"),
            F.count_distinct("lote").alias("lotes"),
        )
        .select(
            "ruta_norm",
            "registros",
            "tardios",
            (F.col("tardios") / F.col("registros")).alias("pct_tardios"),
            "max_retraso_segundos",
            "lotes",
        )
    )


def payment_mix(latest: DataFrame) -> DataFrame:
    """Share of paid boardings per payment channel on each route."""
    medio = strip_ws("medio_pago")
    by_channel = (
        latest.filter(F.col("usos_pagos").isNotNull())
        .groupBy(
            route_norm().alias("ruta_norm"),
            F.when(medio.isNull() | (medio == ""), F.lit("DESCONOCIDO")).otherwise(F.upper(medio)).alias("medio"),
        )
        .agg(F.sum("usos_pagos").alias("usos_pagos"))
    )
    route_total = F.sum("usos_pagos").over(Window.partitionBy("ruta_norm"))
    return by_channel.withColumn(
        "participacion", F.when(route_total != 0, F.col("usos_pagos") / route_total)
    )


def anomaly_days(daily: DataFrame, min_days: int = 28, threshold: float = 5.0) -> DataFrame:
    """Route-days whose paid boardings sit far from the route's median day (median/MAD score).

    Medians are exact (``percentile`` interpolates the two middle values of
    an even count); a route has one value per day, so each group holds at
    most a few thousand values.
    """
    d = daily.filter(F.col("usos_pagos").isNotNull()).select("ruta_norm", "dia", "usos_pagos")
    med = d.groupBy("ruta_norm").agg(
        F.count(F.lit(1)).alias("n"), F.percentile(F.col("usos_pagos").cast("double"), 0.5).alias("mediana")
    ).filter(F.col("n") >= min_days)
    with_med = d.join(med, on="ruta_norm", how="inner")
    mad = with_med.groupBy("ruta_norm").agg(
        F.percentile(F.abs(F.col("usos_pagos") - F.col("mediana")), 0.5).alias("mad")
    )
    scored = with_med.join(mad, on="ruta_norm", how="inner").withColumn(
        "puntaje", (F.col("usos_pagos") - F.col("mediana")) / F.col("mad")
    )
    return scored.filter((F.col("mad") > 0) & (F.abs("puntaje") > threshold)).select(
        "ruta_norm", "dia", "usos_pagos", "mediana", "mad", "puntaje"
    )


def top_routes_by_month(daily: DataFrame, k: int = 5) -> DataFrame:
    """The k routes with most paid boardings in each month."""
    monthly = daily.groupBy(F.trunc("dia", "month").alias("mes"), "ruta_norm").agg(
        F.coalesce(F.sum("usos_pagos"), F.lit(0)).cast("long").alias("usos_pagos")
    )
    w = Window.partitionBy("mes").orderBy(F.desc("usos_pagos"), F.asc("ruta_norm"))
    return (
        monthly.withColumn("rango", F.row_number().over(w))
        .filter(F.col("rango") <= k)
        .select("mes", F.col("rango").cast("int").alias("rango"), "ruta_norm", "usos_pagos")
    )


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Null and duplicate statistics of a guessed key, in one pass.

    Rows are first grouped by all their columns (so identical rows are
    counted, not kept), then by key, then summed; no join between partial
    results is needed.
    """
    cols = df.columns
    by_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    key_null = F.lit(False)
    for k in keys:
        key_null = key_null | F.col(k).isNull()
    by_key = by_row.groupBy(*keys).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"), F.first(key_null).alias("_null")
    )
    return by_key.agg(
        F.sum("_rows").cast("long").alias("filas"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_rows"))), F.lit(0)).cast("long").alias("nulos"),
        F.count_if(~F.col("_null")).alias("claves_distintas"),
        F.count_if(~F.col("_null") & (F.col("_rows") > 1)).alias("claves_repetidas"),
        F.coalesce(F.sum(F.when(~F.col("_null") & (F.col("_rows") > 1), F.col("_rows"))), F.lit(0))
        .cast("long")
        .alias("filas_repetidas"),
        (F.sum("_rows") - F.sum("_distinct_rows")).cast("long").alias("filas_identicas"),
    )


def check_foreign_key(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Orphan statistics of a guessed foreign key; null keys are counted apart.

    The child is pre-aggregated to one row per key value before meeting the
    parent's distinct keys, so a hot key costs one row, not its row count.
    """
    per_key = child.groupBy(F.col(child_key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_key).alias("_k")).distinct().withColumn("_p", F.lit(True))
    joined = per_key.join(parents, on="_k", how="left")
    orphan = F.col("_k").isNotNull() & F.col("_p").isNull()
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("filas"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nulos"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("huerfanas"),
        F.count_if(orphan).alias("claves_huerfanas"),
    )
