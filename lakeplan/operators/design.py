"""Canonical model and design advice: entities, attributes, keys, partitioning, history, Bronze.

Same-named tables of different models pool their attributes: every lookup
from an entity to its attributes is keyed by (area_id, entidad).  Attributes
are always aggregated per entity *before* being joined back to entity
rows, so an entity shared by M models never produces M x attributes rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeplan import rules
from lakeplan.functions.labels import contains_any, entity_kind, is_key_candidate, is_temporal

ENTITY_KEY = ["area_id", "entidad"]


def canon_or_raw(canon: str, raw: str) -> Column:
    """The canonical name, or the raw name when the canonical one is null or empty."""
    return F.coalesce(F.nullif(F.col(canon), F.lit("")), F.col(raw))


def build_entities(tablas_norm: DataFrame) -> DataFrame:
    """One entity per source table per model, with its kind."""
    return (
        tablas_norm.select("area_id", "tabla", "tabla_canon", "tipo_canon", "pbix_source")
        .distinct()
        .select(
            "area_id",
            canon_or_raw("tabla_canon", "tabla").alias("entidad"),
            entity_kind("tipo_canon").alias("entidad_tipo"),
            "tabla",
            "tabla_canon",
            "tipo_canon",
            "pbix_source",
        )
    )


def build_attributes(columnas_norm: DataFrame) -> DataFrame:
    """Canonical attributes of every entity, with key-candidate flags."""
    return (
        columnas_norm.select(
            "area_id", "tabla", "columna", "tipo", "tabla_canon", "columna_canon", "tipo_dato_canon", "pbix_source"
        )
        .distinct()
        .select(
            "area_id",
            canon_or_raw("tabla_canon", "tabla").alias("entidad"),
            canon_or_raw("columna_canon", "columna").alias("atributo"),
            "tipo_dato_canon",
            "tipo",
            "tabla",
            "columna",
            "tabla_canon",
            "columna_canon",
            "pbix_source",
        )
        .withColumn("es_clave_candidata", is_key_candidate("atributo"))
        .select(
            "area_id", "entidad", "atributo", "tipo_dato_canon", "tipo", "es_clave_candidata",
            "tabla", "columna", "tabla_canon", "columna_canon", "pbix_source",
        )
    )


def build_relationships(relaciones_norm: DataFrame) -> DataFrame:
    """Canonical relationships between entities, distinct."""
    return (
        relaciones_norm.select(
            "area_id",
            canon_or_raw("tabla_origen_canon", "tabla_origen").alias("entidad_origen"),
            canon_or_raw("columna_origen_canon", "columna_origen").alias("atributo_origen"),
            canon_or_raw("tabla_destino_canon", "tabla_destino").alias("entidad_destino"),
            canon_or_raw("columna_destino_canon", "columna_destino").alias("atributo_destino"),
            "tipo_relacion_canon",
            "tipo_relacion",
            "tabla_origen",
            "columna_origen",
            "tabla_destino",
            "columna_destino",
            "pbix_source",
        ).distinct()
    )


METRICS = ("entidades", "atributos", "relaciones", "entidades_fact", "entidades_dimension")


def summarize(areas: DataFrame, entities: DataFrame, attributes: DataFrame, edges: DataFrame) -> DataFrame:
    """Row counts of the canonical model per area, zero-filled to five metrics."""
    e = entities.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("entidades"),
        F.count_if(F.col("entidad_tipo") == "fact").alias("entidades_fact"),
        F.count_if(F.col("entidad_tipo") == "dimension").alias("entidades_dimension"),
    )
    a = attributes.groupBy("area_id").agg(F.count(F.lit(1)).alias("atributos"))
    r = edges.groupBy("area_id").agg(F.count(F.lit(1)).alias("relaciones"))
    wide = areas.select("area_id").distinct().join(e, "area_id", "left").join(a, "area_id", "left").join(r, "area_id", "left")
    stacked = wide.select(
        "area_id",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metrica"), F.coalesce(F.col(m), F.lit(0)).cast("long").alias("valor")) for m in METRICS])
        ).alias("m"),
    )
    return stacked.select("area_id", "m.metrica", "m.valor")


def _pk_order() -> Column:
    """Sort struct whose minimum is an entity's primary key choice."""
    a = F.col("atributo")
    priority = (
        F.when((a == F.concat(F.lit("id_"), F.col("entidad"))) | (a == F.concat(F.col("entidad"), F.lit("_id"))), F.lit(0))
        .when(F.col("es_clave_candidata"), F.lit(1))
        .otherwise(F.lit(3))
    )
    return F.struct(
        priority.alias("p"),
        a.isNull().alias("a_null"),
        a.alias("a"),
        F.col("pbix_source").alias("m"),
        F.col("tipo_dato_canon").isNull().alias("t_null"),
        F.col("tipo_dato_canon").alias("t"),
    )


def _pk_columns(w: Column) -> list[Column]:
    return [
        w["a"].alias("pk_atributo"),
        w["t"].alias("pk_tipo_dato"),
        F.when(w["p"] <= 1, F.lit("alta")).otherwise(F.lit("media")).alias("pk_confianza"),
    ]


def infer_primary_keys(attributes: DataFrame) -> DataFrame:
    """One single-column key per entity, pooled across models.

    Priority 0 for ``id_<entidad>`` or ``<entidad>_id``, 1 for a key
    candidate, 3 otherwise; then the smallest attribute (nulls last), then
    model, then type (nulls last).  Implemented as the minimum of a sort
    struct, a partial aggregate that tolerates hot entities.
    """
    best = attributes.groupBy(*ENTITY_KEY).agg(F.min(_pk_order()).alias("w"))
    return best.select(*ENTITY_KEY, *_pk_columns(F.col("w")))


def infer_foreign_keys(edges: DataFrame, pks: DataFrame) -> DataFrame:
    """One foreign key per canonical edge, pointing at the parent's inferred key."""
    parents = pks.select(
        "area_id", F.col("entidad").alias("entidad_destino"), F.col("pk_atributo").alias("referencia_pk")
    )
    return (
        edges.select("area_id", "entidad_origen", "atributo_origen", "entidad_destino")
        .join(parents, on=["area_id", "entidad_destino"], how="left")
        .select(
            "area_id",
            F.col("entidad_origen").alias("entidad"),
            F.col("atributo_origen").alias("fk_atributo"),
            F.col("entidad_destino").alias("referencia_entidad"),
            "referencia_pk",
            F.when(F.col("referencia_pk").isNotNull(), F.lit("alta")).otherwise(F.lit("media")).alias("fk_confianza"),
        )
        .distinct()
    )


def flag_keys(attributes: DataFrame, pks: DataFrame, fks: DataFrame) -> DataFrame:
    """Mark attributes that are an inferred primary or foreign key; row count unchanged."""
    pk_pairs = pks.select(*ENTITY_KEY, F.col("pk_atributo").alias("atributo")).distinct().withColumn("es_pk", F.lit(True))
    fk_pairs = fks.select(*ENTITY_KEY, F.col("fk_atributo").alias("atributo")).distinct().withColumn("es_fk", F.lit(True))
    key = [*ENTITY_KEY, "atributo"]
    return (
        attributes.join(pk_pairs, on=key, how="left")
        .join(fk_pairs, on=key, how="left")
        .select(
            *attributes.columns,
            F.coalesce("es_pk", F.lit(False)).alias("es_pk"),
            F.coalesce("es_fk", F.lit(False)).alias("es_fk"),
        )
    )


def attribute_profile(
    attributes: DataFrame,
    top_k: int = 10,
    temporal_hints=rules.TEMPORAL_NAME_HINTS,
    scd2_hints=rules.SCD2_HINTS,
    scd1_hints=rules.SCD1_HINTS,
) -> DataFrame:
    """Per (area, entity): what partitioning and history advice need from its attributes.

    The same aggregation also picks the entity's primary key (``pk``), so a
    design overview needs no separate key aggregation.
    ``campos_relevantes`` keeps the ``top_k`` smallest non-null attribute
    names, duplicates from pooled models kept.  The limit is applied with a
    ranked window before ``collect_list`` (Spark pushes it below the shuffle
    as a group limit), so a popular entity never builds a large array.
    """
    low = F.lower(F.col("atributo"))
    temporal = is_temporal("atributo", "tipo_dato_canon", hints=temporal_hints)
    agg = attributes.groupBy(*ENTITY_KEY).agg(
        F.min(_pk_order()).alias("pk"),
        F.count(F.lit(1)).alias("n_atributos"),
        F.count_if(temporal).alias("n_temporales"),
        F.min(F.when(temporal, F.col("atributo"))).alias("columna_temporal"),
        F.coalesce(F.bool_or(contains_any(low, scd2_hints)), F.lit(False)).alias("pista_scd2"),
        F.coalesce(F.bool_or(contains_any(low, scd1_hints)), F.lit(False)).alias("pista_scd1"),
    )
    w = Window.partitionBy(*ENTITY_KEY).orderBy("atributo")
    top = (
        attributes.filter(F.col("atributo").isNotNull())
        .select(*ENTITY_KEY, "atributo", F.row_number().over(w).alias("rk"))
        .filter(F.col("rk") <= top_k)
        .groupBy(*ENTITY_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("rk", "atributo"))).alias("top"))
        .select(*ENTITY_KEY, F.array_join(F.transform("top", lambda t: t["atributo"]), ", ").alias("campos_relevantes"))
    )
    return agg.join(top, on=ENTITY_KEY, how="left")


PARTITION_REASONS = {
    "no_attributes": "La entidad no tiene atributos con que elegir una columna de particion",
    "no_temporal": "Ningun atributo de la entidad parece temporal",
    "fact": "Hecho con columna temporal: particion mensual por esa columna",
    "other": "Entidad no hecho con columna temporal: particion trimestral liviana",
}

HISTORY_REASONS = {
    "append_only": "Los hechos solo agregan filas nuevas",
    "scd2": "Hay atributos de vigencia o version: conservar cada version",
    "scd1": "Hay atributos de estado o actualizacion: conservar el valor vigente",
    "sin_historizacion": "No hay indicios de cambios que conservar",
}


def _partition_columns(kind: Column) -> dict[str, Column]:
    has_attrs = F.coalesce(F.col("n_atributos"), F.lit(0)) > 0
    has_temporal = F.coalesce(F.col("n_temporales"), F.lit(0)) > 0
    fact = F.lower(kind) == "fact"
    case = (
        F.when(~has_attrs, F.lit("no_attributes"))
        .when(~has_temporal, F.lit("no_temporal"))
        .when(fact, F.lit("fact"))
        .otherwise(F.lit("other"))
    )
    reasons = F.create_map(*[x for k, v in PARTITION_REASONS.items() for x in (F.lit(k), F.lit(v))])
    return {
        "estrategia": F.when(case == "fact", F.lit("particion_tiempo"))
        .when(case == "other", F.lit("particion_tiempo_liviana"))
        .otherwise(F.lit("sin_particion")),
        "columna_particion": F.when(case.isin("fact", "other"), F.col("columna_temporal")),
        "granularidad": F.when(case == "fact", F.lit("mensual")).when(case == "other", F.lit("trimestral")),
        "justificacion_particion": F.element_at(reasons, case),
    }


def _history_columns(kind: Column) -> dict[str, Column]:
    strategy = (
        F.when(F.lower(kind) == "fact", F.lit("append_only"))
        .when(F.coalesce(F.col("pista_scd2"), F.lit(False)), F.lit("scd2"))
        .when(F.coalesce(F.col("pista_scd1"), F.lit(False)), F.lit("scd1"))
        .otherwise(F.lit("sin_historizacion"))
    )
    reasons = F.create_map(*[x for k, v in HISTORY_REASONS.items() for x in (F.lit(k), F.lit(v))])
    return {"estrategia_historizacion": strategy, "justificacion_historia": F.element_at(reasons, strategy)}


def _with_profile(entities: DataFrame, profile: DataFrame) -> DataFrame:
    return entities.join(profile, on=ENTITY_KEY, how="left")


def recommend_partitioning(entities: DataFrame, profile: DataFrame) -> DataFrame:
    """Time partition advice for every entity row (duplicates are correct)."""
    cols = _partition_columns(F.col("entidad_tipo"))
    return _with_profile(entities, profile).select(
        "area_id",
        "entidad",
        "entidad_tipo",
        cols["estrategia"].alias("estrategia"),
        cols["columna_particion"].alias("columna_particion"),
        cols["granularidad"].alias("granularidad"),
        cols["justificacion_particion"].alias("justificacion"),
    )


def recommend_history(entities: DataFrame, profile: DataFrame) -> DataFrame:
    """History policy advice for every entity row."""
    cols = _history_columns(F.col("entidad_tipo"))
    return _with_profile(entities, profile).select(
        "area_id",
        "entidad",
        F.lower("entidad_tipo").alias("entidad_tipo"),
        cols["estrategia_historizacion"].alias("estrategia_historizacion"),
        cols["justificacion_historia"].alias("justificacion"),
        "campos_relevantes",
    )


def table_design_overview(entities: DataFrame, profile: DataFrame) -> DataFrame:
    """Per table of every model: kind, likely key, partitioning and history advice."""
    part = _partition_columns(F.col("entidad_tipo"))
    hist = _history_columns(F.col("entidad_tipo"))
    return (
        _with_profile(entities, profile)
        .select(
            "area_id",
            "pbix_source",
            "tabla",
            "entidad",
            "entidad_tipo",
            F.col("pk")["a"].alias("pk_atributo"),
            F.when(F.col("pk")["p"] <= 1, F.lit("alta")).when(F.col("pk").isNotNull(), F.lit("media")).alias("pk_confianza"),
            part["estrategia"].alias("estrategia"),
            part["columna_particion"].alias("columna_particion"),
            part["granularidad"].alias("granularidad"),
            hist["estrategia_historizacion"].alias("estrategia_historizacion"),
        )
    )


def bronze_objects(tablas_norm: DataFrame) -> DataFrame:
    """One Bronze landing object per source table per model."""
    return (
        tablas_norm.select("area_id", "tabla", "tabla_canon", "pbix_source")
        .distinct()
        .select(
            "area_id",
            F.concat(F.lit("bronze_"), canon_or_raw("tabla_canon", "tabla")).alias("bronze_objeto"),
            "tabla",
            "tabla_canon",
            "pbix_source",
            F.lit("snapshot").alias("modo_ingesta"),
            F.concat(F.col("pbix_source"), F.lit("::"), F.col("tabla")).alias("llave_trazabilidad"),
        )
    )


def bronze_columns(columnas_norm: DataFrame) -> DataFrame:
    """Bronze fields of every object: name, canonical type, raw values kept."""
    return (
        columnas_norm.select("area_id", "tabla", "columna", "tabla_canon", "columna_canon", "tipo_dato_canon", "pbix_source")
        .distinct()
        .select(
            "area_id",
            F.concat(F.lit("bronze_"), canon_or_raw("tabla_canon", "tabla")).alias("bronze_objeto"),
            canon_or_raw("columna_canon", "columna").alias("bronze_campo"),
            "tipo_dato_canon",
            "tabla",
            "columna",
            "pbix_source",
            F.lit(True).alias("preservar_raw"),
        )
    )


def attribute_type_conflicts(attributes: DataFrame) -> DataFrame:
    """Attributes declared with two or more canonical types within one entity."""
    return (
        attributes.filter(F.col("atributo").isNotNull() & F.col("tipo_dato_canon").isNotNull())
        .groupBy("area_id", "entidad", "atributo")
        .agg(
            F.sort_array(F.collect_set("tipo_dato_canon")).alias("tipos"),
            F.count_distinct("pbix_source").alias("n_modelos"),
        )
        .filter(F.size("tipos") >= 2)
    )


def pooled_entity_report(entities: DataFrame, attributes: DataFrame) -> DataFrame:
    """How many models and raw tables feed each entity, and whether they agree on its kind."""
    per_entity = entities.groupBy(*ENTITY_KEY).agg(
        F.count_distinct("pbix_source").alias("n_modelos"),
        F.count_distinct("tabla").alias("n_tablas_raw"),
        F.sort_array(F.collect_set("entidad_tipo")).alias("tipos"),
    )
    n_attr = attributes.groupBy(*ENTITY_KEY).agg(F.count(F.lit(1)).alias("n_atributos"))
    cond = (per_entity["area_id"] == n_attr["area_id"]) & per_entity["entidad"].eqNullSafe(n_attr["entidad"])
    return per_entity.join(n_attr, on=cond, how="left").select(
        per_entity["area_id"],
        per_entity["entidad"],
        "n_modelos",
        "n_tablas_raw",
        "tipos",
        F.coalesce(n_attr["n_atributos"], F.lit(0)).cast("long").alias("n_atributos"),
        (F.size("tipos") > 1).alias("conflicto"),
    )
