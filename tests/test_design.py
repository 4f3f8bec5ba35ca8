"""Canonical model and design advice on small dictionaries built in the tests."""

from __future__ import annotations

from helpers import rows

from lakeplan.operators import design, dictionary
from lakeplan.sources.tables import TABLE_SCHEMAS

STAMP = "20250101_000000"


def orchard(spark, models=("huerta",)):
    """Dictionary sheets of an orchard: harvests by plot, plots with a season, and a note table without columns."""
    tables, columns, edges = [], [], []
    for m in models:
        tables += [("A", m, STAMP, t, c) for t, c in (("Cosecha Fruta", "hecho"), ("Parcela", " Dimension "), ("Avisos", "OTRO"))]
        columns += [
            ("A", m, STAMP, *c)
            for c in (
                ("Cosecha Fruta", "Kilos", "Decimal Number", "hecho"),
                ("Cosecha Fruta", "Parcela ID", "int64", "hecho"),
                ("Cosecha Fruta", "Periodo", "text", "hecho"),
                ("Parcela", "Parcela_Id", "int64", None),
                ("Parcela", "Inicio Riego", "date", None),
                ("Parcela", "Riego", "true/false", None),
                ("Parcela", "", "string", None),
            )
        ]
        edges += [
            ("A", m, STAMP, "Cosecha Fruta", "Parcela ID", "Parcela", "Parcela_Id", "Negocio"),
            ("A", m, STAMP, "Parcela", "Riego", "Bombas", "Id", "negocio"),
        ]
    t = spark.createDataFrame(tables, TABLE_SCHEMAS["dict_tables"])
    c = spark.createDataFrame(columns, TABLE_SCHEMAS["dict_columns"])
    r = spark.createDataFrame(edges, TABLE_SCHEMAS["dict_relationships"])
    listing = spark.createDataFrame([(f"/x/{m}.pbix", "A", f"{m}.pbix", 1, 1) for m in models], TABLE_SCHEMAS["model_listing"])
    sel = dictionary.selected_workbooks(dictionary.live_dictionaries(dictionary.workbooks(t, c, r), listing))
    tn = dictionary.normalize_tables(dictionary.consolidate(t, sel, dictionary.SHEET_COLUMNS["tablas"]))
    cn = dictionary.normalize_columns(dictionary.consolidate(c, sel, dictionary.SHEET_COLUMNS["columnas"]))
    rn = dictionary.normalize_relationships(dictionary.consolidate(r, sel, dictionary.SHEET_COLUMNS["relaciones"]))
    return tn, cn, rn


def test_keys_of_an_orchard(spark):
    _, cn, rn = orchard(spark)
    attrs = design.build_attributes(cn)
    pks = design.infer_primary_keys(attrs)
    assert rows(pks, "entidad", "pk_atributo", "pk_tipo_dato", "pk_confianza") == [
        ("cosecha_fruta", "parcela_id", "bigint", "alta"),
        ("parcela", "parcela_id", "bigint", "alta"),
    ]
    fks = design.infer_foreign_keys(design.build_relationships(rn), pks)
    assert rows(fks, "entidad", "fk_atributo", "referencia_entidad", "referencia_pk", "fk_confianza") == [
        ("cosecha_fruta", "parcela_id", "parcela", "parcela_id", "alta"),
        ("parcela", "riego", "bombas", None, "media"),
    ]
    flagged = design.flag_keys(attrs, pks, fks)
    assert flagged.count() == 7
    assert rows(flagged.filter("es_pk and es_fk"), "entidad", "atributo") == [("cosecha_fruta", "parcela_id")]


def test_advice_and_bronze_of_an_orchard(spark):
    tn, cn, rn = orchard(spark)
    entities, attrs = design.build_entities(tn), design.build_attributes(cn)
    profile = design.attribute_profile(attrs)
    part = {r["entidad"]: r for r in design.recommend_partitioning(entities, profile).collect()}
    policy = {r["entidad"]: r for r in design.recommend_history(entities, profile).collect()}
    found = {
        e: (part[e]["estrategia"], part[e]["columna_particion"], policy[e]["estrategia_historizacion"], policy[e]["campos_relevantes"]) for e in part
    }
    assert found == {
        "cosecha_fruta": ("particion_tiempo", "periodo", "append_only", "kilos, parcela_id, periodo"),
        "parcela": ("particion_tiempo_liviana", "inicio_riego", "scd2", "inicio_riego, parcela_id, riego"),
        "avisos": ("sin_particion", None, "sin_historizacion", None),
    }
    summary = design.summarize(tn.select("area_id"), entities, attrs, design.build_relationships(rn))
    assert dict(rows(summary, "metrica", "valor")) == {
        "entidades": 3, "atributos": 7, "relaciones": 2, "entidades_fact": 1, "entidades_dimension": 1,
    }
    objects = design.bronze_objects(tn).filter("tabla = 'Cosecha Fruta'")
    assert rows(objects, "bronze_objeto", "llave_trazabilidad", "modo_ingesta") == [("bronze_cosecha_fruta", "huerta::Cosecha Fruta", "snapshot")]


def test_pooled_entities_keep_duplicate_rows(spark):
    tn, cn, _ = orchard(spark, models=("m1", "m2"))
    profile = design.attribute_profile(design.build_attributes(cn))
    hist = design.recommend_history(design.build_entities(tn), profile).filter("entidad = 'cosecha_fruta'")
    assert rows(hist, "campos_relevantes") == [("kilos, kilos, parcela_id, parcela_id, periodo, periodo",)] * 2


def test_primary_key_priority(spark):
    attrs = spark.createDataFrame(
        [("A", "vivero", a, "bigint", "int64", "vivero", a, "vivero", a, "m") for a in ("clave", "vivero_id", "id_vivero")],
        "area_id string, entidad string, atributo string, tipo_dato_canon string, tipo string, tabla string, columna string, tabla_canon string, columna_canon string, pbix_source string",
    )
    from lakeplan.functions import is_key_candidate

    attrs = attrs.withColumn("es_clave_candidata", is_key_candidate("atributo"))
    assert rows(design.infer_primary_keys(attrs), "pk_atributo", "pk_confianza") == [("id_vivero", "alta")]


def test_partition_and_history_edge_cases(spark):
    attrs = spark.createDataFrame(
        [("A", "e", a, t, False, "m") for a, t in (("mesa", "string"), ("ts", "timestamp"), ("definicion", "string"), ("estado", "string"))],
        "area_id string, entidad string, atributo string, tipo_dato_canon string, es_clave_candidata boolean, pbix_source string",
    )
    entities = spark.createDataFrame([("A", "e", "referencia")], "area_id string, entidad string, entidad_tipo string")
    profile = design.attribute_profile(attrs)
    assert rows(design.recommend_partitioning(entities, profile), "columna_particion", "granularidad") == [("mesa", "trimestral")]
    assert rows(design.recommend_history(entities, profile), "estrategia_historizacion") == [("scd2",)]


def test_conform_and_union_catalogs(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    a = spark.createDataFrame([("A", "m", "t1")], "area_id string, pbix_source string, tabla string")
    b = spark.createDataFrame([("A", "n", "t2", "HECHO")], "area_id string, pbix_source string, tabla string, tipo string")
    both = dictionary.union_catalogs(a, b)
    assert rows(both, "tabla", "tipo") == [("t1", None), ("t2", "HECHO")]
    schema = StructType([StructField("tabla", StringType()), StructField("n", LongType())])
    conformed = dictionary.conform(b, schema)
    assert conformed.schema == schema and rows(conformed) == [("t2", None)]
