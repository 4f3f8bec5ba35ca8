"""What jobs write, and jobs over small made-up tables with known answers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import data_root, files_df, rows

from lakeplan.operators import extract, learn
from lakeplan.plans import corpus, design, learning, runs, usage
from lakeplan.sources.datasets import read_version
from lakeplan.sources.tables import TABLE_SCHEMAS


def land(spark, root, **tables) -> str:
    """Write made-up input tables into a folder."""
    for name, data in tables.items():
        spark.createDataFrame(data, TABLE_SCHEMAS[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return str(root)


def test_dictionary_sheets_are_written_also_when_empty(spark, tmp_path):
    text = "table Rutas\n\tcolumn id\n\t\tdataType: int64\n"
    root = land(spark, tmp_path / "in", model_files=[("A", "m", "table", "Rutas.tmdl", text, len(text), 1)])
    out = str(tmp_path / "out")
    sizes = {r["sheet"]: r["filas"] for r in corpus.export_model_dictionary(spark, root, out, "r1").collect()}
    assert (sizes["Tablas"], sizes["Columnas"], sizes["Medidas"], sizes["Relaciones"]) == (1, 1, 0, 0)
    assert rows(read_version(spark, out, "columnas", "r1"), "area_id", "tabla", "columna", "tipo") == [("A", "Rutas", "id", "int64")]
    measures = read_version(spark, out, "medidas", "r1")
    assert measures.columns == ["area_id", "pbix_source", "tabla", "medida", "dax"] and measures.isEmpty()


@pytest.mark.parametrize(
    ("job", "datasets"),
    [
        (design.consolidate_dictionaries, ["consolidado_columnas", "consolidado_tablas", "glosario", "diccionarios_huerfanos"]),
        (design.normalize_dictionary, ["normalizado_columnas", "normalizado_relaciones"]),
        (design.build_canonical_model, ["atributos", "entidades", "relaciones_canon", "resumen"]),
        (design.infer_keys, ["atributos_modelo", "claves_primarias", "claves_foraneas"]),
        (design.recommend_partitioning, ["particionado"]),
        (design.recommend_history, ["historizacion"]),
        (design.generate_bronze_spec, ["bronze_columnas", "bronze_objetos"]),
        (runs.update_extract_state, ["extract_state"]),
    ],
)
def test_design_jobs_write_a_version(spark, sf0001, tmp_path, job, datasets):
    returned = job(spark, sf0001, out_root=str(tmp_path), run_id="r1")
    for name in datasets:
        assert read_version(spark, str(tmp_path), name, "r1").columns
    assert rows(read_version(spark, str(tmp_path), datasets[0], "r1").selectExpr("to_json(struct(*))")) == rows(returned.selectExpr("to_json(struct(*))"))


def test_second_refresh_skips_what_the_first_finished(spark, tmp_path):
    # "hecha" is decomposed, "vacia" has no tables and "nueva" is newer than its decomposition.
    models = ["hecha", "vacia", "nueva"]
    listing = [(f"/a/{m}.pbix", "A", f"{m}.pbix", 10, 500) for m in models]
    folders = [("A", "hecha", 1, True, 600, 600), ("A", "vacia", 1, False, 600, 600), ("A", "nueva", 1, True, 400, 400)]
    files = [("A", m, "table", "Rutas.tmdl", "", 0, 1) for m in models]
    state = [("hecha.pbix", "A", "/a/hecha.pbix", 9, 300, dt.datetime(2025, 1, 1))]
    root = land(spark, tmp_path / "in", model_listing=listing, extract_folders=folders, model_files=files, extract_state=state, dict_tables=[])
    out = str(tmp_path / "out")
    assert all(r["reprocessed"] for r in runs.incremental_catalog_refresh(spark, root, out, "r1").collect())
    sheet = read_version(spark, out, "tablas", "r1")
    assert rows(sheet, "pbix_source") == [("hecha",), ("nueva",)]

    stored = [(r["area_id"], r["pbix_source"], "20260101_000000", r["tabla"], r["tipo"]) for r in sheet.collect()]
    signed = [tuple(r) for r in read_version(spark, out, "extract_state", "r1").select(TABLE_SCHEMAS["extract_state"].fieldNames()).collect()]
    again = land(spark, tmp_path / "again", model_listing=listing, extract_folders=folders, model_files=files, extract_state=signed, dict_tables=stored)
    second = rows(runs.incremental_catalog_refresh(spark, again, out, "r2"), "pbix_source", "action", "reprocessed")
    assert second == [("hecha", "reuse", False), ("nueva", "stale", True), ("vacia", "stale", True)]


def test_data_sources_of_tables(spark):
    # made-up queries; the hosts do not exist
    text = (
        'Source = Sql.Database ( "host ""a""",\n "db"),\n'
        '  // Old = Sql.Database("gone", "db")\n'
        'Again = Sql.Database("host ""a""", "db"), Own = MySql.Database("no"), File = File.Contents("c:\\x.csv")\n'
        'Empty = Odbc.DataSource("dsn", ""), Variable = Web.Contents(url)'
    )
    files = files_df(spark, [("table", "T.tmdl", text), ("table", "Calc.tmdl", ""), ("table", "LocalDateTable_1.tmdl", text)])
    found = {tuple(r) for r in extract.extract_data_sources(files).select("tabla", "conector", "origen", "base").collect()}
    assert found == {
        ("T", "Sql.Database", 'host "a"', "db"),
        ("T", "File.Contents", "c:\\x.csv", None),
        ("T", "Odbc.DataSource", "dsn", ""),
        ("Calc", None, None, None),
    }


@pytest.fixture(scope="module")
def transit(spark, tmp_path_factory) -> str:
    """Made-up boardings on a route that changes its class in March, and on an unknown route."""
    def boarding(key, month, route, paid, loaded=20, medium=" qr"):
        return (key, dt.datetime(2025, month, 10), route, None, "BUS", medium, paid, 9, 1.0, dt.datetime(2025, month, loaded), "l")

    def change(key, month, service):
        when = dt.datetime(2025, month, 1)
        return (key, "T1", "Ruta", service, "X", "ACTIVA", when.date(), when)

    boardings = [boarding(1, 1, "T1", 1), boarding(2, 2, "t1 ", 5), boarding(2, 2, "t1 ", 7, 21), boarding(3, 3, "T1", None, medium=" "), boarding(4, 3, "Z9", -2)]
    root = tmp_path_factory.mktemp("transit")
    return land(spark, root, usage_records=[*boardings, boardings[0]], route_updates=[change(11, 2, "TRONCAL"), change(12, 3, "ZONAL")])


def test_usage_by_the_class_valid_at_the_time(spark, transit):
    assert set(map(tuple, usage.route_usage_by_class(spark, transit).collect())) == {
        (dt.date(2025, 1, 1), "SIN_VERSION", 1, 1, 1),
        (dt.date(2025, 2, 1), "TRONCAL", 1, 7, 1),
        (dt.date(2025, 3, 1), "ZONAL", 1, None, 1),
        (dt.date(2025, 3, 1), "SIN_VERSION", 1, -2, 1),
    }


def test_silver_usage_keeps_unknown_routes_apart(spark, transit, tmp_path):
    out = str(tmp_path)
    for _ in range(2):
        got = rows(usage.build_silver_usage(spark, transit, out), "usage_id", "ruta", "usos_pagos", "version_ruta", "particion", "destino")
        assert got == [
            (1, "T1", 1, None, dt.date(2025, 1, 1), "silver"),
            (2, "T1", 7, 11, dt.date(2025, 2, 1), "silver"),
            (3, "T1", None, 12, dt.date(2025, 3, 1), "silver"),
            (4, "Z9", -2, None, dt.date(2025, 3, 1), "cuarentena"),
        ]
    assert rows(spark.read.parquet(f"{out}/quarantine_usage"), "usage_id") == [(4,)]
    assert sorted(p for p in os.listdir(f"{out}/silver_usage") if "=" in p) == [f"particion=2025-0{m}-01" for m in (1, 2, 3)]
    assert {r[0] for r in spark.read.parquet(f"{out}/silver_usage").select("medio_pago").collect()} == {"QR", None}


def test_names_are_dealt_into_equal_folds(spark):
    names = spark.createDataFrame([(f" Tabla {i % 103} ",) for i in range(300)], "tabla string")
    folds = learn.name_folds(names, seed=3)
    assert folds.count() == 103 == folds.select("name").distinct().count()
    assert sorted(r["count"] for r in folds.groupBy("fold").count().collect()) == [20, 20, 21, 21, 21]


def test_classes_of_unseen_names_are_predicted(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.01")
    out = learning.predict_table_class(spark, root, out_root=str(tmp_path))
    report = learning.read_metrics(spark, str(tmp_path))
    assert report["accuracy"] >= max(0.75, report["majority_accuracy"])
    assert out.count() == corpus.extract_tables(spark, root).count()
