"""Parsers on small model files of an observatory, written for these tests."""

from __future__ import annotations

import pytest
from helpers import files_df, rows

from lakeplan.operators import catalog, extract

STARS = """table Estrellas

    column 'Brillo medio'
        dataType: double
        summarizeBy: none
    column Nombre
    column Lejanía = [Paralaje] ^ -1
        dataType: decimal
    measure 'Más brillante' =
            MINX(Estrellas,
                [Brillo medio])
        formatString: 0.0
    measure Cuenta
        expression: = COUNTROWS(Estrellas)
        displayFolder: (otros)
    measure Rota
        expression: = MAX(Estrellas[Brillo medio]
"""
LINKS = """relationship 1
    fromColumn: Noches.'Estrella vista'
    toColumn: Estrellas[Nombre]
relationship 2
    fromColumn: Noches.Día
    fromColumn: 'Noches'.Fecha
    toColumn: LocalDateTable_9f.Date
relationship 3
    toColumn: Estrellas.Nombre
    fromColumn:
    toColumn: Estrellas.Nombre
    fromColumn: Cúpula
    toColumn: 'Mi.Sitio'.'Id'
"""


def parse(spark, files):
    f = extract.distinct_files(files_df(spark, files))
    return f, extract.to_lines(f)


@pytest.fixture(scope="module")
def observatory(spark):
    files = [("table", n, STARS) for n in ("Estrellas.tmdl", "LocalDateTable_9f.tmdl")]
    return parse(spark, [*files, ("relationships", "relationships.tmdl", LINKS), files[0]])


def test_a_table_is_a_file_name(spark):
    names = [".Oculta.tmdl", "_Medidas.tmdl", "Órbita 2.tmdl", "LocalDateTableX.tmdl", "DateTableTemplate.tmdl", "A.TMDL", "B.tmdl.old", "C.tmdl.tmdl"]
    f, _ = parse(spark, [("table", n, "") for n in names] + [("relationships", "D.tmdl", "")])
    assert rows(extract.extract_tables(f), "tabla") == [(".Oculta",), ("C",), ("_Medidas",), ("Órbita 2",)]


def test_columns_take_the_type_that_follows_them(observatory):
    # A column without a type is lost, and technical tables have no columns.
    got = rows(extract.extract_columns(observatory[1]), "tabla", "columna", "tipo")
    assert got == [("Estrellas", "'Brillo medio'", "double"), ("Estrellas", "Lejanía = [Paralaje] ^ -1", "decimal")]


def test_a_measure_can_give_a_column_its_type(spark):
    _, lines = parse(spark, [("table", "T.tmdl", "\tcolumn masa\r\n\tmeasure m\r\n\t\tdataType: int64 dataType: x\r\n")])
    assert rows(extract.extract_columns(lines), "columna", "tipo") == [("masa", "int64")]


def test_measures_end_at_the_first_closing_line(observatory):
    # An expression line never closes, so the second measure ends at its folder; the last one stays open.
    got = rows(extract.extract_measures(observatory[1]).filter("tabla = 'Estrellas'"), "medida", "dax")
    assert got == [("'Más brillante' =", "MINX(Estrellas, [Brillo medio])"), ("Cuenta", "COUNTROWS(Estrellas) displayFolder: (otros)")]
    # Technical tables keep theirs.
    assert extract.extract_measures(observatory[1]).filter("tabla != 'Estrellas'").count() == 2


def test_edges_pair_the_last_reference_with_the_next(observatory):
    edges = catalog.classify_relationships(extract.extract_relationships(observatory[1]))
    assert rows(edges, "tabla_origen", "columna_origen", "tabla_destino", "columna_destino", "tipo_relacion") == [
        ("Cúpula", "", "Mi.Sitio", "Id", "negocio"),
        ("Noches", "Estrella vista", "Estrellas", "Nombre", "negocio"),
        ("Noches", "Fecha", "LocalDateTable_9f", "Date", "tecnica"),
    ]


def test_classes_reach_the_columns(observatory):
    files, lines = observatory
    classes = catalog.classify_tables(extract.extract_tables(files))
    assert rows(classes, "tabla", "tipo") == [("Estrellas", "OTRO")]
    assert rows(catalog.classify_columns(extract.extract_columns(lines), classes), "tipo_tabla") == [("OTRO",)] * 2
