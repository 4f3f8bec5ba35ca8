"""Scalar rules: identifiers, types, DAX cleaning, references and class labels."""

from __future__ import annotations

import pytest

from lakeplan.functions import (
    clean_dax,
    entity_kind,
    is_key_candidate,
    is_temporal,
    normalize_identifier,
    normalize_text,
    normalize_type,
    split_reference,
    strip_ws,
    table_class,
)


def one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(col("x").alias("y")).first()["y"]


@pytest.mark.parametrize(
    "raw, expected",
    [("Peso (kg)", "peso_kg"), ("'3 Lotes'", "3_lotes"), ("¿?", ""), ("FechaVuelo", "fechavuelo"), ("Ración Día", "raci_n_d_a"), (None, None)],
)
def test_normalize_identifier(spark, raw, expected):
    assert one(spark, normalize_identifier, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("Whole Number", "bigint"), ("wholeNumber", "wholenumber"), ("  Int64 ", "bigint"), ("dateTime", "timestamp"),
     ("Fixed  Decimal Number", "decimal(38,10)"), ("Currency", "decimal(18,4)"), ("raro", "raro"), (None, None)],
)
def test_normalize_type(spark, raw, expected):
    assert one(spark, normalize_type, raw) == expected


def test_strip_and_collapse_use_unicode_white_space(spark):
    assert one(spark, strip_ws, " \t x  y 　") == "x  y"
    assert one(spark, normalize_text, " a  \t b ") == "a b"


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("=  = MAX(Colmenas[Miel]) changedProperty = Name", "MAX(Colmenas[Miel])"),
        ("\"sin dataType\" & [Peso]", '"sin'),
        ("x annotation y column z", "x"),
        ("= =  ", ""),
    ],
)
def test_clean_dax(spark, raw, expected):
    assert one(spark, clean_dax, raw) == expected


@pytest.mark.parametrize(
    "ref, table, column",
    [
        ("'Colmena Norte' [ 'Miel kg' ]", "Colmena Norte", "Miel kg"),
        ("Apiario.Zona", "Apiario", "Zona"),
        ("Floración", "Floración", ""),
        ("'Sin Punto'", "'Sin Punto'", ""),
        ("T.'a.b'", "T.'a", "b'"),
        ("T..[c]", "T", "c"),
        ("", "", ""),
    ],
)
def test_split_reference(spark, ref, table, column):
    r = one(spark, split_reference, ref)
    assert (r["table"], r["column"]) == (table, column)


@pytest.mark.parametrize(
    "name, expected",
    [("Flota de Barcos", "HECHO"), ("Fecha de Poda", "DIMENSION"), ("Colmenas", "OTRO"),
     ("Miel y Nieve", "HECHO"), ("ACTCDE", "DIMENSION"), ("actcde", "OTRO")],
)
def test_table_class(spark, name, expected):
    assert one(spark, table_class, name) == expected


def test_table_class_keywords_are_parameters(spark):
    custom = lambda c: table_class(c, fact_keywords=("cosecha",), dimension_keywords=("parcela",), overrides={})
    assert one(spark, custom, "Cosechas") == "HECHO"
    assert one(spark, custom, "Parcelas Viejas") == "DIMENSION"


@pytest.mark.parametrize(
    "label, expected",
    [(None, "desconocida"), ("", "desconocida"), ("HECHO", "fact"), (" Dimension ", "dimension"), ("NA", "referencia")],
)
def test_entity_kind(spark, label, expected):
    assert one(spark, entity_kind, label) == expected


@pytest.mark.parametrize(
    "name, expected",
    [("id", True), ("ruta_id", True), ("codigo_x", True), ("idruta", False), ("a_id_b", False), ("c_digo", False), (None, False)],
)
def test_is_key_candidate(spark, name, expected):
    assert one(spark, is_key_candidate, name) is expected


def test_is_temporal(spark):
    df = spark.createDataFrame([("mesa", "string"), ("ts", "timestamp"), ("valor", "double"), (None, None)], "a string, t string")
    got = [r[0] for r in df.select(is_temporal("a", "t")).collect()]
    assert got == [True, True, False, False]
