"""Bronze tables from a specification, and typed landing of texts, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import rows

from lakeplan.operators import bronze
from lakeplan.plans import bronze as plans

SPEC = "area_id string, bronze_objeto string, bronze_campo string, tipo_dato_canon string, pbix_source string"


def test_tables_exist_empty_with_agreed_types(spark):
    spec = [
        ("A", "bronze_uso", "id", "bigint", "m1"),
        ("A", "Bronze_Uso", "ID", "bigint", "m2"),
        ("A", "bronze_uso", "Año 1.5%", "double", "m1"),
        ("A", "bronze_uso", "Año 1.5%", "bigint", "m2"),
        ("A", "bronze_uso", "nota", None, "m1"),
        ("A", "bronze_uso", "nota", "date", "m1"),
        ("A", "bronze_uso", "hora", "time", "m1"),
        ("A", "bronze_%", "x`y", "decimal(18,4)", "m1"),
        ("B", "bronze_uso", "id", "timestamp", "m1"),
        ("B", None, "id", "int", "m1"),
        ("B", "bronze_uso", None, "int", "m1"),
    ]
    fields = bronze.agreed_fields(spark.createDataFrame(spec, SPEC))
    assert rows(fields) == [
        ("A", "Bronze_Uso", "Año 1.5%", "string", True, 2),
        ("A", "Bronze_Uso", "ID", "bigint", False, 2),
        ("A", "Bronze_Uso", "hora", "string", False, 1),
        ("A", "Bronze_Uso", "nota", "date", False, 1),
        ("A", "bronze_%", "x`y", "decimal(18,4)", False, 1),
        ("B", "bronze_uso", "id", "timestamp", False, 1),
    ]
    for _ in range(2):  # a second run changes nothing
        tables = bronze.create_tables(spark, fields, "bronze_test")
    found = {key: spark.table(name) for key, name in tables.items()}
    assert set(found) == {("A", "Bronze_Uso"), ("A", "bronze_%"), ("B", "bronze_uso")}
    assert all(t.isEmpty() for t in found.values())
    types = {f.name: f.dataType.simpleString() for f in found["A", "Bronze_Uso"].schema}
    assert types == {"Año 1.5%": "string", "ID": "bigint", "hora": "string", "nota": "date"}
    assert found["A", "bronze_%"].schema[0].name == "x`y"
    spark.sql("DROP DATABASE bronze_test CASCADE")


@pytest.mark.parametrize(
    ("text", "label", "value"),
    [
        ("12", "bigint", 12),
        ("1.5", "bigint", None),
        ("99999999999999999999", "bigint", None),
        ("300", "tinyint", None),
        ("1d", "double", None),
        ("-1.5e3", "double", -1500.0),
        ("1.25", "decimal(18,4)", 1.25),
        ("1.00001", "decimal(18,4)", None),
        ("2024-02-30", "date", None),
        ("2024-02-03", "date", dt.date(2024, 2, 3)),
        ("03/02/2024", "timestamp", None),
        ("2024-02-03 04:05:06.000007", "timestamp", dt.datetime(2024, 2, 3, 4, 5, 6, 7)),
        ("tal vez", "boolean", None),
    ],
)
def test_a_text_fits_its_type_or_is_rescued(spark, text, label, value):
    landed = bronze.land_typed(spark.createDataFrame([(text, "x")], "campo string, otro string"), [("Campo", label), ("falta", "int")])
    row = landed.first()
    assert (float(row["Campo"]) if label.startswith("decimal") and value else row["Campo"]) == value
    assert row["rescatado"] == ({"otro": "x"} if value is not None else {"Campo": text, "otro": "x"})
    assert row["falta"] is None


def test_text_files_lose_no_value(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_text('id,nota,lote\n1,"uno, ""dos""\ntres",a\nx,,a\n,"",a\n')
    (folder / "b.csv").write_text("id,nota,lote\n2, con espacio ,b\n")
    spec = spark.createDataFrame([("id", "bigint"), ("nota", "string"), ("lote", "string")], "bronze_campo string, tipo_dato_canon string")
    got = plans.land_text_batches(spark, str(folder), spec, out_root=str(tmp_path / "out"))
    assert {tuple(r)[:3]: r["rescatado"] for r in got.collect()} == {
        (1, 'uno, "dos"\ntres', "a"): None,
        (None, None, "a"): {"id": "x"},
        (None, "", "a"): None,
        (2, " con espacio ", "b"): None,
    }
    assert rows(spark.read.parquet(str(tmp_path / "out" / "rescatados"))) == [("a", "id", 1)]
    (folder / "c.csv").write_text("nota,id,lote\n2,3,b\n")
    with pytest.raises(Exception, match="header"):
        plans.land_text_batches(spark, str(folder), spec, out_root=str(tmp_path / "out2")).count()
