"""Tables loaded by their own design, on made-up rows and on the test tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from pathlib import Path

from helpers import data_root

from lakeplan.plans import loading, usage

DAY = dt.date


def stored(folder: Path) -> dict[str, float]:
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("part-*")}


def write(spark, folder, table: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def test_each_policy_keeps_its_rows_and_a_reload_touches_one_partition(spark, tmp_path):
    source, out = tmp_path / "in", tmp_path / "out"
    facts = [(1, "2024-01-05", 5), (1, "2024-01-04", 4), (1, "2024-01-04", 4), (2, "2024-02-01", 7), (3, None, 1), (3, "2024-02-09", 2)]
    write(spark, source, "ventas", facts, "id int, fecha string, n int")
    write(spark, source, "rutas", [("a", 1, "x"), ("a", 2, "x"), ("a", 3, "y"), ("a", 3, "y")], "ruta string, version int, nombre string")
    write(spark, source, "estados", [("a", 1), ("a", 2)], "codigo string, estado int")
    write(spark, source, "zonas", [("a",), ("a",)], "zona string")
    loads = (
        loading.TableLoad("ventas", "HECHO", "id", ("fecha",)),
        loading.TableLoad("rutas", "DIMENSION", "ruta", ("version",)),
        loading.TableLoad("estados", "DIMENSION", "codigo", ("estado",)),
        loading.TableLoad("zonas", "OTRO", "zona"),
    )
    expected = Counter(
        [
            ("ventas", DAY(2024, 1, 1), "append_only", "fecha", "mensual", 1),
            ("ventas", DAY(2024, 2, 1), "append_only", "fecha", "mensual", 2),
            ("rutas", None, "scd2", None, None, 2),
            ("estados", None, "scd1", None, None, 1),
            ("zonas", None, "sin_historizacion", None, None, 2),
        ]
    )
    for _ in range(2):
        got = loading.load_tables_by_design(spark, str(source), loads, str(out))
        assert Counter(map(tuple, got.collect())) == expected
    before = stored(out / "tablas")
    write(spark, source, "ventas", [*facts, (4, "2024-01-31", 1), (5, "2024-02-28", 1)], "id int, fecha string, n int")
    again = loading.load_tables_by_design(spark, str(source), loads, str(out), only_partition="2024-01-01")
    assert {r["particion"]: r["filas"] for r in again.filter("tabla = 'ventas'").collect()} == {DAY(2024, 1, 1): 2, DAY(2024, 2, 1): 2}
    after = stored(out / "tablas")
    assert {p for p in before if "2024-01-01" not in p} == {p for p in after if before.get(p) == after[p]}
    manifest = spark.read.json(str(out / "manifiesto")).collect()
    assert {r["archivo"]: r["tamano_bytes"] for r in manifest} == {
        str(Path(p).relative_to(out / "tablas")): Path(p).stat().st_size for p in after
    }


def test_transit_tables_follow_their_design(spark, sf0001):
    got = loading.load_tables_by_design(spark, sf0001)
    by_table = {r["tabla"]: r for r in got.groupBy("tabla", "estrategia_historizacion", "columna_particion").sum("filas").collect()}
    root = os.path.join(data_root(), "sf0.001")
    records = spark.read.parquet(f"{root}/usage_records.parquet")
    assert by_table["usage_records"][1:] == ("append_only", "cargado_en", records.select("usage_id").distinct().count())
    assert by_table["route_updates"][1:] == ("scd2", "actualizado_en", usage.route_scd2(spark, root).count())
    assert by_table["orders"][1:3] == ("append_only", "o_orderdate")
    assert by_table["customer"][1:] == ("sin_historizacion", None, spark.read.parquet(f"{root}/customer.parquet").count())
