"""Designs and comparisons that start from the models as they are now."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest
from helpers import data_root

from lakeplan.operators import catalog, dictionary
from lakeplan.plans import design, fresh
from lakeplan.plans.corpus import Corpus
from lakeplan.sources.datasets import read_version
from lakeplan.sources.tables import read_table


def test_design_equals_the_one_of_the_same_stored_dictionaries(spark, sf0001, tmp_path):
    out = tmp_path / "out"
    got = fresh.design_from_model_files(spark, sf0001, "r1", str(out))
    status = read_version(spark, str(out), "model_status", "r1")
    ok = status.filter("status = 'ok'").select("area_id", "pbix_source")
    tables = Corpus(spark, sf0001).classified_tables().join(ok, ["area_id", "pbix_source"], "left_semi")
    assert got.count() == got.select("area_id", "pbix_source", "tabla").distinct().count() == tables.count()

    # The same dictionaries as stored workbooks give the same design.
    stored = tmp_path / "stored"
    for sheet, table in design.SHEET_TABLES.items():
        rows = read_version(spark, str(out), f"diccionario_{sheet}", "r1").selectExpr("*", "'20260101_000000' as workbook_stamp")
        rows.write.parquet(f"{stored}/{table}.parquet")
    read_table(spark, sf0001, "model_listing").write.parquet(f"{stored}/model_listing.parquet")
    overview = design.table_design_overview(spark, str(stored))
    shared = [c for c in overview.columns if c in got.columns]
    assert Counter(map(tuple, got.select(*shared).collect())) == Counter(map(tuple, overview.select(*shared).collect()))
    fks = design.infer_foreign_keys(spark, str(stored)).groupBy("area_id", "entidad").count().collect()
    wanted = {(r["area_id"], r["entidad"]): r["count"] for r in fks}
    assert all(r["n_fk"] == wanted.get((r["area_id"], r["entidad"]), 0) for r in got.collect())

    manifest = spark.read.json(f"{out}/manifest/run_id=r1").first()
    written = {str(p.relative_to(out)): p.stat().st_size for p in Path(out).rglob("part-*") if "manifest" not in p.parts}
    assert manifest["completo"] and {f["archivo"]: f["tamano_bytes"] for f in manifest["artefactos"]} == written


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_drift_equals_a_direct_comparison(spark, name):
    root = os.path.join(data_root(), name)
    _, status = fresh.catalogued(spark, root)
    stored = design.Dictionaries(spark, root)
    ok = {(r["area_id"], r["pbix_source"]) for r in status.filter("status = 'ok'").collect()}
    ok &= {(r["area_id"], r["pbix_source"]) for r in stored.selected().collect()}
    old = {n: dictionary.consolidate(stored.raw[n.lower()], stored.selected(), dictionary.SHEET_COLUMNS[n.lower()]) for n in catalog.SHEET_LAYOUT}

    def rows(sheets) -> Counter:
        found = (tuple(v or None for v in r) for r in catalog.sheet_rows(sheets).collect())
        return Counter(r for r in found if r[:2] in ok)

    now, before = rows(Corpus(spark, root).sheets()), rows(old)
    expected = {(*r[:3], "agregada", *r[3:], n) for r, n in (now - before).items()} | {
        (*r[:3], "eliminada", *r[3:], n) for r, n in (before - now).items()
    }
    assert expected and {tuple(r) for r in fresh.catalog_drift(spark, root).collect()} == expected


def test_equal_sheets_show_no_drift(spark, sf0001, tmp_path):
    _, status = fresh.catalogued(spark, sf0001)
    for sheet, df in Corpus(spark, sf0001).sheets().items():
        if sheet.lower() in design.SHEET_TABLES:
            df.selectExpr("*", "'20260101_000000' as workbook_stamp").write.parquet(f"{tmp_path}/{design.SHEET_TABLES[sheet.lower()]}.parquet")
    for table in ("model_files", "model_listing", "extract_folders"):
        read_table(spark, sf0001, table).write.parquet(f"{tmp_path}/{table}.parquet")
    assert fresh.catalog_drift(spark, str(tmp_path)).count() == 0
