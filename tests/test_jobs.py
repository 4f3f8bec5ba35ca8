"""Approximate jobs against exact answers, graph closure against a brute force, and write steps."""

from __future__ import annotations

import os
import re
import tempfile
from collections import defaultdict

import pytest
from helpers import data_root
from pyspark.sql import functions as F

from lakeplan.functions import normalize_identifier
from lakeplan.operators import materialize
from lakeplan.plans import usage
from lakeplan.sources.tables import read_table


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


def test_approx_distinct_per_route_month(spark, root):
    got = {(r[0], r[1]): r[2] for r in usage.approx_distinct_usage_per_route_month(spark, root).collect()}
    exact = (
        read_table(spark, root, "usage_records")
        .groupBy(F.trunc("fecha", "month").alias("mes"), F.upper(F.trim("ruta")).alias("r"))
        .agg(F.count_distinct("usage_id").alias("n"))
    )
    exact = {(r[0], r[1]): r[2] for r in exact.collect()}
    assert set(got) == set(exact)
    bad = [k for k, n in exact.items() if abs(got[k] - n) > 0.05 * n]
    assert len(bad) <= 0.01 * len(exact)


def test_approx_quantiles_are_close_in_rank(spark, root):
    got = {r["ruta_norm"]: r for r in usage.approx_usage_quantiles(spark, root).collect()}
    values = defaultdict(list)
    for r in usage.latest_usage(spark, root).filter("usos_pagos is not null").select(F.upper(F.trim("ruta")), "usos_pagos").collect():
        values[r[0]].append(r[1])
    for route, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[route]
        assert row["n"] == n and row["p50"] <= row["p90"] <= row["p99"]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = vals.index(row[name])
            hi = n - 1 - vals[::-1].index(row[name])
            slack = max(1, 0.01 * n)
            assert lo - slack <= q * n <= hi + 1 + slack, (route, name)


def test_approx_top_routes_shares(spark, root):
    got = {r[0]: r[1] for r in usage.approx_top_routes(spark, root).collect()}
    counts = read_table(spark, root, "usage_records").groupBy(F.upper(F.trim("ruta"))).count().collect()
    total = sum(c for _, c in counts)
    for route, c in counts:
        share = c / total
        if share >= 0.015:
            assert route in got
        if share < 0.005:
            assert route not in got
        if route in got:
            assert abs(got[route] - share) <= 0.005


def test_partitioned_write_keeps_each_month_apart(spark, root):
    path = tempfile.mkdtemp(prefix="by-month-") + "/t"
    df = usage.partition_usage_monthly(spark, root, path=path)
    assert df.count() == read_table(spark, root, "usage_records").count()
    wrong = spark.read.parquet(path).filter(F.trunc("fecha", "month") != F.col("particion")).count()
    assert wrong == 0


def test_append_is_replay_safe(spark, root):
    table = tempfile.mkdtemp(prefix="append-") + "/t"
    first = usage.append_usage_batch(spark, root, table_root=table)
    n, keys = first.count(), first.select("usage_id").distinct().count()
    again = usage.append_usage_batch(spark, root, table_root=table)
    assert again.count() == n == keys


def test_bronze_rejects_colliding_names(spark):
    # made-up table whose two columns land under one canonical name
    df = spark.createDataFrame([(1, 2)], "`Ruta ID` int, `ruta_id` int")
    with pytest.raises(ValueError):
        materialize.land_bronze(df, "fuente", "t")


def test_bronze_keeps_every_row_and_raw_text(spark, root):
    out = usage.land_bronze_usage(spark, root, fuente="f", table_root=tempfile.mkdtemp(prefix="bronze-") + "/t")
    assert out.count() == read_table(spark, root, "usage_records").count()
    row = out.filter("valor_recaudo is not null").first()
    assert row["trazabilidad"] == "f::usage_records"
    assert row["raw"]["fecha"] == row["fecha"].strftime("%Y-%m-%d %H:%M:%S.%f")


def test_identifier_rule_is_idempotent(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=30, deadline=None)
    @given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
    def check(names):
        df = spark.createDataFrame([(n,) for n in names], "x string")
        once = df.select(normalize_identifier("x").alias("y"))
        twice = once.select(normalize_identifier("y").alias("y"))
        assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]

    check()


def test_duplicate_models_are_grouped(spark):
    from pyspark.sql.types import LongType

    from lakeplan.operators import extract, similarity
    from lakeplan.sources.tables import TABLE_SCHEMAS

    # made-up corpus: "copia" repeats "orig" file for file (one file landed twice), "otro" differs
    files = [("table", "A.tmdl", "column a\n dataType: int64"), ("relationships", "relationships.tmdl", "")]
    rows_ = []
    for area, model in (("X", "orig"), ("Y", "copia"), ("X", "otro")):
        for kind, name, text in files:
            rows_.append((area, model, kind, name, text + ("!" if model == "otro" else ""), 1, 1))
    rows_.append(("Y", "copia", "table", "A.tmdl", "column a\n dataType: int64", 1, 2))
    df = spark.createDataFrame(rows_, TABLE_SCHEMAS["model_files"])
    got = similarity.duplicate_groups(extract.distinct_files(df), ["area_id", "pbix_source"])
    assert sorted(tuple(r) for r in got.collect()) == [("X", "orig", "copia", 2), ("Y", "copia", "copia", 2)]
    assert isinstance(got.schema["n_modelos"].dataType, LongType)


def test_design_run_rerun_replaces_only_that_run(spark):
    from lakeplan.plans import design

    root = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="design-")
    first = sorted(tuple(r) for r in design.design_run(spark, root, "r1", out).collect())
    design.design_run(spark, root, "r2", out)
    again = sorted(tuple(r) for r in design.design_run(spark, root, "r1", out).collect())
    assert [r[2:] for r in first] == [r[2:] for r in again]
    runs = sorted(os.listdir(os.path.join(out, "entidades")))
    assert [r for r in runs if r.startswith("run_id=")] == ["run_id=r1", "run_id=r2"]
    written = spark.read.parquet(os.path.join(out, "entidades", "run_id=r1")).count()
    assert written == sum(r[3] for r in first if r[2] == "entidades")
    assert os.path.isdir(os.path.join(out, "manifest", "run_id=r1"))
