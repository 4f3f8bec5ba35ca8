"""Cases in which rows or columns could vanish without an error."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakeplan.operators import graph, similarity
from lakeplan.plans import usage
from lakeplan.sources import snapshots


@pytest.fixture()
def records(spark, sf0001, tmp_path):
    """A copy of a few usage records, to which a test adds columns."""
    rows = spark.read.parquet(os.path.join(sf0001, "usage_records.parquet")).limit(20)

    def write(*columns):
        rows.select("*", *columns).write.parquet(str(tmp_path / "usage_records.parquet"))
        return str(tmp_path)

    return write


def test_long_chain_is_walked_to_its_end(spark):
    n = 40
    nodes = spark.range(n).select(F.col("id").alias("node"))
    edges = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r["label"] for r in graph.connected_components(nodes, edges, []).collect()} == {0}
    assert graph.reach_from_edges(edges.filter("src < 12"), []).count() == 12 * 13 // 2


def test_empty_snapshot_replaces_the_one_before(spark, tmp_path):
    root = str(tmp_path / "table")
    snapshots.publish_snapshot(spark.range(3), root, 1)
    snapshots.publish_snapshot(spark.range(0), root, 2)
    newest = snapshots.read_snapshot(spark, root)
    assert newest.columns == ["id"] and newest.count() == 0


def test_failed_read_is_not_an_empty_table(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "t")
    snapshots.publish_snapshot(spark.range(5), root, 1)

    def fail(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as m:
        m.setattr(snapshots, "committed_versions", fail)
        with pytest.raises(OSError):
            snapshots.read_snapshot(spark, root)
    assert snapshots.read_snapshot(spark, root).count() == 5


def test_a_replayed_batch_replaces_itself_only(spark, tmp_path):
    for batch in ("0", "1", "1"):
        snapshots.append_batch(spark.range(3), str(tmp_path), batch)
    assert snapshots.read_appended(spark, str(tmp_path)).count() == 6


def test_landing_keeps_extra_columns(spark, records):
    root = records(F.lit("x").alias("Nota Extra"))
    assert "nota_extra" in usage.land_bronze_usage(spark, root).columns


def test_landing_refuses_colliding_columns(spark, records):
    root = records(F.lit("x").alias("Ruta!"))
    with pytest.raises(Exception, match="(?i)ruta"):
        usage.land_bronze_usage(spark, root)


def test_prefix_is_long_enough_for_any_threshold(spark):
    a, b = range(100), range(45, 100)
    rows = [("g", "a", str(x)) for x in a] + [("g", "b", str(x)) for x in b]
    sets = spark.createDataFrame(rows, "g string, member string, element string")
    assert similarity.exact_jaccard(sets, ["g"], 0.55).count() == 1


def test_forecast_begins_after_the_last_day(spark, sf001):
    last = usage.daily_route_usage(spark, sf001).agg(F.max("dia")).first()[0]
    assert usage.forecast_route_usage(spark, sf001).agg(F.min("dia")).first()[0] > last
