"""Streaming jobs over input landed as several files, out of order, with a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from helpers import data_root, rows
from oracle import multiset

from lakeplan.plans import usage
from lakeplan.streaming import jobs


def land(table: str, src_root: str, dest_root: str, parts: int, order_by: str | None = None, reverse: bool = False):
    """Write ``table`` as ``parts`` files in a folder; returns the file paths in landing order."""
    t = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    if order_by:
        t = t.sort_by([(order_by, "descending" if reverse else "ascending")])
    folder = os.path.join(dest_root, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def test_usage_upsert_survives_restart_and_any_order(spark):
    src = os.path.join(data_root(), "sf0.001")
    staged = land("usage_records", src, tempfile.mkdtemp(prefix="staged-"), parts=6, order_by="cargado_en", reverse=True)
    landing = tempfile.mkdtemp(prefix="landing-")
    folder = os.path.join(landing, "usage_records.parquet")
    os.makedirs(folder)
    for p in staged[:3]:
        shutil.copy2(p, folder)
    out = tempfile.mkdtemp(prefix="upsert-")
    jobs.stream_usage_upsert(spark, landing, out_root=out, max_files_per_trigger=1)
    # the job stopped; the rest of the files land and the job restarts from its checkpoint
    for p in staged[3:]:
        shutil.copy2(p, folder)
    got = jobs.stream_usage_upsert(spark, landing, out_root=out, max_files_per_trigger=1)
    expected = usage.latest_usage(spark, src)
    assert multiset(got.select(*expected.columns).collect()) == multiset(expected.collect())


def test_route_history_restates_out_of_order_updates_after_a_restart(spark):
    src = os.path.join(data_root(), "sf0.001")
    staged = land("route_updates", src, tempfile.mkdtemp(prefix="staged-"), parts=4, order_by="actualizado_en", reverse=True)
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="hist-")
    folder = os.path.join(landing, "route_updates.parquet")
    os.makedirs(folder)
    for files in (staged[:2], staged[2:]):
        for p in files:
            shutil.copy2(p, folder)
        got = jobs.stream_route_history(spark, landing, out_root=out, max_files_per_trigger=1)
    expected = usage.route_scd2(spark, src)
    assert multiset(got.select(*expected.columns).collect()) == multiset(expected.collect())


def test_daily_usage_with_quarantine(spark):
    src = os.path.join(data_root(), "sf0.001")
    landing = tempfile.mkdtemp(prefix="landing-")
    land("usage_records", src, landing, parts=4, order_by="usage_id")
    out = tempfile.mkdtemp(prefix="daily-")
    got = jobs.stream_daily_usage_lateness(spark, landing, out_root=out, max_files_per_trigger=1)
    one_batch = jobs.stream_daily_usage_lateness(spark, src, out_root=tempfile.mkdtemp(prefix="daily1-"))
    assert multiset(got.collect()) == multiset(one_batch.collect())
    late = jobs.read_quarantine(spark, out)
    assert late.filter("retraso_segundos <= 7 * 86400").count() == 0
    raw = spark.read.parquet(os.path.join(src, "usage_records.parquet"))
    assert late.count() == raw.filter("timestampdiff(SECOND, fecha, cargado_en) > 7 * 86400").count()


def test_model_catalog_drops_duplicate_landings(spark):
    src = os.path.join(data_root(), "sf0.001")
    landing = tempfile.mkdtemp(prefix="landing-")
    land("model_files", src, landing, parts=3)
    # land the first file a second time under another name: the same files arrive twice
    first = os.path.join(landing, "model_files.parquet", "part-000.parquet")
    again = os.path.join(landing, "model_files.parquet", "part-900.parquet")
    pq.write_table(pq.read_table(first), again)
    got = jobs.stream_model_file_catalog(spark, landing, out_root=tempfile.mkdtemp(prefix="cat-"), max_files_per_trigger=1)
    one_batch = jobs.stream_model_file_catalog(spark, src, out_root=tempfile.mkdtemp(prefix="cat1-"))
    assert rows(got) == rows(one_batch)
