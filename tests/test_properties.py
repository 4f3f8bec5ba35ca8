"""Properties: history intervals, one advice row per entity, partitioning invariance."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from helpers import data_root

from lakeplan.operators import extract
from lakeplan.plans import design, usage
from lakeplan.sources.tables import read_table


def test_route_versions_never_overlap(spark):
    root = os.path.join(data_root(), "sf0.01")
    by_route = defaultdict(list)
    for r in usage.route_scd2(spark, root).collect():
        by_route[r["ruta"]].append(r)
    for versions in by_route.values():
        versions.sort(key=lambda r: (r["valid_from"], r["update_id"]))
        assert sum(r["is_current"] for r in versions) == 1 and versions[-1]["is_current"]
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"] and a["valid_from"] <= a["valid_to"]


def test_one_advice_row_per_entity_row(spark):
    root = os.path.join(data_root(), "sf0.01")
    n = design.build_entities(spark, root).count()
    assert design.recommend_partitioning(spark, root).count() == n
    assert design.recommend_history(spark, root).count() == n
    assert design.table_design_overview(spark, root).count() == n
    assert design.infer_keys(spark, root).count() == design.build_canonical_model(spark, root).count()


def test_parse_does_not_depend_on_input_partitioning(spark):
    root = os.path.join(data_root(), "sf0.001")
    files = read_table(spark, root, "model_files")
    results = []
    for parts in (1, 7):
        f = extract.distinct_files(files.repartition(parts))
        lines = extract.to_lines(f)
        results.append(
            (
                Counter(map(tuple, extract.extract_columns(lines).collect())),
                Counter(map(tuple, extract.extract_measures(lines).collect())),
                Counter(map(tuple, extract.extract_relationships(lines).collect())),
            )
        )
    assert results[0] == results[1]
