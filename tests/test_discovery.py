"""Keys and references found in data, against trying every set of columns and every pair of columns."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from helpers import rows

from lakeplan.operators import discovery
from lakeplan.plans import discovery as plans


def direct_keys(names: list[str], data: set[tuple], floats: set[str]) -> set[tuple]:
    usable = [k for k, c in enumerate(names) if c not in floats and all(r[k] is not None for r in data)]
    keys = []
    for size in (1, 2, 3):
        for columns in combinations(usable, size):
            if not any(set(k) <= set(columns) for k in keys) and len({tuple(r[c] for c in columns) for r in data}) == len(data):
                keys.append(columns)
    return {tuple(names[c] for c in k) for k in keys} if data else set()


def test_small_random_tables_have_the_keys_of_a_direct_search(spark):
    names = ["a", "b.c", "d", "e", "f"]
    for seed in range(6):
        rng = random.Random(seed)
        data = {(rng.randrange(9), rng.choice("xyz"), rng.randrange(4), rng.choice([None, 1, 2]) if seed % 2 else 1, rng.random()) for _ in range(12)}
        df = spark.createDataFrame(sorted(data, key=str), "a int, `b.c` string, d int, e int, f double")
        total, keys = discovery.minimal_keys(df)
        assert (total, set(keys)) == (len(data), direct_keys(names, data, {"f"}))


def test_one_repeated_pair_rejects_a_key(spark):
    n = 30_000
    near = spark.range(n).selectExpr("id div 2 as grupo", "id % 2 as puesto", "if(id = 7, 5, id) as casi", "'x' as fijo")
    assert set(discovery.minimal_keys(near)[1]) == {("grupo", "puesto"), ("grupo", "casi")}
    assert discovery.minimal_keys(near.limit(0)) == (0, [])


def test_only_repeated_rows_are_brought_together(spark, monkeypatch):
    once = spark.range(50).selectExpr("id", "if(id % 2 = 0, null, 'x') as texto", "id / 7 as peso")
    assert discovery.without_repeats(once) is once
    twice = once.union(once.filter("id < 9")).union(once.filter("id < 3"))
    for few in (discovery.FEW_REPEATED, 2):
        monkeypatch.setattr(discovery, "FEW_REPEATED", few)
        assert sorted(map(str, discovery.without_repeats(twice).collect())) == sorted(map(str, once.collect()))


def test_every_table_gets_its_keys(spark, sf0001):
    got = plans.discover_primary_keys(spark, sf0001)
    found = {(r["tabla"], r["columnas"]) for r in got.collect()}
    assert {t for t, _ in found} == set(plans.TABLES)
    assert {("orders", "o_orderkey"), ("route_updates", "update_id")} <= found


@pytest.fixture
def made_up(spark, tmp_path):
    """Orders of customers: one order in fifty has no customer, and every customer has a letter."""
    spark.range(2000).selectExpr("id as cliente", "concat('c', id) as codigo", "cast(id as double) as peso").write.parquet(f"{tmp_path}/clientes.parquet")
    orders = spark.range(9000).selectExpr("id + 100000 as pedido", "cast(if(id % 50 = 0, -id - 1, id % 2000) as int) as de", "concat('c', id % 1700) as codigo")
    orders.union(orders.limit(500)).write.parquet(f"{tmp_path}/pedidos.parquet")
    return str(tmp_path)


def test_references_are_found_despite_broken_ones(spark, made_up):
    got = plans.discover_foreign_keys(spark, made_up, ["clientes", "pedidos"])
    # The codes of orders use 1700 of 2000 codes only.
    assert rows(got) == [("pedidos", "de", "clientes", "cliente", 9000, 180, 1960, 2000)]
    more = plans.discover_foreign_keys(spark, made_up, ["clientes", "pedidos"], min_used=0.8)
    assert ("pedidos", "codigo", "clientes", "codigo", 9000, 0, 1700, 2000) in rows(more)


def test_references_equal_a_direct_search(spark, sf0001):
    got = plans.discover_foreign_keys(spark, sf0001)
    tables = plans._distinct_rows(spark, sf0001, [t for t in plans.TABLES if t != "route_updates"])
    tables["route_updates"] = plans.route_scd1(spark, sf0001)
    columns = {}
    for name, df in tables.items():
        data = df.collect()
        for field in df.schema:
            kind = discovery._kind(field.dataType)
            if kind:
                columns[name, field.name] = kind[0], [r[field.name] for r in data]
    expected = set()
    for (other, key), (kind, values) in columns.items():
        held = set(values)
        if not values or None in held or len(held) != len(values):
            continue
        for (name, column), (same, found) in columns.items():
            found = [v for v in found if v is not None]
            if name != other and same == kind and found:
                lost, used = sum(v not in held for v in found), len(held.intersection(found))
                if len(found) - lost >= 0.95 * len(found) and used >= 0.9 * len(held):
                    expected.add((name, column, other, key, len(found), lost, used, len(held)))
    assert set(map(tuple, got.collect())) == expected
