"""Families of similar sets, against comparing all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from lakeplan.operators import similarity


def test_families_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    sets = {}
    for k in range(120):
        base = rng.randrange(12)
        names = [f"t{base}_{i}" for i in range(8)] + ["calendario"]
        sets["ab"[k % 2], f"m{k:03}"] = {f"x{rng.randrange(90)}" if rng.random() < 0.2 else n for n in names}
        if k % 5 == 0:
            sets["a", f"m{k:03}-copia"] = set(sets["ab"[k % 2], f"m{k:03}"])
    family = {s: s[1] for s in sets}
    changed = True
    links = [(s, t) for s, t in combinations(sets, 2) if s[0] == t[0] and len(sets[s] & sets[t]) >= 0.5 * len(sets[s] | sets[t])]
    while changed:
        changed = False
        for s, t in links:
            if family[s] != family[t]:
                family[s] = family[t] = min(family[s], family[t])
                changed = True
    df = spark.createDataFrame([(*s, e) for s, names in sets.items() for e in names], "area_id string, member string, element string")
    found = similarity.families(df, ["area_id"], 0.5).collect()
    assert {(r["area_id"], r["member"]): r["familia"] for r in found} == family and len(found) == len(family)
    assert 2 < len(set(family.values())) < len(sets)


def test_many_similar_sets_bring_few_pairs(spark):
    # All 300 sets are similar, which makes 44,850 pairs.
    df = spark.range(300).selectExpr("'a' as area_id", "concat('m', id) as member", "explode(array('p', 'q', 'r', 's', 't', concat('u', id))) as element")
    assert similarity._near_neighbours(df, ["area_id"]).count() <= 4 * 300
    parts = df.selectExpr("area_id", "member", "'m0' as part").distinct()
    assert similarity.exact_jaccard(df, ["area_id"], 0.5, parts).count() == 0
    assert {r["familia"] for r in similarity.families(df, ["area_id"], 0.5).collect()} == {"m0"}
