"""Repair of conversations against a search over all repairs.  All chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re

from lakeplan.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place long"
SHAPE = re.compile(r"(s?(ua)+)?")
WHITE = "\t\n\x0b\x0c\r "


def initials(rows: list[tuple]) -> str:
    return "".join((role or "?")[0] for role, _ in rows)


def direct(rows: list[tuple]) -> tuple:
    """Faults, and the least (cost, audit) found by trying every repair of a short conversation."""
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(WHITE)
        faults.append("b" if not bare else "d" if (role, text) in seen else "" if bare[-1] in ".!?" else "t")
        seen.add((role, text))
    best = None
    # Repairs by cost: states are (rows used, cost, audit, roles and texts).
    stack = [(0, 0, "", [])]
    while stack:
        at, cost, audit, out = stack.pop()
        if best and (cost, audit) > best[:2] and cost > best[0]:
            continue
        if at == len(rows) and SHAPE.fullmatch(initials(out)):
            best = min(best or (cost, audit, out), (cost, audit, out), key=lambda x: x[:2])
        if cost > 2 * len(rows) + 8 or not re.fullmatch(r"s?(ua)*u?", initials(out)):
            continue
        for new in ("user", "assistant"):
            stack.append((at, cost + 2, audit + "I", [*out, (new, "")]))
        if at < len(rows):
            _, role, text = rows[at]
            stack.append((at + 1, cost + 3, audit + "D", out))
            if faults[at] not in ("b", "d"):
                more = faults[at] == "t"
                stack.append((at + 1, cost + more, audit + "K", [*out, (role, text)]))
                stack += [(at + 1, cost + 2 + more, audit + "R", [*out, (new, text)]) for new in ("user", "assistant")]
    cost, audit, out = best
    turns = sorted({t for t, _, _ in rows if t is not None})
    first = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:], strict=False))
    gaps = turns[-1] - turns[0] + 1 - len(turns) if turns else 0
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, digest


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = ["Yes.", "no", " ", "", "Why?\n", "é…", "Go!"]
    rows = [
        (rng.choice([None, *range(6)]), rng.choice(["user", "assistant", "system", "tool", "", "user", "assistant"]), rng.choice(texts))
        for _ in range(rng.randint(1, 5))
    ]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2].encode()))


def test_report_equals_a_search_over_all_repairs(spark):
    talks = {k: made_up(k) for k in range(150)}
    rows = [(k, *r, "x", 1) for k, t in talks.items() for r in t]
    random.Random(0).shuffle(rows)
    got = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {k: direct(t) for k, t in talks.items()}


def test_long_conversations_nulls_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "TEXT_IN_MEMORY", 1000)
    long = [(1, k, ("assistant", "user")[k % 2], f"Line {k}." + "x." * (k % 50)) for k in range(1, 5001)]
    rows = [(*r, None, None) for r in [*long, (2, None, None, None), (3, 0, None, "Hello."), (None, 1, "user", "Hi.")]]
    turns = spark.createDataFrame(rows, SCHEMA)
    got = {r["conv_id"]: r for r in conversation_repair.repair_report(turns).collect()}
    whole = "\n".join(f"{role}:{text}" for _, _, role, text in long)
    assert (got[1]["cost"], got[1]["audit"]) == (0, "K" * 5000)
    assert got[1]["repaired_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    assert (got[2]["blank"], got[2]["audit"], got[2]["cost"]) == (1, "D", 3)
    assert (got[3]["audit"], got[3]["cost"]) == ("D", 3)
    assert got[None]["audit"] == "KI"
    repaired = conversation_repair.repair_conversations(turns).filter("conv_id is null").orderBy("place").collect()
    assert [tuple(r) for r in repaired] == [(None, 0, "K", "user", "Hi."), (None, 1, "I", "assistant", "")]
    assert conversation_repair.repair_report(turns.limit(0)).count() == 0
