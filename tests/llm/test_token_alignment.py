"""Alignment of two tokenisations against a direct version over all tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np

from lakeplan.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def direct(texts: list[str | None]) -> list[dict]:
    """Groups, links and counts by walking over the tokens of every whole text."""
    tools, found = token_alignment.Aligner(*FILES), []
    for text, a, b in zip(texts, *tools.encode([t or "" for t in texts]), strict=True):
        a_bytes, b_bytes = ([table[i] for i in ids] for table, ids in zip(tools.token_bytes, (a, b), strict=True))
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        groups, left, right, at_a, at_b = [], [], [], 0, 0
        b_tokens = iter(zip(b, b_bytes, strict=True))
        for token, raw in zip(a, a_bytes, strict=True):
            left.append(token)
            at_a += len(raw)
            while at_b < at_a:
                other, piece = next(b_tokens)
                right.append(other)
                at_b += len(piece)
            if at_a == at_b:
                groups.append((left, right))
                left, right = [], []
        found.append({"a": a, "b": b, "groups": groups, "links": Counter((x, y) for g, h in groups for x in g for y in h)})
    held = Counter(pair for f in found for pair in f["links"])
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    for f in found:
        f["best"] = sum(n for p, n in f["links"].items() if held[p] == highest[p[0]])
        f["sum"] = sum(n * held[p] for p, n in f["links"].items())
        written = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in f["groups"])
        f["sha"] = hashlib.sha256(written.encode()).hexdigest() if f["a"] else ""
    return found


def test_report_equals_a_direct_alignment(docs, no_docs, texts, spark):
    odd = ["<|endoftext|> <s> é\U0001f600 ñandú", "  two  spaces", "▁ mark", "naïve Łódź 数学は楽しい", "1234567890" * 40]
    rows = [(i, t, s) for i, t, s in texts] + [(1000 + k, t, "o") for k, t in enumerate(odd)]
    more = spark.createDataFrame([(i, t, s, 1, "x", None, "y") for i, t, s in rows], docs.schema)
    got = token_alignment.alignment_report(more.repartition(3), *FILES)
    expected = Counter(
        (i, len(f["a"]), len(f["b"]), len(f["groups"]), sum(f["links"].values()), f["best"], f["sum"], f["sha"])
        for (i, _, _), f in zip(rows, direct([t for _, t, _ in rows]), strict=True)
    )
    assert Counter(map(tuple, got.collect())) == expected
    assert token_alignment.alignment_report(no_docs, *FILES).count() == 0


def test_large_groups_are_counted_like_small_ones(monkeypatch):
    rng = np.random.default_rng(1)
    cuts = np.array([3, 150, 151, 200]), np.array([2, 180, 299, 300])
    part = token_alignment.Aligned(rng.integers(0, 9, 200), rng.integers(0, 9, 300), np.array([150, 200]), np.array([180, 300]), *cuts)
    few = part.links()
    monkeypatch.setattr(token_alignment, "LISTED_LINKS", 10**9)
    for some, others in zip(few, part.links(), strict=True):
        assert all((x == y).all() for x, y in zip(some, others, strict=True))


def test_words_give_the_tokens_of_whole_texts():
    tools = token_alignment.Aligner(*FILES)
    rng = random.Random(2)
    signs = ["a", "Be", "é", " ", " ", "\n", "\t", "'s", "1", "，", "\u3000", "\u0301", "!", "<s>", "\xa0", "x\n"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(1, 14))) for _ in range(20_000)]
    found = tools.align(texts)
    for ids, ends, whole in zip((found.a, found.b), (found.a_ends, found.b_ends), tools.encode(texts), strict=True):
        assert [x.tolist() for x in np.split(ids, ends[:-1])] == whole


def test_groups_hold_the_ids_of_both_sides_in_order(docs, texts):
    rows = token_alignment.align_tokens(docs, *FILES).collect()
    wanted = {i: f["groups"] for (i, _, _), f in zip(texts, direct([t for _, t, _ in texts]), strict=True)}
    for row in rows:
        assert [(g["a"], g["b"]) for g in row["groups"]] == wanted[row["doc_id"]]
