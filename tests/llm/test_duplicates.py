from __future__ import annotations

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from lakeplan.llm import groups, near_duplicates, repeated_passages, vector_duplicates


def test_removed_bytes_equal_a_direct_search(docs, no_docs, texts):
    data = [(t or "").encode() for _, t, _ in texts]
    n = repeated_passages.LENGTH
    seen = Counter(d[i : i + n] for d in data for i in range(len(d) - n + 1))
    expected = []
    for (doc_id, _, _), d in zip(texts, data, strict=True):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - n + 1):
            if seen[d[i : i + n]] > 1:
                gone[i : i + n] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected.append((doc_id, len(d), int(gone.sum()), spans, bytes(b for b, g in zip(d, gone, strict=False) if not g)))
    for chunk in (repeated_passages.CHUNK, 1):
        found = [tuple(r[:4]) + (bytes(r[4]),) for r in repeated_passages.remove_repeats(docs, chunk).collect()]
        assert Counter(found) == Counter(expected)
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_texts_are_shuffled_once_to_cut_them(spark, docs):
    # Joins as on large tables, where neither side fits a broadcast.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        cut = repeated_passages.remove_repeats(docs)
        cut.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = cut._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange [doc_id") == 1


def test_near_duplicates_have_one_class(docs, no_docs):
    for chunk in (near_duplicates.CHUNK, 1):
        found = {(r["doc_id"], r["class_id"]) for r in near_duplicates.duplicate_classes(docs, chunk=chunk).collect()}
        assert {c for i, c in found if i in (1, 2, 3)} == {1}
        assert all(i == c for i, c in found if i not in (2, 3))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert set(ids.values()) == {1} and set(ids) == {i for i, _ in found} - {2, 3}
    assert near_duplicates.drop_near_duplicates(no_docs).count() == 0


def test_repeated_footers_do_not_hide_near_duplicates(words):
    # Made-up words.  Both texts of a pair have the same shingles; one repeats its footer.
    texts = [" ".join(words(k, 290) + words(100 + k, 10) * n) for k in range(20) for n in (2, 60)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(40)), pa.array(texts), pa.array(texts)], ["doc_id", "content", "text"])
    bands = [b for part in near_duplicates._band_values([batch]) for b in part["bands"].to_pylist()]
    assert bands[::2] == bands[1::2]


def test_many_near_copies_are_compared_in_little_memory(words):
    # Made-up words: every text is the same but for its last word.
    n, shared = 1500, " ".join(words(1, 60))
    names = ["cell", "side", "content", "text"]
    cell = pa.table([np.zeros(n, np.int64), np.full(n, -1), np.arange(n), [f"{shared} end{k}" for k in range(n)]], names)
    tracemalloc.start()
    found = near_duplicates._verify(0.8)(cell)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["src"].to_pylist() == list(range(1, n)) and set(found["dst"].to_pylist()) == {0}
    # The matrix of counts and the one of limits take 12 bytes a pair.
    assert peak < 24 * n * n


def test_links_lead_to_the_smallest_row():
    rng = np.random.default_rng(4)
    for share in (0, 0.01, 0.03, 1):
        linked = rng.random((80, 80)) < share
        linked |= linked.T
        assert groups.connected_rows(linked).tolist() == groups.connected(80, *np.nonzero(linked)).tolist()


def test_signatures_estimate_probability_jaccard():
    keys = np.arange(1, 401, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    doc = np.repeat([0, 1], 300)
    found = near_duplicates.signatures(doc, np.concatenate([keys[:300], keys[100:]]), np.ones(600), 2, 4000)
    assert abs((found[0] == found[1]).mean() - 0.5) < 0.05


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base, base[:10] + 0.05 * rng.normal(size=(10, 16)), base[:3], np.tile(base[5], (40, 1)) + 0.02 * rng.normal(size=(40, 16))])
    rows = [(i, v.tolist(), i % 2 if i < 5 else 1) for i, v in enumerate(vectors)]
    n = len(rows)
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(n + k, v, 1) for k, v in enumerate(odd)] + [(n + 10, vectors[0].tolist(), None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:n]])
    near = (unit @ unit.T >= vector_duplicates.COSINE) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    reach = np.linalg.matrix_power((near | np.eye(n, dtype=bool)).astype(float), 16) > 0
    for chunk in (vector_duplicates.CHUNK, 7):
        found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_duplicates.vector_links(df, chunk=chunk).collect()}
        assert found == {r[0]: (int(near[r[0]].sum()), int(reach[r[0]].argmax())) if r[0] < n else (0, r[0]) for r in rows}
    assert vector_duplicates.vector_links(df.limit(0)).count() == 0
