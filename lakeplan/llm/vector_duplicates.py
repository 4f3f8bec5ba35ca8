"""Near-duplicate vectors found with spherical-cap filters.

A filter is a direction; it keeps the vectors that lie in a cap around it.  Two
vectors of high cosine fall into common caps, and unrelated ones seldom do.  The
directions form product codes: any of ``CODE`` Gaussian vectors for the first
half of the dimensions with any for the second, so ``CODE ** 2`` directions cost
2 * ``CODE`` products, and a vector is decoded to the list of all directions
that exceed the threshold.  ``TURNS`` codes after random rotations even out how
a vector's length falls on the halves.  Vectors that share a filter are compared
exactly.  At a cosine of 0.93 about 1 pair in 100 shares none.

Equal vectors are compared once.  A crowded filter is split into chunks, and its
pairs of chunks are compared apart.  Links are counted, not listed: a pair counts
in its smallest common filter only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeplan.llm.groups import bounds, connected, map_groups, meet_in_chunks, new_to_each_other
from lakeplan.operators.graph import connected_components
from lakeplan.session import stage

COSINE = 0.93
#: Gaussian vectors in each half of the product code.
CODE = 64
TURNS = 8
#: How far out a cap begins, in standard deviations of a random direction.
CAP = 3.15
#: Most vectors of one filter that meet in a chunk.
CHUNK = 1000


@lru_cache(maxsize=8)
def product_codes(dims: int, code: int = CODE, turns: int = TURNS, seed: int = 11) -> list[tuple[np.ndarray, np.ndarray]]:
    """Both halves of every code, each with its rotation."""
    rng = np.random.default_rng([seed, dims])
    wide = max(dims, 32)
    half = wide // 2
    rotated = (np.linalg.qr(rng.normal(size=(wide, dims)))[0] for _ in range(turns))
    return [(q[:half].T @ rng.normal(size=(half, code)), q[half:].T @ rng.normal(size=(wide - half, code))) for q in rotated]


def decode(x: np.ndarray, cap: float = CAP) -> list[np.ndarray]:
    """Sorted numbers of all filters whose cap holds each unit vector."""
    found: list[list[np.ndarray]] = [[] for _ in x]
    for turn, halves in enumerate(product_codes(x.shape[1])):
        first, second = (x @ half for half in halves)
        for k, (a, b) in enumerate(zip(first, second, strict=True)):
            # Only these can reach the threshold with the best of the other half.
            near_a, near_b = np.flatnonzero(a >= cap - b.max()), np.flatnonzero(b >= cap - a.max())
            i, j = np.nonzero(a[near_a][:, None] + b[near_b] >= cap)
            found[k].append((turn * CODE + near_a[i]) * CODE + near_b[j])
    return [np.concatenate(f).astype(np.int32) for f in found]


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.array(v, np.float64) for v in batch["embedding"].to_pylist()]
        rows = [v / np.abs(v).max() for v in rows]
        unit = [v / np.sqrt(v @ v) for v in rows]
        found: list = [None] * len(unit)
        sizes = np.array([len(v) for v in unit])
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            for k, filters in zip(at, decode(np.stack([unit[i] for i in at])), strict=True):
                found[k] = filters
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:4], pa.array([v.tobytes() for v in unit], pa.binary()), pa.array(found, pa.list_(pa.int32()))],
            ["node", "label", "content", "copies", "unit", "filters"],
        )


def _met_before(filters: list[np.ndarray], current: int) -> np.ndarray:
    """Which rows of a cell share a filter smaller than the current one."""
    smaller = [f[f < current] for f in filters]
    names, column = np.unique(np.concatenate(smaller), return_inverse=True)
    has = np.zeros((len(filters), len(names)), np.float32)
    has[np.repeat(np.arange(len(filters)), list(map(len, smaller))), column] = 1
    has = has[:, has.sum(0) > 1]
    return has @ has.T > 0


def _compare(cosine: float):
    """Work for tables of cells: for each linked vector its number of links met here first, and a root."""

    def work(table: pa.Table) -> pa.Table | None:
        cells, side, current = (table[c].to_numpy() for c in ("cell", "side", "filter"))
        units = [np.frombuffer(v) for v in table["unit"].to_pylist()]
        filters, copies = table["filters"].combine_chunks(), table["copies"].to_numpy()
        links, root, linked = np.zeros(len(cells), np.int64), np.arange(len(cells)), np.zeros(len(cells), bool)
        for a, b in bounds(cells):
            x = np.stack(units[a:b])
            near = (x @ x.T >= cosine) & new_to_each_other(side[a:b])
            np.fill_diagonal(near, False)
            i, j = np.nonzero(near)
            if not len(i):
                continue
            linked[a:b] = near.any(1)
            root[a:b] = a + connected(b - a, i, j)
            near &= ~_met_before([f.values.to_numpy() for f in filters[a:b]], current[a])
            links[a:b] = near @ copies[a:b]
        if not linked.any():
            return None
        nodes = table["node"].to_numpy()
        columns = [nodes[linked], table["content"].to_numpy()[linked], links[linked], nodes[root[linked]]]
        return pa.table(dict(zip(("node", "content", "links", "root"), columns, strict=True)))

    return work


def vector_links(vectors: DataFrame, cosine: float = COSINE, chunk: int = CHUNK) -> DataFrame:
    """Per row of ``vec_id``, ``embedding``, ``label``: its links, its component, and whether it stays.

    Vectors link if their labels are equal and their cosine is at least
    ``cosine``.  Vectors without a label, and those that are null, empty, zero
    or hold null or non-finite values, link with nothing.  Repeated rows link
    with each other; rows that share an id belong to one component.  Other
    columns are ignored.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    # A key of a vector's label and values.
    content = F.when(F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)), F.xxhash64("label", "embedding"))
    rows = stage(vectors.select("vec_id", "label", "embedding", content.alias("content")), "vectors")
    distinct = rows.filter("content IS NOT NULL").groupBy("content").agg(
        F.min("vec_id").alias("node"), F.first("label").alias("label"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    )
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    decoded = stage(
        distinct.select("node", "label", "content", "copies", "embedding").mapInArrow(
            _filters, f"node {kinds['vec_id']}, label {kinds['label']}, content long, copies long, unit binary, filters array<int>"
        ),
        "vector-filters",
    )
    caught = decoded.select("content", "label", F.length("unit").alias("bytes"), F.explode("filters").alias("filter"))
    crowded = caught.groupBy("label", "bytes", "filter").agg(F.count("*").alias("n")).filter("n > 1")
    shared = caught.join(crowded, ["label", "bytes", "filter"]).groupBy("content").agg(F.collect_list(F.struct("filter", "n")).alias("shared"))
    meets = decoded.join(shared, "content").withColumn("_s", F.explode("shared")).select("*", "_s.filter", "_s.n", F.length("unit").alias("bytes"))
    meets = meet_in_chunks(meets, ["label", "bytes", "filter"], "n", "content", chunk).drop("label", "bytes", "shared", "_s", "n")
    found = stage(map_groups(meets, "cell", _compare(cosine), f"node {kinds['vec_id']}, content long, links long, root {kinds['vec_id']}"), "vector-links")
    links = found.groupBy("content").agg(F.sum("links").alias("links"))
    copies = decoded.select("content", F.col("copies") - 1, "node").toDF("content", "twins", "node")
    # Rows of one id but different vectors belong together too.
    same_id = rows.filter("content IS NOT NULL").join(copies.select("content", "node"), "content").select(F.col("vec_id").alias("src"), F.col("node").alias("dst"))
    components = connected_components(
        rows.select(F.col("vec_id").alias("node")), found.select(F.col("node").alias("src"), F.col("root").alias("dst")).unionByName(same_id), []
    )
    component = F.coalesce("label", "vec_id")
    return (
        rows.select("vec_id", "content")
        .join(copies.drop("node"), "content", "left")
        .join(links, "content", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            (F.coalesce("twins", F.lit(0)) + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
            component.alias("component_id"),
            (F.col("vec_id") == component).alias("kept"),
        )
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return vector_links(spark.read.parquet(f"{folder}/embeddings.parquet"))
