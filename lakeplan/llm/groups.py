"""Work on groups of rows inside a task: whole groups from sorted batches, and their connected parts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut batches that are sorted by the integer column ``key`` anew, so that none splits a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1][key][-1].as_py() != keys[0]):
            held.append(batch.slice(0, last))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def meet_in_chunks(df: DataFrame, group: list[str], size: str, member: str, chunk: int) -> DataFrame:
    """Send rows to cells in which any two rows of a group meet, at about ``2 * chunk`` rows a cell at most.

    A group of ``size`` rows is dealt into chunks by a hash of ``member``, and
    every pair of chunks has a ``cell``.  ``side`` is -1 where a chunk meets
    itself, else the row's chunk: only rows of different sides are new to each
    other there.
    """
    chunks = F.ceil(F.col(size) / chunk)
    own, other = F.col("_own"), F.col("_other")
    return (
        df.withColumn("_own", F.pmod(F.xxhash64(member, F.lit(1)), chunks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
        .withColumns(
            {
                "cell": F.xxhash64(*group, F.least(own, other), F.greatest(own, other)),
                "side": F.when(own == other, F.lit(-1)).otherwise(own).cast("long"),
            }
        )
        .drop("_own", "_other")
    )


def new_to_each_other(side: np.ndarray) -> np.ndarray | bool:
    """Which pairs of a cell's rows have to be compared in it."""
    return True if side[0] < 0 else side[:, None] != side


def bounds(keys: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of every run of equal keys that has at least two."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    ends = np.append(starts[1:], len(keys))
    return list(zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist(), strict=True))


def map_groups(df: DataFrame, key: str, work: Callable[[pa.Table], pa.Table | None], schema: StructType | str) -> DataFrame:
    """Apply ``work`` to tables that hold whole groups of equal ``key`` (many small ones at a time)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, key):
            done = work(table)
            if done is not None:
                yield from done.combine_chunks().to_batches()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``a``-``b`` lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        # Hook both ends' labels, not only the ends, so that chains shrink fast.
        for at in (a, b, label[a], label[b]):
            np.minimum.at(new, at, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def connected_rows(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the smallest row that they lead to.

    Links are never listed, so a group of copies needs no more memory than its matrix.
    """
    label = np.arange(len(linked))
    waiting = linked.any(1)
    for first in np.flatnonzero(waiting).tolist():
        edge = np.flatnonzero(waiting[first : first + 1]) + first
        while len(edge):
            label[edge] = first
            waiting[edge] = False
            edge = np.flatnonzero(linked[edge].any(0) & waiting)
    return label
