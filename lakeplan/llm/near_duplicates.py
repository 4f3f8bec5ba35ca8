"""Near-duplicate texts found with ProbMinHash signatures.

A text is a set of shingles of five words.  All weigh the same, however often they
occur, so that signatures follow the similarity that decides in the end.
Every shingle is a Poisson process whose rate is its weight; each arrival falls
into a random place of the signature, and the place keeps the shingle that
arrived first.  Two signatures agree in a place with the probability Jaccard
similarity of the texts.  A shingle stops once its next arrival would be later
than all places were filled.

Signatures are cut into bands.  The texts of one band value all go to the cell
of its smallest text, so a group of copies meets in few cells.  There the exact
Jaccard similarity of the shingle sets decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeplan.llm.groups import bounds, connected_rows, map_groups, meet_in_chunks, new_to_each_other
from lakeplan.llm.textbytes import RollingHash, Slice, Words, mix, slices
from lakeplan.operators.graph import connected_components
from lakeplan.session import stage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 20
#: Places of the signature in a band.
BAND_ROWS = 5
#: Most texts of one cell that meet in a chunk.
CHUNK = 1000
#: Shingles compared at once.
_COLUMNS = 4096


def shingles(part: Slice, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, in order of text; a shorter text is one shingle."""
    words = Words(part, RollingHash(part.data))
    whole = np.flatnonzero(words.whole(n))
    doc, keys = words.doc[whole], words.ngrams(n)[whole]
    short = np.flatnonzero((words.per_doc > 0) & (words.per_doc < n))
    if len(short):
        first = np.searchsorted(words.doc, short)
        key = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            more = words.per_doc[short] > k
            key[more] = mix(key[more] ^ words.hash[first[more] + k])
        doc, keys = np.concatenate([doc, short]), np.concatenate([keys, key])
    order = np.lexsort((keys, doc))
    doc, keys = doc[order], keys[order]
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (keys[1:] != keys[:-1]))) if len(doc) else np.zeros(0, int)
    return doc[new], keys[new]


def signatures(doc: np.ndarray, keys: np.ndarray, weights: np.ndarray, rows: int, places: int) -> np.ndarray:
    """The winning shingle of every place, by text; zeros for a text without shingles."""
    times = np.full(rows * places, np.inf)
    winner = np.zeros(rows * places, np.uint64)
    clock = np.zeros(len(doc))
    seed = mix(keys)
    arrival = 0
    while len(doc):
        arrival += 1
        random = mix(seed + np.uint64(arrival * 0x9E3779B97F4A7C15 % 2**64))
        clock = clock - np.log(((random >> np.uint64(11)) + 0.5) / 2**53) / weights
        place = doc * places + (mix(random) % np.uint64(places)).astype(np.int64)
        np.minimum.at(times, place, clock)
        won = clock == times[place]
        winner[place[won]] = keys[won]
        # Early termination: later arrivals of these shingles cannot win any more.
        live = clock < times.reshape(rows, places).max(1)[doc]
        doc, keys, weights, clock, seed = doc[live], keys[live], weights[live], clock[live], seed[live]
    return winner.reshape(rows, places)


def _band_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(2)):
            doc, keys = shingles(part)
            found = signatures(doc, keys, np.ones(len(doc)), part.rows, BANDS * BAND_ROWS).reshape(part.rows, BANDS, BAND_ROWS)
            value = np.tile(np.arange(BANDS, dtype=np.uint64), (part.rows, 1))
            for k in range(BAND_ROWS):
                value = mix(value * np.uint64(0x9E3779B97F4A7C15) + found[:, :, k])
            lists = pa.ListArray.from_arrays(np.arange(part.rows + 1, dtype=np.int32) * BANDS, value.astype(np.int64).ravel())
            has = pa.array(found.any((1, 2)))
            ids = [c.slice(part.first, part.rows) for c in batch.columns[:2]]
            yield pa.RecordBatch.from_arrays([*ids, lists], ["doc_id", "content", "bands"]).filter(has)


def _alike(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of shingle sets reach the Jaccard similarity."""
    names, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    # Shingles of one set only cannot be common.
    count = np.bincount(column, minlength=len(names))
    place = np.cumsum(count > 1) - 1
    own = count[column] > 1
    row, column = row[own], place[column[own]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        has = np.zeros((len(sets), min(_COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        has[row[a:b], column[a:b] - first] = 1
        common += has @ has.T
    sizes = np.array(list(map(len, sets)), np.float64)
    # In place, as these are the largest arrays of a task.
    least = sizes[:, None] + sizes
    least -= common
    least *= similarity
    least -= 1e-6
    return common >= least


def _verify(similarity: float):
    """Work for tables of cells: for each text that has a similar one, the first text that its links lead to."""

    def work(table: pa.Table) -> pa.Table | None:
        cells, side, content = table["cell"].to_numpy(), table["side"].to_numpy(), table["content"]
        sets: list[np.ndarray] = []
        for part in slices(table["text"]):
            doc, keys = shingles(part)
            sets += np.split(keys, np.searchsorted(doc, np.arange(1, part.rows)))
        root = np.arange(len(cells))
        for a, b in bounds(cells):
            root[a:b] = a + connected_rows(_alike(sets[a:b], similarity) & new_to_each_other(side[a:b]))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"src": content.take(linked), "dst": content.take(root[linked])}) if len(linked) else None

    return work


def content_key(text: str) -> Column:
    """A key of the exact text."""
    return F.unhex(F.md5(text))


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, chunk: int = CHUNK) -> DataFrame:
    """Per row of ``doc_id`` and ``text``: the class it belongs to, and whether it is the one that stays.

    ``class_id`` is the smallest ``doc_id`` of all texts that links of at least
    ``similarity`` lead to.  Texts without words (null and empty ones too) are
    classes of their own.  Repeated rows share a class.  Ties and other columns
    do not matter.
    """
    keyed = docs.select("doc_id", content_key("text").alias("content"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stage(keyed.mapInArrow(_band_values, f"doc_id {kind}, content binary, bands array<long>"), "signatures")
    distinct = rows.groupBy("content").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    banded = stage(distinct.select("content", "first_id", F.explode("bands").alias("band")), "bands")
    hubs = banded.groupBy("band").agg(F.min("content").alias("hub"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    members = stage(banded.join(hubs, "band").select("content", "first_id", "hub").distinct(), "candidates")
    sized = members.join(members.groupBy("hub").agg(F.count("*").alias("n")), "hub")
    cells = meet_in_chunks(sized, ["hub"], "n", "content", chunk).select("content", "first_id", "cell", "side")
    # Candidates grow with the corpus, so this is a merge at any size.
    texts = keyed.join(cells.hint("merge"), "content").filter(F.col("doc_id").eqNullSafe(F.col("first_id"))).select("cell", "side", "content", "text")
    links = stage(map_groups(texts, "cell", _verify(similarity), "src binary, dst binary"), "similar")
    components = connected_components(links.select(F.col("src").alias("node")).union(links.select("dst")), links, [])
    # Only texts with links have a component; equal texts share a key.
    labelled = rows.select("doc_id", "content").join(components.withColumnRenamed("node", "content"), "content", "left")
    labelled = labelled.withColumn("label", F.coalesce("label", "content"))
    classes = labelled.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    found = labelled.join(classes, "label").select("doc_id", "content", "class_id").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content"))
    return (
        docs.select("doc_id", content_key("text").alias("content"))
        .join(found.toDF("_id", "_content", "class_id"), same, "left")
        .select("doc_id", "content", F.coalesce("class_id", "doc_id").alias("class_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of each class of ``duplicate_classes``, with all its columns; the others go."""
    decided = duplicate_classes(docs, similarity).filter("kept").select(F.col("doc_id").alias("_id"), F.col("content").alias("_content"), F.lit(1).alias("_kept")).distinct()
    same = F.col("_row.doc_id").eqNullSafe(F.col("_id")) & F.col("_key").eqNullSafe(F.col("_content"))
    rows = docs.select(F.struct("*").alias("_row"), content_key("text").alias("_key"))
    return rows.join(decided.hint("merge"), same).dropDuplicates(["_id", "_content"]).select("_row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "class_id", "kept")
