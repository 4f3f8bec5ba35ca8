"""Removal of passages that occur more than once, found by prefix-free parsing.

Every string of ``LENGTH`` bytes has one trigger: its ``GRAM`` bytes of least
rolling hash.  Triggers cut a text into phrases, and equal strings are cut alike
wherever they stand.  So a string is a suffix of the phrase before its trigger
followed by the text from the trigger on, and only strings of equal triggers can
be equal.  Nearly all triggers of ordinary text occur once and drop out after a
count.

For the others, the texts before triggers (the dictionary) and from triggers on
(the parse) are sorted into two suffix arrays with common-prefix lengths.  At any
depth, neighbours in an array that agree that far form a class; two strings are
equal if both their classes are.  That decides exactly, byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeplan.llm.groups import map_groups, meet_in_chunks
from lakeplan.llm.textbytes import RollingHash, least, mix, slices
from lakeplan.session import stage

LENGTH = 400
#: Bytes of a trigger.
GRAM = 32
#: Most texts around one trigger that meet in a chunk.
CHUNK = 4000
#: Texts around triggers that are sorted together, if their triggers differ.
_TOGETHER = 8192


def parse(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> dict[str, np.ndarray]:
    """The triggers of every text, with the first and last string that each serves (offsets in the text)."""
    if len(data) < length:
        return {k: np.zeros(0, np.int64) for k in ("doc", "at", "first", "last", "trigger", "around")}
    rolling = RollingHash(data)
    grams = rolling.windows(gram)
    # Ties go to the leftmost, so the choice depends on the string alone.
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    chosen = (least(ranked, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(chosen)]
    starts = np.flatnonzero(np.arange(len(chosen)) + length <= offsets[1:][doc])
    chosen, doc = chosen[starts], doc[starts]
    new = np.flatnonzero(np.append(True, (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1]))) if len(starts) else starts
    first, at, doc = starts[new], chosen[new], doc[new]
    last = starts[np.append(new[1:], len(starts)) - 1] if len(starts) else starts
    around = mix(rolling.of(first, last + length) + (at - first).astype(np.uint64))
    begin = offsets[doc]
    return {"doc": doc, "at": at - begin, "first": first - begin, "last": last - begin, "trigger": grams[at], "around": around}


def _triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            found = parse(part.data, part.offsets)
            columns = [batch.column(0).slice(part.first, part.rows).take(pa.array(found["doc"]))]
            columns += [pa.array(found[c].astype(np.int32)) for c in ("at", "first", "last")]
            columns += [pa.array(found[c].astype(np.int64)) for c in ("trigger", "around")]
            yield pa.RecordBatch.from_arrays(columns, ["content", "at", "first", "last", "trigger", "around"])


def _suffix_array(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rank of every string, and for each rank the length of the prefix shared with the rank before."""
    width = max(1, *map(len, strings))
    table = np.array(strings, f"S{width}")
    order = np.argsort(table, kind="stable")
    letters = table[order].view(np.uint8).reshape(len(strings), width)
    same = letters[1:] == letters[:-1]
    shared = np.append(0, np.where(same.all(1), width, same.argmin(1)))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank, shared


def repeated_strings(cell: np.ndarray, before: list[bytes], after: list[bytes], nearest: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """For the texts around triggers, which of their strings occur in another of the same cell.

    ``before`` and ``after`` are the texts up to and from each trigger.  The
    strings of a trigger begin ``nearest`` to ``len(before)`` bytes before it.
    """
    rank_before, shared_before = _suffix_array([b[::-1] for b in before])
    rank_after, shared_after = _suffix_array(after)
    farthest = np.array(list(map(len, before)))
    found = [np.zeros(f - n + 1, bool) for f, n in zip(farthest, nearest, strict=True)]
    for depth in range(int(nearest.min()), int(farthest.max()) + 1):
        own = np.flatnonzero((nearest <= depth) & (depth <= farthest))
        suffix = np.cumsum(shared_before < depth)[rank_before[own]]
        rest = np.cumsum(shared_after < length - depth)[rank_after[own]]
        _, group, count = np.unique((cell[own] * (len(before) + 1) + suffix) * (len(before) + 1) + rest, return_inverse=True, return_counts=True)
        for i in own[count[group] > 1].tolist():
            found[i][farthest[i] - depth] = True
    return found


def _around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each trigger that was asked for."""
    for batch in batches:
        rows = []
        for content, text, wanted in zip(*(batch[c].to_pylist() for c in ("content", "text", "wanted")), strict=True):
            data = text.encode()
            for w in wanted:
                rows.append((w["trigger"], w["n"], w["around"], content, w["first"], w["at"] - w["last"], data[w["first"] : w["at"]], data[w["at"] : w["last"] + LENGTH]))
        names = ["trigger", "n", "around", "content", "first", "nearest", "before", "after"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [[]] * 8, kinds, strict=True)], names)


def _resolve(table: pa.Table) -> pa.Table | None:
    cells = table["cell"].to_numpy()
    out = []
    first = 0
    while first < len(cells):
        # Cut between cells only.
        last = min(first + _TOGETHER, len(cells))
        last = int(np.searchsorted(cells, cells[last - 1], side="right"))
        part = table.slice(first, last - first)
        cell = np.unique(part["cell"].to_numpy(), return_inverse=True)[1]
        found = repeated_strings(cell, part["before"].to_pylist(), part["after"].to_pylist(), part["nearest"].to_numpy().astype(np.int64))
        for content, begin, hits in zip(part["content"].to_pylist(), part["first"].to_pylist(), found, strict=True):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hits, [0]])))
            out += [(content, begin + int(a), begin + int(b) - 1) for a, b in edges.reshape(-1, 2)]
        first = last
    return pa.table([pa.array(c, k) for c, k in zip(zip(*out, strict=True), (pa.int64(), pa.int32(), pa.int32()), strict=True)], ["content", "first", "last"]) if out else None


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the strings that begin in the ranges ``found``."""
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for text, found in zip(batch["text"].to_pylist(), batch["found"].to_pylist(), strict=True):
            data = (text or "").encode()
            pieces, end, n = [], 0, 0
            for s in sorted(found or (), key=lambda s: s["first"]):
                if s["first"] > end or not n:
                    pieces.append(data[end : s["first"]])
                    n += 1
                end = max(end, s["last"] + LENGTH)
            pieces.append(data[end:])
            left = b"".join(pieces)
            sizes.append(len(data))
            removed.append(len(data) - len(left))
            spans.append(n)
            kept.append(left)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_text"],
        )


def remove_repeats(docs: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Per row of ``doc_id`` and ``text``: bytes, removed bytes and runs, and the text that is left (binary).

    A byte goes if it lies in a string of ``LENGTH`` bytes that also begins
    elsewhere, in any text or the same.  Null texts count as empty.  Repeated
    rows are copies of each other, so long ones are removed whole.  Other
    columns are ignored.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
    triggers = stage(
        keyed.select("content", "text").mapInArrow(_triggers, "content long, at int, first int, last int, trigger long, around long"), "triggers"
    )
    again = triggers.groupBy("trigger").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    met = stage(triggers.join(again, "trigger"), "repeated-triggers")
    # Equal surroundings repeat whole; they are looked at once more only as partners of others.
    alike = met.groupBy("trigger", "around").agg(F.count("*").alias("copies"), F.min(F.struct("content", "at", "first", "last")).alias("home"))
    various = alike.groupBy("trigger").agg(F.count("*").alias("n")).filter("n > 1")
    wanted = alike.join(various, "trigger").select("home.*", "trigger", "around", "n")
    wanted = wanted.groupBy("content").agg(F.collect_list(F.struct("at", "first", "last", "trigger", "around", "n")).alias("wanted"))
    # The same columns as in the last join, so that Spark shuffles the texts once for both.
    texts = keyed.join(wanted, "content").select("doc_id", "content", "text", "wanted")
    around = texts.mapInArrow(_around, "trigger long, n long, around long, content long, first int, nearest int, before binary, after binary")
    # Copies of a text bring the same surroundings; one of each is enough.
    cells = meet_in_chunks(around, ["trigger"], "n", "around", chunk).dropDuplicates(["cell", "around"]).select("cell", "content", "first", "nearest", "before", "after")
    partly = map_groups(cells, "cell", _resolve, "content long, first int, last int")
    whole = met.join(alike.filter("copies > 1").select("trigger", "around"), ["trigger", "around"]).select("content", "first", "last")
    found = partly.unionByName(whole).distinct().groupBy("content").agg(F.collect_list(F.struct("first", "last")).alias("found"))
    return keyed.join(found, "content", "left").select("doc_id", "text", "found").mapInArrow(
        _cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_text binary"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages, as a digest."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")
