"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines.

Repeated boilerplate, loops and spam show as characters covered by word
n-grams or lines that a text holds more than once.  Every n-gram length has its
own limit, as longer repeats are less likely in good prose.  A last rule
rejects texts that hold nearly as many markup symbols as words.

Everything is measured on whole texts, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from lakeplan.llm.textbytes import RollingHash, Slice, Words, covered, mix, per_text, repeated, slices

#: Largest share of a text's word characters inside repeated n-grams, by words in an n-gram.
NGRAM_LIMITS = {5: 0.40, 6: 0.38, 7: 0.36, 8: 0.34, 9: 0.32, 10: 0.30}
#: Largest share of word characters in lines that repeat an earlier line.
LINE_LIMIT = 0.30
#: Most markup symbols for each word.
SYMBOL_LIMIT = 0.5
MIN_WORDS = 50
#: Largest share of words inside repeated windows of three words.
REPEAT_WORDS_LIMIT = 0.5

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SHARES = ("ngram_share", "line_share")


def _lines(part: Slice, rolling: RollingHash, word_chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By text: lines that hold a word and equal an earlier line, and the word characters in them."""
    breaks = np.flatnonzero(part.data == 0x0A)
    # Empty texts and closing breaks share their place with the start of the next text.
    starts = np.unique(np.concatenate([part.offsets[:-1], breaks + 1]))
    doc_ends = part.offsets[1:]
    # A line ends at the next break of its text, or with the text.
    nth = np.searchsorted(breaks, starts)
    next_break = np.append(breaks, len(part.data))[nth]
    doc = np.minimum(part.doc_of(starts), part.rows - 1)
    ends = np.maximum(np.minimum(next_break, doc_ends[doc]), starts)
    sums = np.concatenate([[0], np.cumsum(word_chars)])
    chars = sums[ends] - sums[starts]
    own = chars > 0
    starts, ends, doc, chars = starts[own], ends[own], doc[own], chars[own]
    keys = mix(rolling.of(starts, ends) ^ mix(doc.astype(np.uint64)))
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    again = ~first
    return (
        np.bincount(doc[again], minlength=part.rows),
        np.bincount(doc[again], weights=chars[again], minlength=part.rows),
    )


def measure(part: Slice) -> dict[str, np.ndarray]:
    """The counts and shares of every text of a slice."""
    rolling = RollingHash(part.data)
    words = Words(part, rolling)
    # Code points inside words: every byte that does not continue a character.
    points = words.solid & ((part.data & 0xC0) != 0x80)
    sums = np.concatenate([[0], np.cumsum(points)])
    chars = sums[words.ends] - sums[words.starts]
    total = per_text(points, part.offsets)
    out = {"n_words": words.per_doc, "word_chars": total, "n_symbols": per_text(_SYMBOLS[part.data], part.offsets)}

    salt = mix(words.doc.astype(np.uint64))
    worst = np.zeros(part.rows)
    alive = np.arange(max(0, len(words.hash) - 2))
    for n in (3, *sorted(NGRAM_LIMITS)):
        # A repeated n-gram starts with a repeated shorter one.
        alive = alive[alive + n <= len(words.hash)]
        alive = alive[words.doc[alive] == words.doc[alive + n - 1]]
        keys = np.zeros(len(alive), np.uint64)
        for k in range(n):
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + words.hash[alive + k]
        alive = alive[repeated(mix(keys) ^ salt[alive])]
        inside = covered(alive, n, len(words.hash))
        if n == 3:
            out["n_repeat_words"] = np.bincount(words.doc[inside], minlength=part.rows)
        else:
            share = np.bincount(words.doc[inside], weights=chars[inside], minlength=part.rows) / np.maximum(total, 1)
            worst = np.maximum(worst, share / NGRAM_LIMITS[n])
    out["n_dup_lines"], in_lines = _lines(part, rolling, points)
    out["ngram_share"] = worst
    out["line_share"] = in_lines / np.maximum(total, 1)
    return out


def verdicts(m: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which texts fail the base rules, and which are kept."""
    failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] > REPEAT_WORDS_LIMIT * m["n_words"])
    kept = ~failed & (m["ngram_share"] <= 1) & (m["line_share"] <= LINE_LIMIT)
    return failed, kept & (m["n_symbols"] <= SYMBOL_LIMIT * m["n_words"])


def _measured(texts: pa.Array) -> dict[str, np.ndarray]:
    parts = [measure(p) for p in slices(texts)]
    return {k: np.concatenate([p[k] for p in parts]) if parts else np.zeros(0) for k in (*_COUNTS, *_SHARES)}


def repetition_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, word and repetition counts, and whether the rules keep it.

    ``ngram_share`` is the largest share of characters in repeated n-grams
    relative to the limit of its length (above 1 fails).  Null and empty texts
    have no words, so they fail.  Repeated rows are reported each; other
    columns are ignored.
    """
    fields = [StructField("doc_id", docs.schema[id_col].dataType)]
    fields += [StructField(c, LongType()) for c in _COUNTS]
    fields += [StructField("base_failed", BooleanType()), StructField("kept", BooleanType())]
    fields += [StructField(c, DoubleType()) for c in _SHARES]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = _measured(batch.column(1))
            failed, kept = verdicts(m)
            columns = [batch.column(0), *(m[c].astype(np.int64) for c in _COUNTS), failed, kept, *(m[c] for c in _SHARES)]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [f.name for f in fields])

    return docs.select(id_col, text_col).mapInArrow(report, StructType(fields))


def keep_unrepetitive(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text the rules keep, with all their columns."""
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(verdicts(_measured(batch.column(place)))[1], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition report of every document."""
    return repetition_report(spark.read.parquet(f"{folder}/documents.parquet"))
