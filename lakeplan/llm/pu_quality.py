"""Text quality scores from positive-unlabelled learning.

Only texts known to be good are trusted as labels; the rest of the web text is
a mixture of good and bad.  The model minimises the non-negative unbiased risk

    prior * risk(good as good) + max(0, risk(all as bad) - prior * risk(good as bad))

where ``prior`` is the estimated share of good texts.  The features describe
the shape of a whole text (which kinds of characters follow which, repeats,
word and line lengths), so they carry over to words and languages not seen.

The model is fitted in memory on a bounded sample (``sample_rows`` of each
kind, chosen by a hash of the id); scoring is one pass over all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lakeplan.llm.textbytes import RollingHash, Slice, Words, covered, mix, per_text, repeated, slices

#: Most trusted rows, and most unlabelled rows, that the model is fitted on.
SAMPLE_ROWS = 10_000

#: Kinds of bytes: 0 other, 1 lower case, 2 upper case, 3 digit, 4 space, 5 line break, 6 sentence marks, 7 symbols, 8 non-ASCII.
_KINDS = np.zeros(256, np.int64)
_KINDS[ord("a") : ord("z") + 1] = 1
_KINDS[ord("A") : ord("Z") + 1] = 2
_KINDS[ord("0") : ord("9") + 1] = 3
_KINDS[[0x20, 0x09]] = 4
_KINDS[0x0A : 0x0E] = 5
_KINDS[list(b".,;:'\"?!-()")] = 6
_KINDS[list(b"#*$%&|<>@=+/\\_{}[]^~`")] = 7
_KINDS[128:] = 8
_N = 9


def features(part: Slice) -> np.ndarray:
    """One row of shape features for every text of a slice; all zero for an empty text."""
    rolling = RollingHash(part.data)
    words = Words(part, rolling)
    size = np.maximum(np.diff(part.offsets), 1)
    kinds = _KINDS[part.data]
    doc = np.repeat(np.arange(part.rows), np.diff(part.offsets))
    pairs = kinds[:-1] * _N + kinds[1:]
    inside = doc[:-1] == doc[1:] if len(doc) else np.zeros(0, bool)
    shape = np.bincount((doc[:-1] * _N * _N + pairs)[inside], minlength=part.rows * _N * _N).reshape(part.rows, -1) / size[:, None]

    n = np.maximum(words.per_doc, 1)
    salt = mix(words.doc.astype(np.uint64))
    again = repeated(words.hash ^ salt)
    whole = np.flatnonzero(words.whole(3))
    thirds = whole[repeated(words.ngrams(3)[whole] ^ salt[whole])]
    in_thirds = covered(thirds, 3, len(words.hash))
    more = [
        np.bincount(words.doc[again], minlength=part.rows) / n,
        np.bincount(words.doc[in_thirds], minlength=part.rows) / n,
        np.bincount(words.doc, weights=words.ends - words.starts, minlength=part.rows) / n / 10,
        per_text(part.data == 0x0A, part.offsets) / n,
        np.log1p(words.per_doc) / 10,
    ]
    return np.column_stack([np.sqrt(shape), *more]).astype(np.float32)


@dataclass
class QualityModel:
    """A logistic model over scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 600, rate: float = 0.03, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk by full-batch gradient steps (Adam).

    When the estimated risk of bad texts turns negative, the model has begun
    to fit the sample of good texts; the step then goes up that term instead.
    """
    both = np.concatenate([good, mixed]).astype(np.float64)
    model = QualityModel(both.mean(0), both.std(0) + 1e-3, np.zeros(both.shape[1]), 0.0)
    g, u = (np.column_stack([np.clip((x - model.mean) / model.scale, -8, 8), np.ones(len(x))]) for x in (good, mixed))
    w, m, v = np.zeros(g.shape[1]), 0.0, 0.0
    loss = lambda z: np.logaddexp(0, -z)  # of a good text; a bad one has loss(-z)
    for step in range(1, steps + 1):
        zg, zu = g @ w, u @ w
        pg, pu = 1 / (1 + np.exp(-np.clip(zg, -30, 30))), 1 / (1 + np.exp(-np.clip(zu, -30, 30)))
        bad_risk = loss(-zu).mean() - prior * loss(-zg).mean()
        up = -prior * g.T @ (1 - pg) / len(g)
        bad = u.T @ pu / len(u) - prior * g.T @ pg / len(g)
        grad = up + bad if bad_risk >= 0 else -bad
        grad = grad + decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    model.weights, model.bias = w[:-1], float(w[-1])
    return model


def _featured(texts: pa.Array) -> np.ndarray:
    parts = [features(p) for p in slices(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, _N * _N + 5), np.float32)


def train_quality_model(docs: DataFrame, good_ids: DataFrame, prior: float, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit on a sample of the texts named by ``good_ids`` and of all ``docs`` (columns ``doc_id``, ``text``).

    None if there is no trusted text.
    """
    by_hash = F.xxhash64("doc_id")
    good = good_ids.select("doc_id").distinct().orderBy(by_hash, "doc_id").limit(sample_rows).withColumn("good", F.lit(True))
    mixed = docs.select("doc_id").orderBy(by_hash, "doc_id").limit(sample_rows).distinct().withColumn("good", F.lit(False))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _featured(batch.column(0))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([r.tobytes() for r in x], pa.binary())], ["good", "x"])

    # At most 2 * sample_rows ids, so the join can be a broadcast and the result fits the driver.
    wanted = F.broadcast(good.unionByName(mixed))
    rows = docs.select("doc_id", "text").join(wanted, "doc_id").select("text", "good").mapInArrow(describe, "good boolean, x binary").toArrow()
    is_good = np.array(rows["good"].to_pylist(), bool)
    if not is_good.any():
        return None
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(rows.num_rows, -1)
    return fit(x[is_good], x[~is_good], prior)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id``, the other columns but ``text``, and ``score`` (0 to 1) of every row; 0.5 without a model.

    Null texts are scored as empty ones.
    """
    others = [f for f in docs.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _featured(batch.column(len(others)))
            score = model.score(x) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], pa.array(score, pa.float64())], [*(f.name for f in others), "score"])

    return docs.select(*(f.name for f in others), "text").mapInArrow(run, StructType([*others, StructField("score", DoubleType())]))


def id_fold(column: str, folds: int) -> Column:
    """A stable fold of an id: the CRC-32 of its text modulo ``folds`` (a null id counts as empty text)."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % folds


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; labels are learned from two of three folds only.

    A document with several labels is trusted if all that are known say good.
    """
    held_out = (id_fold("doc_id", 3) == 1).alias("held_out")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", held_out)
    labels = (
        spark.read.parquet(f"{folder}/labels.parquet")
        .filter(id_fold("doc_id", 3) != 1)
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .filter("quality IS NOT NULL")
    )
    prior = labels.agg(F.avg("quality")).first()[0]
    model = train_quality_model(docs.filter("NOT held_out"), labels.filter("quality = 1"), min(prior or 0.5, 0.99))
    return score_quality(docs, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
