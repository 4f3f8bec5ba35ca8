"""Alignment of two tokenisations of the same texts, and how strongly their tokens belong together.

A byte-level vocabulary and a sentence-piece model cut a text at different
places.  Wherever both end a token at the same byte, the text is cut into a
group; all tokens of one side are linked to all tokens of the other side in
their group.  How many texts hold a linked pair of ids tells which tokens of the
two vocabularies mean the same, for example to carry embeddings or per-token
scores from one model to another.

No token of either side reaches over a single space between words, so each
worker keeps the token ids of words that it met lately (``CACHE_WORDS`` at most).
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakeplan.llm.bpe import byte_letters, split_at_single_spaces
from lakeplan.session import stage

#: Characters of text that are aligned at once (one longer text is still taken whole).
CHARS_AT_ONCE = 1 << 20
#: Tokens after which the search for common ends starts afresh with the next text.
TOKENS_AT_ONCE = 1 << 13
#: Words whose token ids a worker keeps before it starts afresh.
CACHE_WORDS = 500_000
#: Distinct linked pairs after which a new block of texts begins.
PAIRS_A_BLOCK = 400_000
#: Links of a group that are listed one by one; larger groups are counted by distinct ids.
LISTED_LINKS = 4096
#: A pair of ids is kept as one number: the first id times this, plus the second.
_SECOND = 1 << 32


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, after one another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class _Side:
    """One tokenizer's ids for words: the bytes of each token, and the tokens of each known word."""

    def __init__(self, token_bytes: dict[int, bytes]):
        self.bytes = token_bytes
        self.sizes = np.zeros(max(token_bytes) + 1, np.int64)
        self.sizes[list(token_bytes)] = list(map(len, token_bytes.values()))
        self.ids = np.zeros(0, np.int64)
        self.ends = np.zeros(1, np.int64)

    def learn(self, words: list[list[int]], expected: list[bytes]) -> np.ndarray:
        """Keep the ids of new words; which of them give back the expected bytes."""
        flat = list(chain.from_iterable(words))
        self.ids = np.concatenate([self.ids, np.array(flat, np.int64)])
        ends = np.cumsum([0, *map(len, words)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends[1:]])
        sums = np.concatenate([[0], np.cumsum(self.sizes[flat])]) if flat else np.zeros(1, np.int64)
        right = sums[ends[1:]] - sums[ends[:-1]] == np.fromiter(map(len, expected), np.int64, len(expected))
        token = self.bytes.__getitem__
        if not right.all() or b"".join(map(token, flat)) != b"".join(expected):
            right = np.array([b"".join(map(token, w)) == e for w, e in zip(words, expected, strict=True)])
        return right

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words after one another, and how many each has."""
        sizes = self.ends[words + 1] - self.ends[words]
        return self.ids[_ranges(self.ends[words], sizes)], sizes


@dataclass
class Aligned:
    """Some texts: token ids of both sides, where each text ends in them, and where each group does."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray

    def group_ends(self) -> np.ndarray:
        """How many groups lie before the end of each text."""
        return np.searchsorted(self.a_cuts, self.a_ends, side="right")

    def links(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each text the distinct id pairs linked in its groups, and the number of links of each."""
        a_starts, b_starts = (np.concatenate([np.zeros(1, np.int64), cuts])[:-1] for cuts in (self.a_cuts, self.b_cuts))
        widths = self.b_cuts - b_starts
        sizes = (self.a_cuts - a_starts) * widths
        listed = np.where(sizes <= LISTED_LINKS, sizes, 0)
        group = np.repeat(np.arange(len(sizes)), listed)
        within = _ranges(np.zeros_like(listed), listed)
        keys = self.a[a_starts[group] + within // widths[group]] * _SECOND + self.b[b_starts[group] + within % widths[group]]
        before = np.concatenate([[0], np.cumsum(listed)])
        large = np.flatnonzero(sizes > LISTED_LINKS)
        pairs, times = [], []
        first = 0
        for last in self.group_ends().tolist():
            found = [np.unique(keys[before[first] : before[last]], return_counts=True)]
            for g in large[np.searchsorted(large, first) : np.searchsorted(large, last)].tolist():
                a_ids, a_times = np.unique(self.a[a_starts[g] : self.a_cuts[g]], return_counts=True)
                b_ids, b_times = np.unique(self.b[b_starts[g] : self.b_cuts[g]], return_counts=True)
                found.append(((a_ids[:, None] * _SECOND + b_ids).ravel(), (a_times[:, None] * b_times).ravel()))
            if len(found) > 1:
                distinct, places = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
                weights = np.concatenate([n for _, n in found])
                found = [(distinct, np.bincount(places, weights=weights).astype(np.int64))]
            pairs.append(found[0][0])
            times.append(found[0][1])
            first = last
        return pairs, times

    def written(self, digits: np.ndarray) -> list[bytes]:
        """The groups of every text as ``a1,a2|b1;a3|b2,b3`` with decimal ids; ``digits`` holds those of each id."""
        # In the text a group's second side follows its first one.
        a_group, b_group = (np.repeat(np.arange(len(c)), np.diff(c, prepend=0)) for c in (self.a_cuts, self.b_cuts))
        a_place = np.arange(len(self.a)) + np.concatenate([np.zeros(1, np.int64), self.b_cuts])[a_group]
        b_place = np.arange(len(self.b)) + self.a_cuts[b_group]
        ids = np.zeros(len(self.a) + len(self.b), np.int64)
        ids[a_place], ids[b_place] = self.a, self.b
        signs = digits[ids]
        signs[:, -1] = ord(",")
        signs[a_place[self.a_cuts - 1], -1] = ord("|")
        signs[b_place[self.b_cuts - 1], -1] = ord(";")
        used = signs != 0
        ends = np.concatenate([[0], np.cumsum(used.sum(1))])[np.concatenate([[0], self.a_ends + self.b_ends])].tolist()
        text = signs[used].tobytes()
        return [text[start : max(start, end - 1)] for start, end in zip(ends, ends[1:], strict=False)]


def common_ends(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[list[int], list[int]]:
    """How many tokens of either side lie before each byte at which both sides end a token."""
    a_at, b_at = (dict(zip(np.cumsum(sizes).tolist(), range(1, len(sizes) + 1), strict=True)) for sizes in (a_sizes, b_sizes))
    shared = sorted(a_at.keys() & b_at.keys())
    return list(map(a_at.__getitem__, shared)), list(map(b_at.__getitem__, shared))


class Aligner:
    """Both tokenizers, and the token ids of words met lately."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_vocabulary)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = SentencePieceProcessor(model_file=piece_model)
        with open(byte_vocabulary, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters = byte_letters()
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.token_bytes = (
            {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if letters.keys() >= set(token)},
            {i: bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)},
        )
        self.reaches_over_spaces = any(re.search("[^\u2581]\u2581", p) for p in pieces)
        highest = max(map(max, self.token_bytes))
        decimal = np.arange(highest + 1).astype(f"S{len(str(highest)) + 1}")
        #: The decimal digits of each id, and room for a sign after them.
        self.digits = decimal.view(np.uint8).reshape(highest + 1, -1)
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, int] = {}
        self.right = np.zeros(0, bool)
        self.sides = [_Side(b) for b in self.token_bytes]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of a space and each text on either side."""
        first = self.first.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
        return [e.ids for e in first], self.second.encode(texts, num_threads=1)

    def align(self, texts: list[str]) -> Aligned:
        """Texts whose bytes a side does not give back, and empty ones, have no tokens."""
        cut = [[] if not t else [t] if self.reaches_over_spaces else split_at_single_spaces(t) for t in texts]
        if len(self.words) > CACHE_WORDS:
            self._forget()
        new = list(set().union(*cut).difference(self.words))
        if new:
            self.words.update(zip(new, range(len(self.words), len(self.words) + len(new)), strict=True))
            expected = [b" " + w.encode() for w in new]
            right = [side.learn(ids, expected) for side, ids in zip(self.sides, self.encode(new), strict=True)]
            self.right = np.concatenate([self.right, right[0] & right[1]])
        words = np.fromiter(map(self.words.__getitem__, chain.from_iterable(cut)), np.int64)
        text = np.repeat(np.arange(len(texts)), list(map(len, cut)))
        # A word that does not give back its bytes spoils its text.
        whole = np.bincount(text[~self.right[words]], minlength=len(texts)) == 0
        words, text = words[whole[text]], text[whole[text]]
        (a, a_counts), (b, b_counts) = (side.of(words) for side in self.sides)
        ends = [np.cumsum(np.bincount(text, weights=n, minlength=len(texts))).astype(np.int64) for n in (a_counts, b_counts)]
        # Dictionaries of a few texts each stay small enough to be fast.
        cuts, a_start, b_start = [np.zeros((2, 0), np.int64)], 0, 0
        for last in np.unique(np.searchsorted(ends[0], np.arange(0, len(a), TOKENS_AT_ONCE) + TOKENS_AT_ONCE)).tolist():
            a_end, b_end = (int(e[min(last, len(texts) - 1)]) for e in ends)
            found = common_ends(self.sides[0].sizes[a[a_start:a_end]], self.sides[1].sizes[b[b_start:b_end]])
            cuts.append(np.array(found, np.int64) + [[a_start], [b_start]])
            a_start, b_start = a_end, b_end
        return Aligned(a, b, *ends, *np.concatenate(cuts, 1))


@lru_cache(maxsize=2)
def aligner(byte_vocabulary: str, piece_model: str) -> Aligner:
    """The tokenizers of two files, kept by each worker process."""
    return Aligner(byte_vocabulary, piece_model)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of about ``CHARS_AT_ONCE`` characters."""
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        first = 0
        while first < len(texts):
            last, chars = first + 1, len(texts[first])
            while last < len(texts) and chars + len(texts[last]) <= CHARS_AT_ONCE:
                chars += len(texts[last])
                last += 1
            yield batch.column(0).slice(first, last - first), texts[first:last]
            first = last


def _lists(ends: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), values)


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id with ``groups``: the token ids of both sides (``a`` and ``b``) between common ends, in order.

    Texts are taken whole, with a space before them.  Null and empty texts, and
    texts that a tokenizer changes, have no groups.  Repeated rows are aligned
    each; other columns are ignored.  Every worker must be able to read both files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _slices(batches):
            found = aligner(byte_vocabulary, piece_model).align(texts)
            sides = [_lists(cuts, pa.array(x.astype(np.int32))) for cuts, x in ((found.a_cuts, found.a), (found.b_cuts, found.b))]
            groups = _lists(found.group_ends(), pa.StructArray.from_arrays(sides, ["a", "b"]))
            yield pa.RecordBatch.from_arrays([ids, groups], [id_col, "groups"])

    groups = StructType.fromDDL("groups array<struct<a: array<int>, b: array<int>>>").fields
    return docs.select(id_col, text_col).mapInArrow(run, StructType([StructField(id_col, docs.schema[id_col].dataType), *groups]))


_LINKED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>, block long"


def link_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's numbers of tokens, groups and links, a digest of its groups, and its linked id pairs.

    ``pairs`` are the distinct linked pairs (first id times 2**32 plus second id)
    and ``times`` their links.  ``block`` numbers texts that lie together, so that
    work on pairs can first be summed up in each block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(byte_vocabulary, piece_model)
        block, held = TaskContext.get().partitionId() << 32, 0
        for ids, texts in _slices(batches):
            found = tools.align(texts)
            pairs, times = found.links()
            ends = np.cumsum([len(p) for p in pairs])
            columns = [
                *(np.diff(x, prepend=0) for x in (found.a_ends, found.b_ends, found.group_ends())),
                np.array([t.sum() for t in times]),
                [hashlib.sha256(w).hexdigest() if w else "" for w in found.written(tools.digits)],
                *(_lists(ends, pa.array(np.concatenate(x))) for x in (pairs, times)),
                np.full(len(texts), block),
            ]
            yield pa.RecordBatch.from_arrays([ids, *(c if isinstance(c, pa.Array) else pa.array(c) for c in columns)], names)
            held += int(ends[-1])
            if held > PAIRS_A_BLOCK:
                block, held = block + 1, 0

    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), *StructType.fromDDL(_LINKED).fields])
    names = schema.fieldNames()
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def pair_strength(aligned: DataFrame) -> DataFrame:
    """For each block, its linked id pairs with the number of texts that hold them anywhere in the corpus.

    ``best`` marks the pairs that no other pair of the same first id exceeds.
    Pairs are counted in each block first, so a pair that every text holds is one
    row a block and not one a text.
    """
    in_blocks = aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count(F.lit(1)).alias("n"))
    in_blocks = stage(in_blocks, "token_pairs")
    counts = in_blocks.groupBy("pair").agg(F.sum("n").alias("texts"))
    # A first id has no more pairs than the second vocabulary has ids.
    highest = F.max("texts").over(Window.partitionBy(F.shiftright("pair", 32)))
    return in_blocks.select("block", "pair").join(counts.withColumn("best", F.col("texts") == highest), "pair")


def _weigh(texts: pa.Table, strength: pa.Table) -> pa.Table:
    """Sum up the strength of the links of every text of a block."""
    pairs = strength["pair"].to_numpy()
    order = np.argsort(pairs)
    lists = texts["pairs"].combine_chunks()
    at = order[np.searchsorted(pairs, lists.flatten().to_numpy(zero_copy_only=False), sorter=order)] if len(pairs) else np.zeros(0, np.int64)
    times = texts["times"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
    texts = texts.drop_columns(["pairs", "times", "block"])
    for name, weight in (("n_best", "best"), ("count_sum", "texts")):
        sums = np.concatenate([[0], np.cumsum(times * strength[weight].to_numpy().astype(np.int64)[at])])
        texts = texts.append_column(name, pa.array(sums[ends[1:]] - sums[ends[:-1]]))
    return texts


def alignment_report(docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's numbers of tokens, groups and links, the strength of its links, and a digest of its groups.

    ``n_best`` counts the links whose pair is the most common one of its first
    id in all texts; ``count_sum`` adds up, over all links, how many texts hold
    their pair.  Odd rows are treated as by ``align_tokens``; a text without
    tokens has an empty digest.
    """
    aligned = stage(link_tokens(docs, byte_vocabulary, piece_model, id_col, text_col), "aligned_tokens")
    schema = StructType([f for f in aligned.schema if f.name not in ("pairs", "times", "block")]).add("n_best", "long").add("count_sum", "long")
    both = aligned.groupBy("block").cogroup(pair_strength(aligned).groupBy("block")).applyInArrow(_weigh, schema)
    return both.select(id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of the byte-level and the sentence-piece tokens of every document.

    ``tokenizers`` is the folder of both vocabulary files (default: the one that
    ``TOKENIZER_DIR`` names).
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment_report(spark.read.parquet(f"{folder}/documents.parquet"), *files)
