"""Byte-pair encoding and decoding with segment trees over pair ranks.

A word starts as single bytes.  Each pair of neighbours that the vocabulary can
merge has a rank; a segment tree holds the rank of every pair, so its root is
the leftmost pair of lowest rank.  A merge changes three leaves, each updated in
logarithmic time, until the root says that nothing can merge.  Words of similar
length are merged in lockstep, one tree a row of a numpy array.

Texts are cut at spaces first: most pieces repeat, so each worker keeps the
token ids of those that it met lately (``CACHE_PIECES`` at most).
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

#: Words, and pieces of text, whose token ids a worker keeps before it starts afresh.
CACHE_PIECES = 400_000
#: Texts whose unknown pieces are merged together.
_TEXTS_AT_ONCE = 512

_WHITE = r"\p{White_Space}"
#: How byte-level vocabularies of this family cut text into words before merging.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
)
#: A space between two words.  Beside other white space or at an end of the text it can belong to a longer run.
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_NEVER = np.iinfo(np.int64).max


def split_at_single_spaces(text: str) -> list[str]:
    """Parts of a text that a tokenizer of this family takes apart, each but the first after one space."""
    parts = text.split(" ")
    alone = "" not in parts and list(map(str.strip, parts)) == parts
    return parts if alone else _SINGLE_SPACE.split(text)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairCoder:
    """Encodes texts to token ids and back with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in vocab.items():
            self.tokens[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.byte_ids = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words: dict[str, bytes] = {}
        self.after_space: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of token ids, or -1."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.keys[at] == keys), self.order[at], -1)

    def _merge(self, words: list[bytes], leaves: int) -> list[bytes]:
        """Token ids of words of at most ``leaves`` bytes, as little-endian 32-bit integers."""
        n, width = len(words), leaves + 1
        sizes = np.fromiter(map(len, words), np.int64, n)
        # Symbol ids; -1 beyond the word, also in a last column that ends every chain.
        ids = np.full((n, width), -1, np.int64)
        ids[np.arange(width) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        after = np.minimum(np.tile(np.arange(1, width + 1), (n, 1)), leaves)
        before = np.tile(np.arange(-1, width - 1), (n, 1))
        tree = np.full((n, 2 * leaves), _NEVER, np.int64)

        def leaf(ranks: np.ndarray, place: np.ndarray) -> np.ndarray:
            return np.where(ranks >= 0, ranks * leaves + place, _NEVER)  # ties: leftmost

        places = np.arange(leaves)
        tree[:, leaves:] = leaf(self._ranks(ids[:, :-1], ids[:, 1:]), places)
        level = leaves
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        row = np.arange(n)
        while True:
            best = tree[row, 1]
            live = best != _NEVER
            row, best = row[live], best[live]
            if not len(row):
                break
            rank, place = np.divmod(best, leaves)
            gone = after[row, place]
            right = after[row, gone]
            ids[row, place] = self.merged[rank]
            ids[row, gone] = -2
            after[row, place] = right
            before[row, right] = place
            left = before[row, place]
            tree[row, leaves + gone] = _NEVER
            tree[row, leaves + place] = leaf(self._ranks(ids[row, place], ids[row, right]), place)
            has_left = left >= 0
            at_left = np.where(has_left, left, place)
            ranks = self._ranks(ids[row, at_left], ids[row, place])
            tree[row[has_left], leaves + left[has_left]] = leaf(ranks, at_left)[has_left]
            for node in (leaves + at_left, leaves + place, leaves + gone):
                while node[0] > 1:
                    node = node // 2
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        kept = ids >= 0
        flat, ends = ids[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False)]

    def merge_words(self, words: list[str]) -> dict[str, bytes]:
        """Token ids of distinct words, as little-endian 32-bit integers."""
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        leaves = 1 << np.maximum(1, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
        out = {}
        for width in np.unique(leaves).tolist():
            group = np.flatnonzero(leaves == width).tolist()
            step = max(1, (1 << 20) // width)
            for k in range(0, len(group), step):
                part = group[k : k + step]
                out.update(zip([words[i] for i in part], self._merge([raw[i] for i in part], width), strict=True))
        return out

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        cut = list(map(WORDS.findall, pieces))
        words = set(chain.from_iterable(cut))
        if len(self.words) > CACHE_PIECES:
            self.words.clear()
        self.words.update(self.merge_words(list(words.difference(self.words))))
        known = self.words.__getitem__
        return [known(w[0]) if len(w) == 1 else b"".join(map(known, w)) for w in cut]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text, as little-endian 32-bit integers."""
        sections = [self.splitter.split(t) if self.splitter else [t] for t in texts]
        plain: list[str] = []  # pieces that do not follow a single space
        runs: list[list[str]] = []  # pieces after a space
        for parts in sections:
            for s in parts[::2]:
                first, *rest = split_at_single_spaces(s)
                plain.append(first)
                runs.append(rest)
        new = set().union(*runs).difference(self.after_space)
        if len(self.after_space) + len(new) > CACHE_PIECES:
            self.after_space.clear()
            new = set().union(*runs)
        if new:
            pieces = list(new)
            self.after_space.update(zip(pieces, self._encode_pieces([" " + p for p in pieces]), strict=True))
        known = self.after_space.__getitem__
        heads = self._encode_pieces(plain)
        encoded = iter([h + b"".join(map(known, r)) for h, r in zip(heads, runs, strict=True)])
        return [
            b"".join([next(encoded) if k % 2 == 0 else self.special[s].to_bytes(4, "little") for k, s in enumerate(parts)])
            for parts in sections
        ]

    def decode(self, ids: bytes) -> str:
        token = self.tokens.__getitem__
        return b"".join(map(token, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def coder(path: str) -> BytePairCoder:
    """The coder of a vocabulary file, kept by each worker process."""
    return BytePairCoder(path)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _encoded(path: str, texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    for k in range(0, len(texts), _TEXTS_AT_ONCE):
        yield k, coder(path).encode([t or "" for t in texts.slice(k, _TEXTS_AT_ONCE).to_pylist()])


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the text replaced by ``token_ids`` (array of int) and ``n_tokens``.

    Null texts count as empty and have no tokens.  Columns of those two names
    are replaced.  Every worker must be able to read the ``vocabulary`` file.
    """
    others = [f for f in docs.schema if f.name not in (text_col, "token_ids", "n_tokens")]
    names = [*(f.name for f in others), "token_ids", "n_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, ids in _encoded(vocabulary, batch.column(len(others))):
                sizes = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), flat)
                yield pa.RecordBatch.from_arrays([*(c.slice(k, len(ids)) for c in batch.columns[:-1]), lists, pa.array(sizes)], names)

    schema = StructType([*others, StructField("token_ids", ArrayType(IntegerType())), StructField("n_tokens", LongType())])
    return docs.select(*(f.name for f in others), text_col).mapInArrow(run, schema)


def token_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, number of tokens, and SHA-256 of its token ids and of the text decoded from them.

    Enough to compare two tokenisations of a corpus without storing either.
    """
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, ids in _encoded(vocabulary, batch.column(1)):
                back = [coder(vocabulary).decode(x).encode() for x in ids]
                columns = [[len(x) // 4 for x in ids], *([hashlib.sha256(x).hexdigest() for x in y] for y in (ids, back))]
                kinds = (pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(k, len(ids)), *map(pa.array, columns, kinds)], names)

    fields = [StructField("doc_id", docs.schema[id_col].dataType), StructField("n_tokens", LongType())]
    return docs.select(id_col, text_col).mapInArrow(run, StructType([*fields, *(StructField(n, StringType()) for n in names[2:])]))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document under the default vocabulary."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), default_vocabulary())
