"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

The patterns find e-mail and IP addresses, card numbers (with a valid check
digit) and international phone numbers.  The random field adds what they miss,
such as card numbers with a typing error, a phone number run together with other
digits, or credentials.  It scores whole candidate spans (how many digits, in how
many groups, joined by what, next to what) and a dynamic program over spans of
bounded length chooses bounds and kinds together.

It learns from the patterns' own finds in a bounded sample of texts.  Long
numbers that only fail the check digit are left out of that sample, so they are
judged by their likeness to valid ones.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds of the fixed patterns, in order of report; the random field also knows secrets.
PATTERNS = ("email", "ip", "card", "phone")
KINDS = (*PATTERNS, "secret")
#: Most texts that the random field is trained on.
SAMPLE_ROWS = 4000
#: Longest span, in tokens, and longest stretch that is decoded at once.
MAX_TOKENS = 16
MAX_STRETCH = 400

#: Weights of a feature before it was met: it speaks against every kind.
_UNSEEN = np.array([0.0] + [-8.0] * len(KINDS))

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"""(?<==)\s*["']([A-Za-z0-9_-]{24,128})["']""")
_TOKEN = re.compile(r"[^\W_]+|.", re.DOTALL)
_HINT = re.compile(r"[0-9@]+")


def _luhn(digits: str) -> bool:
    back = [int(d) for d in reversed(digits)]
    return (sum(back[::2]) + sum(sum(divmod(2 * d, 10)) for d in back[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        if host:
            end = host.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find: by kind, then by place."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m.group())) <= 19 and _luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return found


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Runs of words with digits or @, with the white space between them; long runs are cut at ``MAX_STRETCH``."""
    start = end = -1
    for m in _HINT.finditer(text):
        a, b = m.span()
        if b <= end:
            continue
        low = max(0, end, a - MAX_STRETCH)
        while a > low and not text[a - 1].isspace():
            a -= 1
        high = min(len(text), b + MAX_STRETCH)
        while b < high and not text[b].isspace():
            b += 1
        if start >= 0 and a - end <= 1 and b - start <= MAX_STRETCH:
            end = b
            continue
        if start >= 0:
            yield start, end
        start, end = a, b
    if start >= 0:
        yield start, end


def span_features(tokens: list[str], i: int, j: int) -> tuple[str, ...]:
    """Features of the whole span of tokens ``i`` to ``j``."""
    groups = [t for t in tokens[i:j] if t.isalnum()]
    digits = [t for t in groups if t.isdigit()]
    joined = "".join(sorted({t for t in tokens[i:j] if not t.isalnum()}))
    longest = max(map(len, groups), default=0)
    n = sum(map(len, digits))
    before, after = (tokens[k] if 0 <= k < len(tokens) else " " for k in (i - 1, j))
    return (
        "one" if j - i == 1 else "more",
        f"digits {n}",
        f"groups {min(len(digits), 6)} of {min(len(groups), 6)} joined by {joined!r}",
        f"ends {tokens[i] if not tokens[i].isalnum() else 'a'}{tokens[j - 1] if not tokens[j - 1].isalnum() else 'a'}",
        f"mixed {min(longest, 24) // 8}" if len(digits) < len(groups) else f"numbers {min(longest, 24) // 4}",
        f"before {'a' if before.isalnum() else before}",
        f"after {'a' if after.isalnum() else after}",
    )


def is_candidate(tokens: list[str], i: int, j: int) -> bool:
    """Whether the tokens can be a span: with a digit or @, no space at the ends, and letters only if there is no space."""
    if tokens[i].isspace() or tokens[j - 1].isspace():
        return False
    text = "".join(tokens[i:j])
    letters = any(c.isalpha() for c in text)
    return _HINT.search(text) is not None and not (letters and any(t.isspace() for t in tokens[i:j]))


@dataclass
class SpanField:
    """A semi-Markov random field: a weight for each kind (the first is none) and feature."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def scores(self, tokens: list[str]) -> tuple[list, np.ndarray]:
        """Features and kind scores of every span [j - k - 1, j); only single tokens can be none."""
        n = len(tokens)
        out = np.full((n + 1, MAX_TOKENS, len(KINDS) + 1), -np.inf)
        named: list = [[()] * MAX_TOKENS for _ in range(n + 1)]
        for j in range(1, n + 1):
            for k in range(min(MAX_TOKENS, j)):
                i = j - k - 1
                if not is_candidate(tokens, i, j):
                    if k == 0:
                        out[j, 0, 0] = 0.0
                    continue
                names = span_features(tokens, i, j)
                named[j][k] = names
                out[j, k] = sum(self.weights.get(f, _UNSEEN) for f in names)
                if k:
                    out[j, k, 0] = -np.inf
        return named, out

    def decode(self, tokens: list[str]) -> list[tuple[int, int, int]]:
        """The best kinds and spans (kind, first token, end)."""
        _, scores = self.scores(tokens)
        best, choice = [0.0], [(0, 0)]
        for j in range(1, len(tokens) + 1):
            k_max = min(MAX_TOKENS, j)
            total = scores[j, :k_max] + np.array(best[j - k_max :][::-1])[:, None]
            k, kind = divmod(int(total.argmax()), total.shape[1])
            best.append(float(total[k, kind]))
            choice.append((k + 1, kind))
        out, j = [], len(tokens)
        while j:
            k, kind = choice[j]
            if kind:
                out.append((kind, j - k, j))
            j -= k
        return out[::-1]

    def learn(self, tokens: list[str], gold: dict[tuple[int, int], int], rate: float) -> None:
        """One gradient step on the log-likelihood of the gold spans, by forward and backward sums."""
        named, scores = self.scores(tokens)
        n = len(tokens)
        ahead, back = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = back[n] = 0.0
        whole = np.logaddexp.reduce(scores, 2)
        for j in range(1, n + 1):
            k = min(MAX_TOKENS, j)
            ahead[j] = np.logaddexp.reduce(whole[j, :k] + ahead[j - k : j][::-1])
        for i in range(n - 1, -1, -1):
            k = np.arange(min(MAX_TOKENS, n - i))
            back[i] = np.logaddexp.reduce(whole[i + k + 1, k] + back[i + k + 1])
        for j in range(1, n + 1):
            for k in range(min(MAX_TOKENS, j)):
                if not named[j][k]:
                    continue
                step = -np.exp(np.minimum(0, ahead[j - k - 1] + scores[j, k] + back[j] - ahead[n]))
                kind = gold.get((j - k - 1, j), 0 if k == 0 and not any(a < j and j - k - 1 < b for a, b in gold) else None)
                if kind is not None:
                    step[kind] += 1
                step[0] = 0.0  # none is the fixed baseline
                if np.abs(step).max() > 1e-3:
                    for f in named[j][k]:
                        self.weights[f] = self.weights.get(f, _UNSEEN) + rate * step


def _examples(text: str) -> Iterator[tuple[list[str], dict[tuple[int, int], int]]]:
    """Tokens and pattern finds of every stretch whose numbers the patterns can judge."""
    spans = [*pattern_spans(text), *(("secret", *m.span(1)) for m in _SECRET.finditer(text))]
    for a, b in stretches(text):
        tokens = _TOKEN.findall(text[a:b])
        ends = np.cumsum([0, *map(len, tokens)]) + a
        place = {int(e): i for i, e in enumerate(ends)}
        own = [s for s in spans if a <= s[1] < b]
        gold = {(place.get(s), place.get(e)): KINDS.index(kind) + 1 for kind, s, e in own}
        unsure = any(13 <= len(_digits(m.group())) <= 19 and not any(s < a + m.end() and a + m.start() < e for _, s, e in own) for m in _CARD.finditer(text[a:b]))
        bounded = all(i is not None and j is not None and j - i <= MAX_TOKENS for i, j in gold)
        overlap = sum(j - i for i, j in gold) > len({k for i, j in gold for k in range(i, j)}) if bounded else True
        if bounded and not overlap and not unsure:
            yield tokens, gold


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, rounds: int = 4) -> SpanField:
    """Fit the random field on at most ``sample_rows`` texts with digits or @, chosen by a hash."""
    hinted = docs.select("text").filter(F.col("text").rlike("[0-9@]"))
    # Only hashes are sorted; at most sample_rows of them are broadcast.
    hashed = hinted.withColumn("_hash", F.xxhash64("text"))
    picked = hashed.select("_hash").orderBy("_hash").limit(sample_rows).distinct()
    sample = hashed.join(F.broadcast(picked), "_hash").dropDuplicates(["_hash"]).select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(t, [(i, j, k) for (i, j), k in g.items()]) for text in batch.column(0).to_pylist() for t, g in _examples(text)]
            columns = [pa.array([r[0] for r in rows], pa.list_(pa.string())), pa.array([[x for s in r[1] for x in s] for r in rows], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["tokens", "gold"])

    examples = sample.mapInArrow(run, "tokens array<string>, gold array<long>").toArrow().to_pylist()
    examples.sort(key=lambda e: hashlib.md5("".join(e["tokens"]).encode()).digest())
    model = SpanField()
    for k in range(rounds):
        # Each kind is learned from a few hundred stretches; more of the same add little.
        seen: dict[tuple, int] = {}
        for e in examples:
            g = e["gold"]
            kinds = tuple(g[2::3])
            seen[kinds] = seen.get(kinds, 0) + 1
            if seen[kinds] <= 200:
                model.learn(e["tokens"], {(g[m], g[m + 1]): g[m + 2] for m in range(0, len(g), 3)}, 0.3 / (1 + k))
    return model


def added_spans(text: str, model: SpanField, known: list[Span]) -> list[Span]:
    """Spans of the random field that overlap none of the ``known``."""
    out = []
    for a, b in stretches(text):
        tokens = _TOKEN.findall(text[a:b])
        ends = (np.cumsum([0, *map(len, tokens)]) + a).tolist()
        for kind, i, j in model.decode(tokens):
            if not any(s < ends[j] and ends[i] < e for _, s, e in known):
                out.append((KINDS[kind - 1], ends[i], ends[j]))
    return out


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def find_personal_data(docs: DataFrame, model: SpanField) -> DataFrame:
    """Per row of ``doc_id`` and ``text``: counts and list of the patterns' finds, and the list of all spans.

    Spans are written kind:start:end in code points, the end exclusive.  Null
    texts count as empty; repeated rows are reported each; other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            base = [pattern_spans(t) for t in texts]
            every = [b + added_spans(t, model, b) for t, b in zip(texts, base, strict=True)]
            counts = [pa.array([sum(s[0] == kind for s in b) for b in base], pa.int64()) for kind in PATTERNS]
            lists = [pa.array(list(map(_listed, x)), pa.string()) for x in (base, every)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, *lists], names)

    names = ["doc_id", *(f"n_{kind}" for kind in PATTERNS), "base_spans", "spans"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string")


def redact(docs: DataFrame, model: SpanField | None = None) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, such as ``<email>``."""
    model = model or train(docs)
    place = docs.columns.index("text")

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        base = pattern_spans(text)
        out, end = [], 0
        for kind, a, b in sorted(base + added_spans(text, model, base), key=lambda s: s[1]):
            if a >= end:
                out += [text[end:a], f"<{kind}>"]
            end = max(end, b)
        return "".join([*out, text[end:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(list(map(clean, batch.column(place).to_pylist())), batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), texts)

    return docs.mapInArrow(run, docs.schema)


def _digest(column: str) -> Column:
    return F.sha2(F.encode(column, "UTF-8"), 256)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_personal_data(docs, train(docs)).select(
        "doc_id", *(f"n_{kind}" for kind in PATTERNS), _digest("base_spans").alias("base_sha256"), "spans"
    )
