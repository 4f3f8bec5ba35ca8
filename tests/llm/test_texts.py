from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lakeplan.llm import bpe, mixing, personal_data, pu_quality, repetition
from lakeplan.llm.textbytes import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_repetition_counts_equal_a_direct_count(docs, no_docs, texts):
    expected = []
    for i, t, _ in texts:
        words, seen, lines = WORD.findall(t or ""), set(), 0
        for line in (t or "").split("\n"):
            if WORD.search(line):
                lines += line in seen
                seen.add(line)
        threes = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {k + d for k in range(len(words) - 2) if threes[tuple(words[k : k + 3])] > 1 for d in range(3)}
        expected.append((i, len(words), sum(map(len, words)), 0, lines, len(again)))
    report = repetition.repetition_report(docs)
    assert Counter(tuple(r[:6]) for r in report.collect()) == Counter(expected)
    kept = {r["doc_id"] for r in repetition.keep_unrepetitive(docs).collect()}
    assert kept == {i for i, *_ in texts} - {6, 7, 8, 9, 11, 12}
    assert repetition.repetition_report(no_docs).count() == 0


@pytest.mark.parametrize("before", ["", None, "one line\n", "\n\n"])
def test_first_line_is_no_repeat_whatever_text_comes_before(before):
    line = " ".join(f"word{k}" for k in range(60))
    (part,) = slices(pa.array([before, line, before, line]))
    found = repetition.measure(part)
    assert found["n_dup_lines"].tolist() == [0] * 4 and not found["line_share"].any()
    assert repetition.verdicts(found)[1].tolist() == [False, True, False, True]


def test_tokens_equal_those_of_the_tokenizers_library(docs, no_docs, texts):
    from tokenizers import Tokenizer

    path = bpe.default_vocabulary()
    library = Tokenizer.from_file(path)
    odd = ["<|endoftext|>a", "  two  spaces ", "it's\r\n　x", "x \xa0 \xa0", "a　 \xa0 b \n", "é\U0001f600\x00"]
    coder = bpe.coder(path)
    for text in [*odd, *(t or "" for _, t, _ in texts)]:
        ids = np.frombuffer(coder.encode([text])[0], "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert coder.decode(np.array(ids, "<u4").tobytes()) == text
    assert bpe.encode_texts(docs, path).count() == len(texts)
    assert bpe.encode_texts(no_docs, path).count() == 0


def test_quotients_give_the_same_seats_as_a_direct_count(spark):
    votes = [5300, 2400, 2300, 990, 10, 0]
    df = spark.createDataFrame(list(enumerate(votes)), "party int, v long")
    for seats in (1, 7, 50, 1001):
        found = {r["party"]: r["blocks"] for r in mixing.apportion(df, df["v"], mixing.F.lit(seats), [], ["party"]).collect()}
        ranked = sorted(((-v / (2 * k + 1), p) for p, v in enumerate(votes) for k in range(seats) if v))[:seats]
        assert found == {p: Counter(p for _, p in ranked)[p] for p in range(len(votes))}


def test_mix_meets_its_targets(docs, no_docs, texts):
    rows = mixing.mix_report(docs).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    assert Counter((r["doc_id"], r["size"]) for r in rows) == Counter((i, len(WORD.findall(t or ""))) for i, t, _ in texts)
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source_size"]] += r["size"]
        taken[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    assert all(sizes[s] == s and abs(taken[s] - t) <= mixing.BLOCK_WORDS and t <= 2 * s for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert mixing.mix_report(docs).exceptAll(mixing.mix_report(docs)).isEmpty()
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(no_docs).count() == mixing.mix_report(no_docs).count() == 0


def test_patterns_and_likely_spans():
    # Numbers and addresses are made up for this test.
    valid, typo = "4111111111111111", "4111111111111112"
    text = f"Mail jo@site.example.org from 10.0.0.255 or 10.0.0.256, call +1 (017) 555-7713, pay {valid} or {typo}."
    found = {(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)}
    assert found == {("email", "jo@site.example.org"), ("ip", "10.0.0.255"), ("phone", "+1 (017) 555-7713"), ("card", valid)}


def test_random_field_adds_and_redacts(spark, no_docs):
    # Made-up numbers; the last row's card number fails its check digit.
    rows = [(i, f"words 4111111111111111 more a{i}.b@mail{i}.example.com and 10.2.{i}.7 end") for i in range(60)]
    docs = spark.createDataFrame([*rows, (99, "words 4111111111111112 more"), (100, None), (101, "In 1999 he paid 12.50")], "doc_id long, text string")
    model = personal_data.train(docs)
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs, model).collect()}
    assert found[99]["n_card"] == 0 and found[99]["spans"] == "card:6:22"
    assert found[100]["spans"] == found[101]["spans"] == ""
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, model).collect()}
    assert clean[0] == "words <card> more <email> and <ip> end" and clean[99] == "words <card> more" and clean[100] is None
    assert personal_data.redact(no_docs).count() == 0


def test_quality_is_learned_for_texts_held_out(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = pu_quality.document_quality(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right, n = found.selectExpr("avg(cast(predicted = quality as double))", "count(*)").first()
    assert n > 50 and right > 0.95


def test_quality_of_odd_rows(docs, no_docs, texts):
    good = docs.filter("doc_id >= 20").select("doc_id")
    model = pu_quality.train_quality_model(docs, good, 0.5)
    scores = [r["score"] for r in pu_quality.score_quality(docs.select("doc_id", "text"), model).collect()]
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
    assert pu_quality.train_quality_model(no_docs, good.limit(0), 0.5) is None
