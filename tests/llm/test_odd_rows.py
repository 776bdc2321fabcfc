"""Null ids, repeated rows and clashing columns in the text operators. All rows are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from allelescope.llm import language_network as net
from allelescope.llm.chat_format import PARTS, format_chats, read_turns
from allelescope.llm.decontamination import without_benchmark
from allelescope.llm.language_id import learn, with_known_language, with_language
from allelescope.llm.near_duplicates import one_of_each_group
from allelescope.llm.nearest_vectors import nearest
from allelescope.llm.source_mix import mixed
from allelescope.llm.warc import read_archives, write_archives
from allelescope.session import run_folder
from corpus_pipeline import run


def _say(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


def test_text_parts_read_back_as_one_text(spark):
    part = lambda kind, text=None: {"type": kind, "text": text} | dict.fromkeys(("ref", "width", "height", "seconds", "pages"))
    parts = [part("text", "a<"), part("text", "|end|>b"), part("end"), part("text", "c"), part("image"), part("text"), part("text", "d")]
    turns = [(1, i, role, parts) for i, role in enumerate(("user", "assistant", "user"))]
    chats = format_chats(spark.createDataFrame(turns, f"conv_id int, turn int, role string, parts {PARTS}"))
    row = chats.select(read_turns(chats["formatted"]).alias("turns"), "formatted", "loss").first()
    assert [t.text for t in row.turns] == ["a<|end|>b<|attachment|>c<|image|>d"] * 3
    (span,) = row.loss
    assert row.formatted[span.start - 1 : span.start - 1 + span.length] == "a<\\|end|>b<|attachment|>c<|image|>d"


def test_repeated_and_missing_labels(spark):
    rows = [(1, "abc", "xx", 0.5)] * 200 + [(2, "uvw", "yy", 0.5), (3, None, "yy", 0.5), (4, "12", None, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, score double")
    model = learn(docs, steps=200)
    assert model.languages == ["xx", "yy"]
    left = with_known_language(docs, least_score=0.0).collect()
    assert len(left) == 201 and {r.score for r in left} == {0.5}
    assert {r.doc_id for r in with_known_language(docs, languages=["yy"]).collect()} <= {2}
    for bare in (docs.where("false"), docs.where("lang is null")):
        none = with_language(docs, learn(bare))
        assert {(r.lang_pred, r.score) for r in none.collect()} == {("und", 0.0)}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {k: v.astype(np.float64) for k, v in net.new_weights(3, 4, rng).items()}
    words, labels = rng.integers(0, 256, (5, 6)), np.array([0, 1, 2, 1, 0])
    _, grads = net.gradients(weights, words, labels)
    for name, grad in grads.items():
        at = tuple(np.argwhere(np.abs(grad) == np.abs(grad).max())[0])
        moved = []
        for step in (1e-5, -1e-5):
            other = weights[name].copy()
            other[at] += step
            moved.append(net.gradients(weights | {name: other}, words, labels)[0])
        assert grad[at] == pytest.approx((moved[0] - moved[1]) / 2e-5, rel=1e-3)


def test_rows_without_an_id_are_judged_on_their_own(spark):
    rng = random.Random(1)
    item, other, copied = _say(rng, 20), _say(rng, 30), _say(rng, 40)
    rows = [(None, item), (None, other), (1, copied), (None, copied), (None, copied), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id int, text string")
    assert {tuple(r) for r in without_benchmark(docs, bench).collect()} == set(rows[1:])
    left = sorted((r.text, r.doc_id) for r in one_of_each_group(docs.where("text != ''")).collect() if r.text == copied)
    assert left == [(copied, 1)]


def test_columns_of_the_same_names_stay(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 7, 8)], "doc_id int, text string, source string, size int, target int")
    assert mixed(docs).first().asDict() == {"doc_id": 1, "text": "a b", "source": "s", "size": 7, "target": 8, "copies": 1}


def test_cosines_are_exact_and_queries_count_once(spark):
    vectors = [(1, [1.0, 3e-7]), (2, [1.0, 0.0]), (3, [3.0, 0.0]), (4, [1e-170, 1e-170]), (5, [0.0, 1e200]), (9, [1.0, 0.0]), (9, [1.0, 0.0])]
    points = spark.createDataFrame(vectors, "vec_id int, embedding array<double>")
    rows = nearest(points, points.where("vec_id = 9")).orderBy("rank").collect()
    assert [r.vec_id for r in rows] == [2, 3, 1, 4, 5]
    assert [r.score for r in rows] == pytest.approx([1, 1, 1 - 4.5e-14, 0.5**0.5, 0], abs=1e-15)


def test_pages_without_an_id_are_archived(spark):
    pages = spark.createDataFrame([(None, None, "x" * 2000), (3, "u", "x" * 2000), (4, "u", None)], "page_id long, url string, html string")
    path = run_folder(spark, "warc")
    write_archives(pages, path)
    got = {(r.page_id, r.record_type, r.payload_bytes) for r in read_archives(spark, path).collect()}
    assert got == {(None, "response", 2000), (3, "response", 2000), (4, "response", 0)}


def test_pipeline_keeps_clean_documents(spark):
    rng = random.Random(12)
    letters = {"xx": "abcdefgh", "yy": "qrstuvwz"}
    say = lambda lang, n: " ".join("".join(rng.choices(letters[lang], k=6)) for _ in range(n))
    clean = [(i, say(lang, 90), lang, f"s{i % 2}") for i, lang in enumerate(["xx", "yy"] * 15)]
    item, passage = say("xx", 20), say("yy", 60)
    bad = [(40, clean[0][1], "xx", "s0"), (41, "12 34", None, "s0"), (42, None, None, None), (43, item, "xx", "s1")]
    spread = [(i, f"{say('yy', 50)} {passage}", "yy", "s1") for i in (44, 45)]
    folder = run_folder(spark, "corpus")
    spark.createDataFrame(clean + bad + spread, "doc_id int, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = {r.doc_id: r for r in run(spark, folder).collect()}
    assert set(rows) <= {*range(30), 44, 45} and all(r.copies in (1, 2) for r in rows.values())
    assert len(rows) > 20 and all(passage not in rows[i].text for i in (44, 45) if i in rows)
