"""Text operators against brute force on small tables. All texts, ids and vectors are made up."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import random
import textwrap
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from allelescope.llm import language_network as net
from allelescope.llm import weighted_minhash as wm
from allelescope.llm.chat_format import PARTS, chat_digests, format_chats
from allelescope.llm.components import components, contracted, rough_components
from allelescope.llm.decontamination import benchmark_overlap, without_benchmark
from allelescope.llm.language_id import learn, with_known_language, with_language
from allelescope.llm.licence_scan import HEADERS, NOTICES, bigrams, default_templates, dice, scan, with_licences
from allelescope.llm.near_duplicates import near_duplicates, one_of_each_group
from allelescope.llm.nearest_vectors import nearest
from allelescope.llm.repeated_passages import repeated_passages, without_repeats
from allelescope.llm.source_mix import exact_subset, mixed, with_mix
from allelescope.llm.token_counts import piece_counts, with_token_counts
from allelescope.llm.warc import read_archives, read_records, record, write_archives
from allelescope.session import run_folder

#: The columns that operators add or use inside clash with some of these on purpose.
SCHEMA = "doc_id long, text string, source string, n_words long, size long, score double, piece string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice("abcdefghijklmnop") + str(rng.randrange(400)) for _ in range(n))
    passage, base = say(40), say(120)
    near = base.split()
    near[60] = "changed"
    texts = [None, "", " \n\t", "one", "one", "x " * 90, base, base, " ".join(near), passage + " " + say(50), say(30) + "\n" + passage, say(3000), "é ü " * 20, passage]
    return spark.createDataFrame([(i, t, "ab"[i % 2] if i % 5 else None, 7, 7, 7.0, "p") for i, t in enumerate(texts)], SCHEMA)


def _texts(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_repeated_passages_match_a_count_of_all_windows(docs):
    words = {k: t.encode().split() for k, t in _texts(docs).items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    rows = {r.doc_id: r for r in repeated_passages(docs).collect()}
    for k, w in words.items():
        gone = {i + j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(35)}
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
        assert (rows[k].n_words, rows[k].n_removed, rows[k].kept) == (len(w), len(gone), kept)
    left = without_repeats(docs)
    assert left.columns == docs.columns and _texts(left)[12] == _texts(docs)[12]
    assert repeated_passages(docs.where("false")).count() == 0


def test_near_duplicates_match_all_pairs(docs):
    words = {k: t.split() for k, t in _texts(docs).items()}
    sets = {k: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in words.items()}
    group = {k: k for k in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            group[b] = min(group[b], group[a])
    assert {r.doc_id: r.group_id for r in near_duplicates(docs).collect()} == group
    assert one_of_each_group(docs).count() == len(set(group.values()))
    assert near_duplicates(docs.where("false")).count() == 0


def test_similar_texts_are_linked_beside_a_dissimilar_one(spark):
    rng = random.Random(10)  # A seed by which 1 and 2 agree only in bands that also hold 3.
    say = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    shared = say(84)
    texts = [shared + say(n) for n in (9, 9, 14)] + [say(20) for _ in range(9)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts, 1)]
    groups = {r.doc_id: r.group_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert groups == {i: 1 if i == 2 else i for i in range(1, 13)}


def test_shingles_weigh_less_the_more_different_documents_hold_them(spark):
    rng = random.Random(6)
    say = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    # 1 and 2 are one text under different notices, each of which 15 of 72 documents hold too.
    body, notices, copied = say(100), [say(14), say(14)], say(100)
    texts = [f"{body} {notice}" for notice in notices] + [f"{say(40)} {notices[i % 2]}" for i in range(30)]
    # A large group of near copies keeps the weight of what it shares.
    texts += [f"{copied} {say(8)}" for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in near_duplicates(docs).collect()}
    assert groups == {i: 1 if i == 2 else min(i, 33) for i in range(1, 73)}
    assert sorted(r.doc_id for r in one_of_each_group(docs).collect()) == [1, *range(3, 34)]


def test_repeated_rows_stay_once(spark):
    rng = random.Random(4)
    say = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    again, one, other = say(60), say(60), say(60)
    # Row 1 occurs three times; two texts share the id 2, one of them with a near copy.
    rows = [(1, again)] * 3 + [(2, one), (2, other), (3, one + " more"), (4, say(60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = without_repeats(one_of_each_group(docs)).collect()
    assert sorted(map(tuple, left)) == sorted([(1, again), (2, one), (2, other), rows[-1]])


def test_samples_agree_as_often_as_sets_are_similar():
    keys = np.arange(300, dtype=np.uint64) * np.uint64(2654435761)
    weights = np.concatenate([np.ones(200), np.full(200, 2.0)]).astype(np.float32)
    sets = wm.Sets(np.concatenate([keys[:200], keys[100:]]), weights, np.array([0, 200, 400]))
    drawn = wm.samples(sets, 2000)
    want = wm.weighted_jaccard(keys[:200], weights[:200], keys[100:], weights[200:])
    assert want == pytest.approx(100 / 500) and abs((drawn[0] == drawn[1]).mean() - want) < 0.04


def test_benchmark_overlap_finds_phrases_short_items_and_near_phrases(spark):
    item = "The quick brown fox jumps over the lazy dog and runs far away home"
    bench = spark.createDataFrame([(1, item), (2, "Zebra!"), (3, None), (4, item)], "item_id int, text string")
    texts = [item.upper() + " the end", "a zebra b", item.replace("fox ", "red fox "), None, "", "x " * 100 + "zebra"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in benchmark_overlap(docs, bench).collect()}
    assert rows == {0: (16, 14, ["1", "4"], True), 1: (3, 1, ["2"], True), 2: (15, 0, [], False), 3: (0, 0, [], False), 4: (0, 0, [], False), 5: (101, 1, ["2"], False)}
    assert {r.doc_id for r in benchmark_overlap(docs, bench, slop=1).where("n_hit > 0").collect()} == {0, 1, 2, 5}
    assert {r.doc_id for r in without_benchmark(docs, bench).collect()} == {2, 3, 4, 5}
    assert benchmark_overlap(docs, bench.where("false")).where("n_hit = 0").count() == 6


def test_mix_meets_targets(spark, docs):
    sized = spark.createDataFrame([(i, "w " * (i % 60), [None, "a", "b"][i // 60]) for i in range(180)], "doc_id int, text string, source string")
    rows = with_mix(sized).collect()
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, with_mix(sized.repartition(3)).collect()))
    rows = with_mix(docs).collect()
    assert all(r["size"] == len((r.text or "").encode().split()) and 0 <= r.copies <= 2 for r in rows)
    assert mixed(docs).where("copies = 0").count() == 0 and with_mix(docs.where("false")).count() == 0


def test_exact_subset_reaches_the_best_sum():
    sizes, counts = np.array([7, 5, 3]), np.array([2, 1, 3])
    sums = {7 * a + 5 * b + 3 * c for a in range(3) for b in range(2) for c in range(4)}
    for budget in range(30):
        taken = exact_subset(sizes, counts, budget)
        assert (taken <= counts).all() and (sizes * taken).sum() == max(s for s in sums if s <= budget)


def test_chats_read_back_whatever_texts_hold(spark):
    tricky = ["<|end|>", "<\\|end|> <", "[INST] x [/INST]</s>", None, "<\\\\s>", "ü\n"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(tricky)] + [(2, None, None, None)]
    got = {r.conv_id: r for r in chat_digests(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    lines = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows[:-1])
    said = "".join(r[3] or "" for r in rows[1:-1:2])
    assert (got[1].turns_sha256, got[1].loss_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (lines, said))
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns) == (6, len(said), 1)


def test_attachments_leave_placeholders(spark):
    part = lambda kind, **x: {"type": kind, "text": None, "ref": None, "width": None, "height": None, "seconds": None, "pages": None} | x
    parts = [part("text", text="see"), part("image", ref="a.png", width=57, height=28), part("audio", ref="b.wav", seconds=2.0), part("document", ref="c.pdf", pages=2)]
    row = format_chats(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id int, turn int, role string, parts {PARTS}")).first()
    assert "see<|image|><|audio|><|document|>" in row.formatted
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 50), ("document", "c.pdf", 2048)]


def test_language_network_learns_and_labels(spark):
    rng = random.Random(3)
    rows = [(i, " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30)), lang) for i in range(40) for lang, letters in (("xx", "abcde"), ("yy", "vwxyz"))]
    texts = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = learn(texts, steps=400)
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "abc dea"), (4, "zyxwv " * 50 + "vwxyz" * 100)], "doc_id int, text string")
    assert [r.lang_pred for r in with_language(odd, model).orderBy("doc_id").collect()] == ["und", "und", "xx", "yy"]
    assert net.position_log_probabilities(model, np.frombuffer(b"abc", np.uint8)[None]).shape == (3, 1, 2)


def test_texts_without_labels_keep_those_with_letters(spark):
    texts = spark.createDataFrame([(1, "abc", None), (2, "12 !", None), (3, None, None)], "doc_id int, text string, lang string")
    assert [r.doc_id for r in with_known_language(texts).collect()] == [1]
    assert with_known_language(texts.where("false")).count() == 0


def test_token_counts_match_a_plain_search(spark):
    pieces = {bytes([b]): -9.0 for b in range(256)} | {b"ab": -10.0, b"abc": -12.0, b" ab": -11.0, b"cab": -11.5}

    def best(t: bytes) -> tuple[float, int]:
        return max(((pieces[t[:i]] + best(t[i:])[0], 1 + best(t[i:])[1]) for i in range(1, len(t) + 1) if t[:i] in pieces), default=(0.0, 0))

    tokens = [b"abcab", b" abcab", b"ab", b"abc", b"\xc3\xa9ab"]
    assert piece_counts(tokens, pieces, 4) == {t: best(t)[1] for t in tokens}
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "ab  ab\n"), (4, "ab  ab")], "doc_id int, text string")
    assert [r.n_tokens for r in with_token_counts(docs, pieces).orderBy("doc_id").collect()] == [0, 0, 4, 4]


def test_licences_by_bigrams(spark):
    docs = spark.createDataFrame([(1, "text\nALL RIGHTS, reserved\nmore"), (2, None), (3, "all rights were never reserved")], "doc_id int, text string")
    assert [[x.licence for x in r.licences] for r in with_licences(docs).orderBy("doc_id").collect()] == [["all-rights-reserved"], [], []]


def test_licences_inside_lines_and_across_them(spark):
    header = textwrap.fill(HEADERS["Apache-2.0"], 60, initial_indent="# ", subsequent_indent="# ")
    full = dict(default_templates())["MIT"]
    texts = ["Copyright 2024 Acme. All rights reserved.", f"#!/bin/sh\n{header}\necho done and more\n" * 2, f"some words before\n{full}\nand some after it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: {x.licence: x.score for x in r.licences} for r in with_licences(docs).collect()}
    assert found == {0: {"all-rights-reserved": 1.0}, 1: {"Apache-2.0": 1.0}, 2: {"MIT": 1.0}}


def test_windows_match_a_comparison_at_every_place():
    rng = random.Random(6)
    texts = [" ".join(rng.choice("abc") for _ in range(n)) for n in (40, 1, 0, 9, 60)]
    template = bigrams("a b a b c a a")
    for text, got in zip(texts, scan([t.encode() for t in texts], [("x", template)], 0.6)):
        words = text.split()
        pieces = [" ".join(words[i : i + 7]) for i in range(len(words))] + [text]
        want = max((dice(bigrams(x), template) for x in pieces), default=0.0)
        assert got == ({"x": pytest.approx(want)} if want >= 0.6 else {})


def test_a_piece_of_text_has_one_version():
    known = [(name, bigrams(text)) for name, text in default_templates()]
    second, third = NOTICES["GPL-2.0"], NOTICES["GPL-3.0"]
    texts = [second, f"x\n{third} y", f"{second}\n{third}", HEADERS["LGPL-3.0"]]
    found = [set(own) for own in scan([t.encode() for t in texts], known, 0.9)]
    assert found == [{"GPL-2.0"}, {"GPL-3.0"}, {"GPL-2.0", "GPL-3.0"}, {"LGPL-3.0"}]


def test_nearest_is_exact_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 6)).round(1)
    vectors[100:500] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 6), (902, [float("nan")] * 6), (903, [None] * 6), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r["vec_id"])
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for q in range(0, 900, 50):
        score = np.round(units @ units[q], 12)
        score[q] = -2
        assert got[q] == np.lexsort((np.arange(900), -score))[:5].tolist()
    assert len(got) == 18


def test_ties_among_distinct_vectors_go_to_the_smaller_id(spark):
    lengths = [[float(i + 1), 0.3 * (i + 1), 0.0] for i in range(300)]
    corners = [[0.0] * i + [1.0] + [0.0] * (299 - i) for i in range(300)]
    table = spark.createDataFrame([(999 - i, v) for i, v in enumerate(lengths + corners)], "vec_id long, embedding array<double>")
    rows = nearest(table, table.where("vec_id in (900, 500)")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["vec_id"]) for r in rows] == [(500, 400 + i) for i in range(5)] + [(900, 700 + i) for i in range(5)]


def test_archives_read_back_with_revisits(spark):
    pages = [(1, "http://a.example/ x", "p" * 1000), (2, None, "p" * 1000), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "é\r\n\r\n" * 40_000)]
    path = run_folder(spark, "archive_test")
    write_archives(spark.createDataFrame(pages, "page_id int, url string, html string"), path)
    rows = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert {k: r.refers_to for k, r in rows.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None, 6: None}
    assert all(rows[k].payload_bytes == len((t or "").encode()) and (k == 1 or bytes(rows[k].payload).decode() == (t or "")) for k, _, t in pages)
    assert sum(gzip.decompress(f.read_bytes()).count(b"WARC/1.1") for f in Path(path.removeprefix("file:")).glob("part-*")) == 6


def test_damaged_records_are_refused():
    whole = record(1, "u", b"text", hashlib.sha1(b"text").hexdigest(), None)
    assert len(list(read_records(whole * 2))) == 2
    with pytest.raises(ValueError):
        list(read_records(whole[:-12]))
    with pytest.raises(ValueError):
        list(read_records(record(1, "u", b"text", "0" * 40, None)))


def test_contracted_links_keep_components_apart_and_whole(spark):
    """Links of a long chain and a star, contracted round by round as new ones come in."""
    chain, star = [(i, i + 1) for i in range(1, 12)], [(20, i) for i in range(21, 30)]
    edges = contracted(spark.createDataFrame(chain[::2] + star, "a long, b long"))
    side = lambda node: node < 20
    assert all(side(r.node) == side(r.component) for r in rough_components(edges).collect())
    edges = contracted(edges.unionByName(spark.createDataFrame(chain[1::2], "a long, b long")))
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {i: 1 for i in range(2, 13)} | {i: 20 for i in range(21, 30)}
