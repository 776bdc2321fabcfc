"""Repeated strings, spelling variants and ranked search against brute force. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from allelescope.llm import repeated_strings as rs
from allelescope.llm import lexical_search as ls
from allelescope.llm.spelling_variants import spelling_variants
from allelescope.llm.suffix_buckets import bucket_pointers

#: Columns that operators add or use inside, with other meanings here.
EXTRA = "n_bytes long, score double, bound string, places int, gram string"


def _table(spark, texts, ids=None):
    rows = [(i, t, 7, 7.0, "p", 1, "g") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {EXTRA}")


def test_buckets_are_equal_strings():
    rng = np.random.default_rng(3)
    for depth in (1, 5, 8, 13, 40):
        data = np.concatenate([np.tile(rng.integers(0, 2, 50, np.uint8), 3), np.zeros(60, np.uint8)])
        text, pointers = data.tobytes(), bucket_pointers(data, depth)
        for i in range(len(text) - depth + 1):
            for j in range(i):
                assert (pointers[i] == pointers[j]) == (text[i : i + depth] == text[j : j + depth])


@pytest.fixture(scope="module")
def repeats(spark):
    rng = random.Random(8)
    say = lambda n: "".join(rng.choice("abcdeü \n") for _ in range(n))
    line, base = say(45), say(300)
    texts = [None, "", "short", base, base, base[:150] + "X" + base[151:], "y" * 130, "ab" * 60, line + say(50), say(9) + line]
    texts += [say(5) + line[:42] + say(7) for _ in range(12)] + [say(4000) + base[20:90]]
    return _table(spark, texts, [None, 1, 1, *range(3, len(texts))]), 40


def _cut(texts: list[bytes], window: int) -> list[tuple]:
    seen = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    out = []
    for t in texts:
        gone = {i + k for i in range(len(t) - window + 1) if seen[t[i : i + window]] > 1 for k in range(window)}
        out.append((len(t), len(gone), sum(i - 1 not in gone for i in gone), bytes(c for i, c in enumerate(t) if i not in gone)))
    return out


@pytest.mark.parametrize("per_anchor", [5000, 2])
def test_repeated_strings_match_a_count_of_all_windows(repeats, monkeypatch, per_anchor):
    docs, window = repeats
    monkeypatch.setattr(rs, "SEGMENTS_PER_ANCHOR", per_anchor)
    found = rs.repeated_strings(docs, window=window)
    assert set(docs.columns) < set(found.columns)
    want = _cut([(r.text or "").encode() for r in docs.collect()], window)
    got = [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()]
    assert sorted(got) == sorted(want) and sum(w[1] > 0 for w in want) > 15
    assert rs.repeated_strings(docs.where("false")).count() == 0


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("ab") for _ in range(rng.randrange(4, 9))): rng.randrange(1, 40) for _ in range(150)}
    words |= {"Éclair": 9, "Éclairs": 30, "clair": 3, "naïve": 5, "naive": 10, "q" * 3000: 4, "q" * 2999: 3}
    texts = [w.upper() if w.isascii() else w for w, n in words.items() for _ in range(n)]
    docs = _table(spark, [None, "", "12 - 7"] + [" ".join(texts[i::9]) for i in range(9)])
    counts = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}

    def near(a: str, b: str) -> bool:
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]

    want = {}
    for w, n in counts.items():
        others = sorted((x for x in counts if near(w, x)), key=lambda x: (-counts[x], x))
        form = others[0] if others and counts[others[0]] >= 2 * n else None
        want[w] = [form, n, len(others), counts.get(form)]
    got = {r.word: r for r in spelling_variants(docs).collect()}
    assert {w: [r.form, r.n, r.n_near, r.form_n] for w, r in got.items()} == want
    for w, r in got.items():
        while want[w][0]:
            w = want[w][0]
        assert r.root == w
    assert spelling_variants(docs.where("false")).count() == 0


def test_search_ranks_like_a_scan_of_all_documents(spark, monkeypatch):
    rng = random.Random(6)
    vocabulary = [f"W{i}" for i in range(60)] + ["é1", "the"]
    say = lambda n: " ".join(rng.choices(vocabulary, weights=range(1, 63), k=n))
    copy = say(30)
    texts = [None, "", "!?", *[say(rng.randrange(1, 60)) for _ in range(150)], *[copy] * 9, say(5000), "the " * 900]
    ids = [*range(len(texts) - 1), None]
    docs = _table(spark, texts, ids).repartition(3)
    asked = {1: say(8), 2: copy, 3: None, 4: "absent", 5: "The é1. É1", None: "w3 w3"}
    queries = spark.createDataFrame([*asked.items(), (1, asked[1])], "item_id int, text string")
    monkeypatch.setattr(ls, "QUERIES_AT_ONCE", 4)
    k = 7

    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    low = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    held = [Counter(pattern.findall(low(t))) for t in texts]
    full = [c for c in held if c]
    n_texts, n_terms = len(full), sum(map(Counter.total, full))
    want = set()
    for item, text in asked.items():
        scores = []
        for i, own in zip(ids, held):
            m = 50 + 50 * own.total() * n_texts // n_terms
            score = 0
            for t in set(pattern.findall(low(text))) & set(own):
                weight = math.floor(1000 * math.log((2 * n_texts + 2) / (2 * sum(t in c for c in held) + 1)))
                score += weight * (10**9 * own[t] // (1000 * own[t] + 20 * m))
            if score:
                scores.append((-score, i is None, i))
        want |= {(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:k], 1)}
    got = [tuple(r) for r in ls.best_documents(docs, queries, k).collect()]
    assert len(got) == len(want) and set(got) == want
    assert ls.best_documents(docs.where("false"), queries).count() == ls.best_documents(docs, queries.where("false")).count() == 0
