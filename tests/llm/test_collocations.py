"""Collocations against a brute-force count; all texts are made up for the tests."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from retail_marts.llm import collocations


def brute_force(rows, min_count, longest=3, percent=50):
    """Every phrase's score from plain counts of all word sequences."""
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = {}
    for lang, f in counts.items():
        frequent = {p: n for p, n in f.items() if n >= min_count and len(p) > 1}
        for phrase, a in frequent.items():
            inside = (q for q in frequent if len(q) > len(phrase) and any(q[i : i + len(phrase)] == phrase for i in range(len(q))))
            if any(100 * f[q] >= percent * a for q in inside):
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found[lang, " ".join(phrase)] = (a, f[phrase[:k]], f[phrase[k:]], total[lang], score)
    return found


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    words = ["the", "New", "york", "Öl", "a", "of", "x" * 3000, "city\x1fhall", "it's", "漢字", "b", "c"]
    rows = []
    for i in range(260):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n"]) for _ in range(draw.randint(0, 40)))
        rows.append((draw.choice(["en", "en", "en", "de", None]), text))
    template = " ".join(draw.choices(words[:5], k=300))
    return rows + rows[:40] + [("en", template)] * 30 + [("en", None), (None, ""), ("de", " \n,, ")]


@pytest.mark.parametrize(("longest", "period"), [(3, 4), (3, 16), (4, 3), (2, 1)])
def test_scores_equal_a_brute_force_count(spark, rows, longest, period):
    frame = spark.createDataFrame([(*r, "n", "l") for r in rows], "lang string, text string, owner string, phrase string").repartition(5)
    found = collocations.mine_collocations(frame, longest=longest, period=period).collect()
    want = brute_force(rows, 10, longest)
    assert want and {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in found} == want
    assert len(found) == len(want)


def test_small_batches_and_a_full_filter_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "BATCH_WORDS", 50)
    monkeypatch.setattr(collocations, "phrase_filter", lambda phrases: np.full(64, 255, np.uint8))
    found = collocations.mine_collocations(spark.createDataFrame(rows, "lang string, text string"))
    assert {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in found.collect()} == brute_force(rows, 10)


def test_scores_stay_exact_beyond_64_bits(spark):
    found = spark.range(1).selectExpr(
        "cast(3000000001 as decimal(15,0)) * cast(3000000001 as decimal(15,0)) * 1000000 a",
        "cast(3000000002 as decimal(15,0)) * cast(4000000003 as decimal(15,0)) l",
    )
    assert found.selectExpr("a div l").first()[0] == 3000000001**2 * 10**6 // (3000000002 * 4000000003)


def test_top_phrases_break_ties_by_bytes(spark):
    rows = [("en", p, a, 1, 1, 9, s) for p, a, s in [("b b", 5, 7), ("é é", 5, 7), ("z z", 5, 7), ("q q", 6, 7), ("w w", 1, 8)]]
    frame = spark.createDataFrame(rows, "lang string, phrase string, a long, l long, r long, n long, score long")
    top = collocations.top_collocations(frame, limit=4).orderBy("rank").collect()
    assert [(r.rank, r.phrase) for r in top] == [(1, "w w"), (2, "q q"), (3, "b b"), (4, "z z")]


def test_no_documents_give_no_phrases(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
