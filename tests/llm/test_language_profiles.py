"""Language profiles on texts made up for the tests from three invented alphabets of syllables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from retail_marts.llm import language_profiles as L

SYLLABLES = {"aa": ["tha", "ing", "er", "on"], "bb": ["eau", "ré", "que", "on"], "cc": ["日本", "語", "の", "で"]}


def sentence(draw, lang, words):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(2)
    return [(i, lang, sentence(draw, lang, draw.randint(4, 60))) for i in range(300) for lang in [draw.choice("aaabc") * 2]]


def test_held_out_texts_get_their_language(spark, rows):
    learned = spark.createDataFrame(rows[:200] + [(None, None, "eau"), (None, "zz", None), (None, "zz", "12 !")], "doc_id long, lang string, text string")
    profiles = L.learn_profiles(learned.repartition(4))
    assert sorted(profiles) == ["aa", "bb", "cc"]
    again = L.learn_profiles(learned.repartition(3))
    assert all(np.array_equal(profiles[k], again[k]) for k in profiles)
    odd = [(1000, "x", None), (1001, "x", ""), (1002, "x", " 12 !?\n"), (1003, "x", "ré"), (1004, "x", sentence(random.Random(1), "bb", 50_000))]
    frame = spark.createDataFrame(rows[200:] + rows[200:210] + odd, "doc_id long, score string, text string")
    found = L.identify_language(frame, profiles)
    assert found.columns == ["doc_id", "lang_pred", "score"]
    found = found.collect()
    assert len(found) == len(rows[200:]) + 10 + len(odd)
    by_id = {r.doc_id: r for r in found}
    assert np.mean([by_id[i].lang_pred == lang for i, lang, _ in rows[200:]]) > 0.98
    assert [(by_id[i].lang_pred, by_id[i].score) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert by_id[1003].lang_pred == by_id[1004].lang_pred == "bb" and 0 < by_id[1003].score <= 1


def test_a_bundle_is_the_sum_of_bound_and_rotated_letters():
    letters = L.Letters()
    vector = {c: L.Letters._rotations(ord(c))[2].astype(int) for c in " abc"}
    padded = " ab c "
    want = sum(np.roll(vector[x], 2) * np.roll(vector[y], 1) * vector[z] for x, y, z in zip(padded, padded[1:], padded[2:]))
    assert np.allclose(letters.bundle("Ab-- 7c!"), want / np.linalg.norm(want))


def test_without_profiles_nothing_is_determined(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert L.learn_profiles(none) == {}
    assert L.identify_language(none, {}).count() == 0
    some = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert tuple(L.identify_language(some, {}).first()) == (1, "und", 0.0)
