import random
import re
import sys
import timeit

import numpy as np
import pandas as pd
import pytest

from storepulse.llm.language_id import LanguageSettings, cross_entropies, identify, learn, letter_runs, train

RNG = random.Random(1)
SYLLABLES = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["ek", "str", "onk", "ug"], "cc": ["ß", "ñé", "çà", "ö"]}


def text(lang, words):
    return " ".join("".join(RNG.choice(SYLLABLES[lang]) for _ in range(RNG.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def models(spark):
    rows = [(i, text(lang, 30), lang) for i, lang in enumerate(list(SYLLABLES) * 60)] + [(900, None, "aa"), (901, "ba lo", None), (902, "", "bb")]
    return learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_held_out_accuracy(documents, models):
    rows = [(i, text(lang, RNG.randint(5, 40)), "web", lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    got = identify(documents(rows), models).collect()
    assert sum(r.lang_pred == r.lang for r in got) >= 0.98 * len(rows)
    assert not any(r.rejected for r in got) and all(0 <= r.score <= 1 for r in got)


def test_texts_without_a_language(documents, models):
    rows = [(1, None), (2, ""), (3, " 12 % _"), (4, "qzx wvq jjj zzqx " * 20), (5, text("bb", 200_000)), (6, text("aa", 20)), (6, text("aa", 20))]
    got = {r.doc_id: r for r in identify(documents(rows), models).collect()}
    assert all((got[i].lang_pred, got[i].score, got[i].rejected) == ("und", 0, True) for i in (1, 2, 3))
    assert got[4].lang_pred in SYLLABLES and got[4].rejected
    assert got[5].lang_pred == "bb" and not got[5].rejected and got[6].lang_pred == "aa"
    assert identify(documents([]), models).collect() == []


def test_chances_of_all_words_add_up_to_one():
    models = train({"x": {"abra": 3, "cab": 1, "bar": 7}}, LanguageSettings(order=3))
    # A word is its letters and an end: the sum over all words of up to 7 letters nears one.
    mass, level = 0.0, [""]
    for _ in range(7):
        level = [w + c for w in level for c in "abcr"]
        mass += float(np.exp(-models.word_losses(level)[0]).sum())
    assert 0.8 < mass <= 1 + 1e-9


def test_longer_texts_are_normalised(models):
    loss, length = cross_entropies(pd.Series(["ba lo", "ba lo " * 50]), models)
    assert loss[0] == pytest.approx(loss[1]) and length[1] == 50 * length[0]


def test_nothing_to_learn_from(spark, documents):
    for rows in ([], [(1, "12", "aa")], [(1, "ba", None)]):
        nothing = learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
        assert [(r.lang_pred, r.rejected) for r in identify(documents([(1, "ba lo")]), nothing).collect()] == [("und", True)]


def test_words_are_runs_of_letters():
    assert letter_runs("Ab½c x² Ⅷ Ñé_d 3e٣f ½") == ["ab", "c", "x", "ñé", "d", "e", "f"]
    assert letter_runs("") == letter_runs("12 ½") == []
    every = "a".join(map(chr, range(sys.maxunicode + 1)))
    assert letter_runs(every) == "".join(c if c.isalpha() else " " for c in every.lower()).split()


def test_finding_words_takes_little_longer_than_a_plain_search():
    prose = text("aa", 50_000) + text("cc", 50_000)
    fastest = lambda find: min(timeit.repeat(lambda: find(prose), number=1, repeat=5))
    assert fastest(letter_runs) < 4 * fastest(re.compile(r"\w+").findall)
