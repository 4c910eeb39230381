import numpy as np
import pyarrow as pa

from kerbside.llm.language import CLASSES, bundled, fit_languages, letter_grams, letter_vectors, likeness
from tests.llm.rows import documents

#: Made-up words of three invented languages.
WORDS = {"aa": "tion the and ing with", "bb": "keit und schön für nicht", "cc": "ción que más el señor"}


def made_up(lang, i, n=12):
    return " ".join(np.random.default_rng(i).choice(WORDS[lang].split(), n))


def test_grams_stay_within_texts():
    gram, of = letter_grams(pa.array(["ab", "", "C", "1é"]))
    whole = [tuple(np.unravel_index(g, (CLASSES,) * 3)) for g in gram]
    assert whole[:3] == [(0, 1, 2), (1, 2, 0), (0, 3, 0)] and of.tolist() == [0, 0, 2, 3]


def test_table_gives_the_product_of_bundled_vectors():
    counts = np.random.default_rng(1).poisson(0.001, CLASSES**3)
    prototype = bundled(np.random.default_rng(2).poisson(0.001, CLASSES**3))
    letters, _ = letter_vectors()
    a, b, c = np.unravel_index(np.flatnonzero(counts), (CLASSES,) * 3)
    vectors = np.roll(letters[a], 2, 1) * np.roll(letters[b], 1, 1) * letters[c]
    want = counts[counts > 0] @ vectors.astype(float) @ prototype
    got = (likeness(prototype) * counts).sum() * np.linalg.norm(prototype) * letters.shape[1] ** 0.5
    assert np.isclose(got, want, rtol=1e-3)


def test_held_out_texts_and_odd_rows(spark):
    rows = [(i, made_up(lang, i), lang) for i, lang in enumerate([*WORDS] * 30)]
    model = fit_languages(documents(spark, rows + [(500, None, "aa"), (501, "x", None), (502, "", "dd")]))
    tests = [(i, made_up(lang, 1000 + i), lang) for i, lang in enumerate([*WORDS] * 20)]
    odd = [(900, None), (901, ""), (902, "12 !"), (903, made_up("bb", 5, 40_000))]
    df = documents(spark, tests + odd)
    got = {r.doc_id: r.found for r in df.select("doc_id", model.predict(df.text).alias("found")).collect()}
    assert np.mean([got[i].lang == lang for i, _, lang in tests]) > 0.95
    assert [got[i].lang for i in (900, 901, 902, 903)] == ["und"] * 3 + ["bb"]
    assert all(0 <= x.score <= 1 for x in got.values()) and got[900].score == 0


def test_nothing_learned(spark):
    df = documents(spark, [(1, "abc"), (2, None)])
    model = fit_languages(df.limit(0))
    assert [tuple(r.f) for r in df.select(model.predict(df.text).alias("f")).collect()] == [("und", 0.0)] * 2
