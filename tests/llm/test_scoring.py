import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm.scoring import FOLDS, document_likelihoods, score_documents
from tests.llm.rows import documents


def tokens(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return [*lower.translate({c: " " for c in (9, 10, 11, 12, 13)}).replace("\x85", "\x85").split(" "), None]


def split(text):
    return [t for t in tokens(text) if t is None or t]


def grams(text, order):
    """Each token with its contexts: (history, token) by order."""
    line = ["<start>"] * (order - 1) + split(text)
    return [[(tuple(line[i - n : i]), line[i]) for n in range(order)] for i in range(order - 1, len(line))]


def plain_scores(texts, learned, tuned, order):
    """The same model by dictionaries, with weights from unrounded estimates."""

    def counted(ids):
        seen, context = Counter(), Counter()
        for i in ids:
            for token in grams(texts[i], order):
                seen.update(token)
                context.update(history for history, _ in token)
        return seen, context

    def estimate(token, seen, context):
        known = [seen[g] / max(1, context[g[0]]) for g in token]
        depth = max([0, *(n for n in range(1, order) if context[token[n][0]])])
        return (depth, context[token[depth][0]].bit_length() if depth else 0), known

    seen, context = counted(learned)
    different = len({g for g in seen if not g[0]})
    kept = counted([i for i in learned if i not in tuned])
    by_class = {}
    for i in tuned:
        for token in grams(texts[i], order):
            key, known = estimate(token, *kept)
            by_class.setdefault(key, []).append([*known, 1 / (different + 1)])

    def even(depth):
        return np.array([n <= depth for n in range(order)] + [True]) / (depth + 2)

    weights = {}
    for key, rows in by_class.items():
        rows, w = np.array(rows), even(key[0])
        for _ in range(100):
            share = rows * w
            total = (share / share.sum(1, keepdims=True)).sum(0) + even(key[0])
            w = total / total.sum()
        weights[key] = w
    scores = {}
    for i, text in texts.items():
        score = base = 0
        for token in grams(text, order):
            key, known = estimate(token, seen, context)
            score += math.log10(np.dot(weights.get(key, even(key[0])), [*known, 1 / (different + 1)]))
            base += math.log10((seen[token[0]] + 1) / (context[()] + different + 1))
        scores[i] = len(grams(text, order)), sum(seen[t[0]] > 0 for t in grams(text, order)), context[()], base, score
    return scores


@pytest.mark.parametrize("order", [1, 2, 3])
def test_same_as_dictionaries(spark, order):
    random = np.random.default_rng(order)
    texts = {i: " ".join(f"w{int(x)}" for x in np.abs(np.cumsum(random.integers(-2, 3, i % 50)))) for i in range(150)}
    texts |= {200: None, 201: "", 202: " \t\n", 203: "W1 w2\x0bW3\xa0w4\x85 \xc9t\xe9", 204: "x\x00y", 205: "same words " * 30_000, 206: texts[40], 207: texts[40]}
    df = documents(spark, list(texts.items()))
    chunk = {r.doc_id: r.chunk for r in df.select("doc_id", F.pmod(F.xxhash64("doc_id", F.lit(None).cast("string")), F.lit(FOLDS)).alias("chunk")).collect()}
    learned = [i for i in texts if i % 5]
    want = plain_scores(texts, learned, [i for i in learned if chunk[i] == 0], order)
    got = score_documents(df.repartition(3), F.col("doc_id") % 5 != 0, order).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        n, known, total, base, score = want[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.learned) == (n, known, total, r.doc_id % 5 != 0)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score, rel=0.02, abs=0.02)


def test_document_query(spark, tmp_path):
    random = np.random.default_rng(1)
    rows = [(i, " ".join(f"w{int(x)}" for x in np.cumsum(random.integers(0, 2, 60)) % 40)) for i in range(300)] + [(None, "w1 w2")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_likelihoods(spark, str(tmp_path))
    assert dict(got.dtypes) == {"doc_id": "bigint", "held_out": "boolean", "n_tokens": "bigint", "n_known": "bigint", "train_tokens": "bigint", "base_score": "double", "score": "double"}
    got = got.collect()
    apart = [r for r in got if r.held_out]
    assert len(got) == 301 and 20 < len(apart) < 80 and all(r.held_out is not None for r in got)
    # Each word allows two followers, so texts never seen are far likelier than by counts of words.
    assert sum(r.score for r in apart) > 0.6 * sum(r.base_score for r in apart)
    assert score_documents(documents(spark, []), F.lit(True)).count() == 0
    assert {r.score for r in score_documents(documents(spark, rows[:3]), F.lit(False)).collect()} == {0.0}
