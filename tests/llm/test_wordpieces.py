import os

from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm.wordpieces import START, PieceCounter, piece_count, vocabulary
from tests.llm.rows import documents


def greedy(word, pieces):
    """Longest match from the left, piece by piece."""
    word, count = START + word, 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        count += 1 if size else len(word[0].encode())
        word = word[size or 1 :]
    return count


words = st.text(alphabet="abcé▁", min_size=1, max_size=12)


@settings(max_examples=400, deadline=None)
@given(st.sets(st.text(alphabet=START + "abcd", min_size=1, max_size=5), max_size=25), words)
def test_counts_equal_greedy_matching(pieces, word):
    assert PieceCounter(pieces)[word.encode()] == greedy(word, pieces)


def test_documents(spark):
    pieces = vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["The nearest station,\tunbelievably  near.", "", None, "漢字 🙂 ß", "x" * 5000, "of " * 20_000, "of " * 20_000]
    df = documents(spark, list(enumerate(texts)))
    got = {r.doc_id: r.n for r in df.select("doc_id", piece_count(df.text, PieceCounter(pieces)).alias("n")).collect()}
    assert got == {i: sum(greedy(w, set(pieces)) for w in (x or "").split()) for i, x in enumerate(texts)}
    assert df.limit(0).select(piece_count(df.text, PieceCounter(pieces))).count() == 0
