import hashlib
import re

from pyspark.sql import functions as F

from kerbside.llm.infilling import fill_in_middle, infilled_documents, restored
from tests.llm.rows import documents

TEXTS = [
    None, "", " ", "one", " one  two ", "a b c d e f g\n\n", "\t\r\x0b\x0c x \x85 \xa0y", "caf\xe9 \U0001f600 na\xefve $1 \\2 {3}", "has <S> inside",
    "ends <", "<P", "M> x <", "x\x00y z", "w " * 40_000, " " * 50_000 + "far", "q" * 100_000,
]


def plainly(doc_id, text):
    """The same cuts by plain loops."""
    text = text or ""
    h = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    units = re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text)
    n = len(units)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", text, None, None
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_same_as_plain_loops_and_back(spark):
    rows = [(i * len(TEXTS) + j, text) for i in range(8) for j, text in enumerate(TEXTS)]
    got = fill_in_middle(documents(spark, rows)).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    texts = dict(rows)
    for r in got:
        assert (r.n, r.form, r.output, r.prefix_chars, r.middle_chars) == plainly(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "")


def test_document_query(spark, tmp_path):
    rows = [(i, f"text {i} " * (i % 7)) for i in range(60)] + [(None, "no id"), (7, "same id")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = infilled_documents(spark, str(tmp_path))
    assert dict(got.dtypes) == {"doc_id": "bigint", "n": "bigint", "form": "string", "prefix_chars": "bigint", "middle_chars": "bigint", "output_sha256": "string", "restored_sha256": "string"}
    found = {(r.doc_id, r.restored_sha256): r for r in got.collect()}
    for doc_id, text in rows:
        r = found[doc_id, hashlib.sha256(text.encode()).hexdigest()]
        if doc_id is not None:
            assert r.output_sha256 == hashlib.sha256(plainly(doc_id, text)[2].encode()).hexdigest()
    assert fill_in_middle(documents(spark, [])).count() == 0
