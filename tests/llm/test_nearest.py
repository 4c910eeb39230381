import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kerbside.llm.codes import nearest_codes, nearest_in_tile, sign_code
from kerbside.llm.nearest import nearest_vectors


def test_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("kerbside.llm.nearest.QUERY_ROWS", 20)
    monkeypatch.setattr("kerbside.llm.nearest.CANDIDATE_ROWS", 90)
    random = np.random.default_rng(4)
    points = random.standard_normal((300, 8)).astype(np.float32)
    points[40:120] = points[7]
    points[200:] *= 1000
    rows = [(i, x.tolist()) for i, x in enumerate(points)]
    odd = [(900, None), (910, [0.0] * 8), (920, [float("nan")] * 8), (930, [None] + [1.0] * 7), (940, [1.0, 2.0]), (None, [1.0] * 8), (950, []), (960, [float("inf")] * 8), rows[10]]
    table = spark.createDataFrame(rows + odd, "id long, vector array<float>").withColumn("asks", F.lit("x"))
    got = {}
    for r in nearest_vectors(table, F.col("id") % 10 == 0, k=5).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    exact = points.astype(float)
    assert got.keys() == set(range(0, 300, 10))
    for q, found in got.items():
        order = sorted((-float((exact[q] * x).sum()), i) for i, x in enumerate(exact) if i != q)[:5]
        assert [(r, i) for r, i, _ in sorted(found)] == [(r + 1, i) for r, (_, i) in enumerate(order)]
        assert np.allclose([s for *_, s in sorted(found)], [-s for s, _ in order], rtol=1e-14)
    assert nearest_vectors(table.limit(0), F.col("id") > 0).count() == 0
    assert nearest_vectors(table.where("id < 3"), F.col("id") == 0).count() == 2


def test_blocks_meet_in_any_partition(spark, monkeypatch):
    monkeypatch.setattr("kerbside.llm.nearest.QUERY_ROWS", 10)
    monkeypatch.setattr("kerbside.llm.nearest.CANDIDATE_ROWS", 40)
    points = np.random.default_rng(6).standard_normal((200, 6))
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(points)], "id long, vector array<double>")
    # Small partitions would else be merged, which brings all blocks together.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.query_id, r["rank"]): r.id for r in nearest_vectors(table, F.col("id") % 5 == 0, k=3).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    products = points @ points.T
    np.fill_diagonal(products, -np.inf)
    assert got == {(q, r + 1): i for q in range(0, 200, 5) for r, i in enumerate(np.argsort(-products[q])[:3].tolist())}


def test_repeated_rows_take_no_places(spark):
    rows = [(i, [1.0, 1 + i / 100]) for i in range(30)]
    table = spark.createDataFrame(rows + [rows[29]] * 20 + [rows[0]] * 3, "id long, vector array<float>")
    got = sorted((r.rank, r.id) for r in nearest_vectors(table, F.col("id") == 0, k=5).collect())
    assert got == [(1, 29), (2, 28), (3, 27), (4, 26), (5, 25)]


def test_codes_match_brute_force(spark):
    random = np.random.default_rng(5)
    codes = random.integers(-(2**63), 2**63 - 1, 40).tolist()
    for x in codes[:20] * 6:
        codes.append(int(np.int64(x) ^ np.int64(random.integers(2**40) & random.integers(2**40) & random.integers(2**40))))
    codes += codes[:3] * 9
    table = spark.createDataFrame([*enumerate(codes), (None, 5), (999, None), (3, codes[3])], "id long, code long").withColumn("asked", F.lit(1))
    # Codes far from all others take many rounds; their groups of near ones take few.
    got = {}
    for r in nearest_codes(table, (F.col("id") % 20 == 0) & (F.col("id") > 59), k=4).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.distance, r.id))
    assert got.keys() == {i for i in range(60, len(codes), 20)}
    for q, found in got.items():
        order = sorted((((codes[q] ^ x) & (2**64 - 1)).bit_count(), i) for i, x in enumerate(codes) if i != q)[:4]
        assert sorted(found) == [(r + 1, d, i) for r, (d, i) in enumerate(order)]
    assert nearest_codes(table.limit(0), F.col("id") > 0).count() == 0


def test_alike_codes_are_not_joined_pair_by_pair(spark, monkeypatch):
    monkeypatch.setattr("kerbside.llm.codes.QUERY_ROWS", 10)
    monkeypatch.setattr("kerbside.llm.codes.CANDIDATE_ROWS", 70)
    # All share three of their four 16-bit segments, and a third of them are equal.
    codes = [7 if i % 3 == 0 else int(x) for i, x in enumerate(np.random.default_rng(8).integers(0, 2**16, 300))]
    found = nearest_codes(spark.createDataFrame([*enumerate(codes)], "id long, code long"), F.col("id") % 5 == 0, k=6)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    got = {(r.query_id, r["rank"]): (r.distance, r.id) for r in found.collect()}
    assert got == {(q, r + 1): pair for q in range(0, 300, 5)
                   for r, pair in enumerate(sorted(((codes[q] ^ x).bit_count(), i) for i, x in enumerate(codes) if i != q)[:6])}


def test_segments_find_what_comparing_all_finds():
    random = np.random.default_rng(9)
    centres = random.integers(0, 2**63, 2000).repeat(15)
    codes = centres ^ (1 << random.integers(0, 63, 30_000)) ^ (1 << random.integers(0, 63, 30_000)) ^ (1 << random.integers(0, 63, 30_000))
    table = pa.table({"id": np.arange(30_000), "code": codes})
    got = nearest_in_tile(table.take(np.arange(0, 30_000, 500)), table, 12).to_pydict()
    want = []
    for q in range(0, 30_000, 500):
        distance = np.bitwise_count(codes ^ codes[q]).astype(int)
        want += [(q, i, distance[i]) for i in np.argsort(distance, kind="stable") if i != q][:12]
    assert list(zip(*got.values())) == want


def test_sign_codes(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [-1.0, -2.0]), (4, None), (5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [])]
    got = {r.id: r.code for r in spark.createDataFrame(rows, "id long, v array<float>").select("id", sign_code(F.col("v")).alias("code")).collect()}
    assert got[1] == got[2] == ~got[3] and got[4] is got[5] is got[6] is None and got[7] == 0
