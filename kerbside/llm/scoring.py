"""Scores texts with an n-gram language model learned from the same corpus, by deleted interpolation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.common import remainder, slices, stored, utf8

#: Text that one task looks up at once, and n-grams that one task counts at once.
CHUNK_BYTES, BUCKET_GRAMS = 8 << 20, 2_000_000
#: Documents of every so-manieth chunk are held out when the weights are learned.
FOLDS = 16
#: Ratios of estimates are told apart in so many steps an octave when the weights are learned.
STEPS = 8
#: Multipliers of the hashes: odd numbers without pattern, the second the first one's inverse modulo 2**64.
POWER = 0x9E3779B97F4A7C15
INVERSE = pow(POWER, -1, 1 << 64)
#: The tokens for the start and the end of a text.
START, END = 0x5BD1E9955BD1E995, 0xC2B2AE3D27D4EB4F


def mixed(codes: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of the codes."""
    for shift in (32, 29):
        codes = (codes ^ (codes >> np.uint64(shift))) * np.uint64(POWER)
    return codes ^ (codes >> np.uint64(32))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case, one text after the other, and how many each text has."""
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in slices(texts):
        data, at = utf8(part)
        data = data + np.uint8(32) * ((data >= 65) & (data <= 90))
        space = (data == 32) | ((data >= 9) & (data <= 13))
        edge = np.zeros(len(data) + 1, bool)
        edge[at] = True
        first = np.flatnonzero(~space & (edge[:-1] | np.concatenate([[True], space[:-1]])))
        last = np.flatnonzero(~space & (edge[1:] | np.concatenate([space[1:], [True]]))) + 1
        # Sums of bytes times powers tell words apart; the inverse power makes them the same at every place.
        total = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * np.cumprod(np.full(len(data), POWER, np.uint64)))])
        back = np.cumprod(np.full(len(data), INVERSE, np.uint64))
        hashes.append(mixed((total[last] - total[first]) * back[first]))
        sizes.append(np.diff(np.searchsorted(first, at)))
    return np.concatenate(hashes), np.concatenate(sizes)


class Grams:
    """Hashes of all n-grams of some texts, up to an order.

    Each text is its words and an end, after order - 1 starts. ``keys[n - 1]`` has the n-gram that
    ends at each place. ``scored`` marks the places of words and ends. The lowest bit but one of a key tells tokens from other n-grams.
    """

    def __init__(self, texts: pa.Array, order: int):
        words, self.sizes = word_hashes(texts)
        begin = np.cumsum(self.sizes + order) - self.sizes - order
        tokens, self.scored = np.zeros(len(words) + order * len(texts), np.uint64), np.ones(len(words) + order * len(texts), bool)
        for i in range(order - 1):
            tokens[begin + i], self.scored[begin + i] = START + i, False
        inside = self.scored.copy()
        inside[begin + order - 1 + self.sizes] = False
        tokens[inside], tokens[self.scored & ~inside] = words, END
        self.keys, gram = [], tokens
        for n in range(order):
            if n:
                gram = mixed(np.concatenate([gram[:1], gram[:-1]]) * np.uint64(POWER) + tokens)
            self.keys.append((gram & np.uint64(2**64 - 4)) | (self.scored * np.uint64(2 * (n == 0))))
        # The last start is only a context, of n-grams below the full order.
        context = self.scored.copy()
        if order > 1:
            context[begin + order - 2] = True
        self.used = [context] * (order - 1) + [self.scored]

    def flat(self) -> np.ndarray:
        return np.concatenate([key[used] for key, used in zip(self.keys, self.used)])

    def looked_up(self, counts: np.ndarray) -> list[np.ndarray]:
        """Per order the count of the n-gram at each place, from counts in the order of the different keys."""
        different, at = np.unique(self.flat(), return_inverse=True)
        if len(different) != len(counts):
            raise ValueError("the documents changed while they were scored; store them first")
        found, values, first = [], counts[at], 0
        for used in self.used:
            here = np.zeros(len(used))
            here[used] = values[first : first + used.sum()]
            first += used.sum()
            found.append(here)
        return found


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def asked_counts(documents: pa.Table, order: int, buckets: int) -> pa.Table:
    """A chunk's different n-grams, in a row for each bucket, with how often its learned documents have them."""
    grams = Grams(documents["text"].combine_chunks(), order)
    learned = np.repeat(documents["learned"].to_numpy(), grams.sizes + order).astype(np.uint64)
    keys = np.sort(np.concatenate([(key | learned)[used] for key, used in zip(grams.keys, grams.used)]))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] >> np.uint64(1) != keys[:-1] >> np.uint64(1)]))
    counts = np.add.reduceat(keys & np.uint64(1), first).astype(np.int32)
    keys = keys[first] >> np.uint64(1)
    bucket = ((keys >> np.uint64(31)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    row = np.concatenate([np.flatnonzero(np.diff(bucket, prepend=-1)), [len(keys)]])
    return pa.table({
        "chunk": pa.array(np.full(len(row) - 1, documents["chunk"][0].as_py(), np.int64)), "bucket": pa.array(bucket[row[:-1]]),
        "keys": lists(keys.astype(np.int64), row), "counts": lists(counts, row),
    })


def summed_counts(asked: pa.Table) -> pa.Table:
    """Answers a bucket's rows with the counts over all chunks: in all, and without the held-out chunks.

    The first row also says how many tokens were learned from, in both ways, and how many are different.
    """
    keys, counts = asked["keys"].combine_chunks(), asked["counts"].combine_chunks()
    sizes = pa.compute.list_value_length(keys).to_numpy()
    row = np.concatenate([[0], np.cumsum(sizes)])
    tuned = asked["chunk"].to_numpy() % FOLDS == 0
    different, at = np.unique(keys.flatten().to_numpy(), return_inverse=True)
    counts = counts.flatten().to_numpy()
    whole = np.bincount(at, counts, len(different)).astype(np.int64)
    kept = np.bincount(at, counts * ~np.repeat(tuned, sizes), len(different)).astype(np.int64)
    is_token = different & 1 == 1
    once = np.arange(len(tuned)) == 0
    kept_lists = lists(kept[at][np.repeat(tuned, sizes)], np.concatenate([[0], np.cumsum(sizes * tuned)]))
    return pa.table({
        "chunk": asked["chunk"], "bucket": asked["bucket"], "counts": lists(whole[at], row), "kept": kept_lists,
        "tokens": pa.array(once * whole[is_token].sum()), "kept_tokens": pa.array(once * kept[is_token].sum()), "different": pa.array(once * (whole[is_token] > 0).sum()),
    })


def estimates(grams: Grams, counts: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each scored token its maximum-likelihood estimates by order, its class of context and its own count.

    The class is 64 times the longest context that the corpus has, plus the bits of that context's count.
    """
    found = grams.looked_up(counts)
    own = found[0][grams.scored]
    known, context_class = [own / max(1, tokens)], np.zeros(len(own), np.int64)
    for n in range(1, len(found)):
        context = np.concatenate([[0], found[n - 1][:-1]])[grams.scored]
        known.append(found[n][grams.scored] / np.maximum(1, context))
        context_class = np.where(context > 0, 64 * n + np.frexp(context)[1], context_class)
    return np.array(known), context_class, own


def in_order(answers: pa.Table, name: str) -> np.ndarray:
    return answers.sort_by("bucket")[name].combine_chunks().flatten().to_numpy()


def ratio_cells(known: np.ndarray, context_class: np.ndarray, different: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens counted by class of context and by the steps of their estimates against an even choice."""
    with np.errstate(divide="ignore"):
        steps = np.where(known > 0, np.clip(np.rint(STEPS * np.log2(known * (different + 1))) + 512, 1, 1023), 0).astype(np.int64)
    cell = context_class
    for step in steps:
        cell = cell * 1024 + step
    return np.unique(cell, return_counts=True)


def learned_weights(cells: np.ndarray, counts: np.ndarray, order: int, rounds: int = 100) -> np.ndarray:
    """Mixture weights by class of context, by expectation-maximisation on the counted cells.

    The last weight is that of an even choice among all tokens. Each class starts with
    equal weights for the orders whose context it has, and keeps a token's worth of these.
    """
    steps = np.array([cells >> 10 * (order - 1 - n) & 1023 for n in range(order)] + [np.full(len(cells), 512)])
    ratios, of = np.where(steps > 0, 2.0 ** ((steps - 512) / STEPS), 0), cells >> 10 * order
    classes = np.arange(64 * order)
    even = np.array([classes // 64 >= n for n in range(order)] + [classes >= 0], float).T
    even /= even.sum(1, keepdims=True)
    weights = even
    for _ in range(rounds):
        shares = weights[of].T * ratios
        shares *= counts / shares.sum(0)
        expected = even + np.array([np.bincount(of, share, len(classes)) for share in shares]).T
        weights = expected / expected.sum(1, keepdims=True)
    return weights


def score_documents(documents: DataFrame, is_learned: Column, order: int = 2) -> DataFrame:
    """The log10 probability of each whole text under an n-gram model of the documents that are learned from.

    The model mixes the maximum-likelihood estimates of all orders and an even choice, with
    weights by how often the corpus has the context. These weights fit documents that are
    held out while they are learned; then all learned documents count. Tokens are words, with
    A to Z in lower case, and an end. Words are told apart by 62-bit hashes.

    Texts are read in chunks by hash. A chunk asks for each of its different n-grams once, so a
    very common one costs a row a chunk, and gets the counts over all chunks back.

    Returns doc_id, learned, n_tokens, n_known (tokens that the learned documents have),
    train_tokens, base_score (add-one unigrams) and score: a row for each input row. A null text
    counts as empty and has only its end. Repeated rows count and are scored each time. Rows
    without doc_id are like others. Other columns are ignored. If nothing is learned from, all scores are 0.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(is_learned, F.lit(False)).alias("learned"))
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    # A word and a space have some six bytes, and each word ends one n-gram of every order.
    buckets = 1 + size * order // 6 // BUCKET_GRAMS
    chunks = max(FOLDS, 1 + size // CHUNK_BYTES)
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(chunks)))

    asked = dealt.groupBy("chunk").applyInArrow(lambda rows: asked_counts(rows, order, buckets), "chunk long, bucket int, keys array<long>, counts array<int>")
    answers = stored(asked.groupBy("bucket").applyInArrow(
        summed_counts, "chunk long, bucket int, counts array<long>, kept array<long>, tokens long, kept_tokens long, different long"
    ))
    tokens, kept_tokens, different = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "kept_tokens", "different"))).first()

    def cells(rows: pa.Table, counted: pa.Table) -> pa.Table:
        grams = Grams(rows["text"].combine_chunks(), order)
        known, context_class, _ = estimates(grams, in_order(counted, "kept"), kept_tokens)
        learned = np.repeat(rows["learned"].to_numpy(), grams.sizes + 1)
        cell, count = ratio_cells(known[:, learned], context_class[learned], different)
        return pa.table({"cell": cell, "count": count})

    tuning = [df.where(F.col("chunk") % FOLDS == 0).groupBy("chunk") for df in (dealt, answers.select("chunk", "bucket", "kept"))]
    seen = tuning[0].cogroup(tuning[1]).applyInArrow(cells, "cell long, count long")
    counted = seen.groupBy("cell").agg(F.sum("count").alias("count")).orderBy("cell").toArrow()  # cells are bounded, however many tokens
    weights = learned_weights(counted["cell"].to_numpy(), counted["count"].to_numpy(), order)

    def scores(rows: pa.Table, counted: pa.Table) -> pa.Table:
        grams = Grams(rows["text"].combine_chunks(), order)
        known, context_class, own = estimates(grams, in_order(counted, "counts"), tokens)
        mixture = (weights[context_class, :-1].T * known).sum(0) + weights[context_class, -1] / (different + 1)
        first = np.cumsum(grams.sizes + 1) - grams.sizes - 1
        return pa.table({
            "doc_id": rows["doc_id"], "learned": rows["learned"], "n_tokens": grams.sizes + 1, "n_known": np.add.reduceat((own > 0).astype(np.int64), first),
            "train_tokens": np.full(len(first), tokens), "base_score": np.add.reduceat(np.log10((own + 1) / (tokens + different + 1)), first),
            "score": np.add.reduceat(np.log10(mixture), first) * (tokens > 0),
        })

    columns = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("chunk").cogroup(answers.select("chunk", "bucket", "counts").groupBy("chunk")).applyInArrow(scores, columns)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability. A seventh of the documents, by hash of doc_id, is never learned from."""
    held_out = F.coalesce(remainder(F.col("doc_id"), 7) == 2, F.lit(False))
    scored = score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
