"""Tells languages apart by high-dimensional random vectors of their letters."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.common import remainder, slices

#: Letters fall into 63 classes: a to z by themselves, others by hash. 0 is anything else.
CLASSES = 64
DIMENSIONS = 2048
UNKNOWN = "und"


@cache
def letter_classes() -> np.ndarray:
    """The class of every code point, whatever its case."""
    found = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if chr(code).isalpha():
            low = ord(chr(code).lower()[0])
            found[code] = low - 96 if 97 <= low <= 122 else 27 + low * 40503 % 65521 % 37
    return found


def letter_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All runs of 3 letters or word edges around a letter, as numbers, and each one's text."""
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.frombuffer(("\n" + "\n".join(texts.to_pylist()) + "\n").encode("utf-32-le"), np.uint32)
    letter = letter_classes()[codes]
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    middle = np.flatnonzero(letter[1:-1]) + 1
    before, after = letter[middle - 1].astype(np.int64), letter[middle + 1]
    return (before * CLASSES + letter[middle]) * CLASSES + after, text[middle - 1]


@cache
def letter_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Random signs for each letter, and the bound vectors of all pairs of a first and a second letter.

    An n-gram's vector is the product of its letters' vectors, each shifted by its place.
    """
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (CLASSES, DIMENSIONS))
    pairs = np.roll(letters, 2, 1)[:, None] * np.roll(letters, 1, 1)[None]
    return letters, pairs.reshape(-1, DIMENSIONS)


def bundled(counts: np.ndarray) -> np.ndarray:
    """The sum of all n-gram vectors, by how often each occurs."""
    letters, pairs = letter_vectors()
    return (pairs * (counts.reshape(-1, CLASSES).astype(np.float32) @ letters)).sum(0, np.float64)


def likeness(prototype: np.ndarray) -> np.ndarray:
    """The cosine of every n-gram's vector with a prototype."""
    letters, pairs = letter_vectors()
    length = np.linalg.norm(prototype) * DIMENSIONS**0.5
    return ((pairs * prototype.astype(np.float32)) @ letters.T).ravel() / max(length, 1e-9)


class LanguageModel:
    """Compares texts with a prototype vector for each language.

    A text's vector is the sum of its n-grams' vectors, so its product with a
    prototype is the sum of theirs. These are worked out once for all n-grams.
    """

    def __init__(self, languages: list[str], table: np.ndarray):
        self.languages, self.table = languages, table

    def predict(self, text: Column) -> Column:
        """A struct of lang and score: the likeliest language and its share of all likeness, 0 to 1.

        Texts that are null or have no letter are ``und`` with score 0, like any text
        if nothing has been learned.
        """

        @F.arrow_udf("lang string, score double")
        def predicted(texts: pa.Array) -> pa.Array:
            best, score = [], []
            for part in slices(texts):
                gram, of = letter_grams(part)
                near = np.stack([np.zeros(len(part)), *(np.bincount(of, column[gram], len(part)) for column in self.table)], 1)
                near[np.bincount(of, minlength=len(part)) > 0, 0] = -np.inf if self.languages else 0
                which, positive = near.argmax(1), np.maximum(near[:, 1:], 0).sum(1)
                best += [(UNKNOWN, *self.languages)[i] for i in which]
                score.append(np.where(which > 0, np.maximum(near.max(1), 0) / np.maximum(positive, 1e-9), 0.0))
            return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(np.concatenate([*score, np.zeros(0)]))], ["lang", "score"])

        return predicted(F.coalesce(text, F.lit("")))


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Bundles a prototype for each language from the n-grams of all texts with a lang.

    The counts that reach the driver are at most 262,144 for a language.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for part in slices(batch.column("text")):
                lang = batch.column("lang")[first : first + len(part)].dictionary_encode()
                gram, of = letter_grams(part)
                found, times = np.unique(lang.indices.to_numpy()[of].astype(np.int64) * CLASSES**3 + gram, return_counts=True)
                yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(found // CLASSES**3)), pa.array(found % CLASSES**3), pa.array(times)], ["lang", "gram", "times"])
                first += len(part)

    rows = documents.where("text is not null and lang is not null").select("text", "lang")
    counts = rows.mapInArrow(counted, "lang string, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = []
    for language in languages:
        part = counts[counts["lang"] == language]
        table.append(likeness(bundled(np.bincount(part["gram"], part["times"], CLASSES**3))))
    return LanguageModel(languages, np.array(table, np.float32).reshape(len(languages), CLASSES**3))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language. A quarter of the documents, by hash of doc_id, is never learned from."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = fit_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
