"""Counts word pieces in one pass over each word, without building the pieces."""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: The mark that a word's first piece starts with.
START = "▁"
#: Words whose counts a task remembers.
REMEMBERED = 500_000


class PieceCounter(dict):
    """Pieces per word, by greedy longest match from the left: a dict that fills itself.

    A trie holds the vocabulary. Each node has a failure link, to the node that the
    rest of its string leads to once greedy matching has popped pieces off its front,
    and the number popped. So a word of any length takes one pass. A character that
    is no piece itself counts as its UTF-8 bytes, which byte fallback would give.
    """

    def __init__(self, pieces: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        worth = [0]
        pieces = {x for x in pieces if x}
        single = {c for x in pieces for c in x}
        for piece in [*pieces, *sorted(single - pieces)]:
            node = 0
            for c in piece:
                if c not in self.children[node]:
                    self.children[node][c] = len(worth)
                    self.children.append({})
                    worth.append(0)
                node = self.children[node][c]
            worth[node] = 1 if piece in pieces else len(piece.encode())
        self.popped, self.failure = worth, [0] * len(worth)
        level = [0]
        while level:
            below = []
            for above in level:
                for c, node in self.children[above].items():
                    below.append(node)
                    if not worth[node]:
                        count, to = self.popped[above], self.failure[above]
                        while c not in self.children[to]:
                            count, to = count + self.popped[to], self.failure[to]
                        self.popped[node], self.failure[node] = count, self.children[to][c]
            level = below

    def __reduce__(self):
        return _restored, (self.children, self.popped, self.failure)

    def __missing__(self, word: bytes) -> int:
        count, node = 0, 0
        for c in START + word.decode():
            while c not in self.children[node] and node:
                count, node = count + self.popped[node], self.failure[node]
            if c in self.children[node]:
                node = self.children[node][c]
            else:
                count += len(c.encode())
        while node:
            count, node = count + self.popped[node], self.failure[node]
        self[word] = count
        return count


def _restored(children: list, popped: list, failure: list) -> PieceCounter:
    counter = PieceCounter([])
    counter.children, counter.popped, counter.failure = children, popped, failure
    return counter


def piece_count(text: Column, counter: PieceCounter) -> Column:
    """The word pieces of a text column; words lie between ASCII white space. Null and empty texts have none."""

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts), np.int64)
        for i, value in enumerate(texts.cast(pa.binary()).to_pylist()):
            found[i] = sum(map(counter.__getitem__, value.split()))
            if len(counter) > REMEMBERED:
                counter.clear()
        return pa.array(found)

    return counts(F.coalesce(text, F.lit("")))


def vocabulary(path: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model that mark no word start inside."""
    model = SentencePieceProcessor(model_file=path)
    ordinary = (i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return [x for x in map(model.id_to_piece, ordinary) if START not in x[1:]]


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's source, language and number of word pieces."""
    counter = PieceCounter(vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return documents.select("doc_id", "source", "lang", piece_count(F.col("text"), counter).alias("n_tokens"))
