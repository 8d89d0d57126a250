"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A text's terms are its words, hashed.  Further terms are the patterns in which letters, digits,
spaces and signs follow each other, and immediate repetitions of a word; they say how a text is
written, whatever its language.  Terms are weighted by how few of all documents have them.  A truncated singular value decomposition of labelled examples gives the latent
space.  The examples' vectors are broadcast, every document is compared with
all of them in blocks, and its nearest ones vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from operator import eq
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms for patterns, one for words that repeat the one before, and terms for words.
PATTERNS, WORDS = 4096, 16384
TERMS = PATTERNS + 1 + WORDS
#: Documents compared with the examples at a time.
BLOCK = 256


def _sort_of(byte: int) -> int:
    letter = chr(byte)
    if letter.isspace() and byte < 128:
        return ord(" ")
    if letter.isdigit() and byte < 128:
        return ord("0")
    if "A" <= letter <= "Z":
        return ord("A")
    return ord("a") if byte >= 128 or letter.isalpha() else byte


SORTS = bytes(map(_sort_of, range(256)))
#: Lower-cases ASCII letters and turns signs into spaces, so that splitting gives words.
PLAIN = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower())


def count_terms(text: bytes) -> np.ndarray:
    """How often each term occurs in a text in UTF-8."""
    sorts = np.frombuffer(text.translate(SORTS), np.uint8)
    begins = np.ones(len(sorts), bool)
    begins[1:] = (sorts[1:] != sorts[:-1]) | (sorts[1:] < ord("0"))
    runs = np.concatenate([[0], sorts[begins], [0, 0]]).astype(np.uint32)
    patterns = runs[:-3] << 24 | runs[1:-2] << 16 | runs[2:-1] << 8 | runs[3:]
    counts = np.zeros(TERMS, np.float32)
    plain = text.translate(PLAIN).split()
    counts[PATTERNS + 1:] = np.bincount(np.fromiter(map(crc32, plain), np.int64, len(plain)) % WORDS, minlength=WORDS)
    counts[:PATTERNS] = np.bincount(patterns * np.uint32(2654435761) >> np.uint32(20), minlength=PATTERNS)
    words = text.split()
    counts[PATTERNS] = sum(map(eq, words, islice(words, 1, None)))
    return counts


class QualityModel(NamedTuple):
    rarity: np.ndarray  # weight of each term
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # examples x dimensions, of length 1
    labels: np.ndarray
    neighbours: int

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Latent vectors of length 1 for rows of term counts."""
        return _unit(_weighted(counts, self.rarity) @ self.axes)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Share of label 1 among the nearest examples, from 0 to 1; 0.5 without examples."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        scores = []
        for first in range(0, len(texts), BLOCK):
            counts = np.stack([count_terms(text) for text in texts[first:first + BLOCK]])
            cosines = self.place(counts) @ self.vectors.T
            near = np.argpartition(-cosines, min(self.neighbours, len(self.labels)) - 1, axis=1)[:, :self.neighbours]
            # The power makes close examples count far more than distant ones.
            votes = np.clip(np.take_along_axis(cosines, near, axis=1), 1e-3, 1).astype(np.float64) ** 16
            scores.append((votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1))
        return np.clip(np.concatenate(scores), 0, 1) if scores else np.empty(0)


def _unit(rows: np.ndarray) -> np.ndarray:
    """Scales each row to length 1, in place."""
    rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-9)[:, None]
    return rows


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Turns counts into weights, in place: the matrix of all examples is large."""
    np.log1p(counts, out=counts)
    counts *= rarity
    return _unit(counts)


def _main_axes(rows: np.ndarray, dimensions: int) -> np.ndarray:
    """Leading right singular vectors, by a few rounds of subspace iteration."""
    found = np.random.default_rng(0).standard_normal((rows.shape[1], min(dimensions, *rows.shape))).astype(np.float32)
    for _ in range(6):
        found, _ = np.linalg.qr(rows.T @ (rows @ found))
    return found


def term_rarity(df: DataFrame, text_col: str = "text") -> np.ndarray:
    """Weight of each term from the number of documents that have it, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, rows = np.zeros(TERMS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                having += count_terms(text.as_py() or b"") > 0
                rows += 1
        found = np.flatnonzero(having)
        yield pa.record_batch([pa.array([*found, -1], pa.int32()), pa.array([*having[found], rows], pa.int64())],
                              names=["term", "documents"])

    totals = (
        df.select(F.col(text_col).cast("binary")).mapInArrow(count, "term int, documents long")
        .groupBy("term").agg(F.sum("documents").alias("documents")).collect()
    )
    documents = np.zeros(TERMS + 1)
    documents[[r.term for r in totals]] = [r.documents for r in totals]
    return np.log((documents[-1] + 1) / (documents[:-1] + 1)).astype(np.float32) + 0.1


def fit_quality_model(
    df: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    most_examples: int = 3000,
    dimensions: int = 48,
    neighbours: int = 25,
) -> QualityModel:
    """Fit on at most ``most_examples`` labelled documents, half of them of each label, chosen by hash.

    ``labels`` has the id and a label of 0 or 1; rows without either are left out.  Term weights come from
    all of ``df``, whole texts.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    order = F.xxhash64("id")
    chosen = [known.where(F.col("label") == k).orderBy(order, "id").limit(most_examples // 2) for k in (0, 1)]
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    # Bounded by most_examples.
    examples = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [count_terms(text.as_py() or b"") for text in batch.column(1)]
            terms = [np.flatnonzero(found) for found in counts]
            yield pa.record_batch([
                batch.column(0),
                pa.array([found.astype(np.uint16).tobytes() for found in terms], pa.binary()),
                pa.array([every[found].tobytes() for every, found in zip(counts, terms, strict=True)], pa.binary()),
            ], names=["label", "terms", "counts"])

    rows = examples.mapInArrow(count, "label int, terms binary, counts binary").collect()
    counts = np.zeros((len(rows), TERMS), np.float32)
    for k, row in enumerate(rows):
        counts[k, np.frombuffer(row.terms, np.uint16)] = np.frombuffer(row.counts, np.float32)
    rarity = term_rarity(df, text_col)
    weights = _weighted(counts, rarity)
    axes = _main_axes(weights, dimensions) if rows else np.zeros((TERMS, 1), np.float32)
    return QualityModel(rarity, axes, _unit(weights @ axes), np.array([r.label for r in rows]), neighbours)


def quality_score(df: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """Score of each text of ``df`` from 0 to 1, higher where label 1 is likelier; null counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = QualityModel(*shared.value)
        for series in texts:
            yield pd.Series(fitted.score([text or b"" for text in series]), dtype="float64")

    return score(F.col(text_col).cast("binary"))
