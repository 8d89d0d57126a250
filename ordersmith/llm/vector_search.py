"""Exact search for the vectors with the largest inner products, skipping blocks that cannot matter.

Vectors are kept in blocks with the largest and smallest value of every
dimension.  A query's weights and these extremes bound its score with any
vector of the block.  For each query, blocks are taken in order of that bound,
and scoring stops as soon as no remaining block can beat the query's
k-th best score so far.

A task whose own vectors are all far from a query would search on for better ones.  So the
table is read twice.  At first every task scores only the most promising blocks.  The k-th best score
that all tasks found together is a floor that the final results reach, and in the second
pass blocks below it are skipped by every task.

Queries are sent to the tasks in chunks of fixed size, and each task returns
its best ``k`` vectors per query, so neither grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.common import staged

#: Vectors in a block, blocks held by a task at a time, queries sent at a time.
BLOCK, HELD, CHUNK = 128, 256, 8192
#: Up to these sizes all sums of products are exact in double precision and as 64-bit integers.
EXACT, LONG = float(1 << 53), float(1 << 62)
#: Score of a place that no vector has taken.
NONE = np.iinfo(np.int64).min


def _matrix(column: pa.ListArray, scale: float) -> np.ndarray:
    """Rows of floor(scale * value), as float64."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).reshape(len(column), -1)


def _order_alike(vectors: np.ndarray) -> np.ndarray:
    """An order in which similar vectors are near each other, for tight block bounds."""
    order = np.arange(len(vectors))
    parts = [order]
    while len(parts[0]) > BLOCK:
        halves = []
        for part in parts:
            widest = np.argmax(vectors[part].std(axis=0))
            part = part[np.argsort(vectors[part, widest], kind="stable")]
            halves += np.array_split(part, 2)
        parts = halves
    return np.concatenate(parts)


class Best:
    """The best ``k`` (score, vector id) of each query; of equal scores, smaller ids are better.

    Scores below a query's ``floor`` are known to be no result.
    """

    def __init__(self, queries: int, k: int, floor: np.ndarray | None = None):
        self.k = k
        self.floor = np.full(queries, NONE) if floor is None else floor
        self.scores = np.full((queries, k), NONE)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer every vector in ``ids`` to the queries in ``rows``; ``NONE`` is no score."""
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        best = np.lexsort((ids, ~scores), axis=1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, best, axis=1)
        self.ids[rows] = np.take_along_axis(ids, best, axis=1)

    def needed(self, rows: np.ndarray) -> np.ndarray:
        """The score that a vector must reach to be a result of each query in ``rows``."""
        return np.maximum(self.scores[rows, -1], self.floor[rows])

    def found(self) -> tuple[np.ndarray, np.ndarray]:
        """Query and place of every result."""
        return np.nonzero((self.scores > NONE) & (self.scores >= self.floor[:, None]))


def exact_scores(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Inner products as 64-bit integers, ``NONE`` where the vector is the query's ``own``.

    Queries that could exceed double precision with these vectors are scored with integers, and those that could
    exceed these with Python's own; only a score that does not fit 64 bits is an error.
    """
    reach = np.abs(queries) @ np.abs(vectors).max(axis=0)
    with np.errstate(invalid="ignore"):
        scores = (queries @ vectors.T).astype(np.int64)
    large, huge = (reach >= EXACT) & (reach < LONG), reach >= LONG
    if large.any():
        # Dimensions in which all these queries are 0 add nothing, however large the vectors are there.
        used = queries[large].any(axis=0)
        scores[large] = queries[large][:, used].astype(np.int64) @ vectors[:, used].astype(np.int64).T
    for k in np.flatnonzero(huge):
        row = list(map(int, queries[k]))
        for n in np.flatnonzero(~own[k]):
            scores[k, n] = sum(a * int(b) for a, b in zip(row, vectors[n], strict=True))
    scores[own] = NONE
    return scores


def search_blocks(
    best: Best, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, most: int | None = None
) -> int:
    """Update ``best`` with ``vectors``; returns how many pairs of a query and a block were scored.

    With ``most``, only that many blocks are scored for each query, those with the highest bounds.
    """
    order = _order_alike(vectors)
    blocks = [order[first:first + BLOCK] for first in range(0, len(order), BLOCK)]
    highest = np.stack([vectors[block].max(axis=0) for block in blocks])
    lowest = np.stack([vectors[block].min(axis=0) for block in blocks])
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    # Sums of large products are rounded, so their bounds get some room.
    bounds += 1e-12 * (np.abs(queries) @ np.maximum(np.abs(highest), np.abs(lowest)).T)
    turns = np.argsort(-bounds, axis=1, kind="stable")
    waiting, scored = np.arange(len(queries)), 0
    for turn in range(len(blocks))[:most]:
        chosen = turns[waiting, turn]
        # A vector with the same score can still win by its id.
        alive = bounds[waiting, chosen] >= best.needed(waiting)
        waiting, chosen = waiting[alive], chosen[alive]
        if not len(waiting):
            break
        for number in np.unique(chosen):
            rows, block = waiting[chosen == number], blocks[number]
            scores = exact_scores(queries[rows], vectors[block], query_ids[rows, None] == ids[None, block])
            best.add(rows, scores, ids[block])
            scored += len(rows)
    return scored


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) with an id and only finite numbers."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & (F.size("vector") > 0)
    )


def find_most_similar(
    df: DataFrame, queries: DataFrame, k: int = 10, scale: float = 1024.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors of ``df`` with the largest inner product for each vector of ``queries``.

    Components are turned into floor(``scale`` * x) first, so scores are exact integers.  One row
    (query_id, rank, id, score) per result, ranks from 1, equal scores by smaller id; a vector is
    no result for the query of the same id.  Null, empty and non-finite vectors and null ids take no part.
    All vectors need the same number of dimensions, and scores must fit a long; the search fails otherwise.  A repeated row is a result as often as it occurs, but asks only once.
    """
    spark = df.sparkSession
    wanted = staged(_usable(queries, id_col, vector_col).distinct(), "queries")
    chunks = max(1, -(-wanted.count() // CHUNK))
    # Ranges of a hash, each with about CHUNK queries.
    numbered = wanted.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)))

    def scan(ids: np.ndarray, asked: np.ndarray, floor: np.ndarray, most: int | None) -> DataFrame:
        """The best vectors of every task, ranked over all tasks."""
        shared = spark.sparkContext.broadcast((ids, asked, floor))

        def best_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, asked, floor = shared.value
            best, held, rows = Best(len(query_ids), k, floor), [], 0

            def flush() -> None:
                ids, vectors = map(np.concatenate, zip(*held, strict=True))
                search_blocks(best, query_ids, asked, ids, vectors, most)

            for batch in batches:
                if batch.num_rows and len(query_ids):
                    held.append((batch.column(0).to_numpy(), _matrix(batch.column(1), scale)))
                    rows += batch.num_rows
                    if rows >= BLOCK * HELD:
                        flush()
                        held, rows = [], 0
            if held:
                flush()
            query, place = best.found()
            yield pa.record_batch(
                [pa.array(query_ids[query]), pa.array(best.ids[query, place]),
                 pa.array(best.scores[query, place])],
                names=["query_id", "id", "score"],
            )

        found = _usable(df, id_col, vector_col).mapInArrow(best_here, "query_id long, id long, score long")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def search(chunk: int) -> DataFrame:
        found = numbered.where(F.col("chunk") == chunk).select("id", "vector").toArrow().combine_chunks()
        ids, vectors = found.column("id").to_numpy(), found.column("vector").combine_chunks()
        asked = _matrix(vectors, scale).astype(np.float64) if len(ids) else np.empty((0, 0))
        # One number per query of the chunk; a query with fewer than k candidates has no floor.
        promising = scan(ids, asked, np.full(len(ids), NONE), 1).where(F.col("rank") == k)
        reached = {row["query_id"]: row["score"] for row in promising.select("query_id", "score").collect()}
        floor = np.array([reached.get(key, NONE) for key in ids.tolist()], np.int64)
        return scan(ids, asked, floor, None)

    return reduce(DataFrame.unionByName, map(search, range(chunks))).select("query_id", "rank", "id", "score")
