"""Packing documents into training sequences of several lengths.

Documents longer than the longest context fill whole windows of it.  What is
left of them, and every shorter document, is routed to the shortest context
that holds it.  Each context is packed from its own pieces, longest first, and the
gap in a window is filled with pieces of the same or shorter contexts.  Only
when no whole piece fits is one cut.  Finished sequences are dealt to step
groups that all hold the same number of tokens.

Every task packs the documents it reads, in one pass and with bounded memory,
so nothing is shuffled and at most one window per task holds padding.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ordersmith.llm.tokens import encode_rows

CONTEXTS = (128, 256, 512, 1024)
STEP_TOKENS = 16_384
#: Pieces a task holds back to choose from.
POOL = 4096


class Piece(NamedTuple):
    """Part of a document: ``ids`` are its tokens from position ``start`` on."""

    length: int
    order: int
    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int


class Placed(NamedTuple):
    piece: Piece
    sequence: int
    offset: int
    context: int
    step: int


class Packer:
    """Packs the pieces of one task; ``first_sequence`` and ``first_step`` start its numbering."""

    def __init__(self, contexts=CONTEXTS, step_tokens: int = STEP_TOKENS, first: int = 0):
        self.contexts = sorted(contexts)
        self.step_tokens = max(step_tokens, self.contexts[-1])
        self.pool: list[Piece] = []  # ascending by length
        self.sequence = self.step = first
        self.rooms: dict[int, int] = {}
        self.order = 0

    def _hold(self, doc, start: int, ids: np.ndarray, doc_tokens: int) -> Piece:
        self.order += 1
        return Piece(len(ids), self.order, doc, start, ids, doc_tokens)

    def _step_for(self, context: int) -> int:
        """The first open step group with room for ``context`` tokens, else a new one."""
        step = next((s for s, room in self.rooms.items() if room >= context), None)
        if step is None:
            step, self.step = self.step, self.step + 1
            self.rooms[step] = self.step_tokens
        self.rooms[step] -= context
        if self.rooms[step] < self.contexts[0]:
            del self.rooms[step]
        return step

    def _close(self, pieces: list[Piece], context: int) -> Iterator[Placed]:
        offset, step = 0, self._step_for(context)
        for piece in pieces:
            yield Placed(piece, self.sequence, offset, context, step)
            offset += piece.length
        self.sequence += 1

    def add(self, doc, ids: np.ndarray) -> Iterator[Placed]:
        """Take a document; yields the windows that it fills alone."""
        longest = self.contexts[-1]
        whole = len(ids) - len(ids) % longest
        for start in range(0, whole, longest):
            yield from self._close([self._hold(doc, start, ids[start:start + longest], len(ids))], longest)
        if whole < len(ids):
            insort(self.pool, self._hold(doc, whole, ids[whole:], len(ids)))

    def _fill(self, context: int) -> list[Piece]:
        """Fill a window of ``context`` tokens, longest fitting piece first, cutting one piece at most."""
        chosen, gap = [], context
        while gap and self.pool:
            at = bisect_right(self.pool, gap, key=lambda piece: piece.length)
            piece = self.pool.pop(at - 1 if at else 0)
            if piece.length > gap:
                rest = self._hold(piece.doc, piece.start + gap, piece.ids[gap:], piece.doc_tokens)
                insort(self.pool, rest)
                piece = piece._replace(length=gap, ids=piece.ids[:gap])
            chosen.append(piece)
            gap -= piece.length
        return chosen

    def pack(self, last: bool = False) -> Iterator[Placed]:
        """Pack the held pieces; unless ``last``, keep those that would leave a window unfilled."""
        held = sum(piece.length for piece in self.pool)
        while held >= self.contexts[0]:
            fitting = next(c for c in self.contexts if c >= self.pool[-1].length)
            if fitting > held:
                if not last:
                    return
                fitting = max(c for c in self.contexts if c <= held)
            yield from self._close(self._fill(fitting), fitting)
            held -= fitting
        if last and self.pool:
            yield from self._close(self._fill(self.contexts[-1]), self.contexts[-1])


def pack_documents(
    df: DataFrame,
    tokenizer_json: str,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    contexts: tuple[int, ...] = CONTEXTS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Tokenize and pack the texts of ``df``: one row per piece of a document.

    Each text's ids are followed by ``end_id``; null counts as empty text.  A row says where the
    piece starts in its document (``start``), its ``length``, its ``ids`` as little-endian unsigned
    32-bit integers, the document's length ``doc_tokens``, and its place: ``sequence_id``,
    ``offset`` there, the sequence's ``context`` and its ``step_group``.  Sequences of the shorter contexts are always full; at most
    one sequence per task ends in padding.  Repeated rows and ids are packed
    as documents of their own, a null id stays null, and an empty table gives no rows.
    """
    ids_type = df.schema[id_col].dataType.simpleString()
    source = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(contexts, step_tokens, first=TaskContext.get().partitionId() << 36)
        placed: list[Placed] = []
        size = 0

        def flush() -> pa.RecordBatch:
            pieces = [x.piece for x in placed]
            columns = {
                "id": pa.array([p.doc for p in pieces], batch.schema.field(0).type),
                "start": pa.array([p.start for p in pieces], pa.int64()),
                "length": pa.array([p.length for p in pieces], pa.int64()),
                "ids": pa.array([p.ids.astype("<u4").tobytes() for p in pieces], pa.binary()),
                "doc_tokens": pa.array([p.doc_tokens for p in pieces], pa.int64()),
                "sequence_id": pa.array([x.sequence for x in placed], pa.int64()),
                "offset": pa.array([x.offset for x in placed], pa.int64()),
                "context": pa.array([x.context for x in placed], pa.int32()),
                "step_group": pa.array([x.step for x in placed], pa.int64()),
            }
            placed.clear()
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for doc, ids in encode_rows(source.value, batch.column(0).to_pylist(), batch.column(1).to_pylist(), end_id):
                placed.extend(packer.add(doc, ids))
                size += len(ids)
                if len(packer.pool) >= POOL or size > 4_000_000:
                    placed.extend(packer.pack())
                    size = 0
                    if placed:
                        yield flush()
        placed.extend(packer.pack(last=True))
        if placed:
            yield flush()

    return df.select(id_col, text_col).mapInArrow(
        pack,
        f"id {ids_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
        "context int, step_group long",
    )
