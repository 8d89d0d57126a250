"""Aligning the tokens of two tokenizers over the same texts.

The two are a byte-level BPE (a ``tokenizers`` file) and a BPE with byte fallback (a
``sentencepiece`` model).  A token ends after some number of bytes of the text.  A dictionary per tokenizer leads from
these ends to places in its list of ids; the ends that both dictionaries have cut the two lists
into groups that stand for the same bytes.  Every token of a group is linked with every token
of the other tokenizer there.

Both tokenizers split a text before the white space that follows a word, and what lies between two such places
has the same tokens wherever it occurs.  So each distinct stretch of a batch is encoded and aligned once.

How many documents have a pair of ids linked says how well the two correspond.  These counts are
looked up in slices of bounded size, whose number depends on the vocabularies and not on the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordersmith.llm.common import staged
from ordersmith.llm.tokens import Numbered

#: A stretch ends before a space or line break that follows another character than white space, or with the text.
STRETCH = re.compile(r"\s*+\S++(?:[^\S \n]\s*+\S++)*+(?:\s++\Z)?|\s++")
#: Characters of text whose stretches are aligned together, and stretches encoded as one text.
GROUP_CHARS, JOINED = 12_000_000, 20_000
#: Pairs of ids whose counts a task holds at a time.
SLICE = 4_000_000
#: In groups with more links than this, repeated ids are counted before they are paired.
LARGE = 4096


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it can be seen, else one from 256 on."""
    seen = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [byte for byte in range(256) if byte not in seen]
    return {chr(byte): byte for byte in seen} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


def piece_count(piece_model: bytes) -> int:
    """Size of a ``sentencepiece`` vocabulary."""
    return sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()


def cut_at_common_ends(a_ends: list[int], b_ends: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The ends that both lists have, and how many entries of each list lie before them."""
    a_place = dict(zip(a_ends, range(1, len(a_ends) + 1), strict=True))
    b_place = dict(zip(b_ends, range(1, len(b_ends) + 1), strict=True))
    common = sorted(a_place.keys() & b_place.keys())
    return common, [a_place[end] for end in common], [b_place[end] for end in common]


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all runs given by their starts and lengths, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Aligner:
    """Both tokenizers with the bytes of their tokens.  A link is written as ``a * b_size + b``."""

    def __init__(self, byte_json: str, piece_model: bytes):
        self.a = Tokenizer.from_str(byte_json)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.b_size = self.b.get_piece_size()
        stands_for = byte_characters()
        self.a_bytes = [b""] * (max(self.a.get_vocab().values()) + 1)
        for token, number in self.a.get_vocab().items():
            self.a_bytes[number] = bytes(stands_for[c] for c in token)
        pieces = map(self.b.id_to_piece, range(self.b_size))
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(pieces)
        ]
        self.lengths = [np.fromiter(map(len, each), np.int64, len(each)) for each in (self.a_bytes, self.b_bytes)]
        # Every id as text, with what can follow it: another id of its kind, or the end of the A or B side of a group.
        most = max(len(self.a_bytes), self.b_size)
        self.written = [f"{k}{mark}" for mark in ",|;" for k in range(most)]

    def _encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of both tokenizers, or None if those of one do not stand for the text; ``text`` starts with a space."""
        a, b = self.a.encode(text, add_special_tokens=False).ids, self.b.encode(text[1:])
        data = text.encode()
        same = b"".join(map(self.a_bytes.__getitem__, a)) == data == b"".join(map(self.b_bytes.__getitem__, b))
        return (a, b) if same else None

    def _links(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray):
        """Links and how often each occurs, with the number of links per group."""
        a_start, b_start = np.concatenate([[0], a_cuts[:-1]]), np.concatenate([[0], b_cuts[:-1]])
        width = b_cuts - b_start
        counts = (a_cuts - a_start) * width
        large = np.flatnonzero(counts > LARGE)
        found = {}
        for k in large:
            a_ids, a_times = np.unique(a[a_start[k]:a_cuts[k]], return_counts=True)
            b_ids, b_times = np.unique(b[b_start[k]:b_cuts[k]], return_counts=True)
            found[k] = (a_ids[:, None] * self.b_size + b_ids).ravel(), np.outer(a_times, b_times).ravel()
            counts[k] = len(found[k][0])
        place = _ragged(np.zeros_like(counts), counts)
        step = np.repeat(width, counts)
        if found:
            # Places in a large group are filled in below.
            place[np.repeat(np.isin(np.arange(len(counts)), large), counts)] = 0
        links = a[np.repeat(a_start, counts) + place // step] * self.b_size + b[np.repeat(b_start, counts) + place % step]
        times = np.ones(len(links), np.int64)
        ends = np.cumsum(counts)
        for k, (pairs, repeats) in found.items():
            links[ends[k] - counts[k]:ends[k]], times[ends[k] - counts[k]:ends[k]] = pairs, repeats
        return links, times, counts

    def _written(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> list[str]:
        """All ids as text in the order of their groups, those of A first in each."""
        most = len(self.written) // 3
        marked = [a.copy(), b.copy()]
        marked[0][a_cuts - 1] += most
        marked[1][b_cuts - 1] += 2 * most
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(np.concatenate([[0], b_cuts[:-1]]), np.diff(a_cuts, prepend=0))] = marked[0]
        order[np.arange(len(b)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))] = marked[1]
        return list(map(self.written.__getitem__, order.tolist()))

    def align(self, stretches: list[str]) -> Iterator[tuple]:
        """Per run of stretches: (sizes, texts, links, times), or None for one that a tokenizer changes.

        ``sizes`` has the numbers of A and B tokens, groups and links per stretch, ``texts`` its groups as text.
        """
        # A word in front gives the first stretch the same surroundings as all others.
        encoded = self._encode("".join([" a", *stretches]))
        if encoded is None:
            if len(stretches) == 1:
                yield None
            else:
                half = len(stretches) // 2
                yield from self.align(stretches[:half])
                yield from self.align(stretches[half:])
            return
        a, b = map(np.array, encoded)
        common, *cuts = map(np.array, cut_at_common_ends(*(
            np.cumsum(length[ids]).tolist() for length, ids in zip(self.lengths, (a, b), strict=True)
        )))
        ends = np.cumsum([2, *(len(stretch.encode()) for stretch in stretches)])
        last = np.searchsorted(common, ends, side="right")  # groups up to the end of each stretch
        links, times, counts = self._links(a, b, *cuts)
        before = np.concatenate([[0], np.cumsum(counts)])[last]
        tokens = np.array(cuts)[:, last - 1]
        written, places = self._written(a, b, *cuts), tokens.sum(axis=0).tolist()
        texts = ["".join(written[first:end]) for first, end in zip(places, places[1:], strict=False)]
        yield np.diff([*tokens, last, before]).T, texts, links[before[0]:], times[before[0]:]


def align_texts(aligner: Aligner, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
    """(A tokens, B tokens, groups, groups as text, distinct links, how often each occurs) per text."""
    numbers = Numbered()
    rows = []
    for text in texts:
        found = STRETCH.findall(f" {text}") if text else []
        rows.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
    # White space at the end of a text has tokens of its own.
    joined, alone = [], []
    for stretch in numbers:
        (alone if stretch[-1].isspace() else joined).append(stretch)
    runs = [joined[first:first + JOINED] for first in range(0, len(joined), JOINED)] + [[stretch] for stretch in alone]
    place = np.fromiter((numbers[s] for s in (*joined, *alone)), np.int64, len(numbers))
    sizes, groups, links, times = [], [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for run in runs:
        for aligned in aligner.align(run):
            found = aligned or (np.full((1, 4), -1), [""], [], [])
            sizes.append(found[0])
            groups += found[1]
            if aligned:
                links.append(found[2])
                times.append(found[3])
    order = np.argsort(place)
    all_sizes = np.concatenate(sizes)[order] if sizes else np.empty((0, 4), np.int64)
    all_links, all_times = np.concatenate(links), np.concatenate(times)
    held = np.maximum(np.concatenate(sizes)[:, 3], 0) if sizes else np.empty(0, np.int64)
    starts = (np.cumsum(held) - held)[order]
    named = [groups[k] for k in order.tolist()]
    for row in rows:
        own = all_sizes[row]
        if not len(row) or own.min() < 0:
            yield 0, 0, 0, "", all_links[:0], all_times[:0]
            continue
        at = _ragged(starts[row], own[:, 3])
        at = at[np.argsort(all_links[at])]
        ordered = all_links[at]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        a_tokens, b_tokens, count, _ = own.sum(axis=0).tolist()
        yield a_tokens, b_tokens, count, "".join([named[k] for k in row.tolist()])[:-1], ordered[first], np.add.reduceat(all_times[at], first)


def align_tokens(
    df: DataFrame, byte_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Align the tokens of every whole text: (id, n_a, n_b, n_groups, n_links, groups, links, times) per row of ``df``.

    ``byte_json`` is the text of a ``tokenizers`` file and ``piece_model`` the content of a ``sentencepiece`` model;
    names of special tokens inside a text are plain text.  Texts are encoded with a space in front.
    ``groups`` lists the ids of both per group, as in ``1,2|7;3|8,9``.  ``links`` has the distinct linked pairs as
    64-bit integers ``a * (size of the second vocabulary) + b``, ascending, and ``times`` how often each occurs.

    Null and empty texts, and texts that a tokenizer does not give back unchanged, have no tokens.  Repeated rows are aligned
    each, other columns are ignored, and an empty table gives an empty result.
    """
    shared = df.sparkSession.sparkContext.broadcast((byte_json, piece_model))
    kind = df.schema[id_col].dataType.simpleString()
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)

        def rows(ids: pa.Array, found: list[tuple]) -> pa.RecordBatch:
            *counts, groups, links, times = zip(*found, strict=True)
            return pa.record_batch([
                ids, *(pa.array(c, pa.int64()) for c in counts), pa.array([int(t.sum()) for t in times], pa.int64()),
                pa.array(groups, pa.string()), pa.array([x.astype("<i8").tobytes() for x in links], pa.binary()),
                pa.array([t.astype("<i8").tobytes() for t in times], pa.binary()),
            ], names=names)

        for batch in batches:
            sizes = np.cumsum(np.diff([0, *accumulate(len(t.as_py() or "") for t in batch.column(1))])) // GROUP_CHARS
            for group in range(int(sizes[-1]) + 1 if len(sizes) else 0):
                first, end = np.searchsorted(sizes, [group, group + 1])
                part, held, size = batch.slice(first, end - first), [], 0
                for found in align_texts(aligner, part.column(1).to_pylist()):
                    held.append(found)
                    size += len(found[3]) + found[4].nbytes
                    if size > 8_000_000:
                        yield rows(part.column(0).slice(0, len(held)), held)
                        part, held, size = part.slice(len(held)), [], 0
                if held:
                    yield rows(part.column(0), held)

    return df.select(id_col, text_col).mapInArrow(
        align,
        f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, times binary",
    )


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit integers of all rows of a binary column, and how many each row has."""
    values = [np.frombuffer(value.as_buffer(), "<i8") for value in column]
    return np.concatenate([np.empty(0, np.int64), *values]), np.fromiter(map(len, values), np.int64, len(values))


def count_documents(aligned: DataFrame) -> DataFrame:
    """(link, documents): how many rows have each pair of ids linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, documents = np.empty(0, np.int64), np.empty(0, np.int64)

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(links), pa.array(documents)], names=["link", "documents"])

        for batch in batches:
            new, times = np.unique(_numbers(batch.column(0))[0], return_counts=True)
            every, place = np.unique(np.concatenate([links, new]), return_inverse=True)
            documents = np.bincount(place, np.concatenate([documents, times]), len(every)).astype(np.int64)
            links = every
            if len(links) > SLICE:
                yield counted()
                links, documents = links[:0], documents[:0]
        yield counted()

    return (
        aligned.select("links").mapInArrow(count, "link long, documents long")
        .groupBy("link").agg(F.sum("documents").alias("documents"))
    )


def score_links(aligned: DataFrame, b_size: int) -> DataFrame:
    """Weigh each row's links by how many rows have the same pair of ids linked: (row, n_best, count_sum).

    ``aligned`` has (row, links, times) with a ``row`` number of its own for every row.  ``count_sum`` sums the counts over all links, and ``n_best`` is the
    number of links whose count is the highest of all pairs with their first id.
    """
    spark = aligned.sparkSession
    counts = staged(count_documents(aligned), "link-counts")
    # One row per id of the first vocabulary.
    per_id = counts.groupBy(F.floor(F.col("link") / b_size).alias("a")).agg(F.count(F.lit(1)).alias("n")).orderBy("a").collect()
    starts, held = [0], 0
    for row in per_id:
        if held and held + row.n > SLICE:
            starts.append(row.a * b_size)
            held = 0
        held += row.n

    def weigh(first: int, end: int | None) -> DataFrame:
        here = counts.where(F.col("link") >= first)
        known = (here if end is None else here.where(F.col("link") < end)).toArrow()
        links = known.column("link").to_numpy()
        order = np.argsort(links)
        shared = spark.sparkContext.broadcast((links[order], known.column("documents").to_numpy()[order]))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            links, documents = shared.value
            ids = links // b_size
            firsts = np.flatnonzero(np.diff(ids, prepend=-1))
            if len(links):
                best = documents == np.repeat(np.maximum.reduceat(documents, firsts), np.diff(firsts, append=len(links)))
            for batch in batches:
                wanted, lengths = _numbers(batch.column(1))
                times, _ = _numbers(batch.column(2))
                rows = np.repeat(np.arange(len(lengths)), lengths)
                if end is not None or first:
                    here = np.flatnonzero((wanted >= first) & (wanted < (end or np.inf)))
                    wanted, times, rows = wanted[here], times[here], rows[here]
                at = np.searchsorted(links, wanted)
                total = np.zeros((2, len(lengths)), np.int64)
                if len(at):
                    np.add.at(total[0], rows, times * best[at])
                    np.add.at(total[1], rows, times * documents[at])
                yield pa.record_batch([batch.column(0), *map(pa.array, total)], names=["row", "n_best", "count_sum"])

        return aligned.select("row", "links", "times").mapInArrow(look_up, "row long, n_best long, count_sum long")

    slices = [weigh(first, end) for first, end in zip(starts, [*starts[1:], None], strict=True)]
    return reduce(DataFrame.unionByName, slices).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
