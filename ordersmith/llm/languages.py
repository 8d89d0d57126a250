"""Language identification for texts that may mix several languages.

A text is seen as a mixture: each of its byte trigrams comes from one of its
languages.  Expectation-maximisation estimates the proportions from how
likely each language is to produce each trigram.  Languages are then taken
in order of proportion for as long as another one raises the likelihood by more than
a penalty, so a few foreign words add no language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
UNKNOWN = "und"
#: Languages whose counts a task holds at a time.
HELD = 200
#: Up to this many chances of a text's trigrams are laid out as a full table, which is faster.
TABLE = 1 << 18


def count_trigrams(text: str) -> np.ndarray:
    """Occurrences of each hashed trigram of the lower-cased text's bytes."""
    data = np.frombuffer(f" {text.lower()} ".encode(errors="replace"), np.uint8).astype(np.uint32)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return np.bincount(trigrams * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


class LanguageModel(NamedTuple):
    """What each language is likely to write.

    A trigram has the chance ``rest`` of its language, and the ``more`` of those languages that were seen to use it.  Only
    these are stored, by trigram: those of trigram t are at ``starts[t]`` to ``starts[t + 1]``.
    """

    languages: list[str]
    rest: np.ndarray
    starts: np.ndarray
    users: np.ndarray
    more: np.ndarray
    penalty: float

    def mixture(self, text: str) -> dict[str, float]:
        """Proportion of each language of the text, the largest first."""
        counts = count_trigrams(text)
        found = np.flatnonzero(counts)
        counts, lengths = counts[found].astype(np.float64), self.starts[found + 1] - self.starts[found]
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[found] - ends + lengths, lengths) + np.arange(ends[-1])
        trigram, users, more = np.repeat(np.arange(len(found)), lengths), self.users[at], self.more[at]

        def estimate(chosen: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
            """Proportions of the chosen languages and the log-likelihood."""
            place = np.full(len(self.languages), -1)
            place[chosen] = np.arange(len(chosen))
            own = place[users] >= 0
            who, what, extra, rest = place[users[own]], trigram[own], more[own], self.rest[chosen]
            if len(chosen) * len(found) <= TABLE:
                table = np.repeat(rest[:, None], len(found), axis=1)
                table[who, what] += extra
                chance, share = (lambda shares: shares @ table), (lambda pull: table @ pull)
            else:
                def chance(shares: np.ndarray) -> np.ndarray:
                    return shares @ rest + np.bincount(what, shares[who] * extra, len(found))

                def share(pull: np.ndarray) -> np.ndarray:
                    return rest * pull.sum() + np.bincount(who, extra * pull[what], len(chosen))

            shares = np.full(len(chosen), 1 / len(chosen))
            for _ in range(rounds if len(chosen) > 1 else 0):
                shares = shares * share(counts / chance(shares)) / counts.sum()
            likely = chance(shares)
            return shares, float(counts @ np.log(likely))

        order = np.argsort(-estimate(np.arange(len(self.languages)), 8)[0], kind="stable")
        # Neighbouring trigrams overlap, so only every third one is evidence of its own.
        penalty = 3 * self.penalty * np.log(counts.sum() + 1)
        chosen, best = estimate(order[:1], 0)
        for size in range(2, len(order) + 1):
            shares, likelihood = estimate(order[:size], 12)
            if likelihood - best < penalty:
                break
            chosen, best = shares, likelihood
        named = [(self.languages[k], float(share)) for k, share in zip(order, chosen, strict=False)]
        return dict(sorted(named, key=lambda pair: -pair[1]))


def fit_language_model(
    df: DataFrame, lang_col: str = "lang", text_col: str = "text", penalty: float = 2.0
) -> LanguageModel:
    """Count the trigrams of every whole text of ``df`` whose text and language are not null.

    Every value of ``lang_col`` is a language, and the order of rows does not matter; a repeated row counts as often as
    it occurs.  The model holds each trigram once per language that uses it, so its size depends on the number of languages
    and not on that of texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, counts in totals.items():
                found = np.flatnonzero(counts)
                yield pa.record_batch([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()),
                                       pa.array(counts[found], pa.int64())], names=["lang", "bucket", "n"])
            totals.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                totals[lang] = totals.get(lang, 0) + count_trigrams(text)
                if len(totals) > HELD:
                    yield from counted()
        yield from counted()

    known = df.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    totals = known.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # One row per language with two arrays of at most BUCKETS numbers.
    pairs = F.array_sort(F.collect_list(F.struct("bucket", F.col("n").cast("double").alias("n")))).alias("pairs")
    rows = totals.groupBy("lang").agg(pairs).select("lang", "pairs.bucket", "pairs.n").orderBy("lang").toArrow().combine_chunks()
    if not rows.num_rows:
        return LanguageModel([], np.empty(0), np.zeros(BUCKETS + 1, np.int64), np.empty(0, np.int32), np.empty(0), penalty)
    lists = [column.combine_chunks() for column in (rows.column("bucket"), rows.column("n"))]
    buckets, counts = (each.flatten().to_numpy() for each in lists)
    users = np.repeat(np.arange(rows.num_rows, dtype=np.int32), np.diff(lists[0].offsets.to_numpy()))
    # Half an occurrence more for every trigram, so that none is impossible.
    totals = np.bincount(users, counts) + 0.5 * BUCKETS
    order = np.argsort(buckets, kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(buckets, minlength=BUCKETS))])
    more = (counts / totals[users])[order].astype(np.float32)
    return LanguageModel(rows.column("lang").to_pylist(), 0.5 / totals, starts, users[order], more, penalty)


def detect_language(df: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """Languages of each text of ``df``: a struct (language, score, mixture).

    ``language`` is the one with the largest proportion and ``score`` that proportion; ``mixture`` has
    the proportion of each language found.  Null texts, texts without a letter, and all texts if
    the model knows no language are ``und`` with score 0 and an empty mixture.
    """
    shared = df.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("language string, score double, mixture map<string, double>")
    def detect(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = LanguageModel(*shared.value)
        for series in texts:
            found = [fitted.mixture(t) if fitted.languages and has_letter(t) else {} for t in series]
            yield pd.DataFrame({
                "language": [next(iter(mix), UNKNOWN) for mix in found],
                "score": [min(1.0, next(iter(mix.values()), 0.0)) for mix in found],
                "mixture": found,
            })

    # Spark would otherwise run it again for every filter on its result.
    return detect.asNondeterministic()(F.col(text_col))
