"""Allow and block rules for URLs, applied by a sort-merge range join.

A host is turned around into a key, ``www.example.com`` into ``com.example.www.``.  A rule for a host
then covers one interval of keys, which holds the host and its subdomains, and the intervals of
different rules are nested or apart.  Rules and URLs are sorted together by key.  One sweep over them keeps a stack
of the rules whose interval is open and judges every URL by the longest that fits.

Rows are dealt out by ranges that also count the path and the id, so a host with very many pages
spreads over many tasks.  A task starts with the rules still open where its range begins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.session import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for null or a URL without ``://``."""
    begin = F.instr(url, "://")
    rest = F.when(begin > 0, url.substr(begin + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each followed by a dot; empty for an empty host."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


class OpenRules:
    """The rules whose key interval holds the sweep's place, outermost first."""

    def __init__(self):
        self.keys: list[str] = []
        self.paths: list[dict[int, dict[str, str]]] = []  # by length of path, then by path

    def move(self, key: str) -> None:
        while self.keys and not key.startswith(self.keys[-1]):
            self.keys.pop()
            self.paths.pop()

    def add(self, key: str, path: str, verdict: str) -> None:
        if not self.keys or self.keys[-1] != key:
            self.keys.append(key)
            self.paths.append(defaultdict(dict))
        same = self.paths[-1][len(path)]
        same[path] = max(verdict, same.get(path, ""))

    def judge(self, path: str) -> tuple[str, str] | None:
        """(rule, verdict) of the longest rule that fits, the one for the longer host if two are equally long."""
        best, longest = None, -1
        for key, by_length in zip(reversed(self.keys), reversed(self.paths), strict=True):
            for length, rules in by_length.items():
                if len(key) + length > longest and path[:length] in rules:
                    best, longest = (key, path[:length], rules[path[:length]]), len(key) + length
        if best is None:
            return None
        key, path, verdict = best
        return ".".join(reversed(key[:-1].split("."))) + path, verdict


def judge_urls(
    df: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """Judge every URL of ``df``: one row (id, host, path, rule, verdict) per row.

    ``rules`` has (host, path, verdict).  A rule fits a URL of its host or a subdomain whose path
    starts with the rule's path; the longest decides, and of contradicting equal rules the
    alphabetically last verdict.  A rule with an empty host fits every host; null hosts and paths count as empty,
    and rules without a verdict are left out.  Without a fitting rule, ``rule`` is null and the
    verdict is ``otherwise``.  Repeated rows are judged each, other columns are ignored, and
    an empty table gives an empty result.
    """
    host, path = url_parts(F.col(url_col))
    kind = df.schema[id_col].dataType
    pages = df.select(
        host_key(host).alias("key"), F.lit(1).alias("order"), path.alias("path"), F.col(id_col).alias("id"),
        host.alias("host"), F.lit(None).cast("string").alias("verdict"),
    )
    rule_host = F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER)
    entries = rules.where("verdict is not null").select(
        host_key(rule_host).alias("key"), F.lit(0).alias("order"), F.coalesce("path", F.lit("")).alias("path"),
        F.lit(None).cast(kind).alias("id"), rule_host.alias("host"), "verdict",
    )
    place = ["key", "order", "path", "id"]
    events = checkpointed(
        pages.unionByName(entries).repartitionByRange(*place).sortWithinPartitions(*place)
        .withColumn("part", F.spark_partition_id())
    )
    # The first key of each partition, and the rules for hosts above it: a few per partition.
    firsts = events.groupBy("part").agg(F.min("key").alias("first"))
    above = F.transform(
        F.sequence(F.lit(0), F.size(F.split("first", r"\.")) - 1),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(F.split("first", r"\."), 1, n), "."), F.lit("."))),
    )
    open_at_start: dict[int, list[tuple]] = defaultdict(list)
    for r in firsts.select("part", F.explode(above).alias("key")).join(entries, "key").orderBy("key", "path").collect():
        open_at_start[r.part].append((r.key, r.path, r.verdict))
    shared = df.sparkSession.sparkContext.broadcast(dict(open_at_start))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = None
        for batch in batches:
            columns = batch.to_pydict()
            if opened is None and batch.num_rows:
                opened = OpenRules()
                for rule in shared.value.get(columns["part"][0], []):
                    opened.add(*rule)
            found: list[tuple[str | None, str]] = []
            for key, is_page, path, verdict in zip(*(columns[c] for c in ("key", "order", "path", "verdict")), strict=True):
                opened.move(key)
                if is_page:
                    found.append(opened.judge(path) or (None, otherwise))
                else:
                    opened.add(key, path, verdict)
            judged = batch.filter(pa.array([order == 1 for order in columns["order"]]))
            yield pa.record_batch(
                [judged.column("id"), judged.column("host"), judged.column("path"),
                 pa.array([rule for rule, _ in found], pa.string()), pa.array([v for _, v in found], pa.string())],
                names=["id", "host", "path", "rule", "verdict"],
            )

    return events.mapInArrow(sweep, f"id {kind.simpleString()}, host string, path string, rule string, verdict string")
