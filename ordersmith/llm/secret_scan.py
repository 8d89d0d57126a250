"""Finding secrets in documents by their form and by the names they are given.

Some secrets can be told by their form or by the word before them (``FORMS``).  Others, such as
``db_pass = "correct horse!"``, only by what they are assigned to.  For those the text is read as source code or
configuration: assignments give pairs of a name and a value, names that stand for earlier literals are
followed back to them, and a literal is scored by how sensitive the names are that it ends up in and by
how much it looks like a secret rather than a placeholder.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, and the fewest characters of the pattern's last group.  Only A-Z and a-z count as letters.
FORMS = (
    ("assign", re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""), 6),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile(r"([0-9a-f]{24,})"), 24),
)
LITERAL = "literal"

#: How surely a name with these words holds a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "pass": 0.9, "passphrase": 1.0, "passcode": 1.0, "secret": 1.0, "secrets": 1.0,
    "token": 0.9, "credential": 0.9, "credentials": 0.9, "apikey": 1.0, "api key": 1.0, "access key": 1.0, "account key": 1.0,
    "auth key": 1.0, "encryption key": 1.0, "master key": 1.0, "private key": 1.0, "signing key": 1.0, "secret key": 1.0,
}
#: Last words of names that tell about a secret but do not hold it.
HARMLESS = {
    "count", "env", "expiry", "field", "file", "format", "header", "hint", "id", "label", "length", "limit", "message", "name",
    "param", "path", "pattern", "placeholder", "policy", "prompt", "regex", "rule", "title", "ttl", "type", "uri", "url",
}
PLACEHOLDER = re.compile(r"(?i)<.*>|[$%{]+[({]?.*|your.*|.*example.*|change.?me|null|none|true|false|undefined|redacted|(.)\1*")

NAME = r"[A-Za-z_$][\w$]*+(?:[.-][A-Za-z_$][\w$]*+)*+"
STRING = r""""(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'"""
TERM = rf"(?:{STRING}|\$?\{{?{NAME}\}}?(?![\w(\[]))"
ASSIGNMENT = re.compile(
    rf"(?m)(?:(?P<line>^[ \t]*+(?:(?:export|set|-)[ \t]++)?)|(?<![\w$.-]))"
    rf"""(?P<quote>["']?)(?P<name>{NAME})(?P=quote)\]?[ \t]*+(?::=|=>|=(?!=)|:(?![:/]))[ \t]*+"""
    rf"""(?:(?P<bare>[^\s"'#;,(]++)(?=[ \t]*+(?:\#.*)?$)|(?P<terms>{TERM}(?:\s*+\+\s*+{TERM})*+))?+"""
)
TERMS = re.compile(TERM)
WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class Piece(NamedTuple):
    """A literal in the text, without its quotes."""

    start: int
    stop: int
    text: str


def name_score(name: str) -> float:
    """How surely something assigned to ``name`` is a secret, from 0 to 1."""
    words = [word.lower() for word in WORDS.findall(name)]
    if not words or words[-1] in HARMLESS:
        return 0.0
    pairs = map(" ".join, zip(words, words[1:], strict=False))
    return max(SENSITIVE.get(word, 0.0) for word in [*words, *pairs])


def literal_score(text: str) -> float:
    """How much a literal looks like a secret, from 0 to 1."""
    if len(text) < 6 or PLACEHOLDER.fullmatch(text):
        return 0.0
    sorts = sum(map(bool, (re.search(sort, text) for sort in ("[a-z]", "[A-Z]", "[0-9]", r"[^\sA-Za-z0-9]"))))
    varied = min(1.0, len(set(text)) / 8)
    # Several words without a digit are more often a message than a secret.
    phrase = 1.0 if not re.search(r"\s", text) else 0.7 if re.search("[0-9]", text) else 0.4
    return varied * (0.4 + 0.2 * sorts) * phrase


def assignments(text: str) -> Iterator[tuple[str, list[Piece]]]:
    """Names with the literals that make up their values, in order.

    A value is a literal, a name that stands for earlier ones, or a sum of both.  An unquoted value with a digit
    counts as a literal in a line that holds nothing else.  Of a pair such as ``key="a" value="b"``, the name is ``a``.
    """
    constants: dict[str, list[Piece]] = {}
    label = None
    for found in ASSIGNMENT.finditer(text):
        name, value, bare = found["name"], [], found["bare"]
        for term in TERMS.finditer(text, *found.span("terms")) if found["terms"] else ():
            if term[0][0] in "\"'":
                value.append(Piece(term.start() + 1, term.end() - 1, term[0][1:-1]))
            else:
                value += constants.get(term[0].strip("${}"), [])
        if bare and bare.strip("${}") in constants:
            value = constants[bare.strip("${}")]
        elif bare and found["line"] is not None and re.search("[0-9]", bare):
            value = [Piece(*found.span("bare"), bare)]
        if name.lower() in ("value", "content") and label:
            name = label
        label = value[0].text if value and name.lower() in ("key", "name", "id") else None
        constants[name] = value
        if value:
            yield name, value


def find_in_text(text: str, least: float = 0.5) -> list[tuple[str, int, int]]:
    """(kind, start, stop) of every secret, by start and then kind in the order of ``FORMS``, named literals last.

    A literal that one of the forms has found already is not reported again.
    """
    found = [
        (match.start(), order, match.end())
        for order, (_, pattern, shortest) in enumerate(FORMS) for match in pattern.finditer(text)
        if len(match[1]) >= shortest
    ]
    named = {
        (piece.start, len(FORMS), piece.stop)
        for name, value in assignments(text)
        if (sure := name_score(name)) and sure * literal_score("".join(piece.text for piece in value)) >= least
        for piece in value if piece.text
    }
    if named:
        # Both lists are in order, so one pass tells which literals touch a span found by form.
        spans, at, reach = sorted(found), 0, -1
        for start, order, stop in sorted(named):
            while at < len(spans) and spans[at][0] < stop:
                reach = max(reach, spans[at][2])
                at += 1
            if reach <= start:
                found.append((start, order, stop))
    kinds = [kind for kind, *_ in FORMS] + [LITERAL]
    return [(kinds[order], start, stop) for start, order, stop in sorted(found)]


def find_secrets(df: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets in every whole text of ``df``: one row (id, spans) per row.

    ``spans`` lists (kind, start, stop) in characters, ``stop`` being the first one after the secret.  ``least`` is the
    score from which a named literal is reported.  Null and empty texts have no secrets; repeated rows are
    scanned each, other columns are ignored, and an empty table gives an empty result.
    """
    kind = df.schema[id_col].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": k, "start": a, "stop": b} for k, a, b in find_in_text(text.as_py() or "", least)]
                for text in batch.column(1)
            ]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(span))], names=["id", "spans"])

    return df.select(id_col, text_col).mapInArrow(
        scan, f"id {kind}, spans array<struct<kind: string, start: bigint, stop: bigint>>"
    )
