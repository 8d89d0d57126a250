"""Text normalisation expressions: trimming, status codes and country aliases.

All functions return Spark ``Column`` expressions built from built-ins, so
they run inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.rules import DEFAULT_COUNTRY_ALIASES, UNICODE_WHITESPACE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c, chars: str = UNICODE_WHITESPACE) -> Column:
    """Remove leading and trailing ``chars``; null stays null, blank becomes ``""``."""
    return F.btrim(_col(c), F.lit(chars))


def normalize_code(c, chars: str = UNICODE_WHITESPACE) -> Column:
    """Trim and upper-case a code such as an order status."""
    return F.upper(strip_text(c, chars))


def alias_key(c, chars: str = UNICODE_WHITESPACE) -> Column:
    """The lookup key of a spelling: trimmed and lower-cased."""
    return F.lower(strip_text(c, chars))


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(sorted(mapping.items()))])


def map_aliases(
    c,
    aliases: dict = DEFAULT_COUNTRY_ALIASES,
    blank: str = "UNKNOWN",
    chars: str = UNICODE_WHITESPACE,
    blank_when_only_space: bool = True,
) -> Column:
    """Canonicalise a country spelling.

    Null or blank-after-trimming gives ``blank``; a spelling whose trimmed,
    lower-cased text is a key of ``aliases`` gives its canonical name; any
    other spelling is trimmed and upper-cased, punctuation kept.  With
    ``blank_when_only_space=False`` only null and ``""`` give ``blank`` and a
    value made of white space becomes ``""``.
    """
    raw = _col(c)
    trimmed = strip_text(raw, chars)
    looked_up = F.coalesce(F.try_element_at(_literal_map(aliases), F.lower(trimmed)), F.upper(trimmed))
    is_blank = (trimmed == "") if blank_when_only_space else (raw == "")
    return F.when(raw.isNull() | is_blank, F.lit(blank)).otherwise(looked_up)
