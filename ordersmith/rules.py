"""Cleaning rules for order records.

Every operator takes an :class:`OrderRules` so that a caller can change a rule
(an extra alias, another accepted status) without touching the operators.  The
defaults are the rules of the daily order job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Characters that count as white space when trimming text: the set for which
# Python's ``str.isspace`` is true (ASCII controls, separators, no-break and
# ideographic spaces).
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Country aliases of the fixed rules: trimmed, lower-cased spelling -> canonical name.
DEFAULT_COUNTRY_ALIASES = {
    "us": "USA",
    "usa": "USA",
    "u.s.a": "USA",
    "united states": "USA",
    "uk": "UK",
    "u.k": "UK",
    "united kingdom": "UK",
    "gh": "GHANA",
    "ghana": "GHANA",
}

# Accepted order statuses after trimming and upper-casing.
DEFAULT_STATUSES = ("PAID", "SHIPPED")

# Accepted order-date shapes in priority order: name, separator, and the order
# of the three numbers.  Y is four digits, M and D one or two.
DATE_SHAPES = (
    ("Y-M-D", "-", "YMD"),
    ("M/D/Y", "/", "MDY"),
    ("Y/M/D", "/", "YMD"),
    ("D-M-Y", "-", "DMY"),
)

# A plain decimal literal: optional sign, digits with an optional point, or a
# point and digits, then an optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Columns of a landed order record, and the fixed order of clean output.
ORDER_COLUMNS = ("order_id", "customer_id", "country", "order_date", "amount", "status")

# Columns that define input order of raw records, ascending.
INPUT_ORDER = ("received_at", "source_file", "line_no")


@dataclass(frozen=True)
class OrderRules:
    """The rules one cleaning run applies.

    ``whitespace`` is the set of characters trimmed from both ends of text;
    ``" "`` reproduces space-only trimming.  ``min_amount`` is an exclusive
    lower bound applied after rounding to ``scale`` decimals.
    """

    aliases: dict = field(default_factory=lambda: dict(DEFAULT_COUNTRY_ALIASES))
    blank_country: str = "UNKNOWN"
    statuses: tuple = DEFAULT_STATUSES
    whitespace: str = UNICODE_WHITESPACE
    min_amount: str = "0"
    scale: int = 2
    money_type: str = "decimal(18,2)"
    exact_type: str = "decimal(28,10)"
    total_type: str = "decimal(28,2)"
    input_order: tuple = INPUT_ORDER


DEFAULT_RULES = OrderRules()


def clean_schema(rules: OrderRules = DEFAULT_RULES) -> str:
    """Columns and types of clean orders."""
    types = {"order_date": "date", "amount": rules.money_type}
    return ", ".join(f"{column} {types.get(column, 'string')}" for column in ORDER_COLUMNS)
