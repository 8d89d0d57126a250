"""Money parsing and rounding in exact decimals, plus the float rules of the
original row-at-a-time job.

Amount text is cleaned (commas deleted, edge white space trimmed), checked
against a plain-number pattern, and cast straight to a decimal.  A string to
decimal cast rounds half up and ``try_cast`` gives null on overflow, so the
default ``decimal(18,2)`` rejects every value whose rounded magnitude reaches
10^16.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.functions.text import strip_text
from ordersmith.rules import PLAIN_NUMBER, UNICODE_WHITESPACE

# Values below the first round to zero at the ten decimals of the finest money type; those from
# the second on fit no decimal type.
NO_DECIMAL_LEFT, TOO_LARGE = 1e-11, 1e38
# Nearly all amounts: few digits and no exponent, safe to cast at once.
SHORT_NUMBER = r"^[+-]?[0-9]{1,18}(\.[0-9]{0,10})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_text(c, chars: str = UNICODE_WHITESPACE) -> Column:
    """Delete every comma, then trim edge white space."""
    return strip_text(F.replace(_col(c), F.lit(","), F.lit("")), chars)


def parse_amount(c, dtype: str = "decimal(18,2)", chars: str = UNICODE_WHITESPACE) -> Column:
    """Exact value of a plain decimal literal, rounded half up to ``dtype``'s scale.

    Null for anything that is not a plain number (``NaN``, ``inf``, ``$5``,
    ``12d``, hex, ``1_000``, words, empty) and for values ``dtype`` cannot hold.
    """
    text = amount_text(c, chars)
    # Read as a double first: an exponent of many digits would make the exact cast fail or take for ever.
    size = F.abs(text.try_cast("double"))
    exact = F.when(size < NO_DECIMAL_LEFT, F.lit(0).cast(dtype)).when(size < TOO_LARGE, text.try_cast(dtype))
    return F.when(text.rlike(SHORT_NUMBER), text.try_cast(dtype)).when(text.rlike(PLAIN_NUMBER), exact)


def round_money(c, scale: int = 2, dtype: str = "decimal(18,2)") -> Column:
    """Round a decimal half up (away from zero on ties) and fix its type."""
    return F.round(_col(c), scale).try_cast(dtype)


def exceeds(c, minimum: str = "0") -> Column:
    """Strictly above ``minimum``; null fails."""
    return F.coalesce(_col(c) > F.lit(minimum).cast("decimal(38,10)"), F.lit(False))


# Spellings of not-a-number and infinity that Python's float() accepts.
_NAN_WORDS = ("nan", "+nan", "-nan")
_POS_INF_WORDS = ("inf", "+inf", "infinity", "+infinity")
_NEG_INF_WORDS = ("-inf", "-infinity")


def parse_float(c, chars: str = UNICODE_WHITESPACE) -> Column:
    """Amount text read as a binary double the way Python's ``float`` reads it.

    Commas are deleted first.  Edge white space, underscores between digits,
    and ``nan``/``inf``/``infinity`` in any case are accepted; hex, suffixes
    such as ``12d`` and currency signs are not.
    """
    text = amount_text(c, chars)
    digits = F.regexp_replace(text, r"(?<=[0-9])_(?=[0-9])", "")
    word = F.lower(text)
    return (
        F.when(word.isin(*_NAN_WORDS), F.lit(float("nan")))
        .when(word.isin(*_POS_INF_WORDS), F.lit(float("inf")))
        .when(word.isin(*_NEG_INF_WORDS), F.lit(float("-inf")))
        .when(digits.rlike(PLAIN_NUMBER), digits.try_cast("double"))
    )


def round_float(c, places: int = 2) -> Column:
    """Round a double to ``places`` like Python's ``round``: ties go by the
    exact binary value, so 2.675 gives 2.67.  NaN and infinities pass through.
    """
    x = _col(c)
    formatted = F.replace(F.format_number(x, places), F.lit(","), F.lit(""))
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(formatted.try_cast("double"))
