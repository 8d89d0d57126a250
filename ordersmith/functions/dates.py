"""Order-date parsing and formatting.

Dates arrive as text in one of four shapes.  One pattern holds the layouts of
all shapes, with a group per number; a text that has one of them is
rewritten to ``Y-M-D`` by a single ``regexp_replace`` and cast to a date, which
yields null for days that do not exist.  The shapes' layouts are mutually
exclusive, so at most one applies.  Parsing is independent of the
session's datetime parser policy, never raises under ANSI mode, and keeps
the generated code small: every sub-expression appears once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.functions.text import strip_text
from ordersmith.rules import DATE_SHAPES, UNICODE_WHITESPACE

_WIDTH = {"Y": "([0-9]{4})", "M": "([0-9]{1,2})", "D": "([0-9]{1,2})"}
# Strict layouts: two-digit month and day.
_STRICT_WIDTH = {"Y": "([0-9]{4})", "M": "([0-9]{2})", "D": "([0-9]{2})"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shape_pattern(sep: str, order: str, lenient: bool = True) -> str:
    """Anchored pattern of one layout, one group per number in ``order``."""
    widths = _WIDTH if lenient else _STRICT_WIDTH
    return "^" + sep.join(widths[p] for p in order) + "$"


def date_shape(c, shapes=DATE_SHAPES, chars: str = UNICODE_WHITESPACE) -> Column:
    """Name of the shape whose layout the trimmed text has, or null."""
    text = strip_text(c, chars)
    expr = None
    for name, sep, order in shapes:
        cond = text.rlike(shape_pattern(sep, order))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _rewritten(text: Column, shapes, lenient: bool, year: str) -> Column:
    """``text`` as ``Y-M-D``, or ``--`` when it has none of the layouts."""
    widths = (_WIDTH if lenient else _STRICT_WIDTH) | {"Y": f"({year})"}
    layouts = "|".join(sep.join(widths[p] for p in order) for _, sep, order in shapes)
    # Groups are numbered through all layouts; those of the layouts that the text does not have are empty.
    groups = "".join(order for _, _, order in shapes)
    ymd = "-".join("".join(f"${k}" for k, p in enumerate(groups, 1) if p == part) for part in "YMD")
    return F.regexp_replace(text, rf"^(?:(?:{layouts})$|[\s\S]*)", ymd)


def ymd_text(c, shapes=DATE_SHAPES, chars: str = UNICODE_WHITESPACE, lenient: bool = True) -> Column:
    """The trimmed text rewritten as ``Y-M-D`` by the first shape whose layout
    it has; null when it has none.  ``lenient=False`` neither trims nor
    accepts one-digit months and days."""
    text = strip_text(c, chars) if lenient else _col(c)
    return F.nullif(_rewritten(text, shapes, lenient, "[0-9]{4}"), F.lit("--"))


def parse_first_date(c, shapes=DATE_SHAPES, chars: str = UNICODE_WHITESPACE, lenient: bool = True) -> Column:
    """Parse trimmed text by the first shape it fits; null when none fits.

    A shape fits when the text has its layout (four-digit year, one- or
    two-digit month and day, nothing else) and the numbers form a real day
    with year >= 1.  ``lenient=False`` is the strict variant: the text is not
    trimmed and month and day need two digits.
    """
    text = strip_text(c, chars) if lenient else _col(c)
    return _rewritten(text, shapes, lenient, "(?!0000)[0-9]{4}").try_cast("date")


def parsed_shape(c, shapes=DATE_SHAPES, chars: str = UNICODE_WHITESPACE) -> Column:
    """Name of the first shape that both fits the layout and gives a real day."""
    return F.when(parse_first_date(c, shapes, chars).isNotNull(), date_shape(c, shapes, chars))


def iso_date(c) -> Column:
    """Render a date as ``yyyy-MM-dd``."""
    return _col(c).cast("date").cast("string")
