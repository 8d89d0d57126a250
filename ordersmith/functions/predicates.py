"""Row predicates of the validity rules.  Each returns a non-null boolean."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_text(*cols) -> Column:
    """Every column is non-null and not empty (apply to trimmed values)."""
    return reduce(lambda a, b: a & b, [_col(c).isNotNull() & (_col(c) != "") for c in cols])


def has_value(*cols) -> Column:
    """Every column is non-null."""
    return reduce(lambda a, b: a & b, [_col(c).isNotNull() for c in cols])


def is_allowed(c, values) -> Column:
    """The value is one of ``values``; null fails."""
    return F.coalesce(_col(c).isin(*values), F.lit(False))
