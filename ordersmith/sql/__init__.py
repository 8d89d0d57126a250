"""Reference SQL, for DuckDB, stating what the order jobs return.

Each ``<name>.sql`` file computes the result of the job of the same name
over views named after the tables (``raw_orders``, ``order_files``,
``country_aliases``).  A ``{{piece}}`` marker stands for the text of
``piece.sql``; shared pieces hold the normalisation and validity rules.
The tests run these queries in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_MARKER = re.compile(r"\{\{(\w+)\}\}")


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The reference query ``name`` with every shared piece filled in."""
    text = _text(name)
    while _MARKER.search(text):
        text = _MARKER.sub(lambda m: _text(m.group(1)).strip().rstrip(";"), text)
    return text


def available() -> list[str]:
    """Names of the complete reference queries (shared pieces start with ``_``)."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
