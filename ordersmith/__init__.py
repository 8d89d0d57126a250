"""ordersmith: cleaning landed order records into clean orders and daily revenue on Spark.

Subpackages:

* ``functions`` - column expressions (trimming, aliases, dates, money);
* ``operators`` - DataFrame transforms (normalise, validate, deduplicate,
  aggregate, audit, positions);
* ``sources`` - table readers, landed-CSV parsing, CSV writers;
* ``plans`` - composed jobs (clean orders, full refresh, incremental load);
* ``streaming`` - the cleaning job as a Structured Streaming query.
"""

from ordersmith.rules import DEFAULT_RULES, OrderRules

__all__ = ["DEFAULT_RULES", "OrderRules"]
