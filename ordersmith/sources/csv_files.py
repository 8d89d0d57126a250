"""Reading landed order CSV files from storage.

Files are read by header with every column as text.  ``enforceSchema=False``
makes Spark check each file's header against the first file's, so files whose
columns are ordered differently fail loudly instead of being silently misread
by position.  Required columns are then selected by name; extra columns are
dropped.  ``multiline=True`` allows line breaks inside quoted fields at the
cost of reading each file in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordersmith.operators.ordering import with_input_order
from ordersmith.rules import ORDER_COLUMNS
from ordersmith.sources.tables import require_columns

CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "enforceSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_raw_csv(spark: SparkSession, path: str | Sequence[str], required: Sequence[str] = ORDER_COLUMNS,
                 multiline: bool = False, order_column: str | None = "seq") -> DataFrame:
    """Raw order records from CSV files, bound by header, every column text.

    Fails naming the required columns the header lacks.  With
    ``order_column`` the rows carry their position in the files (see
    ``with_input_order``), which the cleaning can use as input order.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower()).csv(paths)
    require_columns(df, required)
    if order_column:
        df = with_input_order(df, order_column)
        return df.select(*required, order_column)
    return df.select(*required)
