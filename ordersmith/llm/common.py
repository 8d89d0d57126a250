"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordersmith.session import scratch_path


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not have yet.

    Spark compares names without regard to case, so this does too.
    """
    taken = {c.lower() for c in df.columns}
    name = f"_{base}"
    while name.lower() in taken:
        name += "_"
    return name


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Later steps then read the same rows however often they run, also after
    executors are lost, and none of the work before is repeated.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
