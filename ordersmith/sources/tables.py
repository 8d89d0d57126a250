"""Readers for the order tables stored as Parquet.

``tables_dir`` is a folder holding one ``<name>.parquet`` per table.  Reads
are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordersmith.rules import ORDER_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def require_columns(df: DataFrame, required=ORDER_COLUMNS) -> DataFrame:
    """Fail with the names of required columns that ``df`` lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks required columns: {', '.join(missing)}")
    return df


def read_raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order records: file, line, landing time and six text columns."""
    return require_columns(read_table(spark, tables_dir, "raw_orders"))


def read_order_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV files, one row per file with its whole text."""
    return read_table(spark, tables_dir, "order_files")


def read_country_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The maintained country alias table."""
    return read_table(spark, tables_dir, "country_aliases")


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Parquet table at ``path`` with the given columns; no rows if nothing has been written there yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def read_shop_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records exported by web shops, not part of the order feed."""
    return read_table(spark, tables_dir, "shop_orders")
