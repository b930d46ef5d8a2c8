"""Input tables of the feed and its reference data, stored as Parquet under one folder.

A folder holds one ``<name>.parquet`` per table.  Reads declare no options
beyond the path, so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED = "inventory_feed"
PRODUCT_SEED = "product_seed"
WAREHOUSES = "warehouse_list"
PRODUCT_VERSIONS = "product_versions"
RETAIL_LINES = "retail_lines"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table."""
    return spark.read.parquet(table_path(folder, name))


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The landed message-bus records, in the bus envelope."""
    return read_table(spark, folder, FEED)
