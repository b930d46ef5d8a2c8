"""Table locations of one deployment: bronze, silver and gold under one root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from larder.config import LOW_STOCK_THRESHOLD
from larder.schemas import ALERT_COLUMNS, DIMENSION, STOCK
from larder.sources.store import SnapshotTable, batch_path, committed_batches, write_committed


@dataclass(frozen=True)
class Lakehouse:
    """Folders of every table and checkpoint, grouped by layer namespace.

    A root belongs either to batch builds, which replace every table as a new
    snapshot, or to streams, which append to bronze and silver.
    """

    root: str
    # Silver and everything built on it live in one generation; a rebuild from
    # bronze starts a new one with fresh tables and checkpoints.
    generation: int = 0

    def table(self, namespace: str, name: str) -> str:
        if namespace == "bronze" or self.generation == 0:
            return f"{self.root.rstrip('/')}/{namespace}/{name}"
        return f"{self.root.rstrip('/')}/{namespace}/gen={self.generation}/{name}"

    def checkpoint(self, name: str) -> str:
        if name == "bronze" or self.generation == 0:
            return f"{self.root.rstrip('/')}/_checkpoints/{name}"
        return f"{self.root.rstrip('/')}/_checkpoints/gen={self.generation}/{name}"

    def current(self, spark: SparkSession) -> "Lakehouse":
        """The generation that the last finished rebuild made current."""
        return Lakehouse(self.root, max(committed_batches(spark, self._generations), default=0))

    def next_generation(self, spark: SparkSession) -> "Lakehouse":
        """The same bronze table with a fresh, empty silver and gold generation."""
        return Lakehouse(self.root, self.current(spark).generation + 1)

    def make_current(self, spark: SparkSession) -> None:
        """Record this generation as the one that later jobs find."""
        if self.generation not in committed_batches(spark, self._generations):
            write_committed(spark.range(1), batch_path(self._generations, self.generation))

    @property
    def _generations(self) -> str:
        return f"{self.root.rstrip('/')}/_generations"

    @property
    def bronze(self) -> str:
        return self.table("bronze", "inventory_events_raw")

    @property
    def quarantine(self) -> str:
        return self.table("silver", "inventory_events_quarantine")

    @property
    def clean(self) -> str:
        return self.table("silver", "inventory_events")

    @property
    def stock(self) -> str:
        return self.table("gold", "stock_levels")

    @property
    def dimension(self) -> str:
        return self.table("gold", "dim_product")

    def stock_snapshots(self, spark: SparkSession) -> SnapshotTable:
        return SnapshotTable(spark, self.stock, STOCK)

    def dimension_snapshots(self, spark: SparkSession) -> SnapshotTable:
        return SnapshotTable(spark, self.dimension, DIMENSION)


def ensure_namespaces(spark: SparkSession, lake: Lakehouse, names=("bronze", "silver", "gold"), prefix: str = "") -> None:
    """Create the layer namespaces in the session catalog if absent, located under the root."""
    for ns in names:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {prefix}{ns} LOCATION '{lake.root.rstrip('/')}/{ns}'"
        )


def register_view(spark: SparkSession, name: str, table: DataFrame, path: str) -> DataFrame:
    """Lasting catalog view ``name`` over the columns of ``table`` stored under ``path``."""
    columns = ", ".join(f"`{c}`" for c in table.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{path}`")
    return spark.table(name)


def register_layers(spark: SparkSession, lake: Lakehouse, tables: dict[str, tuple[DataFrame, str]],
                    threshold: int = LOW_STOCK_THRESHOLD, prefix: str = "") -> tuple[DataFrame, DataFrame]:
    """Make the stored tables and the two marts readable by name, in views that outlast the session.

    ``tables`` maps ``bronze.inventory_events_raw``,
    ``silver.inventory_events_quarantine``, ``silver.inventory_events``,
    ``gold.stock_levels`` and ``gold.dim_product`` to a table and its folder.
    ``prefix`` goes before the namespaces, for deployments that share a catalog.
    Returns the alerts and the quarantine summary.
    """
    ensure_namespaces(spark, lake, prefix=prefix)
    for name, (table, path) in tables.items():
        register_view(spark, prefix + name, table, path)
    spark.sql(
        f"CREATE OR REPLACE VIEW {prefix}gold.low_stock_alerts AS SELECT {', '.join(ALERT_COLUMNS)} "
        f"FROM {prefix}gold.stock_levels WHERE quantity_on_hand < {int(threshold)}"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {prefix}gold.quarantine_summary AS SELECT quarantine_reason, count(*) AS event_count, "
        "min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen "
        f"FROM {prefix}silver.inventory_events_quarantine GROUP BY quarantine_reason"
    )
    return spark.table(f"{prefix}gold.low_stock_alerts"), spark.table(f"{prefix}gold.quarantine_summary")
