"""Maintenance of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.sources.store import SnapshotTable


def rename_stored_column(snapshots: SnapshotTable, old: str, new: str) -> DataFrame:
    """Rewrite a snapshot table with column ``old`` renamed to ``new``.

    Parquet cannot rename a column in place, so the newest snapshot is
    rewritten under the next batch id with the same rows, values and column
    order.  When ``old`` is absent the table is left as it is, so running the
    job again changes nothing.
    """
    current = snapshots.read()
    if current is None:
        raise ValueError(f"no table stored at {snapshots.path}")
    if old in current.columns:
        batches = snapshots.batches()
        snapshots.commit(current.withColumnRenamed(old, new), batches[-1] + 1)
    return snapshots.read()
