"""Storage helpers for tables the jobs write.

Parquet has no transactional replace or merge, so tables that are rewritten
as a whole (stock, the price dimension) are kept as **snapshots**: one folder
per batch id, committed by a marker file written once the write job has
succeeded (clusters may switch Spark's own ``_SUCCESS`` file off).  Readers take the
newest committed snapshot; a step for batch ``n`` builds on the newest
snapshot before ``n`` and a batch id already committed is never rewritten,
so a retried batch yields the same table.  The folder names are the record of
applied batch ids.

Append-only tables written from ``foreachBatch`` get one folder per batch id
under the table.  A folder is written aside and appears under its final name in one
rename, complete and committed, so streams that read the table never see part
of a batch, and a retried batch finds its rows in place and adds nothing.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_DIR = re.compile(r"^batch_id=(\d+)$")
COMMIT_MARKER = "_COMMITTED"
# Event texts take far less room than with Spark's default codec.
COMPRESSION = "zstd"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    """Batch ids with a committed folder under ``table``, ascending.

    One glob for the commit markers lists them all, so the cost does not grow
    with a call per batch folder.
    """
    fs, hpath, jvm = _fs(spark, table)
    pattern = jvm.org.apache.hadoop.fs.Path(hpath, "batch_id=*/" + COMMIT_MARKER)
    found = fs.globStatus(pattern)
    out = []
    for status in found or []:
        m = _BATCH_DIR.match(status.getPath().getParent().getName())
        if m:
            out.append(int(m.group(1)))
    return sorted(out)


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def write_committed(df: DataFrame, path: str) -> None:
    """Write ``df`` aside, mark it committed, and rename it to ``path``.

    An interrupted write leaves nothing at ``path``; what it left aside lies in a
    folder that readers ignore.
    """
    table, name = path.rstrip("/").rsplit("/", 1)
    aside = f"{table}/_writing/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(aside, compression=COMPRESSION)
    _publish(df.sparkSession, aside, path)


def _publish(spark: SparkSession, aside: str, path: str) -> None:
    """Mark the folder ``aside`` committed and rename it to ``path``; a missing one is published empty."""
    fs, source, jvm = _fs(spark, aside)
    fs.create(jvm.org.apache.hadoop.fs.Path(source, COMMIT_MARKER), True).close()
    if not fs.rename(source, jvm.org.apache.hadoop.fs.Path(path)):
        raise OSError(f"could not publish {path}")


class SnapshotTable:
    """A table replaced in full per batch, kept as committed per-batch snapshots."""

    def __init__(self, spark: SparkSession, path: str, schema=None):
        """With a ``schema``, reading starts no job that looks into a file for it."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _reader(self):
        return self.spark.read if self.schema is None else self.spark.read.schema(self.schema)

    def batches(self) -> list[int]:
        return committed_batches(self.spark, self.path)

    def exists(self) -> bool:
        return bool(self.batches())

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest committed snapshot, or the newest before batch ``before``."""
        ids = [b for b in self.batches() if before is None or b < before]
        if not ids:
            return None
        return self._reader().parquet(batch_path(self.path, ids[-1]))

    def newest(self) -> str:
        """Folder of the newest committed snapshot."""
        return batch_path(self.path, self.batches()[-1])

    def read_all(self) -> DataFrame:
        """Every committed snapshot, told apart by ``batch_id``."""
        paths = [batch_path(self.path, b) for b in self.batches()]
        return self._reader().option("basePath", self.path).parquet(*paths)

    def next_batch(self) -> int:
        """The batch id of a new run."""
        return max(self.batches(), default=-1) + 1

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the snapshot of a new run and read it back."""
        self.commit(df, self.next_batch())
        return self.read()

    def commit(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as the snapshot of ``batch_id`` unless that batch is committed.

        Returns whether anything was written.
        """
        if batch_id in self.batches():
            return False
        write_committed(df, batch_path(self.path, batch_id))
        return True


class BatchAppendTable:
    """An append-only table fed by micro-batches, one folder per batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def batches(self) -> list[int]:
        return committed_batches(self.spark, self.path)

    def read(self, before: int | None = None, schema=None, numbered: bool = False) -> DataFrame | None:
        """All committed rows, or those of batches before ``before``; ``numbered`` keeps their ``batch_id``."""
        ids = [b for b in self.batches() if before is None or b < before]
        if not ids:
            return None
        reader = self.spark.read.option("basePath", self.path)
        if schema is not None:
            reader = reader.schema(schema)
        rows = reader.parquet(*[batch_path(self.path, b) for b in ids])
        return rows if numbered else rows.drop("batch_id")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one micro-batch unless that batch is committed."""
        if batch_id not in self.batches():
            write_committed(df, batch_path(self.path, batch_id))

    def append_many(self, df: DataFrame, batch_ids: list[int]) -> None:
        """Write several batches in one job, then commit them one by one, in order.

        ``df`` tells them apart by ``batch_id``.  Batches already committed stay
        as they are; a batch without rows is committed empty.
        """
        done = set(self.batches())
        new = sorted(b for b in batch_ids if b not in done)
        aside = f"{self.path}/_writing/batches-{uuid.uuid4().hex[:12]}"
        rows = df.filter(F.col("batch_id").isin(new)).hint("rebalance", "batch_id")
        rows.write.partitionBy("batch_id").parquet(aside, compression=COMPRESSION)
        for batch_id in new:
            _publish(self.spark, batch_path(aside, batch_id), batch_path(self.path, batch_id))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and return a DataFrame reading it back from storage."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
