"""Streaming jobs of every layer.

Sources and sinks:

* the feed is read with the bus envelope (``key, value, topic, partition,
  offset, timestamp``).  ``read_feed_stream`` reads landed files; on a
  cluster with the Kafka connector, ``read_kafka`` subscribes to the topic
  with the same envelope;
* append-only layers (quarantine, the watermarked clean stream) use
  Spark's Parquet file sink, which commits each micro-batch exactly once
  through its metadata log; readers of those folders see committed files only;
* bronze, the exact clean sink, stock and the price dimension are written from
  ``foreachBatch`` keyed by batch id, so a retried micro-batch adds nothing;
* streams that read the same table do not depend on each other and can run side
  by side (``run_together``).

All jobs default to the ``availableNow`` trigger: process the backlog, then
stop.  Passing ``processing_time`` runs them continuously.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from queue import Queue

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from larder.config import CLEAN_WATERMARK_DELAY
from larder.operators.bronze import bronze_records, land_once, reparse
from larder.operators.history import scd2_apply
from larder.operators.quality import deduplicate_events, flag_events, quarantine, valid_events
from larder.operators.repeats import keep_new
from larder.operators.stock import with_movements
from larder.plans.lakehouse import Lakehouse
from larder.schemas import BRONZE, CLEAN, FEED
from larder.sizing import folder_bytes, shuffle_partitions
from larder.sources.store import COMPRESSION, BatchAppendTable, is_file

# Spark skips files that are this much older than the newest; a delivery may be late by years.
FILE_AGE = "36500d"

# From here on, finding repeated keys first moves far less than a shuffle of whole rows;
# below, its extra jobs take longer than they save.
LARGE_BATCH_ROWS = 100_000
LARGE_TABLE_BYTES = 32 * 1024 * 1024

# Name of the per-batch count of rows reaching a sink, in the query progress.
WRITTEN_METRIC = "rows_written"


def read_kafka(spark: SparkSession, servers: str, topic: str, options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to one topic from the earliest offset (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed files as a stream, oldest files first.

    ``path`` is a folder of landed files, or a single landed file, which is
    then streamed from its folder through a file-name filter.
    """
    reader = spark.readStream.schema(FEED).option("latestFirst", "false").option("maxFileAge", FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """New rows of a stored append-only table as a stream."""
    reader = spark.readStream.schema(schema).option("maxFileAge", FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(*schema.fieldNames())


@dataclass(frozen=True)
class Trigger:
    """``availableNow`` (default) or a processing-time interval such as ``"1 minute"``."""

    processing_time: str | None = None

    def apply(self, writer):
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer.trigger(availableNow=True)


def run(query: StreamingQuery, wait: bool = True) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its backlog (errors are raised)."""
    if wait:
        query.awaitTermination()
    return query


def run_together(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries that run side by side; if one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _partitions_for(spark: SparkSession, path: str) -> Iterator[None]:
    """Start a stateful stream over the table at ``path`` with no more shuffle partitions than it needs.

    Every partition loads and commits its own state in each micro-batch, however few
    rows it has.  The checkpoint keeps the number of its first run.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    needed = shuffle_partitions(folder_bytes(spark, path), spark.sparkContext.defaultParallelism)
    spark.conf.set(setting, str(min(int(before), needed)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _append_files(df: DataFrame, path: str, checkpoint: str, trigger: Trigger, name: str) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("compression", COMPRESSION)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    return trigger.apply(writer).start()


def bronze_batch_writer(spark: SparkSession, path: str, large: int = LARGE_BATCH_ROWS):
    """foreachBatch function landing each record of one topic once, however late it arrives.

    Copies within the batch collapse; stored rows are compared only within the
    offsets the batch spans, which Parquet statistics prune to few files.  In a
    large batch only records that occur again are shuffled.
    """
    table = BatchAppendTable(spark, path)
    record = ["partition", "offset"]

    def write(batch: DataFrame, batch_id: int) -> None:
        low, high, rows = batch.agg(F.min("offset"), F.max("offset"), F.count("*")).first()
        stored = table.read(before=batch_id, schema=BRONZE)
        if stored is not None:
            stored = stored.select(*record).filter(F.col("offset").between(low, high))
        if rows >= large:
            landed = keep_new(batch, stored, record, land_once)
        else:
            # In this order the join's shuffle also serves to collapse copies.
            landed = land_once(batch if stored is None else batch.join(stored, record, "left_anti"))
        table.append(bronze_records(landed), batch_id)

    return write


def start_bronze(feed: DataFrame, lake: Lakehouse, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Land each bus record once into bronze, payload parsed; no record is too late."""
    writer = (
        feed.writeStream.foreachBatch(bronze_batch_writer(feed.sparkSession, lake.bronze))
        .option("checkpointLocation", lake.checkpoint("bronze"))
        .queryName("bronze")
    )
    return trigger.apply(writer).start()


def start_quarantine(spark: SparkSession, lake: Lakehouse, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Maintain quarantine from bronze as it grows (stateless)."""
    bronze = read_table_stream(spark, lake.bronze, BRONZE)
    return _append_files(
        quarantine(flag_events(bronze)), lake.quarantine, lake.checkpoint("quarantine"), trigger,
        "quarantine",
    )


def start_clean_watermarked(spark: SparkSession, lake: Lakehouse, trigger: Trigger = Trigger(),
                            delay: str = CLEAN_WATERMARK_DELAY, files_per_batch: int | None = None) -> StreamingQuery:
    """Clean events with an event-time watermark and deduplication by id within it.

    State stays bounded: an id is forgotten once the watermark passes it, and
    valid rows at or behind the watermark are dropped (reported as
    ``numRowsDroppedByWatermark`` in the query progress).  Rows without an
    event time pass.
    """
    bronze = read_table_stream(spark, lake.bronze, BRONZE, files_per_batch)
    valid = valid_events(flag_events(bronze))
    deduped = valid.withWatermark("event_ts", delay).dropDuplicatesWithinWatermark(["event_id"])
    written = deduped.observe(WRITTEN_METRIC, F.count(F.lit(1)).alias("rows"))
    with _partitions_for(spark, lake.bronze):
        return _append_files(written, lake.clean, lake.checkpoint("clean"), trigger, "clean")


def clean_batch_writer(spark: SparkSession, path: str, source: str | None = None, large: int = LARGE_TABLE_BYTES):
    """foreachBatch function keeping the first arrival per event id over all batches.

    Within a micro-batch the first row by (broker time, partition, offset)
    wins; ids already stored by an earlier batch are dropped with an anti-join
    on the id column only.  Each batch writes its own folder once.  Once the
    table ``source`` that the events come from holds ``large`` bytes, only events
    whose id occurs again are shuffled, and stored ids stay where they are.
    """
    table = BatchAppendTable(spark, path)

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = table.read(before=batch_id, schema=CLEAN)
        if source is not None and folder_bytes(spark, source) >= large:
            first = keep_new(batch, earlier, ["event_id"], deduplicate_events)
        else:
            first = deduplicate_events(batch)
            if earlier is not None:
                first = first.join(earlier.select("event_id"), "event_id", "left_anti")
        table.append(first.select(*CLEAN.fieldNames()), batch_id)

    return write


def start_clean(spark: SparkSession, lake: Lakehouse, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Clean events, deduplicated over every earlier run, not a time window."""
    bronze = read_table_stream(spark, lake.bronze, BRONZE)
    valid = valid_events(flag_events(bronze))
    writer = (
        valid.writeStream.foreachBatch(clean_batch_writer(spark, lake.clean, lake.bronze))
        .option("checkpointLocation", lake.checkpoint("clean"))
        .queryName("clean")
    )
    return trigger.apply(writer).start()


def start_stock(spark: SparkSession, lake: Lakehouse, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Running stock over the clean table, replaced in full by each micro-batch.

    Micro-batch ``n`` adds its movements to the newest snapshot before ``n`` and
    commits the result as snapshot ``n``, so a retry gives the same stock.  The
    snapshots hold all there is to know, so the stream keeps no state: no row is
    too late and no group is evicted.
    """
    clean = read_table_stream(spark, lake.clean, CLEAN)
    snapshots = lake.stock_snapshots(spark)

    def step(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in snapshots.batches():
            snapshots.commit(with_movements(snapshots.read(before=batch_id), batch), batch_id)

    writer = clean.writeStream.foreachBatch(step).option("checkpointLocation", lake.checkpoint("stock")).queryName("stock")
    return trigger.apply(writer).start()


def start_dimension(spark: SparkSession, lake: Lakehouse, trigger: Trigger = Trigger()) -> StreamingQuery:
    """One type-2 step per micro-batch of clean events.

    The dimension must hold a snapshot (the seed) before the first batch;
    micro-batch ``n`` builds on the newest snapshot before ``n + 1`` and
    commits snapshot ``n + 1``, so a retry gives the same dimension.
    """
    clean = read_table_stream(spark, lake.clean, CLEAN)
    snapshots = lake.dimension_snapshots(spark)

    def step(batch: DataFrame, batch_id: int) -> None:
        target = batch_id + 1
        if target in snapshots.batches():
            return
        snapshots.commit(scd2_apply(snapshots.read(before=target), batch), target)

    writer = (
        clean.writeStream.foreachBatch(step)
        .option("checkpointLocation", lake.checkpoint("dimension"))
        .queryName("dimension")
    )
    return trigger.apply(writer).start()


def start_reparse(spark: SparkSession, lake: Lakehouse, target: str, checkpoint_name: str = "bronze_reparsed",
                  trigger: Trigger = Trigger()) -> StreamingQuery:
    """Re-parse the kept payload of bronze under the newer schema into a new table.

    Reads bronze as a stream with its own checkpoint and appends to ``target``;
    the old table is only read.
    """
    bronze = read_table_stream(spark, lake.bronze, BRONZE)
    return _append_files(reparse(bronze), target, lake.checkpoint(checkpoint_name), trigger, checkpoint_name)


class _Counts(StreamingQueryListener):
    """Sums over every batch of a run; a query itself remembers only its latest ones."""

    def __init__(self) -> None:
        self.of_run: dict[str, Counter] = defaultdict(Counter)
        self.ended: Queue[str] = Queue()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        written = progress.observedMetrics.get(WRITTEN_METRIC)
        self.of_run[str(progress.runId)].update(
            rows_read=progress.numInputRows,
            rows_written=written["rows"] if written else 0,
            dropped_by_watermark=sum(op.numRowsDroppedByWatermark for op in progress.stateOperators),
        )

    def onQueryTerminated(self, event) -> None:
        self.ended.put(str(event.runId))


def run_counted(spark: SparkSession, start: Callable[[], StreamingQuery]) -> Counter:
    """Run an ``availableNow`` query to its end and count its rows.

    Returns ``rows_read``, ``rows_written`` and ``dropped_by_watermark`` over
    all batches of the run.
    """
    counts = _Counts()
    spark.streams.addListener(counts)
    try:
        query = run(start())
        while counts.ended.get() != str(query.runId):
            pass
        return counts.of_run[str(query.runId)]
    finally:
        spark.streams.removeListener(counts)


def stored_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of a table written by a file sink or batch-id folders."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
