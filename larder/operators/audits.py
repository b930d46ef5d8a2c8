"""Audit queries over the bronze and silver layers.

Each returns a small DataFrame; none brings rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from larder.functions import sent_fields, utc_day
from larder.schemas import EVENT_PAYLOAD, PAYLOAD_FIELDS


def event_type_counts(bronze: DataFrame) -> DataFrame:
    """Rows per event type (NULL its own group), largest first."""
    return (
        bronze.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.col("event_type").asc_nulls_last())
    )


def duplicate_audit(bronze: DataFrame) -> DataFrame:
    """Total rows, distinct non-NULL event ids, and their difference.

    Every row with a NULL id counts as a duplicate, as do retries and re-sent ids.
    """
    return bronze.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("event_id").alias("distinct_event_ids"),
    ).withColumn("duplicate_count", F.col("total_rows") - F.col("distinct_event_ids"))


def approx_daily_distinct_events(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC broker day: exact rows and a HyperLogLog estimate of distinct event ids.

    The sketch keeps memory per day constant however many records a day holds,
    and merges partial sketches before the shuffle.
    """
    return (
        bronze.groupBy(utc_day(F.col("kafka_timestamp")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.approx_count_distinct("event_id", rsd).cast("double").alias(
                "approx_distinct_event_ids"
            ),
        )
        .withColumn(
            "approx_duplicate_share",
            F.lit(1.0) - F.col("approx_distinct_event_ids") / F.col("total_rows"),
        )
    )


def quarantine_breakdown(quarantined: DataFrame) -> DataFrame:
    """Rows per quarantine reason, largest first."""
    return (
        quarantined.groupBy("quarantine_reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.col("quarantine_reason").asc_nulls_last())
    )


def late_event_count(df: DataFrame, name: str) -> DataFrame:
    """One row counting rows flagged late; a NULL flag does not count."""
    return df.agg(F.count_if(F.coalesce(F.col("is_late"), F.lit(False))).alias(name))


def layer_counts(clean: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Row counts of the clean and quarantine tables as two labelled rows."""
    return clean.agg(F.lit("clean").alias("tbl"), F.count(F.lit(1)).alias("n")).unionByName(
        quarantined.agg(F.lit("quarantine").alias("tbl"), F.count(F.lit(1)).alias("n"))
    )


def layer_totals(bronze: DataFrame, clean: DataFrame, quarantined: DataFrame) -> DataFrame:
    """One row with the three layer counts ``bronze_n, clean_n, quarantine_n``."""
    return (
        bronze.agg(F.count(F.lit(1)).alias("bronze_n"))
        .crossJoin(clean.agg(F.count(F.lit(1)).alias("clean_n")))
        .crossJoin(quarantined.agg(F.count(F.lit(1)).alias("quarantine_n")))
    )


def reconciliation_gap(flagged: DataFrame, clean: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Explain the gap between bronze and clean plus quarantine.

    ``duplicates_removed`` counts valid rows that are not the kept first row of
    their event id; whatever else is missing is ``other_losses``.
    """
    totals = flagged.agg(
        F.count(F.lit(1)).alias("bronze_n"),
        F.count_if(~F.col("is_invalid")).alias("valid_n"),
    )
    return (
        totals.crossJoin(clean.agg(F.count(F.lit(1)).alias("clean_n")))
        .crossJoin(quarantined.agg(F.count(F.lit(1)).alias("quarantine_n")))
        .select(
            "bronze_n",
            "clean_n",
            "quarantine_n",
            (F.col("bronze_n") - F.col("clean_n") - F.col("quarantine_n")).alias("gap"),
            (F.col("valid_n") - F.col("clean_n")).alias("duplicates_removed"),
        )
        .withColumn("other_losses", F.col("gap") - F.col("duplicates_removed"))
    )


def offset_audit(feed: DataFrame, chunk: int = 1_000_000) -> DataFrame:
    """Records that never arrived or landed more than once, per topic and bus partition.

    The bus numbers the records of a partition without gaps, so an offset
    missing between the first and the last is a lost record.  Gaps are found
    within chunks of offsets, then between the chunks, so a busy partition is
    spread over many tasks.
    """
    partition = ["topic", "partition"]
    records = feed.groupBy(*partition, "offset").agg(F.count(F.lit(1)).alias("n"))
    records = records.withColumn("chunk", F.floor(F.col("offset") / chunk))
    previous = F.lag("offset").over(Window.partitionBy(*partition, "chunk").orderBy("offset"))
    missing_from = F.when(F.col("offset") > previous + 1, previous + 1)
    chunks = (
        records.withColumn("missing", missing_from)
        .groupBy(*partition, "chunk")
        .agg(
            F.sum("n").alias("landed"),
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("low"),
            F.max("offset").alias("high"),
            F.count("missing").alias("gaps"),
            F.min("missing").alias("missing"),
        )
    )
    before = F.lag("high").over(Window.partitionBy(*partition).orderBy("chunk"))
    return (
        chunks.withColumn("between", F.when(F.col("low") > before + 1, before + 1))
        .groupBy(*partition)
        .agg(
            F.sum("landed").alias("landed_rows"),
            F.sum("records").alias("record_count"),
            (F.sum("landed") - F.sum("records")).alias("repeated_rows"),
            F.min("low").alias("first_offset"),
            F.max("high").alias("last_offset"),
            (F.max("high") - F.min("low") + 1 - F.sum("records")).alias("missing_offsets"),
            (F.sum("gaps") + F.count("between")).alias("gap_count"),
            F.min(F.least("missing", "between")).alias("first_missing_offset"),
        )
    )


def conflicting_event_ids(flagged: DataFrame) -> DataFrame:
    """Ids of valid events that were sent again with different content.

    The clean table keeps the first record of an id, so a later correction is
    lost; ``kept_*`` and ``last_*`` show what it said and what was sent last.
    Rows of equal content are combined before their id is, so an id sent very
    often costs no more than its distinct contents.
    """
    arrival = F.struct("kafka_timestamp", "partition", "offset")
    contents = (
        flagged.filter(~F.col("is_invalid"))
        .groupBy(*PAYLOAD_FIELDS)
        .agg(F.count(F.lit(1)).alias("n"), F.min(arrival).alias("first"), F.max(arrival).alias("last"))
    )
    return (
        contents.groupBy("event_id")
        .agg(
            F.sum("n").alias("record_count"),
            F.count(F.lit(1)).alias("content_count"),
            F.min_by("quantity_change", "first").alias("kept_quantity"),
            F.max_by("quantity_change", "last").alias("last_quantity"),
            F.min_by("new_price", "first").alias("kept_price"),
            F.max_by("new_price", "last").alias("last_price"),
            F.min("first.kafka_timestamp").alias("first_seen"),
            F.max("last.kafka_timestamp").alias("last_seen"),
        )
        .filter("content_count > 1")
    )


def payload_schema_drift(envelope: DataFrame, declared: StructType = EVENT_PAYLOAD) -> DataFrame:
    """Fields and JSON types that producers really send, beside the declared type.

    ``envelope`` has ``raw_json`` and ``kafka_timestamp``.  Fields are found in
    the data; ``declared_type`` is NULL for those the schema does not know.
    """
    kinds = {f.name: "string" if isinstance(f.dataType, StringType) else "number" for f in declared.fields}
    known = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])
    return (
        envelope.select("kafka_timestamp", F.inline(sent_fields(F.col("raw_json"))))
        .groupBy("field", "json_type")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
        .select("field", "json_type", F.try_element_at(known, F.col("field")).alias("declared_type"), "record_count", "first_seen", "last_seen")
    )
