"""Session settings sized to the input, for cluster runs.

Spark plans every shuffle with ``spark.sql.shuffle.partitions`` partitions
before adaptive execution coalesces small ones, so the initial count must be
large enough that no partition outgrows executor memory at the largest
input.  These helpers derive it from the input size and the cluster's cores;
a setting the cluster already made is left alone.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 128 * 1024 * 1024
# Decoded rows are wider than compressed Parquet; a shuffle of parsed events
# carries roughly this many bytes per stored byte.
SHUFFLE_EXPANSION = 3.0
# Spark's driver tracks every map output per partition; beyond this many, partitions grow instead.
MAX_SHUFFLE_PARTITIONS = 50_000


def shuffle_partitions(input_bytes: int, cores: int) -> int:
    """Enough partitions for about 128 MB each after decoding, at least two per core, at most ``MAX_SHUFFLE_PARTITIONS``."""
    by_size = math.ceil(input_bytes * SHUFFLE_EXPANSION / TARGET_PARTITION_BYTES)
    return min(max(2 * cores, by_size), MAX_SHUFFLE_PARTITIONS)


def recommended_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings for one run over ``input_bytes`` of stored tables on ``cores`` cores."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions(input_bytes, cores)),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Streaming state of the record-key and event-id dedup and of stock
        # grows with the key count; RocksDB keeps it off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total stored bytes under a folder (one listing call through the cluster's file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def apply_settings(spark: SparkSession, settings: dict[str, str], keep_existing: tuple[str, ...] = ()) -> None:
    """Set each runtime setting, except those in ``keep_existing`` that the session already has."""
    for key, value in settings.items():
        if key in keep_existing and spark.conf.get(key, None) is not None:
            continue
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings (fixed at start-up) cannot change in a running session.
            continue
