"""The batch layers of the feed, each built from the one before as a lazy plan."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from larder.operators.bronze import bronze_from_feed, bronze_records
from larder.operators.quality import clean_events, flag_events, quarantine
from larder.operators.stock import low_stock_alerts, quarantine_summary, stock_levels
from larder.sources.tables import read_feed


@dataclass(frozen=True)
class FeedLayers:
    """Lazy bronze, silver and gold DataFrames over one feed."""

    bronze: DataFrame
    flagged: DataFrame
    quarantine: DataFrame
    clean: DataFrame

    @property
    def stock(self) -> DataFrame:
        return stock_levels(self.clean)

    @property
    def alerts(self) -> DataFrame:
        return low_stock_alerts(self.stock)

    @property
    def summary(self) -> DataFrame:
        return quarantine_summary(self.quarantine)


def layers_from_bronze(bronze: DataFrame) -> FeedLayers:
    flagged = flag_events(bronze)
    return FeedLayers(
        bronze=bronze,
        flagged=flagged,
        quarantine=quarantine(flagged),
        clean=clean_events(flagged),
    )


def feed_layers(spark: SparkSession, folder: str) -> FeedLayers:
    """All layers of the feed stored in ``folder``.

    Copies of a record share its event id, so the clean table, which keeps one
    row per id, is built without first landing each record once.
    """
    feed = read_feed(spark, folder)
    layers = layers_from_bronze(bronze_from_feed(feed))
    return replace(layers, clean=clean_events(flag_events(bronze_records(feed))))
