"""Command-line jobs, for ``spark-submit`` or ``python -m larder.cli``.

    build      --tables DIR --out DIR   whole batch build, then all checks; exit 1 on a failed check
    reference  --lines DIR  --out DIR   clean retail lines, write catalogue and warehouse CSV files
    stream     --tables DIR --out DIR   run the chained streams once (process the backlog, stop)
    refresh    --tables DIR --out DIR --day DATE   the same as a daily run, with a line in the log of runs

The session is taken from the environment (``spark-submit`` settings); shuffle
partitions and adaptive execution are sized to the input folder
(:mod:`larder.sizing`) unless the cluster already set them, and the session
time zone is pinned to UTC for event times.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date

from pyspark.sql import SparkSession

from larder.plans.batch_build import build_and_check
from larder.plans.catalogue_queries import prepare_reference_data
from larder.plans.lakehouse import Lakehouse
from larder.plans.quality_report import ChecksFailed, raise_on_failure
from larder.sizing import apply_settings, folder_bytes, recommended_settings
from larder.sources.tables import PRODUCT_SEED, RETAIL_LINES, read_feed, read_table, table_path
from larder.streaming import jobs as J
from larder.streaming.queries import run_chain
from larder.streaming.refresh import refresh, refresh_log, register


def _session(input_folder: str) -> SparkSession:
    spark = SparkSession.builder.appName("larder").getOrCreate()
    cores = spark.sparkContext.defaultParallelism
    settings = recommended_settings(folder_bytes(spark, input_folder), cores)
    # Partition counts and the state store follow the input; a cluster that
    # chose its own keeps them.
    apply_settings(spark, settings, keep_existing=(
        "spark.sql.shuffle.partitions", "spark.sql.streaming.stateStore.providerClass",
    ))
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="larder")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("build", "stream", "refresh"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--out", required=True)
    p.add_argument("--day", required=True, type=date.fromisoformat, help="day the run is logged under, as 2026-03-01")
    p = sub.add_parser("reference")
    p.add_argument("--lines", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = _session(args.lines if args.job == "reference" else args.tables)
    if args.job == "build":
        report = build_and_check(
            spark, read_feed(spark, args.tables), read_table(spark, args.tables, PRODUCT_SEED),
            Lakehouse(args.out), register=True,
        )
        report.show(truncate=False)
        try:
            raise_on_failure(report)
        except ChecksFailed as failure:
            print(failure, file=sys.stderr)
            return 1
    elif args.job == "reference":
        stats, products, warehouses = prepare_reference_data(
            spark, read_table(spark, args.lines, RETAIL_LINES), args.out
        )
        stats.show()
    else:
        feed = J.read_feed_stream(spark, table_path(args.tables, "inventory_feed"))
        lake, catalogue = Lakehouse(args.out).current(spark), read_table(spark, args.tables, PRODUCT_SEED)
        if args.job == "refresh":
            refresh(spark, feed, catalogue, lake, args.day)
            refresh_log(spark, lake).show()
        else:
            run_chain(spark, feed, lake, catalogue)
        register(spark, lake)
    return 0


if __name__ == "__main__":
    sys.exit(main())
