"""Price histories kept as a log of opened versions.  All rows here are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from larder.operators import price_steps as S
from larder.operators.history import scd2_apply_latest, seed_dimension
from larder.plans.history_queries import apply_days, dim_current_prices, rebuild_price_history
from larder.plans.workspace import new_run_folder
from larder.sources.store import BatchAppendTable

DAY = datetime(2026, 3, 1)
LATEST = "batch_id int, product_id string, product_description string, unit_price double, event_ts timestamp"


def _rows(df):
    return sorted(map(repr, df.collect()))


def _updates(spark):
    """Late, repeated, equal-time, NaN and first-ever prices over five days."""
    at = [DAY + timedelta(hours=h) for h in range(9)]
    nan = float("nan")
    return spark.createDataFrame([
        (1, "a", "mug", 2.0, at[3]), (2, "a", "mug", 2.0, at[6]), (3, "a", "cup", 3.0, at[5]), (4, "a", "old", 9.0, at[1]),
        (5, "a", "cup", 4.0, at[5]), (1, "b", None, nan, at[2]), (2, "b", None, nan, at[4]), (3, "b", "x", 1.0, at[4]),
        (2, "new", "y", 5.0, at[1]), (4, "new", "y", 6.0, at[0]), (5, "new", "z", 6.0, at[8]),
    ], LATEST)


def test_days_in_one_pass_equal_one_step_after_another(spark):
    seed = seed_dimension(spark.createDataFrame(
        [("a", "mug", "1.5"), ("b", None, "junk"), ("c", "jar", "7")], "StockCode string, description string, unit_price string"
    ))
    latest, expected = _updates(spark), seed
    for day in range(1, 6):
        expected = scd2_apply_latest(expected, latest.filter(f"batch_id = {day}").drop("batch_id"))
    log = BatchAppendTable(spark, new_run_folder(spark, "price-steps") + "/log")
    apply_days(log, seed, latest.filter("batch_id <= 2"))
    assert log.batches() == [0, 1, 2]
    apply_days(log, seed, latest)
    after = _rows(S.history(log.read(numbered=True)))
    assert after == _rows(expected)
    apply_days(log, seed, latest)  # retried days
    assert log.batches() == [0, 1, 2, 3, 4, 5] and _rows(S.history(log.read(numbered=True))) == after


def test_a_day_that_opens_nothing_is_committed_and_no_updates_leave_the_seed(spark):
    seed = seed_dimension(spark.createDataFrame([("a", "mug", "2")], "StockCode string, description string, unit_price string"))
    log = BatchAppendTable(spark, new_run_folder(spark, "price-steps") + "/log")
    apply_days(log, seed, _updates(spark).limit(0))
    assert log.batches() == [0]
    apply_days(log, seed, _updates(spark).filter("product_id = 'a' AND batch_id = 1"))
    assert log.batches() == [0, 1] and _rows(S.history(log.read(numbered=True))) == _rows(seed)


def test_rebuilt_history_ends_with_the_current_prices(spark, tables):
    rebuilt = rebuild_price_history(spark, tables).filter("is_current").select("product_id", "unit_price")
    assert _rows(rebuilt) == _rows(dim_current_prices(spark, tables).select("product_id", "unit_price"))
