"""Each query equals its reference SQL on the stored tables (sf0.01)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from larder.plans import history_queries as hq
from larder.plans import reference_sql as R
from tests.conftest import assert_same_rows, duckdb_rows, normalise


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stock_value_matches_reference_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = hq.stock_value_by_warehouse(spark, tables).withColumn("stock_value", F.round("stock_value", 2))
    assert_same_rows(found, R.STOCK_VALUE_BY_WAREHOUSE, tables)


def test_price_history_page_keeps_its_order(spark, tables):
    got = hq.price_history_first30(spark, tables).collect()
    _, want = duckdb_rows(R.PRICE_HISTORY_FIRST30, tables)
    assert [normalise([r]) for r in got] == [normalise([r]) for r in want]
