"""Renamed columns, and the exit status and arguments of command-line jobs."""

from __future__ import annotations

from datetime import date

import pytest

from larder import cli
from larder.plans.maintenance import rename_stored_column
from larder.sources.store import SnapshotTable


def test_a_renamed_column_keeps_its_values_and_place(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"))
    table.commit(spark.createDataFrame([("a", None, 1.5), ("b", "MUG", None)], "id string, descripton string, price double"), 0)
    for _ in range(2):  # a second run changes nothing
        renamed = rename_stored_column(table, "descripton", "description")
        assert renamed.columns == ["id", "description", "price"]
        assert sorted(map(tuple, renamed.collect())) == [("a", None, 1.5), ("b", "MUG", None)]
        assert table.batches() == [0, 1]
    with pytest.raises(ValueError):
        rename_stored_column(SnapshotTable(spark, str(tmp_path / "none")), "a", "b")


@pytest.mark.parametrize(("violations", "status"), [(0, 0), (3, 1)])
def test_a_build_with_a_failed_check_exits_with_an_error(spark, small_tables, tmp_path, monkeypatch, violations, status):
    report = spark.createDataFrame([("unique", violations, violations == 0)], "check_name string, violations long, passed boolean")
    monkeypatch.setattr(cli, "_session", lambda folder: spark)
    monkeypatch.setattr(cli, "build_and_check", lambda *args, **kwargs: report)
    assert cli.main(["build", "--tables", small_tables, "--out", str(tmp_path)]) == status


def test_refresh_is_logged_under_its_day(spark, small_tables, tmp_path, monkeypatch):
    days = []
    monkeypatch.setattr(cli, "_session", lambda folder: spark)
    monkeypatch.setattr(cli, "refresh", lambda spark, feed, catalogue, lake, day: days.append(day))
    monkeypatch.setattr(cli, "refresh_log", lambda spark, lake: spark.range(1))
    monkeypatch.setattr(cli, "register", lambda spark, lake: None)
    assert cli.main(["refresh", "--tables", small_tables, "--out", str(tmp_path), "--day", "2026-03-01"]) == 0
    assert days == [date(2026, 3, 1)]
