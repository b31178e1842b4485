"""Settings that entry points give to a session that they did not build."""

from __future__ import annotations

import pytest

from kirana import entrypoints, session

WIDE = {"spark.sql.files.maxPartitionBytes": "128m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"}


@pytest.mark.parametrize("name", [
    "check_foreign_keys",
    "check_primary_keys",
    "quality_report",
    "seller_performance",
    "best_sellers",
    "sales_by_category",
    "frequently_bought_together",
])
def test_tasks_hold_little_in_any_session(spark, tiny_dir, name):
    for key, value in WIDE.items():
        spark.conf.set(key, value)
    getattr(entrypoints, f"run_{name}")(spark, tiny_dir)
    assert [int(spark.conf.get(key).rstrip("m")) <= 16 for key in WIDE] == [True, True]


@pytest.mark.parametrize("name", ["frequently_bought_together", "best_sellers", "sales_by_category"])
def test_shuffles_of_larger_tables_begin_with_more_partitions(spark, tiny_dir, monkeypatch, name):
    def partitions():
        getattr(entrypoints, f"run_{name}")(spark, tiny_dir)
        return int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum"))

    assert partitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(session, "PARTITION_BYTES", 1000)
    assert partitions() > 100
