"""Profiles on small frames built here, including groups without any number."""

from __future__ import annotations

import math
from ledgerline.session import new_run_dir


def _frame(spark):
    # Made-up amounts: day A has two numbers, a null and a NaN; day B has no number at all.
    rows = [("A", 25000.0), ("A", 42000.0), ("A", None), ("A", float("nan")), ("B", None), ("B", float("nan"))]
    return spark.createDataFrame(rows, "d string, v double")


def test_run_folders_live_under_the_checkpoint_folder(spark):
    assert new_run_dir(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_work_folder_without_a_checkpoint_setting(monkeypatch, spark):
    from ledgerline import session as session_module

    real_get = spark.conf.get

    def without_checkpoint(key, default=None):
        return default if key == "spark.checkpoint.dir" else real_get(key, default)

    monkeypatch.setattr(spark.conf, "get", without_checkpoint)
    first = session_module.shared_work_dir(spark)
    assert first != real_get("spark.checkpoint.dir")
    assert first == session_module.shared_work_dir(spark)
    assert session_module.new_run_dir(spark, "x").startswith(first)
