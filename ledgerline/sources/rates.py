"""The currency rate table (US dollars per unit of each currency)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.curate import checked_rates


def read_rates_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rate table from CSV with header ``codigo_moneda,pais,factor_usd``.

    The factor is cast under ANSI rules, so a non-numeric factor fails the read.
    """
    raw = spark.read.option("header", True).schema("codigo_moneda STRING, pais STRING, factor_usd STRING").csv(path)
    return raw.select("codigo_moneda", "pais", F.col("factor_usd").cast("double").alias("factor_usd"))


def scan_fx_rates(rates: DataFrame) -> DataFrame:
    """One factor per currency code, exactly as written; fails on conflicting, missing or
    non-numeric factors. Zero and negative factors are kept unchecked."""
    return checked_rates(rates)
