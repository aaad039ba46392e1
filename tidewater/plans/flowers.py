"""Flower measurements from CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.csv import csv_scan_typed

SCHEMA = "flower_id long, sepal_length float, sepal_width float, petal_length float, petal_width float, species string"


def load_flowers(spark: SparkSession, path: str) -> DataFrame:
    """The measurements in the CSV files under ``path``, typed; cells that are no numbers are null."""
    return csv_scan_typed(spark, path, SCHEMA)
