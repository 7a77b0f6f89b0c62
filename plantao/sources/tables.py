"""Reading the stored tables and landed inputs of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plantao.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """The tables of one data folder, read on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
