"""Reading the tables a job works on: one Parquet file or folder per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavelake.session import table_path


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def star(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(measurements, galaxies, detectors, astrophysicists)."""
    return (load(spark, root, "measurements"), load(spark, root, "galaxies"),
            load(spark, root, "detectors"), load(spark, root, "astrophysicists"))
