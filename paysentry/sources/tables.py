"""Explicit-schema scans of the payment, scored, model and node tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside a data folder.
Reading with the declared schema keeps types stable whatever the files infer,
and Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysentry.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def scored_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_payments")


def forest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forest_models")


def forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forest_nodes")
