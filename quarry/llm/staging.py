"""Intermediate tables of one run, written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.session import scratch_path


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as a table of this run and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the steps before
    them, and a table that several later steps read is computed once.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def body(column: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
