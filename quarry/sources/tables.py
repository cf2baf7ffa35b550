"""Table readers and writers.

Tables are Parquet folders addressed by path, so the same code runs against a
local folder, HDFS or an object store.  Writers of tables never delete anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of a folder of Parquet tables (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def read_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
             header: bool = True, mode: str = "FAILFAST", null_value: str | None = None) -> DataFrame:
    """Read delimited text with a declared schema.

    A leading byte-order mark and blank lines never produce rows or column names.
    ``mode='FAILFAST'`` makes a malformed line fail the read instead of becoming NULL.
    """
    reader = (spark.read.schema(schema)
              .option("header", str(header).lower())
              .option("sep", sep)
              .option("mode", mode)
              .option("encoding", "UTF-8")
              .option("multiLine", "false")
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_positional_csv(spark: SparkSession, path: str, schema: StructType, line_breaks: bool = False) -> DataFrame:
    """Headerless CSV whose fields belong to the columns of ``schema`` by position.

    Adds ``unreadable``, the text of a line that doesn't fit the schema and null for others, and the name of its
    ``file``.  Quoted fields keep their spaces and carriage returns.  ``line_breaks`` allows line feeds in them,
    at the price of one task for each file.
    """
    declared = StructType([*schema.fields, StructField("unreadable", StringType())])
    lines = (spark.read.schema(declared)
             .option("header", "false")
             .option("mode", "PERMISSIVE")
             .option("columnNameOfCorruptRecord", "unreadable")
             .option("encoding", "UTF-8")
             .option("multiLine", str(line_breaks).lower())
             .option("lineSep", "\n")
             .option("escape", '"')
             .option("ignoreLeadingWhiteSpace", "false")
             .option("ignoreTrailingWhiteSpace", "false")
             .csv(path))
    return lines.withColumn("file", F.col("_metadata.file_path"))


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    """Write CSV, keeping leading and trailing spaces of text exactly."""
    (df.write.mode(mode)
       .option("header", str(header).lower())
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def create_table(df: DataFrame, path: str, mode: str = "ignore") -> None:
    """Create a table from ``df``; ``mode='ignore'`` keeps an existing table untouched."""
    df.write.mode(mode).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows; the target is created on first use and prior rows are never rewritten."""
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str, required: list[str] | None = None) -> None:
    """Replace a table's whole contents with ``df``.

    Required columns are checked in one aggregate pass before anything is written,
    so a bad input fails the run and leaves the previous contents in place.  The new
    contents are written beside the table and take its place when they are complete; the
    old ones stay beside it as ``<path>.before-<run>``.
    """
    if required:
        bad = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
        missing = {c: bad[c] for c in required if bad[c]}
        if missing:
            raise ValueError(f"required fields missing: {missing}")
    path, run = path.rstrip("/"), uuid.uuid4().hex[:12]
    df.write.parquet(f"{path}.next-{run}")
    jvm = df.sparkSession._jvm
    current, after, before = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{path}.next-{run}", f"{path}.before-{run}"))
    files = current.getFileSystem(df.sparkSession._jsc.hadoopConfiguration())
    if files.exists(current) and not files.rename(current, before):
        raise OSError(f"{path} could not be set aside")
    if not files.rename(after, current):
        files.rename(before, current)
        raise OSError(f"{path} could not be replaced")


def stamp(run_ts) -> str:
    """Run stamp ``ddMMyyyyHHmmss`` of a datetime passed in by the caller."""
    return run_ts.strftime("%d%m%Y%H%M%S")
