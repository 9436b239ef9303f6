"""Writing several named outputs of one result in a single pass."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def write_split(df: DataFrame, folder: str, column: str, values: list[str],
                fmt: str = "parquet") -> dict[str, str]:
    """Write ``df`` to one sub-folder per value of ``column`` (``<folder>/<column>=<value>``).

    One job writes every output (``partitionBy``), and a rerun replaces the
    outputs.  Values without rows still get an empty output with the schema.
    Returns the folder of each value.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").partitionBy(column).format(fmt).save(folder)
    outputs = {v: os.path.join(folder, f"{column}={v}") for v in values}
    empty = df.drop(column).limit(0)
    for v, path in outputs.items():
        if not path_exists(spark, path):
            empty.write.mode("overwrite").format(fmt).save(path)
    return outputs


def read_split(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Read every output written by :func:`write_split`, with the split column restored."""
    return spark.read.option("basePath", folder).format(fmt).load(folder)


def write_lines(lines: DataFrame, folder: str, column: str = "line") -> str:
    """Write one text line per row (UTF-8); a rerun replaces the folder's content."""
    lines.select(F.col(column).alias("value")).write.mode("overwrite").text(folder)
    return folder


def write_file_lines(lines: DataFrame, folder: str) -> str:
    """Write ``value`` of rows ``file_name, line_no, value`` as text lines, one folder and file per ``file_name``.

    Lines keep their order, so :func:`read_file_lines` can tell their numbers, which start at 1 and
    have no gaps.  A rerun replaces the folder's content.
    """
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "value").write.mode("overwrite").partitionBy("file_name").text(folder))
    return folder


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rows ``file_name, line_no, value`` of the lines that :func:`write_file_lines` wrote."""
    if not partition_values(spark, folder, "file_name"):
        return spark.createDataFrame([], "file_name string, line_no int, value string")
    pieces = F.split("value", "\n", -1)
    # The last piece follows the final line break and is no line.
    return (spark.read.text(folder, wholetext=True)
            .select(F.col("file_name").cast("string"), F.posexplode(F.slice(pieces, 1, F.size(pieces) - 1)))
            .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), F.col("col").alias("value")))


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Values of ``column`` that have a ``<column>=<value>`` folder under ``folder``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    prefix = f"{column}="
    return sorted(s.getPath().getName()[len(prefix):] for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))
