"""Reading text files line by line, in a named character set, with exact line numbers.

In batch, a file is read by ranges of bytes, so that one large file is shared by many tasks.  Each
range is numbered on its own, and the line counts of the ranges before it are added.  Lines come back
exactly: only line feeds part them, and what Spark's reader leaves out (a byte-order mark, an empty last
line, an empty file's one line) is restored from the difference between a file's size and its lines.

As a stream, each new file is read whole as one row, so there a file must stay below 2 GB.
"""

from __future__ import annotations

from fnmatch import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
RAW_SCHEMA = StructType([StructField("value", StringType())])


def folder_path(spark: SparkSession, folder: str) -> str:
    """The path part of ``folder`` once qualified, as it appears inside ``_metadata.file_path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    return p.getFileSystem(conf).makeQualified(p).toUri().getRawPath().rstrip("/")


def _file_name(path: Column, root: str) -> Column:
    """A file's path below ``root``, the folder's path part."""
    return F.regexp_replace(path, "^[^/]*/*\\Q" + root.lstrip("/") + "/\\E", "")


def _tiny_files(spark: SparkSession, folder: str, pattern: str | None) -> list[tuple[str, int]]:
    """Paths and sizes of files that hold nothing, or as much as a byte-order mark; Spark lists no lines of some."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files, found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True), []
    while files.hasNext():
        status = files.next()
        if status.getLen() in (0, len(BYTE_ORDER_MARK)):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")) and (pattern is None or fnmatch(name, pattern)):
                found.append((status.getPath().toUri().getRawPath(), status.getLen()))
    return found


def split_file_lines(files: DataFrame, root: str, charset: str = "UTF-8") -> DataFrame:
    """Rows ``file_name, line_no, value`` from rows of whole-file content ``value`` + ``path``.

    ``file_name`` is the file's path below ``root`` (the folder's path part).
    """
    text = F.decode(F.col("value").cast("binary"), charset)
    return (files.select(_file_name(F.col("path"), root).alias("file_name"), F.posexplode(F.split(text, "\n", -1)))
            .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"),
                    F.col("col").alias("value")))


def read_text_files(spark: SparkSession, folder: str, charset: str = "UTF-8",
                    pattern: str | None = None, ended: bool = False) -> DataFrame:
    """One row per line of every file under ``folder``: ``file_name`` (relative), ``line_no``, ``value``.

    ``charset`` is any Java character-set name (``UTF-8``, ``ISO-8859-1``, ...) in which a line feed is
    one byte.  A file's lines are the pieces between line feeds, so lines joined by line
    feeds (with no final one) read back exactly, empty lines included.  An empty file is one empty line.
    With ``ended``, a line feed ends a line instead of parting two, so nothing follows a final one.
    """
    reader = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    root, at = folder_path(spark, folder), F.monotonically_increasing_id()
    lines = reader.text(folder).select(
        _file_name(F.col("_metadata.file_path"), root).alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("size"), F.col("value").cast("binary").alias("value"), at.alias("at"))
    whole, earlier = Window.partitionBy("file_name"), Window.partitionBy("file_name").orderBy("block")
    blocks = (lines.groupBy("file_name", "block")
              .agg(F.min("at").alias("first"), F.count("*").alias("held"), F.sum(F.octet_length("value")).alias("bytes"),
                   F.first("size").alias("size"))
              .withColumn("before", F.sum("held").over(earlier) - F.col("held"))
              .withColumn("all", F.sum("held").over(whole))
              # What the file holds beyond its lines and the line feeds between them.
              .withColumn("more", F.col("size") - F.sum("bytes").over(whole) - F.col("all") + 1))
    mark = F.lit(BYTE_ORDER_MARK)
    number = F.col("at") - F.col("first") + F.col("before") + 1
    marked = (number == 1) & (F.col("more") >= len(BYTE_ORDER_MARK))
    numbered = (lines.drop("size").join(blocks.select("file_name", "block", "first", "before", "more"), ["file_name", "block"])
                .select("file_name", number.alias("line_no"), F.when(marked, F.concat(mark, "value")).otherwise(F.col("value")).alias("value")))
    ends = (blocks.where((F.col("before") + F.col("held") == F.col("all")) & F.col("more").isin(1, 1 + len(BYTE_ORDER_MARK)))
            .select("file_name", (F.col("all") + 1).alias("line_no"), F.lit(b"").alias("value")))
    found = numbered if ended else numbered.unionByName(ends)
    tiny = [(path, size) for path, size in _tiny_files(spark, folder, pattern) if size or not ended]
    if tiny:
        rows = spark.createDataFrame(tiny, "path string, size long").select(
            _file_name(F.col("path"), root).alias("file_name"), F.lit(1).cast("long").alias("line_no"),
            F.when(F.col("size") > 0, mark).otherwise(F.lit(b"")).alias("value"))
        found = found.unionByName(rows.join(blocks, "file_name", "left_anti"))
    return found.select("file_name", F.col("line_no").cast("int").alias("line_no"), F.decode("value", charset).alias("value"))


def read_text_stream(spark: SparkSession, folder: str, charset: str = "UTF-8",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing under ``folder`` as a stream of ``file_name, line_no, value`` rows.

    Each new file is taken once (tracked in the query's checkpoint), whole, in
    order of modification time.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(folder, wholetext=True).select(
        "value", F.col("_metadata.file_path").alias("path"))
    return split_file_lines(files, folder_path(spark, folder), charset)
