"""Delivered CSV report files, found under a folder and read line by line.

Lines keep their text; checks and types come later and go by each file's own
header (see :mod:`martforge.sources.report_files`), so files with different
columns can be read together, which one schema for all of them would not allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.operators.joins import lookup_join, materialize


def _decoded(path: str) -> str:
    """SQL for a file path as the file system knows it; Spark lists paths with special characters encoded."""
    return f"url_decode(replace({path}, '+', '%2B'))"


def report_folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every CSV file under ``path``: ``report_id``, ``file_name``, ``line_no``, ``line``.

    A report's id is the path from ``path`` to the folder that holds its files. Lines are numbered from 0
    in file order; a large file is read and numbered in several parts. Lines end in a line feed, before
    which one carriage return is dropped, so a quoted field can't contain a line break. A byte-order mark is
    dropped too. An empty file has no lines and so counts as missing.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    root = root.getFileSystem(spark._jsc.hadoopConfiguration()).resolvePath(root).toUri().getPath().rstrip("/")
    scanned = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(path)
               .select("value", F.expr(_decoded("_metadata.file_path")).alias("path"), F.col("_metadata.file_block_start").alias("block"),
                       F.monotonically_increasing_id().alias("place")))
    # Stored once, since another reading may cut the files in other places.
    scanned = materialize(scanned)
    blocks = scanned.groupBy("path", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = materialize(blocks.select("path", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    inside = F.substring_index(F.col("path"), f"{root}/", -1)
    line_no = (F.col("place") + F.col("shift")).cast("int")
    line = F.regexp_replace("value", "\r$", "")
    return lookup_join(scanned, blocks, ["path", "block"]).select(
        F.regexp_replace(inside, "/?[^/]*$", "").alias("report_id"), F.substring_index("path", "/", -1).alias("file_name"),
        line_no.alias("line_no"), F.when(line_no == 0, F.regexp_replace(line, "^\ufeff", "")).otherwise(line).alias("line"))
