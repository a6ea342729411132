"""Landing delivered extracts as CSV files.

Each present extract is written as one CSV text file (header first, every
line unchanged) under ``{landing}/landed_at=<time>/report_id=<id>/file_name=<name>/``.
A new landing never deletes an earlier one: readers take the latest
``landed_at`` of each extract, so landing a report again supersedes it.
A requested extract the report lacks is reported as failed and the other
extracts are still landed.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.sources.report_files import EXTRACT_NAMES, FILE_KEY, extract_lines, requested_extracts


def land_extracts(report_lines: DataFrame, landing_dir: str, names: list[str] | None = None) -> DataFrame:
    """Write every present extract to the landing folder; returns a status per report and requested name."""
    names = names or EXTRACT_NAMES
    landed_at = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time_ns() % 1_000_000_000:09d}"
    lines = extract_lines(report_lines.where(F.col("file_name").isin(names)))
    # One task per extract keeps each extract in one file; the sort already
    # satisfies the writer's partition ordering, so line order is kept.
    (lines.repartition(*FILE_KEY).sortWithinPartitions(*FILE_KEY, "line_no")
     .select(*FILE_KEY, "line")
     .write.mode("errorifexists").partitionBy(*FILE_KEY).text(f"{landing_dir.rstrip('/')}/landed_at={landed_at}"))
    written = lines.groupBy(*FILE_KEY).agg(F.count_if(F.col("line_no") > 0).alias("rows"))
    return (requested_extracts(report_lines, names).join(written, FILE_KEY, "left")
            .select(*FILE_KEY,
                    F.when(F.col("rows").isNull(), F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The latest landed copy of every extract: (report_id, file_name, path)."""
    files = (spark.read.text(landing_dir)
             .select("landed_at", *FILE_KEY, F.col("_metadata.file_path").alias("path")).distinct())
    latest = Window.partitionBy(*FILE_KEY).orderBy(F.col("landed_at").desc())
    return (files.withColumn("_r", F.dense_rank().over(latest)).where(F.col("_r") == 1)
            .select(*FILE_KEY, "path"))
