"""Continuous loading of delivered reports into the stage tables.

Deliveries arrive as folders of report lines (``report_id``, ``file_name``,
``line_no``, ``line``). After a delivery folder is complete, the sender adds
one arrival notice (``report_id``, ``path``) to the arrivals folder; the
stream reads the notices, so a half-written delivery is never picked up.
Each micro-batch loads all reports that arrived by then together, exactly as a batch load does; a
report the manifest lists as loaded is skipped, also after a restart, and a
batch that is retried after a failure replaces its own partial rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from martforge.plans.loading import load_report
from martforge.plans.warehouse import Warehouse
from martforge.schemas import REPORT_LINES

ARRIVAL_SCHEMA = StructType([StructField("report_id", StringType(), False),
                             StructField("path", StringType(), False)])


def announce_deliveries(spark: SparkSession, arrivals_dir: str, deliveries: Sequence[tuple[str, str]]) -> None:
    """Record that these deliveries (report id and path) are complete, as one small JSON file."""
    (spark.createDataFrame(deliveries, ARRIVAL_SCHEMA).coalesce(1)
     .write.mode("append").json(arrivals_dir))


def stage_append_stream(warehouse: Warehouse, arrivals_dir: str, checkpoint: str) -> StreamingQuery:
    """Load every announced delivery once; returns the running query (available-now trigger)."""
    spark = warehouse.spark
    notices = spark.readStream.schema(ARRIVAL_SCHEMA).json(arrivals_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        # One row per arrival notice in this micro-batch.
        paths = sorted({r[0] for r in batch.select("path").distinct().collect()})
        if paths:
            lines = spark.read.schema(REPORT_LINES).parquet(*paths)
            load_report(warehouse, lines, skip_loaded=True)

    return (notices.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(load).trigger(availableNow=True).start())
