"""Facts maintained from the logs read as streams.

No watermark is set: a row arriving late for an earlier day still updates
that day, and nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martforge.functions import dates
from martforge.operators.facts import stored_calendar
from martforge.operators.joins import lookup_join
from martforge.plans.merge import DailySalesStore, daily_sales_state
from martforge.plans.warehouse import Warehouse


def read_log_stream(spark: SparkSession, folder: str, schema: StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files appearing in ``folder`` as a stream of log rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def activity_fact_stream(warehouse: Warehouse, activity_stream: DataFrame, calendar: DataFrame,
                         checkpoint: str, table: str = "f_activity") -> StreamingQuery:
    """Keep ``mart.<table>`` equal to the activity fact over every activity row seen.

    Rows are keyed by the fixed calendar (a stream-static join, broadcast
    after the calendar's size check) and counted per (action, date_id); each
    micro-batch publishes the complete fact, which holds one row per action
    kind and calendar day.
    """
    cal, rows = stored_calendar(calendar)
    dated = activity_stream.where(F.col("date_time").isNotNull()).withColumn("_day", dates.day_of("date_time"))
    counted = (lookup_join(dated, cal, "_day", "inner", small_rows=rows)
               .groupBy(F.col("action_id").alias("activity_id"), "date_id")
               .agg(F.count(F.lit(1)).alias("click_number")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        warehouse.replace("mart", table, batch.select("activity_id", "date_id", "click_number"))

    return (counted.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(publish).trigger(availableNow=True).start())


def daily_sales_stream(store: DailySalesStore, order_stream: DataFrame, checkpoint: str) -> StreamingQuery:
    """Keep the stable-key daily sales store current from a stream of order lines.

    The store holds additive state, so the stream needs none: each micro-batch is reduced to its groups and
    added under its own name, which makes a batch that is delivered again after a failure harmless.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        if not store.exists():
            store.create(daily_sales_state(batch.limit(0)))
        store.add(daily_sales_state(batch), increment=f"{checkpoint}#{batch_id}")

    return (order_stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(add).trigger(availableNow=True).start())
