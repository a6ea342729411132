"""Read the warehouse's input tables from a folder of Parquet files.

Each table ``name`` is stored as ``{folder}/{name}.parquet``. Readers cast to the
stage schema by column name, so a file that lists columns in another order or
with a wider type still yields the documented layout; no rows are touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martforge import schemas


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; with a schema, select and cast its columns by name."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class SourceTables:
    """The raw tables of one delivery folder, typed as the stage tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def order_log(self) -> DataFrame:
        return read_table(self.spark, self.folder, "user_order_log", schemas.USER_ORDER_LOG)

    def activity_log(self) -> DataFrame:
        return read_table(self.spark, self.folder, "user_activity_log", schemas.USER_ACTIVITY_LOG)

    def customer_research(self) -> DataFrame:
        return read_table(self.spark, self.folder, "customer_research", schemas.CUSTOMER_RESEARCH)

    def price_log(self) -> DataFrame:
        return read_table(self.spark, self.folder, "price_log", schemas.PRICE_LOG)

    def report_lines(self) -> DataFrame:
        return read_table(self.spark, self.folder, "report_lines", schemas.REPORT_LINES)

    def stage(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, schemas.STAGE_TABLES[name])
