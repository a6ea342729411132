"""Writing a table into a relational database over JDBC, in committed batches."""

from __future__ import annotations

from pyspark.sql import DataFrame


def batch_size_for(rows: int) -> int:
    """About a hundredth of the rows per batch: floor(rows / 100) + 1."""
    return rows // 100 + 1


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int | None = None) -> None:
    """Insert all rows of ``df`` into an existing database table.

    Executors write in parallel, one connection per partition, sending
    ``batch_size`` rows per batch; each partition's rows are committed as a
    transaction. The batch size defaults to floor(rows / 100) + 1.
    """
    if batch_size is None:
        batch_size = batch_size_for(df.count())
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).options(**(properties or {}))
     .mode("append").save())
