"""Prod snapshots: narrowed full copies of the stage tables, replaced on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martforge.plans.warehouse import Warehouse
from martforge.schemas import PROD_COLUMNS


def prod_snapshot(warehouse: Warehouse, name: str) -> DataFrame:
    """Replace prod.<name> with the stage table narrowed to its prod columns; returns it read back."""
    warehouse.replace("prod", name, warehouse.stage(name).select(*PROD_COLUMNS[name]))
    return warehouse.read("prod", name)


def replicate_to_prod(warehouse: Warehouse) -> DataFrame:
    """Replace all three prod snapshots together; returns each one's row count."""
    warehouse.publish({("prod", name): warehouse.stage(name).select(*cols)
                       for name, cols in PROD_COLUMNS.items()})
    rows = [(name, warehouse.row_count("prod", name)) for name in PROD_COLUMNS]
    return warehouse.spark.createDataFrame(rows, "table_name string, row_count bigint")
