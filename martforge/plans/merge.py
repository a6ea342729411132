"""An incrementally maintained daily sales fact keyed by the stable YYYYMMDD date.

The store keeps, per (date_id, item_id, customer_id), the additive state of
the fact: the sum and count of usable unit prices, the quantity and the
payment. The price is derived from that state, so merging new lines keeps it
the exact mean over every line seen. The store is partitioned by ``date_id``;
an upsert rewrites only the day partitions it touches (dynamic partition
overwrite) and leaves every other day as stored. Ordinal calendar keys would
shift on every earlier day and force a full rebuild; the stable key does not.

A merge is written beside the store first and noted there; only then does it
replace the days. A merge that stopped half-way is finished by whoever opens
the store next, and lines that were merged under a name are not added twice.

Many increments that each touch most days, as a stream brings, would rewrite the whole store each time. Added
by :meth:`DailySalesStore.add`, they wait beside the store, and the fact adds them up when it is read. Once they
are larger than the store by a factor, all are merged at once, so that what is written grows with the lines only.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from martforge.functions import dates
from martforge.functions.money import price_from_state, price_ratio
from martforge.operators.joins import lookup_join, materialize
from martforge.plans.warehouse import Warehouse
from martforge.schemas import MONEY_SUM

MERGES = "_merges_done"
WAITING = "_merges_waiting"
#: Added state waits beside the store until it has this many times the rows of the store.
WAITING_SHARE = 2
KEYS = ["date_id", "item_id", "customer_id"]
STATE = ["_ratio_sum", "_ratio_n", "quantity", "payment_amount"]
VALUES = ["price", "quantity", "payment_amount"]
FACT_COLUMNS = [*KEYS, *VALUES]


def daily_sales_state(order_lines: DataFrame) -> DataFrame:
    """Additive per-group state of dated order lines, keyed by YYYYMMDD day."""
    lines = order_lines.where(F.col("date_time").isNotNull())
    return (lines.withColumn("_ratio", price_ratio("payment_amount", "quantity"))
            .groupBy(dates.date_key(dates.day_of("date_time")).alias("date_id"), "item_id", "customer_id")
            .agg(F.sum("_ratio").alias("_ratio_sum"), F.count("_ratio").alias("_ratio_n"),
                 F.sum("quantity").alias("quantity"),
                 F.sum("payment_amount").cast(MONEY_SUM).alias("payment_amount")))


def fact_from_state(state: DataFrame) -> DataFrame:
    return state.select("date_id", "item_id", "customer_id",
                        price_from_state(F.col("_ratio_sum"), F.col("_ratio_n")).alias("price"),
                        "quantity", "payment_amount")


def _total(column: str) -> str:
    """SQL sum of a state column over rows of one group, in the column's own type."""
    return f"CAST(sum({column}) AS {MONEY_SUM.simpleString()})" if column == "payment_amount" else f"sum({column})"


def _add(a: str, b: str) -> F.Column:
    """Sum of two nullable totals: NULL only when both are NULL."""
    return F.when(F.col(a).isNull(), F.col(b)).when(F.col(b).isNull(), F.col(a)).otherwise(F.col(a) + F.col(b))


class DailySalesStore:
    """The stored state table ``mart.<name>_state`` and its fact view ``mart.<name>``."""

    def __init__(self, warehouse: Warehouse, name: str = "f_daily_sales_datekey"):
        self.warehouse = warehouse
        self.name = name
        self.state_table = warehouse.qualified("mart", f"{name}_state")
        if self.exists():
            self._create_view()  # an earlier process may have stored the state, or stopped before its view was up to date
            self._finish_merge()

    def exists(self) -> bool:
        return self.warehouse.exists("mart", f"{self.name}_state")

    def create(self, state: DataFrame) -> None:
        """Store an initial state (e.g. the fact over the lines loaded so far)."""
        self.warehouse.create_layer("mart")
        table = f"{self.name}_state"
        (state.select(*KEYS[1:], *STATE, "date_id").hint("rebalance", F.col("date_id"))
         .write.format("parquet").partitionBy("date_id")
         .option("path", self.warehouse.location("mart", table)).saveAsTable(self.state_table))
        self.warehouse.note_publications({("mart", table): (table, [*KEYS, *STATE])})
        self._create_view()

    def _create_view(self) -> None:
        cols = ", ".join(FACT_COLUMNS)
        state = self.state_table
        if waiting := self._waiting():
            columns, folders = ", ".join([*KEYS, *STATE]), ",".join(row["folder"] for row in waiting)
            totals = ", ".join(f"{_total(c)} AS {c}" for c in STATE)
            state = (f"(SELECT {', '.join(KEYS)}, {totals} FROM (SELECT {columns} FROM {state} UNION ALL "
                     f"SELECT {columns} FROM parquet.`{self._merge_path(f'{{{folders}}}')}`) GROUP BY {', '.join(KEYS)})")
        self.warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {self.warehouse.qualified('mart', self.name)} AS "
            f"SELECT {cols} FROM (SELECT date_id, item_id, customer_id, "
            f"CAST(round(round(try_divide(_ratio_sum, _ratio_n), 18), 2) AS DECIMAL(14,2)) AS price, "
            f"quantity, payment_amount FROM {state})")

    def state(self) -> DataFrame:
        # Partitions may have been rewritten from another session (a micro-batch).
        self.warehouse.spark.catalog.refreshTable(self.state_table)
        return self.warehouse.spark.table(self.state_table)

    def fact(self) -> DataFrame:
        self.warehouse.spark.catalog.refreshTable(self.state_table)
        return self.warehouse.read("mart", self.name)

    def _merges(self) -> DataFrame | None:
        notes = self.warehouse.notes(MERGES)
        return None if notes is None else notes.where(F.col("store") == self.name)

    def _merge_path(self, folder: str) -> str:
        return f"{self.warehouse.root}/_merges/{folder}"

    def _waiting(self) -> list[Row]:
        """Added increments that are not merged yet: name, folder and number of rows."""
        notes, merges = self.warehouse.notes(WAITING), self._merges()
        if notes is None:
            return []
        notes = notes.where(F.col("store") == self.name)
        return (notes if merges is None else notes.join(merges, "increment", "left_anti")).collect()

    def _note_merge(self, path: str, increments: list[str | None], done: bool) -> None:
        self.warehouse.note(MERGES, [F.struct(
            F.lit(self.name).alias("store"), F.lit(path).alias("path"),
            F.lit(increment).cast("string").alias("increment"), F.lit(done).alias("done")) for increment in increments])

    def _finish_merge(self) -> None:
        """Let a merge that is complete beside the store, but perhaps not in it, replace its days (again)."""
        notes = self._merges()
        if notes is not None:
            for row in notes.groupBy("path").agg(F.max("done").alias("done")).where("not done").collect():  # one at most
                self._replace_days(row["path"])
                self._note_merge(row["path"], [None], True)

    def add(self, state: DataFrame, increment: str) -> None:
        """Add new lines' state to the fact; an ``increment`` that was added under the same name before is skipped."""
        self._finish_merge()
        notes = self._merges()
        waiting = self._waiting()
        if any(row["increment"] == increment for row in waiting) or (
                notes is not None and not notes.where(F.col("increment") == increment).isEmpty()):
            return
        folder = uuid.uuid4().hex
        state.select(*KEYS, *STATE).write.parquet(self._merge_path(folder))
        rows = self.warehouse.spark.read.parquet(self._merge_path(folder)).count()
        self.warehouse.note(WAITING, [F.struct(F.lit(self.name).alias("store"), F.lit(folder).alias("folder"),
                                               F.lit(increment).alias("increment"), F.lit(rows).cast("long").alias("rows"))])
        if rows + sum(row["rows"] for row in waiting) >= WAITING_SHARE * self.state().count():
            self._merge_waiting()
        else:
            self._create_view()

    def _merge_waiting(self) -> None:
        """Merge all waiting increments into the days that they touch."""
        waiting = self._waiting()
        if not waiting:
            return
        added = self.warehouse.spark.read.parquet(*[self._merge_path(row["folder"]) for row in waiting])
        # One row per touched day: bounded by the number of calendar days.
        days = [r[0] for r in added.select("date_id").distinct().collect()]
        path = self._merge_path(uuid.uuid4().hex)
        (self.state().where(F.col("date_id").isin(days)).unionByName(added).groupBy(*KEYS)
         .agg(*[F.expr(_total(c)).alias(c) for c in STATE]).write.parquet(path))
        self._note_merge(path, [row["increment"] for row in waiting], False)
        # Until the days are replaced, readers see the store without these increments, never twice with them.
        self._create_view()
        self._replace_days(path)
        self._note_merge(path, [None], True)

    def upsert(self, updates: DataFrame, accumulate: bool, increment: str | None = None) -> None:
        """Merge per-group state into the store.

        With ``accumulate`` the update is new lines' state and is added to the
        stored state; otherwise it is the complete state of each group it
        names (as a streaming aggregation emits) and replaces it. Groups the
        update does not name are left as stored; only touched days are rewritten.
        An ``increment`` that was merged under the same name before is skipped.
        """
        self._finish_merge()
        self._merge_waiting()
        notes = self._merges()
        if increment is not None and notes is not None and not notes.where(F.col("increment") == increment).isEmpty():
            return
        updates = materialize(updates.select(*KEYS, *STATE))
        # One row per touched day: bounded by the number of calendar days.
        days = [r[0] for r in updates.select("date_id").distinct().collect()]
        if not days:
            return
        stored = self.state().where(F.col("date_id").isin(days))
        u, s = updates.alias("u"), stored.alias("s")
        cond = [F.col(f"u.{k}").eqNullSafe(F.col(f"s.{k}")) for k in KEYS]
        joined = u.join(s, cond[0] & cond[1] & cond[2], "full_outer")
        # Key columns may be NULL; take them from the side that is present.
        pick = {k: F.when(F.col("u.date_id").isNotNull(), F.col(f"u.{k}")).otherwise(F.col(f"s.{k}"))
                for k in KEYS}
        if accumulate:
            values = {c: _add(f"u.{c}", f"s.{c}") for c in STATE}
            values["_ratio_n"] = F.coalesce(F.col("u._ratio_n"), F.lit(0)) + F.coalesce(F.col("s._ratio_n"), F.lit(0))
        else:
            values = {c: F.when(F.col("u.date_id").isNotNull(), F.col(f"u.{c}")).otherwise(F.col(f"s.{c}"))
                      for c in STATE}
        path = self._merge_path(uuid.uuid4().hex)
        joined.select(*[pick[k].alias(k) for k in KEYS], *[values[c].alias(c) for c in STATE]).write.parquet(path)
        self._note_merge(path, [increment], False)
        self._replace_days(path)
        self._note_merge(path, [increment], True)

    def _replace_days(self, path: str) -> None:
        """Replace the days that occur in a stored merge by its rows."""
        spark = self.warehouse.spark
        view = f"_martforge_upsert_{uuid.uuid4().hex}"
        spark.read.parquet(path).select(*KEYS[1:], *STATE, "date_id").createOrReplaceTempView(view)
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        try:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
            spark.sql(f"INSERT OVERWRITE TABLE {self.state_table} PARTITION (date_id) "
                      f"SELECT /*+ REBALANCE(date_id) */ * FROM `{view}`")
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
            spark.catalog.dropTempView(view)


def merge_daily_sales_increment(store: DailySalesStore, new_lines: DataFrame, increment: str | None = None) -> DataFrame:
    """Upsert newly arrived order lines into the stored fact; returns the fact after the merge.

    With a name for the ``increment``, merging it again (after a failure, say) doesn't count its lines twice.
    """
    store.upsert(daily_sales_state(new_lines), accumulate=True, increment=increment)
    return store.fact()


def publish_sales_changes(store: DailySalesStore, new_lines: DataFrame, name: str = "f_daily_sales_changes",
                          increment: str | None = None) -> DataFrame:
    """Merge new order lines into the stored fact and publish which of its rows this added or changed.

    Only the groups that the new lines name are compared, so the cost follows the increment and not the fact.
    A row is ``inserted``, or ``updated`` with its earlier values beside the new ones; a row whose values
    stay the same isn't listed. Merging an ``increment`` of the same name again lists nothing.
    """
    state = materialize(daily_sales_state(new_lines))
    touched = materialize(state.select(*[F.col(k).alias(f"_{k}") for k in KEYS]))
    same_group = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS])

    def rows_of_touched_groups() -> DataFrame:
        return lookup_join(store.fact(), touched, same_group, "left_semi")

    # Stored before the merge replaces the days that it is read from.
    before = materialize(rows_of_touched_groups().select(
        *[F.col(k).alias(f"_{k}") for k in KEYS], *[F.col(v).alias(f"old_{v}") for v in VALUES], F.lit(True).alias("_known")))
    store.upsert(state, accumulate=True, increment=increment)
    is_same = reduce(Column.__and__, [F.col(v).eqNullSafe(F.col(f"old_{v}")) for v in VALUES])
    changes = (rows_of_touched_groups().join(before, same_group, "left").where(F.col("_known").isNull() | ~is_same)
               .select(*KEYS, F.when(F.col("_known"), "updated").otherwise("inserted").alias("change"),
                       *VALUES, *[f"old_{v}" for v in VALUES]))
    store.warehouse.replace("mart", name, changes)
    return store.warehouse.read("mart", name)
