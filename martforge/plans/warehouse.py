"""The warehouse: layers of named tables stored as Parquet and published through the catalog.

Layers (``stage``, ``prod``, ``mart``, ``quarantine``) are catalog databases
whose data lives under one root folder. An optional prefix names an isolated
environment (``dev_stage``, ``dev_mart``, ...).

Every published table has immutable physical versions. Replacing tables writes
their new versions first; then one record, appended to ``_publications`` as one
file, switches all of them. :meth:`Warehouse.read` goes by that record, so a
reader sees the old rows of all tables or the new rows of all, wherever a run
stops. Catalog views of the same names serve SQL users; they follow one by one,
and opening the warehouse brings any that a stopped run left behind up to date.
Another process sees later publications when it opens the warehouse again. Old
versions are kept; expiring them is left to the operator's retention policy.
The design assumes one writer at a time.

Stage tables are appended to instead: they are physical tables partitioned by
``_load``, the id of the load that wrote the rows, so one load's rows can be
replaced (dynamic partition overwrite) or recognised after a restart. A
hidden ``_line`` column keeps the source line number of rows loaded from
delivered files.

All that the catalog knows can be found again from the root folder, so another
process can open the same warehouse with :meth:`Warehouse.create_layers`: each
publication is one row of ``_publications``, and stage tables lie at fixed
places. ``_highest_ids`` works like a database sequence: before rows with ids
are written, their highest id is noted there, so finding the next free id
never scans a table and an interrupted write can't give an id twice.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martforge.operators.joins import materialize

LAYERS = ("stage", "prod", "mart", "quarantine")
LOAD_COLUMN = "_load"
LINE_COLUMN = "_line"
PHYSICAL_PROPERTY = "martforge.physical"
PUBLICATIONS = "_publications"
HIGHEST_IDS = "_highest_ids"
ID_COLUMN = "id"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        # (layer, name) -> physical table and columns; replaced as a whole, never changed in place.
        self._published: dict[tuple[str, str], tuple[str, list[str]]] = {}

    # --- names ---------------------------------------------------------------

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    def create_layer(self, layer: str) -> None:
        """Create the layer's namespace if it is absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
                       f"LOCATION '{self.root}/{layer}'")

    def create_layers(self) -> "Warehouse":
        """Create all layers; tables that an earlier process published under the same root appear again."""
        for layer in LAYERS:
            self.create_layer(layer)
        log = self.notes(PUBLICATIONS)
        if log is not None:
            latest = log.groupBy("layer", "name").agg(F.max_by(F.struct("physical", "columns"), "published_at").alias("last"))
            rows = latest.collect()  # one row per table
            for row in rows:
                self._attach(row["layer"], row["last"]["physical"])
            self._published = {(row["layer"], row["name"]): tuple(row["last"]) for row in rows if row["name"] != row["last"]["physical"]}
            for (layer, name), (physical, columns) in self._published.items():
                if self._view_target(layer, name) != physical:
                    self._point_view(layer, name, physical, columns)
        return self

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _attach(self, layer: str, physical: str) -> None:
        """Enter a table that is stored under the root, but unknown to this process, into the catalog."""
        if not self.spark.catalog.tableExists(f"{self.database(layer)}.{physical}"):
            self.spark.catalog.createTable(f"{self.database(layer)}.{physical}", self.location(layer, physical), "parquet")
            if any(c.isPartition for c in self.spark.catalog.listColumns(f"{self.database(layer)}.{physical}")):
                self.spark.sql(f"ALTER TABLE {self.qualified(layer, physical)} RECOVER PARTITIONS")

    # --- notes kept beside the tables ----------------------------------------

    def _is_stored(self, path: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def notes(self, name: str) -> DataFrame | None:
        path = f"{self.root}/{name}"
        return self.spark.read.parquet(path) if self._is_stored(f"{path}/_SUCCESS") else None

    def note(self, name: str, rows: list[Column]) -> None:
        """Append rows (structs of literals) as one file, so all of them are seen or none."""
        (self.spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))
         .write.mode("append").parquet(f"{self.root}/{name}"))

    def note_publications(self, tables: dict[tuple[str, str], tuple[str, list[str]]]) -> None:
        """Record which physical table and columns stand behind each (layer, name) from now on."""
        now = time.time_ns()
        self.note(PUBLICATIONS, [F.struct(
            F.lit(now).alias("published_at"), F.lit(layer).alias("layer"), F.lit(name).alias("name"),
            F.lit(physical).alias("physical"), F.array(*map(F.lit, columns)).alias("columns"))
            for (layer, name), (physical, columns) in tables.items()])

    def exists(self, layer: str, name: str) -> bool:
        return (layer, name) in self._published or self.spark.catalog.tableExists(f"{self.database(layer)}.{name}")

    def read(self, layer: str, name: str, columns: list[str] | None = None) -> DataFrame:
        """Read a stored table, optionally only the listed columns."""
        df = self.read_together(layer, [name])[name]
        return df.select(*columns) if columns else df

    def read_together(self, layer: str, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read several tables as one publication left them, even if another thread publishes meanwhile."""
        published = self._published
        tables = {}
        for name in names:
            physical, columns = published.get((layer, name), (name, ["*"]))
            tables[name] = self.spark.table(self.qualified(layer, physical)).select(*columns)
        return tables

    def row_count(self, layer: str, name: str) -> int:
        return self.read(layer, name).count()

    # --- published (versioned) tables ---------------------------------------

    def _new_physical_name(self, name: str) -> str:
        return f"{name}__v{time.time_ns()}_{uuid.uuid4().hex[:6]}"

    def physical_of(self, layer: str, name: str) -> str | None:
        """The physical table behind a published table, or None."""
        return self._published.get((layer, name), (None,))[0]

    def _view_target(self, layer: str, name: str) -> str | None:
        """The physical table that a catalog view shows, or None."""
        if not self.spark.catalog.tableExists(f"{self.database(layer)}.{name}"):
            return None
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(layer, name)}").collect()
        props = {r[0]: r[1] for r in rows}
        return props.get(PHYSICAL_PROPERTY)

    def _write_version(self, layer: str, name: str, df: DataFrame) -> tuple[str, list[str]]:
        self.create_layer(layer)
        physical = self._new_physical_name(name)
        df.write.format("parquet").mode("errorifexists").saveAsTable(self.qualified(layer, physical))
        return physical, df.columns

    def _point_view(self, layer: str, name: str, physical: str, columns: list[str]) -> None:
        cols = ", ".join(f"`{c}`" for c in columns)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} "
            f"TBLPROPERTIES ('{PHYSICAL_PROPERTY}' = '{physical}') "
            f"AS SELECT {cols} FROM {self.qualified(layer, physical)}")

    def publish(self, tables: dict[tuple[str, str], DataFrame],
                before_publishing: Callable[[], None] = lambda: None) -> dict[tuple[str, str], str]:
        """Replace several tables together: write every new version, then switch all of them by one record.

        If the run fails or stops before that record is complete, all previous tables stay readable;
        from then on, all new ones are.
        """
        written = {key: self._write_version(key[0], key[1], df) for key, df in tables.items()}
        before_publishing()
        self.note_publications(written)
        self._published = {**self._published, **written}
        for (layer, name), (physical, columns) in written.items():
            self._point_view(layer, name, physical, columns)
        return {key: physical for key, (physical, _) in written.items()}

    def replace(self, layer: str, name: str, df: DataFrame) -> None:
        """Replace one table's rows (create-as-select over any earlier table)."""
        self.publish({(layer, name): df})

    def create_if_absent(self, layer: str, name: str, df: DataFrame) -> bool:
        """Create the table from ``df`` only when it does not exist; returns whether it was created."""
        if self.exists(layer, name):
            return False
        self.replace(layer, name, df)
        return True

    def recreate_empty(self, layer: str, name: str, schema: StructType) -> None:
        """Publish an empty, typed table (drop-and-create)."""
        self.replace(layer, name, self.spark.createDataFrame([], schema))

    def truncate(self, layer: str, name: str) -> None:
        """Empty a table and keep its schema."""
        self.replace(layer, name, self.read(layer, name).limit(0))

    def insert(self, layer: str, name: str, df: DataFrame) -> None:
        """Append rows to a published table's current version, binding columns by name."""
        physical = self.physical_of(layer, name)
        if physical is None:
            self.replace(layer, name, df)
            return
        target = self.spark.table(self.qualified(layer, physical))
        df.select(*target.columns).write.insertInto(self.qualified(layer, physical))

    # --- stage tables (partitioned by load) ---------------------------------

    def create_stage_table(self, name: str, schema: StructType) -> None:
        """Create a stage table partitioned by load id, or find the stored one again (catalog DDL only)."""
        self.create_layer("stage")
        if self.exists("stage", name):
            return
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified('stage', name)} "
                       f"({cols}, `{LINE_COLUMN}` int, `{LOAD_COLUMN}` string) "
                       f"USING parquet PARTITIONED BY (`{LOAD_COLUMN}`) LOCATION '{self.location('stage', name)}'")
        if self._is_stored(self.location("stage", name)):
            self.spark.sql(f"ALTER TABLE {self.qualified('stage', name)} RECOVER PARTITIONS")

    def append_stage(self, name: str, df: DataFrame, load_id: str, replace_load: bool = False) -> None:
        """Append ``df`` to a stage table as the rows of ``load_id``.

        With ``replace_load`` any rows an earlier run stored under the same load
        id are replaced (dynamic partition overwrite), so a retried load never
        doubles them. Other loads' rows are untouched.
        """
        table = self.qualified("stage", name)
        data_cols = [c for c in self.spark.table(table).columns if c != LOAD_COLUMN]
        if replace_load:
            # The rows may be read from the table they replace; cut that lineage first.
            df = materialize(df)
        self._note_highest_id(name, df)
        view = f"_martforge_load_{uuid.uuid4().hex}"
        self._aligned(table, df, data_cols).createOrReplaceTempView(view)
        session = df.sparkSession
        try:
            # A static partition spec: an overwrite can only ever replace this load's rows.
            verb = "INSERT OVERWRITE TABLE" if replace_load else "INSERT INTO"
            quoted_id = load_id.replace("'", "\\'")
            cols = ", ".join(f"`{c}`" for c in data_cols)
            session.sql(f"{verb} {table} PARTITION ({LOAD_COLUMN} = '{quoted_id}') "
                        f"SELECT {cols} FROM `{view}`")
        finally:
            session.catalog.dropTempView(view)

    def append_stage_loads(self, name: str, df: DataFrame, load_col: str, replace_loads: bool = False,
                           few_rows: bool = False) -> None:
        """Append rows of many loads at once; ``load_col`` of ``df`` names each row's load.

        With ``replace_loads`` the loads present in ``df`` replace their earlier
        rows (dynamic partition overwrite: loads absent from ``df`` are kept);
        ``df`` may not read the table then. ``few_rows`` says that each load has only a few rows: the time
        goes into their many files then, so the loads are spread over all cores however small they are.
        """
        table = self.qualified("stage", name)
        data_cols = [c for c in self.spark.table(table).columns if c != LOAD_COLUMN]
        self._note_highest_id(name, df)
        view = f"_martforge_loads_{uuid.uuid4().hex}"
        self._aligned(table, df, data_cols, load_col).createOrReplaceTempView(view)
        cols = ", ".join(f"`{c}`" for c in data_cols + [LOAD_COLUMN])
        session = df.sparkSession
        # Else a load's rows meet in few files, and a large load is split.
        layout = f"REPARTITION({session.sparkContext.defaultParallelism}, `{LOAD_COLUMN}`)" if few_rows else f"REBALANCE(`{LOAD_COLUMN}`)"
        previous = session.conf.get("spark.sql.sources.partitionOverwriteMode")
        try:
            if replace_loads:
                # Dynamic mode: only the partitions written by this statement are replaced.
                session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
                verb = "INSERT OVERWRITE TABLE"
            else:
                verb = "INSERT INTO"
            session.sql(f"{verb} {table} PARTITION ({LOAD_COLUMN}) "
                        f"SELECT /*+ {layout} */ {cols} FROM `{view}`")
        finally:
            session.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
            session.catalog.dropTempView(view)

    def _aligned(self, table: str, df: DataFrame, data_cols: list[str], load_col: str | None = None) -> DataFrame:
        """``df`` in the table's column order; columns it lacks (e.g. ``_line``) are typed NULLs."""
        types = {f.name: f.dataType for f in self.spark.table(table).schema.fields}
        cols = [F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in data_cols]
        if load_col is not None:
            cols.append(F.col(load_col).alias(LOAD_COLUMN))
        return df.select(*cols)

    def stage(self, name: str, with_load: bool = False) -> DataFrame:
        """A stage table; ``with_load`` keeps the hidden load id and source line columns."""
        # Loads may have added partitions from another session (a micro-batch).
        self.spark.catalog.refreshTable(self.qualified("stage", name))
        df = self.spark.table(self.qualified("stage", name))
        return df if with_load else df.drop(LOAD_COLUMN, LINE_COLUMN)

    def stage_loads(self, name: str) -> set[str]:
        """Load ids present in a stage table (read from partition metadata)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified('stage', name)}").collect()
        # Partition values are listed in their escaped path form.
        return {unquote(r[0].split("=", 1)[1]) for r in rows}

    def empty_stage_loads(self, name: str, loads: set[str]) -> None:
        """Remove the rows of the given loads from a stage table; loads that it doesn't hold are ignored."""
        table = self.qualified("stage", name)
        fields = [f for f in self.spark.table(table).schema.fields if f.name != LOAD_COLUMN]
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
        for load in sorted(loads & self.stage_loads(name)):
            quoted_id = load.replace("'", "\\'")
            self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({LOAD_COLUMN} = '{quoted_id}') "
                           f"SELECT {nothing} WHERE false")

    # --- highest ids ------------------------------------------------------------

    def _note_highest_id(self, name: str, df: DataFrame) -> None:
        """Note the highest id of rows about to be written to a stage table that has ids."""
        if ID_COLUMN in df.columns:
            highest = df.agg(F.max(ID_COLUMN)).first()[0]
            if highest is not None:
                self.note(HIGHEST_IDS, [F.struct(F.lit(name).alias("table_name"),
                                                  F.lit(highest).cast("long").alias("highest"))])

    def max_stored_id(self, name: str) -> int:
        """Highest id ever written to a stage table (0 if none); new ids start above it."""
        notes = self.notes(HIGHEST_IDS)
        if notes is None:
            return 0
        return notes.where(F.col("table_name") == name).agg(F.max("highest")).first()[0] or 0
