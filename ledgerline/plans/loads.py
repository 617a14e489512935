"""Staged loads over plain Parquet: write, audit, publish, reject, restore.

Layout under ``<root>/<namespace>/``:

* ``<table>/load_id=<id>/`` - one load's copy of a table, written once and
  never overwritten.
* ``load_log/`` - an append-only Parquet table with one row per (load,
  table) outcome: ``seq, load_id, table_name, status, row_count, logged_at``.
  ``status`` is 'published', 'rejected', 'failed', 'trial' or 'replaced'.

A table's current version is the published load with the highest ``seq``; a load that
replaced another one takes over its ``seq`` and comes after it.
Publishing appends all of a load's rows in **one file**, so a reader resolving
its tables from one read of the log sees the whole load or none of it; a load
that was only staged is invisible.  Restoring an earlier load appends its rows
as published again: no data is copied or rewritten.

A table that only grows may also be published in increments, one load each, which
:meth:`LoadStore.increments` reads together.

The log only grows, so every question is answered by filtering or aggregating
it where it lies; no more than a row per table comes back.  Limits: one writer per namespace; the file system must rename files
atomically (HDFS, local, or an object store with a committing output
committer).
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = ("seq bigint, load_id string, table_name string, status string, row_count bigint, "
              "logged_at timestamp")


class LoadError(Exception):
    """A load request that cannot be carried out (unknown or unpublished load, ...)."""


@dataclass
class Load:
    """A load being built: its id and the row count of every table written so far."""

    load_id: str
    row_counts: dict[str, int] = field(default_factory=dict)


def new_load_id() -> str:
    """UTC time to the second plus a random suffix, so ids sort by time and never collide."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ") + "-" + uuid.uuid4().hex[:8]


class LoadStore:
    """Loads of one namespace under ``root``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "sales"):
        self.spark = spark
        self.namespace = namespace
        self.base = f"{root.rstrip('/')}/{namespace}"
        self._written: set[str] = set()  # folders of tables that this object wrote, and may delete

    # Paths and namespace.

    def table_dir(self, table: str, load_id: str) -> str:
        return f"{self.base}/{table}/load_id={load_id}"

    @property
    def log_dir(self) -> str:
        return f"{self.base}/load_log"

    def ensure_namespace(self) -> None:
        """Create the namespace (a catalog database located at the namespace folder) if missing."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}` LOCATION '{self.base}'")

    # Writing.

    def begin(self, load_id: str | None = None) -> Load:
        return Load(load_id or new_load_id())

    def write(self, load: Load, table: str, df: DataFrame) -> int:
        """Write one table of ``load`` as new files (refusing to overwrite) and count its rows.

        Rows are counted while they are written (an observed metric of the
        write job), so no second pass over the table is needed.
        """
        path = self.table_dir(table, load.load_id)
        observed = Observation(f"rows_{table}")
        df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        self._written.add(path)
        load.row_counts[table] = int(observed.get["rows"])
        return load.row_counts[table]

    def stage(self, tables: dict[str, DataFrame], load_id: str | None = None, on_step=None) -> Load:
        """Write every table under one fresh load id; readers of published tables see no change."""
        load = self.begin(load_id)
        for name, df in tables.items():
            self.write(load, name, df)
            if on_step:
                on_step(f"staged:{name}")
        return load

    # The log.

    def appended(self, name: str, schema: str) -> DataFrame:
        """An append-only table that lies beside the loads; without rows until something is appended."""
        path = f"{self.base}/{name}"
        fs, folder = self._hadoop(path)
        return self.spark.read.schema(schema).parquet(path) if fs.exists(folder) else self.spark.createDataFrame([], schema)

    def log(self) -> DataFrame:
        return self.appended("load_log", LOG_SCHEMA)

    def _append(self, *outcomes: tuple[Load, str]) -> None:
        """Log the outcomes of loads, in this order, all in one file."""
        seq = (self.log().agg(F.max("seq")).first()[0] or 0) + 1
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entries = [(seq + i, load.load_id, t, status, int(n), now)
                   for i, (load, status) in enumerate(outcomes) for t, n in load.row_counts.items()]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_dir)

    def current(self) -> dict[str, tuple[str, int]]:
        """Per table: (load_id, row_count) of its current published version, other writers' publishes included."""
        latest = self.log().where("status = 'published'").groupBy("table_name").agg(
            F.max_by(F.struct("load_id", "row_count"), F.struct("seq", "logged_at")).alias("latest"))
        return {r["table_name"]: tuple(r["latest"]) for r in latest.collect()}

    def publish(self, load: Load) -> bool:
        """Make every table of ``load`` current in one log append; False if it already was.

        A load recorded as rejected, failed, a trial or replaced is refused.
        """
        for status in self.outcomes(load.load_id) - {"published"}:
            raise LoadError(f"load {load.load_id!r} is recorded as {status}; refusing to publish it")
        current = self.current()
        if load.row_counts and all(current.get(t, (None,))[0] == load.load_id for t in load.row_counts):
            return False
        self._append((load, "published"))
        return True

    def reject(self, load: Load, status: str = "rejected") -> None:
        """Record ``load`` as rejected, failed or a trial; its tables stay readable by load id."""
        if load.row_counts:
            self._append((load, status))

    def outcomes(self, load_id: str) -> set[str]:
        """Every status the log records for ``load_id``."""
        return {r["status"] for r in self.log().where(F.col("load_id") == load_id).select("status").distinct().collect()}

    def load_tables(self, load_id: str, status: str | None = None) -> dict[str, int]:
        """Tables and row counts the log records for ``load_id`` (optionally with ``status``)."""
        rows = self.log().where(F.col("load_id") == load_id)
        rows = rows.where(F.col("status") == status) if status else rows
        return {r["table_name"]: r["row_count"] for r in rows.collect()}

    def restore(self, load_id: str) -> None:
        """Make an earlier published load current again, without rewriting data."""
        tables = self.load_tables(load_id, "published")
        if not tables:
            raise LoadError(f"load {load_id!r} was never published; refusing to restore it")
        if "replaced" in self.outcomes(load_id):
            raise LoadError(f"load {load_id!r} was replaced by another version; refusing to restore it")
        self._append((Load(load_id, dict(tables)), "published"))

    def replace(self, versions: dict[str, Load]) -> list[str]:
        """Put new loads in the place of old ones (``versions``: old load id to new load), in one log append.

        Each takes over the history of its predecessor: what was current, superseded or rejected
        stays so.  Then the folders of the old loads are deleted, if this object wrote them;
        the others are returned, for whoever owns them to delete.
        """
        names = [(old, t, new.load_id, int(n)) for old, new in versions.items() for t, n in new.row_counts.items()]
        new = self.spark.createDataFrame(names, "load_id string, table_name string, new_id string, n bigint")
        now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
        taken_over = self.log().join(new, ["load_id", "table_name"]).select(
            "seq", F.col("new_id").alias("load_id"), "table_name", "status", F.col("n").alias("row_count"), now.alias("logged_at"))
        replaced = new.select(F.lit(0).cast("bigint").alias("seq"), "load_id", "table_name", F.lit("replaced").alias("status"),
                              F.lit(0).cast("bigint").alias("row_count"), now.alias("logged_at"))
        taken_over.unionByName(replaced).coalesce(1).write.mode("append").parquet(self.log_dir)
        paths = {self.table_dir(t, old) for old, t, _, _ in names}
        for path in paths & self._written:
            fs, folder = self._hadoop(path)
            fs.delete(folder, True)
            self._written.discard(path)
            paths.discard(path)
        return sorted(paths)

    # Reading.

    def read_load(self, table: str, load_id: str) -> DataFrame:
        return self.spark.read.parquet(self.table_dir(table, load_id))

    def read(self, table: str) -> DataFrame:
        """The current published version of ``table``."""
        current = self.current()
        if table not in current:
            raise LoadError(f"table {table!r} has no published load in namespace {self.namespace!r}")
        return self.read_load(table, current[table][0])

    def increments(self, table: str, schema) -> DataFrame:
        """All published loads of ``table`` together; without rows before the first.

        The driver gets the load ids: one for every run that added to the table.
        """
        loads = self.log().where(F.col("table_name") == table).groupBy("load_id").agg(
            F.bool_or(F.col("status") == "published").alias("published"),
            F.bool_or(F.col("status") == "replaced").alias("replaced")).where("published and not replaced")
        paths = [self.table_dir(table, r["load_id"]) for r in loads.collect()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _hadoop(self, path: str):
        """The file system of ``path`` and its path there."""
        sc = self.spark.sparkContext
        found = sc._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(sc._jsc.hadoopConfiguration()), found

    def _folders(self, load_id: str) -> list:
        fs, pattern = self._hadoop(f"{self.base}/*/load_id={load_id}")
        return [status.getPath() for status in fs.globStatus(pattern) or []]

    def staged_tables(self, load_id: str) -> list[str]:
        """Tables written under ``load_id``, logged or not (a listing of the namespace folder)."""
        return sorted(path.getParent().getName() for path in self._folders(load_id))

    def load_ids(self) -> list[str]:
        """Every load with stored tables, logged or not."""
        return sorted({path.getName().removeprefix("load_id=") for path in self._folders("*")})

    def tables(self, load_id: str | None = None) -> dict[str, DataFrame]:
        """Every table of one load (staged, published or rejected), or every current published table."""
        if load_id is None:
            return {t: self.read_load(t, lid) for t, (lid, _) in self.current().items()}
        names = self.load_tables(load_id) or self.staged_tables(load_id)
        return {t: self.read_load(t, load_id) for t in names if not t.startswith("_")}

    def query(self, sql: str, load_id: str | None = None, **frames: DataFrame) -> DataFrame:
        """Run SQL over one load's tables (or the current published ones).

        Tables are passed to ``spark.sql`` as named DataFrame arguments, so the
        SQL refers to them as ``{table_name}`` and no session-wide view is
        replaced.
        """
        args = {**self.tables(load_id), **frames}
        return self.spark.sql(sql, **args)
