"""Reading tables with their source order, and a versioned table store.

Many cleaning rules depend on *table order* (first appearance numbers a
dimension, the last profile row wins a name, the latest delivery wins a bar).
Table order means files by name, then rows within a file.  ``with_table_order``
captures it as a ``_row`` column straight from the Parquet reader's file path
and row index, with no shuffle and no sort.

``TableStore`` keeps every written table version in its own folder and records
completed writes in a commit log, so a group of tables (a star) becomes visible
to readers together, and a failed or interrupted write never replaces what
readers see.
"""

from __future__ import annotations

import datetime
import re
import threading
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW = "_row"

def _normalise_path(c: Column) -> Column:
    return F.regexp_replace(c, r"^file:/+", "file:/")


def _normalise_path_text(p: str) -> str:
    return re.sub(r"^file:/+", "file:/", p)


def with_table_order(df: DataFrame, dense: bool = False, name: str = ROW) -> DataFrame:
    """Add ``name`` (default ``_row``), which grows with table order.

    ``df`` must come straight from a Parquet read.  The value is the struct
    (file path, row index in the file), which the reader supplies for any number
    of files.  With ``dense=True`` it is the 0-based position in the table
    instead: the rows of all earlier files are counted and added to the index."""
    ordered = df.withColumn(
        name, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    )
    if not dense:
        return ordered
    files = ordered.groupBy(F.col(name)["file"].alias("_file")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    tagged = ordered.join(offsets, F.col(name)["file"] == F.col("_file"))
    return tagged.withColumn(name, F.col("_offset") + F.col(name)["index"]).drop("_file", "_offset")


def order_block(df: DataFrame, name: str = ROW, position: Column | None = None, bits: int = 20) -> Column:
    """Which block of 2 ** ``bits`` neighbouring rows a row lies in, by the order column ``name`` of ``df``.

    ``position`` is an expression that holds such an order value, by default the column itself."""
    position = F.col(name) if position is None else position
    if isinstance(df.schema[name].dataType, T.StructType):
        return F.struct(position["file"].alias("file"), F.shiftright(position["index"], bits).alias("block"))
    return F.shiftright(position, bits)


def ensure_table_order(df: DataFrame) -> DataFrame:
    """Keep an existing ``_row`` column (written by the raw loaders), else derive it."""
    return df if ROW in df.columns else with_table_order(df)


class ParquetFolder:
    """A folder holding one ``<name>.parquet`` file or directory per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[tuple[str, bool], DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """The table as stored (listed and its schema read once per folder object)."""
        if (name, False) not in self._tables:
            self._tables[(name, False)] = self.spark.read.parquet(self.path(name))
        return self._tables[(name, False)]

    def read_ordered(self, name: str) -> DataFrame:
        """The table with its ``_row`` table-order column."""
        if (name, True) not in self._tables:
            self._tables[(name, True)] = ensure_table_order(self.read(name))
        return self._tables[(name, True)]


_LOG = "_commits"
_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)

# Commit kinds: a published table replaces what readers of the table see; a
# run table belongs to one complete build run, whatever its checks said.
PUBLISHED = "published"
RUN = "run"


def new_version() -> str:
    """A version id that sorts by creation time (UTC microseconds, then a random tag)."""
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under ``root`` with an append-only commit log.

    Every write goes to its own folder ``root/<table>/v=<version>``; a table
    version becomes visible only when a commit row for it is appended to the
    log, and several tables are committed by one append job, so they appear
    together.  Readers use the newest committed version.  An interrupted write
    leaves only an uncommitted folder, and a rerun writes a newer version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._snapshots: dict[str, dict[str, tuple[str, int]]] = {}
        self._generation = 0
        self._lock = threading.Lock()

    def refresh(self) -> None:
        """Forget the cached view of the commit log (to see other writers' commits)."""
        with self._lock:
            self._generation += 1
            self._snapshots.clear()

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/{_LOG}/*")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def versions(self, kind: str = PUBLISHED) -> dict[str, tuple[str, int]]:
        """Newest committed (version, rows) of every table of commit ``kind``.

        The log is read once per store object and kind, so all tables read
        through one store come from one consistent snapshot; this store's own
        commits refresh it, ``refresh()`` picks up other writers'."""
        with self._lock:
            if kind in self._snapshots:
                return dict(self._snapshots[kind])
            generation = self._generation
        log = self._log()
        if log is None:
            return {}
        latest = (
            log.where(F.col("kind") == kind)
            .groupBy("table_name")
            .agg(F.max_by(F.struct("version", "rows"), "version").alias("v"))
        )
        snapshot = {r["table_name"]: (r["v"]["version"], r["v"]["rows"]) for r in latest.collect()}
        with self._lock:
            if generation == self._generation:  # no commit of ours happened meanwhile
                self._snapshots[kind] = snapshot
        return dict(snapshot)

    def has(self, name: str, kind: str = PUBLISHED) -> bool:
        return name in self.versions(kind)

    def path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v={version}"

    def read(self, name: str, kind: str = PUBLISHED) -> DataFrame:
        versions = self.versions(kind)
        if name not in versions:
            raise FileNotFoundError(f"table {name!r} has no committed {kind} version under {self.root}")
        return self.spark.read.parquet(self.path(name, versions[name][0]))

    def read_ordered(self, name: str, kind: str = PUBLISHED) -> DataFrame:
        return ensure_table_order(self.read(name, kind))

    def read_version(self, name: str, version: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name, version))

    def write(self, name: str, df: DataFrame, version: str, order: list[str] | None = None,
              drop: list[str] | None = None) -> int:
        """Write one uncommitted table version; returns its stored row count.

        ``order`` sorts the rows so that the stored table order (files by name,
        then rows) is that order; ``drop`` removes helper columns after sorting."""
        if order:
            df = df.orderBy(*[F.col(k) for k in order])
        if drop:
            df = df.drop(*drop)
        out = self.path(name, version)
        rows = Observation(f"rows_{name}_{uuid.uuid4().hex[:6]}")
        df.observe(rows, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(out)
        return int(rows.get["n"])

    def commit(self, entries: list[tuple[str, str, int]], kind: str = PUBLISHED, group: str = "") -> None:
        """Make (table, version, rows) entries visible together with one append job."""
        self.commit_rows([(name, version, kind, group, int(n)) for name, version, n in entries])

    def commit_rows(self, rows: list[tuple[str, str, str, str, int]]) -> None:
        """Make (table, version, kind, group, rows) entries visible together, whatever their kinds and groups."""
        if not rows:
            return
        # Each commit is its own folder: concurrent jobs never share an output
        # path, and a commit is visible only once its write job has committed.
        out = f"{self.root}/{_LOG}/{new_version()}"
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(out)
        with self._lock:
            self._generation += 1
            self._snapshots.clear()

    def publish(
        self,
        tables: dict[str, DataFrame],
        group: str,
        version: str | None = None,
        order: dict[str, list[str]] | None = None,
        drop: dict[str, list[str]] | None = None,
    ) -> dict[str, int]:
        """Write all ``tables`` as one version (in the given order) and commit them together."""
        version = version or new_version()
        order, drop = order or {}, drop or {}
        counts = {name: self.write(name, df, version, order.get(name), drop.get(name)) for name, df in tables.items()}
        self.commit([(n, version, counts[n]) for n in tables], PUBLISHED, group)
        return counts
