"""Tables of a lake, as plain files that are replaced by whole loads.

Every write goes to a fresh folder.  A load becomes visible when one row per table is appended to the
store's ``_loads`` table, in a single file: readers then find all tables of the load at once, and before that
none.  A load that stops halfway leaves the tables as they were, and nothing that is stored is ever deleted
(old loads are left for a retention policy to remove).

Partitioned tables follow the latest load of each partition, so rewriting one collection day leaves the others
untouched.  Any session that is given the store's root reads the same tables, whatever catalog it uses.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Folder level that tells loads of a partitioned table apart.
_LOAD = "lake_load"
#: Formats of tables that a stream keeps filling: appended files, or the running totals in its state.
STREAM, STATE = "stream", "statestore"
#: Extra column of streamed rows in tables that are shown up to a point: the point they belong to.
POINT = "lake_point"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the storage its path names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name and cast them to its types.

    Narrowing a long to a 32-bit integer fails the job on overflow instead of
    wrapping or turning into null.
    """
    cols = []
    for f in schema.fields:
        c = F.col(_quote(f.name))
        src = df.schema[f.name].dataType
        if isinstance(f.dataType, T.IntegerType) and isinstance(src, (T.LongType, T.DecimalType,
                                                                     T.DoubleType)):
            c = F.when((c > F.lit(2147483647)) | (c < F.lit(-2147483648)),
                       F.raise_error(F.concat(F.lit(f"{f.name} does not fit a 32-bit integer: "),
                                              c.cast("string"))).cast("int")
                       ).otherwise(c.cast("int"))
        elif src != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


@dataclass
class Load:
    """What one load did to a table: new content, or new partitions only (``parts``).

    Without a ``folder`` the content is empty, without ``columns`` the table is dropped.
    """

    table_name: str
    folder: str | None
    columns: T.StructType | None
    format: str = "parquet"
    options: dict = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)
    parts: list[tuple] | None = None
    rows: int = 0
    load: int = 0


class TableStore:
    """The tables under ``root``.  A store sees its own loads at once and those of others after :meth:`refresh`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._lock = threading.RLock()
        self._tables: dict[str, list[Load]] | None = None

    # -- loads ----------------------------------------------------------------
    def refresh(self) -> None:
        """Look for loads of other sessions."""
        tables: dict[str, list[Load]] = {}
        rows = []
        if path_exists(self.spark, f"{self.root}/_loads"):
            rows = self.spark.read.parquet(f"{self.root}/_loads").collect()
        for r in sorted(rows, key=lambda r: r.load):
            about = json.loads(r.content)
            about["columns"] = about["columns"] and T.StructType.fromJson(about["columns"])
            about["parts"] = about["parts"] and [tuple(p) for p in about["parts"]]
            self._take(tables, Load(**about, load=r.load))
        self._tables = tables

    @staticmethod
    def _take(tables: dict[str, list[Load]], load: Load) -> None:
        if load.columns is None:
            tables.pop(load.table_name, None)
        elif load.parts is None:
            tables[load.table_name] = [load]
        else:
            tables.setdefault(load.table_name, []).append(load)

    def _held(self, name: str) -> list[Load]:
        with self._lock:
            if self._tables is None:
                self.refresh()
            return self._tables.get(name, [])

    def commit(self, *loads: Load) -> None:
        """Make staged loads visible, all of them at once."""
        with self._lock:
            if self._tables is None:
                self.refresh()
            number = time.time_ns()
            content = [json.dumps({
                "table_name": d.table_name, "folder": d.folder, "columns": d.columns and d.columns.jsonValue(),
                "format": d.format, "options": d.options, "partition_by": d.partition_by, "parts": d.parts}) for d in loads]
            self.spark.createDataFrame(pa.table({"load": [number] * len(loads), "content": content})).coalesce(1).write.mode(
                "append").parquet(f"{self.root}/_loads")
            for load in loads:
                load.load = number
                self._take(self._tables, load)

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{_LOAD}={uuid.uuid4().hex}"

    # -- definition -----------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self._held(name))

    def declare(self, tables: Mapping[str, T.StructType], replace: bool = False, fmt: str = "parquet",
                options: dict | None = None) -> None:
        """Create tables empty with their columns, in one load; existing ones only with ``replace``.

        A table of format ``STREAM`` or ``STATE`` gets a folder that a stream may fill (:meth:`stream_folder`).
        """
        fresh = [Load(name, self._new_folder(name) if fmt in (STREAM, STATE) else None, schema, fmt, dict(options or {}))
                 for name, schema in tables.items() if replace or not self.exists(name)]
        if fresh:
            self.commit(*fresh)

    def drop(self, name: str) -> None:
        """Forget a table; its files are kept."""
        if self.exists(name):
            self.commit(Load(name, None, None))

    def schema(self, name: str) -> T.StructType:
        held = self._held(name)
        if not held:
            raise LookupError(f"{self.root} holds no table {name!r}")
        return held[-1].columns

    def stream_folder(self, name: str) -> str:
        """The folder of a table that a stream fills.  The stream keeps its progress there too, in ``_progress``,
        so a table and its progress are replaced together."""
        return self._held(name)[-1].folder

    # -- reading --------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """The current content of ``name`` with its declared columns."""
        schema, held = self.schema(name), self._held(name)
        newest = held[-1]
        if newest.format == STATE:
            return self._running_totals(newest)
        filled = [load for load in held if load.folder]
        if not filled:
            return self.spark.createDataFrame([], schema)
        if newest.parts is None:
            reader = self.spark.read.schema(schema).options(**newest.options)
            if newest.format != STREAM:
                return reader.format(newest.format).load(newest.folder)
            if not path_exists(self.spark, newest.folder):
                return self.spark.createDataFrame([], schema)
            if POINT not in newest.options:
                return reader.parquet(newest.folder)
            rows = self.spark.read.schema(T.StructType(schema.fields + [T.StructField(POINT, T.LongType())])).parquet(newest.folder)
            return rows.where(F.col(POINT) <= int(newest.options[POINT])).drop(POINT)
        current = F.lit(False)
        later: set[tuple] = set()
        folders = []
        for load in reversed(held):
            replaced = [p for p in load.parts if p in later]
            if load.folder and len(replaced) < len(load.parts):
                folders.append(load.folder)
                kept = F.col(_LOAD) == load.folder.rsplit("=", 1)[1]
                for part in replaced:
                    same = F.lit(True)
                    for column, value in zip(load.partition_by, part):
                        same &= F.col(_quote(column)).cast("string").eqNullSafe(F.lit(value))
                    kept &= ~same
                current |= kept
            later |= set(load.parts)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.format(newest.format).options(**newest.options)
                .schema(T.StructType(schema.fields + [T.StructField(_LOAD, T.StringType())]))
                .option("basePath", f"{self.root}/{name}").load(folders).where(current).select(
                    *[F.col(_quote(f.name)) for f in schema.fields]))

    def _running_totals(self, load: Load) -> DataFrame:
        """A stream's running aggregate, groups then totals: after its last finished micro-batch, or after the
        one that :meth:`show_streams` noted."""
        batch = load.options[POINT] if POINT in load.options else self._last_batch(load)
        if batch is None:
            return self.spark.createDataFrame([], load.columns)
        totals = (self.spark.read.format("statestore").option("batchId", batch).load(f"{load.folder}/_progress")
                  .select("key.*", "value.*"))
        return conform(totals.toDF(*load.columns.names), load.columns)

    def _last_batch(self, load: Load) -> int | None:
        progress = f"{load.folder}/_progress"
        if not path_exists(self.spark, f"{progress}/commits"):
            return None
        return self.spark.read.format("state-metadata").load(progress).agg(F.max("maxBatchId")).first()[0]

    def point(self, name: str) -> int:
        """The point up to which readers find the streamed table ``name``."""
        return int(self._held(name)[-1].options[POINT])

    def show_streams(self, names: Sequence[str], point: int) -> None:
        """Let readers find streamed tables as they stand now, all of them from the same moment on.

        Rows of files count up to ``point``, running totals up to their last finished micro-batch.  What the streams
        store afterwards stays hidden until the next call, which must come before a running total has had
        ``spark.sql.streaming.minBatchesToRetain`` further micro-batches: Spark keeps no older totals.
        """
        newest = [self._held(name)[-1] for name in names]
        self.commit(*(replace(load, options={**load.options, POINT: self._last_batch(load) if load.format == STATE else point})
                      for load in newest))

    # -- writing --------------------------------------------------------------
    def stage(self, name: str, df: DataFrame, schema: T.StructType | None = None,
              fmt: str = "parquet", options: dict | None = None) -> Load:
        """Write new content of ``name`` that readers don't see before :meth:`commit`.

        An existing table keeps its column types; a new one takes those of ``schema`` or ``df``.  The rows
        written are counted on the way.
        """
        held = self._held(name)
        target = held[-1].columns if held else schema or df.schema
        seen, folder = Observation(f"rows_{uuid.uuid4().hex}"), self._new_folder(name)
        (conform(df, target).observe(seen, F.count(F.lit(1)).alias("rows"))
            .write.format(fmt).options(**dict(options or {})).save(folder))
        return Load(name, folder, target, fmt, dict(options or {}), rows=int(seen.get["rows"]))

    def staged(self, load: Load) -> DataFrame:
        """Read staged content back."""
        return self.spark.read.schema(load.columns).format(load.format).options(**load.options).load(load.folder)

    def replace(self, name: str, df: DataFrame, schema: T.StructType | None = None,
                fmt: str = "parquet", options: dict | None = None) -> int:
        """Replace the whole content of ``name`` with ``df``; returns the rows written."""
        load = self.stage(name, df, schema, fmt, options)
        self.commit(load)
        return load.rows

    def stage_partitions(self, name: str, df: DataFrame, partition_by: Sequence[str], fmt: str = "parquet") -> Load:
        """Write new content for the partitions of ``name`` that ``df`` holds rows for.

        Rows are gathered by partition first, so a partition becomes a few files instead of one for every task,
        and a very large one is still written by several.
        """
        held = self._held(name)
        target = held[-1].columns if held else T.StructType(
            [f for f in df.schema.fields if f.name not in partition_by] + [df.schema[p] for p in partition_by])
        seen, folder = Observation(f"parts_{uuid.uuid4().hex}"), self._new_folder(name)
        # Empty text is stored like null in a partition's folder name.
        values = F.array(*[F.nullif(F.col(_quote(p)).cast("string"), F.lit("")) for p in partition_by])
        (conform(df, target).hint("rebalance", *partition_by).observe(seen, F.collect_set(values).alias("parts"))
            .write.partitionBy(*partition_by).format(fmt).save(folder))
        parts = [tuple(p) for p in seen.get["parts"]]
        return Load(name, folder if parts else None, target, fmt, partition_by=list(partition_by), parts=parts)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: Sequence[str], fmt: str = "parquet") -> list[tuple]:
        """Replace only the partitions that ``df`` holds rows for; returns their values."""
        load = self.stage_partitions(name, df, partition_by, fmt)
        self.commit(load)
        return load.parts

    def drop_partitions(self, name: str, parts: Sequence[tuple]) -> None:
        """Empty single partitions of ``name``; their files are kept."""
        newest = self._held(name)[-1]
        self.commit(Load(name, None, newest.columns, newest.format, newest.options, newest.partition_by, list(parts)))

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """``table_name, row_count`` for the current content of each table."""
        parts = [self.table(n).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(n).alias("table_name"), "row_count") for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
