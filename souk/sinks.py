"""Warehouse storage on plain Parquet, with atomic publication.

Each table is a sequence of immutable snapshot folders. A small append-only manifest
(Parquet, one file per commit) records which folders form the current content of a
table. A snapshot is written completely, then one manifest entry publishes it, so
readers see the old or the new content, never a mix, and a load that stops midway
leaves at most unpublished folders behind. Appends publish the earlier folders plus
the new one, so nothing is copied.

All writes go through Spark's file committers; the manifest is metadata only (one
row per commit), never table data.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST_SCHEMA = ("table_name string, seq long, paths array<string>, row_count long, run_id string, "
                   "committed_at timestamp")


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at path, or None if there is none. Any other failure is raised: a
    storage error must not pass for an empty table."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass(frozen=True)
class TableVersion:
    table_name: str
    seq: int
    paths: list[str]
    row_count: int
    run_id: str | None


class Warehouse:
    """Tables under one root folder, published through the manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"
        self._latest: dict[str, TableVersion] | None = None

    # ---------------------------------------------------------------- manifest
    def _manifest(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.manifest_path, MANIFEST_SCHEMA)

    def refresh(self) -> None:
        """Re-read the manifest (one small job); needed only when another writer commits."""
        m = self._manifest()
        latest: dict[str, TableVersion] = {}
        if m is not None:
            rows = m.groupBy("table_name").agg(F.max_by(F.struct(*m.columns), "seq").alias("v")).select("v.*")
            for r in rows.collect():
                latest[r.table_name] = TableVersion(r.table_name, r.seq, list(r.paths), r.row_count, r.run_id)
        self._latest = latest

    def versions(self) -> list[TableVersion]:
        """Latest published version of every table (metadata rows, read once)."""
        if self._latest is None:
            self.refresh()
        return list(self._latest.values())

    def current(self, table: str) -> TableVersion | None:
        if self._latest is None:
            self.refresh()
        return self._latest.get(table)

    def _commit(self, table: str, paths: list[str], rows: int, run_id: str | None) -> TableVersion:
        if self._latest is None:
            self.refresh()
        seq = max((v.seq for v in self._latest.values()), default=0) + 1
        values = [table, seq, paths, rows, run_id, F.current_timestamp()]
        columns = [field.split() for field in MANIFEST_SCHEMA.split(", ")]
        entry = self.spark.range(1, numPartitions=1).select(*[F.lit(v).cast(kind).alias(name) for v, (name, kind) in zip(values, columns)])
        entry.write.mode("append").parquet(self.manifest_path)
        version = TableVersion(table, seq, paths, rows, run_id)
        self._latest[table] = version
        return version

    # ------------------------------------------------------------------- tables
    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        v = self.current(table)
        if v is None:
            raise KeyError(f"table {table} has not been published under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*v.paths)

    def _write_snapshot(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> tuple[str, int]:
        """Write a new snapshot folder and count its rows (from the Parquet footers)."""
        path = f"{self.root}/tables/{table}/{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path, self.spark.read.parquet(path).count()

    def replace(self, table: str, df: DataFrame, run_id: str | None = None,
                partition_by: list[str] | None = None) -> TableVersion:
        """Publish df as the whole content of table (atomic for readers)."""
        path, rows = self._write_snapshot(table, df, partition_by)
        return self._commit(table, [path], rows, run_id)

    def append(self, table: str, df: DataFrame, run_id: str | None = None) -> TableVersion:
        """Publish the current content plus df (columns matched by name)."""
        cur = self.current(table)
        if cur is not None:
            existing_cols = self.spark.read.parquet(*cur.paths).columns
            df = df.select(*existing_cols)
        path, rows = self._write_snapshot(table, df)
        paths = (cur.paths if cur else []) + [path]
        return self._commit(table, paths, (cur.row_count if cur else 0) + rows, run_id)

    def replace_rows(self, table: str, keys: DataFrame, rows: DataFrame, run_id: str | None = None,
                     computed: dict[str, Column] | None = None) -> TableVersion:
        """Publish the table without the stored rows whose key is in `keys`, plus `rows`.

        The columns of `keys` are the key; null keys match nothing. Key columns that the table
        doesn't store are given in `computed`, as expressions over its columns. Only files that hold such
        rows are written anew, and the new version goes on using the others. If there is
        nothing to remove or add, the current version stays.
        """
        stored, key = self.read(table), keys.columns
        found = stored.withColumn("__file", F.col("_metadata.file_name")).withColumns(computed or {})
        held = found.select(*key, "__file").join(keys, key, "left_semi")
        touched = {r[0] for r in held.select("__file").distinct().collect()}
        if not touched and rows.isEmpty():
            return self.current(table)
        files: dict[str, list[str]] = {}  # by the name of their snapshot folder, and of the file itself
        for f in stored.inputFiles():
            for name in f.rsplit("/", 2)[1:]:
                files.setdefault(name, []).append(f)
        paths, rewritten = [], []
        for path in self.current(table).paths:
            own = files.get(path.rsplit("/", 1)[1], [])
            hit = [f for f in own if f.rsplit("/", 1)[1] in touched]
            rewritten += hit
            paths += [f for f in own if f not in hit] if hit else [path]
        new = rows.select(*stored.columns)
        if rewritten:
            kept = self.spark.read.schema(stored.schema).parquet(*rewritten).withColumns(computed or {})
            new = kept.join(keys, key, "left_anti").select(*stored.columns).unionByName(new)
        path, _ = self._write_snapshot(table, new)
        paths.append(path)
        return self._commit(table, paths, self.spark.read.schema(stored.schema).parquet(*paths).count(), run_id)

    def create_if_missing(self, table: str, schema: StructType) -> bool:
        """Publish an empty typed table unless one exists; True when created."""
        if self.exists(table):
            return False
        self.replace(table, self.spark.createDataFrame([], schema))
        return True

    def register_views(self) -> list[str]:
        """Temporary views over the current content of every table, for SQL users."""
        names = []
        for v in self.versions():
            self.spark.read.parquet(*v.paths).createOrReplaceTempView(v.table_name)
            names.append(v.table_name)
        return names


def write_jdbc(df: DataFrame, url: str, schema_name: str, table: str, mode: str = "append",
               batch_size: int = 1000, properties: dict[str, str] | None = None) -> None:
    """Insert df into schema_name.table through JDBC in multi-row batches.

    mode "append" keeps earlier rows; "replace" truncates the table first (keeping its
    declared column types) and writes exactly df.
    """
    if mode not in ("append", "replace"):
        raise ValueError("mode must be append or replace")
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", f"{schema_name}.{table}")
              .option("batchsize", batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    if mode == "replace":
        writer = writer.option("truncate", "true").mode("overwrite")
    else:
        writer = writer.mode("append")
    writer.save()


def new_run_id() -> str:
    return uuid.uuid4().hex
