"""Stored tables: write, register, replace whole or by partition.

Every write lands in a fresh version folder ``{root}/{database}/{name}/v-<stamp>``; the
catalog name, or only the partitions concerned, is then pointed at it.  Nothing
is overwritten in place, so a job that dies half-way leaves the previous
version intact and a rerun simply publishes a new one.  Dropping a registration
leaves its files, as external tables do.  Old versions stay until
:meth:`Warehouse.expire` removes those that the same warehouse object wrote.

The storage root defaults to a sub-folder of the cluster's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d.rstrip("/")


def storage_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/fleetshift"


def new_version() -> str:
    return f"v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


class Warehouse:
    """A set of named Parquet tables under one storage root."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = "fleet"):
        self.spark = spark
        self.root = (root or storage_root(spark)).rstrip("/")
        self.database = database
        self._written: dict[str, list[str]] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION '{self.root}/{database}.db'"
        )

    def qualified(self, name: str) -> str:
        return name if "." in name else f"{self.database}.{name}"

    def folder(self, name: str) -> str:
        return f"{self.root}/{self.database}/{name}"

    def _new_version(self, name: str) -> str:
        path = f"{self.folder(name)}/{new_version()}"
        self._written.setdefault(name, []).append(path)
        return path

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {quote(self.qualified(name))}").collect()
        for r in rows:
            if r["col_name"] == "Location":
                return r["data_type"]
        raise RuntimeError(f"table {name} has no location")

    def register(self, name: str, path: str, partitioned: bool = False) -> None:
        """Point ``name`` at existing Parquet files, replacing an earlier registration."""
        q = quote(self.qualified(name))
        if not partitioned and self.exists(name):
            same = [f.name for f in self.spark.table(q).schema] == [f.name for f in self.spark.read.parquet(path).schema]
            if same and not self._is_partitioned(name):
                # One step: a job that stops here leaves the table on its old or its new files.
                self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(self.qualified(name))
                return
        self.spark.sql(f"DROP TABLE IF EXISTS {q}")
        self.spark.sql(f"CREATE TABLE {q} USING parquet LOCATION '{path}'")
        if partitioned:
            self.spark.sql(f"ALTER TABLE {q} RECOVER PARTITIONS")

    def has_folders(self, path: str) -> bool:
        """Whether files lie in ``column=value`` folders below ``path``."""
        fs, hadoop_path = _files(self.spark, path)
        return bool(fs.globStatus(hadoop_path(f"{path}/*=*")))

    def _is_partitioned(self, name: str) -> bool:
        return any(c.isPartition for c in self.spark.catalog.listColumns(self.qualified(name)))

    def register_typed(self, name: str, path: str, schema: T.StructType) -> DataFrame:
        """Register existing Parquet files under a declared schema; the codec comes from the files."""
        q = quote(self.qualified(name))
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"DROP TABLE IF EXISTS {q}")
        self.spark.sql(f"CREATE TABLE {q} ({columns}) USING parquet LOCATION '{path}'")
        return self.spark.table(self.qualified(name))

    def write(
        self,
        df: DataFrame,
        name: str,
        codec: str = "snappy",
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and return that version read back."""
        path = self._new_version(name)
        writer = df.write.mode("errorifexists").option("compression", codec)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.register(name, path, partitioned=bool(partition_by))
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        """The current version of ``name``, pinned to its files."""
        return self.spark.read.parquet(self.location(name))

    def refresh(self, df: DataFrame, name: str, schema: T.StructType) -> DataFrame:
        """Replace ``name`` whole, converting each column to its declared type."""
        return self.write(typed(df, schema), name)

    def ensure(self, name: str, schema: T.StructType) -> DataFrame:
        """Return the current rows of ``name``; create it empty only if it was never written.

        A table that the catalog has lost, as after a stop between two statements,
        is registered again with its newest complete version.
        """
        if not self.exists(name):
            newest = latest_version(self.spark, self.folder(name))
            if newest:
                self.register(name, newest)
                return self.read(name)
            return self.write(self.spark.createDataFrame([], schema), name)
        return self.read(name)

    def replace_range(
        self,
        name: str,
        rows: DataFrame,
        period_col: str,
        lo: int,
        hi: int,
        schema: T.StructType,
    ) -> DataFrame:
        """Remove periods ``lo..hi`` (inclusive) from ``name`` and insert ``rows``, which must lie in that range.

        The table is stored by day.  Only the days of the range are written
        again, their other hours kept; an empty ``rows`` still clears the range.
        Bounds are compared as integers, never parsed.
        """
        period, first, last = F.col(period_col), lo // 100, hi // 100
        within = F.coalesce(period.between(lo, hi), F.lit(False))
        new = typed(rows, schema).withColumn(
            period_col, F.when(within, period).otherwise(F.raise_error(F.lit(f"new rows of {name} lie outside {lo}..{hi}")).cast("int"))
        )
        kept = self.read_partitioned(name, schema, "day").where(F.col("day").between(first, last) & ~within).drop("day")
        held = [day for day in self.partitions(name) if first <= day <= last]
        self.replace_partitions(name, by_day(kept.unionByName(new), period_col).hint("rebalance", "day"), "day", held)
        return self.read_partitioned(name, schema, "day").drop("day")

    def read_partitioned(self, name: str, schema: T.StructType, by: str) -> DataFrame:
        """Rows of a table stored by the int column ``by``, which comes last.

        A table that was never written is created empty; one that the catalog
        has lost gets the newest complete version of every partition.
        """
        if not self.exists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(
                f"CREATE TABLE {quote(self.qualified(name))} ({columns}, `{by}` int) "
                f"USING parquet PARTITIONED BY (`{by}`) LOCATION '{self.folder(name)}'"
            )
            self._point(name, by, latest_partitions(self.spark, self.folder(name), by))
        return self.spark.table(self.qualified(name))

    def partitions(self, name: str) -> list[int]:
        found = self.spark.sql(f"SHOW PARTITIONS {quote(self.qualified(name))}").collect()
        return [int(r.partition.split("=")[1]) for r in found]

    def replace_partitions(self, name: str, rows: DataFrame, by: str, emptied: list[int]) -> None:
        """Replace each partition that ``rows`` have, and those in ``emptied`` even if they have none.

        Each partition changes from its old to its new files in one step; all
        others keep their files, whenever the job stops.
        """
        self._point(name, by, write_partitions(rows, by, self._new_version(name), emptied))

    def _point(self, name: str, by: str, folders: dict[int, str]) -> None:
        q, known = quote(self.qualified(name)), set(self.partitions(name))
        added = [f"PARTITION (`{by}`={v}) LOCATION '{path}'" for v, path in folders.items() if v not in known]
        if added:
            self.spark.sql(f"ALTER TABLE {q} ADD IF NOT EXISTS {' '.join(added)}")
        for value in sorted(known & set(folders)):
            self.spark.sql(f"ALTER TABLE {q} PARTITION (`{by}`={value}) SET LOCATION '{folders[value]}'")
        self.spark.catalog.refreshTable(self.qualified(name))

    def expire(self, name: str) -> int:
        """Delete the versions of ``name`` that this object wrote and no query of the table reads any more.

        Frames that were returned for those versions stop working.  Returns how
        many versions went; the current one always stays.
        """
        used = [self.location(name)]
        if _plain(used[0]) == _plain(self.folder(name)):  # each partition has files of its own
            by = next(c.name for c in self.spark.catalog.listColumns(self.qualified(name)) if c.isPartition)
            used = [*latest_partitions(self.spark, self.folder(name), by).values()]
        old = [p for p in self._written.get(name, []) if not any(_plain(u).startswith(_plain(p)) for u in used)]
        for path in old:
            fs, hadoop_path = _files(self.spark, path)
            fs.delete(hadoop_path(path), True)
        self._written[name] = [p for p in self._written.get(name, []) if p not in old]
        return len(old)


def by_day(rows: DataFrame, period_col: str) -> DataFrame:
    """Add ``day``, the ``yyyyMMdd`` of an integer period; 0 where there is none."""
    return rows.withColumn("day", F.coalesce(F.floor(F.col(period_col) / 100), F.lit(0)).cast("int"))


def _files(spark: SparkSession, path: str):
    """The file system that holds ``path`` and the constructor of its paths."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _plain(path: str) -> str:
    """A path without scheme, as the catalog and the file system write it differently."""
    return path.split(":", 1)[-1].replace("//", "/").rstrip("/") + "/"


def write_partitions(rows: DataFrame, by: str, path: str, values: list) -> dict:
    """Write ``rows`` with a folder for each value of ``by``, for ``values`` even without rows; the folder of each.

    Every task writes the rows it holds, so that a large folder is the work of many. Rows of many folders
    should come with the hint ``rebalance`` on ``by``, or each task writes a small file into each of them.
    """
    spark = rows.sparkSession
    rows.write.mode("errorifexists").partitionBy(by).parquet(path)
    fs, hadoop_path = _files(spark, path)
    for value in values:
        fs.mkdirs(hadoop_path(f"{path}/{by}={value}"))
    return latest_partitions(spark, path, by, "", str if isinstance(rows.schema[by].dataType, T.StringType) else int)


def mark_version(spark: SparkSession, path: str, marker: str) -> None:
    """Put an empty file ``marker`` beside the data files of a version; readers skip names that start with ``_``."""
    fs, hadoop_path = _files(spark, path)
    fs.create(hadoop_path(f"{path}/{marker}"), True).close()


def latest_partitions(spark: SparkSession, folder: str, by: str, versions: str = "/v-*", kind: type = int) -> dict:
    """The newest folder of each partition among the complete versions below ``folder``."""
    fs, hadoop_path = _files(spark, folder)
    found = sorted(str(f.getPath()) for f in fs.globStatus(hadoop_path(f"{folder}{versions}/{by}=*")) or [])
    complete = {str(f.getPath().getParent()) for f in fs.globStatus(hadoop_path(f"{folder}{versions}/_SUCCESS")) or []}
    return {kind(p.rsplit("=", 1)[1]): p for p in found if p.rsplit("/", 1)[0] in complete}


def latest_version(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> str | None:
    """The newest ``v-*`` folder below ``folder`` that holds ``marker``, which is written last."""
    fs, hadoop_path = _files(spark, folder)
    found = fs.globStatus(hadoop_path(f"{folder}/v-*/{marker}")) or []
    versions = [str(f.getPath()).removesuffix(f"/{marker}") for f in found]
    return max(versions, default=None)


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, each converted to its declared type."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Replace a named view so SQL users can query ``df`` by name."""
    df.createOrReplaceTempView(name)
    return df


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: position from 1, name and lower-case Spark SQL type."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string"
    )


def period_in(period: Column | str, lo: int, hi: int) -> Column:
    p = F.col(period) if isinstance(period, str) else period
    return p.between(F.lit(lo), F.lit(hi))
