"""File-level sources and sinks: CSV delivery, per-file Parquet checks, JDBC."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pa_fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetshift.sources.storage import new_version


def scan_parquet_glob(spark: SparkSession, pattern: str, base: str) -> DataFrame:
    """Read every Parquet file matching a wildcard such as ``base/pu_year=*/pu_month=*``.

    ``basePath`` keeps the folder values as columns.
    """
    return spark.read.option("basePath", base).parquet(pattern)


def read_typed_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Put a declared schema over existing Parquet files; the codec comes from the files."""
    return spark.read.schema(schema).parquet(path)


def export_csv(df: DataFrame, path: str) -> str:
    """Deliver ``df`` as CSV with a header row, in ``df``'s order, under a new folder of ``path``."""
    target = f"{path}/{new_version()}"
    df.write.mode("errorifexists").option("header", True).csv(target)
    return target


def export_to_parquet(df: DataFrame, path: str, codec: str = "gzip", partition_by: list[str] | None = None) -> DataFrame:
    """Write compressed Parquet in parallel and return the written files read back."""
    w = df.write.mode("errorifexists").option("compression", codec)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parquet_file_summary(spark: SparkSession, path: str) -> DataFrame:
    """Rows, columns and bytes of every data file of a Parquet dataset, each from the file's own footer.

    Tasks read the footers only.  Where the storage is one that just Spark can open, Spark reads the files one
    after another for their columns and counts their rows together.
    """
    # Only names and sizes are read here, not the contents.
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(path)
        .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
    )
    first = listed.first()
    if first is None or _opens(first.path):
        found = listed.mapInPandas(_read_footers, "path string, bytes long, rows long, columns int")
    else:
        columns = [(r.path, len(spark.read.parquet(r.path).columns)) for r in listed.toLocalIterator()]
        rows = spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("rows"))
        found = listed.join(spark.createDataFrame(columns, "path string, columns int"), "path").join(rows, "path", "left")
    return found.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "columns", "bytes"
    )


def _opens(path: str) -> bool:
    """Whether Arrow can read files of this storage."""
    try:
        files, name = pa_fs.FileSystem.from_uri(path)
        return files.get_file_info(name).is_file
    except (pa.ArrowInvalid, OSError):
        return False


def _read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        footers = []
        for path in batch["path"]:
            files, name = pa_fs.FileSystem.from_uri(path)
            with pq.ParquetFile(name, filesystem=files) as file:
                footers.append((file.metadata.num_rows, len(file.schema_arrow)))
        yield batch.assign(rows=[n for n, _ in footers], columns=[n for _, n in footers])


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Load a database table or ``(query) alias``, in parallel ranges of ``split_column``."""
    props = dict(properties or {})
    if split_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=props,
    )


def copy_table_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Write ``df`` to a new database table and read it back."""
    df.write.mode("errorifexists").jdbc(url, table, properties=dict(properties or {}))
    return df.sparkSession.read.jdbc(url, table, properties=dict(properties or {}))
