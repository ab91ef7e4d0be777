"""Named Parquet tables: reading inputs, writing outputs, publishing snapshots."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from chanlake.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Path of an input table in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table of a tables folder ('<dir>/<name>.parquet').

    Tables with a known schema are read with it, so nothing is inferred.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Materialise a DataFrame as a Parquet table ('overwrite' or 'append')."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet table written by the warehouse (schema optional)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path as a URI that names its file system."""
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toUri().toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a path exists on the cluster's file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when a path is a folder on the cluster's file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size, modification time) of every file below path (or of path itself)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        st = files.next()
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return out


PUBLISHED_MARKER = "_PUBLISHED"


def publish_snapshot(spark: SparkSession, root: str, tables: dict[str, callable]) -> str:
    """Write a set of tables as one new version and make it current at once.

    tables maps a table name to a function(version_dir) that writes it there
    (so later tables can read earlier ones).  Only after every table is
    written does the version get its '_PUBLISHED' marker; readers take the
    newest marked version, so they see either all old or all new tables.
    Creating one small file is atomic on HDFS and on object stores alike,
    and nothing is renamed or deleted.  Returns the version folder.
    """
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    version_dir = f"{root.rstrip('/')}/{version}"
    for _, write in tables.items():
        write(version_dir)
    fs, marker = _fs(spark, f"{version_dir}/{PUBLISHED_MARKER}")
    fs.create(marker, False).close()
    return version_dir


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published version, or None before the first publish."""
    fs, hroot = _fs(spark, root.rstrip("/"))
    if not fs.exists(hroot):
        return None
    versions = sorted(
        (st.getPath().getName() for st in fs.listStatus(hroot) if st.isDirectory()), reverse=True)
    for name in versions:
        if name.startswith("v") and fs.exists(
                spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}/{PUBLISHED_MARKER}")):
            return f"{root.rstrip('/')}/{name}"
    return None
