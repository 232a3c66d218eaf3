"""Small file-system helpers that work on any Hadoop-compatible store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on whichever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` completed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter for streaming ``path``.

    A streaming file source watches a folder.  When ``path`` names a single
    file, the source watches its folder and keeps only that file name.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return p.getParent().toString(), p.getName()
    return path, None


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create the folder ``path`` unless it exists; returns it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)
    return path


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The data files at or below ``path`` in order of their names.

    Files and folders whose names start with ``_`` or ``.`` are not data.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    root = fs.getFileStatus(p).getPath().toString()
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        name = files.next().getPath().toString()
        if not any(part[:1] in ("_", ".") for part in name[len(root):].split("/")):
            found.append(name)
    return sorted(found)
