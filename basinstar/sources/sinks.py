"""Table sinks with whole-table replacement.

A table lives in a folder; every write creates a new version sub-folder and
Spark's commit protocol writes ``_SUCCESS`` there only when all tasks have
committed. Readers open the newest version that has ``_SUCCESS``, so they
never see a half-written table, and a failed or lost write leaves the
previous version in place. Older versions are left for the operator's
retention policy; this module never deletes anything.

Paths go through the Hadoop file-system API, so the same code works on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")
WORK_SUBDIR = "basinstar"


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and state of the jobs.

    It is the cluster's ``spark.checkpoint.dir`` when set, otherwise the
    session's warehouse folder; both are shared locations on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{WORK_SUBDIR}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; when none is set, one under :func:`work_root` is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or f"{work_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/{label}/run-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a note) through the Hadoop API."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _versions(spark: SparkSession, folder: str) -> list[tuple[int, bool]]:
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            done = fs.exists(status.getPath().suffix("/_SUCCESS"))
            found.append((int(m.group(1)), bool(done)))
    return sorted(found)


def current_version_path(spark: SparkSession, path: str, fmt: str = "parquet") -> str | None:
    """Folder of the newest complete version of a table, or None."""
    complete = [v for v, done in _versions(spark, f"{path}/{fmt}") if done]
    return f"{path}/{fmt}/v={complete[-1]:06d}" if complete else None


def is_complete(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    return current_version_path(spark, path, fmt) is not None


def write_table(
    df: DataFrame,
    path: str,
    formats: Sequence[str] = ("parquet",),
    partition_by: Sequence[str] | None = None,
) -> str:
    """Replace the table at ``path`` whole and return the new Parquet version folder.

    Parquet (Snappy) is written first; the CSV copy (UTF-8, with a header) is
    then written from the stored Parquet, so the plan is evaluated once.
    """
    spark = df.sparkSession
    taken = [v for v, _ in _versions(spark, f"{path}/parquet")]
    version = (taken[-1] + 1) if taken else 1
    target = f"{path}/parquet/v={version:06d}"
    writer = df.write.mode("errorifexists").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    if "csv" in formats:
        stored = spark.read.parquet(target)
        csv_target = f"{path}/csv/v={version:06d}"
        stored.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").csv(csv_target)
    return target


def read_current(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of a table written by :func:`write_table`."""
    current = current_version_path(spark, path, fmt)
    if current is None:
        raise FileNotFoundError(f"no complete version of the table at {path}")
    if fmt == "csv":
        return spark.read.option("header", True).csv(current)
    return spark.read.parquet(current)


def publish_views(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL and BI users as temporary views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right under ``path``."""
    fs, hpath = _fs(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory())
