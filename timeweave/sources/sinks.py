"""Versioned Parquet tables: one directory per committed version.

Plain Parquet has no MERGE and no atomic overwrite, so a table here is a
folder of versions ``v=<20-digit number>``.  A version is written once, by one
Spark job; the Parquet committer's ``_SUCCESS`` file marks it complete.  A
reader takes the highest complete version, so a job that dies half-way leaves
only an incomplete folder that nobody reads, and a table is never overwritten
while it is being read.  Version numbers are chosen by the writer (a batch id,
a log position) so that rerunning a committed step is detectable and skipped.

Paths go through Hadoop's FileSystem API, so the same code works on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "v="


def storage_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints: ``spark.checkpoint.dir``.

    Jobs that keep state across runs (streams, incremental tables) put it
    under this folder, which on a cluster is shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/timeweave/{name}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def folder_names(spark: SparkSession, path: str) -> set[str]:
    """Names of what lies in a folder."""
    fs, jpath = _fs(spark, path)
    return {status.getPath().getName() for status in fs.listStatus(jpath)}


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers of ``table`` whose write completed, ascending."""
    fs, jpath = _fs(spark, table)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def latest_version(spark: SparkSession, table: str) -> int | None:
    versions = committed_versions(spark, table)
    return versions[-1] if versions else None


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/{_PREFIX}{version:020d}"


def write_version(df: DataFrame, table: str, version: int) -> str:
    """Writes ``df`` as version ``version`` of ``table`` in one Spark job.

    An existing complete version is never replaced; an incomplete folder left
    by a crashed attempt is overwritten by the retry.
    """
    spark = df.sparkSession
    path = version_path(table, version)
    if path_exists(spark, f"{path}/_SUCCESS"):
        raise FileExistsError(f"version {version} of {table} is already committed")
    df.write.mode("overwrite").parquet(path)
    return path


def read_version(spark: SparkSession, table: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """Reads a committed version (the newest by default); an absent table reads empty."""
    if version is None:
        version = latest_version(spark, table)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table, version))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to a new Parquet folder and returns it read back.

    Used where a job's result is a stored table: the returned
    frame reads the committed files, so its lineage ends at the write.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_ordered(df: DataFrame, path: str, order: list[str]) -> DataFrame:
    """Like :func:`write_table`, with the rows range-partitioned and sorted by ``order``.

    Later reads of a key or a time range can then skip most files and row groups.
    """
    return write_table(df.repartitionByRange(*order).sortWithinPartitions(*order), path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to a new folder under the storage root and returns it read back.

    Cuts the lineage where several outputs read one expensive result.  Unlike
    ``checkpoint()`` on an unpersisted frame, which runs the plan once to
    count and again to save, the plan runs exactly once; the files are on the
    shared storage, so a lost executor does not lose them.
    """
    return write_table(df, fresh_location(df.sparkSession, name))

