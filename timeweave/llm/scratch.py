"""Intermediate tables of one run, under the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or a new temporary folder where it is unset in a local session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


class Scratch:
    """A new folder of Parquet tables that cut lineage.

    Executors can be lost at any time: what is saved here lies on shared storage and is
    never computed again.  ``drop`` removes tables that this object wrote; the others stay
    until the folder ``path`` is removed, since returned DataFrames still read them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
        self._made: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Writes ``df`` once and returns it read back."""
        path = f"{self.path}/{len(self._made)}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(saved)] = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Removes a table that ``save`` returned and nothing reads any more."""
        path = self._made.get(id(saved))
        if path:
            jvm = self.spark.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
