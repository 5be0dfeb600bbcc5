"""Exact duplicate removal against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by SHA-256 digest, with one row for each
distinct text ever seen.  A new batch is reduced to one row per digest, checked against the
index with a sort-merge anti-join that does not move the index, and what is new is appended.
Running a batch again gives the same decisions.

Texts are equal when they are identical; a null text counts as empty.  Among equal texts of
one batch the row with the largest ``doc_id`` stays (a null id loses to any other, and of
rows repeated with that id one stays); a text indexed by an earlier batch keeps its row
there.  Other columns are ignored, whatever their names, and an empty batch gives an empty result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeweave.llm.scratch import Scratch
from timeweave.sources.tables import table_path


def _digest():
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def open_index(spark: SparkSession, location: str, buckets: int = 64) -> str:
    """Name of the index table stored at ``location``, which is created if it is absent.

    ``buckets`` fixes how many files later merges read side by side; choose about one for
    each 100 million texts or more, and keep it for the life of the index.
    """
    name = "digest_index_" + hashlib.md5(location.encode()).hexdigest()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return name


def decide(docs: DataFrame, location: str, scratch: Scratch, buckets: int = 64) -> DataFrame:
    """Adds the batch's new texts to the index and returns ``digest, keep_id, group_size``.

    One row for each distinct text of the batch; ``group_size`` counts its rows in the batch.
    """
    spark = docs.sparkSession
    index = open_index(spark, location, buckets)
    batch = (
        docs.select(_digest().alias("digest"), F.col("doc_id").cast("bigint").alias("doc_id"))
        .groupBy("digest")
        .agg(F.max("doc_id").alias("last_id"), F.count("*").alias("group_size"))
    )
    batch = scratch.save(batch)
    fresh = batch.join(spark.table(index), "digest", "left_anti").select("digest", F.col("last_id").alias("keep_id"))
    fresh.repartition(buckets, "digest").write.insertInto(index)
    spark.catalog.refreshTable(index)
    return scratch.save(batch.join(spark.table(index), "digest").select("digest", "keep_id", "group_size"))


def duplicates(docs: DataFrame, location: str, scratch: Scratch, buckets: int = 64) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    decided = decide(docs, location, scratch, buckets)
    rows = docs.select("doc_id", _digest().alias("digest")).groupBy("digest", "doc_id").agg(F.count("*").alias("_n"))
    # Repeated rows were counted as one above; they come back here, and one of them is kept.
    return (
        rows.join(decided, "digest")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_n")))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def without_duplicates(docs: DataFrame, location: str, scratch: Scratch, buckets: int = 64) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    # Ids within a struct match even if they are null, and one key serves both steps, so rows move once.
    kept = decide(docs, location, scratch, buckets).select(F.struct("digest", "keep_id").alias("_key"))
    rows = docs.select(F.struct("*").alias("_row"), F.struct(_digest(), F.col("doc_id").cast("bigint")).alias("_key"))
    copy = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return rows.join(kept, "_key", "left_semi").withColumn("_copy", copy).where("_copy = 1").select("_row.*")


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all ``documents``, decided by a new index."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    scratch = Scratch(spark, "exact-duplicates")
    return duplicates(docs, f"{scratch.path}/index", scratch)
