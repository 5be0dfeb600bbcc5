"""The bitemporal merge for any table of keyed records: columns and erase markers are parameters."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.functions.scalars import ERASE_STRING, parse_timestamp
from timeweave.operators import bitemporal
from timeweave.operators.versions import newest_per_group
from timeweave.schema import CUSTOMER_DATA_COLUMNS
from timeweave.sources.sinks import materialize


@dataclass(frozen=True)
class RecordColumns:
    """Which columns of a table play which part.

    ``start`` and ``change`` are times without zone; ``arrival`` is a unique
    number that orders changes made at one time.  ``markers`` gives the value
    that erases a column, by column name; other columns cannot be erased.
    """

    key: tuple[str, ...]
    attributes: tuple[str, ...]
    start: str = "start_tms"
    change: str = "last_chg_tms"
    arrival: str = "delta_id"
    markers: Mapping[str, object] = field(default_factory=dict)

    @property
    def history(self) -> list[str]:
        return [*self.key, self.start, "end_tms", *self.attributes, "txn_start_tms", "txn_end_tms"]


def is_usable(columns: RecordColumns):
    """Changes without start or change time cannot be placed and are skipped."""
    return F.col(columns.start).isNotNull() & F.col(columns.change).isNotNull()


def _prepared(changes: DataFrame, c: RecordColumns) -> DataFrame:
    """Usable changes, copies once, named and flagged as the fold expects them."""
    content = [*c.key, c.start, c.change, *c.attributes]
    once = changes.filter(is_usable(c)).groupBy(*content).agg(F.min(c.arrival).alias("_arrival"))
    erased = {a: F.coalesce(F.col(a) == F.lit(c.markers[a]), F.lit(False)) if a in c.markers else F.lit(False) for a in c.attributes}
    return once.select(
        *c.key,
        F.col("_arrival").alias("delta_id"),
        F.lit(0).alias("batch_id"),
        F.col(c.start).alias("start_tms"),
        F.col(c.change).alias("last_chg_tms"),
        *[F.when(~erased[a], F.col(a)).alias(a) for a in c.attributes],
        *[erased[a].alias(f"_erased_{a}") for a in c.attributes],
        F.lit(False).alias("_copy"),
    )


def merge_records(changes: DataFrame, columns: RecordColumns, history: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(history with all changes applied, rejected changes), by the rules of the bitemporal merge.

    ``history`` has the columns ``columns.history``; without it, each key's
    first change opens its history.  A change dated before its key's first
    start is rejected.
    """
    c, key = columns, list(columns.key)
    prepared = _prepared(changes, c)
    if history is None:
        types = {f.name: f.dataType.simpleString() for f in changes.schema}
        typed = [f"`{n}` {types.get(n, 'timestamp_ntz')}" for n in c.history]
        history = changes.sparkSession.createDataFrame([], ", ".join(typed))
    touched = history.join(prepared.select(*key).distinct(), key, "left_semi")
    counts = touched.groupBy(*key).agg(F.count(F.lit(1)).alias("_n_stored"))
    live = newest_per_group(touched, [*key, c.start], ["txn_start_tms"]).join(counts, key)
    live = live.withColumnRenamed(c.start, "start_tms")
    merged = materialize(bitemporal.merge_changes(live, prepared, key, list(c.attributes)), "record_changes")

    ended = merged.filter(F.col("kind") == "expire").select(
        *key,
        bitemporal.from_micros("_s").alias(c.start),
        bitemporal.from_micros("_t").alias("txn_start_tms"),
        bitemporal.from_micros("_te").alias("_ended"),
    )
    kept = history.join(ended, [*key, c.start, "txn_start_tms"], "left").withColumn(
        "txn_end_tms", F.coalesce("_ended", "txn_end_tms")
    )
    added = merged.filter(F.col("kind") == "insert").select(
        *key,
        bitemporal.from_micros("_s").alias(c.start),
        bitemporal.from_micros("_e").alias("end_tms"),
        *[F.col(f"_a{i}").cast(changes.schema[a].dataType).alias(a) for i, a in enumerate(c.attributes)],
        bitemporal.from_micros("_t").alias("txn_start_tms"),
        bitemporal.from_micros("_te").alias("txn_end_tms"),
    )
    rejected = merged.filter(F.col("kind") == "reject").select(F.col("delta_id").alias(c.arrival))
    return (
        kept.select(*c.history).unionByName(added.select(*c.history)),
        changes.join(rejected, c.arrival, "left_semi"),
    )


CUSTOMER_RECORDS = RecordColumns(
    key=("cust_id",),
    attributes=tuple(CUSTOMER_DATA_COLUMNS),
    arrival="row_seq",
    markers=dict.fromkeys(CUSTOMER_DATA_COLUMNS, ERASE_STRING),
)


def run_cust_history_merge(spark, tables_dir):
    """Builds the customer history from sparse records; skipped and rejected ones get tables of their own."""
    from timeweave.sources.sinks import fresh_location, write_ordered, write_table
    from timeweave.sources.tables import read_table

    raw = read_table(spark, tables_dir, "cust_versions")
    columns = CUSTOMER_RECORDS
    parsed = raw.withColumns({c: parse_timestamp(c) for c in (columns.start, columns.change)})
    merged, rejected = merge_records(parsed, columns)
    root = fresh_location(spark, "cust_history")
    unreadable = parse_timestamp(columns.start).isNull() | parse_timestamp(columns.change).isNull()
    write_table(raw.filter(unreadable), f"{root}/skipped")
    write_table(rejected, f"{root}/rejected")
    return write_ordered(merged, f"{root}/history", [*columns.key, columns.start])
