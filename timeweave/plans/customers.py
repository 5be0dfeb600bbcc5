"""Customer records with sparse columns, stored as text: parsing, forward fill, valid ends.

Each row is one version of a customer's record at a valid start; its data
columns are sparse (NULL = not supplied in that version).  The jobs roll
values forward within a start or across the whole timeline, end every version
a microsecond before the next distinct start, and read the current state.

Order within a customer is (start, change time with NULLs first, row_seq);
``row_seq`` is unique, so every order is total and results do not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.functions.scalars import minus_tick, parse_timestamp
from timeweave.operators.scans import fill_forward, next_greater
from timeweave.operators.versions import forward_fill, newest_per_group, previous_differs
from timeweave.schema import CUSTOMER_DATA_COLUMNS

KEY = ["cust_id"]
DATA = list(CUSTOMER_DATA_COLUMNS)
COLUMNS = ["cust_id", "start_tms", "last_chg_tms", *DATA, "row_seq"]
TICK = "microsecond"


def parse_versions(raw: DataFrame) -> DataFrame:
    """Typed versions: both time columns parsed; empty or unparseable text becomes NULL."""
    return raw.select(
        "cust_id",
        parse_timestamp("start_tms").alias("start_tms"),
        parse_timestamp("last_chg_tms").alias("last_chg_tms"),
        *DATA,
        "row_seq",
    )


def unparsed_change_times(raw: DataFrame) -> DataFrame:
    """Rows whose change time is missing or does not parse, with the raw text."""
    return raw.filter(parse_timestamp("last_chg_tms").isNull()).select(
        "cust_id", "row_seq", F.col("last_chg_tms").alias("raw_last_chg_tms")
    )


def _within_start_order():
    return [F.col("last_chg_tms").asc_nulls_first(), F.col("row_seq").asc()]


def cust_roll_forward(versions: DataFrame) -> DataFrame:
    """Each data column takes the last non-NULL value at or before the row, within one start only."""
    return forward_fill(versions, KEY + ["start_tms"], _within_start_order(), DATA).select(*COLUMNS)


def cust_fill_timeline(versions: DataFrame) -> DataFrame:
    """Each data column takes the last non-NULL value at or before the row, across the whole timeline."""
    order = ["start_tms", "last_chg_tms", "row_seq"]
    return fill_forward(versions, KEY, order, DATA).select(*COLUMNS)


def cust_valid_end(versions: DataFrame) -> DataFrame:
    """Every version ends a microsecond before the customer's next distinct start; the last start is open."""
    with_next = next_greater(versions, KEY, "start_tms", "_next_start")
    return with_next.select(
        "cust_id", "start_tms", "last_chg_tms", minus_tick(F.col("_next_start"), TICK).alias("end_tms"), "row_seq"
    )


def cust_version_snapshot(versions: DataFrame) -> DataFrame:
    """After the within-start fill, the highest row_seq per (customer, start, change time)."""
    filled = cust_roll_forward(versions)
    return newest_per_group(filled, KEY + ["start_tms", "last_chg_tms"], ["row_seq"]).select(*COLUMNS)


def cust_current_state(versions: DataFrame) -> DataFrame:
    """Each customer's whole-timeline fill read at its last row.

    The last row's filled value of a column is the column's last non-NULL
    value in timeline order, so this is one aggregate per customer with
    partial aggregation -- no window over a customer's whole history.
    """
    order = F.struct(
        F.col("start_tms"), F.col("last_chg_tms"), F.col("row_seq")
    )
    aggs = [F.max_by(F.struct("start_tms", "last_chg_tms", "row_seq"), order).alias("_last")]
    aggs += [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in DATA]
    state = versions.groupBy(*KEY).agg(*aggs)
    return state.select(
        "cust_id",
        F.col("_last.start_tms").alias("start_tms"),
        F.col("_last.last_chg_tms").alias("last_chg_tms"),
        *DATA,
        F.col("_last.row_seq").alias("row_seq"),
    )


def cust_drop_noops(versions: DataFrame) -> DataFrame:
    """After the within-start fill, a start's first version and each that changes a data column."""
    filled = cust_roll_forward(versions)
    keep = previous_differs(filled, KEY + ["start_tms"], _within_start_order(), DATA)
    return filled.withColumn("_keep", keep).filter("_keep").select(*COLUMNS)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.


def _raw(spark, tables_dir):
    from timeweave.sources.tables import read_table

    return read_table(spark, tables_dir, "cust_versions")


def run_cust_roll_forward(spark, tables_dir):
    """Fills within each start; rows whose change time does not parse are written to a report table."""
    from timeweave.sources.sinks import fresh_location, write_table

    raw = _raw(spark, tables_dir)
    write_table(unparsed_change_times(raw), f"{fresh_location(spark, 'cust_unparsed')}/rows")
    return cust_roll_forward(parse_versions(raw))


def run_cust_valid_end(spark, tables_dir):
    return cust_valid_end(parse_versions(_raw(spark, tables_dir)))


def run_cust_fill_timeline(spark, tables_dir):
    return cust_fill_timeline(parse_versions(_raw(spark, tables_dir)))


def run_cust_version_snapshot(spark, tables_dir):
    return cust_version_snapshot(parse_versions(_raw(spark, tables_dir)))


def run_cust_current_state(spark, tables_dir):
    return cust_current_state(parse_versions(_raw(spark, tables_dir)))


def run_cust_drop_noops(spark, tables_dir):
    return cust_drop_noops(parse_versions(_raw(spark, tables_dir)))
