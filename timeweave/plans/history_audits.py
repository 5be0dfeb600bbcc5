"""Audits of the stored history: when beliefs were held, month-end restatements, and repair of faulty rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeweave.functions.scalars import clear_markers, minus_tick
from timeweave.plans.history import ATTRS, HISTORY_TICK, KEY, VERSION_KEY, is_valid_version, valid_stored
from timeweave.schema import AUDIT_COLUMNS, HISTORY_COLUMNS, STORED_HISTORY_COLUMNS


def history_txn_intervals(history: DataFrame) -> DataFrame:
    """When each belief about a start was held: from its change time to just before the start's next change.

    Stored transaction times and flags play no part, except that invalid rows are left out.
    """
    start = KEY + ["start_tms"]
    changes = history.filter(is_valid_version()).select(*start, F.col("last_chg_tms").alias("txn_start_tms")).distinct()
    following = F.lead("txn_start_tms").over(Window.partitionBy(*start).orderBy("txn_start_tms"))
    ended = changes.withColumn("txn_end_tms", minus_tick(following, HISTORY_TICK))
    return ended.withColumn("is_latest_txn", F.col("txn_end_tms").isNull())


# ---------------------------------------------------------------------------
# Month-end restatements.

#: Names of the compared attributes in the result, after ``then_`` and ``now_``.
SHORT_NAMES = {
    "data_provider_type": "provider_type",
    "asset_country": "country",
    "asset_currency": "currency",
    "asset_price": "price",
    "asset_maturity_tms": "maturity_tms",
}


def _month_openings(first: Column, last: Column) -> Column:
    """Dates of the midnights in [first, last] that open a month; NULL if there are none."""
    opening = F.trunc(first.cast("date"), "month")
    opening = F.when(opening.cast("timestamp_ntz") == first, opening).otherwise(F.add_months(opening, 1))
    final = F.trunc(last.cast("date"), "month")
    return F.when(opening <= final, F.sequence(opening, final, F.expr("INTERVAL 1 MONTH")))


def history_month_end_restated(history: DataFrame) -> DataFrame:
    """Month closes whose values, as recorded at the close, differ from what the history says now.

    Every version is laid on the month closes at which it counts.  After the
    last recorded change of a key both views agree for ever, which ends the
    months of open versions.  The newest version per close is an aggregate, so
    versions are combined before the shuffle.
    """
    clean = clear_markers(valid_stored(history), ATTRS)
    last_change = clean.groupBy(*KEY).agg(F.max(F.greatest("txn_start_tms", "txn_end_tms")).alias("_last_change"))
    recorded_now = F.col("txn_end_tms").isNull()
    first = F.when(recorded_now, F.col("start_tms")).otherwise(F.greatest("start_tms", "txn_start_tms"))
    last = F.least("end_tms", "txn_end_tms", "_last_change")
    laid = clean.join(last_change, KEY).select(
        *KEY,
        F.explode(_month_openings(first, last)).alias("close_tms"),
        "txn_start_tms",
        recorded_now.alias("_now"),
        F.struct(*[F.col(c).alias(SHORT_NAMES[c]) for c in ATTRS]).alias("_values"),
        F.struct("start_tms", "txn_start_tms").alias("_order"),
    ).withColumn("close_tms", F.col("close_tms").cast("timestamp_ntz"))
    known_then = F.col("txn_start_tms") <= F.col("close_tms")
    both = laid.groupBy(*KEY, "close_tms").agg(
        F.max_by("_values", F.when(known_then, F.col("_order"))).alias("_then"),
        F.max_by("_values", F.when(F.col("_now"), F.col("_order"))).alias("_now"),
    )
    issue = (
        F.when(F.col("_then").isNull(), F.lit("missing"))
        .when(F.col("_now").isNull(), F.lit("withdrawn"))
        .otherwise(F.lit("restated"))
    )
    return both.filter(~F.col("_then").eqNullSafe(F.col("_now"))).select(
        *KEY,
        "close_tms",
        issue.alias("issue"),
        *[F.col(view)[SHORT_NAMES[c]].alias(view[1:] + "_" + SHORT_NAMES[c]) for view in ("_then", "_now") for c in ATTRS],
    )


# ---------------------------------------------------------------------------
# Repair.

REPAIRED = ("last_chg_tms", "txn_end_tms", "is_latest_txn", "is_current")


def history_repair(history: DataFrame) -> DataFrame:
    """Versions whose change time, transaction end or flags contradict the sequence, with the right values.

    The versions of a start follow each other by transaction start.  Each ends a
    second before the next one, but not before its own start; a later stored end
    is right as long as it lies before the next version.  ``faults`` names the
    columns that are wrong.
    """
    versions = history.select(*HISTORY_COLUMNS).distinct()
    following = F.lead("txn_start_tms").over(Window.partitionBy(*KEY, "start_tms").orderBy("txn_start_tms"))
    due = F.greatest(minus_tick(F.col("_next"), HISTORY_TICK), F.col("txn_start_tms"))
    stored = F.col("txn_end_tms")
    right = {
        "last_chg_tms": F.col("txn_start_tms"),
        "txn_end_tms": F.when(
            F.col("_next").isNotNull(), F.when((stored > due) & (stored < F.col("_next")), stored).otherwise(due)
        ),
        "is_latest_txn": F.col("_next").isNull(),
        "is_current": F.col("end_tms").isNull(),
    }
    judged = versions.withColumn("_next", following).select(
        *VERSION_KEY,
        *[right[c].alias(c) for c in REPAIRED],
        F.array_compact(
            F.array(*[F.when(~F.col(c).eqNullSafe(right[c]), F.lit(c)) for c in REPAIRED])
        ).alias("faults"),
    )
    return judged.filter(F.size("faults") > 0)


def with_repairs(history: DataFrame, repairs: DataFrame, now_utc: dt.datetime) -> DataFrame:
    """The stored table with its faulty rows put right and stamped; all other rows stay as they are."""
    from timeweave.plans.incremental import run_stamp

    wall, run_id = run_stamp(now_utc)
    stored = history.select(*STORED_HISTORY_COLUMNS).alias("s")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")) for c in VERSION_KEY]
    faulty = F.col("r.faults").isNotNull()
    new = {c: F.col(f"r.{c}") for c in REPAIRED} | dict(zip(AUDIT_COLUMNS[1:], (wall, run_id)))
    return stored.join(repairs.alias("r"), same, "left").select(
        *[
            F.when(faulty, new[c]).otherwise(F.col(f"s.{c}")).alias(c) if c in new else F.col(f"s.{c}")
            for c in STORED_HISTORY_COLUMNS
        ]
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.


def _history(spark, tables_dir):
    from timeweave.sources.tables import read_table

    return read_table(spark, tables_dir, "asset_history")


def run_history_txn_intervals(spark, tables_dir):
    return history_txn_intervals(_history(spark, tables_dir))


def run_history_month_end_restated(spark, tables_dir):
    return history_month_end_restated(_history(spark, tables_dir))


def run_history_repair(spark, tables_dir):
    """Writes the repaired table as a new version and returns the repairs."""
    from timeweave.sources import sinks

    history = _history(spark, tables_dir)
    repairs = sinks.materialize(history_repair(history), "history_repairs")
    repaired = with_repairs(history, repairs, dt.datetime.now(dt.timezone.utc))
    sinks.write_version(repaired, sinks.fresh_location(spark, "asset_history"), 1)
    return repairs
