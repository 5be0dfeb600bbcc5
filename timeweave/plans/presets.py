"""Batch merge presets built from the cascade operators, and the rating history fed by change sets.

Unlike :func:`timeweave.plans.merges.merge_bitemporal`, a batch preset
compares every delta with the history as it stood before the batch: the
deltas of one batch do not see each other.  That makes every stage a plain
DataFrame plan -- joins on (key, start), window scans per key -- with no
per-key fold.  The presets differ in how a correction flows forward:

* :func:`merge_cascade` -- per column (:func:`cascade_resolve` folds direct
  and cascaded patches into one synthetic version per affected row); both
  axes are rebuilt;
* :func:`merge_row_cascade` -- all changed columns together; the open version
  is closed by a later start; erasures blank the column at and after their
  start; stored ends are kept;
* :func:`merge_delayed_delete` -- inherited columns; erasures survive later
  sparse rows until a real value arrives; one current flag per start.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeweave.functions.scalars import (
    ERASE_STRING,
    ERASE_TIMESTAMP,
    clear_markers,
    erase_marker,
    is_erased,
    minus_tick,
    plus_tick,
)
from timeweave.operators import bitemporal, cascade
from timeweave.operators.scans import fill_forward
from timeweave.operators.versions import newest_per_group
from timeweave.plans.deltas import close_open_version, corrections, delta_neighbors
from timeweave.plans.history import ATTRS, KEY, cleanse_stored, live_versions, with_next_start
from timeweave.plans.merges import rebuild_both_axes, usable_deltas
from timeweave.schema import HISTORY_COLUMNS
from timeweave.sources.sinks import materialize

TICK = "second"


def _as_history(df: DataFrame, *more: str) -> DataFrame:
    """Adds the columns a version row needs, unset, so frames stack by name; keeps ``more`` as well."""
    defaults = {
        "end_tms": F.lit(None).cast("timestamp_ntz"),
        "txn_start_tms": F.col("last_chg_tms"),
        "txn_end_tms": F.lit(None).cast("timestamp_ntz"),
        "is_latest_txn": F.lit(True),
    }
    df = df.withColumns({k: v for k, v in defaults.items() if k not in df.columns})
    if "is_current" not in df.columns:
        df = df.withColumn("is_current", F.col("end_tms").isNull())
    return df.select(*HISTORY_COLUMNS, *more)


def _inputs(history: DataFrame, delta: DataFrame):
    """What every stage of a merge reads, each written once: otherwise each stage would derive it anew."""
    clean = materialize(cleanse_stored(history), "clean_history")
    d = materialize(usable_deltas(delta), "usable_deltas")
    corr = materialize(corrections(clean, d), "corrections")
    live = materialize(live_versions(clean), "live_versions")
    pos_live = cascade.positioned(live.select(*KEY, "start_tms", *ATTRS), KEY, "start_tms")
    flags = corr.select("delta_id", *KEY, "start_tms", *[f"changed_{c}" for c in ATTRS])
    return clean, d, corr, live, pos_live, flags


def _new_start_deltas(clean: DataFrame, d: DataFrame, live: DataFrame, inherit: bool) -> DataFrame:
    """Deltas at starts the history lacks; with ``inherit``, NULL cells take the predecessor's live values."""
    starts = live.select(*KEY, "start_tms")
    fresh = d.join(starts, KEY + ["start_tms"], "left_anti")
    if not inherit:
        return fresh.select(*KEY, "start_tms", "last_chg_tms", *ATTRS, F.col("delta_id").alias("_seq"))
    near = delta_neighbors(clean, fresh).select("delta_id", "prev_start")
    pred = live.select(
        *KEY, F.col("start_tms").alias("prev_start"), *[F.col(c).alias(f"p_{c}") for c in ATTRS]
    )
    joined = fresh.join(near, "delta_id", "left").join(pred, KEY + ["prev_start"], "left")
    return joined.select(
        *KEY, "start_tms", "last_chg_tms", *[F.coalesce(F.col(c), F.col(f"p_{c}")).alias(c) for c in ATTRS]
    )


# ---------------------------------------------------------------------------
# Per-column cascade.


def cascade_resolve(history: DataFrame, delta: DataFrame) -> DataFrame:
    """One synthetic version per row reached by a correction, directly or by cascade.

    Per column a direct patch beats every cascaded one, and among equals the
    latest delta wins; columns no delta reached keep the stored value.
    The version is dated after every contributing change and a second after
    the row it replaces.
    """
    return _resolved(_inputs(history, delta))


def _resolved(inputs) -> DataFrame:
    clean, d, corr, live, pos_live, flags = inputs
    as_text = {c: F.col(f"new_{c}").cast("string") for c in ATTRS}
    direct = corr.select(
        *KEY,
        "start_tms",
        "delta_id",
        F.col("last_chg_tms").alias("_c"),
        F.explode(
            F.array_compact(
                F.array(
                    *[
                        F.when(F.col(f"changed_{c}"), F.struct(F.lit(c).alias("column_name"), as_text[c].alias("value")))
                        for c in ATTRS
                    ]
                )
            )
        ).alias("_p"),
    ).select(*KEY, "start_tms", "delta_id", "_c", "_p.column_name", "_p.value", F.lit(2).alias("_prio"))
    reached = cascade.cascade_per_column(pos_live, flags, KEY, "start_tms", ATTRS)
    values = corr.select("delta_id", *KEY, F.col("last_chg_tms").alias("_c"), *[as_text[c].alias(f"_v_{c}") for c in ATTRS])
    pick = F.coalesce(*[F.when(F.col("column_name") == c, F.col(f"_v_{c}")) for c in ATTRS])
    cascaded = reached.join(values, "delta_id", "inner").select(
        *KEY, "start_tms", "delta_id", "_c", "column_name", pick.alias("value"), F.lit(1).alias("_prio")
    )
    patches = direct.unionByName(cascaded)
    order = F.struct("_prio", "_c", "delta_id")
    resolved = patches.groupBy(*KEY, "start_tms").agg(
        *[
            F.max_by(F.struct(F.col("value")), F.when(F.col("column_name") == c, order)).alias(f"_r_{c}")
            for c in ATTRS
        ],
        F.max("_c").alias("_cmax"),
    )
    rows = resolved.join(live, KEY + ["start_tms"], "inner")
    return rows.select(
        *KEY,
        "start_tms",
        "end_tms",
        F.greatest(F.col("_cmax"), plus_tick("last_chg_tms", TICK)).alias("last_chg_tms"),
        *[
            F.when(F.col(f"_r_{c}").isNotNull(), F.col(f"_r_{c}.value").cast(live.schema[c].dataType))
            .otherwise(F.col(c))
            .alias(c)
            for c in ATTRS
        ],
    ).transform(_as_history)


def merge_cascade(history: DataFrame, delta: DataFrame) -> DataFrame:
    """History, synthetic cascade versions and new-start deltas (filled from their predecessor); axes rebuilt."""
    inputs = _inputs(history, delta)
    clean, d, _, live, *_ = inputs
    synthetic = _resolved(inputs)
    fresh = _new_start_deltas(clean, d, live, inherit=True).transform(_as_history)
    stacked = clean.unionByName(synthetic).unionByName(fresh)
    rebuilt = rebuild_both_axes(stacked, ["txn_start_tms"])
    return clear_markers(rebuilt, ATTRS).select(*HISTORY_COLUMNS)


# ---------------------------------------------------------------------------
# Row cascade and delayed deletes.


def _with_reversals(corr: DataFrame) -> DataFrame:
    """Also marks a cell as changed if it takes back what an earlier correction of the batch set at the same start."""
    earlier = Window.partitionBy(*KEY, "start_tms").orderBy("last_chg_tms", "delta_id").rowsBetween(Window.unboundedPreceding, -1)
    touched = {c: F.coalesce(F.max(f"changed_{c}").over(earlier), F.lit(False)) for c in ATTRS}
    return corr.withColumns({f"changed_{c}": F.col(f"changed_{c}") | (F.col(c).isNotNull() & touched[c]) for c in ATTRS})


def _overlaid(corr: DataFrame, reached: DataFrame, closed: DataFrame, live: DataFrame) -> DataFrame:
    """A version of each start for every change that reaches it, with all that were made so far.

    ``reached`` has ``delta_id``, ``start_tms`` and ``_cols``, the changed columns that flow into that start;
    ``closed`` the open versions that a later start closes, with the change time ``_c`` and the ``new_end``.
    Corrections of the start itself beat those that flow in; among equals the latest change wins.
    Cells stay as delivered, erase markers included, so that the erase rules find them.
    """
    cells = corr.select("delta_id", *KEY, "start_tms", F.col("last_chg_tms").alias("_c"), *[F.struct(c).alias(f"_v_{c}") for c in ATTRS], *[f"changed_{c}" for c in ATTRS])
    changed = F.array_compact(F.array(*[F.when(F.col(f"changed_{c}"), F.lit(c)) for c in ATTRS]))
    direct = cells.withColumns({"_cols": changed, "_own": F.lit(True)})
    flowing = cells.drop("start_tms").join(reached, "delta_id").withColumn("_own", F.lit(False))
    ends = closed.select(*KEY, "start_tms", "delta_id", "_c", F.array().cast("array<string>").alias("_cols"), F.lit(True).alias("_own"), "new_end")
    patches = direct.unionByName(flowing.select(*direct.columns)).unionByName(ends, allowMissingColumns=True)
    so_far = Window.partitionBy(*KEY, "start_tms").orderBy("_c", "delta_id", "_own")

    def latest(c: str, own: bool) -> Column:
        holds = F.array_contains("_cols", c) & (F.col("_own") == F.lit(own))
        return F.last(F.when(holds, F.col(f"_v_{c}")), ignorenulls=True).over(so_far)

    found = patches.withColumns({f"_n_{c}": F.coalesce(latest(c, True), latest(c, False)) for c in ATTRS})
    stored = live.select(*KEY, "start_tms", "end_tms", *[F.col(c).alias(f"_s_{c}") for c in ATTRS])
    return found.join(stored, KEY + ["start_tms"]).select(
        *KEY,
        "start_tms",
        F.coalesce(F.last("new_end", ignorenulls=True).over(so_far), "end_tms").alias("end_tms"),
        F.col("_c").alias("last_chg_tms"),
        F.col("delta_id").alias("_seq"),
        *[F.when(F.col(f"_n_{c}").isNotNull(), F.col(f"_n_{c}")[c]).otherwise(F.col(f"_s_{c}")).alias(c) for c in ATTRS],
    )


def _explicit(df: DataFrame) -> DataFrame:
    """Writes empty cells as erased ones, so that a fill keeps them empty."""
    return df.withColumns({c: F.coalesce(F.col(c), erase_marker(df.schema[c].dataType, ERASE_TIMESTAMP)) for c in ATTRS})


def _fill_and_flag(
    full: DataFrame, sparse: DataFrame, erase_forward: bool, current_per_start: bool
) -> DataFrame:
    """Fills the ``sparse`` rows, applies the erase rule, rebuilds the transaction axis and fills missing ends.

    Empty cells of ``full`` rows are values: they stay empty and are passed on.  ``_seq`` is the delta that made a
    row, NULL for stored ones; of rows with the same start and change time the last one stays.
    """
    order = ["start_tms", "last_chg_tms", "_seq", "txn_start_tms"]
    stacked = full.unionByName(sparse)
    df = _explicit(full).unionByName(sparse)
    if erase_forward:
        # An erasure blanks its column at its start and at every later start.
        # The first erasing start per key is an aggregate (combined before the shuffle), joined back.
        first_erase = stacked.groupBy(*KEY).agg(
            *[F.min(F.when(is_erased(stacked, c), F.col("start_tms"))).alias(f"_erase_{c}") for c in ATTRS]
        )
        df = df.join(first_erase, KEY, "left")
        df = fill_forward(df, KEY, order, ATTRS)
        df = df.withColumns(
            {c: F.when(F.col("start_tms") >= F.col(f"_erase_{c}"), F.lit(None)).otherwise(F.col(c)) for c in ATTRS}
        ).drop(*[f"_erase_{c}" for c in ATTRS])
    else:
        # The marker is carried forward like a value and cleared afterwards.
        df = fill_forward(df, KEY, order, ATTRS)
    df = clear_markers(df, ATTRS)
    df = newest_per_group(df, KEY + ["start_tms", "last_chg_tms"], ["_seq", "txn_start_tms", "end_tms"])
    by_start = Window.partitionBy(*KEY, "start_tms").orderBy(F.col("last_chg_tms").asc_nulls_first())
    df = df.withColumns(
        {
            "txn_start_tms": F.col("last_chg_tms"),
            "txn_end_tms": minus_tick(F.lead("last_chg_tms").over(by_start), TICK),
        }
    ).withColumn("is_latest_txn", F.col("txn_end_tms").isNull())
    df = with_next_start(df, KEY, starts=stacked).withColumn(
        "end_tms", F.coalesce(F.col("end_tms"), F.when(F.col("is_latest_txn"), minus_tick(F.col("_next_start"), TICK)))
    ).drop("_next_start")
    if current_per_start:
        whole_start = Window.partitionBy(*KEY, "start_tms").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        df = df.withColumn("is_current", F.last("end_tms", ignorenulls=True).over(whole_start).isNull())
    else:
        df = df.withColumn("is_current", F.col("end_tms").isNull())
    return df.select(*HISTORY_COLUMNS)


def _merge_by_rows(history: DataFrame, delta: DataFrame, flow, erase_forward: bool, current_per_start: bool) -> DataFrame:
    """The batch merge whose corrections reach the starts that ``flow`` finds."""
    clean, d, corr, live, pos_live, _ = _inputs(history, delta)
    corr = materialize(_with_reversals(corr), "corrections_with_reversals")
    flags = corr.select("delta_id", *KEY, "start_tms", *[f"changed_{c}" for c in ATTRS])
    closed = close_open_version(clean, d, TICK).join(d.select("delta_id", F.col("last_chg_tms").alias("_c")), "delta_id")
    overlaid = materialize(_as_history(_overlaid(corr, flow(pos_live, flags), closed, live), "_seq"), "overlaid_versions")
    full = clean.withColumn("_seq", F.lit(None).cast("long")).unionByName(overlaid)
    fresh = _as_history(_new_start_deltas(clean, d, live, inherit=False), "_seq")
    return _fill_and_flag(full, fresh, erase_forward, current_per_start)


def merge_row_cascade(history: DataFrame, delta: DataFrame) -> DataFrame:
    """Corrections cascade all changed columns together; open versions are closed; erasures blank forward."""

    def flow(pos_live: DataFrame, flags: DataFrame) -> DataFrame:
        changed = F.array_compact(F.array(*[F.when(F.col(f"changed_{c}"), F.lit(c)) for c in ATTRS]))
        reached = cascade.cascade_all_columns(pos_live, flags, KEY, "start_tms", ATTRS)
        return reached.join(flags.select("delta_id", changed.alias("_cols")), "delta_id")

    return _merge_by_rows(history, delta, flow, erase_forward=True, current_per_start=False)


def merge_delayed_delete(history: DataFrame, delta: DataFrame) -> DataFrame:
    """Corrections pass inherited columns on; erasures last until a real value arrives; one current flag per start."""

    def flow(pos_live: DataFrame, flags: DataFrame) -> DataFrame:
        inherited = cascade.cascade_inherited(pos_live, flags, KEY, "start_tms", ATTRS)
        return inherited.groupBy("delta_id", "start_tms").agg(F.collect_set("column_name").alias("_cols"))

    return _merge_by_rows(history, delta, flow, erase_forward=False, current_per_start=True)


def delete_forward(history: DataFrame, delta: DataFrame) -> DataFrame:
    """Live versions with each erased column blanked from the first erasing delta's start onward."""
    clean = cleanse_stored(history)
    d = usable_deltas(delta)
    erase_starts = d.groupBy(*KEY).agg(
        *[F.min(F.when(is_erased(d, c), F.col("start_tms"))).alias(f"_erase_{c}") for c in ATTRS]
    )
    live = live_versions(clean).select(*KEY, "start_tms", "last_chg_tms", *ATTRS)
    joined = live.join(erase_starts, KEY, "left")
    return joined.select(
        *KEY,
        "start_tms",
        "last_chg_tms",
        *[
            F.when(F.col("start_tms") >= F.col(f"_erase_{c}"), F.lit(None).cast(live.schema[c].dataType))
            .otherwise(F.col(c))
            .alias(c)
            for c in ATTRS
        ],
    )


# ---------------------------------------------------------------------------
# Rating history fed by change sets.


def rating_bitemporal_history(log: DataFrame, batches: Sequence[tuple[int, int]]) -> tuple[DataFrame, DataFrame]:
    """(bitemporal rating history, rejected changes) from feeding the change sets of ``batches`` to the merge.

    Each batch (lo, hi] of ``log_seq`` is what arrived together; its change set
    (values and erasures per asset, agency and start day) is one batch of
    deltas, applied in order by the bitemporal merge rules, so every earlier
    belief stays in the history with its transaction interval.  A change dated
    before its key's first start is rejected.
    """
    from timeweave.plans import ratings

    key = list(ratings.KEY)
    changes = reduce(
        DataFrame.unionByName,
        [ratings.cdc_changeset(log, lo, hi).withColumn("batch_id", F.lit(n).cast("long")) for n, (lo, hi) in enumerate(batches, 1)],
    )
    deltas = changes.select(
        *key,
        F.col("start_date").alias("start_tms"),
        F.col("change_tms").alias("last_chg_tms"),
        F.when(F.col("rating_value") != ERASE_STRING, F.col("rating_value")).alias("rating_value"),
        F.coalesce(F.col("rating_value") == ERASE_STRING, F.lit(False)).alias("_erased_rating_value"),
        F.xxhash64("batch_id", *key, "start_date").alias("delta_id"),
        "batch_id",
        F.lit(False).alias("_copy"),
    )
    deltas = materialize(deltas, "rating_deltas")
    empty = log.sparkSession.createDataFrame(
        [],
        "asset_id string, qlty_rat_srce_typ string, start_tms timestamp_ntz, end_tms timestamp_ntz, "
        "txn_start_tms timestamp_ntz, rating_value string, _n_stored long",
    )
    folded = materialize(bitemporal.fold(empty, deltas, key, ["rating_value"], tick_micros=1, by_batch=True), "rating_changes")
    history = folded.filter(F.col("kind") == "insert").select(
        *key,
        F.col("_a0").alias("rating_value"),
        bitemporal.from_micros("_s").alias("start_tms"),
        bitemporal.from_micros("_e").alias("end_tms"),
        F.col("_e").isNull().alias("is_current"),
        bitemporal.from_micros("_t").alias("txn_start_tms"),
        bitemporal.from_micros("_te").alias("txn_end_tms"),
        F.col("_te").isNull().alias("is_latest_txn"),
    )
    rejected_ids = folded.filter(F.col("kind") == "reject").select(*key, "batch_id", "delta_id")
    rejected = deltas.join(rejected_ids, [*key, "batch_id", "delta_id"], "left_semi").select(
        *key, "batch_id", "start_tms", "last_chg_tms", "rating_value", F.col("_erased_rating_value").alias("is_erasure")
    )
    return history, rejected


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.


def _tables(spark, tables_dir):
    from timeweave.sources.tables import read_table

    return read_table(spark, tables_dir, "asset_history"), read_table(spark, tables_dir, "asset_delta")


def run_cascade_resolve(spark, tables_dir):
    return cascade_resolve(*_tables(spark, tables_dir))


def run_merge_cascade(spark, tables_dir):
    return merge_cascade(*_tables(spark, tables_dir))


def run_merge_row_cascade(spark, tables_dir):
    return merge_row_cascade(*_tables(spark, tables_dir))


def run_merge_delayed_delete(spark, tables_dir):
    return merge_delayed_delete(*_tables(spark, tables_dir))


def run_delete_forward(spark, tables_dir):
    return delete_forward(*_tables(spark, tables_dir))


def run_rating_bitemporal_history(spark, tables_dir):
    """Feeds the log as it stood before the sample batch, that batch, and the rest; rejects get their own table."""
    from timeweave.plans import ratings
    from timeweave.sources.sinks import fresh_location, write_table
    from timeweave.sources.tables import read_table

    log = read_table(spark, tables_dir, "rating_log")
    lo, hi = ratings.batch_bounds(log)
    last = log.agg(F.max("log_seq")).first()[0] or 0
    history, rejected = rating_bitemporal_history(log, [(-1, lo), (lo, hi), (hi, last)])
    write_table(rejected, fresh_location(spark, "rating_rejected"))
    return history
