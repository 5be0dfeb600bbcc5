"""Merging asset deltas into the stored history.

Four merges are offered:

* :func:`merge_scd2` -- valid time only: a delta replaces the version at its
  start or adds one (slowly changing dimension, type 2);
* :func:`merge_locf` -- history and deltas as one change sequence per key,
  gaps filled forward, no-op versions dropped, both axes rebuilt;
* :func:`merge_kernel_rebuild` -- replay of each key's first stored state plus
  all deltas over every known start;
* :func:`merge_bitemporal` -- the full bitemporal merge: deltas apply one
  after another, nothing stored is lost, corrections cascade forward
  (see :mod:`timeweave.operators.bitemporal`).

The first three are window plans partitioned by key; the fourth runs a
per-key fold over the touched keys only.  All of them read the cleansed
history (see :mod:`timeweave.plans.history`) and skip invalid deltas and
redelivered copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeweave.functions.scalars import clear_markers, is_erased, marker_as_null, minus_tick
from timeweave.operators import bitemporal
from timeweave.operators.scans import fill_forward
from timeweave.operators.versions import newest_per_group, oldest_per_group, previous_differs
from timeweave.plans.deltas import content_columns, valid_deltas
from timeweave.plans.history import (
    ATTRS,
    KEY,
    VERSION_KEY,
    cleanse_stored,
    live_versions,
    is_valid_version,
    valid_stored,
    with_next_start,
)
from timeweave.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from timeweave.sources.sinks import materialize

SCD2_COLUMNS = [
    "asset_id", "data_provider", "data_provider_type", "start_tms", "end_tms", "last_chg_tms", "is_current",
    "asset_country", "asset_currency", "asset_price", "asset_maturity_tms",
]
BATCH_TICK = "second"
MERGE_TICK_MICROS = 1


def usable_deltas(delta: DataFrame) -> DataFrame:
    """Valid deltas, each redelivered copy counted once (the lowest delta id is kept)."""
    w = Window.partitionBy(*content_columns(delta))
    valid = valid_deltas(delta)
    return valid.withColumn("_first", F.min("delta_id").over(w)).filter(
        F.col("delta_id") == F.col("_first")
    ).drop("_first")


# ---------------------------------------------------------------------------
# Valid-time merge.


def merge_scd2(history: DataFrame, delta: DataFrame) -> DataFrame:
    """Full-row deltas replace the live version at their start or add a start; ends rebuilt.

    Per start the delta with the latest change time, then highest id, wins
    over every stored version.  Ends are the next start minus a second; the
    last start is open; markers become NULL.
    """
    live = live_versions(cleanse_stored(history)).select(
        *KEY, "start_tms", "last_chg_tms", *ATTRS, F.lit(0).alias("_origin"), F.lit(None).cast("bigint").alias("delta_id")
    )
    d = usable_deltas(delta).select(*KEY, "start_tms", "last_chg_tms", *ATTRS, F.lit(1).alias("_origin"), "delta_id")
    winners = newest_per_group(live.unionByName(d), KEY + ["start_tms"], ["_origin", "last_chg_tms", "delta_id"])
    ended = with_next_start(winners, KEY).withColumn("end_tms", minus_tick(F.col("_next_start"), BATCH_TICK)).withColumn(
        "is_current", F.col("end_tms").isNull()
    )
    return clear_markers(ended, ATTRS).select(*SCD2_COLUMNS)


# ---------------------------------------------------------------------------
# Forward-fill merge and replay.


def rebuild_both_axes(
    df: DataFrame, order_tail: list[str], starts: DataFrame | None = None
) -> DataFrame:
    """Transaction axis per start from change times; valid end from the next distinct start (one-second tick).

    ``starts`` may give the key's starts from a cheaper frame with the same set.
    """
    by_start = Window.partitionBy(*KEY, "start_tms").orderBy("last_chg_tms", *order_tail)
    out = with_next_start(df, KEY, starts=starts).withColumns(
        {
            "txn_start_tms": F.col("last_chg_tms"),
            "txn_end_tms": minus_tick(F.lead("last_chg_tms").over(by_start), BATCH_TICK),
            "end_tms": minus_tick(F.col("_next_start"), BATCH_TICK),
        }
    ).drop("_next_start")
    return out.withColumns({"is_latest_txn": F.col("txn_end_tms").isNull(), "is_current": F.col("end_tms").isNull()})


def _fill_dedupe_axes(stack: DataFrame, tail: list[str]) -> DataFrame:
    """Fills forward in (start, change, *tail) order, drops no-op versions, rebuilds both axes.

    The first version of every start is kept, so the stack's own starts
    serve the valid-end look-ahead.
    """
    filled = fill_forward(stack, KEY, ["start_tms", "last_chg_tms", *tail], ATTRS)
    within = [F.col("last_chg_tms").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tail]]
    keep = previous_differs(filled, KEY + ["start_tms"], within, ATTRS)
    kept = filled.withColumn("_keep", keep).filter("_keep").drop("_keep")
    return clear_markers(rebuild_both_axes(kept, tail, starts=stack), ATTRS).select(*HISTORY_COLUMNS)


def merge_locf(history: DataFrame, delta: DataFrame) -> DataFrame:
    """History versions and deltas as one sequence per key; NULLs filled forward; no-ops dropped; axes rebuilt.

    Order: start, change time, history before delta, then delta id.  Stored
    values are never overwritten.  Erase markers, stored ones too, are cleared
    after the fill, so an erased cell stays erased until a later value arrives.
    """
    h = valid_stored(history).select(
        *KEY, "start_tms", "last_chg_tms", *ATTRS, F.lit(0).alias("_origin"), F.lit(None).cast("bigint").alias("delta_id"),
        F.col("txn_start_tms").alias("_t"),
    )
    d = usable_deltas(delta).select(
        *KEY, "start_tms", "last_chg_tms", *ATTRS, F.lit(1).alias("_origin"), "delta_id", F.lit(None).cast("timestamp_ntz").alias("_t")
    )
    return _fill_dedupe_axes(h.unionByName(d), ["_origin", "delta_id", "_t"])


def merge_kernel_rebuild(history: DataFrame, delta: DataFrame) -> DataFrame:
    """Each key's first stored state plus all deltas, replayed over every known start.

    Later stored rows contribute only their starts (an empty row each, which
    takes its values -- and its change time -- from the replay before it).
    Lossless only when the deltas hold every change after the first state.
    """
    clean = valid_stored(history)
    first = oldest_per_group(clean, KEY, ["start_tms", "last_chg_tms", "txn_start_tms"]).select(
        *KEY, "start_tms", "last_chg_tms", *ATTRS, F.lit(None).cast("bigint").alias("delta_id")
    )
    d = usable_deltas(delta).select(*KEY, "start_tms", "last_chg_tms", *ATTRS, "delta_id")
    kernel = first.unionByName(d)
    spine = clean.select(*KEY, "start_tms").unionByName(d.select(*KEY, "start_tms")).distinct()
    empty = spine.join(kernel.select(*KEY, "start_tms").distinct(), KEY + ["start_tms"], "left_anti").select(
        *KEY,
        "start_tms",
        F.lit(None).cast("timestamp_ntz").alias("last_chg_tms"),
        *[F.lit(None).cast(clean.schema[c].dataType).alias(c) for c in ATTRS],
        F.lit(None).cast("bigint").alias("delta_id"),
    )
    laid = kernel.unionByName(empty).withColumn("_chg", F.col("last_chg_tms"))
    # An empty spine row takes the change time of the replay before it.
    laid = fill_forward(laid, KEY, ["start_tms", "_chg", "delta_id"], ["last_chg_tms"])
    return _fill_dedupe_axes(laid.drop("_chg"), ["delta_id"])


# ---------------------------------------------------------------------------
# Bitemporal merge.


def prepared_deltas(delta: DataFrame, by_batch: bool = False) -> DataFrame:
    """Valid deltas with erase markers as NULL plus erase flags, and a flag on redelivered copies.

    The lowest delta id stands for all copies; batch by batch, the lowest of the first batch that
    has one.  A column ``_seen`` marks deltas that an earlier batch delivered already.
    """
    valid = valid_deltas(delta)
    w = Window.partitionBy(*content_columns(delta))
    place = F.struct("batch_id", "delta_id") if by_batch else F.struct("delta_id")
    seen = F.col("_seen") if "_seen" in delta.columns else F.lit(False)
    flagged = valid.withColumn("_copy", seen | (place > F.min(place).over(w)))
    return flagged.withColumns(
        {**{f"_erased_{c}": is_erased(flagged, c) for c in ATTRS}, **{c: marker_as_null(flagged, c) for c in ATTRS}}
    )


def live_for_fold(clean: DataFrame, keys: DataFrame) -> DataFrame:
    """Live versions of the given keys, with each key's stored version count."""
    scoped = clean.join(keys, KEY, "left_semi")
    counts = scoped.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n_stored"))
    return live_versions(scoped).join(counts, KEY, "inner")


def run_fold(clean: DataFrame, delta: DataFrame, by_batch: bool = False) -> tuple[DataFrame, DataFrame]:
    """The merge's change rows (checkpointed, as several outputs read them) and the prepared deltas.

    Batch by batch (``by_batch``) every touched key goes through the fold,
    which also counts per-batch metrics; otherwise keys with a single delta
    take the relational path (see :func:`timeweave.operators.bitemporal.merge_changes`).
    """
    prepared = prepared_deltas(delta, by_batch)
    keys = prepared.select(*KEY).distinct()
    live = live_for_fold(clean, keys)
    if by_batch:
        changes = bitemporal.fold(live, prepared, KEY, ATTRS, tick_micros=MERGE_TICK_MICROS, by_batch=True)
    else:
        changes = bitemporal.merge_changes(live, prepared, KEY, ATTRS, tick_micros=MERGE_TICK_MICROS)
    return materialize(changes, "merge_changes"), prepared


def typed_inserts(changes: DataFrame, like: DataFrame) -> DataFrame:
    """New versions from the fold's change rows, typed as history rows."""
    ins = changes.filter(F.col("kind") == "insert")
    start = bitemporal.from_micros("_s")
    txn_start = bitemporal.from_micros("_t")
    return ins.select(
        *KEY,
        *[F.col(f"_a{i}").cast(like.schema[c].dataType).alias(c) for i, c in enumerate(ATTRS)],
        start.alias("start_tms"),
        bitemporal.from_micros("_e").alias("end_tms"),
        txn_start.alias("last_chg_tms"),
        F.col("_e").isNull().alias("is_current"),
        txn_start.alias("txn_start_tms"),
        bitemporal.from_micros("_te").alias("txn_end_tms"),
        F.col("_te").isNull().alias("is_latest_txn"),
        "batch_id",
    )


def expiries(changes: DataFrame) -> DataFrame:
    """(version key, new transaction end) of existing versions the fold expired."""
    return changes.filter(F.col("kind") == "expire").select(
        *KEY,
        bitemporal.from_micros("_s").alias("start_tms"),
        bitemporal.from_micros("_t").alias("txn_start_tms"),
        bitemporal.from_micros("_te").alias("_new_txn_end"),
        "batch_id",
    )


def apply_changes(clean: DataFrame, changes: DataFrame) -> DataFrame:
    """The cleansed history with expiries applied, plus the new versions."""
    exp = expiries(changes).drop("batch_id")
    kept = clean.join(exp, VERSION_KEY, "left").withColumns(
        {
            "txn_end_tms": F.coalesce(F.col("_new_txn_end"), F.col("txn_end_tms")),
            "is_latest_txn": F.when(F.col("_new_txn_end").isNotNull(), F.lit(False)).otherwise(F.col("is_latest_txn")),
        }
    )
    return kept.select(*HISTORY_COLUMNS).unionByName(typed_inserts(changes, clean).select(*HISTORY_COLUMNS))


def merge_bitemporal(history: DataFrame, delta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged history, rejected deltas).  See :mod:`timeweave.operators.bitemporal` for the rules."""
    clean = cleanse_stored(history)
    changes, prepared = run_fold(clean, delta)
    rejected_ids = changes.filter(F.col("kind") == "reject").select("delta_id")
    rejected = delta.join(rejected_ids, "delta_id", "left_semi")
    return apply_changes(clean, changes), rejected


def merge_rejected(history: DataFrame, delta: DataFrame) -> DataFrame:
    """Deltas that the bitemporal merge rejects, as delivered, with the first start of their key.

    A key's history begins at its least valid stored start, else at the start of
    its first delta in order of application.  Both are aggregates; nothing is merged.
    """
    as_delivered = F.struct("delta_id", "batch_id")
    usable = valid_deltas(delta).groupBy(*content_columns(delta)).agg(F.min(as_delivered).alias("_first"))
    usable = usable.select("*", "_first.*").drop("_first")
    applied = F.struct("last_chg_tms", "start_tms", "delta_id")
    opened = usable.groupBy(*KEY).agg(F.min_by("start_tms", applied).alias("_opened")).alias("o")
    stored = history.filter(is_valid_version()).groupBy(*KEY).agg(F.min("start_tms").alias("_stored")).alias("h")

    def same_key(a: str, b: str):
        return [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in KEY]

    begins = opened.join(stored, same_key("o", "h"), "left").select(
        *[f"o.{k}" for k in KEY], F.coalesce("_stored", "_opened").alias("first_start")
    )
    judged = usable.alias("d").join(begins.alias("b"), same_key("d", "b"))
    return judged.filter(F.col("d.start_tms") < F.col("first_start")).select(
        *[f"d.{c}" for c in delta.columns], "first_start"
    )


def history_bootstrap(delta: DataFrame) -> DataFrame:
    """A first bitemporal history from deltas alone: each key's first delta opens it."""
    spark = delta.sparkSession
    empty = spark.createDataFrame([], HISTORY_SCHEMA)
    changes, _ = run_fold(empty, delta)
    return typed_inserts(changes, empty).select(*HISTORY_COLUMNS)


def diff_versions(old: DataFrame, new: DataFrame, keys: DataFrame) -> DataFrame:
    """Versions to insert (only in ``new``) and to update (expiry changed), within ``keys``.

    A full outer join on the version key, limited to the touched keys so
    untouched history is never shuffled for the comparison.
    """
    o = old.join(keys, KEY, "left_semi").select(
        *VERSION_KEY, F.col("txn_end_tms").alias("_o_end"), F.col("is_latest_txn").alias("_o_latest"), F.lit(True).alias("_in_old")
    )
    n = new.join(keys, KEY, "left_semi").select(*VERSION_KEY, "txn_end_tms", "is_latest_txn", F.lit(True).alias("_in_new"))
    both = n.join(o, VERSION_KEY, "full_outer")
    action = (
        F.when(F.col("_in_old").isNull(), F.lit("insert"))
        .when(
            F.col("_in_new").isNotNull()
            & (~F.col("txn_end_tms").eqNullSafe(F.col("_o_end")) | ~F.col("is_latest_txn").eqNullSafe(F.col("_o_latest"))),
            F.lit("update"),
        )
    )
    return both.withColumn("action", action).filter(F.col("action").isNotNull() & F.col("_in_new").isNotNull()).select(
        *VERSION_KEY, "action", "txn_end_tms", "is_latest_txn"
    )


def history_diff(history: DataFrame, delta: DataFrame) -> DataFrame:
    clean = cleanse_stored(history)
    merged, _ = merge_bitemporal(history, delta)
    keys = valid_deltas(delta).select(*KEY).distinct()
    return diff_versions(clean, merged, keys)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.


def _tables(spark, tables_dir):
    from timeweave.sources.tables import read_table

    return read_table(spark, tables_dir, "asset_history"), read_table(spark, tables_dir, "asset_delta")


def run_merge_scd2(spark, tables_dir):
    return merge_scd2(*_tables(spark, tables_dir))


def run_merge_locf(spark, tables_dir):
    return merge_locf(*_tables(spark, tables_dir))


def run_merge_kernel_rebuild(spark, tables_dir):
    return merge_kernel_rebuild(*_tables(spark, tables_dir))


def run_merge_bitemporal(spark, tables_dir):
    """Merges all deltas; rejected deltas are written to their own table, the history is returned."""
    from timeweave.sources.sinks import fresh_location, write_table

    merged, rejected = merge_bitemporal(*_tables(spark, tables_dir))
    write_table(rejected, f"{fresh_location(spark, 'merge_rejected')}/rows")
    return merged


def run_merge_rejected(spark, tables_dir):
    return merge_rejected(*_tables(spark, tables_dir))


def run_history_bootstrap(spark, tables_dir):
    _, delta = _tables(spark, tables_dir)
    return history_bootstrap(delta)


def run_history_diff(spark, tables_dir):
    return history_diff(*_tables(spark, tables_dir))

