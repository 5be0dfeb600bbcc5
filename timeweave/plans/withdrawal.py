"""Withdrawing faulty deliveries from an asset history.

The history gets the state that it would have without them: their values go,
also from later starts that had inherited them, and what they had overwritten
comes back.  What was believed in between stays on record: versions are
superseded, never deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeweave.functions.scalars import minus_tick, plus_tick
from timeweave.plans.history import ATTRS, HISTORY_TICK, KEY, VERSION_KEY, live_versions
from timeweave.plans.incremental import run_stamp
from timeweave.plans.merges import merge_bitemporal
from timeweave.schema import STORED_HISTORY_COLUMNS
from timeweave.sources.keyed import KeyedTable, bucket_count
from timeweave.sources.sinks import materialize

START = [*KEY, "start_tms"]
STATE = ["end_tms", *ATTRS]


def delivered_by(provider: str, first_batch: int, last_batch: int) -> Column:
    """True for the deltas of a provider in a range of batches, both ends included."""
    found = (F.col("data_provider") == provider) & F.col("batch_id").between(first_batch, last_batch)
    return F.coalesce(found, F.lit(False))


def withdrawn_states(history: DataFrame, delta: DataFrame, faulty: Column, merged: DataFrame | None = None) -> DataFrame:
    """Per start that the ``faulty`` deltas affect, its state without them and what to do: replace, remove or add.

    Only the keys of faulty deltas are merged, once with these deltas and once without.  ``merged`` may give the
    history merged with all deltas where it is known already.  A copy of a faulty delta that another batch delivered still counts.
    """
    keys = delta.filter(faulty).select(*KEY).distinct()
    stored, given = history.join(keys, KEY, "left_semi"), delta.join(keys, KEY, "left_semi")
    before = merge_bitemporal(stored, given)[0] if merged is None else merged.join(keys, KEY, "left_semi")
    after, _ = merge_bitemporal(stored, given.filter(~faulty))
    live = lambda versions, name: live_versions(versions).select(*START, F.struct(*STATE).alias(name))
    both = live(before, "_was").join(live(after, "_is"), START, "full_outer")
    action = F.when(F.col("_is").isNull(), "remove").when(F.col("_was").isNull(), "add").otherwise("replace")
    changed = both.filter(~F.col("_was").eqNullSafe(F.col("_is")))
    return changed.select(*START, action.alias("action"), *[F.col(f"_is.{c}").alias(c) for c in STATE])


def withdraw(history: KeyedTable, withdrawn: KeyedTable, faulty: DataFrame, states: DataFrame, now_utc: dt.datetime) -> bool:
    """Writes ``states`` to the stored ``history`` and the ``faulty`` deltas to ``withdrawn``; False if all are there already.

    The live version of each affected start ends now, and the state without the faulty deltas follows it.  Other
    versions keep their values and stamps.  Both tables have the same buckets and versions; the history
    is committed last, so a run that dies before changes nothing.
    """
    committed = history.version()
    if faulty.join(withdrawn.read(version=committed).select("delta_id"), "delta_id", "left_anti").isEmpty():
        return False
    touched = history.touched(faulty)
    wall, run_id = run_stamp(now_utc)
    stored = history.read(touched)
    live = live_versions(stored.join(states.select(*START), START, "left_semi"))
    # A start's versions follow each other in time, whatever the clock says.
    since = F.greatest(wall, plus_tick("last_chg_tms", HISTORY_TICK))
    ending = live.select(*VERSION_KEY, since.alias("_since"))
    ended = F.col("_since").isNotNull()
    kept = stored.join(ending, VERSION_KEY, "left").withColumns(
        {
            "txn_end_tms": F.when(ended, minus_tick("_since", HISTORY_TICK)).otherwise(F.col("txn_end_tms")),
            "is_latest_txn": F.col("is_latest_txn") & ~ended,
            "mesh_last_update_ts": F.when(ended, wall).otherwise(F.col("mesh_last_update_ts")),
            "mesh_run_id": F.when(ended, run_id).otherwise(F.col("mesh_run_id")),
        }
    )
    begun = states.filter("action <> 'remove'").join(ending.select(*START, "_since"), START, "left").withColumns(
        {
            "last_chg_tms": F.coalesce("_since", wall),
            "txn_start_tms": F.coalesce("_since", wall),
            "txn_end_tms": F.lit(None).cast("timestamp_ntz"),
            "is_latest_txn": F.lit(True),
            "is_current": F.col("end_tms").isNull(),
            "mesh_insrt_ts": wall,
            "mesh_last_update_ts": wall,
            "mesh_run_id": run_id,
        }
    )
    rows = kept.select(*STORED_HISTORY_COLUMNS).unionByName(begun.select(*STORED_HISTORY_COLUMNS))
    known = withdrawn.read(touched, committed)
    withdrawn.replace(known.unionByName(faulty.select(*known.columns)).dropDuplicates(["delta_id"]), touched, committed + 1)
    history.replace(rows, touched, committed + 1)
    return True


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.

FAULTY = ("VNDR_BIRCH", 20240101, 20241231)


def run_history_withdraw_delivery(spark, tables_dir):
    """Stores the merged history, withdraws a provider's deliveries of one year from it, and returns the affected starts."""
    from timeweave.plans.incremental import initial_table
    from timeweave.schema import TABLE_SCHEMAS
    from timeweave.sources.sinks import fresh_location
    from timeweave.sources.tables import read_table

    stored, delta = read_table(spark, tables_dir, "asset_history"), read_table(spark, tables_dir, "asset_delta")
    faulty = delivered_by(*FAULTY)
    now = dt.datetime.now(dt.timezone.utc)
    merged, _ = merge_bitemporal(stored, delta)
    wall, run_id = run_stamp(now)
    stamped = merged.withColumns({"mesh_insrt_ts": wall, "mesh_last_update_ts": wall, "mesh_run_id": run_id})
    root = fresh_location(spark, "withdrawals")
    history = KeyedTable(spark, f"{root}/history", TABLE_SCHEMAS["asset_history"], KEY, ["start_tms", "txn_start_tms"])
    withdrawn = KeyedTable(spark, f"{root}/withdrawn", TABLE_SCHEMAS["asset_delta"], KEY, ["delta_id"])
    history.create(initial_table(stamped), bucket_count(stored.count() + delta.count()))
    states = materialize(withdrawn_states(stored, delta, faulty, history.read()), "withdrawn_states")
    withdrawn.create(delta.limit(0), len(history.places()))
    withdraw(history, withdrawn, delta.filter(faulty), states, now)
    return states
