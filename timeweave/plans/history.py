"""Stored bitemporal asset history: cleansing, validation, time travel and axis rebuilds.

A history row is one version of one valid start of one (asset, provider):
``start_tms``..``end_tms`` is its valid interval (closed, NULL end = open),
``txn_start_tms``..``txn_end_tms`` the interval during which it was believed.
The *live* version of a start is its newest by change time.

Stored flags can be wrong, so every job here recomputes what it needs from
ends and change times.  Per-key work is written as aggregates with partial
aggregation (``max_by``) where the job needs one row per key or start, so a
key with very many versions is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeweave.functions.scalars import clear_markers, marker_as_null, minus_tick, plus_tick
from timeweave.operators.scans import next_greater
from timeweave.operators.versions import newest_per_group
from timeweave.schema import ASSET_ATTRIBUTES, ASSET_KEY, AUDIT_COLUMNS, HISTORY_COLUMNS

KEY = list(ASSET_KEY)
ATTRS = list(ASSET_ATTRIBUTES)
VERSION_KEY = KEY + ["start_tms", "txn_start_tms"]
HISTORY_TICK = "second"


def invalid_reason() -> F.Column:
    """Why a stored row is unusable: no change time, or a transaction end before its start."""
    return F.when(F.col("last_chg_tms").isNull(), F.lit("no_change_time")).when(
        F.col("txn_end_tms") < F.col("txn_start_tms"), F.lit("inverted_txn")
    )


def is_valid_version() -> F.Column:
    return F.col("last_chg_tms").isNotNull() & ~F.coalesce(F.col("txn_end_tms") < F.col("txn_start_tms"), F.lit(False))


def history_validate(history: DataFrame) -> DataFrame:
    """Every stored row, repeats included, with its reason (NULL when valid)."""
    return history.select(*HISTORY_COLUMNS).withColumn("reason", invalid_reason())


def valid_stored(history: DataFrame, keep_audit: bool = False) -> DataFrame:
    """Valid rows, exact repeats once, with leaked erase markers as they are."""
    columns = list(HISTORY_COLUMNS) + (list(AUDIT_COLUMNS) if keep_audit else [])
    return history.filter(is_valid_version()).select(*columns).dropDuplicates()


def cleanse_stored(history: DataFrame, keep_audit: bool = False) -> DataFrame:
    """Valid rows, exact repeats once, leaked string and price erase markers as NULL.

    Case, blanks, ends and stored flags are left as they are.
    """
    return clear_markers(valid_stored(history, keep_audit), ATTRS, timestamps=None)


def history_cleanse(history: DataFrame) -> DataFrame:
    return cleanse_stored(history)


def live_versions(clean: DataFrame) -> DataFrame:
    """The newest version (by change time) of every (asset, provider, start)."""
    return newest_per_group(clean, KEY + ["start_tms"], ["last_chg_tms", "txn_start_tms"])


def history_superseded(clean: DataFrame) -> DataFrame:
    """Versions that a newer version of the same start has replaced."""
    w = Window.partitionBy(*KEY, "start_tms").orderBy(F.col("last_chg_tms").desc(), F.col("txn_start_tms").desc())
    return clean.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") > 1).drop("_rn")


PRESENT_COLUMNS = KEY + ["start_tms", "last_chg_tms"] + ATTRS


def history_present_state(clean: DataFrame) -> DataFrame:
    """Current values per (asset, provider): the live version of the greatest start, if open-ended.

    One aggregate: the row with the greatest (start, change time) of a key is
    exactly the live version of its last start.
    """
    last = newest_per_group(clean, KEY, ["start_tms", "last_chg_tms", "txn_start_tms"])
    return last.filter(F.col("end_tms").isNull()).select(*PRESENT_COLUMNS)


AS_OF_COLUMNS = KEY + ["start_tms", "txn_start_tms"] + ATTRS


def believed_at(txn_instant: str) -> F.Column:
    t = F.lit(txn_instant).cast("timestamp_ntz")
    return (F.col("txn_start_tms") <= t) & (F.col("txn_end_tms").isNull() | (t <= F.col("txn_end_tms")))


def valid_at(valid_instant: str) -> F.Column:
    v = F.lit(valid_instant).cast("timestamp_ntz")
    return (F.col("start_tms") <= v) & (F.col("end_tms").isNull() | (v <= F.col("end_tms")))


def history_as_of(clean: DataFrame, valid_instant: str, txn_instant: str) -> DataFrame:
    """Per key, the version valid at ``valid_instant`` as recorded at ``txn_instant``.

    Among believed covering versions the greatest start, then transaction
    start, wins; keys with none are absent.
    """
    hits = clean.filter(believed_at(txn_instant) & valid_at(valid_instant))
    best = newest_per_group(hits.select(*AS_OF_COLUMNS), KEY, ["start_tms", "txn_start_tms"])
    return best


def history_known_at(clean: DataFrame, txn_instant: str) -> DataFrame:
    """The whole table as recorded at ``txn_instant``: every version believed then."""
    known = clean.filter(believed_at(txn_instant))
    return known.withColumns(
        {"is_latest_txn": F.lit(True), "is_current": F.col("end_tms").isNull()}
    ).select(*HISTORY_COLUMNS)


def with_next_start(
    df: DataFrame,
    partition: list[str],
    name: str = "_next_start",
    start: str = "start_tms",
    starts: DataFrame | None = None,
) -> DataFrame:
    """Adds ``name``: the partition's least start greater than the row's own, shared by all versions of a start.

    Computed over the distinct starts (see :mod:`timeweave.operators.scans`),
    so a key with very many versions or starts is spread over many tasks, and
    joined back on (key, start).
    """
    return next_greater(df, partition, start, name, values=starts)


def rebuild_axes(
    df: DataFrame, tick_unit: str = HISTORY_TICK, order_tail: list[str] | None = None
) -> DataFrame:
    """Recomputes both time axes and flags from starts and change times.

    Per start, versions ordered by change time: transaction start is the
    change time, transaction end the next version's change minus a tick.
    Every version's valid end is the next distinct start minus a tick.  The
    transaction axis is a window per (key, start); the valid end comes from
    :func:`with_next_start`; neither gathers a whole key in one task.
    """
    tail = order_tail or []
    by_start = Window.partitionBy(*KEY, "start_tms").orderBy(
        F.col("last_chg_tms"), *[F.col(c) for c in tail]
    )
    next_change = F.lead("last_chg_tms").over(by_start)
    out = with_next_start(df, KEY).withColumns(
        {
            "txn_start_tms": F.col("last_chg_tms"),
            "txn_end_tms": minus_tick(next_change, tick_unit),
            "end_tms": minus_tick(F.col("_next_start"), tick_unit),
        }
    ).drop("_next_start")
    return out.withColumns(
        {"is_latest_txn": F.col("txn_end_tms").isNull(), "is_current": F.col("end_tms").isNull()}
    )


def history_rebuild_axes(clean: DataFrame) -> DataFrame:
    return rebuild_axes(clean, order_tail=["txn_start_tms"]).select(*HISTORY_COLUMNS)


def history_interval_audit(clean: DataFrame) -> DataFrame:
    """Gaps and overlaps between consecutive live versions of each key's valid timeline."""
    live = live_versions(clean).select(*KEY, "start_tms", "end_tms")
    audited = with_next_start(live, KEY, name="next_start")
    end, n = F.col("end_tms"), F.col("next_start")
    issue = (
        F.when(n.isNull() & end.isNotNull(), F.lit("closed_last"))
        .when(n.isNull(), F.lit(None))
        .when(end.isNull() | (end >= n), F.lit("overlap"))
        .when(plus_tick(end, HISTORY_TICK) < n, F.lit("gap"))
    )
    return audited.withColumn("issue", issue).filter(F.col("issue").isNotNull())


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.

AS_OF_VALID = "2021-06-30 12:00:00"
AS_OF_TXN = "2022-06-30 00:00:00"


def _history(spark, tables_dir):
    from timeweave.sources.tables import read_table

    return read_table(spark, tables_dir, "asset_history")


def run_history_cleanse(spark, tables_dir):
    return history_cleanse(_history(spark, tables_dir))


def run_history_validate(spark, tables_dir):
    """Writes valid and invalid rows to separate tables and returns both, read back."""
    from timeweave.sources.sinks import fresh_location, write_table

    checked = history_validate(_history(spark, tables_dir))
    root = fresh_location(spark, "history_validate")
    valid = write_table(checked.filter(F.col("reason").isNull()), f"{root}/valid")
    invalid = write_table(checked.filter(F.col("reason").isNotNull()), f"{root}/invalid")
    return valid.unionByName(invalid)


def run_history_superseded(spark, tables_dir):
    return history_superseded(history_cleanse(_history(spark, tables_dir)))


def run_history_present_state(spark, tables_dir):
    return history_present_state(history_cleanse(_history(spark, tables_dir)))


def run_history_as_of(spark, tables_dir):
    return history_as_of(history_cleanse(_history(spark, tables_dir)), AS_OF_VALID, AS_OF_TXN)


def run_history_known_at(spark, tables_dir):
    return history_known_at(history_cleanse(_history(spark, tables_dir)), AS_OF_TXN)


def run_history_rebuild_axes(spark, tables_dir):
    stored = _history(spark, tables_dir)
    return history_rebuild_axes(history_cleanse(stored))


def run_history_interval_audit(spark, tables_dir):
    stored = _history(spark, tables_dir)
    return history_interval_audit(history_cleanse(stored))
