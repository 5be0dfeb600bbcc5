"""Rating change log to day-granular validity timeline, in full, incrementally and as a change set.

The log is append-only: ``PT`` inserts, ``UP`` updates (possibly ending a
record), ``DL`` deletes.  The timeline says which rating each agency gave each
asset on each day.

Plan shape: the newest record per (key, raw start) is a ``max_by`` aggregate,
so Spark reduces each start's records on the map side and shuffles on
(key, start) -- a key with a huge share of the log is spread over many tasks.
Only the reduced, one-row-per-start data is shuffled by key for the ``lead``
that closes each interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeweave.functions.scalars import ERASE_STRING, effective_change_time, minus_tick, plus_tick, truncate_day
from timeweave.operators.scans import SLICE, by_size, nearest, scan, total
from timeweave.operators.stabbing import best_at_points
from timeweave.operators.versions import newest_per_group
from timeweave.schema import ACTION_COLUMNS, RATING_KEY, TIMELINE_COLUMNS
from timeweave.sources.keyed import KeyedTable

KEY = list(RATING_KEY)
SEQ = "log_seq"


def effective_change(log: DataFrame) -> Column:
    """Source commit time, else the application's change time."""
    return effective_change_time("a_timstamp", "last_chg_tms")


def batch_rows(log: DataFrame, lo: int, hi: int) -> DataFrame:
    """Log rows appended after position ``lo`` up to and including ``hi``."""
    return log.filter((F.col(SEQ) > F.lit(lo)) & (F.col(SEQ) <= F.lit(hi)))


def log_upto(log: DataFrame, hi: int) -> DataFrame:
    return log.filter(F.col(SEQ) <= F.lit(hi))


def latest_version(log: DataFrame) -> DataFrame:
    """Newest record per (asset, agency, raw start): latest effective change time, then highest ``log_seq``.

    Repeated rows share ``log_seq`` and tie completely, so they count once.
    Deletes are kept.
    """
    return newest_per_group(log, KEY + ["start_tms"], [effective_change(log), F.col(SEQ)])


def is_live_action(col: str = "a_enttyp") -> Column:
    """An insert or update; a delete or a missing action does not survive."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit("DL"))


def cdc_timeline_full(log: DataFrame) -> DataFrame:
    """Day intervals of each (asset, agency) from the whole log.

    Newest record per raw start; deletes (and missing actions) drop that
    start, so a later re-insert revives it.  Among survivors of one start
    day the newest wins.  The end is the midnight of an explicit end, else
    the day before the next surviving start day, else open.
    """
    latest = latest_version(log)
    live = latest.filter(is_live_action()).select(
        *KEY,
        truncate_day("start_tms").alias("effective_start_date"),
        truncate_day("end_tms").alias("_end_day"),
        "rating_value",
        effective_change(latest).alias("last_chg_tms"),
        SEQ,
    )
    per_day = newest_per_group(live, KEY + ["effective_start_date"], ["last_chg_tms", SEQ])
    by_day = Window.partitionBy(*KEY).orderBy("effective_start_date")
    next_day = F.lead("effective_start_date").over(by_day)
    return per_day.select(
        *KEY,
        "rating_value",
        "effective_start_date",
        F.coalesce(F.col("_end_day"), minus_tick(next_day, "day")).alias("effective_end_date"),
        "last_chg_tms",
    )


def dirty_keys(batch: DataFrame) -> DataFrame:
    """Distinct (asset, agency) pairs with any record in the batch, whatever the action."""
    return batch.select(*KEY).distinct()


def cdc_timeline_incremental(log: DataFrame, lo: int, hi: int) -> DataFrame:
    """Timeline rows of the keys touched by batch (lo, hi], recomputed from the log up to ``hi``.

    The whole log is read only for dirty keys (a semi join; adaptive execution
    broadcasts the key set when its measured size is small).  Late rows need
    no special case: their key is dirty and its history is recomputed.
    """
    dirty = dirty_keys(batch_rows(log, lo, hi))
    scoped = log_upto(log, hi).join(dirty, KEY, "left_semi")
    return cdc_timeline_full(scoped)


def apply_timeline(target: DataFrame, update: DataFrame, dirty: DataFrame) -> DataFrame:
    """The target with every dirty key replaced wholesale by the update rows.

    A dirty key with no update rows (all its records deleted) disappears.
    """
    kept = target.join(dirty, KEY, "left_anti")
    return kept.unionByName(update.select(*TIMELINE_COLUMNS))


def rating_as_of_day(timeline: DataFrame, day: str) -> DataFrame:
    """Rating held by each key on ``day``; where explicit ends overlap, the latest start wins."""
    d = F.lit(day).cast("timestamp_ntz")
    holding = timeline.filter(
        (F.col("effective_start_date") <= d)
        & (F.col("effective_end_date").isNull() | (d <= F.col("effective_end_date")))
    ).select(*KEY, "rating_value", "effective_start_date")
    return newest_per_group(holding, KEY, ["effective_start_date"])


def rating_actions(log: DataFrame) -> DataFrame:
    """One row per log record that changes its key's current rating, with the rating before and after.

    The current rating is that of the timeline's last interval if it is open.  Here time is the position in the
    log: a record decides about its start from its own position until that of the next record that is not older.
    Of the starts decided by an insert or update, the latest day counts.
    """
    return by_size(log, KEY, _rating_actions)


def _rating_actions(log: DataFrame, few: bool) -> DataFrame:
    # A position carries its record's change time along, which saves a join with the log.
    position = lambda seq, eff: F.struct(seq.alias(SEQ), eff.alias("change_tms"))
    once = log.dropDuplicates([*KEY, SEQ]).withColumn("_eff", effective_change(log))
    by_position = Window.partitionBy(*KEY, "start_tms").orderBy(SEQ)
    newest_so_far = F.max("_eff").over(by_position.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    deciding = once.withColumn("_newest", newest_so_far).filter(F.col("_eff") == F.col("_newest"))
    deciding = deciding.withColumn("_at", position(F.col(SEQ), F.col("_eff")))
    held = deciding.withColumn("_until", F.lead("_at").over(by_position)).filter(is_live_action()).select(
        *KEY, SEQ, "_at", "_until", "_eff", truncate_day("start_tms").alias("_day"), F.when(F.col("end_tms").isNull(), F.col("rating_value")).alias("new_rating")
    )
    current = best_at_points(held, KEY, "_at", "_until", ["new_rating"], F.struct("_day", "_eff", SEQ), few=few)
    steps = scan(current, KEY, ["point_ts"], before={"_before": nearest(F.struct("new_rating"))}, few=few)
    changes = steps.withColumn("old_rating", F.col("_before.new_rating")).filter(~F.col("old_rating").eqNullSafe(F.col("new_rating")))
    return changes.select("*", "point_ts.*").select(*ACTION_COLUMNS)


def rating_migration_matrix(log: DataFrame) -> DataFrame:
    """Per agency, year and pair of ratings: how many assets went from one at the year's start to the other at its end.

    An interval of the timeline is asked only for the New Year's Days that it covers.  The rating of a day ends
    one year and begins the next, so both sides of a year meet in one aggregate instead of a join.
    Years count if the log reaches the following 1 January.
    """
    reached = F.lit(log.agg(F.max(effective_change(log))).first()[0]).cast("timestamp_ntz")
    new_year = lambda year: F.make_date(year, F.lit(1), F.lit(1)).cast("timestamp_ntz")
    begins, until = F.col("effective_start_date"), F.least("effective_end_date", reached)
    first = F.year(begins) + F.when(begins == new_year(F.year(begins)), 0).otherwise(1)
    held = cdc_timeline_full(log).withColumns({"_first": first, "_last": F.year(until)}).filter("_first <= _last")
    days = held.select(*KEY, "rating_value", "effective_start_date", F.explode(F.sequence("_first", "_last")).alias("_year"))
    latest = days.groupBy(*KEY, "_year").agg(F.max_by(F.trim("rating_value"), F.col("effective_start_date")).alias("_rating"))
    none = F.lit(None).cast("string")
    side = lambda year, before, after: F.struct(year.alias("year"), before.alias("from_rating"), after.alias("to_rating"))
    both = F.array(side(F.col("_year"), F.col("_rating"), none), side(F.col("_year") - 1, none, F.col("_rating")))
    sides = latest.select(*KEY, F.explode(both).alias("_side")).select(*KEY, "_side.*")
    moved = sides.groupBy(*KEY, "year").agg(F.max("from_rating").alias("from_rating"), F.max("to_rating").alias("to_rating"))
    counted = moved.filter(F.col("from_rating").isNotNull() & (new_year(F.col("year") + 1) <= reached))
    return counted.groupBy("qlty_rat_srce_typ", "year", "from_rating", "to_rating").agg(F.count("*").alias("assets"))


def timeline_overlap_audit(timeline: DataFrame) -> DataFrame:
    """Overlaps and gaps between consecutive intervals of each key, caused by explicit ends."""
    w = Window.partitionBy(*KEY).orderBy("effective_start_date")
    nxt = F.lead("effective_start_date").over(w)
    end = F.col("effective_end_date")
    n = F.col("next_start")
    audited = timeline.select(*KEY, "effective_start_date", "effective_end_date", nxt.alias("next_start"))
    issue = (
        F.when(n.isNull(), F.lit(None))
        .when(end.isNull() | (end >= n), F.lit("overlap"))
        .when(end < minus_tick(n, "day"), F.lit("gap"))
    )
    return audited.withColumn("issue", issue).filter(F.col("issue").isNotNull())


def cdc_changeset(log: DataFrame, lo: int, hi: int) -> DataFrame:
    """Value and erase deltas per (asset, agency, start day) for batch (lo, hi]; see :func:`changeset`."""
    return changeset(batch_rows(log, lo, hi), log_upto(log, hi))


def newest_elsewhere(closers: DataFrame, inserts: DataFrame) -> DataFrame:
    """``closers`` with ``_elsewhere``: the latest change of an insert of the key at any other start.

    The key's newest start serves all records but its own, which take the second newest.
    """
    per_start = inserts.groupBy(*KEY, "start_tms").agg(F.max("_eff").alias("_m"))
    newest = per_start.groupBy(*KEY).agg(F.max(F.struct("_m", "start_tms")).alias("_top"))
    second = (
        per_start.join(newest, KEY)
        .filter(F.col("start_tms") != F.col("_top.start_tms"))
        .groupBy(*KEY)
        .agg(F.max("_m").alias("_second"))
    )
    own = F.col("start_tms") == F.col("_top.start_tms")
    found = closers.join(newest, KEY, "left").join(second, KEY, "left")
    return found.withColumn("_elsewhere", F.when(own, F.col("_second")).otherwise(F.col("_top._m"))).drop("_top", "_second")


def nearest_earlier_insert(deletes: DataFrame, inserts: DataFrame) -> DataFrame:
    """(key, start, ``_nearest``) of deletes with an insert at an earlier start that is not older; the nearest one.

    A key's inserts are numbered from the newest change to the oldest, so those
    that are not older than a delete are the first i.  Any first i make up at most
    log2(i) aligned blocks of 1, 2, 4, ... inserts, one for each bit of i.  In each
    block the nearest earlier start comes from one ordered scan of inserts and
    deletes.  Work grows with n log n, and a hot key is spread over many tasks.
    """
    asked = deletes.select(*KEY, "start_tms", "_eff", F.lit(0).alias("_insert"), F.lit(None).cast("long").alias(SEQ),
                           F.lit(None).cast("string").alias("rating_value"))
    given = inserts.join(deletes.select(*KEY).distinct(), KEY, "left_semi").select(
        *KEY, "start_tms", "_eff", F.lit(1).alias("_insert"), SEQ, "rating_value")
    rows = asked.unionByName(given).filter(F.col("_eff").isNotNull())
    newer = total(F.col("_insert").cast("long"))
    ranked = scan(rows, KEY, ["_eff", "_insert", SEQ, "start_tms"], before={"_older": newer}, after={"_newer": newer}).drop(SLICE)

    # Only every other block of a size can be asked for: its twin would make it a block of the next size.
    levels = lambda n: F.sequence(F.lit(0), F.floor(F.log2(n)).cast("int"))
    block = F.expr("shiftright(_newer, _level)")
    in_blocks = ranked.filter("_insert = 1").withColumn("_level", F.explode(levels(F.col("_newer") + F.col("_older") + 1)))
    in_blocks = in_blocks.withColumn("_block", block).filter("_block % 2 = 0")
    to_blocks = ranked.filter("_insert = 0 AND _newer > 0").withColumn("_level", F.explode(levels(F.col("_newer"))))
    to_blocks = to_blocks.withColumn("_block", block - 1).filter("_block % 2 = 0")

    # Deletes have no sequence number and so stand before the inserts of their own start.
    insert = F.when(F.col("_insert") == 1, F.struct("start_tms", SEQ, F.col("rating_value").alias("value"), F.col("_eff").alias("eff")))
    found = scan(in_blocks.unionByName(to_blocks), [*KEY, "_level", "_block"], ["start_tms", SEQ], before={"_found": nearest(insert)})
    best = found.filter("_insert = 0").groupBy(*KEY, "start_tms").agg(F.max("_found").alias("_found")).filter("_found IS NOT NULL")
    return best.select(*KEY, "start_tms", F.struct("_found.value", "_found.eff").alias("_nearest"))


def changeset(batch: DataFrame, log: DataFrame) -> DataFrame:
    """Value and erase deltas per (asset, agency, start day) for the log rows in ``batch``.

    ``log`` is the log as of the batch, or at least the records of the batch's
    keys (for the check that a live record starts on a day).

    For each raw start touched by the batch its newest batch record decides:

    * an insert, or an update of an open record: its value at its start day;
    * an ending update with no follow-up: an erase at the day after its end;
    * a delete with no follow-up: an erase at its start day;
    * a delete with a later-starting follow-up: an erase at its start (the
      follow-up emits itself as an insert);
    * a delete with an earlier-starting follow-up: the nearest such
      follow-up's value again at the deleted start.

    A follow-up is a batch insert of the same key at another start, not older
    than the record, whose start is not deleted.  Per key and day a value beats an erase, and
    no end erase is emitted on a day where a live record starts in the log.
    """
    newest = latest_version(batch).withColumn("_eff", effective_change(batch))
    action = F.col("a_enttyp")
    closers = newest.filter((action == "DL") | ((action == "UP") & F.col("end_tms").isNotNull()))
    live_starts = newest.filter(is_live_action()).select(*KEY, "start_tms")
    inserts = (
        batch.filter(action == "PT")
        .join(live_starts, KEY + ["start_tms"], "left_semi")
        .withColumn("_eff", effective_change(batch))
    )

    closing = newest_elsewhere(closers, inserts).join(
        nearest_earlier_insert(closers.filter(action == "DL"), inserts), KEY + ["start_tms"], "left"
    ).select(
        *KEY,
        F.col("start_tms").alias("c_start"),
        F.col("_eff").alias("c_eff"),
        F.col("a_enttyp").alias("c_action"),
        F.col("end_tms").alias("c_end"),
        F.col("_elsewhere"),
        F.col("_nearest"),
    )
    no_follow = ~F.coalesce(F.col("_elsewhere") >= F.col("c_eff"), F.lit(False))
    has_earlier = F.col("_nearest").isNotNull()

    erase = F.lit(ERASE_STRING)
    values = newest.filter((action == "PT") | ((action == "UP") & F.col("end_tms").isNull())).select(
        *KEY,
        truncate_day("start_tms").alias("start_date"),
        F.col("rating_value"),
        F.col("_eff").alias("change_tms"),
        F.lit(1).alias("_is_value"),
    )
    end_erases = closing.filter((F.col("c_action") == "UP") & no_follow).select(
        *KEY,
        plus_tick(truncate_day("c_end"), "day").alias("start_date"),
        erase.alias("rating_value"),
        F.col("c_eff").alias("change_tms"),
        F.lit(0).alias("_is_value"),
    )
    delete_erases = closing.filter((F.col("c_action") == "DL") & ~has_earlier).select(
        *KEY,
        truncate_day("c_start").alias("start_date"),
        erase.alias("rating_value"),
        F.col("c_eff").alias("change_tms"),
        F.lit(0).alias("_is_value"),
    )
    carried = closing.filter((F.col("c_action") == "DL") & has_earlier).select(
        *KEY,
        truncate_day("c_start").alias("start_date"),
        F.col("_nearest.value").alias("rating_value"),
        F.col("_nearest.eff").alias("change_tms"),
        F.lit(1).alias("_is_value"),
    )
    # No end erase on a day where the log up to this batch has a live record starting.
    live_days = (
        latest_version(log.join(dirty_keys(batch), KEY, "left_semi"))
        .filter(is_live_action())
        .select(*KEY, truncate_day("start_tms").alias("start_date"))
    )
    end_erases = end_erases.join(live_days, KEY + ["start_date"], "left_anti")
    emitted = values.unionByName(end_erases).unionByName(delete_erases).unionByName(carried)
    picked = newest_per_group(
        emitted.select(*KEY, "start_date", "rating_value", "change_tms", "_is_value"),
        KEY + ["start_date"],
        ["_is_value", "change_tms", "rating_value"],
    )
    return picked.select(*KEY, "start_date", "rating_value", "change_tms")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.


def batch_bounds(log: DataFrame) -> tuple[int, int]:
    """(lo, hi) of a sample batch: log positions after 50% and up to 60% of the last position.

    The log up to ``hi`` plays the part of the log as of that batch.
    """
    last = log.agg(F.max(SEQ)).first()[0]
    if last is None:
        return 0, 0
    return (last * 5) // 10, (last * 6) // 10


def _log(spark, tables_dir):
    from timeweave.sources.tables import read_table

    return read_table(spark, tables_dir, "rating_log")


def run_latest_version(spark, tables_dir):
    return latest_version(_log(spark, tables_dir))


def run_cdc_timeline_full(spark, tables_dir):
    """Full timeline of the rating log, written as a table ordered by key and start, and read back."""
    from timeweave.sources.sinks import fresh_location, write_ordered

    timeline = cdc_timeline_full(_log(spark, tables_dir))
    return write_ordered(timeline, fresh_location(spark, "rating_timeline"), [*KEY, "effective_start_date"])


def run_dirty_keys(spark, tables_dir):
    log = _log(spark, tables_dir)
    lo, hi = batch_bounds(log)
    return dirty_keys(batch_rows(log, lo, hi))


def run_cdc_timeline_incremental(spark, tables_dir):
    log = _log(spark, tables_dir)
    lo, hi = batch_bounds(log)
    return cdc_timeline_incremental(log, lo, hi)


def run_cdc_changeset(spark, tables_dir):
    log = _log(spark, tables_dir)
    lo, hi = batch_bounds(log)
    return cdc_changeset(log, lo, hi)


RATING_DAY = "2021-06-30 00:00:00"


def run_rating_as_of_day(spark, tables_dir):
    return rating_as_of_day(cdc_timeline_full(_log(spark, tables_dir)), RATING_DAY)


def run_rating_migration_matrix(spark, tables_dir):
    return rating_migration_matrix(_log(spark, tables_dir))


def run_timeline_overlap_audit(spark, tables_dir):
    return timeline_overlap_audit(cdc_timeline_full(_log(spark, tables_dir)))


def refresh_timeline_table(log: DataFrame, table: KeyedTable, lo: int, hi: int) -> DataFrame:
    """Moves the stored timeline ``table`` from log position ``lo`` to ``hi``.

    The table is versioned by log position.  If version ``hi`` is already
    committed the call is a no-op; otherwise the dirty keys of (lo, hi] are
    recomputed from the log and replaced in their buckets, which are read
    from version ``lo`` and committed as version ``hi``.
    """
    if hi > table.version():
        batch = batch_rows(log, lo, hi)
        touched = table.touched(batch)
        update = cdc_timeline_incremental(log, lo, hi)
        table.replace(apply_timeline(table.read(touched, lo), update, dirty_keys(batch)), touched, hi)
    return table.read(version=hi)


def run_sink_timeline(spark, tables_dir):
    """Stores the timeline up to ``lo``, then applies batch (lo, hi] to it as a new version."""
    from timeweave.schema import TABLE_SCHEMAS
    from timeweave.sources.sinks import fresh_location

    log = _log(spark, tables_dir)
    lo, hi = batch_bounds(log)
    table = KeyedTable(spark, fresh_location(spark, "rating_timeline"), TABLE_SCHEMAS["rating_timeline"], KEY, ["effective_start_date"])
    table.create(cdc_timeline_full(log_upto(log, lo)), version=lo)
    return refresh_timeline_table(log, table, lo, hi)
