"""Asset histories of several data providers side by side: where they contradict each other, and which one to use.

Stored rows that are unusable (no change time, or an inverted transaction
interval) are left out, repeats count once, and erase markers state nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.functions.scalars import clear_markers, plus_tick
from timeweave.operators.scans import SLICE, by_size, nearest, scan, total
from timeweave.operators.stabbing import best_at_points, until_next_point
from timeweave.plans.history import KEY, live_versions, valid_stored
from timeweave.plans.survivorship import TICK, collapse_runs, epoch_micros
from timeweave.schema import ASSET_ATTRIBUTES
from timeweave.sources.sinks import materialize

#: What providers can disagree about, in the order of the report.
COMPARED = [c for c in ASSET_ATTRIBUTES if c != "data_provider_type"]


def provider_conflicts(history: DataFrame) -> DataFrame:
    """Per asset, the longest intervals in which the same attributes have different values from different providers.

    Providers are not paired.  Each change of a provider's value takes one supporter from the old value
    and gives one to the new.  A value is stated while it has supporters, and an attribute is in conflict while two or
    more of its values are stated; both are running totals.
    """
    live = clear_markers(live_versions(valid_stored(history)), COMPARED).select(
        *KEY, F.col("start_tms").alias("point_ts"), *[F.col(c).cast("string").alias(c) for c in COMPARED]
    )
    before = scan(live, KEY, ["point_ts"], before={"_old": nearest(F.struct(*COMPARED))}).drop(SLICE)
    change = lambda c, value, by: F.struct(F.lit(c).alias("attribute"), value.alias("value"), F.lit(by).alias("by"))
    changes = F.array(*[change(c, v, by) for c in COMPARED for v, by in ((F.col(c), 1), (F.col(f"_old.{c}"), -1))])
    of_value = ["asset_id", "attribute", "value"]
    support = before.select("asset_id", "point_ts", F.explode(changes).alias("_c")).select("asset_id", "point_ts", "_c.*")
    support = support.filter("value IS NOT NULL").groupBy(*of_value, "point_ts").agg(F.sum("by").alias("by")).filter("by <> 0")

    supporters = scan(support, of_value, ["point_ts"], before={"_had": total(F.col("by"))}).drop(SLICE)
    had = F.coalesce("_had", F.lit(0))
    stated = supporters.withColumn("_turn", (had + F.col("by") > 0).cast("long") - (had > 0).cast("long"))
    turns = stated.filter("_turn <> 0").groupBy("asset_id", "point_ts").agg(
        *[F.coalesce(F.sum(F.when(F.col("attribute") == c, F.col("_turn"))), F.lit(0)).alias(c) for c in COMPARED]
    )
    values = scan(turns, ["asset_id"], ["point_ts"], before={f"_{c}": total(F.col(c)) for c in COMPARED}).drop(SLICE)
    several = [F.when(F.coalesce(F.col(f"_{c}"), F.lit(0)) + F.col(c) > 1, F.lit(c)) for c in COMPARED]
    found = values.select("asset_id", "point_ts", F.array_compact(F.array(*several)).alias("conflicts"))
    return collapse_runs(found, ["asset_id"], ["conflicts"]).filter(F.size("conflicts") > 0).select(
        "asset_id", F.col("point_ts").alias("start_tms"), F.col("end_ts").alias("end_tms"), "conflicts"
    )


KNOWN_COLUMNS = ["data_provider", "start_tms", "txn_start_tms", *COMPARED]


def best_known_versions(history: DataFrame, ranking: DataFrame) -> DataFrame:
    """Per asset and moment, the version that was valid and recorded then, from the best-ranked provider.

    One row for each moment (``point_ts``) at which it may change.  A version counts while the moment lies in
    both its valid and its transaction interval.  Of a provider's versions the latest start counts, then the latest
    transaction; of the providers the lowest rank, then the latest change, then the first name.
    """
    return by_size(history, ["asset_id"], lambda part, few: _best_known(part, ranking, few))


def _best_known(history: DataFrame, ranking: DataFrame, few: bool) -> DataFrame:
    ranks = ranking.select(F.col("data_source").alias("data_provider"), "rank_order")
    stored = clear_markers(valid_stored(history), COMPARED).join(ranks, "data_provider")
    known = stored.withColumns(
        {"_from": F.greatest("start_tms", "txn_start_tms"), "_until": plus_tick(F.least("end_tms", "txn_end_tms"), TICK)}
    ).filter("_until IS NULL OR _from < _until")
    fields = ["start_tms", "txn_start_tms", "last_chg_tms", "rank_order", *COMPARED]
    each = best_at_points(known, KEY, "_from", "_until", fields, F.struct("start_tms", "txn_start_tms"), few=few)
    held = until_next_point(each, KEY, "_until", few).filter("start_tms IS NOT NULL")
    order = F.struct(F.col("rank_order"), (-epoch_micros("last_chg_tms")).alias("newest"), F.col("data_provider"))
    return best_at_points(held, ["asset_id"], "point_ts", "_until", KNOWN_COLUMNS, order, F.min_by, few)


def known_at_trade(trades: DataFrame, history: DataFrame, ranking: DataFrame) -> DataFrame:
    """``trades`` with the asset values that were valid and already recorded at ``trade_tms``.

    ``trades`` holds ``asset_id`` and ``trade_tms`` and any columns that :data:`KNOWN_COLUMNS` does not name.
    All rows stay; values are NULL where nothing was known, or where asset or time is NULL.  Trades and versions
    are stacked and scanned once, so an asset with most of the trades is spread over many tasks.
    """
    best = materialize(best_known_versions(history, ranking), "best_known")
    version = F.struct(*KNOWN_COLUMNS)
    row = F.struct(*trades.columns)
    points = best.select("asset_id", F.col("point_ts").alias("_t"), F.lit(0).alias("_is_trade"), version.alias("_version"))
    asked = trades.select("asset_id", F.col("trade_tms").alias("_t"), F.lit(1).alias("_is_trade"), row.alias("_trade"))
    stacked = points.unionByName(asked, allowMissingColumns=True)
    known = {"_known": nearest(F.col("_version"))}
    found = by_size(stacked, ["asset_id"], lambda part, few: scan(part, ["asset_id"], ["_t", "_is_trade"], known, few=few).drop(SLICE))
    return found.filter("_is_trade = 1").select("_trade.*", *[F.col(f"_known.{c}").alias(c) for c in KNOWN_COLUMNS])


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.


def run_provider_conflicts(spark, tables_dir):
    from timeweave.sources.tables import read_table

    return provider_conflicts(read_table(spark, tables_dir, "asset_history"))
