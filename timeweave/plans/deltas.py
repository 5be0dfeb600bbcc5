"""Sparse asset deltas against the stored history: classification, enrichment, quarantine.

A delta names a key, a valid start and a change time, and carries
three-state cells: NULL keeps the stored value, an erase marker erases it,
anything else sets it.  Every job here compares deltas with the cleansed
history (see :mod:`timeweave.plans.history`).

The history side is always reduced first (distinct starts, per-key bounds or
live versions), so the joins with deltas are equi-joins on the key and start,
never a product of deltas and history rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeweave.functions.scalars import marker_as_null, minus_tick
from timeweave.operators.scans import nearest, scan
from timeweave.operators.versions import asof_neighbours
from timeweave.plans.history import ATTRS, KEY, history_cleanse, live_versions

DELTA_TICK = "second"
COPY_EXCLUDED = ("delta_id", "batch_id")


def is_valid_delta() -> F.Column:
    return F.col("data_provider").isNotNull() & F.col("start_tms").isNotNull() & F.col("last_chg_tms").isNotNull()


def valid_deltas(delta: DataFrame) -> DataFrame:
    return delta.filter(is_valid_delta())


def start_index(clean: DataFrame) -> DataFrame:
    """Distinct stored starts per key."""
    return clean.select(*KEY, "start_tms").distinct()


def key_bounds(clean: DataFrame) -> DataFrame:
    """First and last stored start of every key (partially aggregated)."""
    return clean.groupBy(*KEY).agg(F.min("start_tms").alias("_first"), F.max("start_tms").alias("_last"))


def classify_delta(clean: DataFrame, delta: DataFrame) -> DataFrame:
    """Labels each delta: invalid, new_entity, correction, prehistory, append or split."""
    hits = start_index(clean).withColumn("_hit", F.lit(True))
    d = delta.join(key_bounds(clean), KEY, "left").join(hits, KEY + ["start_tms"], "left")
    kind = (
        F.when(~is_valid_delta(), F.lit("invalid"))
        .when(F.col("_first").isNull(), F.lit("new_entity"))
        .when(F.col("_hit"), F.lit("correction"))
        .when(F.col("start_tms") < F.col("_first"), F.lit("prehistory"))
        .when(F.col("start_tms") > F.col("_last"), F.lit("append"))
        .otherwise(F.lit("split"))
    )
    return d.select("delta_id", kind.alias("kind"))


def _prefixed(df: DataFrame, prefix: str, columns) -> list[F.Column]:
    return [F.col(c).alias(prefix + c) for c in columns]


def corrections(clean: DataFrame, delta: DataFrame) -> DataFrame:
    """Valid deltas at a stored start, beside that start's live version.

    Columns: the delta's columns, plus ``old_<attr>`` (stored live values)
    and ``new_<attr>`` (the delta cell with an erase marker read as NULL),
    and ``changed_<attr>``: the delta supplies the cell and it differs,
    null-safe, from the stored value.
    """
    live = live_versions(clean).select(*KEY, "start_tms", *_prefixed(clean, "old_", ATTRS))
    d = valid_deltas(delta)
    d = d.withColumns({f"new_{c}": marker_as_null(d, c) for c in ATTRS})
    joined = d.join(live, KEY + ["start_tms"], "inner")
    return joined.withColumns(
        {
            f"changed_{c}": F.col(c).isNotNull() & ~F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}"))
            for c in ATTRS
        }
    )


def changed_list(columns=ATTRS) -> F.Column:
    return F.array_compact(F.array(*[F.when(F.col(f"changed_{c}"), F.lit(c)) for c in columns]))


def changed_columns(clean: DataFrame, delta: DataFrame) -> DataFrame:
    """Per correction, the attributes it supplies that differ from the stored live version."""
    return corrections(clean, delta).select("delta_id", changed_list().alias("changed"))


def delta_neighbors(clean: DataFrame, delta: DataFrame) -> DataFrame:
    """Nearest stored start before and after each valid delta's start, within its key."""
    return asof_neighbours(valid_deltas(delta), start_index(clean), KEY, "start_tms", "delta_id")


ENRICH_COLUMNS = ["delta_id"] + ATTRS + ["end_tms"]


def delta_enrich(clean: DataFrame, delta: DataFrame) -> DataFrame:
    """Fills each valid delta from the live version at the same start and inherits its valid end.

    A supplied cell (an erase marker included) is kept; a NULL cell takes
    the stored value; a delta at an unknown start keeps its NULLs.
    """
    live = live_versions(clean).select(*KEY, "start_tms", "end_tms", *_prefixed(clean, "old_", ATTRS))
    d = valid_deltas(delta).join(live, KEY + ["start_tms"], "left")
    return d.select(
        "delta_id", *[F.coalesce(F.col(c), F.col(f"old_{c}")).alias(c) for c in ATTRS], "end_tms"
    )


def content_columns(delta: DataFrame) -> list[str]:
    return [c for c in delta.columns if c not in COPY_EXCLUDED]


def delta_dedupe(delta: DataFrame) -> DataFrame:
    """Redelivered copies (equal in all but delta_id and batch_id, null-safe) counted once."""
    return delta.groupBy(*content_columns(delta)).agg(
        F.min("delta_id").alias("delta_id"), F.min("batch_id").alias("batch_id"), F.count(F.lit(1)).alias("copies")
    ).select("delta_id", "batch_id", "copies")


def delta_quarantine(clean: DataFrame, delta: DataFrame) -> DataFrame:
    """Why each delta cannot be applied: missing_field, copy, prehistory, or NULL when it can."""
    w = Window.partitionBy(*content_columns(delta))
    d = delta.withColumn("_first_id", F.min("delta_id").over(w)).join(key_bounds(clean), KEY, "left")
    reason = (
        F.when(~is_valid_delta(), F.lit("missing_field"))
        .when(F.col("delta_id") > F.col("_first_id"), F.lit("copy"))
        .when(F.col("_first").isNotNull() & (F.col("start_tms") < F.col("_first")), F.lit("prehistory"))
    )
    return d.select("delta_id", reason.alias("reason"))


def close_open_version(clean: DataFrame, delta: DataFrame, tick_unit: str = DELTA_TICK) -> DataFrame:
    """Open live versions closed by a later-starting valid delta of the same key.

    The earliest such start wins, then the lowest delta id; the version's new
    end is that start minus a tick.  Open versions and deltas are stacked and
    scanned once, so no delta is paired with every version.
    """
    open_rows = live_versions(clean).filter(F.col("end_tms").isNull()).select(
        *KEY, "start_tms", F.lit(None).cast("bigint").alias("delta_id"), F.lit(1).alias("_open")
    )
    d = valid_deltas(delta).select(*KEY, "start_tms", "delta_id", F.lit(0).alias("_open"))
    closer = nearest(F.when(F.col("_open") == 0, F.struct("start_tms", "delta_id")))
    # A delta at the version's own start stands before it and is not seen.
    scanned = scan(open_rows.unionByName(d), KEY, ["start_tms", "_open", "delta_id"], after={"_closer": closer})
    found = scanned.filter("_open = 1 AND _closer IS NOT NULL")
    return found.select(
        *KEY,
        "start_tms",
        F.col("_closer.delta_id").alias("delta_id"),
        minus_tick(F.col("_closer.start_tms"), tick_unit).alias("new_end"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.


def _tables(spark, tables_dir):
    from timeweave.sources.tables import read_table

    return history_cleanse(read_table(spark, tables_dir, "asset_history")), read_table(spark, tables_dir, "asset_delta")


def run_classify_delta(spark, tables_dir):
    return classify_delta(*_tables(spark, tables_dir))


def run_changed_columns(spark, tables_dir):
    return changed_columns(*_tables(spark, tables_dir))


def run_delta_neighbors(spark, tables_dir):
    return delta_neighbors(*_tables(spark, tables_dir))


def run_delta_enrich(spark, tables_dir):
    return delta_enrich(*_tables(spark, tables_dir))


def run_delta_dedupe(spark, tables_dir):
    from timeweave.sources.tables import read_table

    return delta_dedupe(read_table(spark, tables_dir, "asset_delta"))


def run_delta_quarantine(spark, tables_dir):
    """Labels every delta and writes the rejected ones to a quarantine table."""
    from timeweave.sources.sinks import fresh_location, write_table

    labelled = delta_quarantine(*_tables(spark, tables_dir))
    root = fresh_location(spark, "delta_quarantine")
    rejected = write_table(labelled.filter(F.col("reason").isNotNull()), f"{root}/rejected")
    accepted = labelled.filter(F.col("reason").isNull())
    return accepted.unionByName(rejected)


def run_close_open_version(spark, tables_dir):
    return close_open_version(*_tables(spark, tables_dir))


def cascade_inputs(clean: DataFrame, delta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Positioned live versions and the corrections with their changed-column flags."""
    from timeweave.operators.cascade import positioned

    live = live_versions(clean).select(*KEY, "start_tms", *ATTRS)
    corr = corrections(clean, delta).select("delta_id", *KEY, "start_tms", *[f"changed_{c}" for c in ATTRS])
    return positioned(live, KEY, "start_tms"), corr


def cascade_per_column(clean: DataFrame, delta: DataFrame) -> DataFrame:
    from timeweave.operators import cascade

    pos_live, corr = cascade_inputs(clean, delta)
    return cascade.cascade_per_column(pos_live, corr, KEY, "start_tms", ATTRS)


def cascade_all_columns(clean: DataFrame, delta: DataFrame) -> DataFrame:
    from timeweave.operators import cascade

    pos_live, corr = cascade_inputs(clean, delta)
    return cascade.cascade_all_columns(pos_live, corr, KEY, "start_tms", ATTRS)


def cascade_inherited(clean: DataFrame, delta: DataFrame) -> DataFrame:
    from timeweave.operators import cascade

    pos_live, corr = cascade_inputs(clean, delta)
    return cascade.cascade_inherited(pos_live, corr, KEY, "start_tms", ATTRS)


def run_cascade_per_column(spark, tables_dir):
    return cascade_per_column(*_tables(spark, tables_dir))


def run_cascade_all_columns(spark, tables_dir):
    return cascade_all_columns(*_tables(spark, tables_dir))


def run_cascade_inherited(spark, tables_dir):
    return cascade_inherited(*_tables(spark, tables_dir))
