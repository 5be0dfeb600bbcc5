"""Generic version-table operators: newest per group, forward fill, as-of neighbours.

These are the building blocks the jobs compose.  Each is a plain DataFrame
transformation; none collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def newest_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``group``: the row with the greatest ``order`` (compared left to right).

    Written as ``max_by`` in a ``groupBy`` so that Spark aggregates partially
    before the shuffle: a group with many rows is reduced on the map side
    instead of being sent whole to one task.  Ties on ``order`` must be exact
    copies, or the order must end in a unique column.
    """
    names = [c for c in df.columns]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    row = F.struct(*_cols(names))
    ordering = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    picked = df.groupBy(*group).agg(F.max_by(row, ordering).alias("_row"))
    # The group's own columns keep the partitioning, so later steps by the same key need no new shuffle.
    return picked.select(*[F.col(n) if n in group else F.col("_row")[n].alias(n) for n in names])


def oldest_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``group``: the row with the least ``order``; the ``min_by`` twin of :func:`newest_per_group`."""
    names = [c for c in df.columns]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    row = F.struct(*_cols(names))
    ordering = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    picked = df.groupBy(*group).agg(F.min_by(row, ordering).alias("_row"))
    return picked.select(*[F.col("_row")[n].alias(n) for n in names])


def spread_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """``df`` hash-partitioned on ``key`` into ``spark.sql.shuffle.partitions`` partitions.

    Used before per-key pandas functions.  Adaptive execution merges small
    shuffle partitions, which suits built-in operators but would leave a
    Python function with one or two tasks; an explicit partition count is
    kept as is, and a cogroup of two frames partitioned this way needs no
    further shuffle.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *key)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "_rn") -> DataFrame:
    """Adds ``row_number()`` over ``group`` ordered by ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def forward_fill(df: DataFrame, partition: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Each of ``columns`` takes the last non-NULL value at or before the row."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def previous_differs(df: DataFrame, partition: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> Column:
    """True on a partition's first row and where any of ``columns`` differs, null-safe, from the row before."""
    w = Window.partitionBy(*partition).orderBy(*order)
    first = F.lag(F.lit(1)).over(w).isNull()
    changed = F.lit(False)
    for c in columns:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    return first | changed


def asof_neighbours(
    probes: DataFrame,
    points: DataFrame,
    key: Sequence[str],
    at: str,
    probe_id: str,
    prev_name: str = "prev_start",
    next_name: str = "next_start",
) -> DataFrame:
    """For each probe row, the greatest point ``< at`` and the least point ``> at`` of its key.

    ``points`` holds ``key`` and ``at``.  Instead of pairing every probe with
    every point of its key, both are stacked and scanned once (see
    :mod:`timeweave.operators.scans`).  Equal values count as neither neighbour:
    a point stands after the probes at its time for those that look back, and
    before them for those that look ahead.
    """
    from timeweave.operators.scans import nearest, scan

    none = F.lit(None).cast(probes.schema[probe_id].dataType)
    p = points.select(*key, F.col(at).alias("_t"), none.alias("_id"), F.explode(F.array(F.lit(0), F.lit(2))).alias("_side"))
    q = probes.select(*key, F.col(at).alias("_t"), F.col(probe_id).alias("_id"), F.lit(1).alias("_side"))
    on_side = lambda side: nearest(F.when(F.col("_side") == side, F.col("_t")))
    scanned = scan(p.unionByName(q), key, ["_t", "_side"], before={prev_name: on_side(2)}, after={next_name: on_side(0)})
    return scanned.filter("_side = 1").select(F.col("_id").alias(probe_id), prev_name, next_name)
