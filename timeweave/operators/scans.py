"""Ordered scans over each key's timeline that spread one large key over many tasks.

A window ``partitionBy(key).orderBy(time)`` sends all rows of a key to one task.
The scans here work like a parallel prefix scan instead, with the same plan for
every size:

1. rows are range-partitioned by key and order, and written once with the number
   of their partition, the *slice*.  Slices are even in size, so a key with a third
   of all rows has a third of the slices, whatever its timestamps are;
2. a window scans each slice of a key by itself;
3. only the last key of a slice can go on in the next one.  Each of its slices is
   reduced to one row, and these few rows -- two for each slice, at most -- say
   what a slice inherits from those before or after it.  They are broadcast.

The result equals the plain window scan over the whole key.

Most keys have few rows, and for these the plain window is far cheaper: it needs no
extra writes, and several steps share one shuffle.  :func:`by_size` runs a whole
job in this way for all keys but the large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeweave.sources.sinks import materialize

SLICE = "_slice"

#: A key with more rows than this is large.
FEW_ROWS = 128


def by_size(rows: DataFrame, key: Sequence[str], derive: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
    """``derive(rows, few)`` once for all keys with few rows and, if there are any, once for the large keys.

    ``few`` tells ``derive`` that no key has more than :data:`FEW_ROWS` rows, so that it may handle a key in one piece.
    """
    large = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > FEW_ROWS)
    large = materialize(large.select(*[F.col(c).alias(f"_large_{c}") for c in key]), "large_keys")
    # Dealt by key once; later steps for each key then need no further shuffle.
    if large.isEmpty():
        return derive(rows.repartition(*key), True)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_large_{c}")) for c in key])
    few = derive(rows.join(large, same, "left_anti").repartition(*key), True)
    return few.unionByName(derive(rows.join(large, same, "left_semi"), False))


def in_slices(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` written once, with the slice of each row; unchanged if it has slices already."""
    if SLICE in df.columns:
        return df
    return materialize(df.repartitionByRange(*key, *order).withColumn(SLICE, F.spark_partition_id()), "slices")


def _place(order: Sequence[str]) -> Column:
    """A struct that compares like ``ORDER BY order`` ascending with NULLs first."""
    return F.struct(*[F.struct(F.col(c).isNotNull().alias("p"), F.col(c).alias("v")).alias(f"_o{i}") for i, c in enumerate(order)])


class Reduction:
    """What a scan keeps of the rows that it has passed: one value for each row, slice and run of slices."""

    def __init__(self, value: Column, over, whole, merge):
        self.value, self.over, self.whole, self.merge = value, over, whole, merge


def nearest(value: Column) -> Reduction:
    """The value of the nearest row in which it is not NULL."""
    last = lambda c: F.last(c, ignorenulls=True)
    return Reduction(value, last, None, lambda near, far: F.coalesce(near, far))


def greatest(value: Column) -> Reduction:
    return Reduction(value, F.max, F.max, lambda near, far: F.greatest(near, far))


def total(value: Column) -> Reduction:
    return Reduction(value, F.sum, F.sum, lambda near, far: F.coalesce(near, F.lit(0)) + F.coalesce(far, F.lit(0)))


def scan(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    before: Mapping[str, Reduction] | None = None,
    after: Mapping[str, Reduction] | None = None,
    few: bool = False,
) -> DataFrame:
    """Adds columns that reduce all rows of the key ``before`` and ``after`` each row.

    ``order`` names columns sorted ascending, NULLs first; it must be total within a key where the result depends on it.
    The slices stay in the result as :data:`SLICE`, so that a further scan in the same order can use them.
    With ``few`` rows in every key, plain windows do the same without slices.
    """
    key, before, after = list(key), dict(before or {}), dict(after or {})
    rows = df if few else in_slices(df, key, order)
    part = key if few else [*key, SLICE]
    up = [F.col(c).asc_nulls_first() for c in order]
    down = [F.col(c).desc_nulls_last() for c in order]
    earlier = lambda part, by: Window.partitionBy(*part).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumns(
        {n: r.over(r.value).over(earlier(part, up)) for n, r in before.items()}
        | {n: r.over(r.value).over(earlier(part, down)) for n, r in after.items()}
    )

    if few:
        return scanned.withColumns({n: r.merge(F.col(n), F.lit(None)) for n, r in (before | after).items()})

    place, of = _place(order), F.struct(*key).alias("_scan_key")
    last_keys = rows.groupBy(SLICE).agg(F.max(F.struct(*key)).alias("_scan_key")).select("_scan_key").distinct()

    def whole(r: Reduction, pick) -> Column:
        return r.whole(r.value) if r.whole else pick(r.value, F.when(r.value.isNotNull(), place))

    # At most one key for each slice, and two rows for each slice.
    long = rows.withColumn("_scan_key", of).join(F.broadcast(last_keys), "_scan_key", "left_semi")
    slices = long.groupBy("_scan_key", F.col(SLICE).alias("_scan_slice")).agg(
        *[whole(r, F.max_by).alias(f"_b_{n}") for n, r in before.items()],
        *[whole(r, F.min_by).alias(f"_a_{n}") for n, r in after.items()],
    )
    carried = slices.select(
        "_scan_key",
        "_scan_slice",
        *[r.over(F.col(f"_b_{n}")).over(earlier(["_scan_key"], [F.col("_scan_slice")])).alias(f"_c_{n}") for n, r in before.items()],
        *[r.over(F.col(f"_a_{n}")).over(earlier(["_scan_key"], [F.col("_scan_slice").desc()])).alias(f"_c_{n}") for n, r in after.items()],
    )
    joined = scanned.join(F.broadcast(carried), (F.struct(*key) == F.col("_scan_key")) & (F.col(SLICE) == F.col("_scan_slice")), "left")
    merged = {n: r.merge(F.col(n), F.col(f"_c_{n}")) for n, r in (before | after).items()}
    return joined.withColumns(merged).select(*rows.columns, *merged)


def fill_forward(df: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str], few: bool = False) -> DataFrame:
    """Each of ``columns`` takes the last non-NULL value at or before the row."""
    found = scan(df, key, order, before={f"_last_{c}": nearest(F.col(c)) for c in columns}, few=few)
    return found.withColumns({c: F.coalesce(F.col(c), F.col(f"_last_{c}")) for c in columns}).select(*df.columns)


def next_greater(df: DataFrame, key: Sequence[str], value: str, name: str, values: DataFrame | None = None) -> DataFrame:
    """Adds ``name``: the least ``value`` of the row's key that is greater than the row's own.

    It is found among the distinct values of each key, which ``values`` may supply from a
    cheaper frame that holds the same ones.
    """
    key = list(key)
    distinct = (df if values is None else values).select(*key, value).distinct()
    nexts = scan(distinct, key, [value], after={name: nearest(F.col(value))}).drop(SLICE)
    return df.join(nexts, [*key, value], "left")


def number(df: DataFrame, key: Sequence[str], order: str, index: str, count: str | None = None) -> DataFrame:
    """Adds ``index``: 0, 1, 2, ... in ``order`` within ``key``, and ``count``, the rows of the key."""
    one = total(F.lit(1).cast("long"))
    found = scan(df, key, [order], before={index: one}, after={count: one} if count else None)
    return found.withColumn(count, F.col(index) + F.col(count) + 1) if count else found
