"""Cascades: how far a correction at one start flows into the following starts of its key.

Three rules are supported.  Given the live versions of a key in start order
and a correction at position ``p`` that changes the columns ``C``:

* per column: column ``c`` flows into following starts while they still hold
  ``c``'s old value (null-safe) -- the rest of the run of equal values;
* all columns: the changed columns flow together into following starts until
  one start holds, in any changed column, a non-NULL value that differs from
  a non-NULL old value;
* inherited: each following start takes the changed columns it shares
  (null-safe) with the old row; the walk stops at a start sharing none.

The first two are computed without pairing corrections with later rows:
window scans give, for every position, where the current run of equal values
ends, so a correction's reach is a range of positions.  The range is expanded
with ``sequence`` and joined back on (key, position); the work is the size of
the result.  The inherited rule depends on a combination of columns that no
window captures, so all corrections walk ahead together, a stretch of positions
at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeweave.operators.scans import nearest, number, scan
from timeweave.sources.sinks import materialize

POS, COUNT = "_pos", "_count"


def positioned(live: DataFrame, key: Sequence[str], start: str) -> DataFrame:
    """Live versions numbered 1..n per key in start order, with n; written once, as the rules read them several times."""
    numbered = number(live, key, start, POS, COUNT)
    return materialize(numbered.withColumns({POS: (F.col(POS) + 1).cast("int"), COUNT: F.col(COUNT).cast("int")}), "positions")


def _before_next(rows: DataFrame, key: Sequence[str], columns: Sequence[str], changed: str, name: str) -> DataFrame:
    """Adds ``<name><c>``: the last position before the next row with ``<changed><c>``, or the key's last one."""
    found = scan(rows, key, [POS], after={f"{name}{c}": nearest(F.when(F.col(f"{changed}{c}"), F.col(POS))) for c in columns})
    return found.withColumns({f"{name}{c}": F.coalesce(F.col(f"{name}{c}") - 1, F.col(COUNT)) for c in columns})


def run_ends(pos_live: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Adds ``_run_end_<c>``: last position of the run of equal (null-safe) values of ``c`` holding the row."""
    starts = scan(pos_live, key, [POS], before={f"_p_{c}": nearest(F.struct(c)) for c in columns})
    starts = starts.withColumns({f"_chg_{c}": ~F.struct(c).eqNullSafe(F.col(f"_p_{c}")) for c in columns})
    return _before_next(starts, key, columns, "_chg_", "_run_end_")


def break_limits(pos_live: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Adds ``_limit_<c>``: last position before a non-NULL value of ``c`` that differs from this row's.

    A NULL on either side never breaks, so a row whose value is NULL reaches
    the key's last position.
    """
    prior = scan(pos_live, key, [POS], before={f"_lnn_{c}": nearest(F.col(c)) for c in columns})
    changed = lambda c: F.col(c).isNotNull() & (F.col(f"_lnn_{c}").isNull() | (F.col(c) != F.col(f"_lnn_{c}")))
    flagged = prior.withColumns({f"_nnchg_{c}": changed(c) for c in columns})
    limits = _before_next(flagged, key, columns, "_nnchg_", "_limit_")
    return limits.withColumns({f"_limit_{c}": F.when(F.col(c).isNull(), F.col(COUNT)).otherwise(F.col(f"_limit_{c}")) for c in columns})


def _expand(reach: DataFrame, key, pos_live: DataFrame, start: str, extra: Sequence[str]) -> DataFrame:
    """Rows (…, position) for positions ``_lo``..``_hi``, joined back to the start at that position."""
    spread = reach.withColumn(POS, F.explode(F.sequence(F.col("_lo"), F.col("_hi")))).drop("_lo", "_hi")
    starts = pos_live.select(*[F.col(k).alias(k) for k in key], F.col(POS).alias(POS), F.col(start).alias("_reached"))
    return spread.join(starts, list(key) + [POS], "inner").select(*extra, F.col("_reached").alias(start))


def _fresh(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of ``df`` under new column identities, so a frame can be joined with its own descendants."""
    return df.select(*[F.col(c).alias(c) for c in columns])


def cascade_per_column(
    pos_live: DataFrame, corr: DataFrame, key: Sequence[str], start: str, columns: Sequence[str]
) -> DataFrame:
    """(delta_id, column_name, start) for every later start each changed column flows into.

    ``corr`` holds ``delta_id``, the key, ``start`` and ``changed_<c>`` flags.
    """
    runs = run_ends(pos_live, key, columns).select(*key, start, POS, *[f"_run_end_{c}" for c in columns])
    c = corr.join(runs, list(key) + [start], "inner")
    per_col = F.array_compact(
        F.array(
            *[
                F.when(
                    F.col(f"changed_{name}") & (F.col(f"_run_end_{name}") > F.col(POS)),
                    F.struct(F.lit(name).alias("column_name"), F.col(f"_run_end_{name}").alias("hi")),
                )
                for name in columns
            ]
        )
    )
    reach = c.select("delta_id", *key, (F.col(POS) + 1).alias("_lo"), F.explode(per_col).alias("_r")).select(
        "delta_id", *key, "_lo", F.col("_r.column_name").alias("column_name"), F.col("_r.hi").alias("_hi")
    )
    return _expand(reach, key, pos_live, start, ["delta_id", "column_name"])


def cascade_all_columns(
    pos_live: DataFrame, corr: DataFrame, key: Sequence[str], start: str, columns: Sequence[str]
) -> DataFrame:
    """(delta_id, start) for every later start a correction's changed columns flow into together."""
    limits = break_limits(pos_live, key, columns).select(*key, start, POS, *[f"_limit_{c}" for c in columns])
    c = corr.join(limits, list(key) + [start], "inner")
    hi = F.least(*[F.when(F.col(f"changed_{name}"), F.col(f"_limit_{name}")) for name in columns])
    reach = c.select("delta_id", *key, (F.col(POS) + 1).alias("_lo"), hi.alias("_hi")).filter(
        F.col("_hi").isNotNull() & (F.col("_hi") >= F.col("_lo"))
    )
    return _expand(reach, key, pos_live, start, ["delta_id"])


#: Starts looked at in the first step of a walk; each further step looks at four times as many.
FIRST_STRETCH = 4


def cascade_inherited(
    pos_live: DataFrame, corr: DataFrame, key: Sequence[str], start: str, columns: Sequence[str]
) -> DataFrame:
    """(delta_id, start, column_name) for each changed column a later start inherits.

    All walks go on side by side in growing stretches of positions.  A step
    joins the next stretch of each unfinished walk with the values on (key,
    position), and a walk ends in the stretch that has a start sharing nothing.
    A walk over n starts takes about log4(n) steps and looks at fewer than 4n + 4
    starts; rows of one key, and of one long walk, are spread over many tasks.
    """
    walk = ["delta_id", *key]
    changed = {c: F.col(f"changed_{c}") for c in columns}
    origin = pos_live.select(
        *key, start, COUNT, (F.col(POS) + 1).alias("_next"), *[F.col(c).alias(f"_old_{c}") for c in columns]
    )
    walking = corr.select(*walk, start, *changed.values()).join(origin, [*key, start]).drop(start)
    walking = walking.filter(F.array_contains(F.array(*changed.values()), True))
    values = _fresh(pos_live, [*key, POS, start, *columns])
    shared = [F.when(changed[c] & F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in columns]

    stretches, length = [], FIRST_STRETCH
    while True:
        walking = materialize(walking.filter(F.col("_next") <= F.col(COUNT)), "unfinished_walks")
        if stretches and walking.isEmpty():
            break
        last = F.least(F.col("_next") + length - 1, F.col(COUNT))
        ahead = walking.withColumn(POS, F.explode(F.sequence(F.col("_next"), last))).join(values, [*key, POS])
        seen = materialize(ahead.select(*walk, POS, start, F.array_compact(F.array(*shared)).alias("_shared")), "walked_starts")
        ends = seen.filter(F.size("_shared") == 0).groupBy(*walk).agg(F.min(POS).alias("_end"))
        stretches.append(seen.join(ends, walk, "left").filter(F.col("_end").isNull() | (F.col(POS) < F.col("_end"))))
        walking = walking.join(ends, walk, "left_anti").withColumn("_next", F.col("_next") + length)
        length *= 4
    return reduce(DataFrame.unionByName, stretches).select("delta_id", start, F.explode("_shared").alias("column_name"))
