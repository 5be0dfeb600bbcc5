"""Column expressions shared by the jobs: ticks, day truncation, erase markers, text parsing.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Erase markers: a delta cell holding one of these asks for the stored value
# to be erased (set to NULL).  One marker per column type.
ERASE_STRING = "$$DELETED$$"
ERASE_NUMBER = "1234567890.1235"
ERASE_TIMESTAMP = "1700-01-01 00:00:00"
# History exports written as tab-separated text mark an erased date this way.
ERASE_EXPORT_TIMESTAMP = "1000-01-01 00:00:00"

# Interval literals for the closing tick of a closed interval.
TICKS = {
    "microsecond": "INTERVAL 1 MICROSECOND",
    "second": "INTERVAL 1 SECOND",
    "day": "INTERVAL 1 DAY",
}


def tick(unit: str) -> Column:
    """The interval of one tick: ``microsecond``, ``second`` or ``day``."""
    return F.expr(TICKS[unit])


def minus_tick(col: Column | str, unit: str) -> Column:
    """``col`` one tick earlier; keeps ``timestamp_ntz``."""
    c = F.col(col) if isinstance(col, str) else col
    return c - tick(unit)


def plus_tick(col: Column | str, unit: str) -> Column:
    """``col`` one tick later; keeps ``timestamp_ntz``."""
    c = F.col(col) if isinstance(col, str) else col
    return c + tick(unit)


def truncate_day(col: Column | str) -> Column:
    """Midnight of the day of ``col``, as ``timestamp_ntz``.

    ``date_trunc`` would return a zoned timestamp; going through ``date``
    keeps wall time without a zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("date").cast("timestamp_ntz")


def effective_change_time(primary: str, fallback: str) -> Column:
    """Source commit time if known, else the application's change time."""
    return F.coalesce(F.col(primary), F.col(fallback))


def erase_marker(data_type: T.DataType, timestamps: str | None = ERASE_TIMESTAMP) -> Column | None:
    """The erase marker of a column type, as a literal of that type.

    ``timestamps`` chooses the timestamp marker, or ``None`` when timestamp
    cells carry no marker (stored history only leaks string and price markers).
    """
    if isinstance(data_type, T.StringType):
        return F.lit(ERASE_STRING)
    if isinstance(data_type, (T.DecimalType, T.DoubleType, T.FloatType)):
        return F.lit(ERASE_NUMBER).cast(data_type)
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)) and timestamps:
        return F.lit(timestamps).cast(data_type)
    if isinstance(data_type, T.DateType) and timestamps:
        return F.lit(timestamps).cast("timestamp_ntz").cast("date")
    return None


def is_erased(df: DataFrame, name: str, timestamps: str | None = ERASE_TIMESTAMP) -> Column:
    """True where the cell holds its type's erase marker (never NULL)."""
    marker = erase_marker(df.schema[name].dataType, timestamps)
    if marker is None:
        return F.lit(False)
    return F.coalesce(F.col(name) == marker, F.lit(False))


def clear_markers(
    df: DataFrame, columns: Iterable[str], timestamps: str | None = ERASE_TIMESTAMP
) -> DataFrame:
    """Turns erase markers into NULL in ``columns``, chosen by column type."""
    exprs = {}
    for name in columns:
        marker = erase_marker(df.schema[name].dataType, timestamps)
        if marker is not None:
            exprs[name] = F.nullif(F.col(name), marker)
    return df.withColumns(exprs) if exprs else df


def marker_as_null(df: DataFrame, name: str, timestamps: str | None = ERASE_TIMESTAMP) -> Column:
    """The cell with its erase marker read as NULL."""
    marker = erase_marker(df.schema[name].dataType, timestamps)
    return F.col(name) if marker is None else F.nullif(F.col(name), marker)


_SPACE_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_ISO_TS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_timestamp(col: Column | str, iso: bool = True) -> Column:
    """Parses ``yyyy-MM-dd HH:mm:ss`` (and, with ``iso``, ``yyyy-MM-ddTHH:mm:ss[.ffffff]``).

    Anything else, including empty text and impossible dates, gives NULL.
    The shape is checked by pattern first, because a plain cast would also
    accept a bare date or a zone suffix.
    """
    c = F.col(col) if isinstance(col, str) else col
    shape = c.rlike(_SPACE_TS)
    if iso:
        shape = shape | c.rlike(_ISO_TS)
    return F.when(shape, c.try_cast("timestamp_ntz"))


def null_safe_differs(a: Column, b: Column) -> Column:
    """``a IS DISTINCT FROM b``."""
    return ~a.eqNullSafe(b)
