"""Loading history exports written as tab-separated text.

The exports arrive as text lines (file name, line number, line).  Line 1 of
each file is the header; cells are mapped to columns by the header's names,
so files with a different column order load the same way.  Cells ``NaT``,
``NaN`` and the empty cell are NULL, and the date ``1000-01-01 00:00:00``
marks an erased date (NULL).  Parsing is strict: a line with the wrong number
of cells, or a cell that does not parse as its column's type, goes to the
quarantine with its file and line number instead of the typed table.

Everything is built-in expressions on the distributed lines; the only join is
of each line with its own file's header (one row per file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeweave.functions.scalars import ERASE_EXPORT_TIMESTAMP, parse_timestamp
from timeweave.schema import HISTORY_FIELDS

NULL_TOKENS = ("NaT", "NaN", "")
TRUE_TEXT, FALSE_TEXT = "True", "False"


def _typed(raw: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """(value, parse failure) of one cell."""
    nullish = raw.isNull() | raw.isin(*NULL_TOKENS)
    if isinstance(data_type, T.StringType):
        return F.when(~nullish, raw), F.lit(False)
    if isinstance(data_type, T.TimestampNTZType):
        erased = raw == F.lit(ERASE_EXPORT_TIMESTAMP)
        parsed = parse_timestamp(raw, iso=False)
        return F.when(~nullish & ~erased, parsed), ~nullish & ~erased & parsed.isNull()
    if isinstance(data_type, T.BooleanType):
        value = F.when(raw == TRUE_TEXT, F.lit(True)).when(raw == FALSE_TEXT, F.lit(False))
        return F.when(~nullish, value), ~nullish & value.isNull()
    parsed = raw.try_cast(data_type)
    return F.when(~nullish, parsed), ~nullish & parsed.isNull()


def parse_history_lines(lines: DataFrame, fields=HISTORY_FIELDS) -> DataFrame:
    """Every data line with its typed cells and a ``reason`` (NULL when the line is good).

    Repeated (file, line) rows count once; header lines and lines that are
    empty after removing one trailing carriage return are skipped.
    """
    once = lines.dropDuplicates(["file_name", "line_no"])
    text = F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(F.col("line"))
    once = once.withColumn("_text", text)
    headers = once.filter(F.col("line_no") == 1).select(
        "file_name", F.transform(F.split(F.col("_text"), "\t", -1), lambda h: F.upper(F.trim(h))).alias("_header")
    )
    data = once.filter((F.col("line_no") > 1) & (F.col("_text") != ""))
    cells = F.split(F.col("_text"), "\t", -1)
    rows = data.join(headers, "file_name", "left").withColumn("_cells", cells)
    n = len(fields)
    shape_ok = (
        F.col("_header").isNotNull()
        & (F.size(F.array_distinct("_header")) == n)
        & (F.size("_header") == n)
        & (F.size("_cells") == n)
    )
    # Each stage is its own projection so the cell lookup and the raw text are
    # computed once per line, not once per use inside the typed expressions.
    staged = rows.withColumn("_shape_ok", shape_ok)
    staged = staged.withColumn(
        "_by_name", F.when(F.col("_shape_ok"), F.map_from_arrays(F.col("_header"), F.col("_cells")))
    )
    raw_cells = staged.select(
        "file_name", "line_no", "line", "_shape_ok",
        *[F.element_at("_by_name", F.lit(name.upper())).alias(f"_raw_{name}") for name, _ in fields],
    )
    typed = {name: _typed(F.col(f"_raw_{name}"), data_type) for name, data_type in fields}
    checked = raw_cells.select(
        "file_name", "line_no", "line", "_shape_ok",
        *[typed[name][0].alias(name) for name, _ in fields],
        F.array_compact(F.array(*[F.when(typed[name][1], F.lit(name)) for name, _ in fields])).alias("_bad"),
    )
    reason = F.when(~F.col("_shape_ok"), F.lit("cell_count")).when(
        F.size("_bad") > 0, F.concat(F.lit("unparsed:"), F.array_join("_bad", ","))
    )
    return checked.select(
        *[F.col(name) for name, _ in fields], "file_name", "line_no", "line", reason.alias("reason")
    )


def tsv_history_load(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed history rows with file_name and line_no, quarantined lines with their reason)."""
    parsed = parse_history_lines(lines)
    good = parsed.filter(F.col("reason").isNull()).drop("line", "reason")
    bad = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return good, bad


def run_tsv_history_load(spark, tables_dir):
    """Loads the exports and returns the typed rows, stored beside the quarantine.

    Every line is parsed once: the parsed lines are written in one pass,
    partitioned by ``status`` (``typed`` or ``quarantine``), and the typed
    table is read back from its partition.
    """
    from timeweave.sources.sinks import fresh_location
    from timeweave.sources.tables import read_table

    parsed = parse_history_lines(read_table(spark, tables_dir, "history_lines"))
    status = F.when(F.col("reason").isNull(), F.lit("typed")).otherwise(F.lit("quarantine"))
    root = fresh_location(spark, "history_export")
    parsed.withColumn("status", status).write.partitionBy("status").parquet(root)
    stored = spark.read.schema(parsed.schema).parquet(f"{root}/status=typed")
    return stored.select(*[name for name, _ in HISTORY_FIELDS], "file_name", "line_no")
