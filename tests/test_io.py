"""Sources, sinks and streams: strict text loading, versioned tables, restarts that change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from timeweave.schema import TABLE_SCHEMAS
from timeweave.sources import sinks, tsv

HEADER = "\t".join(
    [
        "ASSET_ID", "DATA_PROVIDER", "DATA_PROVIDER_TYPE", "START_TMS", "END_TMS", "LAST_CHG_TMS", "IS_CURRENT",
        "ASSET_COUNTRY", "ASSET_CURRENCY", "ASSET_PRICE", "ASSET_MATURITY_TMS", "TXN_START_TMS", "TXN_END_TMS",
        "IS_LATEST_TXN",
    ]
)


def _line(*cells):
    return "\t".join(cells)


GOOD = _line("7", "VNDR_X", "VENDOR", "2020-01-01 00:00:00", "NaT", "2020-01-02 03:04:05", "True", "USA", "USD",
             "12.5", "1000-01-01 00:00:00", "2020-01-02 03:04:05", "NaT", "True")


def test_tsv_strict_parsing_and_quarantine(spark):
    # Made-up export lines: one good line, one with a carriage return, and several broken ones.
    lines = [
        ("a.tsv", 1, HEADER),
        ("a.tsv", 2, GOOD),
        ("a.tsv", 3, GOOD.replace("VNDR_X", "VNDR_Y") + "\r"),
        ("a.tsv", 4, ""),
        ("a.tsv", 5, _line("8", "VNDR_X")),
        ("a.tsv", 6, GOOD.replace("2020-01-01 00:00:00", "2020-13-01 00:00:00")),
        ("a.tsv", 7, GOOD.replace("\tTrue\tUSA", "\tyes\tUSA")),
        ("a.tsv", 8, GOOD.replace("12.5", "12,5")),
        ("a.tsv", 9, GOOD.replace("12.5", "NaN").replace("USA", "")),
        ("b.tsv", 1, "\t".join(reversed(HEADER.split("\t")))),
        ("b.tsv", 2, "\t".join(reversed(GOOD.split("\t")))),
    ]
    frame = spark.createDataFrame(lines, TABLE_SCHEMAS["history_lines"])
    good, bad = tsv.tsv_history_load(frame)
    rows = {(r["file_name"], r["line_no"]): r for r in good.collect()}
    assert set(rows) == {("a.tsv", 2), ("a.tsv", 3), ("a.tsv", 9), ("b.tsv", 2)}
    first = rows[("a.tsv", 2)]
    assert first["asset_id"] == 7 and first["end_tms"] is None and first["asset_maturity_tms"] is None
    assert first["is_current"] is True and str(first["asset_price"]) == "12.5000"
    assert rows[("a.tsv", 3)]["is_latest_txn"] is True
    assert rows[("a.tsv", 9)]["asset_price"] is None and rows[("a.tsv", 9)]["asset_country"] is None
    assert rows[("b.tsv", 2)]["data_provider"] == "VNDR_X"
    reasons = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert reasons[5] == "cell_count"
    assert reasons[6] == "unparsed:start_tms"
    assert reasons[7] == "unparsed:is_current"
    assert reasons[8] == "unparsed:asset_price"


def test_versioned_table_commits_once(spark):
    table = sinks.fresh_location(spark, "test_versions")
    df = spark.range(3)
    sinks.write_version(df, table, 5)
    assert sinks.committed_versions(spark, table) == [5]
    try:
        sinks.write_version(df, table, 5)
        raise AssertionError("a committed version was written twice")
    except FileExistsError:
        pass
    sinks.write_version(spark.range(4), table, 9)
    assert sinks.read_version(spark, table, df.schema).count() == 4
    assert sinks.read_version(spark, table, df.schema, 5).count() == 3
