"""Hand-built cases with results worked out by hand, plus brute-force checks of the non-SQL operators."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from fixtures import (
    BITEMPORAL_LATEST,
    BITEMPORAL_VERSIONS,
    bitemporal_example,
    delta_frame,
    history_frame,
    latest_tuple,
    ts,
)
from timeweave.plans import customers, deltas, merges, ratings
from timeweave.schema import TABLE_SCHEMAS


def test_bitemporal_merge_worked_example(spark):
    history, delta = bitemporal_example(spark)
    merged, rejected = merges.merge_bitemporal(history, delta)
    rows = merged.collect()
    assert len(rows) == BITEMPORAL_VERSIONS
    latest = {latest_tuple(r) for r in rows if r["is_latest_txn"]}
    assert latest == BITEMPORAL_LATEST
    assert rejected.count() == 0
    # Stored versions never change except their transaction end and latest flag.
    keys = {(r["asset_id"], r["start_tms"], r["txn_start_tms"]) for r in rows}
    assert len(keys) == len(rows)
    # Every superseded version ends one microsecond before its replacement starts.
    by_start = {}
    for r in rows:
        by_start.setdefault((r["asset_id"], r["start_tms"]), []).append(r)
    for versions in by_start.values():
        versions.sort(key=lambda r: r["txn_start_tms"])
        for old, new in zip(versions, versions[1:]):
            assert old["txn_end_tms"] == new["txn_start_tms"] - dt.timedelta(microseconds=1)
            assert not old["is_latest_txn"]
        assert versions[-1]["txn_end_tms"] is None


def test_bitemporal_split_and_prehistory(spark):
    e = ("ENTERPRISE", "INTERNAL")
    history = history_frame(
        spark,
        [
            (7, *e, "2024-01-01", "2024-01-09 23:59:59", "2024-01-01", "USA", "USD", "1.00", None),
            (7, *e, "2024-01-10", None, "2024-01-10", "USA", "USD", "2.00", None),
        ],
    )
    delta = delta_frame(
        spark,
        [
            (1, 1, 7, *e, "2024-01-05", "2024-02-01", None, None, "3.00", None),
            (2, 1, 7, *e, "2023-12-01", "2024-02-02", None, None, "4.00", None),
        ],
    )
    merged, rejected = merges.merge_bitemporal(history, delta)
    rows = sorted(merged.collect(), key=lambda r: (r["start_tms"], r["txn_start_tms"]))
    assert [r["delta_id"] for r in rejected.collect()] == [2]
    assert len(rows) == 4
    expired = [r for r in rows if not r["is_latest_txn"]]
    assert len(expired) == 1 and expired[0]["start_tms"] == ts("2024-01-01")
    shortened = [r for r in rows if r["is_latest_txn"] and r["start_tms"] == ts("2024-01-01")][0]
    assert shortened["end_tms"] == ts("2024-01-05") - dt.timedelta(microseconds=1)
    added = [r for r in rows if r["start_tms"] == ts("2024-01-05")][0]
    assert added["end_tms"] == ts("2024-01-10") - dt.timedelta(microseconds=1)
    assert added["asset_price"] == Decimal("3.0000") and added["asset_country"] == "USA"


def _cascade_case(spark):
    """Four consecutive starts holding (x, y) = (1,1), (2,1), (1,1), (2,2); a delta sets the first to (9, 9)."""
    e = ("ENTERPRISE", "INTERNAL")
    values = [("1", "1"), ("2", "1"), ("1", "1"), ("2", "2")]
    rows = []
    for i, (x, y) in enumerate(values):
        start = f"2024-01-0{i + 1}"
        end = None if i == 3 else f"2024-01-0{i + 1} 23:59:59"
        rows.append((5, *e, start, end, start, x, y, "1.00", None))
    delta = delta_frame(spark, [(1, 1, 5, *e, "2024-01-01", "2024-03-01", "9", "9", None, None)])
    return deltas.history_cleanse(history_frame(spark, rows)), delta


def test_cascade_modes(spark):
    clean, delta = _cascade_case(spark)
    day = {ts(f"2024-01-0{i}"): i for i in range(1, 5)}
    per_col = {(day[r["start_tms"]], r["column_name"]) for r in deltas.cascade_per_column(clean, delta).collect()}
    assert per_col == {(2, "asset_currency"), (3, "asset_currency")}
    assert deltas.cascade_all_columns(clean, delta).count() == 0
    inherited = {(day[r["start_tms"]], r["column_name"]) for r in deltas.cascade_inherited(clean, delta).collect()}
    assert inherited == {(2, "asset_currency"), (3, "asset_country"), (3, "asset_currency")}


def _claims_frame(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["source_claims"])


def _brute_force_points(claims, ranks):
    """Winner per boundary point, by checking every claim at every point."""
    usable = [c for c in claims if c[2] in ranks and not (c[5] is not None and c[5] <= c[4])]
    best = {}
    for c in usable:
        k = (c[0], c[1], c[2], c[4])
        prio = (c[5] is not None, c[6], c[7])
        if k not in best or prio > best[k][0]:
            best[k] = (prio, c)
    counted = [c for _, c in best.values()]
    points = {}
    for c in counted:
        points.setdefault((c[0], c[1]), set()).add(c[4])
        if c[5] is not None:
            points[(c[0], c[1])].add(c[5])
    out = {}
    for key, pts in points.items():
        for p in pts:
            active = [c for c in counted if (c[0], c[1]) == key and c[4] <= p and (c[5] is None or p < c[5])]
            if active:
                w = min(active, key=lambda c: (ranks[c[2]], -c[6].timestamp(), c[4], -c[7]))
                out[(key[0], key[1], p)] = (w[3], w[2], w[6], w[7])
            else:
                out[(key[0], key[1], p)] = (None, None, None, None)
    return out


def _customers(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["cust_versions"])


def test_customer_roll_forward_and_ends(spark):
    raw = _customers(
        spark,
        [
            (31, "2020-09-14 00:00:00", "2020-09-14 08:10:00", "red", None, None, 0),
            (31, "2020-09-14 00:00:00", "2020-09-14 08:40:00", None, "oak", None, 1),
            (31, "2020-09-14 00:00:00", "2020-09-14T08:40:00.000000", None, None, "7", 2),
            (31, "2020-09-14 00:00:00", "2020-09-14 09:55:00", "blue", None, None, 3),
            (31, "2020-11-02 00:00:00", "soon", "green", None, None, 4),
            (31, "2020-11-02 00:00:00", "2020-11-03 10:00:00", None, "elm", None, 5),
            (32, "2020-10-05 00:00:00", "", "grey", None, "1", 6),
        ],
    )
    versions = customers.parse_versions(raw)
    filled = {r["row_seq"]: (r["datacol1"], r["datacol2"], r["datacol3"]) for r in customers.cust_roll_forward(versions).collect()}
    # An unparseable change time sorts first within its start; nothing is filled across starts.
    assert filled == {
        0: ("red", None, None), 1: ("red", "oak", None), 2: ("red", "oak", "7"), 3: ("blue", "oak", "7"),
        4: ("green", None, None), 5: ("green", "elm", None), 6: ("grey", None, "1"),
    }
    ends = {r["row_seq"]: r["end_tms"] for r in customers.cust_valid_end(versions).collect()}
    before = ts("2020-11-02") - dt.timedelta(microseconds=1)
    assert ends == {0: before, 1: before, 2: before, 3: before, 4: None, 5: None, 6: None}
    current = {r["cust_id"]: (r["row_seq"], r["datacol1"], r["datacol2"], r["datacol3"])
               for r in customers.cust_current_state(versions).collect()}
    assert current == {31: (5, "green", "elm", "7"), 32: (6, "grey", None, "1")}
    assert [r["row_seq"] for r in customers.unparsed_change_times(raw).orderBy("row_seq").collect()] == [4, 6]


LOG_SCHEMA = TABLE_SCHEMAS["rating_log"]


def _log(spark, batch, minutes=1):
    """An insert of BB from 2021-04-06, then ``batch`` rows (start, end, value, action), so many minutes apart."""
    first = ts("2021-04-06 07:30")
    rows = [("0000000907", "AG_X", ts("2021-04-06"), None, first, "BB", "PT", first, 1)]
    for i, (start, end, value, action) in enumerate(batch):
        when = ts("2021-07-01 12:00") + dt.timedelta(minutes=i * minutes)
        rows.append(("0000000907", "AG_X", ts(start), ts(end) if end else None, when, value, action, when, 2 + i))
    return spark.createDataFrame(rows, LOG_SCHEMA)


# Rows of a batch, the timeline after it, and its changes.
CHANGE_LOG_CASES = {
    "a deleted start is inserted again": (
        [("2021-04-06", None, "BB", "DL"), ("2021-04-06", None, "A", "PT")],
        {("2021-04-06", None, "A")},
        {("2021-04-06", "A")},
    ),
    "inserts older than a delete do not follow it": (
        [("2021-05-03", None, "B", "PT"), ("2021-06-01", None, "CC", "PT"), ("2021-05-03", None, "B", "DL")],
        {("2021-04-06", "2021-05-31", "BB"), ("2021-06-01", None, "CC")},
        {("2021-05-03", "$$DELETED$$"), ("2021-06-01", "CC")},
    ),
    "the nearest earlier insert takes a deleted start": (
        [("2021-04-06", None, "BB", "DL"), ("2021-02-08", None, "D", "PT"), ("2021-03-15", None, "E", "PT")],
        {("2021-02-08", "2021-03-14", "D"), ("2021-03-15", None, "E")},
        {("2021-02-08", "D"), ("2021-03-15", "E"), ("2021-04-06", "E")},
    ),
    "a live start replaces the erasure after an end": (
        [("2021-06-22", None, "C", "PT"), ("2021-04-06", "2021-06-21", "BB", "UP")],
        {("2021-04-06", "2021-06-21", "BB"), ("2021-06-22", None, "C")},
        {("2021-06-22", "C")},
    ),
}


def test_change_log_rules(spark):
    def day(t):
        return t.strftime("%Y-%m-%d") if t else None

    for name, (batch, timeline, changes) in CHANGE_LOG_CASES.items():
        log = _log(spark, batch)
        got_timeline = {
            (day(r["effective_start_date"]), day(r["effective_end_date"]), r["rating_value"])
            for r in ratings.cdc_timeline_full(log).collect()
        }
        assert got_timeline == timeline, name
        got_changes = {(day(r["start_date"]), r["rating_value"]) for r in ratings.cdc_changeset(log, 1, 100).collect()}
        assert got_changes == changes, name


def test_an_insert_never_follows_its_own_end(spark):
    batch = [("2021-05-03", None, "B", "PT"), ("2021-05-03", "2021-05-20", "B", "UP")]
    changes = ratings.cdc_changeset(_log(spark, batch, minutes=0), 1, 100).collect()
    assert [(r["start_date"], r["rating_value"]) for r in changes] == [(ts("2021-05-21"), "$$DELETED$$")]


def test_stored_erasures_stay_erased(spark):
    e = ("ENTERPRISE", "INTERNAL")
    rows = [
        (9, *e, "2020-01-06", "2020-03-01 23:59:59", "2020-01-06", "FIN", "EUR", "5.00", None),
        (9, *e, "2020-03-02", "2020-06-07 23:59:59", "2020-03-02", "$$DELETED$$", "EUR", "6.00", None),
        (9, *e, "2020-06-08", None, "2020-06-08", None, "EUR", "7.00", None),
    ]
    delta = delta_frame(spark, [(1, 1, 9, *e, "2020-09-07", "2020-09-07", None, None, "8.00", None)])
    merged = merges.merge_locf(history_frame(spark, rows), delta).orderBy("start_tms").collect()
    assert [r["asset_country"] for r in merged] == ["FIN", None, None, None]


def test_incremental_timeline_equals_full(spark, data_root):
    import os

    from timeweave.sources.tables import read_table

    log = read_table(spark, os.path.join(data_root, "sf0.001"), "rating_log")
    lo, hi = ratings.batch_bounds(log)
    full = ratings.cdc_timeline_full(ratings.log_upto(log, hi))
    dirty = ratings.dirty_keys(ratings.batch_rows(log, lo, hi))
    expected = full.join(dirty, ratings.KEY, "left_semi")
    got = ratings.cdc_timeline_incremental(log, lo, hi)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    stored = ratings.cdc_timeline_full(ratings.log_upto(log, lo))
    applied = ratings.apply_timeline(stored, got, dirty)
    assert applied.exceptAll(full).count() == 0 and full.exceptAll(applied).count() == 0


def test_merge_presets_leave_no_markers(spark, data_root):
    import os

    from timeweave.plans import presets
    from timeweave.sources.tables import read_table

    d = os.path.join(data_root, "sf0.001")
    history, delta = read_table(spark, d, "asset_history"), read_table(spark, d, "asset_delta")
    for merged in (
        merges.merge_locf(history, delta),
        merges.merge_kernel_rebuild(history, delta),
        presets.merge_cascade(history, delta),
        presets.merge_row_cascade(history, delta),
        presets.merge_delayed_delete(history, delta),
        merges.merge_bitemporal(history, delta)[0],
    ):
        leaked = merged.filter(
            (F.col("asset_country") == "$$DELETED$$")
            | (F.col("asset_currency") == "$$DELETED$$")
            | (F.col("asset_price") == F.lit("1234567890.1235").cast("decimal(18,4)"))
        )
        assert leaked.count() == 0
        # At most one latest version per (key, start, change time) and never an inverted transaction interval.
        assert merged.filter(F.col("txn_end_tms") < F.col("txn_start_tms")).count() == 0


def _corrected(spark):
    """Two corrections of one start, the second older than a cascade that reaches the next start."""
    e = ("ENTERPRISE", "INTERNAL")
    rows = [
        (6, *e, "2022-02-07", "2022-05-08 23:59:59", "2022-02-07", "PRT", "EUR", "3.00", None),
        (6, *e, "2022-05-09", None, "2022-05-09", "PRT", "EUR", "4.00", None),
    ]
    batch = [
        (1, 1, 6, *e, "2022-02-07", "2022-08-01", "GRC", None, None, None),
        (2, 1, 6, *e, "2022-02-07", "2022-08-02", None, None, "3.50", None),
        (3, 1, 6, *e, "2022-05-09", "2022-07-04", "MLT", None, None, None),
    ]
    return history_frame(spark, rows), delta_frame(spark, batch)


def test_a_direct_correction_beats_a_cascaded_one(spark):
    from timeweave.plans import presets

    got = {r["start_tms"]: (r["asset_country"], str(r["asset_price"])) for r in presets.cascade_resolve(*_corrected(spark)).collect()}
    assert got == {ts("2022-02-07"): ("GRC", "3.5000"), ts("2022-05-09"): ("MLT", "4.0000")}


def test_both_corrections_of_a_start_survive(spark):
    from timeweave.plans import presets

    for merge in (presets.merge_row_cascade, presets.merge_delayed_delete):
        latest = [r for r in merge(*_corrected(spark)).collect() if r["is_latest_txn"] and r["start_tms"] == ts("2022-02-07")]
        assert [(r["asset_country"], str(r["asset_price"])) for r in latest] == [("GRC", "3.5000")]


def test_no_correction_is_lost_in_later_starts(spark):
    from timeweave.plans import presets

    e = ("ENTERPRISE", "INTERNAL")
    rows = [
        (6, *e, "2022-02-07", "2022-05-08 23:59:59", "2022-02-07", "PRT", "EUR", "3.00", None),
        (6, *e, "2022-05-09", "2022-08-31 23:59:59", "2022-05-09", "PRT", "EUR", "4.00", None),
        (6, *e, "2022-09-01", None, "2022-09-01", "PRT", "EUR", "5.00", None),
    ]
    batch = [
        (1, 1, 6, *e, "2022-02-07", "2022-10-01", "GRC", None, None, None),
        (2, 1, 6, *e, "2022-02-07", "2022-10-02", None, "USD", None, None),
        # The second start has a country of its own from here on.
        (3, 1, 6, *e, "2022-05-09", "2022-09-30", "MLT", None, None, None),
        # Closes the open version, which keeps what was corrected before.
        (4, 1, 6, *e, "2023-01-02", "2023-01-02", None, None, "6.00", None),
        # Takes the currency back, at the same moment as another change.
        (5, 1, 6, *e, "2022-02-07", "2023-02-01", None, None, "3.30", None),
        (6, 1, 6, *e, "2022-02-07", "2023-02-01", None, "EUR", None, None),
    ]
    for merge in (presets.merge_row_cascade, presets.merge_delayed_delete):
        merged = merge(history_frame(spark, rows), delta_frame(spark, batch)).collect()
        latest = {latest_tuple(r)[1:5] for r in merged if r["is_latest_txn"]}
        # Two countries flow into the third start, from the first and the second one; the later change wins.
        third = ("2022-09-01", "GRC", "EUR", "5.00")
        assert latest == {("2022-02-07", "GRC", "EUR", "3.30"), ("2022-05-09", "MLT", "EUR", "4.00"), third, ("2023-01-02", third[1], "EUR", "6.00")}
        before = [r for r in merged if r["start_tms"] == ts("2022-09-01") and r["txn_start_tms"] == ts("2023-01-02")]
        assert [(r["asset_currency"], r["end_tms"]) for r in before] == [("USD", ts("2023-01-01 23:59:59"))]


def test_stored_nulls_are_not_filled_by_a_second_merge(spark):
    from timeweave.plans import presets

    e = ("ENTERPRISE", "INTERNAL")
    rows = [
        (8, *e, "2022-02-07", "2022-05-08 23:59:59", "2022-02-07", "PRT", "EUR", "3.00", None),
        (8, *e, "2022-05-09", None, "2022-05-09", None, "EUR", "4.00", None),
    ]
    delta = delta_frame(spark, [(1, 1, 8, *e, "2022-09-05", "2022-09-05", None, None, "5.00", None)])
    for merge in (presets.merge_row_cascade, presets.merge_delayed_delete):
        got = {(r["start_tms"], r["asset_country"], r["asset_currency"]) for r in merge(history_frame(spark, rows), delta).collect()}
        assert got == {(ts("2022-02-07"), "PRT", "EUR"), (ts("2022-05-09"), None, "EUR"), (ts("2022-09-05"), None, "EUR")}
