"""Record merges on tables with their own column names, change sets with follow-ups, rating rejects, stream restarts.

All rows are made up for these tests.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from timeweave.plans import ratings
from timeweave.plans.presets import rating_bitemporal_history
from timeweave.plans.record_merge import RecordColumns, merge_records

SHOP = RecordColumns(
    key=("shop", "shelf"),
    attributes=("label", "stock"),
    start="since",
    change="noted",
    arrival="slip",
    markers={"label": "none", "stock": -1},
)
CHANGES = "shop string, shelf int, since timestamp_ntz, noted timestamp_ntz, label string, stock int, slip long"
US = dt.timedelta(microseconds=1)


def day(n):
    return dt.datetime(2030, 3, n)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_merges_a_table_with_other_column_names(spark):
    first = spark.createDataFrame(
        [
            ("a", 1, day(2), day(10), "tea", 5, 1),
            ("a", 1, day(2), day(10), "tea", 5, 2),  # delivered twice
            ("a", 1, day(6), day(11), None, 7, 3),
            ("a", 1, day(1), day(12), "milk", None, 4),  # before the first start
            ("a", 1, None, day(12), "milk", None, 5),  # cannot be placed
        ],
        CHANGES,
    )
    history, rejected = merge_records(first, SHOP)
    assert history.columns == ["shop", "shelf", "since", "end_tms", "label", "stock", "txn_start_tms", "txn_end_tms"]
    assert rows(history) == {
        ("a", 1, day(2), None, "tea", 5, day(10), day(11) - US),
        ("a", 1, day(2), day(6) - US, "tea", 5, day(11), None),
        ("a", 1, day(6), None, "tea", 7, day(11), None),
    }
    assert [r.slip for r in rejected.collect()] == [4]

    # A correction erases the label by its own marker; it flows on, as the later start had inherited the value.
    second = spark.createDataFrame([("a", 1, day(2), day(20), "none", None, 6)], CHANGES)
    merged, rejected = merge_records(second, SHOP, history)
    assert rejected.isEmpty()
    assert rows(merged) == {
        ("a", 1, day(2), None, "tea", 5, day(10), day(11) - US),
        ("a", 1, day(2), day(6) - US, "tea", 5, day(11), day(20) - US),
        ("a", 1, day(6), None, "tea", 7, day(11), day(20) - US),
        ("a", 1, day(2), day(6) - US, None, 5, day(20), None),
        ("a", 1, day(6), None, None, 7, day(20), None),
    }


LOG = (
    "asset_id string, qlty_rat_srce_typ string, start_tms timestamp_ntz, end_tms timestamp_ntz, "
    "last_chg_tms timestamp_ntz, rating_value string, a_enttyp string, a_timstamp timestamp_ntz, log_seq long"
)


def random_log(spark, n, seed):
    """Inserts, updates and deletes of a few starts, half of them of one key."""
    pick = random.Random(seed)
    return spark.createDataFrame(
        [
            (
                pick.choice(["x", "x", "y", "z"]),
                "m",
                day(start := pick.randint(1, 20)),
                day(start + 5) if (action := pick.choice(["PT", "PT", "UP", "DL"])) == "UP" and seq % 2 else None,
                day(pick.randint(1, 28)),
                f"v{seq}",
                action,
                None,
                seq,
            )
            for seq in range(n)
        ],
        LOG,
    )


def test_nearest_follow_up_equals_search_over_all_pairs(spark):
    log = random_log(spark, 400, seed=5).withColumn("_eff", F.col("last_chg_tms"))
    deletes = ratings.latest_version(log).filter("a_enttyp = 'DL'")
    inserts = log.filter("a_enttyp = 'PT'").join(deletes, ratings.KEY + ["start_tms"], "left_anti")
    given = inserts.collect()
    expected, elsewhere = set(), set()
    for d in deletes.collect():
        others = [i for i in given if i.asset_id == d.asset_id and i.start_tms != d.start_tms]
        elsewhere.add((d.asset_id, d.start_tms, max((i._eff for i in others), default=None)))
        earlier = [i for i in others if i.start_tms < d.start_tms and i._eff >= d._eff]
        if earlier:
            nearest = max(earlier, key=lambda i: (i.start_tms, i.log_seq))
            expected.add((d.asset_id, d.start_tms, nearest.rating_value, nearest._eff))
    found = ratings.nearest_earlier_insert(deletes, inserts).select("asset_id", "start_tms", "_nearest.value", "_nearest.eff")
    assert expected and rows(found) == expected
    assert rows(ratings.newest_elsewhere(deletes, inserts).select("asset_id", "start_tms", "_elsewhere")) == elsewhere


def test_rating_history_reports_what_it_rejects(spark):
    log = spark.createDataFrame(
        [
            ("x", "m", day(10), None, day(11), "A", "PT", None, 0),
            ("x", "m", day(4), None, day(12), "B", "PT", None, 1),  # before the first start
        ],
        LOG,
    )
    history, rejected = rating_bitemporal_history(log, [(-1, 0), (0, 1)])
    assert [(r.start_tms, r.rating_value) for r in history.collect()] == [(day(10), "A")]
    assert [(r.start_tms, r.rating_value, r.batch_id) for r in rejected.collect()] == [(day(4), "B", 2)]
