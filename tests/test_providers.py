"""Values attached to trades by worked example: later knowledge, equal ranks, erased values and missing keys."""

import datetime as dt

from timeweave.plans.providers import known_at_trade
from timeweave.schema import TABLE_SCHEMAS


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def version(spark_schema, **cells):
    return tuple(cells.get(f.name) for f in spark_schema.fields)


def test_trades_never_use_later_knowledge(spark):
    schema = TABLE_SCHEMAS["asset_history"]
    stored = lambda provider, start, known, until=None, **more: version(
        schema, asset_id=1, data_provider=provider, start_tms=day(start), txn_start_tms=day(known), txn_end_tms=until and day(until),
        last_chg_tms=day(known), **more)
    history = spark.createDataFrame(
        [
            stored("A", 0, 0, until=20, asset_country="first"),
            stored("A", 0, 20, asset_country="corrected"),  # known from day 20 on, valid since day 0
            stored("A", 30, 30, end_tms=day(40), asset_country="$$DELETED$$"),
            stored("B", 0, 25, asset_country="same rank, newer"),
            stored("C", 0, 0, asset_country="worse rank"),
            stored("D", 0, 0, asset_country="no rank"),
        ],
        schema,
    )
    ranking = spark.createDataFrame([("A", 1), ("B", 1), ("C", 2)], TABLE_SCHEMAS["source_ranking"])
    asked = {
        1: (1, day(-1), None, None),
        2: (1, day(10), "A", "first"),
        3: (1, day(20), "A", "corrected"),  # both versions are known at this moment; the later transaction wins
        4: (1, day(26), "B", "same rank, newer"),
        5: (1, day(40), "A", None),
        6: (1, day(41), "B", "same rank, newer"),
        7: (2, day(10), None, None),
        8: (None, day(10), None, None),
        9: (1, None, None, None),
    }
    trades = spark.createDataFrame([(n, a, t) for n, (a, t, *_) in asked.items()], "trade long, asset_id long, trade_tms timestamp_ntz")
    found = known_at_trade(trades, history, ranking)
    assert {r.trade: (r.asset_id, r.trade_tms, r.data_provider, r.asset_country) for r in found.collect()} == asked
