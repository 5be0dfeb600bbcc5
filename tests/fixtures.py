"""Small hand-built inputs for the fixture tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from timeweave.schema import TABLE_SCHEMAS

DEL_TEXT = "$$DELETED$$"
DEL_PRICE = Decimal("1234567890.1235")
DEL_DATE = dt.datetime(1700, 1, 1)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def history_frame(spark, rows):
    """rows: (asset, provider, provider_type, start, end, changed, country, currency, price, maturity)."""
    out = []
    for a, p, pt, s, e, c, country, cur, price, mat in rows:
        out.append(
            (
                a, p, pt, ts(s), ts(e) if e else None, ts(c), e is None, country, cur,
                Decimal(price) if price is not None else None, ts(mat) if mat else None,
                ts(c), None, True, ts(c), ts(c), "TEST_20200101_000000",
            )
        )
    return spark.createDataFrame(out, TABLE_SCHEMAS["asset_history"])


def delta_frame(spark, rows):
    """rows: (delta_id, batch_id, asset, provider, provider_type, start, changed, country, currency, price, maturity)."""
    out = []
    for did, b, a, p, pt, s, c, country, cur, price, mat in rows:
        if isinstance(price, str):
            price = Decimal(price)
        if isinstance(mat, str):
            mat = ts(mat)
        out.append((did, b, a, p, pt, ts(s) if s else None, ts(c) if c else None, country, cur, price, mat))
    return spark.createDataFrame(out, TABLE_SCHEMAS["asset_delta"])


def bitemporal_example(spark):
    """Two stored assets; a correction, a split, an erasure, an append and a new asset."""
    k, e, q = ("VNDR_K", "VENDOR"), ("ENTERPRISE", "INTERNAL"), ("VNDR_Q", "VENDOR")
    hist = [
        (41, *k, "2019-03-04", "2019-08-18 23:59:59", "2019-03-04", "NOR", "NOK", "12.00", "2033-03-03"),
        (41, *k, "2019-08-19", "2020-02-09 23:59:59", "2019-08-20", "NOR", "NOK", "12.00", "2033-03-03"),
        (41, *k, "2020-02-10", None, "2020-02-10", "NOR", "SEK", "14.25", "2033-03-03"),
        (58, *e, "2021-06-07", None, "2021-06-07", "CHE", "CHF", "700.00", None),
    ]
    deltas = [
        # The second start had inherited NOK and follows; the third has a currency of its own.
        (1, 1, 41, *k, "2019-03-04", "2020-03-01", None, "DKK", None, None),
        (2, 1, 41, *k, "2019-11-11", "2020-04-01", None, None, "13.10", None),
        (3, 1, 58, *e, "2021-06-07", "2021-07-01", None, None, DEL_PRICE, None),
        (4, 1, 58, *e, "2022-01-03", "2021-12-20", "AUT", None, None, None),
        (5, 1, 77, *q, "2020-05-05", "2020-05-06", "ISL", "ISK", "9.99", "2040-01-01"),
    ]
    return history_frame(spark, hist), delta_frame(spark, deltas)


# Latest versions expected after the merge: (asset, start, country, currency, price, maturity).
BITEMPORAL_LATEST = {
    (41, "2019-03-04", "NOR", "DKK", "12.00", "2033-03-03"),
    (41, "2019-08-19", "NOR", "DKK", "12.00", "2033-03-03"),
    (41, "2019-11-11", "NOR", "DKK", "13.10", "2033-03-03"),
    (41, "2020-02-10", "NOR", "SEK", "14.25", "2033-03-03"),
    (58, "2021-06-07", "CHE", "CHF", None, None),
    (58, "2022-01-03", "AUT", "CHF", None, None),
    (77, "2020-05-05", "ISL", "ISK", "9.99", "2040-01-01"),
}
# Four stored versions; two for the correction, two each for the split and the append (the version
# before them is shortened), one for the erasure and one for the new asset.
BITEMPORAL_VERSIONS = 12


def latest_tuple(row) -> tuple:
    def day(t):
        return t.strftime("%Y-%m-%d") if t else None

    price = None if row["asset_price"] is None else f"{row['asset_price']:.2f}"
    return (row["asset_id"], day(row["start_tms"]), row["asset_country"], row["asset_currency"], price,
            day(row["asset_maturity_tms"]))
