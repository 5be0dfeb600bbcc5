"""Withdrawing deliveries: values go from later starts too, overwritten ones come back, and old beliefs stay."""

import datetime as dt

from timeweave.plans.history import KEY
from timeweave.plans.merges import merge_bitemporal
from timeweave.plans import withdrawal
from timeweave.plans.withdrawal import delivered_by, withdrawn_states
from timeweave.schema import TABLE_SCHEMAS
from timeweave.sources.sinks import fresh_location

HISTORY, DELTA = TABLE_SCHEMAS["asset_history"], TABLE_SCHEMAS["asset_delta"]
NOW = dt.datetime(2030, 1, 1, 12)


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def rows(spark, schema, *cells):
    return spark.createDataFrame([tuple(c.get(f.name) for f in schema.fields) for c in cells], schema)


def test_nothing_to_withdraw(spark):
    assert withdrawn_states(rows(spark, HISTORY), rows(spark, DELTA), delivered_by("P", 1, 2)).count() == 0


def test_known_merge_is_not_repeated(spark, monkeypatch):
    change = lambda n, country: dict(delta_id=n, batch_id=n, asset_id=1, data_provider="P", start_tms=day(n), last_chg_tms=day(n), asset_country=country)
    history, delta = rows(spark, HISTORY), rows(spark, DELTA, change(1, "PRT"), change(2, "GRC"))
    merged, _ = withdrawal.merge_bitemporal(history, delta)
    merges = []
    monkeypatch.setattr(withdrawal, "merge_bitemporal", lambda *given, real=withdrawal.merge_bitemporal: merges.append(1) or real(*given))
    states = withdrawal.withdrawn_states(history, delta, withdrawal.delivered_by("P", 2, 2), merged)
    assert [(r.start_tms, r.action) for r in states.orderBy("start_tms").collect()] == [(day(1), "replace"), (day(2), "remove")]
    assert len(merges) == 1
