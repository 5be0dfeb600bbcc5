"""The nearest earlier insert of each delete equals a search through all inserts of its key."""

import datetime as dt
import random

from timeweave.plans.ratings import nearest_earlier_insert

DAY = dt.timedelta(days=1)
BASE = dt.datetime(2024, 1, 1)


def test_nearest_earlier_insert_equals_search(spark):
    rnd = random.Random(5)
    day = lambda n: BASE + rnd.randrange(n) * DAY
    key = lambda: rnd.choice(["hot", "hot", *"abcdefgh"])
    # Few days, so that starts and change times are often equal.
    inserts = [(key(), "S", day(60), day(40), seq, f"v{seq}") for seq in range(400)]
    inserts += inserts[:5]
    deletes = sorted({(key(), "S", day(60)) for _ in range(200)} | {("only deleted", "S", BASE)})
    deletes = [(*d, day(40)) for d in deletes]

    schema = "asset_id string, qlty_rat_srce_typ string, start_tms timestamp_ntz, _eff timestamp_ntz"
    found = nearest_earlier_insert(
        spark.createDataFrame(deletes, schema), spark.createDataFrame(inserts, f"{schema}, log_seq long, rating_value string")
    )
    expected = []
    for k, agency, start, eff in deletes:
        earlier = [(i[2], i[4], i[5], i[3]) for i in inserts if i[0] == k and i[2] < start and i[3] >= eff]
        if earlier:
            expected.append((k, agency, start, *max(earlier)[2:]))
    assert sorted((*r[:3], *r["_nearest"]) for r in found.collect()) == sorted(expected)
