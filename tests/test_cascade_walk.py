"""The inherited cascade equals a walk over each key, on long and short timelines with NULLs and gaps."""

import random

from timeweave.operators.cascade import cascade_inherited, positioned

COLUMNS = ("a", "b")


def walk(timelines, corrections):
    """Brute force: each correction steps from start to start until one shares no changed column."""
    for delta_id, key, start, changed in corrections:
        line = timelines[key]
        for later in range(start + 1, len(line)):
            held = [i for i, c in enumerate(COLUMNS) if changed[i] and line[later][i] == line[start][i]]
            if not held:
                break
            yield from ((delta_id, later, COLUMNS[i]) for i in held)


def test_inherited_cascade_equals_walk(spark):
    rnd = random.Random(3)
    value = lambda: rnd.choice([None, "x", "x", "x", "y"])
    timelines = {k: [(value(), value()) for _ in range(rnd.choice([1, 3, 40]))] for k in range(1, 20)}
    # One long walk in which the two columns take turns, so that no single run of values covers it.
    timelines[0] = [("x", "x")] + [("x", None) if i % 2 else (None, "x") for i in range(300)] + [("y", "y"), ("x", "x")]
    corrections = [(i, k := rnd.choice(list(timelines)), rnd.randrange(len(timelines[k])), (rnd.random() < 0.6, rnd.random() < 0.6)) for i in range(200)]
    corrections.append((1000, 0, 0, (True, True)))

    live = spark.createDataFrame([(k, s, *v) for k, line in timelines.items() for s, v in enumerate(line)], "k long, s int, a string, b string")
    corr = spark.createDataFrame([(d, k, s, *c) for d, k, s, c in corrections], "delta_id long, k long, s int, changed_a boolean, changed_b boolean")
    found = cascade_inherited(positioned(live, ["k"], "s"), corr, ["k"], "s", COLUMNS)
    assert sorted(map(tuple, found.collect())) == sorted(walk(timelines, corrections))


def test_no_corrections(spark):
    live = spark.createDataFrame([(1, 1, "x", "y")], "k long, s int, a string, b string")
    corr = spark.createDataFrame([], "delta_id long, k long, s int, changed_a boolean, changed_b boolean")
    assert cascade_inherited(positioned(live, ["k"], "s"), corr, ["k"], "s", COLUMNS).columns == ["delta_id", "s", "column_name"]
