"""Fill-in-the-middle examples, lexical search and quality rules against brute-force versions.

All texts are made up for the tests.
"""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from odd_texts import SCHEMA, words
from timeweave.llm import fill_in_middle, lexical_search, quality

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def cut_by_hand(doc_id, text):
    """Form, characters of prefix and middle, and text of an example."""
    units = UNIT.findall(text)
    drawn = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame", [7, fill_in_middle.FRAME])
def test_examples_equal_cuts_by_hand(spark, none, scratch, frame):
    texts = [None, "", " ", "a", " a", "a ", "\n\na b\t", "é😀" * 20, "ab  cd   ef " * 9, "x" * 50 + " " * 30 + "yé", "a <P> b c", "< P>a<S", words(60, 3)]
    rows = [(i, texts[i % len(texts)], "s", "d", 1, None, "h") for i in range(40 * len(texts))] + [(None, words(20, 1), None, None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    made = fill_in_middle.examples(scratch.save(fill_in_middle.stored(docs, frame)))
    frames = F.col("frames")
    got = made.select(
        "*", fill_in_middle.output_text(frames).alias("text"), fill_in_middle.output_sha256(frames).alias("out"), fill_in_middle.restored_sha256(frames, F.col("form")).alias("back")
    ).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [(r[0], len(UNIT.findall(r[1] or "")), *cut_by_hand(r[0], r[1] or ""), digest(r[1] or "")) for r in rows]
    key = lambda r: (r[0] is None, r[0])
    assert sorted(((r.doc_id, r.units, r.form, r.prefix_chars, r.middle_chars, r.text, r.back) for r in got), key=key) == sorted(want, key=key)
    assert all(r.out == digest(r.text) for r in got) and {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.examples(fill_in_middle.stored(none)).count() == 0


def ranked_by_hand(docs, queries, k=10):
    terms = lambda text: [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
    held = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    found = set()
    for item, text in set(queries):
        scores = []
        for doc_id, count in held:
            score = 0
            for term in set(terms(text)):
                df = sum(term in c for _, c in held)
                if df and count[term]:
                    m = 10 + 90 * count.total() * n // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * count[term] // (1000 * count[term] + 8 * m))
            if score:
                scores.append((-score, doc_id is None, doc_id or 0))
        found |= {(item, rank, None if null else doc_id, -score) for rank, (score, null, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return found


def found_by_search(docs, queries, scratch):
    counts = lexical_search.count_terms(docs, scratch)
    blocks = scratch.save(lexical_search.build_blocks(docs, counts))
    return [tuple(r) for r in lexical_search.search(blocks, scratch.save(lexical_search.weighted_terms(queries, counts))).collect()]


def test_search_equals_scores_by_hand(spark, docs, none, scratch):
    more = [(100 + i, words(5 + i % 40, i % 90).title(), "s", "d", 1, None, "h") for i in range(400)]
    docs = docs.repartition(2).union(spark.createDataFrame(more, SCHEMA).repartition(3))
    items = [(1, "Amber1 brook2, cedar3!"), (1, "Amber1 brook2, cedar3!"), (2, "two same words"), (3, None), (None, "é 😀"), (4, "nowhere"), (5, words(30, 7)), (5, "one")]
    queries = spark.createDataFrame([(*r, 0) for r in items], "item_id bigint, text string, score int")
    got = found_by_search(docs, queries, scratch)
    assert len(got) == len(set(got)) and set(got) == ranked_by_hand([(r.doc_id, r.text) for r in docs.collect()], items)
    assert found_by_search(none, queries, scratch) == [] == found_by_search(docs, queries.limit(0), scratch)


def test_treap_finds_the_best_columns():
    draw = np.random.default_rng(3)
    grid = draw.integers(1, 9, (37, 300)) * (draw.random((37, 300)) < 0.2)
    row, column = np.nonzero(grid)
    treap = lexical_search.Treap(*lexical_search.treap_of(row, column, grid[row, column]))
    for k in (1, 10, 400):
        rows = draw.choice(37, 6, replace=False)
        weights = draw.integers(0, 5, 6)
        total = weights @ grid[rows]
        want = [c for c in np.lexsort((np.arange(300), -total)) if total[c]][:k]
        got, score = lexical_search.best(treap, rows, weights, k)
        assert got.tolist() == want and score.tolist() == total[want].tolist()


def counted_by_hand(text):
    found = WORD.findall(text)
    runs = Counter(zip(found, found[1:], found[2:]))
    repeated = {i + j for i in range(len(found) - 2) if runs[tuple(found[i : i + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_scores(spark, docs, none, scratch):
    odd = ["a b c a b c d", "x\nx\n\n y\ny\nx\n", "\n", "a|b <c> é%\n", "a b c\na b c", "q q q q", "abc", "\na"]
    docs = docs.union(spark.createDataFrame([(200 + i, t, "s", "d", 1, None, "h") for i, t in enumerate(odd)], SCHEMA))
    labels = spark.createDataFrame([(0, 1), (0, 1), (4, 0), (9, 1), (9, None), (None, 1), (10, 1)], "doc_id bigint, quality int")
    weights = quality.learn(docs, labels, scratch)
    got = quality.judged(docs, weights).collect()
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]

    def buckets(text):
        data = text.encode()
        return [int.from_bytes(data[i : i + 4], "little") * 0x9E3779B1 % 2**32 >> 14 for i in range(len(data) - 3)]

    every, good = Counter(), Counter()
    for doc_id, text in texts:
        every.update(buckets(text))
        good.update(buckets(text) if doc_id in (0, 10) else [])

    def score(text):
        found = [math.log((good[b] + 20) / (every[b] * good.total() / every.total() + 20)) for b in buckets(text)]
        return sum(found) / max(1, len(found))

    want = {(i, *counted_by_hand(t)): score(t) for i, t in texts}
    assert len(got) == len(texts)
    for r in got:
        assert r.score == pytest.approx(want[tuple(r)[:6]], abs=1e-5)
        failed = r.n_words < 50 or 2 * r.n_repeat_words > r.n_words
        assert (r.base_failed, r.kept) == (failed, not failed and r.score >= quality.LEAST_SCORE)
    assert quality.learn(docs, labels.limit(0), scratch) is None and quality.learn(none, labels, scratch) is None
    assert quality.judged(none, weights).count() == 0
