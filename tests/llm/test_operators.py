"""Each operator against a brute-force version, on small tables with odd rows.

All texts, addresses, numbers and credentials here are made up for the tests.
"""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from odd_texts import SCHEMA, words
from timeweave.llm import (
    exact_dedup,
    fingerprints,
    mixing,
    personal_data,
    secret_scan,
    sentencepiece,
    similarity_join,
    subword_model,
    toxicity,
    web_archive,
)
from timeweave.llm.components import connected_components
from timeweave.llm.scratch import Scratch

def test_exact_duplicates(docs, none, scratch):
    got = exact_dedup.duplicates(docs, f"{scratch.path}/index", scratch, 4).collect()
    groups = {}
    for r in docs.collect():
        groups.setdefault(hashlib.sha256((r.text or "").encode()).hexdigest(), []).append(r.doc_id)
    want = {k: (max((i for i in v if i is not None), default=None), len(v)) for k, v in groups.items()}
    assert len(got) == docs.count()
    assert {r.text_sha256: (r.keep_id, r.group_size) for r in got} == want
    kept = [r for r in got if r.kept]
    assert sorted(r.text_sha256 for r in kept) == sorted(want) and all(r.doc_id == r.keep_id for r in kept)
    assert exact_dedup.duplicates(none, f"{scratch.path}/none", scratch, 4).count() == 0


def test_dedup_index_is_kept_between_batches(spark, docs, scratch):
    index = f"{scratch.path}/index"
    first = exact_dedup.without_duplicates(docs, index, scratch, 4)
    assert first.columns == docs.columns and first.count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    later = spark.createDataFrame([(90, "one"), (91, "brand new"), (92, "brand new")], "doc_id bigint, text string")
    assert [r.doc_id for r in exact_dedup.without_duplicates(later, index, scratch, 4).collect()] == [92]
    assert spark.table(exact_dedup.open_index(spark, index, 4)).count() == first.count() + 1


def test_mix_meets_targets(spark, none, scratch):
    rows = [(i, words(5 + i % 7, i), [None, "a", "b", "é", "z"][i % 5 if i % 2 else 1]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.training_plan(docs, scratch).collect()
    sizes, taken, target = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r["size"] and len(r.positions) * r["size"] == r.taken
        assert all(0 <= p <= 1 for p in r.positions)
    # Sharing again whatever a full source cannot take, until none is above its limit.
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, want, left = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, {}, sum(sizes.values())
    while True:
        share = {s: left * weights[s] / sum(weights[x] for x in names if x not in want) for s in names if s not in want}
        full = {s: 3 * sizes[s] for s in share if share[s] > 3 * sizes[s]}
        if not full:
            break
        want |= full
        left -= sum(full.values())
    assert target == pytest.approx(want | share)
    assert all(abs(taken[s] - target[s]) <= 12 for s in names)
    assert mixing.training_plan(none, scratch).count() == 0


def test_source_without_words_is_left_out(spark, scratch):
    rows = [(1, "one two three", "a"), (2, "", "b"), (3, None, None), (4, " ", "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    for table, taken in ((docs, {1: 3, 2: 0, 3: 0, 4: 0}), (docs.where("doc_id > 1"), {2: 0, 3: 0, 4: 0})):
        assert {r.doc_id: r.taken for r in mixing.training_plan(table, scratch).collect()} == taken
        assert mixing.mixed(table, scratch).count() == (1 in taken)


def test_mix_repeats_whole_rows(docs, scratch):
    plan = mixing.training_plan(docs, scratch)
    got = mixing.mixed(docs, scratch)
    assert got.columns == docs.columns
    assert got.count() == plan.agg(F.sum(F.size("positions"))).first()[0]


def test_similarity_join(spark, docs, none, scratch):
    base = words(200, 9).split()
    copies = []
    for i in range(40):
        copy = list(base)
        for at in random.Random(i).sample(range(200), i % 7):
            copy[at] = f"new{i}"
        copies.append((100 + i, " ".join(copy)))
    rows = docs.select("doc_id", "text").where("doc_id != 3 AND doc_id IS NOT NULL").distinct()
    table = rows.union(spark.createDataFrame(copies, rows.schema))
    sets = {}
    for r in table.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else {r.text or ""}
    near = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    links = {a: {b for b in sets if b != a and near(a, b)} for a in sets}
    classes = {}
    for a in sorted(sets):
        group, edge = {a}, {a}
        while edge:
            edge = set().union(*(links[x] for x in edge)) - group
            group |= edge
        classes[a] = min(group)
    got = {r.doc_id: r for r in similarity_join.similarity_join(table, scratch).collect()}
    assert {k: r.class_id for k, r in got.items()} == classes
    assert {k: r.n_links for k, r in got.items()} == {k: len(v) for k, v in links.items()}
    assert similarity_join.similarity_join(docs, scratch).count() == docs.count()
    assert similarity_join.one_of_each_class(docs, scratch).columns == docs.columns
    assert similarity_join.similarity_join(none, scratch).count() == 0


def test_large_groups_are_compared_in_blocks(spark, scratch, monkeypatch):
    texts = [(i, words(60, 5) + f" end{i}") for i in range(50)]
    table = spark.createDataFrame(texts, "doc_id bigint, text string")
    monkeypatch.setattr(similarity_join, "BLOCK", 8)
    assert {(r.class_id, r.n_links) for r in similarity_join.similarity_join(table, scratch).collect()} == {(0, 49)}


def test_no_link_at_the_threshold_is_lost(spark, scratch, monkeypatch):
    # 360 shingles, of which each text changes 20 at most: any two share 320 of 400 or more.
    texts = []
    for i in range(64):
        text = [f"w{k}" for k in range(364)]
        for at in random.Random(i).sample(range(364), 4):
            text[at] = f"new{i}"
        texts.append((i, " ".join(text)))
    monkeypatch.setattr(similarity_join, "BLOCK", 24)
    got = similarity_join.similarity_join(spark.createDataFrame(texts, "doc_id bigint, text string"), scratch).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 63)}


def test_components_of_a_long_chain(spark, scratch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.root for r in connected_components(edges, scratch).collect()}
    assert got == {i: 1 for i in range(2, 61)} | {101: 100}


def luhn(digits):
    each = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in each) % 10 == 0


def test_personal_data_formats(spark, docs, none, scratch):
    texts = [
        "a.b@mail.example x@y.cd_z@e.fg 10.0.0.1.2.3.4.5 256.1.1.1 é😀 +1 (017) 555-0100 4111 1111-1111 1111",
        "+49 30 5550100 00.1.02.255 4111111111111112 a@b..c 4-1-1-1",
        "9" * 3000 + " " + "1.2.3.4 " * 300,
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    number = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: all(int(x) < 256 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(number(m)) <= 19 and luhn(number(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15),
    ]
    for r in personal_data.personal_data(table, scratch).collect():
        found = sorted((m.start(), k, m.end()) for k, (_, p, ok) in enumerate(rules) for m in re.finditer(p, texts[r.doc_id]) if ok(m[0]))
        base = [f"{rules[k][0]}:{a}:{b}" for a, k, b in found]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == x for _, x, _ in found) for k in range(4)]
        assert set(base) <= set(r.spans.split(","))
    assert personal_data.personal_data(docs, scratch).count() == docs.count()
    assert personal_data.personal_data(none, scratch).count() == 0


def digits(n, seed):
    return "".join(random.Random(seed).choices("0123456789", k=n))


def card(seed, blank=""):
    """A made-up card number with the right check digit."""
    number = next(x for x in (f"4{digits(14, seed)}{c}" for c in range(10)) if luhn(x))
    return blank.join(number[i : i + 4] for i in range(0, 16, 4))


def added_spans(spark, scratch, cases):
    """Texts of ``cases`` whose spans are not the expected ones; a case is what comes first and some ``kind, value``."""
    texts, want = [], {}
    for i, (text, values) in enumerate(cases):
        spans = []
        for kind, value in values:
            if kind:
                spans.append(f"{kind}:{len(text)}:{len(text) + len(value)}")
            text += value + " "
        texts.append((i, text + "and more."))
        want[i] = ",".join(spans)
    found = personal_data.personal_data(spark.createDataFrame(texts, "doc_id bigint, text string"), scratch).collect()
    return [(texts[r.doc_id][1], r.spans) for r in found if r.spans != want[r.doc_id]]


def test_loose_forms_are_added(spark, scratch):
    # Made-up addresses and numbers.
    cases = []
    for i in range(40):
        cases += [
            ("mail ", [("email", f"joe{i} (at) host{i % 7} (dot) org")]),
            ("from ", [("email", f"joe{i}@host{i % 7}.org")]),
            ("please call ", [("phone", f"030 555{digits(4, i)}")]),
            ("reach us under ", [("phone", f"030 555{digits(4, -i)}")]),
            ("reach us under ", [("phone", f"+49 30 555{digits(4, i)}")]),
            ("order ", [(None, digits(10, i))]),
        ]
    assert added_spans(spark, scratch, cases) == []


def test_numbers_side_by_side_are_told_apart(spark, scratch):
    # Made-up numbers.
    cases = []
    for i in range(40):
        cases += [
            ("paid ", [("card", card(i)), ("card", card(i + 100))]),
            ("paid ", [("card", card(i, " ")), ("card", card(i + 100, " "))]),
            ("paid ", [("card", card(i, " "))]),
            ("please call ", [("phone", f"030 555{digits(4, i)}")]),
            ("reach us under ", [("phone", f"+49 30 555{digits(4, i)}")]),
            ("numbers ", [("phone", f"030 555{digits(4, i)}"), ("phone", f"030 555{digits(4, -i)}")]),
            ("order ", [(None, digits(10, i))]),
        ]
    assert added_spans(spark, scratch, cases) == []


def test_parts_of_long_numbers(spark):
    # Made-up numbers; every part of 9 to 19 digits is proposed, with its place and what is around it.
    text = "no. +(12) 34-5 (678.9 0" + " 12" * 30 + " x"
    run = re.search(r"\+?\(?[0-9](?:[\x20().-]{0,3}[0-9])+", text)
    groups, want = list(re.finditer(r"\+?\(?[0-9]+", run[0])), set()
    size = lambda s: len(re.sub("[^0-9]", "", s))
    for i, first in enumerate(groups):
        for last in groups[i:]:
            a, b = run.start() + first.start(), run.start() + last.end()
            if 9 <= size(text[a:b]) <= 19:
                ahead, behind = size(text[run.start() : a]), size(text[b : run.end()])
                want.add((a, b, text[a:b], text[max(0, a - 24) : a], text[b : b + 8], ahead, behind))
    found = F.transform(personal_data.spans(F.col("text"), personal_data._LIKE_NUMBER), personal_data._parts)
    got = spark.createDataFrame([(text,)], "text string").select(F.flatten(found)).first()[0]
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_long_lines_of_numbers_take_their_time_in_step(spark):
    def seconds(n):
        table = spark.createDataFrame([(" ".join(f"{i % 100:02}" for i in range(n)),)], "text string")
        start = time.monotonic()
        assert table.select(F.size(personal_data.proposals(F.col("text")))).first()[0] > 6 * n
        return time.monotonic() - start

    seconds(100)
    assert seconds(80_000) < 8 * (seconds(20_000) + 1)


def test_rare_kinds_get_a_threshold(spark, scratch, monkeypatch):
    # Made-up addresses and numbers.
    texts = [(i, f"joe{i}@host.org" if i % 40 == 0 else f"paid {card(i)}") for i in range(800)]
    text = F.col("text")
    found = spark.createDataFrame(texts, "_row bigint, text string").select("_row", personal_data.fixed_formats(text).alias("base"), personal_data.proposals(text).alias("proposed"))
    monkeypatch.setattr(personal_data, "SAMPLE_ROWS", 40)
    _, thresholds = personal_data.fit(personal_data._described(scratch.save(found)), scratch)
    assert thresholds[0] < 1 and thresholds[2] < 1


def test_secrets_and_ledger(spark, docs, none, scratch):
    # Made-up credentials.
    texts = ['password = "abc" secret=token: abcdefg', "é API_KEY:'k9/k9+k9=' AKIA" + "Z9" * 9, "x" + "0af" * 9 + "g ghp_" + "a1" * 20]
    table = spark.createDataFrame([*enumerate(texts), (9, texts[0])], "doc_id bigint, text string")
    got = {r.doc_id: [(f.start, f.kind, f.end) for f in r.found] for r in secret_scan.scan(table, f"{scratch.path}/ledger", scratch).collect()}
    assert got == {0: [], 9: [], 1: [(2, 0, 20), (22, 1, 44)], 2: [(1, 2, 28), (30, 5, 74), (34, 2, 74)]}
    ledger = f"{scratch.path}/ledger/rules-{secret_scan.rules_version(secret_scan.RULES)}"
    assert spark.read.parquet(ledger).count() == 3
    assert secret_scan.scan(table.union(docs.select("doc_id", "text")), f"{scratch.path}/ledger", scratch).count() == 4 + docs.count()
    seen = spark.read.parquet(ledger)
    assert seen.count() == seen.select("blob").distinct().count() == 3 + docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert secret_scan.scan(none, f"{scratch.path}/none", scratch).count() == 0


def test_piece_encoding_round_trip(docs, none):
    import sentencepiece as original

    model = sentencepiece.default_model()
    encoded = sentencepiece.encode(docs, model).collect()
    coder = original.SentencePieceProcessor(model_file=model)
    assert sorted(tuple(r.ids) for r in encoded) == sorted(tuple(coder.encode(r.text or "")) for r in docs.collect())
    assert all(r.parity and r.n_tokens == len(r.ids) for r in encoded)
    back = sentencepiece.decode(sentencepiece.encode(docs, model), model)
    plain = lambda rows: sorted((r.text or "").replace("▁", " ") for r in rows)
    assert plain(back.collect()) == plain(docs.collect())
    assert sentencepiece.encode(none, model).count() == 0


def test_archives_round_trip(spark, docs, none, scratch):
    html = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 3000
    rows = [(1, "http://a.example/1", html), (2, None, html), (3, "u", None), (4, "u", ""), (None, "u", "x"), (5, "u", "x"), (1, "http://a.example/1", html)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    web_archive.write_archives(pages, f"{scratch.path}/a")
    got = web_archive.read_archives(spark, f"{scratch.path}/a").collect()
    assert all(r.intact for r in got)
    key = lambda x: (x[0] is not None, x[0] or 0)
    assert sorted(((r.page_id, r.record_type, r.refers_to) for r in got), key=key) == [
        (None, "response", None), (1, "response", None), (1, "response", None), (2, "revisit", 1),
        (3, "response", None), (4, "revisit", 3), (5, "response", None),
    ]
    assert {r.payload.decode() for r in got if r.page_id == 1} == {html}
    assert {r.payload_bytes for r in got if r.page_id == 2} == {len(html.encode())}
    web_archive.write_archives(pages.limit(0), f"{scratch.path}/none")


def test_broken_archives_are_reported():
    page = {"page_id": 1, "payload": b"x" * 50_000, "sha1": "s", "copy": 1, "url": "u", "refers_to": None}
    archive = b"".join(r + b"\r\n\r\n" for r in web_archive.page_records(page, "2020-01-01T00:00:00Z"))
    found = list(web_archive.records(archive))
    assert [h.get("warc-segment-number") for h, _ in found] == ["1", "2", "3", "4"]
    block = b"".join(b for _, b in found)
    assert web_archive.read_page(found[0][0], block)["payload"] == page["payload"]
    assert not web_archive.read_page(found[0][0], block[:-9])["intact"]
    assert not web_archive.read_page(found[0][0], None)["intact"]
    assert [web_archive.unchunked(b) for b in (b"3\r\nabc\r\n55", b"", b"3\r\nab", b"3\r\nabc\r\n0\r\n\r\n")] == [None, None, None, b"abc"]


def test_lost_segments_are_reported(spark, scratch):
    pages = spark.createDataFrame([(1, "u", words(9000, 1)), (2, "u", "short")], "page_id bigint, url string, html string")
    web_archive.write_archives(pages.coalesce(1), f"{scratch.path}/whole")
    whole = spark.read.text(f"{scratch.path}/whole", lineSep="\r\n\r\n")
    # A new archive without the second segment: its header is followed by its block up to the next record.
    lines = [r.value for r in whole.collect()]
    at = next(i for i, line in enumerate(lines) if "WARC-Segment-Number: 2" in line)
    after = next(i for i in range(at + 1, len(lines)) if lines[i].startswith("WARC/1.1"))
    left = spark.createDataFrame([("\r\n\r\n".join(lines[:at] + lines[after:]),)], "value string")
    left.coalesce(1).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(f"{scratch.path}/left")
    assert {r.page_id: r.intact for r in web_archive.read_archives(spark, f"{scratch.path}/left").collect()} == {1: False, 2: True}


def test_fingerprints(docs):
    near = fingerprints.likeness
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), fingerprints.fingerprint(F.col("text")).alias("f")).distinct()
    assert rows.count() == rows.select("text").distinct().count()
    prints = {r.text: r.f for r in rows.collect()}
    assert prints[""] == "3::"
    long = [prints[words(400, 1)], prints[words(400, 1).replace("amber", "amber!", 3)], prints[words(30_000, 2)]]
    row = docs.limit(1).select(*(near(F.lit(a), F.lit(b)) for a, b in ((long[0], long[0]), (long[0], long[1]), (long[0], long[2])))).first()
    assert row[0] == 1 and row[1] > 0.8 and row[2] < 0.3


def test_fingerprints_span_repetitive_texts(spark):
    same = "abcdefg " * 3000
    texts = [same, same + words(900, 1), same + words(900, 2)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    assert len({r.f for r in rows}) == 3
    assert all(len(part) <= 64 for r in rows for part in r.f.split(":"))


def test_subword_model(docs, none, scratch):
    assert subword_model.word_log10("ab", {"a": -1.0, "b": -1.0, "ab": -2.0}, [0.0] * 256, 2) == pytest.approx(-0.5675, abs=1e-3)
    got = subword_model.score(docs, F.coalesce(F.col("doc_id") != 1, F.lit(True)), sentencepiece.default_model(), scratch).collect()
    texts = [(r.doc_id, [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", r.text or "")] + [None]) for r in docs.collect()]
    counts = {}
    for i, text in texts:
        for word in text if i != 1 else []:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    want = sorted((len(t), sum(w in counts for w in t)) for _, t in texts)
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in sorted(got, key=lambda r: (r.n_tokens, r.n_known))] == [(a, b, total) for a, b in want]
    assert all(r.score < 0 and r.base_score < 0 for r in got)
    assert subword_model.score(none, F.lit(True), sentencepiece.default_model(), scratch).count() == 0


def test_toxicity_learns_pairs(spark, docs, none, scratch):
    # "grum" is an insult only next to "folk"; both are made up.
    pick = random.Random(0)
    rows = []
    for i in range(1200):
        a, b = pick.random() < 0.4, pick.random() < 0.4
        rows.append((i, " ".join(["GRUM!"] * a + ["folk,"] * b) + " " + words(12, i), int(a and b)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.where("doc_id < 800").select("doc_id", "toxic"), scratch)
    got = {r.doc_id: r.score for r in toxicity.toxicity(table, model).collect()}
    right = sum((got[i] >= 0.5) == bool(y) for i, _, y in rows[800:])
    assert right >= 390
    assert all(0 <= r.score <= 1 for r in toxicity.toxicity(docs, model).collect())
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert toxicity.toxicity(none, model).count() == 0
    unlabelled = toxicity.fit(docs, table.limit(0).select("doc_id", "toxic"), scratch)
    assert {r.score for r in toxicity.toxicity(docs, unlabelled).collect()} == {0.0}
