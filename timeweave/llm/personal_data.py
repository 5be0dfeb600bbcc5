"""Personal data in texts: fixed formats first, then spans that boosted trees add.

Fixed formats are e-mail addresses, IPv4 addresses, payment card numbers that pass the Luhn
check, and international phone numbers.  Their spans are always reported.

Looser patterns with high recall propose further, overlapping spans: addresses written with
"(at)", numbers without their plus sign or with other separators, and the parts of numbers that
stand side by side.  Gradient boosted trees judge each by its format and by the words around it.
They learn from those proposals of the corpus for which there is evidence:

- An address is right if it has the fixed format once "(at)" and "(dot)" are written as signs.
- A card number is right if its check digit is, which the trees don't see.
- A phone number is right if it has its plus sign, which the trees don't see, or follows a word
  such as "call".  It is wrong within a longer word or after a word such as "order".  Without
  such evidence it is not learned from, but judged like the others.
- What cuts or overlaps a span of a fixed format is wrong.

Each kind gets the lowest threshold at which ``PRECISION`` of all proposals with evidence were
right, those that the trees learned from left out.  Proposals above it are reported too, unless
evidence says that they are wrong; of those that overlap, the first and then the likeliest.

Spans are ``kind:start:end`` in code points, the end exclusive.  A null text counts as empty;
a text without personal data has empty results.  Rows are told apart by their place, so ids
may be null or repeated, and other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timeweave.llm.reports import REPORT, as_text, counts
from timeweave.llm.scratch import Scratch
from timeweave.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
#: Proposals that the trees learn from, at most, and the share of right ones a threshold must reach.
SAMPLE_ROWS, PRECISION = 20_000, 0.98

# Possessive quantifiers and a fixed place to start keep the time linear in the text's length.
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_LIKE_EMAIL = rf"(?<![{_LOCAL}])[{_LOCAL}]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20\.\x20|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]++)*+"
_LIKE_NUMBER = r"\+?\(?[0-9](?:[\x20().-]{0,3}[0-9])++"
# Digits with the sign or bracket that opens them, and what lies between them and the next ones.
_GROUP = r"\+?\(?[0-9]++(?:[\x20).-]|\((?![0-9]))*+"
_BYTE = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"

#: Words before a span that hint at each kind.
_HINTS = {"email": "mail|contact|write", "ip": "ip|host|server|addr", "card": "card|visa|credit|pay", "phone": "tel|phone|call|fax|mobil"}
#: Words before a number that is no phone number.
_NO_PHONE = r"order|invoice|account|serial|version|isbn|token|password|secret|key|\bid\b"
_FEATURES = ("kind", "length", "digits", "dots", "blanks", "dashes", "brackets", "different", "joined", "cut", "hinted", "other")
#: A wrong card number has the right check digit one time in ten: so many for each that has not.
_CHANCE = 1 / 9


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _running(values: Column) -> Column:
    """Sum of all values before each one.

    Totals run within blocks of about the square root of their number, and then over the blocks, so
    that long arrays are copied a few times only.
    """
    none = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("before"))

    def add(state: Column, value: Column) -> Column:
        return F.struct((state["total"] + value).alias("total"), F.concat(state["before"], F.array(state["total"])).alias("before"))

    def join(state: Column, part: Column) -> Column:
        moved = F.transform(part["before"], lambda v: v + state["total"])
        return F.struct((state["total"] + part["total"]).alias("total"), F.concat(state["before"], moved).alias("before"))

    def by_block(block: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int")), lambda b: F.aggregate(F.slice(values, b * block + 1, block), none, add))
        return F.aggregate(parts, none, join, lambda state: state["before"])

    return _let(F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(values))).cast("int")), by_block)


def spans(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``: ``start, end, match``, and what lies ``before`` and ``after``."""

    def placed(found: Column, gaps: Column) -> Column:
        steps = F.zip_with(gaps, found, lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0)))
        return _let(steps, lambda steps: _let(_running(steps), lambda starts: F.transform(found, lambda match, i: span(match, i, gaps, starts))))

    def span(match: Column, i: Column, gaps: Column, starts: Column) -> Column:
        before = F.get(gaps, i)
        start = F.get(starts, i) + F.length(before)
        return F.struct(
            start.alias("start"),
            (start + F.length(match)).alias("end"),
            match.alias("match"),
            F.right(before, F.lit(24)).alias("before"),
            F.left(F.get(gaps, i + 1), F.lit(8)).alias("after"),
        )

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _let(found, lambda found: F.when(F.size(found) > 0, _let(F.split(text, pattern, -1), lambda gaps: placed(found, gaps))).otherwise(F.array()))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _count(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _luhn(digits: Column) -> Column:
    def value(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * (2 - place % 2)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    return _total(F.transform(F.sequence(F.lit(1), F.length(digits)), value)) % 10 == 0


def _is_card(match: Column) -> Column:
    return _let(_digits(match), lambda digits: F.length(digits).between(12, 19) & _luhn(digits))


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(9, 15)


def _of_kind(found: Column, kind: str) -> Column:
    """The place and the kind of each span, in the order of reports."""
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))


def fixed_formats(text: Column) -> Column:
    """Spans of the fixed formats as ``start, kind, end``, in order."""
    return F.array_sort(
        F.concat(
            _of_kind(spans(text, EMAIL), "email"),
            _of_kind(F.filter(spans(text, IP), lambda s: s["match"].rlike(_BYTE)), "ip"),
            _of_kind(F.filter(spans(text, CARD), lambda s: _is_card(s["match"])), "card"),
            _of_kind(F.filter(spans(text, PHONE), lambda s: _is_phone(s["match"])), "phone"),
        )
    )


def _parts(run: Column) -> Column:
    """Runs of neighbouring groups of digits within a number, with 9 to 19 digits, as spans of the text.

    ``ahead`` and ``behind`` are the digits of the number before and after the part.
    """

    def within(groups: Column, digits: Column, starts: Column) -> Column:
        joined = lambda i, n: F.array_join(F.slice(groups, i + 1, n), "")
        back = lambda i: F.greatest(F.lit(0), i - 24)

        def part(i: Column, n: Column) -> Column:
            match = F.regexp_replace(joined(i, n), "[^0-9]+$", "")
            start = run["start"] + F.get(starts, i)
            return F.struct(
                start.alias("start"),
                (start + F.length(match)).alias("end"),
                match.alias("match"),
                F.right(F.concat(run["before"], joined(back(i), i - back(i))), F.lit(24)).alias("before"),
                F.left(F.concat(F.substring(joined(i, n + 8), F.length(match) + 1, F.lit(8)), run["after"]), F.lit(8)).alias("after"),
                F.get(digits, i).alias("ahead"),
                (F.element_at(digits, -1) - F.get(digits, i + n)).alias("behind"),
            )

        def from_group(i: Column) -> Column:
            counts = F.filter(F.sequence(F.lit(1), F.least(F.lit(19), F.size(groups) - i)), lambda n: (F.get(digits, i + n) - F.get(digits, i)).between(9, 19))
            return F.transform(counts, lambda n: part(i, n))

        return F.flatten(F.transform(groups, lambda group, i: from_group(i)))

    totals = lambda groups, size: _running(F.concat(F.transform(groups, size), F.array(F.lit(0))))
    return _let(
        F.regexp_extract_all(run["match"], F.lit(_GROUP), F.lit(0)),
        lambda groups: _let(totals(groups, lambda g: F.length(_digits(g))), lambda digits: _let(totals(groups, F.length), lambda starts: within(groups, digits, starts))),
    )


def proposals(text: Column) -> Column:
    """Overlapping spans that resemble personal data, with their kind."""

    def of(kind: str, found: Column, test: Callable[[Column], Column]) -> Column:
        return F.transform(F.filter(found, lambda s: test(s["match"])), lambda s: F.struct(F.lit(KINDS.index(kind)).alias("kind"), s.alias("span")))

    def whole(found: Column) -> Column:
        return F.transform(found, lambda s: F.struct(*(s[c].alias(c) for c in ("start", "end", "match", "before", "after")), F.lit(0).alias("ahead"), F.lit(0).alias("behind")))

    def parts(numbers: Column, least: int) -> Column:
        """Of numbers with more digits than ``least``, all parts but the whole."""
        long = F.filter(numbers, lambda s: F.length(_digits(s["match"])) > least)
        return F.filter(F.flatten(F.transform(long, _parts)), lambda s: s["ahead"] + s["behind"] > 0)

    is_card = lambda m: F.length(_digits(m)).between(12, 19)
    return _let(
        whole(spans(text, _LIKE_NUMBER)),
        lambda numbers: F.concat(
            of("email", whole(spans(text, _LIKE_EMAIL)), lambda m: F.length(m) > 5),
            of("ip", numbers, lambda m: (_count(m, ".") == 3) & F.length(_digits(m)).between(4, 12)),
            of("card", numbers, is_card),
            of("phone", numbers, _is_phone),
            of("card", parts(numbers, 12), is_card),
            of("phone", parts(numbers, 15), _is_phone),
        ),
    )


def _described(found: DataFrame) -> DataFrame:
    """One row per proposal, with features of its format and context; ``right`` is null without evidence."""
    rows = found.select("_row", "base", F.explode("proposed").alias("p")).select(
        "_row", "base", F.col("p.kind").alias("kind"), F.col("p.span.*")
    )
    # A leading plus sign or bracket is part of the exact format only.
    core = F.regexp_replace("match", r"^[+(]+", "")
    hint = lambda kind: F.lower("before").rlike(_HINTS[kind]).cast("int")
    own = F.element_at(F.array(*map(hint, KINDS)), F.col("kind") + 1)
    other = sum(map(hint, KINDS)) - own + F.lower("before").rlike(_NO_PHONE).cast("int")
    joined = F.col("before").rlike(r"\w$").cast("int") + F.col("after").rlike(r"^\w").cast("int")
    taken = F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start")))
    fixed = F.exists("base", lambda b: (b["start"] == F.col("start")) & (b["end"] == F.col("end")) & (b["kind"] == F.col("kind")))
    signs = F.regexp_replace(F.regexp_replace("match", r"\x20?[(\[]at[)\]]\x20?|\x20@\x20", "@"), r"\x20?[(\[]dot[)\]]\x20?|\x20\.\x20", ".")
    is_kind = lambda kind: F.col("kind") == KINDS.index(kind)
    right = (
        F.when(fixed, True)
        .when(taken, False)
        .when(is_kind("email"), signs.rlike(f"^{EMAIL}$"))
        .when(is_kind("ip"), signs.rlike(_BYTE))
        .when(is_kind("card"), _is_card(F.col("match")))
        .when((joined > 0) | ((own == 0) & (other > 0)), False)
        .when((own > 0) & (other == 0) & (F.col("ahead") + F.col("behind") == 0), True)
    )
    return rows.select(
        "_row",
        "start",
        "end",
        "kind",
        taken.alias("taken"),
        right.cast("double").alias("right"),
        F.length(core).alias("length"),
        F.length(_digits(core)).alias("digits"),
        _count(core, ".").alias("dots"),
        _count(core, " ").alias("blanks"),
        _count(core, "-").alias("dashes"),
        _count(core, "()[]").alias("brackets"),
        F.size(F.array_distinct(F.split(_digits(core), ""))).alias("different"),
        joined.alias("joined"),
        # Sides on which the part leaves too few digits for a number of their own.
        (F.col("ahead").between(1, 8).cast("int") + F.col("behind").between(1, 8).cast("int")).alias("cut"),
        own.alias("hinted"),
        other.alias("other"),
    )


def fit(described: DataFrame, scratch: Scratch) -> tuple[PipelineModel, list[float]] | None:
    """Trees, and a threshold for each kind; None if there is no evidence to learn from."""
    place = F.xxhash64("_row", "start", "end", "kind")
    known = described.where("right IS NOT NULL").withColumn("_place", place).withColumn("_held", F.pmod(F.xxhash64("start", "_row"), F.lit(4)) == 0)
    train = scratch.save(known.where("NOT _held").orderBy("_place", "_row", "start", "end", "kind").limit(SAMPLE_ROWS))
    last = train.agg(F.max("_place")).first()[0]
    if last is None:
        return None
    trees = GBTClassifier(labelCol="right", maxIter=12, maxDepth=4, seed=0, checkpointInterval=-1)
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    model = PipelineModel([assembler, trees.fit(assembler.transform(train))])
    others = _judged(model, known.where(F.col("_held") | (F.col("_place") > last)))
    steps = others.groupBy("kind", F.floor(F.col("score") * 100).alias("step")).agg(F.sum("right").alias("right"), F.count("*").alias("n"))
    rows = steps.orderBy(F.desc("step")).collect()
    thresholds = []
    for kind, name in enumerate(KINDS):
        right = wrong = 0
        threshold = 2.0
        of_kind = [r for r in rows if r.kind == kind]
        for row, below in zip(of_kind, [*(r.step + 1 for r in of_kind[1:]), 0]):
            right, wrong = right + row.right, wrong + (row.n - row.right) * (_CHANCE if name == "card" else 1)
            if right >= PRECISION * (right + wrong):
                threshold = max(below, 50) / 100
        thresholds.append(threshold)
    return model, thresholds


def _apart(found: Column) -> Column:
    """Of spans that overlap, the first and then the likeliest; ``found`` has ``start, unlikely, end, kind``."""
    none = F.struct(F.lit(0).alias("end"), F.array().cast(REPORT).alias("kept"))

    def step(state: Column, s: Column) -> Column:
        kept = F.concat(state["kept"], F.array(F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
        return F.when(s["start"] >= state["end"], F.struct(s["end"].alias("end"), kept.alias("kept"))).otherwise(state)

    return F.aggregate(F.array_sort(found), none, step, lambda state: state["kept"])


def _judged(model: PipelineModel, described: DataFrame) -> DataFrame:
    return model.transform(described).withColumn("score", vector_to_array("probability")[1])


def personal_data(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Spans of every row: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    The counts and the digest are those of the fixed formats; ``spans`` lists all.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", F.monotonically_increasing_id().alias("_row"), fixed_formats(text).alias("base"), proposals(text).alias("proposed"))
    found = scratch.save(found.hint("rebalance"))
    described = _described(found)
    fitted = fit(described, scratch)
    added = F.lit(None).cast(REPORT)
    if fitted:
        model, thresholds = fitted
        enough = F.element_at(F.array(*map(F.lit, thresholds)), F.col("kind") + 1)
        chosen = (
            _judged(model, described.where("NOT taken AND coalesce(right, 1) = 1"))
            .where(F.col("score") >= enough)
            .groupBy(F.col("_row").alias("_of"))
            .agg(_apart(F.collect_list(F.struct("start", (-F.col("score")).alias("unlikely"), "end", "kind"))).alias("added"))
        )
        found = found.join(chosen, F.col("_row") == F.col("_of"), "left")
        added = F.col("added")
    every = F.array_sort(F.concat("base", F.coalesce(added, F.array())))
    base = F.col("base")
    digest = F.sha2(as_text(base, KINDS), 256).alias("base_sha256")
    return found.select("doc_id", *counts(base, KINDS), digest, as_text(every, KINDS).alias("spans"))


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all ``documents``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return personal_data(docs, Scratch(spark, "personal-data"))
