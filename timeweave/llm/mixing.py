"""Mixing sources to target weights along a curriculum.

1. Every source gets a word target: its weight's share of all words, at most ``max_repeats``
   times its own size; what a full source cannot take is shared again by weight.
2. The source's documents form a stream in a fixed pseudo-random order, repeated until the
   target is met.  Whole documents are taken; the last pass stops at the document whose
   middle lies beyond the target, and one document is added or left out if that comes closer.
3. The weight schedule says how a source's demand is spread over the training run.  Its
   integral is the source's cumulative demand; inverting that at a document's place in the
   stream gives the document's training position between 0 and 1.
4. Documents are range-sorted by position.

Running totals over a source are taken in slices of the pseudo-random order, so that a source
with most of the rows is spread over many tasks.  The result does not depend on the slices.

A null source is a source of its own, after all others; a null text has no words; documents
without words are never taken, and a source that has no others has the target 0.  Rows are told apart by ``doc_id`` and text; other columns may
have any name.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeweave.llm.scratch import Scratch
from timeweave.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)

#: Relative demand of each of those weights at the start and the end of training, linear between.
SCHEDULES = ((1.0, 3.0), (1.0, 1.0), (3.0, 1.0))

#: Slices of each source's stream, a power of two.
SLICES = 4096


def _pick(values: Sequence[float], rank: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (rank % len(values) + 1).cast("int"))


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    max_repeats: int = 3,
) -> DataFrame:
    """Targets from ``source, source_size``: one row per source.

    Sources are filled in the order in which they reach their limit as the common share per
    unit of weight rises; the share at which the words run out decides all targets.
    """
    everything = Window.partitionBy()
    filling = Window.orderBy("_full_at", "_rank")
    ranked = (
        sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("_weight", _pick(weights, F.col("_rank")))
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
    )
    full_before = F.coalesce(F.sum("_limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    share = (F.sum("source_size").over(everything) - full_before) / weight_left
    return (
        ranked.withColumn("_share", share)
        .withColumn("_share", F.max(F.when(F.col("_share") <= F.col("_full_at"), F.col("_share"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least("_limit", F.col("_share") * F.col("_weight")).alias("target"),
            _pick([a for a, _ in schedules], F.col("_rank")).alias("_from"),
            _pick([b for _, b in schedules], F.col("_rank")).alias("_to"),
        )
    )


def _position(done: Column) -> Column:
    """Training position at which a source has met the share ``done`` of its demand.

    Demand runs linearly from ``_from`` to ``_to``, so its integral is a parabola.
    """
    start, end = F.col("_from"), F.col("_to")
    root = F.sqrt(start * start + (end * end - start * start) * done)
    return F.when(start == end, done).otherwise((root - start) / (end - start))


def _closer(placed: DataFrame) -> DataFrame:
    """Changes ``_last`` for the one document of each source that brings its last pass closest to the target."""
    reached = F.sum(F.when(F.col("_last"), F.col("size")).otherwise(0))
    gaps = placed.groupBy(F.col("source").alias("_of")).agg((F.first("_rest") - reached).alias("_gap"))
    miss = F.abs(F.col("size") - F.abs("_gap"))
    best = (
        placed.join(gaps, F.col("source").eqNullSafe(F.col("_of")))
        .where((F.col("size") > 0) & (F.col("_last") == (F.col("_gap") < 0)) & (miss < F.abs("_gap")))
        .groupBy("_of")
        .agg(F.min_by("_me", F.struct(miss, "_me")).alias("_me"))
        .select("_me", F.lit(True).alias("_change"))
    )
    return placed.join(best, "_me", "left").withColumn("_last", F.col("_last") != F.coalesce("_change", F.lit(False)))


def training_plan(docs: DataFrame, scratch: Scratch, **targets) -> DataFrame:
    """One row per document, in training order, those not taken last.

    Returns ``doc_id, size, source_size, target, taken, source, positions`` and ``text_key``,
    a hash of the text.  ``positions`` has one entry for each time the document is taken.
    ``targets`` are the options of ``source_targets``.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size"), F.xxhash64(text).alias("text_key"))
    sized = scratch.save(sized.withColumn("_order", F.xxhash64("doc_id", "text_key")).hint("rebalance"))
    sized = sized.withColumn("_slice", F.shiftrightunsigned("_order", 64 - (SLICES - 1).bit_length()))

    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("_slice_size"))
    sources = source_targets(slices.groupBy("source").agg(F.sum("_slice_size").alias("source_size")), **targets)
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_slice_size").over(earlier), F.lit(0)))
    slices = slices.alias("a").join(sources.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")))
    slices = scratch.save(
        slices.select(
            F.col("a.source").alias("_source"), F.col("_slice").alias("_in"), "_before", "source_size", "target", "_from", "_to"
        )
    )

    within = Window.partitionBy("source", "_slice").orderBy("_order", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("_ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(slices, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_in")))
    # A source without words has no passes.
    size, total, target = F.col("size"), F.nullif("source_size", F.lit(0)), F.nullif("target", F.lit(0.0))
    middle = F.col("_before") + F.col("_ahead") + size / 2
    passes = F.coalesce(F.floor(target / total), F.lit(0))
    rest = F.coalesce(target - passes * total, F.lit(0.0))
    placed = placed.withColumns({"_me": F.struct("source", "_order", "doc_id", "text_key"), "_rest": rest, "_last": F.coalesce(middle < rest, F.lit(False))})
    placed = _closer(scratch.save(placed))
    copies = F.when(size > 0, passes + F.col("_last").cast("int")).otherwise(0).cast("int")
    done = lambda k: F.least(F.lit(1.0), (k * total + middle) / target)
    positions = F.transform(F.sequence(F.lit(1), F.col("_copies")), lambda k: _position(done(k - 1)))
    return (
        placed.withColumn("_copies", copies)
        .withColumn("positions", F.when(F.col("_copies") > 0, positions).otherwise(F.array().cast("array<double>")))
        .select("doc_id", "size", "source_size", "target", (size * F.col("_copies")).alias("taken"), "source", "positions", "text_key")
        .withColumn("_first", F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0)))
        .repartitionByRange("_first", "doc_id")
        .sortWithinPartitions("_first", "doc_id")
        .drop("_first")
    )


def mixed(docs: DataFrame, scratch: Scratch, **targets) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they are taken, sorted by training position."""
    plan = training_plan(docs, scratch, **targets).where("taken > 0")
    # Rows repeated with the same id and text are one document here, with the positions of all.
    plan = plan.groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("positions")).alias("_positions"))
    plan = plan.select(F.struct("doc_id", "text_key").alias("_key"), "_positions")
    rows = docs.select(F.struct("*").alias("_row"), F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit("")))).alias("_key"))
    once = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return (
        rows.join(plan, "_key")
        .withColumn("_once", once)
        .where("_once = 1")
        .select("_row", "_key", F.explode("_positions").alias("_position"))
        .repartitionByRange("_position", "_key")
        .sortWithinPartitions("_position", "_key")
        .select("_row.*")
    )


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixes all ``documents`` with the default weights and schedules."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return training_plan(docs, Scratch(spark, "source-mix"))
