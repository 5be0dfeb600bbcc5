"""Quality rules: a likelihood ratio of hashed n-grams, next to fixed rules on words and lines.

An n-gram is a run of ``GRAM`` bytes, hashed to one of 2**18 buckets.  Two multinomials are
compared: that of trusted documents, learned from at most ``SAMPLE_ROWS`` rows that labels call
good, and that of the whole corpus.  A bucket weighs the logarithm of how often trusted texts
hold it over how often the corpus lets one expect, both with ``PRIOR`` added, so that rare n-grams weigh
little.  A text's score is the mean weight of its n-grams.  Texts that score less than ``LEAST_SCORE`` are
rejected, at every size of the corpus by the same rule.  Weights are whole numbers of
``1 / UNIT``, so that scores do not depend on how the texts are dealt out.

Fixed rules reject texts with fewer than ``LEAST_WORDS`` words, or with more than half of their words in
runs of three words that the text repeats.

A null text has no words.  Ids may be null or repeated, other columns may have any name; labels
that are null or contradict each other count as not good.  Without trusted texts only the fixed rules
apply.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeweave.llm.scratch import Scratch
from timeweave.llm.words import SPACE, Words, mix, slices, text_buffer, words
from timeweave.sources.tables import table_path

GRAM, BUCKET_BITS = 4, 18
#: Trusted documents that are learned from, at most.
SAMPLE_ROWS = 20_000
PRIOR, LEAST_SCORE, UNIT = 20.0, -0.1, 1 << 20
LEAST_WORDS = 50
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a value for each byte, by text."""
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[offsets])


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram that starts at each byte, and whether it lies within one text."""
    code = np.zeros(len(data), dtype=np.uint32)
    for i in range(min(GRAM, len(data))):
        code[: len(data) - i] |= data[i:].astype(np.uint32) << np.uint32(8 * i)
    inside = np.ones(len(data), dtype=bool)
    for i in range(1, GRAM):
        last = offsets[1:] - i
        inside[last[last >= offsets[:-1]]] = False
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), inside


def _repeated(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    """How many rows of the same text have each row's value."""
    _, which, times = np.unique(mix(value ^ mix(row.astype(np.uint64))), return_inverse=True, return_counts=True)
    return times[which]


def _duplicate_lines(found: Words, offsets: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line, by text."""
    n = len(offsets) - 1
    breaks = np.flatnonzero(found.data == 10)
    start, end = np.sort(np.append(offsets[:-1], breaks + 1)), np.sort(np.append(breaks, offsets[1:]))
    row = np.repeat(np.arange(n), 1 + _per_text(found.data == 10, offsets))
    filled = np.searchsorted(found.start, start) < np.searchsorted(found.start, end)
    row, lines = row[filled], found.runs.hash(start[filled], end[filled])
    different = np.unique(mix(lines ^ mix(row.astype(np.uint64))), return_index=True)[1]
    return np.bincount(row, minlength=n) - np.bincount(row[different], minlength=n)


def rule_counts(text: pa.Array) -> list[np.ndarray]:
    """For each text: words, their characters, symbols, repeated lines, and words in repeated runs of three."""
    found, (data, offsets), n = words(text), text_buffer(text.fill_null("")), len(text)
    chars = ~SPACE[data] & ((data & 0xC0) != 0x80)
    m = max(0, len(found.row) - 2)
    run = found.row[:m] == found.row[2:]
    three = mix(mix(found.hash[:m]) + found.hash[1 : m + 1]) + found.hash[2:]
    twice = np.flatnonzero(run)[_repeated(found.row[:m][run], three[run]) > 1]
    held = np.zeros(len(found.row), dtype=bool)
    for i in range(3):
        held[twice + i] = True
    return [np.bincount(found.row, minlength=n), _per_text(chars, offsets), _per_text(SYMBOLS[data], offsets), _duplicate_lines(found, offsets), np.bincount(found.row[held], minlength=n)]


def learn(docs: DataFrame, labels: DataFrame, scratch: Scratch) -> np.ndarray | None:
    """Weight of each bucket; ``labels`` has ``doc_id, quality``.  None without trusted texts."""
    good = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_id")).agg(F.min(F.coalesce("quality", F.lit(0))).alias("_good"))
    good = good.where("_good = 1").orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_ROWS).select("_id")
    # At most SAMPLE_ROWS ids are sent to every executor.
    marked = docs.select("doc_id", "text").join(F.broadcast(good), F.col("doc_id") == F.col("_id"), "left").select("text", F.isnotnull("_id").alias("good"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, trusted = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_buffer(part.column("text").fill_null(""))
                bucket, inside = grams(data, offsets)
                every += np.bincount(bucket[inside], minlength=len(every))
                inside &= np.repeat(part.column("good").to_numpy(zero_copy_only=False), np.diff(offsets))
                trusted += np.bincount(bucket[inside], minlength=len(every))
        held = np.flatnonzero(every)
        yield pa.record_batch([pa.array(held), pa.array(every[held]), pa.array(trusted[held])], ["bucket", "n", "good"])

    counts = marked.mapInArrow(run, "bucket bigint, n bigint, good bigint").groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    counts = scratch.save(counts).toArrow()
    every, trusted = np.zeros((2, 1 << BUCKET_BITS))
    for total, name in ((every, "n"), (trusted, "good")):
        total[counts.column("bucket").to_numpy()] = counts.column(name).to_numpy()
    if not trusted.any():
        return None
    weights = np.log((trusted + PRIOR) / (every * (trusted.sum() / every.sum()) + PRIOR))
    return np.round(weights * UNIT).astype(np.int32)


def scores(text: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each text's n-grams; 0 for texts too short to have any."""
    data, offsets = text_buffer(text.fill_null(""))
    bucket, inside = grams(data, offsets)
    return _per_text(np.where(inside, weights[bucket], 0), offsets) / np.maximum(_per_text(inside, offsets), 1) / UNIT


def judged(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """Every row's ``doc_id``, counts, ``score``, ``base_failed`` and ``kept``."""
    weights = np.zeros(1 << BUCKET_BITS, dtype=np.int32) if weights is None else weights
    # One number for each bucket.
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text = part.column("text")
                yield pa.record_batch([part.column("doc_id"), *map(pa.array, rule_counts(text)), pa.array(scores(text, shared.value))], ["doc_id", *_COUNTS, "score"])

    rows = docs.select("doc_id", "text")
    columns = ", ".join(f"{c} bigint" for c in _COUNTS)
    found = rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {columns}, score double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= LEAST_SCORE))


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all ``documents``, with the texts that ``labels`` calls good as the target."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return judged(docs, learn(docs, labels, Scratch(spark, "quality")))
