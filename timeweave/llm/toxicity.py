"""Toxicity scores from a factorization machine over hashed terms.

A term is a lower-cased run of letters and digits, or its first 4, 5 or 6 bytes, since
inflected and compound insults share a stem.  Each term is hashed to one of 2**20 buckets; a
document is the set of its buckets.  Besides a weight for each bucket the model learns a short vector
for each, whose products weigh pairs, such as an insult together with the mention of a group,
that a sum of separate weights misses.

Every bucket that ``LEAST_DOCUMENTS`` labelled documents hold can enter the model, and does if it
explains what the others leave open, alone or in a pair.  The model is fitted to at most ``SAMPLE_ROWS`` labelled documents, chosen by a
hash of their id; copies of a text count once.  Scores are probabilities: 0 to 1, for empty and null
texts as well.  A label that is null is ignored, and of contradicting labels the toxic one
holds.  Without any labels every score is 0.  Only the text is ever an input of a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeweave.llm.scratch import Scratch
from timeweave.llm.words import PUNCTUATION, slices, words
from timeweave.sources.tables import table_path

#: Labelled documents that the model is fitted to, at most.
SAMPLE_ROWS = 20_000
#: Labelled documents that must hold a bucket.
LEAST_DOCUMENTS = 5
#: Standard deviations by which a bucket's link must differ from chance, and times that buckets are added, at most.
SURE, ROUNDS = 5.0, 3
FACTORS = 4
#: Score from which a document counts as toxic.
TOXIC_FROM = 0.3
_BUCKET_BITS = 20
_STEMS = (4, 5, 6)


class Model(NamedTuple):
    bias: float
    #: Buckets in ascending order, with the weight and the factors of each.
    buckets: np.ndarray
    weights: np.ndarray
    factors: np.ndarray


def _terms(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every term of each text."""
    found = words(text, lower=True, between=PUNCTUATION)
    hashes = np.concatenate([found.hash, *map(found.beginnings, _STEMS)])
    return np.tile(found.row, 1 + len(_STEMS)), (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32)


def _distinct(row: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of row and bucket, each once, sorted."""
    both = np.unique((row.astype(np.int64) << _BUCKET_BITS) | bucket)
    return both >> _BUCKET_BITS, (both & ((1 << _BUCKET_BITS) - 1)).astype(np.int32)


def _term_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            row, bucket = _distinct(*_terms(part.column("text")))
            offsets = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            buckets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bucket))
            yield pa.record_batch([part.column("_toxic"), buckets], ["toxic", "buckets"])


def train(x: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 0.05, penalty: float = 5e-4) -> tuple:
    """Bias, weights and factors of a factorization machine for 0/1 features, by Adam on log loss."""
    share = min(max(y.mean(), 1e-3), 1 - 1e-3)
    start = 0.05 * np.random.default_rng(0).standard_normal((x.shape[1], FACTORS))
    values = [np.array([np.log(share / (1 - share))]), np.zeros(x.shape[1]), start]
    first, second = [0 * v for v in values], [0 * v for v in values]
    for step in range(1, steps + 1):
        bias, weights, factors = (v.astype(np.float32) for v in values)
        sums = x @ factors
        z = bias + x @ weights + ((sums**2).sum(1) - x @ (factors**2).sum(1)) / 2
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
        each = x.T @ error
        slopes = [error.sum(keepdims=True), each + penalty * weights, x.T @ (error[:, None] * sums) - each[:, None] * factors + penalty * factors]
        for v, m, s, slope in zip(values, first, second, slopes, strict=True):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope**2 - s)
            v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return float(values[0][0]), values[1], values[2]


def _sums(x: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each row, and the sums of its factors."""
    weights, factors = weights.astype(np.float32), factors.astype(np.float32)
    sums = x @ factors
    z = bias + x @ weights + ((sums**2).sum(1) - x @ (factors**2).sum(1)) / 2
    return 1 / (1 + np.exp(-np.clip(z, -30, 30))), sums


def grow(row: np.ndarray, feature: np.ndarray, y: np.ndarray, n: int) -> tuple:
    """Features in the model, its bias, and their weights and factors.

    Rows ``row`` have the features ``feature``.  All ``n`` features are tested against what the model still gets
    wrong, each by itself and next to what the model knows of the row.  Those whose link is ``SURE`` times
    as strong as chance explains join it, and it is fitted again, until there are no more.
    """
    def totals(values: np.ndarray) -> np.ndarray:
        """Sum of a value of each row, by feature; a part of the rows at a time keeps the memory small."""
        out = np.zeros(n)
        for start in range(0, len(row), 1 << 20):
            part = slice(start, start + (1 << 20))
            out += np.bincount(feature[part], values[row[part]], n)
        return out

    chosen, model = np.zeros(0, dtype=np.int64), (float(np.log(y.mean() / (1 - y.mean()))), np.zeros(0), np.zeros((0, FACTORS)))
    likely, sums = np.full(len(y), y.mean()), np.zeros((len(y), FACTORS))
    for _ in range(ROUNDS):
        telling = np.zeros(n, dtype=bool)
        for known in (np.ones(len(y)), *sums.T):
            telling |= np.abs(totals((y - likely) * known)) > SURE * np.sqrt(totals(likely * (1 - likely) * known**2)) + 1e-9
        telling[chosen] = True
        if telling.sum() == len(chosen):
            break
        chosen = np.flatnonzero(telling)
        x = np.zeros((len(y), len(chosen)), dtype=np.float32)
        held = np.flatnonzero(telling[feature])
        x[row[held], np.searchsorted(chosen, feature[held])] = 1
        model = train(x, y)
        likely, sums = _sums(x, *model)
    return chosen, *model


def _placed(rows: pa.Table, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and feature of each bucket that has a place, and the label of each row."""
    found, before = [], 0
    for held in rows.column("buckets").chunks:
        feature = place[held.flatten().to_numpy(zero_copy_only=False)]
        row = np.repeat(np.arange(before, before + len(held), dtype=np.int32), held.value_lengths().to_numpy(zero_copy_only=False))
        found.append((row[feature >= 0], feature[feature >= 0]))
        before += len(held)
    row, feature = (np.concatenate(x) for x in zip(*found, strict=True))
    return row, feature, rows.column("toxic").to_numpy().astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, scratch: Scratch) -> Model:
    """Fits the model to the texts of ``docs`` that ``labels`` (``doc_id, toxic``) covers."""
    sample = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.max(F.col("toxic").cast("int")).alias("_toxic"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(SAMPLE_ROWS)
    )
    # The sample is bounded by SAMPLE_ROWS, so its ids can be sent to every executor.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select("text", "_toxic")
    sets = scratch.save(rows.mapInArrow(_term_sets, "toxic int, buckets array<int>").hint("rebalance"))
    sets = sets.groupBy("buckets").agg(F.max("toxic").alias("toxic"))
    total, toxic = sets.agg(F.count("*"), F.coalesce(F.avg("toxic"), F.lit(0.0))).first()
    if not 0 < toxic < 1:
        none = np.zeros(0)
        return Model(-np.inf if toxic == 0 else np.inf, none.astype(np.int32), none, np.zeros((0, FACTORS)))
    common = sets.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().where(F.col("count") >= LEAST_DOCUMENTS)
    buckets = np.sort(common.select("bucket").toArrow().column("bucket").to_numpy())
    place = np.full(1 << _BUCKET_BITS, -1, dtype=np.int32)
    place[buckets] = np.arange(len(buckets))
    row, feature, y = _placed(sets.orderBy(F.xxhash64("buckets"), "buckets").toArrow(), place)
    chosen, *model = grow(row, feature, y, len(buckets))
    bias, weights, factors = model
    return Model(bias, buckets[chosen], weights, factors)


def scores(model: Model, text: pa.Array) -> np.ndarray:
    """Probability that each text is toxic."""
    place = np.full(1 << _BUCKET_BITS, -1, dtype=np.int32)
    place[model.buckets] = np.arange(len(model.buckets))
    row, bucket = _terms(text)
    known = place[bucket] >= 0
    row, bucket = _distinct(row[known], bucket[known])
    at = place[bucket]
    total = lambda values: np.bincount(row, values, len(text))
    z = model.bias + total(model.weights[at])
    for factor in model.factors.T:
        z = z + (total(factor[at]) ** 2 - total(factor[at] ** 2)) / 2
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-z))


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch([part.column("doc_id"), pa.array(scores(model, part.column("text")))], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: Model, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs`` that score lower than ``toxic_from``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(scores(model, part.column(part.schema.get_field_index("text"))) < toxic_from))

    return docs.mapInArrow(keep, docs.schema)


def held_out():
    """Marks the quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_on_training_labels(spark: SparkSession, docs: DataFrame, tables_dir: str) -> Model:
    """The model learned from the ``labels`` table, without the held-out documents."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return fit(docs, labels.where(~held_out()), Scratch(spark, "toxicity"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``: ``doc_id, held_out, score, predicted``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    scored = toxicity(docs, fit_on_training_labels(spark, docs, tables_dir))
    return scored.hint("rebalance").select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
