"""Probability of documents under a unigram model of subwords.

The pieces of an existing SentencePiece vocabulary can split a word in many ways.  A forward
recursion in log space adds up the probabilities of all of them, so a text's probability does
not hang on one segmentation.  No piece reaches over the start of a word: the probability of a
text is the product over its words and its end.  Scores of a unigram vocabulary are used as
they are; those of a BPE vocabulary only rank its merges, so the frequency of each piece in the
training texts takes their place.  Characters that no piece covers are spelled in bytes.

Next to it stands a base score, which counts whole words: the sum over a text's words and its
end of log10((c + 1) / (N + V + 1)), where c is how often the training texts hold the word, N
their number of words and ends, and V how many of them are different.

Words are runs of characters other than space and U+0009 to U+000D, with A-Z lower-cased.
Every different word of the corpus is scored once.  Words that make up at least one in
``COMMON`` of all words, hence ``COMMON`` words at most, are sent to every executor; all others
are looked up by a join.  A null text counts as empty and has only its end; ids may be null or
repeated.  Words are told apart by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timeweave.llm.scratch import Scratch
from timeweave.llm.sentencepiece import MARKER, default_model, piece_counts, read_model
from timeweave.llm.words import ragged, slices, words
from timeweave.sources.tables import table_path

COMMON = 1 << 19
#: Bytes of text whose words are taken apart at once.
SLICE = 1 << 19


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Runs of bytes as an Arrow column."""
    lengths = end - start
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[ragged(start, lengths)]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, SLICE):
            found = words(part.column("text"), lower=True)
            train = part.column("train").to_numpy(zero_copy_only=False)[found.row]
            _, first, which = np.unique(found.hash, return_index=True, return_inverse=True)
            n, seen = np.bincount(which, train, len(first)), np.bincount(which, minlength=len(first))
            columns = [_strings(found.data, found.start[first], found.end[first]), pa.array(n.astype(np.int64)), pa.array(seen)]
            yield pa.record_batch(columns, ["word", "n", "seen"])


def word_log10(word: str, pieces: dict[str, float], spelled: np.ndarray, longest: int) -> float:
    """Log10 of the summed probability of all ways to split a word, which starts with the marker.

    ``spelled`` has the log probability of each byte.
    """
    ahead = [-math.inf] * (len(word) + 1)
    ahead[0] = 0.0

    def add(at: int, value: float) -> None:
        more, less = max(ahead[at], value), min(ahead[at], value)
        ahead[at] = more + math.log1p(math.exp(less - more))

    for i in range(len(word)):
        if word[i] not in pieces:
            add(i + 1, ahead[i] + sum(spelled[b] for b in word[i].encode()))
        for j in range(i + 1, min(len(word), i + longest) + 1):
            piece = pieces.get(word[i:j])
            if piece is not None:
                add(j, ahead[i] + piece)
    return ahead[-1] / math.log(10)


def _piece_weights(lexicon: DataFrame, model_file: str, ends: int) -> tuple[dict[str, float], np.ndarray, float]:
    """Natural log probability of each piece, of each byte, and of a text's end."""
    with open(model_file, "rb") as file:
        model = read_model(file.read())
    # One row for each piece of the vocabulary, at most.
    counts = {r.piece: r.n for r in piece_counts(lexicon.where("n > 0"), model_file).groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    total = sum(counts.values()) + ends + (len(model["pieces"]) + 1) / 2
    pieces, spelled = {}, np.full(256, math.log(0.5 / total))
    for i, (piece, score, kind) in enumerate(model["pieces"]):
        weight = score if model["kind"] == 1 else math.log((counts.get(i, 0) + 0.5) / total)
        if kind == 6:
            spelled[int(piece[3:5], 16)] = weight
        elif kind == 1 and MARKER not in piece[1:]:
            pieces[piece] = weight
    return pieces, spelled, math.log((ends + 0.5) / total)


def _score_words(lexicon: DataFrame, pieces: dict[str, float], spelled: np.ndarray) -> DataFrame:
    """``hash, n, seen, log10`` of every word."""
    longest = max(map(len, pieces))
    shared = lexicon.sparkSession.sparkContext.broadcast((pieces, spelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, spelled = shared.value
        for batch in batches:
            word = batch.column("word")
            score = [word_log10(MARKER + w, pieces, spelled, longest) for w in word.to_pylist()]
            hashes = words(word).hash.view(np.int64)
            yield pa.record_batch([pa.array(hashes), batch.column("n"), batch.column("seen"), pa.array(score, pa.float64())], ["hash", "n", "seen", "log10"])

    return lexicon.mapInArrow(run, "hash bigint, n bigint, seen bigint, log10 double")


def _score_texts(docs: DataFrame, common: pa.Table) -> DataFrame:
    """For each text a row with the sums over its common words, and one for each other word in it."""
    order = np.argsort(common.column("hash").to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast([common.column(c).to_numpy()[order] for c in ("hash", "n", "log10")])
    names = ["row", "doc_id", "hash", "times", "n_tokens", "n_known", "base", "log10"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, log10 = shared.value
        base = np.log10(n + 1.0)
        for batch in batches:
            for part in slices(batch, SLICE):
                found, size = words(part.column("text"), lower=True), part.num_rows
                hashes = found.hash.view(np.int64)
                at = np.searchsorted(known, hashes)
                at[at == len(known)] = 0
                hit = known[at] == hashes if len(known) else np.zeros(len(hashes), dtype=bool)
                row, at = found.row[hit], at[hit]
                total = lambda values: np.bincount(row, values, size).astype(float)
                sums = [np.bincount(found.row, minlength=size), total(n[at] > 0).astype(np.int64), total(base[at]), total(log10[at])]
                none = np.zeros(size, dtype=np.int64)
                # The hash of a text's own row matches no word, and would count no times if it did.
                yield pa.record_batch([part.column("row"), part.column("doc_id"), part.column("row"), pa.array(none), *map(pa.array, sums)], names)
                rare, times = np.unique(np.stack([found.row[~hit], hashes[~hit]]), axis=1, return_counts=True) if not hit.all() else (np.zeros((2, 0), dtype=np.int64), np.zeros(0, dtype=np.int64))
                none = np.zeros(len(times), dtype=np.int64)
                columns = [part.column("row").take(pa.array(rare[0])), pa.nulls(len(times), part.column("doc_id").type), *map(pa.array, (rare[1], times, none, none, none * 0.0, none * 0.0))]
                yield pa.record_batch(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"row bigint, doc_id {kind}, hash bigint, times bigint, n_tokens bigint, n_known bigint, base double, log10 double")


def score(docs: DataFrame, train: Column, model_file: str, scratch: Scratch) -> DataFrame:
    """Scores every row of ``docs`` by what the rows marked by ``train`` teach.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``; both scores are log10.
    """
    docs = docs.select("doc_id", "text", train.alias("train"))
    lexicon = docs.select("text", "train").mapInArrow(_count_words, "word string, n bigint, seen bigint")
    lexicon = scratch.save(lexicon.groupBy("word").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")))
    ends = docs.where("train").count()
    sums = lexicon.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.coalesce(F.sum("seen"), F.lit(0))).first()
    tokens, different = sums[0] + ends, sums[1] + (ends > 0)
    pieces, spelled, end = _piece_weights(lexicon, model_file, ends)
    scored = scratch.save(_score_words(lexicon, pieces, spelled))
    scratch.drop(lexicon)
    common = scored.where(F.col("seen") * COMMON >= sums[2]).select("hash", "n", "log10").toArrow()
    rare = scored.where(F.col("seen") * COMMON < sums[2]).select(F.col("hash").alias("_hash"), F.col("n").alias("_n"), F.col("log10").alias("_log10"))
    texts = _score_texts(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), common)
    times, n = F.col("times"), F.coalesce("_n", F.lit(0))
    return (
        texts.join(rare, F.col("hash") == F.col("_hash"), "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            (F.sum("n_tokens") + 1).alias("n_tokens"),
            (F.sum(F.col("n_known") + F.when(n > 0, times).otherwise(0)) + int(ends > 0)).alias("n_known"),
            F.sum(F.col("base") + times * F.log10(n + F.lit(1.0))).alias("_base"),
            F.sum(F.col("log10") + times * F.coalesce("_log10", F.lit(0.0))).alias("_log10"),
        )
        .select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(tokens).cast("bigint").alias("train_tokens"),
            (F.col("_base") + math.log10(ends + 1) - F.col("n_tokens") * math.log10(tokens + different + 1)).alias("base_score"),
            (F.col("_log10") + end / math.log(10)).alias("score"),
        )
    )


def held_out() -> Column:
    """Marks the seventh of documents that the model never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def run_subword_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of all ``documents``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    scored = score(docs, ~held_out(), default_model(), Scratch(spark, "subword-model"))
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
