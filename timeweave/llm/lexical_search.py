"""Ranked lexical search over documents, with a K2-treap for each block of them.

A block is a grid of terms and documents.  Its cells hold the impact of a term in a document; a
quadtree over the grid leaves out empty squares and keeps the largest impact in each other one
(``Treap``).  A query follows the path of each of its terms down the tree, all for the same range
of documents.  The weighted impacts on those paths bound every score in the range, so ranges are
halved best first until no bound can beat the documents found.  The best documents of all blocks
are ranked at the end.

Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.  With N documents
that have terms, L terms in them, df documents that hold a term, tf the term's occurrences in a
document of n terms, a term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))`` and has the impact
``10**9 tf div (1000 tf + 8 m)``, where m is ``10 + 90 n N div L``.

A null text has no terms.  Documents with equal scores are ranked by ascending id, null ids last.  Rows
with equal ids are documents of their own; queries that are equal in id and text are one.  Terms
are told apart by 64-bit hashes.  Other columns may have any name; without documents or queries
the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from zstandard import ZstdCompressor, ZstdDecompressor

from timeweave.llm.scratch import Scratch
from timeweave.llm.words import PUNCTUATION, slices, words
from timeweave.sources.tables import table_path

#: Documents and filled cells of a block, about; one document is never cut.
BLOCK_ROWS, BLOCK_CELLS = 1 << 13, 1 << 19
#: Ranges of documents that are halved at once.
WIDTH = 256


def _spread(x: np.ndarray) -> np.ndarray:
    """Moves the bits of 32-bit numbers to the even places."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class Treap:
    """The quadtree of a grid, from its root down.

    ``inside`` has four bits for each square: whether its upper left, upper right, lower left and
    lower right quarters hold anything.  The set bits number the squares after the root.
    ``below`` is how much smaller a square's largest value is than that of the square around it.
    Both are compressed.
    """

    def __init__(self, height: int, top: int, inside: bytes, below: bytes):
        bits = np.unpackbits(np.frombuffer(ZstdDecompressor().decompress(inside), dtype=np.uint8))
        at = np.flatnonzero(bits)
        self.height = height
        self._quarter = np.full(len(bits), -1, dtype=np.int32)
        self._quarter[at] = np.arange(1, len(at) + 1)
        # One place more, at the end, for the square -1 that holds nothing.
        self.most = np.zeros(len(at) + 2, dtype=np.int64)
        self.most[0] = top
        less, around = np.frombuffer(ZstdDecompressor().decompress(below), dtype=np.int32), at // 4
        done = 1
        while done <= len(at):
            level = slice(done, int(np.searchsorted(around, done)) + 1)
            self.most[level] = self.most[around[level.start - 1 : level.stop - 1]] - less[level.start - 1 : level.stop - 1]
            done = level.stop

    def quarters(self, squares: np.ndarray, which: np.ndarray) -> np.ndarray:
        return np.where(squares < 0, -1, self._quarter[4 * squares + which])


def treap_of(row: np.ndarray, column: np.ndarray, value: np.ndarray) -> tuple[int, int, bytes, bytes]:
    """Arguments of ``Treap`` for the filled cells of a grid, each given once."""
    height = max(1, int(max(row.max(), column.max())).bit_length())
    code = (_spread(row) << np.uint64(1)) | _spread(column)
    order = np.argsort(code)
    code, most = code[order], value[order].astype(np.int32)
    bits, below = [], []
    for _ in range(height):
        around = code >> np.uint64(2)
        first = np.flatnonzero(np.append(True, around[1:] != around[:-1]))
        lengths = np.diff(np.append(first, len(code)))
        whole = np.maximum.reduceat(most, first)
        inside = np.zeros(4 * len(first), dtype=np.uint8)
        inside[4 * np.repeat(np.arange(len(first)), lengths) + (code & np.uint64(3)).astype(np.int64)] = 1
        bits.append(inside)
        below.append(np.repeat(whole, lengths) - most)
        code, most = around[first], whole
    pack = ZstdCompressor().compress
    return height, int(most[0]), pack(np.packbits(np.concatenate(bits[::-1])).tobytes()), pack(np.concatenate(below[::-1]).tobytes())


def best(treap: Treap, rows: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` columns with the largest weighted sums above 0 of some rows; equal sums by ascending column."""
    score, column = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    squares = np.zeros((1, len(rows)), dtype=np.int32)
    start, size = np.zeros(1, dtype=np.int64), np.array([treap.height])
    bound = np.array([int(weights.sum()) * int(treap.most[0])])
    while len(bound):
        order = np.lexsort((start, -bound))
        if len(score) == k:
            order = order[(bound[order] > score[-1]) | ((bound[order] == score[-1]) & (start[order] < column[-1]))]
        now, later = order[:WIDTH], order[WIDTH:]
        half = size[now] - 1
        lower = 2 * ((rows[None, :] >> half[:, None]) & 1)
        new = np.concatenate([treap.quarters(squares[now], lower), treap.quarters(squares[now], lower + 1)])
        new_start = np.concatenate([start[now], start[now] + (1 << half)])
        new_bound, new_size = treap.most[new] @ weights, np.tile(half, 2)
        single = (new_size == 0) & (new_bound > 0)
        score, column = np.append(score, new_bound[single]), np.append(column, new_start[single])
        first = np.lexsort((column, -score))[:k]
        score, column = score[first], column[first]
        more = (new_size > 0) & (new_bound > 0)
        squares = np.concatenate([squares[later], new[more]])
        start, size, bound = (np.append(old[later], found[more]) for old, found in ((start, new_start), (size, new_size), (bound, new_bound)))
    return column, score


class Counts(NamedTuple):
    """Numbers of documents with terms and of terms in them, and a table ``term, documents``."""

    documents: int
    terms: int
    table: DataFrame


def _cells(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and occurrences of each different term of each text, and the terms of each text."""
    found = words(text, lower=True, between=PUNCTUATION)
    terms, which = np.unique(found.hash, return_inverse=True)
    cell, times = np.unique(found.row * max(len(terms), 1) + which, return_counts=True)
    row, term = np.divmod(cell, max(len(terms), 1))
    return row, terms[term], times, np.bincount(found.row, minlength=len(text))


def count_terms(docs: DataFrame, scratch: Scratch) -> Counts:
    """Counts over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                _, term, _, sizes = _cells(part.column("text"))
                terms, documents = np.unique(term, return_counts=True)
                # A row without term has the totals.
                columns = [[*terms.view(np.int64).tolist(), None], np.append(documents, np.count_nonzero(sizes)), np.append(0 * documents, sizes.sum())]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["term", "documents", "terms"])

    found = docs.select("text").mapInArrow(run, "term bigint, documents bigint, terms bigint")
    found = scratch.save(found.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")))
    totals = found.where("term IS NULL").first()
    return Counts(*(totals[1:] if totals else (0, 0)), found.where("term IS NOT NULL").select("term", "documents"))


_BLOCK = "ids array<bigint>, terms binary, height int, top int, inside binary, below binary"


def _block(ids: pa.Array, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> pa.RecordBatch:
    """One row for a block: ids by column of the grid, terms by row, and the treap."""
    order = pc.sort_indices(ids, null_placement="at_end")
    column = np.empty(len(ids), dtype=np.int64)
    column[order.to_numpy()] = np.arange(len(ids))
    terms, which, documents = np.unique(term, return_inverse=True, return_counts=True)
    # Terms of many documents lie together, so that the squares of rare ones stay empty.
    frequent = np.argsort(-documents, kind="stable")
    place = np.empty(len(terms), dtype=np.int64)
    place[frequent] = np.arange(len(terms))
    height, top, inside, below = treap_of(place[which], column[row], impact)
    columns = [pa.array([ids.take(order).to_pylist()], pa.list_(pa.int64())), pa.array([terms[frequent].tobytes()]), pa.array([height], pa.int32()), pa.array([top], pa.int32())]
    return pa.record_batch([*columns, pa.array([inside]), pa.array([below])], ["ids", "terms", "height", "top", "inside", "below"])


def build_blocks(docs: DataFrame, counts: Counts) -> DataFrame:
    """The index: one row for each block of documents that lie together in ``docs``."""
    documents, terms = counts.documents, counts.terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        rows = cells = 0
        for batch in batches:
            for part in slices(batch):
                row, term, times, sizes = _cells(part.column("text"))
                if rows + part.num_rows > BLOCK_ROWS or cells + len(row) > BLOCK_CELLS:
                    yield from whole(held)
                    held, rows, cells = [], 0, 0
                if len(row):
                    m = 10 + 90 * sizes[row] * documents // terms
                    held.append((part.column("doc_id"), row + rows, term, 10**9 * times // (1000 * times + 8 * m)))
                    rows, cells = rows + part.num_rows, cells + len(row)
        yield from whole(held)

    def whole(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        if held:
            ids, *numbers = zip(*held, strict=True)
            yield _block(pa.concat_arrays(ids), *map(np.concatenate, numbers))

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, _BLOCK)


def weighted_terms(queries: DataFrame, counts: Counts) -> DataFrame:
    """``query, item_id, terms, weights``: a row for each query that shares a term with some document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, term, _, _ = _cells(part.column("text"))
                yield pa.record_batch([*(part.column(c).take(pa.array(row)) for c in ("query", "item_id")), pa.array(term.view(np.int64))], ["query", "item_id", "_term"])

    kind = queries.schema["item_id"].dataType.simpleString()
    text = queries.select(F.xxhash64("item_id", "text").alias("query"), "item_id", "text").dropDuplicates(["query"])
    terms = text.mapInArrow(run, f"query bigint, item_id {kind}, _term bigint").join(counts.table, F.col("_term") == F.col("term"))
    weight = F.floor(1000 * F.log((2.0 * counts.documents + 2) / (2.0 * F.col("documents") + 1)))
    found = terms.groupBy("query").agg(F.first("item_id").alias("item_id"), F.collect_list(F.struct("term", weight.alias("weight"))).alias("_terms"))
    return found.select("query", "item_id", F.col("_terms.term").alias("terms"), F.col("_terms.weight").alias("weights"))


def search(blocks: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of ``blocks`` for each weighted query.

    Blocks and queries should be written tables.  Every task holds one block, or a few, and the queries.
    """

    def run(blocks: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        for b in range(blocks.num_rows):
            block = blocks.slice(b, 1)
            treap = Treap(*(block.column(c)[0].as_py() for c in ("height", "top", "inside", "below")))
            ids = block.column("ids").combine_chunks().flatten()
            terms = np.frombuffer(block.column("terms")[0].as_buffer(), dtype=np.uint64)
            order = np.argsort(terms)
            for q in range(queries.num_rows):
                wanted, weights = (np.array(queries.column(c)[q].as_py(), dtype=np.int64) for c in ("terms", "weights"))
                wanted = wanted.view(np.uint64)
                at = np.minimum(np.searchsorted(terms, wanted, sorter=order), len(terms) - 1)
                hit = terms[order[at]] == wanted
                column, score = best(treap, order[at[hit]], weights[hit], k)
                names = [queries.column(c).slice(q, 1).combine_chunks().take(pa.array(np.zeros(len(column), dtype=np.int64))) for c in ("query", "item_id")]
                out.append(pa.record_batch([*names, ids.take(pa.array(column)), pa.array(score)], schema))
        return pa.Table.from_batches(out, schema)

    kind = queries.schema["item_id"]
    schema = pa.schema([("query", pa.int64()), ("item_id", to_arrow_type(kind.dataType)), ("doc_id", pa.int64()), ("score", pa.int64())])
    parts = max(1, blocks.count())
    dealt = blocks.withColumn("part", F.pmod(F.xxhash64("terms", "ids"), F.lit(parts)))
    everywhere = queries.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    found = dealt.groupBy("part").cogroup(everywhere.groupBy("part")).applyInArrow(run, f"query bigint, item_id {kind.dataType.simpleString()}, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def run_lexical_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best ``documents`` for each item of ``benchmark``."""
    scratch = Scratch(spark, "lexical-search")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    counts = count_terms(docs, scratch)
    queries = weighted_terms(spark.read.parquet(table_path(tables_dir, "benchmark")), counts)
    return search(scratch.save(build_blocks(docs, counts)), scratch.save(queries))
