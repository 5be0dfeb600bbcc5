"""Documents that share most of their word sequences, found with a MinHash LSH forest.

A text is the set of its shingles of five words; texts with fewer words are one shingle.  Two
texts are linked if the Jaccard similarity of their sets is 0.8 or more.

1. Each of ``TREES`` tries holds a signature of ``DEPTH`` MinHash values of every text.  Texts below
   the same node, that is with the same prefix, are candidates.
2. ``SAMPLE`` texts are compared with all others exactly, in the pass that makes the signatures.
   Starting from whole signatures, the prefix is shortened until links as similar as those that
   this finds share one in some trie with probability ``RECALL``.
3. Candidates are brought together by the connected components of their shared prefixes, so
   that each text's shingles travel once.  The texts of a large component are laid out in the order of
   the first trie and cut into blocks; two blocks are compared if some prefix occurs in both.
4. Within them the exact similarity of every pair is computed, also of those that share no
   prefix themselves.  Classes are the components of the links found so.  Only counts and spanning
   links leave a task, never all pairs, so large groups of near copies are no burden.

Identical texts are one text here and count as linked.  Texts without words (empty or null
ones as well) are linked to identical texts only.  Words are told apart by 64-bit hashes,
shingles by 32 bits within a component.  Ids may be null or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timeweave.llm.components import connected_components
from timeweave.llm.scratch import Scratch
from timeweave.llm.words import mix, ragged, slices, words
from timeweave.operators.scans import number
from timeweave.sources.tables import table_path

SHINGLE, THRESHOLD, RECALL = 5, 0.8, 0.9998
TREES, DEPTH = 32, 10
#: Texts by which the length of prefixes is chosen.
SAMPLE = 256
#: Texts of a component that one task compares with each other or with as many others.
BLOCK = 1024


def shingles(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each shingle of each text, by row."""
    found = words(text)
    n = len(found.row)
    total, inside = np.zeros(n, dtype=np.uint64), np.ones(n, dtype=bool)
    for i in range(SHINGLE):
        inside = np.zeros(n, dtype=bool)
        inside[: max(0, n - i)] = found.row[i:] == found.row[: max(0, n - i)]
        value = np.zeros(n, dtype=np.uint64)
        value[inside] = found.hash[i:][inside[: max(0, n - i)]]
        total = total * np.uint64(0xD6E8FEB86659FD93) + value
    # A text that is too short for a whole shingle keeps the one that starts with its first word.
    first = np.append(True, found.row[1:] != found.row[:-1])[:n]
    keep = inside | (first & (np.bincount(found.row)[found.row] < SHINGLE)) if n else inside
    return found.row[keep], mix(total[keep])


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """16 bits of each MinHash value: one row for each text, whose shingles begin at ``first``, by trie and depth."""
    odd = np.random.default_rng(7).integers(1 << 63, size=(TREES, DEPTH, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(first), TREES, DEPTH), dtype=np.uint16)
    for tree in range(TREES if len(first) else 0):
        for depth, (times, plus) in enumerate(odd[tree]):
            out[:, tree, depth] = mix(np.minimum.reduceat(hashes * times + plus, first)) >> np.uint64(48)
    return out


class Sample:
    """Texts that are compared with all others, as an index of their shingles."""

    def __init__(self, keys: list[int], sets: list[np.ndarray]):
        self.keys, self.sizes = np.array(keys, dtype=np.int64), np.array([len(s) for s in sets], dtype=np.int64)
        flat = np.concatenate([np.zeros(0, dtype=np.uint64), *sets])
        order = np.argsort(flat, kind="stable")
        self._values, self._owner = flat[order], np.repeat(np.arange(len(sets)), self.sizes)[order]

    def links(self, keys: np.ndarray, row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, text of the sample, and similarity in percent of each link.

        ``keys`` has the hash of each text, ``row`` and ``hashes`` its shingles.
        """
        hit = np.unique(row[np.isin(hashes, self._values)])
        here = np.isin(row, hit)
        # The distinct shingles of the texts that share any with the sample.
        order = np.lexsort((hashes[here], row[here]))
        row, hashes = row[here][order], hashes[here][order]
        new = np.append(True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1]))[: len(row)]
        row, hashes = row[new], hashes[new]
        sizes = np.bincount(row, minlength=len(keys))
        low, high = np.searchsorted(self._values, hashes), np.searchsorted(self._values, hashes, side="right")
        pair = np.repeat(row, high - low) * max(1, len(self.keys)) + self._owner[ragged(low, high - low)]
        pair, both = np.unique(pair, return_counts=True)
        row, of = np.divmod(pair, max(1, len(self.keys)))
        alike = both / (sizes[row] + self.sizes[of] - both)
        near = (alike >= THRESHOLD - 1e-9) & (keys[row] != self.keys[of])
        return row[near], of[near], np.floor(100 * alike[near] + 1e-6).astype(np.int64)


def take_sample(rows: DataFrame) -> Sample:
    """The ``SAMPLE`` texts with the smallest hashes; ``rows`` has ``text, text_key``."""
    keys = [r.text_key for r in rows.select("text_key").distinct().orderBy("text_key").limit(SAMPLE).collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, hashes = shingles(part.column("text"))
                sets = [np.unique(hashes[row == i]).tobytes() for i in range(part.num_rows)]
                yield pa.record_batch([part.column("text_key"), pa.array(sets, pa.binary())], ["text_key", "shingles"])

    last = keys[-1] if keys else 0
    chosen = rows.where(F.col("text_key") <= last).dropDuplicates(["text_key"]).select("text_key", "text")
    found = {r.text_key: np.frombuffer(r.shingles, dtype=np.uint64) for r in chosen.mapInArrow(run, "text_key bigint, shingles binary").collect()}
    found = {k: v for k, v in sorted(found.items()) if len(v)}
    return Sample(list(found), list(found.values()))


_SIGNED = "text_key bigint, doc_id bigint, forest binary, sampled array<int>"


def _plant(sample: Sample):
    """The signatures of each text, and for each of its links to the sample 101 times the text there plus the percentage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, hashes = shingles(part.column("text"))
                rows, first = np.unique(row, return_index=True)
                signed = np.zeros((part.num_rows, TREES, DEPTH), dtype=np.uint16)
                signed[rows] = signatures(hashes, first)
                forest = [None] * part.num_rows
                for i in rows:
                    forest[i] = signed[i].tobytes()
                linked, of, alike = sample.links(part.column("text_key").to_numpy(), row, hashes)
                offsets = np.searchsorted(linked, np.arange(part.num_rows + 1)).astype(np.int32)
                sampled = pa.ListArray.from_arrays(pa.array(offsets), pa.array((of * 101 + alike).astype(np.int32)))
                yield pa.record_batch([part.column("text_key"), part.column("doc_id"), pa.array(forest, pa.binary()), sampled], ["text_key", "doc_id", "forest", "sampled"])

    return run


def prefix_length(texts: DataFrame) -> int:
    """The longest prefix that the links of a text of the sample share in some trie with probability ``RECALL``, on average.

    One text whose links lie right at the threshold counts as well, since a sample can miss rare ones.
    """
    found = texts.select(F.explode("sampled").alias("link")).groupBy("link").count().collect()
    of, percent = np.divmod(np.array([r.link for r in found], dtype=np.int64), 101)
    of, percent = np.append(of + 1, 0), np.append(percent, 100 * THRESHOLD)
    times = np.array([*(r["count"] for r in found), 1])
    length = DEPTH
    while length > 1:
        missed = (1 - (percent / 100) ** length) ** TREES
        if np.mean(np.bincount(of, missed * times)[np.unique(of)] / np.bincount(of, times)[np.unique(of)]) <= 1 - RECALL:
            break
        length -= 1
    return length


def _shingle_sets(text: pa.Array) -> pa.Array:
    """The distinct shingles of each text, sorted, as little-endian 32-bit numbers."""

    def sets(text: pa.Array) -> pa.Array:
        row, hashes = shingles(text)
        both = np.unique((row.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))
        offsets = np.searchsorted(both >> np.uint64(32), np.arange(len(text) + 1)) * 4
        data = (both & np.uint64(0xFFFFFFFF)).astype("<u4")
        return pa.BinaryArray.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])

    parts = [sets(part.column("text")) for part in slices(pa.record_batch([text], ["text"]))]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


def _overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each of ``a`` shares with each of ``b``."""
    out = np.zeros((len(a), len(b)), dtype=np.float32)
    shared = np.intersect1d(np.unique(np.concatenate(a)), np.unique(np.concatenate(b)), assume_unique=True)

    def table(sets: list[np.ndarray], values: np.ndarray) -> np.ndarray:
        flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(values, flat), len(values) - 1)
        hit = values[at] == flat
        held = np.zeros((len(sets), len(values)), dtype=np.float32)
        held[row[hit], at[hit]] = 1
        return held

    for start in range(0, len(shared), 8192):
        values = shared[start : start + 8192]
        out += table(a, values) @ table(b, values).T
    return out


def _linked(a: pa.RecordBatch, b: pa.RecordBatch) -> np.ndarray:
    """Which texts of ``a`` and ``b`` are similar enough, whether or not they share a prefix themselves."""
    sets = [[np.frombuffer(s, dtype="<u4") for s in x.column("shingles").to_pylist()] for x in (a, b)]
    if not all(sets):
        return np.zeros((len(sets[0]), len(sets[1])), dtype=bool)
    sizes = [np.array([len(s) for s in x], dtype=np.float32) for x in sets]
    both = _overlaps(*sets)
    either = sizes[0][:, None] + sizes[1][None, :] - both
    return both >= np.float32(THRESHOLD) * either - np.float32(1e-3)


def _least_reached(near: np.ndarray, names: np.ndarray) -> np.ndarray:
    """For each node of a graph the smallest name in its component."""
    least = names.copy()
    waiting = np.ones(len(names), dtype=bool)
    for start in np.argsort(names):
        if waiting[start]:
            group = edge = np.arange(len(names)) == start
            while edge.any():
                edge = near[edge].any(0) & ~group
                group = group | edge
            least[group] = names[start]
            waiting &= ~group
    return least


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads groups of rows that lie together; gives each text's links and a smaller text it is linked to."""

    def compared(group: pa.RecordBatch) -> pa.RecordBatch:
        left = np.array(group.column("side").to_numpy() == 0)
        names, copies = group.column("text_key").to_numpy(), group.column("copies").to_numpy()
        a, b = group.filter(pa.array(left)), group.filter(pa.array(~left))
        near = np.zeros((len(names), len(names)), dtype=bool)
        if b.num_rows:
            found = _linked(a, b)
            near[np.ix_(np.flatnonzero(left), np.flatnonzero(~left))] = found
            near |= near.T
        else:
            near = _linked(a, a)
            np.fill_diagonal(near, False)
        columns = [names, _least_reached(near, names), near @ copies]
        return pa.record_batch([pa.array(c) for c in columns], ["text_key", "least", "links"])

    held: list[pa.RecordBatch] = []
    name = None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("component", "i", "j")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if start == stop:
                continue
            if held and name != tuple(keys[:, start]):
                yield compared(pa.Table.from_batches(held).combine_chunks().to_batches()[0])
                held = []
            name = tuple(keys[:, start])
            held.append(batch.slice(start, stop - start))
    if held:
        yield compared(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def _key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def similar_texts(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``text_key, class_id, links, copies`` of every different text of ``docs``.

    ``text_key`` is the 64-bit hash of the text, ``class_id`` the smallest ``doc_id`` in its
    connected component of links, ``links`` the rows with other texts that it is linked to.
    """
    rows = docs.select("text", _key().alias("text_key"), F.col("doc_id").cast("bigint").alias("doc_id"))
    # Ids within a struct match even if they are null.
    one = F.struct("text_key", "doc_id").alias("_one")
    sample = take_sample(rows)
    texts = rows.mapInArrow(_plant(sample), _SIGNED)
    texts = texts.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("forest").alias("forest"), F.first("sampled").alias("sampled")
    )
    texts = scratch.save(texts)

    length = prefix_length(texts)
    below = lambda tree: F.xxhash64(tree, F.substring("forest", 2 * DEPTH * tree + 1, F.lit(2 * length)))
    nodes = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), below)
    places = texts.where("forest IS NOT NULL").select("text_key", F.explode(nodes).alias("prefix"))
    shared = places.groupBy(F.col("prefix").alias("_prefix")).agg(F.min("text_key").alias("b"), F.count("*").alias("n")).where("n > 1")
    edges = places.join(shared, F.col("prefix") == F.col("_prefix")).select(F.col("text_key").alias("a"), "b")
    found = connected_components(edges, scratch)
    found = found.union(found.select("root", "root").distinct())
    sizes = found.groupBy(F.col("root").alias("component")).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    found = found.join(sizes, F.col("root") == F.col("component")).select(F.col("node").alias("_node"), "component", "blocks")
    found = scratch.save(found)

    # Large components: blocks in the order of the first trie, and the pairs of blocks that share a prefix.
    order = F.concat(F.hex(F.substring("forest", F.lit(1), F.lit(2 * DEPTH))), F.hex("text_key")).alias("_order")
    large = found.where("blocks > 1").join(texts.select("text_key", order), F.col("_node") == F.col("text_key"))
    large = number(large.select("_node", "component", "_order"), ["component"], "_order", "_at")
    blocks = scratch.save(large.select(F.col("_node").alias("_in"), "component", F.floor(F.col("_at") / BLOCK).alias("_block")))
    shared = places.join(blocks, F.col("text_key") == F.col("_in")).groupBy("component", "prefix").agg(F.collect_set("_block").alias("_blocks"))
    pairs = shared.select("component", "_blocks", F.explode("_blocks").alias("i")).select("component", "i", F.explode("_blocks").alias("j")).where("i <= j").distinct()
    sides = F.when(F.col("i") == F.col("j"), F.array(F.struct(F.col("i").alias("b"), F.lit(0).alias("side")))).otherwise(
        F.array(F.struct(F.col("i").alias("b"), F.lit(0).alias("side")), F.struct(F.col("j").alias("b"), F.lit(1).alias("side")))
    )
    targets = scratch.save(pairs.select(F.col("component").alias("_of"), "i", "j", F.inline(sides)))

    # One row for each text: copies are left out before texts are moved.
    candidates = texts.join(found, F.col("text_key") == F.col("_node")).select(one, "copies", "component", "blocks")
    sets = rows.select(one, "text_key", "text").join(candidates, "_one").dropDuplicates(["_one"])
    sets = sets.select("text_key", "copies", "component", "blocks", F.arrow_udf(_shingle_sets, "binary")("text").alias("shingles"))
    columns = ["component", "i", "j", "side", "text_key", "copies", "shingles"]
    zero = F.lit(0).cast("bigint")
    small = sets.where("blocks = 1").withColumns({"i": zero, "j": zero, "side": F.lit(0)}).select(*columns)
    placed = scratch.save(sets.where("blocks > 1")).join(blocks.drop("component"), F.col("text_key") == F.col("_in"))
    spread = placed.join(targets, (F.col("component") == F.col("_of")) & (F.col("_block") == F.col("b"))).select(*columns)
    pairs = small.unionByName(spread)
    dealt = pairs.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j")
    links = scratch.save(dealt.mapInArrow(_compare, "text_key bigint, least bigint, links bigint"))
    classes = connected_components(links.select(F.col("text_key").alias("a"), F.col("least").alias("b")), scratch)
    links = links.groupBy(F.col("text_key").alias("_key")).agg(F.sum("links").alias("links"))
    texts = (
        texts.select("text_key", "doc_id", "copies")
        .join(links, F.col("text_key") == F.col("_key"), "left")
        .join(classes, F.col("text_key") == F.col("node"), "left")
        .select("text_key", "doc_id", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "text_key").alias("_class"))
    )
    texts = scratch.save(texts)
    least = texts.groupBy(F.col("_class").alias("_of")).agg(F.min("doc_id").alias("class_id"))
    return scratch.save(texts.join(least, F.col("_class") == F.col("_of")).select("text_key", "class_id", "links", "copies"))


def similarity_join(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id, class_id, n_links`` of every row; identical texts count among the links."""
    found = similar_texts(docs, scratch)
    rows = docs.select("doc_id", _key().alias("_key"))
    return rows.join(found, F.col("_key") == F.col("text_key")).select(
        "doc_id", "class_id", (F.col("links") + F.col("copies") - 1).alias("n_links")
    )


def one_of_each_class(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The row with the smallest ``doc_id`` of each class of similar texts, with all columns."""
    found = similar_texts(docs, scratch).select(F.struct("text_key", "class_id").alias("_key"))
    rows = docs.select(F.struct("*").alias("_row"), F.struct(_key(), F.col("doc_id").cast("bigint")).alias("_key"))
    once = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return rows.join(found, "_key", "left_semi").withColumn("_once", once).where("_once = 1").select("_row.*")


def run_similarity_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes and links of all ``documents``."""
    return similarity_join(spark.read.parquet(table_path(tables_dir, "documents")), Scratch(spark, "similarity-join"))
