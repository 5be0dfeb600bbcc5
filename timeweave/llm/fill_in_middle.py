"""Fill-in-the-middle examples, cut from texts kept as seekable compressed frames.

A unit is a word with the blanks before it, or the blanks that end a text.  ``stored`` keeps each
text as independent zstandard frames, with the number of units and characters before each.
``examples`` cuts a text after two numbers of units: the counts name the frames that hold the
cuts, only those are decompressed and split, and all others move to their new place as they are.

An example is the text itself (``plain``), or its prefix, suffix and middle behind marks, as
``<P>`` ``<S>`` ``<M>`` (``psm``) or ``<S>`` ``<P>`` ``<M>`` (``spm``).  It is a list of frames again; put
one after the other, they are a zstandard file of the example's text.  Cuts and form depend on
``seed`` and ``doc_id`` only.

A null text is empty; empty texts and texts that contain a mark stay plain.  A null id counts as
an empty one.  Ids may be repeated, other columns have any name, and an empty table gives none.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor, frame_content_size

from timeweave.llm.scratch import Scratch
from timeweave.llm.words import SPACE, slices
from timeweave.sources.tables import table_path

MARKS = PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_ORDER = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Bytes of text in a frame, about.
FRAME = 1 << 15
#: Percentage of texts that are cut, and of those that have the suffix first.
CUT, SUFFIX_FIRST = 50, 80
_STORED = "marked boolean, units bigint, chars bigint, frames array<struct<units:bigint,chars:bigint,data:binary>>"
_ROWS = 500


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Places in ``data`` where a blank follows a word, and its end."""
    blank = SPACE[data]
    return np.append(np.flatnonzero(blank[1:] & ~blank[:-1]) + 1, len(data))


def _chars(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def framed(text: bytes, frame: int = FRAME) -> tuple[int, int, list[tuple[int, int, bytes]]]:
    """Units and characters of a text, and its frames with the units and characters before each.

    Frames end at the end of a unit, or between characters where a unit is longer than a frame.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    ends = unit_ends(data) if text else np.zeros(0, dtype=np.int64)
    pack, found, at, chars = ZstdCompressor().compress, [], 0, 0
    while at < len(text):
        done = int(np.searchsorted(ends, at, side="right"))
        last = int(np.searchsorted(ends, at + frame, side="right"))
        stop = int(ends[last - 1]) if last > done else at + frame
        while stop < len(text) and data[stop] & 0xC0 == 0x80:
            stop += 1
        found.append((done, chars, pack(text[at:stop])))
        chars += _chars(data[at:stop])
        at = stop
    return len(ends), chars, found


def stored(docs: DataFrame, frame: int = FRAME) -> DataFrame:
    """``doc_id`` and the framed text of every row.  Write it once; it serves any number of seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part.column("text")]
                rows = [framed(t, frame) for t in texts]
                units, chars, data = zip(*(f for _, _, frames in rows for f in frames), strict=True) if any(texts) else ((), (), ())
                frames = pa.StructArray.from_arrays([pa.array(units, pa.int64()), pa.array(chars, pa.int64()), pa.array(data, pa.binary())], ["units", "chars", "data"])
                offsets = np.cumsum([0, *(len(frames) for _, _, frames in rows)]).astype(np.int32)
                marked = [any(m in t for m in MARKS) for t in texts]
                columns = [pa.array(marked), *(pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)), pa.ListArray.from_arrays(pa.array(offsets), frames)]
                yield pa.record_batch([part.column("doc_id"), *columns], ["doc_id", "marked", "units", "chars", "frames"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {_STORED}")


class _Text:
    """A framed text, of which single frames are read."""

    def __init__(self, frames: list[dict]):
        self.frames = frames
        self._before = [f["units"] for f in frames]
        self._read: dict[int, bytes] = {}

    def _frame(self, i: int) -> bytes:
        if i not in self._read:
            self._read[i] = ZstdDecompressor().decompress(self.frames[i]["data"])
        return self._read[i]

    def place(self, units: int) -> tuple[int, int, int]:
        """Frame and byte in it where the first ``units`` units end, and the characters before."""
        if units == 0:
            return 0, 0, 0
        i = bisect_left(self._before, units) - 1
        data = np.frombuffer(self._frame(i), dtype=np.uint8)
        at = int(unit_ends(data)[units - self._before[i] - 1])
        return i, at, self.frames[i]["chars"] + _chars(data[:at])

    def between(self, start: tuple[int, int, int], stop: tuple[int, int, int]) -> list[bytes]:
        """Frames of the text from one place to another."""
        (i, a, _), (j, b, _) = start, stop
        pack = ZstdCompressor().compress
        if i == j:
            return [pack(self._frame(i)[a:b])] if a < b else []
        first = pack(self._frame(i)[a:]) if a else self.frames[i]["data"]
        return [first, *(f["data"] for f in self.frames[i + 1 : j]), pack(self._frame(j)[:b])]

    def rest(self, start: tuple[int, int, int]) -> list[bytes]:
        i, a, _ = start
        first = ZstdCompressor().compress(self._frame(i)[a:]) if a else self.frames[i]["data"]
        return [first, *(f["data"] for f in self.frames[i + 1 :])]


def example(row: dict, seed: int = 42) -> tuple[str, int | None, int | None, list[bytes]]:
    """Form, characters of prefix and middle, and frames of the example made of a stored row."""
    number = "" if row["doc_id"] is None else row["doc_id"]
    drawn = hashlib.sha256(f"{seed}:{number}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    if row["marked"] or not row["frames"] or h3 % 100 >= CUT:
        return "plain", None, None, [f["data"] for f in row["frames"]]
    text, n = _Text(row["frames"]), row["units"] + 1
    first, second = (text.place(k) for k in sorted((h1 % n, h2 % n)))
    parts = {PREFIX: text.between((0, 0, 0), first), MIDDLE: text.between(first, second), SUFFIX: text.rest(second)}
    form = "spm" if h4 % 100 < SUFFIX_FIRST else "psm"
    pack = ZstdCompressor().compress
    return form, first[2], second[2] - first[2], [f for mark in _ORDER[form] for f in (pack(mark), *parts[mark])]


def examples(texts: DataFrame, seed: int = 42) -> DataFrame:
    """``doc_id, units, form, prefix_chars, middle_chars, frames`` of every row that ``stored`` made."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                made = [pa.array(c, t) for c, t in zip(zip(*(example(r, seed) for r in part.to_pylist()), strict=True), types, strict=True)]
                yield pa.record_batch([part.column("doc_id"), part.column("units"), *made], names)

    types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
    names = ["doc_id", "units", "form", "prefix_chars", "middle_chars", "frames"]
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, units bigint, form string, prefix_chars bigint, middle_chars bigint, frames array<binary>")


def restored(frames: list[bytes], form: str) -> list[bytes]:
    """The frames of an example in the order of its text, without the marks."""
    if form == "plain":
        return frames
    parts: dict[bytes, list[bytes]] = {}
    held: list[bytes] = []
    for frame in frames:
        mark = ZstdDecompressor().decompress(frame) if frame_content_size(frame) == 3 else b""
        if mark in MARKS:
            held = parts[mark] = []
        else:
            held.append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def _sha256(frames: list[bytes]) -> str:
    """Digest of the text in ``frames``, read one at a time."""
    total, read = hashlib.sha256(), ZstdDecompressor().decompress
    for frame in frames:
        total.update(read(frame))
    return total.hexdigest()


def output_sha256(frames: Column) -> Column:
    """Digest of each example's text."""
    return F.arrow_udf(lambda column: pa.array([_sha256(f) for f in _lists(column)], pa.string()), "string")(frames)


def restored_sha256(frames: Column, form: Column) -> Column:
    """Digest of the text that is rebuilt from each example."""

    def run(column: pa.Array, form: pa.Array) -> pa.Array:
        return pa.array([_sha256(restored(f, k)) for f, k in zip(_lists(column), form.to_pylist(), strict=True)], pa.string())

    return F.arrow_udf(run, "string")(frames, form)


def output_text(frames: Column) -> Column:
    """The text of each example."""
    read = lambda f: b"".join(map(ZstdDecompressor().decompress, f)).decode()
    return F.arrow_udf(lambda column: pa.array([read(f) for f in _lists(column)], pa.string()), "string")(frames)


def _lists(column: pa.Array) -> Iterator[list[bytes]]:
    return (x.as_py() for x in column)


def run_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples of all ``documents``, by the digests of their texts and of the texts rebuilt from them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    made = examples(Scratch(spark, "fill-in-middle").save(stored(docs)))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        output_sha256(F.col("frames")).alias("output_sha256"),
        restored_sha256(F.col("frames"), F.col("form")).alias("restored_sha256"),
    )
