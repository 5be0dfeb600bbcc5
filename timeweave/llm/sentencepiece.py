"""SentencePiece encoding and decoding with the tokenizers library.

The model file is read directly: its normaliser, the marker that stands for a space, the
piece scores (unigram models) or the merges that they imply (BPE models), and byte fallback
are rebuilt as a tokenizer of that library, which encodes a batch on several threads.  Where
no piece reaches over the start of a word, each different word of a batch is encoded once.

Each of those is also encoded by the SentencePiece library itself, which normalises the whole text as
well; ``parity`` says whether the normalised texts and all ids are equal.  The ids returned are those of the rebuilt tokenizer.  ``round_trip`` says
whether decoding them gives the text back.  A null text is encoded as empty; an empty text has
no ids.  Whole texts are encoded, however long.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from timeweave.llm.words import Runs, ragged, slices, text_buffer
from timeweave.sources.tables import table_path

MARKER = "▁"
MODEL = "piece_bpe_32k.model"
#: Units whose ids a worker keeps, and threads that it encodes with.  Several workers share a machine.
REMEMBERED, THREADS = 150_000, 2
#: Appended to a model file: a second normaliser message, which overrides the first one's added
#: space (field 3) and squeezed spaces (field 4).
_AS_IT_IS = bytes([3 << 3 | 2, 4, 3 << 3, 0, 4 << 3, 0])
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER, _BYTE = 1, 2, 3, 4, 6


def _fields(message: bytes) -> Iterator[tuple[int, object]]:
    """Number and value of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        value = message[at : at + size]
        at += size
        yield number, struct.unpack("<f", value)[0] if kind == 5 else value


def read_model(data: bytes) -> dict:
    """Pieces as (text, score, type), and the settings of training and normalisation."""
    model: dict = {"pieces": [], "kind": _UNIGRAM, "bytes": False, "unknown": 0, "charsmap": b"", "prefix": True, "squeeze": True, "escape": True}
    for number, value in _fields(data):
        if number == 1:
            piece = {1: b"", 2: 0.0, 3: _NORMAL} | dict(_fields(value))
            model["pieces"].append((piece[1].decode("utf-8"), piece[2], piece[3]))
        elif number == 2:
            names = {3: "kind", 35: "bytes", 40: "unknown"}
            model |= {names[n]: v for n, v in _fields(value) if n in names}
        elif number == 3:
            names = {2: "charsmap", 3: "prefix", 4: "squeeze", 5: "escape"}
            model |= {names[n]: v for n, v in _fields(value) if n in names}
    return model


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Pairs of pieces that join to a piece, best piece first."""
    found = []
    for piece, score in scores.items():
        for cut in range(1, len(piece)):
            if piece[:cut] in scores and piece[cut:] in scores:
                found.append((-score, len(found), (piece[:cut], piece[cut:])))
    return [pair for _, _, pair in sorted(found)]


def _core(model: dict):
    """The bare model: pieces of text that is already normalised."""
    from tokenizers import Tokenizer, models

    pieces = model["pieces"]
    if model["kind"] == _UNIGRAM:
        return Tokenizer(models.Unigram([(p, s) for p, s, _ in pieces], model["unknown"], bool(model["bytes"])))
    if model["kind"] != _BPE:
        raise ValueError("only unigram and BPE models are supported")
    merges = _merges({p: s for p, s, kind in pieces if kind in (_NORMAL, _USER)})
    unknown = pieces[model["unknown"]][0]
    ids = {p: i for i, (p, _, _) in enumerate(pieces)}
    return Tokenizer(models.BPE(ids, merges, unk_token=unknown, fuse_unk=True, byte_fallback=bool(model["bytes"])))


def build_tokenizer(data: bytes):
    """A tokenizer of the tokenizers library that encodes like the SentencePiece model in ``data``."""
    from tokenizers import Regex, decoders, normalizers

    model = read_model(data)
    tokenizer = _core(model)
    steps = [normalizers.Precompiled(model["charsmap"])] if model["charsmap"] else []
    if model["squeeze"]:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(" ")] if model["prefix"] else []
    steps += [normalizers.Replace(" ", MARKER)] if model["escape"] else []
    tokenizer.normalizer = normalizers.Sequence(steps)
    first = [decoders.Strip(" ", 1, 0)] if model["prefix"] else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *first])
    tokenizer.encode_special_tokens = True
    return tokenizer


class Encoded(NamedTuple):
    ids: pa.ListArray
    #: Whether the SentencePiece library gives the same ids, and whether decoding gives the text.
    parity: np.ndarray
    round_trip: np.ndarray


class BatchEncoder:
    """Encodes many texts at once, each different unit of them a single time.

    A unit is a word with the space before it, or a whole text where some piece of the
    vocabulary reaches over the start of a word.  Up to ``REMEMBERED`` units stay known from
    one batch to the next, by their hash.
    """

    def __init__(self, data: bytes):
        import sentencepiece
        from tokenizers import decoders

        model = read_model(data)
        self._full = build_tokenizer(data)
        self._plain = not model["charsmap"] and not model["squeeze"] and model["prefix"] and model["escape"]
        self._by_word = not any(MARKER in p.lstrip(MARKER) for p, _, kind in model["pieces"] if kind in (_NORMAL, _USER))
        self._core = _core(model)
        self._core.encode_special_tokens = True
        self._core.decoder = decoders.Sequence([decoders.ByteFallback(), decoders.Fuse()])
        self._original = sentencepiece.SentencePieceProcessor(model_proto=data + _AS_IT_IS)
        self._normaliser = sentencepiece.SentencePieceProcessor(model_proto=data)
        self._forget()

    def _forget(self) -> None:
        """Known units by hash, in order: length and place of their ids, and the two checks."""
        self._hash = np.zeros(0, dtype=np.uint64)
        self._about = np.zeros((4, 0), dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.int32)

    def _learn(self, hashes: np.ndarray, units: list[str]) -> None:
        ids = [e.ids for e in self._core.encode_batch_fast(units, add_special_tokens=False)]
        parity = [a == b for a, b in zip(ids, self._original.encode(units, num_threads=1), strict=True)]
        back = [a == b for a, b in zip(self._core.decode_batch(ids, skip_special_tokens=False), units, strict=True)]
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        about = np.stack([lengths, len(self._ids) + np.cumsum(lengths) - lengths, parity, back])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum()))])
        at = np.searchsorted(self._hash, hashes)
        self._hash = np.insert(self._hash, at, hashes)
        self._about = np.insert(self._about, at, about, axis=1)

    def _normal(self, text: str) -> str:
        if self._plain:
            return (" " + text).replace(" ", MARKER) if text else ""
        return self._full.normalizer.normalize_str(text)

    def encode(self, texts: list[str]) -> Encoded:
        normal = [self._normal(t) for t in texts]
        data, offsets = text_buffer(pa.array(normal, pa.large_string()))
        starts = offsets[:-1][np.diff(offsets) > 0]
        if self._by_word:
            marker = np.zeros(len(data) + 3, dtype=bool)
            marker[3:-2] = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
            starts = np.union1d(starts, np.flatnonzero(marker[3:] & ~marker[:-3]))
        ends = np.append(starts[1:], len(data))
        hashes, first, which = np.unique(Runs(data).hash(starts, ends), return_index=True, return_inverse=True)
        if len(self._hash) > REMEMBERED:
            self._forget()
        new = ~np.isin(hashes, self._hash, assume_unique=True)
        if new.any():
            raw, at = data.tobytes(), first[new]
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
        lengths, places, parity, back = self._about[:, np.searchsorted(self._hash, hashes)][:, which]
        before = np.searchsorted(starts, offsets)
        up_to = lambda values: np.append(0, np.cumsum(values))[before]
        ids = pa.ListArray.from_arrays(pa.array(up_to(lengths).astype(np.int32)), pa.array(self._ids[ragged(places, lengths)]))
        same = [MARKER not in t and n[1:].replace(MARKER, " ") == t for t, n in zip(texts, normal, strict=True)]
        normalised = [a == b for a, b in zip(normal, self._normaliser.normalize(texts), strict=True)]
        return Encoded(ids, np.array(normalised, dtype=bool) & (np.diff(up_to(1 - parity)) == 0), np.array(same, dtype=bool) & (np.diff(up_to(1 - back)) == 0))


@lru_cache(maxsize=1)
def _model_data(name: str) -> bytes:
    """A model file that Spark sent to this executor."""
    with open(SparkFiles.get(name), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def _encoder(name: str) -> BatchEncoder:
    os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
    return BatchEncoder(_model_data(name))


@lru_cache(maxsize=1)
def _decoder(name: str):
    return build_tokenizer(_model_data(name))


def send_model(spark: SparkSession, model_file: str) -> str:
    """Sends the model file to all executors; returns its name there."""
    spark.sparkContext.addFile(model_file)
    return os.path.basename(model_file)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids, parity, round_trip`` of every row of ``docs``."""
    name = send_model(docs.sparkSession, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            for part in slices(batch):
                found = encoder.encode(part.column("text").fill_null("").to_pylist())
                lengths = found.ids.value_lengths().cast(pa.int64())
                columns = [part.column("doc_id"), lengths, found.ids, pa.array(found.parity), pa.array(found.round_trip)]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids", "parity", "round_trip"])

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids array<int>, parity boolean, round_trip boolean")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text`` of every row of ``encoded``, which holds ``doc_id, ids``.  Null ids give an empty text."""
    name = send_model(encoded.sparkSession, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _decoder(name)
        for batch in batches:
            texts = tokenizer.decode_batch([x or [] for x in batch.column("ids").to_pylist()], skip_special_tokens=False)
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")


def piece_counts(words: DataFrame, model_file: str) -> DataFrame:
    """``piece, n``: how often the ``word`` column, each counted ``n`` times, holds each piece id.

    Pieces repeat, once for each batch that holds them.
    """
    name = send_model(words.sparkSession, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        core = _core(read_model(_model_data(name)))
        for batch in batches:
            ids = [e.ids for e in core.encode_batch_fast([MARKER + w for w in batch.column("word").to_pylist()], add_special_tokens=False)]
            times = np.repeat(batch.column("n").to_numpy(), [len(x) for x in ids])
            counts = np.bincount(np.fromiter(chain.from_iterable(ids), np.int64, len(times)), times)
            found = np.flatnonzero(counts)
            yield pa.record_batch([pa.array(found), pa.array(counts[found].astype(np.int64))], ["piece", "n"])

    return words.select("word", "n").mapInArrow(run, "piece bigint, n bigint")


def default_model() -> str:
    """The public 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def run_sentencepiece(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of all ``documents``."""
    return encode(spark.read.parquet(table_path(tables_dir, "documents")), default_model())
