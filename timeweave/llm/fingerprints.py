"""Fingerprints of documents by context-triggered piecewise hashing.

A rolling hash over seven bytes cuts a text wherever the bytes themselves ask for it, so an
edit moves only the cuts near it.  Each piece gives one character of the signature.  The block
size, 3 times a power of two, sets how often a cut comes; it is chosen for a signature of 32
to 64 characters.  Where cuts come so unevenly that no size gives that, as in texts that repeat
one passage throughout, the signature is shorter, but it always spans the whole text.  A fingerprint is ``block:signature:coarse``, where the coarse signature uses
twice the block size, so that texts of somewhat different lengths can be compared.

Equal texts have equal fingerprints.  A null text has that of an empty one, ``3::``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from timeweave.llm.words import Runs, text_buffer

WINDOW, LEAST_BLOCK, LENGTH = 7, 3, 64
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)


def fingerprint_of(data: np.ndarray) -> str:
    """Fingerprint of a text's bytes."""
    runs, ends = Runs(data), np.arange(1, len(data) + 1)
    rolling = runs.hash(np.maximum(ends - WINDOW, 0), ends)

    def cuts(block: int) -> np.ndarray:
        return np.flatnonzero(rolling % np.uint64(block) == np.uint64(block - 1)) + 1

    def signature(cuts: np.ndarray) -> str:
        starts, stops = np.append(0, cuts), np.append(cuts, len(data))
        pieces = runs.hash(starts, stops)[starts < stops]
        return _ALPHABET[pieces >> np.uint64(58)].tobytes().decode()

    block = LEAST_BLOCK
    while block * LENGTH < len(data):
        block *= 2
    found = cuts(block)
    while len(found) >= LENGTH:
        block *= 2
        found = cuts(block)
    while block > LEAST_BLOCK and len(found) < LENGTH // 2 - 1 and len(more := cuts(block // 2)) < LENGTH:
        block, found = block // 2, more
    return f"{block}:{signature(found)}:{signature(cuts(2 * block))}"


def fingerprint(text: Column) -> Column:
    """Fingerprint of each text, as a string."""

    def run(column: pa.Array) -> pa.Array:
        data, offsets = text_buffer(column.fill_null(""))
        return pa.array([fingerprint_of(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.string())

    return F.arrow_udf(run, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints, from 0 to 1.

    It is 1 less the edit distance of their signatures as a share of the longer one, at a
    block size that both have, and 0 if there is none.
    """
    part = lambda c, i: F.get(F.split(c, ":"), F.lit(i))
    size = lambda c: part(c, 0).cast("bigint")

    def near(x: Column, y: Column) -> Column:
        longer = F.greatest(F.length(x), F.length(y))
        return F.when(longer == 0, 0.0).otherwise(1 - F.levenshtein(x, y) / longer)

    return (
        F.when(a == b, 1.0)
        .when(size(a) == size(b), near(part(a, 1), part(b, 1)))
        .when(size(a) == 2 * size(b), near(part(a, 1), part(b, 2)))
        .when(2 * size(a) == size(b), near(part(a, 2), part(b, 1)))
        .otherwise(0.0)
    )
