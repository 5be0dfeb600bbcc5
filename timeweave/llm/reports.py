"""Reports of spans found in texts, shared by the operators that find them.

A report is an array of ``start, kind, end``: code points, the end exclusive, and the place of
the kind in a list of names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT = "array<struct<start:int,kind:int,end:int>>"


def as_text(report: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, kinds)), s["kind"] + 1)
    return F.array_join(F.transform(report, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def counts(report: Column, kinds: Sequence[str]) -> list[Column]:
    """Number of spans of each kind, named ``n_`` and the kind."""

    def number(k: int) -> Column:
        return F.size(F.filter(report, lambda s: s["kind"] == k)).cast("bigint")

    return [number(k).alias(f"n_{kind}") for k, kind in enumerate(kinds)]
