"""Text spans found by scanners: their column type, digests and counts.

A scanner is a Python function from a text to ``(kind, start, end, score)``
tuples.  Positions count code points; the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
Span = tuple[str, int, int, float]


def span_column(scan: Callable[[str], list[Span]], text: Column) -> Column:
    """The spans ``scan`` finds in each text; a null text has none."""

    @F.pandas_udf(SPANS)
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "score"), s)) for s in scan(t)] if t else []
                          for t in texts], dtype=object)

    return run(text)


def written(spans: Column, kinds: Sequence[str] | None = None) -> Column:
    """Spans as ``kind:start:end`` joined by commas, optionally of some kinds only."""
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(list(kinds)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
