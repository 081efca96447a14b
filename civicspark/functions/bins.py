"""Labelled, ordered bins for demographic midpoints.

A value v falls in bin (lo, hi]; the label reads ``lo–(hi-1)`` with an en dash,
so 20 itself sits in ``0–19``.  With ``closed="left"`` bins are [lo, hi) and 20
sits in ``20–29``.  Beyond the last edge the label is the edge and a suffix
(``70+``).  Values before the first bin, and NULL, get none.
Bin ordinals count from 1 in edge order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EN_DASH = "–"

# Default bin edges (an open last bin follows each list).
AGE_EDGES = (0, 20, 30, 40, 50, 60, 70)
RENT_EDGES = (0, 1500, 2000, 2500, 3000, 3500, 4000)
INCOME_EDGES = (0, 30000, 60000, 90000, 120000, 150000, 175000)


@dataclass(frozen=True)
class BinSpec:
    source: str          # numeric column to bin
    label_col: str       # output label column
    ordinal_col: str     # output ordinal column
    edges: tuple[float, ...]
    suffix: str = "+"
    closed: str = "right"  # the side whose edge belongs to the bin

    def __post_init__(self) -> None:
        if self.closed not in ("left", "right"):
            raise ValueError(f"closed is 'left' or 'right', not {self.closed!r}")

    def sorted_edges(self) -> list[float]:
        for e in self.edges:
            if not isinstance(e, (int, float)):
                raise ValueError(f"a bin edge has to be a number, not {e!r}")
        return sorted(self.edges)

    def labels(self) -> list[str]:
        edges = self.sorted_edges()
        out = [f"{int(lo)}{EN_DASH}{int(hi - 1)}" for lo, hi in zip(edges[:-1], edges[1:])]
        out.append(f"{int(edges[-1])}{self.suffix}")
        return out


DEFAULT_BINS = (
    BinSpec("age_mid", "age_group", "age_bin", AGE_EDGES),
    BinSpec("rent_mid", "rent_group", "rent_bin", RENT_EDGES),
    BinSpec("income_mid", "income_group", "income_bin", INCOME_EDGES),
)


def bin_ordinal(value: Column, spec: BinSpec) -> Column:
    """The number of edges that lie before the value, if any."""
    before = [value >= edge if spec.closed == "left" else value > edge for edge in spec.sorted_edges()]
    expr = F.when(before[-1], len(before))
    for k in range(len(before) - 1, 0, -1):
        expr = expr.when(before[k - 1], k)
    return expr.cast("int")


def bin_label(ordinal: Column, spec: BinSpec) -> Column:
    labels = F.array(*[F.lit(s) for s in spec.labels()])
    return F.when(ordinal.isNotNull(), F.element_at(labels, ordinal))


def bin_columns(spec: BinSpec) -> dict[str, Column]:
    """Label and ordinal columns of one bin spec, for ``withColumns``."""
    ordinal = bin_ordinal(F.col(spec.source), spec)
    return {spec.label_col: bin_label(ordinal, spec), spec.ordinal_col: ordinal}
