"""Column pruning by type and name, and gap filling with most frequent values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicspark.operators.modes import column_modes, slot_types


def prune_columns(fields: Sequence[T.StructField], drop: Iterable[str] = ("acs_year",),
                  always_keep: Iterable[str] = ("response_id",)) -> list[tuple[str, bool]]:
    """Columns kept for modelling, in order, with their numeric flag.

    Numeric columns come first in schema order.  A non-numeric column (text,
    timestamp, boolean, ...) follows, in schema order, when its name is not a
    case-sensitive substring of any numeric column's name and does not contain
    'label' -- those are the text twins of numeric answers.  Columns in
    ``drop`` are removed at the end; ``always_keep`` columns are never pruned.
    """
    keep = set(always_keep)
    numeric = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    others = [f.name for f in fields if not isinstance(f.dataType, T.NumericType)]
    chosen = [(n, True) for n in numeric]
    for name in others:
        twin = any(name in num for num in numeric)
        if name in keep or (not twin and "label" not in name):
            chosen.append((name, False))
    dropped = set(drop) - keep
    return [(n, is_num) for n, is_num in chosen if n not in dropped]


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def mode_fill_row(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row holding each column's fill value (NULL for all-NULL columns)."""
    types, modes = slot_types(df, columns), column_modes(df, columns)
    aggs = [F.max(F.when(F.col("column_name") == c, F.col(f"slot_{types.index(df.schema[c].dataType)}"))).alias(f"_fill_{c}")
            for c in columns]
    return modes.agg(*aggs)


def apply_fill_row(df: DataFrame, fill_row: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NULLs with the fills of a one-row table.

    The fill table is a global aggregate, so it has exactly one row; it is
    broadcast to every task and the original column order is kept.
    """
    joined = df.crossJoin(F.broadcast(fill_row))
    cols: list[Column] = []
    for c in df.columns:
        cols.append(F.coalesce(F.col(c), F.col(f"_fill_{c}")).alias(c) if c in columns else F.col(c))
    return joined.select(*cols)


def fill_with_modes(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill every NULL with its column's most frequent value over ``df``.

    ``df`` is passed over several times, so it should be cheap to read.  Only
    columns with gaps are counted.
    """
    columns = list(df.columns if columns is None else columns)
    gaps = df.agg(*[F.bool_or(F.col(c).isNull()).alias(c) for c in columns]).first() if columns else {}
    columns = [c for c in columns if gaps[c]]
    return apply_fill_row(df, mode_fill_row(df, columns), columns) if columns else df


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long table (column_name, null_count) from one single-row aggregate."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                                for c in columns]))
    return agg.select(stack.alias("e")).select("e.*")
