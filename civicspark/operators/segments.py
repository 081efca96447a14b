"""Demographic segments: binning, equality selections, filter options, sweeps.

A segment is a conjunction of optional equality selections on seven
demographic filters.  ``None`` or ``'All'`` means no selection.  Text matches
exactly (case and white space count), the ward matches as a number, and a
NULL never matches.  A value that does not occur gives an empty segment.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicspark.functions.bins import DEFAULT_BINS, BinSpec, bin_columns

FILTER_ORDER = ("age_group", "ward", "rent_group", "income_group", "gender",
                "race_ethnicity", "housing_status")
NUMERIC_FILTERS = ("ward",)
ALL = "All"


def with_bins(df: DataFrame, specs: tuple[BinSpec, ...] = DEFAULT_BINS) -> DataFrame:
    cols: dict[str, Column] = {}
    for spec in specs:
        cols.update(bin_columns(spec))
    return df.withColumns(cols)


def active_selections(selections: Mapping[str, object] | None) -> dict[str, object]:
    out = {}
    for name, value in (selections or {}).items():
        if name not in FILTER_ORDER:
            raise ValueError(f"unknown filter {name!r}; filters are {FILTER_ORDER}")
        if value is None or (isinstance(value, str) and value == ALL):
            continue
        out[name] = value
    return out


def selection_predicate(selections: Mapping[str, object] | None,
                        upto: int | None = None) -> Column:
    """Conjunction of the active selections (of the first ``upto`` filters)."""
    active = active_selections(selections)
    names = FILTER_ORDER if upto is None else FILTER_ORDER[:upto]
    pred = F.lit(True)
    for name in names:
        if name not in active:
            continue
        value = active[name]
        if name in NUMERIC_FILTERS:
            lit = F.lit(str(value)).try_cast("double")
        else:
            lit = F.lit(str(value))
        pred = pred & F.coalesce(F.col(name) == lit, F.lit(False))
    return pred


def is_unfiltered(selections: Mapping[str, object] | None) -> bool:
    return not active_selections(selections)


def select_segment(df: DataFrame, selections: Mapping[str, object] | None) -> DataFrame:
    return df.where(selection_predicate(selections))


def filter_options(binned: DataFrame, selections: Mapping[str, object] | None = None,
                   specs: tuple[BinSpec, ...] = DEFAULT_BINS) -> DataFrame:
    """Options per filter, cascading through the earlier selections.

    Binned filters list every label of their edges in bin order.  Other
    filters list the distinct non-NULL values among the rows that match the
    selections of the filters before them, sorted by value (ward as a number,
    text in binary order).  All data-driven filters are computed in one pass:
    each row emits (position, value) for every filter whose guard it passes.
    """
    spark = binned.sparkSession
    label_of = {s.label_col: s for s in specs}
    entries = []
    for pos, name in enumerate(FILTER_ORDER, start=1):
        if name in label_of:
            continue
        guard = selection_predicate(selections, upto=pos - 1)
        num = F.col(name).cast("double") if name in NUMERIC_FILTERS else F.lit(None).cast("double")
        txt = F.lit(None).cast("string") if name in NUMERIC_FILTERS else F.col(name).cast("string")
        entries.append(F.when(guard & F.col(name).isNotNull(),
                              F.struct(F.lit(pos).alias("filter_position"), F.lit(name).alias("filter_name"),
                                       num.alias("num"), txt.alias("txt"))))
    observed = (binned.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull())
                .select("e.*").distinct())
    ranked = observed.select(
        "filter_position", "filter_name",
        F.row_number().over(Window.partitionBy("filter_position").orderBy("num", "txt"))
        .alias("option_rank"),
        F.coalesce(F.col("num").cast("string"), F.col("txt")).alias("option"))
    rows = []
    for pos, name in enumerate(FILTER_ORDER, start=1):
        if name in label_of:
            for rank, label in enumerate(label_of[name].labels(), start=1):
                rows.append((pos, name, rank, label))
    bins = spark.createDataFrame(rows, "filter_position int, filter_name string, option_rank int, option string")
    return ranked.select("filter_position", "filter_name", F.col("option_rank").cast("int"), "option") \
        .unionByName(bins)


def single_filter_pairs(binned: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Each row once per demographic filter with a non-NULL value.

    Output columns: filter_name, option (text; ward reads like 8.0) and the
    ``keep`` columns.  This turns "every single-filter segment" into one
    grouped aggregate instead of one job per segment.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("filter_name"), F.col(name).cast("string").alias("option"))
        for name in FILTER_ORDER])).alias("p")
    return (binned.select(pairs, *keep).where(F.col("p.option").isNotNull())
            .select("p.filter_name", "p.option", *keep))
