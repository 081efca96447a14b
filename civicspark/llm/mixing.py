"""Mixes sources to target weights by balanced sampling (the cube method).

Every document starts with the share of its source that the target asks for.
Whole repeats are certain; the fraction left is an inclusion probability.  A
flight moves these probabilities, three documents at a time, along directions
that change neither the number of documents nor their words in total, until
each is 0 or 1.  At most two per group stay undecided; they meet in the next,
smaller flight, and the last ones of a source are landed as near its target as it gets.
"""

from __future__ import annotations

import bisect
import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.common import SPACE, SPACES, read_table, stored
from civicspark.session import ship_package

_FLIGHT = "doc_id long, source string, size long, share double, repeats long, target double, source_size long, groups long, draw double"
_SURE = 1e-9


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Targets by weight that add up to ``share`` of all sizes, none above ``most`` times its own.

    What a full source cannot take goes to the others by weight.
    """
    wanted, targets, open_ = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        per_weight = wanted / sum(weights[i] for i in open_)
        full = {i for i in open_ if per_weight * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else per_weight * weights[i]
        wanted -= sum(targets[i] for i in full)
        open_ -= full or set(open_)
    return targets


def fly(sizes: Sequence[float], chances: Sequence[float], rng: random.Random) -> list[float]:
    """One flight: at most two of the returned chances lie strictly between 0 and 1.

    Their sum, and their sum weighted by size, stay what they were.
    """
    p, held = list(chances), []
    for i in range(len(p)):
        if not _SURE < p[i] < 1 - _SURE:
            continue
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        move = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        up = min((1 - p[k]) / m if m > 0 else -p[k] / m for k, m in zip(held, move) if m)
        down = min(p[k] / m if m > 0 else (p[k] - 1) / m for k, m in zip(held, move) if m)
        step = up if rng.random() * (up + down) < down else -down
        for k, m in zip(held, move):
            p[k] = min(1.0, max(0.0, p[k] + step * m))
        held = [k for k in held if _SURE < p[k] < 1 - _SURE]
    return p


def land(sizes: Sequence[int], chances: Sequence[float], expected: float) -> list[int]:
    """Decides the last few documents so that the words taken come nearest to ``expected``.

    In a source of few documents one long text can still tip the balance; then
    a document is exchanged, added or left out as long as that brings it nearer.
    """
    open_ = [i for i, p in enumerate(chances) if _SURE < p < 1 - _SURE]
    taken = [int(p >= 1 - _SURE) for p in chances]
    gap = expected - sum(s for s, t in zip(sizes, taken) if t)
    best = min(range(1 << len(open_)),
               key=lambda bits: abs(gap - sum(sizes[i] for k, i in enumerate(open_) if bits >> k & 1)))
    for k, i in enumerate(open_):
        taken[i] = best >> k & 1
        gap -= sizes[i] * taken[i]
    while True:
        # Position None stands for no document, so a lone change is an exchange with nothing.
        out = sorted([(0, -1)] + [(s, i) for i, s in enumerate(sizes) if not taken[i]])
        best_gap, change = abs(gap), None
        for size, i in [(0, -1)] + [(s, i) for i, s in enumerate(sizes) if taken[i]]:
            at = bisect.bisect(out, (size + gap, -1))
            for other, j in out[max(0, at - 1):at + 1]:
                if abs(gap - other + size) < best_gap - 1e-6:
                    best_gap, change = abs(gap - other + size), (i, j)
        if change is None:
            return taken
        for k, now in zip(change, (0, 1)):
            if k >= 0:
                taken[k] = now
                gap += sizes[k] * (1 - 2 * now)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 7, group_rows: int = 4096) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    ``weights`` go to the sources in code-point order, null last, and repeat.
    All targets add up to ``share`` times the words of the table; none exceeds
    ``most`` times its source.  Returns ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken`` (size times copies).

    Documents without a word have size 0 and may be taken, at no cost.  Rows
    with equal ids are drawn each for itself.  An empty table gives no rows.
    The draw depends on ids, sizes and ``seed`` only, so a rerun repeats it.

    Groups are cut by a hash of the id so that each holds about ``group_rows``
    documents however large its source; only totals, one row per source, reach
    the driver.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.btrim(F.coalesce(F.col("text"), F.lit("")), F.lit(SPACE))
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        F.when(text == "", 0).otherwise(F.size(F.split(text, SPACES))).cast("long").alias("size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = source_targets([r.words for r in totals],
                             [weights[i % len(weights)] for i in range(len(totals))], share, most)
    plan = spark.createDataFrame(
        [(r.source, r.words, t, -(-r.docs // group_rows)) for r, t in zip(totals, targets)],
        "name string, source_size long, target double, groups long")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = (sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "source", "size", (rate - F.floor(rate)).alias("share"),
                    F.floor(rate).cast("long").alias("repeats"), "target", "source_size", "groups",
                    (F.xxhash64(F.lit(seed), "doc_id", "size") / F.lit(2.0 ** 64) + 0.5).alias("draw")))

    def flight(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "draw", "doc_id"], ascending=[False, True, True], kind="stable")
        sizes = group["size"].tolist()
        chances = fly(sizes, group["share"].tolist(), random.Random(f"{seed} {key}"))
        if group["groups"].iloc[0] == 1:
            chances = land(sizes, chances, sum(s * p for s, p in zip(sizes, group["share"])))
        return group.assign(share=[float(p) for p in chances])

    decided, most_groups = None, max((-(-r.docs // group_rows) for r in totals), default=1)
    while True:
        groups = F.floor(F.col("draw") * F.col("groups"))
        flown = rows.groupBy("source", groups.alias("part")).applyInPandas(flight, _FLIGHT)
        if most_groups <= 1:
            decided = flown if decided is None else decided.unionByName(flown)
            break
        flown = stored(flown, "mix-flight")
        undecided = (F.col("groups") > 1) & F.col("share").between(_SURE, 1 - _SURE)
        done = flown.where(~undecided)
        decided = done if decided is None else decided.unionByName(done)
        # Two documents at most are left of each group: they meet in fewer groups.
        rows = flown.where(undecided).withColumn("groups", F.ceil(F.col("groups") * 2 / group_rows))
        most_groups = -(-most_groups * 2 // group_rows) if most_groups * 2 > group_rows else 1
    copies = F.col("repeats") + F.round("share").cast("long")
    return decided.select("doc_id", "source", "size", "source_size", "target",
                          copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    return mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
