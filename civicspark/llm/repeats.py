"""Finds runs of symbols that also occur in an earlier document, in any corpus size.

A window is ``window`` consecutive symbols (words or bytes).  Shuffling a hash
of every window would cost several times the corpus.  So the search goes by
anchors.  A window's anchor is the least of the Rabin-Karp hashes of its
``gram``-symbol pieces; equal windows have equal anchors, and neighbouring
windows mostly share theirs, which leaves few of them:

1. Count the documents of each anchor.  A window whose anchor is in one
   document alone occurs nowhere else.
2. Neighbouring windows with one anchor form a stretch.  Equal stretches, found
   by a hash of all they cover, consist of equal windows.
3. Only where an anchor has different stretches, at the edges of repeated
   passages, are single windows hashed, once for each kind of stretch.

Every step aggregates before it joins, so a passage held by a third of all
documents is one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicspark.llm.common import shuffles_dropped, slices, stored, texts
from civicspark.llm.hashing import mixed, stretches
from civicspark.session import ship_package

#: Turns the texts of a batch into symbols, and where each text's symbols end (a zero first).
Symbols = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

#: Size of the filters sent to every task.  A full one lets more rows pass, never fewer.
FILTER_BITS = 27
#: Hashes that a task gathers before it writes them.
BLOCK = 4_000_000
_NO_ID = -(1 << 63)


def stretches_of(symbols: np.ndarray, ends: np.ndarray, window: int, gram: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, text, first window and number of windows of each stretch, positions counted over all texts."""
    n = len(symbols) - window + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    least = stretches(symbols, slice(0, len(symbols) - gram + 1), slice(gram, len(symbols) + 1))
    width = 1
    while width < window - gram + 1:
        step = min(width, window - gram + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    whole = np.ones(n + 1, bool)  # whether the window lies within one text
    whole[n] = False
    for k in range(1, window):
        cut = ends[1:] - k
        whole[cut[(cut >= 0) & (cut < n)]] = False
    changes = np.ones(n + 1, bool)
    changes[1:n] = (least[1:] != least[:-1]) | (whole[1:n] != whole[:n - 1])
    edges = np.flatnonzero(changes)
    first = edges[:-1]
    kept = whole[first]
    first, count = first[kept], np.diff(edges)[kept]
    return least[first], np.searchsorted(ends, first, side="right") - 1, first, count


def _filter(hashes: DataFrame, column: str) -> np.ndarray:
    """One bit per ``FILTER_BITS``-bit prefix that occurs, packed in 64-bit words."""
    prefix = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    words = (hashes.select(F.shiftright(prefix, 6).alias("word"), F.expr("1L").alias("one"), prefix.alias("prefix"))
             .select("word", F.expr("shiftleft(one, cast(prefix & 63 as int))").alias("bits"))
             .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    out = np.zeros(1 << FILTER_BITS - 6, np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view(np.uint64)


def _in_several(source: DataFrame, hashes: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """A filter as ``_filter`` makes it, of the hashes that more than one text has.

    ``hashes`` gives those of a batch and the text of each.  Most occur once, so
    they are shuffled as sorted blocks of a few bytes each, not as rows.
    Two different hashes that agree in their first 44 bits count as one.
    """
    def blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for part in slices(rows, "text"):
            found, text = hashes(part)
            order = np.lexsort((text, found))
            found, text = found[order], text[order]
            first = np.append(True, found[1:] != found[:-1])[:len(found)]
            # A second copy stands for all other texts of the batch.
            again = np.unique(found[1:][~first[1:] & (text[1:] != text[:-1])])
            waiting += [found[first], again]
            held += len(waiting[-2]) + len(again)
            if held > BLOCK:
                yield block(np.concatenate(waiting))
                waiting, held = [], 0
        if held:
            yield block(np.concatenate(waiting))

    def block(values: np.ndarray) -> pa.RecordBatch:
        values = np.sort(values >> np.uint64(20))
        edges = np.searchsorted(values, np.arange((1 << 12) + 1, dtype=np.uint64) << np.uint64(32))
        low = values.astype("<u4").view(np.uint8).reshape(-1, 4)
        kept = np.flatnonzero(edges[1:] > edges[:-1])
        # All first bytes, then all second ones: sorted values compress well that way.
        cells = [low[edges[k]:edges[k + 1]].T[::-1].tobytes() for k in kept]
        return pa.RecordBatch.from_arrays([pa.array(kept.astype(np.int32)), pa.array(cells, pa.binary())], ["range", "hashes"])

    def repeated(table: pa.Table) -> pa.Table:
        values = np.sort(np.concatenate([
            np.frombuffer(x.as_buffer(), np.uint8).reshape(4, -1)[::-1].T.copy().view("<u4").ravel() for x in table.column("hashes")]))
        twice = values[1:][values[1:] == values[:-1]].astype(np.int64)
        prefix = np.unique((table.column("range")[0].as_py() << 32 | twice) >> 44 - FILTER_BITS)
        words, starts = np.unique(prefix >> 6, return_index=True)
        bits = np.uint64(1) << (prefix & 63).astype(np.uint64)
        bits = np.bitwise_or.reduceat(bits, starts) if len(bits) else bits
        return pa.table({"word": words, "bits": bits.view(np.int64)})

    words = (source.select("of", "text").mapInArrow(blocks, "range int, hashes binary").groupBy("range")
             .applyInArrow(repeated, "word long, bits long").toArrow())
    out = np.zeros(1 << FILTER_BITS - 6, np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view(np.uint64)


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    prefix = hashes >> np.uint64(64 - FILTER_BITS)
    return bits[prefix >> np.uint64(6)] >> (prefix & np.uint64(63)) & np.uint64(1) == 1


def _id() -> Column:
    return F.coalesce("doc_id", F.lit(_NO_ID))


def repeated_ranges(docs: DataFrame, symbols: Symbols, window: int, gram: int) -> DataFrame:
    """``of``, ``version`` and ``ranges`` of the documents that repeat an earlier one.

    ``ranges`` is an array of (first, end) positions in symbols that cover
    exactly the windows which also start in a document with a smaller id;
    they may overlap.  ``version`` is a hash of the text and tells rows of one id apart.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = texts(docs).select(_id().alias("of"), "text")

    shared = spark.sparkContext.broadcast(_in_several(
        source, lambda part: stretches_of(*symbols(part.column("text")), window, gram)[:2]))

    def candidates(part: pa.RecordBatch) -> tuple:
        values, ends = symbols(part.column("text"))
        anchor, text, first, count = stretches_of(values, ends, window, gram)
        found = _passes(shared.value, anchor)
        anchor, text, first, count = anchor[found], text[found], first[found], count[found]
        content = stretches(values, first, first + count + window - 1)
        return values, anchor, content, part.column("of").to_numpy()[text], text, first, count, first - ends[text]

    def contents(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(rows, "text"):
            _, anchor, content, of, *_ = candidates(part)
            yield pa.RecordBatch.from_arrays([pa.array(content.view(np.int64)), pa.array(of), pa.array(anchor.view(np.int64))],
                                             ["content", "of", "anchor"])

    versions = source.select("of", "text", F.xxhash64("text").alias("version"))
    kinds = stored(versions.mapInArrow(contents, "content long, of long, anchor long").groupBy("content").agg(
        F.min("of").alias("least"), F.max("of").alias("most"), F.min("anchor").alias("anchor")), "kinds")
    several = spark.sparkContext.broadcast(_filter(kinds.where("least < most"), "content"))

    # The first document of each kind of stretch stands for all of that kind.
    crowded = spark.sparkContext.broadcast(_filter(
        kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "anchor"))
    firsts = spark.sparkContext.broadcast(_filter(
        kinds.select(F.col("content").bitwiseXOR(F.shiftleft("least", 40)).alias("owner")), "owner"))

    def is_first(content: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Whether the document may be the first with this content; False is certain."""
        return _passes(firsts.value, content ^ of.view(np.uint64) << np.uint64(40))

    def whole(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranges of what an earlier document has, and with their content those for which the filters cannot tell."""
        for part in slices(rows, "text"):
            _, _, content, of, text, _, count, at = candidates(part)
            found = _passes(several.value, content)
            content, of, text, at, end = content[found], of[found], text[found], at[found], (at + count + window - 1)[found]
            open_ = is_first(content, of)
            for kept in (~open_, open_):
                names, owner, row, first, last = content[kept], of[kept], text[kept], at[kept], end[kept]
                if kept is not open_ and len(row):  # neighbours become one range
                    begins = np.append(True, (row[1:] != row[:-1]) | (first[1:] > last[:-1]))
                    owner, row, first, last = owner[begins], row[begins], first[begins], last[np.append(begins[1:], True)]
                    names = np.zeros(len(row), np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.view(np.int64), mask=np.full(len(row), kept is not open_)), pa.array(owner),
                     part.column("version").take(pa.array(row)), pa.array(first), pa.array(last)],
                    ["content", "of", "version", "first", "end"])

    found = stored(versions.mapInArrow(whole, "content long, of long, version long, first long, end long"), "later-stretches")
    ranges = ["of", "version", "first", "end"]
    later = found.where("content IS NULL").select(*ranges).unionByName(
        found.join(kinds.where("least < most").select("content", "least"), "content").where("of > least").select(*ranges))

    def windows(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, text, id and place of the single windows at the edges of repeated passages."""
        values, anchor, content, of, text, first, count, at = candidates(part)
        edge = _passes(crowded.value, anchor) & is_first(content, of)
        of, text, first, count, at = of[edge], text[edge], first[edge], count[edge], at[edge]
        step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        first, at = np.repeat(first, count) + step, np.repeat(at, count) + step
        return stretches(values, first, first + window), np.repeat(text, count), np.repeat(of, count), at

    # Most single windows occur once.  Hashing them again costs less than writing and shuffling them with their places.
    again = spark.sparkContext.broadcast(_in_several(versions, lambda part: windows(part)[:2]))

    def single(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(rows, "text"):
            content, text, of, at = windows(part)
            found = _passes(again.value, content)
            yield pa.RecordBatch.from_arrays(
                [pa.array(content[found].view(np.int64)), pa.array(of[found]), part.column("version").take(pa.array(text[found])),
                 pa.array(at[found])], ["content", "of", "version", "first"])

    places = stored(versions.mapInArrow(single, "content long, of long, version long, first long"), "windows")
    known = places.groupBy("content").agg(F.min("of").alias("least"), F.max("of").alias("most")).where("least < most").drop("most")
    alone = (places.join(known, "content").where("of > least")
             .select("of", "version", "first", (F.col("first") + window).alias("end")))
    return (later.unionByName(alone).groupBy("of", "version")
            .agg(F.collect_list(F.struct("first", "end")).alias("ranges")))


def covered(ranges: pa.Scalar, size: int) -> np.ndarray:
    """Whether each of ``size`` symbols lies in one of the ranges; null means none."""
    if not ranges.is_valid:
        return np.zeros(size, bool)
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, ranges.values.field("first").to_numpy(), 1)
    np.subtract.at(edges, ranges.values.field("end").to_numpy(), 1)
    return np.cumsum(edges[:-1]) > 0


def without_repeats(docs: DataFrame, symbols: Symbols, window: int, gram: int,
                    cut: Callable[[bytes, pa.Scalar], tuple], schema: str) -> DataFrame:
    """``doc_id`` and what ``cut(text, ranges)`` returns, in the columns of ``schema``, for every row."""
    # Written first, so that Spark knows its size: while it is small, the texts need not be shuffled.
    with shuffles_dropped(docs.sparkSession):
        ranges = stored(repeated_ranges(docs, symbols, window, gram), "ranges")
    names = ["doc_id", *(x.split()[0] for x in schema.split(","))]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(rows, "text"):
            cells = [cut(text.as_buffer().to_pybytes(), found) for text, found in zip(part.column("text"), part.column("ranges"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, zip(*cells))], names)

    joined = texts(docs).withColumns({"own": _id(), "own_version": F.xxhash64("text")}).join(
        ranges, (F.col("own") == F.col("of")) & (F.col("own_version") == F.col("version")), "left")
    return joined.select("doc_id", "text", "ranges").mapInArrow(batches, f"doc_id long, {schema}")
