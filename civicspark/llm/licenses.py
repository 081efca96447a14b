"""Finds short license notices in documents, also misspelt ones.

A notice with up to ``k`` edits, cut into ``k`` + 1 pieces, leaves one piece
intact.  So the exact places of the pieces are the only candidates.  Around
each, approximate matching tells how many edits the whole notice needs and
where it stands.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.common import read_table, slices, texts
from civicspark.session import ship_package

#: A-Z in lower case, 0-9, a-z and all bytes of other characters as they are, everything else as a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_SPANS = "array<struct<label: string, notice: string, edits: int, first_word: long, passage: string>>"
_SPAN_TYPE = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.string()), ("edits", pa.int32()),
                                 ("first_word", pa.int64()), ("passage", pa.string())]))


@dataclass(frozen=True)
class Notice:
    """Words of a notice, and those of them that tell licenses apart: these must stand as they are."""

    label: str
    words: str
    telling: str = ""

    @cached_property
    def edits(self) -> int:
        """One for every ten characters, and three at most: then every piece is long enough to be rare."""
        return min(3, len(self.words) // 10)

    @cached_property
    def pieces(self) -> list[tuple[int, str]]:
        """Place and text of the pieces of which a match leaves one intact."""
        cuts = [len(self.words) * k // (self.edits + 1) for k in range(self.edits + 2)]
        return [(a, self.words[a:b]) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(f"(?b)(?: {regex.escape(self.words, literal_spaces=True)} ){{e<={self.edits}}}")


NOTICES = (
    Notice("mit", "under the mit license", "mit"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("apache-2", "apache license version 2", "2"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", "noncommercial"),
    Notice("cc-by-sa", "creative commons attribution sharealike", "sharealike"),
    Notice("gpl-2", "gnu general public license version 2", "2"),
    Notice("gpl-3", "gnu general public license version 3", "3"),
    Notice("lgpl-3", "gnu lesser general public license version 3", "3"),
    Notice("mpl-2", "mozilla public license version 2", "2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
)


def places(text: str, notice: Notice) -> list[tuple[int, int, int]]:
    """Start, end and edits of every place of the notice in ``text``: words between single spaces, one at each end.

    Places without edits are all given.  Others are given where they overlap neither these nor each other.
    """
    telling = [f" {word} " for word in notice.telling.split()]
    if not all(word in text for word in telling):
        return []
    exact, near = set(), set()
    whole = f" {notice.words} "
    for offset, piece in notice.pieces:
        at = text.find(piece)
        while at >= 0:
            start = at - offset - 1
            if start >= 0 and text.startswith(whole, start):
                exact.add(start)
            elif notice.edits:
                near.add(max(0, start - notice.edits))
            at = text.find(piece, at + 1)
    found = [(start, start + len(whole), 0) for start in sorted(exact)]
    starts, last = [x[0] for x in found], 0
    for start in sorted(near):
        window = text[start:start + len(whole) + 2 * notice.edits]
        if not all(word in window for word in telling):
            continue
        match = notice.pattern.search(window)
        if not match or not all(word in f" {match[0].strip()} " for word in telling):
            continue
        first, end = start + match.start(), start + match.end()
        before = bisect_right(starts, end - 2) - 1  # neighbours share the space between them
        if first + 1 >= last and (before < 0 or starts[before] + len(whole) <= first + 1):
            found.append((first, end, sum(match.fuzzy_counts)))
            last = end
    return found


def notices_in(text: bytes, notices: Sequence[Notice]) -> tuple[int, list[dict]]:
    """How many words a text has, and the notices in it in the order of their places."""
    words = text.translate(_PLAIN).split()
    plain = f" {b' '.join(words).decode()} "
    found = sorted(((*place, notice) for notice in notices for place in places(plain, notice)), key=lambda x: x[:3])
    spans, before, at = [], 0, 0
    for start, end, edits, notice in found:
        start = plain.rfind(" ", 0, start + 1) + 1
        end = plain.find(" ", end - 1)
        before += plain.count(" ", at, start)
        at = start
        spans.append({"label": notice.label, "notice": notice.words, "edits": edits, "first_word": before - 1,
                      "passage": plain[start:end]})
    return len(words), spans


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``spans`` for every row of ``docs``.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; A-Z count as a-z.  A span has the notice's label and words, how many
    characters differ, its first word (from 0) and the passage found.  A null
    or empty text has no words and no spans.  Every row is searched by itself,
    also where ids repeat or are null.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(rows, "text"):
            found = [notices_in(x.as_buffer().to_pybytes(), notices) for x in part.column("text")]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], _SPAN_TYPE)],
                ["doc_id", "n_words", "spans"])

    return texts(docs).mapInArrow(batches, f"doc_id long, n_words long, spans {_SPANS}")


def _labels(spans: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")


#: Notices whose unchanged places are counted.
COUNTED = ("under the mit license", "apache license version 2", "cc by nc")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Per document: places of the three commonest notices, the licenses they and all other notices name, and how sure.

    ``score`` is the share of a notice's characters that stand unchanged, for the best one.
    """
    base = F.filter("spans", lambda s: (s["edits"] == 0) & s["notice"].isin(*COUNTED))
    starts = F.transform("base", lambda s: s["first_word"])
    sure = F.transform("spans", lambda s: F.greatest(F.lit(0.0), 1 - s["edits"] / F.length(s["notice"])))
    return find_notices(read_table(spark, root, "documents")).withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), _labels(F.col("base")).alias("base_labels"),
        _labels(F.col("spans")).alias("labels"), F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"))
